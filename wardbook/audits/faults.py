"""Cell-level validation shared by the stored and incoming value audits.

Rows are unpivoted into cells, each with its `text` value and a `column` struct describing its
schema constraints. A single expression can then validate the cells of every table.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    from_json,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from wardbook import rules
from wardbook.functions.documents import BODY, json_is_object
from wardbook.functions.text import loose, normalise_literal
from wardbook.functions.values import parse_as
from wardbook.schema import Field, FieldKind

BAD_FORMAT = "bad format"

_COLUMN_SPECS_SCHEMA = (
    "array<struct<name: string, kind: string, optional: boolean, width: int, "
    "choices: array<string>, non_negative: boolean, default: string>>"
)


def build_column_specs(fields: Iterable[Field]) -> Column:
    """Build a constant array with one `column` struct per field."""
    specs = [
        {
            "name": field.name,
            "kind": field.kind.name,
            "optional": field.optional,
            "width": field.width,
            "choices": [normalise_literal(choice) for choice in field.choices],
            "non_negative": field.name in rules.NON_NEGATIVE,
            "default": field.default,
        }
        for field in fields
    ]
    return from_json(lit(json.dumps(specs)), _COLUMN_SPECS_SCHEMA)


def is_kind(kind: FieldKind) -> Column:
    """Return whether a cell's column is declared as `kind`."""
    return col("column.kind") == kind.name


def get_document_error() -> Column:
    """Return the validation error for the parsed document in `BODY`, or null if it is valid."""
    return when(isnull(BODY), BAD_FORMAT).when(
        ~json_is_object(BODY), rules.NOT_AN_OBJECT
    )


def get_cell_error() -> Column:
    """Return a cell's first error, or null. JSON cells use the `document_fault` column."""
    spec, text = col("column"), col("text")
    error = (
        when(text.isNull(), when(~spec["optional"], "missing"))
        .when(is_kind(FieldKind.JSON), col("document_fault"))
        .when(is_kind(FieldKind.TEXT), when(length(text) > spec["width"], "too long"))
        .when(
            is_kind(FieldKind.ENUM) & ~array_contains(spec["choices"], loose(text)),
            "not in list",
        )
    )
    # Ids are already numeric, even in deliveries, so they need no format check.
    for kind in (FieldKind.INT, FieldKind.MONEY, FieldKind.DATE, FieldKind.TIME):
        error = error.when(is_kind(kind) & parse_as(kind, text).isNull(), BAD_FORMAT)
    decimal_value = text.try_cast("decimal(11,2)")
    return error.when(spec["non_negative"] & (decimal_value < 0), "negative")


def filter_not_null(df: DataFrame, column_name: str) -> DataFrame:
    """Return the rows where `column_name` is not null, blocking predicate pushdown.

    A plain filter would be pushed below the projections and recompute each cell's text per rule.
    """
    return df.withColumn(column_name, explode(array(column_name))).filter(
        isnotnull(column_name)
    )
