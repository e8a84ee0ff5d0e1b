"""Cast raw strings to their declared column types and prioritise validation failures."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    length,
    lit,
    regexp_replace,
    rpad,
    try_element_at,
    when,
)

from wardbook.functions.text import loose, normalise_for_literals, normalise_literal
from wardbook.schema import Field, FieldKind, Table

# Accepted input formats. Spark's casts are more lenient, so a string must match before it is cast.
_FORMAT_PATTERNS = {
    FieldKind.ID: r"-?[0-9]+",
    FieldKind.INT: r"-?[0-9]{1,9}",
    FieldKind.MONEY: r"-?[0-9]+(\.[0-9]+)?",
    FieldKind.DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    FieldKind.TIME: r"([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?",
}


def stored_value(field: Field, raw_value: Column) -> Column:
    """Convert `raw_value` to the storage type of `field`; null if it is invalid for that field.

    JSON passes through unchanged and is validated when it is parsed.
    """
    if field.kind is FieldKind.JSON:
        return raw_value
    if field.kind is FieldKind.TEXT:
        return when(length(raw_value) <= field.width, raw_value)
    if field.kind is FieldKind.ENUM:
        map_args = [
            lit(s)
            for choice in field.choices
            for s in (normalise_literal(choice), choice)
        ]
        return try_element_at(
            create_map(*map_args), normalise_for_literals(raw_value, field.choices)
        )
    return parse_as(field.kind, raw_value)


def parse_as(kind: FieldKind, raw_value: Column) -> Column:
    """Parse `raw_value` as `kind`, which must have a format pattern; null for invalid input."""
    value = (
        _normalise_time(raw_value)
        if kind is FieldKind.TIME
        else raw_value.try_cast(kind.data_type)
    )
    return when(raw_value.rlike(rf"\A{_FORMAT_PATTERNS[kind]}\z"), value)


def _normalise_time(raw_value: Column) -> Column:
    """Pad `H:mm` or `H:mm:ss` to `HH:mm:ss`."""
    two_digit_hour = regexp_replace(raw_value, r"\A([0-9]):", "0$1:")
    return rpad(two_digit_hour, len("HH:mm:ss"), ":00")


def is_invalid_value(field: Field, raw_value: Column, value: Column) -> Column:
    """Check whether `raw_value` is invalid for `field`, where `value` is its `stored_value`."""
    return value.isNull() & raw_value.isNotNull() if field.optional else value.isNull()


def comparison_key(field: Field, value: Column) -> Column:
    """Return the expression used to test equality in a key or unique column."""
    return loose(value) if field.kind is FieldKind.TEXT else value


def row_identifier_columns(table: Table) -> list[Column]:
    """Return `table_name` and `row_key`, which identify a row of any table in a common schema."""
    return [
        lit(table.name).alias("table_name"),
        col(table.key).cast("string").alias("row_key"),
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_failure_reason(checks: Iterable[tuple[Column, str]]) -> Column:
    """Return the reason from the first failing `(failed, reason)` check; null if none fail."""
    return coalesce(*(when(failed, reason) for failed, reason in checks))
