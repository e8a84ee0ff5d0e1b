"""Parsing of delivery lines, which split a new row's fields between columns and a JSON payload."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from wardbook.functions.documents import (
    json_has,
    json_is_object,
    json_scalar,
    with_parsed_json,
)
from wardbook.schema import DELIVERY, Field, FieldKind, Table
from wardbook.sources.tables import get_distinct_requests

PAYLOAD = "_payload"


def get_lines_for_tables(delivery: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Return the deduplicated lines for `tables`, with the payload parsed into `PAYLOAD`."""
    is_target_table = col("table_name").isin([table.name for table in tables])
    return with_parsed_json(
        get_distinct_requests(delivery, DELIVERY, is_target_table), "payload", PAYLOAD
    )


def has_malformed_payload() -> Column:
    """Return whether the payload is missing, invalid JSON or not a JSON object."""
    return ~json_is_object(PAYLOAD)


def get_source_column(table: Table, field: Field) -> str | None:
    """Return the delivery column that holds `field`, or `None` if it is in the payload."""
    if field.kind is FieldKind.ID:
        return field.name
    if field.kind is FieldKind.JSON:
        return "document"
    return "text_key" if field.name == table.key else None


def offered_text(table: Table, field: Field) -> Column:
    """Extract a field's raw string value. The default applies to missing keys, not JSON nulls."""
    if column := get_source_column(table, field):
        return col(column).cast("string")
    raw_value = json_scalar(PAYLOAD, field.name)
    if field.default is None:
        return raw_value
    return when(json_has(PAYLOAD, field.name), raw_value).otherwise(field.default)
