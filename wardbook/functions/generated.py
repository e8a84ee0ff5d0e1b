"""The four generated columns derived from the collections' JSON documents.

They are stored alongside the document so that filters can be pushed down to the Parquet scan
without parsing any JSON.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from wardbook.functions.documents import (
    BODY,
    json_as,
    json_digits,
    json_text,
    with_parsed_json,
)
from wardbook.schema import LABS, NOTES, TREATMENTS

HEART_RATE_PATH = "vitals.heart_rate_bpm"
BLOOD_PRESSURE_PATH = "vitals.blood_pressure"


def _extract_follow_up_flag() -> Column:
    return json_as(BODY, "follow_up_required", "string").eqNullSafe("true").cast("int")


def _extract_heart_rate() -> Column:
    return json_digits(BODY, HEART_RATE_PATH)


def _extract_status() -> Column:
    return json_text(BODY, "status")


GENERATED_COLUMNS: dict[str, dict[str, Callable[[], Column]]] = {
    NOTES.name: {
        "follow_up_required": _extract_follow_up_flag,
        "heart_rate_bpm": _extract_heart_rate,
    },
    LABS.name: {"lab_status": _extract_status},
    TREATMENTS.name: {"treatment_status": _extract_status},
}


def get_missing_generated_columns(df: DataFrame, table: str) -> list[str]:
    """Return the generated columns of `table` that are missing from `df`."""
    return [name for name in GENERATED_COLUMNS.get(table, ()) if name not in df.columns]


def with_parsed_body(df: DataFrame, table: str, prunable: bool = False) -> DataFrame:
    """Add the parsed document as `BODY` and derive any missing generated columns from it.

    If none are missing and `prunable` is set, a plan that uses no JSON path skips the document.
    """
    missing = {
        name: GENERATED_COLUMNS[table][name]()
        for name in get_missing_generated_columns(df, table)
    }
    return with_parsed_json(df, "document", BODY, prunable and not missing).withColumns(
        missing
    )


def with_generated_columns(df: DataFrame, table: str) -> DataFrame:
    """Add any missing generated columns, skipping the JSON parse if all are present."""
    return (
        with_parsed_body(df, table).drop(BODY)
        if get_missing_generated_columns(df, table)
        else df
    )
