"""Validate inserted and updated rows against their table's schema and constraints.

Each step keeps all rows and sets `reject_reason` only if an earlier step has not set it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from wardbook import rules
from wardbook.functions.documents import (
    BODY,
    json_has,
    json_is_object,
    with_parsed_json,
)
from wardbook.functions.values import (
    any_of,
    comparison_key,
    first_failure_reason,
    is_invalid_value,
    stored_value,
)
from wardbook.operators.contention import claim_keys_in_order, taken
from wardbook.operators.joins import aggregate_per_key, with_match
from wardbook.schema import COLLECTIONS, PATIENTS, Field, FieldKind, Table
from wardbook.sources.database import REJECT_REASON, Database

# Column names for the struct of values as they would be stored, and the flag for any invalid value.
STORED, INVALID = "stored", "_invalid"

_UNKNOWN_PARENT_REASONS = {
    "departments": rules.UNKNOWN_DEPARTMENT,
    "doctors": rules.UNKNOWN_DOCTOR,
    "patients": rules.UNKNOWN_PATIENT,
    "appointments": rules.UNKNOWN_APPOINTMENT,
}
_DUPLICATE_REASONS = {
    "department_name": rules.DUPLICATE_NAME,
    "email": rules.DUPLICATE_EMAIL,
    "appointment_id": rules.DUPLICATE_BILL,
}


def stored(column: str) -> Column:
    """Return a field of the `STORED` struct."""
    return col(f"{STORED}.{column}")


def add_reject_reason(df: DataFrame, *checks: tuple[Column, str]) -> DataFrame:
    """Set `reject_reason` from the first failing `(failed, reason)` check, unless already set."""
    existing_reason = (
        col(REJECT_REASON) if REJECT_REASON in df.columns else lit(None).cast("string")
    )
    reason = (
        coalesce(existing_reason, first_failure_reason(checks))
        if checks
        else existing_reason
    )
    return df.withColumn(REJECT_REASON, reason)


def with_stored_row(
    df: DataFrame, table: Table, raw_values: Mapping[str, Column]
) -> DataFrame:
    """Add `STORED` and `INVALID` by converting the strings in `raw_values`, keyed by column name."""
    raw_fields = {name: col(f"_offered.{name}") for name in raw_values}
    values = (
        stored_value(table[name], raw_fields[name]).alias(name) for name in raw_values
    )
    is_invalid = any_of(
        is_invalid_value(table[name], raw_fields[name], stored(name))
        for name in raw_values
    )
    return (
        df.withColumn(
            "_offered",
            struct(*(value.alias(name) for name, value in raw_values.items())),
        )
        .withColumn(STORED, struct(*values))
        .withColumn(INVALID, is_invalid)
        .drop("_offered")
    )


def check_values(
    df: DataFrame,
    table: Table,
    raw_values: Mapping[str, Column],
    as_of: dt.date,
    *,
    is_new: bool,
) -> DataFrame:
    """Add `STORED` and apply the row-level validation rules.

    For collections, `df` must have a `document` column. Only new documents need their required key.
    """
    checks = [(col(INVALID), rules.INVALID_VALUE)]
    if table in COLLECTIONS:
        df = with_parsed_json(df, "document", BODY)
        checks.insert(0, (~json_is_object(BODY), rules.MALFORMED))
        checks.append(
            (rules.violates_generated_column(table, BODY), rules.INVALID_VALUE)
        )
    if is_new and table.name in rules.REQUIRED_KEYS:
        key, reason = rules.REQUIRED_KEYS[table.name]
        checks.append((~json_has(BODY, key), reason))
    if table == PATIENTS:
        checks.append(
            (rules.born_in_future(stored("date_of_birth"), as_of), rules.FUTURE_BIRTH)
        )
    checks += [
        (stored(name) < 0, message)
        for name, message in rules.NON_NEGATIVE.items()
        if name in raw_values
    ]
    return add_reject_reason(with_stored_row(df, table, raw_values), *checks).drop(
        INVALID, BODY
    )


def require_match(df: DataFrame, keys: DataFrame, reason: str) -> DataFrame:
    """Reject rows whose stored values have no match in `keys`, which must be distinct."""
    flagged = with_match(df, "_found", keys, *map(stored, keys.columns))
    return add_reject_reason(flagged, (~col("_found"), reason)).drop("_found")


def check_foreign_keys(
    df: DataFrame, db: Database, table: Table, fields: Iterable[Field]
) -> DataFrame:
    """Reject rows where a foreign key in `fields` has no matching parent row."""
    for field in fields:
        reason = (
            rules.MISSING_PARENT
            if table in COLLECTIONS
            else _UNKNOWN_PARENT_REASONS[field.parent]
        )
        df = require_match(df, db[field.parent].select(field.name), reason)
    return df


def stored_keys(db: Database, table: Table, field: Field) -> DataFrame:
    """Return the distinct comparison keys of a primary key or unique column."""
    if field.kind is FieldKind.ID and field.name == table.key:
        return db[table.name].select(field.name)
    non_null = db[table.name].filter(isnotnull(field.name))
    keys = non_null.select(comparison_key(field, col(field.name)).alias(field.name))
    return aggregate_per_key(keys, [field.name])


def check_unique(
    df: DataFrame,
    db: Database,
    table: Table,
    unique_keys: Mapping[str, Column],
    order_column: str,
) -> DataFrame:
    """Reject rows that duplicate a unique value of a stored row or an earlier accepted row.

    `unique_keys` maps each unique column to its comparison key; null keys never conflict.
    """
    key_columns = {name: f"_claim_{name}" for name in unique_keys}
    exists_columns = {name: f"_held_{name}" for name in unique_keys}
    columns = df.columns
    df = df.withColumns({key_columns[name]: key for name, key in unique_keys.items()})
    for name in unique_keys:
        df = with_match(
            df,
            exists_columns[name],
            stored_keys(db, table, table[name]),
            col(key_columns[name]),
        )
    is_eligible = isnull(REJECT_REASON) & ~any_of(map(col, exists_columns.values()))
    checks = [
        (
            col(exists_columns[name]) | col(taken(key_columns[name])),
            rules.DUPLICATE_KEY if name == table.key else _DUPLICATE_REASONS[name],
        )
        for name in unique_keys
    ]
    return add_reject_reason(
        claim_keys_in_order(df, order_column, is_eligible, list(key_columns.values())),
        *checks,
    ).select(columns)
