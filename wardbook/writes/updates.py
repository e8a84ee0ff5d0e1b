"""Update existing rows with column assignments and JSON document patches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    map_from_entries,
    max_by,
    nullif,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from wardbook import rules
from wardbook.functions.dates import utc_day
from wardbook.functions.documents import (
    BODY,
    json_has,
    json_is_object,
    json_scalar,
    json_set,
    parse_members_lossless,
    with_parsed_json,
)
from wardbook.functions.generated import with_generated_columns
from wardbook.functions.text import loose
from wardbook.functions.values import (
    any_of,
    comparison_key,
    is_invalid_value,
    stored_value,
)
from wardbook.operators.joins import semi_join, aggregate_per_key
from wardbook.operators.merge import Merge
from wardbook.operators.ordered import (
    find_skewed_groups,
    last_before,
    with_running_aggregates,
)
from wardbook.schema import CHANGE_LOG, COLLECTIONS, NOTES, PATIENTS, TABLES, Field
from wardbook.sources.database import REJECT_REASON, Changes, Database, accepted
from wardbook.sources.delivery import PAYLOAD, has_malformed_payload
from wardbook.sources.scratch import materialise, pin_as_table
from wardbook.writes.screening import (
    STORED,
    check_foreign_keys,
    check_unique,
    check_values,
    add_reject_reason,
    stored,
)
from wardbook.writes.statements import statements

UPDATABLE_PATIENT_COLUMNS = ("phone", "address", "insurance_provider", "date_of_birth")

# Each column wraps its assigned value in a struct to distinguish "set to null" from "not assigned".
_ASSIGNMENT_COLUMNS = {name: f"_set_{name}" for name in UPDATABLE_PATIENT_COLUMNS}


def update_where(
    db: Database,
    table: str,
    predicate: Column,
    assignments: Mapping[str, Column],
    as_of: dt.date,
) -> Changes:
    """Update the rows matching `predicate`, skipping any that would violate a constraint.

    The outcomes are the matching rows with their new values. On a collection, both the predicate
    and the assignments may read `BODY`, and `json_set` can patch the `document`. Insert-only rules
    (required keys, billable visits) do not apply. A unique value must be unused before the update,
    so two rows cannot swap values. Use `change_keys` to update primary keys.
    """
    table_def = TABLES[table]
    if invalid_columns := set(assignments) - set(table_def.columns[1:]):
        raise ValueError(
            f"cannot assign to {', '.join(sorted(invalid_columns))} of {table}"
        )
    fields = [table_def[name] for name in assignments]
    current_df = db.documents(table) if table_def in COLLECTIONS else db[table]
    new_values = (
        assignments.get(name, col(name)).alias(name) for name in table_def.columns
    )
    df = current_df.filter(predicate).select(
        *new_values, struct(*assignments).alias("_before")
    )

    # Unassigned columns are not revalidated, except the birth date, which every update checks.
    checked_columns = [
        name for name in table_def.columns if name in (*assignments, "date_of_birth")
    ]
    string_values = {name: col(name).cast("string") for name in checked_columns}
    df = check_values(df, table_def, string_values, as_of, is_new=False)
    df = check_foreign_keys(
        df, db, table_def, (field for field in fields if field.parent)
    )
    if unique_keys := {
        field.name: _changed_unique_key(field) for field in fields if field.unique
    }:
        df = check_unique(df, db, table_def, unique_keys, table_def.key)

    outcomes = pin_as_table(df.drop("_before"))
    updated_df = accepted(outcomes).withColumns(
        {name: stored(name) for name in assignments}
    )
    merge = Merge.of(with_generated_columns(updated_df, table), table_def.key)
    return Changes(outcomes.drop(STORED), merged={table: merge})


def _changed_unique_key(field: Field) -> Column:
    """Return the new value's comparison key, or null if the key is unchanged."""
    previous_key = comparison_key(field, col(f"_before.{field.name}"))
    return nullif(comparison_key(field, stored(field.name)), previous_key)


def update_patients(db: Database, log: DataFrame) -> Changes:
    """Apply patient updates from the change log, accepting or rejecting each one atomically.

    The birth-date rule is checked against the updated row, so a stored future date blocks all
    updates until one corrects it or the date is reached. `details` contains `updates_applied` for
    every patient with an accepted statement.
    """
    validated_df = _validate_updates(db, statements(log, "update", [PATIENTS]))
    outcomes = pin_as_table(
        validated_df.select(*log.columns, REJECT_REASON, *_ASSIGNMENT_COLUMNS.values())
    )

    def latest_assignment(column: str) -> Column:
        return max_by(column, when(isnotnull(column), col(CHANGE_LOG.order))).alias(
            column
        )

    aggregations = (
        count("*").alias("updates_applied"),
        *map(latest_assignment, _ASSIGNMENT_COLUMNS.values()),
    )
    net_updates = aggregate_per_key(accepted(outcomes), ["patient_id"], *aggregations)
    final_values = {
        name: when(isnull(column), col(name)).otherwise(col(f"{column}.value"))
        for name, column in _ASSIGNMENT_COLUMNS.items()
    }
    updated_df = pin_as_table(
        db[PATIENTS.name].join(net_updates, "patient_id").withColumns(final_values)
    )
    return Changes(
        outcomes.drop(*_ASSIGNMENT_COLUMNS.values()),
        merged={PATIENTS.name: Merge.of(updated_df, PATIENTS.key)},
        details=updated_df.select("patient_id", "updates_applied"),
    )


def _validate_updates(db: Database, updates: DataFrame) -> DataFrame:
    """Add `reject_reason` and the `_ASSIGNMENT_COLUMNS` to update statements."""
    assignments, invalid_conditions = {}, []
    for name, column in _ASSIGNMENT_COLUMNS.items():
        field = PATIENTS[name]
        text = json_scalar(PAYLOAD, name)
        is_set = json_has(PAYLOAD, name)
        assignments[column] = when(
            is_set, struct(stored_value(field, text).alias("value"))
        )
        invalid_conditions.append(
            is_set & is_invalid_value(field, text, col(f"{column}.value"))
        )

    log_date = utc_day("logged_at")
    new_birth_date = col(f"{_ASSIGNMENT_COLUMNS['date_of_birth']}.value")
    birth_dates = db[PATIENTS.name].select("patient_id", "date_of_birth")
    df = with_parsed_json(
        updates.join(birth_dates, "patient_id", "left"), "payload", PAYLOAD
    )
    df = add_reject_reason(
        df.withColumns(assignments),
        (isnull("date_of_birth"), rules.UNKNOWN_PATIENT),
        (has_malformed_payload(), rules.MALFORMED),
        (any_of(invalid_conditions), rules.INVALID_VALUE),
        (rules.born_in_future(new_birth_date, log_date), rules.FUTURE_BIRTH),
    )

    # A statement that sets the birth date is validated on its own; the others use the last accepted
    # date. Wrapping the patient id in a struct makes the key null-safe.
    patient_key = struct("patient_id").alias("_patient")
    df = with_running_aggregates(
        df.drop(PAYLOAD).select("*", patient_key),
        ["_patient"],
        [CHANGE_LOG.order],
        {"_corrected": last_before(when(isnull(REJECT_REASON), new_birth_date))},
        find_skewed_groups(updates.select(patient_key)),
    )
    effective_birth_date = coalesce(new_birth_date, "_corrected", "date_of_birth")
    return add_reject_reason(
        df, (rules.born_in_future(effective_birth_date, log_date), rules.FUTURE_BIRTH)
    )


def patch_clinical_notes(db: Database, log: DataFrame) -> Changes:
    """Apply note patches from the change log. Each sets top-level keys and preserves the rest.

    Patches are reduced to the latest value per note and key, so each note is rewritten only once.
    `details` contains the patched notes with their `patches_applied`.
    """
    patches = statements(log, "patch", [NOTES]).withColumn("_note", loose("text_key"))
    notes = db[NOTES.name].select(*NOTES.columns, loose(NOTES.key).alias("_note"))
    target_notes = semi_join(notes, pin_as_table(aggregate_per_key(patches, ["_note"])))
    target_notes = materialise(with_parsed_json(target_notes, "document", BODY))
    patchable_flags = aggregate_per_key(
        target_notes, ["_note"], bool_or(json_is_object(BODY)).alias("_patchable")
    )
    outcomes = materialise(
        add_reject_reason(
            with_parsed_json(
                patches.join(patchable_flags, "_note", "left"), "payload", PAYLOAD
            ),
            (has_malformed_payload(), rules.MALFORMED),
            (rules.violates_generated_column(NOTES, PAYLOAD), rules.INVALID_VALUE),
            (isnull("_patchable"), rules.UNKNOWN_DOCUMENT),
            (~col("_patchable"), rules.NOT_AN_OBJECT),
        )
    )
    patched_notes = (
        target_notes.filter(json_is_object(BODY))
        .join(_net_patches(accepted(outcomes)), "_note")
        .withColumn("document", json_set("document", col("_members")))
        .select(*NOTES.columns, "patches_applied")
    )
    patched_notes = pin_as_table(with_generated_columns(patched_notes, NOTES.name))
    return Changes(
        outcomes.select(*log.columns, REJECT_REASON),
        merged={NOTES.name: Merge.of(patched_notes, NOTES.key)},
        details=patched_notes,
    )


def _net_patches(patches: DataFrame) -> DataFrame:
    """Return each note's `patches_applied` and a `_members` map of the latest value per key."""
    # An empty patch yields one row with a null key, so that it still counts as applied.
    member = posexplode_outer(parse_members_lossless("payload")).alias(
        "place", "key", "value"
    )
    latest_values = (
        patches.select("_note", CHANGE_LOG.order, member)
        .groupBy("_note", "key")
        .agg(
            max_by("value", CHANGE_LOG.order).alias("value"),
            count_if(zeroifnull("place") == 0).alias("patches"),
        )
    )
    entries = collect_list(when(isnotnull("key"), struct("key", "value")))
    return aggregate_per_key(
        latest_values,
        ["_note"],
        map_from_entries(entries).alias("_members"),
        F.sum("patches").alias("patches_applied"),
    )
