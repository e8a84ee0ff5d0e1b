"""Delete rows by key, with cascade or restrict semantics, or without foreign key checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, zeroifnull

from wardbook.functions.text import loose
from wardbook.functions.values import (
    any_of,
    first_failure_reason,
    row_identifier_columns,
)
from wardbook.operators.joins import (
    semi_join,
    aggregate_per_key,
    union_by_name,
    with_match,
)
from wardbook.operators.merge import Merge
from wardbook.operators.ordered import (
    count_before,
    find_skewed_groups,
    with_running_aggregates,
)
from wardbook.rules import NOT_FOUND
from wardbook.schema import (
    APPOINTMENTS,
    BILLING,
    CHANGE_LOG,
    COLLECTIONS,
    DEPARTMENTS,
    DOCTORS,
    LABS,
    NOTES,
    PATIENTS,
    TABLES,
    Table,
    get_child_tables,
)
from wardbook.session import map_concurrently
from wardbook.sources.database import Changes, Database, accepted
from wardbook.sources.scratch import materialise, pin_as_table
from wardbook.writes.screening import add_reject_reason
from wardbook.writes.statements import targets_table, statements, target_id

DELETED, RESTRICTED = "deleted", "restricted"

# LIKE pattern for the temporary note ids that a purge deletes; `_` matches any single character.
TEMPORARY_NOTE_PATTERN = "note_app_%"

_DIRECT_DELETE_CAUSE = "named"
_CASCADE_DELETE_CAUSES = {
    PATIENTS.name: "patient removed",
    APPOINTMENTS.name: "appointment removed",
}


def delete_where(db: Database, table: str, predicate: Column) -> Changes:
    """Delete the rows matching `predicate`, enforcing foreign key constraints.

    Patient and appointment deletes cascade. Deletes of doctors and departments that are still
    referenced are rejected as restricted. The outcomes are the keys of the matching rows.
    """
    table_def = TABLES[table]
    outcomes = add_reject_reason(
        db.complete(table).filter(predicate).select(table_def.key)
    )
    if get_child_tables(table_def) and not table_def.cascades:
        flagged = with_match(
            outcomes,
            "_used",
            aggregate_per_key(_referencing_keys(db, table_def), [table_def.key]),
        )
        outcomes = add_reject_reason(flagged, (col("_used"), RESTRICTED)).drop("_used")
    outcomes = pin_as_table(outcomes)
    return _cascade_delete(
        db, outcomes, {table: accepted(outcomes).select(table_def.key)}
    )


def delete_with_cascade(db: Database, log: DataFrame) -> Changes:
    """Apply the log's patient and appointment deletes, cascading to all dependent rows.

    Deleting a missing key is a no-op, even if orphaned rows reference it. `details` lists every
    deleted row as `table_name`, `row_key` and `cause`.
    """
    parents = (PATIENTS, APPOINTMENTS)
    deletes = statements(log, "delete", parents)
    target_keys = {
        t.name: aggregate_per_key(deletes.filter(targets_table(t)), [t.key])
        for t in parents
    }
    return _cascade_delete(db, add_reject_reason(deletes), target_keys)


def _cascade_delete(
    db: Database, outcomes: DataFrame, target_keys: Mapping[str, DataFrame]
) -> Changes:
    """Delete the rows matching the distinct `target_keys` and cascade in dependency order."""
    deleted_by_table = {}
    for table in TABLES.values():
        keys_by_cause = (
            {_DIRECT_DELETE_CAUSE: target_keys[table.name]}
            if table.name in target_keys
            else {}
        )
        for field in table.foreign_keys:
            if field.parent in deleted_by_table and TABLES[field.parent].cascades:
                keys_by_cause[_CASCADE_DELETE_CAUSES[field.parent]] = deleted_by_table[
                    field.parent
                ].select(field.name)
        if not keys_by_cause:
            continue
        df = db[table.name]
        for cause, keys in keys_by_cause.items():
            df = with_match(df, cause, keys)
        first_cause = first_failure_reason(
            (col(cause), cause) for cause in keys_by_cause
        ).alias("cause")
        deleted = df.select(table.key, first_cause).filter(isnotnull("cause"))
        deleted_by_table[table.name] = pin_as_table(deleted)

    def verify_deleted(staged_db: Database) -> None:
        remaining = (
            semi_join(staged_db[n], ids).select(row_identifier_columns(TABLES[n]))
            for n, ids in target_keys.items()
        )
        if remaining_count := union_by_name(remaining).count():
            raise RuntimeError(
                f"{remaining_count} rows that were to be erased are still stored"
            )

    details = union_by_name(
        deleted.select(*row_identifier_columns(TABLES[n]), "cause")
        for n, deleted in deleted_by_table.items()
    )
    merges = {
        name: Merge(deleted.drop("cause")) for name, deleted in deleted_by_table.items()
    }
    return Changes(outcomes, merged=merges, details=details, verify=verify_deleted)


def delete_with_restrict(db: Database, log: DataFrame) -> Changes:
    """Apply the log's doctor and department deletes, unless the target row is still referenced.

    A department can be deleted once an earlier statement has deleted its last doctor. Outcomes
    include `row_id`, `outcome` and the `referring_rows` count as of each statement.
    """
    deletes = statements(log, "delete", (DOCTORS, DEPARTMENTS))
    doctor_outcomes = materialise(
        _resolve_delete_outcomes(_with_reference_counts(db, deletes, DOCTORS), DOCTORS)
    )
    deleted_doctors = doctor_outcomes.filter(col("outcome") == DELETED).select(
        "doctor_id", CHANGE_LOG.order
    )

    doctor_events = deleted_doctors.join(db[DOCTORS.name], "doctor_id").select(
        "department_id", "change_id"
    )
    events = union_by_name(
        [_with_reference_counts(db, deletes, DEPARTMENTS), doctor_events]
    )
    events = materialise(events.withColumn("_department", struct("department_id")))
    is_doctor_event = isnull("op")
    events = with_running_aggregates(
        events,
        ["_department"],
        [CHANGE_LOG.order],
        {"_left": count_before(is_doctor_event)},
        find_skewed_groups(events.select("_department")),
    )
    remaining_doctors = col("referring_rows") - col("_left")
    department_deletes = events.filter(~is_doctor_event).withColumn(
        "referring_rows", remaining_doctors
    )

    resolved = union_by_name(
        [doctor_outcomes, _resolve_delete_outcomes(department_deletes, DEPARTMENTS)]
    )
    row_id = target_id((DOCTORS, DEPARTMENTS)).alias("row_id")
    resolved = resolved.select(*log.columns, row_id, "outcome", "referring_rows")
    outcomes = pin_as_table(
        add_reject_reason(resolved, (col("outcome") == RESTRICTED, RESTRICTED))
    )
    deleted = outcomes.filter(col("outcome") == DELETED)
    merges = {
        t.name: Merge(deleted.filter(targets_table(t)).select(t.key))
        for t in (DOCTORS, DEPARTMENTS)
    }
    return Changes(outcomes, merged=merges)


def _referencing_keys(db: Database, parent: Table) -> DataFrame:
    return union_by_name(
        db[child.name].select(parent.key) for child in get_child_tables(parent)
    )


def _with_reference_counts(
    db: Database, deletes: DataFrame, parent: Table
) -> DataFrame:
    """Return the deletes on `parent` with a `referring_rows` count; null if the key is missing."""
    child_counts = _referencing_keys(db, parent).groupBy(parent.key).count()
    parent_keys = db[parent.name].select(
        parent.key, lit(0).alias("count"), lit(0).alias("_zero")
    )
    count_expr = (F.sum("count") + F.max("_zero")).alias("referring_rows")
    ref_counts = aggregate_per_key(
        union_by_name([child_counts, parent_keys]), [parent.key], count_expr
    )
    return deletes.filter(targets_table(parent)).join(ref_counts, parent.key, "left")


def _resolve_delete_outcomes(deletes: DataFrame, parent: Table) -> DataFrame:
    """Add `outcome`: a row's first unrestricted delete succeeds, and later ones get `NOT_FOUND`."""
    ref_count = col("referring_rows")
    first_change_id = F.min(CHANGE_LOG.order).alias("_deleted_by")
    first_deletes = aggregate_per_key(
        deletes.filter(ref_count == 0), [parent.key], first_change_id
    )
    outcome = (
        when(ref_count > 0, RESTRICTED)
        .when(col(CHANGE_LOG.order) == col("_deleted_by"), DELETED)
        .otherwise(NOT_FOUND)
    )
    outcome_columns = {"outcome": outcome, "referring_rows": zeroifnull(ref_count)}
    return deletes.join(first_deletes, parent.key, "left").withColumns(outcome_columns)


def delete_documents(db: Database, log: DataFrame) -> Changes:
    """Apply the log's note, treatment and lab deletes, matching on the normalised key.

    Outcomes include `rows_deleted`, which is 0 for an unknown key and for repeat deletes of a key.
    """
    join_keys = ["table_name", "_document"]
    deletes = statements(log, "delete", COLLECTIONS).withColumn(
        "_document", loose("text_key")
    )
    first_deletes = pin_as_table(
        aggregate_per_key(
            deletes, join_keys, F.min(CHANGE_LOG.order).alias(CHANGE_LOG.order)
        )
    )
    documents = union_by_name(
        db[table.name].select(
            *row_identifier_columns(table), loose(table.key).alias("_document")
        )
        for table in COLLECTIONS
    )
    deleted = pin_as_table(documents.join(first_deletes, join_keys))
    deleted_counts = deleted.groupBy(CHANGE_LOG.order).count()
    outcomes = deletes.join(deleted_counts, CHANGE_LOG.order, "left").select(
        *log.columns, zeroifnull("count").alias("rows_deleted")
    )
    merges = {
        table.name: Merge(
            deleted.filter(targets_table(table)).select(col("row_key").alias(table.key))
        )
        for table in COLLECTIONS
    }
    return Changes(materialise(add_reject_reason(outcomes)), merged=merges)


def get_purge_keys(
    db: Database,
    patient_ids: DataFrame,
    appointment_ids: DataFrame,
    lab_ids: DataFrame,
    note_pattern: str = TEMPORARY_NOTE_PATTERN,
) -> dict[str, DataFrame]:
    """Return the keys to purge from five tables: the given ids and the given patients' rows.

    The inputs have a single column, `patient_id`, `appointment_id` and `lab_id` respectively, and
    the ids need not exist. Bills of purged appointments are included, as are notes whose id
    matches `note_pattern` case-insensitively. Nothing cascades and treatments are never purged,
    so a purge can leave orphaned rows.
    """
    patient_appointments = semi_join(db[APPOINTMENTS.name], patient_ids).select(
        "appointment_id"
    )
    appointment_keys = aggregate_per_key(
        appointment_ids.unionByName(patient_appointments), ["appointment_id"]
    )
    lab_keys = aggregate_per_key(
        lab_ids.select(loose(LABS.key).alias("_lab")), ["_lab"]
    )

    def get_matching_keys(
        table: Table, *key_dfs: DataFrame, or_condition: Column | bool = False
    ) -> DataFrame:
        df = db[table.name]
        df = df.withColumn("_lab", loose(LABS.key)) if table == LABS else df
        keys_by_flag = {
            f"_listed_{i}": keys for i, keys in enumerate((patient_ids, *key_dfs))
        }
        for flag, keys in keys_by_flag.items():
            df = with_match(df, flag, keys)
        return df.filter(any_of(map(col, keys_by_flag)) | or_condition).select(
            table.key
        )

    return {
        PATIENTS.name: patient_ids,
        APPOINTMENTS.name: appointment_keys,
        BILLING.name: get_matching_keys(BILLING, appointment_keys),
        NOTES.name: get_matching_keys(
            NOTES, or_condition=col(NOTES.key).ilike(note_pattern)
        ),
        LABS.name: get_matching_keys(LABS, lab_keys),
    }


def purge_without_cascade(
    db: Database, log: DataFrame, note_pattern: str = TEMPORARY_NOTE_PATTERN
) -> Changes:
    """Delete the temporary records in the log's `purge` statements (see `get_purge_keys`)."""
    purges = pin_as_table(
        add_reject_reason(statements(log, "purge", (PATIENTS, APPOINTMENTS, LABS)))
    )
    keyed_purges = purges.withColumn(LABS.key, col("text_key"))
    key_dfs = (
        aggregate_per_key(keyed_purges.filter(targets_table(t)), [t.key])
        for t in (PATIENTS, APPOINTMENTS, LABS)
    )
    purge_keys = get_purge_keys(db, *key_dfs, note_pattern)
    materialised_keys = map_concurrently(db.spark, pin_as_table, purge_keys.values())
    return Changes(purges, merged=dict(zip(purge_keys, map(Merge, materialised_keys))))
