"""Trial runs of the write workflows, each taking a SparkSession and a data directory.

Each applies the directory's feed to a new scratch database through the same entry point as a real
run, and returns the outcomes or the resulting stored table. The data directory is never modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    try_add,
    when,
    zeroifnull,
)

from wardbook.functions.documents import BODY, json_text
from wardbook.functions.generated import HEART_RATE_PATH
from wardbook.operators.joins import union_by_name, with_match
from wardbook.operators.merge import LAST_REQUEST
from wardbook.plans import feeds
from wardbook.plans.loading import trial_database
from wardbook.reports.inventory import count_rows
from wardbook.reports.notes import note_details
from wardbook.rules import NOT_FOUND
from wardbook.schema import (
    APPOINTMENTS,
    BILLING,
    CALLS,
    CATALOG,
    CHANGE_LOG,
    COLLECTIONS,
    DEFAULT_AS_OF,
    DELIVERY,
    DEPARTMENTS,
    LABS,
    NOTES,
    PATIENTS,
    Feed,
    Table,
    get_child_tables,
)
from wardbook.sources.database import (
    ASSIGNED_ID,
    REJECT_REASON,
    Changes,
    Database,
    outcome,
)
from wardbook.sources.tables import read_table
from wardbook.writes import transactions
from wardbook.writes.screening import STORED
from wardbook.writes.statements import target_id
from wardbook.writes.visits import VISIT


def _run_trial(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    plan: Callable[..., Changes],
    *arguments: object,
) -> tuple[Changes, Database]:
    """Run `plan` on a scratch database; return its changes and the resulting database."""
    database = trial_database(spark, data_dir)
    changes = plan(read_table(spark, data_dir, feed), database, *arguments)
    return changes, Database.open(spark, database)


def _if_accepted(struct_col: str, *columns: str) -> list[Column]:
    return [
        when(isnull(REJECT_REASON), col(struct_col)[name]).alias(name)
        for name in columns
    ]


def _last_request(changes: Changes, table: Table, name: str) -> DataFrame:
    return changes.details.select(table.key, col(LAST_REQUEST).alias(name))


def insert_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each department insert. Both id and name must be unique."""
    changes, _ = _run_trial(
        spark, data_dir, DELIVERY, feeds.insert_lines, "departments", DEFAULT_AS_OF
    )
    stored_cols = _if_accepted(STORED, "department_name")
    return changes.outcomes.select(
        "line_id", "department_id", outcome("inserted"), *stored_cols
    )


def insert_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each doctor insert, with the stored years of experience."""
    changes, _ = _run_trial(
        spark, data_dir, DELIVERY, feeds.insert_lines, "doctors", DEFAULT_AS_OF
    )
    stored_cols = _if_accepted(STORED, "years_experience")
    return changes.outcomes.select(
        "line_id", "doctor_id", outcome("inserted"), *stored_cols
    )


def insert_patients(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the outcome of each patient insert, with the stored birth date and gender."""
    changes, _ = _run_trial(
        spark, data_dir, DELIVERY, feeds.insert_lines, "patients", as_of
    )
    stored_cols = _if_accepted(STORED, "date_of_birth", "gender")
    return changes.outcomes.select(
        "line_id", "patient_id", outcome("inserted"), *stored_cols
    )


def insert_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each appointment insert, with the stored date, time and status."""
    table = APPOINTMENTS.name
    changes, _ = _run_trial(
        spark, data_dir, DELIVERY, feeds.insert_lines, table, DEFAULT_AS_OF
    )
    stored_cols = _if_accepted(STORED, "appointment_date", "appointment_time", "status")
    return changes.outcomes.select(
        "line_id", "appointment_id", outcome("inserted"), *stored_cols
    )


def insert_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each bill insert, with the assigned id and stored values."""
    changes, _ = _run_trial(
        spark, data_dir, DELIVERY, feeds.insert_lines, "billing", DEFAULT_AS_OF
    )
    stored_cols = _if_accepted(STORED, "amount_eur", "payment_method", "payment_status")
    bill_id = col(ASSIGNED_ID).alias("bill_id")
    return changes.outcomes.select(
        "line_id", outcome("inserted"), bill_id, *stored_cols
    )


def insert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each clinical note, treatment record and lab result insert."""
    changes, _ = _run_trial(
        spark, data_dir, DELIVERY, feeds.insert_documents, DEFAULT_AS_OF
    )
    return changes.outcomes.select(
        "line_id", "table_name", "text_key", outcome("inserted")
    )


def load_incoming_batch(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Load the full delivery, parent tables first; return whether each record was inserted."""
    changes, _ = _run_trial(spark, data_dir, DELIVERY, feeds.load_incoming_batch, as_of)
    is_inserted = isnull(REJECT_REASON).alias("inserted")
    return changes.outcomes.select("line_id", "table_name", is_inserted, REJECT_REASON)


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after the upsert, with the last delivery line applied to each entry."""
    changes, updated_db = _run_trial(spark, data_dir, DELIVERY, feeds.upsert_catalog)
    last_lines = _last_request(changes, CATALOG, "last_line_id")
    return updated_db[CATALOG.name].join(last_lines, CATALOG.key, "left")


def _booking_outcomes(changes: Changes) -> DataFrame:
    appointment_id = col(ASSIGNED_ID).alias("appointment_id")
    return changes.outcomes.select("call_id", outcome("accepted"), appointment_id)


def book_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and assigned appointment id of each booking call."""
    changes, _ = _run_trial(spark, data_dir, CALLS, feeds.book_appointments)
    return _booking_outcomes(changes)


def register_and_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and assigned appointment id of each registration call."""
    changes, _ = _run_trial(spark, data_dir, CALLS, feeds.register_and_book)
    return _booking_outcomes(changes)


def complete_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bills after the completion calls, each with its appointment status."""
    _, updated_db = _run_trial(spark, data_dir, CALLS, feeds.complete_visits)
    status = col("status").alias("appointment_status")
    statuses = updated_db[APPOINTMENTS.name].select("appointment_id", status)
    bills = updated_db[BILLING.name].join(statuses, "appointment_id", "left")
    return bills.select(*BILLING.columns, "appointment_status")


def save_clinical_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all notes after the note calls, with their main fields and last applied call."""
    changes, updated_db = _run_trial(spark, data_dir, CALLS, feeds.save_clinical_notes)
    paths = ("subjective", HEART_RATE_PATH, "follow_up_required", "follow_up_weeks")
    extracted_cols = (
        json_text(BODY, path).alias(path.rpartition(".")[2]) for path in paths
    )
    notes = updated_db.documents(NOTES.name).select(*NOTES.columns, *extracted_cols)
    return notes.join(_last_request(changes, NOTES, "last_call_id"), NOTES.key, "left")


def save_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lab results after the lab calls.

    `owner_mismatch` is true if the last call referenced a different appointment than the stored one.
    """
    changes, updated_db = _run_trial(spark, data_dir, CALLS, feeds.save_lab_results)
    call_appointments = changes.outcomes.select(
        col("call_id").alias("last_call_id"), col("appointment_id").alias("meant")
    )
    last_calls = _last_request(changes, LABS, "last_call_id").join(
        call_appointments, "last_call_id"
    )
    is_mismatch = (col("meant") != col("appointment_id")).eqNullSafe(True)
    labs = updated_db[LABS.name].join(last_calls, LABS.key, "left")
    return labs.withColumn("owner_mismatch", is_mismatch).drop("meant")


def replay_visit_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all write calls in order; return each call's outcome and appointment."""
    changes, _ = _run_trial(spark, data_dir, CALLS, feeds.replay_visit_calls)
    id_cols = _if_accepted(VISIT, "appointment_id", "patient_id")
    return changes.outcomes.select(
        "call_id", "procedure_name", outcome("accepted"), *id_cols
    )


def update_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's updatable columns and update count after the logged updates."""
    changes, updated_db = _run_trial(spark, data_dir, CHANGE_LOG, feeds.update_patients)
    return (
        updated_db[PATIENTS.name]
        .select("patient_id", "phone", "address", "insurance_provider", "date_of_birth")
        .join(changes.details, "patient_id", "left")
        .fillna(0, ["updates_applied"])
    )


def patch_clinical_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notes modified by the logged patches, as stored."""
    changes, updated_db = _run_trial(
        spark, data_dir, CHANGE_LOG, feeds.patch_clinical_notes
    )
    patch_counts = changes.details.select("note_id", "patches_applied")
    return patch_counts.join(note_details(updated_db, patch_counts), "note_id")


def delete_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged document delete's row count and its collection's remaining row count."""
    changes, updated_db = _run_trial(
        spark, data_dir, CHANGE_LOG, feeds.delete_documents
    )
    row_counts = broadcast(count_rows(updated_db, COLLECTIONS))
    return changes.outcomes.join(row_counts, "table_name").select(
        "change_id",
        "table_name",
        "text_key",
        "rows_deleted",
        col("records").alias("rows_left"),
    )


def delete_with_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row removed by the logged patient and appointment deletes, with the reason."""
    changes, _ = _run_trial(spark, data_dir, CHANGE_LOG, feeds.delete_with_cascade)
    return changes.details


def delete_with_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each logged doctor and department delete."""
    changes, _ = _run_trial(spark, data_dir, CHANGE_LOG, feeds.delete_with_restrict)
    return changes.outcomes.select(
        "change_id", "table_name", "row_id", "outcome", "referring_rows"
    )


def purge_without_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deleted, remaining and orphaned row counts per table after the logged purge."""
    _, updated_db = _run_trial(spark, data_dir, CHANGE_LOG, feeds.purge_without_cascade)
    tables = (PATIENTS, *get_child_tables(PATIENTS))
    is_orphaned = col("orphaned")

    def select_foreign_keys(table: Table, *parents: Table) -> DataFrame:
        literal_cols = lit(table.name).alias("table_name"), lit(False).alias("orphaned")
        return updated_db[table.name].select(
            *literal_cols, *(parent.key for parent in parents)
        )

    def flag_orphans(df: DataFrame, parent: Table) -> DataFrame:
        df = with_match(df, "_found", updated_db[parent.name].select(parent.key))
        is_parent_missing = isnotnull(parent.key) & ~col("_found")
        return df.withColumn("orphaned", is_orphaned | is_parent_missing).drop(
            "_found", parent.key
        )

    # Rows with the same join key, including null, are shuffled to one task, and rows this narrow
    # compress too well for Spark to split the skewed partition. To avoid skew, join only the tables
    # that reference appointments to them, and pre-aggregate by patient before joining to patients.
    child_rows = union_by_name(
        select_foreign_keys(table, PATIENTS, APPOINTMENTS)
        for table in get_child_tables(APPOINTMENTS)
    )
    child_rows = flag_orphans(child_rows, APPOINTMENTS)
    all_rows = union_by_name(
        [
            select_foreign_keys(PATIENTS),
            select_foreign_keys(APPOINTMENTS, PATIENTS),
            child_rows,
        ]
    )
    counts_by_patient = flag_orphans(
        all_rows.groupBy(all_rows.columns).count(), PATIENTS
    )
    counts_after = counts_by_patient.groupBy("table_name").agg(
        F.sum("count").alias("rows_left"),
        F.sum(when(is_orphaned, col("count"))).alias("orphans_left"),
    )
    rows_removed = (col("records") - col("rows_left")).alias("rows_removed")
    counts_before = count_rows(Database.from_folder(spark, data_dir), tables)
    counts = counts_before.join(counts_after, "table_name", "left").fillna(0)
    return counts.select("table_name", rows_removed, "rows_left", "orphans_left")


def change_keys_with_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every primary or foreign key value modified by the logged key changes."""
    changes, _ = _run_trial(spark, data_dir, CHANGE_LOG, feeds.change_keys_with_cascade)
    return changes.details


def change_department_keys(
    spark: SparkSession, data_dir: str, step: int = 100
) -> DataFrame:
    """Increment department keys by `step` in ascending order; return outcomes and doctor counts."""
    database = trial_database(spark, data_dir)
    key = col(DEPARTMENTS.key)
    key_mapping = read_table(spark, data_dir, DEPARTMENTS).select(
        key.alias("move_id"),
        key.alias("old_id"),
        try_add(key, lit(step)).alias("new_id"),
    )
    is_accepted = isnull(REJECT_REASON)
    outcomes = feeds.change_department_keys(key_mapping, database).outcomes.select(
        col("old_id").alias("old_department_id"),
        when(is_accepted, col("new_id"))
        .otherwise(col("old_id"))
        .alias(DEPARTMENTS.key),
        when(is_accepted, "moved").otherwise("refused").alias("outcome"),
    )
    updated_db = Database.open(spark, database)
    doctor_stats = (
        updated_db["doctors"]
        .groupBy(key)
        .agg(count("*").alias("doctors"), F.min("doctor_id").alias("first_doctor_id"))
    )
    departments = outcomes.join(updated_db[DEPARTMENTS.name], DEPARTMENTS.key)
    return departments.join(doctor_stats, DEPARTMENTS.key, "left").select(
        "old_department_id",
        key,
        "department_name",
        "outcome",
        zeroifnull("doctors").alias("doctors"),
        "first_doctor_id",
    )


def replay_maintenance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged updates, patches, deletes and key changes in order; return each outcome."""
    changes, _ = _run_trial(spark, data_dir, CHANGE_LOG, feeds.replay_maintenance_log)
    rejected_label = when(col(REJECT_REASON) != NOT_FOUND, "refused")
    outcome = coalesce(rejected_label, REJECT_REASON, lit("applied")).alias("outcome")
    return changes.outcomes.select(
        "change_id", "op", "table_name", outcome, "rows_affected"
    )


def commit_patients_and_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each committed change to a patient or an appointment."""
    changes, _ = _run_trial(
        spark, data_dir, CHANGE_LOG, feeds.commit_patients_and_appointments
    )
    row_id = target_id((PATIENTS, APPOINTMENTS)).alias("row_id")
    return changes.outcomes.select(
        "change_id", "txn_id", "table_name", row_id, outcome("applied")
    )


def resolve_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged changes that remain after resolving commits, rollbacks and savepoints."""
    log = read_table(spark, data_dir, CHANGE_LOG)
    return transactions.resolve_transactions(log).drop("doctor_id")


def apply_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all appointments after the committed transactions, each with its last change id."""
    changes, updated_db = _run_trial(
        spark, data_dir, CHANGE_LOG, feeds.apply_transactions
    )
    last_changes = changes.details.select(
        "appointment_id", col("change_id").alias("last_change_id")
    )
    return updated_db[APPOINTMENTS.name].join(last_changes, "appointment_id", "left")
