"""Database maintenance: updates and deletes by predicate, deduplication and revalidation.

All of these operations are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, date_add, lit

from wardbook.functions.documents import json_set
from wardbook.functions.values import stored_value
from wardbook.schema import (
    APPOINTMENTS,
    BUSINESS_TABLES,
    CANCELLED,
    CATALOG,
    LAB_ABNORMAL,
    LAB_NORMAL,
    LAB_PENDING,
    LABS,
    NO_SHOW,
    SCHEDULED,
    Field,
    FieldKind,
)
from wardbook.sources.database import REJECT_REASON, Changes, Database, filter_rejected
from wardbook.sources.snapshots import Append, Replace, Snapshot
from wardbook.writes.commit import run_and_commit, commit
from wardbook.writes.deletes import delete_where
from wardbook.writes.duplicates import merge_patients
from wardbook.writes.inserts import append_rows, insert_in_dependency_order
from wardbook.writes.updates import update_where

MERGED_PATIENTS = "merged_patients"

_LAB_STATUS = Field(
    "status", FieldKind.ENUM, choices=(LAB_NORMAL, LAB_ABNORMAL, LAB_PENDING)
)


def close_stale_appointments(
    spark: SparkSession, database: str, as_of: dt.date, grace_days: int = 30
) -> Changes:
    """Mark appointments as No-show if still Scheduled more than `grace_days` after their date."""
    is_overdue = date_add("appointment_date", grace_days) < as_of
    is_stale = (col("status") == SCHEDULED) & is_overdue
    assignments = {"status": lit(NO_SHOW)}
    return run_and_commit(
        spark,
        database,
        lambda db: update_where(db, APPOINTMENTS.name, is_stale, assignments, as_of),
    )


def standardise_lab_statuses(
    spark: SparkSession, database: str, as_of: dt.date
) -> Changes:
    """Replace status variants in lab documents with their canonical spelling.

    The review queue matches statuses exactly, so it misses variants such as "PENDING REVIEW".
    """
    canonical_status = stored_value(_LAB_STATUS, col("lab_status"))
    needs_update = canonical_status != col("lab_status")
    status_patch = create_map(lit("status"), canonical_status.cast("variant"))
    assignments = {"document": json_set("document", status_patch)}
    return run_and_commit(
        spark,
        database,
        lambda db: update_where(db, LABS.name, needs_update, assignments, as_of),
    )


def expire_cancelled_appointments(
    spark: SparkSession, database: str, as_of: dt.date, keep_days: int = 365
) -> Changes:
    """Delete cancelled appointments older than `keep_days`, cascading to bills and documents."""
    is_past_retention = col("appointment_date") < as_of - dt.timedelta(days=keep_days)
    is_expired = (col("status") == CANCELLED) & is_past_retention
    return run_and_commit(
        spark, database, lambda db: delete_where(db, APPOINTMENTS.name, is_expired)
    )


def merge_duplicate_patients(
    spark: SparkSession, database: str, groups: DataFrame | None = None
) -> Changes:
    """Merge each group of duplicate patients into the record with the lowest id.

    Pass reviewed `groups` to override the default duplicate detection. Every removed record is
    archived in the `merged_patients` table with its `survivor_id`.
    """
    snapshot = Snapshot.latest(spark, database)
    changes = merge_patients(Database.from_snapshot(snapshot), groups)
    commit(snapshot, changes, {MERGED_PATIENTS: Append(changes.details)})
    return changes


def rejected_table_name(table: str) -> str:
    """Return the name of the table where `revalidate` quarantines rejected rows of `table`."""
    return f"{table}_refused"


def revalidate(db: Database, target: str, as_of: dt.date) -> Snapshot:
    """Build a database that satisfies all constraints by reinserting the rows of `db` in key order.

    Rejected rows, and rows that reference them, go to quarantine tables with their reject reason.
    """
    changes_by_table = insert_in_dependency_order(
        Database.from_frames(db.spark, {}),
        BUSINESS_TABLES,
        lambda target_db, t: append_rows(
            target_db, t.name, db[t.name].select(t.columns), t.key, as_of
        ),
    )
    writes = {CATALOG.name: Replace(db[CATALOG.name])}
    for table in BUSINESS_TABLES:
        changes = changes_by_table[table.name]
        rejected_rows = filter_rejected(changes.outcomes).select(
            *table.columns, REJECT_REASON
        )
        writes[table.name] = Replace(changes.inserted[table.name])
        writes[rejected_table_name(table.name)] = Replace(rejected_rows)
    return Snapshot.latest(db.spark, target).emptied().commit(writes)
