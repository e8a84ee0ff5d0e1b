"""Query wrappers for the loading, maintenance and publishing plans.

Each takes a SparkSession and a data directory, runs its plan in a new scratch directory, and
reports on the output read back from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, lit, zeroifnull

from wardbook.functions.documents import as_json
from wardbook.functions.generated import GENERATED_COLUMNS
from wardbook.operators.joins import union_by_name
from wardbook.operators.layout import layout_summary
from wardbook.plans import build, cycle, export, loading, upkeep, views
from wardbook.reports.patients import patient_profile
from wardbook.schema import (
    BUSINESS_TABLES,
    CALLS,
    CHANGE_LOG,
    COLLECTIONS,
    DEFAULT_AS_OF,
    DELIVERY,
    TABLES,
)
from wardbook.sources.database import REJECT_REASON, Database, outcome
from wardbook.sources.scratch import scratch_folder
from wardbook.sources.snapshots import Snapshot
from wardbook.sources.tables import read_table


def build_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the database and the twelve standard reports; return each report's control totals."""
    reports = build.build_and_report(spark, data_dir, scratch_folder(spark, "build"))
    return union_by_name(
        views.control_totals(reports.read(n), "report_name", n) for n in reports.tables
    )


def apply_feeds_and_report(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Apply all three feeds and write the reports; return control totals after each stage."""
    feeds = (
        read_table(spark, data_dir, feed) for feed in (DELIVERY, CALLS, CHANGE_LOG)
    )
    return cycle.apply_feeds_and_report(
        data_dir, *feeds, scratch_folder(spark, "cycle"), as_of
    )


def reload_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nine tables into a database directory; return control totals per column."""
    snapshot = loading.reload_database(
        spark, data_dir, scratch_folder(spark, "database")
    )
    return loading.reconcile(Database.from_snapshot(snapshot))


def add_generated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the collections' generated columns; return the stored values per document."""
    database = loading.trial_database(spark, data_dir, inspect=COLLECTIONS)
    snapshot = loading.add_generated_columns(spark, database)
    return union_by_name(
        snapshot.read(name).select(
            lit(name).alias("collection_name"),
            col(TABLES[name].key).alias("document_id"),
            *columns,
        )
        for name, columns in GENERATED_COLUMNS.items()
    )


def cluster_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster seven tables by their main access path; return row, key and file stats per table."""
    snapshot = loading.cluster_tables(spark, loading.trial_database(spark, data_dir))
    return union_by_name(
        layout_summary(snapshot.read(name), keys).select(
            lit(name).alias("table_name"), "*"
        )
        for name, keys in loading.ACCESS_PATHS.items()
    )


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and the five views with Spark SQL; return each view's control totals."""
    views.publish_views(Database.from_folder(spark, data_dir))
    return union_by_name(
        views.control_totals(spark.table(name), "view_name", name)
        for name in views.VIEWS
    )


def query_published_database(
    spark: SparkSession,
    data_dir: str,
    patient_id: int = 1,
    doctor_id: int = 5,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the five common SQL queries using only the published tables and views."""
    parameters = {"patient_id": patient_id, "doctor_id": doctor_id, "as_of": as_of}
    return views.run_sql(spark, data_dir, views.COMMON_QUERIES_SQL, **parameters)


def merge_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate patients; return record counts and billed totals per remaining patient."""
    database = loading.trial_database(spark, data_dir)
    upkeep.merge_duplicate_patients(spark, database)
    snapshot = Snapshot.latest(spark, database)
    merged_by_survivor = snapshot.read(upkeep.MERGED_PATIENTS).groupBy(
        col("survivor_id").alias("patient_id")
    )
    profiles = patient_profile(Database.from_snapshot(snapshot))
    return profiles.join(merged_by_survivor.count(), "patient_id", "left").select(
        "patient_id",
        zeroifnull("count").alias("records_merged"),
        "total_appointments",
        *(table.name for table in COLLECTIONS),
        "total_billed_eur",
    )


def revalidate_database(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Revalidate stored rows against all insert constraints; return counts by table and outcome."""
    db = Database.from_folder(spark, data_dir)
    snapshot = upkeep.revalidate(db, scratch_folder(spark, "database"), as_of)
    table_names = [table.name for table in BUSINESS_TABLES]
    outcomes = union_by_name(
        snapshot.read(output_table)
        .withColumn("table_name", lit(name))
        .drop(*TABLES[name].columns)
        for name in table_names
        for output_table in (name, upkeep.rejected_table_name(name))
    )
    return outcomes.groupBy("table_name", outcome("kept")).agg(
        count("*").alias("records")
    )


def close_stale_appointments(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Mark stale Scheduled appointments as No-show; return the matched rows as stored."""
    database = loading.trial_database(spark, data_dir)
    outcomes = upkeep.close_stale_appointments(spark, database, as_of).outcomes
    reject_reasons = outcomes.select("appointment_id", REJECT_REASON)
    return Database.open(spark, database)["appointments"].join(
        reject_reasons, "appointment_id"
    )


def standardise_lab_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise status spellings in lab documents; return the matched lab results as stored."""
    database = loading.trial_database(spark, data_dir)
    outcomes = upkeep.standardise_lab_statuses(spark, database, DEFAULT_AS_OF).outcomes
    labs = Database.open(spark, database)["lab_results"].select(
        "lab_id", "lab_status", "document"
    )
    return labs.join(outcomes.select("lab_id", REJECT_REASON), "lab_id")


def expire_cancelled_appointments(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Delete cancelled appointments over a year old; return each deleted row and the reason."""
    database = loading.trial_database(spark, data_dir)
    return upkeep.expire_cancelled_appointments(spark, database, as_of).details


def export_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a JSON record for each profile call; return the records and their summary fields."""
    db = Database.from_folder(spark, data_dir)
    calls = read_table(spark, data_dir, CALLS)
    return export.export_patient_records(
        db, calls, scratch_folder(spark, "export")
    ).select(
        "call_id",
        "patient_id",
        as_json("record").alias("record"),
        "record.profile.total_appointments",
        "record.profile.total_billed_eur",
        array_join("record.notes.note_id", ",").alias("note_ids"),
        array_join("record.labs.lab_id", ",").alias("lab_ids"),
    )
