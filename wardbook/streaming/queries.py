"""Entry points that run the streaming jobs against a plain folder of Parquet tables.

Each function processes all available feed data into a new scratch location and returns the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardbook.plans.loading import trial_database
from wardbook.schema import APPOINTMENTS, CALLS, CHANGE_LOG, DELIVERY
from wardbook.sources.database import Database, outcome
from wardbook.sources.scratch import scratch_folder
from wardbook.sources.snapshots import Snapshot
from wardbook.streaming import appointments, intake, monitoring, transactions, visits
from wardbook.streaming.runner import read_stream


def stream_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking call that holds each requested free slot."""
    calls_df = read_stream(spark, data_dir, CALLS)
    target = scratch_folder(spark, "stream")
    db = Database.from_folder(spark, data_dir)
    appointments.track_slot_holders(calls_df, db, target).awaitTermination()
    return Snapshot.latest(spark, target).read(appointments.SLOT_HOLDERS)


def stream_department_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment and outcome counts per department and month."""
    appointments_df = read_stream(spark, data_dir, APPOINTMENTS)
    target = scratch_folder(spark, "stream")
    db = Database.from_folder(spark, data_dir)
    appointments.track_department_trend(appointments_df, db, target).awaitTermination()
    return Snapshot.latest(spark, target).read(appointments.DEPARTMENT_TREND)


def stream_billing_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed visit completions and return all bills, each with its latest call."""
    database = trial_database(spark, data_dir)
    visits.merge_completions(
        read_stream(spark, data_dir, CALLS), database
    ).awaitTermination()
    bills_df = visits.bills_with_last_call(Snapshot.latest(spark, database))
    return bills_df.select("appointment_id", *bills_df.drop("appointment_id").columns)


def stream_lab_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labs that are abnormal or pending after all streamed saves and corrections."""
    calls_df = read_stream(spark, data_dir, CALLS)
    target = scratch_folder(spark, "stream")
    db = Database.from_folder(spark, data_dir)
    visits.track_lab_reviews(calls_df, db, target).awaitTermination()
    return Snapshot.latest(spark, target).read(visits.REVIEW_QUEUE).drop("lab_key")


def stream_visits_missing_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits with no note call within a day of completion."""
    calls_df = read_stream(spark, data_dir, CALLS)
    target = scratch_folder(spark, "stream")
    visits.track_missing_notes(calls_df, target).awaitTermination()
    return Snapshot.latest(spark, target).read(visits.NOTE_ALERTS)


def stream_hourly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct call and redelivery counts per procedure and hour."""
    calls_df = read_stream(spark, data_dir, CALLS)
    target = scratch_folder(spark, "stream")
    monitoring.track_hourly_calls(calls_df, target).awaitTermination()
    return Snapshot.latest(spark, target).read(monitoring.HOURLY_CALLS)


def stream_committed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's state and its counts of logged, undone and released changes."""
    log_df = read_stream(spark, data_dir, CHANGE_LOG)
    target = scratch_folder(spark, "stream")
    transactions.release_committed_changes(log_df, target).awaitTermination()
    return Snapshot.latest(spark, target).read(transactions.TRANSACTIONS)


def stream_document_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of routed document lines by collection and outcome."""
    delivery_df = read_stream(spark, data_dir, DELIVERY)
    target = scratch_folder(spark, "stream")
    intake.route_documents(delivery_df, target).awaitTermination()
    return (
        intake.read_routed_documents(spark, target)
        .groupBy("table_name", outcome("accepted"))
        .agg(
            count("*").alias("lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )
