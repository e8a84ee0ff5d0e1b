"""Streaming jobs that track appointment slot holders and monthly department trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from wardbook import rules
from wardbook.functions.dates import format_month, month_start
from wardbook.operators.joins import union_by_name
from wardbook.operators.merge import Merge
from wardbook.reports.visits import outcome_counts
from wardbook.sources.database import Database
from wardbook.sources.snapshots import CreateEmpty, Replace, Snapshot, Write
from wardbook.streaming.runner import merge_partial_aggregates, maintain_tables
from wardbook.writes.bookings import BOOK, get_eligible_bookings

SLOT_HOLDERS = "slot_holders"
DEPARTMENT_TREND = "department_trend"


def track_slot_holders(
    calls: DataFrame, db: Database, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `slot_holders`: the valid booking call with the lowest id for each free slot.

    A late-arriving call with a lower id replaces the holder. `calls_refused` counts the other
    valid calls for the slot.
    """
    create_table = CreateEmpty(
        "doctor_id bigint, appointment_date date, appointment_time string, "
        "call_id bigint, patient_id bigint, reason string, calls_refused bigint"
    )
    agg_exprs = (
        F.min("call_id").alias("call_id"),
        *(min_by(name, "call_id").alias(name) for name in ("patient_id", "reason")),
        (F.sum(col("calls_refused") + 1) - 1).alias("calls_refused"),
    )

    def on_batch(snapshot: Snapshot, batch_df: DataFrame) -> dict[str, Write]:
        eligible_df = get_eligible_bookings(db, batch_df).select(
            "doctor_id", "booking.*", "call_id", "patient_id"
        )
        partial_df = (
            eligible_df.withColumn("calls_refused", lit(0))
            .groupBy(rules.SLOT_COLUMNS)
            .agg(*agg_exprs)
        )
        holders_df = merge_partial_aggregates(
            snapshot.read(SLOT_HOLDERS), partial_df, rules.SLOT_COLUMNS, *agg_exprs
        )
        return {SLOT_HOLDERS: Merge.of(holders_df, *rules.SLOT_COLUMNS)}

    bookings_df = (
        calls.filter(col("procedure_name") == BOOK)
        .select("call_id", "patient_id", "doctor_id", "booking")
        .dropDuplicates(["call_id"])
    )
    return maintain_tables(
        bookings_df, target, SLOT_HOLDERS, on_batch, {SLOT_HOLDERS: create_table}, every
    )


def track_department_trend(
    appointments: DataFrame, db: Database, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `department_trend`: appointment and outcome counts per department and month.

    Each batch is pre-aggregated by doctor and month so that hot keys do not skew the doctors join.
    The table has only one row per department and month, so it is overwritten in full.
    """
    group_keys = ["department_id", "appointment_month"]
    count_columns = ("appointments", "completed", "cancelled", "no_show")
    create_table = CreateEmpty(
        "department_id bigint, appointment_month string, "
        + ", ".join(f"{name} bigint" for name in count_columns)
    )

    def on_batch(snapshot: Snapshot, batch_df: DataFrame) -> dict[str, Write]:
        partial_df = (
            batch_df.groupBy(
                "doctor_id", month_start("appointment_date").alias("month")
            )
            .agg(*outcome_counts())
            .join(db["doctors"], "doctor_id")
            .select(
                "department_id",
                format_month("month").alias("appointment_month"),
                *count_columns,
            )
        )
        combined_df = union_by_name([snapshot.read(DEPARTMENT_TREND), partial_df])
        totals_df = combined_df.groupBy(group_keys).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        return {DEPARTMENT_TREND: Replace(totals_df)}

    initial_writes = {DEPARTMENT_TREND: create_table}
    return maintain_tables(
        appointments, target, DEPARTMENT_TREND, on_batch, initial_writes, every
    )
