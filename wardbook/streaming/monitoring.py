"""Streaming metrics for the application's hourly call volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.dates import format_hour, utc_hour
from wardbook.operators.merge import Merge
from wardbook.sources.snapshots import CreateEmpty, Snapshot, Write
from wardbook.streaming.runner import maintain_tables

HOURLY_CALLS = "hourly_calls"


def track_hourly_calls(
    calls: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_calls`: distinct call and redelivery counts per UTC hour and procedure.

    Structured Streaming does not support exact distinct counts, so the stream is counted both
    before and after deduplication.
    """
    calls_df = calls.select(
        "call_id", "procedure_name", utc_hour("called_at").alias("hour")
    )
    deduplicated_df = calls_df.dropDuplicates(["call_id"]).withColumn(
        "original", lit(True)
    )
    counts_df = (
        deduplicated_df.unionByName(calls_df.withColumn("original", lit(False)))
        .groupBy("hour", "procedure_name")
        .agg(
            count_if("original").alias("calls"),
            count_if(~col("original")).alias("rows"),
        )
    )

    def on_batch(_: Snapshot, batch_df: DataFrame) -> dict[str, Write]:
        hourly_df = batch_df.select(
            format_hour(col("hour")).alias("hour_start"),
            "procedure_name",
            "calls",
            (col("rows") - col("calls")).alias("redeliveries"),
        )
        return {HOURLY_CALLS: Merge.of(hourly_df, "hour_start", "procedure_name")}

    create_table = CreateEmpty(
        "hour_start string, procedure_name string, calls bigint, redeliveries bigint"
    )
    return maintain_tables(
        counts_df, target, HOURLY_CALLS, on_batch, {HOURLY_CALLS: create_table}, every
    )
