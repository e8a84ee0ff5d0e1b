"""Shared streaming utilities: a file source and an idempotent `foreachBatch` sink."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardbook.operators.joins import pruned_semi_join, union_by_name
from wardbook.schema import Feed, Table
from wardbook.session import configure_session
from wardbook.sources.scratch import pin_as_table, short_lived_tables
from wardbook.sources.snapshots import Snapshot, Write

# State is unbounded without a watermark, so keep it on disk unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_BATCH_BYTES = 64 * 2**30


def read_stream(
    spark: SparkSession,
    folder: str,
    source: Table | Feed,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read `<folder>/<name>.parquet` as a stream using the declared schema."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch}
    rate_limit = (
        rate_limit if files_per_batch else {"maxBytesPerTrigger": _MAX_BATCH_BYTES}
    )
    # Use a glob so that the path can be either a single file or a folder.
    path = f"{folder}/{{{source.name}.parquet}}"
    return (
        configure_session(spark)
        .readStream.schema(source.schema)
        .options(**rate_limit)
        .parquet(path)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    target: str,
    job_name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `target`.

    `every` is the trigger interval, such as "1 minute". If it is `None`, the query processes all
    available data and stops.
    """
    for setting, value in _STATE_STORE_DEFAULTS.items():
        spark.conf.set(setting, spark.conf.get(setting, value))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{target}/_streams/{job_name}"
    )


def maintain_tables(
    stream_df: DataFrame,
    target: str,
    job_name: str,
    on_batch: Callable[[Snapshot, DataFrame], Mapping[str, Write]],
    initial_writes: Mapping[str, Write],
    every: str | None,
) -> StreamingQuery:
    """Update the tables under `target` by committing the writes `on_batch` returns for each batch.

    Missing tables are first created from `initial_writes`. The batch id is committed atomically
    with the writes, so a batch that Spark replays after a restart leaves the tables unchanged.
    """
    spark = stream_df.sparkSession
    snapshot = Snapshot.latest(spark, target)
    if missing_tables := {
        name: write for name, write in initial_writes.items() if name not in snapshot
    }:
        snapshot = snapshot.commit(missing_tables)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        snapshot = snapshot.refreshed()
        if batch_id > snapshot.marks.get(job_name, -1):
            with short_lived_tables(spark):
                # Materialise the batch: it is read repeatedly, and its session may have AQE off.
                materialised_df = pin_as_table(batch_df, spark)
                snapshot = snapshot.commit(
                    on_batch(snapshot, materialised_df), {job_name: batch_id}
                )
        else:
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return start(spark, writer, target, job_name, every)


def merge_partial_aggregates(
    table: DataFrame, partial_df: DataFrame, group_keys: list[str], *agg_exprs: Column
) -> DataFrame:
    """Combine a batch's partial aggregates with the matching rows of `table` using `agg_exprs`."""
    partial_df = pin_as_table(partial_df)
    combined_df = union_by_name(
        [pruned_semi_join(table, partial_df.select(group_keys)), partial_df]
    )
    return pin_as_table(combined_df.groupBy(group_keys).agg(*agg_exprs))
