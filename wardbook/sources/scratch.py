"""Intermediate results materialised in the checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.files import hadoop_path

_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, initialising it if it is not set."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="wardbook-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint so that multiple plans can reuse the result."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def pin_as_table(
    rows: DataFrame, spark: SparkSession | None = None, split_by: str | None = None
) -> DataFrame:
    """Like `materialise`, but write Parquet and read it in `spark` (default: the input's session).

    A checkpoint inherits its plan's size estimate, which every join inflates, whereas a table has
    accurate size statistics. That lets Spark broadcast a small set of keys instead of shuffling the
    large side of a join, and stops estimates from compounding in a loop. The table is partitioned
    by `split_by`, if given, so filters on that column benefit from partition pruning.
    """
    path = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path, partitionBy=split_by)
    _scoped_tables.get([]).append(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `pin_as_table` wrote inside the block.

    Without this, a long-running stream would leak scratch tables on every micro-batch.
    """
    table_paths: list[str] = []
    token = _scoped_tables.set(table_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table_path in table_paths:
            file_system, path = hadoop_path(spark, table_path)
            file_system.delete(path, True)
