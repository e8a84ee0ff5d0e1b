"""Model persistence. Use `Snapshot.latest` to load a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.snapshots import Replace, Snapshot


def save_model(spark: SparkSession, model_dir: str, **tables: DataFrame) -> Snapshot:
    """Write a model's tables to `model_dir`, atomically replacing any previous version."""
    writes = {name: Replace(df) for name, df in tables.items()}
    return Snapshot.latest(spark, model_dir).commit(writes)
