"""File layout in place of indexes: sorted files whose statistics enable data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    xxhash64,
)

from wardbook.session import get_max_group_rows


def sort_order(keys: Sequence[str], unique_col: str) -> list[str]:
    """Return `keys` followed by `unique_col`, which lets a hot key span several files."""
    return list(dict.fromkeys([*keys, unique_col]))


def cluster_by(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort `df` by `sort_cols`, or return it unchanged if there are none."""
    return (
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        if sort_cols
        else df
    )


def repartition_deterministically(df: DataFrame, *key_cols: str) -> DataFrame:
    """Partition and sort a materialised `df` so that its layout depends only on its unique key.

    MLlib samples and sums per partition, so this makes a model fit reproducible on any cluster.
    """
    num_partitions = df.count() // get_max_group_rows(df.sparkSession) + 1
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def layout_summary(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise a Parquet scan in one row: `records`, `distinct_keys`, `unsorted_rows`, `files`."""
    key_positions = scan_df.select(
        struct(*keys).alias("key"),
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("place"),
    )
    previous_key = lag("key").over(Window.partitionBy("file").orderBy("place"))
    return key_positions.withColumn("previous", previous_key).agg(
        count("*").alias("records"),
        count_distinct("key").alias("distinct_keys"),
        count_if(col("key") < col("previous")).alias("unsorted_rows"),
        lit(len(scan_df.inputFiles())).cast("long").alias("files"),
    )
