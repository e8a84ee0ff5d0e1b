"""Global and per-group top-k selection, and consecutive row numbering."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from wardbook.sources.scratch import materialise

POSITION = "position"


def top_k(df: DataFrame, k: int, *order_cols: Column | str) -> DataFrame:
    """Return the top `k` rows with a leading `position` column. Each task emits at most `k`."""
    position = row_number().over(Window.orderBy(*order_cols)).alias(POSITION)
    return df.orderBy(*order_cols).limit(k).select(position, "*")


def top_k_per_key(
    df: DataFrame, keys: list[str], k: int, *order_cols: Column | str
) -> DataFrame:
    """Return the top `k` rows per key by `order_cols`, with their `position`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so a hot key shuffles at most `k` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(POSITION, position).filter(col(POSITION) <= k)


def limit_by_key(df: DataFrame, key: str, limit: int | None) -> DataFrame:
    """Deterministically select the `limit` rows with the smallest keys, or all rows if `None`."""
    return df if limit is None else df.orderBy(key).limit(limit)


def next_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum of `id_col` plus one, or 1 for an empty table."""
    return df.agg(coalesce(F.max(id_col), lit(0))).first()[0] + 1


def number_rows(
    df: DataFrame, output_col: str, order_col: str, condition: Column, start: int
) -> DataFrame:
    """Add `output_col`, numbering the rows that match `condition` from `start` by `order_col`.

    The rows are range-partitioned and materialised, so each number follows from the row's index in
    its partition and the row counts of the preceding partitions. Only one row per partition is
    collected. `order_col` must be unique among the matching rows. All other rows get null.
    """
    indexed = materialise(
        df.withColumn("_chosen", condition)
        .repartitionByRange(order_col)
        .sortWithinPartitions(desc("_chosen"), order_col)
        .withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    stats_df = (
        indexed.filter("_chosen").groupBy("_part").agg(F.min("_place"), count("*"))
    )
    partition_stats = sorted(stats_df.collect())
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    start_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=start
    )
    for (partition_id, min_row_id, _), start_number in zip(
        partition_stats, start_numbers
    ):
        offsets[partition_id] = start_number - min_row_id
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_part")
    numbered = indexed.withColumn(
        output_col, when(col("_chosen"), col("_place") + offset)
    )
    return numbered.drop("_chosen", "_part", "_place")
