"""Join and union helpers whose plans let adaptive query execution (AQE) split skewed partitions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct


def aggregate_per_key(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Return one row per key with its `aggregates`, suitable for joining back to skewed data.

    Spark splits a skewed join only if both inputs come directly from a shuffle, and an aggregate
    on the join key would be joined without one. Grouping by a struct of the keys hides that
    partitioning, so the aggregated side is shuffled again and a hot key can be split across tasks.
    """
    key_struct = struct(*keys).alias("_key")
    aggregated = (
        df.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else df.select(key_struct).distinct()
    )
    return aggregated.select("_key.*", *aggregated.columns[1:])


def with_match(
    df: DataFrame, flag_col: str, keys_df: DataFrame, *values: Column
) -> DataFrame:
    """Add the boolean column `flag_col`: whether a row's `values` match a row of `keys_df`.

    `values` defaults to the columns with the same names as those of `keys_df`. Nulls never match.
    `keys_df` must not contain duplicates (see `aggregate_per_key`).
    """
    aliases = [f"_wanted_{i}" for i in range(len(keys_df.columns))]
    join_conditions = [
        value == col(alias)
        for value, alias in zip(values or map(col, keys_df.columns), aliases)
    ]
    joined = df.join(keys_df.toDF(*aliases), join_conditions, "left")
    return joined.withColumn(flag_col, isnotnull(aliases[0])).drop(*aliases)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df` on all of its columns."""
    return df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)


def key_range_predicate(keys_df: DataFrame) -> Column:
    """Build an inclusive min/max range predicate from the first column of `keys_df`.

    The bounds are pushed down to the Parquet scan, which skips files and pages by their statistics.
    """
    key_col = keys_df.columns[0]
    min_key, max_key = (
        keys_df.agg(agg_fn(key_col)).scalar() for agg_fn in (F.min, F.max)
    )
    return (col(key_col) >= min_key) & (col(key_col) <= max_key)


def pruned_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply `semi_join` after pruning `df` to the key range of `keys_df`.

    Intended for a materialised `keys_df` that tends to cover a narrow range of a large table.
    """
    return semi_join(df.filter(key_range_predicate(keys_df)), keys_df)


def anti_join(df: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in any of `key_dfs`, each joined on its own columns."""
    unmatched = reduce(
        lambda acc, keys_df: acc.join(keys_df, keys_df.columns, "left_anti"),
        key_dfs,
        df,
    )
    return unmatched.select(df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
