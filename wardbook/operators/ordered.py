"""Skew-tolerant running aggregates over ordered groups of any size.

A window function sends a whole group to one task, so group sizes are counted first. Groups that fit
in a task use a regular window. Skewed groups are range-partitioned into slices; each slice runs its
own window and combines it with the aggregate of the preceding slices (the carry). Ranking, lag and
as-of joins all build on this.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardbook.operators.joins import semi_join, union_by_name, anti_join
from wardbook.session import get_max_group_rows
from wardbook.sources.scratch import materialise, pin_as_table

_SLICE, _PLACE = "_slice", "_place"


@dataclass(frozen=True)
class SkewedGroups:
    """The keys of groups too large for one task, and the number of slices to split them into."""

    keys: DataFrame
    slices: int


def find_skewed_groups(keys_df: DataFrame) -> SkewedGroups | None:
    """Return the oversized groups in a DataFrame of only key columns, or `None` if there are none.

    `keys_df` need not come from the DataFrame that is sorted later. Any cheap proxy with the same
    skewed keys works, such as a key column before the joins.
    """
    max_group_rows = get_max_group_rows(keys_df.sparkSession)
    skewed_counts = (
        keys_df.groupBy(keys_df.columns).count().filter(col("count") > max_group_rows)
    )
    num_skewed_rows = skewed_counts.agg(F.sum("count")).first()[0]
    if num_skewed_rows is None:
        return None
    return SkewedGroups(
        pin_as_table(skewed_counts.drop("count")),
        math.ceil(num_skewed_rows / max_group_rows),
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows that can be merged from per-slice partial aggregates.

    Attributes:
        value: The input expression, evaluated for each row.
        over_window: The window function applied to values or to per-slice partial aggregates.
        over_slice: The aggregate function applied to a slice's values.
        combine: Merges an earlier and a later partial aggregate, either of which may be null.
    """

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def count_before(condition: Column | bool = True) -> RunningAggregate:
    """Count the preceding rows that satisfy `condition`."""
    return sum_before(lit(condition).cast("long"))


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, defaulting to 0."""
    return RunningAggregate(
        value,
        F.sum,
        F.sum,
        lambda earlier, later: zeroifnull(earlier) + zeroifnull(later),
    )


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null `value` among the preceding rows."""
    return RunningAggregate(
        value,
        lambda value: last(value, ignorenulls=True),
        lambda value: max_by(value, when(value.isNotNull(), col(_PLACE))),
        lambda earlier, later: coalesce(later, earlier),
    )


def min_before(value: Column) -> RunningAggregate:
    """Take the minimum `value` among the preceding rows."""
    return RunningAggregate(value, F.min, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: list[str],
    order_cols: list[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    hot: SkewedGroups | None,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows in each row's group.

    `keys` must not be null. `hot` is the result of `find_skewed_groups` on `keys` or a subset.
    Rows that tie on `order_cols` are ordered arbitrarily and may fall into different slices.
    """
    if hot is None:
        return _with_window_aggregates(
            df, _preceding_rows_window(keys, order_cols), aggregates, carry=None
        )
    # Materialise the input: the skewed branch, non-skewed branch and range sampling all read it.
    df = materialise(df)
    non_skewed = with_running_aggregates(
        anti_join(df, hot.keys), keys, order_cols, aggregates, hot=None
    )
    sliced = materialise(
        semi_join(df, hot.keys)
        .repartitionByRange(hot.slices, *keys, *order_cols, xxhash64(*df.columns))
        .sortWithinPartitions(*keys, *order_cols)
        .withColumns(
            {_SLICE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
        )
    )
    # Only a slice's first group can start earlier, so at most one carry per slice is broadcast.
    with_carry = sliced.join(
        broadcast(_aggregate_preceding_slices(sliced, keys, aggregates)),
        [*keys, _SLICE],
        "left",
    )
    with_carry = with_carry.repartitionById(hot.slices, col(_SLICE))
    skewed = _with_window_aggregates(
        with_carry,
        _preceding_rows_window([*keys, _SLICE], [_PLACE]),
        aggregates,
        col("_carry"),
    )
    return non_skewed.unionByName(skewed.select(non_skewed.columns))


def _with_window_aggregates(
    df: DataFrame,
    window: WindowSpec,
    aggregates: Mapping[str, RunningAggregate],
    carry: Column | None,
) -> DataFrame:
    columns = {}
    for name, agg in aggregates.items():
        carry_value = lit(None) if carry is None else carry[name]
        window_value = agg.over_window(agg.value).over(window)
        columns[name] = agg.combine(carry_value, window_value)
    return df.withColumns(columns)


def _preceding_rows_window(
    keys: list[str], order_cols: list[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding_slices(
    sliced: DataFrame, keys: list[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Aggregate the preceding slices for each slice of a group except its first."""
    partials = sliced.groupBy(*keys, _SLICE).agg(
        *(agg.over_slice(agg.value).alias(name) for name, agg in aggregates.items())
    )
    window = _preceding_rows_window(keys, [_SLICE])
    carry_cols = (
        agg.over_window(col(name)).over(window).alias(name)
        for name, agg in aggregates.items()
    )
    has_preceding_slice = (count("*").over(window) > 0).alias("_continues")
    carries = partials.select(
        *keys, _SLICE, struct(*carry_cols).alias("_carry"), has_preceding_slice
    )
    return carries.filter("_continues").drop("_continues")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_time_col: str,
    hot: SkewedGroups | None,
    *,
    forward: bool = False,
    tie_break: str | None = None,
) -> DataFrame:
    """Join each left row to the nearest right row with the same key, or to nulls if there is none.

    The match is the latest right row at or before the left row's time or, with `forward`, the
    earliest one strictly after it. Ties on time go to the smallest `tie_break`. The two sides are
    unioned and sorted per key, which avoids a many-to-many join.
    """
    right_struct = struct(*(column for column in right.columns if column != key))
    unioned = union_by_name(
        [
            left.withColumn("_time", col(left_time_col)),
            right.select(
                key, col(right_time_col).alias("_time"), right_struct.alias("_right")
            ),
        ]
    )
    is_left = isnull("_right")
    order_cols = [desc("_time"), is_left.desc()] if forward else ["_time", is_left]
    if tie_break:
        order_cols.append(desc(f"_right.{tie_break}"))
    matched = with_running_aggregates(
        unioned, [key], order_cols, {"_match": last_before(col("_right"))}, hot
    )
    return matched.filter(is_left).select(*left.columns, "_match.*")
