"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit: a few hundred identical baskets of forty items would produce
2^40 itemsets. This module instead extends only frequent itemsets, one item at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_size,
    col,
    collect_list,
    explode,
    posexplode,
    sort_array,
)

from wardbook.operators.joins import aggregate_per_key, union_by_name
from wardbook.sources.scratch import pin_as_table


def frequent_itemsets(baskets: DataFrame, min_support: int, max_size: int) -> DataFrame:
    """Return itemsets of up to `max_size` items with total basket weight at least `min_support`.

    Both the input and the result have the columns `items` (an array of distinct items) and
    `weight`. The result's arrays are sorted.

    Each intermediate row holds a frequent `prefix` and the remaining items of one basket. Before
    the row is exploded, these are pruned to the items that keep the prefix frequent, so infrequent
    combinations are never generated. The number of such items is at most the total weight of all
    items divided by `min_support`, which does not grow with the data when `min_support` is a fixed
    fraction of it.
    """
    candidates = baskets.select(
        F.slice("items", 1, 0).alias("prefix"), "items", "weight"
    )
    extended_prefix = array_append("prefix", col("item"))
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        frequent = pin_as_table(
            candidates.select("prefix", explode("items").alias("item"), "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("weight"))
            .filter(col("weight") >= min_support)
        )
        itemsets_by_size.append(
            frequent.select(extended_prefix.alias("items"), "weight")
        )
        if size == max_size or frequent.isEmpty():
            break
        extensions = aggregate_per_key(
            frequent, ["prefix"], collect_list("item").alias("extensions")
        )
        suffix = F.slice("items", col("place") + 2, array_size("items"))
        candidates = (
            candidates.join(extensions, "prefix")
            .withColumn("items", sort_array(array_intersect("items", "extensions")))
            .select(
                "prefix", "items", "weight", posexplode("items").alias("place", "item")
            )
            .filter(col("place") + 1 < array_size("items"))
            .select(extended_prefix.alias("prefix"), suffix.alias("items"), "weight")
        )
    return union_by_name(itemsets_by_size)
