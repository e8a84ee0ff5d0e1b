"""Shared vector search helpers: input filtering, matrix conversion, bounded tiling and ranking."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    forall,
    isnotnull,
    lit,
    size,
    xxhash64,
)

from wardbook.llm.frames import explode_buckets, hash_bucket
from wardbook.operators.joins import semi_join, aggregate_per_key, anti_join
from wardbook.operators.ranking import top_k_per_key
from wardbook.sources.scratch import pin_as_table

_BLOCK_ROWS = 1024


def filter_finite_vectors(rows: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` where both are non-null and every component is finite."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_rows = rows.filter(isnotnull("vec_id") & is_finite)
    return valid_rows.select(col("vec_id").cast("long"), "embedding")


def cap_duplicate_vectors(rows: DataFrame, k: int, crowd: int) -> DataFrame:
    """Keep only the k + 1 smallest ids of any vector that occurs in more than `crowd` rows.

    Identical vectors tie, ties are broken by the smaller id and a query excludes only its own id.
    The top `k` results are therefore unchanged, and a hot vector costs no more than a normal bucket.
    """
    hashed = rows.withColumn("copy_of", xxhash64("embedding"))
    hot_keys = (
        hashed.groupBy("copy_of").count().filter(col("count") > crowd).select("copy_of")
    )
    if (hot_keys := pin_as_table(hot_keys)).isEmpty():
        return rows
    capped_rows = top_k_per_key(
        semi_join(hashed, hot_keys).distinct(), ["embedding"], k + 1, "vec_id"
    )
    uncapped_rows = anti_join(hashed, hot_keys).select(rows.columns)
    return uncapped_rows.union(pin_as_table(capped_rows.select(rows.columns)))


def get_count_and_dimension(*tables: DataFrame) -> tuple[int, int]:
    """Return the first table's row count and the maximum dimension of any vector (at least 1)."""
    stats = [df.agg(count("*"), F.max(size("embedding"))).first() for df in tables]
    return stats[0][0], max(dim or 1 for _, dim in stats)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = float
) -> np.ndarray:
    """Convert an Arrow list array to a matrix with `dim` columns, zero-padding shorter vectors."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(list_array), dim), dtype)
    mask = np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]
    matrix[mask] = list_array.flatten().to_numpy()
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough to multiply with a few thousand vectors."""
    for batch in batches:
        yield from (
            batch.slice(offset, _BLOCK_ROWS)
            for offset in range(0, batch.num_rows, _BLOCK_ROWS)
        )


def search_tiles(
    rows: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
    tile_queries: int = _BLOCK_ROWS,
) -> DataFrame:
    """Apply `search` to the rows and queries of each `bucket`, in tiles of bounded size."""
    tagged_buckets = rows.select("bucket", lit(True).alias("is_row")).union(
        queries.select("bucket", lit(False))
    )
    block_counts = aggregate_per_key(
        tagged_buckets,
        ["bucket"],
        ceil(count_if("is_row") / tile_rows).alias("row_blocks"),
        ceil(count_if(~col("is_row")) / tile_queries).alias("query_blocks"),
    )
    block_counts = pin_as_table(
        block_counts.filter("row_blocks > 0 and query_blocks > 0")
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(block_counts, "bucket").select(
            *(col(name).alias(name) for name in df.columns),
            hash_bucket(col(f"{side}_blocks"), "vec_id").alias(f"{side}_block"),
            explode_buckets(f"{other_side}_blocks").alias(f"{other_side}_block"),
        )

    tile_keys = ["bucket", "row_block", "query_block"]
    cogrouped = (
        assign_tiles(rows, "row", "query")
        .groupBy(tile_keys)
        .cogroup(assign_tiles(queries, "query", "row").groupBy(tile_keys))
    )
    return cogrouped.applyInArrow(lambda left, right: search(left, right), schema)


def top_k_indices(
    queries: np.ndarray, costs: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's `k` lowest costs, breaking ties by the smaller id."""
    order = np.lexsort((ids, costs, queries))
    sorted_queries = queries[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
    ]


def rank_neighbours(candidates: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of each query's top `k` distinct candidates."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()
