"""Exact top-k search by integer inner product over a distributed M-tree.

The root page is a bounded sample of routing objects (pivots). Each row is assigned to a subtree of
bounded size under its nearest pivot; a pivot with too many rows gets several subtrees. A query
first searches its nearest subtree. The k-th score found there is a lower bound, and the query is
then routed only to the subtrees whose covering ball could still contain such a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    inline,
    lit,
    size,
    transform,
    when,
)

from wardbook.llm.frames import explode_buckets, sample_by_hash, hash_bucket
from wardbook.llm.mtree_pages import (
    ENTRIES_SCHEMA,
    NO_LOWER_BOUND,
    PagedTree,
    Query,
    bulk_load,
    pairwise_distances,
    lift_to_sphere,
)
from wardbook.llm.vectors import (
    to_matrix,
    filter_finite_vectors,
    split_batches,
    rank_neighbours,
)
from wardbook.sources.scratch import pin_as_table

# Every task holds the root page in memory, so its entry count is capped.
ROOT_ENTRIES = 4096
# Below this squared norm, no inner product overflows 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_QUERIES_PER_TILE = 1024
_VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `embedding` of searchable rows, quantising each x to floor(scale * x)."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    searchable = _filter_searchable(vectors.withColumn("embedding", scaled))
    return searchable.withColumn(
        "embedding", transform("embedding", lambda x: floor(x))
    )


@dataclass(frozen=True)
class MTree:
    """A reusable search index over integer vectors.

    Attributes:
        entries: The pages of all subtrees, with each subtree keyed by `cell` and `part`.
        root: The pivot, covering radius and number of parts for each cell.
        width, reach: The maximum dimension and maximum norm of the indexed vectors.
    """

    entries: DataFrame
    root: Broadcast
    width: int
    reach: float

    @classmethod
    def build(
        cls, vectors: DataFrame, subtree_rows: int = 4096, page_size: int = 256
    ) -> MTree:
        """Build an index over `vectors(vec_id, embedding)`; other columns are ignored.

        Rows with a null id are excluded, as are vectors that are null, contain a null or are large
        enough to overflow a score. Shorter vectors are zero-padded.
        """
        int_vectors = _to_integer_vectors(vectors)
        num_rows, width, max_squared_norm = int_vectors.agg(
            count("*"), F.max(size("embedding")), F.max(_squared_norm())
        ).first()
        width, max_norm = width or 1, math.sqrt(max_squared_norm or 0)
        num_cells = min(ROOT_ENTRIES, math.ceil(1.5 * num_rows / subtree_rows))
        sample = sample_by_hash(int_vectors, num_cells, "vec_id").toArrow()
        pivots = to_matrix(sample["embedding"], width, np.int64)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centres = lift_to_sphere(pivots, max_norm)
            for batch in split_batches(batches):
                points = lift_to_sphere(to_matrix(batch["embedding"], width), max_norm)
                distances = pairwise_distances(points, centres, max_norm)
                assigned = batch.append_column(
                    "cell", pa.array(distances.argmin(axis=1))
                )
                yield assigned.append_column("away", pa.array(distances.min(axis=1)))

        def build_subtree(subtree: pa.Table) -> pa.Table:
            return bulk_load(subtree, width, max_norm, page_size)

        assigned = pin_as_table(
            int_vectors.mapInArrow(
                assign_cells, f"{_VECTORS_SCHEMA}, cell long, away double"
            )
        )
        cell_stats = assigned.groupBy("cell").agg(
            F.max("away").alias("radius"),
            ceil(count("*") / subtree_rows).alias("parts"),
        )
        radii = np.zeros(num_cells)
        part_counts = np.zeros(num_cells, np.int64)
        for row in cell_stats.collect():
            radii[row.cell], part_counts[row.cell] = row.radius, row.parts
        subtrees = assigned.join(broadcast(cell_stats), "cell").select(
            "vec_id",
            "embedding",
            "cell",
            hash_bucket(col("parts"), "vec_id").alias("part"),
        )
        entries = subtrees.groupBy("cell", "part").applyInArrow(
            build_subtree, f"{_VECTORS_SCHEMA}, cell long, part int, {ENTRIES_SCHEMA}"
        )
        root = vectors.sparkSession.sparkContext.broadcast((pivots, radii, part_counts))
        return cls(pin_as_table(entries), root, width, max_norm)

    def top_k(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

        Queries are filtered like indexed rows. Matches on a query's own id are excluded, ties go to
        the smaller id, and duplicate rows count once. A zero vector scores 0 against everything. If
        there are fewer than `k` rows, all are returned; an empty index returns no rows.
        """
        truncated_embedding = F.slice("embedding", 1, self.width)
        queries = _to_integer_vectors(queries).withColumn(
            "embedding", truncated_embedding
        )
        unbounded_queries = queries.withColumn("floor", lit(NO_LOWER_BOUND))
        initial_hits = pin_as_table(
            self._search(self._visits(unbounded_queries, home=True), k)
        )
        lower_bounds = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(
            when(count_distinct(initial_hits["vec_id"]) >= k, F.min("score")).alias(
                "floor"
            )
        )
        bounded_queries = queries.join(lower_bounds, "vec_id", "left").withColumn(
            "floor", coalesce("floor", lit(NO_LOWER_BOUND))
        )
        remaining_hits = self._search(self._visits(bounded_queries, home=False), k)
        return rank_neighbours(initial_hits.union(remaining_hits), k, desc("score"))

    def _visits(self, queries: DataFrame, home: bool) -> DataFrame:
        """Route each query to its nearest subtree if `home`, else to all others in its search radius."""
        root = self.root
        width = self.width
        max_norm = self.reach

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pivots, radii, part_counts = root.value
            cells = np.flatnonzero(part_counts)
            for batch in split_batches(batches) if len(cells) else ():
                vectors = to_matrix(batch["embedding"], width, np.int64)
                visits = []
                for i, min_score in enumerate(batch["floor"].to_pylist()):
                    query = Query(vectors[i], max_norm)
                    distances = query.distance(pivots @ query.vector)[cells]
                    nearest = cells[distances.argmin()]
                    candidates = (
                        [nearest]
                        if home
                        else cells[distances - radii[cells] <= query.horizon(min_score)]
                    )
                    visits.append(
                        [
                            (cell, part_counts[cell], cell == nearest)
                            for cell in candidates
                        ]
                    )
                visit_fields = {
                    "cell": pa.int64(),
                    "parts": pa.int64(),
                    "nearest": pa.bool_(),
                }
                yield batch.append_column(
                    "visits", pa.array(visits, pa.list_(pa.struct(visit_fields)))
                )

        schema = f"{_VECTORS_SCHEMA}, floor long, visits array<struct<cell:long,parts:long,nearest:boolean>>"
        is_nearest_subtree = col("nearest") & (
            col("part") == hash_bucket(col("parts"), "vec_id")
        )
        return (
            pin_as_table(queries.mapInArrow(route_queries, schema))
            .select("vec_id", "embedding", "floor", inline("visits"))
            .withColumn("part", explode_buckets("parts"))
            .filter(is_nearest_subtree == home)
            .drop("parts", "nearest")
        )

    def _search(self, visits: DataFrame, k: int) -> DataFrame:
        """Search each visited subtree, replicating hot subtrees once per block of queries."""
        width, max_norm = self.width, self.reach

        def search_subtree(entries: pa.Table, queries: pa.Table) -> pa.Table:
            tree, results = PagedTree(entries, width), []
            vectors = to_matrix(queries["embedding"], width, np.int64)
            for vector, row in zip(
                vectors, queries.select(["vec_id", "floor"]).to_pylist()
            ):
                hits = tree.search(
                    Query(vector, max_norm), k, row["vec_id"], row["floor"]
                )
                results += [(row["vec_id"], vec_id, score) for score, vec_id in hits]
            columns = np.array(results, np.int64).reshape(-1, 3).T
            return pa.table(list(columns), ["query_id", "vec_id", "score"])

        subtree_keys = ["cell", "part"]
        block_counts = visits.groupBy(subtree_keys).agg(
            ceil(count("*") / _QUERIES_PER_TILE).alias("blocks")
        )
        block_counts = pin_as_table(block_counts)
        entries = self.entries.join(block_counts, subtree_keys).withColumn(
            "block", explode_buckets("blocks")
        )
        queries = visits.join(block_counts, subtree_keys).withColumn(
            "block", hash_bucket(col("blocks"), "vec_id")
        )
        tiles = [
            df.drop("blocks").groupBy(*subtree_keys, "block")
            for df in (entries, queries)
        ]
        return (
            tiles[0]
            .cogroup(tiles[1])
            .applyInArrow(search_subtree, "query_id long, vec_id long, score long")
        )


def _squared_norm() -> Column:
    return aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))


def _filter_searchable(vectors: DataFrame) -> DataFrame:
    return filter_finite_vectors(vectors).filter(_squared_norm() < _MAX_SQUARED_NORM)


def _to_integer_vectors(vectors: DataFrame) -> DataFrame:
    return _filter_searchable(vectors).withColumn(
        "embedding", col("embedding").cast("array<long>")
    )
