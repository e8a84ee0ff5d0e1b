"""Approximate nearest neighbour search using multiprobe cross-polytope LSH.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance" (2015). Each unit vector is pseudo-randomly rotated by three rounds of random sign flips
and a fast Hadamard transform, then hashed to the nearest signed axis. Every row is assigned to one
bucket per table. A query also probes the buckets of its next-closest axes, and the candidates are
ranked by exact distance. The probe count is tuned by measuring recall against brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, explode, lit

from wardbook.llm.frames import sample_by_hash
from wardbook.llm.vectors import (
    to_list_array,
    to_matrix,
    get_count_and_dimension,
    filter_finite_vectors,
    top_k_indices,
    split_batches,
    cap_duplicate_vectors,
    rank_neighbours,
    search_tiles,
)
from wardbook.operators.ranking import top_k_per_key
from wardbook.sources.scratch import pin_as_table

_ROTATION_ROUNDS = 3
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_MAX_BATCH_ELEMENTS = 1 << 21


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """`tables` hash functions of `bits` bits for vectors of dimension `width`, a power of two.

    A full polytope yields log2(2 * width) bits. Each table concatenates enough polytope hashes to
    reach `bits`, using fewer axes for the last one if needed.
    """

    width: int
    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def sized(
        cls, num_rows: int, dim: int, tables: int, bucket_rows: int, seed: int
    ) -> CrossPolytopeLSH:
        """Create tables with about `bucket_rows` rows per bucket and at least one full polytope."""
        padded_dim = 1 << (dim - 1).bit_length()
        return cls(
            padded_dim,
            tables,
            max(padded_dim, num_rows // bucket_rows).bit_length(),
            seed,
        )

    def buckets(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top `num_probes` buckets per vector and table, with the vector's own first."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        chunks = np.array_split(
            unit_vectors,
            math.ceil(2 * unit_vectors.size * num_probes / _MAX_BATCH_ELEMENTS),
        )
        buckets_by_table = [
            np.concatenate(
                [
                    self._probed(chunk, table, num_probes)
                    for chunk in chunks
                    if len(chunk)
                ]
            )
            for table in range(self.tables)
        ]
        return np.stack(buckets_by_table, axis=1)

    def _probed(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table])
        keys = np.full((len(unit_vectors), 1), table)
        costs = np.zeros((len(unit_vectors), 1))
        bits_per_polytope = self.width.bit_length()
        for bits_used in range(0, self.bits, bits_per_polytope):
            num_axes = 1 << (min(bits_per_polytope, self.bits - bits_used) - 1)
            rotated = unit_vectors
            for signs in rng.choice([-1.0, 1.0], (_ROTATION_ROUNDS, self.width)):
                rotated = hadamard_transform(rotated * signs)
            projections = np.hstack([rotated[:, :num_axes], -rotated[:, :num_axes]])
            gaps = projections.max(axis=1, keepdims=True) - projections
            costs = (costs[:, :, None] + gaps[:, None]).reshape(len(unit_vectors), -1)
            keys = (keys[:, :, None] * 2 * num_axes + np.arange(2 * num_axes)).reshape(
                len(unit_vectors), -1
            )
            top_idx = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
            keys = np.take_along_axis(keys, top_idx, 1)
            costs = np.take_along_axis(costs, top_idx, 1)
        return keys


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The result `rows`, the number of `probes` per table, and recall on the sampled queries."""

    rows: DataFrame
    probes: int
    measured_recall: float


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row in log2(dim) butterfly passes."""
    dim = vectors.shape[1]
    for _ in range(dim.bit_length() - 1):
        even, odd = vectors[:, ::2], vectors[:, 1::2]
        vectors = np.hstack([even + odd, even - odd])
    return vectors / math.sqrt(dim)


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    target_recall: float = 0.96,
    tables: int = 4,
    bucket_rows: int = 512,
    trial_queries: int = 200,
    tile_rows: int = 2048,
    seed: int = 0,
) -> NeighbourSearchResult:
    """Find each query's approximate `k` nearest neighbours as `(query_id, rank, vec_id, score)`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the Euclidean
    distance between the original vectors, ties go to the smaller id, and a query never matches its
    own id. Up to `trial_queries` queries are first searched by brute force to find the fewest
    probes that reach `target_recall`. Queries with fewer than `k` candidates fall back to a full
    scan. Duplicate vectors that would overflow a bucket are capped to those that can appear in a
    result.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or
    non-finite component. Shorter vectors are zero-padded, duplicate rows count once, and an empty
    input returns no rows.
    """
    vectors_df, queries_df = (
        filter_finite_vectors(df).filter(exists("embedding", lambda x: x != 0))
        for df in (vectors_df, queries_df)
    )
    vectors_df = cap_duplicate_vectors(vectors_df, k, bucket_rows)
    lsh = CrossPolytopeLSH.sized(
        *get_count_and_dimension(vectors_df, queries_df), tables, bucket_rows, seed
    )
    query_sample = sample_by_hash(queries_df, trial_queries, "vec_id").toArrow()
    num_probes, measured_recall = _tune_probe_count(
        lsh,
        *_compute_ground_truth_pairs(vectors_df, query_sample, k, lsh),
        target_recall,
    )

    def rerank(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        query_idx, neighbour_idx, scores = _find_top_k(
            candidates, queries, k, lsh.width
        )
        columns = [
            queries["vec_id"].take(query_idx),
            candidates["vec_id"].take(neighbour_idx),
            scores,
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    search = partial(
        search_tiles, search=rerank, schema=_NEIGHBOURS_SCHEMA, tile_rows=tile_rows
    )
    neighbours_df = search(
        _assign_buckets(vectors_df, lsh, 1),
        _assign_buckets(queries_df, lsh, num_probes),
    )
    neighbours_df = pin_as_table(rank_neighbours(neighbours_df, k, col("score")))
    complete_ids_df = neighbours_df.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    incomplete_queries_df = queries_df.join(complete_ids_df, "vec_id", "left_anti")
    if not incomplete_queries_df.isEmpty():
        fallback_df = search(
            *(
                df.withColumn("bucket", lit(0))
                for df in (vectors_df, incomplete_queries_df)
            )
        )
        neighbours_df = rank_neighbours(
            neighbours_df.drop("rank").union(fallback_df), k, col("score")
        )
    return NeighbourSearchResult(neighbours_df, num_probes, measured_recall)


def _assign_buckets(df: DataFrame, lsh: CrossPolytopeLSH, num_probes: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            buckets = lsh.buckets(to_matrix(batch["embedding"], lsh.width), num_probes)
            yield batch.append_column(
                "buckets", to_list_array(buckets.reshape(batch.num_rows, -1))
            )

    hashed_df = pin_as_table(
        df.mapInArrow(hash_batches, f"{df.schema.toDDL()}, buckets array<long>")
    )
    return hashed_df.select("vec_id", "embedding", explode("buckets").alias("bucket"))


def _find_top_k(
    candidates: pa.Table | pa.RecordBatch, queries: pa.Table, k: int, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and distances for each query's `k` nearest rows.

    The matrix product loses precision, so it is only used to prune candidates. Distances to the
    remaining candidates are computed directly.
    """
    ids, unique_idx = np.unique(candidates["vec_id"].to_numpy(), return_index=True)
    candidate_vectors = to_matrix(candidates["embedding"], dim)[unique_idx]
    query_vectors = to_matrix(queries["embedding"], dim)
    sq_norm_sums = np.add.outer(
        (query_vectors**2).sum(axis=1), (candidate_vectors**2).sum(axis=1)
    )
    approx_sq_dists = sq_norm_sums - 2 * query_vectors @ candidate_vectors.T
    is_self_match = queries["vec_id"].to_numpy()[:, None] == ids
    approx_sq_dists[is_self_match] = np.inf
    error_bound = 1e-15 * dim * sq_norm_sums
    kth = min(k, len(ids)) - 1
    thresholds = np.partition(approx_sq_dists + error_bound, kth, axis=1)[:, [kth]]
    query_idx, candidate_idx = np.nonzero(
        ~is_self_match & ~(approx_sq_dists - error_bound > thresholds)
    )

    scores = np.empty(len(candidate_idx))
    for chunk in np.array_split(
        np.arange(len(candidate_idx)),
        len(candidate_idx) * dim // _MAX_BATCH_ELEMENTS + 1,
    ):
        sq_diffs = (
            query_vectors[query_idx[chunk]] - candidate_vectors[candidate_idx[chunk]]
        ) ** 2
        scores[chunk] = np.sqrt(sq_diffs.cumsum(axis=1)[:, -1])
    top_idx = top_k_indices(query_idx, scores, ids[candidate_idx], k)
    return query_idx[top_idx], unique_idx[candidate_idx[top_idx]], scores[top_idx]


def _compute_ground_truth_pairs(
    vectors_df: DataFrame, query_sample: pa.Table, k: int, lsh: CrossPolytopeLSH
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each sampled query vector with each of its exact `k` nearest neighbours, in one pass."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_top_k = []
        for batch in split_batches(batches):
            candidates = pa.concat_batches([*running_top_k, batch])
            query_idx, neighbour_idx, scores = _find_top_k(
                candidates, query_sample, k, lsh.width
            )
            running_top_k = [candidates.take(np.unique(neighbour_idx))]
        if running_top_k:
            pairs = candidates.take(neighbour_idx).append_column(
                "trial", pa.array(query_idx)
            )
            yield pairs.append_column("score", pa.array(scores))

    candidates_df = vectors_df.mapInArrow(
        search_partition, f"{vectors_df.schema.toDDL()}, trial long, score double"
    )
    pairs = top_k_per_key(candidates_df, ["trial"], k, "score", "vec_id").toArrow()
    query_vectors = to_matrix(query_sample["embedding"], lsh.width)[
        pairs["trial"].to_numpy()
    ]
    return query_vectors, to_matrix(pairs["embedding"], lsh.width)


def _tune_probe_count(
    lsh: CrossPolytopeLSH,
    query_vectors: np.ndarray,
    neighbour_vectors: np.ndarray,
    target_recall: float,
) -> tuple[int, float]:
    """Return the fewest probes per table that reach `target_recall`, and the measured recall."""
    if not len(query_vectors):
        return 1, 1.0
    neighbour_buckets = lsh.buckets(neighbour_vectors, 1)
    max_probes = 32
    while True:
        collisions = (lsh.buckets(query_vectors, max_probes) == neighbour_buckets).any(
            axis=1
        )
        recalls = np.logical_or.accumulate(collisions, axis=1).mean(axis=0)
        if recalls[-1] >= min(target_recall, 1):
            probe_idx = int(np.argmax(recalls >= min(target_recall, 1)))
            return probe_idx + 1, float(recalls[probe_idx])
        max_probes *= 4
