import math

import numpy as np
import pytest

from tests.llm.support import table, make_vectors_df, with_conflicting_columns
from wardbook.llm import queries
from wardbook.llm.cross_polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    find_nearest_neighbours,
)
from wardbook.llm.vectors import cap_duplicate_vectors


def validate_and_compute_recall(rows, vectors, query_ids, k=10):
    """Validate ranks and scores, then return recall@k against the exact nearest neighbours."""
    hits = 0
    for query_id in query_ids:
        neighbours = sorted(row for row in rows if row.query_id == query_id)
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in neighbours] == pytest.approx(
            distances[[r.vec_id for r in neighbours]], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array([[1.0]])
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix / 4)


def test_probes_start_at_scale_invariant_primary_bucket_and_never_repeat():
    vectors = np.random.default_rng(17).normal(size=(50, 8))
    lsh = CrossPolytopeLSH(8, 3, bits=6)
    probed_buckets = lsh.buckets(vectors, 64)
    assert (probed_buckets[:, :, :1] == lsh.buckets(vectors * 1e-200, 1)).all()
    assert (np.sort(probed_buckets.reshape(50, -1)) == np.arange(3 * 64)).all()


@pytest.mark.parametrize("spread", [0, 1e-4])
def test_clustered_vectors_need_few_probes_despite_skew(spark, spread):
    rng = np.random.default_rng(18)
    vectors = rng.normal(size=(60, 24))[rng.integers(60, size=3000)]
    vectors = (vectors + rng.normal(0, 0.2, vectors.shape)) * rng.uniform(
        0.8, 1.2, (3000, 1)
    )
    vectors[::3] = vectors[0] + rng.normal(0, spread, (1000, 24))
    vectors_df = make_vectors_df(spark, vectors)
    result = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        bucket_rows=8,
        trial_queries=60,
        tile_rows=200,
    )
    assert (
        validate_and_compute_recall(result.rows.collect(), vectors, range(0, 3000, 10))
        >= 0.9
    )
    assert result.probes <= 8 and result.measured_recall >= 0.96


def test_capping_duplicate_vectors_keeps_smallest_distinct_ids(spark):
    vectors_df = make_vectors_df(
        spark, [[1.0, 2.0] if i % 3 == 0 else [i // 2, 0.0] for i in range(90)]
    )
    capped_rows = cap_duplicate_vectors(
        vectors_df.union(vectors_df.filter("vec_id = 0")), k=3, crowd=8
    ).collect()
    assert sorted(row.vec_id for row in capped_rows) == [
        i for i in range(90) if i % 3 or i <= 9
    ]


def test_handles_invalid_vectors_ties_duplicates_and_fewer_rows_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[3],
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>"), "bucket"
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 10")
    ).rows
    assert sorted(result.collect()) == [
        (0, 1, 2, 2**0.5),
        (0, 2, 3, 2**0.5),
        (0, 3, 1, 2.0),
    ]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).rows.collect() == []
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).rows.collect() == []
    single_row_df = vectors_df.filter("vec_id = 1")
    assert find_nearest_neighbours(single_row_df, single_row_df).rows.collect() == []


def test_query_meets_recall_target(spark, dataset):
    embedding_rows = sorted(
        queries.read(spark, dataset("sf0.1"), "embeddings").collect()
    )
    vectors = np.array([row.embedding for row in embedding_rows])
    rows = queries.approximate_neighbours(spark, dataset("sf0.1")).collect()
    assert (
        validate_and_compute_recall(rows, vectors, range(0, len(vectors), 100)) >= 0.9
    )
