import math

import numpy as np
import pyarrow as pa

from tests.llm.support import table, make_vectors_df, with_conflicting_columns
from wardbook.llm import queries
from wardbook.llm.mtree import MTree, quantise_vectors
from wardbook.llm.mtree_pages import NO_LOWER_BOUND, PagedTree, Query, bulk_load
from wardbook.llm.vectors import to_list_array


def brute_force_top_k(vectors, query_ids, k=10):
    rows = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def generate_clustered_vectors(rng, count):
    centres = rng.normal(0, 300, (40, 12))[rng.integers(40, size=count)]
    return (centres + rng.normal(0, 15, (count, 12))).astype(int)


def test_tree_search_is_exact_and_prunes_most_candidates():
    vectors = generate_clustered_vectors(np.random.default_rng(19), 6000)
    max_norm = math.sqrt((vectors**2).sum(axis=1).max())
    arrow_table = pa.table({"vec_id": range(6000), "embedding": to_list_array(vectors)})
    entries = bulk_load(arrow_table, 12, max_norm, page_size=32)
    assert np.bincount(entries["page"]).max() <= 32
    tree = PagedTree(entries, 12)
    query_ids = range(0, 6000, 100)
    actual = [
        (query_id, rank, vec_id, score)
        for query_id in query_ids
        for rank, (score, vec_id) in enumerate(
            tree.search(
                Query(vectors[query_id], max_norm), 10, query_id, NO_LOWER_BOUND
            ),
            1,
        )
    ]
    assert actual == brute_force_top_k(vectors, query_ids)
    assert tree.computed < 0.25 * len(query_ids) * len(vectors)


def test_top_k_is_exact_across_subtrees_with_skew_zero_vectors_and_ties(spark):
    rng = np.random.default_rng(20)
    vectors = generate_clustered_vectors(rng, 2400)
    vectors[::3], vectors[40:50] = vectors[0], 0
    vectors[1000:1200] = rng.integers(-1, 2, (200, 12))
    quantised_df = quantise_vectors(make_vectors_df(spark, vectors + 0.5), 1)
    result = MTree.build(quantised_df, subtree_rows=100, page_size=8).top_k(
        quantised_df.filter("vec_id % 20 = 0")
    )
    assert sorted(result.collect()) == brute_force_top_k(vectors, range(0, 2400, 20))


def test_handles_invalid_vectors_duplicates_and_fewer_rows_than_k(spark):
    valid_rows = [
        (0, [1.0, -0.3]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [0.0, 1.0]),
        (4, [4e8, 1.0]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1e30, 0.0]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0])]
    vectors_df = table(spark, rows, "vec_id long, embedding array<double>")
    quantised_df = with_conflicting_columns(
        quantise_vectors(with_conflicting_columns(vectors_df, "score"), 4),
        "cell",
        "floor",
    )
    index = MTree.build(quantised_df)
    assert sorted(
        index.top_k(quantised_df.filter("vec_id = 0 or vec_id >= 10")).collect()
    ) == [
        (0, 1, 4, 6_399_999_992),
        (0, 2, 1, 32),
        (0, 3, 2, 0),
        (0, 4, 3, -8),
    ]
    assert index.top_k(quantised_df.limit(0)).collect() == []
    assert MTree.build(quantised_df.limit(0)).top_k(quantised_df).collect() == []


def test_query_matches_brute_force(spark, dataset):
    embedding_rows = sorted(
        queries.read(spark, dataset("sf0.1"), "embeddings").collect()
    )
    vectors = np.floor(
        1024 * np.array([row.embedding for row in embedding_rows])
    ).astype(int)
    result = queries.top_inner_products(spark, dataset("sf0.1"))
    assert sorted(result.collect()) == brute_force_top_k(
        vectors, range(0, len(vectors), 100)
    )
