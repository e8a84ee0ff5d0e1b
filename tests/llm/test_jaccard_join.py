import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    table,
    with_conflicting_columns,
    words,
)
from wardbook.llm import exact_links, queries
from wardbook.llm.jaccard_join import (
    ChosenPathConfig,
    drop_near_duplicates,
    assign_similarity_classes,
)


def brute_force_classes(texts, threshold=0.8):
    """Return `(class_id, n_links)` per document id by comparing all pairs that share a shingle."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = (text or "").lower().encode().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    classes = {doc_id: {doc_id} for doc_id in texts}
    link_counts = dict.fromkeys(texts, 0)
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if classes[a] is not classes[b]:
                merged = classes[a] | classes[b]
                classes.update(dict.fromkeys(merged, merged))
    return {doc_id: (min(classes[doc_id]), link_counts[doc_id]) for doc_id in texts}


def collect_classes(df):
    return {row.doc_id: (row.class_id, row.n_links) for row in df.collect()}


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"edit{rng.randrange(10**9)}"
    return edited


def test_finds_all_links_with_skewed_buckets_and_many_tiles(
    spark, tiny_tasks, no_broadcasts
):
    rng = random.Random(4)
    hot_doc, shared_prefix, chain_doc, long_doc = (
        words(rng, count) for count in (120, 60, 100, 30_000)
    )
    texts = [apply_random_edits(rng, hot_doc, rng.randint(0, 3)) for _ in range(150)]
    texts += [shared_prefix + words(rng, rng.randint(2, 80)) for _ in range(120)]
    texts += [chain_doc := apply_random_edits(rng, chain_doc, 2) for _ in range(40)]
    texts += [long_doc, apply_random_edits(rng, long_doc, 200), long_doc[:20_000]]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE ",
        " ".join(hot_doc).upper(),
    ]
    rng.shuffle(texts)
    config = ChosenPathConfig(
        bucket_rows=8, task_rows=40, max_depth=4, tile_rows=30, tile_shingles=9999
    )
    result = assign_similarity_classes(make_corpus_df(spark, texts), config)
    assert collect_classes(result) == brute_force_classes(dict(enumerate(texts)))


@pytest.mark.parametrize(("threshold", "kept"), [(0.8, 84), (0.4, 44)])
def test_meets_recall_target_at_threshold_without_false_positives(
    spark, threshold, kept
):
    rng, texts = random.Random(5), []
    for prefix_length in [kept] * 600 + [kept - 1] * 200:
        tokens = words(rng, 104)
        texts += [" ".join(tokens), " ".join(tokens[:prefix_length])]
    result = collect_classes(
        assign_similarity_classes(
            make_corpus_df(spark, texts), ChosenPathConfig(threshold)
        )
    )
    assert sum(result[i][1] for i in range(1200)) >= 0.995 * 1200
    assert not any(result[i][1] for i in range(1200, 1600))


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("close copies were compared pair by pair")

    monkeypatch.setattr(exact_links, "_links_in_tile", fail_if_called)
    rng = random.Random(22)
    hot_doc = words(rng, 150)
    texts = [
        words(rng, 30) if i % 3 else apply_random_edits(rng, hot_doc, 1)
        for i in range(9000)
    ]
    docs = make_corpus_df(spark, map(" ".join, texts))
    result = collect_classes(
        assign_similarity_classes(docs, ChosenPathConfig(task_rows=1000))
    )
    assert result == {i: (i, 0) if i % 3 else (0, 2999) for i in range(9000)}


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, no_broadcasts):
    text = " ".join(words(random.Random(6), 50))
    rows = [
        (1, text),
        (1, text.upper()),
        (2, text + " more"),
        (2, text + " else"),
        (None, text),
    ]
    docs = table(
        spark, [*rows, (3, None), (4, None), (5, text)], "doc_id long, text string"
    )
    docs = with_conflicting_columns(
        docs, "node", "fingerprint", "class_id", "component"
    )
    assert sorted(map(tuple, assign_similarity_classes(docs).collect())) == [
        (1, 1, 2, 1),
        (2, 1, 2, 0),
        (3, 3, 0, 0),
        (4, 4, 0, 0),
        (5, 1, 2, 1),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 1, 1, 3, 4]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, dataset):
    docs = queries.read(spark, dataset("sf0.01"), "documents").collect()
    result = queries.near_duplicate_classes(spark, dataset("sf0.01"))
    assert collect_classes(result) == brute_force_classes(
        {doc.doc_id: doc.text for doc in docs}
    )
