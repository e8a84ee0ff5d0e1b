import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    table,
    with_conflicting_columns,
)
from wardbook.llm import queries
from wardbook.llm.mixing import (
    assign_blocks_to_shards,
    plan_mix,
    compute_source_targets,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes, weights):
    """Compute reference targets by iteratively capping sources and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            s: remaining * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        newly_capped = {s: 3 * sizes[s] for s in uncapped if targets[s] > 3 * sizes[s]}
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(15)
    sources = rng.choices(
        ["hot", "b", "Z", "é", "", None], [60, 20, 2, 10, 1, 7], k=900
    )
    records = [("w " * rng.randint(1, 80), source) for source in sources]
    records += [(text, "b") for text in EDGE_CASE_TEXTS] + [
        ("w " * 20_000, "hot"),
        (None, "mute"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(records)]


def test_caps_targets_and_redistributes_excess():
    rng = random.Random(16)
    for _ in range(200):
        sizes = {source: rng.choice([0, 1, 10, 500, 10_000]) for source in "abcdefg"}
        weights = queries.repeating_weights(sizes)
        assert compute_source_targets(sizes, weights, 1, 3) == pytest.approx(
            compute_expected_targets(sizes, weights)
        )
    assert compute_source_targets({"a": 10, "b": 90}, {"a": 1}, 1, 3) == {
        "a": 30,
        "b": 0,
    }


def test_assigns_each_block_once_to_equal_shards_with_hypergeometric_counts(spark):
    quotas = [12_000, 0, 7001, 1, 998]
    num_shards = 400
    blocks = assign_blocks_to_shards(spark, quotas, num_shards, seed=1).collect()
    expected = [
        (stream, block) for stream, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[1:] for row in blocks) == expected
    assert set(Counter(row.shard for row in blocks).values()) == {50}
    first_stream = np.array(
        [(row.shard, row.block) for row in blocks if row.stream == 0]
    ).T
    assert np.bincount(first_stream[0]).var() == pytest.approx(50 * 0.6 * 0.4, rel=0.25)
    assert abs(np.corrcoef(first_stream)[0, 1]) < 0.05


def test_each_source_meets_target_word_count(spark, rows):
    mix = plan_mix(
        table(spark, rows, DOCUMENTS_SCHEMA),
        queries.repeating_weights,
        whole_documents=False,
    )
    ledger = collect_by_doc_id(mix.ledger())
    sizes = Counter()
    sampled_words = Counter()
    for doc_id, text, source in rows:
        assert ledger[doc_id].size == len((text or "").encode().split())
        assert 0 <= ledger[doc_id].taken <= 3 * ledger[doc_id].size
        sizes[source] += ledger[doc_id].size
        sampled_words[source] += ledger[doc_id].taken
    sorted_sources = ["", "Z", "b", "hot", "mute", "é", None]
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, [5, 2, 1, 5, 2, 1, 5]))
    )
    assert sampled_words == pytest.approx(targets, abs=0.5)
    for row in ledger.values():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])


def test_shuffles_whole_documents_into_shards_independently_of_partitioning(
    spark, rows, configure
):
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "shard", "size", "row"
    )
    settings = {
        "weights": {"hot": 1, "b": 1, None: 1},
        "block_words": 64,
        "shard_words": 5000,
    }
    mix = plan_mix(docs, **settings)
    draws = sorted(mix.draws.collect(), key=lambda draw: draw[-2:])
    shards = defaultdict(list)
    for draw in draws:
        assert draw.position == len(shards[draw.shard])
        assert draw.words == len(rows[draw.doc_id][1].encode().split())
        shards[draw.shard].append(draw.doc_id)
    assert all(
        {rows[doc_id][2] for doc_id in ids} == {"hot", "b", None}
        for ids in shards.values()
    )

    mixed_df = mix.documents(docs)
    assert mixed_df.columns == docs.columns
    doc_partitions = mixed_df.selectExpr("doc_id", "spark_partition_id()").collect()
    assert doc_partitions == [(draw.doc_id, draw.shard) for draw in draws]
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert set(plan_mix(docs.repartition(7), **settings).draws.collect()) == set(draws)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, no_broadcasts):
    docs = table(
        spark, [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s")], DOCUMENTS_SCHEMA
    )
    mix = plan_mix(docs, {"s": 1}, share=2)
    assert {(row.doc_id, row.size, row.taken) for row in mix.ledger().collect()} == {
        (1, 4, 8),
        (None, 1, 2),
    }
    assert Counter(row.doc_id for row in mix.documents(docs).collect()) == {
        1: 4,
        None: 2,
    }
    assert plan_mix(docs.limit(0), {"s": 1}).ledger().collect() == []
    assert [row.taken for row in plan_mix(docs, {}).ledger().collect()] == [0, 0]


def test_query_preserves_total_word_count(spark, dataset):
    ledger = queries.source_mix(spark, dataset("sf0.001")).collect()
    assert len(ledger) == queries.read(spark, dataset("sf0.001"), "documents").count()
    assert sum(row.taken for row in ledger) == pytest.approx(
        sum(r.size for r in ledger), abs=10
    )
