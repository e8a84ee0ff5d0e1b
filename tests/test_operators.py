"""Test generic operators against brute force, with skewed keys, long chains and low row limits."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support.clinic import run_transactions
from tests.support.folders import assert_same_rows, make_df
from wardbook.operators import contention, ordered
from wardbook.operators.components import connected_components
from wardbook.operators.contention import key_condition, resolve_conflicts
from wardbook.operators.itemsets import frequent_itemsets
from wardbook.operators.joins import aggregate_per_key
from wardbook.operators.ranking import number_rows
from wardbook.operators.replay import replay
from wardbook.session import MAX_GROUP_ROWS_CONF
from wardbook.writes.transactions import (
    is_committed_change,
    explode_block_ranges,
    trace_transactions,
)


def table(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(v) for name, v in columns.items()})
    )


@pytest.mark.parametrize("limit", [20, 1000])
def test_running_aggregates_span_slice_boundaries(spark, configure, limit):
    configure(MAX_GROUP_ROWS_CONF, limit)
    rng = random.Random(1)
    keys = [rng.choice([1, 1, 1, 2, rng.randint(3, 40)]) for _ in range(400)]
    values = [rng.randint(0, 999) if rng.random() < 0.03 else None for _ in keys]
    df = table(spark, key=keys, turn=range(400), value=values)
    skewed = ordered.find_skewed_groups(df.select("key"))
    assert (
        (skewed is None)
        if limit == 1000
        else (sorted(skewed.keys.collect()) == [(1,), (2,)])
    )

    aggregates = {
        "rank": ordered.count_before(),
        "last": ordered.last_before(col("value")),
        "least": ordered.min_before(col("value")),
    }
    expected = []
    for seq, key in enumerate(keys):
        preceding = [
            value for other_key, value in zip(keys[:seq], values) if other_key == key
        ]
        non_null = [value for value in preceding if value is not None]
        last_value = [None, *non_null][-1]
        min_value = min(non_null, default=None)
        summary = {"rank": len(preceding), "last": last_value, "least": min_value}
        expected.append({"key": key, "turn": seq, "value": values[seq], **summary})
    assert_same_rows(
        ordered.with_running_aggregates(df, ["key"], ["turn"], aggregates, skewed),
        expected,
    )


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sort_keys = [n**5 for n in range(300)]
    df = table(spark, turn=random.Random(2).sample(sort_keys, 300))
    predicate = (col("turn") % 3 != 0) & ~col("turn").between(100**5, 200**5)
    actual = dict(number_rows(df, "number", "turn", predicate, 41).collect())
    matching = [key for key in sort_keys if key % 3 and not 100**5 <= key <= 200**5]
    assert actual == dict.fromkeys(sort_keys) | {
        key: 41 + n for n, key in enumerate(matching)
    }


@pytest.mark.parametrize("limit", [150, 100_000])
def test_resolve_conflicts_handles_long_chain_and_skewed_key(spark, configure, limit):
    configure(MAX_GROUP_ROWS_CONF, limit)
    chain = [(f"id{(n + 1) // 2}", f"mail{n // 2}") for n in range(400)]
    skewed = [
        (f"other{n // 3}", "hot" if n % 3 else f"own{n % 90}") for n in range(400)
    ]
    key_pairs = [keys for pair in zip(chain, skewed) for keys in pair]
    used_keys, expected = set(), []
    for seq, keys in enumerate(key_pairs):
        if used_keys.isdisjoint(keys):
            used_keys.update(keys)
            expected.append(seq)

    a_keys, b_keys = zip(*key_pairs)
    requests_df = table(spark, seq=range(len(key_pairs)), a=a_keys, b=b_keys)
    results = resolve_conflicts(
        requests_df, "seq", [key_condition(col(key), True) for key in "ab"]
    ).collect()
    assert sorted(row.seq for row in results) == list(range(len(key_pairs)))
    assert sorted(row.seq for row in results if row.blocked_by is None) == expected


def test_resolve_conflicts_replays_independent_key_update_chains(spark, configure):
    configure(MAX_GROUP_ROWS_CONF, 500)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(5)
    updates = [
        [f"{n % 20}:{key}" for key in rng.sample("abcd", 2)] for n in range(4000)
    ]
    used_keys = {f"{group}:{key}" for group in range(20) for key in "ab"}
    expected = []
    for seq, (old, new) in enumerate(updates):
        if old in used_keys and new not in used_keys:
            used_keys ^= {old, new}
            expected.append(seq)

    old, new = col("old"), col("new")
    requests_df = table(
        spark, seq=range(4000), **dict(zip(("old", "new"), zip(*updates)))
    )
    conditions = [
        key_condition(old, old.rlike("[ab]")),
        key_condition(new, new.rlike("[cd]")),
    ]
    results = resolve_conflicts(requests_df, "seq", conditions).collect()
    assert len(results) == 4000
    assert sorted(row.seq for row in results if row.blocked_by is None) == expected


def test_resolve_conflicts_bounds_parallel_passes_for_long_chain(
    spark, configure, monkeypatch
):
    configure(MAX_GROUP_ROWS_CONF, 100)
    passes = []
    parallel_pass = contention._parallel_pass
    monkeypatch.setattr(
        contention, "_parallel_pass", lambda df: passes.append(df) or parallel_pass(df)
    )
    rng = random.Random(6)
    used_keys = set(range(1, 150))
    free_key = 0
    updates = []
    expected = []
    for seq in range(1400):
        old, new = rng.sample(range(150), 2)
        if old != free_key and rng.random() < 0.9:
            new = free_key
        updates.append((str(old), str(new)))
        if old in used_keys and new not in used_keys:
            used_keys, free_key = used_keys ^ {old, new}, old
            expected.append(seq)

    old, new = col("old"), col("new")
    requests_df = table(
        spark, seq=range(len(updates)), **dict(zip(("old", "new"), zip(*updates)))
    )
    conditions = [key_condition(old, old != "0"), key_condition(new, new == "0")]
    results = resolve_conflicts(requests_df, "seq", conditions).collect()
    assert sorted(row.seq for row in results) == list(range(len(updates)))
    assert sorted(row.seq for row in results if row.blocked_by is None) == expected
    assert len(passes) <= 6


@pytest.mark.parametrize("limit", [40, 100_000])
def test_connected_components_of_path_star_and_pairs(spark, configure, limit):
    configure(MAX_GROUP_ROWS_CONF, limit)
    path, star = range(300), range(1000, 1300)
    pairs = [(n, n + 1) for n in range(2000, 2040, 2)]
    edges = [
        *zip(path, path[1:]),
        *((1150, n) for n in star),
        *pairs,
        *pairs,
        (7000, 7000),
    ]
    a, b = zip(*edges)
    components = {}
    for node, label in connected_components(table(spark, a=a, b=b)).collect():
        components.setdefault(label, []).append(node)
    assert all(label in nodes for label, nodes in components.items())
    assert sorted(map(sorted, components.values())) == [
        list(path),
        list(star),
        *map(list, pairs),
    ]


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(3)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(1, 7))) for _ in range(60)]
    baskets.append([f"x{n:02}" for n in range(40)])
    weights = [*(rng.randint(1, 3) for _ in range(60)), 12]
    counts = Counter()
    for basket, weight in zip(baskets, weights):
        counts.update(
            {
                items: weight
                for size in (1, 2, 3)
                for items in combinations(basket, size)
            }
        )
    actual = frequent_itemsets(
        table(spark, items=baskets, weight=weights), 12, 3
    ).collect()
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 12
    )
    assert sorted(map(tuple, actual)) == expected


def test_savepoints_resolve_across_blocks_of_a_long_transaction(spark):
    rng = random.Random(4)
    ops = ("insert", "insert", "savepoint", "rollback_to")
    steps = [(n % 3, rng.choice(ops), rng.choice("abcdefg")) for n in range(600)]
    # Each rollback discards the savepoint the next one targets, so only every other one applies.
    steps.append((3, "savepoint", "0"))
    for n in range(12):
        steps += [
            (3, "savepoint", str(n + 1)),
            (3, "rollback_to", str(n)),
            (3, "insert", None),
        ]
    steps += [(txn_id, "commit", None) for txn_id in range(4)]
    columns = ("change_id", "txn_id", "op", "savepoint_name")
    log = [
        dict(zip(columns, (change_id, *step))) for change_id, step in enumerate(steps)
    ]

    traced_df = trace_transactions(make_df(spark, "change_log", log), block_size=5)
    committed_df = traced_df.filter(is_committed_change())
    expected = [
        change for _, _, changes in run_transactions(log).values() for change in changes
    ]
    assert_same_rows(committed_df.select("change_id"), expected, "change_id")


def test_nested_savepoint_cost_is_logarithmic_in_blocks_spanned(spark):
    def count_probes(num_savepoints):
        ranges_df = spark.range(num_savepoints).selectExpr(
            "0L as first", "id div 512 as last"
        )
        return explode_block_ranges(ranges_df).count()

    assert all(count_probes(n) < n * math.log2(n / 512) for n in (40_000, 1_000_000))


def test_slice_count_scales_with_skewed_group_size(spark, tiny_tasks):
    assert (
        ordered.find_skewed_groups(spark.range(600).select(lit(1).alias("key"))).slices
        == 50
    )


@pytest.mark.parametrize("limit", [150, 100_000])
def test_replay_propagates_state_through_long_and_short_chains(spark, configure, limit):
    configure(MAX_GROUP_ROWS_CONF, limit)
    rng = random.Random(6)
    groups = [0 if seq % 3 == 0 else rng.randint(1, 60) for seq in range(1200)]
    transfers = [
        [f"{group}{suffix}" for suffix in rng.sample("abc", 2)] for group in groups
    ]

    def transfer(request, accounts):
        payer, payee = (
            accounts.setdefault(key, {"coins": 0}) for key in request["keys"]
        )
        amount = (payer["coins"] + 1) // 2
        payer["coins"], payee["coins"] = (
            payer["coins"] - amount,
            payee["coins"] + amount,
        )
        return amount

    accounts = {f"{group}a": {"coins": 1000 + group} for group in range(80)}
    state_df = table(spark, key=accounts, value=accounts.values())
    result_df = replay(
        table(spark, turn=range(1200), keys=transfers), state_df, transfer, "long"
    )
    expected = [transfer({"keys": keys}, accounts) for keys in transfers]
    assert sorted(result_df.collect()) == list(enumerate(expected))


def test_joining_per_key_aggregate_uses_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    df = spark.range(0, 50_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = df.join(
        aggregate_per_key(df, ["key"], F.min("id").alias("first")), "key", "left"
    )
    assert len(joined_df.collect()) == 50_000
    assert (
        "SortMergeJoin(skew=true)"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )
