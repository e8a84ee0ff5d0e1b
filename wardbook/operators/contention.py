"""Resolve a batch of requests with conflicting keys, as if they ran serially.

A request succeeds only if all of its conditions hold when it runs, and a failed request blocks no
other request. With one key per request, the earliest claim wins. With several, outcomes form
dependency chains: of (id 1, email a), (2, a), (2, b), the third succeeds because the second
failed. `resolve_conflicts` resolves such chains exactly, regardless of their length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from wardbook.operators.components import connected_components
from wardbook.operators.joins import (
    aggregate_per_key,
    union_by_name,
    with_match,
    anti_join,
)
from wardbook.operators.ordered import (
    count_before,
    find_skewed_groups,
    with_running_aggregates,
)
from wardbook.session import get_max_group_rows
from wardbook.sources.scratch import materialise, pin_as_table, scratch_folder

BLOCKED_BY = "blocked_by"

# If a pass leaves more than this fraction of its requests undecided, the chains are long.
_SLOW_CONVERGENCE_RATIO = 0.75


def key_condition(
    key: Column, is_met: Column | bool, flips_state: Column | bool = True
) -> Column:
    """Build a request's precondition on a key, which is either taken or free.

    Args:
        key: The key as a string. A condition with a null key is ignored.
        is_met: Whether the key is in the required state before any request has run.
        flips_state: Whether success changes that state, by claiming or releasing the key.
    """
    return struct(
        key.alias("key"), lit(is_met).alias("met"), lit(flips_state).alias("flips")
    )


def resolve_conflicts(
    requests: DataFrame, order_col: str, conditions: list[Column]
) -> DataFrame:
    """Return each request's `order_col`, `conditions` and `blocked_by` (a blocking key, or null).

    Each parallel pass decides every request that no earlier undecided request can affect. This
    resolves most requests at once, and all contenders for a hot key one pass after its winner.
    The remaining chain tails are inherently sequential. Once they fit in one task, they are
    replayed there in order. If they are larger and converge slowly, the chains are replayed in
    parallel, each in task-sized batches. The number of batches replayed doubles after each pass,
    so a chain of n requests costs about log(n) passes over the remaining requests.

    `order_col` must be unique, and every request needs a condition with a non-null key.
    """
    max_group_rows = get_max_group_rows(requests.sparkSession)
    undecided = requests.select(
        col(order_col).alias("turn"), inline(array(*conditions))
    )
    undecided = undecided.filter(isnotnull("key"))
    results = []
    chains = None
    prev_pending_count = math.inf
    num_batches = 1
    while True:
        pass_results = materialise(_parallel_pass(undecided))
        decided = pass_results.filter("decided")
        pending = pass_results.filter("not decided")
        results.append(decided)
        if (pending_count := pending.count()) == 0:
            break
        if pending_count <= max_group_rows:
            remaining = (
                _build_request_queue(_update_conditions(pending, decided))
                .withColumn("chain", lit(0))
                .repartition(1)
            )
            results.append(_replay_sequentially(remaining))
            break
        undecided = pin_as_table(_update_conditions(pending, decided))
        if (
            chains is None
            and pending_count > _SLOW_CONVERGENCE_RATIO * prev_pending_count
        ):
            chains = _find_conflict_chains(undecided)
        if chains is not None:
            queue = materialise(
                _build_request_queue(undecided).join(
                    chains, xxhash64("turn") == col("node")
                )
            )
            replayed = _replay_in_batches(
                _take_leading_batches(queue, num_batches, max_group_rows)
            )
            results.append(replayed)
            num_batches *= 2
            undecided = pin_as_table(
                _update_conditions(anti_join(queue, replayed.select("turn")), replayed)
            )
        prev_pending_count = pending_count
    return union_by_name(
        df.select(col("turn").alias(order_col), "conditions", BLOCKED_BY)
        for df in results
    )


def _collect_conditions() -> Column:
    return collect_list(struct("key", "met", "flips")).alias("conditions")


def _parallel_pass(undecided: DataFrame) -> DataFrame:
    """Decide the requests whose outcome does not depend on an earlier undecided request.

    A key's state is known up to and including the first request that might change it.
    """
    candidate_flips = undecided.filter(col("met") & col("flips"))
    first_flips = aggregate_per_key(
        candidate_flips, ["key"], F.min("turn").alias("first_flip")
    )
    is_state_known = coalesce(col("turn") <= col("first_flip"), lit(True))
    blocking_key = F.min(when(is_state_known & ~col("met"), col("key")))
    return (
        undecided.join(first_flips, "key", "left")
        .groupBy("turn")
        .agg(
            _collect_conditions(),
            blocking_key.alias(BLOCKED_BY),
            (blocking_key.isNotNull() | bool_and(is_state_known)).alias("decided"),
        )
    )


def _get_flipped_keys(results: DataFrame, order_col: str) -> DataFrame:
    """Return the keys whose state was changed by successful requests."""
    successes = results.filter(isnull(BLOCKED_BY))
    return (
        successes.select(order_col, inline("conditions"))
        .filter("flips")
        .select("key", order_col)
    )


def _update_conditions(pending: DataFrame, decided: DataFrame) -> DataFrame:
    """Re-evaluate the conditions of `pending` requests after applying the newly `decided` ones."""
    changed_keys = aggregate_per_key(
        _get_flipped_keys(decided, "turn"),
        ["key"],
        F.max("turn").alias("changed_at"),
        (count("*") % 2 == 1).alias("reversed"),
    )
    is_flipped = coalesce(
        col("reversed") & (col("changed_at") < col("turn")), lit(False)
    )
    return (
        pending.select("turn", inline("conditions"))
        .join(changed_keys, "key", "left")
        .select("turn", "key", (col("met") != is_flipped).alias("met"), "flips")
    )


def _build_request_queue(undecided: DataFrame) -> DataFrame:
    return undecided.groupBy("turn").agg(_collect_conditions())


def _find_conflict_chains(undecided: DataFrame) -> DataFrame:
    """Assign a `chain` ID to requests connected by shared keys, with the hashed `turn` as `node`.

    A hash collision is harmless: it only causes two chains to be replayed together.
    """
    edges = undecided.select(xxhash64("turn"), xxhash64(lit("key"), "key"))
    return connected_components(edges).withColumnRenamed("component", "chain")


def _take_leading_batches(
    queue: DataFrame, num_batches: int, batch_size: int
) -> DataFrame:
    """Return each chain's first `num_batches` batches, partitioned by batch index (`stretch`)."""
    skewed_groups = find_skewed_groups(queue.select("chain"))
    ranked = with_running_aggregates(
        queue, ["chain"], ["turn"], {"ahead": count_before()}, skewed_groups
    )
    batched = ranked.withColumn("stretch", floor(col("ahead") / batch_size))
    return pin_as_table(
        batched.filter(col("stretch") < num_batches), split_by="stretch"
    )


def _replay_in_batches(batches: DataFrame) -> DataFrame:
    """Replay the batches in order, reading and writing only the keys that each batch uses.

    A key that is flipped at the end of a batch is carried over to the next batch that uses it.
    """
    spark = batches.sparkSession
    last_batch = batches.agg(F.max("stretch")).first()[0]
    if not last_batch:
        return _replay_sequentially(batches.repartition("chain"))
    batch_keys = batches.select(
        "stretch", explode("conditions.key").alias("key")
    ).distinct()
    next_batch = lead("stretch").over(Window.partitionBy("key").orderBy("stretch"))
    next_batch_lookup = pin_as_table(
        batch_keys.withColumn("due", next_batch).dropna(), split_by="stretch"
    )
    carryover_path = scratch_folder(spark, "keys")
    results_path = scratch_folder(spark, "verdicts")
    flipped_keys = next_batch_lookup.select("key").limit(0)
    for batch_index in range(last_batch + 1):
        is_current = col("stretch") == batch_index
        conditions = batches.filter(is_current).select(
            "chain", "turn", inline("conditions")
        )
        conditions = with_match(conditions, "reversed", flipped_keys)
        conditions = conditions.withColumn("met", col("met") != col("reversed"))
        queue = conditions.groupBy("chain", "turn").agg(_collect_conditions())
        results = _replay_sequentially(queue.repartition("chain"))
        results.write.parquet(results_path, mode="append")
        if batch_index < last_batch:
            flips = flipped_keys.union(_get_flipped_keys(results, "turn").select("key"))
            net_flips = flips.groupBy("key").count().filter("count % 2 = 1")
            carryover = net_flips.join(
                next_batch_lookup.filter(is_current), "key"
            ).select("key", "due")
            carryover.write.parquet(carryover_path, mode="append", partitionBy="due")
            stored_carryover = spark.read.schema(carryover.schema).parquet(
                carryover_path
            )
            flipped_keys = stored_carryover.filter(
                col("due") == batch_index + 1
            ).select("key")
    return spark.read.schema(results.schema).parquet(results_path)


def _replay_sequentially(queue: DataFrame) -> DataFrame:
    """Replay requests in order. Each `chain` must be bounded in size and in a single partition."""

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_chain, flipped_keys = None, set()
        for batch in batches:
            blocking_keys = []
            for chain, conditions in zip(
                batch["chain"].to_pylist(), batch["conditions"].to_pylist()
            ):
                if chain != current_chain:
                    current_chain, flipped_keys = chain, set()
                unmet_keys = [
                    cond["key"]
                    for cond in conditions
                    if cond["met"] == (cond["key"] in flipped_keys)
                ]
                if not unmet_keys:
                    flipped_keys ^= {
                        cond["key"] for cond in conditions if cond["flips"]
                    }
                blocking_keys.append(min(unmet_keys, default=None))
            yield batch.append_column(BLOCKED_BY, pa.array(blocking_keys, pa.string()))

    sorted_queue = queue.select("chain", "turn", "conditions").sortWithinPartitions(
        "chain", "turn"
    )
    schema = sorted_queue.withColumn(BLOCKED_BY, lit(None).cast("string")).schema
    return materialise(sorted_queue.mapInArrow(replay_partition, schema))


def taken(key: str) -> str:
    """Return the name of the flag column that `claim_keys_in_order` adds for `key`."""
    return f"{key}_taken"


def claim_keys_in_order(
    rows: DataFrame,
    order_col: str,
    is_eligible: Column,
    keys: list[str],
    requires: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a `taken(key)` flag per key column: whether an earlier successful row claimed the value.

    A row succeeds if `is_eligible` holds and none of its values is taken, and then claims them all.
    Nulls are never claimed. Where `requires[key]` holds, that value must instead already be taken.
    """
    rows = materialise(rows)
    candidates = rows.filter(is_eligible)
    if len(keys) == 1 and not requires:
        key_exprs = {keys[0]: col(keys[0])}
        claims = candidates.select(key_exprs[keys[0]].alias("key"), order_col)
        winning_claims = aggregate_per_key(claims, ["key"], F.min(order_col))
    else:
        key_exprs = {
            key: concat(lit(f"{key}="), col(key).cast("string")) for key in keys
        }
        is_claim = {key: ~(requires or {}).get(key, lit(False)) for key in keys}
        conditions = [
            key_condition(key_exprs[key], is_claim[key], is_claim[key]) for key in keys
        ]
        winning_claims = _get_flipped_keys(
            resolve_conflicts(candidates, order_col, conditions), order_col
        )
    winning_claims = winning_claims.toDF("_value", "_holder")
    claimed_earlier = coalesce(col("_holder") < col(order_col), lit(False))
    for key, key_expr in key_exprs.items():
        rows = rows.withColumn("_value", key_expr).join(
            winning_claims, "_value", "left"
        )
        rows = rows.withColumn(taken(key), claimed_earlier).drop("_value", "_holder")
    return rows
