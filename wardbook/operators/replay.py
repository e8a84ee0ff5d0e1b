"""Replay requests that read and write keyed state, with the same result as serial execution.

Requests affect each other only through shared keys, so they form independent chains (connected
components) that are replayed in parallel. A chain too long for one task is replayed in batches,
with the state checkpointed to a table between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook.operators.components import connected_components
from wardbook.operators.joins import semi_join, aggregate_per_key, union_by_name
from wardbook.operators.merge import Merge
from wardbook.operators.ordered import (
    count_before,
    find_skewed_groups,
    with_running_aggregates,
)
from wardbook.session import get_max_group_rows
from wardbook.sources.scratch import pin_as_table

Step = Callable[[dict[str, Any], dict[str, Any]], Any]

_OUTPUT_BATCH_ROWS = 10_000


def replay(
    requests: DataFrame, state: DataFrame, step_fn: Step, result_type: str
) -> DataFrame:
    """Replay `requests` against `state` and return each request's `turn` and `verdict`.

    Args:
        requests: Rows with a unique bigint sequence number `turn`, a non-empty array of string
            `keys` that the request may access, and any other columns.
        state: The initial `value` struct for each `key`. If the struct has a `link` field, a
            request may also access the key it references.
        step_fn: Takes a request and the state as dicts, mutates the state and returns the result
            to store in `verdict`.
    """
    requests = pin_as_table(requests)
    state = pin_as_table(
        _lookup_state(state, requests.select(explode("keys").alias("key")))
    )
    queue, num_batches = _assign_chains_and_batches(requests, state)
    result_schema = StructType.fromDDL(f"turn long, verdict {result_type}")
    output_schema = StructType([*state.schema, *result_schema]).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def replay_chains(rows: Iterator[dict]) -> Iterator[dict]:
        for _, chain_rows in groupby(rows, lambda row: row["chain"]):
            chain_state = {}
            for row in chain_rows:
                if row["turn"] is None:
                    chain_state[row["key"]] = row["value"]
                else:
                    yield {"turn": row["turn"], "verdict": step_fn(row, chain_state)}
            if num_batches > 1:
                yield from (
                    {"key": key, "value": value} for key, value in chain_state.items()
                )

    def replay_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in record_batches for row in batch.to_pylist())
        for output_rows in batched(replay_chains(rows), _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    results = []
    for batch_index in range(num_batches):
        batch_requests = queue.where(col("stretch") == batch_index)
        batch_state = _lookup_state(
            state, batch_requests.select("chain", explode("keys").alias("key"))
        )
        sorted_input = (
            union_by_name([batch_state, batch_requests])
            .repartition("chain")
            .sortWithinPartitions("chain", "turn")
        )
        replayed = pin_as_table(
            sorted_input.mapInArrow(replay_partition, output_schema)
        )
        results.append(replayed.where(isnotnull("turn")).select("turn", "verdict"))
        if batch_index + 1 < num_batches:
            state = pin_as_table(Merge.of(replayed.where(isnull("turn")), "key")(state))
    return union_by_name(results)


def _has_links(state: DataFrame) -> bool:
    return "link" in state.schema["value"].dataType.names


def _lookup_state(state: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct keys in `keys_df`, and the keys they link to, with their state values."""
    if _has_links(state):
        linked_keys = keys_df.join(state, "key").withColumn("key", col("value.link"))
        keys_df = keys_df.union(linked_keys.select(keys_df.columns))
    return aggregate_per_key(keys_df, keys_df.columns).join(state, "key")


def _assign_chains_and_batches(
    requests: DataFrame, state: DataFrame
) -> tuple[DataFrame, int]:
    """Return the requests with their `chain` and batch index (`stretch`), and the batch count."""
    max_group_rows = get_max_group_rows(requests.sparkSession)
    if requests.count() <= max_group_rows:
        return requests.withColumns({"chain": lit(0), "stretch": lit(0)}), 1
    # A hash collision between keys is harmless: it only causes two chains to be replayed together.
    node = xxhash64(col("keys")[0]).alias("node")
    edges = requests.select(node, explode("keys").alias("key"))
    if _has_links(state):
        linked_state = semi_join(state, edges.select("key")).where(
            isnotnull("value.link")
        )
        edges = edges.union(linked_state.select(xxhash64("key"), "value.link"))
    components = connected_components(edges.select("node", xxhash64("key")))
    chained = requests.select("*", node).join(components, "node", "left")
    chained = pin_as_table(
        chained.select(*requests.columns, coalesce("component", "node").alias("chain"))
    )
    skewed_groups = find_skewed_groups(chained.select("chain"))
    ranked = with_running_aggregates(
        chained, ["chain"], ["turn"], {"stretch": count_before()}, skewed_groups
    )
    batch_index = floor(col("stretch") / max_group_rows)
    queue = pin_as_table(ranked.withColumn("stretch", batch_index), split_by="stretch")
    return queue, queue.agg(F.max("stretch")).first()[0] + 1
