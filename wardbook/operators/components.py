"""Connected components by iterative graph contraction.

Every node is merged into the neighbour (or itself) with the smallest hash. This shrinks the graph
by a constant factor regardless of its topology, so even a long chain needs only a logarithmic
number of passes (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wardbook.session import get_max_group_rows
from wardbook.sources.scratch import materialise, pin_as_table


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return `(node, component)` labels for an edge list with two bigint columns.

    Each component is labelled with one of its nodes. Nodes with only self-loops are excluded.
    """
    max_task_rows = get_max_group_rows(raw_edges.sparkSession)
    edges = materialise(_normalise_edges(raw_edges.toDF("a", "b")))
    contractions = []
    while edges.count() > max_task_rows:
        leaders = pin_as_table(_elect_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.select(col("leader").alias(endpoint), other_endpoint)
        edges = pin_as_table(_normalise_edges(edges))
    labels = _label_in_one_task(edges)
    for leaders in reversed(contractions):
        labelled = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return materialise(labels)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    rank_a = xxhash64("a", lit(seed))
    rank_b = xxhash64("b", lit(seed))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("candidate", "rank").alias("leader"))


def _label_in_one_task(edges: DataFrame) -> DataFrame:
    """Label components with union-find. The caller must check that the graph fits in one task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(b)] = find_root(a)
        nodes = list(parents)
        columns = {"node": nodes, "component": [find_root(node) for node in nodes]}
        yield pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
        )

    return edges.coalesce(1).mapInArrow(
        label_partition, "node bigint, component bigint"
    )
