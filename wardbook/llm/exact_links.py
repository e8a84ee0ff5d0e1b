"""Exact link counts within candidate components of shingle sets, without materializing pairs.

Jaccard distance is a metric, so all sets within half the maximum distance of a large component's
consensus set are linked to each other. This core needs no pairwise comparison, whatever its size.
The other sets are partitioned into blocks of bounded size, and each tile compares one such block
with itself or another block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count_if,
    greatest,
    least,
    lit,
    size,
    when,
    xxhash64,
)

from wardbook.llm.frames import with_join_hint, explode_buckets, hash_bucket
from wardbook.llm.shingles import label_bipartite_components, intersection_sizes
from wardbook.operators.joins import aggregate_per_key, with_match
from wardbook.operators.ranking import top_k_per_key
from wardbook.sources.scratch import pin_as_table

_LINK_COLUMNS = ["node", "links", "reaches"]
# Number of sets sampled for the majority-vote consensus. Affects performance only, not results.
_CONSENSUS_SAMPLE_SIZE = 15


def count_links(
    sets: DataFrame, threshold: float, tile_rows: int, tile_shingles: int
) -> DataFrame:
    """Return rows of a `node`, a partial count of its `links` and a connected node (`reaches`).

    `sets` must be pinned and have `node`, `component`, `copies`, `size` and `shingles`. Summing
    `links` per node gives its total within its component, counting every copy of a linked set. The
    `(node, reaches)` edges have the same connected components as the full link graph.
    """

    def count_blocks(condition: Column) -> Column:
        shingle_count = F.sum(when(condition, col("size")))
        return ceil(
            greatest(count_if(condition) / tile_rows, shingle_count / tile_shingles)
        )

    members = sets.drop("shingles")
    in_core = col("in_core")
    block_counts = aggregate_per_key(
        members, ["component"], count_blocks(lit(True)).alias("blocks")
    )
    core = _find_core_nodes(
        sets,
        pin_as_table(block_counts.filter("blocks > 1").select("component")),
        threshold,
    )
    members = with_match(members, "in_core", with_join_hint(core))
    layouts = aggregate_per_key(
        members,
        ["component"],
        count_blocks(~in_core).alias("outer_blocks"),
        count_blocks(in_core).alias("core_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("node"))).alias("core_node"),
    )
    with_layout = pin_as_table(members.join(layouts, "component"))
    core_links = with_layout.filter(in_core).selectExpr(
        "node", "core_copies - copies", "core_node"
    )

    # Outer (non-core) blocks are numbered first, and core blocks are compared only with those.
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    block_assignments = with_layout.select(
        "node",
        when(in_core, outer_blocks + hash_bucket(core_blocks, "node"))
        .otherwise(hash_bucket(outer_blocks, "node"))
        .alias("block"),
        when(in_core, outer_blocks)
        .otherwise(outer_blocks + core_blocks)
        .alias("meets"),
    )

    def count_tile_links(key: tuple, tile: pa.Table) -> pa.Table:
        return _links_in_tile(tile, key[1].as_py(), key[2].as_py(), threshold)

    return (
        sets.join(with_join_hint(block_assignments.filter("meets > 0")), "node")
        .withColumn("other", explode_buckets("meets"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("component", "low", "high")
        .applyInArrow(count_tile_links, "node long, links long, reaches long")
        .union(core_links)
    )


def _find_core_nodes(
    sets: DataFrame, large_components: DataFrame, threshold: float
) -> DataFrame:
    """Return the nodes of `large_components` within half the maximum distance of their consensus."""
    if large_components.isEmpty():
        return sets.select("node").limit(0)
    members = sets.join(with_join_hint(large_components), "component")
    samples = top_k_per_key(
        members, ["component"], _CONSENSUS_SAMPLE_SIZE, xxhash64("node")
    ).groupBy("component")

    def compute_consensus(sample: pa.Table) -> pa.Table:
        all_shingles = sample["shingles"].combine_chunks().flatten().to_numpy()
        shingles, counts = np.unique(all_shingles, return_counts=True)
        consensus = pa.array([shingles[2 * counts > len(sample)]], pa.list_(pa.int64()))
        return pa.table({"component": sample["component"][:1], "consensus": consensus})

    consensus_sets = samples.applyInArrow(
        compute_consensus, "component long, consensus array<long>"
    )
    overlaps = members.join(pin_as_table(consensus_sets), "component").withColumn(
        "shared", size(array_intersect("shingles", "consensus"))
    )
    distance = 1 - col("shared") / (col("size") + size("consensus") - col("shared"))
    return pin_as_table(
        overlaps.filter(distance < (1 - threshold) / 2 - 1e-12).select("node")
    )


def _links_in_tile(tile: pa.Table, low: int, high: int, threshold: float) -> pa.Table:
    def extract_block(block: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        indices = np.flatnonzero(tile["block"].to_numpy() == block)
        indices = indices[np.argsort(tile["node"].to_numpy()[indices])]
        sets = [tile["shingles"][i].values.to_numpy() for i in indices]
        return (
            tile["node"].to_numpy()[indices],
            tile["copies"].to_numpy()[indices],
            sets,
        )

    nodes, copies, sets = left = extract_block(low)
    other_nodes, other_copies, other_sets = left if low == high else extract_block(high)
    if not sets or not other_sets:
        return pa.table(dict.fromkeys(_LINK_COLUMNS, nodes[:0]))
    overlap_sizes = intersection_sizes(sets, None if low == high else other_sets)
    union_sizes = (
        np.add.outer([*map(len, sets)], [*map(len, other_sets)]) - overlap_sizes
    )
    adjacency = overlap_sizes / union_sizes >= threshold
    if low == high:
        np.fill_diagonal(adjacency, True)
        tile_nodes = nodes
        link_counts = adjacency @ copies - copies
        labels = label_bipartite_components(adjacency)[0]
    else:
        tile_nodes = np.append(nodes, other_nodes)
        link_counts = np.append(adjacency @ other_copies, copies @ adjacency)
        labels = np.concatenate(label_bipartite_components(adjacency))
    has_links = link_counts > 0
    return pa.table(
        [tile_nodes[has_links], link_counts[has_links], nodes[labels[has_links]]],
        _LINK_COLUMNS,
    )
