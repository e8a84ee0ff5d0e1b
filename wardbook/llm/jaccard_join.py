"""Jaccard similarity self-join of documents on word shingles, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018):

1. Identical sets are deduplicated, and each set is reduced to a MinHash sketch.
2. Each run starts with all sets in one bucket. An oversized bucket is split on the tokens at
   randomly sampled sketch positions, 1 / threshold of them on average.
3. Small buckets are compared by brute force on their sketches. A large bucket of mostly similar
   sets is passed on unsplit, because splitting would not shrink it.
4. The number of runs is chosen to reach the target recall for a pair exactly at the threshold.

Buckets emit spanning trees instead of pairs. The trees are merged into candidate components, and
exact verification on the full shingle sets then counts every link within each component. There are
therefore no false positives, and a large cluster of near-duplicates is never expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    substr,
    xxhash64,
)

from wardbook.llm.exact_links import count_links
from wardbook.llm.frames import with_join_hint, explode_buckets, hash_bucket
from wardbook.llm.shingles import (
    SKETCH_SIZE,
    Shingler,
    fingerprint,
    label_bipartite_components,
    minhash_signature,
)
from wardbook.llm.tasks import TextReader, map_texts
from wardbook.operators.components import connected_components
from wardbook.operators.joins import (
    semi_join,
    aggregate_per_key,
    union_by_name,
    anti_join,
)
from wardbook.operators.ranking import top_k_per_key
from wardbook.sources.scratch import pin_as_table

_TOKEN_BYTES = 2
_NODE_COLUMNS = ["node", "fingerprint"]
_DRAWS = 8


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity for two documents to be linked.
        recall: Minimum probability of finding a link. It is much higher for more similar pairs.
        bucket_rows: Maximum number of sets in a bucket that is compared by brute force.
        task_rows: Maximum number of sets in a bucket that is split further within one task.
        max_depth: Maximum split depth. Buckets that are still large go to exact verification as is.
        tile_rows, tile_shingles: Approximate number of sets and shingles on each side of a tile.
    """

    threshold: float = 0.8
    recall: float = 0.995
    shingling: Shingler = Shingler()
    bucket_rows: int = 250
    task_rows: int = 4096
    max_depth: int = 12
    tile_rows: int = 500
    tile_shingles: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def runs(self) -> int:
        """Number of runs needed to stay within 90% of the false negative budget at `max_depth`."""
        extra_branch_prob, num_branches = math.modf(1 / self.threshold)
        miss_prob = 0.0
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = branch_miss_prob**num_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return (
            math.ceil(math.log(0.9 * (1 - self.recall), miss_prob)) if miss_prob else 1
        )

    @cached_property
    def min_agreement(self) -> int:
        """Matching sketch tokens a candidate pair needs, using 10% of the false negative budget."""
        match_prob, size = self.threshold, SKETCH_SIZE
        binomial_cdf = accumulate(
            math.comb(size, n) * match_prob**n * (1 - match_prob) ** (size - n)
            for n in range(size + 1)
        )
        return next(
            n for n, prob in enumerate(binomial_cdf) if prob > 0.1 * (1 - self.recall)
        )


def assign_similarity_classes(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, `n_links` and `n_copies`.

    A class is a connected component of linked documents, identified by its smallest id. `n_links`
    counts the other documents at or above the threshold, and `n_copies` counts those with an
    identical shingle set. Null and empty texts have no links, and long texts are not truncated.
    Rows with a null id are dropped. Duplicate ids count once; if their texts differ, the smallest
    fingerprint is used. Other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").filter(isnotnull("doc_id"))
    schema = "fingerprint binary, size long, buckets array<long>, sketch binary"
    sketches = pin_as_table(map_texts(docs, partial(_make_sketcher, paths), schema))
    unique_docs = sketches.groupBy("doc_id").agg(
        F.min(struct("fingerprint", "size")).alias("set")
    )
    sets = unique_docs.select("doc_id", "set.*")
    nodes = pin_as_table(
        sets.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )
    node_sketches = semi_join(
        sketches.withColumnRenamed("doc_id", "node"), nodes.select(_NODE_COLUMNS)
    )
    unique_sketches = pin_as_table(node_sketches.dropDuplicates(_NODE_COLUMNS))
    candidate_components = connected_components(
        _find_candidate_edges(unique_sketches, paths)
    )
    members = pin_as_table(nodes.join(candidate_components, "node"))
    shingle_sets = _with_shingles(docs, members, paths.shingling)
    tile_size = (paths.tile_rows, paths.tile_shingles)
    verified_links = pin_as_table(
        count_links(shingle_sets, paths.threshold, *tile_size)
    )

    components = connected_components(verified_links.select("node", "reaches"))
    class_ids = aggregate_per_key(
        components, ["component"], F.min("node").alias("class_id")
    )
    node_stats = nodes.join(
        components.join(class_ids, "component"), "node", "left"
    ).join(
        verified_links.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
        "left",
    )
    duplicate_count = coalesce(col("copies") - 1, lit(0))
    return sets.join(node_stats, "fingerprint", "left").select(
        "doc_id",
        coalesce("class_id", "node", "doc_id").alias("class_id"),
        (duplicate_count + coalesce("links", lit(0))).alias("n_links"),
        duplicate_count.alias("n_copies"),
    )


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each similarity class, and any rows with a null id."""
    classes = assign_similarity_classes(docs, paths)
    duplicates = pin_as_table(classes.filter("doc_id != class_id").select("doc_id"))
    return docs.join(
        with_join_hint(duplicates), docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _make_sketcher(paths: ChosenPathConfig) -> TextReader:
    """Build a text sketcher that also computes each run's first split, which needs full tokens."""
    rng = np.random.default_rng(paths.seed)
    permutations = rng.integers(2**64, size=SKETCH_SIZE, dtype=np.uint64) | np.uint64(1)
    num_initial_splits = math.ceil(paths.runs / paths.threshold)

    def sketch_text(text: str) -> Iterator[tuple]:
        shingles = paths.shingling(text)
        tokens = (
            minhash_signature(shingles, permutations) if len(shingles) else shingles
        )
        packed_sketch = (tokens >> np.uint64(16)).astype(np.uint16).tobytes()
        yield fingerprint(shingles), len(shingles), tokens[:num_initial_splits].view(
            np.int64
        ), packed_sketch

    return sketch_text


def _find_candidate_edges(sets: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return `(node, reaches)` edges that connect every candidate pair found in any run.

    Buckets are split across the cluster until they fit in one task, then locally within that task.
    """
    frontier = sets.select(explode("buckets").alias("bucket"), "node")
    small_dfs, dense_dfs = [], []
    for depth in range(1, paths.max_depth + 1):
        bucket_sizes = aggregate_per_key(
            frontier, ["bucket"], count("*").alias("n"), F.min("node").alias("first")
        )
        collisions = frontier.join(
            bucket_sizes.filter("n > 1").hint("shuffle_hash"), "bucket"
        )
        if depth == 1:
            # Most sets start out only in singleton buckets, so join sketches after dropping those.
            collisions = collisions.join(sets.select("node", "sketch"), "node")
        is_large = (col("n") > paths.task_rows).cast("int")
        level = pin_as_table(collisions.withColumn("large", is_large), split_by="large")
        small_dfs.append(level.filter("large = 0").withColumn("depth", lit(depth)))
        if (large_buckets := level.filter("large = 1")).isEmpty():
            break
        dense_buckets = with_join_hint(
            pin_as_table(_find_dense_buckets(large_buckets, paths.threshold))
        )
        dense_dfs.append(semi_join(large_buckets, dense_buckets))
        if (large_buckets := anti_join(large_buckets, dense_buckets)).isEmpty():
            break
        frontier = _split_buckets(large_buckets, paths.threshold)
    buckets = (
        union_by_name(small_dfs)
        .select("bucket", "depth", "node", "sketch")
        .repartition("bucket")
    )
    tree_edges = buckets.sortWithinPartitions("bucket", "node").mapInArrow(
        partial(_find_edges_in_buckets, paths), "node long, reaches long"
    )
    return tree_edges.union(
        union_by_name([*dense_dfs, large_buckets]).select("node", "first")
    )


def _is_dense(sample: np.ndarray, threshold: float) -> bool:
    """Return whether the sampled sketches are too similar for a split to shrink their bucket much.

    A split scales the row count by roughly `sqrt(mean similarity) / threshold`, so it stops helping
    at a mean similarity of `threshold**2`. An extra factor of `threshold` allows for sampling noise.
    """
    pairs = np.triu_indices(len(sample), 1)
    return bool((sample[pairs[0]] == sample[pairs[1]]).mean() >= threshold**3)


def _find_dense_buckets(large_buckets: DataFrame, threshold: float) -> DataFrame:
    def emit_if_dense(sample: pa.Table) -> pa.Table:
        return sample.select(["bucket"])[
            : int(_is_dense(_decode_sketches(sample), threshold))
        ]

    samples = top_k_per_key(
        large_buckets, ["bucket"], _DRAWS, xxhash64("bucket", "node")
    )
    return samples.groupBy("bucket").applyInArrow(emit_if_dense, "bucket long")


def _split_buckets(large_buckets: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to child buckets based on its token at each sampled sketch position."""
    uniform_draw = hash_bucket(1 << 20, "bucket", lit("branches")) / (1 << 20)
    branched = large_buckets.withColumn(
        "branch", explode_buckets(floor(uniform_draw + 1 / threshold))
    )
    position = hash_bucket(SKETCH_SIZE, "bucket", "branch")
    token = substr(col("sketch"), position * _TOKEN_BYTES + 1, lit(_TOKEN_BYTES))
    return branched.select(
        xxhash64("bucket", "branch", token).alias("bucket"), "node", "sketch"
    )


def _decode_sketches(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint16).reshape(
        -1, SKETCH_SIZE
    )


def _find_edges_in_buckets(
    paths: ChosenPathConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_bucket(batches):
        buckets, depths, nodes = (
            batch[name].to_numpy() for name in ("bucket", "depth", "node")
        )
        sketches, edges = _decode_sketches(batch), []
        for members in _group_by_sorted_keys(np.arange(len(nodes)), buckets):
            path = [int(buckets[members[0]]) % 2**63, *range(1, depths[members[0]])]
            edges += _build_spanning_trees(sketches, members, path, paths)
        src, dst = nodes[np.unique(np.hstack(edges or [np.zeros((2, 0), int)]), axis=1)]
        yield pa.record_batch({"node": src, "reaches": dst}).filter(src != dst)


def _build_spanning_trees(
    sketches: np.ndarray, members: np.ndarray, path: list[int], paths: ChosenPathConfig
) -> Iterator[np.ndarray]:
    """Yield 2 x N edge arrays linking each member of the bucket at `path` to its component root."""
    bucket_sketches = sketches[members]
    if len(members) <= paths.bucket_rows:
        agreement = (bucket_sketches[:, None] == bucket_sketches).sum(
            axis=2, dtype=np.uint8
        )
        yield np.stack(
            [
                members,
                members[
                    label_bipartite_components(agreement >= paths.min_agreement)[0]
                ],
            ]
        )
        return
    rng = np.random.default_rng(path)
    sample = rng.choice(
        bucket_sketches, min(_DRAWS, len(bucket_sketches)), replace=False
    )
    if len(path) == paths.max_depth or _is_dense(sample, paths.threshold):
        yield np.stack([members, np.full_like(members, members[0])])
        return
    num_branches = int(rng.random() + 1 / paths.threshold)
    for branch, tokens in enumerate(
        bucket_sketches.T[rng.integers(SKETCH_SIZE, size=num_branches)], 1
    ):
        order = np.argsort(tokens, kind="stable")
        for child in _group_by_sorted_keys(members[order], tokens[order]):
            yield from _build_spanning_trees(sketches, child, [*path, branch], paths)


def _group_by_sorted_keys(members: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Group `members` by the already sorted `keys`, dropping singleton groups."""
    groups = np.split(members, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
    return [group for group in groups if len(group) > 1]


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by bucket so that no bucket spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        pending = [combined.slice(last_bucket_start)]
        if last_bucket_start:
            yield combined.slice(0, last_bucket_start)
    yield from pending


def _with_shingles(
    docs: DataFrame, members: DataFrame, shingler: Shingler
) -> DataFrame:
    """Add `shingles` to `members`, recomputing them to avoid storing them for every document."""

    def shingle_text(text: str) -> Iterator[tuple]:
        shingles = shingler(text)
        yield fingerprint(shingles), shingles.view(np.int64)

    texts = docs.join(with_join_hint(members), col("doc_id") == col("node"))
    sets = map_texts(
        texts,
        lambda: shingle_text,
        "found binary, shingles array<long>",
        members.columns,
    )
    matching_sets = sets.filter("found = fingerprint").drop("found", "fingerprint")
    return pin_as_table(matching_sets.dropDuplicates(["node"]))
