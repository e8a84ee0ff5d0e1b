"""Mix sources according to target weights into shuffled, equally sized shards.

Each source is a stream of its documents in hash order, repeated as needed to reach its target and
split into blocks of words. A binary tree over the shards splits the sources' exact block quotas:
each node samples its left child's counts from the multivariate hypergeometric distribution, which
is equivalent to a global shuffle of all blocks. Each shard thus owns a range of slots in every
source. A keyed permutation maps slots to disjoint blocks, and each shard shuffles its documents
locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    struct,
    xxhash64,
)

from wardbook.llm.expressions import nested_literal, text_or_empty
from wardbook.llm.frames import with_join_hint, explode_buckets, hash_bucket
from wardbook.sources.scratch import pin_as_table

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Per-source totals are collected to the driver, so a corpus with more sources is rejected.
MAX_SOURCES = 200_000
# NumPy's sampler requires fewer than 10^9 items, so the block size grows to respect this limit.
_MAX_BLOCKS = 500_000_000
# Each shard is written by one task, so the shard size grows to respect this limit.
_MAX_SHARDS = 500_000
_SOURCES_SCHEMA = (
    "source:string,stream:int,source_size:long,target:double,quota:long,slices:int"
)


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a data mix.

    Attributes:
        sizes: `doc_id`, `source`, `size` (words), `source_size` and `target` per document.
        draws: One row each time a document is sampled: `doc_id`, `source`, `epoch` (zero-based),
            `words` (number of words sampled), `shard` and `position` in the shard (zero-based).
        shards: The number of shards.
    """

    sizes: DataFrame
    draws: DataFrame
    shards: int

    def ledger(self) -> DataFrame:
        """Return `sizes` with `taken` (words sampled), `n_draws` and `first_shard` per document."""
        draw_stats = self.draws.groupBy(_document_key()).agg(
            F.sum("words").alias("taken"),
            count("*").alias("n_draws"),
            F.min("shard").alias("first_shard"),
        )
        doc_stats = self.sizes.select("*", _document_key()).join(
            draw_stats, "identity", "left"
        )
        return doc_stats.drop("identity").fillna(0, ["taken", "n_draws"])

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` once per draw, one partition per shard, in shuffled order."""
        source_hash = xxhash64("source").alias("source")
        placements = pin_as_table(
            self.draws.select("doc_id", source_hash, "shard", "position")
        )
        keyed_docs = docs.select("doc_id", source_hash, struct("*").alias("row"))
        join_condition = [
            keyed_docs[name].eqNullSafe(placements[name])
            for name in ("doc_id", "source")
        ]
        shard = col("shard").cast("int")
        sharded_docs = keyed_docs.join(
            with_join_hint(placements), join_condition
        ).repartitionById(self.shards, shard)
        return sharded_docs.sortWithinPartitions("shard", "position").select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    whole_documents: bool = True,
    block_words: int = 2048,
    shard_words: int = 1 << 20,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, without shuffling any text.

    `weights` maps sources to weights, or is a callable that builds that mapping from the sources
    found (sorted by code point, null last). Sources without a weight are excluded. Null is treated
    as a regular source. Each source is capped at `max_repeats` epochs, and any shortfall is
    redistributed among the other sources.

    With `whole_documents`, a source misses its target by at most half a document. Otherwise, its
    last draw is truncated to the remaining quota. Documents with no words, including null texts,
    are never sampled. Rows with the same `doc_id` (including null) and source count as one document
    and are sampled together. Other columns are ignored, and empty input yields an empty mix. The
    plan is deterministic given the rows and `seed`.
    """
    spark = docs.sparkSession
    word_count = regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
    doc_sizes = pin_as_table(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )
    source_totals = doc_sizes.groupBy("source").agg(F.sum("size"), count("*"))
    source_rows = source_totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")

    source_sizes = {source: size for source, size, _ in source_rows}
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = compute_source_targets(source_sizes, weights, share, max_repeats)
    streams = [
        {
            "source": source,
            "stream": stream,
            "source_size": size,
            "target": float(targets[source]),
            "quota": round(targets[source]),
            "slices": math.isqrt(num_docs),
        }
        for stream, (source, size, num_docs) in enumerate(source_rows)
    ]
    plan = spark.range(1).select(
        inline(nested_literal(streams, f"array<struct<{_SOURCES_SCHEMA}>>"))
    )
    planned_docs = doc_sizes.join(
        broadcast(plan), doc_sizes.source.eqNullSafe(plan.source)
    ).drop(plan.source)

    quotas = [stream["quota"] for stream in streams]
    block_words = max(block_words, math.ceil(sum(quotas) / _MAX_BLOCKS))
    num_shards = min(_MAX_SHARDS, sum(quotas) // shard_words + 1)
    blocks = assign_blocks_to_shards(
        spark, [-(-quota // block_words) for quota in quotas], num_shards, seed
    )
    draws = _sample_documents(planned_docs, whole_documents, seed)
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64("epoch", "stream", "doc_id", lit(seed)), "stream", "begin"
    )
    return MixPlan(
        planned_docs.select("doc_id", "source", "size", "source_size", "target"),
        draws.withColumn("block", expr(f"begin div {block_words}"))
        .join(blocks, ["stream", "block"])
        .withColumn("position", row_number().over(shuffle_window) - 1)
        .select("doc_id", "source", "epoch", "words", "shard", "position"),
        num_shards,
    )


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Allocate the word budget by weight, redistributing any excess over a source's repeat cap."""
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    budget = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], num_shards: int, seed: int
) -> DataFrame:
    """Return one `(shard, stream, block)` row for each of the `quotas[stream]` blocks per stream.

    Block counts differ by at most one between shards. Each task traverses only the branches that
    cover its own shards, and every node has its own seed, so tasks agree without coordination.
    """
    block_counts = np.array(quotas, np.int64)
    total_blocks = int(block_counts.sum())

    def split_quota(
        low: int, high: int, offsets: np.ndarray, quota: np.ndarray, shard_range: range
    ):
        if high <= shard_range.start or shard_range.stop <= low or not quota.any():
            return
        if high - low == 1:
            yield low, offsets, quota
            return
        middle = (low + high) // 2
        left_total = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        left_quota = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quota, left_total)
        yield from split_quota(low, middle, offsets, left_quota, shard_range)
        yield from split_quota(
            middle, high, offsets + left_quota, quota - left_quota, shard_range
        )

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, offsets, quota in split_quota(
                0, num_shards, np.zeros_like(block_counts), block_counts, shard_range
            ):
                streams = np.repeat(np.arange(len(quota), dtype=np.int32), quota)
                slots = (
                    np.arange(len(streams))
                    + (offsets + quota - quota.cumsum())[streams]
                )
                blocks = _permute_slots(
                    slots, block_counts[streams], streams + seed * len(block_counts)
                )
                columns = {
                    "shard": np.full(len(slots), shard),
                    "stream": streams,
                    "block": blocks,
                }
                yield pa.record_batch(columns)

    return spark.range(num_shards).mapInArrow(
        assign_blocks, "shard long, stream int, block long"
    )


def _permute_slots(
    slots: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Permute each slot within `range(size)` using a keyed, cycle-walking Feistel network."""
    moduli = np.sqrt(sizes).astype(np.int64) + 1
    permuted = slots.copy()
    pending = np.arange(len(slots))
    while len(pending):
        modulus = moduli[pending]
        key = keys[pending].astype(np.int64)
        left, right = np.divmod(permuted[pending], modulus)
        for round_index in range(4):
            hashed = (right + ((4 * key + round_index) << 32)) * 0x5851F42D4C957F2D
            hashed = (hashed ^ (hashed >> 29)) * 0x2545F4914F6CDD1D
            left, right = right, (left + (hashed >> 32)) % modulus
        permuted[pending] = left * modulus + right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted


def _sample_documents(
    planned_docs: DataFrame, whole_documents: bool, seed: int
) -> DataFrame:
    """Return each document occurrence within its stream's quota, with its word offset as `begin`.

    A source of n documents is hashed into sqrt(n) slices. The running sums within a slice and
    across a source's slices each process about sqrt(n) rows, which limits skew from large sources.
    """
    sort_key = xxhash64("doc_id", lit(seed))
    sliced_docs = planned_docs.filter("size > 0").withColumn(
        "slice", hash_bucket(col("slices"), sort_key)
    )
    slice_sizes = sliced_docs.groupBy("stream", "slice").agg(
        F.sum("size").alias("size")
    )
    slice_start = _running_word_offset(Window.partitionBy("stream").orderBy("slice"))
    slice_offsets = slice_sizes.select("stream", "slice", slice_start.alias("start"))
    offset_in_slice = _running_word_offset(
        Window.partitionBy("stream", "slice").orderBy(sort_key, "doc_id")
    )
    size = col("size")
    quota = col("quota")
    offset = col("offset")
    draws = (
        sliced_docs.join(slice_offsets, ["stream", "slice"])
        .withColumn("offset", col("start") + offset_in_slice)
        .filter(offset < quota)
        .withColumn(
            "epoch", explode_buckets(expr("(quota - offset - 1) div source_size + 1"))
        )
        .withColumn("begin", col("epoch") * col("source_size") + offset)
        .withColumn("words", least(size, quota - col("begin")))
    )
    return (
        draws.filter("2 * words >= size").withColumn("words", size)
        if whole_documents
        else draws
    )


def _running_word_offset(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("size").over(cumulative_window) - col("size")


def _document_key() -> Column:
    return struct("doc_id", "source").alias("identity")
