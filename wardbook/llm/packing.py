"""Pack documents into full training sequences with balanced compute cost.

With attention masked between documents, a chunk of n tokens costs `linear * n + quadratic * n²`.
Chunks are assigned longest first, each to the lowest-cost sequence with enough remaining capacity.
They are hash-partitioned into pools of bounded size, and the pools are packed in parallel.
"""

from __future__ import annotations

import heapq
import math
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    rpad,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wardbook.llm.frames import hash_bucket
from wardbook.llm.tasks import BatchReader, BoundedCache, map_text_batches
from wardbook.llm.vocabulary import PUNCTUATION, PreTokenSplitter, load_tokenizer
from wardbook.operators.joins import semi_join, union_by_name, anti_join
from wardbook.operators.ordered import (
    count_before,
    find_skewed_groups,
    with_running_aggregates,
)
from wardbook.sources.scratch import pin_as_table

_ID_BYTES = 4
# Duplicates of a chunk share a pool up to this count; above it, they are salted across all pools.
_DUPLICATE_THRESHOLD = 16
_PLACEMENT_SCHEMA = "sequence_id long, offset long, sequence_cost double"
# Whole-text and per-word encodings of this text match only if the tokenizer discards whitespace.
_TOKENIZER_PROBE_TEXT = " The  first\tline,\nthen ÉTÉ: it's 12 (or 3.5)!? \r\n"


@dataclass(frozen=True)
class AttentionCost:
    """Training cost of a chunk as a function of its length.

    The defaults model a transformer with hidden size 1024, whose layers use 24 d² operations per
    token for projections and 4 d per token pair for attention.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, length: int) -> float:
        return length * (self.linear + self.quadratic * length)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    cost: AttentionCost = AttentionCost(),
) -> DataFrame:
    """Tokenize and chunk documents, then assign the chunks to training sequences."""
    return assign_sequences(
        tokenize_and_chunk(docs, tokenizer_file, end_id, capacity), capacity, cost
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each row's text, append `end_id`, and split only documents longer than `capacity`.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian unsigned 32-bit).
    Null or empty text yields only `end_id`. Duplicate rows, such as upsampled documents, produce
    duplicate chunks. A null `doc_id` is preserved and other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_file)
    )
    chunk_schema = "start long, length long, doc_tokens long, ids binary"
    return map_text_batches(
        docs, partial(_cutter, tokenizer_broadcast, end_id, capacity), chunk_schema
    )


def assign_sequences(
    chunks: DataFrame,
    capacity: int = 4096,
    cost: AttentionCost = AttentionCost(),
    pool_sequences: int = 512,
    pool_chunks: int = 50_000,
) -> DataFrame:
    """Add `sequence_id`, `offset` (contiguous from 0) and `sequence_cost` to every chunk.

    `chunks` requires `doc_id`, `start` and a `length` of at most `capacity`. Other columns are
    preserved unless they share a name with an added column. A pool holds about `pool_sequences`
    sequences or `pool_chunks` chunks, whichever is smaller. Ties on length are broken by `doc_id`
    and `start`, so the result is deterministic. Empty input returns no rows.
    """
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    chunks = pin_as_table(chunks.drop(*placement_schema.names))
    schema = StructType([*chunks.schema, *placement_schema])
    num_chunks, num_tokens = chunks.agg(
        count("*"), coalesce(F.sum("length"), lit(0))
    ).first()
    num_pools = max(
        1,
        math.ceil(num_tokens / (capacity * pool_sequences)),
        math.ceil(num_chunks / pool_chunks),
    )

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        pool = pool.drop_columns("_pool").sort_by(sort_keys)
        sequences, offsets, costs = balance_sequences(
            pool["length"].to_pylist(), capacity, cost
        )
        sequence_ids = [sequence * num_pools + key[0].as_py() for sequence in sequences]
        placement_columns = (
            sequence_ids,
            offsets,
            [costs[sequence] for sequence in sequences],
        )
        return pa.table(
            [*pool.columns, *map(pa.array, placement_columns)], schema.names
        )

    pool_col = hash_bucket(num_pools, "_piece", "_copy").alias("_pool")
    pooled_df = _with_copy_numbers(chunks).select(*chunks.columns, pool_col)
    return pooled_df.groupBy("_pool").applyInArrow(pack_pool, schema)


def _with_copy_numbers(chunks: DataFrame) -> DataFrame:
    """Add a `_piece` hash key and a `_copy` salt that numbers heavily duplicated chunks."""
    keyed_df = chunks.withColumns(
        {"_piece": xxhash64("doc_id", "start"), "_copy": lit(0)}
    )
    frequent_keys = (
        keyed_df.groupBy("_piece")
        .count()
        .filter(col("count") > _DUPLICATE_THRESHOLD)
        .select("_piece")
    )
    if (frequent_keys := pin_as_table(frequent_keys)).isEmpty():
        return keyed_df
    duplicates_df = semi_join(keyed_df, frequent_keys)
    aggregates = {"_copy": count_before()}
    skewed_groups = find_skewed_groups(duplicates_df.select("_piece"))
    return union_by_name(
        [
            anti_join(keyed_df, frequent_keys),
            with_running_aggregates(
                duplicates_df, ["_piece"], ["length"], aggregates, skewed_groups
            ),
        ]
    )


def build_sequences(packed: DataFrame, pad_id: int, capacity: int = 4096) -> DataFrame:
    """Return one row per sequence with padded `ids` and its chunks' ordered `doc_ids` and `lengths`."""
    chunk = F.struct("offset", "doc_id", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(chunk)).alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        rpad(ids, capacity * _ID_BYTES, lit(_pack_token_ids([pad_id]))).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def balance_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> tuple[list[int], list[int], list[float]]:
    """Bin-pack descending `lengths`; return each chunk's sequence and offset, and sequence costs.

    A sequence added midway would stay nearly empty, so packing starts from a lower bound on the
    sequence count and restarts with more sequences until every chunk fits.
    """
    if max(lengths) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens exceeds the capacity of {capacity}"
        )
    num_sequences = max(
        1, math.ceil(sum(lengths) / capacity), sum(2 * n > capacity for n in lengths)
    )
    while True:
        sequences, offsets, unassigned_tokens = [], [], 0
        used_tokens = [0] * num_sequences
        costs = [0.0] * num_sequences
        cost_heap = [(0.0, sequence) for sequence in range(num_sequences)]
        usage_heap = []
        for length in lengths:
            while usage_heap and usage_heap[0][0] + length <= capacity:
                _, sequence = heapq.heappop(usage_heap)
                heapq.heappush(cost_heap, (costs[sequence], sequence))
            if not cost_heap:
                unassigned_tokens += length
                continue
            _, sequence = heapq.heappop(cost_heap)
            sequences.append(sequence)
            offsets.append(used_tokens[sequence])
            used_tokens[sequence] += length
            costs[sequence] += cost(length)
            heapq.heappush(usage_heap, (used_tokens[sequence], sequence))
        if not unassigned_tokens:
            return sequences, offsets, costs
        num_sequences += math.ceil(unassigned_tokens / capacity)


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _make_batch_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], list[bytes]]:
    """Build a batch encoder that deduplicates words if per-word and whole-text encodings match."""
    splitter = PreTokenSplitter(tokenizer)
    tokenize_word = tokenizer.model.tokenize
    translation_table = splitter.spelling
    word_cache = BoundedCache(
        lambda word: _pack_token_ids(
            [token.id for token in tokenize_word(word.translate(translation_table))]
        )
    )
    text_cache = BoundedCache(
        lambda text: _pack_token_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )
    )

    def encode_cached(cache: BoundedCache, strings: pa.Array) -> pa.Array:
        dict_array = strings.dictionary_encode()
        ids = map(
            cache.__getitem__, dict_array.dictionary.to_numpy(zero_copy_only=False)
        )
        return pa.array(list(ids), pa.binary()).take(dict_array.indices)

    def encode_by_word(texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_array = word_lists.flatten().dictionary_encode()
        words = dict_array.dictionary
        suffixes = pc.utf8_ltrim(words, splitter.letters)
        is_plain_word = pc.equal(pc.ascii_ltrim(suffixes, PUNCTUATION), "")
        ids = pc.binary_join_element_wise(
            encode_cached(
                word_cache,
                pc.if_else(is_plain_word, pc.ascii_rtrim(words, PUNCTUATION), ""),
            ),
            encode_cached(text_cache, pc.if_else(is_plain_word, suffixes, words)),
            b"",
        )
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(dict_array.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def encode_by_text(texts: pa.Array) -> list[bytes]:
        return encode_cached(text_cache, texts).to_pylist()

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = pa.array([_TOKENIZER_PROBE_TEXT, *added_tokens])
    return (
        encode_by_word
        if encode_by_word(probe) == encode_by_text(probe)
        else encode_by_text
    )


def _cutter(shared: Broadcast, end_id: int, capacity: int) -> BatchReader:
    encode = _make_batch_encoder(shared.value)
    end_bytes = _pack_token_ids([end_id])

    def split_into_chunks(ids: bytes) -> Iterator[tuple]:
        num_tokens = len(ids) // _ID_BYTES
        for start in range(0, num_tokens, capacity):
            chunk = ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
            yield start, len(chunk) // _ID_BYTES, num_tokens, chunk

    return lambda texts: (split_into_chunks(ids + end_bytes) for ids in encode(texts))
