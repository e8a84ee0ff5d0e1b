"""Column expressions that process arrays and long strings in linear or near-linear time."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    crc32,
    from_json,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    substr,
    transform,
    try_element_at,
)

_CHUNK_SIZE = 1024


def text_or_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return coalesce(name, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, avoiding one Spark call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup(table: Mapping[str, Any], value_type: str, key: Column) -> Column:
    """Look up `key` in a constant table, returning null if it is missing.

    Spark map lookups are linear scans, so the table is hash-partitioned into many small maps.
    """
    buckets: list[dict[str, Any]] = [{} for _ in range(len(table) // 4 + 1)]
    for name, value in table.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    bucket_index = (crc32(key.cast("binary")) % len(buckets)).cast("int")
    return try_element_at(
        get(nested_literal(buckets, f"array<map<string,{value_type}>>"), bucket_index),
        key,
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements at each position of an integer array.

    Appending to the result one element at a time would copy it on every step. Instead, block sums
    are precomputed, so each element only adds up the earlier block sums and part of its own block.
    """

    def scan_by_block(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        block_starts = sequence(lit(0), size(values), block_size)

        def sum_prefix(block_sums: Column, i: Column) -> Column:
            preceding_sum = total(F.slice(block_sums, 1, (i / block_size).cast("int")))
            return preceding_sum + total(
                F.slice(values, i - i % block_size + 1, i % block_size)
            )

        return let(
            transform(
                block_starts,
                lambda start: total(F.slice(values, start + 1, block_size)),
            ),
            lambda block_sums: transform(
                values, lambda _, i: sum_prefix(block_sums, i)
            ),
        )

    return let(numbers, scan_by_block)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract a substring of `text` for each `(start, end)` span of zero-based code point offsets.

    Seeking to an offset in UTF-8 requires a scan from the start, so the text is chunked once and
    each span is extracted from the few chunks it overlaps.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        offset = span["start"] % _CHUNK_SIZE
        length = span["end"] - span["start"]
        first_chunk = (span["start"] / _CHUNK_SIZE).cast("int") + 1
        span_chunks = F.slice(
            chunks, first_chunk, ceil((offset + length) / _CHUNK_SIZE).cast("int")
        )
        return substr(
            array_join(span_chunks, ""), (offset + 1).cast("int"), length.cast("int")
        )

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0),
        lambda chunks: transform(spans, lambda span: extract_span(chunks, span)),
    )
