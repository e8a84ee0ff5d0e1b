"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Broadcast threshold in rows, about 60 MB for a table with a few numeric columns.
_BROADCAST_ROWS = 500_000


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a hint for joining a pinned table with a few numeric columns to the document texts.

    Counts the rows and broadcasts the table if it is small enough. Otherwise uses a shuffle hash
    join, which shuffles the texts but avoids sorting them.
    """
    return df.hint("broadcast" if df.count() <= _BROADCAST_ROWS else "shuffle_hash")


def sample_by_hash(rows: DataFrame, size: int, *key: Column | str) -> DataFrame:
    """Sample up to `size` rows by the hash of `key`, independently of partitioning.

    Rows are prefiltered to low hashes before sorting; otherwise every task would emit `size` rows.
    """
    key_hash = xxhash64(*key)
    fraction = (2 * size + 100) / max(
        rows.agg(approx_count_distinct(key_hash)).first()[0], 1
    )
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(size)
    )


def hash_bucket(num_buckets: Column | int, *key: Column | str) -> Column:
    """Hash `key` to a bucket index in `[0, num_buckets)`."""
    return pmod(xxhash64(*key), lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: Column | str) -> Column:
    """Generate one row per bucket index in `[0, num_buckets)`."""
    count = col(num_buckets) if isinstance(num_buckets, str) else num_buckets
    return explode(sequence(lit(0), count.cast("int") - 1))
