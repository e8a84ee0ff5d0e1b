"""Join-based upserts that reduce each key's ordered requests to one change per stored row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, max_by, min_by, struct

from wardbook.operators.joins import aggregate_per_key, anti_join

FIRST_REQUEST = "first_request"
LAST_REQUEST = "last_request"


@dataclass(frozen=True)
class Merge:
    """A table change that deletes the rows matching `keys` and inserts `rows`.

    Both may be read more than once, so they should derive from materialised data.
    """

    keys: DataFrame
    rows: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, *key_cols: str, removed: Column | None = None) -> Merge:
        """Build a merge that upserts `df` on `key_cols`, deleting instead where `removed` holds."""
        return cls(df.select(*key_cols), df if removed is None else df.filter(~removed))

    def __call__(self, stored: DataFrame) -> DataFrame:
        """Apply the merge to `stored`, which may be any subset containing all rows to delete."""
        unchanged = anti_join(stored, self.keys)
        return (
            unchanged
            if self.rows is None
            else unchanged.unionByName(self.rows.select(stored.columns))
        )


def latest_per_key(
    df: DataFrame, keys: list[str], order_col: Column | str
) -> DataFrame:
    """Return each key's row with the largest `order_col`, pre-aggregating before the shuffle."""
    value_struct = struct(*(column for column in df.columns if column not in keys))
    latest = df.groupBy(*keys).agg(max_by(value_struct, order_col).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def compute_upserts(
    stored: DataFrame,
    requests: DataFrame,
    merge_key: Column,
    order_col: str,
    insert_only_cols: list[str],
) -> DataFrame:
    """Return the rows inserted or updated by upserting `requests` sequentially by `order_col`.

    A request updates every stored row with the same `merge_key`, or inserts a row if none matches.
    `insert_only_cols` keep their stored values, or take the first request's for a new row. All
    other columns come from the last request. `first_request` and `last_request` hold the
    `order_col` values of those two requests.
    """
    update_struct = struct(
        *(
            column
            for column in requests.columns
            if column not in (*insert_only_cols, order_col)
        )
    )
    aggregated = aggregate_per_key(
        requests.withColumn("_match", merge_key),
        ["_match"],
        min_by(struct(*insert_only_cols), order_col).alias("_first"),
        max_by(update_struct, order_col).alias("_last"),
        F.min(order_col).alias(FIRST_REQUEST),
        F.max(order_col).alias(LAST_REQUEST),
    )
    existing = stored.select(
        merge_key.alias("_match"), struct(*insert_only_cols).alias("_stored")
    )
    return (
        aggregated.join(existing, "_match", "left")
        .withColumn("_kept", coalesce("_stored", "_first"))
        .select("_kept.*", "_last.*", FIRST_REQUEST, LAST_REQUEST)
    )
