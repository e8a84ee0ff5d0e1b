"""Database inventory reports: row counts and primary key lookups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, when

from wardbook.functions.text import loose
from wardbook.functions.values import comparison_key
from wardbook.operators.joins import semi_join, aggregate_per_key, union_by_name
from wardbook.schema import BUSINESS_TABLES, CATALOG, COLLECTIONS, TABLES, Table
from wardbook.sources.database import Database


def count_rows(db: Database, tables: Iterable[Table]) -> DataFrame:
    """Return each table's `table_name` and row count (`records`), which is 0 if it is empty."""
    return union_by_name(
        db[table.name].agg(
            lit(table.name).alias("table_name"), count("*").alias("records")
        )
        for table in tables
    )


def volume_check(db: Database, minimum: int = 100) -> DataFrame:
    """Check whether each business table has at least `minimum` rows."""
    status = when(col("records") >= minimum, "OK").otherwise("Needs more data")
    return count_rows(db, BUSINESS_TABLES).withColumn("status", status)


def document_store_summary(db: Database) -> DataFrame:
    """Return each catalog entry with its document count (null for an unknown collection)."""
    row_counts = broadcast(count_rows(db, COLLECTIONS))
    entries = db[CATALOG.name].withColumn("table_name", loose("collection_name"))
    return entries.join(row_counts, "table_name", "left").select(
        "collection_name",
        "business_reason",
        "modelling_choice",
        col("records").alias("documents_stored"),
    )


def rows_by_id(
    db: Database, table: str, ids: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows of `table` whose primary key is in `ids`.

    `ids` can be any size and must contain the primary key column.
    """
    key_field = TABLES[table].fields[0]
    join_key = comparison_key(key_field, col(key_field.name))
    distinct_ids = aggregate_per_key(ids.select(join_key.alias("_id")), ["_id"])
    matched_rows = semi_join(db[table].withColumn("_id", join_key), distinct_ids)
    return matched_rows.select(*(columns or db[table].columns))
