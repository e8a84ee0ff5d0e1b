"""Select standalone (non-transactional) statements from the change log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from wardbook.schema import CHANGE_LOG, Table
from wardbook.sources.tables import get_distinct_requests


def statements(log: DataFrame, op: str, tables: Iterable[Table]) -> DataFrame:
    """Return the deduplicated standalone `op` statements that target any of `tables`."""
    is_target_table = col("table_name").isin([table.name for table in tables])
    return get_distinct_requests(
        log, CHANGE_LOG, isnull("txn_id") & (col("op") == op) & is_target_table
    )


def targets_table(table: Table) -> Column:
    """Return whether a statement targets `table`."""
    return col("table_name") == table.name


def target_id(tables: Iterable[Table], prefix: str = "") -> Column:
    """Return the id in the column named `prefix` plus the key of the statement's target table."""
    return coalesce(
        *(when(targets_table(table), col(prefix + table.key)) for table in tables)
    )
