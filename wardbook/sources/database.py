"""Lazy DataFrame access to the nine stored tables, and the change sets applied to them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit

from wardbook.functions.generated import (
    get_missing_generated_columns,
    with_parsed_body,
    with_generated_columns,
)
from wardbook.operators.merge import Merge
from wardbook.schema import TABLES
from wardbook.session import configure_session
from wardbook.sources.snapshots import Snapshot
from wardbook.sources.tables import empty_table, read_table

REJECT_REASON = "reject_reason"
ASSIGNED_ID = "assigned_id"
WRITTEN_KEY = "written_key"


@dataclass(frozen=True)
class Changes:
    """The change set produced by a writer. Nothing is persisted until a plan commits it.

    Attributes:
        outcomes: All requests, with a null `reject_reason` for accepted ones. Writers that
            assign ids add `assigned_id`, and writers that overwrite rows add `written_key`.
        inserted: Rows to insert, by table. Applied after `merged`.
        merged: Existing rows to delete and their replacements, by table.
        details: Optional writer-specific report on the affected rows.
        verify: Post-write check that raises if the database is not in the expected state.
    """

    outcomes: DataFrame
    inserted: Mapping[str, DataFrame] = field(default_factory=dict)
    merged: Mapping[str, Merge] = field(default_factory=dict)
    details: DataFrame | None = None
    verify: Callable[[Database], None] | None = None

    def new_rows(self, table: str) -> list[DataFrame]:
        """Return the DataFrames to be merged or inserted into `table`."""
        merged_df = self.merged[table].rows if table in self.merged else None
        return [df for df in (merged_df, self.inserted.get(table)) if df is not None]


def accepted(outcomes: DataFrame) -> DataFrame:
    """Return the accepted requests."""
    return outcomes.filter(isnull(REJECT_REASON))


def filter_rejected(outcomes: DataFrame) -> DataFrame:
    """Return the rejected requests."""
    return outcomes.filter(isnotnull(REJECT_REASON))


def outcome(success_label: str) -> Column:
    """Build the `outcome` column: the reject reason, or `success_label` if there is none."""
    return coalesce(REJECT_REASON, lit(success_label)).alias("outcome")


class Database:
    """An immutable view of the nine tables. Each table is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = configure_session(spark)
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Database:
        """Create a database from a plain folder with tables at `<folder>/<name>.<file_format>`."""
        return cls(
            spark, lambda name: read_table(spark, folder, TABLES[name], file_format)
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> Database:
        """Create a database from DataFrames. Omitted tables are empty."""

        def load_table(name: str) -> DataFrame:
            return (
                tables[name]
                if name in tables
                else empty_table(spark, TABLES[name].schema)
            )

        return cls(spark, load_table)

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> Database:
        """Create a database from a snapshot of a database folder."""
        return cls(snapshot.spark, snapshot.read)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Database:
        """Open the latest snapshot in `folder`, falling back to plain Parquet tables."""
        snapshot = Snapshot.latest(spark, folder)
        return (
            cls.from_snapshot(snapshot)
            if snapshot.version
            else cls.from_folder(spark, folder)
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table as stored. A collection may be missing its generated columns."""
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def complete(self, name: str) -> DataFrame:
        """Return a table with its generated columns, computing them only if they are not stored."""
        return with_generated_columns(self[name], name)

    def documents(self, name: str, prunable: bool = False) -> DataFrame:
        """Return a collection with generated columns and a parsed body (see `with_parsed_body`)."""
        return with_parsed_body(self[name], name, prunable)

    def gains_columns(self, name: str, changes: Changes) -> bool:
        """Return whether `changes` add generated columns that the collection is missing."""
        missing_columns = set(get_missing_generated_columns(self[name], name))
        return any(missing_columns & set(df.columns) for df in changes.new_rows(name))

    def apply(self, changes: Changes) -> Database:
        """Return a new database with `changes` applied, leaving this one unchanged."""

        def load_table(name: str) -> DataFrame:
            df = (
                self.complete(name) if self.gains_columns(name, changes) else self[name]
            )
            if name in changes.merged:
                df = changes.merged[name](df)
            if name in changes.inserted:
                df = df.unionByName(changes.inserted[name].select(df.columns))
            return df

        return Database(self.spark, load_table)
