"""Create a database directory from a plain data directory, and upgrade its stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from wardbook.functions.documents import BODY, is_valid_json, with_parsed_json
from wardbook.functions.generated import get_missing_generated_columns, with_parsed_body
from wardbook.functions.numbers import to_money
from wardbook.operators.joins import union_by_name
from wardbook.operators.layout import cluster_by, sort_order
from wardbook.schema import COLLECTIONS, TABLES, Field, FieldKind, Table
from wardbook.session import map_concurrently
from wardbook.sources.database import Database
from wardbook.sources.scratch import scratch_folder
from wardbook.sources.snapshots import Link, Replace, Snapshot
from wardbook.sources.tables import read_validated_schema, read_table, table_path

Layout = Mapping[str, Sequence[str]]

# The most common lookup columns for each table.
ACCESS_PATHS: Layout = {
    "doctors": ["department_id"],
    "patients": ["insurance_provider"],
    "appointments": ["doctor_id", "appointment_date"],
    "billing": ["patient_id"],
    "clinical_notes": ["patient_id", "visit_date"],
    "treatment_records": ["patient_id"],
    "lab_results": ["patient_id", "test_date"],
}


def reload_database(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    file_format: str = "parquet",
    generated: bool = False,
    layout: Layout | None = None,
    marks: Mapping[str, object] | None = None,
) -> Snapshot:
    """Load all nine tables from the data directory `source` into the database at `target`.

    The target is overwritten atomically. Constraints are not checked, but a missing column or type
    mismatch fails the load before anything is written, and invalid JSON is set to null.
    With `generated` and `layout`, the same pass adds the generated columns and clusters the files.
    """

    def load_table(table: Table) -> Replace:
        read_validated_schema(spark, source, table, file_format)
        df = read_table(spark, source, table, file_format)
        sort_cols = _get_sort_orders(layout or {}).get(table.name, [])
        # Range partitioning scans its input twice, so parse JSON after it unless sorting needs it.
        if set(sort_cols) <= set(table.columns):
            df = _with_valid_json(cluster_by(df, sort_cols), table, generated)
        else:
            df = cluster_by(_with_valid_json(df, table, generated), sort_cols)
        return Replace(df, sorted_by=sort_cols)

    writes = dict(zip(TABLES, map_concurrently(spark, load_table, TABLES.values())))
    return Snapshot.latest(spark, target).emptied().commit(writes, marks)


def _get_sort_orders(layout: Layout) -> dict[str, list[str]]:
    return {name: sort_order(keys, TABLES[name].key) for name, keys in layout.items()}


def _with_valid_json(rows: DataFrame, table: Table, generated: bool) -> DataFrame:
    for name in (field.name for field in table.fields if field.kind is FieldKind.JSON):
        add_generated = generated and table in COLLECTIONS
        rows = (
            with_parsed_body(rows, table.name)
            if add_generated
            else with_parsed_json(rows, name, BODY)
        )
        is_valid = isnotnull(BODY) | is_valid_json(name)
        rows = rows.withColumn(name, when(is_valid, col(name))).drop(BODY)
    return rows


def link_database(
    spark: SparkSession, source: str, target: str, inspect: Iterable[Table] = ()
) -> Snapshot:
    """Create a database that references the Parquet files in `source` without copying them.

    Changes are written to `target` and never modify `source`, which is useful for trial runs.
    Tables use their declared schema; those in `inspect` use the full schema of their files.
    """
    file_schemas = map_concurrently(
        spark, lambda t: (t.name, read_validated_schema(spark, source, t)), inspect
    )
    schemas = {name: table.schema for name, table in TABLES.items()} | dict(
        file_schemas
    )
    links = {
        name: Link(table_path(source, name), schema) for name, schema in schemas.items()
    }
    return Snapshot.latest(spark, target).emptied().commit(links)


def trial_database(
    spark: SparkSession, source: str, inspect: Iterable[Table] = ()
) -> str:
    """Create a scratch database linked to the tables in `source` and return its path."""
    return link_database(spark, source, scratch_folder(spark, "database"), inspect).root


def reconcile(db: Database) -> DataFrame:
    """Compute control totals per declared column, for reconciling a copy with its source.

    `filled` is the non-null count. `total` is the sum of numeric values or string lengths, and is
    null for id, date and JSON columns.
    """

    def build_column_stats(field: Field) -> Column:
        if field.kind in (FieldKind.ID, FieldKind.DATE, FieldKind.JSON):
            total = lit(None)
        else:
            is_numeric = field.kind in (FieldKind.INT, FieldKind.MONEY)
            total = to_money(
                F.sum(field.name if is_numeric else length(field.name)), 28
            )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("records"),
            count(field.name).alias("filled"),
            total.alias("total"),
        )

    return union_by_name(
        db[name]
        .agg(array(*map(build_column_stats, table.fields)).alias("columns"))
        .select(lit(name).alias("table_name"), inline("columns"))
        for name, table in TABLES.items()
    )


def add_generated_columns(spark: SparkSession, database: str) -> Snapshot:
    """Backfill missing generated columns in the collections. Existing columns are unchanged."""
    snapshot = Snapshot.latest(spark, database)
    db = Database.from_snapshot(snapshot)
    to_backfill = [
        table.name
        for table in COLLECTIONS
        if get_missing_generated_columns(db[table.name], table.name)
    ]
    return snapshot.commit({name: Replace(db.complete(name)) for name in to_backfill})


def cluster_tables(
    spark: SparkSession, database: str, layout: Layout = ACCESS_PATHS
) -> Snapshot:
    """Rewrite tables sorted by the given columns, so that lookups on them scan fewer files.

    Tables that already have this sort order and no later writes are skipped. Each table is
    published as soon as it is written, so an interrupted run keeps its completed tables.
    """
    base_snapshot, publish_lock = Snapshot.latest(spark, database), Lock()
    latest_snapshot = base_snapshot

    def cluster_table(name: str) -> None:
        nonlocal latest_snapshot
        sort_cols = _get_sort_orders(layout)[name]
        if base_snapshot.tables[
            name
        ].sorted_by != sort_cols or not base_snapshot.is_compact(name):
            replacement = Replace(
                cluster_by(base_snapshot.read(name), sort_cols), sorted_by=sort_cols
            )
            staged = base_snapshot.write({name: replacement})
            with publish_lock:
                latest_snapshot = latest_snapshot.publish(staged)

    map_concurrently(spark, cluster_table, layout)
    return latest_snapshot


def compact(spark: SparkSession, folder: str) -> Snapshot:
    """Compact each table fragmented by appends or merges into a single set of files."""
    snapshot = Snapshot.latest(spark, folder)
    to_compact = [name for name in snapshot.tables if not snapshot.is_compact(name)]
    return snapshot.commit(
        {name: Replace(snapshot.read(name).hint("rebalance")) for name in to_compact}
    )
