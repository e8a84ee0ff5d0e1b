"""Helpers to convert rows between Python, Parquet and Spark, and to compare DataFrames."""

from __future__ import annotations

import json
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.values import ABSENT, parse
from wardbook import Database
from wardbook.schema import CALLS, CHANGE_LOG, DELIVERY, TABLES

SOURCES = TABLES | {feed.name: feed for feed in (CALLS, DELIVERY, CHANGE_LOG)}

_JSON_COLUMNS = ("document", "example_document", "medications", "record")


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named table or feed. Missing keys become null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCES[name].schema))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def database(spark: SparkSession, **tables: list[dict]) -> Database:
    return Database.from_frames(
        spark, {name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def write_folder(folder: Path, data: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table and feed. Those missing from `data` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCES:
        pq.write_table(
            make_arrow_table(name, data.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@cache
def read_folder(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SOURCES
    }


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _normalise_for_comparison(column, value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if (
        column in _JSON_COLUMNS
        and isinstance(value, str)
        and parse(value) is not ABSENT
    ):
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return repr(value) if isinstance(value, dict | list) else value


def assert_same_rows(actual_df: DataFrame, expected_rows, columns=None) -> None:
    """Assert that the rows match, ignoring row order and JSON formatting.

    `actual_df` must have exactly `columns`, given as a list or a space-separated string. They
    default to the keys of the expected rows. Missing keys are treated as null.
    """
    expected_rows = list(expected_rows)
    if columns is None:
        columns = {key for row in expected_rows for key in row} or actual_df.columns
    columns = columns.split() if isinstance(columns, str) else list(columns)
    assert sorted(actual_df.columns) == sorted(columns)

    def count_rows(rows):
        return Counter(
            tuple(_normalise_for_comparison(c, row.get(c)) for c in columns)
            for row in rows
        )

    actual = count_rows(collect_dicts(actual_df))
    expected = count_rows(expected_rows)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not unexpected and not missing, f"{columns}\n{unexpected=}\n{missing=}"
