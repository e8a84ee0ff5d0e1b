"""Readers for tables and feeds stored in a plain folder at `<folder>/<name>.<format>`.

Each path may be a single file or a folder of files. Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardbook.schema import Feed, Table
from wardbook.session import configure_session

# Shared read and write options for a lossless round trip in each format. They distinguish nulls
# from empty strings and preserve surrounding whitespace, quotes and line breaks.
FORMATS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", "ignoreNullFields": "false"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of the table or feed `name` in a plain folder."""
    return f"{folder}/{name}.{file_format}"


def read_files(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read `paths` with `schema`, or return an empty DataFrame if there are no paths."""
    if not paths:
        return empty_table(spark, schema)
    return configure_session(spark).read.load(
        paths, file_format, schema, **FORMATS[file_format]
    )


def read_table(
    spark: SparkSession, folder: str, source: Table | Feed, file_format: str = "parquet"
) -> DataFrame:
    """Read a table or feed from a plain folder using its declared schema."""
    path = table_path(folder, source.name, file_format)
    return read_files(spark, [path], source.schema, file_format)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can eliminate from joins and unions."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def read_validated_schema(
    spark: SparkSession, folder: str, table: Table, file_format: str = "parquet"
) -> StructType:
    """Return the file schema of `table` after validating it against the declared schema.

    Spark silently reads missing columns as nulls, so the schema must be checked before loading.
    JSON and CSV store no types; for those, a mistyped value or a wrong header fails at read time.
    """
    if file_format in ("json", "csv"):
        return table.schema
    file_schema = spark.read.load(
        table_path(folder, table.name, file_format), file_format
    ).schema
    actual_types = {field.name: field.dataType for field in file_schema}
    for field in table.fields:
        if field.name not in actual_types:
            raise SchemaMismatch(f"{table.name}.{field.name} is missing")
        if actual_types[field.name] != field.data_type:
            raise SchemaMismatch(
                f"{table.name}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.data_type.simpleString()}"
            )
    return file_schema


def get_distinct_requests(df: DataFrame, feed: Feed, condition: Column) -> DataFrame:
    """Filter a feed by `condition` and deduplicate redelivered rows."""
    return df.filter(condition).dropDuplicates([feed.order])
