"""Pre-load audits of an incoming delivery, so that the sender can fix all errors at once."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wardbook import rules
from wardbook.audits.faults import (
    get_cell_error,
    build_column_specs,
    get_document_error,
    filter_not_null,
)
from wardbook.functions.documents import (
    BODY,
    json_members,
    variant_to_text,
    with_parsed_json,
)
from wardbook.functions.text import loose
from wardbook.operators.joins import semi_join, aggregate_per_key, union_by_name
from wardbook.schema import BUSINESS_TABLES, Field, Table
from wardbook.sources.database import Database
from wardbook.sources.delivery import (
    PAYLOAD,
    get_lines_for_tables,
    offered_text,
    get_source_column,
)
from wardbook.sources.scratch import pin_as_table

# Maps each schema field that is delivered outside the payload to its top-level source column.
_TOP_LEVEL_COLUMNS = {
    field.name: get_source_column(table, field)
    for table in BUSINESS_TABLES
    for field in table.supplied
    if get_source_column(table, field)
}


def audit_incoming_values(delivery: DataFrame) -> DataFrame:
    """Return one row per line and invalid column. A malformed payload counts as a single error.

    Duplicate lines produce identical errors, so only the errors are shuffled for deduplication.
    """
    table_name = col("table_name")
    column_name = col("column.name")
    lines_df = delivery.filter(table_name.isin([t.name for t in BUSINESS_TABLES]))
    lines_df = with_parsed_json(
        with_parsed_json(lines_df, "payload", PAYLOAD), "document", BODY
    )
    line_columns = {
        "members": json_members(PAYLOAD),
        "document_fault": get_document_error(),
    }
    specs = (
        when(table_name == t.name, build_column_specs(t.supplied))
        for t in BUSINESS_TABLES
    )
    cells_df = lines_df.withColumns(line_columns).withColumn(
        "column", explode(coalesce(*specs))
    )
    is_malformed = isnull("members") & ~column_name.isin(*_TOP_LEVEL_COLUMNS)
    validated_df = cells_df.withColumn("text", _extract_cell_text()).select(
        "line_id",
        when(is_malformed, "payload").otherwise(column_name).alias("column_name"),
        "table_name",
        when(is_malformed, rules.MALFORMED).otherwise(get_cell_error()).alias("fault"),
    )
    return filter_not_null(validated_df, "fault").distinct()


def _extract_cell_text() -> Column:
    """Extract a cell's text from the payload's `members` map or from a top-level column."""
    column_name = col("column.name")
    member = try_element_at("members", column_name)
    payload_text = when(member.isNull(), col("column.default")).otherwise(
        variant_to_text(member)
    )
    text = when(~column_name.isin(*_TOP_LEVEL_COLUMNS), payload_text)
    for field_name, source_column in _TOP_LEVEL_COLUMNS.items():
        text = text.when(column_name == field_name, col(source_column).cast("string"))
    return text


def audit_incoming_keys(db: Database, delivery: DataFrame) -> DataFrame:
    """Find primary and unique key values that are duplicated in the delivery or already stored.

    Stored values are pre-filtered with a semi join on the hashes of the incoming keys.
    """

    def build_key_structs(table: Table, get_text: Callable[[Field], Column]) -> Column:
        return array(
            *(
                struct(
                    lit(field.name).alias("column_name"), get_text(field).alias("text")
                )
                for field in table.unique_fields
            )
        )

    def get_incoming_keys(table: Table) -> Column:
        key_structs = build_key_structs(table, partial(offered_text, table))
        return when(col("table_name") == table.name, key_structs)

    def get_stored_keys(table: Table) -> DataFrame:
        key_structs = build_key_structs(
            table, lambda field: col(field.name).cast("string")
        )
        return db[table.name].select(
            lit(table.name).alias("table_name"), inline(key_structs)
        )

    group_columns = ["table_name", "column_name", "key"]

    def add_key_and_hash(df: DataFrame) -> DataFrame:
        df = df.filter(isnotnull("text")).withColumn("key", loose("text"))
        return df.withColumn("hash", xxhash64(*group_columns))

    key_cells = inline(coalesce(*map(get_incoming_keys, BUSINESS_TABLES)))
    incoming_df = get_lines_for_tables(delivery, BUSINESS_TABLES).select(
        "line_id", "table_name", key_cells
    )
    incoming_df = pin_as_table(add_key_and_hash(incoming_df))
    stored_df = semi_join(
        add_key_and_hash(union_by_name(map(get_stored_keys, BUSINESS_TABLES))),
        aggregate_per_key(incoming_df, ["hash"]),
    )
    return (
        union_by_name([incoming_df, stored_df])
        .groupBy(group_columns)
        .agg(
            F.min("text").alias("key_value"),
            count_if(isnull("line_id")).alias("stored_rows"),
            count("line_id").alias("incoming_lines"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter("incoming_lines > 0 and incoming_lines + stored_rows > 1")
        .drop("key")
    )
