"""Profiling of the JSON paths and value types found in the schemaless collections."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    create_map,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    regexp_count,
    schema_of_variant,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from wardbook.functions.documents import (
    BODY,
    is_valid_json,
    json_value,
    with_parsed_json,
)
from wardbook.operators.joins import union_by_name
from wardbook.schema import COLLECTIONS
from wardbook.sources.database import Database
from wardbook.sources.scratch import materialise

_PATHS_SCHEMA = "array<struct<path: string, json_type: string>>"
_SCALAR_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def document_path_profile(db: Database) -> DataFrame:
    """Count occurrences and documents for each JSON path and value type in each collection.

    Documents are traversed in the JVM and pre-aggregated by their path list, which many share.
    The Python fallback handles only valid JSON that Spark's parser rejects, which happens from
    about 1,000 nesting levels.
    """
    raw_documents = union_by_name(
        db[table.name].select(lit(table.name).alias("collection_name"), "document")
        for table in COLLECTIONS
    )
    is_parsed = isnotnull(BODY)
    invalid = array(struct(lit("$").alias("path"), lit("invalid").alias("json_type")))
    shapes = materialise(
        with_parsed_json(raw_documents, "document", BODY)
        .groupBy(
            "collection_name",
            when(is_parsed, _extract_typed_paths(json_value(BODY)))
            .otherwise(invalid)
            .alias("paths"),
            when(~is_parsed & is_valid_json("document"), col("document")).alias(
                "refused"
            ),
        )
        .count()
    )
    unparsed = shapes.filter(isnotnull("refused"))
    if not unparsed.isEmpty():
        shapes = union_by_name(
            [shapes.filter(isnull("refused")), _extract_paths_in_python(unparsed)]
        )
    all_paths = col("paths")
    distinct_paths = array_distinct("paths")
    path_counts = union_by_name(
        shapes.select("collection_name", inline(paths), col("count").alias(name))
        for paths, name in ((all_paths, "occurrences"), (distinct_paths, "documents"))
    )
    return path_counts.groupBy("collection_name", "path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")
    )


def _extract_typed_paths(root: Column) -> Column:
    """Extract the path and type of every value in the parsed `document`, breadth first."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(
            path.alias("path"),
            value.alias("value"),
            try_variant_get(value, "$", "map<string,variant>").alias("members"),
            try_variant_get(value, "$", "array<variant>").alias("items"),
        )

    def get_children(parent: Column) -> Column:
        path = parent["path"]
        members = transform(
            map_entries(parent["members"]),
            lambda member: make_node(
                concat(path, lit("."), member["key"]), member["value"]
            ),
        )
        items = transform(
            parent["items"], lambda x: make_node(concat(path, lit("[*]")), x)
        )
        return coalesce(members, items, array())

    def to_typed_path(node: Column) -> Column:
        type_names = create_map(
            *(lit(name) for pair in _SCALAR_TYPES.items() for name in pair)
        )
        scalar_type = try_element_at(type_names, schema_of_variant(node["value"]))
        json_type = (
            when(node["members"].isNotNull(), "object")
            .when(node["items"].isNotNull(), "array")
            .otherwise(coalesce(scalar_type, lit("number")))
        )
        return struct(node["path"].alias("path"), json_type.alias("json_type"))

    def visit_level(acc: Column, _: Column) -> Column:
        next_state = struct(
            flatten(transform(acc["level"], get_children)).alias("level"),
            concat(acc["paths"], transform(acc["level"], to_typed_path)).alias("paths"),
        )
        return when(size(acc["level"]) > 0, next_state).otherwise(acc)

    initial_state = struct(
        array(make_node(lit("$"), root)).alias("level"),
        array().cast(_PATHS_SCHEMA).alias("paths"),
    )
    depth_range = sequence(lit(0), regexp_count("document", lit(r"[\[{]")))
    return aggregate(depth_range, initial_state, visit_level)["paths"]


def _extract_paths_in_python(shapes: DataFrame) -> DataFrame:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def parse_typed_paths(text: str) -> list[tuple[str, str]]:
        # Unlike the C scanner, the pure-Python one supports any depth the recursion limit allows.
        decoder = json.JSONDecoder(parse_int=float)
        original_limit = sys.getrecursionlimit()
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        sys.setrecursionlimit(original_limit + 2 * len(text))
        try:
            nodes = [("$", decoder.decode(text))]
        finally:
            sys.setrecursionlimit(original_limit)
        for path, value in nodes:
            if isinstance(value, dict):
                nodes += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                nodes += [(f"{path}[*]", item) for item in value]
        # A JSON escape can produce an unpaired surrogate, which Arrow cannot store.
        return [
            (
                path.encode(errors="replace").decode(),
                type_names.get(type(value), "number"),
            )
            for path, value in nodes
        ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            paths_index = row.schema.get_field_index("paths")
            paths = pa.array(
                [parse_typed_paths(row["refused"][0].as_py())], row["paths"].type
            )
            yield row.set_column(paths_index, row.field(paths_index), paths)

    return shapes.mapInArrow(process_batches, shapes.schema)
