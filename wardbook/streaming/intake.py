"""Validation of incoming documents and routing to per-collection partitions or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from wardbook import rules
from wardbook.functions.documents import (
    BODY,
    json_has,
    json_is_object,
    with_parsed_json,
)
from wardbook.schema import COLLECTIONS, DELIVERY
from wardbook.sources.database import REJECT_REASON
from wardbook.sources.tables import read_files, get_distinct_requests
from wardbook.streaming.runner import start
from wardbook.writes.screening import add_reject_reason

QUARANTINE = "quarantine"


def route_documents(
    delivery: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append each document line to `<target>/lines/route=<collection>` or `route=quarantine`.

    Only the document is validated. Spark's file sink guarantees exactly-once output.
    """
    table_name = col("table_name")
    lines_df = get_distinct_requests(
        delivery, DELIVERY, table_name.isin([c.name for c in COLLECTIONS])
    )
    validated_df = add_reject_reason(
        with_parsed_json(lines_df, "document", BODY),
        (isnull(BODY), rules.INVALID_JSON),
        (~json_is_object(BODY), rules.NOT_AN_OBJECT),
        *(
            ((table_name == name) & ~json_has(BODY, key), reason)
            for name, (key, reason) in rules.REQUIRED_KEYS.items()
        ),
    )
    route = when(isnull(REJECT_REASON), table_name).otherwise(QUARANTINE)
    writer = (
        validated_df.drop(BODY).withColumn("route", route).writeStream.format("parquet")
    )
    writer = writer.partitionBy("route").option("path", f"{target}/lines")
    return start(delivery.sparkSession, writer, target, "document_intake", every)


def read_routed_documents(spark: SparkSession, target: str) -> DataFrame:
    """Read the lines written by `route_documents`, including `reject_reason` and `route`."""
    schema = DELIVERY.schema.add(REJECT_REASON, "string").add("route", "string")
    return read_files(spark, [f"{target}/lines"], schema)
