"""Detection of duplicate patient records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from wardbook.functions.text import loose
from wardbook.operators.components import connected_components
from wardbook.operators.joins import aggregate_per_key
from wardbook.sources.database import Database
from wardbook.sources.scratch import materialise

_NAME_MATCH_KEYS = ["date_of_birth", "first_name", "last_name"]
_PHONE_MATCH_KEYS = ["date_of_birth", "phone"]


def duplicate_patient_groups(db: Database) -> DataFrame:
    """Group records that share a birth date and are transitively linked by name or phone number.

    Records that match on name collapse into one node, identified by their lowest patient id. Nodes
    that share a phone number each get an edge to a single hub node. This avoids generating all
    pairs, and only those edges are passed to the connected components search.
    """
    patients_df = db["patients"].select(
        "patient_id",
        "date_of_birth",
        loose("first_name").alias("first_name"),
        loose("last_name").alias("last_name"),
        "phone",
    )
    name_nodes_df = aggregate_per_key(
        patients_df, _NAME_MATCH_KEYS, F.min("patient_id").alias("node")
    )
    patients_df = materialise(
        patients_df.join(name_nodes_df, _NAME_MATCH_KEYS).select(
            "patient_id", "node", *_PHONE_MATCH_KEYS
        )
    )
    with_phone_df = patients_df.filter(col("phone") != "")
    hubs_df = aggregate_per_key(
        with_phone_df,
        _PHONE_MATCH_KEYS,
        F.min("node").alias("hub"),
        F.max("node").alias("last"),
    )
    edges_df = with_phone_df.join(
        hubs_df.filter("hub != last"), _PHONE_MATCH_KEYS
    ).select("node", "hub")
    components_df = patients_df.join(
        connected_components(edges_df), "node", "left"
    ).select("patient_id", coalesce("component", "node").alias("component"))
    groups_df = aggregate_per_key(
        components_df,
        ["component"],
        F.min("patient_id").alias("group_id"),
        count("*").alias("group_size"),
    )
    return components_df.join(groups_df.filter("group_size > 1"), "component").drop(
        "component"
    )
