"""Reports on the medications listed in treatment documents."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sort_array,
    try_divide,
    zeroifnull,
)

from wardbook.functions.documents import (
    BODY,
    as_json,
    json_length,
    json_strings,
    json_value,
)
from wardbook.functions.text import normalised_equals
from wardbook.operators.itemsets import frequent_itemsets
from wardbook.operators.joins import aggregate_per_key
from wardbook.operators.ranking import limit_by_key
from wardbook.reports.lookups import patient_names
from wardbook.schema import TREATMENTS
from wardbook.sources.database import Database
from wardbook.sources.scratch import materialise


def multi_medication_treatments(
    db: Database, minimum: int = 3, limit: int | None = None
) -> DataFrame:
    """Return medication treatments with at least `minimum` medications, for known patients."""
    treatments = (
        db.documents(TREATMENTS.name)
        .filter(normalised_equals("treatment_type", "Medication"))
        .withColumn("medication_count", json_length(BODY, "medications"))
        .filter(col("medication_count") >= minimum)
        .withColumn("medications", as_json(json_value(BODY, "medications")))
        .join(patient_names(db), "patient_id")
        .select(
            "treatment_id",
            "patient_id",
            "patient_name",
            "medication_count",
            "medications",
        )
    )
    return limit_by_key(treatments, "treatment_id", limit)


def active_medications(db: Database) -> DataFrame:
    """Return each patient's active medications, with treatment and doctor counts for each."""
    active = materialise(
        db.documents(TREATMENTS.name)
        .filter(normalised_equals("treatment_status", "Active"))
        .withColumn("medication", explode(json_strings(BODY, "medications")))
        .groupBy("patient_id", "medication")
        .agg(
            count("*").alias("treatments"), count_distinct("doctor_id").alias("doctors")
        )
    )
    counts = aggregate_per_key(
        active, ["patient_id"], count("*").alias("patient_medications")
    )
    return active.join(counts, "patient_id")


def frequent_medication_sets(
    db: Database,
    min_support: Fraction = Fraction(1, 100),
    min_treatments: int = 5,
    max_size: int = 5,
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` medications prescribed together.

    `support` is the fraction of treatments containing the set, out of those that list at least
    one medication. A set must meet both `min_support` and `min_treatments`.
    """
    baskets = materialise(
        db.documents(TREATMENTS.name)
        .groupBy(sort_array(json_strings(BODY, "medications")).alias("items"))
        .agg(count("*").alias("weight"))
    ).filter(array_size("items") > 0)
    total_treatments = baskets.agg(zeroifnull(F.sum("weight"))).first()[0]
    min_count = max(min_treatments, math.ceil(min_support * total_treatments))
    return (
        frequent_itemsets(baskets, min_count, max_size)
        .filter(array_size("items") > 1)
        .select(
            array_join("items", " + ").alias("medications"),
            array_size("items").alias("set_size"),
            col("weight").alias("treatments"),
            try_divide("weight", lit(total_treatments)).alias("support"),
        )
    )
