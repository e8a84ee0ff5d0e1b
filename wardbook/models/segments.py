"""Segment patients by care usage with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    log1p,
)

from wardbook.operators.joins import union_by_name
from wardbook.operators.layout import repartition_deterministically
from wardbook.schema import COMPLETED, NO_SHOW
from wardbook.sources.database import Database
from wardbook.sources.scratch import materialise

USAGE_COLUMNS = ["completed", "no_shows", "treatments", "labs"]

# Round scaling statistics and centroids to mask floating-point noise from summation order.
_DECIMAL_PLACES = 9


def care_usage(db: Database) -> DataFrame:
    """Count each patient's completed visits, no-shows, treatments and labs."""
    status, true_lit = col("status"), lit(True)
    outcomes = (
        (status == COMPLETED).alias("completed"),
        (status == NO_SHOW).alias("no_shows"),
    )
    events = union_by_name(
        [
            db["appointments"].select("patient_id", *outcomes),
            db["treatment_records"].select("patient_id", true_lit.alias("treatments")),
            db["lab_results"].select("patient_id", true_lit.alias("labs")),
        ]
    )
    counts = events.groupBy("patient_id").agg(
        *(count_if(name).alias(name) for name in USAGE_COLUMNS)
    )
    return (
        db["patients"]
        .select("patient_id")
        .join(counts, "patient_id", "left")
        .fillna(0, USAGE_COLUMNS)
    )


def segment_patients(db: Database, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster patients by their standardised log usage; segment 0 uses the least care.

    K-means runs on distinct usage patterns weighted by patient count, since there are far fewer
    patterns than patients. The result is deterministic for a given dataset and `seed`.
    """
    usage = materialise(care_usage(db))
    patterns = materialise(
        usage.groupBy(USAGE_COLUMNS).agg(count("*").alias("patients"))
    )
    patterns = materialise(repartition_deterministically(patterns, *USAGE_COLUMNS))
    if patterns.isEmpty():
        return usage.withColumn("segment", lit(0))
    features = _standardise_usage(patterns)
    k_means = KMeans(
        k=num_segments, seed=seed, weightCol="patients", maxIter=100, tol=1e-3
    )
    model = k_means.fit(
        patterns.withColumn("features", array_to_vector(array(*features)))
    )
    centres = sorted(
        (c.round(_DECIMAL_PLACES).tolist() for c in model.clusterCenters()), key=sum
    )
    distances = array(
        *(sum((x - c) ** 2 for x, c in zip(features, centre)) for centre in centres)
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return usage.withColumn("segment", nearest_index.cast("int"))


def _standardise_usage(patterns: DataFrame) -> list[Column]:
    """Return ln(1 + count) per usage column, scaled over all patients to mean 0 and variance 1."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("patients")) / F.sum("patients")

    log_counts = [log1p(name) for name in USAGE_COLUMNS]
    moments = patterns.agg(
        *(array(weighted_mean(x), weighted_mean(x * x)) for x in log_counts)
    ).first()
    features = []
    for value, (mean, mean_square) in zip(log_counts, moments):
        variance = round(mean_square - mean**2, _DECIMAL_PLACES)
        features.append(
            (value - round(mean, _DECIMAL_PLACES))
            * (variance**-0.5 if variance > 0 else 0.0)
        )
    return features
