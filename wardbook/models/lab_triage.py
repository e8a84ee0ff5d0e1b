"""Predict which pending lab results are abnormal so that they can be reviewed first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    concat,
    isnotnull,
    stddev,
    try_divide,
    when,
)

from wardbook.functions.documents import BODY, as_json, json_value
from wardbook.functions.text import loose
from wardbook.models.saving import save_model
from wardbook.models.scorecard import (
    FEATURES,
    fit_scorecard,
    ordinal_features,
    score,
    categorical_feature,
    word_features,
)
from wardbook.reports.labs import lab_readings
from wardbook.schema import LAB_ABNORMAL, LAB_NORMAL, LAB_PENDING, LABS
from wardbook.sources.database import Database
from wardbook.sources.scratch import pin_as_table
from wardbook.sources.snapshots import Snapshot

_ANALYTE_KEYS = ["type_key", "analyte"]


def _load_labs(db: Database) -> DataFrame:
    status = col("lab_status")
    label = when(status == LAB_ABNORMAL, 1).when(status == LAB_NORMAL, 0)
    return db.documents(LABS.name).withColumns(
        {"label": label, "type_key": loose("test_type")}
    )


def _build_features(labs: DataFrame, analyte_stats: DataFrame) -> DataFrame:
    """Build features from each lab's absolute z-scores, result text and test type."""
    abs_z_score = F.abs(try_divide(col("value") - col("mean"), "spread"))
    deviations = (
        lab_readings(labs)
        .join(analyte_stats, _ANALYTE_KEYS)
        .groupBy("lab_id")
        .agg(F.max(abs_z_score).alias("largest"), avg(abs_z_score).alias("average"))
    )
    words = word_features(as_json(json_value(BODY, "results"))).alias("words")
    features = concat(
        array_append("words", categorical_feature("type", col("type_key"))),
        ordinal_features("largest_quarter_spreads", col("largest") * 4, 20),
        ordinal_features("average_half_spreads", col("average") * 2, 8),
    )
    return (
        labs.select("lab_id", "label", "type_key", words)
        .join(deviations, "lab_id", "left")
        .select("lab_id", "label", features.alias(FEATURES))
    )


def fit_triage_model(db: Database, cutoff: dt.date, model_dir: str) -> Snapshot:
    """Fit per-analyte reference statistics and a scorecard on reviewed labs before `cutoff`."""
    train_df = _load_labs(db).filter((col("test_date") < cutoff) & isnotnull("label"))
    # Single precision is sufficient here and masks floating-point noise from summation order.
    analyte_stats = pin_as_table(
        lab_readings(train_df.filter(col("label") == 0))
        .groupBy(_ANALYTE_KEYS)
        .agg(
            avg("value").cast("float").alias("mean"),
            stddev("value").cast("float").alias("spread"),
        )
    )
    scorecard = fit_scorecard(
        _build_features(train_df, analyte_stats), prior_spread=0.5
    )
    return save_model(db.spark, model_dir, norms=analyte_stats, scorecard=scorecard)


def triage_labs(db: Database, model: Snapshot, since: dt.date) -> DataFrame:
    """Score all pending labs, plus reviewed labs dated on or after `since` for evaluation."""
    is_holdout = (col("test_date") >= since) & isnotnull("label")
    labs = _load_labs(db).filter((col("lab_status") == LAB_PENDING) | is_holdout)
    return score(
        _build_features(labs, model.read("norms")),
        model.read("scorecard"),
        "abnormal_probability",
    )
