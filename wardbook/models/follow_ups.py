"""Predict follow-up need from a note's complaint and vitals, even if its flag is malformed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, isnull, substring_index, when

from wardbook.functions.documents import BODY, as_json, is_string, json_as, json_value
from wardbook.functions.generated import BLOOD_PRESSURE_PATH
from wardbook.models.saving import save_model
from wardbook.models.scorecard import (
    FEATURES,
    fit_scorecard,
    ordinal_features,
    score,
    word_features,
)
from wardbook.schema import NOTES
from wardbook.sources.database import Database
from wardbook.sources.snapshots import Snapshot


def _load_examples(db: Database) -> DataFrame:
    """Build examples from notes whose `subjective` is a string. Only JSON booleans are labels."""
    flag = as_json(json_value(BODY, "follow_up_required"))
    blood_pressure = json_as(BODY, BLOOD_PRESSURE_PATH, "string")
    systolic = substring_index(blood_pressure, "/", 1).try_cast("int")
    features = concat(
        word_features(json_as(BODY, "subjective", "string")),
        ordinal_features("pulse_tens_over_50", col("heart_rate_bpm") / 10 - 5, 6),
        ordinal_features("systolic_twenties_over_100", systolic / 20 - 5, 3),
    )
    label = when(flag == "true", 1).when(flag == "false", 0)
    return (
        db.documents(NOTES.name)
        .filter(is_string(json_value(BODY, "subjective")))
        .select("note_id", "visit_date", label.alias("label"), features.alias(FEATURES))
    )


def fit_follow_up_model(db: Database, cutoff: dt.date, model_dir: str) -> Snapshot:
    """Train on labelled notes before `cutoff` and save the model."""
    train_df = _load_examples(db).filter(
        (col("visit_date") < cutoff) & isnotnull("label")
    )
    return save_model(
        db.spark, model_dir, scorecard=fit_scorecard(train_df, prior_spread=0.5)
    )


def suggest_follow_ups(db: Database, model: Snapshot, since: dt.date) -> DataFrame:
    """Score notes dated on or after `since`, plus all unlabelled notes."""
    examples = _load_examples(db).filter((col("visit_date") >= since) | isnull("label"))
    return score(
        examples.drop("visit_date"), model.read("scorecard"), "follow_up_probability"
    )
