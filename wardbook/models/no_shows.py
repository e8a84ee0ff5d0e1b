"""Predict the no-show probability of appointments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    datediff,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    rtrim,
    struct,
    substring,
    weekday,
    when,
    zeroifnull,
)

from wardbook.functions.text import loose
from wardbook.models.saving import save_model
from wardbook.models.scorecard import (
    FEATURES,
    fit_scorecard,
    ordinal_features,
    score,
    categorical_feature,
)
from wardbook.operators.joins import aggregate_per_key
from wardbook.schema import COMPLETED, NO_SHOW, SCHEDULED
from wardbook.sources.database import Database
from wardbook.sources.scratch import pin_as_table
from wardbook.sources.snapshots import Snapshot

_FOLDS = 5
# Smooth each patient's no-show rate with a prior of one no-show in this many visits.
_PRIOR_VISITS = 10


def _label() -> Column:
    return when(col("status") == NO_SHOW, 1).when(col("status") == COMPLETED, 0)


def _with_features(db: Database, appointments: DataFrame) -> DataFrame:
    """Add features to appointments, which must have the patient's `visits` and `missed` counts."""
    patients = db["patients"].select(
        "patient_id", "date_of_birth", "insurance_provider"
    )
    age = datediff("appointment_date", "date_of_birth") / 365.25
    categoricals = array(
        categorical_feature("reason", loose("reason")),
        categorical_feature("weekday", weekday("appointment_date")),
        categorical_feature("hour", substring("appointment_time", 1, 2)),
        categorical_feature("age", floor(age / 5) * 5),
        categorical_feature("insured", rtrim("insurance_provider") != ""),
    )
    no_show_rate = (zeroifnull("missed") + 1) / (zeroifnull("visits") + _PRIOR_VISITS)
    features = concat(
        categoricals, ordinal_features("missed_of_25", no_show_rate * 25, 12)
    )
    return appointments.join(patients, "patient_id", "left").withColumn(
        FEATURES, features
    )


def fit_no_show_model(db: Database, cutoff: dt.date, model_dir: str) -> Snapshot:
    """Train on completed and no-show appointments before `cutoff` and save the model.

    Training rows use out-of-fold attendance counts to prevent target leakage.
    """
    history = (
        db["appointments"]
        .withColumns(
            {"label": _label(), "fold": pmod(F.hash("appointment_id"), _FOLDS)}
        )
        .filter((col("appointment_date") < cutoff) & isnotnull("label"))
    )

    def count_visits(condition: Column) -> Column:
        missed = count_if(condition & (col("label") == 1))
        return struct(count_if(condition).alias("visits"), missed.alias("missed"))

    out_of_fold = array(
        *(count_visits(col("fold") != fold) for fold in range(_FOLDS))
    ).alias("by_fold")
    counts = pin_as_table(
        aggregate_per_key(
            history, ["patient_id"], count_visits(lit(True)).alias("all"), out_of_fold
        )
    )
    train_df = history.join(counts, "patient_id").withColumn(
        "record", get("by_fold", "fold")
    )
    scorecard = fit_scorecard(
        _with_features(db, train_df.select("*", "record.*")), prior_spread=0.25
    )
    attendance = counts.select("patient_id", "all.*")
    return save_model(db.spark, model_dir, scorecard=scorecard, attendance=attendance)


def predict_no_shows(db: Database, model: Snapshot, since: dt.date) -> DataFrame:
    """Score non-cancelled appointments on or after `since`; `label` is the outcome, if known."""
    appointments = db["appointments"].filter(
        (col("appointment_date") >= since)
        & col("status").isin(COMPLETED, NO_SHOW, SCHEDULED)
    )
    examples = _with_features(
        db, appointments.join(model.read("attendance"), "patient_id", "left")
    )
    examples = examples.select("appointment_id", _label().alias("label"), FEATURES)
    return score(examples, model.read("scorecard"), "no_show_probability")
