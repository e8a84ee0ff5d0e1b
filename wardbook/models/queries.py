"""Model entry points that take a Spark session and a plain data or database directory.

Predictive models train on rows before a cutoff and return predictions for later rows alongside the
actual outcomes, so that they can be evaluated directly from the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardbook.models import (
    complaints,
    demand,
    follow_ups,
    lab_triage,
    no_shows,
    segments,
    visit_amounts,
)
from wardbook.sources.database import Database
from wardbook.sources.scratch import scratch_folder

TRAINING_CUTOFF = dt.date(2025, 1, 1)
FIRST_FORECAST_MONDAY = dt.date(2025, 5, 5)


def predict_no_shows(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the no-show probability of appointments on or after the cutoff."""
    db = Database.open(spark, data_dir)
    model = no_shows.fit_no_show_model(db, cutoff, scratch_folder(spark, "model"))
    return no_shows.predict_no_shows(db, model, cutoff)


def estimate_visit_amounts(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate amounts for unbilled visits and visits on or after the cutoff."""
    db = Database.open(spark, data_dir)
    model = visit_amounts.fit_amount_model(db, cutoff, scratch_folder(spark, "model"))
    return visit_amounts.estimate_visit_amounts(db, model, cutoff)


def triage_pending_labs(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each pending or recent lab result is abnormal."""
    db = Database.open(spark, data_dir)
    model = lab_triage.fit_triage_model(db, cutoff, scratch_folder(spark, "model"))
    return lab_triage.triage_labs(db, model, cutoff)


def suggest_follow_ups(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each unlabelled or recent note needs a follow-up."""
    db = Database.open(spark, data_dir)
    model = follow_ups.fit_follow_up_model(db, cutoff, scratch_folder(spark, "model"))
    return follow_ups.suggest_follow_ups(db, model, cutoff)


def segment_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all patients into five segments by care usage."""
    return segments.segment_patients(Database.open(spark, data_dir))


def forecast_department_demand(
    spark: SparkSession, data_dir: str, first_monday: dt.date = FIRST_FORECAST_MONDAY
) -> DataFrame:
    """Return an eight-week appointment forecast per department, alongside the actual counts."""
    return demand.forecast_department_demand(
        Database.open(spark, data_dir), first_monday
    )


def note_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recurring complaints in clinical notes and their monthly shares."""
    return complaints.note_topics(Database.open(spark, data_dir))
