"""Reports on clinical notes: follow-ups and vitals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, desc, when

from wardbook import rules
from wardbook.functions.documents import BODY, json_digits, json_has, json_text
from wardbook.functions.generated import (
    BLOOD_PRESSURE_PATH,
    HEART_RATE_PATH,
    with_parsed_body,
)
from wardbook.functions.numbers import ratio
from wardbook.operators.joins import semi_join, union_by_name
from wardbook.operators.ordered import asof_join, find_skewed_groups
from wardbook.operators.ranking import POSITION, limit_by_key, top_k
from wardbook.reports.lookups import doctor_names, patient_names
from wardbook.schema import NOTES
from wardbook.sources.database import Database

_NEEDS_FOLLOW_UP = "follow_up_required = 1"
_QUEUE_COLUMNS = (
    "note_id",
    "patient_id",
    "patient_name",
    "visit_date",
    "doctor_name",
    "blood_pressure",
    "heart_rate_bpm",
    "follow_up_weeks",
    "doctor_comment",
)


def notes_requiring_follow_up(db: Database) -> DataFrame:
    """Return the full rows of notes flagged for follow-up, including orphaned notes."""
    return db.complete(NOTES.name).filter(_NEEDS_FOLLOW_UP)


def follow_up_queue(db: Database) -> DataFrame:
    """Return notes flagged for follow-up, with vitals, where both the patient and doctor exist."""
    flagged = db.documents(NOTES.name, prunable=True).filter(_NEEDS_FOLLOW_UP)
    return _with_names(db, _with_plan(flagged)).select(*_QUEUE_COLUMNS)


def _with_plan(notes: DataFrame) -> DataFrame:
    paths = (BLOOD_PRESSURE_PATH, "follow_up_weeks", "doctor_comment")
    return notes.withColumns(
        {path.rpartition(".")[2]: json_text(BODY, path) for path in paths}
    )


def _with_names(db: Database, notes: DataFrame) -> DataFrame:
    return notes.join(patient_names(db), "patient_id").join(
        doctor_names(db), "doctor_id"
    )


def latest_follow_ups(db: Database, k: int = 15) -> DataFrame:
    """Return the latest `k` follow-up queue entries, extracting JSON paths for those rows only."""
    flagged = _with_names(db, notes_requiring_follow_up(db))
    latest = top_k(flagged, k, desc("visit_date"), "note_id")
    return _with_plan(with_parsed_body(latest, NOTES.name)).select(
        POSITION, *_QUEUE_COLUMNS
    )


def follow_up_preview(db: Database, k: int = 20) -> DataFrame:
    """Return the `k` follow-up queue entries with the lowest IDs, as a deterministic preview."""
    return limit_by_key(follow_up_queue(db), "note_id", k)


def note_details(db: Database, note_ids: DataFrame | None = None) -> DataFrame:
    """Return the note fields that doctors amend.

    Pass `note_ids`, a DataFrame with a `note_id` column, to include only those notes.
    """
    notes = db[NOTES.name]
    if note_ids is not None:
        notes = semi_join(notes, note_ids.select("note_id"))
    return with_parsed_body(notes, NOTES.name).select(
        "note_id",
        json_text(BODY, "subjective").alias("subjective"),
        json_text(BODY, "doctor_comment").alias("updated_comment"),
        json_text(BODY, "follow_up_weeks").alias("follow_up_weeks"),
        json_text(BODY, BLOOD_PRESSURE_PATH).alias("blood_pressure"),
        "follow_up_required",
    )


def heart_rate_stats(db: Database) -> DataFrame:
    """Count notes that record a heart rate and compute the mean, min and max of valid values."""
    return db.documents(NOTES.name).agg(
        count_if(json_has(BODY, HEART_RATE_PATH)).alias("notes_with_heart_rate"),
        ratio(F.sum("heart_rate_bpm"), count("heart_rate_bpm"), 11, 1).alias(
            "average_heart_rate"
        ),
        F.min("heart_rate_bpm").alias("min_heart_rate"),
        F.max("heart_rate_bpm").alias("max_heart_rate"),
    )


def follow_up_adherence(db: Database, as_of: dt.date) -> DataFrame:
    """Return the due date, next visit date and adherence state of each requested follow-up.

    Any completed visit after the note's visit date and before `as_of` counts, regardless of doctor.
    """
    weeks = json_digits(BODY, "follow_up_weeks", most=3)
    due_date = date_add("visit_date", weeks * 7).alias("due_date")
    flagged = db.documents(NOTES.name).filter(_NEEDS_FOLLOW_UP)
    visits = (
        rules.filter_completed(db["appointments"])
        .filter(col("appointment_date") < as_of)
        .select(
            "patient_id",
            "appointment_id",
            col("appointment_date").alias("next_visit_date"),
        )
    )
    with_next_visit = asof_join(
        flagged.select("note_id", "patient_id", "visit_date", due_date),
        visits,
        "patient_id",
        "visit_date",
        "next_visit_date",
        find_skewed_groups(
            union_by_name(df.select("patient_id") for df in (db[NOTES.name], visits))
        ),
        forward=True,
    )
    due = col("due_date")
    next_visit = col("next_visit_date")
    state = (
        when(due.isNull(), "no due date")
        .when(next_visit <= due, "on time")
        .when(next_visit > due, "late")
        .when(due < as_of, "overdue")
        .otherwise("open")
    )
    return with_next_visit.withColumn("state", state).drop("appointment_id")
