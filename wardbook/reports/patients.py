"""Patient 360 reports: a profile summary, the latest notes and the latest labs.

Each report covers all patients unless filtered by a DataFrame with a `patient_id` column or a short
list of IDs. A list is pushed down to the Parquet scans, which can then skip most of a table
clustered by patient. Rows are attributed by their own `patient_id`, even if their appointment
references a different patient.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
)

from wardbook.functions.documents import BODY, json_text, with_parsed_json
from wardbook.functions.generated import BLOOD_PRESSURE_PATH, HEART_RATE_PATH
from wardbook.functions.numbers import to_money
from wardbook.operators.joins import semi_join, union_by_name
from wardbook.operators.ranking import POSITION, top_k_per_key
from wardbook.reports.lookups import patient_names
from wardbook.schema import LABS, NOTES, Table
from wardbook.sources.database import Database

PatientIds = DataFrame | Collection[int] | None


def _filter_to_patients(db: Database, patient_ids: PatientIds) -> Database:
    """Filter the patient-owned tables to `patient_ids` before any aggregation."""
    if patient_ids is None:
        return db
    if isinstance(patient_ids, DataFrame):
        return Database(
            db.spark, lambda name: semi_join(db[name], patient_ids.select("patient_id"))
        )
    return Database(
        db.spark, lambda name: db[name].filter(col("patient_id").isin(*patient_ids))
    )


def patient_profile(db: Database, patient_ids: PatientIds = None) -> DataFrame:
    """Return patient details with activity counts, billed total and latest note and lab dates."""
    db = _filter_to_patients(db, patient_ids)
    one = lit(1)
    activity = union_by_name(
        [
            db["appointments"].select("patient_id", one.alias("total_appointments")),
            db["clinical_notes"].select(
                "patient_id", one.alias("clinical_notes"), "visit_date"
            ),
            db["treatment_records"].select(
                "patient_id", one.alias("treatment_records")
            ),
            db["lab_results"].select(
                "patient_id", one.alias("lab_results"), "test_date"
            ),
            db["billing"].select("patient_id", "amount_eur"),
        ]
    )
    count_columns = (
        "total_appointments",
        "clinical_notes",
        "treatment_records",
        "lab_results",
    )
    totals = activity.groupBy("patient_id").agg(
        *(count(name).alias(name) for name in count_columns),
        F.sum("amount_eur").alias("total_billed_eur"),
        F.max("visit_date").alias("latest_clinical_note_date"),
        F.max("test_date").alias("latest_lab_test_date"),
    )
    return (
        patient_names(db, "gender", "date_of_birth", "blood_type", "insurance_provider")
        .join(totals, "patient_id", "left")
        .fillna(0, count_columns)
        .withColumn("total_billed_eur", to_money("total_billed_eur"))
    )


def _get_latest_documents(
    db: Database, collection: Table, date_col: str, k: int
) -> DataFrame:
    """Return the latest `k` documents per patient, parsing only those rows."""
    latest = top_k_per_key(
        db[collection.name], ["patient_id"], k, desc(date_col), collection.key
    )
    return with_parsed_json(latest, "document", BODY)


def patient_recent_notes(
    db: Database, patient_ids: PatientIds = None, k: int = 3
) -> DataFrame:
    """Return the latest `k` notes per `patient_id`, with their main fields as strings."""
    return _get_latest_documents(
        _filter_to_patients(db, patient_ids), NOTES, "visit_date", k
    ).select(
        "patient_id",
        POSITION,
        "note_id",
        "visit_date",
        json_text(BODY, "subjective").alias("subjective_note"),
        json_text(BODY, BLOOD_PRESSURE_PATH).alias("blood_pressure"),
        json_text(BODY, HEART_RATE_PATH).alias("heart_rate_bpm"),
        json_text(BODY, "doctor_comment").alias("doctor_comment"),
    )


def patient_recent_labs(
    db: Database, patient_ids: PatientIds = None, k: int = 3
) -> DataFrame:
    """Return the latest `k` lab results per `patient_id`, with status and findings."""
    return _get_latest_documents(
        _filter_to_patients(db, patient_ids), LABS, "test_date", k
    ).select(
        "patient_id",
        POSITION,
        "lab_id",
        "test_type",
        "test_date",
        json_text(BODY, "status").alias("lab_status"),
        json_text(BODY, "findings").alias("findings"),
    )


def patient_records(db: Database, patient_ids: PatientIds = None) -> DataFrame:
    """Nest the profile, recent notes and recent labs into one `record` struct per patient."""
    profiles = patient_profile(db, patient_ids)
    records = profiles.select("patient_id", struct(*profiles.columns).alias("profile"))
    for name, report in (
        ("notes", patient_recent_notes),
        ("labs", patient_recent_labs),
    ):
        recent = report(db, patient_ids)
        # The leading struct fields are the patient ID and rank, so the array sorts newest first.
        sorted_rows = sort_array(collect_list(struct(*recent.columns))).alias(name)
        records = records.join(
            recent.groupBy("patient_id").agg(sorted_rows), "patient_id", "left"
        )
        records = records.withColumn(name, coalesce(name, array()))
    return records.select(
        "patient_id", struct("profile", "notes", "labs").alias("record")
    )
