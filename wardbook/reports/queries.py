"""Report entry points that take a SparkSession and a plain data or database directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardbook.reports import (
    billing,
    inventory,
    labs,
    notes,
    paths,
    patients,
    treatments,
)
from wardbook.schema import CHANGE_LOG, DEFAULT_AS_OF
from wardbook.sources.database import Database
from wardbook.sources.tables import read_table


def top_patients_by_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 patients with the highest billed total."""
    return billing.top_patients_by_billing(Database.open(spark, data_dir))


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise outstanding bills by insurer, payment status and age."""
    return billing.receivables_aging(Database.open(spark, data_dir), as_of)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed and paid amounts by department and month, with subtotals and a grand total."""
    return billing.revenue_rollup(Database.open(spark, data_dir))


def approx_bill_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bill amount percentiles per specialization and payment method."""
    return billing.approx_bill_percentiles(Database.open(spark, data_dir))


def sample_bills_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 bills per month and payment method."""
    return billing.sample_bills_for_audit(Database.open(spark, data_dir))


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each patient's appointments, bills and documents."""
    return patients.patient_profile(Database.open(spark, data_dir))


def patient_recent_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three clinical notes per patient."""
    return patients.patient_recent_notes(Database.open(spark, data_dir))


def patient_recent_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three lab results per patient."""
    return patients.patient_recent_labs(Database.open(spark, data_dir))


def notes_requiring_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of notes flagged for follow-up."""
    return notes.notes_requiring_follow_up(Database.open(spark, data_dir))


def follow_up_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notes flagged for follow-up, with patient, doctor and vitals."""
    return notes.follow_up_queue(Database.open(spark, data_dir))


def latest_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 15 follow-up queue entries."""
    return notes.latest_follow_ups(Database.open(spark, data_dir))


def follow_up_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-row preview of the follow-up queue."""
    return notes.follow_up_preview(Database.open(spark, data_dir))


def note_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint, comment and follow-up plan of every note."""
    return notes.note_details(Database.open(spark, data_dir))


def heart_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min and max of the heart rates recorded in notes."""
    return notes.heart_rate_stats(Database.open(spark, data_dir))


def follow_up_adherence(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Report whether the patient returned on time for each requested follow-up."""
    return notes.follow_up_adherence(Database.open(spark, data_dir), as_of)


def lab_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab result with its patient, status and findings."""
    return labs.lab_risk_summary(Database.open(spark, data_dir))


def abnormal_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labs whose normalised status contains "abnormal"."""
    return labs.abnormal_labs(Database.open(spark, data_dir))


def labs_needing_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 15 labs that are abnormal or pending review."""
    return labs.labs_needing_review(Database.open(spark, data_dir))


def labs_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of labs reviewed as abnormal, matching on the normalised status."""
    return labs.labs_by_status(Database.open(spark, data_dir))


def lab_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab results by test type and status."""
    return labs.lab_status_counts(Database.open(spark, data_dir))


def lab_measurement_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric reading with the patient's previous reading."""
    return labs.lab_measurement_trends(Database.open(spark, data_dir))


def labs_with_latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab with the patient's latest vitals as of the test date."""
    return labs.labs_with_latest_vitals(Database.open(spark, data_dir))


def approx_lab_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reference range of each analyte from results reviewed as normal."""
    return labs.approx_lab_ranges(Database.open(spark, data_dir))


def multi_medication_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medication treatments that list three or more medications."""
    return treatments.multi_medication_treatments(Database.open(spark, data_dir))


def active_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's active medications, with the number of prescribing doctors for each."""
    return treatments.active_medications(Database.open(spark, data_dir))


def frequent_medication_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of medications that are frequently prescribed together."""
    return treatments.frequent_medication_sets(Database.open(spark, data_dir))


def volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each business table has at least 100 rows."""
    return inventory.volume_check(Database.open(spark, data_dir))


def document_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection in the catalog with its document count."""
    return inventory.document_store_summary(Database.open(spark, data_dir))


def document_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types found in the collections."""
    return paths.document_path_profile(Database.open(spark, data_dir))


def rows_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored appointments referenced by the change log."""
    ids = read_table(spark, data_dir, CHANGE_LOG).select("appointment_id")
    columns = [
        "appointment_id",
        "patient_id",
        "appointment_date",
        "appointment_time",
        "reason",
    ]
    return inventory.rows_by_id(
        Database.open(spark, data_dir), "appointments", ids, columns
    )
