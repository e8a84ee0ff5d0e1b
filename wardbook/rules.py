"""Shared business rules that writers enforce and audits check against existing data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit

from wardbook.functions.documents import json_digits, json_has, json_text
from wardbook.functions.generated import HEART_RATE_PATH
from wardbook.schema import COMPLETED, LABS, NOTES, SCHEDULED, Table

# Rejection reasons for requests. Client applications match on these strings.
MALFORMED = "malformed"
INVALID_VALUE = "invalid value"
INVALID_JSON = "invalid JSON"
NOT_AN_OBJECT = "not an object"
NOT_FOUND = "not found"
DUPLICATE_KEY = "duplicate key"
DUPLICATE_NAME = "duplicate name"
DUPLICATE_EMAIL = "duplicate email"
DUPLICATE_BILL = "duplicate appointment"
UNKNOWN_DEPARTMENT = "department does not exist"
UNKNOWN_DOCTOR = "doctor does not exist"
UNKNOWN_PATIENT = "patient does not exist"
UNKNOWN_APPOINTMENT = "appointment does not exist"
UNKNOWN_APPOINTMENT_FOR_NOTE = "appointment does not exist for clinical note"
UNKNOWN_APPOINTMENT_FOR_LAB = "appointment does not exist for lab result"
UNKNOWN_DOCUMENT = "document does not exist"
MISSING_PARENT = "missing parent"
SLOT_TAKEN = "doctor already has an appointment at this time"
NEGATIVE_AMOUNT = "amount cannot be negative"
NEGATIVE_EXPERIENCE = "negative experience"
INVALID_METHOD = "invalid payment method"
FUTURE_BIRTH = "date_of_birth cannot be in the future"
UNBILLABLE = "billing can only be created for a completed appointment belonging to the same patient"
NOTE_NEEDS_SUBJECTIVE = "clinical note document must contain a subjective field"
LAB_NEEDS_STATUS = "lab result document must contain a status field"

# Columns that must be non-negative, mapped to their rejection reason.
NON_NEGATIVE = {"years_experience": NEGATIVE_EXPERIENCE, "amount_eur": NEGATIVE_AMOUNT}

# The top-level key required in a new document, and the rejection reason if it is missing.
REQUIRED_KEYS = {
    NOTES.name: ("subjective", NOTE_NEEDS_SUBJECTIVE),
    LABS.name: ("status", LAB_NEEDS_STATUS),
}

# Maximum length of the status columns generated from lab and treatment documents.
STATUS_WIDTH = 40

SLOT_COLUMNS = ["doctor_id", "appointment_date", "appointment_time"]
OCCUPYING_STATUSES = (SCHEDULED, COMPLETED)


def filter_occupying(appointments: DataFrame) -> DataFrame:
    """Return appointments that occupy their slot, which excludes cancellations and no-shows."""
    return appointments.filter(col("status").isin(*OCCUPYING_STATUSES))


def filter_completed(appointments: DataFrame) -> DataFrame:
    """Return completed appointments."""
    return appointments.filter(col("status") == COMPLETED)


def get_billable_keys(appointments: DataFrame) -> DataFrame:
    """Return the `(appointment_id, patient_id)` pairs eligible for billing."""
    return filter_completed(appointments).select("appointment_id", "patient_id")


def born_in_future(date_of_birth: Column, today: Column | dt.date) -> Column:
    """Check whether `date_of_birth` is strictly after `today`."""
    return date_of_birth > lit(today)


def violates_generated_column(collection: Table, body_col: str) -> Column:
    """Check whether a document has a value that its collection's generated columns cannot store."""
    if collection == NOTES:
        return (
            json_has(body_col, HEART_RATE_PATH)
            & json_digits(body_col, HEART_RATE_PATH).isNull()
        )
    return length(json_text(body_col, "status")) > STATUS_WIDTH
