"""Narrow patient and doctor projections used as lookup tables in reports.

Both tables grow with the data, so joins to them have no broadcast hint. Spark broadcasts them while
they are small; otherwise its skew join handling splits the partitions for the hot keys (the
placeholder patient and the duty account).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardbook.functions.text import full_name
from wardbook.sources.database import Database


def patient_names(db: Database, *columns: str) -> DataFrame:
    """Return `patient_id`, `patient_name` and any extra `columns` for every patient."""
    return db["patients"].select(
        "patient_id", full_name().alias("patient_name"), *columns
    )


def doctor_names(db: Database, *columns: str) -> DataFrame:
    """Return `doctor_id`, `doctor_name` and any extra `columns` for every doctor."""
    return db["doctors"].select("doctor_id", full_name().alias("doctor_name"), *columns)


def doctors_with_department(db: Database) -> DataFrame:
    """Return doctor and department IDs and names for doctors whose department exists."""
    departments = db["departments"].select("department_id", "department_name")
    return doctor_names(db, "department_id").join(departments, "department_id")
