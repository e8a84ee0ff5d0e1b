"""Merge duplicate patient records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from wardbook.audits.duplicates import duplicate_patient_groups
from wardbook.operators.joins import aggregate_per_key
from wardbook.operators.merge import Merge
from wardbook.schema import PATIENTS, get_child_tables
from wardbook.sources.database import Changes, Database
from wardbook.sources.scratch import pin_as_table
from wardbook.writes.rekeying import build_rekey_merges
from wardbook.writes.screening import add_reject_reason

# Placeholder values that reception enters for an unknown birth date or phone number.
UNKNOWN_BIRTH = dt.date(1900, 1, 1)
UNKNOWN_PHONE = "000"


def find_confirmed_duplicates(db: Database) -> DataFrame:
    """Run `duplicate_patient_groups`, excluding matches on placeholder values."""
    patients = db[PATIENTS.name].filter(col("date_of_birth") != UNKNOWN_BIRTH)
    patients = patients.withColumn("phone", nullif("phone", lit(UNKNOWN_PHONE)))
    return duplicate_patient_groups(
        Database.from_frames(db.spark, {PATIENTS.name: patients})
    )


def merge_patients(db: Database, groups: DataFrame | None = None) -> Changes:
    """Keep the lowest existing id in each group and reassign the duplicates' child rows to it.

    `groups` has `patient_id` and `group_id`, and defaults to `find_confirmed_duplicates`. A patient
    in several groups is assigned to the lowest `group_id`. Only `patient_id` changes in the
    reassigned rows. The outcomes are the deleted records, each with its `survivor_id`.
    """
    patient_groups = find_confirmed_duplicates(db) if groups is None else groups
    patient_groups = aggregate_per_key(
        patient_groups, [PATIENTS.key], F.min("group_id").alias("group_id")
    )
    members = pin_as_table(db[PATIENTS.name].join(patient_groups, PATIENTS.key))
    survivors = aggregate_per_key(
        members, ["group_id"], F.min(PATIENTS.key).alias("survivor_id")
    )
    duplicates = members.join(survivors, "group_id").filter("patient_id != survivor_id")
    duplicates = pin_as_table(duplicates.drop("group_id"))
    id_mappings = {
        PATIENTS.key: duplicates.selectExpr(
            "patient_id as old_id", "survivor_id as new_id"
        )
    }
    merges = build_rekey_merges(db, get_child_tables(PATIENTS), id_mappings)
    merges[PATIENTS.name] = Merge(duplicates.select(PATIENTS.key))
    return Changes(add_reject_reason(duplicates), merged=merges, details=duplicates)
