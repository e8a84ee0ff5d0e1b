"""Audit entry points that take a Spark session and either a plain data folder or a database folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardbook.audits import duplicates, incoming, stored
from wardbook.schema import DEFAULT_AS_OF, DELIVERY
from wardbook.sources.database import Database
from wardbook.sources.tables import read_table


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned references across all 14 foreign keys."""
    return stored.audit_foreign_keys(Database.open(spark, data_dir))


def audit_trigger_rules(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Find stored rows that violate any of the four data quality rules."""
    return stored.audit_trigger_rules(Database.open(spark, data_dir), as_of)


def audit_stored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that violate the constraints of their declared or generated column."""
    return stored.audit_stored_values(Database.open(spark, data_dir))


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated values in each primary key and unique column."""
    return stored.audit_unique_keys(Database.open(spark, data_dir))


def audit_document_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose patient or doctor does not match their appointment's."""
    return stored.audit_document_owners(Database.open(spark, data_dir))


def double_booked_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots in which a doctor has more than one appointment."""
    return stored.double_booked_slots(Database.open(spark, data_dir))


def duplicate_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of patient records that probably belong to the same person."""
    return duplicates.duplicate_patient_groups(Database.open(spark, data_dir))


def audit_incoming_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all invalid values in the incoming delivery."""
    return incoming.audit_incoming_values(read_table(spark, data_dir, DELIVERY))


def audit_incoming_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that are duplicated in the delivery or already stored."""
    delivery = read_table(spark, data_dir, DELIVERY)
    return incoming.audit_incoming_keys(Database.open(spark, data_dir), delivery)
