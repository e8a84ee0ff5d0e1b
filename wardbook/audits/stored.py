"""Audits of stored tables, whose rows may have bypassed validation or been orphaned by a purge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    when,
    zeroifnull,
)

from wardbook import rules
from wardbook.audits.faults import (
    get_cell_error,
    build_column_specs,
    get_document_error,
    filter_not_null,
)
from wardbook.functions.documents import BODY, json_has
from wardbook.functions.values import comparison_key, row_identifier_columns
from wardbook.operators.joins import union_by_name, anti_join
from wardbook.schema import (
    BILLING,
    BUSINESS_TABLES,
    COLLECTIONS,
    PATIENTS,
    TABLES,
    Field,
    Table,
    get_child_tables,
)
from wardbook.sources.database import Database


def audit_foreign_keys(db: Database) -> DataFrame:
    """Find orphaned foreign key references, using a single anti join per parent table."""

    def find_orphans(parent: Table) -> DataFrame:
        references_df = union_by_name(
            db[child.name].select(*row_identifier_columns(child), parent.key)
            for child in get_child_tables(parent)
        )
        return anti_join(references_df, db[parent.name].select(parent.key)).select(
            "table_name",
            "row_key",
            lit(parent.key).alias("column_name"),
            col(parent.key).alias("missing_id"),
        )

    return union_by_name(
        find_orphans(table) for table in BUSINESS_TABLES if get_child_tables(table)
    )


def audit_trigger_rules(db: Database, as_of: dt.date) -> DataFrame:
    """Find stored rows that violate the birth-date, billing or required-key rules on `as_of`."""
    future_birth_df = db[PATIENTS.name].filter(
        rules.born_in_future(col("date_of_birth"), as_of)
    )
    unbillable_df = anti_join(
        db[BILLING.name], rules.get_billable_keys(db["appointments"])
    )
    violations = [
        (PATIENTS, future_birth_df, rules.FUTURE_BIRTH),
        (BILLING, unbillable_df, rules.UNBILLABLE),
    ]
    for name, (key, reason) in rules.REQUIRED_KEYS.items():
        violations.append(
            (TABLES[name], db.documents(name).filter(~json_has(BODY, key)), reason)
        )
    return union_by_name(
        df.select(*row_identifier_columns(table), lit(reason).alias("reject_reason"))
        for table, df, reason in violations
    )


def audit_stored_values(db: Database) -> DataFrame:
    """Return one row per stored value that violates its column's schema constraints.

    A document is `not derivable` if it contains a value that is invalid for a generated column.
    """

    def unpivot_table(table: Table) -> DataFrame:
        df, document_error = db[table.name], lit(None)
        if table in COLLECTIONS:
            is_underivable = rules.violates_generated_column(table, BODY)
            df = db.documents(table.name)
            document_error = get_document_error().when(is_underivable, "not derivable")
        text_values = array(*(col(name).cast("string") for name in table.columns))
        cells = arrays_zip(
            build_column_specs(table.fields).alias("column"), text_values.alias("text")
        )
        df = df.withColumn("document_fault", document_error)
        return df.select(
            *row_identifier_columns(table), "document_fault", inline(cells)
        )

    validated_df = union_by_name(map(unpivot_table, BUSINESS_TABLES)).select(
        "table_name",
        "row_key",
        col("column.name").alias("column_name"),
        get_cell_error().alias("fault"),
    )
    return filter_not_null(validated_df, "fault")


def audit_unique_keys(db: Database) -> DataFrame:
    """Count the distinct and duplicated values in each primary key and unique column.

    Text comparison ignores case, accents and trailing spaces. Nulls never count as duplicates.
    """

    def summarise_duplicates(table: Table, field: Field) -> DataFrame:
        values_df = db[table.name].select(
            comparison_key(field, col(field.name)).alias("value")
        )
        row_count = col("count")
        return (
            values_df.dropna()
            .groupBy("value")
            .count()
            .agg(
                lit(table.name).alias("table_name"),
                lit(field.name).alias("column_name"),
                count("*").alias("distinct_values"),
                count_if(row_count > 1).alias("repeated_values"),
                zeroifnull(F.sum(row_count - 1)).alias("surplus_rows"),
            )
        )

    return union_by_name(
        summarise_duplicates(table, field)
        for table in TABLES.values()
        for field in table.fields
        if field.unique or field.name == table.key
    )


def audit_document_owners(db: Database) -> DataFrame:
    """Find documents whose patient or doctor does not match their appointment's."""
    documents_df = union_by_name(
        db[table.name].select(
            lit(table.name).alias("collection_name"),
            col(table.key).alias("document_id"),
            "appointment_id",
            "patient_id",
            "doctor_id",
        )
        for table in COLLECTIONS
    )
    appointments_df = db["appointments"].select(
        "appointment_id",
        col("patient_id").alias("appointment_patient_id"),
        col("doctor_id").alias("appointment_doctor_id"),
    )
    patient_mismatch = col("patient_id") != col("appointment_patient_id")
    doctor_mismatch = col("doctor_id") != col("appointment_doctor_id")
    mismatch_type = (
        when(patient_mismatch & doctor_mismatch, "both")
        .when(patient_mismatch, "patient")
        .otherwise("doctor")
    )
    return (
        documents_df.join(appointments_df, "appointment_id")
        .filter(patient_mismatch | doctor_mismatch)
        .select(
            "collection_name",
            "document_id",
            "appointment_id",
            "patient_id",
            "appointment_patient_id",
            mismatch_type.alias("mismatch"),
        )
    )


def double_booked_slots(db: Database) -> DataFrame:
    """Find slots occupied by multiple appointments. Direct inserts do not check for conflicts."""
    return (
        rules.filter_occupying(db["appointments"])
        .groupBy(rules.SLOT_COLUMNS)
        .agg(
            count("*").alias("appointments"),
            count_distinct("patient_id").alias("patients"),
            F.min("appointment_id").alias("first_appointment_id"),
            F.max("appointment_id").alias("last_appointment_id"),
        )
        .filter(col("appointments") > 1)
    )
