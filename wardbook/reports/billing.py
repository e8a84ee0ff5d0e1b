"""Revenue, receivables and audit samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    grouping,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from wardbook.functions.dates import format_month, month_start
from wardbook.functions.numbers import to_money
from wardbook.functions.text import loose
from wardbook.operators.ranking import top_k, top_k_per_key
from wardbook.reports.lookups import patient_names, doctors_with_department
from wardbook.schema import OVERDUE, PAID, PARTIALLY_PAID, PENDING
from wardbook.sources.database import Database

# Accuracy for percentile_approx: the rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000


def top_patients_by_billing(db: Database, k: int = 15) -> DataFrame:
    """Return the top `k` patients by total billed amount.

    Bills are attributed to the appointment's patient; the bill's own `patient_id` is ignored.
    """
    totals = (
        db["billing"]
        .select("appointment_id", "amount_eur")
        .join(db["appointments"], "appointment_id")
        .groupBy("patient_id")
        .agg(
            count("*").alias("appointments"),
            to_money(F.sum("amount_eur")).alias("total_billed_eur"),
        )
    )
    billed_patients = patient_names(db, "insurance_provider").join(totals, "patient_id")
    return top_k(billed_patients, k, desc("total_billed_eur"), "patient_id")


def receivables_aging(db: Database, as_of: dt.date) -> DataFrame:
    """Aggregate outstanding bills by insurer, payment status and age band on `as_of`.

    Spelling variants of an insurer are grouped and labelled with the variant that sorts first
    across all patients. Uninsured and unknown patients are grouped under the empty string.
    """
    age_days = datediff(lit(as_of), "billing_date")
    age_band = (
        when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
    )
    patient_totals = (
        db["billing"]
        .filter(col("payment_status").isin(PENDING, OVERDUE, PARTIALLY_PAID))
        .groupBy(
            "patient_id",
            "payment_status",
            age_band.otherwise("over 90").alias("age_band"),
        )
        .agg(
            count("*").alias("bills"),
            F.sum("amount_eur").alias("amount"),
            F.min("billing_date").alias("oldest"),
        )
    )
    insurer_key = loose("insurance_provider").alias("insurer_key")
    insurer_totals = (
        patient_totals.join(
            db["patients"].select("patient_id", insurer_key), "patient_id", "left"
        )
        .fillna({"insurer_key": ""})
        .groupBy("insurer_key", "payment_status", "age_band")
        .agg(
            F.sum("bills").alias("bills"),
            count("*").alias("patients"),
            to_money(F.sum("amount")).alias("amount_eur"),
            F.min("oldest").alias("oldest_billing_date"),
        )
    )
    name_variants = db["patients"].select("insurance_provider").distinct()
    insurer_names = name_variants.groupBy(insurer_key).agg(
        F.min("insurance_provider").alias("name")
    )
    insurer = when(col("insurer_key") == "", "").otherwise(col("name")).alias("insurer")
    return insurer_totals.join(insurer_names, "insurer_key", "left").select(
        insurer, *insurer_totals.columns[1:]
    )


def revenue_rollup(db: Database) -> DataFrame:
    """Roll up billed and paid amounts by department and month, by department, and overall.

    Bills with no matching department are grouped under a null `department_id`.
    """
    appointment_doctors = db["appointments"].select("appointment_id", "doctor_id")
    bills = (
        db["billing"]
        .join(appointment_doctors, "appointment_id", "left")
        .join(doctors_with_department(db), "doctor_id", "left")
        .withColumn("month", month_start("billing_date"))
    )
    level = when(grouping("department_id") == 1, "all")
    level = level.when(grouping("month") == 1, "department").otherwise("month")
    paid_amount = when(col("payment_status") == PAID, col("amount_eur"))
    totals = bills.rollup("department_id", "month").agg(
        level.alias("level"),
        count("*").alias("bills"),
        count_distinct("patient_id").alias("patients"),
        to_money(F.sum("amount_eur")).alias("billed_eur"),
        to_money(F.sum(paid_amount)).alias("paid_eur"),
    )
    month = format_month("month").alias("billing_month")
    return totals.select(
        "level", "department_id", month, "bills", "patients", "billed_eur", "paid_eur"
    )


def approx_bill_percentiles(db: Database) -> DataFrame:
    """Return approximate p50, p90 and p99 bill amounts per specialization and payment method."""
    quantiles = {"p50_eur": 0.5, "p90_eur": 0.9, "p99_eur": 0.99}
    percentiles = percentile_approx(
        "amount_eur", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        db["billing"]
        .join(
            db["appointments"].select("appointment_id", "doctor_id"), "appointment_id"
        )
        .join(db["doctors"], "doctor_id")
        .groupBy("specialization", "payment_method")
        .agg(
            count("*").alias("bills"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def sample_bills_for_audit(
    db: Database, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of bills stratified by month and payment method, with weights.

    Bills are ranked by a hash of their id, so the sample is independent of row order and retries.
    """
    stratum_cols = ["month", "payment_method"]
    bills = db["billing"].withColumn("month", month_start("billing_date"))
    stratum_sizes = bills.groupBy(stratum_cols).agg(count("*").alias("stratum_bills"))
    sampled_bills = top_k_per_key(
        bills, stratum_cols, per_stratum, xxhash64("bill_id", lit(seed)), "bill_id"
    )
    return sampled_bills.join(stratum_sizes, stratum_cols).select(
        "bill_id",
        format_month("month").alias("billing_month"),
        "payment_method",
        "amount_eur",
        "stratum_bills",
        (col("stratum_bills") / least("stratum_bills", lit(per_stratum))).alias(
            "weight"
        ),
    )
