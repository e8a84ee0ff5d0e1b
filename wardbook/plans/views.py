"""Expose the database to Spark SQL as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wardbook.functions.numbers import to_money
from wardbook.functions.text import register_sql_functions
from wardbook.reports import inventory, labs, notes, visits, workload
from wardbook.schema import TABLES
from wardbook.sources.database import Database

VIEWS = {
    "v_patient_timeline": visits.patient_timeline,
    "v_clinical_follow_up_queue": notes.follow_up_queue,
    "v_lab_risk_summary": labs.lab_risk_summary,
    "v_department_performance": workload.department_performance,
    "v_document_store_summary": inventory.document_store_summary,
}

# The most common front desk and lab queries, unioned into one result labelled by `question`.
COMMON_QUERIES_SQL = """
select 'patient timeline' as question, string(appointment_id) as row_key, patient_id,
       appointment_status as status
from v_patient_timeline where patient_id = :patient_id
union all
select 'doctor upcoming', string(appointment_id), patient_id, status
from appointments where doctor_id = :doctor_id and appointment_date >= :as_of
union all
select 'follow-up notes', note_id, patient_id, null
from clinical_notes where follow_up_required = 1
union all
select 'labs by status', lab_id, patient_id, lab_status
from lab_results where loose(lab_status) = loose('Abnormal - Reviewed')
union all
select 'abnormal labs', lab_id, patient_id, lab_status
from v_lab_risk_summary where folded(lab_status) like '%abnormal%'
"""

_MONEY_COLUMNS = ("amount_eur", "revenue_eur", "total_billed_eur")


def publish_views(db: Database) -> None:
    """Create or replace temporary views for the nine tables and the five report views.

    Collections include their generated columns, whether stored or not. Two SQL functions match the
    database's collation: `loose(text)` ignores case, accents and trailing spaces, and
    `folded(text)` ignores only case and accents.
    """
    register_sql_functions(db.spark)
    for name in TABLES:
        db.complete(name).createOrReplaceTempView(name)
    for name, build_view in VIEWS.items():
        build_view(db).createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, path: str, statement: str, **parameters: object
) -> DataFrame:
    """Publish views for a database or data directory and run SQL with `:name` parameters."""
    publish_views(Database.open(spark, path))
    return spark.sql(statement, parameters)


def control_totals(df: DataFrame, label_col: str, name: str) -> DataFrame:
    """Return one row of control totals for `df`, labelled with `name` in `label_col`.

    `records` is the row count. `total_eur` sums the first money column, or is null if there is none.
    """
    money_cols = [column for column in df.columns if column in _MONEY_COLUMNS]
    total = (
        to_money(F.sum(money_cols[0]), 28)
        if money_cols
        else lit(None).cast("decimal(28,2)")
    )
    return df.agg(
        lit(name).alias(label_col),
        count("*").alias("records"),
        total.alias("total_eur"),
    )
