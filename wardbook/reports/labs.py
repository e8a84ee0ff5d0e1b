"""Reports on lab results and their numeric readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    explode,
    isnotnull,
    percentile_approx,
    struct,
)

from wardbook.functions.documents import (
    BODY,
    is_number,
    json_members,
    json_text,
    with_parsed_json,
)
from wardbook.functions.generated import (
    BLOOD_PRESSURE_PATH,
    get_missing_generated_columns,
)
from wardbook.functions.text import loose, normalised_contains, normalised_equals
from wardbook.operators.joins import union_by_name
from wardbook.operators.ordered import (
    asof_join,
    find_skewed_groups,
    last_before,
    with_running_aggregates,
)
from wardbook.operators.ranking import POSITION, limit_by_key, top_k
from wardbook.reports.lookups import patient_names
from wardbook.schema import LAB_ABNORMAL, LAB_NORMAL, LAB_PENDING, LABS, NOTES
from wardbook.sources.database import Database

NEEDS_REVIEW = (LAB_ABNORMAL, LAB_PENDING)

_SUMMARY_COLUMNS = (
    "lab_id",
    "patient_id",
    "patient_name",
    "test_type",
    "test_date",
    "lab_status",
)
_MAX_PUSHDOWN_SPELLINGS = 100
# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5_000


def lab_risk_summary(db: Database) -> DataFrame:
    """Return the status and findings of all lab results for known patients."""
    labs = db.documents(LABS.name, prunable=True).select("*", _findings())
    return labs.join(patient_names(db), "patient_id").select(
        *_SUMMARY_COLUMNS, "findings"
    )


def _findings() -> Column:
    return json_text(BODY, "findings").alias("findings")


def abnormal_labs(db: Database, limit: int | None = None) -> DataFrame:
    """Return labs for known patients where the normalised status contains "abnormal"."""
    abnormal = lab_risk_summary(db).filter(
        normalised_contains("lab_status", "Abnormal")
    )
    return limit_by_key(abnormal, "lab_id", limit)


def labs_needing_review(db: Database, k: int = 15) -> DataFrame:
    """Return the latest `k` abnormal or pending labs (exact status match) for known patients."""
    flagged = db.complete(LABS.name).filter(col("lab_status").isin(*NEEDS_REVIEW))
    latest = top_k(
        flagged.join(patient_names(db), "patient_id"), k, desc("test_date"), "lab_id"
    )
    return with_parsed_json(latest, "document", BODY).select(
        POSITION, *_SUMMARY_COLUMNS, _findings()
    )


def labs_by_status(db: Database, status: str = LAB_ABNORMAL) -> DataFrame:
    """Return the full lab rows matching `status`, ignoring case, accents and trailing spaces.

    A normalised comparison cannot be pushed down to the scan. When the status column is stored,
    first collect the matching spellings by reading only that small column, then push them down
    as an exact-match filter when scanning the full rows.
    """
    labs = db.complete(LABS.name).filter(normalised_equals("lab_status", status))
    if get_missing_generated_columns(db[LABS.name], LABS.name):
        return labs
    spellings = labs.select("lab_status").distinct().take(_MAX_PUSHDOWN_SPELLINGS + 1)
    if len(spellings) > _MAX_PUSHDOWN_SPELLINGS:
        return labs
    return db[LABS.name].filter(
        col("lab_status").isin([row.lab_status for row in spellings])
    )


def lab_status_counts(db: Database) -> DataFrame:
    """Count labs by normalised test type and exact document status."""
    # Pre-aggregate on the raw values so that only a few rows need normalising.
    raw_counts = db.complete(LABS.name).groupBy("test_type", "lab_status").count()
    return (
        raw_counts.groupBy(loose("test_type").alias("type_key"), "lab_status")
        .agg(
            F.min("test_type").alias("test_type"), F.sum("count").alias("total_results")
        )
        .orderBy("type_key", desc("total_results"), "lab_status")
        .select("test_type", "lab_status", "total_results")
    )


def lab_readings(labs: DataFrame) -> DataFrame:
    """Explode parsed labs into one (`analyte`, `value`) row per JSON number in `results`.

    Only direct members of `results` are included.
    """
    columns = [name for name in labs.columns if name not in (BODY, "document")]
    members = explode(json_members(BODY, "results")).alias("analyte", "value")
    numeric_readings = labs.select(*columns, members).filter(is_number(col("value")))
    return numeric_readings.withColumn("value", col("value").cast("double"))


def lab_measurement_trends(db: Database) -> DataFrame:
    """Return each reading with the previous one for the same patient, analyte and test type."""
    readings = lab_readings(
        db.documents(LABS.name).withColumn("type_key", loose("test_type"))
    )
    series = with_running_aggregates(
        readings,
        ["patient_id", "analyte", "type_key"],
        ["test_date", "lab_id"],
        {"previous": last_before(struct("value", "test_date"))},
        find_skewed_groups(db[LABS.name].select("patient_id")),
    )
    return series.select(
        "lab_id",
        "analyte",
        "patient_id",
        "test_date",
        "value",
        col("previous.value").alias("previous_value"),
        datediff("test_date", "previous.test_date").alias("days_since_previous"),
    )


def labs_with_latest_vitals(db: Database) -> DataFrame:
    """Join each lab to the patient's latest note with a valid heart rate as of the test date."""
    blood_pressure = json_text(BODY, BLOOD_PRESSURE_PATH).alias("blood_pressure")
    vitals = (
        db.documents(NOTES.name)
        .filter(isnotnull("heart_rate_bpm"))
        .select("patient_id", "note_id", "visit_date", "heart_rate_bpm", blood_pressure)
    )
    return asof_join(
        db[LABS.name].select("lab_id", "patient_id", "test_date"),
        vitals,
        "patient_id",
        "test_date",
        "visit_date",
        find_skewed_groups(
            union_by_name(
                db[table.name].select("patient_id") for table in (LABS, NOTES)
            )
        ),
        tie_break="note_id",
    )


def approx_lab_ranges(db: Database) -> DataFrame:
    """Estimate the median and central 95% range of each analyte from labs reviewed as normal."""
    quantiles = {"range_low": 0.025, "range_median": 0.5, "range_high": 0.975}
    estimates = percentile_approx("value", list(quantiles.values()), _QUANTILE_ACCURACY)
    normal_labs = db.documents(LABS.name).filter(col("lab_status") == LAB_NORMAL)
    return (
        lab_readings(normal_labs.withColumn("type_key", loose("test_type")))
        .groupBy("type_key", "analyte")
        .agg(
            F.min("test_type").alias("test_type"),
            count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .select("test_type", "analyte", "readings", *quantiles)
    )
