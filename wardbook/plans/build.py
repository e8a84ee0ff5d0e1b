"""End-to-end pipeline that builds a database and the standard reports from raw tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardbook.plans.loading import ACCESS_PATHS, reload_database
from wardbook.plans.views import publish_views
from wardbook.reports import (
    billing,
    inventory,
    labs,
    notes,
    treatments,
    visits,
    workload,
)
from wardbook.session import map_concurrently
from wardbook.sources.database import Database
from wardbook.sources.snapshots import Replace, Snapshot

STANDARD_REPORTS = (
    inventory.volume_check,
    inventory.document_store_summary,
    visits.latest_appointments,
    workload.top_departments,
    billing.top_patients_by_billing,
    workload.doctor_workload,
    visits.monthly_appointment_trend,
    notes.latest_follow_ups,
    labs.labs_needing_review,
    notes.heart_rate_stats,
    treatments.multi_medication_treatments,
    labs.lab_status_counts,
)

# Progress marker: set on the database after loading, and on the reports once the build completes.
_BUILD = "build"


def build_and_report(
    spark: SparkSession, source: str, target: str, file_format: str = "parquet"
) -> Snapshot:
    """Build `<target>/database` from the raw tables in `source`, then `<target>/reports` from it.

    Loading, column generation and clustering share one pass over each table. A run interrupted
    after that pass resumes at the reports; any other run starts over. Returns the reports snapshot.
    """
    db_snapshot = Snapshot.latest(spark, f"{target}/database")
    reports_snapshot = Snapshot.latest(spark, f"{target}/reports")
    build_marker = {"source": source, "version": db_snapshot.version}
    can_resume = (
        db_snapshot.marks.get(_BUILD)
        == build_marker
        != reports_snapshot.marks.get(_BUILD)
    )
    if not can_resume:
        build_marker = {"source": source, "version": db_snapshot.version + 1}
        db_snapshot = reload_database(
            spark,
            source,
            db_snapshot.root,
            file_format=file_format,
            generated=True,
            layout=ACCESS_PATHS,
            marks={_BUILD: build_marker},
        )
    return write_reports(db_snapshot, reports_snapshot.root, {_BUILD: build_marker})


def write_reports(
    db_snapshot: Snapshot, target: str, marks: dict | None = None
) -> Snapshot:
    """Publish the views over `db_snapshot` and overwrite the standard reports in `target`."""
    db = Database.from_snapshot(db_snapshot)
    publish_views(db)
    writes = map_concurrently(
        db.spark,
        lambda report: (report.__name__, Replace(report(db))),
        STANDARD_REPORTS,
    )
    return Snapshot.latest(db.spark, target).commit(dict(writes), marks)
