"""The full processing cycle: load a database, apply all three feeds and refresh the reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardbook.operators.joins import union_by_name
from wardbook.plans import feeds
from wardbook.plans.build import write_reports
from wardbook.plans.loading import reload_database
from wardbook.plans.views import control_totals
from wardbook.schema import TABLES
from wardbook.sources.snapshots import Append, Snapshot

# The control totals table, and the markers that record the loaded source and the completed stages.
STAGE_TOTALS = "stage_totals"
_SOURCE, _STAGES = "cycle_source", "cycle_stages"


def apply_feeds_and_report(
    source: str,
    delivery: DataFrame,
    calls: DataFrame,
    log: DataFrame,
    target: str,
    as_of: dt.date,
) -> DataFrame:
    """Load `source` into `<target>/database`, apply the feeds, and write `<target>/reports`.

    Each stage reads the previous stage's output and is a single commit. Returns `stage`, `name`,
    `records` and `total_eur` for every table after every stage, and for every report. A rerun skips
    completed stages, whether or not the previous run was interrupted. The journals keep a stage
    idempotent if it was committed but not yet marked complete.
    """
    spark = log.sparkSession
    db_path = f"{target}/database"
    snapshot = Snapshot.latest(spark, db_path)
    if snapshot.marks.get(_SOURCE) != source:
        snapshot = reload_database(
            spark, source, db_path, generated=True, marks={_SOURCE: source}
        )
    stages: dict[str, Callable[[], object]] = {
        "stored": lambda: None,
        "delivery": lambda: feeds.apply_delivery(delivery, db_path, as_of),
        "calls": lambda: feeds.replay_visit_calls(calls, db_path),
        "transactions": lambda: feeds.commit_patients_and_appointments(log, db_path),
        "statements": lambda: feeds.replay_maintenance_log(log, db_path),
    }
    for stage, run_stage in stages.items():
        if stage not in (completed_stages := snapshot.marks.get(_STAGES, [])):
            run_stage()
            snapshot = snapshot.refreshed()
            totals = _compute_stage_totals(snapshot, stage, list(TABLES)).coalesce(1)
            snapshot = snapshot.commit(
                {STAGE_TOTALS: Append(totals)}, {_STAGES: [*completed_stages, stage]}
            )
    reports = write_reports(snapshot, f"{target}/reports")
    return union_by_name(
        [
            snapshot.read(STAGE_TOTALS),
            _compute_stage_totals(reports, "reports", list(reports.tables)),
        ]
    )


def _compute_stage_totals(
    snapshot: Snapshot, stage: str, table_names: list[str]
) -> DataFrame:
    totals = union_by_name(
        control_totals(snapshot.read(name), "name", name) for name in table_names
    )
    return totals.select(lit(stage).alias("stage"), "*")
