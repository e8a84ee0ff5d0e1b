"""Compare each stream with its batch result, in a single run and with late data and restarts."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import sequential
from tests.support.clinic import ReferenceClinic
from tests.support.folders import (
    SOURCES,
    make_arrow_table,
    assert_same_rows,
    database,
    collect_dicts,
    read_folder,
    run_sql,
)
from wardbook.plans.loading import link_database
from wardbook.restatements import load_sql_equivalents
from wardbook.schema import CALLS
from wardbook.sources.snapshots import Snapshot
from wardbook.streaming import intake, monitoring, queries, transactions, visits
from wardbook.streaming.runner import maintain_tables, read_stream
from wardbook.writes.transactions import CHANGE_COLUMNS

FEED_BY_STREAM = {
    "stream_bookings": "procedure_calls",
    "stream_billing_upserts": "procedure_calls",
    "stream_lab_review_queue": "procedure_calls",
    "stream_visits_missing_note": "procedure_calls",
    "stream_hourly_calls": "procedure_calls",
    "stream_department_trend": "appointments",
    "stream_committed_changes": "change_log",
    "stream_document_intake": "incoming_rows",
}
COLUMNS_BY_STREAM = {
    "stream_billing_upserts": "appointment_id patient_id amount_eur payment_method payment_status "
    "billing_date last_call_id",
    "stream_lab_review_queue": "lab_id patient_id test_type test_date lab_status last_call_id",
    "stream_committed_changes": "txn_id state end_change_id changes_logged changes_undone "
    "changes_released",
    "stream_document_intake": "table_name outcome lines first_line_id last_line_id",
}


def assert_matches_batch_result(result, name, folder):
    if name in load_sql_equivalents():
        return assert_same_rows(
            result, run_sql(folder, load_sql_equivalents()[name]).to_pylist()
        )
    if name == "stream_billing_upserts":
        existing_ids = {
            row["appointment_id"]: row["bill_id"]
            for row in read_folder(folder)["billing"]
        }
        bill_ids = {
            row["appointment_id"]: row["bill_id"] for row in collect_dicts(result)
        }
        assert (
            len(set(bill_ids.values())) == len(bill_ids)
            and existing_ids.items() <= bill_ids.items()
        )
        assert all(
            bill_ids[key] > max(existing_ids.values())
            for key in bill_ids.keys() - existing_ids
        )
        result = result.drop("bill_id")
    expected = getattr(sequential, name)(ReferenceClinic(read_folder(folder)))
    return assert_same_rows(result, expected, COLUMNS_BY_STREAM[name])


class FileStreamSimulator:
    """Mirror a data folder and deliver one feed's rows out of order, one file at a time."""

    def __init__(self, source: str, feed: str, folder: Path, num_files: int):
        self.folder = str(folder)
        self._feed = feed
        self._inbox = folder / f"{feed}.parquet"
        self._inbox.mkdir(parents=True)
        for name in SOURCES.keys() - {feed}:
            (folder / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
        rows = list(read_folder(source)[feed])
        random.Random(0).shuffle(rows)
        self._waiting = [rows[start::num_files] for start in range(num_files)]

    def deliver(self) -> None:
        arrow_table = make_arrow_table(self._feed, self._waiting.pop())
        pq.write_table(arrow_table, self._inbox / f"{len(self._waiting)}.parquet")


@pytest.mark.parametrize("name", FEED_BY_STREAM)
def test_stream_matches_batch_result(spark, folder, name):
    assert_matches_batch_result(getattr(queries, name)(spark, folder), name, folder)


@pytest.mark.parametrize("name", FEED_BY_STREAM)
def test_stream_handles_late_data_and_restarts(
    spark, crowded, tmp_path, monkeypatch, name
):
    simulator = FileStreamSimulator(crowded, FEED_BY_STREAM[name], tmp_path / "in", 3)
    target = str(tmp_path / "out")
    link_database(spark, crowded, target)
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: target)
    monkeypatch.setattr(queries, "trial_database", lambda *_: target)
    run_stream = getattr(queries, name)
    original_publish = Snapshot.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("stopped before Spark recorded the batch")

    simulator.deliver()
    run_stream(spark, simulator.folder)
    simulator.deliver()
    if name != "stream_document_intake":
        expect_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(Snapshot, "publish", publish_then_fail)
            run_stream(spark, simulator.folder)
    simulator.deliver()
    assert_matches_batch_result(run_stream(spark, simulator.folder), name, crowded)

    snapshot = Snapshot.latest(spark, target)
    clinic = ReferenceClinic(read_folder(crowded))
    if name == "stream_committed_changes":
        committed_changes = sequential.resolve_transactions(clinic)
        assert_same_rows(
            snapshot.read(transactions.RELEASED), committed_changes, CHANGE_COLUMNS
        )
    if name == "stream_billing_upserts":
        calls = sequential.run_calls(clinic, "complete_visit")
        rejected = [
            c | {"reject_reason": c["outcome"]}
            for c in calls
            if c["outcome"] != "accepted"
        ]
        quarantine_df = snapshot.read("procedure_calls_quarantine").select(
            "call_id", "reject_reason"
        )
        assert_same_rows(quarantine_df, rejected, "call_id reject_reason")
        expected_appointments = clinic["appointments"].values()
        assert_same_rows(
            snapshot.read("appointments"),
            expected_appointments,
            SOURCES["appointments"].columns,
        )
    if name == "stream_document_intake":
        routes = {
            path.name.removeprefix("route=")
            for path in Path(target).glob("lines/route=*")
        }
        assert routes == {
            "clinical_notes",
            "treatment_records",
            "lab_results",
            intake.QUARANTINE,
        }


@pytest.mark.parametrize("arrival", [(20, 10, 30), (30, 20, 10)])
def test_late_lab_id_case_variant_leaves_no_duplicate_or_stale_rows(
    spark, tmp_path, arrival
):
    labs_by_call_id = {
        20: ("ZZ_NEW", "Pending Review"),
        10: ("zz_new", "Pending Review"),
    }
    labs_by_call_id[30] = ("Zz_New", "Normal - Reviewed")
    db = database(
        spark, appointments=[{"appointment_id": 1, "patient_id": 1, "doctor_id": 1}]
    )
    input_dir = tmp_path / f"{CALLS.name}.parquet"
    target = str(tmp_path / "out")
    delivered_ids = []
    input_dir.mkdir()
    for call_id in arrival:
        lab = dict(
            zip(("lab_id", "status"), labs_by_call_id[call_id]), test_type="Panel"
        )
        call = {
            "call_id": call_id,
            "procedure_name": "save_lab_result",
            "appointment_id": 1,
        }
        call |= {"called_at": dt.datetime(2025, 7, 1, tzinfo=dt.UTC), "lab": lab}
        pq.write_table(
            make_arrow_table(CALLS.name, [call]), input_dir / f"{call_id}.parquet"
        )
        calls_df = read_stream(spark, str(tmp_path), CALLS)
        visits.track_lab_reviews(calls_df, db, target).awaitTermination()
        delivered_ids.append(call_id)
        queue_df = Snapshot.latest(spark, target).read(visits.REVIEW_QUEUE)
        expected = (
            []
            if 30 in delivered_ids
            else [(labs_by_call_id[min(delivered_ids)][0], max(delivered_ids))]
        )
        assert queue_df.select("lab_id", "last_call_id").collect() == expected


def test_running_query_updates_table_after_each_micro_batch(spark, crowded, tmp_path):
    simulator = FileStreamSimulator(crowded, CALLS.name, tmp_path / "in", 2)
    target = str(tmp_path / "out")
    calls_df = read_stream(spark, simulator.folder, CALLS, files_per_batch=1)
    query = monitoring.track_hourly_calls(calls_df, target, every="100 milliseconds")
    try:
        for files_delivered in (1, 2):
            simulator.deliver()
            query.processAllAvailable()
            hourly_rows = collect_dicts(
                Snapshot.latest(spark, target).read(monitoring.HOURLY_CALLS)
            )
            processed_count = sum(
                row["calls"] + row["redeliveries"] for row in hourly_rows
            )
            assert (
                processed_count
                == len(read_folder(crowded)[CALLS.name]) * files_delivered // 2
            )
    finally:
        query.stop()


def test_stateless_micro_batches_use_adaptive_query_execution(spark, crowded, tmp_path):
    plans = []

    def capture_plan(_, batch_df):
        plans.append(
            batch_df.groupBy("patient_id").count()._jdf.queryExecution().simpleString()
        )
        return {}

    calls_df = read_stream(spark, crowded, CALLS)
    maintain_tables(
        calls_df, str(tmp_path), "probe", capture_plan, {}, None
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]
