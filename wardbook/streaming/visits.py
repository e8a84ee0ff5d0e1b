"""Streaming queries for visit billing, lab reviews and overdue notes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.dates import utc_day
from wardbook.functions.text import loose
from wardbook.operators.joins import key_range_predicate
from wardbook.operators.merge import Merge
from wardbook.operators.ranking import next_id
from wardbook.reports.labs import NEEDS_REVIEW
from wardbook.schema import APPOINTMENTS, BILLING, CALLS, LABS
from wardbook.sources.database import WRITTEN_KEY, Database, accepted
from wardbook.sources.scratch import pin_as_table
from wardbook.sources.snapshots import CreateEmpty, Replace, Snapshot, Write
from wardbook.streaming.runner import merge_partial_aggregates, maintain_tables
from wardbook.writes.commit import build_audit_writes, read_journal, filter_unprocessed
from wardbook.writes.visits import (
    COMPLETE,
    SAVE_LAB,
    SAVE_NOTE,
    VISIT,
    complete_visits,
    validate_lab_calls,
    get_latest_writes,
    with_visit,
    written_key,
)

LAB_CALLS, REVIEW_QUEUE = "lab_calls", "lab_review_queue"
NOTE_ALERTS = "note_alerts"

_MICROSECOND = dt.timedelta(microseconds=1)


def merge_completions(
    calls: DataFrame, database: str, every: str | None = None
) -> StreamingQuery:
    """Apply `complete_visit` calls to the billing and appointments tables of a database directory.

    Each micro-batch runs `complete_visits` and shares the batch job's journal and quarantine, so
    no call is applied twice and a late-arriving call never overwrites a newer one. A micro-batch
    reads only its own appointment id range, plus bills at or above the highest known bill id.
    """
    max_bill_id = -(2**63)

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> dict[str, Write]:
        nonlocal max_bill_id
        bills, bill_id = snapshot.read(BILLING.name), col(BILLING.key)
        max_bill_id = next_id(bills.filter(bill_id >= max_bill_id), BILLING.key) - 1
        in_key_range = key_range_predicate(batch.select("appointment_id"))
        tables = {
            APPOINTMENTS.name: snapshot.read(APPOINTMENTS.name).filter(in_key_range),
            BILLING.name: bills.filter(in_key_range | (bill_id >= max_bill_id)),
        }
        changes = complete_visits(
            Database.from_frames(snapshot.spark, tables),
            filter_unprocessed(snapshot, CALLS, batch),
            read_journal(snapshot, CALLS),
        )
        return {**changes.merged, **build_audit_writes(CALLS, changes.outcomes)}

    completions = calls.filter(col("procedure_name") == COMPLETE)
    return maintain_tables(
        completions, database, "completions", process_batch, {}, every
    )


def bills_with_last_call(snapshot: Snapshot) -> DataFrame:
    """Return the snapshot's bills with `last_call_id`, the last call to write each, or null."""
    bills = snapshot.read(BILLING.name)
    if (journal := read_journal(snapshot, CALLS)) is None:
        return bills.withColumn("last_call_id", lit(None).cast("long"))
    keyed_bills = bills.withColumn(
        WRITTEN_KEY, written_key(BILLING, col("appointment_id"))
    )
    return keyed_bills.join(get_latest_writes(journal), WRITTEN_KEY, "left").drop(
        WRITTEN_KEY
    )


def track_lab_reviews(
    calls: DataFrame, db: Database, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `lab_review_queue`: existing or newly saved labs that are abnormal or pending.

    `lab_calls` holds each lab's earliest valid call, which sets a new lab's id and patient, and
    its latest, which sets the result. A correction to another status removes a lab from the queue.
    Both tables are keyed by `lab_key`, the normalised id, because a late-arriving call can change
    the spelling of a new lab's id.
    """
    queue_columns = ["lab_id", "patient_id", "test_type", "test_date", "lab_status"]
    needs_review = col("lab_status").isin(*NEEDS_REVIEW).eqNullSafe(True)
    aggregates = (F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> dict[str, Write]:
        result_columns = (
            "lab.test_type",
            utc_day("called_at").alias("test_date"),
            "lab.status",
        )
        valid_calls = accepted(validate_lab_calls(with_visit(db, batch))).select(
            loose("lab.lab_id").alias("lab_key"),
            struct("call_id", "lab.lab_id", f"{VISIT}.patient_id").alias("earliest"),
            struct("call_id", *result_columns).alias("latest"),
        )
        batch_agg = valid_calls.groupBy("lab_key").agg(*aggregates)
        merged_agg = merge_partial_aggregates(
            snapshot.read(LAB_CALLS), batch_agg, ["lab_key"], *aggregates
        )
        existing_labs = db[LABS.name].select(
            loose("lab_id").alias("lab_key"), "lab_id", "patient_id"
        )
        queue_updates = merged_agg.join(existing_labs, "lab_key", "left").select(
            "lab_key",
            *(
                coalesce(name, f"earliest.{name}").alias(name)
                for name in queue_columns[:2]
            ),
            "latest.test_type",
            "latest.test_date",
            col("latest.status").alias("lab_status"),
            col("latest.call_id").alias("last_call_id"),
        )
        return {
            LAB_CALLS: Merge.of(merged_agg, "lab_key"),
            REVIEW_QUEUE: Merge.of(
                pin_as_table(queue_updates), "lab_key", removed=~needs_review
            ),
        }

    initial_queue = db.complete(LABS.name).filter(needs_review)
    initial_queue = initial_queue.select(
        loose("lab_id").alias("lab_key"), *queue_columns
    )
    initial_writes = {
        REVIEW_QUEUE: Replace(
            initial_queue.withColumn("last_call_id", lit(None).cast("long"))
        ),
        LAB_CALLS: CreateEmpty(
            "lab_key string, earliest struct<call_id: bigint, lab_id: string, patient_id: bigint>, "
            "latest struct<call_id: bigint, test_type: string, test_date: date, status: string>"
        ),
    }
    lab_calls = calls.filter(col("procedure_name") == SAVE_LAB)
    lab_calls = lab_calls.select("call_id", "called_at", "appointment_id", "lab")
    return maintain_tables(
        lab_calls, target, REVIEW_QUEUE, process_batch, initial_writes, every
    )


def track_missing_notes(
    calls: DataFrame,
    target: str,
    every: str | None = None,
    allowed: dt.timedelta = dt.timedelta(hours=24),
) -> StreamingQuery:
    """Maintain `note_alerts`: visits whose first note call is missing or later than `allowed`.

    The delay is measured from a visit's earliest completion call. An alert is deleted if
    late-arriving data resolves it.
    """
    procedure = col("procedure_name")
    called_at_micros = unix_micros("called_at")
    completion = when(
        procedure == COMPLETE, struct(called_at_micros.alias("at"), "call_id")
    )
    first_calls = (
        calls.filter(procedure.isin(COMPLETE, SAVE_NOTE) & isnotnull("appointment_id"))
        .groupBy("appointment_id")
        .agg(
            F.min(completion).alias("completion"),
            F.min(when(procedure == SAVE_NOTE, called_at_micros)).alias("noted_at"),
        )
    )

    def process_batch(_: Snapshot, updated_visits: DataFrame) -> dict[str, Write]:
        delay = col("noted_at") - col("completion.at")
        state = when(delay.isNull(), "missing").when(
            delay > allowed // _MICROSECOND, "late"
        )
        alerts = updated_visits.filter(isnotnull("completion")).select(
            "appointment_id",
            "completion.call_id",
            state.alias("state"),
            floor(delay / 1_000_000).alias("delay_seconds"),
        )
        return {
            NOTE_ALERTS: Merge.of(alerts, "appointment_id", removed=isnull("state"))
        }

    create_table = CreateEmpty(
        "appointment_id bigint, call_id bigint, state string, delay_seconds bigint"
    )
    return maintain_tables(
        first_calls,
        target,
        NOTE_ALERTS,
        process_batch,
        {NOTE_ALERTS: create_table},
        every,
    )
