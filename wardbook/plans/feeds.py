"""One entry point per write workflow. Each applies a feed to a database directory and commits.

See `wardbook.writes` for the behaviour of each workflow, and `wardbook.writes.commit` for how
restarts and rejected records are handled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from wardbook.schema import CALLS, CHANGE_LOG, COLLECTIONS, DELIVERY, DEPARTMENT_MOVES
from wardbook.sources.database import Changes
from wardbook.sources.snapshots import Snapshot
from wardbook.writes import (
    bookings,
    committed,
    deletes,
    inserts,
    maintenance,
    rekeying,
    transactions,
    updates,
    visits,
)
from wardbook.writes.commit import apply_feed, run_and_commit, read_journal


def insert_lines(
    delivery: DataFrame, database: str, table: str, as_of: dt.date
) -> Changes:
    """Insert the delivery's records for one business table."""
    writer = partial(inserts.insert_lines, table=table, as_of=as_of)
    return apply_feed(database, DELIVERY, delivery, writer)


def insert_documents(delivery: DataFrame, database: str, as_of: dt.date) -> Changes:
    """Insert the delivery's clinical notes, treatment records and lab results."""
    writer = partial(inserts.load_delivery, as_of=as_of, tables=COLLECTIONS)
    return apply_feed(database, DELIVERY, delivery, writer)


def load_incoming_batch(delivery: DataFrame, database: str, as_of: dt.date) -> Changes:
    """Insert the delivery's records for all eight business tables, parent tables first."""
    return apply_feed(
        database, DELIVERY, delivery, partial(inserts.load_delivery, as_of=as_of)
    )


def upsert_catalog(delivery: DataFrame, database: str) -> Changes:
    """Upsert the delivery's collection descriptions into the catalog."""
    return apply_feed(database, DELIVERY, delivery, inserts.upsert_catalog)


def apply_delivery(delivery: DataFrame, database: str, as_of: dt.date) -> Changes:
    """Apply the delivery's records for all nine tables in a single commit."""
    return apply_feed(
        database, DELIVERY, delivery, partial(inserts.apply_delivery, as_of=as_of)
    )


def book_appointments(calls: DataFrame, database: str) -> Changes:
    """Book appointments for existing patients."""
    return apply_feed(database, CALLS, calls, bookings.book_appointments)


def register_and_book(calls: DataFrame, database: str) -> Changes:
    """Register new patients together with their first appointment."""
    return apply_feed(database, CALLS, calls, bookings.register_and_book)


def complete_visits(calls: DataFrame, database: str) -> Changes:
    """Mark visits as Completed and write their bills."""
    return _apply_calls(calls, database, visits.complete_visits)


def save_clinical_notes(calls: DataFrame, database: str) -> Changes:
    """Upsert clinical notes for visits."""
    return _apply_calls(calls, database, visits.save_clinical_notes)


def save_lab_results(calls: DataFrame, database: str) -> Changes:
    """Upsert lab results."""
    return _apply_calls(calls, database, visits.save_lab_results)


def replay_visit_calls(calls: DataFrame, database: str) -> Changes:
    """Replay all five procedures in call order; calls may reference earlier batches' bookings."""
    return _apply_calls(calls, database, visits.replay_visit_calls)


def _apply_calls(
    calls: DataFrame, database: str, writer: Callable[..., Changes]
) -> Changes:
    journal = read_journal(Snapshot.latest(calls.sparkSession, database), CALLS)
    return apply_feed(database, CALLS, calls, partial(writer, journal=journal))


def update_patients(log: DataFrame, database: str) -> Changes:
    """Apply patient updates from the change log."""
    return apply_feed(database, CHANGE_LOG, log, updates.update_patients)


def patch_clinical_notes(log: DataFrame, database: str) -> Changes:
    """Apply clinical note patches from the change log."""
    return apply_feed(database, CHANGE_LOG, log, updates.patch_clinical_notes)


def delete_documents(log: DataFrame, database: str) -> Changes:
    """Delete clinical notes, treatment records and lab results by key."""
    return apply_feed(database, CHANGE_LOG, log, deletes.delete_documents)


def delete_with_cascade(log: DataFrame, database: str) -> Changes:
    """Delete patients and appointments, cascading to all dependent rows."""
    return apply_feed(database, CHANGE_LOG, log, deletes.delete_with_cascade)


def delete_with_restrict(log: DataFrame, database: str) -> Changes:
    """Delete doctors and departments unless other rows still reference them."""
    return apply_feed(database, CHANGE_LOG, log, deletes.delete_with_restrict)


def purge_without_cascade(
    log: DataFrame, database: str, note_pattern: str = deletes.TEMPORARY_NOTE_PATTERN
) -> Changes:
    """Delete temporary records with foreign key checks disabled."""
    writer = partial(deletes.purge_without_cascade, note_pattern=note_pattern)
    return apply_feed(database, CHANGE_LOG, log, writer)


def change_keys_with_cascade(log: DataFrame, database: str) -> Changes:
    """Update patient, doctor and appointment keys, cascading to all references."""
    return apply_feed(database, CHANGE_LOG, log, rekeying.change_keys_with_cascade)


def change_department_keys(moves: DataFrame, database: str) -> Changes:
    """Rekey departments from a (`move_id`, `old_id`, `new_id`) mapping, cascading to doctors."""
    return apply_feed(
        database, DEPARTMENT_MOVES, moves, rekeying.change_department_keys
    )


def replay_maintenance_log(log: DataFrame, database: str) -> Changes:
    """Replay the logged updates, patches, deletes and key changes as one ordered sequence."""
    return apply_feed(database, CHANGE_LOG, log, maintenance.replay_maintenance_log)


def commit_patients_and_appointments(log: DataFrame, database: str) -> Changes:
    """Apply committed patient and appointment changes together, enforcing all constraints.

    Only released changes are journaled, so an open transaction is read again on the next run.
    """
    return apply_feed(
        database, CHANGE_LOG, log, committed.commit_patients_and_appointments
    )


def apply_transactions(log: DataFrame, database: str) -> Changes:
    """Merge the appointment rows of all committed transactions in a single commit.

    No journal is written, because an open transaction must be read again once its commit arrives.
    """
    return run_and_commit(
        log.sparkSession, database, partial(transactions.apply_transactions, log=log)
    )
