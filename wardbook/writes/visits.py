"""Procedures that complete and bill visits and save their clinical notes and lab results.

Outcomes include `visit`, a struct with the ids of the call's target appointment. `details` contains
the upserted bills or documents, with the `last_request` applied to each. When the `journal` of
earlier batches is provided, a late-arriving call does not overwrite data from a newer call.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from wardbook import rules
from wardbook.functions.dates import utc_day
from wardbook.functions.documents import json_embed, json_object, with_parsed_json
from wardbook.functions.generated import with_generated_columns
from wardbook.functions.text import loose
from wardbook.functions.values import any_of, stored_value
from wardbook.operators.joins import (
    semi_join,
    aggregate_per_key,
    union_by_name,
    with_match,
)
from wardbook.operators.merge import FIRST_REQUEST, Merge, compute_upserts
from wardbook.operators.ranking import next_id, number_rows
from wardbook.schema import (
    APPOINTMENTS,
    BILLING,
    CALLS,
    COMPLETED,
    LABS,
    NOTES,
    PENDING,
    Table,
)
from wardbook.session import map_concurrently
from wardbook.sources.database import (
    ASSIGNED_ID,
    REJECT_REASON,
    WRITTEN_KEY,
    Changes,
    Database,
    accepted,
)
from wardbook.sources.scratch import materialise, pin_as_table
from wardbook.writes.bookings import get_procedure_calls, run_bookings
from wardbook.writes.screening import add_reject_reason

COMPLETE = "complete_visit"
SAVE_NOTE = "save_clinical_note"
SAVE_LAB = "save_lab_result"
VISIT = "visit"

# A saved note's id is this prefix followed by its appointment id.
NOTE_ID_PREFIX = "note_app_"

# Maximum lengths, in characters, of the text arguments to the two document procedures.
_NOTE_WIDTHS = {"subjective": 500, "blood_pressure": 20, "doctor_comment": 500}
_LAB_WIDTHS = {"lab_id": 20, "test_type": 50, "status": 40, "findings": 500}

_VISIT_KEY_COLUMNS = ["patient_id", "doctor_id", "appointment_id"]
_RESULTS = "_results"


def complete_visits(
    db: Database, calls: DataFrame, journal: DataFrame | None = None
) -> Changes:
    """Run the `complete_visit` calls: mark each visit Completed and upsert a Pending bill for it.

    Any appointment can be completed, and completing one again overwrites its bill, even if paid.
    """
    return _complete_visits(
        db, with_visit(db, get_procedure_calls(calls, COMPLETE)), journal
    )


def save_clinical_notes(
    db: Database, calls: DataFrame, journal: DataFrame | None = None
) -> Changes:
    """Run the `save_clinical_note` calls: each inserts or fully replaces its appointment's note."""
    return _save_notes(
        db, with_visit(db, get_procedure_calls(calls, SAVE_NOTE)), journal
    )


def save_lab_results(
    db: Database, calls: DataFrame, journal: DataFrame | None = None
) -> Changes:
    """Run the `save_lab_result` calls: each upserts a result by lab id.

    A lab result keeps its original appointment, even if a later call references another.
    """
    return _save_labs(db, with_visit(db, get_procedure_calls(calls, SAVE_LAB)), journal)


def replay_visit_calls(
    db: Database, calls: DataFrame, journal: DataFrame | None = None
) -> Changes:
    """Replay all five write procedures in call order, with earlier writes visible to later calls.

    Bookings are resolved first. The other three procedures affect them in only one way, which can
    be precomputed: completing a stored visit that was cancelled or missed reoccupies its slot.
    Those three write to separate tables, so they then run concurrently. With a `journal` of
    `call_id` and `assigned_id`, a `booking_call_id` may also reference a call in an earlier batch.
    """
    bookings = run_bookings(db, calls, _reoccupied_slots(db, calls))
    booking_outcomes = bookings.outcomes.withColumn(
        VISIT,
        struct("patient_id", "doctor_id", col(ASSIGNED_ID).alias("appointment_id")),
    )
    handlers = {
        COMPLETE: _complete_visits,
        SAVE_NOTE: _save_notes,
        SAVE_LAB: _save_labs,
    }
    resolved_calls = materialise(
        _with_visit_as_of_call(
            db,
            get_procedure_calls(calls, *handlers),
            accepted(booking_outcomes),
            journal,
        )
    )

    def run_procedure(procedure: str) -> Changes:
        return handlers[procedure](
            db, resolved_calls.filter(col("procedure_name") == procedure), journal
        )

    bills, notes, labs = map_concurrently(db.spark, run_procedure, handlers)
    new_appointments = _mark_completed(
        bookings.inserted[APPOINTMENTS.name], bills.details
    )
    return Changes(
        union_by_name(
            [booking_outcomes, bills.outcomes, notes.outcomes, labs.outcomes]
        ),
        inserted={**bookings.inserted, APPOINTMENTS.name: new_appointments},
        merged={**bills.merged, **notes.merged, **labs.merged},
    )


def with_visit(db: Database, calls: DataFrame) -> DataFrame:
    """Add `visit` by joining each call to its stored appointment; null if there is no match."""
    visits = db[APPOINTMENTS.name].select(
        "appointment_id", struct(*_VISIT_KEY_COLUMNS).alias(VISIT)
    )
    return calls.join(visits, "appointment_id", "left")


def _with_visit_as_of_call(
    db: Database,
    calls: DataFrame,
    accepted_bookings: DataFrame,
    journal: DataFrame | None,
) -> DataFrame:
    """Like `with_visit`, but also match appointments booked by earlier calls."""
    booking_ids = union_by_name(
        df.select(
            col(CALLS.order).alias("booking_call_id"), col(ASSIGNED_ID).alias("_id")
        )
        for df in (accepted_bookings, journal)
        if df is not None
    ).dropna()
    visits = union_by_name(
        [
            db[APPOINTMENTS.name].select(struct(*_VISIT_KEY_COLUMNS).alias(VISIT)),
            accepted_bookings.select(VISIT, col(CALLS.order).alias("_booked_by")),
        ]
    )
    call_id = col(CALLS.order)
    target_id = when(isnull("booking_call_id"), col("appointment_id"))
    target_id = target_id.when(col("booking_call_id") < call_id, col("_id"))
    exists_at_call = isnull("_booked_by") | (col("_booked_by") < call_id)
    return (
        calls.join(booking_ids, "booking_call_id", "left")
        .join(visits, target_id == col(f"{VISIT}.appointment_id"), "left")
        .select(*calls.columns, when(exists_at_call, col(VISIT)).alias(VISIT))
    )


def _reoccupied_slots(db: Database, calls: DataFrame) -> DataFrame:
    """Return slots of cancelled or missed visits being completed, with the call id as `since`."""
    direct_calls = calls.filter(
        (col("procedure_name") == COMPLETE) & isnull("booking_call_id")
    )
    vacated_appointments = db[APPOINTMENTS.name].filter(
        ~col("status").isin(*rules.OCCUPYING_STATUSES)
    )
    visits = vacated_appointments.select(
        "appointment_id", struct(*rules.SLOT_COLUMNS).alias(VISIT)
    )
    completions = accepted(
        validate_completions(direct_calls.join(visits, "appointment_id"))
    )
    return completions.select(f"{VISIT}.*", col(CALLS.order).alias("since"))


def _payment_amount() -> Column:
    return col("payment.amount_eur").try_cast(BILLING["amount_eur"].data_type)


def _payment_method() -> Column:
    return stored_value(BILLING["payment_method"], col("payment.payment_method"))


def validate_completions(calls: DataFrame) -> DataFrame:
    """Add `reject_reason` to `complete_visit` calls. Requires the `visit` column."""
    is_unknown_method = _payment_method().isNull()
    return add_reject_reason(
        calls,
        (col("payment.amount_eur") < 0, rules.NEGATIVE_AMOUNT),
        (isnotnull("payment.payment_method") & is_unknown_method, rules.INVALID_METHOD),
        (isnull(VISIT), rules.UNKNOWN_APPOINTMENT),
        (_payment_amount().isNull() | is_unknown_method, rules.INVALID_VALUE),
    )


def _build_bill_upserts(db: Database, completions: DataFrame) -> DataFrame:
    """Build bill upserts from accepted completions, assigning new bill ids in call order."""
    incoming_bills = completions.select(
        CALLS.order,
        lit(None).cast("long").alias("bill_id"),
        f"{VISIT}.patient_id",
        f"{VISIT}.appointment_id",
        _payment_amount().alias("amount_eur"),
        _payment_method().alias("payment_method"),
        lit(PENDING).alias("payment_status"),
        utc_day("called_at").alias("billing_date"),
    )
    existing_bills = db[BILLING.name]
    preserved_columns = ["bill_id", "patient_id", "appointment_id"]
    bills = compute_upserts(
        existing_bills,
        incoming_bills,
        col("appointment_id"),
        CALLS.order,
        preserved_columns,
    )
    start_id = next_id(existing_bills, BILLING.key)
    bills = number_rows(bills, "_new_id", FIRST_REQUEST, isnull("bill_id"), start_id)
    return bills.withColumn("bill_id", coalesce("bill_id", "_new_id")).drop("_new_id")


def _complete_visits(
    db: Database, calls: DataFrame, journal: DataFrame | None
) -> Changes:
    visit_id = col(f"{VISIT}.appointment_id")
    outcomes = materialise(
        _with_written_key(validate_completions(calls), BILLING, visit_id)
    )
    bills = pin_as_table(
        _build_bill_upserts(db, _drop_superseded_calls(outcomes, journal))
    )
    billed_ids = bills.select(APPOINTMENTS.key)
    completed_appointments = semi_join(db[APPOINTMENTS.name], billed_ids).withColumn(
        "status", lit(COMPLETED)
    )
    merges = {
        APPOINTMENTS.name: Merge(billed_ids, completed_appointments),
        BILLING.name: Merge.of(bills, BILLING.key),
    }
    return Changes(outcomes, merged=merges, details=bills)


def written_key(table: Table, key: Column) -> Column:
    """Build the journal key for a written bill or document. Bills are keyed by appointment id."""
    return concat(lit(f"{table.name}="), key.cast("string"))


def _with_written_key(outcomes: DataFrame, table: Table, key: Column) -> DataFrame:
    key_if_accepted = when(isnull(REJECT_REASON), written_key(table, key))
    return outcomes.withColumn(WRITTEN_KEY, key_if_accepted)


def get_latest_writes(journal: DataFrame) -> DataFrame:
    """Return the `last_call_id` for each `written_key` in the journal."""
    writes = journal.filter(isnotnull(WRITTEN_KEY))
    return aggregate_per_key(
        writes, [WRITTEN_KEY], F.max(CALLS.order).alias("last_call_id")
    )


def _drop_superseded_calls(outcomes: DataFrame, journal: DataFrame | None) -> DataFrame:
    """Return accepted calls not superseded by a newer write. Reads only newer journal entries."""
    calls = accepted(outcomes)
    if journal is None:
        return calls
    newer_entries = journal.filter(
        col(CALLS.order) > calls.agg(F.min(CALLS.order)).scalar()
    )
    joined_df = calls.join(get_latest_writes(newer_entries), WRITTEN_KEY, "left")
    return materialise(
        joined_df.filter("last_call_id is null or call_id > last_call_id")
    )


def _mark_completed(appointments: DataFrame, bills: DataFrame) -> DataFrame:
    flagged_df = with_match(
        appointments, "_billed", aggregate_per_key(bills, ["appointment_id"])
    )
    status = when(col("_billed"), COMPLETED).otherwise(col("status"))
    return flagged_df.withColumn("status", status).drop("_billed")


def _exceeds_max_length(struct_column: str, max_lengths: Mapping[str, int]) -> Column:
    return any_of(
        length(f"{struct_column}.{name}") > max_length
        for name, max_length in max_lengths.items()
    )


def _save_notes(db: Database, calls: DataFrame, journal: DataFrame | None) -> Changes:
    note = col("note")
    heart_rate = col("note.heart_rate_bpm")
    outcomes = add_reject_reason(
        calls,
        (isnull(VISIT), rules.UNKNOWN_APPOINTMENT_FOR_NOTE),
        (
            heart_rate.isNull()
            | (heart_rate < 0)
            | _exceeds_max_length("note", _NOTE_WIDTHS),
            rules.INVALID_VALUE,
        ),
    )
    document = json_object(
        subjective=note["subjective"],
        vitals=struct("note.blood_pressure", "note.heart_rate_bpm"),
        follow_up_required=note["follow_up_required"].eqNullSafe(1),
        follow_up_weeks=note["follow_up_weeks"],
        doctor_comment=note["doctor_comment"],
    )
    note_id = concat(lit(NOTE_ID_PREFIX), col(f"{VISIT}.appointment_id").cast("string"))
    columns = {
        "note_id": note_id,
        "visit_date": utc_day("called_at"),
        "document": document,
    }
    return _save(db, NOTES, outcomes, columns, journal)


def validate_lab_calls(calls: DataFrame) -> DataFrame:
    """Add `reject_reason` to `save_lab_result` calls. Requires the `visit` column."""
    parsed_df = with_parsed_json(calls, "lab.results_text", _RESULTS)
    is_incomplete = isnull("lab.lab_id") | isnull("lab.test_type")
    return add_reject_reason(
        parsed_df,
        (isnull(VISIT), rules.UNKNOWN_APPOINTMENT_FOR_LAB),
        (isnotnull("lab.results_text") & isnull(_RESULTS), rules.INVALID_JSON),
        (is_incomplete | _exceeds_max_length("lab", _LAB_WIDTHS), rules.INVALID_VALUE),
    ).drop(_RESULTS)


def _save_labs(db: Database, calls: DataFrame, journal: DataFrame | None) -> Changes:
    outcomes = validate_lab_calls(calls)
    lab = col("lab")
    review = json_object(status=lab["status"], findings=lab["findings"])
    columns = {
        "lab_id": lab["lab_id"],
        "test_type": lab["test_type"],
        "test_date": utc_day("called_at"),
        "document": json_embed(review, "results", lab["results_text"]),
    }
    return _save(db, LABS, outcomes, columns, journal)


def _save(
    db: Database,
    collection: Table,
    outcomes: DataFrame,
    columns: Mapping[str, Column],
    journal: DataFrame | None,
) -> Changes:
    """Upsert documents by normalised key, preserving existing primary and foreign keys."""
    name, key = collection.name, collection.key
    outcomes = materialise(_with_written_key(outcomes, collection, loose(columns[key])))
    values = (value.alias(column) for column, value in columns.items())
    incoming_documents = _drop_superseded_calls(outcomes, journal).select(
        CALLS.order, f"{VISIT}.*", *values
    )
    upserts = compute_upserts(
        db[name],
        incoming_documents,
        loose(key),
        CALLS.order,
        [key, *_VISIT_KEY_COLUMNS],
    )
    upserts = pin_as_table(with_generated_columns(upserts, name))
    return Changes(outcomes, merged={name: Merge.of(upserts, key)}, details=upserts)
