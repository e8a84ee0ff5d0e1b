"""Book appointments for existing patients or as part of a new patient's registration.

Accepted calls get consecutive appointment ids in `assigned_id`, after the highest existing id.
Past dates and conflicting appointments for the same patient are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from wardbook import rules
from wardbook.functions.dates import utc_day
from wardbook.functions.text import loose
from wardbook.functions.values import first_failure_reason
from wardbook.operators.contention import claim_keys_in_order, taken
from wardbook.operators.joins import semi_join, aggregate_per_key, with_match
from wardbook.operators.ranking import next_id, number_rows
from wardbook.schema import APPOINTMENTS, CALLS, PATIENTS, SCHEDULED
from wardbook.sources.database import (
    ASSIGNED_ID,
    REJECT_REASON,
    Changes,
    Database,
    accepted,
)
from wardbook.sources.tables import get_distinct_requests
from wardbook.writes.screening import (
    INVALID,
    STORED,
    stored,
    stored_keys,
    with_stored_row,
)

BOOK = "book_appointment"
REGISTER = "register_and_book"

# Key columns on which calls can conflict. `<key>_held` flags whether the key is in use.
_PATIENT = "_patient"
_EMAIL = "_email"
_SLOT = "_slot"
_BEFORE_ALL_CALLS = -(2**63)


def get_procedure_calls(calls: DataFrame, *procedures: str) -> DataFrame:
    """Return the deduplicated calls to the given procedures."""
    return get_distinct_requests(calls, CALLS, col("procedure_name").isin(*procedures))


def book_appointments(db: Database, calls: DataFrame) -> Changes:
    """Process `book_appointment` calls, assigning each free slot to its earliest valid call."""
    df = _with_stored_lookups(db, get_procedure_calls(calls, BOOK))
    df = claim_keys_in_order(
        df, CALLS.order, _booking_reject_reason().isNull(), [_SLOT]
    )
    outcomes = _validate_and_assign_ids(
        db, _with_earlier_claims(df, _SLOT), _booking_reject_reason(), calls.columns
    )
    return Changes(
        outcomes, inserted={APPOINTMENTS.name: _build_new_appointments(outcomes)}
    )


def register_and_book(db: Database, calls: DataFrame) -> Changes:
    """Process `register_and_book` calls; each atomically inserts a patient and an appointment."""
    return run_bookings(db, calls.filter(col("procedure_name") == REGISTER))


def run_bookings(
    db: Database, calls: DataFrame, reoccupied_slots: DataFrame | None = None
) -> Changes:
    """Process both booking procedures in one sequence, so a newly registered patient can book.

    `reoccupied_slots` lists slots filled by other operations, each from call id `since` onwards.
    """
    is_registration = col("procedure_name") == REGISTER
    df = with_stored_row(
        get_procedure_calls(calls, BOOK, REGISTER),
        PATIENTS,
        _registration_string_columns(),
    )
    df = _with_stored_lookups(db, df, reoccupied_slots).withColumns(
        {
            # A plain booking claims no patient id, but may depend on an earlier registration.
            _PATIENT: when(is_registration | ~_is_held(_PATIENT), col("patient_id")),
            _EMAIL: when(is_registration, loose(stored("email"))),
        }
    )
    existing_emails = stored_keys(db, PATIENTS, PATIENTS["email"])
    df = with_match(df, f"{_EMAIL}_held", existing_emails, col(_EMAIL))

    can_book = isnotnull("patient_id") & _slot_reject_reason().isNull()
    is_eligible = when(
        is_registration, _registration_reject_reason().isNull()
    ).otherwise(can_book)
    keys = [_PATIENT, _EMAIL, _SLOT]
    df = claim_keys_in_order(
        df, CALLS.order, is_eligible, keys, requires={_PATIENT: ~is_registration}
    )
    reject_reason = when(is_registration, _registration_reject_reason()).otherwise(
        _booking_reject_reason()
    )
    outcomes = _validate_and_assign_ids(
        db, _with_earlier_claims(df, *keys), reject_reason, [*calls.columns, STORED]
    )
    return Changes(
        outcomes.drop(STORED),
        inserted={
            PATIENTS.name: accepted(outcomes)
            .filter(is_registration)
            .select(f"{STORED}.*"),
            APPOINTMENTS.name: _build_new_appointments(outcomes),
        },
    )


def get_eligible_bookings(db: Database, calls: DataFrame) -> DataFrame:
    """Return the booking calls that pass validation, ignoring slot conflicts between calls."""
    return (
        _with_stored_lookups(db, calls)
        .filter(_booking_reject_reason().isNull())
        .select(calls.columns)
    )


def _registration_string_columns() -> dict[str, Column]:
    overrides = {
        "patient_id": col("patient_id"),
        "registration_date": utc_day("called_at"),
    }
    values = {
        name: overrides.get(name, col(f"person.{name}")) for name in PATIENTS.columns
    }
    return {name: value.cast("string") for name, value in values.items()}


def _with_stored_lookups(
    db: Database, df: DataFrame, reoccupied_slots: DataFrame | None = None
) -> DataFrame:
    """Look up each call's patient, doctor and slot in the stored tables."""
    # Filtering on the requested dates prunes nearly all past appointments.
    requested_dates = df.select("booking.appointment_date").distinct()
    occupied = semi_join(rules.filter_occupying(db[APPOINTMENTS.name]), requested_dates)
    occupied = occupied.select(
        *rules.SLOT_COLUMNS, lit(_BEFORE_ALL_CALLS).alias("since")
    )
    if reoccupied_slots is not None:
        occupied = occupied.unionByName(reoccupied_slots)
    occupied = occupied.withColumn(_SLOT, concat_ws(" ", *rules.SLOT_COLUMNS))
    slot_key = concat_ws(
        " ", "doctor_id", "booking.appointment_date", "booking.appointment_time"
    )

    df = with_match(df, f"{_PATIENT}_held", db[PATIENTS.name].select("patient_id"))
    df = with_match(df, "_doctor_known", db["doctors"].select("doctor_id"))
    return (
        df.withColumn(_SLOT, slot_key)
        .join(
            aggregate_per_key(occupied, [_SLOT], F.min("since").alias("_since")),
            _SLOT,
            "left",
        )
        .withColumn(
            f"{_SLOT}_held", (col("_since") <= col(CALLS.order)).eqNullSafe(True)
        )
    )


def _is_held(key: str) -> Column:
    return col(f"{key}_held")


def _with_earlier_claims(df: DataFrame, *keys: str) -> DataFrame:
    """Update the `<key>_held` flags to include keys claimed by an earlier accepted call."""
    return df.withColumns(
        {f"{key}_held": _is_held(key) | col(taken(key)) for key in keys}
    )


def _is_invalid_booking() -> Column:
    too_long = length("booking.reason") > APPOINTMENTS["reason"].width
    return (
        isnull("booking.appointment_date")
        | isnull("booking.appointment_time")
        | too_long
    )


def _slot_reject_reason() -> Column:
    return first_failure_reason(
        [
            (~col("_doctor_known"), rules.UNKNOWN_DOCTOR),
            (_is_invalid_booking(), rules.INVALID_VALUE),
            (_is_held(_SLOT), rules.SLOT_TAKEN),
        ]
    )


def _booking_reject_reason() -> Column:
    return when(_is_held(_PATIENT), _slot_reject_reason()).otherwise(
        rules.UNKNOWN_PATIENT
    )


def _registration_reject_reason() -> Column:
    is_future_birth = rules.born_in_future(
        stored("date_of_birth"), stored("registration_date")
    )
    patient_checks = [
        (col(INVALID) | _is_invalid_booking(), rules.INVALID_VALUE),
        (is_future_birth, rules.FUTURE_BIRTH),
        (_is_held(_PATIENT), rules.DUPLICATE_KEY),
        (_is_held(_EMAIL), rules.DUPLICATE_EMAIL),
    ]
    return coalesce(first_failure_reason(patient_checks), _slot_reject_reason())


def _validate_and_assign_ids(
    db: Database, df: DataFrame, reject_reason: Column, columns: list[str]
) -> DataFrame:
    validated = df.select(*columns, reject_reason.alias(REJECT_REASON))
    start_id = next_id(db[APPOINTMENTS.name], APPOINTMENTS.key)
    return number_rows(
        validated, ASSIGNED_ID, CALLS.order, isnull(REJECT_REASON), start_id
    )


def _build_new_appointments(outcomes: DataFrame) -> DataFrame:
    new_id = col(ASSIGNED_ID).alias(APPOINTMENTS.key)
    status = lit(SCHEDULED).alias("status")
    booked = accepted(outcomes).select(
        new_id, "patient_id", "doctor_id", "booking.*", status
    )
    return booked.select(APPOINTMENTS.columns)
