"""Storing the patients and appointments of committed transactions, under the database's rules."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    struct,
)

from wardbook import rules
from wardbook.functions.dates import utc_day
from wardbook.functions.documents import with_parsed_json
from wardbook.functions.text import loose
from wardbook.operators.joins import aggregate_per_key, union_by_name, with_match
from wardbook.operators.merge import Merge, latest_per_key
from wardbook.operators.ranking import number_rows
from wardbook.operators.replay import replay
from wardbook.schema import APPOINTMENTS, CHANGE_LOG, DOCTORS, PATIENTS, Table
from wardbook.sources.database import REJECT_REASON, Changes, Database, accepted
from wardbook.sources.delivery import PAYLOAD, has_malformed_payload, offered_text
from wardbook.sources.scratch import materialise, pin_as_table
from wardbook.writes.screening import (
    INVALID,
    STORED,
    add_reject_reason,
    stored,
    with_stored_row,
)
from wardbook.writes.statements import targets_table
from wardbook.writes.transactions import is_committed_change, trace_transactions

# Changes are numbered from 1 in their order of effect, so stored rows exist from turn 0 on.
_STORED_ROW_SEQUENCE = 0


def commit_patients_and_appointments(db: Database, log: DataFrame) -> Changes:
    """Apply the committed inserts and whole-row updates, by commit and then by their own order.

    Each change sees the earlier ones, so an appointment may name a patient of the same transaction
    and can never become an orphan. A refused change fails alone. Busy slots are allowed.
    """
    is_wanted = targets_table(PATIENTS) | targets_table(APPOINTMENTS)
    released = trace_transactions(log).filter(is_committed_change() & is_wanted)
    in_effect = materialise(
        released.withColumn("_order", struct("commit_id", CHANGE_LOG.order))
    )
    changes = number_rows(
        in_effect, "turn", "_order", lit(True), _STORED_ROW_SEQUENCE + 1
    )

    patients = materialise(
        _validate_patient_changes(db, _prepare_candidates(changes, PATIENTS))
    )
    appointments = materialise(
        _validate_appointment_changes(
            db, _prepare_candidates(changes, APPOINTMENTS), patients
        )
    )
    judged = {PATIENTS: patients, APPOINTMENTS: appointments}

    def final_rows(table: Table) -> Merge:
        rows = accepted(judged[table]).select("turn", f"{STORED}.*")
        return Merge.of(
            pin_as_table(latest_per_key(rows, [table.key], "turn")), table.key
        )

    outcomes = union_by_name(
        rows.select(*log.columns, REJECT_REASON) for rows in judged.values()
    )
    return Changes(outcomes, merged={table.name: final_rows(table) for table in judged})


def _prepare_candidates(changes: DataFrame, table: Table) -> DataFrame:
    rows = with_parsed_json(changes.filter(targets_table(table)), "payload", PAYLOAD)
    rows = with_stored_row(
        rows, table, {f.name: offered_text(table, f) for f in table.fields}
    )
    checks = (
        (has_malformed_payload(), rules.MALFORMED),
        (col(INVALID), rules.INVALID_VALUE),
    )
    return materialise(add_reject_reason(rows, *checks).drop(PAYLOAD, INVALID))


def _validate_patient_changes(db: Database, changes: DataFrame) -> DataFrame:
    """An update frees whichever email its patient has by then, so these changes are replayed."""

    def email_key(email: Column) -> Column:
        return concat(lit("@"), loose(email))

    def entries(
        rows: DataFrame, key: Column, holders: Column, link: Column
    ) -> DataFrame:
        value = struct(
            holders.cast("long").alias("holders"), link.cast("string").alias("link")
        )
        return rows.select(key.alias("key"), value.alias("value"))

    id_key = col(PATIENTS.key).cast("string")
    people = db[PATIENTS.name]
    emails = people.groupBy(email_key(col("email")).alias("key")).count()
    state = entries(people, id_key, lit(1), email_key(col("email"))).union(
        entries(emails, col("key"), col("count"), lit(None))
    )
    requests = accepted(changes).select(
        "turn",
        array_compact(array(id_key, email_key(stored("email")))).alias("keys"),
        "op",
        rules.born_in_future(stored("date_of_birth"), utc_day("logged_at")).alias(
            "unborn"
        ),
    )
    reasons = (
        rules.NOT_FOUND,
        rules.FUTURE_BIRTH,
        rules.DUPLICATE_KEY,
        rules.DUPLICATE_EMAIL,
    )

    def apply(change: dict[str, Any], held: dict[str, Any]) -> str | None:
        def holders(key: str | None) -> int:
            return held[key]["holders"] if key in held else 0

        patient, email = (*change["keys"], None)[:2]
        before = held[patient]["link"] if patient in held else None
        failures = (
            change["op"] == "update" and patient not in held,
            change["unborn"],
            change["op"] == "insert" and patient in held,
            holders(email) > (email == before),
        )
        if any(failures):
            return reasons[failures.index(True)]
        for key, more in ((before, -1), (email, 1)):
            if key is not None:
                held[key] = {"holders": holders(key) + more}
        held[patient] = {"holders": 1, "link": email}
        return None

    decided = changes.join(replay(requests, state, apply, "string"), "turn", "left")
    return decided.withColumn(REJECT_REASON, coalesce(REJECT_REASON, "verdict"))


def _validate_appointment_changes(
    db: Database, changes: DataFrame, patients: DataFrame
) -> DataFrame:
    """No row is ever removed, so a key exists from the turn of its first successful insert."""
    inserts = col("op") == "insert"

    def with_since(rows: DataFrame, table: Table, added: DataFrame) -> DataFrame:
        known = db[table.name].select(
            table.key, lit(_STORED_ROW_SEQUENCE).alias("turn")
        )
        firsts = union_by_name([known, added.filter(inserts).select(table.key, "turn")])
        since = aggregate_per_key(firsts, [table.key], F.min("turn").alias(table.name))
        return rows.join(since, table.key, "left")

    def exists(table: Table) -> Column:
        return (col(table.name) < col("turn")).eqNullSafe(True)

    rows = with_since(changes, PATIENTS, accepted(patients))
    rows = materialise(
        with_match(rows, "_staffed", db[DOCTORS.name].select(DOCTORS.key))
    )
    admissible = accepted(rows).filter(exists(PATIENTS) & col("_staffed"))
    return add_reject_reason(
        with_since(rows, APPOINTMENTS, admissible),
        (~inserts & ~exists(APPOINTMENTS), rules.NOT_FOUND),
        (~exists(PATIENTS), rules.UNKNOWN_PATIENT),
        (~col("_staffed"), rules.UNKNOWN_DOCTOR),
        (inserts & exists(APPOINTMENTS), rules.DUPLICATE_KEY),
    )
