"""In-memory reference database that applies requests sequentially to verify the batch writers."""

from __future__ import annotations

import copy
import datetime as dt
import json
import re
from decimal import Decimal

from tests.support.values import (
    ABSENT,
    as_text,
    cast_to_field_type,
    is_valid_value,
    has_invalid_heart_rate,
    is_json_object,
    normalise_text,
    offered,
    parse,
    get_text_at_path,
)
from wardbook.schema import TABLES

TODAY = dt.date(2025, 7, 1)
COLLECTIONS = ("clinical_notes", "treatment_records", "lab_results")
BUSINESS_TABLE_NAMES = (
    "departments",
    "doctors",
    "patients",
    "appointments",
    "billing",
    *COLLECTIONS,
)

FUTURE_BIRTH_REASON = "date_of_birth cannot be in the future"
SLOT_TAKEN_REASON = "doctor already has an appointment at this time"
UNBILLABLE_REASON = "billing can only be created for a completed appointment belonging to the same patient"
REQUIRED_KEYS = {
    "clinical_notes": (
        "subjective",
        "clinical note document must contain a subjective field",
    ),
    "lab_results": ("status", "lab result document must contain a status field"),
}


class RequestRejectedError(Exception):
    """Raised when a request fails validation or violates a constraint."""


def require(condition, reason):
    if not condition:
        raise RequestRejectedError(reason)


def try_request(handler, *args):
    """Run a request and return `(None, result)` if accepted or `(reason, {})` if rejected."""
    try:
        return None, handler(*args)
    except RequestRejectedError as error:
        return str(error), {}


def deduplicate_and_sort(rows, key):
    """Deduplicate and sort rows by `key`, keeping the last occurrence of each."""
    return sorted({row[key]: row for row in rows}.values(), key=lambda row: row[key])


def fits_max_lengths(values, **max_lengths):
    return all(
        len(values.get(name) or "") <= max_length
        for name, max_length in max_lengths.items()
    )


def get_slot_key(row):
    return row["doctor_id"], row["appointment_date"], row["appointment_time"]


class ReferenceClinic:
    """In-memory tables indexed by primary key, plus the three feeds in execution order."""

    def __init__(self, data):
        self.tables = {
            name: {row[table.key]: copy.copy(row) for row in data[name]}
            for name, table in TABLES.items()
        }
        self.calls = deduplicate_and_sort(data["procedure_calls"], "call_id")
        self.lines = deduplicate_and_sort(data["incoming_rows"], "line_id")
        self.log = deduplicate_and_sort(data["change_log"], "change_id")
        appointments = self.tables["appointments"].values()
        self.busy = {
            get_slot_key(a)
            for a in appointments
            if a["status"] in ("Scheduled", "Completed")
        }
        self._indexes = {}

    def __getitem__(self, name):
        return self.tables[name]

    def holders(self, name, column, value):
        """Return the rows whose `column` equals `value` after text normalisation."""
        if (name, column) not in self._indexes:
            index = self._indexes[name, column] = {}
            for row in self[name].values():
                index.setdefault(normalise_text(row[column]), []).append(row)
        matches = (
            []
            if value is None
            else self._indexes[name, column].get(normalise_text(value), [])
        )
        return [row for row in matches if row[TABLES[name].key] in self[name]]

    def add(self, name, row):
        self[name][row[TABLES[name].key]] = row
        for (indexed_table, column), index in self._indexes.items():
            if indexed_table == name:
                index.setdefault(normalise_text(row[column]), []).append(row)
        return row

    def statements(self, op, *table_names):
        standalone_statements = (row for row in self.log if row["txn_id"] is None)
        return [
            row
            for row in standalone_statements
            if row["op"] == op and row["table_name"] in table_names
        ]

    def insert(self, line):
        name = line["table_name"]
        table = TABLES[name]
        raw_values = offered(TABLES[name], line)
        require(is_json_object(line["payload"]), "malformed")
        require(
            name not in COLLECTIONS or is_json_object(line["document"]), "malformed"
        )
        require(
            all(
                is_valid_value(table[column], text)
                for column, text in raw_values.items()
            ),
            "invalid value",
        )
        row = {
            column: cast_to_field_type(table[column], text)
            for column, text in raw_values.items()
        }
        if name == "clinical_notes":
            require(not has_invalid_heart_rate(row["document"]), "invalid value")
        elif name in COLLECTIONS:
            require(
                len(get_text_at_path(row["document"], "status") or "") <= 40,
                "invalid value",
            )
        if name in REQUIRED_KEYS:
            require(
                REQUIRED_KEYS[name][0] in parse(row["document"]), REQUIRED_KEYS[name][1]
            )
        require(row.get("date_of_birth", TODAY) <= TODAY, FUTURE_BIRTH_REASON)
        require(row.get("years_experience", 0) >= 0, "negative experience")
        require(row.get("amount_eur", 0) >= 0, "amount cannot be negative")
        if name == "billing":
            appointment = self["appointments"].get(row["appointment_id"], {})
            same_patient = appointment.get("patient_id") == row["patient_id"]
            require(
                same_patient and appointment["status"] == "Completed", UNBILLABLE_REASON
            )
        for field in table.foreign_keys:
            reason = f"{field.name.removesuffix('_id')} does not exist"
            reason = "missing parent" if name in COLLECTIONS else reason
            require(row[field.name] in self[field.parent], reason)
        for field in table.unique_fields:
            labels = {
                "department_name": "name",
                "appointment_id": "appointment",
                table.key: "key",
            }
            duplicates = self.holders(name, field.name, row[field.name])
            require(not duplicates, f"duplicate {labels.get(field.name, field.name)}")
        if name == "billing":
            row["bill_id"] = max(self["billing"], default=0) + 1
        return self.add(name, row)

    def upsert(self, name, column, new_row, changes):
        for row in self.holders(name, column, new_row[column]) or [
            self.add(name, new_row)
        ]:
            row.update(changes)

    def describe_collection(self, line):
        table = TABLES["document_collection_catalog"]
        raw_values = offered(table, line)
        require(is_json_object(line["payload"]), "malformed")
        require(
            all(
                is_valid_value(table[column], text)
                for column, text in raw_values.items()
            ),
            "invalid value",
        )
        values = {
            column: cast_to_field_type(table[column], text)
            for column, text in raw_values.items()
        }
        new_row = {table.key: values.pop(table.key)}
        self.upsert(
            table.name, table.key, new_row, {**values, "last_line_id": line["line_id"]}
        )

    def book_appointment(self, call):
        require(call["patient_id"] in self["patients"], "patient does not exist")
        require(call["doctor_id"] in self["doctors"], "doctor does not exist")
        return self._take_slot(self._requested_appointment(call))

    def register_and_book(self, call):
        table = TABLES["patients"]
        today = call["called_at"].date()
        raw_values = {**(call["person"] or {}), "registration_date": today}
        raw_values["patient_id"] = call["patient_id"]
        require(
            all(
                is_valid_value(field, raw_values.get(field.name))
                for field in table.fields
            ),
            "invalid value",
        )
        appointment = self._requested_appointment(call)
        patient = {
            field.name: cast_to_field_type(field, raw_values.get(field.name))
            for field in table.fields
        }
        require(patient["date_of_birth"] <= today, FUTURE_BIRTH_REASON)
        require(patient["patient_id"] not in self["patients"], "duplicate key")
        require(
            not self.holders("patients", "email", patient["email"]), "duplicate email"
        )
        require(call["doctor_id"] in self["doctors"], "doctor does not exist")
        self._take_slot(appointment)
        self.add("patients", patient)
        return appointment

    def _requested_appointment(self, call):
        booking = call["booking"] or {}
        date_and_time = (
            booking.get("appointment_date"),
            booking.get("appointment_time"),
        )
        require(
            None not in date_and_time and fits_max_lengths(booking, reason=255),
            "invalid value",
        )
        ids = {"patient_id": call["patient_id"], "doctor_id": call["doctor_id"]}
        return {**ids, **booking, "status": "Scheduled"}

    def _take_slot(self, appointment):
        require(get_slot_key(appointment) not in self.busy, SLOT_TAKEN_REASON)
        self.busy.add(get_slot_key(appointment))
        appointment["appointment_id"] = max(self["appointments"], default=0) + 1
        return self.add("appointments", appointment)

    def complete_visit(self, call):
        appointment = self["appointments"].get(call["appointment_id"])
        payment = call["payment"] or {}
        amount = payment.get("amount_eur")
        raw_method = payment.get("payment_method")
        method = cast_to_field_type(TABLES["billing"]["payment_method"], raw_method)
        require(amount is None or amount >= 0, "amount cannot be negative")
        require(raw_method is None or method, "invalid payment method")
        require(appointment, "appointment does not exist")
        require(
            method and amount is not None and amount <= Decimal("999999.99"),
            "invalid value",
        )
        appointment["status"] = "Completed"
        self.busy.add(get_slot_key(appointment))
        new_bill = {
            name: appointment[name] for name in ("patient_id", "appointment_id")
        }
        if not self.holders("billing", "appointment_id", appointment["appointment_id"]):
            new_bill["bill_id"] = max(self["billing"], default=0) + 1
        changes = {
            "amount_eur": amount,
            "payment_method": method,
            "payment_status": "Pending",
            "billing_date": call["called_at"].date(),
            "last_call_id": call["call_id"],
        }
        self.upsert("billing", "appointment_id", new_bill, changes)
        return appointment

    def save_clinical_note(self, call):
        appointment = self["appointments"].get(call["appointment_id"])
        note = call["note"] or {}
        require(appointment, "appointment does not exist for clinical note")
        heart_rate = note.get("heart_rate_bpm")
        has_valid_lengths = fits_max_lengths(
            note, blood_pressure=20, subjective=500, doctor_comment=500
        )
        require(
            has_valid_lengths and heart_rate is not None and heart_rate >= 0,
            "invalid value",
        )
        document = {
            key: note[key]
            for key in ("subjective", "follow_up_weeks", "doctor_comment")
        }
        document["vitals"] = {
            "blood_pressure": note["blood_pressure"],
            "heart_rate_bpm": heart_rate,
        }
        document["follow_up_required"] = note["follow_up_required"] == 1
        changes = {
            "visit_date": call["called_at"].date(),
            "document": json.dumps(document),
        }
        self._save(
            "clinical_notes",
            f"note_app_{appointment['appointment_id']}",
            appointment,
            call,
            changes,
        )
        return appointment

    def save_lab_result(self, call):
        appointment = self["appointments"].get(call["appointment_id"])
        lab = call["lab"] or {}
        require(appointment, "appointment does not exist for lab result")
        results = (
            None if lab.get("results_text") is None else parse(lab["results_text"])
        )
        require(results is not ABSENT, "invalid JSON")
        has_valid_lengths = fits_max_lengths(
            lab, lab_id=20, test_type=50, status=40, findings=500
        )
        require(
            has_valid_lengths and None not in (lab.get("lab_id"), lab.get("test_type")),
            "invalid value",
        )
        document = {
            "status": lab["status"],
            "findings": lab["findings"],
            "results": results,
        }
        changes = {
            "test_type": lab["test_type"],
            "test_date": call["called_at"].date(),
            "document": json.dumps(document),
            "meant": appointment["appointment_id"],
        }
        self._save("lab_results", lab["lab_id"], appointment, call, changes)
        return appointment

    def _save(self, name, key, appointment, call, changes):
        foreign_keys = {
            column: appointment[column]
            for column in ("patient_id", "doctor_id", "appointment_id")
        }
        changes = {**changes, "last_call_id": call["call_id"]}
        self.upsert(
            name, TABLES[name].key, {TABLES[name].key: key, **foreign_keys}, changes
        )

    def update_patient(self, statement):
        table = TABLES["patients"]
        payload = parse(statement["payload"])
        patient = self["patients"].get(statement["patient_id"])
        require(patient, "patient does not exist")
        require(isinstance(payload, dict), "malformed")
        update_columns = payload.keys() & {
            "phone",
            "address",
            "insurance_provider",
            "date_of_birth",
        }
        raw_values = {
            c: None if payload[c] is None else as_text(payload[c])
            for c in update_columns
        }
        require(
            all(
                is_valid_value(table[column], text)
                for column, text in raw_values.items()
            ),
            "invalid value",
        )
        updated = patient | {
            column: cast_to_field_type(table[column], text)
            for column, text in raw_values.items()
        }
        require(
            updated["date_of_birth"] <= statement["logged_at"].date(),
            FUTURE_BIRTH_REASON,
        )
        patient.update(updated, updates_applied=patient.get("updates_applied", 0) + 1)

    def patch_note(self, statement):
        require(is_json_object(statement["payload"]), "malformed")
        require(not has_invalid_heart_rate(statement["payload"]), "invalid value")
        notes = self.holders("clinical_notes", "note_id", statement["text_key"])
        require(notes, "document does not exist")
        notes = [note for note in notes if is_json_object(note["document"])]
        require(notes, "not an object")
        for note in notes:
            note["document"] = json.dumps(
                parse(note["document"]) | parse(statement["payload"])
            )
            note["patches_applied"] = note.get("patches_applied", 0) + 1

    def remove(self, name, predicate):
        """Delete and return the rows that match `predicate`."""
        return [
            self[name].pop(key)
            for key, row in list(self[name].items())
            if predicate(row)
        ]

    def referring(self, name, key):
        column = TABLES[name].key
        child_tables = (
            n for n in BUSINESS_TABLE_NAMES if n != name and column in TABLES[n].columns
        )
        return [
            row
            for child_table in child_tables
            for row in self[child_table].values()
            if row[column] == key
        ]

    def rekey(self, statement):
        name = statement["table_name"]
        column = TABLES[name].key
        old_key = statement[column]
        new_key = statement[f"new_{column}"]
        require(
            old_key in self[name] and new_key is not None and new_key not in self[name],
            "refused",
        )
        self[name][new_key] = self[name].pop(old_key)
        for row in (self[name][new_key], *self.referring(name, old_key)):
            row[column] = new_key

    def erase(self, name, key):
        """Cascade-delete a row and return the total number of rows deleted."""
        del self[name][key]
        column, deleted_count = TABLES[name].key, 1
        for child_table in (
            other for other in BUSINESS_TABLE_NAMES if name in TABLES[other].parents
        ):
            for child_key in [
                child_key
                for child_key, row in self[child_table].items()
                if row[column] == key
            ]:
                deleted_count += self.erase(child_table, child_key)
        return deleted_count

    def run_statement(self, statement):
        """Run a standalone statement; return the affected row count, or `None` if no row matches."""
        name = statement["table_name"]
        op = statement["op"]
        column = TABLES[name].key
        if name in COLLECTIONS:
            keys = [
                row[column] for row in self.holders(name, column, statement["text_key"])
            ]
        else:
            keys = [statement[column]] if statement[column] in self[name] else []
        if not keys:
            return None
        if op == "delete":
            restricted = name in ("doctors", "departments") and self.referring(
                name, keys[0]
            )
            return 0 if restricted else sum(self.erase(name, key) for key in keys)
        if op == "patch":
            row_count = sum(is_json_object(self[name][k]["document"]) for k in keys)
            handler = self.patch_note
        elif op == "rekey":
            row_count = 1 + len(self.referring(name, keys[0]))
            handler = self.rekey
        else:
            row_count, handler = 1, self.update_patient
        return 0 if try_request(handler, statement)[0] else row_count

    def store_committed(self, change):
        name = change["table_name"]
        is_insert = change["op"] == "insert"
        table = TABLES[name]
        raw_values = offered(TABLES[name], change)
        require(is_json_object(change["payload"]), "malformed")
        require(
            all(
                is_valid_value(table[column], text)
                for column, text in raw_values.items()
            ),
            "invalid value",
        )
        row = {
            column: cast_to_field_type(table[column], text)
            for column, text in raw_values.items()
        }
        key = row[table.key]
        today = change["logged_at"].date()
        require(is_insert or key in self[name], "not found")
        require(row.get("date_of_birth", today) <= today, FUTURE_BIRTH_REASON)
        for field in table.foreign_keys:
            reason = f"{field.name.removesuffix('_id')} does not exist"
            require(row[field.name] in self[field.parent], reason)
        require(not is_insert or key not in self[name], "duplicate key")
        if row.get("email") is not None:
            other_emails = (
                normalise_text(other["email"])
                for other_key, other in self[name].items()
                if other_key != key
            )
            require(normalise_text(row["email"]) not in other_emails, "duplicate email")
        self[name][key] = row

    def purge(self):
        patient_ids = {s["patient_id"] for s in self.statements("purge", "patients")}
        appointment_ids = {
            s["appointment_id"] for s in self.statements("purge", "appointments")
        }
        lab_ids = {
            normalise_text(s["text_key"])
            for s in self.statements("purge", "lab_results")
        }
        appointment_ids |= {
            key
            for key, a in self["appointments"].items()
            if a["patient_id"] in patient_ids
        }
        extra_predicates = {
            "patients": lambda row: False,
            "appointments": lambda row: row["appointment_id"] in appointment_ids,
            "billing": lambda row: row["appointment_id"] in appointment_ids,
            "clinical_notes": lambda row: re.match("(?is)note.app.", row["note_id"]),
            "lab_results": lambda row: normalise_text(row["lab_id"]) in lab_ids,
        }
        for name, predicate in extra_predicates.items():
            self.remove(name, predicate)
            self.remove(name, lambda row: row["patient_id"] in patient_ids)


def run_transaction(rows):
    """Replay a transaction; return `(end row or None, all changes, changes not undone)`.

    Only rollbacks to a savepoint undo changes here. Check the end row for a full rollback.
    """
    all_changes = []
    active_changes = []
    savepoints = {}
    for row in rows:
        op, name = row["op"], row["savepoint_name"]
        if op in ("commit", "rollback"):
            return row, all_changes, active_changes
        if op in ("insert", "update"):
            all_changes.append(row)
            active_changes.append(row)
        elif op == "savepoint" and name is not None:
            savepoints.pop(name, None)
            savepoints[name] = len(active_changes)
        elif op == "rollback_to" and name in savepoints:
            del active_changes[savepoints[name] :]
            while next(reversed(savepoints)) != name:
                savepoints.popitem()
    return None, all_changes, active_changes


def run_transactions(log):
    """Return the `run_transaction` result for each transaction in an ordered log, keyed by id."""
    rows_by_txn = {}
    for row in log:
        if row["txn_id"] is not None:
            rows_by_txn.setdefault(row["txn_id"], []).append(row)
    return {txn_id: run_transaction(rows) for txn_id, rows in rows_by_txn.items()}
