"""Sequential reference implementations of the write workflows and streaming queries.

Each function applies its workflow to a `ReferenceClinic` in place, one request at a time, and
yields dicts with at least the columns of the query of the same name. Missing keys represent null.
"""

from __future__ import annotations

import copy

from tests.support.clinic import (
    BUSINESS_TABLE_NAMES,
    COLLECTIONS,
    REQUIRED_KEYS,
    try_request,
    run_transactions,
)
from tests.support.values import (
    ABSENT,
    as_text,
    cast_to_field_type,
    compute_generated_columns,
    parse,
    get_text_at_path,
    get_value_at_path,
)
from wardbook.schema import TABLES

PROCEDURES = (
    "book_appointment",
    "register_and_book",
    "complete_visit",
    "save_clinical_note",
    "save_lab_result",
)


def _run_inserts(clinic, *names):
    for name in names:
        for line in (line for line in clinic.lines if line["table_name"] == name):
            reject_reason, row = try_request(clinic.insert, line)
            result = {
                "outcome": reject_reason or "inserted",
                "inserted": not reject_reason,
            }
            yield {**row, **line, **result, "reject_reason": reject_reason}


def insert_departments(clinic):
    return _run_inserts(clinic, "departments")


def insert_doctors(clinic):
    return _run_inserts(clinic, "doctors")


def insert_patients(clinic):
    return _run_inserts(clinic, "patients")


def insert_appointments(clinic):
    return _run_inserts(clinic, "appointments")


def insert_bills(clinic):
    return _run_inserts(clinic, "billing")


def insert_documents(clinic):
    return _run_inserts(clinic, *COLLECTIONS)


def load_incoming_batch(clinic):
    return _run_inserts(clinic, *BUSINESS_TABLE_NAMES)


def upsert_catalog(clinic):
    for line in clinic.lines:
        if line["table_name"] == "document_collection_catalog":
            try_request(clinic.describe_collection, line)
    return clinic["document_collection_catalog"].values()


def run_calls(clinic, *procedures, follow_bookings=False):
    results, appointment_id_by_call = [], {}
    for call in (call for call in clinic.calls if call["procedure_name"] in procedures):
        if follow_bookings and call["booking_call_id"] is not None:
            call = call | {
                "appointment_id": appointment_id_by_call.get(call["booking_call_id"])
            }
        reject_reason, visit = try_request(
            getattr(clinic, call["procedure_name"]), call
        )
        if call["procedure_name"] in PROCEDURES[:2]:
            appointment_id_by_call[call["call_id"]] = visit.get("appointment_id")
        ids = {name: visit.get(name) for name in ("appointment_id", "patient_id")}
        results.append(call | ids | {"outcome": reject_reason or "accepted"})
    return results


def book_appointments(clinic):
    return run_calls(clinic, "book_appointment")


def register_and_book(clinic):
    return run_calls(clinic, "register_and_book")


def replay_visit_calls(clinic):
    return run_calls(clinic, *PROCEDURES, follow_bookings=True)


def complete_visits(clinic):
    run_calls(clinic, "complete_visit")
    for bill in clinic["billing"].values():
        visit = clinic["appointments"].get(bill["appointment_id"], {})
        yield bill | {"appointment_status": visit.get("status")}


def _extract_note_texts(note, *paths):
    return {
        path.rpartition(".")[2]: get_text_at_path(note["document"], path)
        for path in paths
    }


def save_clinical_notes(clinic):
    run_calls(clinic, "save_clinical_note")
    paths = (
        "subjective",
        "vitals.heart_rate_bpm",
        "follow_up_required",
        "follow_up_weeks",
    )
    return (
        note | _extract_note_texts(note, *paths)
        for note in clinic["clinical_notes"].values()
    )


def save_lab_results(clinic):
    run_calls(clinic, "save_lab_result")
    for lab in clinic["lab_results"].values():
        mismatch = lab.get("meant", lab["appointment_id"]) != lab["appointment_id"]
        yield lab | {
            "lab_status": get_text_at_path(lab["document"], "status"),
            "owner_mismatch": mismatch,
        }


def update_patients(clinic):
    for statement in clinic.statements("update", "patients"):
        try_request(clinic.update_patient, statement)
    return ({"updates_applied": 0} | patient for patient in clinic["patients"].values())


def patch_clinical_notes(clinic):
    for statement in clinic.statements("patch", "clinical_notes"):
        try_request(clinic.patch_note, statement)
    for note in clinic["clinical_notes"].values():
        if "patches_applied" in note:
            yield {
                **note,
                **_extract_note_texts(
                    note, "subjective", "follow_up_weeks", "vitals.blood_pressure"
                ),
                "updated_comment": get_text_at_path(note["document"], "doctor_comment"),
                **compute_generated_columns("clinical_notes", note["document"]),
            }


def delete_documents(clinic):
    results = []
    for statement in clinic.statements("delete", *COLLECTIONS):
        table = TABLES[statement["table_name"]]
        rows_to_delete = clinic.holders(table.name, table.key, statement["text_key"])
        for row in rows_to_delete:
            del clinic[table.name][row[table.key]]
        results.append(statement | {"rows_deleted": len(rows_to_delete)})
    return (row | {"rows_left": len(clinic[row["table_name"]])} for row in results)


def delete_with_cascade(clinic):
    deleted_ids = {"patients": set(), "appointments": set()}
    for name in BUSINESS_TABLE_NAMES[2:]:
        key = TABLES[name].key
        target_ids = (
            {s[key] for s in clinic.statements("delete", name)}
            if name in deleted_ids
            else set()
        )
        for row in list(clinic[name].values()):
            causes = {
                "named": row[key] in target_ids,
                "patient removed": row["patient_id"] in deleted_ids["patients"],
                "appointment removed": row.get("appointment_id")
                in deleted_ids["appointments"],
            }
            if any(causes.values()):
                del clinic[name][row[key]]
                deleted_ids.get(name, set()).add(row[key])
                cause = max(causes, key=causes.get)
                yield {"table_name": name, "row_key": str(row[key]), "cause": cause}


def delete_with_restrict(clinic):
    for statement in clinic.statements("delete", "doctors", "departments"):
        name = statement["table_name"]
        key = statement[TABLES[name].key]
        reference_count = len(clinic.referring(name, key)) if key in clinic[name] else 0
        if reference_count:
            outcome = "restricted"
        else:
            outcome = "deleted" if clinic[name].pop(key, None) else "not found"
        yield statement | {
            "row_id": key,
            "outcome": outcome,
            "referring_rows": reference_count,
        }


def purge_without_cascade(clinic):
    initial_counts = {name: len(clinic[name]) for name in BUSINESS_TABLE_NAMES[2:]}
    clinic.purge()
    for name, initial_count in initial_counts.items():
        foreign_keys = [
            f
            for f in TABLES[name].foreign_keys
            if f.parent in ("patients", "appointments")
        ]
        rows = clinic[name].values()
        yield {
            "table_name": name,
            "rows_removed": initial_count - len(rows),
            "rows_left": len(rows),
            "orphans_left": sum(
                any(row[fk.name] not in clinic[fk.parent] for fk in foreign_keys)
                for row in rows
            ),
        }


def change_keys_with_cascade(clinic):
    rows = [
        (name, copy.copy(row), row)
        for name in BUSINESS_TABLE_NAMES
        for row in clinic[name].values()
    ]
    for statement in clinic.statements("rekey", "patients", "doctors", "appointments"):
        try_request(clinic.rekey, statement)
    for name, before, after in rows:
        for column in (column for column in before if before[column] != after[column]):
            row_ref = {"table_name": name, "row_key": str(before[TABLES[name].key])}
            yield row_ref | {
                "column_name": column,
                "old_id": before[column],
                "new_id": after[column],
            }


def resolve_transactions(clinic):
    for end_record, _, active_changes in run_transactions(clinic.log).values():
        if end_record and end_record["op"] == "commit":
            yield from (
                change | {"commit_id": end_record["change_id"]}
                for change in active_changes
            )


def apply_transactions(clinic):
    table = TABLES["appointments"]
    committed = sorted(
        resolve_transactions(clinic), key=lambda c: (c["commit_id"], c["change_id"])
    )
    for change in committed:
        if change["table_name"] == table.name and change[table.key] is not None:
            row = {column: change[column] for column in table.columns[:3]}
            for column in table.columns[3:]:
                value = get_value_at_path(change["payload"], column)
                row[column] = (
                    None if value is None or value is ABSENT else as_text(value)
                )
            row["appointment_date"] = cast_to_field_type(
                table["appointment_date"], row["appointment_date"]
            )
            clinic.add(table.name, row | {"last_change_id": change["change_id"]})
    return clinic[table.name].values()


def stream_billing_upserts(clinic):
    return complete_visits(clinic)


def stream_lab_review_queue(clinic):
    queued_statuses = ("Abnormal - Reviewed", "Pending Review")
    return (
        lab for lab in save_lab_results(clinic) if lab["lab_status"] in queued_statuses
    )


def stream_committed_changes(clinic):
    for txn_id, (end_record, logged_changes, active_changes) in run_transactions(
        clinic.log
    ).items():
        state = (
            {"commit": "committed", "rollback": "rolled back"}[end_record["op"]]
            if end_record
            else "open"
        )
        yield {
            "txn_id": txn_id,
            "state": state,
            "end_change_id": end_record and end_record["change_id"],
            "changes_logged": len(logged_changes),
            "changes_undone": len(logged_changes) - len(active_changes),
            "changes_released": len(active_changes) if state == "committed" else 0,
        }


def stream_document_intake(clinic):
    groups = {}
    for line in (line for line in clinic.lines if line["table_name"] in COLLECTIONS):
        document = parse(line["document"])
        key, missing_key_reason = REQUIRED_KEYS.get(line["table_name"], (None, None))
        if not isinstance(document, dict):
            outcome = "invalid JSON" if document is ABSENT else "not an object"
        else:
            outcome = missing_key_reason if key and key not in document else "accepted"
        groups.setdefault((line["table_name"], outcome), []).append(line["line_id"])
    for (name, outcome), ids in groups.items():
        stats = {"lines": len(ids), "first_line_id": min(ids), "last_line_id": max(ids)}
        yield {"table_name": name, "outcome": outcome, **stats}


def commit_patients_and_appointments(clinic):
    committed = sorted(
        resolve_transactions(clinic), key=lambda c: (c["commit_id"], c["change_id"])
    )
    for change in (
        c for c in committed if c["table_name"] in ("patients", "appointments")
    ):
        reason, _ = try_request(clinic.store_committed, change)
        row_id = change[TABLES[change["table_name"]].key]
        yield change | {
            "row_id": row_id,
            "outcome": reason or "applied",
            "reject_reason": reason,
        }


def replay_maintenance_log(clinic):
    tables_by_op = {
        "update": ["patients"],
        "patch": ["clinical_notes"],
        "delete": set(BUSINESS_TABLE_NAMES) - {"billing"},
        "rekey": ["patients", "doctors", "appointments"],
    }
    for statement in (row for row in clinic.log if row["txn_id"] is None):
        if statement["table_name"] in tables_by_op.get(statement["op"], ()):
            row_count = clinic.run_statement(statement)
            outcome = (
                "not found"
                if row_count is None
                else "applied" if row_count else "refused"
            )
            yield statement | {"outcome": outcome, "rows_affected": row_count or 0}


def change_department_keys(clinic, offset=100):
    results = []
    for old_id in sorted(clinic["departments"]):
        statement = {
            "table_name": "departments",
            "department_id": old_id,
            "new_department_id": old_id + offset,
        }
        department, (reason, _) = clinic["departments"][old_id], try_request(
            clinic.rekey, statement
        )
        results.append((old_id, department, "refused" if reason else "moved"))
    for old_id, department, outcome in results:
        doctors = clinic.referring("departments", department["department_id"])
        doctor_ids = [doctor["doctor_id"] for doctor in doctors]
        stats = {
            "doctors": len(doctor_ids),
            "first_doctor_id": min(doctor_ids, default=None),
        }
        yield department | stats | {"old_department_id": old_id, "outcome": outcome}
