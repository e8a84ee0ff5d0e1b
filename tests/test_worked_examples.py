"""Check each exact report against hand-computed results on a small synthetic clinic dataset."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest

from tests.support.folders import write_folder
from wardbook import Database, rules
from wardbook.audits import queries as audits
from wardbook.reports import queries as reports
from wardbook.reports.treatments import multi_medication_treatments
from wardbook.restatements import load_sql_equivalents
from wardbook.schema import TABLES

QUERIES = vars(reports) | vars(audits)
MAY_1, MAY_11, JUNE_1, JULY_2 = (
    dt.date(2025, *month_day) for month_day in ((5, 1), (5, 11), (6, 1), (7, 2))
)
BORN, NINE = dt.date(1990, 5, 5), "09:00:00"
ABNORMAL = "Abnormal - Reviewed"
PENDING = "Pending Review"
ONE_WEEK_FOLLOW_UP = {"follow_up_required": True, "follow_up_weeks": 1}


def make_note_json(heart_rate, **members):
    return json.dumps(
        {
            "vitals": {"heart_rate_bpm": heart_rate, "blood_pressure": "120/80"},
            **members,
        }
    )


def make_lab_json(status, potassium):
    return json.dumps(
        {"status": status, "findings": "Seen.", "results": {"k": potassium}}
    )


def make_treatment_json(status, *medications):
    return json.dumps({"status": status, "medications": medications})


# Patient 9 does not exist, doctor 3 has no appointments and department 2 has no doctors.
STORED_ROWS = {
    "departments": [(1, "Skin", "East"), (2, "Eyes", "West")],
    "doctors": [
        (1, "Di", "Ash", "GP", 1),
        (2, "Ed", "Elm", "GP", 1),
        (3, "Fe", "Fir", "GP", 1),
    ],
    "patients": [
        (1, "Al", "Oak", BORN, "Male", None, None, None, "A+", "Alpha"),
        (2, "Bo", "Yew", JULY_2, "Female"),
    ],
    "appointments": [
        (10, 1, 1, MAY_1, NINE, "Completed"),
        (11, 1, 1, MAY_11, NINE, "Completed"),
        (12, 2, 1, JUNE_1, NINE, "No-show"),
        (13, 2, 2, JULY_2, NINE, "Scheduled"),
        (14, 9, 2, JULY_2, NINE, "Scheduled"),
    ],
    "billing": [
        (1, 1, 10, Decimal("100.50"), "Cash", "Paid", MAY_1),
        (2, 1, 12, Decimal("20.00"), "Cash", "Overdue", JUNE_1),
    ],
    "clinical_notes": [
        (
            "n1",
            1,
            1,
            10,
            MAY_1,
            make_note_json(70, subjective="Itch", **ONE_WEEK_FOLLOW_UP),
        ),
        (
            "n2",
            2,
            1,
            10,
            MAY_11,
            make_note_json("75", follow_up_required="true", doctor_comment="Rest."),
        ),
        (
            "n3",
            1,
            1,
            10,
            JUNE_1,
            make_note_json("fast", subjective=None, follow_up_required=1),
        ),
    ],
    "treatment_records": [
        ("t1", 1, 1, 10, "Medication", make_treatment_json("Active", "A", "B", "C")),
        (
            "t2",
            1,
            2,
            11,
            "MEDICATION ",
            make_treatment_json("active", "A", "A", "D", None),
        ),
        ("t3", 2, 1, 12, "Medication", make_treatment_json("Stopped", "A")),
    ],
    "lab_results": [
        ("l1", 1, 1, 10, "Blood", MAY_1, make_lab_json(ABNORMAL, 5.5)),
        ("l2", 1, 1, 11, "blood", MAY_11, make_lab_json(ABNORMAL.upper(), 4)),
        ("l3", 2, 1, 12, "Blood", JUNE_1, make_lab_json(PENDING, "4")),
        ("l4", 9, 2, 14, "Blood", JULY_2, make_lab_json(ABNORMAL, None)),
    ],
    "document_collection_catalog": [
        ("LAB_RESULTS", "Tests", "{}"),
        ("scans", "Films", "{}"),
    ],
}

# Maps each report to the columns that exercise its logic and their expected rows.
EXPECTED_RESULTS = {
    "rows_by_id": ("appointment_id patient_id", [(12, 2)]),
    "top_patients_by_billing": ("patient_id total_billed_eur", [(1, 100.5), (2, 20)]),
    "receivables_aging": ("*", [("Alpha", "Overdue", "0-30", 1, 1, 20, JUNE_1)]),
    "revenue_rollup": (
        "level billing_month bills patients billed_eur paid_eur",
        [
            ("month", "2025-05", 1, 1, 100.5, 100.5),
            ("month", "2025-06", 1, 1, 20, 0),
            ("department", None, 2, 1, 120.5, 100.5),
            ("all", None, 2, 1, 120.5, 100.5),
        ],
    ),
    "patient_profile": (
        "patient_id total_appointments clinical_notes lab_results total_billed_eur",
        [(1, 2, 2, 2, 120.5), (2, 2, 1, 1, 0)],
    ),
    "patient_recent_notes": (
        "note_id position subjective_note heart_rate_bpm",
        [("n1", 2, "Itch", "70"), ("n2", 1, None, "75"), ("n3", 1, "null", "fast")],
    ),
    "patient_recent_labs": (
        "lab_id position",
        [("l1", 2), ("l2", 1), ("l3", 1), ("l4", 1)],
    ),
    "notes_requiring_follow_up": ("note_id heart_rate_bpm", [("n1", 70), ("n2", 75)]),
    "follow_up_queue": (
        "note_id patient_name follow_up_weeks doctor_comment",
        [("n1", "Al Oak", "1", None), ("n2", "Bo Yew", None, "Rest.")],
    ),
    "latest_follow_ups": (
        "position note_id doctor_comment",
        [(1, "n2", "Rest."), (2, "n1", None)],
    ),
    "follow_up_preview": (
        "note_id blood_pressure",
        [("n1", "120/80"), ("n2", "120/80")],
    ),
    "note_details": ("note_id follow_up_required", [("n1", 1), ("n2", 1), ("n3", 0)]),
    "heart_rate_stats": ("*", [(3, 72.5, 70, 75)]),
    "follow_up_adherence": (
        "note_id due_date next_visit_date state",
        [
            ("n1", dt.date(2025, 5, 8), MAY_11, "late"),
            ("n2", None, None, "no due date"),
        ],
    ),
    "lab_risk_summary": (
        "lab_id findings",
        [("l1", "Seen."), ("l2", "Seen."), ("l3", "Seen.")],
    ),
    "abnormal_labs": ("lab_id", [("l1",), ("l2",)]),
    "labs_needing_review": (
        "position lab_id findings",
        [(1, "l3", "Seen."), (2, "l1", "Seen.")],
    ),
    "labs_by_status": ("lab_id", [("l1",), ("l2",), ("l4",)]),
    "lab_status_counts": (
        "*",
        [("Blood", ABNORMAL, 2), ("blood", ABNORMAL.upper(), 1), ("Blood", PENDING, 1)],
    ),
    "lab_measurement_trends": (
        "lab_id value previous_value days_since_previous",
        [("l1", 5.5, None, None), ("l2", 4, 5.5, 10)],
    ),
    "labs_with_latest_vitals": (
        "lab_id note_id heart_rate_bpm",
        [("l1", "n1", 70), ("l2", "n1", 70), ("l3", "n2", 75), ("l4", None, None)],
    ),
    "multi_medication_treatments": (
        "treatment_id medication_count",
        [("t1", 3), ("t2", 4)],
    ),
    "active_medications": (
        "*",
        [(1, "A", 2, 2, 4), (1, "B", 1, 1, 4), (1, "C", 1, 1, 4), (1, "D", 1, 1, 4)],
    ),
    "volume_check": ("records", [(2,), (3,), (2,), (5,), (2,), (3,), (3,), (4,)]),
    "document_store_summary": (
        "business_reason documents_stored",
        [("Tests", 4), ("Films", None)],
    ),
    "audit_foreign_keys": (
        "row_key column_name",
        [("14", "patient_id"), ("l4", "patient_id")],
    ),
    "audit_trigger_rules": (
        "row_key reject_reason",
        [
            ("2", rules.FUTURE_BIRTH),
            ("2", rules.UNBILLABLE),
            ("n2", rules.NOTE_NEEDS_SUBJECTIVE),
        ],
    ),
    "audit_document_owners": (
        "document_id mismatch",
        [("n2", "patient"), ("t2", "doctor")],
    ),
    "double_booked_slots": ("*", [(2, JULY_2, NINE, 2, 2, 13, 14)]),
}


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    data = {
        name: [dict(zip(TABLES[name].columns, row)) for row in rows]
        for name, rows in STORED_ROWS.items()
    }
    change_log = [{"appointment_id": key} for key in (12, 12, 99)]
    return write_folder(
        tmp_path_factory.mktemp("worked"), data | {"change_log": change_log}
    )


@pytest.mark.parametrize(
    "name", [name for name in load_sql_equivalents() if name in QUERIES]
)
def test_report_matches_hand_computed_rows(spark, clinic, name):
    columns, expected = EXPECTED_RESULTS[name]
    rows = QUERIES[name](spark, clinic).select(columns.split()).collect()
    assert Counter(map(tuple, rows)) == Counter(expected)


def test_limit_returns_lowest_treatment_ids(spark, clinic):
    limited_df = multi_medication_treatments(
        Database.open(spark, clinic), minimum=1, limit=2
    )
    assert [row.treatment_id for row in limited_df.collect()] == ["t1", "t2"]
