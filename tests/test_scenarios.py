"""Small in-memory scenario tests with known results. All people and records are fictional."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql.functions import col, lit

from tests.support.folders import database, collect_dicts, make_df
from wardbook.audits.stored import audit_foreign_keys
from wardbook.reports import patients
from wardbook.reports.paths import document_path_profile
from wardbook.writes import deletes, inserts, transactions, updates
from wardbook.writes.committed import commit_patients_and_appointments
from wardbook.writes.duplicates import merge_patients
from wardbook.writes.visits import replay_visit_calls

TODAY = dt.date(2025, 7, 1)
NOW = dt.datetime(2025, 7, 1, 23, 30, tzinfo=dt.UTC)
NAME = {"first_name": "Ada", "last_name": "Quill"}
PERSON = NAME | {"date_of_birth": dt.date(1990, 5, 5), "gender": "Female"}
SLOT = {"appointment_date": dt.date(2025, 7, 8), "appointment_time": "09:15:00"}


@pytest.fixture
def db(spark):
    """Build a database with two departments, two doctors, two patients and one appointment.

    Both doctors are in department 1, and the appointment is with doctor 1.
    """
    doctor = NAME | {
        "specialization": "Skin",
        "department_id": 1,
        "years_experience": 3,
    }
    patient = PERSON | {"registration_date": TODAY}
    visit = {
        "appointment_id": 40,
        "patient_id": 1,
        "doctor_id": 1,
        "status": "Cancelled",
    }
    return database(
        spark,
        departments=[
            {"department_id": n, "department_name": f"Ward {n}", "location": "East"}
            for n in (1, 2)
        ],
        doctors=[doctor | {"doctor_id": n} for n in (1, 2)],
        patients=[
            patient | {"patient_id": n, "email": f"p{n}@example.org"} for n in (1, 2)
        ],
        appointments=[visit | SLOT],
    )


def make_change_log(spark, *statements):
    rows = [
        row | {"change_id": n, "logged_at": NOW} for n, row in enumerate(statements)
    ]
    return make_df(spark, "change_log", rows)


def collect_reject_reasons(changes, key):
    return dict(changes.outcomes.select(key, "reject_reason").collect())


def test_rollback_to_savepoint_keeps_only_earlier_changes(spark, db):
    def make_insert(key):
        return {"op": "insert", "table_name": "appointments", "appointment_id": key}

    savepoint = {"savepoint_name": "half"}
    steps = (
        make_insert(50),
        savepoint | {"op": "savepoint"},
        make_insert(51),
        savepoint | {"op": "rollback_to"},
    )
    log_df = make_change_log(
        spark, *(step | {"txn_id": 1} for step in (*steps, {"op": "commit"}))
    )
    updated_db = db.apply(transactions.apply_transactions(db, log_df))
    assert sorted(updated_db["appointments"].select("appointment_id").collect()) == [
        (40,),
        (50,),
    ]


def test_rejected_rows_do_not_reserve_keys_and_missing_columns_use_defaults(spark, db):
    df = spark.sql(
        "select *, 'Bo' as first_name, 'Reed' as last_name, 'Eyes' as specialization, "
        "2 as department_id from values (1, 7, 'a'), (2, 8, 'Á '), (3, 8, 'b'), (4, 1, null) "
        "as offered(turn, doctor_id, email)"
    )
    changes = inserts.append_rows(db, "doctors", df, "turn", TODAY)
    assert collect_reject_reasons(changes, "turn") == {
        1: None,
        2: "duplicate email",
        3: None,
        4: "duplicate key",
    }
    inserted_df = changes.inserted["doctors"].select(
        "doctor_id", "phone", "years_experience"
    )
    assert sorted(inserted_df.collect()) == [(7, None, 0), (8, None, 0)]


@pytest.mark.parametrize(
    ("table", "column", "value", "expected"),
    [
        ("patients", "email", "new@example.org", {1: None, 2: "duplicate email"}),
        ("patients", "email", "P2@example.org", {1: "duplicate email", 2: None}),
        ("patients", "gender", None, {1: "invalid value", 2: "invalid value"}),
        ("appointments", "doctor_id", 5, {40: "doctor does not exist"}),
    ],
)
def test_update_skips_rows_that_would_violate_constraints(
    db, table, column, value, expected
):
    key = db[table].columns[0]
    changes = updates.update_where(db, table, lit(True), {column: lit(value)}, TODAY)
    assert collect_reject_reasons(changes, key) == expected
    expected_rows = [
        row if expected[row[key]] else row | {column: value}
        for row in collect_dicts(db[table])
    ]
    assert collect_dicts(db.apply(changes)[table].orderBy(key)) == expected_rows


def test_update_does_not_validate_or_normalise_unassigned_columns(spark):
    visit = {
        "appointment_id": 1,
        "patient_id": 1,
        "doctor_id": 1,
        "status": "Scheduled",
    }
    visit |= {
        "appointment_date": TODAY,
        "appointment_time": "9:15",
        "reason": "x" * 300,
    }
    db = database(spark, appointments=[visit])
    assignments = {"status": lit("NO-SHOW")}
    updated_db = db.apply(
        updates.update_where(db, "appointments", lit(True), assignments, TODAY)
    )
    assert collect_dicts(updated_db["appointments"]) == [visit | {"status": "No-show"}]


def test_update_rejects_primary_key_assignment(db):
    with pytest.raises(ValueError, match="cannot assign to patient_id"):
        updates.update_where(db, "patients", lit(True), {"patient_id": lit(3)}, TODAY)


def test_delete_skips_referenced_rows_and_null_predicates(db):
    changes = deletes.delete_where(db, "doctors", col("years_experience") < 5)
    assert collect_reject_reasons(changes, "doctor_id") == {1: "restricted", 2: None}
    assert db.apply(changes)["doctors"].select("doctor_id").collect() == [(1,)]
    assert deletes.delete_where(db, "doctors", col("phone") != "1").outcomes.isEmpty()


@pytest.mark.parametrize(("depth", "needs_python"), [(200, False), (1100, True)])
def test_path_profile_handles_deeply_nested_json(spark, depth, needs_python):
    note = {
        "note_id": "deep",
        "document": '{"a":[' * depth + '{"k": 1, "k": "z"}' + "]}" * depth,
    }
    profile_df = document_path_profile(
        database(spark, clinical_notes=[note, {"document": "{"}])
    )
    paths = profile_df.collect()
    assert len(paths) == 2 * depth + 3
    assert max(paths)[1:] == ("$" + ".a[*]" * depth + ".k", "string", 1, 1)
    assert (
        "InArrow" in profile_df._jdf.queryExecution().simpleString()
    ) == needs_python


def test_reviewed_groups_override_default_duplicate_groups(spark, db):
    reviewed_df = spark.sql(
        "select * from values (0L, 5), (2L, 5) as listed(patient_id, group_id)"
    )
    assert merge_patients(db, reviewed_df).outcomes.isEmpty()
    assert merge_patients(db).outcomes.select(
        "patient_id", "survivor_id"
    ).collect() == [(2, 1)]
