"""Compare each write workflow with a sequential reference implementation in plain Python."""

from __future__ import annotations

import pytest

from tests.support import sequential
from tests.support.clinic import COLLECTIONS, ReferenceClinic
from tests.support.crowded import generate_registration_log
from tests.support.folders import assert_same_rows, read_folder, write_folder
from tests.support.values import compute_generated_columns
from wardbook.plans import loading, trials
from wardbook.schema import CHANGE_LOG, DELIVERY, TABLES
from wardbook.session import MAX_GROUP_ROWS_CONF
from wardbook.sources.snapshots import Snapshot
from wardbook.writes.commit import quarantine_name

_DOCUMENT_COLUMNS = "patient_id doctor_id appointment_id document"
COLUMNS_BY_WORKFLOW = {
    "insert_departments": "line_id department_id outcome department_name",
    "insert_doctors": "line_id doctor_id outcome years_experience",
    "insert_patients": "line_id patient_id outcome date_of_birth gender",
    "insert_appointments": "line_id appointment_id outcome appointment_date appointment_time "
    "status",
    "insert_bills": "line_id outcome bill_id amount_eur payment_method payment_status",
    "insert_documents": "line_id table_name text_key outcome",
    "load_incoming_batch": "line_id table_name inserted reject_reason",
    "upsert_catalog": "collection_name business_reason example_document modelling_choice "
    "last_line_id",
    "book_appointments": "call_id outcome appointment_id",
    "register_and_book": "call_id outcome appointment_id",
    "complete_visits": "bill_id patient_id appointment_id amount_eur payment_method "
    "payment_status billing_date appointment_status",
    "save_clinical_notes": f"note_id {_DOCUMENT_COLUMNS} visit_date subjective heart_rate_bpm "
    "follow_up_required follow_up_weeks last_call_id",
    "save_lab_results": f"lab_id {_DOCUMENT_COLUMNS} test_type test_date lab_status last_call_id "
    "owner_mismatch",
    "replay_visit_calls": "call_id procedure_name outcome appointment_id patient_id",
    "update_patients": "patient_id phone address insurance_provider date_of_birth updates_applied",
    "patch_clinical_notes": "note_id patches_applied subjective updated_comment follow_up_weeks "
    "blood_pressure follow_up_required",
    "delete_documents": "change_id table_name text_key rows_deleted rows_left",
    "delete_with_cascade": "table_name row_key cause",
    "delete_with_restrict": "change_id table_name row_id outcome referring_rows",
    "purge_without_cascade": "table_name rows_removed rows_left orphans_left",
    "change_keys_with_cascade": "table_name row_key column_name old_id new_id",
    "change_department_keys": "old_department_id department_id department_name outcome doctors "
    "first_doctor_id",
    "replay_maintenance_log": "change_id op table_name outcome rows_affected",
    "resolve_transactions": "change_id txn_id commit_id op table_name patient_id appointment_id "
    "payload",
    "apply_transactions": "appointment_id patient_id doctor_id appointment_date appointment_time "
    "status reason last_change_id",
    "commit_patients_and_appointments": "change_id txn_id table_name row_id outcome",
}
# Maps a workflow to the feed whose quarantine table it populates and the test checks.
QUARANTINE_FEEDS = {
    "load_incoming_batch": DELIVERY,
    "commit_patients_and_appointments": CHANGE_LOG,
    "replay_maintenance_log": CHANGE_LOG,
}


def documents(rows_by_key):
    return {(key, row["document"]) for key, row in rows_by_key.items()}


@pytest.fixture
def check_workflow(spark, tmp_path, monkeypatch):
    """Return a helper that compares a workflow's result and output tables with the reference."""

    def check(folder: str, name: str, *args) -> None:
        db_root = loading.link_database(spark, folder, str(tmp_path)).root
        monkeypatch.setattr(trials, "trial_database", lambda *_: db_root)
        initial = ReferenceClinic(read_folder(folder))
        reference = ReferenceClinic(read_folder(folder))
        expected = list(getattr(sequential, name)(reference, *args))
        result = getattr(trials, name)(spark, folder, *args)
        assert_same_rows(result, expected, COLUMNS_BY_WORKFLOW[name])

        snapshot = Snapshot.latest(spark, db_root)
        for table in TABLES:
            if reference[table] != initial[table] or (tmp_path / table).exists():
                rows, columns = reference[table].values(), TABLES[table].columns
                if table in COLLECTIONS and documents(reference[table]) - documents(
                    initial[table]
                ):
                    rows = [
                        row | compute_generated_columns(table, row["document"])
                        for row in rows
                    ]
                    columns += compute_generated_columns(table, "{}")
                assert_same_rows(snapshot.read(table), rows, columns)
        if feed := QUARANTINE_FEEDS.get(name):
            rejected = [
                row for row in expected if row["outcome"] not in ("inserted", "applied")
            ]
            columns = [*feed.schema.names, *{"reject_reason"}.intersection(*rejected)]
            quarantine_df = snapshot.read(quarantine_name(feed)).dropna(
                subset=["reject_reason"]
            )
            assert_same_rows(quarantine_df.select(columns), rejected, columns)

    return check


@pytest.mark.parametrize("name", COLUMNS_BY_WORKFLOW)
def test_batch_workflow_matches_sequential_reference(check_workflow, folder, name):
    check_workflow(folder, name)


def test_department_key_changes_handle_collisions_and_orphans(check_workflow, crowded):
    check_workflow(crowded, "change_department_keys", 3)


@pytest.mark.parametrize(
    "name",
    [
        "register_and_book",
        "update_patients",
        "delete_with_restrict",
        "resolve_transactions",
        "insert_patients",
        "change_keys_with_cascade",
        "replay_visit_calls",
    ],
)
def test_workflow_handles_groups_over_task_row_limit(
    check_workflow, crowded, tiny_tasks, name
):
    check_workflow(crowded, name)


@pytest.mark.parametrize("task_rows", [70, 200_000])
def test_patient_commits_resolve_long_email_conflict_chains(
    check_workflow, crowded, tmp_path_factory, configure, task_rows
):
    configure(MAX_GROUP_ROWS_CONF, task_rows)
    data = read_folder(crowded) | {"change_log": generate_registration_log(seed=2)}
    folder = write_folder(tmp_path_factory.mktemp("registrations"), data)
    check_workflow(folder, "commit_patients_and_appointments")
