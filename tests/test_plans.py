"""End-to-end plan tests covering round trips, idempotent reruns and failure recovery."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import brute_force, sequential
from tests.support.clinic import (
    BUSINESS_TABLE_NAMES,
    COLLECTIONS,
    TODAY,
    ReferenceClinic,
    try_request,
)
from tests.support.folders import assert_same_rows, read_folder, run_sql, write_folder
from tests.support.values import (
    ABSENT,
    compute_generated_columns,
    normalise_text,
    parse,
    get_text_at_path,
)
from wardbook import Database
from wardbook.operators.joins import with_match
from wardbook.plans import build, export, feeds, loading, queries, trials, upkeep
from wardbook.restatements import load_sql_equivalents
from wardbook.schema import CALLS, CHANGE_LOG, DELIVERY, TABLES, FieldKind
from wardbook.sources.snapshots import Snapshot
from wardbook.sources.tables import FORMATS, SchemaMismatch, read_table, table_path


def run_reference_sql(folder, name):
    return run_sql(folder, load_sql_equivalents()[name]).to_pylist()


def get_expected_loaded_rows(folder, table):
    """Return the rows expected after loading a table, with malformed JSON replaced by null."""
    json_cols = [field.name for field in table.fields if field.kind is FieldKind.JSON]
    rows = read_folder(folder)[table.name]
    return [
        row | {name: None for name in json_cols if parse(row[name]) is ABSENT}
        for row in rows
    ]


def compute_control_totals(folder, name):
    result = run_sql(folder, load_sql_equivalents()[name])
    amounts = [
        result[c].drop_null().to_pylist()
        for c in result.column_names
        if c.endswith("_eur")
    ]
    return {"records": len(result), "total_eur": sum(amounts[0]) if amounts else None}


def assert_stored_table_matches(snapshot, clinic, name):
    """Assert the table matches `clinic`, with up-to-date generated columns for collections."""
    rows, columns = clinic[name].values(), TABLES[name].columns
    if name in COLLECTIONS:
        rows = [row | compute_generated_columns(name, row["document"]) for row in rows]
        columns += compute_generated_columns(name, "{}")
    assert_same_rows(snapshot.read(name), rows, columns)


def stop(*_):
    raise OSError("stopped")


def test_reload_reconciles_every_column(spark, folder):
    expected = []
    for table in TABLES.values():
        rows = get_expected_loaded_rows(folder, table)
        for field in table.fields:
            non_null = [row[field.name] for row in rows if row[field.name] is not None]
            stats = {"records": len(rows), "filled": len(non_null)}
            if field.kind not in (FieldKind.ID, FieldKind.DATE, FieldKind.JSON):
                stats["total"] = sum(
                    len(v) if isinstance(v, str) else v for v in non_null
                )
            expected.append(
                {"table_name": table.name, "column_name": field.name, **stats}
            )
    assert_same_rows(queries.reload_database(spark, folder), expected)


def test_reload_overwrites_entire_target(spark, crowded, dataset, tmp_path):
    loading.link_database(spark, dataset("sf0.001"), str(tmp_path))
    feeds.upsert_catalog(read_table(spark, crowded, DELIVERY), str(tmp_path))
    reloaded = loading.reload_database(spark, crowded, str(tmp_path))
    assert reloaded.tables.keys() == TABLES.keys()
    for name, table in TABLES.items():
        assert_same_rows(reloaded.read(name), get_expected_loaded_rows(crowded, table))


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_non_parquet_formats_round_trip(spark, crowded, tmp_path, file_format):
    for table in map(TABLES.get, ("patients", "billing", "clinical_notes")):
        path = table_path(str(tmp_path), table.name, file_format)
        writer = read_table(spark, crowded, table).write.options(**FORMATS[file_format])
        writer.save(path, file_format)
        reloaded_df = Database.from_folder(spark, str(tmp_path), file_format)[
            table.name
        ]
        assert_same_rows(reloaded_df, read_folder(crowded)[table.name])


@pytest.mark.parametrize(
    ("amounts", "complaint"),
    [(None, "is missing"), (pa.array([], pa.float64()), "is double")],
)
def test_reload_fails_on_schema_mismatch_before_writing(
    spark, tmp_path, amounts, complaint
):
    source = write_folder(tmp_path / "source", {})
    billing = pq.read_table(f"{source}/billing.parquet").drop_columns("amount_eur")
    billing = (
        billing if amounts is None else billing.append_column("amount_eur", amounts)
    )
    pq.write_table(billing, f"{source}/billing.parquet")
    with pytest.raises(SchemaMismatch, match=f"billing.amount_eur {complaint}"):
        loading.reload_database(spark, source, str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_generated_columns_match_documents(spark, folder):
    expected = (
        {"collection_name": name, "document_id": row[TABLES[name].key]}
        | compute_generated_columns(name, row["document"])
        for name in COLLECTIONS
        for row in read_folder(folder)[name]
    )
    assert_same_rows(queries.add_generated_columns(spark, folder), expected)


def test_upgrade_adds_only_missing_generated_columns(spark, crowded, tmp_path):
    source = write_folder(tmp_path / "source", read_folder(crowded))
    target = str(tmp_path / "db")
    notes = pq.read_table(f"{source}/clinical_notes.parquet")
    notes = notes.append_column(
        "heart_rate_bpm", pa.array([7] * len(notes), pa.int32())
    )
    pq.write_table(notes, f"{source}/clinical_notes.parquet")
    loading.link_database(spark, source, target, inspect=[TABLES["clinical_notes"]])

    upgraded = loading.add_generated_columns(spark, target)
    expected = (
        compute_generated_columns("clinical_notes", n["document"]) | n
        for n in notes.to_pylist()
    )
    assert "follow_up_required" in upgraded.read("clinical_notes").columns
    assert_same_rows(upgraded.read("clinical_notes"), expected)
    assert loading.add_generated_columns(spark, target).version == upgraded.version


def test_clustering_summary_counts_rows_and_keys(spark, folder):
    expected = (
        {"table_name": name, "records": len(rows), "unsorted_rows": 0}
        | {"distinct_keys": len({tuple(row[key] for key in keys) for row in rows})}
        for name, keys in loading.ACCESS_PATHS.items()
        for rows in [read_folder(folder)[name]]
    )
    assert_same_rows(queries.cluster_tables(spark, folder).drop("files"), expected)


def test_clustered_files_stay_sorted_after_rewrite(spark, crowded, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    target = loading.link_database(spark, crowded, str(tmp_path)).root
    layout = {"appointments": ["status"]}
    clustered = loading.cluster_tables(spark, target, layout)
    assert loading.cluster_tables(spark, target, layout).version == clustered.version
    assert_same_rows(
        clustered.read("appointments"), read_folder(crowded)["appointments"]
    )

    upkeep.close_stale_appointments(spark, target, TODAY)
    updated = clustered.refreshed()
    for snapshot in (clustered, updated, loading.cluster_tables(spark, target, layout)):
        files = sorted(snapshot.read("appointments").inputFiles())
        statuses = [pq.read_table(file)["status"].to_pylist() for file in files]
        assert all(file_statuses == sorted(file_statuses) for file_statuses in statuses)
        assert snapshot == updated or sum(statuses, []) == sorted(sum(statuses, []))
        assert sum("Completed" in file_statuses for file_statuses in statuses) > 2
    before, after = (
        set(s.read("appointments").inputFiles()) for s in (clustered, updated)
    )
    assert 0 < len(before - after) < len(before) / 2


def test_failed_clustering_run_preserves_completed_tables(spark, crowded, tmp_path):
    target = loading.link_database(spark, crowded, str(tmp_path)).root
    with pytest.raises(AnalysisException):
        loading.cluster_tables(
            spark, target, {"doctors": ["email"], "billing": ["no_such_column"]}
        )
    after_failure = Snapshot.latest(spark, target)
    resumed = loading.cluster_tables(
        spark, target, {"doctors": ["email"], "billing": ["bill_id"]}
    )
    assert resumed.folders("doctors") == after_failure.folders("doctors")
    assert resumed.tables["billing"].sorted_by == ["bill_id"]


def test_export_nests_profile_notes_and_labs(spark, folder):
    def to_json_value(value):
        return float(value) if isinstance(value, Decimal) else str(value)

    profiles = {
        row["patient_id"]: row for row in run_reference_sql(folder, "patient_profile")
    }
    recent = {
        kind: run_reference_sql(folder, f"patient_recent_{kind}")
        for kind in ("notes", "labs")
    }
    expected = []
    for call in ReferenceClinic(read_folder(folder)).calls:
        if (
            call["procedure_name"] == "patient_profile"
            and call["patient_id"] in profiles
        ):
            record, ids = {"profile": profiles[call["patient_id"]]}, {}
            for kind, rows in recent.items():
                patient_rows = (
                    row for row in rows if row["patient_id"] == call["patient_id"]
                )
                record[kind] = sorted(patient_rows, key=lambda row: row["position"])
                ids[f"{kind[:-1]}_ids"] = ",".join(
                    row[f"{kind[:-1]}_id"] for row in record[kind]
                )
            serialised = {"record": json.dumps(record, default=to_json_value)}
            expected.append(call | record["profile"] | ids | serialised)
    columns = (
        "call_id patient_id record total_appointments total_billed_eur note_ids lab_ids"
    )
    assert_same_rows(queries.export_patient_records(spark, folder), expected, columns)


def test_export_overwrites_previous_output(spark, crowded, tmp_path):
    db = Database.open(spark, crowded)
    calls_df = read_table(spark, crowded, CALLS)
    export.export_patient_records(db, calls_df, str(tmp_path))
    exported_df = export.export_patient_records(
        db, calls_df.filter("patient_id = 1"), str(tmp_path)
    )
    files = (tmp_path / export.RECORDS).rglob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(records) == exported_df.count() and {
        r["patient_id"] for r in records
    } == {1}
    assert spark.read.json(str(tmp_path), recursiveFileLookup=True).count() == len(
        records
    )


def test_failed_and_overlapping_runs_apply_calls_exactly_once(
    spark, crowded, tmp_path, monkeypatch
):
    target = loading.link_database(spark, crowded, str(tmp_path)).root
    calls_df = read_table(spark, crowded, CALLS)
    clinic = ReferenceClinic(read_folder(crowded))
    first_half_df = calls_df.filter(col("call_id") < clinic.calls[300]["call_id"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Snapshot, "publish", stop)
        feeds.book_appointments(calls_df, target)
    feeds.replay_visit_calls(first_half_df, target)
    feeds.replay_visit_calls(calls_df, target)
    snapshot = Snapshot.latest(spark, target)
    assert feeds.book_appointments(calls_df, target).outcomes.isEmpty()
    assert snapshot.refreshed() == snapshot

    outcomes = sequential.replay_visit_calls(clinic)
    for name in (
        "patients",
        "appointments",
        "billing",
        "clinical_notes",
        "lab_results",
    ):
        assert_stored_table_matches(snapshot, clinic, name)
    rejected = (
        o | {"reject_reason": o["outcome"]}
        for o in outcomes
        if o["outcome"] != "accepted"
    )
    quarantine_df = snapshot.read("procedure_calls_quarantine").drop(
        "appointment_id", "patient_id"
    )
    columns = {*CALLS.schema.names, "reject_reason"} - {"appointment_id", "patient_id"}
    assert_same_rows(quarantine_df, rejected, columns)


def test_maintenance_log_replay_is_idempotent(spark, crowded, tmp_path):
    target = loading.link_database(spark, crowded, str(tmp_path)).root
    log_df = read_table(spark, crowded, CHANGE_LOG)
    clinic = ReferenceClinic(read_folder(crowded))
    first_half_df = log_df.filter(col("change_id") < clinic.log[450]["change_id"])
    feeds.replay_maintenance_log(first_half_df, target)
    feeds.replay_maintenance_log(log_df, target)
    list(sequential.replay_maintenance_log(clinic))
    for name in BUSINESS_TABLE_NAMES[:6]:
        assert_stored_table_matches(Snapshot.latest(spark, target), clinic, name)


@pytest.mark.parametrize(
    ("workflow", "table", "columns"),
    [
        (
            "complete_visits",
            "billing",
            "appointment_id amount_eur payment_method billing_date",
        ),
        ("save_clinical_notes", "clinical_notes", "note_id visit_date document"),
        ("save_lab_results", "lab_results", "test_type test_date document"),
    ],
)
def test_late_calls_do_not_overwrite_newer_data(
    spark, crowded, tmp_path, workflow, table, columns
):
    target = loading.link_database(spark, crowded, str(tmp_path)).root
    calls_df = read_table(spark, crowded, CALLS)
    clinic = ReferenceClinic(read_folder(crowded))
    getattr(feeds, workflow)(
        calls_df.filter(col("call_id") > clinic.calls[300]["call_id"]), target
    )
    getattr(feeds, workflow)(calls_df, target)
    stored_df = Snapshot.latest(spark, target).read(table).select(columns.split())
    assert_same_rows(stored_df, getattr(sequential, workflow)(clinic), columns)


def test_fully_rejected_batch_writes_no_business_tables(spark, crowded, tmp_path):
    target = loading.link_database(spark, crowded, str(tmp_path)).root
    calls_df = read_table(spark, crowded, CALLS).filter("appointment_id is null")
    assert not feeds.complete_visits(calls_df, target).outcomes.isEmpty()
    assert not feeds.save_lab_results(calls_df, target).outcomes.isEmpty()
    assert not any((tmp_path / name).exists() for name in TABLES)


def test_new_purge_pattern_applies_without_new_statements(spark, crowded, tmp_path):
    target = loading.link_database(spark, crowded, str(tmp_path)).root
    log_df = read_table(spark, crowded, CHANGE_LOG)
    feeds.purge_without_cascade(log_df, target)
    assert not Database.open(spark, target)["clinical_notes"].isEmpty()
    feeds.purge_without_cascade(log_df, target, note_pattern="%")
    assert Database.open(spark, target)["clinical_notes"].isEmpty()


def test_orphan_count_avoids_join_key_skew(spark, tmp_path, monkeypatch):
    visits = [
        {"appointment_id": n, "patient_id": 1 if n < 50 else 2} for n in range(53)
    ]
    foreign_keys = [(1, 0), (1, 50), (2, 1), (2, 51), (2, 52), (None, None)]
    data = {
        "patients": [{"patient_id": n} for n in range(40)],
        "appointments": [*visits, {"appointment_id": 99, "patient_id": 99}],
        "treatment_records": [
            {
                "treatment_id": f"tr_{n}",
                "patient_id": patient_id,
                "appointment_id": appointment_id,
            }
            for n, (patient_id, appointment_id) in enumerate(foreign_keys)
        ],
        "change_log": [
            {"change_id": 1, "op": "purge", "table_name": "patients", "patient_id": 2}
        ],
    }
    max_key_counts = []

    def with_match_spy(df, flag, keys):
        max_key_counts.append(
            df.groupBy(keys.columns).count().agg(F.max("count")).first()[0]
        )
        return with_match(df, flag, keys)

    monkeypatch.setattr(trials, "with_match", with_match_spy)
    assert sorted(
        trials.purge_without_cascade(spark, write_folder(tmp_path, data)).collect()
    ) == [
        ("appointments", 3, 51, 1),
        ("billing", 0, 0, 0),
        ("clinical_notes", 0, 0, 0),
        ("lab_results", 0, 0, 0),
        ("patients", 1, 39, 0),
        ("treatment_records", 0, 6, 4),
    ]
    assert max(max_key_counts) <= 3


def test_patient_deduplication_keeps_min_id_and_is_idempotent(
    spark, folder, tmp_path, monkeypatch
):
    target = loading.link_database(spark, folder, str(tmp_path)).root
    monkeypatch.setattr(loading, "trial_database", lambda *_: target)
    data = read_folder(folder)
    candidates = [
        p for p in data["patients"] if p["date_of_birth"] != dt.date(1900, 1, 1)
    ]
    candidates = [p | {"phone": None} if p["phone"] == "000" else p for p in candidates]
    groups = brute_force.duplicate_patient_groups(
        ReferenceClinic(data | {"patients": candidates})
    )
    clinic, duplicates = ReferenceClinic(data), []
    for member in (
        member for member in groups if member["patient_id"] != member["group_id"]
    ):
        for row in clinic.referring("patients", member["patient_id"]):
            row["patient_id"] = member["group_id"]
        record = clinic["patients"].pop(member["patient_id"])
        duplicates.append(record | {"survivor_id": member["group_id"]})

    def summarise_patient(patient_id):
        related = {
            n: [r for r in clinic[n].values() if r["patient_id"] == patient_id]
            for n in BUSINESS_TABLE_NAMES[3:]
        }
        return {name: len(related[name]) for name in COLLECTIONS} | {
            "patient_id": patient_id,
            "records_merged": sum(
                record["survivor_id"] == patient_id for record in duplicates
            ),
            "total_appointments": len(related["appointments"]),
            "total_billed_eur": sum(bill["amount_eur"] for bill in related["billing"]),
        }

    expected = map(summarise_patient, clinic["patients"])
    assert_same_rows(queries.merge_duplicate_patients(spark, folder), expected)
    merged = Snapshot.latest(spark, target)
    assert_same_rows(merged.read(upkeep.MERGED_PATIENTS), duplicates)
    for name in BUSINESS_TABLE_NAMES[2:]:
        assert_same_rows(merged.read(name), clinic[name].values())
    upkeep.merge_duplicate_patients(spark, target)
    assert merged.refreshed() == merged


def test_reload_preserves_deeply_nested_valid_json(spark, tmp_path):
    nested = '{"a": [' * 1100 + "1" + "]}" * 1100
    notes = [
        {"note_id": "whole", "document": nested},
        {"note_id": "cut", "document": nested[:-1]},
    ]
    source = write_folder(tmp_path / "source", {"clinical_notes": notes})
    loaded_df = loading.reload_database(spark, source, str(tmp_path / "db")).read(
        "clinical_notes"
    )
    assert dict(loaded_df.select("note_id", "document").collect()) == {
        "whole": nested,
        "cut": None,
    }


def test_revalidation_matches_reinserting_every_row(spark, crowded):
    data = read_folder(crowded)
    clinic = ReferenceClinic(dict.fromkeys(data, []))
    counts = {}
    for name in BUSINESS_TABLE_NAMES:
        key = TABLES[name].key
        for row in sorted(data[name], key=lambda row: row[key]):
            payload = json.dumps(row, default=str)
            request = {"table_name": name, "text_key": row[key], "payload": payload}
            group = name, try_request(clinic.insert, row | request)[0] or "kept"
            counts[group] = counts.get(group, 0) + 1
    expected = (
        {"table_name": t, "outcome": o, "records": n} for (t, o), n in counts.items()
    )
    assert_same_rows(queries.revalidate_database(spark, crowded), expected)


def test_stale_appointments_become_no_shows(spark, folder):
    visits = read_folder(folder)["appointments"]
    before_cutoff = (a for a in visits if a["appointment_date"] < dt.date(2025, 6, 1))
    no_show = {"status": "No-show", "reject_reason": None}
    expected = (a | no_show for a in before_cutoff if a["status"] == "Scheduled")
    assert_same_rows(queries.close_stale_appointments(spark, folder), expected)


def test_lab_status_variants_are_standardised_in_documents(spark, folder):
    canonical = {
        normalise_text(s): s
        for s in ("Normal - Reviewed", "Abnormal - Reviewed", "Pending Review")
    }
    expected = []
    for lab in read_folder(folder)["lab_results"]:
        status = get_text_at_path(lab["document"], "status")
        if (corrected := canonical.get(normalise_text(status), status)) != status:
            document = json.dumps(parse(lab["document"]) | {"status": corrected})
            expected.append(lab | {"lab_status": corrected, "document": document})
    columns = "lab_id lab_status document reject_reason"
    assert_same_rows(queries.standardise_lab_statuses(spark, folder), expected, columns)


def test_appointment_expiry_cascades_to_dependent_rows(spark, folder):
    data = read_folder(folder)
    before_cutoff = (
        a for a in data["appointments"] if a["appointment_date"] < dt.date(2025, 6, 1)
    )
    expired_ids = {
        a["appointment_id"] for a in before_cutoff if a["status"] == "Cancelled"
    }
    expected = (
        {"table_name": name, "row_key": str(row[TABLES[name].key])}
        | {"cause": "named" if name == "appointments" else "appointment removed"}
        for name in BUSINESS_TABLE_NAMES[3:]
        for row in data[name]
        if row["appointment_id"] in expired_ids
    )
    deleted_df = queries.expire_cancelled_appointments(
        spark, folder, dt.date(2026, 6, 1)
    )
    assert_same_rows(deleted_df, expected)
