"""Test every exact report and audit against its reference SQL or a brute-force implementation."""

from __future__ import annotations

import pytest

from tests.support import brute_force
from tests.support.clinic import ReferenceClinic
from tests.support.folders import assert_same_rows, read_folder, run_sql
from tests.support.values import normalise_text
from wardbook.audits import queries as audits
from wardbook.reports import queries as reports
from wardbook.restatements import load_sql_equivalents
from wardbook.session import MAX_GROUP_ROWS_CONF

QUERIES = vars(reports) | vars(audits)
REFERENCE_SQL = {
    name: sql for name, sql in load_sql_equivalents().items() if name in QUERIES
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql(spark, folder, name):
    actual_df = QUERIES[name](spark, folder)
    expected = run_sql(folder, REFERENCE_SQL[name])
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected.to_pylist())


@pytest.mark.parametrize(
    "name",
    [
        "audit_incoming_values",
        "audit_incoming_keys",
        "audit_stored_values",
        "audit_unique_keys",
        "duplicate_patient_groups",
        "document_path_profile",
        "frequent_medication_sets",
    ],
)
def test_matches_brute_force(spark, folder, name):
    expected = getattr(brute_force, name)(ReferenceClinic(read_folder(folder)))
    assert_same_rows(QUERIES[name](spark, folder), expected)


@pytest.mark.parametrize(
    "name",
    [
        "follow_up_adherence",
        "lab_measurement_trends",
        "labs_with_latest_vitals",
    ],
)
def test_splitting_skewed_patient_key_preserves_results(
    spark, crowded, tiny_tasks, name
):
    assert_same_rows(
        QUERIES[name](spark, crowded), run_sql(crowded, REFERENCE_SQL[name]).to_pylist()
    )


def test_duplicate_groups_above_row_limit_match_brute_force(spark, crowded, configure):
    configure(MAX_GROUP_ROWS_CONF, 2)
    expected = brute_force.duplicate_patient_groups(
        ReferenceClinic(read_folder(crowded))
    )
    assert_same_rows(audits.duplicate_patient_groups(spark, crowded), expected)


def test_lab_counts_are_sorted_by_test_type_then_count_descending(spark, folder):
    rows = reports.lab_status_counts(spark, folder).collect()
    assert rows == sorted(
        rows, key=lambda row: (normalise_text(row.test_type), -row.total_results)
    )


@pytest.mark.parametrize("name", ["latest_follow_ups", "labs_needing_review"])
def test_ranked_reports_are_sorted_by_position(spark, crowded, name):
    positions = [row.position for row in QUERIES[name](spark, crowded).collect()]
    assert positions == list(range(1, len(positions) + 1))
