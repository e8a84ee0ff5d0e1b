"""Test the physical plan properties that reports rely on to scale."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from wardbook import Database
from wardbook.audits import queries as audits
from wardbook.plans import views
from wardbook.reports import patients
from wardbook.reports import queries as reports
from wardbook.restatements import load_sql_equivalents

QUERIES = vars(reports) | vars(audits)


@pytest.fixture
def plan_of(configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", [name for name in load_sql_equivalents() if name in QUERIES]
)
def test_reports_run_in_jvm_and_parse_json_once_per_scan(spark, crowded, plan_of, name):
    plan = plan_of(QUERIES[name](spark, crowded))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan
    )
    plan_before_top_k = plan.rpartition("TakeOrderedAndProject")[2]
    assert plan_before_top_k.count("parseJson") <= len(
        re.findall("ReadSchema: .*document:", plan)
    )


def test_patient_profile_prunes_document_column(spark, crowded, plan_of):
    assert "document:" not in plan_of(reports.patient_profile(spark, crowded))


@pytest.mark.parametrize("name", ["patient_recent_notes", "sample_bills_for_audit"])
def test_window_group_limit_applies_before_shuffle(spark, crowded, plan_of, name):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, crowded))
    )


def test_patient_id_filter_is_pushed_down_to_every_scan(spark, crowded, plan_of):
    profile_df = patients.patient_profile(Database.open(spark, crowded), [3])
    assert plan_of(profile_df).count("EqualTo(patient_id,3)") == 6
    assert profile_df.first() in reports.patient_profile(spark, crowded).collect()
    query = "select * from v_patient_timeline where patient_id = :id"
    timeline_df = views.run_sql(spark, crowded, query, id=3)
    assert plan_of(timeline_df).count("EqualTo(patient_id,3)") == 2
