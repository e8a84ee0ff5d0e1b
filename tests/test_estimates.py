"""Tests that compare the approximate and sampled reports with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

from tests.support.clinic import ReferenceClinic
from tests.support.folders import database, read_folder
from tests.support.values import normalise_text, get_text_at_path, get_value_at_path
from wardbook.reports import billing, queries


def assert_near_quantiles(values, estimates, quantiles, slack):
    values = sorted(values)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = slack * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_bill_percentiles_are_within_rank_tolerance(spark, folder):
    clinic = ReferenceClinic(read_folder(folder))
    amounts = defaultdict(list)
    for bill in clinic["billing"].values():
        visit = clinic["appointments"].get(bill["appointment_id"], {})
        if doctor := clinic["doctors"].get(visit.get("doctor_id")):
            amounts[doctor["specialization"], bill["payment_method"]].append(
                bill["amount_eur"]
            )
    rows = queries.approx_bill_percentiles(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(v)) for key, v in amounts.items()
    )
    for row in rows:
        assert_near_quantiles(amounts[row[:2]], row[3:], (0.5, 0.9, 0.99), slack=0.001)


def test_lab_ranges_are_within_rank_tolerance(spark, folder):
    readings = defaultdict(list)
    raw_test_types = defaultdict(set)
    for lab in read_folder(folder)["lab_results"]:
        results = get_value_at_path(lab["document"], "results")
        if get_text_at_path(
            lab["document"], "status"
        ) == "Normal - Reviewed" and isinstance(results, dict):
            for analyte, value in results.items():
                if type(value) in (int, float):
                    readings[normalise_text(lab["test_type"]), analyte].append(value)
                    raw_test_types[normalise_text(lab["test_type"]), analyte].add(
                        lab["test_type"]
                    )
    rows = queries.approx_lab_ranges(spark, folder).collect()
    expected = (
        (min(raw_test_types[key]), key[1], len(values))
        for key, values in readings.items()
    )
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        values = readings[normalise_text(row.test_type), row.analyte]
        assert_near_quantiles(values, row[3:], (0.025, 0.5, 0.975), slack=0.001)


def test_audit_sample_is_stratified_uniform_and_deterministic(spark, dataset):
    bills = read_folder(dataset("sf0.01"))["billing"]
    strata = defaultdict(list)
    for bill in sorted(bills, key=lambda bill: bill["bill_id"]):
        strata[str(bill["billing_date"])[:7], bill["payment_method"]].append(
            bill["bill_id"]
        )
    rows = sorted(queries.sample_bills_for_audit(spark, dataset("sf0.01")).collect())
    assert (
        len(set(rows)) == len(rows) == sum(min(25, len(ids)) for ids in strata.values())
    )

    relative_ranks = []
    for row in rows:
        ids = strata[row.billing_month, row.payment_method]
        assert (row.stratum_bills, row.weight) == (
            len(ids),
            len(ids) / min(25, len(ids)),
        )
        relative_ranks.append((ids.index(row.bill_id) + 0.5) / len(ids))
    assert abs(fmean(relative_ranks) - 0.5) < 1 / math.sqrt(len(relative_ranks))
    reordered_db = database(spark, billing=bills[::-1])
    assert sorted(billing.sample_bills_for_audit(reordered_db).collect()) == rows
