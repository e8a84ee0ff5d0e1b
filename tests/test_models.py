"""Test the models against simple baselines on held-out rows, and with insufficient training data."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import fmean, median, pstdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bit_count, bit_get, col, lit, pmod

from tests.support.folders import database, collect_dicts, read_folder
from tests.support.values import get_text_at_path, get_value_at_path
from wardbook import Database
from wardbook.models import complaints, demand, no_shows, queries
from wardbook.models.scorecard import fit_scorecard, score, categorical_feature
from wardbook.sources.snapshots import Snapshot

CUTOFF = dt.date(2025, 1, 1)
FIRST_MONDAY = dt.date(2025, 5, 5)


@pytest.fixture(scope="module")
def sample(request, dataset):
    """Return the largest selected dataset folder, at least sf0.01 to ensure enough training data."""
    selected = request.config.getoption("--datasets", "").split(",")
    return dataset(
        next((name for name in ("sf0.1", "odd") if name in selected), "sf0.01")
    )


def compute_roc_auc(labels, scores):
    labels = np.array(labels, bool)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def fit_baseline_by_reason(pairs, agg_func):
    """Fit a baseline that predicts the per-reason aggregate, or the global one for unknown reasons."""
    groups = defaultdict(list)
    for reason, value in pairs:
        groups[reason].append(value)
    overall = agg_func([value for _, value in pairs])
    by_reason = {
        reason: agg_func(values)
        for reason, values in groups.items()
        if reason is not None
    }
    return lambda visit: by_reason.get(visit["reason"], overall)


def test_no_show_auc_beats_per_reason_baseline(spark, sample):
    visits = {a["appointment_id"]: a for a in read_folder(sample)["appointments"]}
    train_pairs = [
        (a["reason"], a["status"] == "No-show")
        for a in visits.values()
        if a["appointment_date"] < CUTOFF and a["status"] in ("No-show", "Completed")
    ]
    predictions = collect_dicts(queries.predict_no_shows(spark, sample))
    holdout_visits = [a for a in visits.values() if a["appointment_date"] >= CUTOFF]
    assert len(predictions) == sum(a["status"] != "Cancelled" for a in holdout_visits)

    labelled = [row for row in predictions if row["label"] is not None]
    labels = [row["label"] for row in labelled]
    baseline = fit_baseline_by_reason(train_pairs, fmean)
    model_auc = compute_roc_auc(
        labels, [row["no_show_probability"] for row in labelled]
    )
    assert model_auc > compute_roc_auc(
        labels, [baseline(visits[r["appointment_id"]]) for r in labelled]
    )
    mean_probability = fmean(row["no_show_probability"] for row in predictions)
    assert mean_probability == pytest.approx(
        fmean(label for _, label in train_pairs), abs=0.02
    )


def test_saved_no_show_model_ignores_outcomes_after_cutoff(spark, sample, tmp_path):
    data = read_folder(sample)
    db = Database.from_folder(spark, sample)
    no_shows.fit_no_show_model(db, CUTOFF, str(tmp_path / "first"))
    saved_model = Snapshot.latest(spark, str(tmp_path / "first"))
    masked_visits = [
        a | {"status": "Scheduled"} if a["appointment_date"] >= CUTOFF else a
        for a in reversed(data["appointments"])
        if a["status"] != "Cancelled"
    ]
    masked_db = database(spark, appointments=masked_visits, patients=data["patients"])
    refitted_model = no_shows.fit_no_show_model(
        masked_db, CUTOFF, str(tmp_path / "second")
    )

    def collect_predictions(input_db, model):
        return sorted(
            no_shows.predict_no_shows(input_db, model, CUTOFF).drop("label").collect()
        )

    assert collect_predictions(db, saved_model) == collect_predictions(
        masked_db, refitted_model
    )


def test_scorecard_stays_calibrated_with_heavily_duplicated_examples(spark):
    group = col("id") % 64
    features = array(
        *(
            categorical_feature(f"bit{bit}", bit_get(group, lit(bit)))
            for bit in range(6)
        )
    )
    label = ((bit_count(group) >= 5) | (group == 0)).cast("int")
    examples_df = spark.range(64_000).select(
        "id", features.alias("traits"), label.alias("label")
    )
    scored_df = score(
        examples_df, fit_scorecard(examples_df, prior_spread=0.5), "probability"
    )
    predicted_rate, observed_rate = scored_df.agg(
        avg("probability"), avg("label")
    ).first()
    assert predicted_rate == pytest.approx(observed_rate, abs=0.001)


def test_no_show_model_handles_high_cardinality_reasons(spark, tmp_path):
    rng = random.Random(1)
    risks = [rng.choice([0.05, 0.4]) for _ in range(6000)]
    visits = [
        {"appointment_id": n, "patient_id": n % 5000, "appointment_time": "09:00:00"}
        | {
            "appointment_date": CUTOFF - dt.timedelta(days=n % 7),
            "reason": f"reason {n % 6000}",
        }
        | {"status": "No-show" if rng.random() < risks[n % 6000] else "Completed"}
        for n in range(140_000)
    ]
    db = database(spark, appointments=visits)
    model = no_shows.fit_no_show_model(db, CUTOFF, str(tmp_path))
    predictions = collect_dicts(no_shows.predict_no_shows(db, model, CUTOFF))
    train_visits = (a for a in visits if a["appointment_date"] < CUTOFF)
    train_pairs = [(a["reason"], a["status"] == "No-show") for a in train_visits]
    labels = [row["label"] for row in predictions]
    baseline = fit_baseline_by_reason(train_pairs, fmean)
    model_auc = compute_roc_auc(
        labels, [row["no_show_probability"] for row in predictions]
    )
    baseline_auc = compute_roc_auc(
        labels, [baseline(visits[row["appointment_id"]]) for row in predictions]
    )
    assert model_auc > baseline_auc - 0.01 > 0.7


def test_scorecard_learns_large_vocabulary_of_predictive_words(spark):
    word = col("id") % 30_000
    examples_df = spark.range(150_000).select(
        "id",
        array(categorical_feature("word", word)).alias("traits"),
        pmod(F.hash(word), 2).alias("label"),
    )
    scorecard = fit_scorecard(examples_df.where("id >= 30000"), prior_spread=0.5)
    scored_df = score(examples_df.where("id < 30000"), scorecard, "probability")
    assert (
        scored_df.selectExpr("avg(pow(probability - label, 2))").first()[0]
        < 0.75 * 0.25
    )


def test_amount_estimates_beat_per_reason_median_baseline(spark, sample):
    data = read_folder(sample)
    amounts = {
        bill["appointment_id"]: float(bill["amount_eur"]) for bill in data["billing"]
    }
    visits = {
        a["appointment_id"]: a
        for a in data["appointments"]
        if a["status"] == "Completed"
    }
    train_ids = {
        key
        for key in visits.keys() & amounts
        if visits[key]["appointment_date"] < CUTOFF
    }
    baseline = fit_baseline_by_reason(
        [(visits[key]["reason"], amounts[key]) for key in train_ids], median
    )

    rows = collect_dicts(queries.estimate_visit_amounts(spark, sample))
    estimates = {row["appointment_id"]: row["estimated_eur"] for row in rows}
    assert len(rows) == len(estimates) and estimates.keys() == visits.keys() - train_ids
    billed_ids = estimates.keys() & amounts
    model_error = median(abs(estimates[key] - amounts[key]) for key in billed_ids)
    assert model_error < 0.9 * median(
        abs(baseline(visits[key]) - amounts[key]) for key in billed_ids
    )


def test_lab_triage_auc_beats_max_z_score_baseline(spark, sample):
    def extract_readings(lab):
        results = get_value_at_path(lab["document"], "results")
        members = results.items() if isinstance(results, dict) else ()
        return [
            ((lab["test_type"], k), v) for k, v in members if type(v) in (int, float)
        ]

    labs = {lab["lab_id"]: lab for lab in read_folder(sample)["lab_results"]}
    history, expected_ids = defaultdict(list), set()
    for lab_id, lab in labs.items():
        status = get_text_at_path(lab["document"], "status")
        is_reviewed = status in ("Normal - Reviewed", "Abnormal - Reviewed")
        if is_reviewed and lab["test_date"] < CUTOFF:
            for analyte, value in extract_readings(lab):
                history[analyte].append(value)
        elif is_reviewed or status == "Pending Review":
            expected_ids.add(lab_id)
    stats = {
        analyte: (fmean(v), pstdev(v)) for analyte, v in history.items() if pstdev(v)
    }

    def compute_max_z_score(lab):
        readings = (
            (value, *stats[analyte])
            for analyte, value in extract_readings(lab)
            if analyte in stats
        )
        return max(
            (abs(value - mean) / stddev for value, mean, stddev in readings), default=0
        )

    predictions = collect_dicts(queries.triage_pending_labs(spark, sample))
    assert sorted(row["lab_id"] for row in predictions) == sorted(expected_ids)
    labelled = [row for row in predictions if row["label"] is not None]
    labels = [row["label"] for row in labelled]
    model_auc = compute_roc_auc(
        labels, [row["abnormal_probability"] for row in labelled]
    )
    assert model_auc > compute_roc_auc(
        labels, [compute_max_z_score(labs[row["lab_id"]]) for row in labelled]
    )


def test_follow_up_brier_score_beats_base_rate_baseline(spark, sample):
    notes = read_folder(sample)["clinical_notes"]
    eligible_notes = [
        note
        for note in notes
        if isinstance(get_value_at_path(note["document"], "subjective"), str)
    ]
    train_notes = (note for note in eligible_notes if note["visit_date"] < CUTOFF)
    train_labels = [
        get_value_at_path(note["document"], "follow_up_required")
        for note in train_notes
    ]
    train_labels = [label for label in train_labels if isinstance(label, bool)]
    predictions = collect_dicts(queries.suggest_follow_ups(spark, sample))
    assert len(predictions) == len(eligible_notes) - len(train_labels)
    labelled = [row for row in predictions if row["label"] is not None]
    base_rate = fmean(train_labels)
    brier_score = fmean(
        (row["follow_up_probability"] - row["label"]) ** 2 for row in labelled
    )
    assert brier_score <= 0.85 * fmean(
        (base_rate - row["label"]) ** 2 for row in labelled
    )


def test_patient_segmentation_converges(spark, sample):
    segments_pdf = queries.segment_patients(spark, sample).toPandas()
    assert len(segments_pdf) == len(read_folder(sample)["patients"])
    segments_pdf = segments_pdf.sort_values(["completed", "patient_id"])
    log_counts = np.log1p(
        segments_pdf[["completed", "no_shows", "treatments", "labs"]].to_numpy(float)
    )
    points = (log_counts - log_counts.mean(0)) / log_counts.std(0)
    labels = segments_pdf["segment"].to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.array(
        [points[labels == cluster_id].mean(0) for cluster_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.99
    baseline_inertia = sum(
        ((bucket - bucket.mean(0)) ** 2).sum() for bucket in np.array_split(points, 5)
    )
    assert squared_distances[np.arange(len(points)), labels].sum() < baseline_inertia


def test_segments_do_not_depend_on_partitioning(spark, sample, configure):
    expected = sorted(queries.segment_patients(spark, sample).collect())
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert sorted(queries.segment_patients(spark, sample).collect()) == expected


def test_forecast_beats_trailing_mean_without_data_leakage(spark, sample):
    data = read_folder(sample)
    department_by_doctor = {
        doctor["doctor_id"]: doctor["department_id"] for doctor in data["doctors"]
    }
    train_visits = [
        a for a in data["appointments"] if a["appointment_date"] < FIRST_MONDAY
    ]
    trailing_means = defaultdict(float)
    for visit in train_visits:
        if (FIRST_MONDAY - visit["appointment_date"]).days <= 56:
            trailing_means[department_by_doctor.get(visit["doctor_id"])] += 1 / 8

    rows = sorted(queries.forecast_department_demand(spark, sample).collect())
    assert len(rows) == 8 * len(data["departments"])
    model_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert model_error < sum(
        abs(trailing_means[row.department_id] - row.actual) for row in rows
    )

    train_db = database(
        spark,
        appointments=train_visits,
        **{n: data[n] for n in ("doctors", "departments")},
    )
    refitted_rows = sorted(
        demand.forecast_department_demand(train_db, FIRST_MONDAY).collect()
    )
    assert [row.forecast for row in refitted_rows] == [row.forecast for row in rows]


def test_complaints_are_extracted_as_full_phrases_and_matched_anywhere_in_note(spark):
    # These notes are synthetic test data.
    texts = [
        f"{prefix} {complaint}, slight, for a week. Worse in the morning."
        for prefix in ("Comes in with", "Mentions", "Is bothered by", "Describes")
        for complaint in ("a dry cough", "short breath on stairs")
    ]
    texts.append("Feels well. " * 2000 + "Later admits to A DRY COUGH at night.")
    notes = [
        {"note_id": str(n), "visit_date": dt.date(2025, 1 + n // 8, 9)}
        | {"document": f'{{"subjective": "{text}"}}'}
        for n, text in enumerate(texts)
    ]
    topics_df = complaints.note_topics(database(spark, clinical_notes=notes))
    assert sorted(
        topics_df.select("complaint", "month", "notes", "share").collect()
    ) == [
        ("a dry cough", "2025-01", 4, 0.5),
        ("a dry cough", "2025-02", 1, 1.0),
        ("short breath on stairs", "2025-01", 4, 0.5),
    ]


def test_long_and_mid_clause_complaints_are_extracted(spark):
    # These notes are synthetic test data.
    prefixes = ("Comes in with", "Mentions", "Is bothered by", "Describes")
    long_complaint = "a sharp pain in the lower left side that spreads to the back when lying down at night"
    texts = [f"{prefixes[n % 4]} {long_complaint}." for n in range(40)]
    texts += [f"{prefixes[n % 4]} a dry cough {n} times a day." for n in range(40)] + [
        "Is well."
    ]
    notes = [
        {
            "note_id": str(n),
            "visit_date": CUTOFF,
            "document": f'{{"subjective": "{text}"}}',
        }
        for n, text in enumerate(texts)
    ]
    topics_df = complaints.note_topics(database(spark, clinical_notes=notes))
    note_counts = dict(topics_df.select("complaint", "notes").collect())
    assert note_counts == {
        long_complaint: 40,
        "a dry cough": 40,
        complaints.NO_COMPLAINT: 1,
    }


@pytest.mark.parametrize(
    ("name", "highest"),
    [
        ("predict_no_shows", 1),
        ("triage_pending_labs", 1),
        ("suggest_follow_ups", 1),
        ("estimate_visit_amounts", math.inf),
        ("forecast_department_demand", math.inf),
        ("segment_patients", 5),
    ],
)
def test_predictions_are_finite_for_dirty_rows_without_history(
    spark, crowded, name, highest
):
    predictions = [row[-1] for row in getattr(queries, name)(spark, crowded).collect()]
    assert predictions and all(0 <= prediction < highest for prediction in predictions)
