import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, xxhash64

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)
from wardbook.llm import queries
from wardbook.llm.ordinal import SparseExamples, fit_cumulative_link
from wardbook.llm.quality import QualityModel, grade_documents, select_documents

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_rated_text(rng, grade):
    """Generate text for a grade: repetitive junk (1), prose with an ad (3) or clean prose (5)."""
    if grade == 1:
        return " ".join(
            word for word in words(rng, 10) for _ in range(rng.randint(4, 12))
        )
    return generate_prose(rng, rng.randint(30, 300)) + " Casino!" * (grade == 3)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    grades = rng.choices([1, 3, 5], k=400)
    ratings = [
        *enumerate(grades),
        (None, 1),
        (0, None),
        (9999, 2),
        (grades.index(1), 5),
    ]
    docs = make_corpus_df(spark, [generate_rated_text(rng, grade) for grade in grades])
    return QualityModel.fit(
        docs.union(docs), table(spark, ratings, RATINGS_SCHEMA), max_examples=300
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(8)
    weights = [1.5, 0, -1, 0.5]
    thresholds = [-1, 0.5, 2]
    values = rng.normal(size=(20_000, 4))
    levels = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    row_indices, feature_indices = np.indices(values.shape).reshape(2, -1)
    fitted = fit_cumulative_link(
        SparseExamples(row_indices, feature_indices, values.ravel(), levels),
        penalty=200,
    )
    assert fitted[0].tolist() == [0, 2, 3]
    assert fitted[1] == pytest.approx([1.5, -1, 0.5], abs=0.15)
    assert fitted[2] == pytest.approx(thresholds, abs=0.15)


def test_predicts_grades_for_unseen_texts(spark, model):
    rng = random.Random(9)
    grades = rng.choices([1, 3, 5], k=200)
    docs = make_corpus_df(spark, [generate_rated_text(rng, grade) for grade in grades])
    assert model.grades == (1, 3, 5) and model.thresholds[0] < model.thresholds[1]
    for min_grade in (3, 5):
        result = collect_by_doc_id(grade_documents(docs, model, min_grade))
        assert (
            sum(result[i].keep == (g >= min_grade) for i, g in enumerate(grades)) >= 196
        )
    assert (
        np.mean([abs(result[i].expected_grade - g) for i, g in enumerate(grades)]) < 0.2
    )


def test_last_word_of_long_text_affects_score(spark, model):
    long_text = generate_prose(random.Random(10), 100_000)
    result = collect_by_doc_id(
        grade_documents(
            make_corpus_df(spark, [long_text, long_text + " Casino!"]), model, 5
        )
    )
    assert result[0].score - result[1].score > 3


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Sol ret."),
        (50, "Sol ret."),
        (50, "Sol ret."),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "score", "others", "a.b"
    )
    graded = grade_documents(docs, model, 5).collect()
    assert len(graded) == len(rows)
    assert [(row.score, row.keep) for row in graded if row.doc_id in (0, 1, 2)] == [
        (0, False)
    ] * 3
    selected_df = select_documents(docs, model, 5)
    expected_ids = {row.doc_id for row in graded if row.keep}
    assert {None, 50} <= expected_ids and selected_df.columns == docs.columns
    assert sorted(map(str, selected_df.collect())) == sorted(
        str(row) for row in docs.collect() if row.doc_id in expected_ids
    )


@pytest.mark.parametrize(
    ("grades", "outcome"), [([], (None, True)), ([1], (1, False)), ([5], (5, True))]
)
def test_fit_handles_fewer_than_two_grades(spark, grades, outcome):
    docs = make_corpus_df(spark, ["Sol ret."])
    model = QualityModel.fit(docs, table(spark, enumerate(grades), RATINGS_SCHEMA))
    assert (
        grade_documents(docs, model, 3).select("expected_grade", "keep").first()
        == outcome
    )
    assert grade_documents(docs.limit(0), model, 3).collect() == []


@pytest.mark.parametrize("good_text", [None, "Sol ret."])
def test_fit_handles_grade_with_only_empty_texts(spark, good_text):
    docs = make_corpus_df(spark, [None, "", good_text, good_text] * 10)
    model = QualityModel.fit(
        docs, table(spark, enumerate([1, 1, 5, 5] * 10), RATINGS_SCHEMA)
    )
    assert np.isfinite([*model.thresholds, *model.weights]).all()
    assert grade_documents(docs, model, 5).filter("keep").count() == (
        20 if good_text else 0
    )


def compute_held_out_keep_rates(spark, sf_dir, **fit_kwargs):
    docs, labels = (
        queries.read(spark, sf_dir, name) for name in ("documents", "labels")
    )
    ratings = queries.labels_to_ratings(labels)
    is_held_out = xxhash64("doc_id") % 3 == 0
    model = QualityModel.fit(docs, ratings.filter(~is_held_out), **fit_kwargs)
    predictions_df = grade_documents(docs, model, queries.CLEAN).join(
        ratings.filter(is_held_out), "doc_id"
    )
    return dict(
        predictions_df.groupBy("grade").agg(avg(col("keep").cast("int"))).collect()
    )


def test_filters_most_toxic_documents_with_small_training_set(spark, dataset):
    keep_rates = compute_held_out_keep_rates(spark, dataset("sf0.1"), max_examples=400)
    assert (
        keep_rates[queries.CLEAN] > 0.99
        and keep_rates[queries.TOXIC] < 0.15
        and keep_rates[queries.JUNK] < 0.05
    )


def test_classifies_held_out_corpus_documents(spark, dataset):
    keep_rates = compute_held_out_keep_rates(spark, dataset("sf0.1"))
    assert (
        keep_rates[queries.CLEAN] > 0.99
        and keep_rates[queries.TOXIC] < 0.1
        and keep_rates[queries.JUNK] < 0.05
    )
