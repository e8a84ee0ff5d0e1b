from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.llm.test_jaccard_join import brute_force_classes
from tests.llm.test_secret_scan import find_pattern_spans
from wardbook.llm import queries
from wardbook.sources.scratch import pin_as_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, sf_dir):
    outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = pin_as_table(stage(spark, docs, sf_dir))
        outputs.append(docs.collect())
    return outputs


def test_each_stage_transforms_previous_stage_output(spark, dataset):
    sf_dir = dataset("sf0.01")
    docs = queries.read(spark, sf_dir, "documents")
    clean, deduped, masked, mixed, packed = run_stages(spark, docs, sf_dir)

    graded = queries.quality_grades(spark, sf_dir).collect()
    assert {doc.doc_id for doc in clean} == {row.doc_id for row in graded if row.keep}
    classes = brute_force_classes({doc.doc_id: doc.text for doc in clean})
    assert sorted(doc.doc_id for doc in deduped) == sorted(
        {class_id for class_id, _ in classes.values()}
    )
    assert len(deduped) < len(clean) < len(graded)

    ids_with_secrets = {doc.doc_id for doc in deduped if find_pattern_spans(doc.text)}
    assert (
        ids_with_secrets
        and {doc.doc_id for doc in set(masked) ^ set(deduped)} == ids_with_secrets
    )
    assert all(
        doc.n_chars == len(doc.text) and not find_pattern_spans(doc.text)
        for doc in masked
    )

    assert set(mixed) < set(masked)
    words_before, words_after = (
        sum(len(doc.text.split()) for doc in rows) for rows in (masked, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.03)
    sample_counts = Counter(doc.doc_id for doc in mixed)
    assert 1 < max(sample_counts.values()) <= 3
    assert (
        Counter(chunk.doc_id for chunk in packed if chunk.start == 0) == sample_counts
    )
    assert sorted(corpus_pipeline.run(spark, sf_dir).collect()) == sorted(packed)


def test_handles_edge_case_rows_and_conflicting_columns(spark, dataset):
    rows = [(-i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
    docs = table(
        spark, [*rows, rows[4], (None, "No id.", "en", "s", 6)], DOCUMENTS_SCHEMA
    )
    docs = with_conflicting_columns(docs, "score", "node", "secrets", "shard", "start")
    *_, mixed, packed = run_stages(spark, docs, dataset("sf0.001"))
    assert mixed and Counter(chunk.doc_id for chunk in packed) == Counter(
        doc.doc_id for doc in mixed
    )


def test_handles_empty_input(spark, dataset):
    assert (
        run_stages(spark, table(spark, [], DOCUMENTS_SCHEMA), dataset("sf0.001"))
        == [[]] * 5
    )
