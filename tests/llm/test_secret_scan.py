"""Every key, token and password in this file is fake or randomly generated test data."""

import hashlib
import random
import re
import string

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_doc_id,
    make_corpus_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from wardbook.llm import queries
from wardbook.llm.secret_samples import generate_labelled_samples
from wardbook.llm.secret_scan import RandomnessModel, redact_secrets, scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
NON_SECRET_SAMPLES = """
    AbstractSingletonProxyFactoryBean getElementsByClassName MAXIMUM_RETRY_ATTEMPTS_EXCEEDED
    convert_timestamp_to_iso8601 com/example/billing/InvoiceRenderer
    how-to-bake-sourdough-bread-2021
    Donaudampfschifffahrtsgesellschaft internationalization_helpers 12345678901234567890123x
    ------------------------ XMLHttpRequestEventTarget usr/share/applications/editor
""".split()


def find_pattern_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rank, match.end(group), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    return RandomnessModel.fit(
        generate_labelled_samples(
            make_corpus_df(spark, [generate_prose(rng, 50)] * 2 + EDGE_CASE_TEXTS)
        )
    )


def test_pattern_spans_match_python_regex_reference(spark, model):
    rng = random.Random(13)
    parts = ["Token", "secret", "API_KEY", "apikey", "paſſwd", "AKIA", "0123456789AB"]
    parts += [*":= \"'\n😀é\x01$", "abc", ": ", "==", "deadbeef0123"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "secret: token: abcdefgh",
        "😀 token=abcdef " * 5000,
    ]
    result_df = scan_secrets(make_corpus_df(spark, texts), model)
    assert_no_python_udfs(result_df)
    for row in result_df.collect():
        assert [
            tuple(s) for s in row.secrets if s.kind != "random"
        ] == find_pattern_spans(row.text)


def test_detects_held_out_random_strings_and_ignores_identifiers(spark, model):
    rng = random.Random(14)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabets[n % 2], k=rng.randint(20, 44)))
        for n in range(500)
    ]
    rows_by_id = collect_by_doc_id(
        scan_secrets(
            make_corpus_df(spark, [f"é {word}." for word in keys + NON_SECRET_SAMPLES]),
            model,
        )
    )
    detected_count = sum(
        (2, 2 + len(key), "random") in rows_by_id[doc_id].secrets
        for doc_id, key in enumerate(keys)
    )
    assert detected_count >= 0.97 * len(keys)
    assert [
        row.text
        for doc_id, row in rows_by_id.items()
        if doc_id >= len(keys) and row.secrets
    ] == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    hex_secret = "0123456789abcdef" * 2
    padding = "😀 " * 2000
    cases = {
        f'é token = "{hex_secret}" and {hex_secret}': 'é token = "[SECRET]" and [SECRET]',
        f"{hex_secret} {padding} passwd:x.{hex_secret}.y !": f"[SECRET] {padding} passwd:[SECRET] !",
        "use q7ZxK2mWv9RbT4nYc8LdP3sH now": "use [SECRET] now",
        **{text: text for text in EDGE_CASE_TEXTS[:-1]},
    }
    redacted_df = redact_secrets(make_corpus_df(spark, cases), model)
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())
    assert not any(row.secrets for row in scan_secrets(redacted_df, model).collect())


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark, model):
    docs_df = table(spark, [(None, "token=abcdef")] * 2, "doc_id long, text string")
    rows = scan_secrets(
        with_conflicting_columns(docs_df, "secrets", "start", "rank"), model
    ).collect()
    assert [row.secrets for row in rows] == [[(6, 12, "assign")]] * 2
    empty_df = docs_df.limit(0)
    assert (
        scan_secrets(
            empty_df, RandomnessModel.fit(generate_labelled_samples(empty_df))
        ).collect()
        == []
    )


def test_query_returns_span_counts_list_and_hash(spark, dataset):
    rows_by_id = collect_by_doc_id(queries.secret_findings(spark, dataset("sf0.1")))
    for doc in queries.read(spark, dataset("sf0.1"), "documents").collect():
        spans, row = (
            find_pattern_spans(doc.text, whole_matches=True),
            rows_by_id[doc.doc_id],
        )
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        assert row[1:4] == tuple(
            sum(s[2] == kind for s in spans) for kind, *_ in PATTERNS
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = {
        "😀 Token=abcdef": "assign:2:14",
        "password=short": "",
        f'"api_key": "AKIA{"Q" * 16}"': "assign:1:32,access:12:32",
        f"secret={'0' * 24} passwd : x.y.z.w": "assign:0:31,hex:7:31,assign:32:48",
        f"{'0' * 23}apikey=abcdef": "hex:0:24,assign:23:36",
        "token=q7ZxK2mWv9RbT4nYc8LdP3sH": "assign:0:30",
        None: "",
    }
    make_corpus_df(spark, cases).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == list(cases.values())
    for row in rows:
        assert row[1:4] == tuple(row.spans.count(kind) for kind, *_ in PATTERNS)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
