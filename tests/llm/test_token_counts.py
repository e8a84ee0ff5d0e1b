import json
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from wardbook.llm import queries
from wardbook.llm.token_counts import count_tokens, find_single_token_strings
from wardbook.llm.vocabulary import load_tokenizer, tokenizer_path


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.COUNTING_TOKENIZER)


def compute_expected_counts(path, texts):
    encodings = load_tokenizer(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [
        (len((text or "").encode()), len(encoding))
        for text, encoding in zip(texts, encodings)
    ]


def collect_token_counts(docs_df, path):
    return [
        (row.n_bytes, row.n_tokens)
        for row in sorted(count_tokens(docs_df, path).collect())
    ]


def test_counts_match_tokenizer_for_edge_case_random_and_long_texts(spark, path):
    rng = random.Random(1)
    parts = [
        *"ab Zé\n\t'.,!1\xa0\x1f😀\u0301",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
        " the",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_prose(rng, 200_000)]
    assert collect_token_counts(
        make_corpus_df(spark, texts), path
    ) == compute_expected_counts(path, texts)


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(
    spark, path, tmp_path
):
    config = json.loads(load_tokenizer(path).to_str())
    config["added_tokens"] = []
    config["model"]["vocab"] = {
        token: token_id for token_id, token in enumerate("a b c ab bc abc".split())
    }
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (tmp_path / "detour.json").write_text(json.dumps(config))
    assert find_single_token_strings(Tokenizer.from_str(json.dumps(config))) == {
        "a",
        "b",
        "c",
        "ab",
        "bc",
    }
    assert collect_token_counts(
        make_corpus_df(spark, ["abc", "ab"]), str(tmp_path / "detour.json")
    ) == [(3, 2), (2, 1)]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark, path):
    docs_df = table(
        spark, [(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string"
    )
    result_df = count_tokens(
        with_conflicting_columns(docs_df, "n_bytes", "n_tokens", "_0"), path
    )
    assert Counter(map(tuple, result_df.collect())) == {(1, 3, 2): 2, (None, 1, 1): 1}
    assert count_tokens(docs_df.limit(0), path).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_corpus_df(spark, ["a"]), tokenizer_path(queries.PACKING_TOKENIZER)
        )


def test_query_counts_tokens_for_every_document(spark, dataset, path):
    docs = queries.read(spark, dataset("sf0.001"), "documents").collect()
    rows_by_id = collect_by_doc_id(queries.token_counts(spark, dataset("sf0.001")))
    expected = [
        (*counts, counts[1] > 512)
        for counts in compute_expected_counts(path, [doc.text for doc in docs])
    ]
    assert [rows_by_id[doc.doc_id][1:] for doc in docs] == expected
