"""Synthetic training data for a `RandomnessModel` when no reviewed findings exist yet."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    format_string,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    regexp_extract_all,
    repeat,
    sequence,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from wardbook.llm.expressions import let, nested_literal, text_or_empty
from wardbook.llm.frames import sample_by_hash, hash_bucket
from wardbook.llm.secret_scan import ALPHABET

# Common key alphabets: hex, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Words that are common in the names of variables, classes, files and web pages.
CODE_WORDS = """
abstract access account adapter add address application array async attribute backup batch buffer
build cache callback channel check class client column config connection context controller count
create current data database default delete description development directory document download
element engine error event exception execute export factory field file filter format function get
graph group handler header http image implementation index information input instance internal item
java job json key keyboard layout length level library list listener load local lookup manager map
max memory message method min model module name network new node number object option output
package page parameter parser path policy process project property provider proxy public query queue
read record reference request resource response result row schema search security server service
session set size source state status stream string support system table task template test text
thread time timeout type update url user util validate value version view widget window worker write
""".split()
_SNIPPET_LENGTH = 120


def generate_labelled_samples(
    docs: DataFrame, samples_per_kind: int = 4000
) -> DataFrame:
    """Generate up to `samples_per_kind` rows of `(sample, is_random)` for each of three kinds.

    Positive samples are random strings drawn from `KEY_ALPHABETS`. Negative samples are identifiers
    built from `CODE_WORDS` or from words in `docs`, so that long words in the corpus's languages
    are not flagged. Runs of one character, used as separators and placeholders, are also negatives.
    """
    seeds_df = docs.sparkSession.range(0, samples_per_kind, 1, 1)
    seed = col("id")
    alphabet = get(lit(list(KEY_ALPHABETS)), hash_bucket(len(KEY_ALPHABETS), seed))
    random_chars = transform(
        sequence(lit(1), lit(40)),
        lambda i: substr(alphabet, hash_bucket(length(alphabet), seed, i) + 1, lit(1)),
    )
    code_words = transform(
        sequence(lit(1), lit(4)),
        lambda i: get(
            nested_literal(CODE_WORDS, "array<string>"),
            hash_bucket(len(CODE_WORDS), seed, i),
        ),
    )
    char_run = repeat(
        substr(lit(ALPHABET), hash_bucket(len(ALPHABET), seed) + 1, lit(1)), 30
    )
    code_sample = when(seed % 10 == 0, char_run).otherwise(
        _generate_identifier(code_words, seed)
    )

    text = text_or_empty()
    snippet_start = (
        hash_bucket(greatest(length(text) - _SNIPPET_LENGTH, lit(1)), "doc_id") + 1
    )
    snippets = docs.select(
        substr(text, snippet_start, lit(_SNIPPET_LENGTH)).alias("snippet")
    )
    corpus_words = regexp_extract_all(
        "snippet", lit(r"(?<=\s)[A-Za-z][a-z]*(?=[\s.,])"), 0
    )

    def label_samples(df: DataFrame, sample: Column, is_random: bool) -> DataFrame:
        return df.select(sample.alias("sample"), lit(is_random).alias("is_random"))

    corpus_sample = _generate_identifier(
        F.slice(corpus_words, 1, 6), xxhash64("snippet", lit(1))
    )
    return (
        label_samples(seeds_df, array_join(random_chars, ""), True)
        .union(label_samples(seeds_df, code_sample, False))
        .union(
            label_samples(
                sample_by_hash(snippets, samples_per_kind, "snippet"),
                corpus_sample,
                False,
            )
        )
    )


def _generate_identifier(words: Column, seed: Column) -> Column:
    """Join `words` in a naming style chosen by `seed`, occasionally adding a numeric suffix."""

    def apply_naming_style(lowercase_words: Column) -> Column:
        styles = [
            array_join(lowercase_words, separator) for separator in ("", "_", "-", "/")
        ]
        styles.append(
            array_join(transform(lowercase_words, lambda word: initcap(word)), "")
        )
        styles.append(upper(array_join(lowercase_words, "_")))
        number = hash_bucket(10**6, seed, lit("number")).cast("string")
        suffixes = [format_string(fmt, number) for fmt in ("%s", "_%s", "-%1$s-%1$s")]
        suffix = get(
            array(*suffixes), hash_bucket(4 * len(suffixes), seed, lit("ending"))
        )
        base_name = get(array(*styles), hash_bucket(len(styles), seed, lit("style")))
        return concat_ws("", base_name, suffix)

    return let(transform(words, lambda word: lower(word)), apply_naming_style)
