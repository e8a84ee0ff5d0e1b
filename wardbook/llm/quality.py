"""A quality classifier trained on graded ratings: ordinal regression on hashed text features.

There are three feature types. Word features are binary presence indicators, so a few words can
determine the score of a long text. Stem features group the inflected forms of a word and use a
saturating term frequency. Style features (casing, punctuation, consecutive repeated words and
repeated phrases) use their relative frequency in the text.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit
from xxhash import xxh32_intdigest

from wardbook.llm.frames import with_join_hint, sample_by_hash
from wardbook.llm.ordinal import SparseExamples, fit_on_counts
from wardbook.llm.tasks import BoundedCache, TextReader, map_texts
from wardbook.sources.scratch import pin_as_table

# Features are hashed into this many buckets, which bounds the size of a model.
NUM_HASH_BUCKETS = 1 << 24
_WORD_PATTERN = re.compile(r"[^\W_](?:.*[^\W_])?", re.DOTALL)
_REPEATED_WORD, _REPEATED_PHRASE = 1, 2
_PHRASE_WORDS, _STEM_LETTERS = 5, 4
# A stem feature saturates at `_STEM_VALUE` and reaches half of that at this relative frequency.
_STEM_VALUE, _DENSE_SHARE = 3.0, 0.01
# Smooth frequencies by adding this to the word count, since short texts give noisy estimates.
_PRIOR_WORDS = 10
# Value of a style feature shared by all words. Word features are 1, so the penalty favours styles.
_STYLE_FEATURE_VALUE = 8.0


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with ascending `grades`, `thresholds` between them and sparse bucket weights."""

    grades: tuple[float, ...] = ()
    thresholds: tuple[float, ...] = ()
    buckets: np.ndarray = field(default_factory=partial(np.zeros, 0, np.int32))
    weights: np.ndarray = field(default_factory=partial(np.zeros, 0))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_examples: int = 4000,
        sparsity: float = 0.03,
    ) -> QualityModel:
        """Train on `ratings(doc_id, grade)` for at most `max_examples` documents, sampled by hash.

        Ratings with nulls or no matching document are skipped, and the lowest rating per document
        is used. The L1 penalty is `sparsity` times the square root of the number of examples. With
        fewer than two distinct grades, no weights are fitted and all texts get the same score.
        """
        valid_ratings = ratings.dropna(subset=["grade"]).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        min_grades = valid_ratings.groupBy("doc_id").agg(
            F.min("grade").cast("double").alias("grade")
        )
        sampled = pin_as_table(sample_by_hash(min_grades, max_examples, "doc_id"))
        texts = docs.select("doc_id", "text").join(with_join_hint(sampled), "doc_id")
        texts = texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
        feature_schema = "buckets array<int>, values array<float>"
        table = map_texts(
            texts, _make_feature_reader, feature_schema, ["doc_id", "grade"]
        ).toArrow()
        table = table.sort_by("doc_id")

        grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
        if len(grades) < 2:
            return cls(tuple(grades.tolist()))
        features, values = (
            table[name].combine_chunks() for name in ("buckets", "values")
        )
        row_indices = features.value_parent_indices().to_numpy()
        entries = (list_array.flatten().to_numpy() for list_array in (features, values))
        examples = SparseExamples(row_indices, *entries, levels)
        penalty = sparsity * math.sqrt(len(levels))
        buckets, weights, thresholds = fit_on_counts(examples, penalty)
        return cls(tuple(grades.tolist()), tuple(thresholds.tolist()), buckets, weights)

    def tail_probability(self, score: Column, grade: float) -> Column:
        """Return the probability of `grade` or higher, or 1 for a model without ratings."""
        num_lower = sum(known_grade < grade for known_grade in self.grades)
        if num_lower in (0, len(self.grades)):
            return lit(float(num_lower == 0))
        return 1 / (1 + exp(self.thresholds[num_lower - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade, or null for a model without ratings."""
        lowest_grade = lit(min(self.grades, default=None)).cast("double")
        grade_pairs = zip(self.grades, self.grades[1:])
        increments = (
            (high - low) * self.tail_probability(score, high)
            for low, high in grade_pairs
        )
        return sum(increments, lowest_grade)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score`, `expected_grade`, `tail_probability` of `min_grade`, and `keep`.

    Texts are scored in a single pass without truncation. A null or empty text has no features,
    scores 0 and is never kept. Duplicate rows are graded independently, a null `doc_id` is
    preserved and other columns are ignored.
    """
    scored = _score_documents(docs, model, ["doc_id"])
    score = col("score")
    return scored.select(
        "doc_id",
        score,
        model.expected_grade(score).alias("expected_grade"),
        model.tail_probability(score, min_grade).alias("tail_probability"),
        _passes_quality_filter(model, min_grade, min_probability).alias("keep"),
    )


def select_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows `grade_documents` keeps, preserving all columns, without a shuffle."""
    other_columns = F.struct(
        lit(0), *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    scored = _score_documents(
        docs.select(other_columns.alias("others"), "text"), model, ["others", "text"]
    )
    filtered = scored.filter(_passes_quality_filter(model, min_grade, min_probability))
    return filtered.select(
        *(c if c == "text" else col(f"others.`{c}`") for c in docs.columns)
    )


def _passes_quality_filter(
    model: QualityModel, min_grade: float, min_probability: float
) -> Column:
    probability = model.tail_probability(col("score"), min_grade)
    return col("has_words") & (probability >= min_probability)


def _score_documents(
    docs: DataFrame, model: QualityModel, passthrough_cols: list[str]
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (np.append(model.buckets, NUM_HASH_BUCKETS), np.append(model.weights, 0))
    )

    def make_scorer() -> TextReader:
        extract_features, (buckets, weights) = (
            _make_feature_extractor(),
            broadcast_model.value,
        )

        def score_text(text: str) -> Iterator[tuple]:
            features, values = extract_features(text)
            indices = np.searchsorted(buckets, features)
            yield float(
                weights[indices] * (buckets[indices] == features) @ values
            ), len(features) > 0

        return score_text

    return map_texts(
        docs, make_scorer, "score double, has_words boolean", passthrough_cols
    )


def _make_feature_reader() -> TextReader:
    extract_features = _make_feature_extractor()
    return lambda text: [extract_features(text)]


def _make_feature_extractor() -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    hash_cache = BoundedCache(_hash_token_features)

    def extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
        token_hashes = np.frombuffer(
            b"".join(map(hash_cache.__getitem__, text.split())), np.int32
        )
        words, stems, styles = token_hashes.reshape(-1, 3).T
        if not len(words):
            return words, np.zeros(0, np.float32)
        ngrams = np.zeros(max(len(words) - _PHRASE_WORDS + 1, 0), np.int64)
        for offset in range(_PHRASE_WORDS):
            ngrams = ngrams * 0x100000001B3 + words[offset : offset + len(ngrams)]
        repeat_counts = [
            np.count_nonzero(np.diff(hashes) == 0)
            for hashes in (words, np.sort(ngrams))
        ]
        unique_words, _ = np.unique(words, return_counts=True)
        stems, stem_counts = np.unique(stems, return_counts=True)
        styles, style_counts = np.unique(styles, return_counts=True)
        saturated_tf = stem_counts / (stem_counts + 1 + _DENSE_SHARE * len(words))
        style_freqs = np.append(style_counts, repeat_counts) / (
            len(words) + _PRIOR_WORDS
        )
        buckets = [unique_words, stems, styles, [_REPEATED_WORD, _REPEATED_PHRASE]]
        values = [
            np.ones(len(unique_words)),
            _STEM_VALUE * saturated_tf,
            _STYLE_FEATURE_VALUE * style_freqs,
        ]
        return np.concatenate(buckets, dtype=np.int32), np.concatenate(
            values, dtype=np.float32
        )

    return extract_features


def _hash_token_features(token: str) -> bytes:
    """Return the packed hash buckets for a token's lowercase word, stem and style."""
    match = _WORD_PATTERN.search(token)
    word = match[0] if match else token
    case = (
        "a"
        if word.islower()
        else "Aa" if word.istitle() else "A" if word.isupper() else "0"
    )
    style = (
        f" {token[: match.start()]}{case}{token[match.end() :]}"
        if match
        else f" {token}"
    )
    names = (word.lower(), f"{word[:_STEM_LETTERS].lower()} ", style)
    return struct.pack(
        "=3i", *[xxh32_intdigest(name.encode()) % NUM_HASH_BUCKETS for name in names]
    )
