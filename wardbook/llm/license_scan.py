"""Paragraph-level licence notice detection using only native Spark expressions.

A sparse logistic regression on word n-grams assigns each paragraph a licence family or `unknown`,
with probabilities calibrated on held-out paragraphs. A prediction is confirmed if the paragraph
also contains most of the n-grams in one of that family's templates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    concat_ws,
    element_at,
    exists,
    exp,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from wardbook.llm.expressions import (
    let,
    nested_literal,
    lookup,
    exclusive_prefix_sums,
    text_or_empty,
)
from wardbook.llm.frames import sample_by_hash
from wardbook.llm.license_notices import (
    LICENSE_FAMILIES,
    UNKNOWN,
    LicenseFamily,
    generate_labelled_paragraphs,
)

# A line break ends a paragraph after a sentence, after a line too long to be wrapped text, and
# before a line without words.
_PARAGRAPH_END_PATTERN = (
    r"\n(?:(?<=[.!?]\r?\n)|(?<=[^\n]{100}\n)|(?=[^\p{L}\p{N}\n]*+\n))"
)
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# N-grams that contain only stop words and numbers are excluded from the features.
_STOP_WORDS = frozenset(
    """a an and are as at be but by can for from has have if in into is it its not of on or that the
    their this to was were with you dem der die und de les los""".split()
)
_HELD_OUT_EVERY, _STEPS = 5, 300


@dataclass(frozen=True)
class LicenseModel:
    """A fitted licence classifier.

    Attributes:
        classes: Class labels: `UNKNOWN` followed by the family names.
        bias, weights: Calibrated per-class intercepts and n-gram coefficients.
        templates: The n-grams of each template used to confirm a prediction, keyed by family.
    """

    classes: tuple[str, ...]
    bias: list[float]
    weights: Mapping[str, list[float]]
    templates: Mapping[str, list[list[str]]]

    @classmethod
    def standard(cls, spark: SparkSession) -> LicenseModel:
        """Fit the default model on the notices bundled with the library."""
        return cls.fit(_make_labelled_df(spark, list(generate_labelled_paragraphs())))

    @classmethod
    def fit(
        cls,
        paragraphs: DataFrame,
        families: Sequence[LicenseFamily] = LICENSE_FAMILIES,
        max_examples: int = 20_000,
        penalty: float = 0.1,
    ) -> LicenseModel:
        """Fit a model on up to `max_examples` `(paragraph, family)` rows, sampled by hash.

        The weights are fitted on 80% of the sample with the L1 `penalty`. The rest is held out to
        calibrate a temperature and an offset for the unknown class. Null labels and labels outside
        `families` are treated as unknown.
        """
        classes = (UNKNOWN, *(family.name for family in families))
        ngrams_col = _extract_ngrams(_tokenize(text_or_empty("paragraph")))
        sample_df = sample_by_hash(paragraphs, max_examples, "paragraph", "family")
        rows = sample_df.select(ngrams_col, "family").collect()
        examples = [
            [ngram for ngram in ngrams if _extract_content_words(ngram)]
            for ngrams, _ in rows
        ]
        labels = np.array(
            [classes.index(name) if name in classes else 0 for _, name in rows], int
        )
        vocabulary, weights, bias = _fit_softmax(
            examples, labels, len(classes), penalty
        )

        template_rows = [
            (text, family.name) for family in families for text in family.templates
        ]
        templates = {family.name: [] for family in families}
        templates_df = _make_labelled_df(paragraphs.sparkSession, template_rows).select(
            ngrams_col, "family"
        )
        for ngrams, name in templates_df.collect():
            templates[name].append(ngrams)
        nonzero_weights = {
            ngram: row.tolist()
            for ngram, row in zip(vocabulary, weights.round(2))
            if row.any()
        }
        return cls(classes, bias.round(2).tolist(), nonzero_weights, templates)

    def probabilities(self, ngrams: Column) -> Column:
        """Return the class probabilities for a paragraph's n-grams, in the order of `classes`."""
        ngram_weights = array_compact(
            transform(
                ngrams, lambda ngram: lookup(self.weights, "array<double>", ngram)
            )
        )
        logits = aggregate(
            ngram_weights,
            nested_literal(self.bias, "array<double>"),
            lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
        )
        odds = let(
            logits,
            lambda values: transform(values, lambda x: exp(x - array_max(values))),
        )
        return let(odds, _normalise_odds)

    def resemblance(self, ngrams: Column, family: Column) -> Column:
        """Return the highest fraction of any template of `family` that is contained in `ngrams`."""
        templates = try_element_at(
            nested_literal(self.templates, "map<string,array<array<string>>>"), family
        )
        return array_max(
            transform(
                templates,
                lambda template: F.size(array_intersect(template, ngrams))
                / F.size(template),
            )
        )

    def has_evidence(self, words: Column) -> Column:
        """Return whether `words` may contain a weighted n-gram. If not, the paragraph is unknown."""
        keywords = {
            max(_extract_content_words(ngram), key=len) for ngram in self.weights
        }
        return exists(words, lambda word: word.isin(sorted(keywords)))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_resemblance: float = 0.7,
) -> DataFrame:
    """Add `notices` and `licenses` columns to `docs` without a shuffle.

    `notices` has `(start, end, family, probability, resemblance, confirmed)` for each paragraph
    classified into a family, with zero-based code point offsets. `licenses` lists the distinct
    confirmed families in order of appearance. Both are empty for null or empty text. Long texts are
    not truncated, rows are processed independently regardless of id, ties go to the class listed
    first, and existing columns with either name are overwritten.
    """

    def classify_paragraph(paragraph: Column) -> Column:
        def build_notice(ngrams: Column, probabilities: Column) -> Column:
            best_index = array_position(probabilities, array_max(probabilities)).cast(
                "int"
            )
            family = element_at(
                nested_literal(model.classes, "array<string>"), best_index
            )
            return let(
                model.resemblance(ngrams, family),
                lambda resemblance: struct(
                    paragraph["start"].alias("start"),
                    (paragraph["start"] + length(paragraph["text"])).alias("end"),
                    family.alias("family"),
                    array_max(probabilities).alias("probability"),
                    resemblance.alias("resemblance"),
                    (resemblance >= min_resemblance).alias("confirmed"),
                ),
            )

        return let(
            _extract_ngrams(_tokenize(paragraph["text"])),
            lambda ngrams: let(
                model.probabilities(ngrams), lambda p: build_notice(ngrams, p)
            ),
        )

    paragraphs = let(
        split(text_or_empty(), _PARAGRAPH_END_PATTERN),
        lambda texts: zip_with(
            texts,
            exclusive_prefix_sums(transform(texts, lambda text: length(text) + 1)),
            lambda text, start: struct(text.alias("text"), start.alias("start")),
        ),
    )
    candidates = F.filter(
        paragraphs, lambda paragraph: model.has_evidence(_tokenize(paragraph["text"]))
    )
    notices = F.filter(
        transform(candidates, classify_paragraph),
        lambda notice: (notice["family"] != UNKNOWN)
        & (notice["probability"] >= min_probability),
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return docs.withColumn("notices", notices).withColumn(
        "licenses", array_distinct(confirmed["family"])
    )


def _tokenize(text: Column) -> Column:
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalised, lit(_WORD_PATTERN), 0)


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams."""

    def add_bigrams(unigrams: Column) -> Column:
        next_words = F.slice(unigrams, 2, F.size(unigrams))
        bigrams = transform(
            next_words, lambda word, i: concat_ws(" ", get(unigrams, i), word)
        )
        return array_union(unigrams, bigrams)

    return let(words, add_bigrams)


def _normalise_odds(odds: Column) -> Column:
    odds_sum = aggregate(odds, lit(0.0), lambda acc, x: acc + x)
    return let(odds_sum, lambda total: transform(odds, lambda x: x / total))


def _extract_content_words(ngram: str) -> list[str]:
    return [
        word for word in ngram.split() if word not in _STOP_WORDS and not word.isdigit()
    ]


def _make_labelled_df(
    spark: SparkSession, examples: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = [
        {"paragraph": paragraph, "family": family} for paragraph, family in examples
    ]
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(rows, "array<struct<paragraph:string,family:string>>"))
    )


def _fit_softmax(
    examples: list[list[str]], labels: np.ndarray, num_classes: int, penalty: float
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Fit with proximal AdaGrad and return the vocabulary, calibrated weights and bias."""
    vocabulary, col_indices = np.unique(
        [ngram for ngrams in examples for ngram in ngrams], return_inverse=True
    )
    row_indices = np.repeat(
        np.arange(len(examples)), [len(ngrams) for ngrams in examples]
    )
    held_out = np.arange(len(examples)) % _HELD_OUT_EVERY == _HELD_OUT_EVERY - 1
    one_hot_labels = np.eye(num_classes)[labels].T

    def scatter_add(
        values: np.ndarray, src: np.ndarray, dst: np.ndarray, size: int
    ) -> np.ndarray:
        return np.array(
            [np.bincount(dst, class_values[src], size) for class_values in values],
            float,
        )

    def log_softmax(logits: np.ndarray) -> np.ndarray:
        shifted = logits - logits.max(axis=0)
        return shifted - np.log(np.exp(shifted).sum(axis=0))

    weights = np.zeros((num_classes, len(vocabulary)))
    squared_grad_sum = np.ones_like(weights)
    # Only the unknown class has a bias, so predicting a family requires evidence from the n-grams.
    unknown_mask = np.eye(num_classes)[:, :1]
    unknown_bias = np.log(num_classes) + 2
    for _ in range(_STEPS):
        logits = (
            scatter_add(weights, col_indices, row_indices, len(labels))
            + unknown_bias * unknown_mask
        )
        errors = (np.exp(log_softmax(logits)) - one_hot_labels) * ~held_out
        gradient = scatter_add(errors, row_indices, col_indices, len(vocabulary))
        squared_grad_sum += gradient**2
        learning_rates = 2 / np.sqrt(squared_grad_sum)
        updated = weights - learning_rates * gradient
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - learning_rates * penalty, 0
        )

    # Smooth the targets as in Platt scaling; otherwise separable data favours an unbounded scale.
    held_out_logits = scatter_add(weights, col_indices, row_indices, len(labels))[
        :, held_out
    ]
    targets = one_hot_labels[:, held_out] + 1 / (num_classes * (held_out.sum() + 2))
    scale, offset = min(
        product(
            np.geomspace(0.25, 4, 25),
            np.linspace(np.log(num_classes), 3 * unknown_bias, 25),
        ),
        key=lambda params: -(
            targets
            * log_softmax(params[0] * held_out_logits + params[1] * unknown_mask)
        ).sum(),
    )
    return vocabulary.tolist(), scale * weights.T, offset * unknown_mask[:, 0]
