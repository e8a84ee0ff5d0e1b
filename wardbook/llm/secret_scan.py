"""Secret detection and redaction using only native Spark expressions.

Three regex rules match common secret formats. Other secrets are detected by two first-order
character Markov models, one for random strings and one for ordinary identifiers: a long token is
flagged if its log-likelihood ratio favours the random model.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    col,
    concat,
    exists,
    explode,
    get,
    instr,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wardbook.llm.expressions import (
    extract_spans,
    let,
    nested_literal,
    exclusive_prefix_sums,
    text_or_empty,
)

ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_MARK, _NOT_THE_MARK = "\x01", "\x02"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule: group 1 is the prefix, and group 2 is the secret if it meets `min_length`."""

    kind: str
    pattern: str
    min_length: int


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretRule("access", "()(AKIA[A-Z0-9]+)", 20),
    SecretRule("hex", "()([0-9a-f]{24,})", 24),
)
RANDOM_KIND = "random"


@dataclass(frozen=True)
class RandomnessModel:
    """Classifier that distinguishes random strings from identifiers.

    Attributes:
        log_ratios: log P(b | a, random) - log P(b | a, ordinary), row-major over `ALPHABET`.
        min_length: Minimum length of a token to be scored.
        min_ratio: Minimum mean log-likelihood ratio, in nats, to flag a token as a secret.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 20
    min_ratio: float = 0.5

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.05) -> RandomnessModel:
        """Fit the model from the character transition counts of all `(sample, is_random)` rows.

        Each distribution is mixed with a uniform one of weight `smoothing`, so that no single
        transition dominates. Rows with nulls are skipped. With no samples, no token is flagged.
        """
        sample = regexp_replace("sample", _TOKEN_CHAR_PATTERN.replace("[", "[^"), "")
        transitions = samples.dropna(subset=["sample", "is_random"]).select(
            col("is_random").cast("int"),
            explode(_bigram_indices(sample)).alias("transition"),
        )
        size = len(ALPHABET)
        counts = np.full((2, size * size), 0.1)
        for label, transition, count in (
            transitions.groupBy("is_random", "transition").count().collect()
        ):
            counts[label, transition] += count
        counts = counts.reshape(2, size, size)
        probabilities = counts / counts.sum(axis=2, keepdims=True)
        log_p_ordinary, log_p_random = np.log(
            (1 - smoothing) * probabilities + smoothing / size
        )
        return cls(tuple((log_p_random - log_p_ordinary).round(2).ravel().tolist()))

    def log_ratio(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition of a token over `ALPHABET`."""
        ratio_table = nested_literal(self.log_ratios, "array<double>")
        total_log_ratio = aggregate(
            _bigram_indices(token),
            lit(0.0),
            lambda acc, bigram: acc + get(ratio_table, bigram),
        )
        return try_divide(total_log_ratio, length(token) - 1)


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Add a `secrets` array of `(start, end, kind)` spans to `docs`, without a shuffle.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start and then by kind in
    `RULES` order, with `random` last. Matches of one rule never overlap, but matches of different
    rules may. A random token is omitted if a rule's secret starts with it. Null and empty texts
    have no secrets, long texts are not truncated, and rows are scanned independently regardless of
    id. An existing `secrets` column is replaced.

    By default a span covers only the secret. With `whole_matches` it covers the full regex match,
    so an assignment starts at its key, such as `token`.
    """
    return docs.withColumn(
        "secrets", _find_secrets(text_or_empty(), model, whole_matches)
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous run of secrets in `text` with `mask`; keep nulls and other data."""
    text = col("text")

    def redact(secrets: Column) -> Column:
        # With starts and ends sorted separately, retain the text between each end and the next start.
        ends = array_prepend(array_sort(secrets["end"]), lit(0).cast("long"))
        starts = array_append(secrets["start"], length(text).cast("long"))
        gaps = zip_with(
            ends, starts, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )
        retained_spans = F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == F.size(secrets)),
        )
        masked = array_join(extract_spans(text, retained_spans), mask)
        return when(F.size(secrets) > 0, masked).otherwise(text)

    return docs.withColumn("text", let(_find_secrets(text_or_empty(), model), redact))


def _find_secrets(
    text: Column, model: RandomnessModel, whole_matches: bool = False
) -> Column:
    random_rule = SecretRule(
        RANDOM_KIND,
        f"()({_TOKEN_CHAR_PATTERN}{{{model.min_length},}})",
        model.min_length,
    )
    kinds = lit([rule.kind for rule in (*RULES, random_rule)])
    random_matches = F.filter(
        _find_rule_matches(text, random_rule, len(RULES)),
        lambda span: model.log_ratio(span["value"]) >= model.min_ratio,
    )
    matches = concat(
        *(_find_rule_matches(text, rule, rank) for rank, rule in enumerate(RULES)),
        random_matches,
    )

    def finalise_spans(spans: Column) -> Column:
        def should_report(span: Column, i: Column) -> Column:
            lookback = least(i, lit(len(RULES)))
            is_covered = exists(
                F.slice(spans, i - lookback + 1, lookback),
                lambda other: (other["start"] == span["start"])
                & (other["end"] >= span["end"]),
            )
            return (span["rank"] < len(RULES)) | ~is_covered

        def include_prefix(span: Column) -> Column:
            return span.withField("start", span["start"] - span["lead"])

        deduplicated = F.filter(spans, should_report)
        return transform(
            (
                sort_array(transform(deduplicated, include_prefix))
                if whole_matches
                else deduplicated
            ),
            lambda span: struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                get(kinds, span["rank"]).alias("kind"),
            ),
        )

    return let(sort_array(matches), finalise_spans)


def _find_rule_matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return a rule's matches as `(start, rank, end, value, lead)`; `lead` is the prefix length.

    Delimiting both capture groups lets one split separate them, with every third part a secret.
    """
    sanitised = replace(text, lit(_MARK), lit(_NOT_THE_MARK))
    delimited = regexp_replace(sanitised, rule.pattern, f"{_MARK}$1{_MARK}$2{_MARK}")

    def build_spans(parts: Column) -> Column:
        spans = transform(
            exclusive_prefix_sums(transform(parts, lambda part: length(part))),
            lambda start, i: struct(
                start.alias("start"),
                lit(rank).alias("rank"),
                (start + length(get(parts, i))).alias("end"),
                get(parts, i).alias("value"),
                length(get(parts, i - 1)).alias("lead"),
            ),
        )
        return F.filter(
            spans,
            lambda span, i: (i % 3 == 2)
            & (span["end"] - span["start"] >= rule.min_length),
        )

    matches = let(split(delimited, _MARK), build_spans)
    return when(text.rlike(rule.pattern), matches).otherwise(array())


def _bigram_indices(token: Column) -> Column:
    """Map each character bigram of a token to its index in the log-ratio table."""
    return let(
        transform(split(token, ""), lambda char: instr(lit(ALPHABET), char) - 1),
        lambda codes: transform(
            F.slice(codes, 2, F.size(codes)),
            lambda code, i: get(codes, i) * len(ALPHABET) + code,
        ),
    )
