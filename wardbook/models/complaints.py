"""Extract recurring complaints from free-text notes without a medical vocabulary.

Doctors introduce a complaint in many ways ("comes in with", "mentions", "is bothered by") but word
the complaint itself consistently. A complaint is therefore a frequent n-gram with varied left
contexts, whereas a fragment or boilerplate phrase always follows the same word or none. This is
the accessor variety criterion of Feng, Chen, Deng and Zheng (Computational Linguistics, 2004).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_size,
    bool_or,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    when,
    zeroifnull,
)

from wardbook.functions.dates import format_month, month_start
from wardbook.functions.documents import BODY, is_string, json_as, json_value
from wardbook.operators.joins import aggregate_per_key, with_match
from wardbook.schema import NOTES
from wardbook.sources.database import Database
from wardbook.sources.scratch import materialise

# Maximum n-gram length in the first pass. Each subsequent pass doubles it.
_FIRST_PASS_WORDS = 8
_MIN_LEFT_CONTEXTS = 3
_MAX_LEFT_CONTEXT_SHARE = 0.8
_MIN_SHARE_COMPLETE = 0.2
_MIN_MENTIONS = 4

# Placeholder label for notes that match no known complaint.
NO_COMPLAINT = "(none found)"


def note_topics(db: Database, min_support: float = 0.002) -> DataFrame:
    """Return each complaint's monthly note count and share, its overall share, and the lift.

    A phrase is frequent if it occurs in at least a `min_support` fraction of all clauses. Notes
    without a complaint are counted under `NO_COMPLAINT`.
    """
    texts = materialise(_count_subjective_texts(db))
    complaints = discover_complaints(texts, min_support)
    # Match longer phrases first so that they take precedence over their substrings.
    pattern = "|".join(sorted(complaints, key=len, reverse=True)) or "(?!)"
    matches = regexp_extract_all("text", lit(f"(?<![^ .])(?:{pattern})(?![^ .])"), 0)
    # Append a null entry to every note so that the same aggregation also yields monthly totals.
    labels = when(size("found") > 0, col("found")).otherwise(lit([NO_COMPLAINT]))
    entries = array_append(labels, lit(None).cast("string"))
    counts = (
        texts.withColumn("found", array_distinct(matches))
        .select("month", "notes", explode(entries).alias("complaint"))
        .groupBy("month", "complaint")
        .agg(F.sum("notes").alias("notes"))
        .withColumn("notes_in_month", F.max("notes").over(Window.partitionBy("month")))
    )
    share = col("notes") / col("notes_in_month")
    mentions = F.sum("notes").over(Window.partitionBy("complaint"))
    return (
        counts.filter(isnotnull("complaint"))
        .withColumn("overall_share", mentions / texts.agg(F.sum("notes")).scalar())
        .select(
            "complaint",
            format_month("month").alias("month"),
            "notes",
            "notes_in_month",
            share.alias("share"),
            "overall_share",
            (share / col("overall_share")).alias("lift"),
        )
    )


def _count_subjective_texts(db: Database) -> DataFrame:
    """Count notes by month and full subjective text, lowercased with "." between clauses."""
    text = lower(json_as(BODY, "subjective", "string"))
    text = regexp_replace(text, r"[,;:!?()\n]|\.(?![0-9])", " . ")
    text = regexp_replace(text, r"[^\p{L}\p{M}\p{N}'.]+", " ")
    return (
        db.documents(NOTES.name)
        .filter(is_string(json_value(BODY, "subjective")))
        .groupBy(month_start("visit_date").alias("month"), text.alias("text"))
        .agg(count("*").alias("notes"))
    )


def discover_complaints(texts: DataFrame, min_support: float) -> list[str]:
    """Return frequent phrases with varied left contexts, regardless of length or position.

    A phrase is extended from each word for as long as it stays frequent. Each word thus starts at
    most one complete phrase, which bounds the result size by mean words per clause / `min_support`.
    """
    distinct_clauses = array_distinct(split("text", r" \. "))
    clauses = materialise(
        texts.select(explode(distinct_clauses).alias("clause"), "notes")
        .groupBy(regexp_extract_all("clause", lit(r"[^ .]+"), 0).alias("words"))
        .agg(F.sum("notes").alias("uses"))
        .filter(array_size("words") > 0)
    )
    total_clauses = clauses.agg(zeroifnull(F.sum("uses"))).first()[0]
    min_count = max(_MIN_MENTIONS, math.ceil(min_support * total_clauses))
    complaints, prefix_len, prefixes = [], 0, None
    while prefixes is None or not prefixes.isEmpty():
        max_len = max(_FIRST_PASS_WORDS, 2 * prefix_len)
        spans = _starts(clauses, max_len)
        if prefixes is not None:
            spans = spans.join(
                prefixes, _phrase(lit(prefix_len)) == col("phrase"), "left_semi"
            )
        candidates = materialise(
            _find_candidate_phrases(spans, prefix_len + 1, max_len, min_count)
        )
        complete_phrases = candidates.filter(
            (
                col("complete")
                >= greatest(lit(min_count), _MIN_SHARE_COMPLETE * col("uses"))
            )
            & (col("complete_after") >= _MIN_LEFT_CONTEXTS)
            & (col("commonest") <= _MAX_LEFT_CONTEXT_SHARE * col("complete"))
        )
        complaints += [
            row.phrase for row in complete_phrases.select("phrase").collect()
        ]
        prefixes = candidates.filter(f"length = {max_len} and grows").select("phrase")
        prefix_len = max_len
    return sorted(complaints)


def _starts(clauses: DataFrame, max_len: int) -> DataFrame:
    """Return up to `max_len` + 1 `words` from each position, with the preceding word as `lead_in`.

    Numbers in `lead_in` are normalised to 0. Otherwise a unit such as "times a day" would appear
    to have varied left contexts.
    """
    position = col("at")
    return clauses.select("*", posexplode("words").alias("at", "word")).select(
        "uses",
        regexp_replace(get("words", position - 1), "[0-9]+", "0").alias("lead_in"),
        F.slice("words", position + 1, max_len + 1).alias("words"),
    )


def _phrase(length: Column) -> Column:
    return array_join(F.slice("words", 1, length), " ")


def _find_candidate_phrases(
    spans: DataFrame, min_len: int, max_len: int, min_count: int
) -> DataFrame:
    """Return frequent n-grams of `min_len` to `max_len` words that have varied left contexts.

    An occurrence is `complete` if it ends its clause, or if it has several words and extending it
    would make it infrequent. `complete_after` counts the left contexts with complete occurrences,
    and `commonest` is the highest number of complete occurrences for any one context.
    """
    length = col("length")
    lengths = sequence(lit(min_len), least(array_size("words"), lit(max_len)))
    ngrams = materialise(
        spans.filter(array_size("words") >= min_len)
        .withColumn("length", explode(lengths))
        .withColumns({"phrase": _phrase(length), "next": get("words", length)})
        .groupBy("phrase", "length", "lead_in", "next")
        .agg(F.sum("uses").alias("uses"))
    )
    extensions = aggregate_per_key(
        ngrams, ["phrase", "next"], F.sum("uses").alias("uses")
    )
    ngrams = with_match(
        ngrams, "grows", extensions.filter(col("uses") >= min_count).drop("uses")
    )
    is_complete = isnull("next") | (~col("grows") & (length > 1))
    agg_exprs = (F.sum("uses").alias("uses"), bool_or("grows").alias("grows"))
    return (
        ngrams.groupBy("phrase", "length", "lead_in")
        .agg(*agg_exprs, F.sum(when(is_complete, col("uses"))).alias("complete"))
        .groupBy("phrase", "length")
        .agg(
            *agg_exprs,
            F.sum("complete").alias("complete"),
            F.max("complete").alias("commonest"),
            count("complete").alias("complete_after"),
            count("*").alias("lead_ins"),
        )
        .filter((col("uses") >= min_count) & (col("lead_ins") >= _MIN_LEFT_CONTEXTS))
    )
