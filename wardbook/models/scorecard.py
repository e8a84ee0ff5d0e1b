"""Logistic regression on hashed binary features, stored as a table of weights per bucket."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardbook.functions.text import folded
from wardbook.operators.layout import repartition_deterministically
from wardbook.sources.scratch import materialise

FEATURES = "traits"

# Feature hashing bounds the size of a scorecard without dropping rare features.
_NUM_HASH_BUCKETS = 1 << 20
_INTERCEPT_BUCKET = -1


def categorical_feature(name: str, value: Column) -> Column:
    """Encode a value as the feature `name=value`, treating null as its own category."""
    return concat(lit(f"{name}="), coalesce(value.cast("string"), lit("?")))


def ordinal_features(name: str, level: Column, max_level: int) -> Column:
    """Thermometer-encode `level` as `name>=0` to `name>=level`, so nearby levels share weights."""
    thresholds = split(lit(" ".join(f"{name}>={i}" for i in range(max_level + 1))), " ")
    num_active = greatest(floor(least(level, lit(max_level))) + 1, lit(1)).cast("int")
    return F.slice(thresholds, 1, when(level.isNull(), 0).otherwise(num_active))


def word_features(text: Column) -> Column:
    """Tokenise the full text into distinct words, ignoring case and accents."""
    words = regexp_extract_all(folded(text), lit(r"\p{L}+"), 0)
    return coalesce(array_distinct(words), array())


def fit_scorecard(examples: DataFrame, prior_spread: float) -> DataFrame:
    """Fit a `weight` per `bucket` on examples with distinct `traits` and a `label` of 0 or 1.

    `prior_spread` is the prior standard deviation of the weights, used unless the estimate from the
    data is larger. Smaller values shrink the weights more strongly towards zero, especially for
    rare features. Identical examples are aggregated into one weighted row.
    """
    buckets = (
        array_sort(transform(FEATURES, _hash_bucket))
        .cast("array<string>")
        .alias("buckets")
    )
    weighted_df = materialise(
        examples.groupBy(buckets, "label").agg(count("*").alias("cases"))
    )
    sums = (
        zeroifnull(expr(f"sum({n})"))
        for n in ("cases", "cases * label", "size(buckets)")
    )
    total, positives, feature_count = weighted_df.agg(*sums).first()
    weights = {_INTERCEPT_BUCKET: math.log((positives + 1) / (total - positives + 1))}
    if feature_count and 0 < positives < total:
        train_df = materialise(
            repartition_deterministically(weighted_df, "buckets", "label")
        )
        vectorizer = CountVectorizer(
            inputCol="buckets", outputCol="features", vocabSize=_NUM_HASH_BUCKETS
        )
        vectorizer = vectorizer.fit(train_df)
        variance = _estimate_effect_variance(
            train_df, positives / total, prior_spread**2
        )
        model = LogisticRegression(
            weightCol="cases", regParam=1 / (variance * total), standardization=False
        ).fit(vectorizer.transform(train_df))
        weights = dict(
            zip(map(int, vectorizer.vocabulary), model.coefficients.toArray())
        )
        weights[_INTERCEPT_BUCKET] = model.intercept
    table = pa.table(
        {"bucket": list(weights), "weight": [float(w) for w in weights.values()]}
    )
    # Cast weights to decimal to remove floating-point noise and make sums order-independent.
    scorecard = examples.sparkSession.createDataFrame(table)
    return scorecard.withColumn("weight", col("weight").cast("decimal(12,5)")).coalesce(
        1
    )


def _estimate_effect_variance(
    df: DataFrame, base_rate: float, prior_var: float
) -> float:
    """Estimate the variance of feature log-odds beyond sampling noise (method of moments)."""
    counts = (
        df.select(explode("buckets").alias("bucket"), "label", "cases")
        .groupBy("bucket")
        .agg(
            F.sum("cases").alias("cases"), expr("sum(cases * label)").alias("positive")
        )
    )
    fisher_info = col("cases") * base_rate * (1 - base_rate)
    excess = (
        (col("positive") - col("cases") * base_rate) ** 2 - fisher_info
    ) / fisher_info**2
    weight = (1 / fisher_info + prior_var) ** -2
    return max(
        prior_var,
        round(counts.agg(F.sum(weight * excess) / F.sum(weight)).first()[0], 2),
    )


def score(examples: DataFrame, scorecard: DataFrame, name: str) -> DataFrame:
    """Replace `traits` with the probability `name`; the other columns must form a unique key."""
    key_cols = [column for column in examples.columns if column != FEATURES]
    buckets = array_append(
        transform(FEATURES, _hash_bucket), lit(_INTERCEPT_BUCKET).cast("long")
    )
    log_odds = F.sum("weight").cast("double")
    return (
        examples.select(*key_cols, explode(buckets).alias("bucket"))
        .join(broadcast(scorecard), "bucket")
        .groupBy(key_cols)
        .agg((1 / (1 + exp(-log_odds))).alias(name))
    )


def _hash_bucket(name: Column) -> Column:
    return pmod(xxhash64(name), _NUM_HASH_BUCKETS)
