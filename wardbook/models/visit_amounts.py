"""Estimate visit cost as a baseline amount scaled by reason and specialization effects.

Effects are fitted by median polish on log amounts, which is robust to outliers. Amounts are first
grouped into bins half a percent wide, so the medians are exact and cheap to compute at any scale.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnull,
    lit,
    log1p,
    zeroifnull,
)

from wardbook import rules
from wardbook.functions.text import loose
from wardbook.models.saving import save_model
from wardbook.sources.database import Database
from wardbook.sources.scratch import materialise
from wardbook.sources.snapshots import Snapshot

_STEPS_PER_LOG_UNIT = 200
# `overall` is the intercept (a single level). `reason` is refitted after `specialization`.
_BACKFIT_ORDER = ("overall", "reason", "specialization", "reason")
# Pseudocount of zero-effect bills added to each level to shrink its effect towards zero.
_PRIOR_BILLS = 0.5


def _visits(db: Database) -> DataFrame:
    levels = {
        name: coalesce(loose(name), lit("")) for name in ("reason", "specialization")
    }
    return (
        rules.filter_completed(db["appointments"])
        .join(
            db["billing"].select("appointment_id", "amount_eur"),
            "appointment_id",
            "left",
        )
        .join(db["doctors"].select("doctor_id", "specialization"), "doctor_id", "left")
        .withColumns({"overall": lit(""), **levels})
    )


def _with_fitted(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    """Add `fitted`, the sum of the effects in log-scale bins; unseen levels contribute zero."""
    df = df.withColumn("fitted", lit(0))
    for factor, effect_df in effects.items():
        if factor == "overall":
            df = df.withColumn("effect", effect_df.select("effect").scalar())
        else:
            df = df.join(effect_df, factor, "left")
        df = df.withColumn("fitted", col("fitted") + zeroifnull("effect")).drop(
            "effect"
        )
    return df


def _median_residuals(bin_counts: DataFrame, factor: str) -> DataFrame:
    residual = (col("step") - col("fitted")).alias("residual")
    histogram = bin_counts.groupBy(factor, residual).agg(F.sum("bills").alias("bills"))
    window = Window.partitionBy(factor)
    total = F.sum("bills").over(window)
    cumulative = F.sum("bills").over(window.orderBy("residual"))
    shrunk_residual = F.round(col("residual") * total / (total + _PRIOR_BILLS)).cast(
        "int"
    )
    return (
        histogram.withColumns(
            {"in_upper_half": 2 * cumulative >= total, "shrunk": shrunk_residual}
        )
        .filter("in_upper_half")
        .groupBy(factor)
        .agg(F.min("shrunk").alias("effect"))
    )


def fit_amount_model(db: Database, cutoff: dt.date, model_dir: str) -> Snapshot:
    """Train on billed visits before `cutoff` and save one table of effects per factor."""
    amount_bin = (
        F.round(log1p("amount_eur") * _STEPS_PER_LOG_UNIT).cast("int").alias("step")
    )
    bin_counts = materialise(
        _visits(db)
        .filter((col("appointment_date") < cutoff) & (col("amount_eur") >= 0))
        .groupBy(*dict.fromkeys(_BACKFIT_ORDER), amount_bin)
        .agg(count("*").alias("bills"))
    )
    effects: dict[str, DataFrame] = {}
    for factor in _BACKFIT_ORDER:
        effects.pop(factor, None)
        effects[factor] = materialise(
            _median_residuals(_with_fitted(bin_counts, effects), factor)
        )
    return save_model(db.spark, model_dir, **effects)


def estimate_visit_amounts(db: Database, model: Snapshot, since: dt.date) -> DataFrame:
    """Return estimated and actual amounts for unbilled visits and visits on or after `since`."""
    visits = _visits(db).filter(
        isnull("amount_eur") | (col("appointment_date") >= since)
    )
    estimate = expm1(greatest("fitted", lit(0)) / _STEPS_PER_LOG_UNIT)
    return _with_fitted(
        visits, {factor: model.read(factor) for factor in _BACKFIT_ORDER}
    ).select(
        "appointment_id", "amount_eur", F.round(estimate, 2).alias("estimated_eur")
    )
