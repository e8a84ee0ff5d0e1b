"""Top-down forecast of weekly demand per department.

A single department's weekly counts are too noisy to estimate seasonality. Total demand is therefore
forecast first, from its recent level and the same weeks in previous years, and then allocated by
each department's exponentially weighted share. The forecast is the Poisson median for that expected
demand, because the median minimises absolute error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from wardbook.sources.database import Database
from wardbook.sources.scratch import materialise

_WEEKS_PER_YEAR = 52
_LEVEL_WEEKS = 8
# Half-width, in weeks, of the centred moving average used to estimate seasonality.
_SEASON_SMOOTHING = 2
# Pseudocount added to both terms of the seasonal ratio, shrinking it towards 1 on sparse data.
_SEASON_PRIOR = 10
_SHARE_HALF_LIFE_WEEKS = 26


def forecast_department_demand(
    db: Database, first_monday: dt.date, weeks: int = 8
) -> DataFrame:
    """Return each department's `forecast` and `actual` for `weeks` weeks from `first_monday`.

    The forecast uses only appointments dated before `first_monday`.
    """
    # Week 0 is the first forecast week; historical weeks have negative offsets.
    week_offset = floor(datediff("appointment_date", lit(first_monday)) / 7).cast("int")
    demand = materialise(
        db["appointments"]
        .filter(col("appointment_date") < first_monday + dt.timedelta(weeks=weeks))
        .join(db["doctors"], "doctor_id")
        .groupBy("department_id", week_offset.alias("week"))
        .agg(count("*").alias("actual"))
    )
    history = demand.filter(col("week") < 0)
    totals = dict(sorted(history.groupBy("week").agg(F.sum("actual")).collect()))

    weighted_total = sum(
        n * 2 ** (week / _SHARE_HALF_LIFE_WEEKS) for week, n in totals.items()
    )
    weighted_demand = F.sum(
        col("actual") * F.pow(2.0, col("week") / _SHARE_HALF_LIFE_WEEKS)
    )
    share = try_divide(weighted_demand, lit(weighted_total)).alias("share")
    forecasts = array(
        *(lit(_forecast_total(totals, horizon)) for horizon in range(weeks))
    )
    return (
        db["departments"]
        .join(history.groupBy("department_id").agg(share), "department_id", "left")
        .select("department_id", "share", posexplode(forecasts).alias("week", "total"))
        .join(demand, ["department_id", "week"], "left")
        .select(
            "department_id",
            date_add(lit(first_monday), col("week") * 7).alias("week_start"),
            zeroifnull("actual").alias("actual"),
            _poisson_median(zeroifnull("share") * col("total")).alias("forecast"),
        )
    )


def _poisson_median(mean: Column) -> Column:
    """Return the Poisson median using Choi's approximation (Proceedings of the AMS, 1994)."""
    return greatest(floor(mean + 1 / 3 - try_divide(lit(0.02), mean)), lit(0.0))


def _forecast_total(totals: Mapping[int, int], horizon: int) -> float:
    """Forecast total demand as the recent level times a seasonal ratio from previous years."""

    def window_mean(start: int, size: int) -> float:
        return fmean(totals.get(week, 0) for week in range(start, start + size))

    baseline = seasonal = _SEASON_PRIOR
    for origin in range(
        -_WEEKS_PER_YEAR, min(totals, default=0) + _LEVEL_WEEKS, -_WEEKS_PER_YEAR
    ):
        if origin + horizon + _SEASON_SMOOTHING < 0:
            baseline += window_mean(origin - _LEVEL_WEEKS, _LEVEL_WEEKS)
            seasonal += window_mean(
                origin + horizon - _SEASON_SMOOTHING, 2 * _SEASON_SMOOTHING + 1
            )
    return window_mean(-_LEVEL_WEEKS, _LEVEL_WEEKS) * seasonal / baseline
