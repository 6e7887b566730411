"""Forecasts of monthly demand with its seasons, measured against the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.plans.skills import complete_months, skill_series
from hirelens.warehouse import Warehouse

YEAR = 12
# Weight of a new month in the level, and in the trend and the season.
LEVEL, TREND, SEASON = 0.3, 0.1, 0.1
# Complete months needed: two years to start from, and one to test on.
LEAST_MONTHS = 36
LINE_MONTHS = 24


def mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size(values)


def seasonal_forecast(months: Column) -> Column:
    """The twelve months after a series of two years or more, by additive exponential smoothing.

    The state holds the level, the monthly trend and the seasons of the last twelve months, oldest first.
    """
    level = mean(F.slice(months, 1, YEAR))
    start = F.struct(level.alias("level"), ((mean(F.slice(months, YEAR + 1, YEAR)) - level) / YEAR).alias("trend"),
                     F.transform(F.slice(months, 1, YEAR), lambda y: y - level).alias("seasons"))

    def step(state: Column, y: Column) -> Column:
        season = state["seasons"][0]
        level = LEVEL * (y - season) + (1 - LEVEL) * (state["level"] + state["trend"])
        trend = TREND * (level - state["level"]) + (1 - TREND) * state["trend"]
        newest = SEASON * (y - level) + (1 - SEASON) * season
        return F.struct(level.alias("level"), trend.alias("trend"),
                        F.concat(F.slice(state["seasons"], 2, YEAR - 1), F.array(newest)).alias("seasons"))

    def ahead(state: Column) -> Column:
        return F.transform(state["seasons"], lambda s, h: F.greatest(F.lit(0.0), state["level"] + (h + 1) * state["trend"] + s))

    return F.aggregate(F.slice(months, YEAR + 1, F.size(months)), start, step, ahead)


def line_forecast(months: Column) -> Column:
    """The twelve months after a series, on the least-squares line through all of it."""
    n = F.size(months)
    middle = (n - 1) / 2
    spread = n * (n * n - 1) / 12
    rise = F.aggregate(F.transform(months, lambda y, x: y * (x - middle)), F.lit(0.0), lambda total, v: total + v) / spread
    return F.transform(F.sequence(F.lit(0), F.lit(YEAR - 1)),
                       lambda h: F.greatest(F.lit(0.0), mean(months) + rise * (n + h - middle)))


def absolute_error(actual: Column, forecast: Column) -> Column:
    return mean(F.zip_with(actual, forecast, lambda a, f: F.abs(a - f)))


def seasonal_skill_forecast(wh: Warehouse) -> DataFrame:
    """Each skill's postings in the next twelve months, beside the error of last year's forecasts.

    Both errors are mean absolute ones over the last twelve complete months: ``error`` of this
    forecast, ``line_error`` of a straight line through the two years before them.
    """
    counts, _ = skill_series(wh, "month")
    per_skill = counts.groupBy("skill_id").agg(F.map_from_entries(F.collect_list(F.struct("_idx", "postings"))).alias("_held"))
    span = complete_months(wh).filter(F.col("_hi") - F.col("_first") + 1 >= LEAST_MONTHS)
    months = F.transform(F.sequence("_first", "_hi"), lambda i: F.coalesce(F.try_element_at("_held", i), F.lit(0)).cast("double"))
    # One row, so this pairs each skill with the span.
    series = (wh["dim_skill"].join(per_skill, "skill_id", "left").join(F.broadcast(span), F.lit(True)).select("skill_name", "_hi", months.alias("y")))
    known = F.slice("y", 1, F.size("y") - YEAR)
    last = F.slice("y", -YEAR, YEAR)
    line = line_forecast(F.slice(known, -LINE_MONTHS, LINE_MONTHS))
    # Rated before the twelve months become rows, so each skill is rated once.
    rated = series.select("skill_name", "_hi", seasonal_forecast(F.col("y")).alias("next"),
                          F.round(absolute_error(last, seasonal_forecast(known)), 6).alias("error"),
                          F.round(absolute_error(last, line), 6).alias("line_error"))
    rated = rated.select("skill_name", "_hi", F.posexplode("next").alias("h", "forecast"), "error", "line_error")
    month = F.col("_hi") + 1 + F.col("h")
    return rated.select("skill_name", F.floor(month / YEAR).cast("int").alias("year"), (month % YEAR + 1).cast("int").alias("month"),
                        F.round("forecast", 6).alias("forecast"), "error", "line_error")
