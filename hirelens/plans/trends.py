"""Time-series questions: hiring, pay and skills per month, quarter or year.

Series are zero-filled over every period from the first to the last posting.
Periods are integer indexes (year * 12 + month - 1 for months); the span is one
aggregate row, and each group generates its own periods, so no large cross product
is planned. Changes use ``lag`` over a window per group, whose size is the number
of periods, not the number of postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.plans import measures as M
from hirelens.warehouse import Warehouse

GRAINS = {
    "month": (lambda y, q, m: y * 12 + (m - 1), ["year", "month"]),
    "quarter": (lambda y, q, m: y * 4 + (q - 1), ["year", "quarter"]),
    "year": (lambda y, q, m: y, ["year"]),
}


def _index(grain: str) -> Column:
    fn, _ = GRAINS[grain]
    return fn(F.col("year"), F.col("quarter"), F.col("month"))


def _decode(grain: str, idx: Column) -> list[Column]:
    if grain == "month":
        return [F.floor(idx / 12).cast("int").alias("year"), (idx % 12 + 1).cast("int").alias("month")]
    if grain == "quarter":
        return [F.floor(idx / 4).cast("int").alias("year"), (idx % 4 + 1).cast("int").alias("quarter")]
    return [idx.cast("int").alias("year")]


def _span(wh: Warehouse, grain: str) -> DataFrame:
    """First and last period with a valid posting, from the time keys of the fact."""
    p = wh.star("year", "quarter", "month").withColumn("_idx", _index(grain))
    return M.span(p, "_idx")


def demand_series(wh: Warehouse, keys: list[str], grain: str) -> DataFrame:
    """Zero-filled postings and openings per group and period, with the change in openings."""
    p = wh.star(*keys, "year", "quarter", "month").withColumn("_idx", _index(grain))
    totals = p.groupBy(*keys, "_idx").agg(*M.demand_aggs())
    groups = totals.select(*keys).distinct()
    filled = M.zero_filled(totals, groups, _span(wh, grain), "_idx", keys,
                           {"postings": M.zero, "jobs": M.zero})
    w = Window.partitionBy(*keys).orderBy("_idx")
    return (filled.withColumn("change", F.col("jobs") - F.lag("jobs").over(w))
            .select(*keys, *_decode(grain, F.col("_idx")), "postings", "jobs", "change", "_idx")
            .orderBy(*[F.col(k).asc_nulls_last() for k in keys], "_idx").drop("_idx"))


def hiring_trend_by_country(wh: Warehouse) -> DataFrame:
    return demand_series(wh, ["country"], "month")


def hiring_trend_by_sector(wh: Warehouse) -> DataFrame:
    return demand_series(wh, ["sector"], "quarter")


def hiring_trend_by_industry(wh: Warehouse) -> DataFrame:
    return demand_series(wh, ["industry"], "year")


def salary_trend(wh: Warehouse) -> DataFrame:
    """Monthly mean midpoint over every month of the span, with the change from the month before."""
    p = wh.star("year", "quarter", "month").withColumn("_idx", _index("month")).withColumn("_all", F.lit(1))
    totals = p.groupBy("_all", "_idx").agg(*M.salary_aggs())
    groups = totals.select("_all").distinct()
    filled = M.zero_filled(totals, groups, _span(wh, "month"), "_idx", ["_all"],
                           {"postings": M.zero, "salaried": M.zero, "avg_salary": M.keep})
    # One series: the window holds one row per month.
    w = Window.partitionBy("_all").orderBy("_idx")
    return (filled.withColumn("change", F.col("avg_salary") - F.lag("avg_salary").over(w))
            .select(*_decode("month", F.col("_idx")), "postings", "salaried", "avg_salary", "change")
            .orderBy("year", "month"))


def monthly_market_summary(wh: Warehouse, remote_label: str = "Remote") -> DataFrame:
    """Postings, openings, hiring companies, pay and remote share for every month of the span."""
    p = (wh.star("year", "quarter", "month", "work_type_name")
         .withColumn("_idx", _index("month")).withColumn("_all", F.lit(1)))
    remote = F.when(F.col("work_type_name") == remote_label, F.col("jobs")).otherwise(F.lit(0))
    totals = p.groupBy("_all", "_idx").agg(
        *M.demand_aggs(), F.count_distinct("company_id").alias("companies"), *M.salary_aggs()[1:],
        F.sum(remote).cast("long").alias("remote_jobs"))
    groups = totals.select("_all").distinct()
    filled = M.zero_filled(totals, groups, _span(wh, "month"), "_idx", ["_all"],
                           {"postings": M.zero, "jobs": M.zero, "companies": M.zero, "salaried": M.zero,
                            "avg_salary": M.keep, "remote_jobs": M.zero})
    return (filled.select(*_decode("month", F.col("_idx")), "postings", "jobs", "companies", "salaried",
                          "avg_salary", M.ratio(F.col("remote_jobs"), F.col("jobs")).alias("remote_share"))
            .orderBy("year", "month"))


def last_complete_year(wh: Warehouse) -> DataFrame:
    """One row: the latest year whose 31 December is on or before the last posting day."""
    last = wh["fact_job_posting"].agg(F.max("time_id").alias("_t"))
    return last.select(F.when(F.col("_t") % 10000 == 1231, F.floor(F.col("_t") / 10000))
                       .otherwise(F.floor(F.col("_t") / 10000) - 1).cast("int").alias("_year"))


def _year_param(wh: Warehouse, year: int | None) -> DataFrame:
    if year is None:
        return last_complete_year(wh)
    return wh.spark.range(1).select(F.lit(year).cast("int").alias("_year"))


def top_growing_industries(wh: Warehouse, year: int | None = None, n: int = 10) -> DataFrame:
    """Industries whose openings grew fastest from the previous year to ``year``."""
    target = _year_param(wh, year).withColumn("_one", F.lit(1))
    p = (wh.star("industry", "year").withColumn("_one", F.lit(1))
         .join(F.broadcast(target), "_one"))
    out = p.groupBy("industry").agg(
        F.sum(F.when(F.col("year") == F.col("_year") - 1, F.col("jobs")).otherwise(0)).cast("long").alias("previous"),
        F.sum(F.when(F.col("year") == F.col("_year"), F.col("jobs")).otherwise(0)).cast("long").alias("current"))
    out = out.withColumn("growth", M.ratio(F.col("current") - F.col("previous"), F.col("previous")))
    order = [F.col("growth").desc_nulls_last(), F.col("current").desc(), F.col("industry").asc_nulls_last()]
    return M.ranked(out, order, n).orderBy("rank")
