"""Hiring and pay figures at every level of time, place and industry, for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.warehouse import Warehouse

TIME, PLACE, INDUSTRY = ["year", "quarter", "month"], ["country", "city"], ["sector", "industry"]
ATTRIBUTES = [*TIME, *PLACE, *INDUSTRY]


def _level(columns: list[str]) -> Column:
    """The finest column of a hierarchy that a grouping set groups by, or 'all'."""
    return F.coalesce(*[F.when(F.grouping(c) == 0, c) for c in reversed(columns)], F.lit("all"))


def build_market_cube(wh: Warehouse) -> DataFrame:
    """One row per combination of levels and group with at least one posting.

    Postings are first added up per finest group and company, so the 36 grouping sets expand
    those sums and not the postings. Companies stay in the key until the last step, which
    counts them exactly.
    """
    cells = wh.star(*ATTRIBUTES).groupBy(*ATTRIBUTES, "company_id").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("jobs").alias("jobs"), F.count("avg_salary").alias("salaried"),
        F.sum(F.col("min_salary") + F.col("max_salary")).alias("pay"))
    sums = [F.sum(c).alias(c) for c in ("postings", "jobs", "salaried", "pay")]
    sets = [[*TIME[:t], *PLACE[:p], *INDUSTRY[:i], "company_id"]
            for t in range(len(TIME) + 1) for p in range(len(PLACE) + 1) for i in range(len(INDUSTRY) + 1)]
    levels = {"time_level": _level(TIME), "place_level": _level(PLACE), "industry_level": _level(INDUSTRY)}
    per_company = cells.groupingSets(sets, *ATTRIBUTES, "company_id").agg(
        *[level.alias(name) for name, level in levels.items()], *sums)
    cube = per_company.groupBy(*levels, *ATTRIBUTES).agg(F.count("company_id").alias("companies"), *sums)
    mean = F.try_divide(F.col("pay").cast("double"), (F.col("salaried") * 2).cast("double"))
    return cube.select(*levels, *ATTRIBUTES, "postings", "jobs", "companies", "salaried", mean.alias("avg_salary"))
