"""The attributes of companies over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.dimensions import COMPANY_ATTRIBUTES


def company_history(postings: DataFrame) -> DataFrame:
    """One row per company and period in which its attributes stayed the same.

    A day's attributes come from its posting with the lowest source id. Postings are reduced to one
    row per company and day first, so a company with very many postings stays small.
    """
    # Wrapped once more, so that a day without any attribute is no null.
    attributes = F.struct(F.struct(*COMPANY_ATTRIBUTES).alias("a"))
    days = postings.groupBy("company_name", "posted_date").agg(
        F.min_by(attributes, "source_job_id").alias("day"), F.count(F.lit(1)).alias("n"))
    company = Window.partitionBy("company_name").orderBy("posted_date")
    changed = ~F.col("day").eqNullSafe(F.lag("day").over(company))
    periods = days.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(company))
    spans = periods.groupBy("company_name", "period").agg(
        F.min("posted_date").alias("valid_from"), F.min_by("day", "posted_date").alias("day"), F.sum("n").alias("postings"))
    following = F.lead("valid_from").over(Window.partitionBy("company_name").orderBy("valid_from"))
    return spans.select("company_name", "valid_from", F.date_sub(following, 1).alias("valid_to"), "day.a.*", "postings")
