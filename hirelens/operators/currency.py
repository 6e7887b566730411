"""Salaries in one currency and per year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import columns as C
from hirelens.warehouse import Warehouse

BASE_CURRENCY = "crd"
# Working periods of a year.
PERIODS = {"year": 1, "month": 12, "week": 52, "day": 260, "hour": 2080}


def _plain(text: Column) -> Column:
    return F.lower(C.strip_outer_space(text))


def rate_periods(rates: DataFrame) -> DataFrame:
    """(currency, since, until, rate): each rate with the days on which it is the latest; no end for the last."""
    usable = rates.filter(F.col("rate_date").isNotNull() & (F.col("rate") > 0)).withColumn("currency", _plain(F.col("currency")))
    daily = usable.groupBy("currency", F.col("rate_date").alias("since")).agg(F.max_by("rate", "rate_id").alias("rate"))
    return daily.withColumn("until", F.lead("since").over(Window.partitionBy("currency").orderBy("since")))


def convert_salaries(postings: DataFrame, terms: DataFrame, rates: DataFrame) -> DataFrame:
    """Yearly salaries of every posting in the base currency, or why they can't be told.

    A posting's terms are the latest ones that name it; its rate is the latest on or before its day.
    """
    latest = terms.groupBy("source_job_id").agg(F.max_by(F.struct("currency", "pay_period"), "terms_id").alias("t")).select(
        "source_job_id", _plain(F.col("t.currency")).alias("currency"), _plain(F.col("t.pay_period")).alias("period"))
    per_year = F.create_map(*[F.lit(x) for item in PERIODS.items() for x in item])
    asked = (postings.select("source_job_id", "posted_date", "min_salary", "max_salary").join(latest, "source_job_id", "left")
             .withColumn("times", F.when(F.col("currency").isNotNull(), F.try_element_at(per_year, "period"))))
    r = rate_periods(rates).withColumnRenamed("currency", "_currency")
    valued = asked.join(r, (F.col("currency") == F.col("_currency")) & (F.col("posted_date") >= F.col("since"))
                        & (F.col("until").isNull() | (F.col("posted_date") < F.col("until"))), "left")
    rate = F.when(F.col("currency") == BASE_CURRENCY, F.lit(1.0)).otherwise(F.col("rate").cast("double"))
    status = F.when(F.col("times").isNull(), "no_terms").when(rate.isNull(), "no_rate").otherwise("converted")
    yearly = [(F.col(f"{c}_salary").cast("double") * rate * F.col("times")).alias(f"{c}_yearly") for c in ("min", "max")]
    return valued.select("source_job_id", status.alias("status"), *yearly)


def with_yearly_salaries(wh: Warehouse, converted: DataFrame) -> Warehouse:
    """The warehouse with converted salaries, so that every pay question compares like with like.

    Salaries that could not be converted are null and take no part in averages.
    """
    amounts = converted.select("source_job_id", *[F.col(f"{c}_yearly").cast("decimal(18,2)").alias(f"{c}_salary") for c in ("min", "max")])
    fact = wh["fact_job_posting"]
    return wh.replace(fact_job_posting=fact.drop("min_salary", "max_salary").join(amounts, "source_job_id", "left").select(*fact.columns))
