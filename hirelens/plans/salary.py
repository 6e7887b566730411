"""Salary questions: where and for what the advertised pay is highest.

Each question joins the fact to only the dimensions it groups by; the sums stay
exact decimals and are divided once (see ``measures.salary_aggs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import columns as C
from hirelens.plans import measures as M
from hirelens.warehouse import Warehouse


def salary_by(wh: Warehouse, *keys: str) -> DataFrame:
    """Postings, salaried postings and mean midpoint per group of ``keys``."""
    return (wh.star(*keys).groupBy(*keys).agg(*M.salary_aggs())
            .orderBy(F.col("avg_salary").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]))


def salary_by_country(wh: Warehouse) -> DataFrame:
    return salary_by(wh, "country")


def salary_by_industry(wh: Warehouse) -> DataFrame:
    return salary_by(wh, "industry")


def salary_by_work_type(wh: Warehouse) -> DataFrame:
    return salary_by(wh, "work_type_name")


def salary_by_qualification(wh: Warehouse) -> DataFrame:
    return salary_by(wh, "qualification_name")


def salary_by_company_size(wh: Warehouse) -> DataFrame:
    return salary_by(wh, "company_size")


def salary_by_preference(wh: Warehouse) -> DataFrame:
    return salary_by(wh, "preference_name")


def salary_by_experience(wh: Warehouse) -> DataFrame:
    """Mean midpoint per minimum years, with the step from the next lower level."""
    groups = wh.star("min_years").groupBy("min_years").agg(*M.salary_aggs())
    # One row per distinct min_years: a small result, ordered in a single window.
    ordered = Window.orderBy(F.col("min_years").asc_nulls_last())
    stepped = (groups.withColumn("_known", F.col("min_years").isNotNull())
               .withColumn("_prev", F.lag("avg_salary").over(ordered)))
    return (stepped.select(
        "min_years", "postings", "salaried", "avg_salary",
        C.band_from_years(F.col("min_years")).alias("experience_band"),
        F.when(F.col("_known") & (F.lag("min_years").over(ordered).isNotNull()),
               F.col("avg_salary") - F.col("_prev")).alias("step"))
        .orderBy(F.col("min_years").asc_nulls_last()))


def top_paying_roles(wh: Warehouse, n: int = 10) -> DataFrame:
    groups = wh.star("role").groupBy("role").agg(*M.salary_aggs())
    return M.ranked(groups, [F.col("avg_salary").desc_nulls_last(), F.col("role").asc_nulls_last()], n).orderBy("rank")


def salary_by_location(wh: Warehouse) -> DataFrame:
    """Mean midpoint per location member, with the member's coordinates.

    Aggregates on the location key first and joins the names afterwards, so the
    shuffle carries an int key instead of two strings.
    """
    by_id = wh["fact_job_posting"].withColumn("avg_salary", C.midpoint(F.col("min_salary"), F.col("max_salary")))
    groups = by_id.groupBy("location_id").agg(*M.salary_aggs())
    return (groups.join(wh["dim_location"], "location_id")
            .select("country", "city", "postings", "salaried", "avg_salary", "latitude", "longitude")
            .orderBy(F.col("avg_salary").desc_nulls_last(), "country", "city"))


def salary_by_member(wh: Warehouse, dimension: str) -> DataFrame:
    """Mean midpoint per skill or benefit over the postings listing it (every member shown)."""
    bridge, id_col, name_col = {
        "skill": ("bridge_job_skill", "skill_id", "skill_name"),
        "benefit": ("bridge_job_benefit", "benefit_id", "benefit_name"),
    }[dimension]
    fact = wh["fact_job_posting"].select("fact_job_id", "min_salary", "max_salary")
    per_member = (wh[bridge].join(fact, "fact_job_id")
                  .withColumn("avg_salary", C.midpoint(F.col("min_salary"), F.col("max_salary")))
                  .groupBy(id_col).agg(*M.salary_aggs()))
    dim = wh[f"dim_{dimension}"]
    out = dim.join(per_member, id_col, "left").select(
        name_col,
        F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
        F.coalesce("salaried", F.lit(0)).cast("long").alias("salaried"),
        "avg_salary")
    return out


def salary_by_skill(wh: Warehouse) -> DataFrame:
    return salary_by_member(wh, "skill").orderBy(F.col("avg_salary").desc_nulls_last(), "skill_name")


def salary_by_benefit(wh: Warehouse) -> DataFrame:
    """Mean midpoint per benefit and its premium over the postings without it.

    The average without a benefit comes from the overall sum and count minus the
    benefit's own, so no second pass over the postings is needed.
    """
    bridge = wh["bridge_job_benefit"]
    fact = wh["fact_job_posting"].select("fact_job_id", "min_salary", "max_salary")
    pay = (F.col("min_salary") + F.col("max_salary"))
    per = (bridge.join(fact, "fact_job_id")
           .groupBy("benefit_id")
           .agg(F.count(F.lit(1)).alias("postings"), F.count(pay).alias("salaried"), F.sum(pay).alias("_sum")))
    overall = fact.agg(F.count(pay).alias("_all_n"), F.sum(pay).alias("_all_sum"))
    out = (wh["dim_benefit"].join(per, "benefit_id", "left")
           .withColumn("_one", F.lit(1)).join(F.broadcast(overall.withColumn("_one", F.lit(1))), "_one")
           .select("benefit_name",
                   F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
                   F.coalesce("salaried", F.lit(0)).cast("long").alias("salaried"),
                   M.ratio(F.col("_sum"), F.col("salaried") * 2).alias("avg_salary"),
                   M.ratio(F.col("_all_sum") - F.coalesce("_sum", F.lit(0)),
                           (F.col("_all_n") - F.coalesce("salaried", F.lit(0))) * 2).alias("_without")))
    return (out.withColumn("premium", F.col("avg_salary") - F.col("_without")).drop("_without")
            .orderBy(F.col("avg_salary").desc_nulls_last(), "benefit_name"))


def sliced_salary_by_country(wh: Warehouse, start_date: str, end_date: str,
                             job_titles: list[str] | None = None) -> DataFrame:
    """Pay by country on the postings of a date range and chosen job titles."""
    from hirelens.plans.lookups import slice_warehouse

    return salary_by_country(slice_warehouse(wh, start_date, end_date, job_titles=job_titles))


def approx_salary_percentiles_by_country(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of salary midpoints per country from a mergeable quantile sketch.

    ``percentile_approx`` returns an actual midpoint whose rank error is at most
    1/accuracy of the group size, well inside a one-percent bound, and it
    aggregates partially on each task, so a country holding most postings is
    never gathered in one place.
    """
    p = wh.star("country").withColumn("mid", F.col("avg_salary").cast("double"))
    out = p.groupBy("country").agg(
        F.count("mid").alias("salaried"),
        F.percentile_approx("mid", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return out.select("country", "salaried", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))
