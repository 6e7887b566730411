"""Skill and benefit questions over the posting-to-member bridges.

Bridge rows are counted first on the integer member key (partial aggregation on
every task) and only the small per-member result is joined to member names.
Pairs of skills are formed inside each posting from its own sorted skill list, so
their number is bounded by each posting's list, and counted with a partial
aggregate; no self-join of the bridge is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.plans import measures as M
from hirelens.plans.trends import _index, last_complete_year
from hirelens.schema import NAME_DIMENSIONS
from hirelens.warehouse import Warehouse


def _dim(dimension: str) -> tuple[str, str, str, str]:
    table, id_col, name_col = NAME_DIMENSIONS[dimension]
    return f"bridge_job_{dimension}", table, id_col, name_col


def popularity(wh: Warehouse, dimension: str) -> DataFrame:
    """Valid postings listing each member; every member of the dimension is shown."""
    bridge, table, id_col, name_col = _dim(dimension)
    counts = wh[bridge].groupBy(id_col).agg(F.count(F.lit(1)).alias("postings"))
    return (wh[table].join(counts, id_col, "left")
            .select(name_col, F.coalesce("postings", F.lit(0)).cast("long").alias("postings"))
            .orderBy(F.col("postings").desc(), name_col))


def skill_popularity(wh: Warehouse) -> DataFrame:
    return popularity(wh, "skill")


def benefit_popularity(wh: Warehouse) -> DataFrame:
    return popularity(wh, "benefit")


def posting_skill_lists(wh: Warehouse) -> DataFrame:
    """Each posting's skill names as a list sorted by code point (postings without skills omitted).

    The group per posting is bounded by the posting's own list.
    """
    named = wh["bridge_job_skill"].join(wh["dim_skill"], "skill_id")
    return named.groupBy("fact_job_id").agg(F.array_sort(F.collect_list("skill_name")).alias("skills"))


def pairs_of(skills: Column) -> Column:
    """All (a, b) with a before b in a sorted list, as an array of structs."""
    return F.flatten(F.transform(
        skills,
        lambda a, i: F.transform(F.slice(skills, i + 2, F.size(skills)),
                                 lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))


def skill_pair_counts(wh: Warehouse) -> DataFrame:
    """Postings listing both skills, for every pair of different skills that co-occur."""
    lists = posting_skill_lists(wh).filter(F.size("skills") >= 2)
    pairs = lists.select(F.explode(pairs_of(F.col("skills"))).alias("p"))
    return pairs.groupBy(F.col("p.skill_a").alias("skill_a"), F.col("p.skill_b").alias("skill_b")).agg(
        F.count(F.lit(1)).alias("postings"))


def skill_pairs(wh: Warehouse, n: int = 20) -> DataFrame:
    order = [F.col("postings").desc(), F.col("skill_a"), F.col("skill_b")]
    return M.ranked(skill_pair_counts(wh), order, n).orderBy("rank")


def mentions_by(wh: Warehouse, dimension: str, key: str) -> DataFrame:
    """Postings, member mentions and distinct members per group of a company attribute."""
    bridge, _, id_col, _ = _dim(dimension)
    per_posting = wh[bridge].groupBy("fact_job_id").agg(F.count(F.lit(1)).alias("_m"))
    p = wh.star(key).join(per_posting, "fact_job_id", "left")
    base = p.groupBy(key).agg(F.count(F.lit(1)).alias("postings"),
                              F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("mentions"))
    members = (wh[bridge].join(wh.star(key).select("fact_job_id", key), "fact_job_id")
               .select(key, id_col).distinct()
               .groupBy(key).agg(F.count(F.lit(1)).alias("_d")))
    label = "skills" if dimension == "skill" else "benefits"
    return (base.join(members.withColumnRenamed(key, "_k"), base[key].eqNullSafe(F.col("_k")), "left")
            .select(key, "postings", "mentions",
                    F.coalesce("_d", F.lit(0)).cast("long").alias(f"distinct_{label}"),
                    M.ratio(F.col("mentions"), F.col("postings")).alias(f"{label}_per_posting"))
            .orderBy(F.col(f"{label}_per_posting").desc(), F.col(key).asc_nulls_last()))


def skills_by_industry(wh: Warehouse) -> DataFrame:
    return mentions_by(wh, "skill", "industry")


def benefits_by_industry(wh: Warehouse) -> DataFrame:
    return mentions_by(wh, "benefit", "industry")


def benefits_by_company_size(wh: Warehouse) -> DataFrame:
    return mentions_by(wh, "benefit", "company_size")


def top_skills_by_industry(wh: Warehouse, k: int = 5) -> DataFrame:
    cells = (wh.members("bridge_job_skill", "industry")
             .groupBy("industry", "skill_name").agg(F.count(F.lit(1)).alias("postings")))
    order = [F.col("postings").desc(), F.col("skill_name")]
    return M.ranked(cells, order, k, partition=["industry"]).orderBy(F.col("industry").asc_nulls_last(), "rank")


def skill_series(wh: Warehouse, grain: str) -> tuple[DataFrame, DataFrame]:
    """(counts per skill_id and period index, one-row span of periods with any valid posting)."""
    from hirelens.plans.trends import _span

    p = wh.star("year", "quarter", "month").select("fact_job_id", _index(grain).alias("_idx"))
    counts = (wh["bridge_job_skill"].join(p, "fact_job_id")
              .groupBy("skill_id", "_idx").agg(F.count(F.lit(1)).alias("postings")))
    return counts, _span(wh, grain)


def skill_demand_by_month(wh: Warehouse) -> DataFrame:
    counts, bounds = skill_series(wh, "month")
    filled = M.zero_filled(counts, wh["dim_skill"].select("skill_id"), bounds, "_idx", ["skill_id"],
                           {"postings": M.zero})
    return (filled.join(wh["dim_skill"], "skill_id")
            .select("skill_name", F.floor(F.col("_idx") / 12).cast("int").alias("year"),
                    (F.col("_idx") % 12 + 1).cast("int").alias("month"), "postings")
            .orderBy("skill_name", "year", "month"))


def skill_trend(wh: Warehouse) -> DataFrame:
    """Each skill's yearly share of valid postings and its change from the previous year."""
    counts, bounds = skill_series(wh, "year")
    filled = M.zero_filled(counts, wh["dim_skill"].select("skill_id"), bounds, "_idx", ["skill_id"],
                           {"postings": M.zero})
    yearly = wh.star("year").groupBy(F.col("year").alias("_idx")).agg(F.count(F.lit(1)).alias("_total"))
    w = Window.partitionBy("skill_id").orderBy("_idx")
    shared = (filled.join(yearly, "_idx", "left")
              .withColumn("share", M.ratio(F.col("postings"), F.col("_total"))))
    return (shared.withColumn("share_change", F.col("share") - F.lag("share").over(w))
            .join(wh["dim_skill"], "skill_id")
            .select("skill_name", F.col("_idx").cast("int").alias("year"), "postings", "share", "share_change")
            .orderBy("skill_name", "year"))


def top_growing_skills(wh: Warehouse, year: int | None = None, n: int = 10) -> DataFrame:
    counts, _ = skill_series(wh, "year")
    if year is None:
        target = last_complete_year(wh)
    else:
        target = wh.spark.range(1).select(F.lit(year).cast("int").alias("_year"))
    c = counts.withColumn("_one", F.lit(1)).join(F.broadcast(target.withColumn("_one", F.lit(1))), "_one")
    per = c.groupBy("skill_id").agg(
        F.sum(F.when(F.col("_idx") == F.col("_year") - 1, F.col("postings")).otherwise(0)).cast("long").alias("previous"),
        F.sum(F.when(F.col("_idx") == F.col("_year"), F.col("postings")).otherwise(0)).cast("long").alias("current"))
    out = (wh["dim_skill"].join(per, "skill_id", "left")
           .select("skill_name", F.coalesce("previous", F.lit(0)).cast("long").alias("previous"),
                   F.coalesce("current", F.lit(0)).cast("long").alias("current")))
    out = out.withColumn("growth", M.ratio(F.col("current") - F.col("previous"), F.col("previous")))
    order = [F.col("growth").desc_nulls_last(), F.col("current").desc(), F.col("skill_name")]
    return M.ranked(out, order, n).orderBy("rank")


def complete_months(wh: Warehouse) -> DataFrame:
    """One row with the index of the first posting's month and of the last complete month."""
    last_day = wh["fact_job_posting"].agg(F.max("time_id").alias("_t"), F.min("time_id").alias("_t0"))
    # The last complete month ends on or before the last posting day.
    return last_day.select(
        F.to_date(F.col("_t").cast("string"), "yyyyMMdd").alias("_d"),
        F.to_date(F.col("_t0").cast("string"), "yyyyMMdd").alias("_d0")).select(
        (F.year("_d") * 12 + F.month("_d") - 1 - F.when(F.last_day("_d") == F.col("_d"), 0).otherwise(1)).alias("_hi"),
        (F.year("_d0") * 12 + F.month("_d0") - 1).alias("_first"))


def forecast_hot_skills(wh: Warehouse, months: int = 24, horizon: int = 3, n: int = 10) -> DataFrame:
    """Least-squares trend of each skill's monthly postings over the last complete months.

    Sums over x and y are integers, so the slope does not depend on summation
    order. Months without postings add nothing to Σy and Σxy, so no zero-fill is
    needed; Σx and Σx² follow from the number of months.
    """
    counts, _ = skill_series(wh, "month")
    window = complete_months(wh)
    window = window.select("_hi", F.greatest(F.col("_first"), F.col("_hi") - months + 1).alias("_lo"))
    window = window.withColumn("_m", F.greatest(F.col("_hi") - F.col("_lo") + 1, F.lit(0)).cast("long"))
    c = (counts.withColumn("_one", F.lit(1))
         .join(F.broadcast(window.withColumn("_one", F.lit(1))), "_one")
         .filter((F.col("_idx") >= F.col("_lo")) & (F.col("_idx") <= F.col("_hi")))
         .withColumn("_x", (F.col("_idx") - F.col("_lo")).cast("long")))
    sums = c.groupBy("skill_id").agg(F.sum("postings").cast("long").alias("_sy"),
                                     F.sum(F.col("_x") * F.col("postings")).cast("long").alias("_sxy"))
    per = (wh["dim_skill"].join(sums, "skill_id", "left")
           .withColumn("_one", F.lit(1)).join(F.broadcast(window.withColumn("_one", F.lit(1))), "_one")
           .withColumn("_sy", F.coalesce("_sy", F.lit(0)).cast("long"))
           .withColumn("_sxy", F.coalesce("_sxy", F.lit(0)).cast("long")))
    m = F.col("_m")
    sx = m * (m - 1) / 2
    sxx = (m - 1) * m * (2 * m - 1) / 6
    num = (m * F.col("_sxy")).cast("double") - (sx * F.col("_sy")).cast("double")
    den = (m * sxx).cast("double") - (sx * sx).cast("double")
    slope = F.when(m >= 2, num / den)
    mean_y = F.col("_sy").cast("double") / m.cast("double")
    mean_x = (m - 1).cast("double") / 2
    forecast = F.greatest(F.lit(0.0), mean_y + F.col("slope") * ((m - 1 + horizon).cast("double") - mean_x))
    out = per.withColumn("slope", slope).withColumn("forecast", F.when(F.col("slope").isNotNull(), forecast))
    order = [F.col("slope").desc_nulls_last(), F.col("skill_name")]
    return M.ranked(out.select("skill_name", "slope", "forecast"), order, n).orderBy("rank")
