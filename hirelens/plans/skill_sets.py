"""Combinations of three and more skills that postings often ask for together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import stored
from hirelens.warehouse import Warehouse


def frequent_sets(lists: DataFrame, needed: int) -> DataFrame:
    """(items, postings) of all sets that at least ``needed`` of the lists in ``rest`` hold.

    Lists have one order of items. A set grows by one later item of a list at a time, and only from sets that
    are frequent themselves. Candidates are counted where the lists are read, so no list is moved.
    """
    found, rows = None, lists.select(F.array().cast("array<int>").alias("items"), "rest")
    while True:
        grown = (rows.select("items", "rest", F.posexplode("rest").alias("at", "item"))
                 .select(F.array_append("items", F.col("item")).alias("items"),
                         F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")))
        frequent = stored(grown.groupBy("items").agg(F.count(F.lit(1)).alias("postings")).filter(F.col("postings") >= needed),
                          "frequent_sets")
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found
        rows = stored(grown.filter(F.size("rest") > 0).join(frequent, "items", "left_semi"), "lists_to_grow")


def frequent_skill_sets(wh: Warehouse, min_share: float = 0.002, min_postings: int = 5) -> DataFrame:
    """Skill sets listed together by ``min_share`` of the valid postings and by ``min_postings`` at least.

    ``lift`` above 1 tells that the skills occur together more often than by chance.
    """
    total = wh["fact_job_posting"].count()
    needed = max(min_postings, math.ceil(min_share * total - 1e-9))
    links = wh["bridge_job_skill"]
    common = links.groupBy("skill_id").agg(F.count(F.lit(1)).alias("listed")).filter(F.col("listed") >= needed)
    # Rare skills first, so that few sets have many lists left to grow.
    ordered = F.array_sort(F.collect_list(F.struct("listed", "skill_id")))
    lists = stored(links.join(common, "skill_id").groupBy("fact_job_id").agg(ordered["skill_id"].alias("rest")).select("rest"),
                   "common_skills")
    shares = common.join(wh["dim_skill"], "skill_id").select("skill_id", "skill_name", (F.col("listed") / total).alias("share"))
    larger = frequent_sets(lists, needed).filter(F.size("items") >= 3)
    return (larger.select("items", "postings", F.explode("items").alias("skill_id")).join(shares, "skill_id")
            .groupBy("items", "postings").agg(F.array_sort(F.collect_list("skill_name")).alias("skills"), F.product("share").alias("chance"))
            .select("skills", F.size("skills").alias("size"), "postings",
                    (F.col("postings") / total / F.col("chance")).alias("lift")))
