"""New postings for saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import columns as C


def match_saved_searches(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """(search_id, source_job_id, matched): postings that arrived while a search was active and that fit it.

    ``matched`` counts the search's distinct skills that the posting lists. Each side becomes one row per
    skill, so only pairs with a skill in common ever meet.
    """
    wanted = searches.filter(F.col("match").isin("any", "all")).select(
        "search_id", "active_from", "active_until", F.col("country").alias("_country"), "match", C.clean_members(F.col("skills")).alias("_skills"))
    asked = wanted.withColumn("_all", F.size("_skills")).withColumn("skill", F.explode("_skills")).drop("_skills")
    listed = postings.select("source_job_id", "ingested_at", "country", F.explode("skills").alias("skill"))
    fits = ((F.col("ingested_at") >= F.col("active_from"))
            & (F.col("active_until").isNull() | (F.col("ingested_at") < F.col("active_until")))
            & (F.col("_country").isNull() | (F.col("country") == F.col("_country"))))
    return (listed.join(asked, "skill").filter(fits)
            .groupBy("search_id", "source_job_id", "match", "_all").agg(F.count(F.lit(1)).cast("int").alias("matched"))
            .filter((F.col("match") == "any") | (F.col("matched") == F.col("_all")))
            .select("search_id", "source_job_id", "matched"))
