"""Resolve staged postings into the posting fact and the two bridges.

``fact_job_id`` is assigned once on the staged rows (range-partitioned numbering),
so the fact and both bridges derive from one keyed staging table and the bridges
never need a large fact-to-bridge join. Dimension joins are equi-joins on the natural
key; the planner broadcasts a dimension when its file statistics are small and
otherwise uses a shuffle join, with adaptive skew splitting for hot members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.dimensions import time_key
from hirelens.operators.keys import number_rows
from hirelens.schema import FACT, NAME_DIMENSIONS


def key_postings(staged: DataFrame, start: Column | int = 0) -> DataFrame:
    """Staged postings with ``fact_job_id`` numbered in source_job_id order above ``start``."""
    return number_rows(staged, ["source_job_id"], "fact_job_id", start, id_type="long")


def _join_dim(df: DataFrame, dim: DataFrame, key: list[str], id_col: str) -> DataFrame:
    d = dim.select(id_col, *[F.col(k).alias(f"_d_{k}") for k in key])
    cond = [df[k].eqNullSafe(d[f"_d_{k}"]) if k == "role" else df[k] == d[f"_d_{k}"] for k in key]
    return df.join(d, cond, "inner").drop(*[f"_d_{k}" for k in key])


def build_fact(keyed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per keyed staged posting, with its nine dimension ids and counters."""
    # Lists are counted before the joins, so that a join with a large dimension does not move them.
    f = (keyed.withColumn("time_id", time_key(F.col("posted_date")))
         .withColumn("skill_count", F.size("skills")).withColumn("benefit_count", F.size("benefits")).drop("skills", "benefits"))
    f = _join_dim(f, dims["dim_location"], ["country", "city"], "location_id")
    f = _join_dim(f, dims["dim_company"], ["company_name"], "company_id")
    f = _join_dim(f, dims["dim_job"], ["job_title", "role"], "job_id")
    f = _join_dim(f, dims["dim_experience"], ["experience_text"], "experience_id")
    for dimension in ("qualification", "work_type", "preference", "portal"):
        table, id_col, name_col = NAME_DIMENSIONS[dimension]
        f = _join_dim(f, dims[table], [name_col], id_col)
    loads = [c for c in ("load_batch",) if c in keyed.columns]
    return f.select(*FACT.fieldNames(), F.year("posted_date").alias("posting_year"), *loads)


def build_bridge(keyed: DataFrame, dim: DataFrame, dimension: str) -> DataFrame:
    """One row per keyed posting and distinct member of its skill or benefit list."""
    _, id_col, name_col = NAME_DIMENSIONS[dimension]
    loads = [c for c in ("load_batch",) if c in keyed.columns]
    links = keyed.select("fact_job_id", F.explode(f"{dimension}s").alias(name_col), *loads)
    return links.join(dim.select(id_col, name_col), name_col, "inner").select("fact_job_id", id_col, *loads)
