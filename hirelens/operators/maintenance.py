"""Keep the warehouse consistent through deletions.

Deletions never modify files in place: the surviving rows are written to a new
folder and the caller switches to it. Deleting postings cascades to both bridges
through anti-joins on the integer posting key. Only the keys of deleted postings are
moved: the rows of a stored warehouse are filtered and written where they are read. Deleting dimension members is
refused per dimension while any requested member is still referenced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.validate import broadcast_if_few
from hirelens.schema import NAME_DIMENSIONS
from hirelens.session import stored
from hirelens.warehouse import Warehouse, read_table, write_table

POSTING_TABLES = ["fact_job_posting", "bridge_job_skill", "bridge_job_benefit"]


def withdrawn_keys(wh: Warehouse, withdrawals: DataFrame) -> DataFrame:
    """fact_job_id of every valid posting named by at least one withdrawal."""
    named = broadcast_if_few(withdrawals.select("source_job_id").distinct())
    return wh["fact_job_posting"].join(named, "source_job_id", "left_semi").select("fact_job_id")


def delete_postings(wh: Warehouse, keys: DataFrame) -> Warehouse:
    """The warehouse without the given postings (by fact_job_id), cascading to both bridges."""
    return wh.replace(**{t: wh[t].join(keys, "fact_job_id", "left_anti") for t in POSTING_TABLES})


def withdraw_postings(wh: Warehouse, withdrawals: DataFrame, out_path: str) -> tuple[Warehouse, DataFrame]:
    """Apply withdrawals; write the remaining fact and bridges to ``out_path``.

    Returns the updated warehouse (dimensions unchanged) and one row per changed
    table with rows removed and rows remaining.
    """
    spark = wh.spark
    kept = delete_postings(wh, broadcast_if_few(stored(withdrawn_keys(wh, withdrawals), "withdrawn_keys")))
    tables = {}
    for t in POSTING_TABLES:
        write_table(kept[t], out_path, t, dealt=wh.path is not None)
        tables[t] = read_table(spark, out_path, t)
    updated = wh.replace(**tables)
    parts = []
    for t in POSTING_TABLES:
        parts.append(wh[t].select(F.lit(t).alias("table_name"), F.lit(1).alias("_before"), F.lit(0).alias("_after")))
        parts.append(updated[t].select(F.lit(t).alias("table_name"), F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    report = (both.groupBy("table_name")
              .agg(F.sum("_before").cast("long").alias("_b"), F.sum("_after").cast("long").alias("remaining"))
              .select("table_name", (F.col("_b") - F.col("remaining")).alias("removed"), "remaining"))
    return updated, report


def member_references(wh: Warehouse) -> DataFrame:
    """Postings referencing each member of the six single-name dimensions."""
    parts = []
    for dimension, (table, id_col, _) in NAME_DIMENSIONS.items():
        source = wh[f"bridge_job_{dimension}"] if dimension in ("skill", "benefit") else wh["fact_job_posting"]
        parts.append(source.groupBy(F.col(id_col).alias("member_id"))
                     .agg(F.count(F.lit(1)).alias("referencing_postings"))
                     .withColumn("dimension", F.lit(dimension)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_members(wh: Warehouse) -> DataFrame:
    parts = [wh[table].select(F.lit(dimension).alias("dimension"), F.col(name_col).alias("member_name"),
                              F.col(id_col).alias("member_id"))
             for dimension, (table, id_col, name_col) in NAME_DIMENSIONS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plan_member_removals(wh: Warehouse, removals: DataFrame) -> DataFrame:
    """Decide each removal request: not_found, in_use, held or removed."""
    found = removals.join(all_members(wh), ["dimension", "member_name"], "left")
    used = found.join(member_references(wh), ["dimension", "member_id"], "left")
    refs = F.coalesce(F.col("referencing_postings"), F.lit(0)).cast("long")
    decided = used.withColumn("referencing_postings", refs).withColumn(
        "outcome",
        F.when(F.col("member_id").isNull(), "not_found").when(F.col("referencing_postings") > 0, "in_use"))
    blocked = F.max(F.when(F.col("outcome") == "in_use", 1).otherwise(0)).over(Window.partitionBy("dimension"))
    return decided.withColumn(
        "outcome", F.coalesce(F.col("outcome"), F.when(blocked == 1, "held").otherwise("removed")))


def remove_dimension_members(wh: Warehouse, removals: DataFrame, out_path: str) -> tuple[Warehouse, DataFrame]:
    """Apply removal requests; write the six updated dimensions to ``out_path``."""
    spark = wh.spark
    decided = stored(plan_member_removals(wh, removals), "decided_removals")
    gone = decided.filter(F.col("outcome") == "removed").select("dimension", "member_id")
    tables = {}
    for dimension, (table, id_col, _) in NAME_DIMENSIONS.items():
        drop = gone.filter(F.col("dimension") == dimension).select(F.col("member_id").alias(id_col))
        write_table(wh[table].join(drop, id_col, "left_anti"), out_path, table)
        tables[table] = read_table(spark, out_path, table)
    report = decided.select("removal_id", "dimension", "member_name", "referencing_postings", "outcome")
    return wh.replace(**tables), report
