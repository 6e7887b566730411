"""Merge dimension members whose names differ only in case or white space.

Of each group of variants the member named by most postings stays. Fact and bridge rows
of the others are pointed at it, the posting counters follow, and the others leave their
dimension. Only rows that touch a group of variants are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.schema import NAME_DIMENSIONS
from hirelens.warehouse import Warehouse, read_table, write_table

MERGED_DIMENSIONS = {"company": ("dim_company", "company_id", "company_name"), **NAME_DIMENSIONS}
BRIDGES = {"skill": "bridge_job_skill", "benefit": "bridge_job_benefit"}


def plain_name(name: Column) -> Column:
    """The name in lower case, without outer white space and with single spaces inside."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"^[ \t\n\r]+|[ \t\n\r]+$", ""), r"[ \t\n\r]+", " "))


def find_variants(wh: Warehouse) -> DataFrame:
    """Every member of a group of two or more variants, with the member that the group keeps."""
    parts = []
    for dimension, (table, id_col, name_col) in MERGED_DIMENSIONS.items():
        uses = wh[BRIDGES.get(dimension, "fact_job_posting")].groupBy(id_col).agg(F.count(F.lit(1)).alias("postings"))
        parts.append(wh[table].join(uses, id_col, "left").select(
            F.lit(dimension).alias("dimension"), F.col(id_col).alias("member_id"),
            F.col(name_col).alias("member_name"), F.coalesce("postings", F.lit(0)).alias("postings")))
    members = parts[0]
    for part in parts[1:]:
        members = members.unionByName(part)
    group = Window.partitionBy("dimension", plain_name(F.col("member_name")))
    kept = F.first(F.struct("member_id", "member_name")).over(group.orderBy(F.desc("postings"), "member_name"))
    return (members.withColumn("variants", F.count(F.lit(1)).over(group)).withColumn("kept", kept)
            .filter("variants > 1")
            .select("dimension", "member_id", "member_name", "postings", F.col("kept.member_id").alias("kept_id"),
                    F.col("kept.member_name").alias("kept_name")))


def merge_member_variants(wh: Warehouse, out_path: str) -> tuple[Warehouse, DataFrame]:
    """Write the changed tables to ``out_path``; returns the merged warehouse and a report.

    The report has one row per member merged away: the postings that named it before and
    those that refer to the kept member now. A posting that listed two variants counts once.
    """
    spark = wh.spark
    find_variants(wh).write.parquet(f"{out_path}/_variants")
    variants = spark.read.parquet(f"{out_path}/_variants")
    fact, tables, totals = wh["fact_job_posting"], {}, []
    for dimension, (table, id_col, _) in MERGED_DIMENSIONS.items():
        group = variants.filter(F.col("dimension") == dimension).select(F.col("member_id").alias(id_col), "kept_id")
        tables[table] = wh[table].join(group.filter(F.col(id_col) != F.col("kept_id")), id_col, "left_anti")
        if dimension in BRIDGES:
            bridge = wh[BRIDGES[dimension]]
            links = bridge.join(group, id_col).groupBy("fact_job_id", "kept_id").agg(F.count(F.lit(1)).alias("n"))
            tables[BRIDGES[dimension]] = bridge.join(group, id_col, "left_anti").select("fact_job_id", id_col).unionByName(
                links.select("fact_job_id", F.col("kept_id").alias(id_col)))
            surplus = links.filter("n > 1").groupBy("fact_job_id").agg(F.sum(F.col("n") - 1).alias("surplus"))
            count = f"{dimension}_count"
            fact = fact.join(surplus, "fact_job_id", "left").withColumn(
                count, (F.col(count) - F.coalesce("surplus", F.lit(0))).cast("int")).drop("surplus")
            now = links.groupBy("kept_id").agg(F.count(F.lit(1)).alias("kept_postings"))
        else:
            fact = fact.join(group, id_col, "left").withColumn(id_col, F.coalesce("kept_id", id_col)).drop("kept_id")
            now = (variants.filter(F.col("dimension") == dimension).groupBy("kept_id")
                   .agg(F.sum("postings").alias("kept_postings")))
        totals.append(now.withColumn("dimension", F.lit(dimension)))
    tables["fact_job_posting"] = fact.select(*wh["fact_job_posting"].columns)
    for name, table in tables.items():
        write_table(table, out_path, name)
    after = totals[0]
    for part in totals[1:]:
        after = after.unionByName(part)
    report = (variants.filter("member_id != kept_id").join(after, ["dimension", "kept_id"])
              .select("dimension", "member_name", "kept_name", "postings", "kept_postings"))
    return wh.replace(**{name: read_table(spark, out_path, name) for name in tables}), report
