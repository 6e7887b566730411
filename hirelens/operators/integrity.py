"""Integrity checks the model declares as constraints and Parquet cannot enforce.

Each check is one set-based job: counters against bridges, attributes hidden by
the member record, late arrivals, and foreign keys (anti-joins on integer keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.schema import FOREIGN_KEYS, NAME_DIMENSIONS, NATURAL_KEYS, WAREHOUSE_TABLES
from hirelens.sources.feed import micros_after_midnight
from hirelens.warehouse import Warehouse

DAY_MICROS = 86_400_000_000


def counter_reconciliation(staged: DataFrame) -> DataFrame:
    """Postings whose declared skill or benefit count differs from the list they carry.

    ``staged`` holds valid postings with their cleaned lists and the declared
    counters (``declared_skill_count``, ``declared_benefit_count``).
    """
    counters = F.array(
        F.struct(F.lit("skill_count").alias("counter"), F.col("declared_skill_count").alias("declared"),
                 F.size("skills").alias("actual")),
        F.struct(F.lit("benefit_count").alias("counter"), F.col("declared_benefit_count").alias("declared"),
                 F.size("benefits").alias("actual")))
    rows = staged.select("source_job_id", F.explode(counters).alias("c")).select("source_job_id", "c.*")
    return rows.filter(F.col("declared").isNotNull() & (F.col("declared") != F.col("actual")))


def company_attribute_conflicts(staged: DataFrame) -> DataFrame:
    """Companies whose valid postings disagree on (size, industry, sector, website, ticker)."""
    attrs = F.struct("company_size", "industry", "sector", "website", "ticker")
    return (staged.groupBy("company_name")
            .agg(F.count_distinct(attrs).alias("versions"),
                 F.count(F.lit(1)).alias("postings"),
                 F.min_by("industry", "source_job_id").alias("chosen_industry"))
            .filter(F.col("versions") >= 2))


def late_arrivals_by_portal(raw: DataFrame, days: int = 30) -> DataFrame:
    """Per portal, delivered rows arriving more than ``days`` after the posting day began (UTC)."""
    delay = micros_after_midnight(F.col("ingested_at"), F.col("posted_date"))
    rows = raw.filter(F.col("posted_date").isNotNull()).select("portal_name", delay.alias("_delay"))
    out = rows.groupBy("portal_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > days * DAY_MICROS, F.lit(1))).alias("late_rows"),
        F.max("_delay").alias("_max"))
    return out.select("portal_name", "rows", "late_rows",
                      (F.col("late_rows") / F.col("rows")).cast("double").alias("late_share"),
                      F.floor(F.col("_max") / F.lit(DAY_MICROS)).cast("int").alias("max_delay_days"))


def orphan_references(wh: Warehouse, names: Warehouse | None = None) -> DataFrame:
    """Referencing rows per foreign key and missing parent member.

    Missing members are named from ``names`` (e.g. the last good copy of the
    dimensions) when given, else shown by key. Constraints without orphans give no row.
    """
    parts = []
    for constraint, (child, col, parent, key) in FOREIGN_KEYS.items():
        orphans = (wh[child].select(F.col(col).alias("_key"))
                   .join(wh[parent].select(F.col(key).alias("_key")), "_key", "left_anti")
                   .groupBy("_key").agg(F.count(F.lit(1)).alias("rows")))
        label = F.col("_key").cast("string")
        if names is not None and parent != "fact_job_posting":
            ref = names[parent]
            name_col = next((c for c in ref.columns if c.endswith("_name") or c == "experience_text"), key)
            if parent == "dim_location":
                name_expr = F.concat_ws(", ", "country", "city")
            elif parent == "dim_job":
                name_expr = F.concat_ws(" / ", "job_title", "role")
            elif parent == "dim_time":
                name_expr = F.col("full_date").cast("string")
            else:
                name_expr = F.col(name_col)
            lookup = ref.select(F.col(key).alias("_key"), name_expr.alias("_name"))
            orphans = orphans.join(lookup, "_key", "left")
            label = F.coalesce(F.col("_name"), label)
        elif names is not None:
            lookup = names["fact_job_posting"].select(F.col("fact_job_id").alias("_key"),
                                                      F.col("source_job_id").cast("string").alias("_name"))
            orphans = orphans.join(lookup, "_key", "left")
            label = F.coalesce(F.col("_name"), label)
        parts.append(orphans.select(F.lit(constraint).alias("constraint_name"), label.alias("member_name"),
                                    F.col("rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def remove_members(wh: Warehouse, dimension: str, names: list[str]) -> Warehouse:
    """A copy of the warehouse whose dimension has lost the named members, used or not."""
    table, _, name_col = NAME_DIMENSIONS[dimension]
    return wh.replace(**{table: wh[table].filter(~F.col(name_col).isin(names))})


def duplicate_keys(wh: Warehouse) -> DataFrame:
    """Per table and kind of key, the values held by several rows and the rows beyond one each.

    A key with a null part never counts as repeated.
    """
    keys = [(t, "primary", wh[t].columns[:2 if t.startswith("bridge_") else 1]) for t in WAREHOUSE_TABLES]
    keys += [(t, "natural", columns) for t, columns in NATURAL_KEYS.items()]
    parts = []
    for table, kind, columns in keys:
        repeated = wh[table].dropna(subset=columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        parts.append(repeated.agg(F.count(F.lit(1)).alias("repeated_keys"),
                                  F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("surplus_rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(kind).alias("key_kind"), "repeated_keys",
                             "surplus_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
