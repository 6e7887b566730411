"""Measures, rankings and calendar spans shared by the questions.

* ``postings``: fact rows (or bridge rows when grouped by a member);
* ``jobs``: openings, a null job_count counting one;
* ``salaried`` / ``avg_salary``: postings with both salary bounds and the mean
  midpoint. The sum stays an exact decimal and is divided once, as a double.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def salary_aggs() -> list[Column]:
    salaried = F.count("avg_salary")
    return [
        F.count(F.lit(1)).alias("postings"),
        salaried.alias("salaried"),
        F.try_divide(F.sum(F.col("min_salary") + F.col("max_salary")).cast("double"),
                     (salaried * 2).cast("double")).alias("avg_salary"),
    ]


def demand_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("postings"), F.sum("jobs").cast("long").alias("jobs")]


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ranked(df: DataFrame, order: list[Column], n: int | None, partition: list[str] | None = None,
           name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` by ``order`` (optionally per partition) and keep ranks 1..n.

    A filter on ``row_number`` plans as a window group limit, so each task keeps only
    its top n rows per partition before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if n is not None:
        out = out.filter(F.col(name) <= n)
    return out


def score_to_beat(scored: DataFrame, n: Column | int, partition: str, steps: int = 200) -> DataFrame:
    """Per partition a score between 0 and 1 that its ``n`` best rows reach, at most one step below the n-th best.

    Rows are only counted by score, so each task passes on a few counts however many rows it scores.
    Partitions with fewer than ``n`` rows are left out.
    """
    level = F.floor(F.col("score") * steps)
    counts = scored.groupBy(partition, level.alias("_level")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(n if isinstance(n, Column) else F.lit(n)).alias("_n"))
    reached = F.sum("_rows").over(Window.partitionBy(partition).orderBy(F.col("_level").desc()))
    return (counts.withColumn("_reached", reached).filter("_reached >= _n")
            .groupBy(partition).agg((F.max("_level") / steps).alias("to_beat")))


def month_index(year: Column, month: Column) -> Column:
    return year * 12 + (month - 1)


def span(df: DataFrame, index_col: str) -> DataFrame:
    """One row with the first and last period index present in ``df``."""
    return df.agg(F.min(index_col).alias("_first"), F.max(index_col).alias("_last"))


def zero_filled(totals: DataFrame, groups: DataFrame, bounds: DataFrame, index_col: str,
                keys: list[str], measures: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Every group for every period from the first to the last, missing cells filled.

    ``bounds`` is a one-row span: each group row is paired with it (a single-row
    broadcast) and the periods are generated per group, so no cross product of
    large inputs is formed. Cells come from ``totals`` through a null-safe left join.
    """
    periods = (groups.withColumn("_one", F.lit(1))
               .join(F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one")
               .select(*keys, F.explode(F.sequence("_first", "_last")).alias(index_col)))
    t = totals.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col(index_col).alias("_t_idx"),
                      *[F.col(m).alias(f"_t_{m}") for m in measures])
    cond = [periods[k].eqNullSafe(t[f"_t_{k}"]) for k in keys] + [periods[index_col] == t["_t_idx"]]
    joined = periods.join(t, cond, "left")
    return joined.select(*keys, index_col, *[fill(F.col(f"_t_{m}")).alias(m) for m, fill in measures.items()])


def keep(c: Column) -> Column:
    return c


def zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("long")
