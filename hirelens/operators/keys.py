"""Surrogate keys numbered without a single-task sort.

A global ``row_number`` would pull every row into one task. Instead each row gets a
bucket that is a pure function of its natural key (a hash), rows are numbered in
key order inside their bucket, and each bucket is shifted by the running total of
the buckets before it. Ids are distinct, dense from ``start + 1`` and depend only
on the keys and the bucket count, never on Spark settings or how the input was partitioned, so a
second run yields the same ids. (Range partitioning would sort globally, but its
boundaries come from random samples that differ between the two branches.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Buckets of one numbering: each is numbered by one task, whatever the session's settings.
BUCKETS = 1024


def _order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def number_rows(df: DataFrame, key_cols: list[str], id_col: str, start: Column | int = 0,
                id_type: str = "int", buckets: int = BUCKETS, major: str | None = None) -> DataFrame:
    """Add ``id_col``: distinct ids start + 1 ... start + count, one per (unique) key.

    ``start`` may be a literal or a literal column (e.g. the current maximum id).
    With ``major`` (a low-cardinality column such as a load month), every id of a
    smaller ``major`` value is below every id of a larger one.
    """
    groups = [major, "_bucket"] if major else ["_bucket"]
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)))
    numbered = bucketed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*groups).orderBy(*_order(key_cols))))
    sizes = bucketed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_size"))
    # One row per (major value and) bucket: a small table, ordered in one window and broadcast.
    offsets = sizes.select(
        *groups,
        F.sum("_size").over(Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (numbered.join(F.broadcast(offsets), groups)
            .withColumn(id_col, (start_col + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos")).cast(id_type))
            .drop("_bucket", "_pos", "_before"))
