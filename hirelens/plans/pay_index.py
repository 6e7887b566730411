"""A pay index that does not move when only the mix of roles and countries does.

The logarithm of a posting's midpoint is modelled as the sum of an effect of its quarter, its
role and its country. The least-squares equations need sums over groups of postings only. Role
effects are eliminated role by role on the cluster, so what is left to solve has one
unknown per quarter and country, however many roles and postings there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import fresh_folder
from hirelens.warehouse import Warehouse


def quarter_effects(cells: DataFrame) -> dict[str, float | None]:
    """Effect of each quarter against the one with most postings; None where the data leave it open.

    ``cells`` holds (quarter, role, country, n, y): the number of postings and the sum of their logarithms.
    """
    levels = F.explode(F.array(F.concat(F.lit("q"), F.col("quarter").cast("string")), F.concat(F.lit("c"), "country"))).alias("level")
    by_role = cells.select("role", levels, "n", "y").groupBy("role", "level").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    # A role's list has one entry per quarter and country that it occurs in.
    roles = by_role.groupBy("role").agg(F.collect_list(F.struct("level", "n")).alias("held"), (F.sum("n") / 2).alias("all"),
                                        (F.sum("y") / 2).alias("y"))
    one = roles.select("held", "all", "y", F.explode("held").alias("a"))
    values = one.groupBy("a.level").agg(F.sum(F.col("a.n") * F.col("y") / F.col("all")).alias("v")).collect()
    shared = (one.select("a", "all", F.explode("held").alias("b")).groupBy(F.col("a.level").alias("a"), F.col("b.level").alias("b"))
              .agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("all")).alias("v"))).collect()
    direct = cells.groupBy(F.concat(F.lit("q"), F.col("quarter").cast("string")).alias("q"), F.concat(F.lit("c"), "country").alias("c")).agg(
        F.sum("n").alias("n"), F.sum("y").alias("y")).collect()

    place = {level: i for i, level in enumerate(sorted(r.level for r in values))}
    left, right = np.zeros((len(place), len(place))), np.zeros(len(place))
    for r in direct:
        q, c = place[r.q], place[r.c]
        left[[q, q, c, c], [q, c, q, c]] += r.n
        right[[q, c]] += r.y
    for r in shared:
        left[place[r.a], place[r.b]] -= r.v
    for r in values:
        right[place[r.level]] -= r.v
    size, direction = np.linalg.eigh(left)
    open_ = size < 1e-9 * max(size.max(initial=0), 1)
    effect = direction[:, ~open_] @ ((direction[:, ~open_].T @ right) / size[~open_])
    postings = {}
    for r in direct:
        postings[r.q] = postings.get(r.q, 0) + r.n
    base = min(postings, key=lambda q: (-postings[q], int(q[1:])))
    out = {}
    for q in postings:
        # A difference is determined if no free direction of the equations changes it.
        free = direction[place[q], open_] - direction[place[base], open_]
        out[int(q[1:])] = float(effect[place[q]] - effect[place[base]]) if np.abs(free).max(initial=0) < 1e-6 else None
    return out


def pay_index(wh: Warehouse) -> DataFrame:
    """Pay per calendar quarter for an unchanged mix, the quarter with most postings being 100."""
    spark = wh.spark
    paid = wh.star("year", "quarter", "role", "country").filter("avg_salary > 0")
    path = fresh_folder(spark, "pay_cells")
    (paid.groupBy((F.col("year") * 4 + F.col("quarter") - 1).alias("quarter"), "role", "country")
     .agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln(F.col("avg_salary").cast("double"))).alias("y")).write.parquet(path))
    cells = spark.read.parquet(path)
    salaried = {r.quarter: r.n for r in cells.groupBy("quarter").agg(F.sum("n").alias("n")).collect()}
    effects = quarter_effects(cells) if salaried else {}
    rows = []
    for q in range(min(salaried, default=0), max(salaried, default=-1) + 1):
        effect = effects.get(q)
        rows.append((q // 4, q % 4 + 1, salaried.get(q, 0), None if effect is None else float(100 * np.exp(effect))))
    return spark.createDataFrame(rows, "year int, quarter int, salaried long, pay_index double")
