"""Connected components of an edge list, as iterative DataFrame jobs.

Each round applies a large-star and a small-star step: every vertex hands its larger
neighbours, then its smaller ones, to the smallest vertex it knows. Stars merge until
each component is one star around its smallest vertex, after a number of rounds that
grows with the logarithm of the longest path. There is no round limit: the loop ends
when a round changes no edge. Edges are checkpointed to the shared work folder every
round, so the plan stays short and a lost executor repeats one round only. Two numbers
per round reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import work_root


def _joining(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    above = {}

    def top(vertex: int) -> int:
        while (up := above.get(vertex, vertex)) != vertex:
            above[vertex] = vertex = above.get(up, up)
        return vertex

    for batch in batches:
        joins = []
        for src, dst in zip(batch["src"].tolist(), batch["dst"].tolist()):
            a, b = top(src), top(dst)
            joins.append(a != b)
            above[a] = b
        yield batch[joins]


def joining_edges(edges: DataFrame) -> DataFrame:
    """Edges with the same components, without those whose ends are connected by earlier edges of the same task.

    A dense group has far more edges than vertices; fewer than its vertices remain in each task.
    """
    return edges.select("src", "dst").mapInPandas(_joining, edges.select("src", "dst").schema)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return (both.filter("dst > src").join(least, "src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst"))).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = (edges.join(least, "src").filter("dst > least")
             .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
    return moved.unionByName(least.withColumnRenamed("least", "dst")).distinct()


def star_edges(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex that is not the smallest of its component.

    ``edges`` has ``src`` and ``dst`` of one orderable type; direction, repeats and loops do
    not matter, and edges with a null end are ignored.
    """
    work_root(edges.sparkSession)
    stars = (edges.filter("src <> dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    state = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return stars.select(F.col("src").alias("id"), F.col("dst").alias("component"))
        state = found
        stars = _small_star(_large_star(stars)).checkpoint()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) where component is the smallest id reachable from id.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` of the same type.
    Vertices without edges form their own component.
    """
    return (vertices.select("id").distinct().join(star_edges(edges), "id", "left")
            .withColumn("component", F.coalesce("component", "id")))
