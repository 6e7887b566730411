"""Exact top-k inner-product search with M-trees.

Vectors are dealt to blocks by their nearest pivot, so a block covers a compact region. In
a task each block becomes an M-tree: pages of a few dozen vectors, inner nodes above them,
and for every entry its covering radius and its distance to the parent's centre. Since
<q, x> = <q, c> + <q, x - c> <= <q, c> + |q| d(x, c), these distances bound the score of
everything below an entry. The search opens the node with the best bound first. It skips
an entry by its stored distance before computing any product, and ends when no bound
reaches the k-th best score. Results are exact and equal to a full comparison.

The same bound keeps queries away from whole trees. A few thousand vectors known to every task
give each query k scores to beat, and it visits only the regions that can reach them.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE = 64
FANOUT = 16
BLOCK_VECTORS = 8192
QUERY_BLOCK = 4096
# Pivots are sent to every task; regions beyond this number of blocks are split by hash.
MAX_PIVOTS = 1024
# Vectors that give each query its first scores to beat; sent to every task.
SAMPLE = 2048


class Node(NamedTuple):
    """A subtree: centre, covering radius, distance to the parent's centre, and children or vectors."""

    center: np.ndarray
    radius: float
    to_parent: float
    children: list["Node"]
    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray


def build(ids: np.ndarray, vectors: np.ndarray, center: np.ndarray | None = None, to_parent: float = 0.0) -> Node:
    """An M-tree over int64 vectors."""
    center = vectors[0].astype(float) if center is None else center
    distances = np.sqrt(((vectors - center) ** 2).sum(axis=1))
    radius = float(distances.max())
    if len(ids) <= PAGE or radius == 0:
        return Node(center, radius, to_parent, [], ids, vectors, distances)
    # Spread routing objects: each is the vector farthest from those before it.
    nearest, owner, pivots = distances.copy(), np.zeros(len(ids), np.int64), [center]
    while len(pivots) < FANOUT and nearest.max() > 0:
        pivot = vectors[int(nearest.argmax())].astype(float)
        d = np.sqrt(((vectors - pivot) ** 2).sum(axis=1))
        owner[d < nearest] = len(pivots)
        nearest = np.minimum(nearest, d)
        pivots.append(pivot)
    children = [build(ids[owner == i], vectors[owner == i], p, float(np.sqrt(((p - center) ** 2).sum())))
                for i, p in enumerate(pivots) if (owner == i).any()]
    return Node(center, radius, to_parent, children, ids[:0], vectors[:0], distances[:0])


def search(root: Node, query: np.ndarray, own_id: int, k: int, least: float = -np.inf) -> list[tuple[int, int]]:
    """The k best (score, id) without ``own_id``; equal scores prefer the smaller id.

    Scores below ``least`` are not wanted and may be missing.
    """
    norm = float(np.sqrt((query.astype(float) ** 2).sum()))
    slack = 1e-9 * norm * (norm + float(np.abs(root.center).sum()) + root.radius) + 1e-6
    best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst on top
    product = float(root.center @ query)
    queue, tie = [(-(product + norm * root.radius), 0, product, root)], 0
    while queue:
        bound, _, product, node = heapq.heappop(queue)
        floor = max(least, best[0][0] if len(best) == k else -np.inf) - slack
        if -bound < floor:
            break
        for child in node.children:
            if product + norm * (child.to_parent + child.radius) >= floor:
                inner = float(child.center @ query)
                if inner + norm * child.radius >= floor:
                    tie += 1
                    heapq.heappush(queue, (-(inner + norm * child.radius), tie, inner, child))
        if len(node.ids):
            near = product + norm * node.distances >= floor
            for score, vec_id in zip((node.vectors[near] @ query).tolist(), node.ids[near].tolist(), strict=True):
                if vec_id != own_id:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -vec_id))
    return [(score, -vec_id) for score, vec_id in sorted(best, reverse=True)]


def quantized(embedding: str, scale: int) -> Column:
    """floor(scale * x) of each component, null for vectors with a null or non-finite one."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~bad, F.transform(embedding, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _nearest_pivot(pivots: np.ndarray):
    norms = (pivots ** 2).sum(axis=1)

    @F.pandas_udf("region int, distance double")
    def run(vectors: pd.Series) -> pd.DataFrame:
        x = np.array(vectors.tolist(), dtype=float).reshape(len(vectors), -1)
        region = (norms - 2 * x @ pivots.T).argmin(axis=1).astype("int32")
        return pd.DataFrame({"region": region, "distance": np.sqrt(((x - pivots[region]) ** 2).sum(axis=1))})

    return run


def scores_to_beat(queries: np.ndarray, own_ids: np.ndarray, ids: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each query within a sample of the vectors, minus infinity if there are fewer."""
    if len(ids) < k:
        return np.full(len(queries), -np.inf)
    scores = np.where(own_ids[:, None] == ids, -np.inf, queries @ sample.T)
    return np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]


def reachable(queries: np.ndarray, least: np.ndarray, regions: np.ndarray, centers: np.ndarray,
              radii: np.ndarray) -> list[np.ndarray]:
    """The regions in which each query can reach its score to beat."""
    norms = np.sqrt((queries ** 2).sum(axis=1))[:, None]
    slack = 1e-9 * norms * (norms + np.abs(centers).sum(axis=1) + radii) + 1e-6
    return [regions[row] for row in queries @ centers.T + norms * radii + slack >= least[:, None]]


def _visits(ids: np.ndarray, sample: np.ndarray, k: int, regions: np.ndarray, centers: np.ndarray, radii: np.ndarray):
    @F.pandas_udf("least double, regions array<int>")
    def run(query_ids: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        queries = np.array(vectors.tolist(), dtype=float).reshape(len(vectors), -1)
        least = scores_to_beat(queries, query_ids.to_numpy(), ids, sample, k)
        return pd.DataFrame({"least": least, "regions": reachable(queries, least, regions, centers, radii)})

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products over all other vectors.

    Both tables have ``vec_id`` and ``vector``, an array of longs of one common length. Equal
    scores rank by the smaller id. Rows with a null id or vector take no part, a query never
    finds its own id, and with fewer than k other vectors all are returned. Repeated query
    rows count once. An empty table gives no result.
    """
    known = vectors.filter("vec_id is not null and vector is not null").select("vec_id", "vector").checkpoint()
    asked = (queries.filter("vec_id is not null and vector is not null")
             .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).dropDuplicates(["query_id"]))
    n, n_queries = known.count(), asked.count()
    pivots = min(MAX_PIVOTS, 1 + n // BLOCK_VECTORS)
    found = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(pivots, SAMPLE)).toPandas()
    out = "query_id long, vec_id long, score long"
    if found.empty:
        return asked.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    sample = np.array(found["vector"].tolist(), dtype=float)
    placed = known.withColumn("near", _nearest_pivot(sample[:pivots])("vector")).select("vec_id", "vector", "near.*")
    blocks = placed.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("parts"),
                                          F.max("distance").alias("radius")).checkpoint()
    known_regions = blocks.toPandas()  # one row per pivot at most
    regions = known_regions["region"].to_numpy()
    query_blocks = 1 + n_queries // QUERY_BLOCK
    parts = F.broadcast(blocks.select("region", "parts"))
    placed = (placed.join(parts, "region")
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    # Queries meet the trees in blocks: one row per query and tree that it must visit.
    visit = _visits(found["vec_id"].to_numpy(), sample, k, regions, sample[regions], known_regions["radius"].to_numpy())
    turns = (asked.withColumn("turn", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
             .withColumn("visit", visit("query_id", "query"))
             .select("query_id", "query", "turn", "visit.least", F.explode("visit.regions").alias("region"))
             .join(parts, "region").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))

    def run(data: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(data) and len(ask):
            tree = build(data["vec_id"].to_numpy(), np.array(data["vector"].tolist(), dtype=np.int64))
            for query_id, query, least in zip(ask["query_id"].tolist(), ask["query"], ask["least"].tolist(), strict=True):
                rows += [(query_id, vec_id, score) for score, vec_id in search(tree, np.asarray(query), query_id, k, least)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    key = ["region", "part", "turn"]
    hits = (placed.select(*key, "vec_id", "vector").groupBy(*key)
            .cogroup(turns.select(*key, "query_id", "query", "least").groupBy(*key)).applyInPandas(run, out))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
