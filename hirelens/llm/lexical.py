"""Exact ranking of documents for short texts by their shared terms, over trees of documents.

Documents keep only the terms that some item asks for, most frequent first, so that documents
with the same frequent terms share the upper part of a path. Each task builds such trees over its
documents. A subtree knows the highest count of every term and the lowest length measure in it;
together they bound the score of all its documents. An item searches a tree depth first, the most
promising branch first, and leaves out every subtree that cannot reach its k best documents so far.
"""

from __future__ import annotations

import itertools
import math
import os
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from hirelens.session import fresh_folder

# Items searched for in one pass over the documents.
ITEMS = 2048
# Term counts of one tree's documents, and documents below which a subtree is not split further.
CELLS = 1 << 24
LEAF = 64
# Stands for a null id while documents are compared, so that it comes last.
LAST_ID = (1 << 63) - 1

_RANKED = [StructField("rank", IntegerType()), StructField("doc_id", LongType()), StructField("score", LongType())]

_KEPT = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
_FOLD = bytes(b + 32 if chr(b) in string.ascii_uppercase else b if b in _KEPT else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Stretches of ASCII letters, digits and anything beyond ASCII, with A to Z in lower case."""
    return (text or b"").translate(_FOLD).split()


def _restrict(vocabulary: dict[bytes, int]):
    """Each document's number of terms, and the asked terms in it with their counts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, held, counts = [], [], []
            for text in batch["text"]:
                terms = terms_of(text)
                found = [(vocabulary[t], n) for t, n in Counter(terms).items() if t in vocabulary]
                length.append(len(terms))
                held.append(np.array([t for t, _ in found], "<i4").tobytes())
                counts.append(np.array([n for _, n in found], "<i4").tobytes())
            yield pd.DataFrame({"id": batch["id"], "length": length, "terms": held, "counts": counts})

    return run


def _document_frequencies(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=size)
        term = np.flatnonzero(total)
        yield pd.DataFrame({"term": term, "docs": total[term]})

    return run


def _parts(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What each count adds to a score before the term's weight; grows with the count, falls with m."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * m)


class TermTree:
    """Documents as paths of terms, most frequent first, with bounds for every subtree.

    ``paths`` hold the terms of each document in ascending order, ``counts`` how often each occurs.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, paths: list[np.ndarray], counts: list[np.ndarray], size: int):
        keys = [p.astype(">u4").tobytes() for p in paths]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        keys = [keys[i] for i in order]
        self.ids, self.m = ids[order], m[order]
        self.counts = np.zeros((len(ids), size), np.int32)
        for row, i in enumerate(order):
            self.counts[row, paths[i]] = counts[i]
        self.begin, self.end, self.children = [0], [len(keys)], [range(0)]
        node = 0
        while node < len(self.begin):
            cuts = self._split(keys, self.begin[node], self.end[node])
            self.children[node] = range(len(self.begin), len(self.begin) + len(cuts) - 1)
            self.begin += cuts[:-1]
            self.end += cuts[1:]
            self.children += [range(0)] * (len(cuts) - 1)
            node += 1
        self.most = np.zeros((len(self.begin), size), np.int32)
        self.least = np.zeros(len(self.begin), np.int64)
        # Children come after their parents.
        for node in reversed(range(len(self.begin))):
            below = self.children[node]
            rows = slice(below.start, below.stop) if below else slice(self.begin[node], self.end[node])
            self.most[node] = (self.most if below else self.counts)[rows].max(0)
            self.least[node] = (self.least if below else self.m)[rows].min()

    @staticmethod
    def _split(keys: list[bytes], begin: int, end: int) -> list[int]:
        """Where the paths of a subtree part; short neighbouring branches stay together."""
        if end - begin <= LEAF or keys[begin] == keys[end - 1]:
            return [end]
        shared = len(os.path.commonprefix([keys[begin], keys[end - 1]])) // 4 * 4
        cuts = [begin]
        branch = begin
        for i in range(begin + 1, end + 1):
            if i == end or keys[i][shared:shared + 4] != keys[branch][shared:shared + 4]:
                if i - cuts[-1] > LEAF and branch > cuts[-1]:
                    cuts.append(branch)
                branch = i
        return [*cuts, end]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]):
        """The ``k`` best (scores, ids) of this tree and of ``best``, in order."""
        waiting = [(self._bounds(range(1), terms, weights)[0], 0)]
        while waiting:
            bound, node = waiting.pop()
            # An equal score can still win by its id.
            if bound == 0 or len(best[0]) == k and bound < best[0][-1]:
                continue
            below = self.children[node]
            if below:
                waiting += sorted(zip(self._bounds(below, terms, weights).tolist(), below, strict=True))
                continue
            rows = slice(self.begin[node], self.end[node])
            scores = _parts(self.counts[rows, terms].astype(np.int64), self.m[rows, None]) @ weights
            good = scores >= max(1, best[0][-1] if len(best[0]) == k else 1)
            if good.any():
                scores, ids = np.append(best[0], scores[good]), np.append(best[1], self.ids[rows][good])
                order = np.lexsort((ids, -scores))[:k]
                best = scores[order], ids[order]
        return best

    def _bounds(self, nodes: range, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        rows = slice(nodes.start, nodes.stop)
        return _parts(self.most[rows, terms].astype(np.int64), self.least[rows, None]) @ weights


def _search(asked: list[tuple[np.ndarray, np.ndarray]], rank: np.ndarray, docs: int, terms: int, k: int):
    """The best documents of a task for every item, as (item, id, score)."""
    size = len(rank)

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[TermTree]:
        for batch in batches:
            for first in range(0, len(batch), max(LEAF, CELLS // size)):
                rows = batch.iloc[first:first + max(LEAF, CELLS // size)]
                paths, counts = [], []
                for held, n in zip(rows["terms"], rows["counts"], strict=True):
                    path = rank[np.frombuffer(held, "<i4")]
                    order = np.argsort(path)
                    paths.append(path[order])
                    counts.append(np.frombuffer(n, "<i4")[order])
                yield TermTree(rows["id"].to_numpy(), 75 + 25 * rows["length"].to_numpy() * docs // terms, paths, counts, size)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for tree in trees(batches):
            best = [tree.search(*item, k, found) for item, found in zip(asked, best, strict=True)]
        item = np.repeat(np.arange(len(asked)), [len(ids) for _, ids in best])
        if len(item):
            yield pd.DataFrame({"item": item, "id": np.concatenate([ids for _, ids in best]),
                                "score": np.concatenate([scores for scores, _ in best])})

    return run


def _rank_block(docs: DataFrame, items: list[list[bytes]], k: int) -> DataFrame:
    """(item, id, score) of the best documents for a block of items, numbered as they are given."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for terms in items for t in terms}))}
    folder = fresh_folder(spark, "terms")
    docs.mapInPandas(_restrict(vocabulary), "id long, length long, terms binary, counts binary").write.parquet(folder)
    vectors = spark.read.parquet(folder)
    n_docs, n_terms = vectors.filter("length > 0").agg(F.count("length"), F.coalesce(F.sum("length"), F.lit(0))).first()
    found = (vectors.select("terms").mapInPandas(_document_frequencies(len(vocabulary)), "term int, docs long")
             .groupBy("term").agg(F.sum("docs").alias("docs")).toPandas())
    df = np.zeros(len(vocabulary), np.int64)
    df[found["term"]] = found["docs"]
    rank = np.empty(len(df), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    asked = []
    for terms in items:
        times = Counter(vocabulary[t] for t in terms)
        weights = [n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df[t]) + 1))) for t, n in times.items()]
        asked.append((rank[list(times)], np.array(weights, np.int64)))
    return vectors.filter("length(terms) > 0").mapInPandas(_search(asked, rank, n_docs, n_terms, k), "item int, id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id") -> DataFrame:
    """The ``k`` documents that share most with each item, as (item, rank, document, score).

    A rare term counts more, repeats count ever less, and long documents need more of them. Scores
    are whole numbers; equal ones are ranked by the smaller id, null ids last. Repeated documents are
    ranked one by one, repeated rows of ``items`` count as one, and items with equal ids but different
    texts are ranked apart. Null and empty texts match nothing; other columns are ignored.

    Items are searched for in blocks of ``ITEMS``, each in one pass over all documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.col(text_col).cast("binary").alias("text"))
    named = items.select(F.col(item_col).alias("item_id"), F.col(text_col).cast("binary").alias("text")).distinct()
    names = StructType([StructField("item", IntegerType()), named.schema["item_id"]])
    out = spark.createDataFrame([], StructType([named.schema["item_id"], *_RANKED]))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    asked = ((row.item_id, terms) for row in named.toLocalIterator() if (terms := terms_of(row.text)))
    while block := list(itertools.islice(asked, ITEMS)):
        found = _rank_block(texts, [terms for _, terms in block], k).withColumn("rank", F.row_number().over(best))
        ids = spark.createDataFrame([(number, item_id) for number, (item_id, _) in enumerate(block)], names)
        out = out.unionByName(found.filter(F.col("rank") <= k).join(F.broadcast(ids), "item").select(
            "item_id", "rank", F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "score"))
    return out
