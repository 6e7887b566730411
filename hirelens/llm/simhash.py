"""Near-duplicate documents by SimHash, searched with covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its word-shingle hashes
have it. Two fingerprints are linked when they differ in at most ``radius`` bits.

The search keeps 2**(radius + 1) - 1 tables. Every bit position gets a non-zero vector
of radius + 1 bits, and table v keeps the positions whose vector has an odd overlap with
v. At most ``radius`` differing positions never span the whole vector space, so some v is
orthogonal to all of them: that table masks every difference away, and the pair meets
there. No linked pair can be missed, whatever the data.

Copies collapse into one fingerprint before the search. Buckets with more than
``BLOCK`` fingerprints are dealt out as pairs of blocks, so no task holds a whole hot
bucket. Each block pair returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.graph import star_edges
from hirelens.session import work_root

SEED = 42
# Fingerprints of one bucket that are compared inside one task.
BLOCK = 4096
# Shingles whose bits are counted at once; bounds the memory of a long text.
_CHUNK = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a text; zero for one without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), dtype="<u8", count=last)
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, last, _CHUNK):
        bits = np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp) per row, fp being the fingerprint's 64 bits as a signed long."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    # Only the text passes through Python, so that ids beside a null id stay whole numbers.
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.pandas_udf(run, "long")(text_col).alias("fp"))


def covering_masks(radius: int) -> list[int]:
    """The tables' masks over 64 bits, as signed longs."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    masks = [sum(1 << i for i, phi in enumerate(vectors) if (phi & v).bit_count() % 2)
             for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(cell: np.ndarray, fp: np.ndarray, radius: int) -> np.ndarray:
    """The index of each row's root, rows being linked within their cell; rows are sorted by cell."""
    root = np.arange(len(fp))
    near = np.arange(len(fp))
    step = 0
    while len(near):
        step += 1
        near = near[near + step < len(fp)]
        near = near[cell[near + step] == cell[near]]
        a = near[np.bitwise_count((fp[near] ^ fp[near + step]).view(np.uint64)) <= radius]
        b = a + step
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            if len(a):
                np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
                while (root[root] != root).any():
                    root = root[root]
    return root


def _link_cells(radius: int):
    def links(cell: np.ndarray, fp: np.ndarray) -> pd.DataFrame:
        root = _forest(cell, fp, radius)
        moved = np.flatnonzero(root != np.arange(len(fp)))
        return pd.DataFrame({"src": fp[moved], "dst": fp[root[moved]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, fp = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            cell = np.concatenate([cell, batch["cell"].to_numpy()])
            fp = np.concatenate([fp, batch["fp"].to_numpy()])
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            yield links(cell[:whole], fp[:whole])
            cell, fp = cell[whole:], fp[whole:]
        yield links(cell, fp)

    return run


def near_links(fps: DataFrame, radius: int) -> DataFrame:
    """(src, dst) links that connect all of the distinct ``fp`` values within ``radius`` bits."""
    tables = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in covering_masks(radius)]))
    hashed = fps.select("fp", tables.alias("table", "key"))
    shared = (hashed.groupBy("table", "key").agg(F.count("*").alias("n")).filter("n > 1")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    cells = (hashed.join(shared, ["table", "key"])
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("fp", F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(_link_cells(radius), "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits), component_id and group.

    ``component_id`` is the smallest document id that links lead to, the document itself
    included; ``group`` tells groups apart even if they share that id. Null and empty texts have fingerprint zero and link like any other. A row
    without an id is searched too but never names a component, unless none of its group has
    an id: then component_id is null. Repeated rows are returned as often as they occur, and
    other columns of ``docs`` are ignored.
    """
    work_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = star_edges(near_links(nodes.select("fp"), radius)).select(F.col("id").alias("fp"), "component")
    grouped = nodes.join(roots, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "component").select("fp", "component_id", F.col("component").alias("group"))
    return marked.join(named, "fp").select("doc_id", hex_digits("fp").alias("fingerprint"), "component_id", "group")


def hex_digits(name: str) -> Column:
    return F.lower(F.lpad(F.hex(name), 16, "0"))


def keep_representatives(docs: DataFrame, groups: DataFrame, shingle_words: int = 4) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their group in ``groups``, one row for each group.

    ``groups`` comes from ``near_duplicates`` with the same ``shingle_words``. Rows that share
    an id are told apart by their fingerprints, so different texts under one id both stay.
    Rows without an id stay: nothing tells which group they belong to.
    """
    @F.pandas_udf("string")
    def digits(texts: pd.Series) -> pd.Series:
        return pd.Series([f"{fingerprint(t, shingle_words):016x}" for t in texts], dtype=object)

    # The result of a deterministic function would be checked for nulls before the join, for every text and not just those of repeated ids.
    digits = digits.asNondeterministic()
    names = F.max((F.col("doc_id") == F.col("component_id")).cast("int")).alias("_names")
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("_copies"), names).filter("_names = 1")
    kept = (groups.filter("doc_id = component_id").groupBy("doc_id", "group")
            .agg(F.min("fingerprint").alias("_fingerprint")).select("doc_id", "_fingerprint"))
    once = docs.join(ids.filter("_copies = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = (docs.join(ids.filter("_copies > 1").select("doc_id"), "doc_id", "left_semi")
                .withColumn("_fingerprint", digits("text")).join(kept, ["doc_id", "_fingerprint"], "left_semi")
                .dropDuplicates(["doc_id", "_fingerprint"]))
    return (once.select(*docs.columns).unionByName(repeated.select(*docs.columns))
            .unionByName(docs.filter(F.col("doc_id").isNull())))
