"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf. Within a group, runs of eight neighbouring digests are hashed into one
until a single digest is left; the groups' digests form a tree of the same kind above them.

A tree is stored as aligned subtrees of up to 4096 leaves, one table row each, whose digests lie
in van Emde Boas order: a subtree is split at half its height, its top comes first and each part
below follows whole, laid out the same way. A path upwards then touches few stretches of memory,
whatever the size of a cache line. The roots of the subtrees are the leaves of the next level of
subtrees. A task works on one subtree at a time, so the size of a group does not matter.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hirelens.session import fresh_folder

FANOUT = 8
# Levels that a stored subtree has below its root, and the leaves that it can hold.
HEIGHT = 4
SPAN = FANOUT ** HEIGHT
WIDTH = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row as bytes: each field is a dash if null, else its byte count, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def tree_size(height: int) -> int:
    """Digests of a full subtree with ``height`` levels below its root."""
    return (FANOUT ** (height + 1) - 1) // (FANOUT - 1)


def address(depth: int, index: np.ndarray, height: int) -> np.ndarray:
    """Places of the nodes ``index``, ``depth`` levels below the root, in van Emde Boas order."""
    if height == 0:
        return np.zeros_like(index)
    top = height // 2
    if depth <= top:
        return address(depth, index, top)
    below = height - top - 1
    part, inner = np.divmod(index, FANOUT ** (depth - top - 1))
    return tree_size(top) + part * tree_size(below) + address(depth - top - 1, inner, below)


def _levels(leaves: int, height: int) -> Iterator[tuple[int, np.ndarray]]:
    """From the leaves up to below the root: the depth of each level and the places of its nodes."""
    for depth in range(height, 0, -1):
        yield depth, address(depth, np.arange(leaves), height)
        leaves = -(-leaves // FANOUT)


def build_subtree(leaves: Sequence[bytes], height: int) -> bytes:
    """All digests of a subtree in storage order; places without a node stay zero."""
    nodes = np.zeros((tree_size(height), WIDTH), np.uint8)
    level = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, WIDTH)
    nodes[address(height, np.arange(len(level)), height)] = level
    for depth, places in _levels(len(level), height):
        text, run = nodes[places].tobytes().hex().encode(), 2 * WIDTH * FANOUT
        above = b"".join(sha256(text[i:i + run]).digest() for i in range(0, len(text), run))
        level = np.frombuffer(above, np.uint8).reshape(-1, WIDTH)
        nodes[address(depth - 1, np.arange(len(level)), height)] = level
    return nodes.tobytes()


def sibling_paths(nodes: bytes, leaves: int, height: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf and level up to the subtree's root, the digests left and right of its run's node."""
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, WIDTH)
    levels = [stored[places].tobytes().hex() for _, places in _levels(leaves, height)]
    digest, run = 2 * WIDTH, 2 * WIDTH * FANOUT
    for leaf in range(leaves):
        path = []
        for text in levels:
            at, first = leaf * digest, leaf // FANOUT * run
            path.append((text[first:at], text[at + digest:first + run]))
            leaf //= FANOUT
        yield path


def fold(digest: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that a digest leads to, given what stands left and right of it on each level."""
    for left, right in path:
        digest = sha256((left + digest + right).encode()).hexdigest()
    return digest


def _subtree_column(leaves: pd.Series, height: pd.Series) -> pd.Series:
    return pd.Series([build_subtree(d, h) for d, h in zip(leaves, height, strict=True)], dtype=object)


def _path_column(nodes: pd.Series, leaves: pd.Series, height: pd.Series) -> pd.Series:
    return pd.Series([[[[left, right] for left, right in path] for path in sibling_paths(*subtree)]
                      for subtree in zip(nodes, leaves, height, strict=True)], dtype=object)


def _proof_column(nodes: pd.Series, height: pd.Series, above: pd.Series, found: pd.Series) -> pd.Series:
    """Per leaf the digest of all its siblings up to the top, and the root that its found digest leads to."""
    out = []
    for tree, levels, upper, digests in zip(nodes, height, above, found, strict=True):
        upper = [tuple(pair) for pair in upper]
        proofs = []
        for path, digest in zip(sibling_paths(tree, len(digests), levels), digests, strict=True):
            path += upper
            siblings = "".join([left + right for left, right in path])
            proofs.append([sha256(siblings.encode()).hexdigest(), fold(digest.hex(), path)])
        out.append(proofs)
    return pd.Series(out, dtype=object)


def _store(table: DataFrame, folder: str) -> DataFrame:
    """Write a table and read it back, so that a lost executor costs one step only."""
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _placed(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Rows with their ``position`` in their ``tree`` by ``order``, and the ``total`` of its rows.

    Sorted ranges are counted and shifted by the ranges before them, so no tree is sorted in one task.
    """
    ranges = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)))
    rows = _store(ranges, f"{folder}/sorted")
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return (rows.join(_store(shifts, f"{folder}/shifts"), ["tree", "part"])
            .withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _build_trees(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Tables of subtrees over (tree, position, total, digest, ...), from the leaves up."""
    subtree = pandas_udf(_subtree_column, "binary")
    # As many levels as it takes to leave one digest, or as a subtree can hold.
    height = sum((F.col("total") > FANOUT ** level).cast("int") for level in range(HEIGHT))
    levels = []
    while not levels or not nodes.isEmpty():
        carried = [c for c in nodes.columns if c not in ("tree", "total", "position")]
        blocks = nodes.groupBy("tree", "total", F.floor(F.col("position") / SPAN).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("position", *carried))).alias("leaves"))
        blocks = blocks.withColumn("height", height).withColumn("nodes", subtree("leaves.digest", "height"))
        levels.append(_store(blocks, f"{folder}/subtrees-{len(levels)}"))
        nodes = levels[-1].filter(F.col("total") > SPAN).select(
            "tree", F.ceil(F.col("total") / SPAN).alias("total"), F.col("block").alias("position"), _root().alias("digest"))
    return levels


def _root() -> Column:
    return F.substring("nodes", 1, WIDTH)


def _leaves(subtrees: DataFrame) -> DataFrame:
    """Every leaf of subtrees that know their ``path`` to the top, with its own path."""
    paths = pandas_udf(_path_column, "array<array<array<string>>>")
    kept = [c for c in subtrees.columns if c not in ("total", "block", "leaves", "height", "nodes", "path")]
    own = F.arrays_zip("leaves", paths("nodes", F.size("leaves"), "height").alias("own"))
    return subtrees.select(*kept, "path", F.explode(own).alias("l")).select(
        *kept, F.col("l.leaves").alias("leaf"), F.concat("l.own", "path").alias("path"))


def _lowest(levels: list[DataFrame], tops: DataFrame, folder: str) -> DataFrame:
    """The subtrees that hold the rows, each with its ``path`` to the top and its tree's columns of ``tops``."""
    below = None
    for number, blocks in reversed(list(enumerate(levels))):
        known = blocks.filter(F.col("total") <= SPAN).join(tops, "tree")
        if below is not None:
            known = known.unionByName(blocks.filter(F.col("total") > SPAN).join(below, ["tree", "block"]))
        if number:
            below = _store(_leaves(known).withColumn("block", F.col("leaf.position")).drop("leaf"), f"{folder}-{number}")
    return known


@dataclasses.dataclass(frozen=True)
class Manifest:
    """Stored trees, as tables of subtrees from the leaves up: one per group, and one over the groups' roots."""

    groups: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole dataset."""
        top = self.top[-1].select(F.lower(F.hex(_root()))).first()
        return top and top[0]


def build(docs: DataFrame, found: Column | None = None, fields: Sequence[str] = FIELDS, id_col: str = "doc_id",
          group_col: str = "lang") -> Manifest:
    """Store the trees of a table, whose groups are sorted by ``id_col``.

    ``found`` is the digest that a row has now, where that may differ from the one to record; it is
    kept beside the leaf for ``prove``. Null groups form a group of their own, which comes first. Null
    ids come first in their group, rows with equal ids are ordered by their digests, and
    repeated rows are leaves of their own. Columns that ``fields`` doesn't name are ignored.
    """
    folder = fresh_folder(docs.sparkSession, "manifest")
    digest = leaf_digest(*[F.col(c) for c in fields])
    # A mark before the name keeps a null apart from an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    # Hashed once here, since sorting by ranges reads its input twice.
    rows = _store(docs.select(tree.alias("tree"), F.col(id_col).alias("id"), digest.alias("digest"),
                              (digest if found is None else found).alias("found")), f"{folder}/rows")
    groups = _build_trees(_placed(rows, ["id", "digest", "found"], f"{folder}/groups"), f"{folder}/groups")
    roots = [blocks.filter(F.col("total") <= SPAN).select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                                          _root().alias("digest")) for blocks in groups]
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return Manifest(groups, _build_trees(_placed(every, ["name"], f"{folder}/top"), f"{folder}/top"))


def prove(manifest: Manifest) -> DataFrame:
    """Each row's digests up to the top, its proof, and whether its found digest leads to the root.

    The proof is given as the digest of all siblings from the leaf to the root, left to right.
    An empty table gives no row.
    """
    spark = manifest.top[0].sparkSession
    folder = fresh_folder(spark, "proofs")
    start = spark.createDataFrame([("", [], manifest.root())], "tree string, path array<array<string>>, root string")
    groups = _leaves(_lowest(manifest.top, start, f"{folder}/top"))
    tops = _store(groups.select(F.col("leaf.name").alias("tree"), F.lower(F.hex("leaf.digest")).alias("subroot"), "root", "path"),
                  f"{folder}/groups")
    proof = pandas_udf(_proof_column, "array<array<string>>")
    lowest = _lowest(manifest.groups, tops, f"{folder}/rows")
    rows = lowest.select("subroot", "root", F.explode(F.arrays_zip(
        "leaves", proof("nodes", "height", "path", "leaves.found").alias("proof"))).alias("r"))
    return rows.select(F.col("r.leaves.id").alias("id"), F.lower(F.hex("r.leaves.digest")).alias("leaf"), "subroot", "root",
                       F.col("r.proof")[0].alias("proof_sha256"), F.col("r.proof")[1].alias("folded_root"),
                       (F.col("r.proof")[1] == F.col("root")).alias("verified"))
