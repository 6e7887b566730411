"""The dataset manifest against trees hashed in plain Python. All rows are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def path(tree: list[list[str]], i: int) -> list[tuple[str, str]]:
    out = []
    for level in tree[:-1]:
        first = i // 8 * 8
        out.append(("".join(level[first:i]), "".join(level[i + 1:first + 8])))
        i //= 8
    return out


def expected(rows: list[tuple], changed: dict) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[g] = levels([leaf(r) for r in groups[g]])
    top = levels([trees[g][-1][0] for g in names])
    out = []
    for place, g in enumerate(names):
        for i, row in enumerate(groups[g]):
            up = path(trees[g], i) + path(top, place)
            folded = manifest.fold(leaf((*row[:4], changed.get(row[4], row[4]))), up)
            out.append((row[0], leaf(row), trees[g][-1][0], top[-1][0], digest("".join(a + b for a, b in up)), folded,
                        folded == top[-1][0]))
    return sorted(out, key=str)


ROWS = [(i, f"s{i % 3}", "en", i, f"Text {i}", 1) for i in range(700)]
ROWS += [(i, None, None, None, None, None) for i in range(700, 709)]
ROWS += [(709, "s", "", 0, "", 0), (710, "ü", "é", 5, "long " * 50_000, 0), (None, None, "en", 1, "Text x", 0)]
ROWS += [ROWS[0], ROWS[0], (*ROWS[1][:4], "other", 1)]


@pytest.mark.parametrize("height", [2, 4])
def test_equals_trees_in_plain_python(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "SPAN", 8 ** height)
    docs = spark.createDataFrame(ROWS, DOCS).repartition(5)
    text = F.when(F.col("text") == "Text 7", "text 7").otherwise(F.col("text"))
    found = manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    proved = manifest.prove(manifest.build(docs, found))
    assert sorted((tuple(r) for r in proved.collect()), key=str) == expected(ROWS, {"Text 7": "text 7"})
    assert proved.filter("not verified").select("id").collect() == [(7,)]


def test_storage_order_keeps_subtrees_together():
    for height in range(5):
        places = [manifest.address(d, np.arange(8 ** d), height) for d in range(height + 1)]
        assert sorted(np.concatenate(places).tolist()) == list(range(manifest.tree_size(height)))
    # Below the upper three levels of a tree of height 4, each part of two levels fills one stretch.
    upper, leaves = manifest.address(3, np.arange(512), 4), manifest.address(4, np.arange(4096), 4).reshape(512, 8)
    assert (leaves == upper[:, None] + 1 + np.arange(8)).all()


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame(ROWS[:1], DOCS)
    built = manifest.build(one)
    row = manifest.prove(built).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == built.root() == leaf(ROWS[0])
    assert row.proof_sha256 == digest("") and row.verified
    none = manifest.build(one.filter("false"))
    assert none.root() is None and manifest.prove(none).count() == 0
