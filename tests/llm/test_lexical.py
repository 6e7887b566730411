"""Ranked lexical search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from hirelens.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(seed: int, n: int) -> str:
    # Low numbers are frequent, so that documents share paths.
    return " ".join(f"W{int(random.Random(f'{seed}-{i}').paretovariate(0.5)) % 300}" for i in range(n))


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs: list[tuple], query: str | None, k: int) -> list[tuple]:
    """(rank, doc_id, score) by the score's definition; null ids last."""
    counted = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    scored = []
    for i, c in counted:
        m = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                    for t in terms(query) if c[t])
        if score > 0:
            scored.append((-score, i is None, i or 0, i))
    return [(rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]


def documents() -> list[tuple]:
    texts = [prose(i, 5 + i % 90) for i in range(400)]
    odd = [None, "", "!?", "w1 w1 W1", "É_w2-é", prose(999, 20_000), "w299 " * 3000]
    # A large group of copies, so that scores tie.
    rows = [(i, t, "x") for i, t in enumerate([*texts, *odd, *[texts[3]] * 150])]
    random.Random(0).shuffle(rows)
    return [*rows, rows[0], (None, texts[3], None), ((1 << 60) + 1, texts[3], None)]


ITEMS = [(1, prose(3, 30)), (2, "w299 w299 w1"), (3, None), (4, "nothing shared"), (5, "É"), (5, "w7 w8"), (6, prose(3, 5)), (6, prose(3, 5))]


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical, "ITEMS", 2)
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    found = defaultdict(list)
    for r in lexical.rank_documents(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), k=20).collect():
        found[r.item_id].append((r["rank"], r.doc_id, r.score))
    expected = defaultdict(list)
    for item_id, text in dict.fromkeys(ITEMS):
        expected[item_id] += ranked(rows, text, 20)
    assert {i: sorted(f, key=str) for i, f in found.items()} == {i: sorted(e, key=str) for i, e in expected.items() if e}


def test_bounds_leave_out_most_leaves(monkeypatch):
    """Documents of two languages lie in different subtrees, so an item enters about half of them."""
    rng = np.random.default_rng(0)
    paths = [np.sort(rng.choice(np.arange(side * 50, side * 50 + 50), 12, replace=False)) for side in (0, 1) for _ in range(1000)]
    counts = [rng.integers(1, 5, 12).astype(np.int32) for _ in paths]
    m = rng.integers(80, 200, len(paths))
    tree = lexical.TermTree(np.arange(len(paths)), m, paths, counts, 100)
    leaves = sum(not c for c in tree.children)
    entered = []
    parts = lexical._parts
    monkeypatch.setattr(lexical, "_parts", lambda c, m: (entered.append(np.shares_memory(m, tree.m)), parts(c, m))[1])
    asked, weights = np.array([3, 17, 40]), np.array([900, 1500, 700])
    scores, ids = tree.search(asked, weights, 10, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    every = np.array([sum(w * parts(int(c[p == t][0]), m) for t, w in zip(asked, weights) if t in p)
                      for p, c, m in zip(paths, counts, m)])
    best = np.lexsort((np.arange(len(every)), -every))[:10]
    assert ids.tolist() == best.tolist() and scores.tolist() == every[best].tolist()
    assert 0 < sum(entered) <= 0.6 * leaves


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical.rank_documents(none, items).count() == 0
    assert lexical.rank_documents(spark.createDataFrame([(1, "w1")], none.schema), items.filter("false")).columns == [
        "item_id", "rank", "doc_id", "score"]
