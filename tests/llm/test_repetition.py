"""Repetition measures against a plain count. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from hirelens.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([f"wörd{i}" for i in range(500)], k=n))


def in_windows(words: list[str], n: int, later_only: bool) -> set[int]:
    """Places of words inside windows of ``n`` that occur more than once."""
    windows = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
    copies, seen, places = Counter(windows), set(), set()
    for i, w in enumerate(windows):
        if copies[w] > 1 and (w in seen or not later_only):
            places |= set(range(i, i + n))
        seen.add(w)
    return places


TEXTS = [None, "", " \t\n\r", "one", prose(1, 300), prose(2, 60) + "\n" + prose(2, 60), "a b c " * 40,
         "\n".join([prose(3, 20), "", prose(4, 20), prose(3, 20), "", " ", prose(3, 20)]),
         "a\x1cb\xa0c d " * 3, "#*$%&|<> " + prose(5, 80), prose(6, 9) + " " + prose(7, 4) + " " + prose(6, 9),
         "x y", "x y z x y z", prose(8, 40_000), prose(1, 300)]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, t, "kept", None) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, (None, TEXTS[4], "kept", 3)], "doc_id long, text string, kept string, n_words int")
    return repetition.judge(docs.repartition(3)).collect()


def test_measures_equal_a_plain_count(judged):
    by_id = {r.doc_id: r for r in judged}
    assert len(judged) == len(TEXTS) + 1 and set(by_id) == {None, *range(len(TEXTS))}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        copies = [line for n, line in enumerate(lines) if line in lines[:n]]
        row = by_id[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (row.n_dup_lines, row.dup_line_chars) == (len(copies), sum(len(w) for c in copies for w in WORD.findall(c)))
        assert row.n_repeat_words == len(in_windows(words, 3, False))
        assert row.ngram_chars == [sum(len(words[p]) for p in in_windows(words, n, True)) for n in range(5, 11)]
        assert row.base_failed == (len(words) < 50 or 2 * row.n_repeat_words > len(words))


def test_verdict_follows_coverage(judged):
    kept = {r.doc_id: r.kept for r in judged}
    assert kept[4] and kept[None] and kept[9] and kept[13]
    assert not any(kept[i] for i in (0, 1, 2, 3, 5, 6, 7, 11))


def test_chunks_do_not_change_the_measures(monkeypatch):
    texts = [(t or "").encode() for t in TEXTS]
    whole = repetition.measure(texts)
    for i, text in enumerate(texts):
        alone = repetition.measure([text]).iloc[0]
        assert alone.to_dict() == whole.iloc[i].to_dict()


def test_no_documents(spark):
    assert repetition.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_single_length_and_limits(spark):
    docs = spark.createDataFrame([(1, prose(1, 100) + " " + " ".join(prose(1, 100).split()[:6]))], "doc_id long, text string")
    assert repetition.judge(docs).first().kept
    assert not repetition.judge(docs, ngram_limits={6: 0.01}).first().kept
    assert repetition.judge(docs, ngram_limits={7: 0.01}).first().kept
