"""Quality rules on repetition: how much of a text stands inside repeated n-grams and lines.

The words of many texts form one numpy array. A rolling hash grows every window by one word
at a time, one sort per length brings equal windows of a text together, and running sums turn
repeated windows into the characters that they cover, each counted once. A text is rejected
if any length, or its repeated lines, cover too much of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Highest share of a text's word characters inside repeated n-grams, by words per n-gram, and inside
# repeated lines (Rae et al., "Scaling Language Models", 2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
# The plain rules: fewest words, and the highest percentage of words in repeated windows of three.
MIN_WORDS = 50
WINDOW = 3
MAX_REPEATED = 50
# Words hashed and sorted at once; a longer text forms a chunk of its own.
CHUNK_WORDS = 1 << 19

_SYMBOLS = re.compile(rb"[#*$%&|<>]")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _spread(values: np.ndarray) -> np.ndarray:
    """Hashes whose high bits depend on all bits, so that powers of the base don't cancel out."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _covered(windows: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words stand in a window of ``n`` words that starts at a marked place."""
    starts = np.zeros(size + 1, np.int64)
    starts[1:len(windows) + 1] = windows
    before = np.cumsum(starts)
    before[len(windows) + 1:] = before[len(windows)]
    return before[1:] > before[np.maximum(np.arange(size) + 1 - n, 0)]


def repeated_words(words: np.ndarray, text: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length, the words inside any repeated n-gram and those inside a later copy of one.

    ``words`` are 64-bit hashes, ``text`` tells which text each belongs to; n-grams of different
    texts never count as equal, nor does one run on into the next text.
    """
    size = len(words)
    own = _spread(text.astype(np.uint64) + np.uint64(1))
    rolled = words = _spread(words)
    for n in range(1, max(lengths) + 1):
        if n > 1:
            rolled = rolled[:-1] * _BASE + words[n - 1:] if size >= n else rolled[:0]
        if n not in lengths:
            continue
        start = np.flatnonzero(text[:len(rolled)] == text[n - 1:]) if len(rolled) else np.zeros(0, np.int64)
        key = rolled[start] ^ own[start]
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        later = np.zeros(len(rolled), bool)
        later[start[order[1:][same]]] = True
        every = later.copy()
        every[start[order[:-1][same]]] = True
        yield n, _covered(every, n, size), _covered(later, n, size)


def _lines(data: bytes) -> tuple[int, int]:
    """Lines that equal an earlier line of the text and hold a word, and the characters of their words."""
    seen, repeated, chars = set(), 0, 0
    for line in data.split(b"\n"):
        if line in seen:
            repeated += 1
            chars += sum(map(len, map(bytes.decode, line.split())))
        elif line.strip():
            seen.add(line)
    return repeated, chars


def measure(texts: list[bytes]) -> pd.DataFrame:
    """One row of measures per text; windows are compared within a text only."""
    words = [data.split() for data in texts]
    counts = np.array([len(w) for w in words])
    flat = [w for of_text in words for w in of_text]
    hashes = np.fromiter(map(hash, flat), np.int64, len(flat)).view(np.uint64)
    chars = np.fromiter(map(len, map(bytes.decode, flat)), np.int64, len(flat))
    text = np.repeat(np.arange(len(texts)), counts)

    def per_text(mask: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        chosen = None if weights is None else weights[mask]
        return np.bincount(text[mask], chosen, len(texts)).astype(np.int64)

    lines = [_lines(data) for data in texts]
    out = {"n_words": counts, "word_chars": per_text(np.ones(len(flat), bool), chars),
           "n_symbols": [len(_SYMBOLS.findall(data)) for data in texts],
           "n_dup_lines": [n for n, _ in lines], "dup_line_chars": [c for _, c in lines]}
    covered = {n: np.zeros(len(texts), np.int64) for n in NGRAM_LIMITS}
    for n, every, later in repeated_words(hashes, text, sorted({WINDOW, *NGRAM_LIMITS})):
        if n == WINDOW:
            out["n_repeat_words"] = per_text(every)
        if n in covered:
            covered[n] = per_text(later, chars)
    out["ngram_chars"] = np.stack(list(covered.values()), axis=1).tolist()
    return pd.DataFrame(out)


_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, dup_line_chars long, "
             "n_repeat_words long, ngram_chars array<long>")


def _measure_column(texts: pd.Series) -> pd.DataFrame:
    parts, chunk, size = [], [], 0
    for data in texts:
        data = data or b""
        # A word takes two bytes at least.
        if chunk and size + len(data) // 2 > CHUNK_WORDS:
            parts.append(measure(chunk))
            chunk, size = [], 0
        chunk.append(data)
        size += len(data) // 2
    if chunk:
        parts.append(measure(chunk))
    return pd.concat(parts, ignore_index=True) if parts else measure([])


def judge(docs: DataFrame, ngram_limits: Mapping[int, float] = NGRAM_LIMITS, line_limit: float = LINE_LIMIT,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    ``ngram_chars`` holds, for 5 to 10 words, the word characters inside n-grams that stand
    earlier in the text; ``ngram_limits`` may name some of these lengths only. ``base_failed``
    tells of too few words or too many in repeated windows of three, ``kept`` whether the
    document passes every rule.

    A null text has no words and fails like an empty one. Repeated rows are judged one by one,
    null ids stay null, other columns of ``docs`` are ignored and an empty table gives no row.
    """
    measured = pandas_udf(_measure_column, _MEASURES)
    rows = docs.select(F.col(id_col).alias("doc_id"), measured(F.col(text_col).cast("binary")).alias("m"))
    rows = rows.select("doc_id", "m.*")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    place = list(NGRAM_LIMITS)
    excess = F.col("dup_line_chars") > line_limit * F.col("word_chars")
    for n, limit in ngram_limits.items():
        excess = excess | (F.col("ngram_chars")[place.index(n)] > limit * F.col("word_chars"))
    return rows.withColumn("base_failed", base_failed).withColumn("kept", ~(base_failed | excess))
