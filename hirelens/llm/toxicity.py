"""Document toxicity by multiple-instance learning.

Labels exist for documents only, yet a document is toxic because some sentence in it is.
Each sentence gets a probability from the words it holds, and a document's score is the
noisy-or of its sentences: the chance that at least one is toxic. The weights are trained
through that formula from document labels alone, so the sentence scores come out of the
training and show where the offence stands. A sentence without any known feature scores
zero, so that harmless text stays harmless at any length.

Features are words and word beginnings, which carry over to inflected forms. They are
picked by a likelihood-ratio test on a bounded sample of labelled documents; scoring
covers every sentence of every text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.linear import adam, labelled_sample, sigmoid

SAMPLE_ROWS = 12_000
# Scores from here on count as toxic.
REJECT_FROM = 0.3
STEMS = (4, 5, 6, 7)
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
# Words whose features a task remembers.
_MEMORY = 200_000


class ToxicityModel(NamedTuple):
    """Weight per feature and the bias of a sentence without any."""

    weights: dict[str, float]
    bias: float


def word_features(word: str) -> list[str]:
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(feature, toxic, docs): documents holding each feature, counted per batch."""
    for batch in batches:
        seen: dict[tuple[str, int], int] = {}
        for text, label in zip(batch["text"], batch["label"], strict=True):
            for f in {f for w in set(_words(text)) for f in word_features(w)}:
                seen[f, label] = seen.get((f, label), 0) + 1
        yield pd.DataFrame({"feature": [k[0] for k in seen], "label": [k[1] for k in seen], "docs": list(seen.values())})


def _pick_features(sample: DataFrame, toxic: int, clean: int) -> list[str]:
    counts = (sample.mapInPandas(_presence, "feature string, label int, docs long").groupBy("feature")
              .agg(F.sum(F.col("docs") * F.col("label")).alias("a"), F.sum(F.col("docs") * (1 - F.col("label"))).alias("b")))
    share = (F.col("a") + F.col("b")) / F.lit(toxic + clean)
    gain = (F.col("a") * F.log((F.col("a") + 0.5) / (share * toxic))
            + F.col("b") * F.log((F.col("b") + 0.5) / (share * clean)))
    picked = (counts.filter((F.col("a") + F.col("b") >= 5) & (F.col("a") * clean > 3 * F.col("b") * toxic))
              .withColumn("gain", gain).filter("gain > 5").orderBy(F.desc("gain"), "feature"))
    return [r.feature for r in picked.select("feature").collect()]


def _instances(index: dict[str, int]):
    """Per document its sentence count and the feature numbers of the sentences that hold any."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"], strict=True):
                parts = [_words(s) for s in _SENTENCE.findall(text or "")]
                held = [sorted({index[f] for w in p for f in word_features(w) if f in index}) for p in parts if p]
                rows.append((label, len(held), [h for h in held if h]))
            yield pd.DataFrame(rows, columns=["label", "n", "held"])

    return run


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled documents that are not held out.

    Without a toxic or without a clean example the model knows no feature and scores every
    text with the share of toxic examples, or zero if there are none at all.
    """
    sample = labelled_sample(docs, labels, label, sample_rows).persist()
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        sample.unpersist()
        return ToxicityModel({}, 30.0 if toxic else -30.0)
    features = _pick_features(sample, toxic, clean)
    index = {f: i for i, f in enumerate(features)}
    bags = sample.mapInPandas(_instances(index), "label int, n long, held array<array<int>>").collect()
    sample.unpersist()

    y = np.array([b.label for b in bags], dtype=float)
    plain = np.array([b.n - len(b.held) for b in bags], dtype=float)
    owner = np.array([i for i, b in enumerate(bags) for _ in b.held], dtype=np.int64)
    held = [h for b in bags for h in b.held]
    row = np.repeat(np.arange(len(held)), [len(h) for h in held]) if held else np.empty(0, np.int64)
    col = np.array([f for h in held for f in h], dtype=np.int64)

    def gradient(w: np.ndarray) -> np.ndarray:
        p0 = sigmoid(w[-1:])[0]
        p = sigmoid(np.bincount(row, w[col], len(held)) + w[-1])
        # log of the chance that no sentence is toxic, and the loss's slope along it
        clear = np.bincount(owner, np.log1p(-p), len(y)) + plain * np.log1p(-p0)
        slope = np.where(y == 1, np.exp(clear) / np.maximum(-np.expm1(clear), 1e-9), -1.0)
        per = -slope[owner] * p
        g = np.bincount(col, per[row], len(w))
        g[-1] = per.sum() - (slope * plain).sum() * p0
        return g / len(y) + 1e-5 * np.append(w[:-1], 0)

    w = adam(gradient, np.append(np.ones(len(features)), -6.0), steps=600, rate=0.05)
    return ToxicityModel({f: float(x) for f, x in zip(features, w, strict=False)}, float(w[-1]))


class _KnownWords(dict):
    """The model's features of each word met, remembered up to a bound."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= _MEMORY:
            self.clear()
        self[word] = found = tuple(f for f in word_features(word) if f in self.weights)
        return found


_SCORE = "score double, worst_start long, worst_length long, worst_score double"


def scorer(model: ToxicityModel):
    """A function from a text column to (score, worst_start, worst_length, worst_score).

    ``score`` lies between 0 and 1. ``worst_*`` name the most toxic sentence by its first
    character and length, the first of several; they are null for a text without words,
    null texts included, whose score is 0.
    """
    def rate(text: str | None, known: _KnownWords) -> tuple:
        clear, worst = 0.0, (-1.0, None, None)
        for sentence in _SENTENCE.finditer(text or ""):
            words = _WORD.findall(sentence[0].lower())
            if words:
                held = {f for w in words for f in known[w]}
                logit = model.bias + math.fsum(model.weights[f] for f in held)
                # A model without features has nothing but its bias to go by.
                p = 1 / (1 + math.exp(-min(30.0, max(-30.0, logit)))) if held or not model.weights else 0.0
                clear += math.log1p(-p)
                if p > worst[0]:
                    worst = (p, sentence.start(), len(sentence[0]))
        return -math.expm1(clear), *worst[1:], worst[0] if worst[1] is not None else None

    @F.pandas_udf(_SCORE)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _KnownWords(model.weights)
        for texts in batches:
            out = pd.DataFrame([rate(t, known) for t in texts],
                               columns=["score", "worst_start", "worst_length", "worst_score"])
            yield out.astype({"score": float, "worst_start": "Int64", "worst_length": "Int64", "worst_score": "Float64"})

    return run


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the fields of ``scorer`` for every input row.

    Repeated rows are scored alike, ids may be null, and other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("doc_id"), scorer(model)(text_col).alias("s")).select("doc_id", "s.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """The rows whose text scores below ``reject_from``."""
    return docs.filter(scorer(model)("text")["score"] < reject_from)
