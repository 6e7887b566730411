"""Document quality from the text and from the site it comes from.

A logistic classifier judges each text by a few shape measures. What it finds is averaged
over all documents of a host and of each path below it. Hosts are shrunk toward the global
mean and paths toward their host, the more so the fewer documents they have: the strength
of the pull is estimated from how much sites really differ (empirical Bayes). A document's
score adds its own evidence to the log-odds of its path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from hirelens.llm.linear import adam, labelled_sample, sigmoid

SAMPLE_ROWS = 20_000
KEEP_FROM = 0.5
MEASURES = ["marks", "capitals", "digits", "word_length", "line_words", "bars", "shouts", "marked_words",
            "repeated_lines", "distinct_words", "length", "long_words"]
_ASCII_MARKS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
_PLAIN_MARKS = b".,;:'\"-()"
_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKED = re.compile(rb"[#$%&*@~^=+|!]{2,}")


def measures(text: str | None) -> list[float]:
    """The shape of a text as numbers near zero to one; all zero for one without words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(MEASURES)
    n, size = len(words), len(raw)
    lines = [x for x in raw.split(b"\n") if x.strip()]

    def share(chars: bytes) -> float:
        return (size - len(raw.translate(None, chars))) / size

    return [share(_ASCII_MARKS) - share(_PLAIN_MARKS), share(_CAPITALS), share(_DIGITS),
            min(sum(map(len, words)) / n / 20, 5.0), min(n / len(lines) / 50, 5.0), raw.count(b"|") / n,
            raw.count(b"!") / n, len(_MARKED.findall(raw)) / n, 1 - len(set(lines)) / len(lines),
            len(set(words)) / n, float(np.log1p(n)) / 10, sum(len(w) > 25 for w in words) / n]


@F.pandas_udf(ArrayType(DoubleType()))
def text_measures(texts: pd.Series) -> pd.Series:
    return texts.map(measures)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> list[float]:
    """Weights of the measures, then their squares, and a bias last.

    Trained on at most ``sample_rows`` labelled documents that are not held out. Without
    examples every text gets even odds.
    """
    sample = labelled_sample(docs, labels, label, sample_rows).select("label", text_measures("text").alias("x")).toPandas()
    if sample.empty:
        return [0.0] * (2 * len(MEASURES) + 1)
    x = np.array(sample["x"].tolist())
    x = np.column_stack([x, x * x, np.ones(len(x))])
    y = sample["label"].to_numpy(float)
    scale = np.maximum(np.sqrt((x * x).mean(axis=0)), 1e-3)
    z = x / scale

    def gradient(w: np.ndarray) -> np.ndarray:
        return z.T @ (sigmoid(z @ w) - y) / len(y) + 1e-4 * w

    return (adam(gradient, np.zeros(z.shape[1]), steps=1500, rate=0.05) / scale).tolist()


def _evidence(weights: list[float]):
    w = np.array(weights)

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([measures(t) for t in texts]).reshape(-1, len(MEASURES))
            yield pd.Series(np.column_stack([x, x * x, np.ones(len(x))]) @ w)

    return run


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _pull(groups: DataFrame, parent: str) -> float:
    """How many documents a parent's mean is worth, from the spread of group means around it.

    Sampling alone makes a group of n documents stray by m(1 - m)/n. What goes beyond is the
    true spread between groups; without any, groups are pulled in almost entirely.
    """
    within = F.col(parent) * (1 - F.col(parent))
    found = groups.agg(
        F.sum(F.col("n") * (F.pow(F.col("total") / F.col("n") - F.col(parent), 2))).alias("seen"),
        F.sum(within).alias("chance"), F.sum("n").alias("n"), F.avg(within).alias("within")).first()
    if not found.n:
        return 1.0
    spread = max((found.seen - found.chance) / found.n, found.within * 1e-4, 1e-9)
    return max(found.within / spread - 1, 1.0)


def site_posteriors(evidence: DataFrame) -> DataFrame:
    """(host, path, host_quality, path_quality) from rows of host, path and probability ``p``."""
    paths = evidence.groupBy("host", "path").agg(F.count("p").alias("n"), F.sum("p").alias("total"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    overall = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    hosts = hosts.withColumn("overall", F.lit(overall if overall is not None else 0.5))
    pull = _pull(hosts, "overall")
    hosts = hosts.select(F.col("host").alias("of_host"), ((F.col("total") + pull * F.col("overall")) / (F.col("n") + pull)).alias("host_quality"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    pull = _pull(paths, "host_quality")
    return paths.select("host", "path", "host_quality", (
        (F.col("total") + pull * F.col("host_quality")) / (F.col("n") + pull)).alias("path_quality"))


def score(docs: DataFrame, weights: list[float], host: Column, path: Column, keep_from: float = KEEP_FROM) -> DataFrame:
    """(doc_id, quality, keep, text_quality, host_quality, path_quality) per row of doc_id and text.

    ``text_quality`` is the classifier's verdict alone. Null texts count as empty, documents
    with a null host or path share one site of that kind, and repeated rows count as often as
    they occur. Other columns are ignored.
    """
    evidence = (docs.select("doc_id", host.cast("string").alias("host"), path.cast("string").alias("path"),
                            _evidence(weights)("text").alias("logit"))
                .withColumn("p", _probability(F.col("logit"))).checkpoint())
    sites = site_posteriors(evidence).withColumnsRenamed({"host": "site_host", "path": "site_path"})
    overall = evidence.agg(F.avg("p")).first()[0]
    shift = _logit(F.col("path_quality")) - _logit(F.lit(overall if overall is not None else 0.5))
    here = F.col("host").eqNullSafe(F.col("site_host")) & F.col("path").eqNullSafe(F.col("site_path"))
    return (evidence.join(sites, here).withColumn("quality", _probability(F.col("logit") + shift))
            .select("doc_id", "quality", (F.col("quality") >= keep_from).alias("keep"), F.col("p").alias("text_quality"),
                    "host_quality", "path_quality"))
