"""Packing of documents into training sequences, each filled with lexically related text.

Every document becomes token ids with an end mark. Full windows of a long document are
sequences of their own; its rest is packed with others. The rests are sorted by a few of their
rare tokens, each chosen by weighted min-hashing, so that texts with common words and above all copies
become neighbours wherever they stood in the corpus. A task walks through its part of that order with
a pool of texts in an inverted BM25 index. A seed takes its nearest unused neighbours of the pool until
its window is full; the last one is cut, and what is left of it stays in the pool.

The index moves along with the order, so work and memory grow with the text alone and the driver
holds nothing per document. What a task can't fill a window with, less than one window, goes to the
next round, which has fewer tasks. Only the very last window can have room left.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.tokens import forget_words, word_tokenizer
from hirelens.session import fresh_folder

K1, B = 1.2, 0.75
# Characters encoded at once, which bounds a worker's memory; a longer text is encoded alone.
PART_CHARS = 1 << 22
# Texts of a pool, which is refilled when half of them are used, and seeds scored at once.
POOL = 4096
CHUNK = 64
# Tokens whose weights an index keeps as a matrix.
COMMON = 512
# Weights are multiples of 1 / STEPS, so that their float32 sums are exact in any order.
STEPS = 128
# Tokens by which texts are sorted.
KEYS = 3
# Tokens of a task in the first round, most tasks of a round, and tasks whose leftovers one of the next round takes.
TASK_TOKENS = 1 << 22
MOST_TASKS = 1 << 16
GATHER = 64

_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
_PIECE = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long"


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of a batch in order, cut where their texts would exceed ``PART_CHARS``."""
    first, chars = 0, 0
    for i, text in enumerate(batch["text"]):
        size = len(text or "")
        if chars and chars + size > PART_CHARS:
            yield batch.iloc[first:i]
            first, chars = i, 0
        chars += size
    yield batch.iloc[first:]


def _tokenize(path: str, window: int, end_id: int):
    """Pieces of at most one window; only a document's rest carries its ids along."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(path)
        for batch in itertools.chain.from_iterable(map(_parts, batches)):
            rows = []
            tokens, ends = tokenizer.encode_all(pa.array(batch["text"], pa.string(), from_pandas=True))
            for doc_id, begin, end in zip(batch["doc_id"], [0, *ends[:-1]], ends, strict=True):
                ids = np.append(tokens[begin:end], tokenizer.dtype.type(end_id))
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    whole = len(piece) == window
                    rows.append((doc_id, start, len(piece), _crc(piece), len(ids), None if whole else piece.tobytes()))
            yield pd.DataFrame(rows, columns=[*_NAMES, "ids"])

    return run


def _frequencies(dtype: np.dtype, vocabulary: int):
    """(token, docs): how many rests hold each token, added up per task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                held = np.frombuffer(ids, dtype)
                # An assignment by index counts a repeated token once.
                total[held] = total[held] + 1
        token = np.flatnonzero(total)
        yield pd.DataFrame({"token": token, "docs": total[token]})

    return run


def sort_keys(texts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """A row of ``KEYS`` tokens per text. Two texts share a key with about their weighted Jaccard similarity."""
    order = np.random.default_rng(0).exponential(size=(KEYS, len(idf))) / np.maximum(idf, 1e-9)
    return np.array([[ids[first] for first in order[:, ids].argmin(1)] for ids in texts], np.int64).reshape(-1, KEYS)


def _with_keys(idf: np.ndarray, dtype: np.dtype):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = sort_keys([np.frombuffer(ids, dtype) for ids in batch["ids"]], idf)
            yield batch.assign(**{f"key{i}": keys[:, i] for i in range(KEYS)})

    return run


class Bm25Index:
    """BM25 weights of texts: a matrix for the tokens in ``common``, postings for all others."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, mean_length: float, common: np.ndarray):
        lengths = np.array([len(ids) for ids in texts])
        self.size, self._column = len(texts), np.full(len(idf), -1)
        self._column[common] = np.arange(len(common))
        norm = K1 * (1 - B + B * lengths / mean_length)
        token, owner = np.concatenate(texts), np.repeat(np.arange(self.size), lengths)
        column = self._column[token]
        held = column >= 0
        tf = np.bincount(owner[held] * len(common) + column[held], minlength=self.size * len(common))
        tf = tf.reshape(self.size, -1).astype(np.float32)
        self._matrix = self._weigh(idf[common].astype(np.float32), tf, norm[:, None].astype(np.float32)).T
        pairs, tf = np.unique(token[~held].astype(np.int64) * self.size + owner[~held], return_counts=True)
        token, self._texts = np.divmod(pairs, self.size)
        self._weights = self._weigh(idf[token], tf, norm[self._texts])
        self._first = np.searchsorted(token, np.arange(len(idf) + 1))

    @staticmethod
    def _weigh(idf: np.ndarray, tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return np.rint(idf * tf * (K1 + 1) / (tf + norm) * STEPS) / STEPS

    def scores(self, seeds: list[np.ndarray]) -> np.ndarray:
        """A row per seed, given as distinct tokens, with the score of every text."""
        asked = np.zeros((len(seeds), len(self._matrix)), np.float32)
        columns = [self._column[tokens] for tokens in seeds]
        for row, column in zip(asked, columns, strict=True):
            row[column[column >= 0]] = 1
        scores = asked @ self._matrix
        for row, tokens, column in zip(scores, seeds, columns, strict=True):
            rare = tokens[column < 0].astype(np.int64)
            end = self._first[rare + 1]
            n = end - self._first[rare]
            at = np.repeat(end - np.cumsum(n), n) + np.arange(n.sum())
            row += np.bincount(self._texts[at], self._weights[at], self.size)
        return scores


def fill_windows(texts: list[np.ndarray], idf: np.ndarray, mean_length: float, common: np.ndarray, window: int,
                 keep: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, start, length, seed, offset) of full windows, until ``keep`` texts or less than a window are left.

    Every text is shorter than a window, so a seed is used up by its own window.
    """
    left = np.array([len(ids) for ids in texts])
    begin = np.zeros_like(left)
    index = Bm25Index(texts, idf, mean_length, common)
    while len(unused := np.flatnonzero(left)) > keep and left.sum() >= window:
        # Seeds far apart in the sorted order rarely want the same neighbours.
        seeds = unused[::-(-len(unused) // CHUNK)]
        found = index.scores([np.unique(texts[s][begin[s]:]) for s in seeds])
        for seed, size, scores in zip(seeds.tolist(), left[seeds].tolist(), found, strict=True):
            # A seed that an earlier one used or cut is not what was searched for any more.
            if left[seed] != size or left.sum() < window:
                continue
            scores[left == 0] = -1
            scores[seed] = np.inf
            n = 64
            while True:
                near = np.argpartition(-scores, n)[:n] if n < len(scores) else np.arange(len(scores))
                near = near[left[near] > 0]
                if n >= len(scores) or left[near].sum() >= window:
                    break
                n *= 8
            offset = 0
            for text in near[np.lexsort((near, -scores[near]))].tolist():
                take = min(window - offset, int(left[text]))
                yield text, int(begin[text]), take, seed, offset
                begin[text] += take
                left[text] -= take
                offset += take
                if offset == window:
                    break


def _fill(idf: np.ndarray, mean_length: float, common: np.ndarray, dtype: np.dtype, window: int, last: bool):
    """Pieces with their sequence and offset. What is left at the end has none yet, unless this is the last round."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple] = []

        def fill(keep: int) -> pd.DataFrame:
            texts = [np.frombuffer(row[-1], dtype) for row in waiting]
            used = np.zeros(len(waiting), np.int64)
            rows = []
            for text, start, length, seed, offset in fill_windows(texts, idf, mean_length, common, window, keep):
                doc_id, first, number, total, ids = waiting[text]
                crc = _crc(texts[text][start:start + length])
                rows.append((doc_id, first + start, length, crc, total, None, number, waiting[seed][2], offset))
                used[text] = start + length
            waiting[:] = [(doc_id, first + n, number, total, ids[n * dtype.itemsize:])
                          for (doc_id, first, number, total, ids), n in zip(waiting, used.tolist(), strict=True)
                          if n * dtype.itemsize < len(ids)]
            return pd.DataFrame(rows, columns=[*_NAMES, "ids", "number", "sequence_id", "offset"])

        for batch in batches:
            for row in batch[["doc_id", "start", "number", "doc_tokens", "ids"]].itertuples(index=False, name=None):
                waiting.append(row)
                if len(waiting) >= POOL:
                    yield fill(POOL // 2)
        if waiting:
            yield fill(0)
            rows, offset = [], 0
            for doc_id, start, number, total, ids in waiting:
                piece = np.frombuffer(ids, dtype)
                rows.append((doc_id, start, len(piece), _crc(piece), total, *(
                    (None, number, waiting[0][2], offset) if last else (ids, number, None, None))))
                offset += len(piece)
            yield pd.DataFrame(rows, columns=[*_NAMES, "ids", "number", "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, placed in a sequence of at most ``window`` tokens.

    ``tokenizer`` is the path of a word-level BPE file, by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names. Null texts count as empty and consist of the end mark.
    Repeated rows are packed as often as they occur, and a null id stays null. Other columns
    of ``docs`` are ignored; an empty table gives no piece.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary, dtype = word_tokenizer(path).vocabulary, word_tokenizer(path).dtype
    spark = docs.sparkSession
    folder = fresh_folder(spark, "packing")
    # Ids pass through Python as text, which keeps null ids and long numbers as they are.
    (docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
     .mapInPandas(_tokenize(path, window, end_id), _PIECE + ", ids binary")
     .withColumn("number", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(f"{folder}/tokens"))
    pieces = spark.read.schema(_PIECE + ", ids binary, number long").parquet(f"{folder}/tokens")
    rests = pieces.filter("ids is not null")
    # One row per vocabulary entry at most.
    counts = (rests.select("ids").mapInPandas(_frequencies(dtype, vocabulary), "token long, docs long")
              .groupBy("token").agg(F.sum("docs").alias("docs")).toPandas())
    df = np.zeros(vocabulary, np.int64)
    df[counts["token"]] = counts["docs"]
    n, tokens = rests.agg(F.count("length"), F.coalesce(F.sum("length"), F.lit(0))).first()
    idf = np.log1p((n - df + 0.5) / (df + 0.5))
    common = np.argsort(-df, kind="stable")[:COMMON]

    packed = pieces.filter("ids is null").withColumn("sequence_id", F.col("number")).withColumn("offset", F.lit(0).cast("long"))
    columns, order = f"{_PIECE}, ids binary, number long", [*(f"key{i}" for i in range(KEYS)), "number"]
    tasks = min(max(1, tokens // TASK_TOKENS), MOST_TASKS)
    for number in itertools.count():
        keyed = rests.mapInPandas(_with_keys(idf, dtype), columns + "".join(f", key{i} long" for i in range(KEYS)))
        fill = _fill(idf, tokens / max(n, 1), common, dtype, window, last=tasks == 1)
        filled = (keyed.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                  .mapInPandas(fill, columns + ", sequence_id long, offset long"))
        filled.write.option("compression", "zstd").parquet(f"{folder}/round-{number}")
        filled = spark.read.schema(filled.schema).parquet(f"{folder}/round-{number}")
        packed = packed.unionByName(filled.filter("sequence_id is not null"))
        if tasks == 1:
            return packed.select(F.col("doc_id").cast("long").alias("doc_id"), *_NAMES[1:], "sequence_id", "offset")
        rests = filled.filter("sequence_id is null").select(*pieces.columns)
        tasks = -(-tasks // GATHER)
