"""Removal of passages that an earlier document already holds, by relative Lempel-Ziv parsing.

Every document is factored against the text of all documents with a smaller id. The
reference is an index of ``window``-word sequences, cut into blocks by hash so that each
block fits one task and grows no larger with the corpus. Each document's windows are
looked up in every block that can hold them, which gives the positions where a factor may
begin. The parse then runs greedily: a factor grows for as long as its next window is
found, and where it ends the windows that cross the boundary have been looked up too, so
a passage stitched together from two references leaves no gap.

Only one occurrence of a window per chunk of documents travels to the index: the chunk
itself settles all later ones. A passage that a third of all documents share therefore
costs each block one row per chunk, not one per document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Windows hashed before a chunk is dealt out, and windows that one index block should hold.
CHUNK_WINDOWS = 1_000_000
BLOCK_WINDOWS = 4_000_000
# Bytes per word, separator included, used only to size the number of blocks.
_WORD_BYTES = 6
_WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def window_hashes(text: str | None, window: int) -> np.ndarray:
    """The XXH64 of every ``window`` consecutive words, in order of their first word."""
    words = (text or "").encode("utf-8", "replace").split()
    n = len(words) - window + 1
    if n < 1:
        return np.empty(0, np.int64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b]) for a, b in zip(starts[:n].tolist(), ends[window - 1:].tolist(),
                                                            strict=True)), np.uint64, n).view(np.int64)


def factors(found: np.ndarray, window: int) -> list[tuple[int, int]]:
    """(start, length) in words of each factor, given whether each window was found."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
    spans: list[tuple[int, int]] = []
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        stop = end + window - 1
        if spans and first <= sum(spans[-1]):
            first = spans.pop()[0]
        spans.append((first, stop - first))
    return spans


def _by_document(docs: np.ndarray, hashes: np.ndarray, block: int) -> dict:
    cuts = np.flatnonzero(docs[1:] != docs[:-1]) + 1
    first = np.concatenate([[0], cuts]).astype(np.int64)
    return {"block": block, "doc_ids": docs[first], "sizes": np.diff(np.append(first, len(docs))), "hashes": hashes}


def _deal(docs: np.ndarray, hashes: np.ndarray, blocks: int) -> pd.DataFrame:
    """Rows for the index blocks, and under block -1 the windows that this chunk settles itself."""
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    first = docs[np.maximum.accumulate(np.where(new, np.arange(len(docs)), 0))]
    once = new | np.concatenate([[True], docs[1:] != docs[:-1]])
    docs, hashes, settled = docs[once], hashes[once], (docs > first)[once]
    block = np.where(settled, -1, hashes.view(np.uint64) % np.uint64(blocks)).astype(np.int64)
    order = np.lexsort((docs, block))
    docs, hashes, block = docs[order], hashes[order], block[order]
    cuts = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(block)]])
    return pd.DataFrame([_by_document(docs[a:b], hashes[a:b], int(block[a]))
                         for a, b in zip(cuts[:-1], cuts[1:], strict=True)])


_DEALT = "block int, doc_ids array<long>, sizes array<long>, hashes array<long>"


def _deal_windows(window: int, blocks: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs, hashes, n = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = window_hashes(text, window)
                if len(found):
                    docs.append(np.full(len(found), doc_id, np.int64))
                    hashes.append(found)
                    n += len(found)
                if n >= CHUNK_WINDOWS:
                    yield _deal(np.concatenate(docs), np.concatenate(hashes), blocks)
                    docs, hashes, n = [], [], 0
        if n:
            yield _deal(np.concatenate(docs), np.concatenate(hashes), blocks)

    return run


def _repeats(rows: list[tuple]) -> pd.DataFrame:
    """(doc_id, hash) of the windows of one block that a smaller document holds too."""
    docs = np.concatenate([np.repeat(r[0], r[1]) for r in rows])
    hashes = np.concatenate([r[2] for r in rows])
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    later = docs > docs[np.maximum.accumulate(np.where(new, np.arange(len(docs)), 0))]
    return pd.DataFrame({"doc_id": docs[later], "hash": hashes[later]})


def _resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by block; each index block is resolved once it is complete."""
    rows, current = [], None
    for batch in batches:
        for block, doc_ids, sizes, hashes in batch.itertuples(index=False):
            if block != current and rows:
                yield _repeats(rows)
                rows = []
            current = block
            if block < 0:
                yield pd.DataFrame({"doc_id": np.repeat(doc_ids, sizes), "hash": hashes})
            else:
                rows.append((doc_ids, sizes, hashes))
    if rows:
        yield _repeats(rows)


def _cut(text: str | None, repeats: np.ndarray | None, window: int) -> tuple[int, list[tuple[int, int]], str]:
    if repeats is None or not len(repeats):
        return len((text or "").encode("utf-8", "replace").split()), [], text or ""
    spans = factors(np.isin(window_hashes(text, window), repeats), window)
    words = _WORD_AND_SPACE.findall(text.encode("utf-8", "replace"))
    kept, at = [], 0
    for start, length in spans:
        kept += words[at:start]
        at = start + length
    kept += words[at:]
    return len(words), spans, b"".join(kept).decode("utf-8").strip(" \t\n\r\v\f")


def _cutter(window: int):
    @F.pandas_udf("n_words long, spans array<array<long>>, text string")
    def run(text: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, r, window) for t, r in zip(text, repeats, strict=True)],
                            columns=["n_words", "spans", "text"])

    return run


def repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, repeats): hashes of each document's windows that a document with a smaller id holds too."""
    rows = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (_WORD_BYTES * BLOCK_WINDOWS)
    # Windows of a block meet in one task; those that a chunk has settled stay spread out.
    spread = F.when(F.col("block") < 0, -1 - F.pmod(F.hash(F.col("doc_ids")[0], F.size("hashes")), F.lit(1 << 20)))
    return (rows.mapInPandas(_deal_windows(window, blocks), _DEALT)
            .withColumn("block", F.coalesce(spread, "block").cast("int"))
            .repartition("block").sortWithinPartitions("block")
            .mapInPandas(_resolve, "doc_id long, hash long")
            .groupBy("doc_id").agg(F.collect_list("hash").alias("repeats")))


def remove_repeats(docs: DataFrame, window: int = 13, into: str = "left") -> DataFrame:
    """``docs`` with a column ``into``: n_words, spans of removed words as [start, length], and the text left.

    Words are runs of anything but ASCII white space, compared as they stand. A word goes if
    it lies in ``window`` consecutive words that also stand in a document with a smaller id.
    White space between kept words is kept. Null texts count as empty. Rows of one id never
    remove each other's words, and rows without an id are neither searched nor changed.
    Other columns pass through, but for one named like ``into``.
    """
    found = repeated_windows(docs, window).withColumnsRenamed({"doc_id": "_repeats_of", "repeats": "_repeats"})
    return (docs.join(found, F.col("doc_id") == F.col("_repeats_of"), "left")
            .withColumn(into, _cutter(window)("text", "_repeats")).drop("_repeats_of", "_repeats"))
