"""Benchmark items inside documents, found by SimHash and checked by exact shingle similarity.

Everything here is a DataFrame expression. Texts are compared as lower-case words, a word
being a run of letters and digits, in shingles of five words.

1. A window can only be similar to an item if most of its shingles belong to that item, so
   places without enough shingles of any one item are passed over. The bound follows from
   the similarity, so no pair is lost.
2. Every item-sized window that is left gets a SimHash.
3. A multi-index search finds the items of each window by fingerprint: 64 bits are cut into
   radius // 2 + 1 blocks, so two fingerprints within the radius agree in one of them up to
   one bit. Windows look up each block's value, items offer each value and its one-bit variants.
4. The weighted Jaccard similarity, a repeated shingle weighing as often as it occurs,
   decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.session import fresh_folder

SHINGLE_WORDS = 5
# Item shingles up to this many rows (16 bytes each) are broadcast; more are joined by shuffle.
BROADCAST_SHINGLES = 2_000_000

_DOC = ["doc_id", "text_key"]


def shingles(text: str) -> Column:
    """Hashes of all five-word shingles of a text column, in order; empty for shorter texts."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    numbered = F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= SHINGLE_WORDS,
        F.transform(F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1),
                    lambda i: F.xxhash64(*[F.element_at(w, i + j) for j in range(SHINGLE_WORDS)]))))
    return F.coalesce(numbered[0], F.array().cast("array<long>"))


def simhash(hashes: str) -> Column:
    """The 64-bit fingerprint of an array of hashes: each bit set where over half of them have it."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (fp, b) -> fp | if(
            2 * aggregate({hashes}, 0L, (n, h) -> n + (shiftright(h, b) & 1L)) > size({hashes}),
            shiftleft(1L, b), 0L))""")


def _blocks(radius: int) -> list[tuple[int, int]]:
    """(first bit, width) of each block."""
    n = radius // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _block_values(fp: str, radius: int, variants: bool) -> Column:
    keys = []
    for number, (first, width) in enumerate(_blocks(radius)):
        value = F.shiftrightunsigned(fp, first).bitwiseAND(F.lit((1 << width) - 1))
        flips = [0, *(1 << b for b in range(width))] if variants else [0]
        keys += [F.struct(F.lit(number).alias("block"), value.bitwiseXOR(F.lit(f)).alias("value")) for f in flips]
    return F.explode(F.array(*keys))


def _needed(similarity: float) -> Column:
    """Shared shingles that a window of n_window needs with an item of n_item to be similar enough."""
    return F.ceil(F.lit(similarity / (1 + similarity)) * (F.col("n_window") + F.col("n_item")) - 1e-9)


def _sized(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_SHINGLES else df


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 20,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, start, n_shingles, similarity) for each document that holds an item.

    ``start`` counts the document's words from zero and names the most similar window, the
    first of several. ``items`` has ``item_id`` and ``text``. Items and documents with fewer
    than five words, nulls included, hold no shingle and match nothing; a document shorter
    than the item is compared whole. Rows without an id are left out. Repeated rows give one
    result. Other columns are ignored.
    """
    found_path = fresh_folder(docs.sparkSession, "windows")
    rows = (docs.filter(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")))
    bench = (items.filter("item_id is not null").select("item_id", shingles("text").alias("item_hashes"))
             .withColumn("n_item", F.size("item_hashes")).filter("n_item > 0").distinct().checkpoint())
    weights = (bench.select("item_id", "n_item", F.explode("item_hashes").alias("hash"))
               .groupBy("item_id", "n_item", "hash").agg(F.count("*").alias("in_item")).checkpoint())
    weights = _sized(weights)

    hits = (rows.select(*_DOC, shingles("text").alias("hashes"))
            .select(*_DOC, F.size("hashes").alias("n_doc"), F.posexplode("hashes").alias("at", "hash"))
            .join(weights, "hash")
            .groupBy(*_DOC, "item_id", "n_item", "n_doc").agg(F.array_sort(F.collect_set("at")).alias("hits"))
            .withColumn("n_window", F.least("n_doc", "n_item")).withColumn("needed", _needed(similarity))
            .filter(F.size("hits") >= F.col("needed")))
    # The first hit of a window good enough lies at most this far behind its start.
    slack = F.sequence(F.lit(0), (F.col("n_window") - F.col("needed")).cast("int"))
    begins = F.array_distinct(F.flatten(F.transform("hits", lambda at: F.transform(slack, lambda s: F.greatest(
        F.lit(0), F.least(at - s, F.col("n_doc") - F.col("n_window")))))))
    inside = F.size(F.filter("hits", lambda at: (at >= F.col("start")) & (at < F.col("start") + F.col("n_window"))))
    # Written, so that Spark knows how few they are and can spare the texts a shuffle.
    (hits.withColumn("start", F.explode(begins)).filter(inside >= F.col("needed"))
     .groupBy(*_DOC).agg(F.collect_set(F.struct("n_item", "n_window", "start")).alias("windows")).write.parquet(found_path))
    starts = docs.sparkSession.read.parquet(found_path)
    # Written out, so that the expressions below read the hashes instead of making them again.
    windows = (rows.join(starts, _DOC).select(*_DOC, shingles("text").alias("all"), "windows")
               .select(*_DOC, "all", F.explode("windows").alias("w")).select(*_DOC, "all", "w.*")
               .select(*_DOC, "n_item", "n_window", "start",
                       F.slice("all", F.col("start") + 1, F.col("n_window")).alias("hashes"))
               .checkpoint().withColumn("fp", simhash("hashes")))
    offered = (bench.select("item_id", "n_item", simhash("item_hashes").alias("item_fp"))
               .select("item_id", "n_item", "item_fp", _block_values("item_fp", radius, variants=True).alias("key")))
    window_key = [*_DOC, "item_id", "start"]
    close = (windows.select("*", _block_values("fp", radius, variants=False).alias("key"))
             .join(offered, ["n_item", "key"])
             .filter(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius)
             .dropDuplicates(window_key))
    shared = (close.select(*window_key, "n_window", F.explode("hashes").alias("hash"))
              .groupBy(*window_key, "n_window", "hash").agg(F.count("*").alias("in_window"))
              .join(weights, ["item_id", "hash"])
              .groupBy(*window_key, "n_window", "n_item").agg(F.sum(F.least("in_window", "in_item")).alias("shared")))
    scored = (shared.withColumn("similarity", F.col("shared") / (F.col("n_window") + F.col("n_item") - F.col("shared")))
              .filter(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_window"))
    return (scored.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("start"),
                    F.col("best.n_window").alias("n_shingles"), "best.similarity"))


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The documents in which no item was found."""
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
