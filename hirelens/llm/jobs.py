"""One job per operator of this package, over the tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import (decontaminate, lexical, licenses, mtree, packing, quality, repetition, sharding, simhash,
                          substrings, toxicity)
from hirelens.llm.linear import held_out


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and its group of near copies: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, radius=4).drop("group")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the words that stay."""
    cut = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=13)
    words = F.trim(F.regexp_replace("left.text", r"[\x20\x09-\x0D]+", " "))
    removed = F.aggregate("left.spans", F.lit(0).cast("long"), lambda n, span: n + span[1])
    return cut.select("doc_id", "left.n_words", removed.alias("n_removed"), F.sha2(words, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, at a similarity of 0.8 or more."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels"))
    return (toxicity.score(docs, model).withColumn("held_out", held_out())
            .withColumn("predicted", (F.col("score") >= toxicity.REJECT_FROM).cast("int"))
            .select("doc_id", "held_out", "score", "predicted", "worst_start", "worst_length", "worst_score"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, related texts side by side."""
    return packing.pack(_table(spark, folder, "documents"), window=4096, end_id=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; its source is the host, and each language a path below it."""
    docs = _table(spark, folder, "documents")
    weights = quality.fit(docs, _table(spark, folder, "labels"))
    return quality.score(docs, weights, host=F.col("source"), path=F.col("lang")).withColumn("held_out", held_out())


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices of every document, with the labels they stand for."""
    found = licenses.scan(_table(spark, folder, "documents"))
    names = F.filter("found", lambda s: s["exact"])
    places = F.transform(names, lambda s: s["first"].cast("long"))

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(names).alias("base_labels"), labels(F.col("found")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("found", lambda s: s["share"])), F.lit(0.0)).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", mtree.quantized("embedding", 1024).alias("vector"))
    return mtree.top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, close in length, source and language."""
    def spread(name: str):
        return F.pmod(F.xxhash64(name), F.lit(1 << 20)) / (1 << 20)

    placed = sharding.shard_documents(_table(spark, folder, "documents"), {
        "length": F.log2(F.octet_length("text") + 1) / 40, "source": spread("source"), "language": spread("lang")}, shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repetitive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document repeats itself, and whether it is worth keeping by that."""
    return repetition.judge(_table(spark, folder, "documents"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return lexical.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)
