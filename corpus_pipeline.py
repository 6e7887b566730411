"""Cleaning of a document corpus into packed training sequences, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import decontaminate, packing, simhash, substrings, toxicity
from hirelens.session import fresh_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the folder's ``labels`` finds toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.keep_representatives(docs, simhash.near_duplicates(docs, shingle_words=4, radius=4))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document holds; every document stays."""
    left = "left_" + "_".join(docs.columns)  # a name that no column has
    cut = substrings.remove_repeats(docs, window=13, into=left)
    changed = {"text": F.col(left)["text"], "n_chars": F.length(F.col(left)["text"]).cast("long")}
    return cut.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's ``benchmark``."""
    return decontaminate.drop_contaminated(
        docs, decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return packing.pack(docs, window=4096)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        written = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
