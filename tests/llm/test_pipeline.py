"""The corpus pipeline over the sample documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == first.dtypes
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_cutting_passages_keeps_any_other_column(spark):
    # Made-up texts that share a passage, beside a column named like the passage remover's own.
    shared = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, shared, "a"), (2, f"x {shared} y", "b")], "doc_id long, text string, left string")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert sorted(cut.collect()) == [(1, shared, "a"), (2, "x y", "b")]
