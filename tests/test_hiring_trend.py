"""The streamed hiring trend equals a fresh count after every batch, wherever it stops."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelens import schema
from hirelens.functions import columns as C
from hirelens.session import fresh_folder
from hirelens.sources import feed
from hirelens.streaming import ingest, trend


def counted(postings, withdrawals) -> set[tuple]:
    """Live postings and openings per country and month, from all rows at once."""
    gone = withdrawals.groupBy("source_job_id").agg(F.max("withdrawn_at").alias("gone"))
    kept = ingest.first_valid_arrival(ingest.conformed_stream(postings)).filter("lo.r = hi.r").select(
        "source_job_id", "lo.r.raw.*", C.jobs(F.col("lo.r.job_count")).alias("jobs"))
    live = kept.join(gone, "source_job_id", "left").filter("gone is null or gone < ingested_at")
    return {tuple(r) for r in live.groupBy("country", F.year("posted_date"), F.month("posted_date")).agg(
        F.count(F.lit(1)), F.sum("jobs")).collect()}


def test_figures_follow_late_rows_and_withdrawals(spark, data_root, tmp_path, monkeypatch):
    folder = f"{data_root}/odd"
    raw = feed.read_postings(spark, feed.table_path(folder, feed.POSTINGS)).cache()
    withdrawn = feed.read_withdrawals(spark, feed.table_path(folder, feed.WITHDRAWALS)).cache()
    postings, withdrawals, out = str(tmp_path / "postings"), str(tmp_path / "withdrawals"), fresh_folder(spark, "trend")

    def follow():
        trend.follow_hiring(feed.read_postings_stream(spark, postings, max_files_per_trigger=1),
                            feed.read_stream(spark, withdrawals, schema.WITHDRAWALS), out)

    # Late rows come first, so that earlier arrivals replace postings already counted.
    third = F.ntile(3).over(Window.orderBy(F.desc("ingested_at"), "source_job_id"))
    parts = [raw.withColumn("part", third).filter(F.col("part") == i + 1).drop("part") for i in range(3)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(postings)
        withdrawn.filter(F.col("withdrawal_id") % 3 == i).coalesce(1).write.mode("append").parquet(withdrawals)
        if i == 1:
            # The job stops after it has stored a batch's figures but before the batch is finished.
            store = trend._add_changes
            monkeypatch.setattr(trend, "_add_changes", lambda path: failing(store(path)))
            try:
                follow()
            except Exception as stopped:
                assert "stopped" in str(stopped)
            monkeypatch.setattr(trend, "_add_changes", store)
        follow()
        found = {tuple(r) for r in trend.hiring_trend(spark, out).collect()}
        assert found == counted(spark.read.schema(schema.RAW_POSTINGS).parquet(postings), spark.read.parquet(withdrawals))


def test_states_do_not_grow_with_the_postings(spark, data_root, monkeypatch):
    monkeypatch.setattr(trend, "LISTS", 16, raising=False)
    folder, out = f"{data_root}/sf0.001", fresh_folder(spark, "trend")
    postings, withdrawals = (feed.table_path(folder, t) for t in (feed.POSTINGS, feed.WITHDRAWALS))
    trend.follow_hiring(feed.read_postings_stream(spark, postings), feed.read_stream(spark, withdrawals, schema.WITHDRAWALS), out)
    assert spark.read.format("statestore").load(f"{out}/_checkpoint/trend").count() == 16
    found = {tuple(r) for r in trend.hiring_trend(spark, out).collect()}
    assert found == counted(feed.read_postings(spark, postings), feed.read_withdrawals(spark, withdrawals))


def failing(store):
    def run(changes, batch_id):
        store(changes, batch_id)
        raise RuntimeError("stopped")

    return run
