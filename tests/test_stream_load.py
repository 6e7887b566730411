"""The streamed warehouse is the same however its input arrives and wherever the job stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelens import schema
from hirelens.operators import integrity
from hirelens.session import fresh_folder
from hirelens.sources import feed
from hirelens.streaming import ingest, load
from tests.conftest import rows_of


def _resume(spark, postings, withdrawals, out):
    load.load_streams(feed.read_postings_stream(spark, postings, max_files_per_trigger=1),
                      feed.read_stream(spark, withdrawals, schema.WITHDRAWALS), out)


def test_stopped_load_resumes_to_the_same_tables(spark, data_root, tmp_path, monkeypatch):
    folder = f"{data_root}/sf0.001"
    raw = feed.read_postings(spark, feed.table_path(folder, feed.POSTINGS))
    withdrawn = feed.read_withdrawals(spark, feed.table_path(folder, feed.WITHDRAWALS))
    postings, withdrawals, out = str(tmp_path / "postings"), str(tmp_path / "withdrawals"), fresh_folder(spark, "load")
    # Late rows first, so that earlier arrivals replace postings already loaded.
    half = F.col("ingested_at") > F.lit("2022-06-01").cast("timestamp")
    raw.filter(half).coalesce(1).write.mode("append").parquet(postings)
    withdrawn.filter("withdrawal_id % 2 = 0").write.mode("append").parquet(withdrawals)
    commit = load.append.commit_batch

    def fail(*args):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(load.append, "commit_batch", fail)
    with pytest.raises(Exception, match="stopped before the commit"):
        _resume(spark, postings, withdrawals, out)
    monkeypatch.setattr(load.append, "commit_batch", commit)
    raw.filter(~half).coalesce(1).write.mode("append").parquet(postings)
    withdrawn.filter("withdrawal_id % 2 = 1").write.mode("append").parquet(withdrawals)
    _resume(spark, postings, withdrawals, out)

    wh = load.streamed_warehouse(spark, out)
    whole = fresh_folder(spark, "load")
    _resume(spark, feed.table_path(folder, feed.POSTINGS), feed.table_path(folder, feed.WITHDRAWALS), whole)
    at_once = load.streamed_warehouse(spark, whole)
    for name in schema.WAREHOUSE_TABLES:
        # Ids tell which batch brought a row; everything else must agree.
        kept = [c for c in at_once[name].columns if not c.endswith("_id") or c in ("source_job_id", "time_id")]
        assert rows_of(wh[name].select(*kept).collect()) == rows_of(at_once[name].select(*kept).collect()), name
    assert integrity.orphan_references(wh).count() == 0
    assert integrity.duplicate_keys(wh).filter("surplus_rows > 0").count() == 0
    rejected = ingest.conformed_stream(raw).select(F.explode("reasons")).count()
    assert ingest.quarantined_rows(spark, out).count() == rejected


def test_feed_without_openings_counts_one_each(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    path, out = str(tmp_path / "postings"), fresh_folder(spark, "load")
    feed.read_postings(spark, feed.table_path(folder, feed.POSTINGS)).limit(50).drop("job_count").write.parquet(path)
    _resume(spark, path, feed.table_path(folder, feed.WITHDRAWALS), out)
    fact = load.streamed_warehouse(spark, out)["fact_job_posting"]
    assert {r.job_count for r in fact.select("job_count").collect()} == {1}
