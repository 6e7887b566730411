"""Queries without a plain SQL statement, checked by brute force, bounds and laws."""

from __future__ import annotations

import itertools
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from hirelens import runs, sqlcheck
from hirelens.operators import append
from hirelens.session import fresh_folder
from hirelens.sources import feed


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def members(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW job_postings AS SELECT * FROM '{folder}/job_postings.parquet'")
    return con.execute(sqlcheck.statement("denormalized_postings")).df()


def test_salary_model_beats_thresholds(spark, folder):
    m = runs.salary_model_metrics(spark, folder).first()
    assert m.r2 >= (0.80 if m.train_rows >= 2000 else 0.60)
    assert m.rmse < m.baseline_rmse
    preds = runs.predict_salary(spark, folder)
    assert preds.count() == m.test_rows
    assert preds.filter(F.col("predicted").isNull()).count() == 0


def test_approx_pairs_subset_with_recall(spark, folder):
    exact = {(r[0], r[1]): (round(r[2], 9), round(r[3], 9)) for r in runs.similar_job_pairs(spark, folder).collect()}
    approx = {(r[0], r[1]): (round(r[2], 9), round(r[3], 9))
              for r in runs.approx_similar_job_pairs(spark, folder).collect()}
    assert all(exact.get(k) == v for k, v in approx.items())
    assert len(approx) >= 0.9 * len(exact)


def _rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_stream_ignores_micro_batch_sizes(spark, folder, tmp_path):
    from hirelens.streaming import ingest

    raw = feed.read_postings(spark, feed.table_path(folder, feed.POSTINGS))
    split = str(tmp_path / "feed")
    raw.repartition(5, "source_job_id").write.parquet(split)
    out = fresh_folder(spark, "stream-test")
    ingest.ingest_postings(spark, feed.read_postings_stream(spark, split, max_files_per_trigger=1), out)
    several = _rows(ingest.kept_postings(spark, out).select(*ingest.KEPT_COLUMNS))
    one = _rows(runs.stream_postings_ingest(spark, folder))
    assert several == one
    # A restart over the same checkpoint finds nothing new and changes nothing.
    ingest.ingest_postings(spark, feed.read_postings_stream(spark, split, max_files_per_trigger=1), out)
    assert _rows(ingest.kept_postings(spark, out).select(*ingest.KEPT_COLUMNS)) == several


def _tables(spark, root) -> dict[str, list]:
    tables = append.current_tables(spark, root, append.committed_batches(spark, root))
    return {name: sorted(map(repr, t.collect())) for name, t in tables.items()}


def test_months_at_once_one_by_one_or_merged_give_equal_tables(spark, folder):
    raw = feed.read_postings(spark, feed.table_path(folder, feed.POSTINGS))
    month = F.date_format("ingested_at", "yyyy-MM-01")
    months = [r[0] for r in raw.select(month.alias("m")).distinct().orderBy("m").limit(3).collect()]
    batches = {m: raw.filter(month == m) for m in months}
    at_once, one_by_one, merged = (fresh_folder(spark, label) for label in ("at-once", "one-by-one", "merged"))
    append.load_months(raw.filter(month < months[2]), at_once)
    # Ids don't depend on the session's settings.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    for m in months[:2]:
        assert append.append_batch(spark, batches[m], one_by_one, m)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert not append.append_batch(spark, batches[months[0]], at_once, months[0])
    assert _tables(spark, at_once) == _tables(spark, one_by_one)

    append.compact(spark, at_once, merged)
    assert _tables(spark, merged) == _tables(spark, at_once)
    files = {r.table_name: r.files for r in append.table_files(spark, merged).collect()}
    years = append.current_tables(spark, merged, append.committed_batches(spark, merged))["fact_job_posting"].select("posting_year").distinct()
    assert files.pop("fact_job_posting") == years.count() and set(files.values()) == {1}
    for root in (one_by_one, merged):
        assert append.append_batch(spark, batches[months[2]], root, months[2])
    assert _tables(spark, merged) == _tables(spark, one_by_one)
    loaded = append.loaded_postings(spark, merged).groupBy("load_month").agg(F.min("fact_job_id"), F.max("fact_job_id"))
    spans = sorted(map(tuple, loaded.collect()))
    assert [str(s[0]) for s in spans] == months and all(a[2] < b[1] for a, b in zip(spans, spans[1:]))


def test_orphans_after_member_loss(spark, folder):
    from hirelens.context import warehouse_for
    from hirelens.operators import integrity

    wh = warehouse_for(spark, folder)
    portal = wh["dim_portal"].orderBy("portal_name").first().portal_name
    used = wh.star("portal_name").filter(F.col("portal_name") == portal).count()
    damaged = integrity.remove_members(wh, "portal", [portal])
    rows = integrity.orphan_references(damaged, names=wh).collect()
    assert [(r.constraint_name, r.member_name, r.rows) for r in rows] == [("fk_portal", portal, used)]


def test_merging_variants_keeps_postings_and_counters(spark, folder):
    from hirelens.context import warehouse_for
    from hirelens.operators import integrity, variants

    wh = warehouse_for(spark, folder)
    merged, report = variants.merge_member_variants(wh, fresh_folder(spark, "merge-test"))
    assert report.count() > 0
    assert merged["fact_job_posting"].count() == wh["fact_job_posting"].count()
    assert integrity.orphan_references(merged).count() == 0
    assert variants.find_variants(merged).count() == 0
    for dimension in ("skill", "benefit"):
        links = merged[f"bridge_job_{dimension}"].groupBy("fact_job_id").count()
        off = merged["fact_job_posting"].join(links, "fact_job_id", "left").filter(
            F.coalesce("count", F.lit(0)) != F.col(f"{dimension}_count"))
        assert off.count() == 0


def test_duplicate_keys_are_counted(spark, folder):
    from hirelens.context import warehouse_for
    from hirelens.operators import integrity

    wh = warehouse_for(spark, folder)
    clean = integrity.duplicate_keys(wh).collect()
    assert len(clean) == 26 and not any(r.repeated_keys or r.surplus_rows for r in clean)
    portal = wh["dim_portal"].limit(1)
    damaged = wh.replace(dim_portal=wh["dim_portal"].unionByName(portal).unionByName(portal))
    found = [tuple(r) for r in integrity.duplicate_keys(damaged).collect() if r.surplus_rows]
    assert found == [("dim_portal", "primary", 1, 2), ("dim_portal", "natural", 1, 2)]
