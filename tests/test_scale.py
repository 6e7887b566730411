"""Behaviour that must hold at any size: long paths, hot years, large totals, rare skills."""

from __future__ import annotations

import glob
import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelens import runs
from hirelens.context import warehouse_for
from hirelens.operators import currency, maintenance, validate
from hirelens.operators.graph import connected_components, joining_edges
from hirelens.plans import  model, salary, skill_sets
from hirelens.sources import feed
from hirelens.warehouse import load_warehouse, read_table, write_table


def test_a_long_path_is_one_component(spark):
    edges = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark.range(1005), edges)
    assert found.filter("component = 0").count() == 1001 and found.filter("id = component").count() == 5


def test_a_dense_group_keeps_few_edges(spark):
    edges = spark.createDataFrame(list(itertools.combinations(range(60), 2)) + [(100, 101), (101, 100), (7, 7)], "src long, dst long")
    few = joining_edges(edges.coalesce(1))
    assert few.count() == 59 + 1
    vertices = spark.createDataFrame([(i,) for i in [*range(60), 100, 101, 200]], "id long")
    assert {tuple(r) for r in connected_components(vertices, few).collect()} == {
        *((i, 0) for i in range(60)), (100, 100), (101, 100), (200, 200)}


def test_a_dominant_year_is_written_by_several_tasks(spark, data_root, tmp_path):
    fact = warehouse_for(spark, f"{data_root}/sf0.001")["fact_job_posting"]
    one_year = fact.withColumn("time_id", 20240101 + F.col("fact_job_id").cast("int") % 28).drop("posting_year")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = write_table(one_year, str(tmp_path), "fact_job_posting")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{path}/posting_year=2024/*.parquet")) > 1
    back = read_table(spark, str(tmp_path), "fact_job_posting")
    assert back.filter("posting_year = 2024").count() == fact.count()


def test_salary_model_uses_every_skill(spark, data_root):
    folder = f"{data_root}/sf0.01"
    wh = warehouse_for(spark, folder)
    fitted, data = model.fit_salary_model(wh)
    known = {s for stage in fitted.stages if hasattr(stage, "vocabulary") for s in stage.vocabulary}
    used = data.filter(~F.col("held_out")).select(F.explode("skills")).distinct()
    assert known == {r[0] for r in used.collect()}
    assert runs.salary_model_metrics(spark, folder).first().r2 > 0.80


def test_monthly_loads_keep_their_order(spark, data_root):
    loads = runs.append_postings_batches(spark, f"{data_root}/sf0.001")
    assert loads.columns == ["source_job_id", "load_month", "fact_job_id"]
    rows = sorted(loads.collect(), key=lambda r: r.fact_job_id)
    assert [r.load_month for r in rows] == sorted(r.load_month for r in rows)
    assert len({r.fact_job_id for r in rows}) == len(rows)


def test_an_empty_feed_loads_empty_tables(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/sf0.001/job_postings.parquet").limit(0)
    feed.write.parquet(f"{tmp_path}/feed")
    loaded = load_warehouse(spark, f"{tmp_path}/feed", f"{tmp_path}/warehouse")
    assert {r.rows for r in loaded.counts().collect()} == {0}


def test_absent_counters_get_their_defaults(spark, data_root, tmp_path):
    path = f"{data_root}/sf0.001/job_postings.parquet"
    spark.read.parquet(path).drop("job_count", "skill_count", "benefit_count").write.parquet(f"{tmp_path}/feed")
    rows = feed.read_postings(spark, f"{tmp_path}/feed").select("job_count", "skill_count", "benefit_count").distinct().collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0)]
    whole = feed.read_postings(spark, path).filter("job_count is null").count()
    assert whole > 0


def test_pay_questions_run_on_converted_salaries(spark, data_root):
    folder = f"{data_root}/sf0.001"
    converted = runs.convert_salaries(spark, folder)
    known = converted.filter("min_yearly is not null and max_yearly is not null").count()
    yearly = currency.with_yearly_salaries(warehouse_for(spark, folder), converted)
    assert sum(r.salaried for r in salary.salary_by_country(yearly).collect()) == known > 0


def test_a_changed_feed_on_remote_storage_is_loaded_again(spark, data_root, tmp_path):
    # Python can't open a path with a scheme, as on remote storage.
    raw = spark.read.parquet(f"{data_root}/sf0.001/job_postings.parquet")
    path = f"file:{tmp_path}/job_postings.parquet"
    raw.filter("source_job_id % 2 = 0").write.parquet(path)
    first = warehouse_for(spark, f"file:{tmp_path}")
    assert warehouse_for(spark, f"file:{tmp_path}") is first
    raw.filter("source_job_id % 2 = 1").write.mode("append").parquet(path)
    assert warehouse_for(spark, f"file:{tmp_path}")["fact_job_posting"].count() > first["fact_job_posting"].count()


def test_postings_delivered_once_are_judged_where_they_are_read(spark, data_root):
    raw = feed.read_postings(spark, f"{data_root}/sf0.001/job_postings.parquet").repartition(7, "company_name").localCheckpoint()
    once = {r[0] for r in raw.groupBy("source_job_id").count().filter("count = 1").collect()}

    def places(rows):
        return {r[0]: r[1] for r in rows.select("source_job_id", F.spark_partition_id()).collect() if r[0] in once}

    read = places(raw)
    assert len(set(read.values())) > 1 and places(validate.checked_versions(raw)) == read


def test_withdrawals_leave_remaining_rows_where_they_are_read(spark, data_root, tmp_path, monkeypatch):
    written = {}

    def write(df, root, name, **options):
        path = write_table(df, root, name, **options)
        written[name] = df._jdf.queryExecution().executedPlan().toString(), options
        return path

    monkeypatch.setattr(maintenance, "write_table", write)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        runs.withdraw_postings(spark, f"{data_root}/sf0.001")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert set(written) == set(maintenance.POSTING_TABLES)
    assert all("Exchange hashpartitioning" not in plan and options == {"dealt": True} for plan, options in written.values())


def test_removal_requests_are_decided_once(spark, data_root):
    """The answer reads what was decided before the dimensions were written."""
    decided = runs.remove_dimension_members(spark, f"{data_root}/sf0.001")
    assert all("decided_removals" in f for f in decided.inputFiles())


def test_labelled_postings_are_computed_once(spark, data_root):
    data = model.labelled_postings(warehouse_for(spark, f"{data_root}/sf0.001"))
    assert data.inputFiles() and all("labelled_postings" in path for path in data.inputFiles())


def test_frequent_sets_equal_counting_all_subsets(spark):
    lists = [[1, 2, 3, 4], [1, 2, 3], [1, 2, 4], [2, 3, 4], [1, 2, 3, 4], [4], []] * 2
    expected = Counter(s for items in lists for n in range(1, 5) for s in itertools.combinations(items, n))
    found = skill_sets.frequent_sets(spark.createDataFrame([(x,) for x in lists], "rest array<int>"), 5)
    rows = [(tuple(r["items"]), r.postings) for r in found.collect()]
    assert sorted(rows) == sorted((s, n) for s, n in expected.items() if n >= 5)
