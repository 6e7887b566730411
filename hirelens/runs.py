"""Runnable jobs: one function per query, taking a session and an input folder.

The input folder holds the raw tables (``job_postings.parquet`` and the request
tables). Each job loads the warehouse from the feed once per session (see
``context.warehouse_for``) and answers its question over the whole warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.context import warehouse_for
from hirelens.operators import append, currency, history, integrity, maintenance, mentions, updates, variants
from hirelens.operators import validate as V
from hirelens.plans import (alerts, demand, lookups, market_cube, matching, model, pay_gaps, salary, seasons, skill_sets, skills,
                            trends)
from hirelens.plans import pay_index as index
from hirelens import schema
from hirelens.schema import NAME_DIMENSIONS
from hirelens.streaming import ingest, load, trend
from hirelens.session import fresh_folder
from hirelens.sources import feed
from hirelens.warehouse import write_warehouse


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.read_postings(spark, feed.table_path(data_dir, feed.POSTINGS))


# Conform and validate ---------------------------------------------------------------

def valid_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.valid_postings(_raw(spark, data_dir))


def posting_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.posting_quarantine(_raw(spark, data_dir))


def conform_salary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.conform_salary_text(_raw(spark, data_dir))


def duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.duplicate_source_keys(_raw(spark, data_dir))


# Load ----------------------------------------------------------------------------------

def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).counts()


# Salary ------------------------------------------------------------------------------

def salary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by_country(warehouse_for(spark, data_dir))


def salary_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by_industry(warehouse_for(spark, data_dir))


def salary_by_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by_work_type(warehouse_for(spark, data_dir))


def salary_by_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by_qualification(warehouse_for(spark, data_dir))


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by_experience(warehouse_for(spark, data_dir))


def top_paying_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.top_paying_roles(warehouse_for(spark, data_dir))


def salary_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by_company_size(warehouse_for(spark, data_dir))


def salary_by_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by_preference(warehouse_for(spark, data_dir))


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by_skill(warehouse_for(spark, data_dir))


def salary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by_location(warehouse_for(spark, data_dir))


def salary_by_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_by_benefit(warehouse_for(spark, data_dir))


def approx_salary_percentiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.approx_salary_percentiles_by_country(warehouse_for(spark, data_dir))


# Demand ------------------------------------------------------------------------------

def jobs_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.jobs_by_country(warehouse_for(spark, data_dir))


def jobs_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.jobs_by_industry(warehouse_for(spark, data_dir))


def jobs_by_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.jobs_by_portal(warehouse_for(spark, data_dir))


def postings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.postings_by_year(warehouse_for(spark, data_dir))


def work_type_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.work_type_by_location(warehouse_for(spark, data_dir))


def remote_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.remote_hotspots(warehouse_for(spark, data_dir))


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.top_hiring_companies(warehouse_for(spark, data_dir))


def portal_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.portal_specialization(warehouse_for(spark, data_dir))


def industry_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.industry_diversity(warehouse_for(spark, data_dir))


def experience_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.experience_demand(warehouse_for(spark, data_dir))


def experience_by_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.experience_by_work_type(warehouse_for(spark, data_dir))


def preference_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.preference_by_role(warehouse_for(spark, data_dir))


def top_qualifications_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.top_qualifications_by_industry(warehouse_for(spark, data_dir))


def approx_distinct_companies_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.approx_distinct_companies_by_country(warehouse_for(spark, data_dir))


def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.company_hiring_profile(warehouse_for(spark, data_dir))


# Trends ------------------------------------------------------------------------------

def hiring_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hiring_trend_by_country(warehouse_for(spark, data_dir))


def hiring_trend_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hiring_trend_by_sector(warehouse_for(spark, data_dir))


def hiring_trend_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hiring_trend_by_industry(warehouse_for(spark, data_dir))


def salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.salary_trend(warehouse_for(spark, data_dir))


def monthly_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_market_summary(warehouse_for(spark, data_dir))


def top_growing_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_growing_industries(warehouse_for(spark, data_dir))


# Skills and benefits -----------------------------------------------------------------

def skill_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_popularity(warehouse_for(spark, data_dir))


def benefit_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.benefit_popularity(warehouse_for(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_pairs(warehouse_for(spark, data_dir))


def skills_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skills_by_industry(warehouse_for(spark, data_dir))


def benefits_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.benefits_by_industry(warehouse_for(spark, data_dir))


def benefits_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.benefits_by_company_size(warehouse_for(spark, data_dir))


def top_skills_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.top_skills_by_industry(warehouse_for(spark, data_dir))


def skill_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_demand_by_month(warehouse_for(spark, data_dir))


def skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_trend(warehouse_for(spark, data_dir))


def top_growing_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.top_growing_skills(warehouse_for(spark, data_dir))


def forecast_hot_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.forecast_hot_skills(warehouse_for(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_sets.frequent_skill_sets(warehouse_for(spark, data_dir))


def seasonal_skill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.seasonal_skill_forecast(warehouse_for(spark, data_dir))


def pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.pay_index(warehouse_for(spark, data_dir))


# Lookups -----------------------------------------------------------------------------

def denormalized_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.denormalized_postings(warehouse_for(spark, data_dir))


def postings_in_salary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings overlapping a 60,000 to 80,000 salary band."""
    return lookups.postings_in_salary_range(warehouse_for(spark, data_dir), 60000, 80000, "overlaps")


def postings_in_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of the calendar years 2021 to 2023."""
    return lookups.postings_in_slice(warehouse_for(spark, data_dir), "2021-01-01", "2023-12-31")


def sliced_salary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay by country over the postings of the calendar years 2021 to 2023."""
    return salary.sliced_salary_by_country(warehouse_for(spark, data_dir), "2021-01-01", "2023-12-31")


# Warehouse tables --------------------------------------------------------------------

def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir)["dim_time"]


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir)["dim_location"]


def build_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir)["dim_company"]


def build_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir)["dim_job"]


def build_dim_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir)["dim_experience"]


def build_name_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return maintenance.all_members(wh).select("dimension", F.col("member_name").alias("name"), "member_id")


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir)["fact_job_posting"].drop("posting_year")


def _bridge_by_names(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    table, id_col, name_col = NAME_DIMENSIONS[dimension]
    return (wh[f"bridge_job_{dimension}"].join(wh[table], id_col)
            .join(wh["fact_job_posting"].select("fact_job_id", "source_job_id"), "fact_job_id")
            .select("source_job_id", name_col))


def build_bridge_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bridge_by_names(spark, data_dir, "skill")


def build_bridge_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bridge_by_names(spark, data_dir, "benefit")


def store_and_reload_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fourteen tables to a new folder in their access-path layout and count them back."""
    wh = warehouse_for(spark, data_dir)
    return write_warehouse(wh, fresh_folder(spark, "stored")).counts()


# Integrity ---------------------------------------------------------------------------

def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.counter_reconciliation(warehouse_for(spark, data_dir).staged)


def company_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.company_attribute_conflicts(warehouse_for(spark, data_dir).staged)


def late_arrivals_by_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.late_arrivals_by_portal(_raw(spark, data_dir))


# Deletions ---------------------------------------------------------------------------

def _withdrawn(spark: SparkSession, data_dir: str):
    wh = warehouse_for(spark, data_dir)
    withdrawals = feed.read_withdrawals(spark, feed.table_path(data_dir, feed.WITHDRAWALS))
    return maintenance.withdraw_postings(wh, withdrawals, fresh_folder(spark, "withdrawn"))


def withdraw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _withdrawn(spark, data_dir)[1]


def remove_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    after, _ = _withdrawn(spark, data_dir)
    removals = feed.read_member_removals(spark, feed.table_path(data_dir, feed.MEMBER_REMOVALS))
    return maintenance.remove_dimension_members(after, removals, fresh_folder(spark, "members"))[1]


# Prediction --------------------------------------------------------------------------

def predict_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.predict_salary(warehouse_for(spark, data_dir))


def salary_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.salary_model_metrics(warehouse_for(spark, data_dir))


def predict_salary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.predict_salary_range(warehouse_for(spark, data_dir))


# Similarity and recommendation ---------------------------------------------------------

def similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = feed.read_similarity_probes(spark, feed.table_path(data_dir, feed.SIMILARITY_PROBES))
    return matching.similar_jobs(warehouse_for(spark, data_dir), probes)


def similar_job_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.similar_job_pairs(warehouse_for(spark, data_dir))


def approx_similar_job_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.approx_similar_job_pairs(warehouse_for(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.repost_clusters(warehouse_for(spark, data_dir))


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.skill_communities(warehouse_for(spark, data_dir))


def recommend_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = feed.read_market_requests(spark, feed.table_path(data_dir, feed.MARKET_REQUESTS))
    return matching.recommend_markets(warehouse_for(spark, data_dir), requests)


def recommend_nearest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = feed.read_market_requests(spark, feed.table_path(data_dir, feed.MARKET_REQUESTS))
    return matching.recommend_nearest_markets(warehouse_for(spark, data_dir), requests)


# Streams -----------------------------------------------------------------------------

def _ingested(spark: SparkSession, data_dir: str) -> str:
    out = fresh_folder(spark, "stream")
    raw = feed.read_postings_stream(spark, feed.table_path(data_dir, feed.POSTINGS))
    ingest.ingest_postings(spark, raw, out)
    return out


def stream_postings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a new warehouse and read the kept postings back."""
    out = fresh_folder(spark, "streamed")
    load.load_streams(feed.read_postings_stream(spark, feed.table_path(data_dir, feed.POSTINGS)), None, out)
    return load.kept_postings(spark, out).select(*ingest.KEPT_COLUMNS)


def _streamed(spark: SparkSession, data_dir: str) -> str:
    """The folder of a new warehouse, loaded from the streams of postings and withdrawals."""
    out = fresh_folder(spark, "streamed")
    load.load_streams(feed.read_postings_stream(spark, feed.table_path(data_dir, feed.POSTINGS)),
                      feed.read_stream(spark, feed.table_path(data_dir, feed.WITHDRAWALS), schema.WITHDRAWALS), out)
    return out


def live_postings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _streamed(spark, data_dir)
    live = load.streamed_warehouse(spark, out)["fact_job_posting"].select("source_job_id")
    return load.kept_postings(spark, out).join(live, "source_job_id", "left_semi").select("source_job_id", "ingested_at")


def streaming_daily_portal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.daily_portal_counts(spark, _ingested(spark, data_dir))[0]


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream postings and withdrawals into a new warehouse and count its tables."""
    return load.streamed_warehouse(spark, _streamed(spark, data_dir)).counts()


def stream_hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream postings and withdrawals and read the monthly figures kept by the stream."""
    out = fresh_folder(spark, "trend")
    trend.follow_hiring(feed.read_postings_stream(spark, feed.table_path(data_dir, feed.POSTINGS)),
                        feed.read_stream(spark, feed.table_path(data_dir, feed.WITHDRAWALS), schema.WITHDRAWALS), out)
    return trend.hiring_trend(spark, out)


def append_postings_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed in monthly batches into a new warehouse and read its postings back."""
    root = fresh_folder(spark, "monthly")
    append.load_months(_raw(spark, data_dir), root)
    return append.loaded_postings(spark, root)


def update_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the feed in two parts, the last year of arrivals after all others, and read the current postings."""
    root, raw = fresh_folder(spark, "updated"), _raw(spark, data_dir)
    year = F.year("ingested_at")
    last = raw.agg(F.max(year)).first()[0]
    updates.apply_delivery(raw.filter(year < last), root, "earlier years")
    updates.apply_delivery(raw.filter(year == last), root, "last year")
    return updates.current_postings(spark, root).select(*updates.HISTORY, *updates.SHOWN)


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in monthly batches, merge their files and count rows and files per table."""
    root, merged = fresh_folder(spark, "monthly"), fresh_folder(spark, "merged_months")
    append.load_months(_raw(spark, data_dir), root)
    append.compact(spark, root, merged)
    return append.table_files(spark, merged)


def match_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    searches = spark.read.parquet(feed.table_path(data_dir, feed.SAVED_SEARCHES))
    return alerts.match_saved_searches(V.valid_postings(_raw(spark, data_dir)), searches)


def skills_from_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return mentions.skills_from_descriptions(raw, V.valid_postings(raw), warehouse_for(spark, data_dir)["dim_skill"])


def build_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as a table and read it back."""
    path = fresh_folder(spark, "company_history")
    history.company_history(V.valid_postings(_raw(spark, data_dir))).write.parquet(path)
    return spark.read.parquet(path)


def convert_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    terms, rates = (spark.read.parquet(feed.table_path(data_dir, t)) for t in (feed.SALARY_TERMS, feed.EXCHANGE_RATES))
    return currency.convert_salaries(V.valid_postings(_raw(spark, data_dir)), terms, rates)


# Pay within like groups ------------------------------------------------------------------

def salary_by_city_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_gaps.salary_by_city_band(warehouse_for(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_gaps.skill_salary_premium(warehouse_for(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_gaps.salary_outliers(warehouse_for(spark, data_dir))


def time_to_fill_by_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    withdrawals = feed.read_withdrawals(spark, feed.table_path(data_dir, feed.WITHDRAWALS))
    return pay_gaps.time_to_fill_by_portal(V.valid_postings(_raw(spark, data_dir)), withdrawals)


# Tidier names and precomputed figures ------------------------------------------------------

def merge_member_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.merge_member_variants(warehouse_for(spark, data_dir), fresh_folder(spark, "merged"))[1]


def build_market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cube as a table and read it back."""
    path = fresh_folder(spark, "market_cube")
    market_cube.build_market_cube(warehouse_for(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)
