"""Declared schemas of the raw feed, the request tables and the fourteen warehouse tables.

Parquet enforces none of the warehouse rules, so every table is read with the
schema declared here and the rules are checked by jobs (see ``operators.validate``
and ``operators.integrity``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SALARY = DecimalType(12, 2)


def _struct(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# Raw postings as delivered by portal scrapes; salaries still arrive as text.
RAW_POSTINGS = _struct(
    ("source_job_id", LongType(), True),
    ("ingested_at", TimestampType(), True),
    ("posted_date", DateType(), True),
    ("country", StringType(), True),
    ("city", StringType(), True),
    ("latitude", DoubleType(), True),
    ("longitude", DoubleType(), True),
    ("company_name", StringType(), True),
    ("company_size", StringType(), True),
    ("industry", StringType(), True),
    ("sector", StringType(), True),
    ("website", StringType(), True),
    ("ticker", StringType(), True),
    ("job_title", StringType(), True),
    ("role", StringType(), True),
    ("experience_text", StringType(), True),
    ("min_years", IntegerType(), True),
    ("max_years", IntegerType(), True),
    ("experience_band", StringType(), True),
    ("qualification_name", StringType(), True),
    ("work_type_name", StringType(), True),
    ("preference_name", StringType(), True),
    ("portal_name", StringType(), True),
    ("min_salary", StringType(), True),
    ("max_salary", StringType(), True),
    ("job_count", IntegerType(), True),
    ("skill_count", IntegerType(), True),
    ("benefit_count", IntegerType(), True),
    ("skills", ArrayType(StringType(), True), True),
    ("benefits", ArrayType(StringType(), True), True),
    ("description", StringType(), True),
)

WITHDRAWALS = _struct(
    ("withdrawal_id", LongType(), False),
    ("source_job_id", LongType(), False),
    ("withdrawn_at", TimestampType(), False),
    ("reason", StringType(), True),
)

MARKET_REQUESTS = _struct(
    ("request_id", LongType(), False),
    ("submitted_at", TimestampType(), False),
    ("budget", SALARY, True),
    ("role", StringType(), True),
    ("skills", ArrayType(StringType(), True), False),
)

SIMILARITY_PROBES = _struct(
    ("probe_id", LongType(), False),
    ("source_job_id", LongType(), False),
    ("k", IntegerType(), False),
)

MEMBER_REMOVALS = _struct(
    ("removal_id", LongType(), False),
    ("dimension", StringType(), False),
    ("member_name", StringType(), False),
)

# One clean row per accepted source posting: the input of every warehouse table.
STAGED_POSTINGS = _struct(
    ("source_job_id", LongType(), False),
    ("ingested_at", TimestampType(), True),
    ("posted_date", DateType(), False),
    ("country", StringType(), False),
    ("city", StringType(), False),
    ("latitude", DoubleType(), True),
    ("longitude", DoubleType(), True),
    ("company_name", StringType(), False),
    ("company_size", StringType(), True),
    ("industry", StringType(), True),
    ("sector", StringType(), True),
    ("website", StringType(), True),
    ("ticker", StringType(), True),
    ("job_title", StringType(), False),
    ("role", StringType(), True),
    ("experience_text", StringType(), False),
    ("min_years", IntegerType(), True),
    ("max_years", IntegerType(), True),
    ("experience_band", StringType(), True),
    ("qualification_name", StringType(), False),
    ("work_type_name", StringType(), False),
    ("preference_name", StringType(), False),
    ("portal_name", StringType(), False),
    ("min_salary", SALARY, True),
    ("max_salary", SALARY, True),
    ("job_count", IntegerType(), True),
    ("skills", ArrayType(StringType(), False), False),
    ("benefits", ArrayType(StringType(), False), False),
)

QUARANTINE = _struct(("source_job_id", LongType(), False), ("reason", StringType(), False))

SALARY_TEXT = _struct(
    ("raw_text", StringType(), False),
    ("value", SALARY, True),
    ("accepted", BooleanType(), False),
)

DIM_TIME = _struct(
    ("time_id", IntegerType(), False),
    ("full_date", DateType(), False),
    ("day", IntegerType(), False),
    ("month", IntegerType(), False),
    ("quarter", IntegerType(), False),
    ("year", IntegerType(), False),
)

DIM_LOCATION = _struct(
    ("location_id", IntegerType(), False),
    ("country", StringType(), False),
    ("city", StringType(), False),
    ("latitude", DoubleType(), True),
    ("longitude", DoubleType(), True),
)

DIM_COMPANY = _struct(
    ("company_id", IntegerType(), False),
    ("company_name", StringType(), False),
    ("company_size", StringType(), True),
    ("industry", StringType(), True),
    ("sector", StringType(), True),
    ("website", StringType(), True),
    ("ticker", StringType(), True),
)

DIM_JOB = _struct(
    ("job_id", IntegerType(), False),
    ("job_title", StringType(), False),
    ("role", StringType(), True),
)

DIM_EXPERIENCE = _struct(
    ("experience_id", IntegerType(), False),
    ("experience_text", StringType(), False),
    ("min_years", IntegerType(), True),
    ("max_years", IntegerType(), True),
    ("experience_band", StringType(), True),
)


def _name_dim(prefix: str) -> StructType:
    return _struct((f"{prefix}_id", IntegerType(), False), (f"{prefix}_name", StringType(), False))


# The six single-name dimensions: dimension label -> (table, id column, name column).
NAME_DIMENSIONS = {
    "qualification": ("dim_qualification", "qualification_id", "qualification_name"),
    "work_type": ("dim_work_type", "work_type_id", "work_type_name"),
    "preference": ("dim_preference", "preference_id", "preference_name"),
    "portal": ("dim_portal", "portal_id", "portal_name"),
    "skill": ("dim_skill", "skill_id", "skill_name"),
    "benefit": ("dim_benefit", "benefit_id", "benefit_name"),
}

FACT = _struct(
    ("fact_job_id", LongType(), False),
    ("source_job_id", LongType(), False),
    ("time_id", IntegerType(), False),
    ("location_id", IntegerType(), False),
    ("company_id", IntegerType(), False),
    ("job_id", IntegerType(), False),
    ("experience_id", IntegerType(), False),
    ("qualification_id", IntegerType(), False),
    ("work_type_id", IntegerType(), False),
    ("preference_id", IntegerType(), False),
    ("portal_id", IntegerType(), False),
    ("min_salary", SALARY, True),
    ("max_salary", SALARY, True),
    ("skill_count", IntegerType(), True),
    ("benefit_count", IntegerType(), True),
    ("job_count", IntegerType(), True),
)

BRIDGE_SKILL = _struct(("fact_job_id", LongType(), False), ("skill_id", IntegerType(), False))
BRIDGE_BENEFIT = _struct(("fact_job_id", LongType(), False), ("benefit_id", IntegerType(), False))

# Every warehouse table with its declared schema, in load order.
WAREHOUSE_TABLES: dict[str, StructType] = {
    "dim_time": DIM_TIME,
    "dim_location": DIM_LOCATION,
    "dim_company": DIM_COMPANY,
    "dim_job": DIM_JOB,
    "dim_experience": DIM_EXPERIENCE,
    **{table: _name_dim(name_col[: -len("_name")]) for table, _, name_col in NAME_DIMENSIONS.values()},
    "fact_job_posting": FACT,
    "bridge_job_skill": BRIDGE_SKILL,
    "bridge_job_benefit": BRIDGE_BENEFIT,
}

DIMENSION_TABLES = [t for t in WAREHOUSE_TABLES if t.startswith("dim_")]

# The thirteen foreign keys: constraint -> (child table, column, parent table, parent key).
FOREIGN_KEYS = {
    "fk_time": ("fact_job_posting", "time_id", "dim_time", "time_id"),
    "fk_location": ("fact_job_posting", "location_id", "dim_location", "location_id"),
    "fk_company": ("fact_job_posting", "company_id", "dim_company", "company_id"),
    "fk_job": ("fact_job_posting", "job_id", "dim_job", "job_id"),
    "fk_experience": ("fact_job_posting", "experience_id", "dim_experience", "experience_id"),
    "fk_qualification": ("fact_job_posting", "qualification_id", "dim_qualification", "qualification_id"),
    "fk_work_type": ("fact_job_posting", "work_type_id", "dim_work_type", "work_type_id"),
    "fk_preference": ("fact_job_posting", "preference_id", "dim_preference", "preference_id"),
    "fk_portal": ("fact_job_posting", "portal_id", "dim_portal", "portal_id"),
    "fk_fact_job_skill": ("bridge_job_skill", "fact_job_id", "fact_job_posting", "fact_job_id"),
    "fk_skill": ("bridge_job_skill", "skill_id", "dim_skill", "skill_id"),
    "fk_fact_job_benefit": ("bridge_job_benefit", "fact_job_id", "fact_job_posting", "fact_job_id"),
    "fk_benefit": ("bridge_job_benefit", "benefit_id", "dim_benefit", "benefit_id"),
}

# What identifies a member or a posting in the source, besides the ids given by the load.
NATURAL_KEYS = {
    "dim_time": ["full_date"],
    "dim_location": ["country", "city"],
    "dim_company": ["company_name"],
    "dim_job": ["job_title", "role"],
    "dim_experience": ["experience_text"],
    **{table: [name_col] for table, _, name_col in NAME_DIMENSIONS.values()},
    "fact_job_posting": ["source_job_id"],
}
