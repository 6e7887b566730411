"""Build the eleven dimensions from staged (valid) postings.

Members are insert-only. When a natural key carries conflicting attributes across
postings, the posting with the lowest ``source_job_id`` supplies them, taken together
as one struct so attributes never mix between postings. ``min_by`` is a partial
aggregate, so a company holding a large share of all postings is reduced map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions import columns as C
from hirelens.operators.keys import number_rows
from hirelens.schema import NAME_DIMENSIONS


def time_key(day: Column) -> Column:
    """Calendar key yyyyMMdd: positive, one per date, and sorted like the dates."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def time_parts_from_key(time_id: Column) -> dict[str, Column]:
    """Year, quarter, month and day decoded from a yyyyMMdd time key, without a join."""
    year = F.floor(time_id / 10000).cast("int")
    month = (F.floor(time_id / 100) % 100).cast("int")
    return {
        "year": year,
        "quarter": F.floor((month + 2) / 3).cast("int"),
        "month": month,
        "day": (time_id % 100).cast("int"),
    }


def build_dim_time(staged: DataFrame) -> DataFrame:
    dates = _distinct_members(staged.withColumn("full_date", F.col("posted_date")), ["full_date"])
    return dates.select(
        time_key(F.col("full_date")).alias("time_id"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        *_batch(staged),
    )


def _batch(staged: DataFrame) -> list[str]:
    """The column that tells the loads of staged postings apart, if there are several."""
    return [c for c in ("load_batch",) if c in staged.columns]


def _first_posting_attrs(staged: DataFrame, key: list[str], attrs: list[str]) -> DataFrame:
    """Attributes of the lowest source id, of the earliest load that names the member."""
    order = F.struct(*_batch(staged), "source_job_id")
    picked = staged.groupBy(*key).agg(F.min_by(F.struct(*attrs, *_batch(staged)), order).alias("_m"))
    return picked.select(*key, *[F.col(f"_m.{a}").alias(a) for a in [*attrs, *_batch(staged)]])


def _distinct_members(staged: DataFrame, key: list[str]) -> DataFrame:
    """Each key once, with the earliest load that names it."""
    return staged.groupBy(*key).agg(*[F.min(c).alias(c) for c in _batch(staged)]) if _batch(staged) else staged.select(*key).distinct()


def new_members(candidates: DataFrame, existing: DataFrame | None, key: list[str]) -> DataFrame:
    """Candidate members whose natural key is not yet in ``existing`` (null-safe)."""
    if existing is None:
        return candidates
    cond = [candidates[k].eqNullSafe(existing[k]) for k in key]
    return candidates.join(existing.select(*key), cond, "left_anti")


def _start_after(existing: DataFrame | None, id_col: str) -> Column | int:
    """Ids of new members start above the current maximum; existing ids never change."""
    if existing is None:
        return 0
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    return F.lit(top)


def _numbered(members: DataFrame, existing: DataFrame | None, key: list[str], id_col: str) -> DataFrame:
    start = _start_after(existing, id_col)
    # Members of a later load get higher ids.
    return number_rows(members, key, id_col, start, major=next(iter(_batch(members)), None))


def location_members(staged: DataFrame) -> DataFrame:
    return _first_posting_attrs(staged, ["country", "city"], ["latitude", "longitude"])


def build_dim_location(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    key = ["country", "city"]
    members = new_members(location_members(staged), existing, key)
    return _numbered(members, existing, key, "location_id").select(
        "location_id", "country", "city", "latitude", "longitude", *_batch(staged))


COMPANY_ATTRIBUTES = ["company_size", "industry", "sector", "website", "ticker"]


def company_members(staged: DataFrame) -> DataFrame:
    return _first_posting_attrs(staged, ["company_name"], COMPANY_ATTRIBUTES)


def build_dim_company(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    members = new_members(company_members(staged), existing, ["company_name"])
    return _numbered(members, existing, ["company_name"], "company_id").select(
        "company_id", "company_name", *COMPANY_ATTRIBUTES, *_batch(staged))


def build_dim_job(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    key = ["job_title", "role"]
    members = new_members(_distinct_members(staged, key), existing, key)
    return _numbered(members, existing, key, "job_id").select("job_id", *key, *_batch(staged))


def experience_members(staged: DataFrame) -> DataFrame:
    """Experience texts with their years and band, read from the text where they are absent."""
    first = _first_posting_attrs(staged, ["experience_text"], ["min_years", "max_years", "experience_band"])
    lo, hi = C.years_from_text(F.col("experience_text"))
    filled = (first
              .withColumn("min_years", F.coalesce(F.col("min_years"), lo))
              .withColumn("max_years", F.coalesce(F.col("max_years"), hi)))
    return filled.withColumn("experience_band",
                             F.coalesce(F.col("experience_band"), C.band_from_years(F.col("min_years"))))


def build_dim_experience(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    members = new_members(experience_members(staged), existing, ["experience_text"])
    return _numbered(members, existing, ["experience_text"], "experience_id").select(
        "experience_id", "experience_text", "min_years", "max_years", "experience_band", *_batch(staged))


def name_candidates(staged: DataFrame, dimension: str) -> DataFrame:
    """Distinct names of one single-name dimension among staged postings."""
    _, _, name_col = NAME_DIMENSIONS[dimension]
    if dimension in ("skill", "benefit"):
        source = F.explode(F.col(f"{dimension}s"))
    else:
        source = F.col(name_col)
    names = staged.select(*_batch(staged), source.alias(name_col)).filter(F.col(name_col).isNotNull())
    return _distinct_members(names, [name_col])


def build_name_dimension(staged: DataFrame, dimension: str, existing: DataFrame | None = None) -> DataFrame:
    _, id_col, name_col = NAME_DIMENSIONS[dimension]
    members = new_members(name_candidates(staged, dimension), existing, [name_col])
    return _numbered(members, existing, [name_col], id_col).select(id_col, name_col, *_batch(staged))


def build_name_dimensions(staged: DataFrame) -> DataFrame:
    """All six single-name dimensions in one long table: dimension, name, member_id."""
    parts = []
    for dimension, (_, id_col, name_col) in NAME_DIMENSIONS.items():
        dim = build_name_dimension(staged, dimension)
        parts.append(dim.select(F.lit(dimension).alias("dimension"), F.col(name_col).alias("name"),
                                F.col(id_col).alias("member_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
