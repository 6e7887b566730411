"""Validation and keying rules on small hand-built feeds, odd rows included."""

from __future__ import annotations

import datetime as dt
import decimal

import ahocorasick
from pyspark.sql import functions as F

from hirelens import schema
from hirelens.operators import validate as V
from hirelens.operators.keys import number_rows
from hirelens.operators.mentions import names_in
from hirelens.warehouse import build_in_memory

BASE = dict(
    source_job_id=1, ingested_at=dt.datetime(2024, 1, 2, 3, 4, 5), posted_date=dt.date(2024, 1, 1),
    country="VN", city="Hanoi", latitude=21.0, longitude=105.8, company_name="Acme", company_size="Small",
    industry="Tech", sector="IT", website=None, ticker=None, job_title="Engineer", role="Data Engineer",
    experience_text="2 to 5 Years", min_years=None, max_years=None, experience_band=None,
    qualification_name="Bachelor", work_type_name="Remote", preference_name="Both", portal_name="P1",
    min_salary="1000.00", max_salary="2000.00", job_count=1, skill_count=2, benefit_count=0,
    skills=["sql", "python"], benefits=None, description="made-up posting text for the test")


def feed(spark, *rows):
    full = [{**BASE, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schema.RAW_POSTINGS.fieldNames()) for r in full],
                                 schema.RAW_POSTINGS)


def test_salary_text_conversion(spark):
    texts = ["1.005", " 12 ", "57,326", "NaN", "negotiable", "10000000000", "9999999999.994", "-1", "+5", "", "1e3"]
    raw = feed(spark, *[{"source_job_id": i, "min_salary": t, "max_salary": None} for i, t in enumerate(texts)])
    got = {r.raw_text: (r.value, r.accepted) for r in V.conform_salary_text(raw).collect()}
    assert got["1.005"] == (decimal.Decimal("1.01"), True)
    assert got[" 12 "] == (decimal.Decimal("12.00"), True)
    assert got["9999999999.994"] == (decimal.Decimal("9999999999.99"), True)
    assert got["-1"] == (decimal.Decimal("-1.00"), True)
    assert got["+5"] == (decimal.Decimal("5.00"), True)
    for bad in ["57,326", "NaN", "negotiable", "10000000000", "", "1e3"]:
        assert got[bad] == (None, False)


def test_quarantine_reasons_and_copies(spark):
    raw = feed(
        spark,
        {"source_job_id": 1},
        {"source_job_id": 1},  # identical copy: loads once
        {"source_job_id": 2, "max_salary": "900"},  # below min
        {"source_job_id": 3, "country": None, "latitude": 91.0},
        {"source_job_id": 4}, {"source_job_id": 4, "max_salary": "2500.00"},  # conflicting versions
        {"source_job_id": 5, "min_salary": None, "max_salary": "-5"},  # null operand: passes
        {"source_job_id": 6, "job_count": 0, "posted_date": dt.date(1999, 12, 31)},
        {"source_job_id": 7, "min_salary": "negotiable", "max_salary": "10"},
    )
    valid = {r.source_job_id for r in V.valid_postings(raw).collect()}
    assert valid == {1, 5}
    reasons = {(r.source_job_id, r.reason) for r in V.posting_quarantine(raw).collect()}
    assert reasons == {
        (2, "rule:max_salary"), (3, "null:country"), (3, "rule:latitude"), (4, "conflicting_copies"),
        (6, "rule:job_count"), (6, "rule:year"), (7, "salary:min_salary")}


def test_member_lists_are_cleaned(spark):
    raw = feed(spark, {"skills": ["b", None, "a", "b", "A", "a "], "benefits": None})
    row = V.valid_postings(raw).first()
    assert row.skills == ["A", "a", "a ", "b"] and row.benefits == []


def test_absent_job_count_means_one(spark, tmp_path):
    raw = feed(spark, {"source_job_id": 1, "job_count": None}).drop("job_count")
    raw.write.parquet(str(tmp_path / "f.parquet"))
    from hirelens.sources.feed import read_postings

    assert read_postings(spark, str(tmp_path / "f.parquet")).first().job_count == 1


def test_number_rows_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 100003)
    a = {r.k: r.n for r in number_rows(df.repartition(3), ["k"], "n", start=10).collect()}
    b = {r.k: r.n for r in number_rows(df.repartition(11).orderBy(F.rand(1)), ["k"], "n", start=10).collect()}
    assert a == b and sorted(a.values()) == list(range(11, 5011))


def test_experience_dimension_from_text(spark):
    texts = ["2 to 5 Years", "3-4", "5+ Years", "n/a", " 7 TO 9 years ", "Không yêu cầu"]
    raw = feed(spark, *[{"source_job_id": i, "experience_text": t} for i, t in enumerate(texts)])
    wh = build_in_memory(raw)
    got = {r.experience_text: (r.min_years, r.max_years, r.experience_band) for r in wh["dim_experience"].collect()}
    assert got["2 to 5 Years"] == (2, 5, "Junior")
    assert got["3-4"] == (3, 4, "Junior")
    assert got["5+ Years"] == (5, None, "Mid")
    assert got["n/a"] == (None, None, None)
    assert got[" 7 TO 9 years "] == (7, 9, "Senior")
    assert got["Không yêu cầu"] == (None, None, None)


def test_null_role_is_one_member_per_title(spark):
    raw = feed(spark, {"source_job_id": 1, "role": None}, {"source_job_id": 2, "role": None},
               {"source_job_id": 3, "role": "Lead"})
    wh = build_in_memory(raw)
    assert wh["dim_job"].count() == 2
    fact = wh["fact_job_posting"].collect()
    assert len(fact) == 3 and len({r.fact_job_id for r in fact}) == 3
    assert len({r.job_id for r in fact if r.source_job_id in (1, 2)}) == 1


def test_names_are_found_as_whole_words():
    names = ahocorasick.Automaton()
    for name in ("sql", "sql server", "c++", "c", "é"):
        names.add_word(name, name)
    names.make_automaton()
    # Sentences made up for the test; longer names and signs must not hide shorter names.
    assert names_in("sql server, c++ (c).", names) == {"sql", "sql server", "c++", "c"}
    assert names_in("mysql sql2 cé éc", names) == set()
    assert names_in("é", names) == {"é"}
