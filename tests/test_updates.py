"""Re-sent postings replace stored ones; the order and number of deliveries do not matter."""

from __future__ import annotations

import datetime as dt

from hirelens.operators import updates
from hirelens.session import fresh_folder
from tests.conftest import rows_of
from tests.test_rules import feed


def at(day: int, **changes) -> dict:
    return {"ingested_at": dt.datetime(2024, 1, day), **changes}


# Made-up re-sends of four postings.
DELIVERIES = [
    [at(2, skills=["sql", "python"]), at(2, source_job_id=2), at(2, source_job_id=3), at(2, source_job_id=4, country=None)],
    [at(5, skills=["rust"], company_name="New Employer"), at(2, source_job_id=2, max_salary="2500.00"),
     at(6, source_job_id=3, max_salary="1")],
    [at(3, skills=["cobol"]), at(2, skills=["sql", "python"]), at(2, source_job_id=3)],
]


def links(wh) -> set[tuple]:
    named = wh["bridge_job_skill"].join(wh["dim_skill"], "skill_id").join(wh["fact_job_posting"], "fact_job_id")
    return {tuple(r) for r in named.select("source_job_id", "skill_name").collect()}


def test_updates_replace_postings_under_their_old_key(spark):
    root = fresh_folder(spark, "updates")
    assert updates.apply_delivery(feed(spark, *DELIVERIES[0]), root, "a")
    first = updates.updated_warehouse(spark, root)
    ids = {r.source_job_id: r.fact_job_id for r in first["fact_job_posting"].collect()}
    companies = {tuple(r[:2]) for r in first["dim_company"].collect()}
    assert set(ids) == {1, 2, 3}

    assert updates.apply_delivery(feed(spark, *DELIVERIES[1]), root, "b")
    wh = updates.updated_warehouse(spark, root)
    # Posting 2 has two versions of one arrival time, which contradict each other; 3 was re-sent with a wrong salary.
    assert {r.source_job_id: r.fact_job_id for r in wh["fact_job_posting"].collect()} == {1: ids[1], 3: ids[3]}
    assert links(wh) == {(1, "rust"), (3, "sql"), (3, "python")}
    assert wh.star("company_name").filter("source_job_id = 1").first().company_name == "New Employer"
    assert companies < {tuple(r[:2]) for r in wh["dim_company"].collect()}
    rejected = spark.read.parquet(f"{root}/posting_quarantine").select("source_job_id", "reason").collect()
    assert {tuple(r) for r in rejected} == {(4, "null:country"), (3, "rule:max_salary")}

    assert not updates.apply_delivery(feed(spark, at(9, skills=["go"])), root, "b")
    assert updates.apply_delivery(feed(spark, at(7, source_job_id=2)), root, "c")
    back = updates.updated_warehouse(spark, root)["fact_job_posting"].filter("source_job_id = 2").collect()
    assert [r.fact_job_id for r in back] == [ids[2]]


def test_order_of_deliveries_does_not_matter(spark):
    results = []
    for order in (DELIVERIES[::-1], [DELIVERIES[1], DELIVERIES[0] + DELIVERIES[2]]):
        root = fresh_folder(spark, "updates")
        for i, rows in enumerate(order):
            updates.apply_delivery(feed(spark, *rows), root, str(i))
        results.append(rows_of(updates.current_postings(spark, root).drop("fact_job_id").collect()))
        assert links(updates.updated_warehouse(spark, root)) == {(1, "rust"), (3, "sql"), (3, "python")}
    assert all(r == results[0] for r in results)


def test_a_value_moved_to_another_column_is_another_version(spark):
    root = fresh_folder(spark, "updates")
    updates.apply_delivery(feed(spark, at(2, min_salary="5", max_salary=None), at(2, min_salary=None, max_salary="5")), root, "a")
    assert updates.current_postings(spark, root).count() == 0
