"""Skill sets, pay index, forecasts, pay ranges and nearest markets against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens import runs
from hirelens.context import warehouse_for
from hirelens.plans import pay_index, seasons, skill_sets
from hirelens.sources import feed


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


def test_frequent_skill_sets_equal_a_count(spark, folder):
    lists = [r.skills for r in runs.denormalized_postings(spark, folder).select("skills").collect()]
    for share, least in ((0.002, 5), (0.0, 12), (0.9, 1)):
        needed = max(share * len(lists), least)
        counts = Counter(c for s in lists for n in range(1, len(s) + 1) for c in combinations(sorted(s), n))
        expected = {c: (len(c), n, n / len(lists) / math.prod(counts[x,] / len(lists) for x in c))
                    for c, n in counts.items() if len(c) >= 3 and n >= needed}
        found = {tuple(r.skills): (r.size, r.postings, r.lift) for r in
                 skill_sets.frequent_skill_sets(warehouse_for(spark, folder), share, least).collect()}
        assert found.keys() == expected.keys()
        assert all(found[c] == pytest.approx(expected[c]) for c in found)


def test_pay_index_ignores_the_mix(spark):
    rng = np.random.default_rng(5)
    role, country = rng.uniform(0.5, 3, 6), rng.uniform(0.5, 3, 4)
    # Quarter 9 shares no role or country with the others. The null role is a role of its own.
    seen = {(int(q), int(r), int(c)) for q, r, c in zip(rng.integers(0, 8, 60), rng.integers(0, 6, 60), rng.integers(0, 4, 60))}
    rows = [(q, f"r{r}" if r else None, f"c{c}", int(n := rng.integers(1, 9)), float(n * np.log(role[r] * country[c]))) for q, r, c in sorted(seen)]
    schema = "quarter int, role string, country string, n long, y double"
    alone = [(9, "other", "elsewhere", 3, 12.0)]
    effects = pay_index.quarter_effects(spark.createDataFrame(rows + alone, schema))
    assert effects.pop(9) is None and list(effects.values()) == pytest.approx([0] * len(effects))
    base = next(q for q in effects if q == min(effects, key=lambda q: (-sum(r[3] for r in rows if r[0] == q), q)))
    other = next(q for q in effects if q != base)
    doubled = [(q, r, c, n, y + n * math.log(2) * (q == other)) for q, r, c, n, y in rows]
    found = pay_index.quarter_effects(spark.createDataFrame(doubled, schema))
    assert found == pytest.approx({q: math.log(2) * (q == other) for q in found})


def test_pay_index_equals_least_squares(spark, folder):
    paid = [r for r in warehouse_for(spark, folder).star("year", "quarter", "role", "country").filter("avg_salary > 0").collect()]
    levels = [sorted({k(r) for r in paid}, key=str) for k in (lambda r: (r.year, r.quarter), lambda r: r.role, lambda r: r.country)]
    x = np.zeros((len(paid), sum(map(len, levels))))
    for i, r in enumerate(paid):
        at = 0
        for names, value in zip(levels, ((r.year, r.quarter), r.role, r.country)):
            x[i, at + names.index(value)] = 1
            at += len(names)
    effect = np.linalg.lstsq(x, np.log([float(r.avg_salary) for r in paid]), rcond=None)[0]
    sizes = Counter((r.year, r.quarter) for r in paid)
    base = levels[0].index(min(sizes, key=lambda q: (-sizes[q], q)))
    for row in runs.pay_index(spark, folder).collect():
        assert row.salaried == sizes[row.year, row.quarter]
        assert row.pay_index == pytest.approx(100 * math.exp(effect[levels[0].index((row.year, row.quarter))] - effect[base]))


def smoothed(y: list[float]) -> list[float]:
    level, seasons_ = np.mean(y[:12]), [v - np.mean(y[:12]) for v in y[:12]]
    trend = (np.mean(y[12:24]) - level) / 12
    for t in range(12, len(y)):
        before = level
        level = 0.3 * (y[t] - seasons_[t - 12]) + 0.7 * (level + trend)
        trend = 0.1 * (level - before) + 0.9 * trend
        seasons_.append(0.1 * (y[t] - level) + 0.9 * seasons_[t - 12])
    return [max(0, level + h * trend + seasons_[len(y) + h - 13]) for h in range(1, 13)]


def test_seasonal_forecast_equals_its_definition(spark, folder):
    found = defaultdict(dict)
    for r in runs.seasonal_skill_forecast(spark, folder).collect():
        found[r.skill_name][r.year, r.month] = (r.forecast, r.error, r.line_error)
    first = min(found[next(iter(found))])
    series = defaultdict(list)
    for r in sorted(runs.skill_demand_by_month(spark, folder).collect(), key=lambda r: (r.year, r.month)):
        if (r.year, r.month) < first:
            series[r.skill_name].append(r.postings)
    assert found.keys() == series.keys()
    for skill in sorted(series)[::9]:
        y = series[skill]
        line = np.polyval(np.polyfit(range(24), y[-36:-12], 1), range(24, 36)).clip(0)
        months = sorted(found[skill])
        assert [found[skill][m][0] for m in months] == pytest.approx(smoothed(y), abs=1e-5)
        assert found[skill][months[0]][1:] == pytest.approx((np.abs(np.subtract(y[-12:], smoothed(y[:-12]))).mean(),
                                                             np.abs(y[-12:] - line).mean()), abs=1e-5)


def test_no_forecast_from_a_short_past(spark, folder):
    wh = warehouse_for(spark, folder)
    late = wh.replace(fact_job_posting=wh["fact_job_posting"].filter("time_id >= 20240101"))
    assert seasons.seasonal_skill_forecast(late).count() == 0


def test_pay_ranges_hold_four_of_five(spark, folder):
    rows = runs.predict_salary_range(spark, folder).collect()
    paid = warehouse_for(spark, folder).star().filter("avg_salary is not null")
    assert {r.source_job_id for r in rows} == {r[0] for r in paid.filter("source_job_id % 5 = 0").select("source_job_id").collect()}
    held = np.mean([r.low <= r.actual <= r.high for r in rows])
    assert abs(held - 0.8) <= 0.05 + 1 / math.sqrt(len(rows))
    low, high = paid.filter("source_job_id % 5 != 0").agg(F.percentile(F.col("avg_salary").cast("double"), [0.1, 0.9])).first()[0]
    assert np.mean([r.high - r.low for r in rows]) <= (high - low) / 2


def test_nearest_markets_equal_scoring_every_posting(spark, folder):
    requests = feed.read_market_requests(spark, feed.table_path(folder, feed.MARKET_REQUESTS)).collect()
    answered = {r.request_id for r in runs.recommend_markets(spark, folder).collect()}
    postings = runs.denormalized_postings(spark, folder).collect()

    def plain(text):
        return None if text is None else text.strip().lower()

    expected = set()
    for q in requests:
        if q.request_id in answered:
            continue
        wanted, near = {plain(s) for s in q.skills if s is not None}, []
        for p in postings:
            skills = {plain(s) for s in p.skills}
            role = plain(p.role) is not None and plain(p.role) == plain(q.role)
            if not role and not skills & wanted:
                continue
            mid = None if p.min_salary is None or p.max_salary is None else float(p.min_salary + p.max_salary) / 2
            pay = 0.0 if mid is None or q.budget is None or q.budget < 0 else 1.0 if mid <= float(q.budget) else float(q.budget) / mid
            alike = len(skills & wanted) / len(skills | wanted) if skills | wanted else 0
            near.append((-round((3 * alike + pay + role) / 5, 9), p.source_job_id, p))
        for dimension in ("country", "industry"):
            totals = defaultdict(float)
            for closeness, _, p in sorted(near, key=lambda x: x[:2])[:100]:
                if p[dimension] is not None:
                    totals[dimension, p[dimension]] -= closeness * p.jobs
            best = sorted((-round(s, 6), value) for (_, value), s in totals.items())[:3]
            expected |= {(q.request_id, dimension, value, rank) for rank, (_, value) in enumerate(best, 1)}
    found = runs.recommend_nearest_markets(spark, folder).collect()
    assert {(r.request_id, r.dimension, r.value, r["rank"]) for r in found} == expected and expected
