"""Similarity search skips what cannot qualify and still finds all that does."""

from __future__ import annotations

import random
from hirelens.plans import measures as M


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_score_to_beat_is_just_below_the_nth_best(spark):
    rng = random.Random(2)
    rows = [(group, rng.random()) for group in range(3) for _ in range(50 * group + 5)]
    scored = spark.createDataFrame(rows, "probe_id int, score double")
    found = {r.probe_id: r.to_beat for r in M.score_to_beat(scored, 10, "probe_id").collect()}
    best = {group: sorted((s for g, s in rows if g == group), reverse=True)[9] for group in (1, 2)}
    assert found.keys() == best.keys() and all(0 <= best[g] - found[g] <= 1 / 200 + 1e-9 for g in best)
