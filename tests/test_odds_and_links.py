"""Odds against exact probabilities, and suggested story links against a comparison of every pair."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from deliveryscope import jobs
from deliveryscope.operators.links import suggest_story_links
from deliveryscope.operators.odds import finish_odds


def exact_odds(history, remaining, days):
    """The probability that each number of days, up to ``days``, brings ``remaining``."""
    sums, out = {0.0: 1.0}, []
    for _ in range(days + 1):
        out.append(sum(p for s, p in sums.items() if round(s, 6) >= remaining))
        after = defaultdict(float)
        for s, p in sums.items():
            for amount in history:
                after[min(round(s + amount, 12), remaining + 1)] += p / len(history)
        sums = after
    return out


@pytest.mark.parametrize("history, remaining", [([1.0], 3.0), ([0.5, 0, 0, 0.25], 2.0), ([2.0, 0, 0.1, 0, 0, 0, 0.1], 1.0), ([1 / 3, 0], 1.0), ([0.5, 0], 0.0)])
def test_odds_are_close_to_the_exact_ones(history, remaining):
    exact = exact_odds(history, remaining, 80)
    amounts = np.array([a for a in history if a > 0])
    for days_left in (-1, 0, 3, 8, 20):
        p, half, most = finish_odds(amounts, len(history), remaining, days_left)
        assert abs(p - (exact[days_left] if days_left >= 0 else 0)) < 0.02
        for q, days in ((0.5, half), (0.85, most)):
            assert exact[days] >= q - 0.02 and (days == 0 or exact[days - 1] < q + 0.02)


def test_odds_cover_every_view_with_deliveries(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    pace = {(r.phase, r.lake): r for r in jobs.story_pace_job(spark, base).collect() if r.last_day is not None}
    found = {(r.phase, r.lake): r for r in jobs.completion_odds_job(spark, base).collect()}
    assert found.keys() == pace.keys() and found
    for view, r in found.items():
        assert r.last_day == pace[view].last_day <= r.p50_date <= r.p85_date and 0 <= r.p_on_time <= 1


def compare_all_pairs(snapshot, plan):
    def words(*texts):
        return {w.lower() for t in texts if t is not None for w in re.findall(r"[^\W_]+", t)}

    titles = Counter((r.phase, r.story_title, r.story_id) for r in snapshot if r.story_title not in (None, "", "N/A"))
    started = {(phase, story) for phase, _, story in titles}
    planned = {(r.phase, r.story_id) for r in plan if r.story_id is not None}
    out = set()
    for (phase, title, story), n in titles.items():
        if (phase, story) in planned:
            continue
        scores = defaultdict(float)
        for r in plan:
            if r.phase == phase and r.story_id is not None and (phase, r.story_id) not in started:
                one, other = words(title), words(r.plan_id, r.title)
                scores[r.story_id] = max(scores[r.story_id], len(one & other) / len(one | other) if one | other else 0)
        best = max(scores.values(), default=0)
        same = [s for s in scores if scores[s] == best] if best >= 0.5 else []
        out.add((phase, title, n, best if same else None, len(same), same[0] if len(same) == 1 else None))
    return out


def check_links(snapshot, plan):
    from deliveryscope.functions import story_id_of_title

    expected = compare_all_pairs(
        snapshot.select("phase", "story_title", story_id_of_title("story_title").alias("story_id")).collect(), jobs.audits.clean_plan(plan).collect()
    )
    found = suggest_story_links(snapshot, plan).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    return found


def test_links_of_the_stored_tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    assert any(r.suggested_id for r in check_links(jobs._snapshot(spark, base), jobs._plan(spark, base)))


def test_links_with_ties_and_empty_texts(spark):
    plan = spark.createDataFrame([
        ("one", "[A-1]", "load the sales"), ("one", "A-2", "load the sales"), ("one", "A-3", None), ("one", "---", "!"), ("one", None, "load"),
        ("one", "A-9", "Bronze ÜBER 5"), ("two", "A-5", "load the sales"),
    ], "phase string, plan_id string, title string").selectExpr("phase", "plan_id", "title", "string(null) lake", "string(null) due_raw")
    titles = ["Load, the: SALES", "Load, the: SALES", "über bronze 5 a 9", "[A-77] a 3", "...", None, "N/A", "[A-9", "nothing of it"]
    snapshot = spark.createDataFrame([("one", t) for t in titles] + [("three", "load the sales")], "phase string, story_title string")
    found = {(r.phase, r.story_title): r for r in check_links(snapshot, plan)}
    assert found["one", "Load, the: SALES"].candidates == 2 and found["one", "Load, the: SALES"].suggested_id is None
    assert found["one", "über bronze 5 a 9"].suggested_id == "A-9"
    assert found["three", "load the sales"].similarity is None
