"""The figures of every filter choice equal those of a run for that choice alone."""

import os

import pytest
from pyspark.sql import functions as F

from deliveryscope import jobs
from deliveryscope.operators import forecast, points, subtasks
from deliveryscope.operators.stories import StoryInputs
from deliveryscope.plans.choices import CHOICE, choice_distributions, facts_by_choice
from deliveryscope.plans.reports import overview_summary
from deliveryscope.sources.tables import read_table

COUNTS = ["total", "closed", "in_progress", "pct_closed", "story_bugs", "business_rules", "stale"]
POINTS = ["points", "points_delivered", "deadline", "best", "worst"]


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def single_run(snapshot, plan, choice):
    """The figures of one choice by the jobs that know nothing of choices: its rows are taken as a whole phase."""
    rows = subtasks.cascade_filter(snapshot, *choice).withColumn("lake", F.lit(None).cast("string"))
    lines = plan.where(F.col("phase") == choice[0]).where(F.lit(True) if choice[1] is None else F.col("lake") == choice[1])
    inp = StoryInputs(rows, lines)
    counts = overview_summary(rows).select(*COUNTS).first()
    kpis = points.points_kpis(inp).select("total", "delivered", "deadline").first()
    return (*counts, *kpis, *forecast.points_forecast(inp).select("best", "worst").first())


def test_each_choice_equals_a_run_of_its_own(spark, base):
    snapshot, plan = (read_table(spark, base, name) for name in ("subtask_snapshot", "delivery_plan"))
    found = {tuple(r[c] for c in CHOICE): tuple(r[c] for c in COUNTS + POINTS) for r in jobs.filter_figures_job(spark, base).collect()}
    forecast_made = [c for c, figures in found.items() if figures[-1] is not None]
    kinds = {tuple(v is None for v in choice): choice for choice in sorted(found, key=repr)}
    assert len(kinds) == 8
    for choice in [*kinds.values(), *sorted(forecast_made, key=repr)[:3]]:
        assert found[choice] == single_run(snapshot, plan, choice), choice


def test_open_choices_agree_with_the_reports(spark, base):
    rows = jobs.filter_figures_job(spark, base).where("story_title is null and category is null").collect()
    overview = {(r.phase, r.lake): tuple(r[c] for c in COUNTS) for r in jobs.overview_report_job(spark, base).collect()}
    burnup = {(r.phase, r.lake): (r.total, r.delivered, r.deadline, r.best, r.worst) for r in jobs.points_burnup_report_job(spark, base).collect()}
    assert {(r.phase, r.lake): tuple(r[c] for c in COUNTS) for r in rows} == overview
    assert all(tuple(r[c] for c in POINTS) == burnup[r.phase, r.lake] for r in rows)


def test_distributions_of_choices(spark):
    """Made-up subtasks of one phase."""
    rows = [("P", "A", "t1", "RN", "Done"), ("P", "A", "t1", "RN", "done"), ("P", None, None, "RN", None), ("P", "B", "t2", None, "Done")]
    snapshot = spark.createDataFrame([(*r, None, None) for r in rows], "phase string, lake string, story_title string, category string, status string, created_raw string, updated_raw string")
    facts = facts_by_choice(snapshot, jobs.DEFAULT_RULES.default_as_of, jobs.DEFAULT_RULES)
    found = {tuple(r) for r in choice_distributions(facts).where("story_title is null").collect()}
    assert found == {
        ("P", None, None, None, "status", "Done", 2), ("P", None, None, None, "status", "done", 1), ("P", None, None, None, "category", "RN", 3),
        ("P", None, None, None, "lake", "A", 2), ("P", None, None, None, "lake", "B", 1),
        ("P", "A", None, None, "status", "Done", 1), ("P", "A", None, None, "status", "done", 1), ("P", "A", None, None, "category", "RN", 2), ("P", "A", None, None, "lake", "A", 2),
        ("P", "B", None, None, "status", "Done", 1), ("P", "B", None, None, "lake", "B", 1),
        ("P", None, None, "RN", "status", "Done", 1), ("P", None, None, "RN", "status", "done", 1), ("P", None, None, "RN", "category", "RN", 3), ("P", None, None, "RN", "lake", "A", 2),
        ("P", "A", None, "RN", "status", "Done", 1), ("P", "A", None, "RN", "status", "done", 1), ("P", "A", None, "RN", "category", "RN", 2), ("P", "A", None, "RN", "lake", "A", 2),
    }
