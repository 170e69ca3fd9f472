"""The replayed forecasts are those that a report on the exports of that time would have shown."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from deliveryscope import jobs
from deliveryscope.operators import forecast
from deliveryscope.operators.stories import StoryInputs
from deliveryscope.operators.views import VIEW, join_on
from deliveryscope.plans.extraction import extract_subtask_snapshot
from deliveryscope.session import prepare
from deliveryscope.sources.tables import read_table

COLUMNS = [*VIEW, "total", "delivered", "pace", "actual", "last_day", "deadline", "best", "current", "worst"]


def rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.select(*COLUMNS).collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    return [read_table(prepare(spark), base, name) for name in ("tracker_issues", "delivery_plan", "tracker_projects")]


def test_replay_equals_the_report_of_each_cutoff(spark, tables, data_dir):
    issues, plan, projects = tables
    replay = jobs.forecast_backtest_job(spark, os.path.join(data_dir, "sf0.001")).cache()
    cutoffs = sorted(r.cutoff for r in replay.select("cutoff").distinct().collect())
    for cutoff in (cutoffs[0], cutoffs[len(cutoffs) // 2], cutoffs[-1]):
        known = issues.where(F.col("fetched_at") < dt.datetime.combine(cutoff, dt.time()))
        snapshot = extract_subtask_snapshot(known, projects).cache()
        inp = StoryInputs(snapshot, plan.join(snapshot.select("phase").distinct(), "phase"))
        summary = forecast.story_summary(inp)
        report = join_on(summary, forecast.story_forecast(inp, summary), VIEW)
        assert rounded(replay.where(F.col("cutoff") == cutoff)) == rounded(report)
    finished = replay.where("actual_finish is not null").collect()
    assert finished and all(r.lead_days == (r.actual_finish - r.cutoff).days for r in finished)


def test_an_issue_that_moves_and_reopens_leaves_its_old_story(spark, tables):
    """Made-up issues: a subtask is delivered, then moved to another story and opened again."""
    issues, _, projects = tables
    project = projects.where("phase is not null").first()
    like = issues.limit(1)

    def fetched(day, key, kind, parent=None, title="t", status="To Do"):
        parent = f"named_struct('key', '{parent}', 'fields', named_struct('summary', '{title}'))" if parent else "null"
        return like.selectExpr(
            "1L as issue_id", f"'{key}' as issue_key", "1L as export_id", "1 as page_no",
            f"timestamp '2026-01-{day:02} 12:00:00' as fetched_at", f"timestamp '2026-01-{day:02} 12:00:00' as ingested_at",
            f"named_struct('summary', 's', 'status', named_struct('name', '{status}'), 'created', '2026-01-01T00:00:00.000+0000', "
            f"'updated', '2026-01-{day:02}T09:00:00.000+0000', 'project', named_struct('key', '{project.project_key}'), "
            f"'issuetype', named_struct('name', '{kind}'), 'parent', {parent}, 'resolutiondate', null, 'priority', null) as fields")

    pages = [fetched(1, "E", "Epic"), fetched(1, "S1", "Story", "E"), fetched(1, "S2", "Story", "E"),
             fetched(2, "T", "Subtask", "S1", "[CRM - 1] a", "Done"), fetched(9, "T", "Subtask", "S2", "[CRM - 2] b"),
             fetched(16, "T", "Subtask", "S2", "[CRM - 2] b", "Done")]
    exports = pages[0]
    for page in pages[1:]:
        exports = exports.unionByName(page)
    plan = spark.createDataFrame([(f"[CRM - {n}]", "x", "CRM", "20/01/2026", project.phase) for n in (1, 2)],
                                 "plan_id string, title string, lake string, due_raw string, phase string")
    replay = jobs.backtest.forecast_backtest(exports, plan, projects)
    found = {(r.lake, r.cutoff.day): (r.total, r.delivered, r.actual) for r in replay.collect()}
    assert found == {(lake, day): (2, done, float(done)) for lake in (None, "CRM") for day, done in ((8, 1), (15, 0), (22, 1))}
