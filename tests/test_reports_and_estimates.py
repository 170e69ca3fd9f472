"""Approximate answers within their bounds, report writers, extraction files and the backtest."""

import math
import os

import pytest
from oracle_compare import duck
from pyspark.sql import functions as F

from deliveryscope import jobs
from deliveryscope.operators import forecast
from deliveryscope.operators.stories import StoryInputs
from deliveryscope.plans import backtest, extraction, reports
from deliveryscope.sources import snapshot_csv
from deliveryscope.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_age_quantiles_rank_bound(spark, base):
    got = {(r["phase"], r["category"]): r for r in jobs.approx_age_quantiles_job(spark, base).collect()}
    from deliveryscope.functions import is_closed, parse_created

    snap = read_table(spark, base, "subtask_snapshot")
    rows = snap.where(~is_closed("status")).withColumn("c", parse_created("created_raw")).where(F.col("c").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("c"), F.lit("2026-03-20 12:00:00").cast("timestamp_ntz"))
    ages = {}
    for r in rows.select("phase", "category", F.floor(micros / 86_400_000_000).alias("a")).collect():
        ages.setdefault((r["phase"], r["category"]), []).append(r["a"])
    assert set(ages) == set(got)
    for key, values in ages.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (key, col)


def test_approx_daily_active_issues_within_five_percent(spark, base):
    got = {(r["project_key"], r["day"]): r for r in jobs.approx_daily_active_issues_job(spark, base).collect()}
    exact = duck(base).execute(
        "SELECT fields.project.key, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT issue_key) "
        "FROM tracker_issues GROUP BY ALL"
    ).fetchall()
    assert len(exact) == len(got)
    for project, day, rows, distinct in exact:
        r = got[(project, day)]
        assert r["rows"] == rows
        assert r["active_issues"] <= rows
        assert abs(r["active_issues"] - distinct) <= 0.05 * distinct


def test_report_runners_write_their_tables(spark, base, scratch_dir):
    snap = read_table(spark, base, "subtask_snapshot")
    plan = read_table(spark, base, "delivery_plan")
    out = os.path.join(scratch_dir, "dash")
    summary = reports.run_dashboard(snap, plan, out)
    written = sorted(os.listdir(out))
    assert written == ["dashboard", "filter_options", "overview", "points", "progress_headline", "stories"]
    assert sorted(os.listdir(os.path.join(out, "stories"))) == [
        "expected_curve", "story_burnup", "story_projection", "story_summary"]
    assert spark.read.parquet(os.path.join(out, "dashboard")).count() == summary.count()
    story = {(r["phase"], r["lake"]): r for r in jobs.story_forecast_report_job(spark, base).collect()}
    for r in summary.collect():
        s = story[(r["phase"], r["lake"])]
        assert (r["story_total"], r["story_current"], r["story_pace"]) == (s["total"], s["current"], s["pace"])


def test_extraction_writes_snapshot_files_that_read_back(spark, base, scratch_dir):
    issues = read_table(spark, base, "tracker_issues")
    projects = read_table(spark, base, "tracker_projects")
    out = os.path.join(scratch_dir, "extract")
    counts = extraction.run_extraction(issues, projects, out).collect()
    assert {r["project_key"] for r in counts} == {r["project_key"] for r in projects.where("phase IS NOT NULL").collect()}
    rows = extraction.extract_subtask_snapshot(issues, projects)
    per_phase = {r["phase"]: r["count"] for r in rows.groupBy("phase").count().collect()}
    for phase, n in per_phase.items():
        folder = os.path.join(out, f"phase={phase}")
        files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".txt")]
        assert len(files) == 1
        back = snapshot_csv.read_subtask_csv(snapshot_csv.read_snapshot_lines(spark, files[0]))
        assert back.count() == n


def test_backtest_last_cutoff_agrees_with_the_final_state(spark, base):
    issues = read_table(spark, base, "tracker_issues")
    plan = read_table(spark, base, "delivery_plan")
    projects = read_table(spark, base, "tracker_projects")
    out = backtest.forecast_backtest(issues, plan, projects)
    last = out.agg(F.max("cutoff")).first()[0]
    at_last = {(r["phase"], r["lake"]): r for r in out.where(F.col("cutoff") == last).collect()}
    final = extraction.extract_subtask_snapshot(issues, projects)
    summary = {(r["phase"], r["lake"]): r for r in forecast.story_summary(StoryInputs(final, plan)).collect()}
    assert at_last
    for key, r in at_last.items():
        s = summary[key]
        assert (r["total"], r["delivered"], r["last_day"]) == (s["total"], s["delivered"], s["last_day"])
        assert math.isclose(r["pace"], s["pace"], abs_tol=1e-9)
    finished = out.where(F.col("actual_finish").isNotNull() & (F.col("cutoff") > F.col("actual_finish")))
    assert finished.where(F.col("current") != F.col("actual_finish")).count() == 0


def test_issue_pages_read_as_rows_and_reject_documents_without_key(spark, scratch_dir):
    import json

    from deliveryscope.plans.extraction import read_issue_pages

    def doc(key, kind, parent=None):
        # Made-up tracker documents for the test.
        return {"key": key, "fields": {"summary": f"s {key}", "status": {"name": "Done"},
                                       "created": "2026-03-01T10:00:00.000-0300", "updated": "2026-03-02T10:00:00.000-0300",
                                       "project": {"key": "P"}, "issuetype": {"name": kind},
                                       "parent": {"key": parent, "fields": {"summary": "p"}} if parent else None,
                                       "resolutiondate": None, "priority": {"name": "Low"}}}

    good = os.path.join(scratch_dir, "pages")
    os.makedirs(good)
    with open(os.path.join(good, "p1.json"), "w") as fh:
        json.dump({"total": 2, "issues": [doc("P-1", "Epic"), doc("P-2", "Story", "P-1")]}, fh)
    with open(os.path.join(good, "p2.json"), "w") as fh:
        json.dump({"total": 0, "issues": []}, fh)
    got = read_issue_pages(spark, good)
    assert sorted(r["issue_key"] for r in got.collect()) == ["P-1", "P-2"]
    assert got.where(F.col("fields.parent.key") == "P-1").count() == 1

    bad = os.path.join(scratch_dir, "bad")
    os.makedirs(bad)
    broken = doc("P-3", "Task")
    broken["key"] = None
    with open(os.path.join(bad, "p.json"), "w") as fh:
        json.dump({"total": 1, "issues": [broken]}, fh)
    with pytest.raises(Exception):
        read_issue_pages(spark, bad).collect()


def test_dashboard_filters_reach_subtask_counts_but_not_story_burnup(spark, base):
    snap = read_table(spark, base, "subtask_snapshot")
    plan = read_table(spark, base, "delivery_plan")
    whole = {(r["phase"], r["lake"]): r for r in reports.dashboard_summary(snap, plan).collect()}
    narrowed = {(r["phase"], r["lake"]): r for r in reports.dashboard_summary(snap, plan, category="RN").collect()}
    rn = {(r["phase"], r["lake"]): r["n"] for r in jobs.category_distribution_job(spark, base).where("category = 'RN'").collect()}
    for key, r in narrowed.items():
        assert (r["total"] or 0) == rn.get(key, 0)
        assert r["story_total"] == whole[key]["story_total"]
        assert r["story_delivered"] == whole[key]["story_delivered"]


def test_lake_view_equals_the_lake_alone(spark, base):
    from deliveryscope.operators import stories

    snap = read_table(spark, base, "subtask_snapshot")
    plan = read_table(spark, base, "delivery_plan")
    burnup = stories.story_burnup(StoryInputs(snap, plan))
    phase, lake = burnup.where(F.col("lake").isNotNull()).groupBy("phase", "lake").count().orderBy(
        F.desc("count"), "phase", "lake").first()[:2]
    alone = stories.story_burnup(StoryInputs(
        snap.where((F.col("phase") == phase) & (F.col("lake") == lake)),
        plan.where((F.col("phase") == phase) & (F.col("lake") == lake)),
    ))

    def key(df, view_lake):
        cond = F.col("lake").isNull() if view_lake is None else F.col("lake") == view_lake
        rows = df.where((F.col("phase") == phase) & cond).drop("lake").collect()
        return sorted((r["day"], r["planned_cum"], r["delivered_cum"], round(r["partial_cum"], 9)) for r in rows)

    assert key(burnup, lake) == key(alone, None) == key(alone, lake)


def test_forecast_dates_are_ordered(spark, data_dir):
    big = os.path.join(data_dir, "sf0.1")
    rows = jobs.story_forecast_job(spark, big).where(F.col("best").isNotNull()).collect()
    assert rows
    assert all(r["best"] <= r["current"] <= r["worst"] for r in rows)
    pts = jobs.points_forecast_job(spark, big).join(jobs.points_kpis_job(spark, big), ["phase", "lake"], "inner")
    for r in pts.where(F.col("best").isNotNull()).collect():
        assert r["best"] <= r["worst"] <= r["deadline"]
