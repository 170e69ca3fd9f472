"""Report jobs: whole dashboard sections for every phase and lake view in one run.

Each report has a summary query (one row per view) and a ``run_*`` job that
writes the summary and the section's series as Parquet tables into a new folder.  Shared
intermediate results (the per-story day rows, the burn-ups) are persisted
for the duration of a run, since several outputs read them; they are one
row per story and day or per view and day, far smaller than the snapshot.

The cascading filters reach the outputs unevenly, as on the dashboard:
the lake choice is the view itself and reaches everything; a story or
category choice reaches the subtask KPIs, ageing, distributions, details
and the story-point totals and deliveries, but not the story burn-up.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from ..operators import forecast, points, stories, subtasks
from ..operators.stories import StoryInputs
from ..functions import is_closed, is_in_progress
from ..operators.views import VIEW, clean_snapshot, join_on, lake_views
from ..sources.versions import replace_table
from .extraction import extract_subtask_snapshot


def _write(df: DataFrame, out_dir: str, name: str) -> None:
    df.write.parquet(f"{out_dir.rstrip('/')}/{name}")


def _filtered(snapshot: DataFrame, story_title: str | None, category: str | None) -> DataFrame:
    out = clean_snapshot(snapshot)
    if story_title is not None:
        out = out.where(F.col("story_title") == story_title)
    if category is not None:
        out = out.where(F.col("category") == category)
    return out


# ---------------------------------------------------------------- overview

def overview_summary(snapshot: DataFrame, as_of: dt.datetime | None = None,
                     rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Subtask KPIs, critical counters and the stale count per view, in one aggregation."""
    as_of = rules.default_as_of if as_of is None else as_of
    rows = lake_views(clean_snapshot(snapshot).select("phase", "lake", "status", "category", "created_raw"))
    closed = is_closed("status", rules)
    agg = rows.groupBy(*VIEW).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(closed).alias("closed"),
        F.count_if(is_in_progress("status", rules)).alias("in_progress"),
        F.count_if(F.col("category") == rules.story_bug_label).alias("story_bugs"),
        F.count_if(F.col("category").contains(rules.business_rule_label)).alias("business_rules"),
        F.count_if(subtasks.is_stale_critical(as_of, rules)).alias("stale"),
    )
    return agg.select(
        *VIEW, "total", "closed", (F.col("total") - F.col("closed")).alias("pending"), "in_progress",
        (100.0 * F.col("closed") / F.col("total")).alias("pct_closed"),
        (100.0 * (F.col("total") - F.col("closed")) / F.col("total")).alias("pct_pending"),
        "story_bugs", "business_rules", "stale",
    )


def run_overview_report(snapshot: DataFrame, out_dir: str, as_of: dt.datetime | None = None,
                        order_by: str = "issue_key", rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Write distributions, the stale list, the detail listing and the summary."""
    _write(subtasks.distribution(snapshot, "status"), out_dir, "status_distribution")
    _write(subtasks.distribution(snapshot, "category"), out_dir, "category_distribution")
    _write(subtasks.distribution(snapshot, "lake", "value"), out_dir, "lake_distribution")
    _write(subtasks.stale_critical(snapshot, as_of, rules), out_dir, "stale_critical")
    _write(subtasks.detail_listing(snapshot, order_by), out_dir, "detail_listing")
    summary = overview_summary(snapshot, as_of, rules)
    _write(summary, out_dir, "overview")
    return summary


# ---------------------------------------------------------------- stories

STORY_REPORT_COLUMNS = [
    *VIEW, "total", "delivered", "pct", "deadline", "pace", "actual", "last_day",
    "best", "current", "worst", "slip_days",
]


def story_report_summary(inp: StoryInputs, summary: DataFrame | None = None) -> DataFrame:
    """KPIs, pace and forecast dates of the story burn-up per view."""
    s = forecast.story_summary(inp) if summary is None else summary
    return forecast.with_story_forecast(s, inp).select(*STORY_REPORT_COLUMNS)


def run_story_report(inp: StoryInputs, out_dir: str) -> DataFrame:
    """Write the burn-up, expected curve, projections and the summary of the story section."""
    summary = forecast.story_summary(inp).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(stories.story_burnup(inp), out_dir, "story_burnup")
        _write(forecast.expected_curve(inp, summary), out_dir, "expected_curve")
        _write(forecast.story_projection(inp, summary), out_dir, "story_projection")
        report = story_report_summary(inp, summary)
        _write(report, out_dir, "story_summary")
    finally:
        summary.unpersist()
    return report


# ---------------------------------------------------------------- points

POINTS_REPORT_COLUMNS = [*VIEW, "total", "delivered", "pct", "deadline", "pace", "best", "worst"]


def points_report_summary(inp: StoryInputs, summary: DataFrame | None = None) -> DataFrame:
    """KPIs, pace and forecast dates of the point burn-up per view."""
    s = forecast.points_summary(inp) if summary is None else summary
    out = forecast.with_points_forecast(s, inp).select(
        *VIEW, "total", F.col("actual").alias("delivered"),
        F.when(F.col("total") != 0, 100.0 * F.col("actual") / F.col("total")).alias("pct"),
        "deadline", "pace", "best", "worst",
    )
    return out.select(*POINTS_REPORT_COLUMNS)


def run_points_report(inp: StoryInputs, out_dir: str, anchor: dt.date | None = None) -> DataFrame:
    """Write the planned and delivered point burn-ups, curve, projections and the summary."""
    summary = forecast.points_summary(inp).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(points.planned_points_burnup(inp, anchor), out_dir, "planned_points_burnup")
        _write(points.points_burnup(inp), out_dir, "points_burnup")
        _write(forecast.expected_points_curve(inp, anchor, summary), out_dir, "expected_points_curve")
        _write(forecast.points_projection(inp, summary), out_dir, "points_projection")
        report = points_report_summary(inp, summary)
        _write(report, out_dir, "points_summary")
    finally:
        summary.unpersist()
    return report


# ---------------------------------------------------------------- whole dashboard

def dashboard_summary(snapshot: DataFrame, plan: DataFrame, as_of: dt.datetime | None = None,
                      story_title: str | None = None, category: str | None = None,
                      rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """One row per phase and lake view with every headline of the dashboard."""
    scoped = _filtered(snapshot, story_title, category)
    full = StoryInputs(snapshot, plan, rules)
    narrowed = full if story_title is None and category is None else StoryInputs(scoped, plan, rules)
    overview = overview_summary(scoped, as_of, rules)
    story = story_report_summary(full)
    pts = points_report_summary(narrowed)
    headline = subtasks.progress_headline(snapshot, plan, as_of, rules)

    story = story.select(*VIEW, *[F.col(c).alias(f"story_{c}") for c in STORY_REPORT_COLUMNS[2:]])
    pts = pts.select(*VIEW, *[F.col(c).alias(f"points_{c}") for c in POINTS_REPORT_COLUMNS[2:]])
    # The story views (every phase of either table, every snapshot lake) cover the others.
    out = story
    for part in (overview, pts):
        out = join_on(out, part, VIEW, "left")
    return out.join(headline, "phase", "left")


def run_dashboard(snapshot: DataFrame, plan: DataFrame, out_dir: str, as_of: dt.datetime | None = None,
                  story_title: str | None = None, category: str | None = None, anchor: dt.date | None = None,
                  rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """The whole dashboard refresh: every section written under ``out_dir``."""
    scoped = _filtered(snapshot, story_title, category)
    base = out_dir.rstrip("/")
    _write(subtasks.progress_headline(snapshot, plan, as_of, rules), base, "progress_headline")
    run_overview_report(scoped, f"{base}/overview", as_of, rules=rules)
    run_story_report(StoryInputs(snapshot, plan, rules), f"{base}/stories")
    run_points_report(StoryInputs(scoped, plan, rules), f"{base}/points", anchor)
    _write(subtasks.filter_options(snapshot), base, "filter_options")
    summary = dashboard_summary(snapshot, plan, as_of, story_title, category, rules)
    _write(summary, base, "dashboard")
    return summary


def progress_of_phases(snapshot: DataFrame, plan: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Subtasks, stories, points and forecast of every phase and lake view, one row each."""
    inp = StoryInputs(snapshot, plan, rules)
    kpis = subtasks.subtask_kpis(snapshot, rules).select(*VIEW, F.col("total").alias("subtasks"), "closed")
    story = forecast.with_story_forecast(forecast.story_summary(inp), inp).select(
        *VIEW, F.col("total").alias("stories"), F.col("delivered").alias("stories_delivered"), "deadline",
        F.col("current").alias("forecast"), "slip_days",
    )
    scored = points.points_kpis(inp).select(
        *VIEW, F.col("total").alias("points"), F.col("delivered").alias("points_delivered")
    )
    out = join_on(join_on(story, kpis, VIEW, "left"), scored, VIEW, "left")

    def count(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    return out.select(
        *VIEW, count("subtasks"), count("closed"), "stories", "stories_delivered", count("points"),
        count("points_delivered"), "deadline", "forecast", "slip_days",
    )


def refresh_from_tracker(issues: DataFrame, projects: DataFrame, plan: DataFrame, snapshot_path: str,
                         rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """The regular run: extract a new snapshot, store it, and report progress from what was stored.

    The snapshot at ``snapshot_path`` is replaced by a newer version.  One run
    covers every phase and lake.
    """
    stored = replace_table(extract_subtask_snapshot(issues, projects, rules), snapshot_path)
    return progress_of_phases(stored, plan, rules)
