"""Story points planned and delivered over time, per phase and lake view.

In the point burn-up a story is its full title, not its tag, and it need
not be in the plan: every distinct title in scope counts toward the total.
Planned points come from the plan's own titles, so the two can differ.
Points depend only on the title text, so they are computed after the
titles have been reduced to distinct keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_delivered, parse_created, parse_instant, size_letter, size_points
from .ordered import interpolated_quantiles
from .stories import StoryInputs
from .views import VIEW, join_on, lake_views

TITLE = [*VIEW, "story_title"]


def subtask_points(inp: StoryInputs) -> DataFrame:
    """Every snapshot row with the points of its story title (0 without a marker)."""
    return inp.snapshot.select(
        "phase", "issue_key", "story_title",
        F.coalesce(size_points("story_title", inp.rules), F.lit(0).cast("bigint")).alias("points"),
    )


def _titles_in_view(inp: StoryInputs) -> DataFrame:
    return lake_views(inp.snapshot.select("phase", "lake", "story_title")).where(F.col("story_title").isNotNull())


def total_points(inp: StoryInputs) -> DataFrame:
    """Points over the distinct story titles of each view, planned or not."""
    per_view = (
        _titles_in_view(inp).distinct()
        .withColumn("points", size_points("story_title", inp.rules))
        .groupBy(*VIEW).agg(F.count(F.lit(1)).alias("stories"), F.sum("points").alias("total"))
    )
    return join_on(inp.views, per_view, VIEW, "left").select(
        *VIEW,
        F.coalesce("stories", F.lit(0)).cast("bigint").alias("stories"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
    )


def planned_points_per_day(inp: StoryInputs) -> DataFrame:
    """Points of the plan's titles per view and due day; zero-point days are kept."""
    return (
        inp.plan_views.where(F.col("due_date").isNotNull())
        .groupBy(*VIEW, F.col("due_date").alias("day"))
        .agg(F.sum("points").cast("bigint").alias("points"))
    )


def plan_deadlines(inp: StoryInputs) -> DataFrame:
    return inp.plan_views.groupBy(*VIEW).agg(F.max("due_date").alias("deadline"))


def planned_points_burnup(inp: StoryInputs, anchor: dt.date | None = None) -> DataFrame:
    """Running planned points per day, plus a zero row at the anchor date.

    Only views with a deadline and points in scope have rows.  The anchor
    row is added after the running sum, so it never changes the others.
    """
    anchor = inp.rules.default_anchor if anchor is None else anchor
    running = Window.partitionBy(*VIEW).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    eligible = _eligible_views(inp)
    per_day = planned_points_per_day(inp)
    per_day = join_on(per_day, eligible, VIEW, "left_semi")
    series = per_day.select(
        *VIEW, "day", F.lit(False).alias("is_anchor"), F.sum("points").over(running).cast("bigint").alias("points_cum")
    )
    anchors = eligible.select(
        *VIEW, F.lit(anchor).alias("day"), F.lit(True).alias("is_anchor"), F.lit(0).cast("bigint").alias("points_cum")
    )
    return series.unionByName(anchors)


def _eligible_views(inp: StoryInputs) -> DataFrame:
    deadlines = plan_deadlines(inp).where(F.col("deadline").isNotNull())
    totals = total_points(inp).where(F.col("total") > 0)
    return join_on(deadlines.select(*VIEW), totals.select(*VIEW), VIEW, "left_semi")


def _delivered_titles(inp: StoryInputs) -> DataFrame:
    """Titles whose subtasks are all delivered, with first creation and last update."""
    rows = lake_views(inp.snapshot.select(
        "phase", "lake", "story_title",
        is_delivered("status", inp.rules).alias("is_delivered"),
        parse_instant("updated_raw").alias("updated_at"),
        parse_created("created_raw").alias("created_at"),
    )).where(F.col("story_title").isNotNull())
    per_title = rows.groupBy(*TITLE).agg(
        F.bool_and("is_delivered").alias("all_delivered"), F.max("updated_at").alias("delivered_at"),
        F.min("created_at").alias("started_at"),
    )
    return per_title.where(F.col("all_delivered") & F.col("delivered_at").isNotNull())


def delivered_story_points(inp: StoryInputs) -> DataFrame:
    """Titles whose subtasks are all delivered, with delivery time and points."""
    return _delivered_titles(inp).select(
        *TITLE, "delivered_at", F.to_date("delivered_at").alias("delivered_day"),
        size_points("story_title", inp.rules).alias("points"),
    )


def story_cycle_time(inp: StoryInputs) -> DataFrame:
    """Days from a story's first subtask to its delivery, as a distribution per view and size.

    Stories without a readable creation date are left out.  A story whose
    clock texts disagree can have a negative time; it is kept.
    """
    days = F.datediff(F.to_date("delivered_at"), F.to_date("started_at")).cast("bigint")
    times = _delivered_titles(inp).where(F.col("started_at").isNotNull()).select(
        *VIEW, size_letter("story_title").alias("size"), days.alias("days")
    )
    group = [*VIEW, "size"]
    counts = times.groupBy(*group).agg(
        F.count(F.lit(1)).alias("stories"), F.min("days").alias("min_days"), F.max("days").alias("max_days")
    )
    spread = interpolated_quantiles(times, group, "days", {"median_days": 0.5, "p90_days": 0.9})
    return join_on(counts, spread, group).select(
        *group, "stories", "min_days", "median_days", "p90_days", "max_days"
    )


def points_per_day(inp: StoryInputs) -> DataFrame:
    return (
        delivered_story_points(inp)
        .groupBy(*VIEW, F.col("delivered_day").alias("day"))
        .agg(F.sum("points").cast("bigint").alias("points"))
    )


def running_points(per_day: DataFrame, keys: list[str]) -> DataFrame:
    """Running sum of points over the days of each key, numbered from 0."""
    ordered = Window.partitionBy(*keys).orderBy("day")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        *keys, "day",
        (F.row_number().over(ordered) - 1).cast("bigint").alias("idx"),
        F.sum("points").over(running).cast("bigint").alias("points_cum"),
    )


def points_burnup(inp: StoryInputs) -> DataFrame:
    """Running delivered points over delivery days, numbered from 0."""
    return running_points(points_per_day(inp), VIEW)


def points_kpis(inp: StoryInputs, burnup: DataFrame | None = None) -> DataFrame:
    """Total and delivered points, percent and deadline, per view."""
    burnup = points_burnup(inp) if burnup is None else burnup
    delivered = burnup.groupBy(*VIEW).agg(F.max("points_cum").alias("delivered"))
    totals = total_points(inp)
    deadlines = plan_deadlines(inp)
    out = join_on(totals.select(*VIEW, "total"), delivered, VIEW, "left").withColumn(
        "delivered", F.coalesce("delivered", F.lit(0)).cast("bigint")
    )
    out = join_on(out, deadlines, VIEW, "left")
    return out.select(
        *VIEW, "total", "delivered",
        F.when(F.col("total") != 0, 100.0 * F.col("delivered") / F.col("total")).alias("pct"),
        "deadline",
    )


def weekly_throughput(inp: StoryInputs) -> DataFrame:
    """Subtasks and story points delivered per view and week (weeks start on Monday, UTC).

    Subtasks count on the UTC week of their last update when delivered;
    points count on the week their story title was delivered whole.  Both
    come from snapshot rows alone, planned or not.
    """
    rows = lake_views(inp.snapshot.select(
        "phase", "lake",
        is_delivered("status", inp.rules).alias("is_delivered"),
        parse_instant("updated_raw").alias("updated_at"),
    )).where(F.col("is_delivered") & F.col("updated_at").isNotNull())
    subtasks = rows.select(
        *VIEW, F.date_trunc("week", "updated_at").cast("date").alias("week"),
        F.lit(1).cast("bigint").alias("subtasks_delivered"), F.lit(0).cast("bigint").alias("points_delivered"),
    )
    pts = delivered_story_points(inp).select(
        *VIEW, F.date_trunc("week", "delivered_at").cast("date").alias("week"),
        F.lit(0).cast("bigint").alias("subtasks_delivered"), F.col("points").alias("points_delivered"),
    )
    return subtasks.unionByName(pts).groupBy(*VIEW, "week").agg(
        F.sum("subtasks_delivered").cast("bigint").alias("subtasks_delivered"),
        F.sum("points_delivered").cast("bigint").alias("points_delivered"),
    )
