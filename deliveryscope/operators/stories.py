"""Planned versus delivered stories over time, per phase and lake view.

A story is identified by the normalised tag in its title and joins the plan
on that id.  It is delivered when every one of its subtasks is delivered,
on the day of its latest update; before that, each delivered subtask earns
``1/n`` of a story on its own update day (partial credit).

Plan of the computation, chosen for very large snapshots:

1. Subtask rows are rolled up to one row per (view, story, UTC day) in a
   single aggregation.  Spark combines map-side first, so even a catch-all
   story holding a third of all rows reaches the shuffle as a few partial
   rows per task.  This is the only shuffle that carries subtask rows.
2. Unplanned stories are removed with a semi join against the planned ids,
   on the rolled-up rows.
3. Story totals come from a window over one story's day rows (bounded by
   its number of active days), and daily measures from small aggregates.
4. Running sums use windows over one view's days, after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from .views import VIEW, clean_plan, clean_snapshot, join_on, lake_views, plan_views, story_rows, view_keys

STORY = [*VIEW, "story_id"]


class StoryInputs:
    """Cleaned snapshot and plan, shared by every story operator of one job."""

    def __init__(self, snapshot: DataFrame, plan: DataFrame, rules: DeliveryRules = DEFAULT_RULES):
        self.rules = rules
        self.snapshot = clean_snapshot(snapshot)
        self.plan = clean_plan(plan, rules)
        self.plan_views = plan_views(self.plan, self.snapshot)
        self.views = view_keys(self.snapshot, self.plan)

    def planned_ids(self) -> DataFrame:
        return self.plan_views.where(F.col("story_id").isNotNull()).select(*STORY).distinct()

    def subtask_views(self) -> DataFrame:
        """Subtask rows with a story in every view they belong to."""
        return lake_views(story_rows(self.snapshot, self.rules)).where(F.col("story_id").isNotNull())

    def story_days(self) -> DataFrame:
        """One row per (view, planned story, update day) with the story's totals."""
        rows = lake_views(story_rows(self.snapshot, self.rules)).where(F.col("story_id").isNotNull())
        per_day = rows.groupBy(*STORY, "updated_day").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("is_delivered") & F.col("updated_at").isNotNull()).alias("credited"),
            F.bool_and("is_delivered").alias("all_delivered"),
            F.max("updated_at").alias("last_update"),
        )
        per_day = join_on(per_day, self.planned_ids(), STORY, "left_semi")
        story = Window.partitionBy(*STORY)
        return per_day.withColumns({
            "n": F.sum("rows").over(story),
            "story_delivered": F.bool_and("all_delivered").over(story),
            "delivered_at": F.max("last_update").over(story),
        })


def planned_subtasks(inp: StoryInputs) -> DataFrame:
    """Subtasks of planned stories per view, each with its partial-credit weight."""
    rows = inp.subtask_views()
    # Sizes exist for planned stories alone, so this one join also picks their rows.
    sizes = inp.story_days().groupBy(*STORY).agg(F.first("n").alias("n"))
    joined = join_on(rows, sizes, STORY, "inner").select(
        *STORY, "issue_key", "is_delivered", "updated_at", "n"
    )
    weight = F.when(F.col("is_delivered") & F.col("updated_at").isNotNull(), 1.0 / F.col("n")).otherwise(0.0)
    return joined.withColumn("weight", weight)


def delivered_stories(inp: StoryInputs) -> DataFrame:
    """Planned stories whose subtasks are all delivered, dated by their last update."""
    days = inp.story_days().where(F.col("story_delivered") & F.col("delivered_at").isNotNull())
    return days.groupBy(*STORY).agg(
        F.first("n").alias("subtasks"), F.first("delivered_at").alias("delivered_at")
    ).withColumn("delivered_day", F.to_date("delivered_at"))


def planned_per_day(inp: StoryInputs) -> DataFrame:
    return (
        inp.plan_views.where(F.col("due_date").isNotNull())
        .groupBy(*VIEW, F.col("due_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("planned"))
    )


def daily_story_series(inp: StoryInputs) -> DataFrame:
    """Stories planned, delivered whole and delivered in part, per view and day.

    Delivered and partial counts come from one aggregation over the story
    day rows: a delivered story is counted on its row for the day of its
    latest update, which is exactly one row per story.
    """
    days = inp.story_days()
    planned = planned_per_day(inp).select(
        *VIEW, "day", "planned", F.lit(0).cast("bigint").alias("delivered"), F.lit(0.0).alias("partial")
    )
    delivery_row = (
        F.col("story_delivered") & F.col("delivered_at").isNotNull()
        & (F.col("updated_day") == F.to_date("delivered_at"))
    )
    done = (
        days.where(delivery_row | (F.col("credited") > 0))
        .groupBy(*VIEW, F.col("updated_day").alias("day"))
        .agg(F.count_if(delivery_row).alias("delivered"), F.sum(F.col("credited") / F.col("n")).alias("partial"))
        .select(*VIEW, "day", F.lit(0).cast("bigint").alias("planned"), "delivered",
                F.coalesce("partial", F.lit(0.0)).alias("partial"))
    )
    return (
        planned.unionByName(done)
        .groupBy(*VIEW, "day")
        .agg(F.sum("planned").alias("planned"), F.sum("delivered").alias("delivered"),
             F.sum("partial").alias("partial"))
    )


def running_totals(series: DataFrame) -> DataFrame:
    """A daily series with the running sum of each measure."""
    running = Window.partitionBy(*VIEW).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumns({
        "planned_cum": F.sum("planned").over(running),
        "delivered_cum": F.sum("delivered").over(running),
        "partial_cum": F.sum("partial").over(running),
    })


def story_burnup(inp: StoryInputs, keep_daily: bool = False) -> DataFrame:
    """Running planned, delivered and partially delivered stories per view and day."""
    out = running_totals(daily_story_series(inp))
    cols = [*VIEW, "day", "planned_cum", "delivered_cum", "partial_cum"]
    return out if keep_daily else out.select(*cols)


def actual_to_date(inp: StoryInputs, burnup: DataFrame | None = None) -> DataFrame:
    """Burn-up rows up to the last day with partial credit, numbered from 0."""
    burnup = story_burnup(inp, keep_daily=True) if burnup is None else burnup
    view = Window.partitionBy(*VIEW)
    ordered = view.orderBy("day")
    return (
        burnup.withColumn("last_credit", F.max(F.when(F.col("partial") > 0, F.col("day"))).over(view))
        .where(F.col("day") <= F.col("last_credit"))
        .withColumn("idx", F.row_number().over(ordered) - 1)
        .select(*VIEW, "day", F.col("idx").cast("bigint").alias("idx"), "partial_cum")
    )


def story_facts(inp: StoryInputs, burnup: DataFrame | None = None) -> DataFrame:
    """Everything the story headline and forecast need, one row per view, in one pass.

    From the burn-up alone: the dated plan rows are the sum of ``planned``
    and the deadline is the last day with plans; the fit rows are the days up
    to the last day with partial credit.  Windows reuse the burn-up's
    partitioning by view, so this adds no shuffle of its own.
    """
    b = story_burnup(inp, keep_daily=True) if burnup is None else burnup
    view = Window.partitionBy(*VIEW)
    ordered = view.orderBy("day")
    b = b.withColumns({
        "_total": F.sum("planned").over(view),
        "_last_credit": F.max(F.when(F.col("partial") > 0, F.col("day"))).over(view),
        "_idx": (F.row_number().over(ordered) - 1).cast("double"),
    })
    fit = F.col("day") <= F.col("_last_credit")
    facts = b.groupBy(*VIEW).agg(
        F.max("_total").alias("total"),
        F.max(F.when(F.col("planned") > 0, F.col("day"))).alias("deadline"),
        F.max("delivered_cum").alias("delivered"),
        F.min("day").alias("start"),
        F.min(F.when(F.col("delivered_cum") >= F.col("_total"), F.col("day"))).alias("first_full_day"),
        F.count_if(fit).alias("m"),
        F.max(F.when(F.col("day") == F.col("_last_credit"), F.col("partial_cum"))).alias("last_cum"),
        F.max("_last_credit").alias("last_fit_day"),
        F.regr_slope(F.when(fit, F.col("partial_cum")), F.when(fit, F.col("_idx"))).alias("slope"),
    )
    out = join_on(inp.views, facts, VIEW, "left")
    return out.withColumns({
        "total": F.coalesce("total", F.lit(0)).cast("bigint"),
        "delivered": F.coalesce("delivered", F.lit(0)).cast("bigint"),
        "m": F.coalesce("m", F.lit(0)).cast("bigint"),
    })


def story_kpis(inp: StoryInputs, facts: DataFrame | None = None) -> DataFrame:
    """Dated plan rows, whole stories delivered, percent and deadline, per view."""
    f = story_facts(inp) if facts is None else facts
    return f.select(
        *VIEW, "total", "delivered",
        F.when(F.col("total") == 0, F.lit(0.0)).otherwise(100.0 * F.col("delivered") / F.col("total")).alias("pct"),
        "deadline",
    )
