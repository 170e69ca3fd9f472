"""What the dashboard would have shown at the end of every past day.

Each extraction overwrites the last snapshot, so progress and growth of scope are
lost.  The exports still hold them.  No day's snapshot is rebuilt, though: a subtask
enters the sums of its story on the day on which it takes on a state and leaves them
when it gives it up.  Stories do the same with the figures of their phase, and running
sums over the days give what stood at the end of each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from ..functions import is_closed, is_delivered, na_to_null, parse_instant, size_points, story_id_of_title
from ..operators.spans import changes, levels
from ..operators.views import clean_plan
from .extraction_history import daily_states, tree_spans

_COUNTS = ["subtasks", "delivered", "dated"]
_FIGURES = ["due_rows", "subtasks", "closed", "delivered", "stories_delivered", "points", "points_delivered"]


def _calendar(issues: DataFrame) -> DataFrame:
    """Every day from the first to the last fetch, numbered ``k`` from 1."""
    day = F.to_date("fetched_at")
    bounds = issues.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    days = bounds.select("first", F.explode(F.sequence("first", "last")).alias("day"))
    return days.select("day", (F.datediff("day", "first") + 1).alias("k"))


def _whole(counts: DataFrame, keys: list[str], last: Column) -> DataFrame:
    """Over which days each story existed, and whether all of its subtasks were ``done``."""
    done = (F.col("delivered") == F.col("subtasks")) & (F.col("dated") > 0)
    return levels(counts, keys, _COUNTS, last).where(F.col("subtasks") > 0).withColumn("done", done.cast("int"))


def progress_history(issues: DataFrame, projects: DataFrame, plan: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Planned and actual progress, subtasks, stories and points per phase and day.

    A day shows all issues as fetched by its end, so late and repeated pages make
    no difference.  The plan has no history and applies to every day as it is.
    """
    days = _calendar(issues).checkpoint()
    last, first_day = days.agg(F.max("k")).scalar(), days.agg(F.min("day")).scalar()
    states = daily_states(issues, days).checkpoint()
    subtasks = tree_spans(states, projects, ["parent_key", "parent_summary", "status", "updated"], last)[2]
    titles = changes(subtasks.withColumn("story_title", na_to_null("parent_summary")), ["phase", "story_title"], {
        "subtasks": F.lit(1),
        "closed": is_closed("status", rules).cast("int"),
        "delivered": is_delivered("status", rules).cast("int"),
        "dated": parse_instant("updated").isNotNull().cast("int"),
    }).checkpoint()

    plan_rows = clean_plan(plan, rules)
    planned = plan_rows.where(F.col("story_id").isNotNull()).select("phase", "story_id").distinct()
    stories = titles.withColumn("story_id", story_id_of_title("story_title")).join(planned, ["phase", "story_id"], "left_semi")
    stories = stories.groupBy("phase", "story_id", "k").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    points = size_points("story_title", rules)
    due = F.greatest(F.datediff("due_date", first_day) + 1, F.lit(1))
    parts = [
        titles.select("phase", "k", "subtasks", "closed", "delivered"),
        changes(_whole(titles.where(F.col("story_title").isNotNull()), ["phase", "story_title"], last), ["phase"],
                {"points": points, "points_delivered": points * F.col("done")}),
        changes(_whole(stories, ["phase", "story_id"], last), ["phase"], {"stories_delivered": F.col("done")}),
        plan_rows.where(F.col("due_date").isNotNull()).select("phase", due.alias("k"), F.lit(1).alias("due_rows")),
    ]
    moves = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    moves = moves.groupBy("phase", "k").agg(*[F.sum(c).alias(c) for c in _FIGURES])

    plan_ids = plan.groupBy("phase").agg(F.count_distinct("plan_id").alias("plan_ids"))
    phases = projects.select("phase").unionByName(plan.select("phase")).where(F.col("phase").isNotNull()).distinct()
    grid = phases.join(plan_ids, "phase", "left").withColumn("k", F.explode(F.sequence(F.lit(1), last)))
    upto = Window.partitionBy("phase").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = grid.join(moves, ["phase", "k"], "left").select(
        "phase", "k", "plan_ids", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("bigint").alias(c) for c in _FIGURES]
    )

    def percent(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, 100.0 * F.col(part) / F.col(whole)).otherwise(0.0)

    return at.join(days, "k").select(
        "phase", "day", percent("due_rows", "plan_ids").alias("planned_pct"), percent("delivered", "subtasks").alias("actual_pct"),
        "subtasks", "closed", "stories_delivered", "points", "points_delivered",
    )
