"""The dashboard's figures for every choice of lake, story and category at once.

A choice sets each of the three to one value or leaves it open.  The snapshot is
rolled up first, to one row per lake, story title, category and status text of a
phase.  Only these few rows are then sent to the choices that they belong to, eight
at most, and every figure is an aggregate per choice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from ..functions import is_closed, is_delivered, is_in_progress, parse_instant, size_points
from ..operators.forecast import points_fit, with_points_forecast, with_points_pace
from ..operators.points import plan_deadlines, running_points
from ..operators.stories import StoryInputs
from ..operators.subtasks import is_stale_critical
from ..operators.views import VIEW, join_on, lake_views

FACETS = ["lake", "story_title", "category"]
CHOICE = ["phase", *FACETS]


def facts_by_choice(snapshot: DataFrame, as_of: dt.datetime, rules: DeliveryRules) -> DataFrame:
    """Rolled-up snapshot rows for every choice that selects them; their own values are in ``own_<facet>``."""
    facts = snapshot.groupBy(*CHOICE, "status").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_stale_critical(as_of, rules)).alias("stale"),
        F.max(parse_instant("updated_raw")).alias("updated_at"),
    )
    for facet in FACETS:
        facts = lake_views(facts.withColumnRenamed(facet, f"own_{facet}"), lake=f"own_{facet}", view=facet)
    return facts


def choice_distributions(facts: DataFrame) -> DataFrame:
    """Rows per choice and distinct status, category and lake, from :func:`facts_by_choice`."""
    values = F.array(*[F.struct(F.lit(name).alias("facet"), F.col(column).alias("value"))
                       for name, column in (("status", "status"), ("category", "own_category"), ("lake", "own_lake"))])
    rows = facts.select(*CHOICE, "n", F.inline(values)).where(F.col("value").isNotNull())
    return rows.groupBy(*CHOICE, "facet", "value").agg(F.sum("n").alias("n"))


def filter_figures(facts: DataFrame, inp: StoryInputs) -> DataFrame:
    """Subtask and story-point figures of every choice, from :func:`facts_by_choice` and the plan.

    With a category set, a story is delivered once its subtasks of that
    category are.  The deadline is that of the chosen lake's plan rows.
    """
    rules = inp.rules

    def rows_where(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    figures = facts.groupBy(*CHOICE).agg(
        F.sum("n").alias("total"),
        rows_where(is_closed("status", rules)).alias("closed"),
        rows_where(is_in_progress("status", rules)).alias("in_progress"),
        rows_where(F.col("own_category") == rules.story_bug_label).alias("story_bugs"),
        rows_where(F.col("own_category").contains(rules.business_rule_label)).alias("business_rules"),
        F.sum("stale").alias("stale"),
    )
    titles = facts.where(F.col("own_story_title").isNotNull()).groupBy(*CHOICE, "own_story_title").agg(
        F.bool_and(is_delivered("status", rules)).alias("delivered"), F.max("updated_at").alias("delivered_at"),
    ).withColumn("points", size_points("own_story_title", rules))
    done = titles.where(F.col("delivered") & F.col("delivered_at").isNotNull())
    per_day = done.groupBy(*CHOICE, F.to_date("delivered_at").alias("day")).agg(F.sum("points").alias("points"))
    scope = titles.groupBy(*CHOICE).agg(F.sum("points").alias("points"))
    out = join_on(figures, scope, CHOICE, "left")
    out = join_on(out, points_fit(running_points(per_day, CHOICE), CHOICE), CHOICE, "left")
    out = join_on(out, plan_deadlines(inp), VIEW, "left")
    out = out.withColumns({"points": F.coalesce("points", F.lit(0)).cast("bigint"), "subtasks": F.col("total")})
    out = with_points_forecast(with_points_pace(out.withColumn("total", F.col("points")), inp), inp)
    return out.select(
        *CHOICE, F.col("subtasks").alias("total"), "closed", "in_progress",
        (100.0 * F.col("closed") / F.col("subtasks")).alias("pct_closed"),
        "story_bugs", "business_rules", "stale", "points", F.col("actual").alias("points_delivered"), "deadline", "best", "worst",
    )


def run_filter_report(snapshot: DataFrame, plan: DataFrame, out_dir: str, as_of: dt.datetime | None = None,
                      rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Write the distributions of every choice to the new folder ``out_dir`` and return the figures of every choice."""
    inp = StoryInputs(snapshot, plan, rules)
    facts = facts_by_choice(inp.snapshot, rules.default_as_of if as_of is None else as_of, rules)
    choice_distributions(facts).write.parquet(f"{out_dir.rstrip('/')}/choice_distributions")
    return filter_figures(facts, inp)
