"""Forecast backtest: replay the story forecast at past cut-off dates.

At each cut-off (every ``step_days`` from the first fetch day) the job knows
what the exports fetched before that instant showed, runs the story burn-up and
forecast on it, and compares the forecast completion date with the date the
plan was actually completed.

Two times matter: when an issue was updated, which places it on a day of the
burn-up, and when that was fetched, from which cut-off on it is known.  No row is
copied to the cut-offs.  A state that holds from one cut-off to another enters
the counts of its story and day with +1 at the first and leaves them with -1
after the last, and running sums over these changes give the counts at any
cut-off.  The same is done once more with what each story adds to each day of a
view.  Only these daily series, whose size depends on the calendar and not on the
number of issues, are written out for every cut-off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from ..functions import is_delivered, na_to_null, parse_instant, story_id_of_title, tag_lake, utc_day
from ..operators import forecast
from ..operators.history import PREFERENCE
from ..operators.spans import changes, levels, spans, under
from ..operators.stories import STORY, running_totals, story_facts
from ..operators.views import VIEW, clean_plan, join_on, lake_views
from ..session import checkpoint_root

_SEP = "\u0001"
_DAY = 86_400_000_000
# Credits are fractions of a story; as decimals they cancel exactly when they leave again.
_CREDIT = "decimal(16,15)"


@dataclass
class _Replay:
    """What the story forecast needs to know besides the burn-up."""

    views: DataFrame
    rules: DeliveryRules


def states_by_cutoff(issues: DataFrame, step_days: int, rules: DeliveryRules) -> tuple[DataFrame, Column, Column]:
    """Each issue's state from cut-off ``k`` on, one row per change, with the day of cut-off 0 and the last cut-off.

    Of the rows fetched between two cut-offs only the newest counts, so an
    issue has at most one row per cut-off however often it was fetched.
    """
    step = step_days * _DAY
    bounds = issues.agg(
        F.unix_micros(F.date_trunc("day", F.min("fetched_at"))).alias("start"),
        F.unix_micros(F.max("fetched_at")).alias("stop"),
    )
    start, stop = bounds.select("start").scalar(), bounds.select("stop").scalar()

    def after(micros: Column) -> Column:
        return F.floor((micros - start) / step).cast("bigint") + 1

    newest = issues.groupBy("issue_key", after(F.unix_micros("fetched_at")).alias("k")).agg(F.max(F.struct(*PREFERENCE)).alias("w"))
    f = F.col("w.fields")
    parent = f["parent"]["fields"]["summary"]
    states = newest.select(
        "issue_key", "k",
        f["project"]["key"].alias("project_key"),
        f["issuetype"]["name"].alias("issue_type"),
        f["parent"]["key"].alias("parent_key"),
        na_to_null(tag_lake(parent)).alias("lake"),
        story_id_of_title(parent).alias("story_id"),
        is_delivered(f["status"]["name"], rules).alias("is_delivered"),
        parse_instant(f["updated"]).alias("updated_at"),
    )
    return states, start, after(stop)


def subtask_changes(issues: DataFrame, projects: DataFrame, step_days: int,
                    rules: DeliveryRules) -> tuple[DataFrame, Column, Column]:
    """Changes in the subtasks of every extracted project, per phase, lake, story and day of update.

    ``subtasks`` counts them, ``credited`` those delivered at a known time and
    ``open`` those not delivered.
    """
    states, start, last = states_by_cutoff(issues, step_days, rules)
    states = states.checkpoint()
    phases = projects.where(F.col("phase").isNotNull()).select("project_key", "phase")
    epics = spans(states, ["issue_type", "project_key"], last).where(F.col("issue_type") == "Epic").join(phases, "project_key")
    stories = under(spans(states, ["issue_type", "parent_key"], last).where(F.col("issue_type") == "Story"), epics, ["phase"])
    own = ["parent_key", "lake", "story_id", "is_delivered", "updated_at"]
    subtasks = under(spans(states, own, last), stories, ["phase"]).withColumn("day", utc_day("updated_at"))
    changed = changes(subtasks, ["phase", "lake", "story_id", "day"], {
        "subtasks": F.lit(1),
        "credited": (F.col("is_delivered") & F.col("updated_at").isNotNull()).cast("int"),
        "open": (~F.col("is_delivered")).cast("int"),
    })
    return changed.checkpoint(), start, last


def _story_shares(changed: DataFrame, planned: DataFrame, last: Column) -> DataFrame:
    """What planned stories add to each day of a view: delivered stories, credited subtasks and credit, by span."""
    measures = ["subtasks", "credited", "open"]
    rows = join_on(lake_views(changed).where(F.col("story_id").isNotNull()), planned, STORY, "left_semi")
    rows = rows.groupBy(*STORY, "day", "k").agg(*[F.sum(m).alias(m) for m in measures])
    whole = levels(rows.groupBy(*STORY, "k").agg(*[F.sum(m).alias(m) for m in measures]), STORY, ["subtasks", "open"], last)
    whole = whole.select(*STORY, "since", "until", F.col("subtasks").alias("n"), "open")
    days = levels(rows, [*STORY, "day"], ["subtasks", "credited"], last).where(F.col("day").isNotNull() & (F.col("subtasks") > 0))
    days = days.select(*STORY, "day", "credited", F.col("since").alias("_since"), F.col("until").alias("_until"))
    # a day changes only when its story does, so each span of the story lies within one of the day
    pieces = join_on(days, whole, STORY).where(F.col("since").between(F.col("_since"), F.col("_until")))
    last_day = F.max("day").over(Window.partitionBy(*STORY, "since"))
    return pieces.select(
        *VIEW, "day", "since", "until", "credited",
        ((F.col("open") == 0) & (F.col("day") == last_day)).cast("int").alias("delivered"),
        (F.col("credited") / F.col("n")).cast(_CREDIT).alias("partial"),
    )


def _at_cutoffs(rows: DataFrame) -> DataFrame:
    """Rows of views and days for every cut-off of their span; the phase carries the cut-off."""
    at = rows.withColumn("k", F.explode(F.sequence("since", "until")))
    return at.withColumn("phase", F.concat_ws(_SEP, "phase", F.col("k").cast("string"))).drop("k", "since", "until")


def forecast_backtest(issues: DataFrame, plan: DataFrame, projects: DataFrame, step_days: int = 7,
                      rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Forecast made at each cut-off per phase and lake view, against the actual completion.

    ``error_days`` is the current-scenario forecast minus the actual
    completion date; ``lead_days`` is how long before completion the
    forecast was made.  Both are NULL while the plan is not complete.
    """
    checkpoint_root(issues.sparkSession)
    changed, start, last = subtask_changes(issues, projects, step_days, rules)
    plan = lake_views(clean_plan(plan, rules))
    planned_ids = plan.where(F.col("story_id").isNotNull()).select(*STORY).distinct()

    # a view exists at a cut-off if the snapshot taken then has rows for it
    sizes = lake_views(changed).groupBy(*VIEW, "k").agg(F.sum("subtasks").alias("subtasks"))
    views = levels(sizes, VIEW, ["subtasks"], last).where(F.col("subtasks") > 0).select(*VIEW, "since", "until")
    per_day = plan.where(F.col("due_date").isNotNull()).groupBy(*VIEW, F.col("due_date").alias("day")).agg(F.count(F.lit(1)).alias("planned"))
    planned = _at_cutoffs(join_on(per_day, views, VIEW)).select(
        *VIEW, "day", "planned", F.lit(0).cast("bigint").alias("delivered"), F.lit(0.0).alias("partial")
    )
    measures = ["credited", "delivered", "partial"]
    shares = changes(_story_shares(changed, planned_ids, last), [*VIEW, "day"], {m: F.col(m) for m in measures})
    done = levels(shares, [*VIEW, "day"], measures, last).where((F.col("delivered") > 0) | (F.col("credited") > 0))
    done = _at_cutoffs(done).select(*VIEW, "day", F.lit(0).cast("bigint").alias("planned"), "delivered", F.col("partial").cast("double").alias("partial"))
    series = planned.unionByName(done).groupBy(*VIEW, "day").agg(*[F.sum(m).alias(m) for m in ("planned", "delivered", "partial")])

    replay = _Replay(_at_cutoffs(views), rules)
    summary = forecast.story_summary(replay, story_facts(replay, running_totals(series)))
    k = F.substring_index("phase", _SEP, -1).cast("bigint")
    rows = forecast.with_story_forecast(summary, replay).select(
        F.substring_index("phase", _SEP, 1).alias("phase"), "lake", k.alias("_k"),
        F.timestamp_micros(start + k * step_days * _DAY).cast("date").alias("cutoff"),
        "total", "delivered", "pace", "actual", "last_day", "deadline", "best", "current", "worst", "first_full_day",
    ).checkpoint()
    # the last cut-off comes after every fetch, so it shows how things ended
    ended = (F.col("_k") == last) & (F.col("total") > 0) & (F.col("delivered") >= F.col("total"))
    final = rows.where(ended).select(*VIEW, F.col("first_full_day").alias("actual_finish"))
    out = join_on(rows.drop("_k", "first_full_day"), final, VIEW, "left")
    return out.withColumns({
        "error_days": F.datediff("current", "actual_finish").cast("bigint"),
        "lead_days": F.datediff("actual_finish", "cutoff").cast("bigint"),
    })
