"""Subtask KPIs, distributions, filters, ageing and listings of the snapshot.

All of them group on ``(phase, lake, ...)`` after ``lake_views``, so one
pass answers the all-lakes choice and every lake choice of every phase.
Counts use partial aggregation, so hot keys are combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from ..functions import is_closed, is_delivered, is_in_progress, parse_created, parse_due
from .ordered import number_rows
from .views import VIEW, clean_snapshot, lake_views, with_status_flags


def flag_subtask_status(snapshot: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Each distinct status spelling (NULL included) with its count and flags."""
    return (
        snapshot.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
        .select("status", "n",
                is_delivered("status", rules).alias("is_delivered"),
                is_closed("status", rules).alias("is_closed"),
                is_in_progress("status", rules).alias("is_in_progress"))
    )


def subtask_kpis(snapshot: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Total, closed, pending and in-progress subtasks per view, with shares."""
    rows = lake_views(with_status_flags(clean_snapshot(snapshot).select("phase", "lake", "status"), rules))
    agg = rows.groupBy(*VIEW).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("is_closed").alias("closed"),
        F.count_if("is_in_progress").alias("in_progress"),
    )
    return agg.select(
        *VIEW, "total", "closed", (F.col("total") - F.col("closed")).alias("pending"), "in_progress",
        F.when(F.col("total") > 0, 100.0 * F.col("closed") / F.col("total")).otherwise(0.0).alias("pct_closed"),
        F.when(F.col("total") > 0, 100.0 * (F.col("total") - F.col("closed")) / F.col("total"))
        .otherwise(100.0).alias("pct_pending"),
    )


def distribution(snapshot: DataFrame, column: str, value_name: str | None = None) -> DataFrame:
    """Rows per view and distinct non-NULL value of ``column``, as written."""
    value_name = value_name or column
    rows = clean_snapshot(snapshot).select("phase", "lake", F.col(column).alias("_value"))
    rows = lake_views(rows).where(F.col("_value").isNotNull())
    return rows.groupBy(*VIEW, F.col("_value").alias(value_name)).agg(F.count(F.lit(1)).alias("n"))


def category_counters(snapshot: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Story bugs and business-rule subtasks per view, in any status."""
    rows = lake_views(clean_snapshot(snapshot).select("phase", "lake", "category"))
    return rows.groupBy(*VIEW).agg(
        F.count_if(F.col("category") == rules.story_bug_label).alias("story_bugs"),
        F.count_if(F.col("category").contains(rules.business_rule_label)).alias("business_rules"),
    )


def progress_headline(snapshot: DataFrame, plan: DataFrame, as_of: dt.datetime | None = None,
                      rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Share of plan rows due by today, share of subtasks delivered, and the gap, per phase."""
    as_of = rules.default_as_of if as_of is None else as_of
    today = F.lit(as_of.date())
    planned = plan.groupBy("phase").agg(
        F.count_if(parse_due("due_raw") <= today).alias("due_rows"),
        F.count_distinct("plan_id").alias("plan_ids"),
    )
    actual = snapshot.groupBy("phase").agg(
        F.count_if(is_delivered("status", rules)).alias("delivered"), F.count(F.lit(1)).alias("rows")
    )
    both = planned.join(actual, "phase", "full")
    planned_pct = F.when(F.coalesce("plan_ids", F.lit(0)) > 0, 100.0 * F.col("due_rows") / F.col("plan_ids")).otherwise(0.0)
    actual_pct = F.when(F.coalesce("rows", F.lit(0)) > 0, 100.0 * F.col("delivered") / F.col("rows")).otherwise(0.0)
    return both.select("phase", planned_pct.alias("planned_pct"), actual_pct.alias("actual_pct")).withColumn(
        "gap", F.col("actual_pct") - F.col("planned_pct")
    )


def cascade_filter(snapshot: DataFrame, phase: str, lake: str | None = None,
                   story_title: str | None = None, category: str | None = None) -> DataFrame:
    """Rows of one phase matching every set choice exactly; unset choices pass everything."""
    chosen = [(c, v) for c, v in (("lake", lake), ("story_title", story_title), ("category", category)) if v is not None]
    # The same tests on the raw columns first, so that they reach the Parquet scan;
    # they are repeated after cleaning, where 'N/A' and '' have become NULL.
    raw = snapshot.where(F.col("phase") == phase)
    for column, value in chosen:
        raw = raw.where(F.col(column) == value)
    out = clean_snapshot(raw)
    for column, value in chosen:
        out = out.where(F.col(column) == value)
    return out


def filter_options(snapshot: DataFrame) -> DataFrame:
    """Choices of the cascading selectors: lakes, then titles and categories per lake choice."""
    rows = clean_snapshot(snapshot).select("phase", "lake", "story_title", "category")
    lakes = rows.where(F.col("lake").isNotNull()).select(
        "phase", F.lit("lake").alias("facet"), F.lit(None).cast("string").alias("lake_choice"),
        F.col("lake").alias("value"),
    )
    per_choice = lake_views(rows, view="lake_choice")
    titles = per_choice.select("phase", F.lit("story_title").alias("facet"), "lake_choice", F.col("story_title").alias("value"))
    cats = per_choice.select("phase", F.lit("category").alias("facet"), "lake_choice", F.col("category").alias("value"))
    options = lakes.unionByName(titles).unionByName(cats).where(F.col("value").isNotNull()).distinct()
    # A phase can offer very many titles; ranks come from a globally sorted pass.
    ranked = number_rows(options, ["phase", "facet", "lake_choice"], [F.col("value").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def is_stale_critical(as_of: dt.datetime, rules: DeliveryRules = DEFAULT_RULES) -> Column:
    """Whether a snapshot row is an open critical subtask older than the stale threshold."""
    micros = F.timestamp_diff("MICROSECOND", parse_created("created_raw"), F.lit(as_of).cast("timestamp_ntz"))
    stale = (
        ~is_closed("status", rules) & F.col("category").isin(*rules.critical_categories)
        & (F.floor(micros / F.lit(86_400_000_000)) > rules.stale_after_days)
    )
    return F.coalesce(stale, F.lit(False))


def critical_subtask_age(snapshot: DataFrame, as_of: dt.datetime | None = None,
                         rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Open critical subtasks with a readable creation time and their age in whole days."""
    as_of = rules.default_as_of if as_of is None else as_of
    rows = clean_snapshot(snapshot).where(
        ~is_closed("status", rules) & F.col("category").isin(*rules.critical_categories)
    ).withColumn("created_at", parse_created("created_raw")).where(F.col("created_at").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.lit(as_of).cast("timestamp_ntz"))
    return rows.select(
        "phase", "issue_key", "story_title", "lake", "title", "status", "category", "created_at",
        F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("days_open"),
    )


def stale_critical(snapshot: DataFrame, as_of: dt.datetime | None = None,
                   rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Open critical subtasks older than the stale threshold, oldest first, numbered per phase."""
    aged = critical_subtask_age(snapshot, as_of, rules).where(F.col("days_open") > rules.stale_after_days)
    aged = aged.select("phase", "issue_key", "story_title", "lake", "title", "status", "category", "days_open")
    order = [F.col("days_open").desc()] + [
        F.col(c).asc_nulls_first() for c in ("issue_key", "title", "status", "story_title", "lake", "category")
    ]
    return number_rows(aged, ["phase"], order).select(
        "phase", "row_no", "issue_key", "story_title", "lake", "title", "status", "category", "days_open"
    )


def stale_critical_counts(snapshot: DataFrame, as_of: dt.datetime | None = None,
                          rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Stale critical subtasks per phase and category, with the phase total."""
    aged = critical_subtask_age(snapshot, as_of, rules).where(F.col("days_open") > rules.stale_after_days)
    per_cat = aged.groupBy("phase", "category").agg(F.count(F.lit(1)).alias("n"))
    return per_cat.withColumn("total", F.sum("n").over(Window.partitionBy("phase")))


def approx_age_quantiles(snapshot: DataFrame, as_of: dt.datetime | None = None,
                         rules: DeliveryRules = DEFAULT_RULES, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile age of open subtasks per phase and category.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches map-side, so the cost does not grow with the largest group.
    """
    as_of = rules.default_as_of if as_of is None else as_of
    rows = snapshot.where(~is_closed("status", rules)).withColumn("created_at", parse_created("created_raw"))
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.lit(as_of).cast("timestamp_ntz"))
    rows = rows.where(F.col("created_at").isNotNull()).withColumn(
        "age", F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    )
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return rows.groupBy("phase", "category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "phase", "category", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def detail_listing(snapshot: DataFrame, order_by: str = "issue_key") -> DataFrame:
    """Every subtask of a phase with its story, lake, status and category, numbered in order."""
    cols = ["lake", "story_key", "story_title", "issue_key", "title", "status", "category"]
    if order_by not in cols:
        raise ValueError(f"order_by must be one of {', '.join(cols)}")
    rows = clean_snapshot(snapshot).select("phase", *cols)
    rest = [c for c in cols if c not in (order_by, "issue_key")]
    order: list[Column] = [F.col(order_by).desc()]
    if order_by != "issue_key":
        order.append(F.col("issue_key").asc_nulls_first())
    order += [F.col(c).asc_nulls_first() for c in rest]
    return number_rows(rows, ["phase"], order).select("phase", "row_no", *cols)


def epic_progress(snapshot: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Stories and subtasks per phase and epic, with delivered and closed subtasks.

    Shows which epic holds delivery back.  Subtasks without an epic are
    left out; repeated rows count each time.
    """
    rows = clean_snapshot(snapshot).where(F.col("epic_key").isNotNull())
    agg = rows.groupBy("phase", "epic_key").agg(
        F.count_distinct("story_key").alias("stories"),
        F.count(F.lit(1)).alias("subtasks"),
        F.count_if(is_delivered("status", rules)).alias("delivered"),
        F.count_if(is_closed("status", rules)).alias("closed"),
    )
    return agg.withColumn("pct_delivered", 100.0 * F.col("delivered") / F.col("subtasks"))


def story_status_board(snapshot: DataFrame, as_of: dt.datetime | None = None,
                       rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Per story: its subtasks open, in progress and delivered, and the age of the oldest open one.

    One row per phase, story key and story title (subtasks without a story
    are left out).  ``oldest_open_days`` is the whole-day age at ``as_of`` of
    the story's oldest open subtask with a readable creation time, NULL if
    there is none.  It is the stand-up view of what each story still waits on.
    """
    as_of = rules.default_as_of if as_of is None else as_of
    rows = clean_snapshot(snapshot).where(F.col("story_key").isNotNull())
    open_ = ~is_closed("status", rules)
    micros = F.timestamp_diff("MICROSECOND", parse_created("created_raw"), F.lit(as_of).cast("timestamp_ntz"))
    age = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    return rows.groupBy("phase", "story_key", "story_title").agg(
        F.count(F.lit(1)).alias("subtasks"),
        F.count_if(open_).alias("open"),
        F.count_if(is_in_progress("status", rules)).alias("in_progress"),
        F.count_if(is_delivered("status", rules)).alias("delivered"),
        F.max(F.when(open_, age)).alias("oldest_open_days"),
    )
