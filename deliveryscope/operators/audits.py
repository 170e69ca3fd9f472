"""Rule tables over distinct values, and audits of the snapshot and the plan.

The rule tables show what each text rule makes of every distinct value in
the data (one row per distinct title, status or date text), which is how a
team reviews a rule change before it reaches the reports.  The audits
compare what an older extractor wrote with what the rules derive, and the
plan with the snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from ..functions import (
    classify_title,
    is_closed,
    is_delivered,
    parse_created,
    parse_instant,
    size_letter,
    size_points,
    story_id_of_title,
    story_tag,
    tag_lake,
    utc_day,
)
from .views import clean_plan, clean_snapshot


def _distinct_titles(snapshot: DataFrame) -> DataFrame:
    return clean_snapshot(snapshot).select("story_title").where(F.col("story_title").isNotNull()).distinct()


def tag_lake_table(snapshot: DataFrame) -> DataFrame:
    """Workstream derived from each distinct story title's tag."""
    return _distinct_titles(snapshot).select("story_title", tag_lake("story_title").alias("lake"))


def classify_subtasks(snapshot: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Category of each distinct subtask title, NULL included."""
    return snapshot.select("title").distinct().select("title", classify_title("title", rules).alias("category"))


def story_id_keys(snapshot: DataFrame) -> DataFrame:
    """Tag and normalised story id of each distinct story title."""
    return _distinct_titles(snapshot).select(
        "story_title", story_tag("story_title").alias("story_tag"), story_id_of_title("story_title").alias("story_id")
    )


def size_points_table(snapshot: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Size letter and points of each distinct story title."""
    return _distinct_titles(snapshot).select(
        "story_title", size_letter("story_title").alias("size"), size_points("story_title", rules).alias("points")
    )


def parse_created_table(snapshot: DataFrame) -> DataFrame:
    """Wall-clock creation time of each distinct creation text."""
    raw = snapshot.select("created_raw").where(F.col("created_raw").isNotNull()).distinct()
    return raw.select("created_raw", parse_created("created_raw").alias("created_at"))


def parse_updated_table(snapshot: DataFrame) -> DataFrame:
    """Update instant and UTC day of each distinct update text."""
    raw = snapshot.select("updated_raw").where(F.col("updated_raw").isNotNull()).distinct()
    ts = parse_instant("updated_raw")
    return raw.select("updated_raw", ts.alias("updated_at"), utc_day(ts).alias("updated_day"))


def clean_delivery_plan(plan: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Plan lines typed: story id, planned finish date and points, repeats kept."""
    return clean_plan(plan, rules).select("phase", "plan_id", "story_id", "title", "lake", "due_date", "points")


def lake_mismatch(snapshot: DataFrame) -> DataFrame:
    """Lake labels written in the snapshot that differ from the lake of the story tag."""
    rows = clean_snapshot(snapshot).select(
        "phase", F.col("lake").alias("written"), tag_lake("story_title").alias("derived")
    )
    return (
        rows.where(~F.col("written").eqNullSafe(F.col("derived")))
        .groupBy("phase", "written", "derived").agg(F.count(F.lit(1)).alias("n"))
    )


def category_mismatch(snapshot: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Category labels written in the snapshot that differ from the title rules."""
    rows = snapshot.select("phase", F.col("category").alias("written"), classify_title("title", rules).alias("derived"))
    return (
        rows.where(~F.col("written").eqNullSafe(F.col("derived")))
        .groupBy("phase", "written", "derived").agg(F.count(F.lit(1)).alias("n"))
    )


def plan_coverage(snapshot: DataFrame, plan: DataFrame) -> DataFrame:
    """Planned stories matched with snapshot stories per phase, lakes ignored."""
    planned = (
        clean_plan(plan).where(F.col("story_id").isNotNull())
        .groupBy("phase", "story_id")
        .agg(F.count(F.lit(1)).alias("plan_rows"), F.count("due_date").alias("dated_plan_rows"))
    )
    started = (
        clean_snapshot(snapshot).select("phase", story_id_of_title("story_title").alias("story_id"))
        .where(F.col("story_id").isNotNull())
        .groupBy("phase", "story_id").agg(F.count(F.lit(1)).alias("subtasks"))
    )
    both = planned.join(started, ["phase", "story_id"], "full")
    p = F.coalesce("plan_rows", F.lit(0)).cast("bigint")
    d = F.coalesce("dated_plan_rows", F.lit(0)).cast("bigint")
    s = F.coalesce("subtasks", F.lit(0)).cast("bigint")
    coverage = F.when((p > 0) & (s > 0), "both").when(p > 0, "plan_only").otherwise("snapshot_only")
    return both.select("phase", "story_id", p.alias("plan_rows"), d.alias("dated_plan_rows"),
                       s.alias("subtasks"), coverage.alias("coverage"))


def plan_duplicate_ids(plan: DataFrame) -> DataFrame:
    """Stories planned more than once in a phase, with their spellings and dates."""
    return (
        clean_plan(plan).where(F.col("story_id").isNotNull())
        .groupBy("phase", "story_id")
        .agg(
            F.count(F.lit(1)).alias("plan_rows"),
            F.count_distinct("plan_id").alias("spellings"),
            F.count_distinct("due_date").alias("due_dates"),
            F.min("due_date").alias("first_due"),
            F.max("due_date").alias("last_due"),
        )
        .where(F.col("plan_rows") > 1)
    )


def plan_slippage(plan: DataFrame, delivered: DataFrame) -> DataFrame:
    """Days each plan line's story finished after (or, negative, before) its planned date.

    ``delivered`` has one row per (phase, lake, story_id) of stories
    delivered whole; the all-lakes view (lake NULL) is used, so lakes do not
    matter.  One row per plan line whose story is delivered, repeats kept.
    """
    done = delivered.where(F.col("lake").isNull()).select("phase", "story_id", "delivered_day")
    lines = clean_plan(plan).where(F.col("story_id").isNotNull())
    return lines.join(done, ["phase", "story_id"], "inner").select(
        "phase", "plan_id", "story_id", "lake", "due_date", "delivered_day",
        F.datediff("delivered_day", "due_date").cast("bigint").alias("slip_days"),
    )


def overdue_stories(snapshot: DataFrame, plan: DataFrame, as_of: dt.datetime | None = None,
                    rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Planned stories past their latest planned date and not finished, with what holds them back.

    A story is finished once it has subtasks and none is open; a story that
    was never started is listed with zero counts.
    """
    today = F.lit((rules.default_as_of if as_of is None else as_of).date())
    due = (
        clean_plan(plan, rules).where(F.col("story_id").isNotNull())
        .groupBy("phase", "story_id").agg(F.max("due_date").alias("due_date"))
        .where(F.col("due_date") < today)
    )
    is_open = ~is_delivered("status", rules)
    work = (
        clean_snapshot(snapshot).select("phase", "status", "category", story_id_of_title("story_title").alias("story_id"))
        .where(F.col("story_id").isNotNull())
        .groupBy("phase", "story_id").agg(
            F.count(F.lit(1)).alias("subtasks"), F.count_if(is_open).alias("open_subtasks"),
            F.count_if(is_open & F.col("category").isin(*rules.critical_categories)).alias("open_critical"),
        )
    )
    rows = due.join(work, ["phase", "story_id"], "left").where(F.col("subtasks").isNull() | (F.col("open_subtasks") > 0))
    return rows.select(
        "phase", "story_id", "due_date", F.datediff(today, "due_date").cast("bigint").alias("days_overdue"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("subtasks", "open_subtasks", "open_critical")],
    )


def left_out_rows(snapshot: DataFrame, plan: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Rows that the reports cannot place, per phase and cause, beside the rows that were checked.

    A missing story tag, lake, size or date keeps a row out of some figure
    without an error; this audit makes those gaps visible.
    """
    every = F.lit(True)
    delivered = is_delivered("status", rules)
    critical = ~is_closed("status", rules) & F.coalesce(F.col("category").isin(*rules.critical_categories), F.lit(False))
    no_size = F.coalesce(size_points("story_title", rules), F.lit(0)) == 0
    snapshot_causes = {
        "no_story_id": (every, story_id_of_title("story_title").isNull()),
        "no_lake": (every, F.col("lake").isNull()),
        "no_size": (every, no_size),
        "undated_delivery": (delivered, parse_instant("updated_raw").isNull()),
        "undated_critical": (critical, parse_created("created_raw").isNull()),
    }
    plan_causes = {
        "plan_no_id": (every, F.col("story_id").isNull()),
        "plan_no_date": (every, F.col("due_date").isNull()),
        "plan_no_size": (every, F.col("points") == 0),
    }

    def count(rows: DataFrame, causes: dict[str, tuple[Column, Column]], others: dict) -> DataFrame:
        # Causes of the other table count zero, so that every phase shows all of them.
        counts = [c for name, (of, out) in causes.items()
                  for c in (F.count_if(of).alias(f"{name}_of"), F.count_if(of & out).alias(f"{name}_out"))]
        zero = F.lit(0).cast("bigint")
        lines = [F.struct(F.lit(n).alias("cause"), F.col(f"{n}_of").alias("checked"), F.col(f"{n}_out").alias("left_out"))
                 for n in causes]
        lines += [F.struct(F.lit(n).alias("cause"), zero.alias("checked"), zero.alias("left_out")) for n in others]
        return rows.groupBy("phase").agg(*counts).select("phase", F.inline(F.array(*lines)))

    both = count(clean_snapshot(snapshot), snapshot_causes, plan_causes).unionByName(
        count(clean_plan(plan, rules), plan_causes, snapshot_causes)
    )
    return both.groupBy("phase", "cause").agg(F.sum("checked").alias("checked"), F.sum("left_out").alias("left_out"))
