"""Snapshot and plan rows prepared for per-phase, per-lake reporting.

The dashboard offers an "all lakes" choice and one choice per workstream.
Instead of running a job per choice, every row is sent to each view it
belongs to with one ``explode`` (no shuffle): the all-lakes view, whose
``lake`` is NULL, and, when the row has a lake, that lake's view.  Every
aggregate then groups on ``(phase, lake, ...)`` and answers all choices in
one pass.  Rows grow at most twofold, inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, NA_COLUMNS, DeliveryRules
from ..functions import (
    is_closed,
    is_delivered,
    is_in_progress,
    na_to_null,
    normalize_story_id,
    parse_due,
    parse_instant,
    size_points,
    story_id_of_title,
    utc_day,
)

VIEW = ["phase", "lake"]


def clean_snapshot(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with 'N/A' and empty text as NULL in the four parent columns."""
    return snapshot.select(
        *[na_to_null(c).alias(c) if c in NA_COLUMNS else F.col(c) for c in snapshot.columns]
    )


def with_status_flags(df: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    return df.withColumns({
        "is_delivered": is_delivered("status", rules),
        "is_closed": is_closed("status", rules),
        "is_in_progress": is_in_progress("status", rules),
    })


def lake_views(df: DataFrame, lake: str = "lake", view: str = "lake") -> DataFrame:
    """Send each row to the all-lakes view and, if it has a lake, to that lake's view.

    The view's lake replaces column ``view``; pass a different ``view`` name
    to keep the row's own lake beside it.
    """
    none = F.lit(None).cast("string")
    targets = F.when(F.col(lake).isNull(), F.array(none)).otherwise(F.array(none, F.col(lake)))
    return df.withColumn(view, F.explode(targets))


def snapshot_lakes(snapshot: DataFrame) -> DataFrame:
    """Distinct (phase, lake) of the snapshot: the lake views that exist."""
    return snapshot.where(F.col("lake").isNotNull()).select("phase", "lake").distinct()


def clean_plan(plan: DataFrame, rules: DeliveryRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Plan lines with their normalised story id, planned finish date and points, and the columns ``keep``."""
    return plan.select(
        *keep,
        "phase", "plan_id",
        normalize_story_id("plan_id").alias("story_id"),
        "title", "lake",
        parse_due("due_raw").alias("due_date"),
        size_points("title", rules).alias("points"),
    )


def plan_views(plan: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Cleaned plan rows sent to the all-lakes view and to their lake's view.

    A plan row joins a lake view only when the snapshot has that exact lake
    in the phase; the set of lakes is small and a semi join keeps Spark free
    to broadcast it once measured.
    """
    exploded = lake_views(plan, lake="lake", view="lake")
    known = snapshot_lakes(snapshot).withColumn("_known", F.lit(True))
    # All-lakes rows (NULL lake) never match and are kept; lake rows need a snapshot lake.
    return exploded.join(known, on=VIEW, how="left").where(
        F.col("lake").isNull() | F.col("_known")
    ).drop("_known")


def view_keys(snapshot: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Every view: (phase, NULL) for each phase, and (phase, lake) for each snapshot lake."""
    phases = snapshot.select("phase")
    if plan is not None:
        phases = phases.unionByName(plan.select("phase"))
    all_lakes = phases.distinct().withColumn("lake", F.lit(None).cast("string"))
    return all_lakes.unionByName(snapshot_lakes(snapshot))


def story_rows(snapshot: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Snapshot rows with their story id, delivered flag and update instant."""
    return snapshot.select(
        "phase", "lake", "issue_key", "story_title", "status",
        story_id_of_title("story_title").alias("story_id"),
        is_delivered("status", rules).alias("is_delivered"),
        parse_instant("updated_raw").alias("updated_at"),
    ).withColumn("updated_day", utc_day("updated_at"))


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (the all-lakes view has a NULL lake).

    The right side's keys are renamed first, so tables derived from the same
    inputs can be joined without ambiguity; the result keeps the left keys
    and the right side's other columns.
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = part if cond is None else cond & part
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])
