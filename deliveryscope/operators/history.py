"""An issue's past, rebuilt from repeated exports: versions, waiting times, daily flow.

Every export shows an issue as it stood when it was fetched.  Rows are put
in the order by which the current state is chosen (fetch time first), so
the newest version always agrees with the current state, and late, repeated
or resumed exports lead to the same history.

An issue fetched a very large number of times is spread over many tasks by
the globally sorted scans of ``ordered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import interpolated_quantiles, place, prefix_aggregate_placed, previous_values_placed
from .views import join_on

# Oldest to newest; the last row of an issue is its current state.
PREFERENCE = ["fetched_at", "export_id", "page_no", "issue_id", "ingested_at", "fields"]


def _stretches(rows: DataFrame, same: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """Longest runs of an issue's consecutive rows that agree on the columns ``same``.

    One row per run, numbered per issue from 1 in ``run``, with ``same`` and
    ``carry`` as in its first row, ``began``, the start of the next run in
    ``ended`` (NULL for the last) and the number of rows in ``observations``.
    """
    rows = rows.distinct().withColumn("_seen", F.lit(True))
    placed = place(rows, ["issue_key"], [F.col(c).asc() for c in PREFERENCE]).drop("fields")
    rows = previous_values_placed(placed, ["issue_key"], ["_seen", *same])
    differs = F.col("prev__seen").isNull()
    for c in same:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    rows = rows.withColumn("_starts", differs)
    rows = prefix_aggregate_placed(rows, ["issue_key"], F.col("_starts").cast("bigint"), "sum", "run")
    first = F.max(F.when(F.col("_starts"), F.struct("fetched_at", *same, *carry)))
    runs = rows.groupBy("issue_key", "run").agg(first.alias("f"), F.count(F.lit(1)).alias("observations"))
    later = runs.select("issue_key", (F.col("run") - 1).alias("run"), F.col("f.fetched_at").alias("ended"))
    return runs.join(later, ["issue_key", "run"], "left").select(
        "issue_key", "run", *[F.col("f")[c].alias(c) for c in (*same, *carry)],
        F.col("f.fetched_at").alias("began"), "ended", "observations",
    )


def _documents(issues: DataFrame) -> DataFrame:
    f = F.col("fields")
    return issues.select(
        "issue_key", *PREFERENCE, f["summary"].alias("summary"), f["status"]["name"].alias("status"),
        f["issuetype"]["name"].alias("issue_type"), f["parent"]["key"].alias("parent_key"),
        f["project"]["key"].alias("project_key"),
    )


def issue_versions(issues: DataFrame) -> DataFrame:
    """Dated versions of every issue: title, status, type and parent, and when they held."""
    runs = _stretches(_documents(issues), ["summary", "status", "issue_type", "parent_key"])
    return runs.select(
        "issue_key", F.col("run").alias("version"), "summary", "status", "issue_type", "parent_key",
        F.col("began").alias("valid_from"), F.col("ended").alias("valid_to"),
        F.col("ended").isNull().alias("is_current"), "observations",
    )


def time_in_status(issues: DataFrame) -> DataFrame:
    """How long issues stay in each status, per project and issue type.

    Stays that have ended give the median and 90th percentile in days;
    those still running are counted as waiting.
    """
    seen = _documents(issues).where(F.col("status").isNotNull())
    stays = _stretches(seen, ["status"], carry=("project_key", "issue_type"))
    group = ["project_key", "issue_type", "status"]
    days = (F.unix_micros("ended") - F.unix_micros("began")) / F.lit(86_400_000_000.0)
    counts = stays.groupBy(*group).agg(
        F.count("ended").alias("ended"), F.count_if(F.col("ended").isNull()).alias("waiting")
    )
    lengths = stays.where(F.col("ended").isNotNull()).select(*group, days.alias("days"))
    spread = interpolated_quantiles(lengths, group, "days", {"median_days": 0.5, "p90_days": 0.9})
    return join_on(counts, spread, group, "left").select(*group, "ended", "waiting", "median_days", "p90_days")


def cumulative_flow(issues: DataFrame) -> DataFrame:
    """Issues in each status at the end of every UTC day, per project and issue type.

    An issue's last row of a day is its state until the next day on which it
    was fetched.  Each change of state becomes one entry and one exit; these
    are summed per day, and only the sums are carried over the days between.
    So the work grows with the exports, not with exports times days.
    """
    f = F.col("fields")
    state = ["project_key", "issue_type", "status"]
    rows = issues.withColumn("day", F.to_date("fetched_at"))
    last_day = rows.agg(F.max("day")).scalar()
    per_day = rows.groupBy("issue_key", "day").agg(F.max(F.struct(*PREFERENCE)).alias("w")).select(
        "issue_key", "day", F.col("w.fields").alias("fields")
    ).select(
        "issue_key", "day", f["project"]["key"].alias("project_key"), f["issuetype"]["name"].alias("issue_type"),
        f["status"]["name"].alias("status"),
    )
    # At most one row per issue and day, so a window over an issue stays small.
    until = F.lead("day").over(Window.partitionBy("issue_key").orderBy("day"))

    def change(day: Column, by: int) -> Column:
        return F.struct(day.alias("day"), F.lit(by).cast("bigint").alias("by"))

    changes = per_day.withColumn("until", until).select(
        *state, F.inline(F.array(change(F.col("day"), 1), change(F.col("until"), -1)))
    ).where(F.col("day").isNotNull())
    changes = changes.groupBy(*state, "day").agg(F.sum("by").alias("by"))
    ordered = Window.partitionBy(*state).orderBy("day")
    levels = changes.select(
        *state, "day", F.lead("day").over(ordered).alias("until"),
        F.sum("by").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("issues"),
    ).where(F.col("issues") > 0)
    final = F.coalesce(F.date_sub("until", 1), last_day)
    return levels.select(
        "project_key", "issue_type", F.explode(F.sequence("day", final)).alias("day"), "status", "issues"
    )
