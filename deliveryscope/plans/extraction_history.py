"""What each day's extraction found and changed, from the exports alone.

The snapshot of a day is not rebuilt.  Each issue is followed through the days on
which it changed: a change of an epic or story reaches the subtasks below it by the
parent keys, and a subtask that stays as it is costs nothing, however many days pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.history import PREFERENCE
from ..operators.spans import changes, spans, under

_OWN = ["parent_key", "parent_summary", "summary", "status", "created", "updated"]


def fetch_days(issues: DataFrame) -> DataFrame:
    """The days on which anything was fetched, numbered ``k`` from 1."""
    # one row per day of the calendar, so a single window may order them
    order = Window.partitionBy(F.lit(0)).orderBy("day")
    days = issues.select(F.to_date("fetched_at").alias("day")).where(F.col("day").isNotNull()).distinct()
    return days.withColumn("k", F.row_number().over(order))


def daily_states(issues: DataFrame, days: DataFrame) -> DataFrame:
    """Each issue's newest state of every day on which it was fetched; ``days`` gives each ``day`` its number ``k``."""
    f = F.col("w.fields")
    rows = issues.withColumn("day", F.to_date("fetched_at"))
    newest = rows.groupBy("issue_key", "day").agg(F.max(F.struct(*PREFERENCE)).alias("w")).join(days, "day")
    return newest.select(
        "issue_key", "k", f["project"]["key"].alias("project_key"), f["issuetype"]["name"].alias("issue_type"),
        f["parent"]["key"].alias("parent_key"), f["parent"]["fields"]["summary"].alias("parent_summary"),
        f["summary"].alias("summary"), f["status"]["name"].alias("status"), f["created"].alias("created"), f["updated"].alias("updated"),
    )


def tree_spans(states: DataFrame, projects: DataFrame, own: list[str], last: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Epics, stories and subtasks of every extracted project, each with the days over which it stays as it is.

    A subtask has the columns ``own``, its ``phase`` and its ``epic_key``.
    """
    phases = projects.where(F.col("phase").isNotNull()).select("project_key", "phase")
    epics = spans(states, ["issue_type", "project_key"], last).where(F.col("issue_type") == "Epic").join(phases, "project_key")
    stories = under(spans(states, ["issue_type", "parent_key"], last).where(F.col("issue_type") == "Story"), epics, ["phase"])
    parents = stories.withColumnRenamed("parent_key", "epic_key")
    return epics, stories, under(spans(states, own, last), parents, ["phase", "epic_key"])


def _snapshot_changes(subtasks: DataFrame, last: Column) -> DataFrame:
    """Subtasks added, changed and removed per phase and day."""
    row = Window.partitionBy("phase", "issue_key").orderBy("since")
    value = F.struct("epic_key", *_OWN)
    kept = F.coalesce(F.lag("until").over(row) == F.col("since") - 1, F.lit(False))
    ends = ~F.coalesce(F.lead("since").over(row) == F.col("until") + 1, F.lit(False)) & (F.col("until") < last)
    seen = subtasks.select("phase", "since", "until", kept.alias("kept"), (kept & ~value.eqNullSafe(F.lag(value).over(row))).alias("changed"), ends.alias("ends"))
    events = F.array(
        F.struct(F.col("since").alias("k"), (~F.col("kept")).cast("long").alias("added"), F.lit(0).cast("long").alias("removed"), F.col("changed").cast("long").alias("changed")),
        F.struct((F.col("until") + 1).alias("k"), F.lit(0).cast("long").alias("added"), F.col("ends").cast("long").alias("removed"), F.lit(0).cast("long").alias("changed")),
    )
    return seen.select("phase", F.inline(events)).groupBy("phase", "k").agg(*[F.sum(c).alias(c) for c in ("added", "removed", "changed")])


def extraction_report(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Epics, stories and subtasks per phase and day, and what changed since the day before.

    Days are those on which anything was fetched.  Each shows the state of all
    issues fetched by its end, so late and repeated pages make no difference.
    """
    days = fetch_days(issues)
    states, last = daily_states(issues, days).checkpoint(), days.agg(F.max("k")).scalar()
    epics, stories, subtasks = tree_spans(states, projects, _OWN, last)
    subtasks = subtasks.checkpoint()
    phases = projects.where(F.col("phase").isNotNull()).select("phase").distinct()
    kinds = [changes(rows, ["phase"], {name: F.lit(1)}) for name, rows in (("epics", epics), ("stories", stories), ("subtasks", subtasks))]
    grid = phases.withColumn("k", F.explode(F.sequence(F.lit(1), last)))
    out = reduce(lambda left, right: left.join(right, ["phase", "k"], "left"), [*kinds, _snapshot_changes(subtasks, last)], grid)
    upto = Window.partitionBy("phase").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("bigint").alias(c) for c in ("epics", "stories", "subtasks")]
    moves = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed")]
    return out.select("phase", "k", *totals, *moves).join(days, "k").select("phase", "day", "epics", "stories", "subtasks", "added", "removed", "changed")
