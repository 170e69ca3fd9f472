"""Issue exports: flattening, current state, hierarchy, history and audits.

The tracker is exported page by page, again and again: an issue recurs in
later exports with a newer status, runs are stopped and resumed, some pages
are written twice and some land days late.  The current state of an issue
is its row with the latest fetch time (ties: larger export id, then larger
page number).  It is taken with one ``max`` over a struct whose leading
fields are those keys: the aggregate is commutative, associative and
idempotent, so replays, resumed runs, late pages and any grouping of the
exports give the same answer, and it is combined map-side before the
shuffle, so a hot issue never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from ..functions import classify_title, is_closed, is_delivered, parse_created, parse_instant, strip_ws
from .ordered import place, prefix_aggregate, prefix_aggregate_placed, previous_values_placed

CURRENT_COLUMNS = [
    "issue_key", "issue_id", "project_key", "issue_type", "summary", "status", "created_at", "updated_at",
    "parent_key", "resolved_at", "priority", "export_id", "fetched_at",
]


def flatten_issue_records(issues: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed flat row per exported issue document, repeats kept."""
    f = F.col("fields")
    return issues.select(
        *keep,
        "issue_key", "issue_id", "export_id", "page_no", "fetched_at", "ingested_at",
        f["summary"].alias("summary"),
        f["status"]["name"].alias("status"),
        f["project"]["key"].alias("project_key"),
        f["issuetype"]["name"].alias("issue_type"),
        f["parent"]["key"].alias("parent_key"),
        f["parent"]["fields"]["summary"].alias("parent_summary"),
        f["priority"]["name"].alias("priority"),
        parse_instant(f["created"]).alias("created_at"),
        parse_instant(f["updated"]).alias("updated_at"),
        parse_instant(f["resolutiondate"]).alias("resolved_at"),
        parse_created(f["created"]).alias("created_local"),
    )


def latest_rows(issues: DataFrame) -> DataFrame:
    """The raw row holding each issue's current state."""
    winner = F.max(F.struct("fetched_at", "export_id", "page_no", "issue_id", "ingested_at", "fields"))
    return issues.groupBy("issue_key").agg(winner.alias("w")).select("issue_key", "w.*")


def current_issues(issues: DataFrame) -> DataFrame:
    """Current state per issue key: merged exports, typed and flattened."""
    flat = flatten_issue_records(latest_rows(issues))
    return flat.select(*CURRENT_COLUMNS)


def merge_states(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two tables of newest documents; the newer document of each issue wins.

    Both have the columns of ``latest_rows``, which hold everything that
    decides between documents.  So the result does not depend on the order in
    which updates are merged, and merging the same update twice changes nothing.
    """
    return latest_rows(state.unionByName(updates))


def issue_hierarchy(current: DataFrame) -> DataFrame:
    """Level of every current issue in the epic / story / subtask tree."""
    cur = current.select("issue_key", "project_key", "issue_type", "parent_key")
    epics = cur.where(F.col("issue_type") == "Epic").select(
        F.col("issue_key").alias("e_key"), F.col("project_key").alias("e_project")
    )
    stories = cur.where(F.col("issue_type") == "Story")
    stories = stories.join(
        epics, (stories["parent_key"] == epics["e_key"]) & (stories["project_key"] == epics["e_project"]), "inner"
    ).select(F.col("issue_key").alias("s_key"), F.col("parent_key").alias("s_epic"))
    own = stories.select(F.col("s_key").alias("own_key"), F.col("s_epic").alias("own_epic"))
    out = cur.join(own, cur["issue_key"] == own["own_key"], "left")
    out = out.join(stories, out["parent_key"] == stories["s_key"], "left")
    level = (
        F.when(F.col("issue_type") == "Epic", "epic")
        .when(F.col("own_key").isNotNull(), "story")
        .when(F.col("s_key").isNotNull(), "subtask")
        .otherwise("other")
    )
    return out.select(
        "issue_key", "project_key", "issue_type", level.alias("level"),
        F.when(F.col("issue_type") == "Epic", F.lit(None).cast("string"))
        .when(F.col("own_key").isNotNull(), F.col("issue_key"))
        .when(F.col("s_key").isNotNull(), F.col("parent_key")).alias("story_key"),
        F.when(F.col("issue_type") == "Epic", F.col("issue_key"))
        .when(F.col("own_key").isNotNull(), F.col("own_epic"))
        .when(F.col("s_key").isNotNull(), F.col("s_epic")).alias("epic_key"),
    )


def hierarchy_counts(hierarchy: DataFrame, projects: DataFrame) -> DataFrame:
    """Issues per tree level for every project, and the share placed in the tree."""
    per = hierarchy.groupBy("project_key").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(F.col("level") == "epic").alias("epics"),
        F.count_if(F.col("level") == "story").alias("stories"),
        F.count_if(F.col("level") == "subtask").alias("subtasks"),
        F.count_if(F.col("level") == "other").alias("other"),
    )
    out = projects.select("project_key").join(per, "project_key", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("issues", "epics", "stories", "subtasks", "other")}
    in_tree = z["epics"] + z["stories"] + z["subtasks"]
    pct = F.when(z["issues"] > 0, F.floor(100 * in_tree / z["issues"])).otherwise(F.lit(0)).cast("bigint")
    return out.select("project_key", *[v.alias(k) for k, v in z.items()], pct.alias("pct_in_tree"))


def status_transitions(issues: DataFrame) -> DataFrame:
    """Every observed change of status per issue, in fetch order.

    Repeated rows are collapsed first, so an issue's history holds one row
    per fetch.  The previous row and the numbering come from a globally
    sorted pass (``ordered``), so even an issue fetched a very large number
    of times is spread over many tasks.
    """
    hist = issues.select(
        "issue_key", "fetched_at", "export_id", "page_no", F.col("fields.status.name").alias("status")
    ).where(F.col("status").isNotNull()).distinct()
    order = [F.col("fetched_at").asc(), F.col("export_id").asc(), F.col("page_no").asc(), F.col("status").asc()]
    # One global placement serves both scans: the previous row, then a
    # running count of changes that numbers them.
    placed = place(hist, ["issue_key"], order)
    hist = previous_values_placed(placed, ["issue_key"], ["status", "fetched_at"])
    change = F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status"))
    hist = prefix_aggregate_placed(hist, ["issue_key"], change.cast("bigint"), "sum", "seq")
    numbered = hist.where(change)
    return numbered.select(
        "issue_key", F.col("seq").cast("bigint").alias("seq"), F.col("prev_status").alias("from_status"),
        F.col("status").alias("to_status"), F.col("prev_fetched_at").alias("seen_from"),
        F.col("fetched_at").alias("seen_to"),
    )


def cycle_time(issues: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Creation to first observed delivery, for every issue ever delivered."""
    f = F.col("fields")
    delivered = issues.where(is_delivered(f["status"]["name"], rules))
    first = F.min(F.struct(
        "fetched_at", "export_id", "page_no",
        f["issuetype"]["name"].alias("issue_type"), f["created"].alias("created"), f["updated"].alias("updated"),
    ))
    rows = delivered.groupBy("issue_key").agg(first.alias("r")).select(
        "issue_key", F.col("r.issue_type").alias("issue_type"),
        parse_instant(F.col("r.created")).alias("created_at"),
        parse_instant(F.col("r.updated")).alias("delivered_at"),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("delivered_at"))
    return rows.withColumn("cycle_days", F.floor(micros / F.lit(86_400_000_000)).cast("bigint"))


def late_row_audit(issues: DataFrame) -> DataFrame:
    """Per export run: rows that landed after a newer copy of the same issue had landed."""
    rows = issues.select("issue_key", "export_id", "fetched_at", "ingested_at")
    # Earliest landing among the copies fetched later: a running minimum over
    # one row per fetch time, taken newest first, excluding the fetch itself.
    per_fetch = rows.groupBy("issue_key", "fetched_at").agg(F.min("ingested_at").alias("landed"))
    newer = prefix_aggregate(
        per_fetch, ["issue_key"], [F.col("fetched_at").desc()], "landed", "min", "newer_landed", include_current=False
    ).drop("landed")
    rows = rows.join(newer, ["issue_key", "fetched_at"], "left")
    late = F.coalesce(F.col("newer_landed") < F.col("ingested_at"), F.lit(False))
    delay = (F.unix_micros("ingested_at") - F.unix_micros("fetched_at")) / F.lit(3_600_000_000.0)
    return rows.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"), F.max(delay).alias("max_delay_hours")
    )


def export_run_audit(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """What each extraction run delivered, its repeats, resumption and stray rows."""
    per = issues.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("issue_key").alias("distinct_issues"),
        F.count_distinct("page_no").alias("pages_seen"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    whole = issues.distinct().groupBy("export_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    by_project = issues.groupBy("export_id", F.col("fields.project.key").alias("row_project")).agg(
        F.count(F.lit(1)).alias("k")
    )
    stray = by_project.join(runs.select("export_id", "project_key"), "export_id", "inner").groupBy("export_id").agg(
        F.sum(F.when(~F.col("row_project").eqNullSafe(F.col("project_key")), F.col("k")).otherwise(0)).alias("wrong_project")
    )
    resumed = runs.where(F.col("resumed_from").isNotNull()).groupBy(F.col("resumed_from").alias("export_id")).agg(
        F.min("export_id").alias("resumed_by")
    )
    out = runs.select("export_id", "project_key", "outcome")
    for part in (per, whole, stray, resumed):
        out = out.join(part, "export_id", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "export_id", "project_key", "outcome", z("rows").alias("rows"), z("distinct_issues").alias("distinct_issues"),
        (z("rows") - z("distinct_rows")).alias("repeated_rows"), z("pages_seen").alias("pages_seen"),
        "first_fetched_at", "last_fetched_at", "resumed_by", z("wrong_project").alias("wrong_project"),
    )


def approx_daily_active_issues(issues: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximately distinct issues fetched per project and UTC day.

    HyperLogLog++ sketches are merged map-side, so the cost is one small
    sketch per group whatever the number of rows.
    """
    per = issues.groupBy(F.col("fields.project.key").alias("project_key"), F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("issue_key", rsd).alias("approx")
    )
    return per.select("project_key", "day", "rows", F.least("approx", "rows").cast("bigint").alias("active_issues"))


def snapshot_drift(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Snapshot subtasks compared with the tracker's current state."""
    snap = snapshot.select(
        "phase", "issue_key", F.lower(strip_ws("status")).alias("status_norm"),
        F.when(F.col("story_key").isin("N/A", ""), None).otherwise(F.col("story_key")).alias("story_key"),
    ).groupBy("phase", "issue_key", "status_norm", "story_key").agg(F.count(F.lit(1)).alias("k"))
    cur = current.select(
        F.col("issue_key").alias("c_key"), F.col("status").alias("tracker_status"), "parent_key"
    )
    joined = snap.join(cur, snap["issue_key"] == cur["c_key"], "left")
    tracker_norm = F.lower(strip_ws("tracker_status"))
    agg = joined.groupBy("phase", "issue_key").agg(
        F.sum("k").alias("snapshot_rows"),
        F.max(F.col("c_key").isNotNull()).alias("in_tracker"),
        F.first("tracker_status", ignorenulls=True).alias("tracker_status"),
        F.count("status_norm").alias("statuses"),
        F.bool_and(F.when(F.col("status_norm").isNull(), True)
                   .otherwise(F.coalesce(F.col("status_norm") == tracker_norm, F.lit(False)))).alias("all_status"),
        F.bool_and(F.coalesce(F.col("story_key") == F.col("parent_key"), F.lit(False))).alias("all_parent"),
    )
    return agg.select(
        "phase", "issue_key", F.col("snapshot_rows").cast("bigint").alias("snapshot_rows"), "in_tracker",
        "tracker_status",
        F.when(~F.col("in_tracker") | (F.col("statuses") == 0), None).otherwise(F.col("all_status")).alias("status_agrees"),
        F.when(~F.col("in_tracker"), None).otherwise(F.col("all_parent")).alias("parent_agrees"),
    )


def stale_alerts(current: DataFrame, now: F.Column, rules: DeliveryRules = DEFAULT_RULES,
                 created_text: str = "created_local") -> DataFrame:
    """Open critical subtasks of the current state older than the stale threshold at ``now``."""
    cat = classify_title("summary", rules)
    rows = current.where(
        ~F.col("issue_type").isin("Epic", "Story") & ~is_closed("status", rules)
    ).withColumn("category", cat).where(F.col("category").isin(*rules.critical_categories))
    rows = rows.where(F.col(created_text).isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col(created_text), now.cast("timestamp_ntz"))
    rows = rows.withColumn("days_open", F.floor(micros / F.lit(86_400_000_000)).cast("bigint"))
    return rows.where(F.col("days_open") > rules.stale_after_days).select(
        "issue_key", "project_key", "category", "status", "days_open"
    )
