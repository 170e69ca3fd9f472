"""Extraction: from exported tracker pages to the 11-column subtask snapshot.

The tracker is walked as a table, not request by request: the current
state of every issue is taken first, then epics of each extracted project,
stories under those epics and the children of those stories are found
with three equi-joins on parent keys.  The subtasks' parent can be a
catch-all story holding a large share of all rows; that join has one row
per story on its other side, so adaptive execution splits the skewed
partition instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from ..functions import classify_title, tag_lake
from ..operators.issues import flatten_issue_records, latest_rows
from ..sources.snapshot_csv import write_subtask_csv
from ..sources.tables import ISSUE_FIELDS

SNAPSHOT_OUTPUT = [
    "phase", "epic_key", "story_key", "story_title", "lake", "issue_key", "title", "status",
    "created_raw", "updated_raw", "subtask_count", "category",
]


def current_documents(issues: DataFrame) -> DataFrame:
    """Current state per issue as the tracker returned it, flattened but with raw texts."""
    cur = latest_rows(issues)
    return flatten_issue_records(cur.withColumns({
        "created_raw": F.col("fields.created"), "updated_raw": F.col("fields.updated"),
    }), keep=("created_raw", "updated_raw"))


def extract_tree(current: DataFrame, projects: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Subtask rows of every extracted project, one per (phase, subtask).

    ``current`` has one row per issue with ``issue_key, project_key,
    issue_type, summary, status, parent_key, parent_summary, created_raw,
    updated_raw``.
    """
    phases = projects.where(F.col("phase").isNotNull()).select(F.col("project_key").alias("_p_project"), "phase")
    epics = current.where(F.col("issue_type") == "Epic").join(
        phases, F.col("project_key") == F.col("_p_project"), "inner"
    ).select(F.col("issue_key").alias("epic_key"), "phase")
    stories = current.where(F.col("issue_type") == "Story").select(
        F.col("issue_key").alias("story_key"), F.col("parent_key").alias("epic_key")
    ).join(epics, "epic_key")
    subs = current.select("issue_key", "parent_key", "parent_summary", "summary", "status", "created_raw", "updated_raw")
    return subs.join(stories, F.col("parent_key") == F.col("story_key")).select(
        "phase", "epic_key", "story_key",
        F.col("parent_summary").alias("story_title"),
        tag_lake("parent_summary").alias("lake"),
        "issue_key",
        F.col("summary").alias("title"),
        "status", "created_raw", "updated_raw",
        F.lit(0).cast("int").alias("subtask_count"),
        classify_title("summary", rules).alias("category"),
    )


def extract_subtask_snapshot(issues: DataFrame, projects: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """The snapshot the extractor writes for every project with a phase."""
    return extract_tree(current_documents(issues), projects, rules=rules).select(*SNAPSHOT_OUTPUT)


def extraction_counts(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Epics, stories and subtasks found per extracted project, as reported after a run."""
    cur = current_documents(issues)
    phases = projects.where(F.col("phase").isNotNull()).select("project_key", "phase")
    epics = cur.where(F.col("issue_type") == "Epic").join(phases, "project_key").select(
        F.col("issue_key").alias("epic_key"), F.col("project_key").alias("epic_project")
    )
    stories = cur.where(F.col("issue_type") == "Story").join(
        epics, F.col("parent_key") == F.col("epic_key")
    ).select(F.col("issue_key").alias("story_key"), "epic_project")
    subtasks = cur.join(stories, F.col("parent_key") == F.col("story_key")).select("epic_project")

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("epic_project").agg(F.count(F.lit(1)).alias(name))

    out = phases.select(F.col("project_key").alias("epic_project"), "phase")
    for df, name in ((epics, "epics"), (stories, "stories"), (subtasks, "subtasks")):
        out = out.join(count(df, name), "epic_project", "left")
    return out.select(
        F.col("epic_project").alias("project_key"), "phase",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("epics", "stories", "subtasks")],
    )


def read_issue_pages(spark: SparkSession, path: str) -> DataFrame:
    """Exported search pages (JSON ``{total, issues: [...]}``), one row per issue document.

    The page schema is declared; a page with no issues adds no rows, and a
    document without a key, project or type fails the job.
    """
    page = (
        "total BIGINT, issues ARRAY<STRUCT<key: STRING, fields: "
        + ISSUE_FIELDS.simpleString().replace("struct<", "STRUCT<", 1)
        + ">>"
    )
    docs = spark.read.schema(page).option("mode", "FAILFAST").json(path, multiLine=True).select(
        F.col("_metadata.file_path").alias("page_file"), F.inline("issues")
    )
    required = F.col("key").isNotNull() & F.col("fields.project.key").isNotNull() & F.col("fields.issuetype.name").isNotNull()
    checked = docs.where(
        F.when(required, F.lit(True)).otherwise(F.raise_error(F.lit("issue document without key, project or type")))
    )
    return checked.withColumnRenamed("key", "issue_key")


def run_extraction(issues: DataFrame, projects: DataFrame, out_dir: str,
                   rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Write the snapshot CSV of every phase under ``out_dir`` and return the per-project counts."""
    snapshot = extract_subtask_snapshot(issues, projects, rules)
    write_subtask_csv(snapshot, out_dir)
    return extraction_counts(issues, projects)
