"""Loading snapshot and plan CSV files and exported search pages into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from ..operators.issues import flatten_issue_records
from ..operators.views import clean_plan
from ..sources import snapshot_csv
from ..sources.issue_pages import page_documents, read_search_pages
from ..sources.plan_csv import read_plan_files
from ..sources.versions import replace_table


def run_load_snapshot_files(spark: SparkSession, paths: str | list[str], table_path: str,
                            quarantine_path: str) -> int:
    """Load snapshot files into ``table_path``; rejected lines go to ``quarantine_path`` with a reason.

    A missing or unreadable file fails the job before anything is written.
    Headers are checked per file.  Rows already in the table are not added
    again, so a rerun of the same files adds nothing.  A file written anew
    since the last load counts as a new file, even under its old name, and its
    rows are added beside those of its earlier version.  Returns the number of
    rows added.
    """
    lines = snapshot_csv.read_snapshot_lines(spark, paths)
    loaded = snapshot_csv.load_subtask_files(lines)
    quarantine = snapshot_csv.quarantine_loaded(lines)
    return snapshot_csv.append_snapshot(loaded, table_path, quarantine, quarantine_path)


def run_load_plan_files(spark: SparkSession, files: dict[str, str], table_path: str,
                        rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Read each phase's plan CSV file and store one typed plan table, replacing the earlier one.

    ``files`` maps phases to paths.  A missing file or column, or a line that
    is no proper CSV, fails the job before the table is replaced.
    """
    typed = clean_plan(read_plan_files(spark, files), rules, keep=("due_raw",)).select(
        "phase", "plan_id", "story_id", "title", "lake", "due_raw", "due_date", "points"
    )
    return replace_table(typed, table_path)


def run_load_issue_pages(spark: SparkSession, path: str, table_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Store the issues of exported search pages as typed rows; returns the table and what the pages state.

    The counts are taken while the pages are loaded: ``pages``, the issues that
    they ``stated`` and those ``found``, and the pages that are ``different``.
    Which ones these are, :func:`~deliveryscope.sources.issue_pages.page_totals` shows.  An unreadable page fails
    the job before the table is replaced.
    """
    counts = Observation()
    found = F.coalesce(F.size("issues"), F.lit(0))
    pages = read_search_pages(spark, path).observe(
        counts, F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("total"), F.lit(0)).alias("stated"),
        F.coalesce(F.sum(found), F.lit(0)).alias("found"), F.count_if(~F.col("total").eqNullSafe(found)).alias("different"),
    )
    return replace_table(load_issue_pages(pages), table_path), counts.get


def load_issue_pages(pages: DataFrame) -> DataFrame:
    """One typed row per issue document of exported search pages, repeats kept."""
    times = {c: F.lit(None).cast("timestamp") for c in ("fetched_at", "ingested_at")}
    return flatten_issue_records(page_documents(pages).withColumns(times)).select(
        "export_id", "page_no", "issue_id", "issue_key", "summary", "status", "project_key", "issue_type",
        "parent_key", "parent_summary", "priority", "created_at", "updated_at", "resolved_at",
    )
