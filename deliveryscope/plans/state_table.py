"""A persistent current-state table of tracker issues, merged run by run.

The state is kept in buckets of issue keys.  Each application of export runs
rewrites the buckets that hold their issues and leaves the others alone.  The
merge keeps, per issue, the row with the latest fetch (ties: larger export id,
then larger page), so:

- applying a run twice, or a resumed run that overlaps its stopped run,
  changes nothing;
- late pages never undo a newer state;
- a stop in the middle leaves the previous state intact, as the new state and
  the applied runs count from one moment on.  Simply applying the same runs
  again resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.issues import current_issues, latest_rows, merge_states
from ..sources.bucketed import BUCKETS, BucketedTables
from ..sources.tables import SCHEMAS


def applied_runs(exports: DataFrame) -> dict:
    """The export ids of some rows, as the note of the change that applies them."""
    return {"applied": sorted(r[0] for r in exports.select("export_id").distinct().collect() if r[0] is not None)}


def list_applied(tables: BucketedTables) -> DataFrame:
    """Export ids applied so far, with the version that first included them."""
    runs = tables.notes("applied").select(F.explode("applied").alias("export_id"), "version")
    return runs.groupBy("export_id").agg(F.min("version").alias("version"))


class IssueStateTable:
    """Current state per issue key, kept in Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        documents = latest_rows(spark.createDataFrame([], SCHEMAS["tracker_issues"])).schema
        self.tables = BucketedTables(spark, root, {"state": (documents, "issue_key")}, buckets)

    def current(self) -> DataFrame:
        """The current state: one row per issue key."""
        return current_issues(self.tables.read("state"))

    def applied(self) -> DataFrame:
        return list_applied(self.tables)

    def apply(self, exports: DataFrame) -> int:
        """Merge tracker-issue rows of one or more export runs; returns the new version."""
        buckets = self.tables.touched("state", exports)
        merged = merge_states(self.tables.read("state", buckets), latest_rows(exports))
        return self.tables.replace({"state": (merged, buckets)}, applied_runs(exports))
