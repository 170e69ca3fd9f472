"""Streaming upkeep of the current state of every issue as export pages land.

Export pages are read with Structured Streaming.  The current state per
issue is a streaming aggregation, ``max`` over a struct led by (fetch time,
export id, page number), kept in Spark's fault-tolerant state store.  The
aggregate is idempotent and order-free, so a page delivered twice has no
effect, and a late page can never replace a newer state however late it
lands.  No watermark is set: an issue can always receive another row, so
no row is ever dropped for lateness.

Each micro-batch emits the states it touched (update mode), and a
``foreachBatch`` sink merges them into a table kept in buckets of issue keys.
So a batch reads and rewrites the buckets of its own issues, however long the
stream has been running.

Daily delivery counts are kept beside it: a touched issue counts +1 for its new
state and -1 for the one before.  Both tables change at one moment, together with
the number of the batch.  A batch that is replayed after a restart finds its
number there and changes nothing; with the stream's checkpoint this gives
exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_RULES, DeliveryRules
from ..functions import is_delivered, parse_instant
from ..operators.issues import CURRENT_COLUMNS, flatten_issue_records, latest_rows, merge_states, stale_alerts
from ..session import checkpoint_root
from ..sources.bucketed import BUCKETS, BucketedTables
from ..sources.fs import is_file
from ..sources.tables import SCHEMAS

_DAYS = "project_key string, day date, delivered bigint"


def _delivery_marks(raw_state: DataFrame, sign: int, rules: DeliveryRules) -> DataFrame:
    """(project, UTC day, sign) for each delivered state with a readable update time."""
    f = F.col("fields")
    updated = parse_instant(f["updated"])
    rows = raw_state.select(
        f["project"]["key"].alias("project_key"),
        F.to_date(updated).alias("day"),
        is_delivered(f["status"]["name"], rules).alias("delivered"),
    )
    return rows.where(F.col("delivered") & F.col("day").isNotNull()).select(
        "project_key", "day", F.lit(sign).cast("bigint").alias("delivered")
    )


def export_pages(spark: SparkSession, folder: str, file_pattern: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Export pages as a stream of tracker-issue rows from the files landing in ``folder``, or from a single file.

    ``file_pattern`` (a glob on file names) picks the export files when the
    folder holds other files too.
    """
    if is_file(spark, folder):  # a stream reads folders only
        folder, _, file_pattern = folder.rpartition("/")
    reader = spark.readStream.schema(SCHEMAS["tracker_issues"])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


class IssueStateStream:
    """Current issue state, daily deliveries and stale alerts, kept up to date from a stream.

    All outputs live under ``root``, which must be a folder every executor
    can reach; the stream's checkpoint is kept there too, so a restarted
    stream resumes where it stopped.
    """

    def __init__(self, spark: SparkSession, root: str, rules: DeliveryRules = DEFAULT_RULES, buckets: int = BUCKETS):
        self.spark = spark
        self.rules = rules
        documents = latest_rows(spark.createDataFrame([], SCHEMAS["tracker_issues"])).schema
        self.tables = BucketedTables(spark, root, {
            "state": (documents, "issue_key"), "deliveries": (spark.createDataFrame([], _DAYS).schema, "project_key"),
        }, buckets)
        self.checkpoint = f"{self.tables.root}/_checkpoint"

    # ------------------------------------------------------------ writing

    def source(self, folder: str, file_pattern: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
        return export_pages(self.spark, folder, file_pattern, files_per_trigger)

    def start(self, rows: DataFrame, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the upkeep over a streaming DataFrame of tracker-issue rows."""
        checkpoint_root(self.spark)
        writer = (
            latest_rows(rows).writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._apply)
        )
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def _apply(self, touched: DataFrame, batch_id: int) -> None:
        if batch_id <= self.tables.last()["note"].get("batch", -1):
            return  # applied before a restart
        touched = touched.checkpoint()
        buckets = self.tables.touched("state", touched)
        before = self.tables.read("state", buckets)
        after = merge_states(before, touched)
        prior = before.join(touched.select("issue_key"), "issue_key", "left_semi")
        current = after.join(touched.select("issue_key"), "issue_key", "left_semi")
        marks = _delivery_marks(current, 1, self.rules).unionByName(_delivery_marks(prior, -1, self.rules))
        marks = marks.groupBy("project_key", "day").agg(F.sum("delivered").alias("delivered")).where("delivered != 0").checkpoint()
        projects = self.tables.touched("deliveries", marks)
        days = self.tables.read("deliveries", projects).unionByName(marks)
        days = days.groupBy("project_key", "day").agg(F.sum("delivered").alias("delivered")).where("delivered != 0")
        self.tables.replace({"state": (after, buckets), "deliveries": (days, projects)}, {"batch": batch_id})

    # ------------------------------------------------------------ reading

    def current_raw(self) -> DataFrame:
        """The newest document of every issue, as the tracker returned it."""
        return self.tables.read("state")

    def current(self) -> DataFrame:
        """One row per issue key: its current state, typed."""
        return flatten_issue_records(self.current_raw()).select(*CURRENT_COLUMNS)

    def daily_deliveries(self) -> DataFrame:
        """Current issues delivered per project and UTC day of their last update."""
        return self.tables.read("deliveries")

    def stale_alerts(self) -> DataFrame:
        """Open critical subtasks older than the threshold at the newest fetch time seen."""
        flat = flatten_issue_records(self.current_raw())
        now = flat.agg(F.max("fetched_at")).scalar()
        return stale_alerts(flat, now, self.rules)
