"""A persistent history of tracker issues as dated versions, corrected as pages arrive.

A version covers consecutive observations with the same title, status, type and
parent.  When pages arrive, rows that are known already are left out.  A new row
between two versions joins one of them or becomes a version of its own.  A new row
within a version breaks it up into its observations.  Then neighbours that agree
are joined again.  So only the versions into which a late page falls are worked out
anew from their observations.

Whole documents are moved once, to the bucket that keeps them.  All else works with
their places in time and the four values that make a version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.history import PREFERENCE
from ..operators.views import join_on
from ..sources.bucketed import BUCKETS, BucketedTables
from ..sources.tables import SCHEMAS
from .state_table import applied_runs, list_applied

STATE = ["summary", "status", "issue_type", "parent_key"]
KEY = ["issue_key"]
# Places a row among the others of its issue, but for rows that differ in their documents alone.
MOMENT = [c for c in PREFERENCE if c != "fields"]


def _moment(place: str) -> Column:
    return F.struct(*[F.col(f"{place}.{c}") for c in MOMENT])


def _units(seen: DataFrame) -> DataFrame:
    """Each observation as a version of one row.

    Its place is its moment and, only if it shares that with other rows, its document.
    """
    f = F.col("fields")
    place = F.struct(*MOMENT, F.when(F.col("shared"), F.struct("fields")).alias("document"))
    return seen.select(
        "issue_key", place.alias("first"), place.alias("last"), f["summary"].alias("summary"), f["status"]["name"].alias("status"),
        f["issuetype"]["name"].alias("issue_type"), f["parent"]["key"].alias("parent_key"), F.lit(1).cast("bigint").alias("observations"),
    )


def _joined_up(units: DataFrame) -> DataFrame:
    """Versions from parts of versions, dealt into buckets: consecutive ones with the same state become one."""
    issue = Window.partitionBy("bucket", *KEY)
    in_time = issue.orderBy("first")
    state = F.struct(*STATE)
    rows = units.withColumn("starts", (~state.eqNullSafe(F.lag(state).over(in_time))).cast("bigint"))
    rows = rows.withColumn("version", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = rows.groupBy("bucket", *KEY, "version", *STATE).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("observations").alias("observations"),
    )
    return versions.withColumn("valid_to", F.lead("first.fetched_at").over(issue.orderBy("version")))


class IssueVersionTable:
    """Every issue's versions, kept in Parquet under ``root``, with the observations they stand for."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        # ``since`` is the change that brought a row, ``shared`` whether others of its issue have the same moment.
        exports = spark.createDataFrame([], SCHEMAS["tracker_issues"]).select(*KEY, *PREFERENCE)
        seen = exports.schema.add("since", "long").add("shared", "boolean")
        versions = _units(spark.createDataFrame([], seen)).schema.add("version", "long").add("valid_to", "timestamp")
        self.tables = BucketedTables(spark, root, {"seen": (seen, "issue_key"), "versions": (versions, "issue_key")}, buckets)

    def versions(self) -> DataFrame:
        """Dated versions of every issue: title, status, type and parent, and when they held."""
        return self.tables.read("versions").select(
            "issue_key", "version", *STATE, F.col("first.fetched_at").alias("valid_from"), "valid_to",
            F.col("valid_to").isNull().alias("is_current"), "observations",
        )

    def applied(self) -> DataFrame:
        return list_applied(self.tables)

    def _with_exports(self, seen: DataFrame, exports: DataFrame, change: int) -> DataFrame:
        """Distinct observations, dealt into buckets, after ``change`` has brought some export rows."""
        document = [*KEY, *PREFERENCE]
        rows = seen.select(*document, "since").unionByName(exports.select(*document, F.lit(change).cast("bigint").alias("since")))
        distinct = self.tables.dealt("seen", rows).groupBy("bucket", *document).agg(F.min("since").alias("since"))
        return distinct.withColumn("shared", F.count(F.lit(1)).over(Window.partitionBy("bucket", *KEY, *MOMENT)) > 1)

    def apply(self, exports: DataFrame) -> int:
        """Enter tracker-issue rows of one or more export runs; returns the new version of the tables."""
        tables, change = self.tables, self.tables.last()["number"] + 1
        buckets = tables.touched("versions", exports)
        versions = tables.read("versions", buckets)
        folder = tables.write("seen", self._with_exports(tables.read("seen", buckets), exports, change))
        seen = tables.written("seen", folder)
        fresh = seen.where(F.col("since") == change)
        if fresh.isEmpty():
            tables.discard("seen", folder)
            return tables.replace({}, applied_runs(exports))
        moments = fresh.select(*KEY, F.struct(*MOMENT).alias("at")).distinct()
        broken = join_on(versions, moments, KEY).where(F.col("at").between(_moment("first"), _moment("last"))).select(*KEY, "first", "last").distinct()
        whole = join_on(versions, broken, [*KEY, "first"], "left_anti").drop("version", "valid_to")
        # A version that ends with a row that was alone at its moment holds all earlier rows of that moment.
        at, last = F.struct(*MOMENT, F.struct("fields").alias("document")), F.col("last")
        within = (at >= F.col("first")) & ((at <= last) | (last["document"].isNull() & (F.struct(*MOMENT) == _moment("last"))))
        parts = join_on(seen.where(F.col("since") < change), broken, KEY).where(within).select(*seen.columns)
        units = whole.unionByName(_units(parts)).unionByName(_units(fresh))
        return tables.replace({"seen": (folder, buckets), "versions": (_joined_up(tables.dealt("versions", units)), buckets)}, applied_runs(exports))
