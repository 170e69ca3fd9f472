"""Streaming upkeep of the subtask snapshot as export pages land.

The snapshot is not extracted anew.  Each batch of pages is merged into the stored
current states, and only the subtasks that it can have changed are placed again:

- issues with a newer state;
- subtasks below an epic or story that changed its type, project or parent.  They are
  found by going down the parent keys, which are stored as a table of their own.

A page may land before those of its parents: the subtask then waits among the
current states, and the arrival of its story or epic brings it into the snapshot.

States, parent keys and snapshot are kept in buckets and change at one moment,
together with the number of the batch.  So a batch reads and rewrites the buckets of
its own issues, and one that is replayed after a restart changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_RULES, DeliveryRules
from ..operators.issues import latest_rows, merge_states
from ..plans.extraction import extract_subtask_snapshot
from ..session import checkpoint_root
from ..sources.bucketed import BUCKETS, BucketedTables
from ..sources.tables import SCHEMAS

def _parent() -> Column:
    return F.col("fields.parent.key").alias("parent_key")


def _place(document: str) -> Column:
    """What decides where an issue and everything below it stand in the tree."""
    f = F.col(document)["fields"]
    return F.struct(f["issuetype"]["name"], f["project"]["key"], f["parent"]["key"])


class SubtaskSnapshotStream:
    """The subtask snapshot of every project with a phase, kept up to date from a stream.

    Everything is stored under ``root``, which every executor must reach; a
    restarted stream resumes where it stopped.  ``projects`` must stay the same
    for one ``root``, as stored rows are not placed again when a phase changes.
    """

    def __init__(self, spark: SparkSession, root: str, projects: DataFrame, rules: DeliveryRules = DEFAULT_RULES, buckets: int = BUCKETS):
        self.projects = projects
        self.rules = rules
        nothing = spark.createDataFrame([], SCHEMAS["tracker_issues"])
        self.tables = BucketedTables(spark, root, {
            "state": (latest_rows(nothing).schema, "issue_key"),
            "children": (nothing.select(_parent(), "issue_key").schema, "parent_key"),
            "snapshot": (extract_subtask_snapshot(nothing, projects, rules).schema, "issue_key"),
        }, buckets)
        self.checkpoint = f"{self.tables.root}/_checkpoint"

    def start(self, rows: DataFrame) -> StreamingQuery:
        """Take in all tracker-issue rows that have arrived in a streaming DataFrame."""
        checkpoint_root(rows.sparkSession)
        writer = rows.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self._apply)
        return writer.trigger(availableNow=True).start()

    def snapshot(self) -> DataFrame:
        """The stored snapshot, as of the last batch; it can be read while the stream runs."""
        return self.tables.read("snapshot")

    def _apply(self, arrived: DataFrame, batch_id: int) -> None:
        if batch_id <= self.tables.last()["note"].get("batch", -1):
            return  # applied before a restart
        arrived = latest_rows(arrived).checkpoint()
        states = self.tables.touched("state", arrived)
        before = self.tables.read("state", states)
        after = merge_states(before, arrived).checkpoint()
        changed = self._changed(before, after).checkpoint()

        links = changed.select(F.col("new.fields.parent.key").alias("parent_key"), "issue_key").where("parent_key IS NOT NULL")
        parents = self.tables.touched("children", links)
        children = self.tables.read("children", parents).unionByName(links).distinct().checkpoint()

        def look_up(table: str, keys: DataFrame) -> DataFrame:
            """Rows of a table as it will be after this batch, by key."""
            fresh, replaced = (after, states) if table == "state" else (children, parents)
            key = self.tables.tables[table][1]
            keys = keys.toDF(key).where(F.col(key).isNotNull()).distinct()
            stored = [b for b in self.tables.touched(table, keys) if b not in replaced]
            return self.tables.read(table, stored).unionByName(fresh).join(keys, key, "left_semi")

        moved = changed.where(~_place("new").eqNullSafe(_place("old")))

        def moved_type(name: str) -> DataFrame:
            either = (F.col("new.fields.issuetype.name") == name) | (F.col("old.fields.issuetype.name") == name)
            return moved.where(either).select("issue_key")

        stories = moved_type("Story").unionByName(look_up("children", moved_type("Epic")).select("issue_key"))
        below = look_up("children", stories).select("issue_key")
        again = changed.select("issue_key").unionByName(below).distinct().checkpoint()

        # the subtasks to place, their stories and the epics of these
        levels = [look_up("state", again).checkpoint()]
        for _ in range(2):
            levels.append(look_up("state", levels[-1].select(_parent())).checkpoint())
        placed = extract_subtask_snapshot(reduce(DataFrame.unionByName, levels), self.projects, self.rules)
        rewritten = self.tables.touched("snapshot", again)
        kept = self.tables.read("snapshot", rewritten).join(again, "issue_key", "left_anti")
        snapshot = kept.unionByName(placed.join(again, "issue_key", "left_semi"))
        self.tables.replace({
            "state": (after, states), "children": (children, parents), "snapshot": (snapshot, rewritten),
        }, {"batch": batch_id})

    @staticmethod
    def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
        """Issues with another state than before, as documents ``new`` and ``old``."""
        old = before.select("issue_key", F.struct(*before.columns).alias("old"))
        new = after.select("issue_key", F.struct(*after.columns).alias("new"))
        return new.join(old, "issue_key", "left").where(~F.col("new").eqNullSafe(F.col("old")))
