"""The streamed subtask snapshot equals a full extraction after every batch, in any order of arrival."""

import os

from pyspark.sql import functions as F

from deliveryscope.plans.extraction import extract_subtask_snapshot
from deliveryscope.session import prepare
from deliveryscope.sources.tables import SCHEMAS, read_table
from deliveryscope.streaming.issue_state import export_pages
from deliveryscope.streaming.subtask_snapshot import SubtaskSnapshotStream


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_each_stop_shows_what_a_full_extraction_would(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "sf0.001")
    exports, projects = (read_table(prepare(spark), base, name) for name in ("tracker_issues", "tracker_projects"))
    folder = f"{scratch_dir}/pages"
    sizes = []
    for part in range(3):  # parts cut across export runs, so newer rows often land first
        exports.where(F.pmod(F.xxhash64("issue_key", "fetched_at"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)
        stream = SubtaskSnapshotStream(spark, f"{scratch_dir}/stream", projects, buckets=3)
        stream.start(export_pages(spark, folder)).awaitTermination()
        arrived = spark.read.schema(SCHEMAS["tracker_issues"]).parquet(folder)
        found = rows(stream.snapshot())
        assert found == rows(extract_subtask_snapshot(arrived, projects))
        sizes.append(len(found))
    assert 0 < sizes[0] < sizes[-1]


def test_parents_that_arrive_late_or_move_take_their_subtasks_along(spark, scratch_dir):
    """Made-up issues: a subtask lands before its story and epic, which later move."""
    projects = spark.createDataFrame([("P", "one"), ("Q", "two"), ("R", None)], "project_key string, phase string")
    stream = SubtaskSnapshotStream(prepare(spark), f"{scratch_dir}/moves", projects, buckets=4)

    def land(batch, key, kind, parent, hour, project="P"):
        fields = {"summary": key, "project": {"key": project}, "issuetype": {"name": kind},
                  "parent": {"key": parent, "fields": {"summary": f"[L-1] {parent}"}} if parent else None}
        values = {"issue_key": key, "issue_id": 1, "export_id": hour, "page_no": 1, "fields": fields}
        row = spark.createDataFrame([tuple(values.get(c) for c in SCHEMAS["tracker_issues"].names)], SCHEMAS["tracker_issues"])
        row = row.withColumns({c: F.timestamp_seconds(F.lit(3600 * hour)) for c in ("fetched_at", "ingested_at")})
        stream._apply(row, batch)
        return [(r.phase, r.epic_key, r.story_key, r.issue_key) for r in stream.snapshot().collect()]

    assert land(0, "T", "Task", "S", 5) == []
    assert land(1, "S", "Story", "E", 5) == []
    assert land(2, "E", "Epic", None, 5) == [("one", "E", "S", "T")]
    assert land(3, "F", "Epic", None, 5, "Q") == [("one", "E", "S", "T")]
    assert land(4, "S", "Story", "F", 6) == [("two", "F", "S", "T")]
    assert land(5, "S", "Story", "E", 4) == [("two", "F", "S", "T")]  # older than what is known
    assert land(5, "T", "Task", None, 9) == [("two", "F", "S", "T")]  # a batch applied before
    assert land(6, "F", "Epic", None, 7, "R") == []
    assert land(7, "F", "Epic", None, 8, "P") == [("one", "F", "S", "T")]
    assert land(8, "S", "Bug", "F", 9) == []
