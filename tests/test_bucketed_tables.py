"""Stored state and history: what a change rewrites, and that arrival order, repeats and stops do not matter."""

import os

import pytest
from pyspark.sql import functions as F

from deliveryscope.operators import history, issues
from deliveryscope.plans.state_table import IssueStateTable
from deliveryscope.plans.version_table import IssueVersionTable
from deliveryscope.session import prepare
from deliveryscope.sources.bucketed import BucketedTables
from deliveryscope.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def exports(spark, data_dir):
    return read_table(prepare(spark), os.path.join(data_dir, "sf0.001"), "tracker_issues").cache()


def test_a_run_rewrites_only_the_files_of_its_issues(spark, exports, tmp_path):
    table = IssueStateTable(spark, str(tmp_path), buckets=50)
    table.apply(exports)
    old = {b: folder for b, folder in table.tables.last()["folders"]["state"].items()}
    few = exports.where(F.col("issue_key").isin([r[0] for r in exports.select("issue_key").distinct().limit(3).collect()]))
    table.apply(few)
    new = table.tables.last()["folders"]["state"]
    assert new.keys() == old.keys() and 1 <= sum(new[b] != old[b] for b in new) <= 3
    written = [name for _, _, names in os.walk(tmp_path / "state" / (set(new.values()) - set(old.values())).pop()) for name in names]
    assert sum(name.endswith(".parquet") for name in written) <= 3
    assert rows(table.current()) == rows(issues.current_issues(exports))


def test_a_change_that_stops_midway_does_not_count(spark, exports, tmp_path, monkeypatch):
    table = IssueStateTable(spark, str(tmp_path), buckets=4)
    late = exports.where("export_id % 3 = 0")
    table.apply(exports.where("export_id % 3 != 0"))
    before, applied = rows(table.current()), rows(table.applied())
    with monkeypatch.context() as stopped:
        stopped.setattr("deliveryscope.sources.bucketed.write_once", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.apply(late)
    assert rows(table.current()) == before and rows(table.applied()) == applied
    table.apply(late)
    assert rows(table.current()) == rows(issues.current_issues(exports))


def test_buckets_can_become_empty_and_commits_are_written_once(spark, tmp_path):
    numbers = spark.range(100).withColumnRenamed("id", "n")
    tables = BucketedTables(spark, str(tmp_path), {"numbers": (numbers.schema, "n")}, buckets=5)
    assert tables.read("numbers").count() == 0
    tables.replace({"numbers": (numbers, list(range(5)))}, {})
    tables.replace({"numbers": (numbers.where("false"), [0, 1])}, {})
    kept = tables.read("numbers")
    assert 0 < kept.count() < 100 and not set(tables.touched("numbers", kept)) & {0, 1}
    from deliveryscope.sources.fs import write_once

    with pytest.raises(FileExistsError):
        write_once(spark, f"{tmp_path}/commits/1.json", "{}")


@pytest.mark.parametrize("order", [["ingested_at"], ["fetched_at"], ["issue_id", "fetched_at"]])
def test_history_does_not_depend_on_arrival(spark, exports, tmp_path, order):
    from pyspark.sql import Window

    parts = exports.withColumn("part", F.ntile(3).over(Window.orderBy(*[F.col(c).desc() for c in order], "export_id", "page_no"))).cache()
    table = IssueVersionTable(spark, str(tmp_path), buckets=4)
    for part in (1, 2, 3):
        table.apply(parts.where(F.col("part") == part).drop("part"))
    expected = rows(history.issue_versions(exports))
    assert rows(table.versions()) == expected
    files = table.tables.last()["folders"]
    table.apply(exports.where("export_id % 2 = 0"))
    assert rows(table.versions()) == expected and table.tables.last()["folders"] == files
    assert [r.export_id for r in table.applied().orderBy("export_id").collect()] == [r[0] for r in exports.select("export_id").distinct().orderBy("export_id").collect()]


def test_a_late_page_splits_joins_and_extends_versions(spark, exports, tmp_path):
    """Made-up fetches of one issue, in an order in which late ones fall into and between versions."""
    one = exports.where("fields.status.name is not null").limit(1)

    def fetched(day, status):
        at = F.lit(f"2026-01-{day:02} 00:00:00").cast("timestamp")
        return one.withColumns({"fetched_at": at, "export_id": F.lit(day).cast("long"), "fields": F.col("fields").withField("status.name", F.lit(status))})

    table = IssueVersionTable(spark, str(tmp_path), buckets=2)
    steps = [((2, "A"), ["A1"]), ((8, "A"), ["A2"]), ((5, "B"), ["A1", "B1", "A1"]), ((6, "A"), ["A1", "B1", "A2"]), ((1, "B"), ["B1", "A1", "B1", "A2"]),
             ((4, "B"), ["B1", "A1", "B2", "A2"]), ((9, None), ["B1", "A1", "B2", "A2", "None1"])]
    for (day, status), expected in steps:
        table.apply(fetched(day, status))
        found = table.versions().orderBy("version").collect()
        assert [f"{r.status}{r.observations}" for r in found] == expected
        assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]


def test_rows_of_one_moment_are_told_apart_by_their_documents(spark, exports, tmp_path):
    """Made-up fetches of one issue, some of which differ in nothing but the document."""
    one = exports.where("fields.status.name is not null").limit(1)

    def fetched(day, status, priority):
        at = F.lit(f"2026-01-{day:02} 00:00:00").cast("timestamp")
        fields = F.col("fields").withField("status.name", F.lit(status)).withField("priority.name", F.lit(priority))
        return one.withColumns({"fetched_at": at, "fields": fields})

    steps = [fetched(2, "B", "Low"), fetched(1, "A", "Low").unionByName(fetched(3, "B", "Low")), fetched(2, "A", "Low"), fetched(2, "B", "High"),
             fetched(3, "C", "Low"), fetched(2, "C", "Low"), fetched(4, "C", "Low"), fetched(3, "A", "Low"), fetched(2, "B", "High")]
    table, known = IssueVersionTable(spark, str(tmp_path), buckets=2), None
    for step in steps:
        step = spark.createDataFrame(step.collect(), exports.schema)
        known = step if known is None else known.unionByName(step)
        table.apply(step)
        assert rows(table.versions()) == rows(history.issue_versions(known))


def test_history_keeps_each_document_once(spark, exports, tmp_path):
    """Entering exports writes no copies of their documents beside the one in the table of known rows."""
    def files(folder):
        return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}

    checkpoints = spark.conf.get("spark.checkpoint.dir")
    before = files(checkpoints)
    table = IssueVersionTable(spark, str(tmp_path), buckets=4)
    table.apply(exports)
    table.apply(exports)
    assert files(checkpoints) == before
    assert len(os.listdir(tmp_path / "seen")) == 1
    assert table.tables.read("versions").where("first.document is not null or last.document is not null").isEmpty()
