"""Current issue state: order-free merging, streaming with late pages, restarts."""

import os

import pytest
from pyspark.sql import functions as F

from deliveryscope.operators import issues
from deliveryscope.sources.tables import read_table
from deliveryscope.streaming.issue_state import IssueStateStream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def exports(spark, data_dir):
    from deliveryscope.session import prepare

    prepare(spark)
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "tracker_issues")


def test_merge_is_order_free_and_idempotent(spark, exports):
    parts = exports.randomSplit([1.0, 1.0, 1.0], seed=7)
    states = [issues.latest_rows(p) for p in parts]
    forward = issues.merge_states(issues.merge_states(states[0], states[1]), states[2])
    backward = issues.merge_states(states[2], issues.merge_states(states[1], states[0]))
    twice = issues.merge_states(forward, states[1])
    whole = issues.latest_rows(exports)
    assert rows(forward) == rows(backward) == rows(twice) == rows(whole)


def _land(spark, exports, folder, n_files):
    """Write the export rows as files in landing order (by ingested_at), oldest file first."""
    from pyspark.sql import Window

    order = Window.orderBy("ingested_at", "issue_key", "export_id", "page_no")
    ranked = exports.withColumn("_chunk", F.ntile(n_files).over(order)).cache()
    paths = []
    for i in range(1, n_files + 1):
        out = os.path.join(folder, f"tmp-{i:03d}")
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(out)
        (part,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        os.rename(os.path.join(out, part), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    ranked.unpersist()
    return paths


def test_stream_matches_batch_merge_with_restart_and_replayed_file(spark, exports, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = _land(spark, exports, str(landing), 6)
    hidden = tmp_path / "later"
    hidden.mkdir()
    for p in paths[3:]:
        os.rename(p, hidden / os.path.basename(p))

    stream = IssueStateStream(spark, str(tmp_path / "state"))
    stream.start(stream.source(str(landing), files_per_trigger=1)).awaitTermination()
    # Stop, then more pages land, one of them a copy of a page already applied.
    for p in paths[3:]:
        os.rename(hidden / os.path.basename(p), p)
    copy = landing / "part-900.parquet"
    copy.write_bytes(open(paths[0], "rb").read())
    os.utime(copy, (2_000_000, 2_000_000))
    again = IssueStateStream(spark, str(tmp_path / "state"))
    again.start(again.source(str(landing), files_per_trigger=1)).awaitTermination()

    assert rows(again.current()) == rows(issues.current_issues(exports))
    expected = (
        issues.current_issues(exports)
        .where(issues.is_delivered("status") & F.col("updated_at").isNotNull())
        .groupBy("project_key", F.to_date("updated_at").alias("day")).agg(F.count(F.lit(1)).alias("delivered"))
    )
    assert rows(again.daily_deliveries()) == rows(expected)


def test_late_row_never_replaces_newer_state(spark, tmp_path):
    from deliveryscope.sources.tables import SCHEMAS

    def doc(status):
        return {"summary": "s", "status": {"name": status}, "created": "2026-03-01T10:00:00.000-0300",
                "updated": "2026-03-02T10:00:00.000-0300", "project": {"key": "P"}, "issuetype": {"name": "Subtarefa"},
                "parent": None, "resolutiondate": None, "priority": {"name": "Low"}}
    import datetime as dt

    # Made-up export rows: a newer fetch lands first, an older one lands late.
    newer = [(1, "P-1", 2, 0, dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 5, 1), doc("Done"))]
    older = [(1, "P-1", 1, 0, dt.datetime(2026, 3, 4), dt.datetime(2026, 3, 9), doc("To Do"))]
    landing = tmp_path / "in"
    landing.mkdir()
    for i, batch in enumerate((newer, older)):
        spark.createDataFrame(batch, SCHEMAS["tracker_issues"]).coalesce(1).write.parquet(str(landing / f"b{i}"))
    stream = IssueStateStream(spark, str(tmp_path / "st"))
    q = stream.start(spark.readStream.schema(SCHEMAS["tracker_issues"]).option("recursiveFileLookup", "true")
                     .option("maxFilesPerTrigger", 1).parquet(str(landing)))
    q.awaitTermination()
    (row,) = stream.current().collect()
    assert (row["status"], row["export_id"]) == ("Done", 2)
    assert [(r["delivered"]) for r in stream.daily_deliveries().collect()] == [1]


def test_number_rows_splits_a_hot_group(spark):
    from pyspark.sql import Window

    from deliveryscope.operators.ordered import number_rows

    df = spark.range(0, 3000).select(
        F.when(F.col("id") < 2500, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("g"),
        (F.col("id") % 97).alias("k"), F.col("id"),
    )
    order = [F.col("k").desc(), F.col("id").asc()]
    got = number_rows(df, ["g"], order)
    want = df.withColumn("row_no", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert rows(got.select("g", "id", "row_no")) == rows(want.select("g", "id", "row_no"))


def test_prefix_aggregates_and_previous_values_across_partitions(spark):
    from pyspark.sql import Window

    from deliveryscope.operators.ordered import prefix_aggregate, previous_values

    df = spark.range(0, 2000).select(
        F.when(F.col("id") < 1500, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 5).cast("string"))).alias("k"),
        F.col("id").alias("t"), ((F.col("id") * 7919) % 13).alias("v"),
    )
    order = [F.col("t").asc()]
    w = Window.partitionBy("k").orderBy("t")
    for how, fn in (("sum", F.sum), ("max", F.max), ("min", F.min)):
        for inclusive in (True, False):
            got = prefix_aggregate(df, ["k"], order, "v", how, "agg", include_current=inclusive)
            frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
            want = df.withColumn("agg", fn("v").over(frame))
            assert rows(got.select("k", "t", "agg")) == rows(want.select("k", "t", "agg")), (how, inclusive)
    got = previous_values(df, ["k"], order, ["t", "v"])
    want = df.withColumns({"prev_t": F.lag("t").over(w), "prev_v": F.lag("v").over(w)})
    assert rows(got.select("k", "t", "prev_t", "prev_v")) == rows(want.select("k", "t", "prev_t", "prev_v"))


def test_state_table_applies_runs_idempotently_in_any_order(spark, exports, tmp_path):
    from deliveryscope.plans.state_table import IssueStateTable

    runs = [r["export_id"] for r in exports.select("export_id").distinct().orderBy("export_id").collect()]
    first, second = runs[: len(runs) // 2], runs[len(runs) // 2:]
    table = IssueStateTable(spark, str(tmp_path / "a"))
    table.apply(exports.where(F.col("export_id").isin(second)))
    table.apply(exports.where(F.col("export_id").isin(first)))
    table.apply(exports.where(F.col("export_id").isin(first[:1] + second[:1])))  # replayed runs
    assert rows(table.current()) == rows(issues.current_issues(exports))
    assert sorted(r["export_id"] for r in table.applied().collect()) == runs
    other = IssueStateTable(spark, str(tmp_path / "b"))
    other.apply(exports)
    assert rows(other.current()) == rows(table.current())


def test_a_batch_rewrites_only_the_buckets_of_its_issues(spark, exports, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = _land(spark, exports, str(landing), 4)
    hidden = tmp_path / "later"
    hidden.mkdir()
    os.rename(paths[-1], hidden / os.path.basename(paths[-1]))
    stream = IssueStateStream(spark, str(tmp_path / "state"), buckets=2000)
    stream.start(stream.source(str(landing), files_per_trigger=1)).awaitTermination()
    before = stream.tables.last()
    os.rename(hidden / os.path.basename(paths[-1]), paths[-1])
    stream.start(stream.source(str(landing), files_per_trigger=1)).awaitTermination()
    after = stream.tables.last()
    last_page = spark.read.parquet(paths[-1])
    rewritten = [b for b, folder in after["folders"]["state"].items() if before["folders"]["state"].get(b) != folder]
    assert sorted(map(int, rewritten)) == stream.tables.touched("state", last_page) and len(rewritten) < len(after["folders"]["state"])
    stream._apply(last_page, after["note"]["batch"])  # a batch replayed after a restart
    assert stream.tables.last() == after
    assert rows(stream.current()) == rows(issues.current_issues(exports))
    expected = (
        issues.current_issues(exports)
        .where(issues.is_delivered("status") & F.col("updated_at").isNotNull())
        .groupBy("project_key", F.to_date("updated_at").alias("day")).agg(F.count(F.lit(1)).alias("delivered"))
    )
    assert rows(stream.daily_deliveries()) == rows(expected)
