"""Tables stored as a file or a folder, issues fetched several times in a week, and very slow plans."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from deliveryscope import jobs
from deliveryscope.operators import forecast, issues
from deliveryscope.plans.backtest import states_by_cutoff
from deliveryscope.plans.state_table import IssueStateTable
from deliveryscope.session import prepare
from deliveryscope.sources.tables import read_table
from deliveryscope.sources.versions import newest_version, replace_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def exports(spark, data_dir):
    return read_table(prepare(spark), os.path.join(data_dir, "sf0.001"), "tracker_issues")


@pytest.mark.parametrize("parts", [None, 5])
def test_streams_read_a_file_and_a_folder_of_part_files(spark, exports, data_dir, scratch_dir, parts):
    base = os.path.join(data_dir, "sf0.001")
    if parts:
        base = scratch_dir
        exports.repartition(parts).write.parquet(f"{base}/tracker_issues.parquet")
    state = jobs.stream_issue_state_job(spark, base)
    assert state.count() > 0 and rows(state) == rows(jobs.merge_issue_exports_job(spark, base).select(*state.columns))
    delivered = state.where("false") if parts is None else jobs.stream_daily_deliveries_job(spark, base)
    assert parts is None or delivered.count() > 0


def test_daily_deliveries_before_anything_is_delivered(spark, exports, scratch_dir):
    open_issues = exports.where(F.col("fields.status.name").isNull())
    open_issues.write.parquet(f"{scratch_dir}/tracker_issues.parquet")
    assert jobs.stream_daily_deliveries_job(spark, scratch_dir).collect() == []


def test_pages_of_one_run_applied_apart_give_the_same_state(spark, exports, scratch_dir):
    one = exports.where("fields.summary is not null").limit(1)
    pages = [one.withColumn("page_no", F.lit(n)).withColumn("fields", F.col("fields").withField("summary", F.lit(title)))
             for n, title in ((1, "Zeta"), (2, "Alpha"))]
    together, apart = IssueStateTable(spark, f"{scratch_dir}/a"), IssueStateTable(spark, f"{scratch_dir}/b")
    together.apply(pages[0].union(pages[1]))
    apart.apply(pages[1])
    apart.apply(pages[0])
    assert rows(together.current()) == rows(apart.current()) == rows(issues.current_issues(pages[1]))


def test_one_state_at_each_cutoff_and_none_from_the_future(spark, exports):
    start = dt.datetime(2026, 1, 1, 9)
    fetched = [start + dt.timedelta(days=d) for d in (0, 1, 2, 3, 8, 9, 20)]
    one = exports.limit(1).drop("fetched_at", "export_id")
    times = spark.createDataFrame([(t, i) for i, t in enumerate(fetched)], "fetched_at timestamp, export_id long")
    past = one.join(times).withColumn("fields", F.col("fields").withField("updated", F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSS'+0000'")))
    states, first, last = states_by_cutoff(past.select(*exports.columns), 7, jobs.DEFAULT_RULES)
    found = states.select("k", "updated_at", F.timestamp_micros(first).alias("first"), last.alias("last")).collect()
    expected = {}
    for week in range(1, 4):
        cutoff = dt.datetime(2026, 1, 1) + dt.timedelta(days=7 * week)
        expected[week] = max(t for t in fetched if t < cutoff)
    assert len(found) == len(expected) and {r.k: r.updated_at for r in found} == expected
    assert {(r.first, r.last) for r in found} == {(dt.datetime(2026, 1, 1), 3)}


def test_a_pace_close_to_zero_gives_no_date(spark):
    class Rules:
        rules = jobs.DEFAULT_RULES

    day = dt.date(2026, 3, 1)
    summary = spark.createDataFrame(
        [("slow", "x", 4_000_000.0, 1.0, 1e-4, 1, day, None, day), ("steady", "x", 11.0, 1.0, 1.0, 1, day, None, day)],
        "phase string, lake string, total double, actual double, pace double, delivered long, last_day date, first_full_day date, deadline date")
    found = {r.phase: r for r in forecast.with_story_forecast(summary, Rules).collect()}
    assert found["slow"].current is None and found["slow"].slip_days is None
    assert found["steady"].current == dt.date(2026, 3, 11)


def test_a_replaced_table_keeps_its_earlier_version_readable(spark, scratch_dir):
    path = f"{scratch_dir}/numbers"
    with pytest.raises(FileNotFoundError):
        newest_version(spark, path)
    first = replace_table(spark.range(3), path)
    with pytest.raises(Exception):
        replace_table(spark.range(5).select(F.raise_error(F.lit("stopped midway")).cast("long").alias("id")), path)
    assert newest_version(spark, path).count() == 3
    replace_table(newest_version(spark, path).where("id > 0"), path)
    assert first.count() == 3 and newest_version(spark, path).count() == 2


def test_the_tracker_refresh_replaces_the_snapshot(spark, data_dir, scratch_dir):
    base, path = os.path.join(data_dir, "sf0.001"), f"{scratch_dir}/snapshot"
    reports = [rows(jobs.refresh_from_tracker_job(spark, base, path)) for _ in range(2)]
    assert reports[0] and reports[0] == reports[1]
    stored = newest_version(spark, path)
    assert rows(stored) == rows(jobs.extract_subtask_snapshot_job(spark, base).select(*stored.columns))
