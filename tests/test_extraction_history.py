"""Each day's extraction report equals extractions run at the end of that day and the day before."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from deliveryscope import jobs
from deliveryscope.plans.extraction import extract_subtask_snapshot, extraction_counts
from deliveryscope.plans.loading import run_load_issue_pages
from deliveryscope.session import prepare
from deliveryscope.sources.issue_pages import page_totals, read_search_pages
from deliveryscope.sources.tables import read_table
from deliveryscope.sources.versions import newest_version


def test_report_equals_extractions_of_two_days(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    issues, projects = (read_table(prepare(spark), base, name) for name in ("tracker_issues", "tracker_projects"))
    report = jobs.extraction_report_job(spark, base).collect()
    days = sorted({r.day for r in report})
    phases = {r.phase for r in projects.collect() if r.phase is not None}
    assert len(report) == len(days) * len(phases) == len({(r.day, r.phase) for r in report})
    assert any(r.changed for r in report) and any(r.added for r in report[1:])

    def extracted(day):
        known = issues.where(F.col("fetched_at") < dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
        rows = {phase: {} for phase in phases}
        for row in extract_subtask_snapshot(known, projects).collect():
            rows[row.phase][row.issue_key] = row
        counts = extraction_counts(known, projects).groupBy("phase").agg(*[F.sum(c).alias(c) for c in ("epics", "stories", "subtasks")])
        return rows, {r.phase: (r.epics, r.stories, r.subtasks) for r in counts.collect()}

    most = max(report, key=lambda r: (r.removed, r.changed)).day
    for day in {days[0], days[len(days) // 2], most, days[-1]}:
        rows, counts = extracted(day)
        before = extracted(days[days.index(day) - 1])[0] if day != days[0] else {phase: {} for phase in phases}
        for r in (r for r in report if r.day == day):
            old, new = before[r.phase], rows[r.phase]
            assert (r.epics, r.stories, r.subtasks) == counts[r.phase]
            assert (r.added, r.removed) == (len(new.keys() - old.keys()), len(old.keys() - new.keys()))
            assert r.changed == sum(new[key] != old[key] for key in new.keys() & old.keys())


def test_pages_that_state_another_total_are_reported(spark, scratch_dir):
    """Made-up search pages; the second holds fewer issues than it states."""
    issue = {"id": 1, "key": "P-1", "fields": {"summary": "s"}}
    pages = [{"export_id": 1, "page_no": 1, "total": 2, "issues": [issue, issue]}, {"export_id": 1, "page_no": 2, "total": 3, "issues": [issue]},
             {"export_id": 1, "page_no": 3, "total": 0, "issues": []}]
    path = os.path.join(scratch_dir, "pages.json")
    with open(path, "w") as file:
        file.writelines(json.dumps(page) + "\n" for page in pages)
    table, counts = run_load_issue_pages(spark, path, os.path.join(scratch_dir, "table"))
    assert table.count() == 3 and counts == {"pages": 3, "stated": 5, "found": 3, "different": 1}
    wrong = page_totals(read_search_pages(spark, path)).where("total != found").collect()
    assert [(r.page_no, r.total, r.found) for r in wrong] == [(2, 3, 1)]
    with open(path, "a") as file:
        file.write("{broken\n")
    with pytest.raises(Exception):
        run_load_issue_pages(spark, path, os.path.join(scratch_dir, "table"))
    assert newest_version(spark, os.path.join(scratch_dir, "table")).count() == 3
