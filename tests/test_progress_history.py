"""Figures of past days equal the dashboard's queries over a snapshot extracted from what was fetched by then."""

import datetime as dt
import os

from pyspark.sql import functions as F

from deliveryscope import jobs
from deliveryscope.operators import subtasks
from deliveryscope.plans.extraction import extract_subtask_snapshot
from deliveryscope.plans.reports import progress_of_phases
from deliveryscope.session import prepare
from deliveryscope.sources.tables import read_table


def test_past_days_equal_reports_of_their_time(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    issues, projects, plan = (read_table(prepare(spark), base, name) for name in ("tracker_issues", "tracker_projects", "delivery_plan"))
    history = {(r.day, r.phase): r for r in jobs.progress_history_job(spark, base).collect()}
    days = sorted({day for day, _ in history})
    phases = {phase for _, phase in history}
    assert (days[-1] - days[0]).days + 1 == len(days) and len(history) == len(days) * len(phases)
    first, last = (sum(history[day, phase].subtasks for phase in phases) for day in (days[0], days[-1]))
    assert first < last

    for day in (days[0], days[len(days) // 3], days[2 * len(days) // 3], days[-1]):
        known = issues.where(F.col("fetched_at") < dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
        snapshot = extract_subtask_snapshot(known, projects).checkpoint()
        headline = {r.phase: r for r in subtasks.progress_headline(snapshot, plan, dt.datetime.combine(day, dt.time(12))).collect()}
        report = {r.phase: r for r in progress_of_phases(snapshot, plan).where("lake IS NULL").collect()}
        for phase in phases:
            found = history[day, phase]
            if phase not in report:
                assert tuple(found)[2:] == (0, 0, 0, 0, 0, 0, 0)
                continue
            assert (found.planned_pct, found.actual_pct) == (headline[phase].planned_pct, headline[phase].actual_pct)
            r = report[phase]
            assert tuple(found)[4:] == (r.subtasks, r.closed, r.stories_delivered, r.points, r.points_delivered)
    assert any(r.stories_delivered and r.points_delivered for r in history.values())
