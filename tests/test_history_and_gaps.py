"""Hand-worked results of the history, ageing and gap reports, on small made-up tables."""

import datetime as dt

import pytest

from deliveryscope.operators import audits, history, points
from deliveryscope.operators.ordered import interpolated_quantiles
from deliveryscope.operators.stories import StoryInputs
from deliveryscope.sources.tables import SCHEMAS


def utc(day, hour=12):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def exported(key, day, status, export_id=1, title="t", page=1):
    fields = (title, (status,), None, None, ("P",), ("Task",), None, None, None)
    return (7, key, export_id, page, utc(day), utc(day), fields)


@pytest.fixture(scope="module")
def issues(spark):
    # A-1 goes back to an earlier status and has one page twice; A-2 is seen once.
    rows = [
        exported("A-1", 4, "Done"), exported("A-1", 1, "To Do"), exported("A-1", 2, "To Do"),
        exported("A-1", 2, "To Do"), exported("A-1", 6, "To Do"), exported("A-2", 3, None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["tracker_issues"])


def test_versions_follow_each_other_and_a_returning_state_is_new(issues):
    got = sorted((r.issue_key, r.version, r.status, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current,
                  r.observations) for r in history.issue_versions(issues).collect())
    assert got == [
        ("A-1", 1, "To Do", 1, 4, False, 2), ("A-1", 2, "Done", 4, 6, False, 1), ("A-1", 3, "To Do", 6, None, True, 1),
        ("A-2", 1, None, 3, None, True, 1),
    ]


def test_time_in_status_counts_ended_and_running_stays(issues):
    got = {r.status: (r.ended, r.waiting, r.median_days, r.p90_days) for r in history.time_in_status(issues).collect()}
    assert got == {"To Do": (1, 1, 3.0, 3.0), "Done": (1, 0, 2.0, 2.0)}


def test_daily_flow_carries_states_over_days_without_exports(issues):
    got = {(r.day.day, r.status): r.issues for r in history.cumulative_flow(issues).collect()}
    assert got == {
        (1, "To Do"): 1, (2, "To Do"): 1, (3, "To Do"): 1, (3, None): 1, (4, "Done"): 1, (4, None): 1,
        (5, "Done"): 1, (5, None): 1, (6, "To Do"): 1, (6, None): 1,
    }


def test_history_of_an_empty_table_is_empty(issues):
    none = issues.limit(0)
    for report in (history.issue_versions, history.time_in_status, history.cumulative_flow):
        assert report(none).collect() == []


def test_quantiles_are_linear_between_neighbours(spark):
    rows = spark.createDataFrame([("a", 4), ("a", 1), ("a", 2), (None, 5)], "g string, v int")
    got = {r.g: (r.half, r.most) for r in interpolated_quantiles(rows, ["g"], "v", {"half": 0.5, "most": 0.9}).collect()}
    assert got["a"] == (2.0, pytest.approx(3.6)) and got[None] == (5.0, 5.0)


def subtask(title, status, created="2026-03-01 10:00:00", updated="2026-03-05T10:00:00Z", category="RN", lake="SALES"):
    return ("E", "H", title, lake, "T", "t", status, created, updated, 0, category, "ONDA_3")


@pytest.fixture(scope="module")
def tables(spark):
    snapshot = spark.createDataFrame([
        subtask("[S - 1] a TAMANHO: P", "Done"), subtask("[S - 1] a TAMANHO: P", "Done", created="2026-03-03 10:00:00"),
        subtask("[S - 2] b", "Done", created="soon", updated="N/A"), subtask("[S - 2] b", None, created="soon"),
        subtask("N/A", "To Do", category="Other", lake="N/A"),
    ], SCHEMAS["subtask_snapshot"])
    plan = spark.createDataFrame([
        ("S-1", "a TAMANHO: P", "SALES", "01/03/2026", "ONDA_3"), ("s - 2", "b", "SALES", "10/03/2026", "ONDA_3"),
        ("S-2", "b", "SALES", "11/03/2026", "ONDA_3"), ("S-3", None, None, "2026-03-19", "ONDA_3"),
        (None, "x", None, "later", "ONDA_4"), ("S-4", "d", None, "20/03/2026", "ONDA_3"),
    ], SCHEMAS["delivery_plan"])
    return snapshot, plan


def test_overdue_stories_list_unfinished_and_never_started_ones(tables):
    got = sorted(tuple(r) for r in audits.overdue_stories(*tables).collect())
    assert got == [
        ("ONDA_3", "S-2", dt.date(2026, 3, 11), 9, 2, 1, 1), ("ONDA_3", "S-3", dt.date(2026, 3, 19), 1, 0, 0, 0),
    ]


def test_left_out_rows_show_every_cause_for_every_phase(tables):
    got = {(r.phase, r.cause): (r.checked, r.left_out) for r in audits.left_out_rows(*tables).collect()}
    assert len(got) == 16
    assert {c: v for (p, c), v in got.items() if p == "ONDA_3"} == {
        "no_story_id": (5, 1), "no_lake": (5, 1), "no_size": (5, 3), "undated_delivery": (3, 1),
        "undated_critical": (1, 1), "plan_no_id": (5, 0), "plan_no_date": (5, 0), "plan_no_size": (5, 4),
    }
    assert got["ONDA_4", "plan_no_id"] == (1, 1) and got["ONDA_4", "no_lake"] == (0, 0)


def test_story_cycle_time_starts_at_the_first_subtask(tables):
    got = {(r.lake, r.size): tuple(r)[3:] for r in points.story_cycle_time(StoryInputs(*tables)).collect()}
    assert got == {(None, "P"): (1, 4, 4.0, 4.0, 4), ("SALES", "P"): (1, 4, 4.0, 4.0, 4)}
