import datetime as dt

import pytest
from golden import plan_df, snapshot_df

from deliveryscope.operators import forecast, points, stories

D = dt.date


@pytest.fixture(scope="module")
def inputs(spark):
    from deliveryscope.session import prepare

    prepare(spark)
    return stories.StoryInputs(snapshot_df(spark), plan_df(spark))


def all_lakes(df):
    return [r for r in df.collect() if r["lake"] is None]


def test_story_pace(inputs):
    (r,) = all_lakes(forecast.story_pace(inputs))
    assert r["pace"] == pytest.approx(7.75 / 17.5)
    assert (r["actual"], r["last_day"], r["deadline"]) == (2.5, D(2026, 3, 20), D(2026, 3, 27))


def test_story_projection(inputs):
    rows = all_lakes(forecast.story_projection(inputs))
    by = {}
    for r in rows:
        by.setdefault(r["scenario"], []).append((r["step"], r["day"], r["value"]))
    ends = {k: max(v) for k, v in by.items()}
    assert {k: len(v) for k, v in by.items()} == {"best": 6, "current": 7, "worst": 8}
    assert ends["best"][1:] == (D(2026, 3, 25), 5.0)
    assert ends["current"][1:] == (D(2026, 3, 26), 5.0)
    assert ends["worst"][1] == D(2026, 3, 27)
    assert ends["worst"][2] == pytest.approx(4.67, abs=0.01)


def test_story_forecast(inputs):
    (r,) = all_lakes(forecast.story_forecast(inputs))
    assert (r["best"], r["current"], r["worst"], r["slip_days"]) == (
        D(2026, 3, 25), D(2026, 3, 26), D(2026, 3, 29), -1)


def test_expected_curve(inputs):
    rows = sorted((r["step"], r["day"], r["expected"]) for r in all_lakes(forecast.expected_curve(inputs)))
    assert len(rows) == 14
    assert rows[0][1:] == (D(2026, 3, 14), 0.0)
    assert rows[6][1] == D(2026, 3, 20) and rows[6][2] == pytest.approx(3.051860, abs=1e-6)
    assert rows[-1][1] == D(2026, 3, 27) and rows[-1][2] == pytest.approx(5.0)
    assert all(b[2] >= a[2] for a, b in zip(rows, rows[1:]))


def test_planned_points_burnup_with_anchor(inputs):
    got = sorted((r["day"], r["points_cum"]) for r in all_lakes(points.planned_points_burnup(inputs)))
    assert got == [(D(2026, 3, 13), 0), (D(2026, 3, 14), 3), (D(2026, 3, 18), 8),
                   (D(2026, 3, 25), 21), (D(2026, 3, 27), 21)]


def test_points_burnup_includes_unplanned(inputs):
    got = sorted((r["day"], r["points_cum"], r["idx"]) for r in all_lakes(points.points_burnup(inputs)))
    assert got == [(D(2026, 3, 17), 3, 0), (D(2026, 3, 19), 6, 1), (D(2026, 3, 20), 11, 2)]


def test_points_pace_and_kpis(inputs):
    (p,) = all_lakes(forecast.points_pace(inputs))
    assert (p["pace"], p["total"], p["actual"]) == (4.0, 24, 11)
    (k,) = all_lakes(points.points_kpis(inputs))
    assert (k["total"], k["delivered"], k["deadline"]) == (24, 11, D(2026, 3, 27))


def test_points_projection_and_forecast(inputs):
    rows = all_lakes(forecast.points_projection(inputs))
    ends = {}
    for r in rows:
        if r["scenario"] not in ends or r["step"] > ends[r["scenario"]][0]:
            ends[r["scenario"]] = (r["step"], r["day"], r["value"])
    assert {k: v[1:] for k, v in ends.items()} == {
        "best": (D(2026, 3, 23), 24.0), "current": (D(2026, 3, 24), 24.0), "worst": (D(2026, 3, 25), 24.0)}
    (f,) = all_lakes(forecast.points_forecast(inputs))
    assert (f["best"], f["worst"]) == (D(2026, 3, 23), D(2026, 3, 25))
