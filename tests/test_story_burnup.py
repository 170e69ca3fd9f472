import datetime as dt

import pytest
from golden import plan_df, snapshot_df

from deliveryscope.operators import stories

D = dt.date


@pytest.fixture(scope="module")
def inputs(spark):
    from deliveryscope.session import prepare

    prepare(spark)
    return stories.StoryInputs(snapshot_df(spark), plan_df(spark))


def rows_of(df, lake=None):
    return [r for r in df.collect() if r["lake"] == lake]


def test_golden_burnup_all_lakes(inputs):
    got = sorted(
        (r["day"], r["planned_cum"], r["delivered_cum"], round(r["partial_cum"], 6))
        for r in rows_of(stories.story_burnup(inputs))
    )
    assert got == [
        (D(2026, 3, 14), 1, 0, 0.0),
        (D(2026, 3, 16), 1, 0, 0.5),
        (D(2026, 3, 17), 1, 1, 1.0),
        (D(2026, 3, 18), 2, 1, 1.0),
        (D(2026, 3, 19), 2, 1, 1.5),
        (D(2026, 3, 20), 2, 2, 2.5),
        (D(2026, 3, 25), 4, 2, 2.5),
        (D(2026, 3, 27), 5, 2, 2.5),
    ]


def test_burnup_never_decreases(inputs):
    for lake in (None, "SALES", "HR"):
        seq = sorted(rows_of(stories.story_burnup(inputs), lake), key=lambda r: r["day"])
        for a, b in zip(seq, seq[1:]):
            assert b["planned_cum"] >= a["planned_cum"]
            assert b["delivered_cum"] >= a["delivered_cum"]
            assert b["partial_cum"] >= a["partial_cum"] - 1e-9


def test_lake_view_equals_lake_alone(spark, inputs):
    from golden import PLAN_ROWS, SNAPSHOT_ROWS

    alone = stories.StoryInputs(
        snapshot_df(spark, [r for r in SNAPSHOT_ROWS if r[3] == "SALES"]),
        plan_df(spark, [r for r in PLAN_ROWS if r[2] == "SALES"]),
    )
    view = sorted(tuple(r)[2:] for r in rows_of(stories.story_burnup(inputs), "SALES"))
    own = sorted(tuple(r)[2:] for r in rows_of(stories.story_burnup(alone), "SALES"))
    assert view == own


def test_golden_story_kpis(inputs):
    (r,) = rows_of(stories.story_kpis(inputs))
    assert (r["total"], r["delivered"], r["pct"], r["deadline"]) == (5, 2, 40.0, D(2026, 3, 27))


def test_actual_to_date_numbering(inputs):
    got = sorted((r["idx"], r["day"]) for r in rows_of(stories.actual_to_date(inputs)))
    assert [i for i, _ in got] == list(range(6))
    assert got[-1][1] == D(2026, 3, 20)


def test_planned_subtasks_weights(inputs):
    got = {r["issue_key"]: (r["n"], r["weight"]) for r in rows_of(stories.planned_subtasks(inputs))}
    # H5 is not planned, so T8 and T9 are left out; T4 (Cancelado) is closed
    # but not delivered, and T5 and T6 are open.
    assert got == {"T1": (2, 0.5), "T2": (2, 0.5), "T3": (2, 0.5), "T4": (2, 0.0),
                   "T5": (2, 0.0), "T6": (2, 0.0), "T7": (1, 1.0)}
