"""Pace, projections, expected S-curves and completion forecasts.

Each view is reduced to one summary row (total, actual, pace, last day,
deadline); the branches of the forecast are ``when`` expressions over that
row, and series are expanded on the executors with ``sequence`` and
``explode``.  Nothing is collected.

The pace is a least-squares slope over burn-up *rows*, while projections
step by calendar *days*; this is deliberate and matches how the forecast
has always been read.  Sums of ``1/n`` credit are rounded to a fixed number
of decimals before comparing with totals or taking a ceiling, so that a
finished project is not pushed a day late by rounding noise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .points import plan_deadlines, points_burnup, total_points
from .stories import StoryInputs, story_facts
from .views import VIEW, join_on


def _scenarios(inp: StoryInputs) -> Column:
    return F.array(*[
        F.struct(F.lit(name).alias("scenario"), F.lit(float(factor)).alias("factor"))
        for name, factor in inp.rules.scenarios
    ])


def _need(remaining: Column, rate: Column, decimals: int) -> Column:
    """Whole days needed to cover ``remaining`` at ``rate`` per day."""
    return F.ceil(F.round(remaining / rate, decimals)).cast("bigint")


def _slope(y: str, x: str) -> Column:
    return F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double"))


# ---------------------------------------------------------------- stories

def _pace_columns() -> list[Column]:
    ok = (F.col("m") > 0) & (F.col("last_cum") > 0) & F.col("deadline").isNotNull()
    return [
        F.when(ok, F.when(F.col("m") > 1, F.col("slope")).otherwise(F.col("last_cum"))).otherwise(F.lit(0.0)).alias("pace"),
        F.when(ok, F.col("last_cum")).otherwise(F.lit(0.0)).alias("actual"),
        F.when(ok, F.col("last_fit_day")).alias("last_day"),
    ]


def story_pace(inp: StoryInputs, facts: DataFrame | None = None) -> DataFrame:
    """Stories per burn-up row, fitted on the credited part of the burn-up."""
    f = story_facts(inp) if facts is None else facts
    return f.select(*VIEW, *_pace_columns(), "deadline")


def story_summary(inp: StoryInputs, facts: DataFrame | None = None) -> DataFrame:
    """One row per view: KPIs, pace and the burn-up facts the forecast needs."""
    f = story_facts(inp) if facts is None else facts
    pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(100.0 * F.col("delivered") / F.col("total"))
    return f.select(
        *VIEW, "total", "delivered", pct.alias("pct"), "deadline", *_pace_columns(), "start", "first_full_day",
    )


def story_projection(inp: StoryInputs, summary: DataFrame | None = None) -> DataFrame:
    """Projected story burn-up per scenario from the last delivery day, up to the deadline."""
    s = story_summary(inp) if summary is None else summary
    dec = inp.rules.credit_decimals
    left = F.datediff("deadline", "last_day")
    base = s.where(
        (F.col("pace") > 0) & (F.col("total") > 0)
        & (F.round("actual", dec) < F.col("total")) & (left >= 0)
    ).withColumn("left", left)
    rows = base.select(*VIEW, "pace", "actual", "total", "last_day", "left", F.inline(_scenarios(inp)))
    rows = rows.withColumn("rate", F.col("pace") * F.col("factor"))
    rows = rows.withColumn("last_step", F.least(_need(F.col("total") - F.col("actual"), F.col("rate"), dec), F.col("left").cast("bigint")))
    rows = rows.withColumn("step", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last_step"))))
    return rows.select(
        *VIEW, "scenario", "step",
        F.date_add("last_day", F.col("step").cast("int")).alias("day"),
        F.least(F.col("actual") + F.col("rate") * F.col("step"), F.col("total").cast("double")).alias("value"),
    )


_LAST_DATE = dt.date(9999, 12, 31)


def with_story_forecast(summary: DataFrame, inp: StoryInputs) -> DataFrame:
    """Add best, current and worst completion dates and the slip to story summary rows.

    A date beyond the year 9999, at a pace close to zero, is NULL.
    """
    dec = inp.rules.credit_decimals
    running = (F.col("pace") > 0) & (F.round("actual", dec) < F.col("total"))
    finished = F.coalesce(F.col("delivered"), F.lit(0)) >= F.col("total")
    dates = {}
    for name, factor in inp.rules.scenarios:
        need = _need(F.col("total") - F.col("actual"), F.col("pace") * F.lit(float(factor)), dec)
        dates[name] = (
            F.when(running & (need > F.datediff(F.lit(_LAST_DATE), "last_day")), F.lit(None).cast("date"))
            .when(running, F.date_add("last_day", need.cast("int")))
            .when(finished, F.col("first_full_day"))
        )
    out = summary.withColumns(dates)
    return out.withColumn("slip_days", F.datediff("current", "deadline").cast("bigint"))


def story_forecast(inp: StoryInputs, summary: DataFrame | None = None) -> DataFrame:
    """Best, current and worst completion dates and the slip past the deadline."""
    s = story_summary(inp) if summary is None else summary
    return with_story_forecast(s, inp).select(*VIEW, "best", "current", "worst", "slip_days")


def s_curve(rows: DataFrame, start: str, deadline: str, total: str, midpoint: float, steepness: float) -> DataFrame:
    """Expand each row into a daily S-shaped curve from 0 at ``start`` to ``total`` at ``deadline``.

    With ``n`` days, ``t = step / (n - 1)`` and ``s(t) = 1 / (1 + exp(-k (t - m)))``,
    the value is ``total * (s(t) - s(0)) / (s(1) - s(0))``.  Fewer than two
    days give the two end points.  Rows without dates or with no total give none.
    """
    def sig(t: Column) -> Column:
        return 1.0 / (1.0 + F.exp(-steepness * (t - midpoint)))

    n = F.datediff(deadline, start) + 1
    base = rows.where(F.col(start).isNotNull() & F.col(deadline).isNotNull() & (F.col(total) > 0)).withColumn("_n", n)
    steps = F.when(F.col("_n") >= 2, F.sequence(F.lit(0), F.col("_n") - 1)).otherwise(F.array(F.lit(0), F.lit(1)))
    base = base.withColumn("step", F.explode(steps))
    t = F.col("step") / (F.col("_n") - 1)
    curve = F.col(total) * (sig(t) - sig(F.lit(0.0))) / (sig(F.lit(1.0)) - sig(F.lit(0.0)))
    two = F.col("_n") < 2
    return base.select(
        *VIEW,
        F.col("step").cast("bigint").alias("step"),
        F.when(two, F.when(F.col("step") == 0, F.col(start)).otherwise(F.col(deadline)))
        .otherwise(F.date_add(start, F.col("step"))).alias("day"),
        F.when(two, F.when(F.col("step") == 0, F.lit(0.0)).otherwise(F.col(total).cast("double")))
        .otherwise(curve).alias("expected"),
    )


def expected_curve(inp: StoryInputs, summary: DataFrame | None = None) -> DataFrame:
    """Expected cumulative stories from the first burn-up day to the deadline."""
    s = story_summary(inp) if summary is None else summary
    r = inp.rules
    return s_curve(s, "start", "deadline", "total", r.curve_midpoint, r.curve_steepness)


# ---------------------------------------------------------------- points

def points_fit(burnup: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, last value, last day and least-squares slope of each point burn-up."""
    return burnup.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"),
        F.max("points_cum").alias("delivered"),
        F.max("day").alias("last_day"),
        _slope("points_cum", "idx").alias("slope"),
    )


def with_points_pace(rows: DataFrame, inp: StoryInputs) -> DataFrame:
    """Add ``actual`` and ``pace`` to rows that hold a fit, a total and a deadline."""
    actual = F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint")
    ok = F.col("deadline").isNotNull() & (actual > 0) & (actual < F.col("total"))
    fitted = F.when(F.col("m") > 1, F.col("slope")).otherwise(actual.cast("double"))
    return rows.withColumns({
        "actual": actual, "pace": F.when(ok, F.greatest(fitted, F.lit(inp.rules.min_points_pace))),
    })


def points_summary(inp: StoryInputs) -> DataFrame:
    """One row per view: total and delivered points, pace, last day and deadline."""
    out = join_on(total_points(inp).select(*VIEW, "total"), points_fit(points_burnup(inp), VIEW), VIEW, "left")
    out = join_on(out, plan_deadlines(inp), VIEW, "left")
    return with_points_pace(out, inp).select(*VIEW, "pace", "actual", "total", "last_day", "deadline")


def points_pace(inp: StoryInputs, summary: DataFrame | None = None) -> DataFrame:
    """Delivered points per burn-up row, floored, where a forecast makes sense."""
    s = points_summary(inp) if summary is None else summary
    return s.select(*VIEW, "pace", "actual", "total", "last_day", "deadline")


def _points_steps(s: DataFrame, inp: StoryInputs) -> DataFrame:
    dec = inp.rules.credit_decimals
    rows = s.where(F.col("pace").isNotNull()).select(
        *VIEW, "pace", "actual", "total", "last_day", "deadline", F.inline(_scenarios(inp))
    )
    rows = rows.withColumn("rate", F.col("pace") * F.col("factor"))
    left = F.greatest(F.datediff("deadline", "last_day"), F.lit(0)).cast("bigint")
    need = _need((F.col("total") - F.col("actual")).cast("double"), F.col("rate"), dec)
    return rows.withColumn("last_step", F.least(need, left))


def points_projection(inp: StoryInputs, summary: DataFrame | None = None) -> DataFrame:
    """Projected point burn-up per scenario, never dated past the deadline."""
    s = points_summary(inp) if summary is None else summary
    rows = _points_steps(s, inp).withColumn("step", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last_step"))))
    return rows.select(
        *VIEW, "scenario", "step",
        F.least(F.date_add("last_day", F.col("step").cast("int")), F.col("deadline")).alias("day"),
        F.least(F.col("actual") + F.col("rate") * F.col("step"), F.col("total").cast("double")).alias("value"),
    )


def with_points_forecast(summary: DataFrame, inp: StoryInputs) -> DataFrame:
    """Add the best and worst point completion dates: the last day of those projections."""
    dec = inp.rules.credit_decimals
    left = F.greatest(F.datediff("deadline", "last_day"), F.lit(0)).cast("bigint")
    dates = {}
    for name, factor in inp.rules.scenarios:
        if name not in ("best", "worst"):
            continue
        need = _need((F.col("total") - F.col("actual")).cast("double"), F.col("pace") * F.lit(float(factor)), dec)
        last = F.date_add("last_day", F.least(need, left).cast("int"))
        dates[name] = F.when(F.col("pace").isNotNull(), F.least(last, F.col("deadline")))
    return summary.withColumns(dates)


def points_forecast(inp: StoryInputs, summary: DataFrame | None = None) -> DataFrame:
    """Best and worst point completion dates: the last day of those projections."""
    s = points_summary(inp) if summary is None else summary
    return with_points_forecast(s, inp).select(*VIEW, "best", "worst")


def expected_points_curve(inp: StoryInputs, anchor: dt.date | None = None, summary: DataFrame | None = None) -> DataFrame:
    """Expected cumulative points from the anchor date to the deadline."""
    s = points_summary(inp) if summary is None else summary
    anchor = inp.rules.default_anchor if anchor is None else anchor
    r = inp.rules
    return s_curve(s.withColumn("start", F.lit(anchor)), "start", "deadline", "total", r.curve_midpoint, r.curve_steepness)
