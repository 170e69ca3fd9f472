"""How likely each phase and lake is to finish by its planned date.

The forecast from a steady pace gives one date.  Work is delivered unevenly, though:
nothing on most days, much on a few.  Here the future is played through many times,
each day bringing what a random day of the past has brought, and the shares of these
runs that are finished by a date are its odds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .forecast import story_summary
from .stories import StoryInputs, daily_story_series, running_totals, story_facts
from .views import VIEW, join_on

RUNS = 20_000  # keeps a probability within 0.02 of its exact value, at over five standard errors
_BLOCK = 64


def delivery_days_needed(amounts: np.ndarray, remaining: float, decimals: int, rng: np.random.Generator, runs: int = RUNS) -> np.ndarray:
    """Days with deliveries until ``remaining`` is reached, for each of many random runs.

    Each day brings one of ``amounts``, all above 0.  Sums are rounded before they
    are compared, as thirds of a story must add up to a whole one.
    """
    days = np.zeros(runs, dtype=np.int64)
    brought = np.zeros(runs)
    going = np.arange(runs) if remaining > 0 else np.arange(0)
    while going.size:
        sums = brought[going, None] + rng.choice(amounts, (going.size, _BLOCK)).cumsum(axis=1)
        short = np.round(sums, decimals) < remaining
        days[going] += np.where(short[:, -1], _BLOCK, short.sum(axis=1) + 1)
        brought[going] = sums[:, -1]
        going = going[short[:, -1]]
    return days


def finish_odds(amounts: np.ndarray, calendar_days: int, remaining: float, days_left: int, decimals: int = 6) -> tuple[float, int, int]:
    """The odds of finishing within ``days_left``, and the days until half and 85 % of all runs are finished.

    Waiting for the next day with deliveries is drawn at once for a whole run, so
    long stretches without any cost nothing.
    """
    rng = np.random.default_rng(20_000)
    days = delivery_days_needed(amounts, remaining, decimals, rng)
    share = len(amounts) / calendar_days
    if share < 1 and remaining > 0:
        days = days + rng.negative_binomial(days, share)
    days.sort()
    return float((days <= days_left).mean()), int(days[len(days) // 2 - 1]), int(days[int(len(days) * 0.85) - 1])


def completion_odds(inp: StoryInputs) -> DataFrame:
    """Odds of finishing all planned stories by the deadline, per view that has delivered anything.

    ``p50_date`` and ``p85_date`` are the dates by which half and 85 % of the
    runs are finished.  One row per view reaches Python, with what its days of the
    past brought; the calendar bounds its length.
    """
    burnup = running_totals(daily_story_series(inp))
    views = story_summary(inp, story_facts(inp, burnup)).where(F.col("last_day").isNotNull())
    past = burnup.where(F.col("partial") > 0).groupBy(*VIEW).agg(
        F.array_sort(F.collect_list("partial")).alias("amounts"), F.min("day").alias("first_day")
    )
    decimals = inp.rules.credit_decimals
    rows = join_on(views, past, VIEW).select(
        *VIEW, F.round(F.col("total") - F.col("actual"), decimals).alias("remaining"), "last_day", "deadline", "amounts",
        (F.datediff("last_day", "first_day") + 1).alias("calendar_days"), F.datediff("deadline", "last_day").alias("days_left"),
    )

    @F.pandas_udf("p_on_time double, p50 int, p85 int")
    def odds(amounts: pd.Series, calendar_days: pd.Series, remaining: pd.Series, days_left: pd.Series) -> pd.DataFrame:
        found = [finish_odds(*view, decimals) for view in zip(amounts, calendar_days, remaining, days_left)]
        return pd.DataFrame(found, columns=["p_on_time", "p50", "p85"])

    return rows.withColumn("odds", odds("amounts", "calendar_days", "remaining", "days_left")).select(
        *VIEW, "remaining", "last_day", "deadline", "odds.p_on_time",
        F.date_add("last_day", F.col("odds.p50")).alias("p50_date"), F.date_add("last_day", F.col("odds.p85")).alias("p85_date"),
    )
