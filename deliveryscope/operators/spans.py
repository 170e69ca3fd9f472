"""Tables of states that hold for a span of time steps, joined and counted without a copy per step.

Steps are whole numbers, such as days or cut-off dates.  A state that holds from
step ``since`` to step ``until`` enters the counts with +1 at the first and leaves
them with -1 after the last; running sums give the count at any step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spans(states: DataFrame, columns: list[str], last: Column) -> DataFrame:
    """Longest spans, ``since`` to ``until``, over which an issue agrees on ``columns``.

    ``states`` holds an issue's state from step ``k`` on, at most once per step.
    """
    issue = Window.partitionBy("issue_key").orderBy("k")
    now = F.struct(*columns)
    changed = states.withColumn("_before", F.lag(now).over(issue)).where(~now.eqNullSafe(F.col("_before")))
    until = F.coalesce(F.lead("k").over(issue) - 1, last)
    return changed.select("issue_key", F.col("k").alias("since"), until.alias("until"), *columns)


def under(children: DataFrame, parents: DataFrame, carry: list[str]) -> DataFrame:
    """Children joined to their parent, with its columns ``carry``, for the steps at which both are as stated."""
    parents = parents.select(
        F.col("issue_key").alias("_parent"), F.col("since").alias("_since"), F.col("until").alias("_until"), *carry
    )
    both = (F.col("parent_key") == F.col("_parent")) & (F.col("since") <= F.col("_until")) & (F.col("_since") <= F.col("until"))
    return children.join(parents, both).withColumns({
        "since": F.greatest("since", "_since"), "until": F.least("until", "_until"),
    }).drop("_parent", "_since", "_until")


def changes(rows: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Each measure's change per key and step: added at ``since``, taken away after ``until``."""
    ends = F.array(
        F.struct(F.col("since").alias("k"), F.lit(1).alias("_sign")),
        F.struct((F.col("until") + 1).alias("k"), F.lit(-1).alias("_sign")),
    )
    rows = rows.select(*keys, *[m.alias(name) for name, m in measures.items()], F.inline(ends))
    return rows.groupBy(*keys, "k").agg(*[F.sum(F.col(m) * F.col("_sign")).alias(m) for m in measures])


def levels(changed: DataFrame, keys: list[str], measures: list[str], last: Column) -> DataFrame:
    """Each measure's value per key over spans of steps, from its changes."""
    ordered = Window.partitionBy(*keys).orderBy("k")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changed.select(
        *keys, F.col("k").alias("since"), F.coalesce(F.lead("k").over(ordered) - 1, last).alias("until"),
        *[F.sum(m).over(upto).alias(m) for m in measures],
    ).where(F.col("since") <= F.col("until"))
