"""Ordered computations within keys that may be very large.

A window such as ``row_number()`` or ``lag()`` over ``Window.partitionBy(key)``
sorts a whole key in one task, which fails when one phase, file or issue
holds a large share of all rows.  These helpers sort the rows globally
instead: the rows are range-partitioned on (key, order), so a large key is
spread over many partitions of bounded size; each partition is handled in
one task, and what a partition needs from the ones before it (a row count,
a running sum, the last row) comes from a small table with one row per
(partition, key).

The placed rows are checkpointed to the cluster's checkpoint folder first,
so every later pass sees the same partitioning, and a lost executor
recomputes from the checkpoint rather than re-sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def place(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Sort rows globally on (key, order) and checkpoint them with ``_part`` and ``_pos``.

    Several ordered scans over the same rows can share one placement: the
    ``*_placed`` helpers below keep ``_part`` and ``_pos``.
    """
    checkpoint_root(df.sparkSession)
    sort_keys = [F.col(c).asc_nulls_first() for c in key] + list(order)
    return (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def _join_spans(placed: DataFrame, spans: DataFrame, key: list[str]) -> DataFrame:
    renamed = spans.select(
        F.col("_part").alias("_s_part"), *[F.col(c).alias(f"_s_{i}") for i, c in enumerate(key)],
        *[c for c in spans.columns if c != "_part" and c not in key],
    )
    cond = F.col("_part") == F.col("_s_part")
    for i, c in enumerate(key):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_s_{i}"))
    out = placed.join(renamed, cond, "inner")
    return out.drop("_s_part", *[f"_s_{i}" for i in range(len(key))])


def number_rows(df: DataFrame, group: list[str], order: list[Column], out: str = "row_no") -> DataFrame:
    """Add ``out``, numbering the rows of each group from 1 in ``order``."""
    placed = place(df, group, order)
    spans = placed.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    joined = _join_spans(placed, spans, group)
    return joined.select(
        *df.columns, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias(out)
    )


def prefix_aggregate_placed(placed: DataFrame, key: list[str], value: str | Column, how: str, out: str,
                            include_current: bool = True) -> DataFrame:
    """``prefix_aggregate`` over rows already placed by ``place``; keeps ``_part`` and ``_pos``."""
    agg = _AGGS[how]
    val = F.col(value) if isinstance(value, str) else value
    placed = placed.withColumn("_val", val)
    segment = Window.partitionBy("_part", *key).orderBy("_pos")
    upto = 0 if include_current else -1
    local = placed.withColumn("_local", agg("_val").over(segment.rowsBetween(Window.unboundedPreceding, upto)))
    spans = placed.groupBy("_part", *key).agg(agg("_val").alias("_span"))
    earlier = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_carry", agg("_span").over(earlier)).drop("_span")
    joined = _join_spans(local, spans, key)
    if how == "sum":
        combined = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), None).otherwise(
            F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0))
        )
    else:
        pick = F.greatest if how == "max" else F.least
        combined = pick("_local", "_carry")
    return joined.withColumn(out, combined).drop("_val", "_local", "_carry")


def prefix_aggregate(df: DataFrame, key: list[str], order: list[Column], value: str, how: str,
                     out: str, include_current: bool = True) -> DataFrame:
    """Running ``sum``, ``max`` or ``min`` of ``value`` over the earlier rows of each key.

    Rows are taken in ``order``; with ``include_current`` the row itself
    counts.  The first row of a key gets NULL when nothing precedes it.
    """
    placed = place(df, key, order)
    return prefix_aggregate_placed(placed, key, value, how, out, include_current).select(*df.columns, out)


def previous_values_placed(placed: DataFrame, key: list[str], cols: list[str], prefix: str = "prev_") -> DataFrame:
    """``previous_values`` over rows already placed by ``place``; keeps ``_part`` and ``_pos``."""
    segment = Window.partitionBy("_part", *key).orderBy("_pos")
    local = placed.withColumns({
        "_first_here": F.row_number().over(segment) == 1,
        **{f"_lag_{c}": F.lag(c).over(segment) for c in cols},
    })
    spans = placed.groupBy("_part", *key).agg(F.max_by(F.struct(*cols), "_pos").alias("_last"))
    earlier = Window.partitionBy(*key).orderBy("_part")
    spans = spans.withColumn("_carry", F.lag("_last").over(earlier)).drop("_last")
    joined = _join_spans(local, spans, key)
    prev = {
        f"{prefix}{c}": F.when(F.col("_first_here"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")) for c in cols
    }
    return joined.withColumns(prev).drop("_first_here", "_carry", *[f"_lag_{c}" for c in cols])


def previous_values(df: DataFrame, key: list[str], order: list[Column], cols: list[str],
                    prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>``: the values of the previous row of the same key in ``order``."""
    placed = place(df, key, order)
    out = previous_values_placed(placed, key, cols, prefix)
    return out.select(*df.columns, *[f"{prefix}{c}" for c in cols])


def interpolated_quantiles(df: DataFrame, group: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group, linear between neighbouring values.

    ``quantiles`` maps output columns to fractions.  Of ``n`` ascending values
    counted from 0, fraction ``q`` stands at position ``q * (n - 1)``.  The
    values are ranked by a global sort, so no group is held in one task.
    """
    ranked = number_rows(df.select(*group, value), group, [F.col(value).asc()], "_rank")
    counts = ranked.groupBy(*group).agg(F.max("_rank").alias("_n"))
    renamed = counts.select("_n", *[F.col(c).alias(f"_g_{i}") for i, c in enumerate(group)])
    same = F.lit(True)
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{i}"))
    rows = ranked.join(renamed, same, "inner")
    out = []
    for name, q in quantiles.items():
        at = F.lit(float(q)) * (F.col("_n") - 1)
        below = F.max(F.when(F.col("_rank") - 1 == F.floor(at), F.col(value)))
        above = F.max(F.when(F.col("_rank") - 1 == F.ceil(at), F.col(value)))
        part = F.max(at - F.floor(at))
        out.append((below + (above - below) * part).cast("double").alias(name))
    return rows.groupBy(*group).agg(*out)
