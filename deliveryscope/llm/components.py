"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Stored


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the integer columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for each node that is linked to a smaller one; the smallest
    node of a component and nodes without links are absent.

    Every pass links the neighbours of each node to the smallest of them, first
    the larger neighbours and then the smaller ones, until only stars around
    the smallest nodes remain; their number grows with the logarithm of the
    longest chain.  Each pass is written to shared storage, and only the last
    one stays there.
    """
    stars = Stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _digest(stars.df)
    while before[0]:
        both = stars.df.union(stars.df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        passed, stars = stars, Stored(smaller.select("link.*").where("a != b").distinct(), "links")
        passed.drop()
        after = _digest(stars.df)
        if after == before:
            break
        before = after
    return stars.df.select(F.col("a").alias("node"), F.col("b").alias("component"))
