"""Running totals over the parts of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 64


def before_each_part(parts: DataFrame, key: str, part: str, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all parts of the same ``key`` with smaller numbers.

    ``parts`` has one row for each key and part.  Parts are added up in blocks
    and the blocks among themselves, so no task sees all parts of a key.
    """
    parts = parts.withColumn("_block", F.floor(F.col(part) / BLOCK))
    blocks = parts.groupBy(key, "_block").agg(F.sum(amount).alias("_amount"))
    blocks = blocks.select(key, "_block", (F.sum("_amount").over(Window.partitionBy(key).orderBy("_block")) - F.col("_amount")).alias("_before"))
    within = F.sum(amount).over(Window.partitionBy(key, "_block").orderBy(part)) - F.col(amount)
    return parts.withColumn("_within", within).join(blocks, [key, "_block"]).withColumn(name, F.col("_before") + F.col("_within")).drop("_block", "_before", "_within")
