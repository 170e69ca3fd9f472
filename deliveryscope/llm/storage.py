"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


class Stored:
    """A result written once and read back, which cuts its lineage and survives lost executors."""

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.path = scratch_path(self.spark, name)
        df.write.parquet(self.path)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Delete the table again, once nothing is going to read it."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _numbers(file: str) -> list[str | int]:
    """A name cut up so that its numbers sort by value."""
    return [int(part) if part.isdecimal() else part for part in re.split(r"(\d+)", file)]


def with_stored_order(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the number of each row (0, 1, 2, ...) in the order in which Spark wrote the table.

    ``df`` is a Parquet table as read.  Spark reads its files in any order, but
    numbers them by the task that wrote them, and by file of that task.
    """
    located = df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    starts, start = [], 0
    for file, n in sorted(located.groupBy("_file").count().collect(), key=lambda size: _numbers(size[0])):
        starts.append((file, start))
        start += n
    begins = df.sparkSession.createDataFrame(starts, "_file string, _start long")
    return located.join(F.broadcast(begins), "_file").withColumn(name, F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")
