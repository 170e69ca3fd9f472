"""Stored tables of which a change rewrites only the parts that it touches.

A table is dealt into buckets by a hash of its key.  Each change writes new files
for the buckets it touches, into folders of their own, and then one small file
``commits/<number>.json``, which names the current folder of every bucket of every
table.  That file appears at once and whole, so readers see a change in all tables
or in none, and a change that stopped midway left nothing behind that counts.

Old folders and commits are kept; removing them is left to the owner of the
tables.  One process writes at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .fs import file_names, partition_values, read_text, remove_folder, write_once

BUCKETS = 64


class BucketedTables:
    """Tables under ``root``; ``tables`` gives the schema and the key column of each.

    ``buckets`` counts for new tables only.  A bucket is written by one task, so
    large tables need more of them.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[StructType, str]], buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self._new = json.dumps({"number": -1, "buckets": buckets, "folders": {name: {} for name in tables}, "note": {}})

    def last(self) -> dict:
        """The latest commit: its ``number`` (-1 before the first), the ``folders`` of each table and its ``note``."""
        commits = [int(name.removesuffix(".json")) for name in file_names(self.spark, f"{self.root}/commits") if name[0].isdigit()]
        return json.loads(read_text(self.spark, self._commit(max(commits)))) if commits else json.loads(self._new)

    def _commit(self, number: int) -> str:
        return f"{self.root}/commits/{number}.json"

    def _bucket(self, table: str) -> Column:
        return F.pmod(F.xxhash64(self.tables[table][1]), F.lit(self.last()["buckets"]))

    def touched(self, table: str, rows: DataFrame) -> list[int]:
        """The buckets of ``table`` that hold the keys of ``rows``."""
        return sorted(r[0] for r in rows.select(self._bucket(table)).distinct().collect())

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """The whole table, or some of its buckets."""
        folders = self.last()["folders"][table]
        wanted = folders if buckets is None else [str(b) for b in buckets if str(b) in folders]
        schema = self.tables[table][0]
        if not wanted:
            # The filter tells Spark that there are no rows, so that it leaves out joins with them.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{table}/{folders[b]}/bucket={b}" for b in wanted])

    def dealt(self, table: str, rows: DataFrame) -> DataFrame:
        """The rows with their ``bucket``, each bucket in one partition."""
        return rows.withColumn("bucket", self._bucket(table)).repartition("bucket")

    def write(self, table: str, rows: DataFrame) -> str:
        """Write new rows of a table, ``dealt`` already or not; they count once ``replace`` gets the returned folder."""
        folder = f"{self.last()['number'] + 1}-{uuid.uuid4().hex}"
        rows = rows if "bucket" in rows.columns else self.dealt(table, rows)
        rows.select(*self.tables[table][0].names, "bucket").write.partitionBy("bucket").parquet(f"{self.root}/{table}/{folder}")
        return folder

    def written(self, table: str, folder: str) -> DataFrame:
        """The rows that ``write`` has put into a folder."""
        schema = self.tables[table][0]
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/{folder}").select(*schema.names)

    def discard(self, table: str, folder: str) -> None:
        """Delete what ``write`` has just put into a folder, if it is not going to count."""
        remove_folder(self.spark, f"{self.root}/{table}/{folder}")

    def replace(self, changes: dict[str, tuple[DataFrame | str, list[int]]], note: dict) -> int:
        """Put new rows in the place of the named buckets of each table, all at once; returns the number of the commit.

        Instead of rows, a change can name the folder into which ``write`` has put them.
        """
        commit = self.last()
        commit["number"] += 1
        commit["note"] = note
        for table, (rows, buckets) in changes.items():
            folder = rows if isinstance(rows, str) else self.write(table, rows)
            folders = commit["folders"][table]
            for bucket in buckets:
                folders.pop(str(bucket), None)
            folders.update(dict.fromkeys(partition_values(self.spark, f"{self.root}/{table}/{folder}", "bucket"), folder))
        write_once(self.spark, self._commit(commit["number"]), json.dumps(commit))
        return commit["number"]

    def notes(self, field: str) -> DataFrame:
        """The notes of all commits, as ``version`` (the number of the commit) and ``field``, a list of whole numbers."""
        schema = f"number bigint, note struct<{field}: array<bigint>>"
        if self.last()["number"] < 0:
            return self.spark.createDataFrame([], f"version bigint, {field} array<bigint>")
        return self.spark.read.schema(schema).json(f"{self.root}/commits/*.json").select(F.col("number").alias("version"), f"note.{field}")
