"""Tables that are replaced as a whole, without deleting anything.

Each replacement is written to a folder of its own under ``path`` and counts once a
small file names it.  So a stop midway leaves the earlier version in place, and
whoever reads that version can go on.  Removing old versions is left to the owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .fs import file_names, read_text, write_once


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name) for name in file_names(spark, f"{path}/versions") if name.isdigit())


def newest_version(spark: SparkSession, path: str) -> DataFrame:
    """The table as last replaced."""
    path = path.rstrip("/")
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no table has been stored at {path}")
    return spark.read.parquet(f"{path}/{read_text(spark, f'{path}/versions/{versions[-1]}')}")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` as the newest version of the table at ``path`` and read them back."""
    spark, path = rows.sparkSession, path.rstrip("/")
    folder = f"data-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/{folder}")
    write_once(spark, f"{path}/versions/{max(_versions(spark, path), default=0) + 1}", folder)
    return spark.read.parquet(f"{path}/{folder}")
