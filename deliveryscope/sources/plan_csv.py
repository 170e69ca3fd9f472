"""Hand-kept delivery plans: one CSV file per phase, its columns found by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import na_to_null

# Our column names and those in the files' headers.
PLAN_HEADER = {"plan_id": "id_historia", "title": "titulo", "lake": "lake", "due_raw": "data_fim"}


def _read_plan_file(spark: SparkSession, phase: str | None, path: str) -> DataFrame:
    rows = spark.read.csv(path, header=True, multiLine=True, escape='"', mode="FAILFAST")
    missing = [name for name in PLAN_HEADER.values() if name not in rows.columns]
    if missing:
        raise ValueError(f"{path} lacks plan columns: {', '.join(missing)}")
    return rows.select(F.lit(phase).cast("string").alias("phase"), *[na_to_null(f"`{n}`").alias(c) for c, n in PLAN_HEADER.items()])


def read_plan_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Plan lines of each phase's file, as texts; ``files`` maps phases to paths.

    Columns may come in any order, with others beside them.  Empty fields and
    'N/A' are NULL.  A file without one of the columns, or with a line that is
    no proper CSV, fails the job.
    """
    return reduce(DataFrame.unionByName, [_read_plan_file(spark, phase, path) for phase, path in files.items()])
