"""Exported search responses: one JSON object per page, many pages to a file.

A page states its ``export_id`` and ``page_no``, the ``total`` number of
issues and the ``issues`` themselves, each with ``id``, ``key`` and nested
``fields``.  Pages are stored one to a line, so that files can be split and
a large export is not a folder of tiny files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import ISSUE_FIELDS

# Trackers write ids as texts or as numbers; both are read.
PAGE = T.StructType([
    T.StructField("export_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("total", T.LongType()),
    T.StructField("issues", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()), T.StructField("key", T.StringType()), T.StructField("fields", ISSUE_FIELDS),
    ]))),
])


def read_search_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages of search responses; a page that cannot be read fails the job."""
    return spark.read.schema(PAGE).option("mode", "FAILFAST").json(path)


def page_documents(pages: DataFrame) -> DataFrame:
    """One row per issue document; a page without issues adds none."""
    return pages.select("export_id", "page_no", F.inline("issues")).select(
        "export_id", "page_no", F.col("id").cast("bigint").alias("issue_id"), F.col("key").alias("issue_key"), "fields"
    )


def page_totals(pages: DataFrame) -> DataFrame:
    """The number of issues each page states beside the number it holds."""
    return pages.select("export_id", "page_no", "total", F.coalesce(F.size("issues"), F.lit(0)).alias("found"))
