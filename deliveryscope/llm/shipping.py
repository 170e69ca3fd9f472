"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parent.parent
_sent: dict[str, tempfile.TemporaryDirectory] = {}


def send_package(spark: SparkSession) -> None:
    """Send the package to the executors of this application, once.

    Functions that run in Python workers refer to modules of the package by
    name.  Where it is installed on every machine this changes nothing.
    """
    application = spark.sparkContext.applicationId
    if application in _sent:
        return
    folder = tempfile.TemporaryDirectory(prefix="package-")
    shutil.copytree(_PACKAGE, Path(folder.name, "tree", _PACKAGE.name), ignore=shutil.ignore_patterns("__pycache__", "*.sql"))
    spark.sparkContext.addPyFile(shutil.make_archive(str(Path(folder.name, _PACKAGE.name)), "zip", Path(folder.name, "tree")))
    _sent[application] = folder
