"""File-system questions answered from listings, without reading table data.

A partitioned Parquet write makes a partition directory visible only when
its job commits, so the committed partitions of a table can be read from
the directory names alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def partition_values(spark: SparkSession, table_path: str, column: str) -> list[str]:
    """Values of ``column`` among the committed ``column=value`` directories of a table."""
    if not exists(spark, table_path):
        return []
    hpath, fs = _fs(spark, f"{table_path.rstrip('/')}/{column}=*")
    statuses = fs.globStatus(hpath) or []
    prefix = f"{column}="
    return [s.getPath().getName()[len(prefix):] for s in statuses if s.isDirectory()]


def max_partition(spark: SparkSession, table_path: str, column: str) -> int | None:
    """Largest integer partition value of a table, or None when it has none."""
    values = [int(v) for v in partition_values(spark, table_path, column)]
    return max(values) if values else None


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    hpath, fs = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all; fails if it exists."""
    hpath, fs = _fs(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all that it holds; only for folders that the caller has just made itself."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)
