"""Subtask snapshot files: quoted CSV reading, ragged-line repair, loading and writing.

A snapshot file is 11 comma-separated columns under a Portuguese header.
Older extractors wrote titles with unquoted commas, so some lines carry more
than 11 fields; those are recovered by keeping five fields at each end and
rejoining the middle as the title.

The readers work on a table of lines ``(file_name, line_no, line)``, which
``csv_lines`` groups into quoted records.  Rejected lines go to a quarantine
with their reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import NA_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_HEADER
from ..functions import strip_ws
from .csv_lines import field_texts, quoted_records, read_lines, strip_marks
from .fs import exists

HEADER_TEXT = ",".join(SNAPSHOT_HEADER)
_INT = r"^[+-]?\d+$"


def read_snapshot_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Turn snapshot CSV files into ``(file_name, line_no, line)`` rows.

    ``file_name`` is the full path with the file's modification time, so files
    that share a base name, and later versions of one file, stay apart.
    """
    return read_lines(spark, paths)


def _na(c: Column) -> Column:
    return F.when(c.isin("N/A", ""), F.lit(None).cast("string")).otherwise(c)


def _typed_row(fields: Column) -> list[Column]:
    """The 11 snapshot columns from an array of 11 field texts."""
    out = []
    for i, name in enumerate(SNAPSHOT_COLUMNS):
        value = _na(fields[i])
        if name == "subtask_count":
            value = F.when(value.rlike(_INT), value.try_cast("int"))
        out.append(value.alias(name))
    return out


def classify_quoted_records(lines: DataFrame) -> DataFrame:
    """Every record with its outcome: ``reason`` is NULL when accepted."""
    recs = quoted_records(lines).withColumn("fields", field_texts("record"))
    header_ok = F.coalesce(F.col("header") == HEADER_TEXT, F.lit(False))
    skip = (F.col("line_no") == F.col("header_no")) | (F.col("record") == "") | (F.col("record") == HEADER_TEXT)
    n = F.size("fields")
    count_text = _na(F.col("fields")[9])
    reason = (
        F.when(~header_ok, F.lit("bad_header"))
        .when(F.col("unclosed"), F.lit("unclosed_quote"))
        .when(F.col("fields").isNull(), F.lit("malformed_quotes"))
        .when(n > 11, F.lit("too_many_fields"))
        .when(n < 11, F.lit("too_few_fields"))
        .when(count_text.isNotNull() & ~count_text.rlike(_INT), F.lit("bad_subtask_count"))
    )
    return recs.where(~skip).withColumn("reason", reason).withColumn("field_count", n)


def read_subtask_csv(lines: DataFrame) -> DataFrame:
    """Rows of snapshot files read with standard CSV quoting; rejects are left out."""
    ok = classify_quoted_records(lines).where(F.col("reason").isNull())
    return ok.select("file_name", "line_no", *_typed_row(F.col("fields")))


def quarantine_quoted(lines: DataFrame) -> DataFrame:
    """Records the quoted reader rejects, with file name, first line and reason."""
    bad = classify_quoted_records(lines).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "reason", "field_count", "record")


def repair_ragged_csv(lines: DataFrame) -> DataFrame:
    """Rows recovered line by line, ignoring quotes: five fields at each end, the title between."""
    lines = strip_marks(lines)
    parts = F.split(F.col("line"), ",", -1)
    kept = lines.where((F.col("line") != "") & (F.col("line") != HEADER_TEXT)).withColumn("_p", parts)
    kept = kept.where(F.size("_p") >= 11)
    n = F.size("_p")
    middle = strip_ws(F.array_join(F.slice("_p", 6, n - 10), ","))
    title = F.when(
        middle.startswith('"') & middle.endswith('"') & (F.length(middle) >= 2),
        F.substring(middle, F.lit(2), F.length(middle) - 2),
    ).otherwise(middle)
    fields = F.concat(F.slice("_p", 1, 5), F.array(title), F.slice("_p", n - 4, 5))
    return kept.select("file_name", "line_no", *_typed_row(fields))


def load_subtask_files(lines: DataFrame) -> DataFrame:
    """Typed snapshot rows from files: quoted records, plus ragged lines recovered.

    Records with more than 11 fields are replaced by the repaired line;
    every other reject stays in quarantine.  Each (file, first line)
    appears at most once.
    """
    checked = classify_quoted_records(lines)
    quoted = checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", F.lit("quoted").alias("source"), *_typed_row(F.col("fields"))
    )
    ragged = checked.where(F.col("reason") == "too_many_fields").select("file_name", "line_no")
    repaired = repair_ragged_csv(lines).join(ragged, ["file_name", "line_no"], "left_semi").select(
        "file_name", "line_no", F.lit("repaired").alias("source"), *SNAPSHOT_COLUMNS
    )
    return quoted.unionByName(repaired)


def quarantine_loaded(lines: DataFrame) -> DataFrame:
    """Records ``load_subtask_files`` leaves out, with their reason."""
    checked = quarantine_quoted(lines)
    repaired = repair_ragged_csv(lines).select("file_name", "line_no")
    recovered = checked.where(F.col("reason") == "too_many_fields").join(repaired, ["file_name", "line_no"], "left_semi")
    return checked.join(recovered.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")


def _append_new(rows: DataFrame, path: str) -> int:
    """Append rows whose (file_name, line_no) the table at ``path`` lacks; returns their number."""
    spark = rows.sparkSession
    if exists(spark, path):
        stored = spark.read.parquet(path).select("file_name", "line_no")
        rows = rows.join(stored, ["file_name", "line_no"], "left_anti")
    rows = rows.cache()
    added = rows.count()
    rows.write.mode("append").parquet(path)
    rows.unpersist()
    return added


def append_snapshot(loaded: DataFrame, table_path: str, quarantine: DataFrame | None = None,
                    quarantine_path: str | None = None) -> int:
    """Append loaded rows not yet in the snapshot table; a rerun of the same files adds nothing.

    Rejected lines are added to the quarantine in the same way, so those of
    earlier loads stay.  Returns the number of snapshot rows added.
    """
    added = _append_new(loaded, table_path)
    if quarantine is not None and quarantine_path is not None:
        _append_new(quarantine, quarantine_path)
    return added


def _csv_field(c: Column) -> Column:
    needs = c.contains(",") | c.contains('"') | c.contains("\n") | c.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def subtask_csv_records(snapshot: DataFrame) -> DataFrame:
    """CSV records of the 11-column snapshot per phase, header first.

    Missing parent, story, title and lake are written 'N/A'; other missing
    values are empty; fields with a comma, quote or line break are quoted.
    """
    parts = []
    for name in SNAPSHOT_COLUMNS:
        text = F.col(name).cast("string")
        if name in NA_COLUMNS:
            text = F.when(text.isNull() | (text == ""), F.lit("N/A")).otherwise(text)
        parts.append(_csv_field(F.coalesce(text, F.lit(""))))
    body = snapshot.select("phase", F.lit(False).alias("is_header"), F.concat_ws(",", *parts).alias("record"))
    headers = snapshot.select("phase").distinct().select(
        "phase", F.lit(True).alias("is_header"), F.lit(HEADER_TEXT).alias("record")
    )
    return headers.unionByName(body)


def write_subtask_csv(snapshot: DataFrame, out_dir: str) -> None:
    """Write one CSV file per phase under ``out_dir/phase=<phase>/``.

    Each phase written replaces that phase's earlier file; phases not in
    ``snapshot`` are left as they are.  A phase's records go to one task so
    that its file is a single CSV with the header first.
    """
    records = subtask_csv_records(snapshot)
    (
        records.repartition("phase")
        .sortWithinPartitions("phase", F.col("is_header").desc())
        .select("phase", "record")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("phase").text(out_dir)
    )


def read_csv_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records of the files that :func:`write_subtask_csv` wrote, as they stand there."""
    files = spark.read.schema("value string, phase string").text(out_dir).select(F.col("_metadata.file_path").alias("_path"), "phase").distinct()
    records = quoted_records(read_lines(spark, out_dir)).withColumn("_path", F.regexp_replace("file_name", "@[^@]*$", ""))
    return records.join(files, "_path").select("phase", (F.col("line_no") == F.col("header_no")).alias("is_header"), "record")
