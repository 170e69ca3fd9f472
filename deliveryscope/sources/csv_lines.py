r"""Quoted CSV files as a table of lines, grouped into records with Spark expressions.

Reading by lines keeps large files splittable, although a quoted field may
span lines.  A quote opens a field only at the field's start; elsewhere it is
ordinary text, as in ``fix 5" pipe``.  Whether a line starts inside a quoted
field depends on all lines before it, so each line is reduced to what it does
to that state: it leaves it, flips it, or sets it whatever it was.  Running
counts over the lines in file order then give the state before every line.

A quoted field that is never closed would swallow the rest of its file.  Its
lines are kept apart and marked ``unclosed`` instead of being joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ..operators.ordered import number_rows, place

_BOM = "\ufeff"
# Text inside quotes, up to a closing quote or the end; doubled quotes stay inside.
_INSIDE = r'(?:[^"]++|"")*+'
_BARE = r'[^",][^,]*+'
_QUOTED = rf'"{_INSIDE}"'
# Any finished field of a line, even with stray text behind its closing quote.
_FINISHED = rf'(?:{_QUOTED}[^,]*+|{_BARE}|(?=,|\z))'
_OPENS = rf'^(?:{_FINISHED},)*+"{_INSIDE}\z'
_STAYS_OPEN = rf'^{_INSIDE}\z|^{_INSIDE}"[^,]*+(?:,{_FINISHED})*+,"{_INSIDE}\z'
# A record with every field well formed, and its fields, each behind a comma.
_RECORD = rf'^(?:,(?:{_QUOTED}(?=,|\z)|{_BARE}|(?=,|\z)))++\z'
_FIELD = rf',({_QUOTED}|{_BARE}|)'


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as ``(file_name, line_no, line)``; a missing path fails the job.

    ``file_name`` names one version of one file: its full path, an '@' and the
    time of its last change.  Lines end at a newline; a carriage return stays.
    Large files are read by many tasks, and a line's number comes from its
    split's start and its place in the split.
    """
    changed = F.date_format("_metadata.file_modification_time", "yyyy-MM-dd'T'HH:mm:ss.SSS")
    raw = spark.read.text(paths, lineSep="\n").select(
        F.concat("_metadata.file_path", F.lit("@"), changed).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    numbered = number_rows(raw, ["file_name"], [F.col("_split").asc(), F.col("_seq").asc()], "line_no")
    return numbered.select("file_name", "line_no", "line")


def _marked(lines: DataFrame) -> DataFrame:
    """Lines without the file's byte-order mark; ``_crlf`` where its lines end in a carriage return too."""
    # Rows equal in (file_name, line_no) are copies of one line.
    lines = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    files = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"), F.min_by(F.col("line").endswith("\r"), "line_no").alias("_crlf")
    )
    lines = lines.join(files, "file_name")
    marked = (F.col("line_no") == F.col("header_no")) & F.col("line").startswith(_BOM)
    return lines.withColumn("line", F.when(marked, F.expr("substring(line, 2)")).otherwise(F.col("line")))


def _line_end(text: str) -> Column:
    return F.when(F.col("_crlf"), F.regexp_replace(text, r"\r\z", "")).otherwise(F.col(text))


def strip_marks(lines: DataFrame) -> DataFrame:
    """Lines without byte-order marks and without the carriage returns of files that end lines so."""
    return _marked(lines).select("file_name", "line_no", _line_end("line").alias("line"))


def _scanned(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Add what the rows before each row do to the quote state, for ``_inside``.

    ``_opens`` and ``_stays`` say whether a row ends inside quotes when it
    starts outside and inside them.  Where both agree, the row sets the state;
    where it opens but does not stay, it flips it.
    """
    flips = (F.col("_opens") & ~F.col("_stays")).cast("bigint")
    rows = rows.withColumn("_flipped", F.sum(flips).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sets = F.when(F.col("_opens") == F.col("_stays"), F.col("_opens").cast("bigint") + F.col("_flipped"))
    known = F.last(sets, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumns({"_known": known, "_flipped": F.col("_flipped") - flips})


def _inside(entry: Column) -> Column:
    """Whether a scanned row starts inside quotes, if the first row starts in state ``entry`` (0 or 1)."""
    return (F.coalesce(F.col("_known"), entry) + F.col("_flipped")) % 2 == 1


def _file_parts(lines: DataFrame) -> DataFrame:
    """One row per file and partition: its quote state at the start and the record that runs into it."""
    parts = lines.groupBy("file_name", "_part").agg(
        F.max(F.struct("_pos", "_ends_0", "_ends_1")).alias("e"),
        F.max("_record_0").alias("_last_0"), F.max("_record_1").alias("_last_1"),
    ).select("file_name", "_part", "_last_0", "_last_1", F.col("e._ends_0").alias("_opens"), F.col("e._ends_1").alias("_stays"))
    order = Window.partitionBy("file_name").orderBy("_part")
    parts = _scanned(parts, order).withColumn("_entry", _inside(F.lit(0))).withColumns({
        "_last": F.when(F.col("_entry"), F.col("_last_1")).otherwise(F.col("_last_0")),
        "_ends": F.when(F.col("_entry"), F.col("_stays")).otherwise(F.col("_opens")),
    })
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return parts.select(
        "file_name", "_part", "_entry",
        F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_running"),
        F.when(F.last("_ends").over(whole), F.max("_last").over(whole)).alias("_open_from"),
    )


def quoted_records(lines: DataFrame) -> DataFrame:
    """Lines grouped into records by standard CSV quoting.

    Returns ``file_name``, ``line_no`` (the record's first line), ``record``,
    ``unclosed`` (one row per line of a quoted field that never ends), and the
    file's first line in ``header``, numbered ``header_no``.
    """
    lines = _marked(lines).withColumns({
        "_opens": F.col("line").rlike(_OPENS), "_stays": F.col("line").rlike(_STAYS_OPEN),
    })
    placed = place(lines, ["file_name"], [F.col("line_no").asc()])
    # Within a partition, each line is followed from both states that its first line may start in.
    order = Window.partitionBy("file_name", "_part").orderBy("_pos")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    scanned = _scanned(placed, order)
    for state in (0, 1):
        inside = _inside(F.lit(state))
        scanned = scanned.withColumns({
            f"_record_{state}": F.max(F.when(~inside, F.col("line_no"))).over(upto),
            f"_ends_{state}": F.when(inside, F.col("_stays")).otherwise(F.col("_opens")),
        })
    placed_lines = scanned.join(_file_parts(scanned), ["file_name", "_part"])
    started = F.greatest("_running", F.when(F.col("_entry"), F.col("_record_1")).otherwise(F.col("_record_0")))
    unclosed = F.coalesce(F.col("line_no") >= F.col("_open_from"), F.lit(False))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]), "\n")
    records = placed_lines.groupBy(
        "file_name", F.when(unclosed, F.col("line_no")).otherwise(started).alias("_start"),
        unclosed.alias("unclosed"), "header_no", "_crlf",
    ).agg(text.alias("record")).withColumn("record", _line_end("record"))
    headers = placed.where(F.col("line_no") == F.col("header_no")).select("file_name", _line_end("line").alias("header"))
    return records.withColumnRenamed("_start", "line_no").drop("_crlf").join(headers, "file_name", "left")


def field_texts(record: str) -> Column:
    """Field texts of a CSV record, quotes resolved; NULL where text follows a closing quote."""
    led = F.concat(F.lit(","), F.col(record))

    def value(field: Column) -> Column:
        body = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.startswith('"'), F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.when(led.rlike(_RECORD), F.transform(F.regexp_extract_all(led, F.lit(_FIELD), 1), value))
