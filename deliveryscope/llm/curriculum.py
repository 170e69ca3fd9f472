"""Mixing sources to target weights that change while training goes on.

Each source has a weight and a schedule that says how strongly it is wanted
at each point of training.  The integral of the schedule is the source's
cumulative demand for words.  The documents of a source are lined up in a
fixed shuffled order; where a document lies in that line says how much demand
must have built up before it is used, and inverting the integral gives its
position in training.  Sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .numbering import before_each_part

#: Sources in ascending order of their names take these weights in turn.
WEIGHTS = (5, 2, 1)
#: Strength at points of training from 0 to 1, linear in between, for each of the weights.
SCHEDULES = (((0.0, 0.6), (1.0, 1.4)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 1.4), (0.5, 1.0), (1.0, 0.6)))
MOST_REPEATS = 3
#: Parts into which the line of each source is cut, so that no task orders a whole source.
PARTS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def _training_position(share: Column, schedule: Sequence[tuple[float, float]]) -> Column:
    """Point of training at which ``share`` (0 to 1) of the schedule's integral has built up."""
    pieces = [(t0, t1, w0, w1, (t1 - t0) * (w0 + w1) / 2) for (t0, w0), (t1, w1) in zip(schedule, schedule[1:])]
    whole = sum(area for *_, area in pieces)
    position, before = F.lit(float(schedule[-1][0])), whole
    for t0, t1, w0, w1, area in reversed(pieces):
        before -= area
        wanted = F.greatest(share * whole - before, F.lit(0.0))
        slope = (w1 - w0) / (t1 - t0)
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * wanted, F.lit(0.0)))
        within = F.when(wanted > 0, 2 * wanted / (w0 + root)).otherwise(0.0)
        position = F.when(share * whole < before + area, t0 + within).otherwise(position)
    return position


def _in_turn(row: Column, values: Sequence[Column]) -> Column:
    """The value for a row number, taking ``values`` in turn."""
    chosen = values[0]
    for i, value in enumerate(values[1:], 1):
        chosen = F.when(row % len(values) == i, value).otherwise(chosen)
    return chosen


def mix_sources(docs: DataFrame, *, keep: Sequence[str] = ("doc_id",), id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: Sequence[float] = WEIGHTS,
                schedules: Sequence[Sequence[tuple[float, float]]] = SCHEDULES, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Plan a mix as large as all documents together, one row for each document.

    A document's ``size`` is its number of words.  The sources share the sum
    of all sizes by weight, but none gets more than ``most_repeats`` times its
    own size; what is left over goes to the others by weight.  Returned next to
    the ``keep`` columns:

    * ``size``, ``source_size`` and the source's ``target``;
    * ``taken``: words that the mix takes from the document, repeats counted;
    * ``positions``: points of training (0 to 1) of its copies, in order.

    A source is used up in whole documents, so it misses its target by half a
    document at most.  A null text has size 0; documents without words are
    kept once at most and take nothing.  Null is a source of its own, after all
    others.  Repeated rows are mixed as separate documents.  Kept columns named
    like a result give way to it.  Reruns agree: the order within a source
    depends on ids and sizes alone.
    """
    order = F.xxhash64(docs[id_column].cast("string"), F.lit("order"))
    rows = docs.select(
        F.struct(*(docs[c] for c in keep)).alias("kept"), docs[id_column].alias("id"),
        F.coalesce(F.concat(F.lit("="), docs[source_column].cast("string")), F.lit("")).alias("source"),
        F.coalesce(F.regexp_count(docs[text_column], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("order", "size"), F.lit(PARTS)))

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    starts = before_each_part(parts, "source", "part", "part_size", "part_start")

    # one row a source from here to `targets`
    by_name = Window.orderBy(F.col("source") == "", "source")
    row = F.row_number().over(by_name) - 1
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size")).withColumn("turn", row)
    sources = sources.withColumn("weight", _in_turn(F.col("turn"), [F.lit(float(w)) for w in weights]))
    sources = sources.withColumn("most", F.col("source_size") * float(most_repeats))
    # with sources in the order in which they reach their limit, the level at which the rest shares is the largest of these
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source")
    ahead = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - ahead) / rest)
    level = F.max("level").over(everything)
    targets = sources.withColumn("target", F.greatest(F.least("most", level * F.col("weight")), F.lit(0.0)))
    starts = starts.join(targets.select("source", "source_size", "turn", "target"), "source")

    within = Window.partitionBy("source", "part").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["source", "part"])
    middle = F.col("part_start") + F.col("before") + F.col("size") / 2
    middles = F.array(*(middle + F.col("source_size") * i for i in range(most_repeats)))
    used = F.filter(middles, lambda at: at <= F.col("target"))
    used = F.when(F.col("size") > 0, used).otherwise(F.slice(used, 1, 1))
    placed = placed.withColumn("used", used)
    positions = F.transform("used", lambda at: _in_turn(F.col("turn"), [
        _training_position(F.when(F.col("target") > 0, at / F.col("target")).otherwise(0.0), s) for s in _cycle(schedules, len(weights))]))
    made = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
            "taken": F.col("size") * F.size("used"), "positions": positions}
    return placed.select(*(F.col("kept").getField(c).alias(c) for c in keep if c not in made), *(v.alias(k) for k, v in made.items()))


def _cycle(values: Sequence, length: int) -> list:
    return [values[i % len(values)] for i in range(length)]


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: a row of ``docs`` for each copy, range-sorted by position in training.

    Takes the options of :func:`mix_sources`; documents that the mix leaves
    out are absent.  The columns are those of ``docs``, all kept as they are.
    """
    wrapped = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"),
                          *(docs[options.get(k, v)].alias(v) for k, v in
                            (("id_column", "doc_id"), ("text_column", "text"), ("source_column", "source"))))
    chosen = {k: v for k, v in options.items() if k in ("weights", "schedules", "most_repeats")}
    mixed = mix_sources(wrapped, keep=("document", "doc_id"), **chosen)
    copies = mixed.select("document", "doc_id", F.explode("positions").alias("position"))
    return copies.orderBy("position", "doc_id").select("document.*")
