"""Planned stories that lost snapshot stories most likely belong to.

A snapshot story whose tag is missing or mistyped joins no plan row, so its work
counts for nothing, while its planned story looks as if nobody had begun it.  Both
are matched by the words they share.

No title meets every plan row.  Two texts that share half of their words also share
one of the rarest words of each, so these words alone bring pairs together
(prefix filtering), and only such pairs are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from ..functions import story_id_of_title
from .views import clean_plan, clean_snapshot, join_on

SIMILAR = 0.5


def words_of(text: Column) -> Column:
    """The distinct lower-cased runs of letters and digits in a text, sorted."""
    return F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)))


def _rarest(sets: DataFrame, frequency: DataFrame, similar: float) -> DataFrame:
    """Each set of words beside those of its rarest words of which a similar set must have one."""
    size = F.size("words")
    ranked = sets.withColumn("word", F.explode("words")).join(frequency, ["phase", "word"]).groupBy("phase", "words").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked")
    )
    needed = (size - F.ceil(size * F.lit(similar)) + 1).cast("int")
    return ranked.select("phase", "words", F.explode(F.slice(F.col("ranked.word"), F.lit(1), needed)).alias("word"))


def similar_sets(left: DataFrame, right: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Pairs of word sets of one phase whose shared words make up ``similar`` or more of the words in either.

    Both sides have ``phase`` and ``words``; the result has ``phase``,
    ``words``, ``other`` and ``similarity``.
    """
    left, right = (side.select("phase", "words").distinct() for side in (left, right))
    frequency = left.unionByName(right).select("phase", F.explode("words").alias("word")).groupBy("phase", "word").agg(F.count(F.lit(1)).alias("n"))
    others = _rarest(right, frequency, similar).withColumnRenamed("words", "other")
    sizes = F.least(F.size("words"), F.size("other")) >= F.greatest(F.size("words"), F.size("other")) * F.lit(similar)
    pairs = _rarest(left, frequency, similar).join(others, ["phase", "word"]).where(sizes).select("phase", "words", "other").distinct()
    shared = F.size(F.array_intersect("words", "other")) / F.size(F.array_union("words", "other"))
    return pairs.withColumn("similarity", shared).where(F.col("similarity") >= similar)


def suggest_story_links(snapshot: DataFrame, plan: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """The planned story that each lost story title of a phase resembles most.

    Lost titles have no story id, or one that is not planned; they can only be
    linked to planned stories that no snapshot row belongs to.  Where several are
    equally similar, ``candidates`` counts them and none is suggested.
    """
    story = ["phase", "story_id"]
    titles = clean_snapshot(snapshot).where(F.col("story_title").isNotNull()).groupBy("phase", "story_title").agg(
        F.count(F.lit(1)).alias("subtasks")
    ).select("*", story_id_of_title("story_title").alias("story_id"), words_of(F.col("story_title")).alias("words"))
    planned = clean_plan(plan, rules).where(F.col("story_id").isNotNull()).select(
        *story, words_of(F.concat_ws(" ", "plan_id", "title")).alias("words")
    ).distinct()
    lost = titles.join(planned.select(*story).distinct(), story, "left_anti")
    idle = planned.join(titles.select(*story).distinct(), story, "left_anti")

    pairs = similar_sets(lost, idle)
    found = pairs.join(idle.withColumnRenamed("words", "other"), ["phase", "other"])
    per_score = found.groupBy("phase", "words", "similarity").agg(
        F.count_distinct("story_id").alias("candidates"), F.min("story_id").alias("story_id")
    )
    best = per_score.groupBy("phase", "words").agg(F.max(F.struct("similarity", "candidates", "story_id")).alias("best"))
    return join_on(lost, best, ["phase", "words"], "left").select(
        "phase", "story_title", "subtasks", F.col("best.similarity").alias("similarity"),
        F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.story_id")).alias("suggested_id"),
    )
