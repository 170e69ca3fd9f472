"""Language identification with character language models.

For every language, an interpolated Kneser-Ney model gives the probability of
each character after the three before it.  Counts of four-character sequences
come from the whole corpus; shorter contexts count in how many different
surroundings a sequence occurs, not how often.  A text gets the language whose
model needs the fewest nats for a character of it.

A word is scored once for each worker and then looked up, so contexts do not
reach across white space.
"""

from __future__ import annotations

import re
import string
import sys
import tempfile
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shipping import send_package
from .storage import Stored
from .words import WordIndex, small_batches

ORDER = 4
#: Symbols take 15 bits, so that a sequence fits a 64-bit integer.  Characters below ``WIDE`` are a symbol each.  All others
#: are two, as there are too many of them: one for the block of ``BLOCK`` characters they lie in, and one for their place there.
BITS = 15
WIDE, BLOCK = 0x7000, 2048
ALPHABET = WIDE + BLOCK + sys.maxunicode // BLOCK + 1
DISCOUNT = 0.75
#: Columns of a model's table, with the types of their arrays.  A key is the code of a sequence below its kind: 0 to 3 for
#: contexts of that many characters, 4 to 7 for sequences of one to four.
COLUMNS = {"key": np.int64, "lang": np.int16, "cost": np.float32}
_WIDE = re.compile(f"[{chr(WIDE)}-{chr(sys.maxunicode)}]")
WORDS_COUNTED = 50_000
WORDS_KEPT = 200_000
WORDS_AT_ONCE = 5_000
UNKNOWN = "und"
#: Executors that start later still fetch models from here.
_folders: list[tempfile.TemporaryDirectory] = []


def _two_symbols(wide: re.Match) -> str:
    block, place = divmod(ord(wide[0]), BLOCK)
    return chr(WIDE + BLOCK + block) + chr(WIDE + place)


def _sequences(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all sequences of four symbols of the words, and how many each word has.

    A word is preceded by three blanks and followed by one, in lower case and
    without punctuation around it.  No two characters share their symbols.
    """
    bare = [_WIDE.sub(_two_symbols, word.strip(string.punctuation).lower()) for word in words]
    text = "   " + "".join(word + "    " for word in bare)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    sequence = np.zeros(len(codes) - ORDER + 1, np.int64)
    for i in range(ORDER):
        sequence = sequence << BITS | codes[i : len(codes) - ORDER + 1 + i]
    lengths = np.array([len(word) for word in bare]) + 1  # the blank after a word is predicted, too
    starts = np.cumsum(lengths + 3) - lengths - 3
    return sequence[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())], lengths


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of each sequence by language, summed up in parts."""
    words: dict[str, Counter] = {}

    def emit() -> Iterator[pa.RecordBatch]:
        for lang, counter in words.items():
            sequences, lengths = _sequences(list(counter))
            found, at = np.unique(sequences, return_inverse=True)
            n = np.bincount(at, np.repeat(np.fromiter(counter.values(), np.int64, len(counter)), lengths)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found), pa.array(n)], names=["lang", "code", "n"])
        words.clear()

    for batch in small_batches(batches):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words.setdefault(lang, Counter()).update(text.as_py().split())
        if sum(map(len, words.values())) > WORDS_COUNTED:
            yield from emit()
    yield from emit()


class LanguageModel:
    """Log-probabilities of sequences in sorted arrays, each with its language.

    The arrays lie in files that Spark brings to every machine.  Workers map
    them into memory and share them, so a model can be larger than memory.
    """

    def __init__(self, languages: list[str], usual: np.ndarray, files: dict[str, str]):
        self.languages, self.usual, self.files = languages, usual, files

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.languages, self.usual, self.files)

    @cached_property
    def table(self) -> dict[str, np.ndarray]:
        return {column: np.asarray(np.memmap(SparkFiles.get(name), COLUMNS[column], "r")) for column, name in self.files.items()}

    def word_costs(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats that each word takes in each language, and characters counted."""
        sequences, lengths = _sequences(words)
        sequences, at = np.unique(sequences, return_inverse=True)
        cost = np.full((len(sequences), len(self.languages)), np.log(ALPHABET))
        for order in range(1, ORDER + 1):
            row, lang, backoff = self._find((sequences >> BITS) % (1 << BITS * (order - 1)), order - 1)
            cost[row, lang] += backoff
            row, lang, seen = self._find(sequences % (1 << BITS * order), order - 1 + ORDER)
            cost[row, lang] = seen
        return np.add.reduceat(cost[at], np.cumsum(lengths) - lengths), lengths

    def _find(self, codes: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``codes`` of those that the model knows, with language and cost; one entry for each language."""
        wanted = codes | kind << BITS * ORDER
        first, end = (np.searchsorted(self.table["key"], wanted, side) for side in ("left", "right"))
        n = end - first
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(np.arange(len(codes)), n), self.table["lang"][entry], self.table["cost"][entry]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns of each batch as the bytes of an array."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([column.to_numpy().tobytes()], pa.binary()) for column in batch.columns], names=list(COLUMNS))


def _send_table(table: DataFrame) -> dict[str, str]:
    """Write the sorted table to a file for each column, part by part, and send these to the executors."""
    spark = table.sparkSession
    folder = tempfile.TemporaryDirectory(prefix="languages-")
    _folders.append(folder)
    files = {column: f"{Path(folder.name).name}.{column}" for column in COLUMNS}
    with ExitStack() as opened:
        written = [opened.enter_context(open(Path(folder.name, name), "wb")) for name in files.values()]
        for part in table.mapInArrow(_packed, ", ".join(f"{column} binary" for column in COLUMNS)).toLocalIterator():
            for file, column in zip(written, part):
                file.write(column)
    for name in files.values():
        spark.sparkContext.addFile(str(Path(folder.name, name)))
    return files


def learn_languages(docs: DataFrame, *, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count the whole corpus and build the models.

    Every document with a text and a language counts.  Without such documents
    the model knows no language.  The sequences of each length are written once,
    since the probabilities of the next length build on them.
    """
    send_package(docs.sparkSession)
    known = docs.select(docs[language_column].cast("string").alias("lang"), docs[text_column].alias("text")).dropna()
    counts = known.mapInArrow(_count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    stored = [Stored(counts, "language-counts")]
    by_order = {ORDER: stored[0].df}
    for order in range(ORDER - 1, 0, -1):
        longer = by_order[order + 1]
        by_order[order] = longer.groupBy("lang", (F.col("code") % (1 << BITS * order)).alias("code")).agg(F.count("*").alias("n"))
    shorter = None
    rows = []
    for order in range(1, ORDER + 1):
        context = F.shiftright("code", BITS)
        around = Window.partitionBy("lang", "context")
        table = by_order[order].withColumn("context", context).withColumn("total", F.sum("n").over(around)).withColumn("kinds", F.count("*").over(around))
        table = table.withColumn("free", DISCOUNT * F.col("kinds") / F.col("total"))
        if shorter is None:
            table = table.withColumn("below", F.lit(1 / ALPHABET))
        else:
            table = table.withColumn("suffix", F.col("code") % (1 << BITS * (order - 1)))
            table = table.join(shorter.select("lang", F.col("code").alias("suffix"), F.col("p").alias("below")), ["lang", "suffix"])
        table = table.withColumn("p", (F.col("n") - DISCOUNT) / F.col("total") + F.col("free") * F.col("below"))
        stored.append(Stored(table.select("lang", "code", "context", "n", "total", "free", "p"), "language-sequences"))
        table = stored[-1].df
        shorter = table.select("lang", "code", "p")
        rows.append(table.select(F.lit(order - 1 + ORDER).alias("kind"), "lang", "code", (-F.log("p")).alias("cost")))
        rows.append(table.groupBy("lang", "context").agg((-F.log(F.max("free"))).alias("cost"))
                    .select(F.lit(order - 1).alias("kind"), "lang", F.col("context").alias("code"), "cost"))
    everything = rows[0]
    for more in rows[1:]:
        everything = everything.union(more)
    usual = {row.lang: row.cost for row in table.groupBy("lang").agg((F.sum(F.col("n") * -F.log("p")) / F.sum("n")).alias("cost")).collect()}
    languages = sorted(usual)
    number = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    key = F.shiftleft(F.col("kind").cast("long"), BITS * ORDER).bitwiseOR(F.col("code"))
    files = _send_table(everything.select(key.alias("key"), number.cast("short").alias("lang"), F.col("cost").cast("float")).orderBy("key", "lang"))
    for intermediate in stored:
        intermediate.drop()
    return LanguageModel(languages, np.array([usual[lang] for lang in languages]), files)


class LanguageScorer:
    """Applies a model to batches of texts and remembers the costs of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.words, self.cost, self.length = WordIndex(), np.empty((0, len(self.model.languages))), np.empty(0)

    def score(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Best language of each text, its share of belief, and its nats per character above the usual."""
        if len(self.words) > WORDS_KEPT:
            self.forget()
        parts = []
        for text in texts:
            words = (text or "").split() or [""]
            parts.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
        if not parts or not self.model.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        fresh = self.words.take_fresh()
        if fresh:
            found = [self.model.word_costs(fresh[i : i + WORDS_AT_ONCE]) for i in range(0, len(fresh), WORDS_AT_ONCE)]
            self.cost = np.concatenate([self.cost, *(cost for cost, _ in found)])
            self.length = np.concatenate([self.length, *(length for _, length in found)])
        words, starts = np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])
        length = np.add.reduceat(self.length[words], starts)
        rate = np.add.reduceat(self.cost[words], starts) / length[:, None]
        best = rate.argmin(axis=1)
        # neighbouring characters tell much the same, so belief grows with the root of the length
        belief = 1 / np.exp((rate.min(axis=1, keepdims=True) - rate) * np.sqrt(length)[:, None]).sum(axis=1)
        lettered = np.array([any(map(str.isalpha, text or "")) for text in texts])
        langs = [self.model.languages[b] if has else UNKNOWN for b, has in zip(best.tolist(), lettered.tolist())]
        return langs, np.where(lettered, belief, 0.0), rate.min(axis=1) - self.model.usual[best] - SURPRISE / np.sqrt(length)


#: A text is in none of the learned languages when each of its characters takes ``EXCESS`` nats more than
#: usual; texts of few characters vary more, and may take more by ``SURPRISE`` over the root of their length.
EXCESS = 1.5
SURPRISE = 8.0


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every whole text: the id column, ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    ``lang_pred`` is ``und``, with score 0 and not accepted, for a text that is
    null or has no letters, and for all texts if the model knows no language.
    ``accepted`` is false as well when the text is far from what its nearest
    language usually looks like.  Equal costs go to the first language by name.
    """
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema[id_column], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("accepted", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = LanguageScorer(shared.value)
        for batch in small_batches(batches):
            langs, belief, excess = scorer.score(batch.column(1).to_pylist())
            accepted = pa.array([lang != UNKNOWN for lang in langs], pa.bool_()), pa.array(excess <= EXCESS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(belief), pc.and_(*accepted)], names=schema.names)

    return docs.select(docs[id_column], docs[text_column].alias("_text")).mapInArrow(run, schema)


def keep_known_languages(docs: DataFrame, model: LanguageModel, *, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is accepted as one of the learned languages."""
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = LanguageScorer(shared.value)
        for batch in small_batches(batches):
            langs, _, excess = scorer.score(batch.column(at).to_pylist())
            yield batch.filter(pa.array([lang != UNKNOWN and e <= EXCESS for lang, e in zip(langs, excess.tolist())], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
