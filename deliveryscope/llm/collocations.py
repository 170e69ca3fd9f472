"""Phrases whose words belong together, from exact counts of all phrases of up to five words.

Counts are kept in weighted acyclic automata.  Each path from the start of an
automaton spells a phrase, and the weight of the state that it reaches is the
number of times the phrase occurs.  A task sorts the word sequences of its
documents and builds the automaton of this shard from them in one go, because
sequences with a common beginning are neighbours.  The automata are cut into
ranges of phrases, and for each range the parts of all shards are united: equal
paths become one, and their weights are added up.

Phrases that occur often enough leave the automata as rows.  They are composed
with the counts of their own parts, which tells how much more often the parts
meet than chance would have it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shipping import send_package
from .storage import Stored
from .words import WordIndex, small_batches

LONGEST = 5
LEAST = 100
TOP = 2000
#: Word sequences in one automaton of a shard, and about as many in each united range.  Larger ones need more memory and send fewer, larger parts.
SHARD = 1_500_000
#: Sequences drawn for each range to place its limits; they decide how even the ranges are, not what is counted.
DRAWN = 30
PARTS = 64

_UPPER = bytes(range(65, 91))
#: Lower-cases A to Z, and turns every character that ends a piece into a line feed and tabs into spaces.
_PLAIN = bytes.maketrans(_UPPER + b".,;:!?\x0b\x0c\x0d\x09", _UPPER.lower() + b"\n" * 9 + b" ")


_PARTS = pa.schema({"lang": pa.string(), "number": pa.int32(), "words": pa.binary(), "arcs": pa.list_(pa.binary()), "counts": pa.binary()})


def _packed(columns: list[np.ndarray], largest: int) -> list[np.ndarray]:
    """The same order and equality in fewer columns: as many small numbers as fit share one of 64 bits."""
    bits = max(1, int(largest).bit_length())
    together = 64 // bits
    keys = []
    for start in range(0, len(columns), together):
        key = np.zeros(len(columns[0]), np.uint64)
        for column in columns[start : start + together]:
            key = key << np.uint64(bits) | column.astype(np.uint64)
        keys.append(key)
    return keys


def _changes(columns: list[np.ndarray]) -> np.ndarray:
    """For sorted rows, whether each differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _small(numbers: np.ndarray) -> bytes:
    """Numbers in the narrowest type that holds them, compressed."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return kind.char.encode() + zstandard.compress(numbers.astype(kind).tobytes(), 1)


def _numbers(stored: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(stored[1:]), np.dtype(stored[:1].decode())).astype(np.int64)


class Automaton:
    """An acyclic automaton that counts word sequences.

    ``columns[i]`` holds the number of the i-th word of each sequence, 0 after its
    end, and ``counts`` how often each sequence occurs.  The sequences are sorted,
    so each state, a common beginning, is a range of rows.
    """

    def __init__(self, words: list[bytes], columns: list[np.ndarray], counts: np.ndarray):
        """``words[i]`` is the word with the number i + 1; the sequences may repeat and come in any order."""
        keys = _packed(columns, len(words))
        order = np.lexsort(keys[::-1])
        first = np.flatnonzero(_changes([key[order] for key in keys]))
        self.words = words
        self.columns = [column[order[first]] for column in columns]
        self.counts = np.add.reduceat(counts[order], first) if len(order) else counts

    @classmethod
    def of_pieces(cls, ids: np.ndarray, words: list[bytes]) -> Automaton:
        """Count the sequences from every word on; 0 ends a piece."""
        ids = np.append(ids, np.zeros(LONGEST, np.int32))
        at = np.flatnonzero(ids)
        columns = [ids[at]]
        for i in range(1, LONGEST):
            columns.append(np.where(columns[-1] > 0, ids[at + i], 0))
        return cls(words, columns, np.ones(len(at), np.int64))

    def place(self, sequence: list[bytes]) -> int:
        """How many sequences come before the given one; only for automata whose words are sorted."""
        low, high = 0, len(self.counts)
        for column, word in zip(self.columns, sequence):
            number = bisect_left(self.words, word) + 1 if word else 0
            found = number == 0 or number <= len(self.words) and self.words[number - 1] == word
            low, high = low + np.searchsorted(column[low:high], number), low + np.searchsorted(column[low:high], number + found)
            if low == high:
                break
        return int(low)

    def part(self, start: int, end: int) -> dict:
        """The sequences from ``start`` to ``end`` as words, arcs (number and rows below, level by level) and counts."""
        used = np.unique(np.concatenate([column[start:end] for column in self.columns]))
        used = used[used > 0]
        arcs, new = [], np.zeros(end - start, bool)
        for column in self.columns:
            column = column[start:end]
            new |= _changes([column])
            first = np.flatnonzero(new)
            numbers = np.where(column[first] > 0, np.searchsorted(used, column[first]) + 1, 0)
            arcs += [_small(numbers), _small(np.diff(np.append(first, end - start)))]
        words = b" ".join(self.words[i - 1] for i in used.tolist())
        return {"words": zstandard.compress(words, 1), "arcs": arcs, "counts": _small(self.counts[start:end])}

    @classmethod
    def union(cls, parts: Iterator[dict]) -> Automaton:
        """One automaton for all parts, with the weights of equal sequences added up."""
        index, columns, counts = WordIndex(), [[] for _ in range(LONGEST)], []
        index[b""]
        for part in parts:
            numbers = np.array([0, *map(index.__getitem__, zstandard.decompress(part["words"]).split(b" "))], np.int32)
            for i in range(LONGEST):
                columns[i].append(np.repeat(numbers[_numbers(part["arcs"][2 * i])], _numbers(part["arcs"][2 * i + 1])))
            counts.append(_numbers(part["counts"]))
        return cls(list(index)[1:], [np.concatenate(column) for column in columns], np.concatenate(counts))

    def weights(self, least: int, shared: list[list[bytes]]) -> Iterator[tuple[bytes, int, int]]:
        """Phrase, number of words and weight of each state of at least that weight, and of each on the ``shared`` paths."""
        number = {word: i + 1 for i, word in enumerate(self.words)}
        new = np.zeros(len(self.counts), bool)
        on_path = [np.ones(len(self.counts), bool) for _ in shared]
        for length, column in enumerate(self.columns, 1):
            new |= _changes([column])
            first = np.flatnonzero(new)
            weight = np.add.reduceat(self.counts, first)
            wanted = weight >= least
            for path, sequence in zip(on_path, shared):
                path &= column == number.get(sequence[length - 1], -1)
                wanted |= path[first]
            wanted &= column[first] > 0
            for row, total in zip(first[wanted].tolist(), weight[wanted].tolist()):
                yield b" ".join(self.words[c[row] - 1] for c in self.columns[:length]), length, total


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Automaton]]:
    """An automaton for each language of about ``SHARD`` words; its words are sorted."""
    index: WordIndex
    pieces: dict[str, list[np.ndarray]]

    def built() -> Iterator[tuple[str, Automaton]]:
        words = sorted(index.keys() - {b"\n"})
        rank = np.zeros(len(index), np.int32)
        rank[[index[word] for word in words]] = np.arange(1, len(words) + 1)
        for lang, ids in pieces.items():
            yield lang, Automaton.of_pieces(rank[np.concatenate(ids)], words)

    index, pieces, n = WordIndex(), {}, 0
    for batch in small_batches(batches):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, several in texts.items():
            words = b"\n".join([*several, b""]).translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
            ids = np.fromiter(map(index.__getitem__, filter(None, words)), np.int32)
            pieces.setdefault(lang, []).append(ids)
            n += len(ids)
        if n >= SHARD:
            yield from built()
            index, pieces, n = WordIndex(), {}, 0
    yield from built()


def _limits(texts: DataFrame) -> dict[str, list[list[bytes]]]:
    """For each language the first sequence of every range but the first, so that ranges hold about ``SHARD`` words.

    The limits come from a random sample of documents, as those of a range
    partitioning do.
    """
    size, documents = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    ranges = (size or 0) / (6 * SHARD)
    if ranges <= 1:
        return {}
    fraction = min(1.0, max(ranges * DRAWN, 10_000) / documents)

    step = SHARD * fraction / DRAWN

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, automaton in _shards(batches):
            rows = np.searchsorted(np.cumsum(automaton.counts), np.arange(step / 2, automaton.counts.sum(), step)).tolist()
            sequences = [[automaton.words[c[row] - 1] if c[row] else b"" for c in automaton.columns] for row in rows]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(rows), pa.string()), "sequence": pa.array(sequences, pa.list_(pa.binary()))})

    drawn: dict[str, list[list[bytes]]] = {}
    for lang, sequence in texts.sample(fraction, 1).mapInArrow(draw, "lang string, sequence array<binary>").collect():
        drawn.setdefault(lang, []).append([bytes(word) for word in sequence])
    return {lang: [list(s) for s in sorted({tuple(s) for s in sorted(several)[DRAWN::DRAWN]})] for lang, several in drawn.items()}


def count_phrases(docs: DataFrame, *, lang_column: str = "lang", text_column: str = "text", least: int = LEAST) -> DataFrame:
    """Every phrase of one to five words that occurs at least ``least`` times in its language: ``lang``, ``phrase``, ``length``, ``f``.

    Texts are lower-cased from A to Z and cut into pieces at ``. , ; : ! ?`` and
    line breaks, and pieces into words at spaces and tabs; phrases do not leave
    their piece.  The row with the length 0 counts all words of the language.  A
    null text has no words, and a null language counts as ``und``.
    """
    send_package(docs.sparkSession)
    texts = docs.select(F.coalesce(docs[lang_column].cast("string"), F.lit("und")).alias("lang"), docs[text_column].cast("string").alias("text")).where("text != ''")
    limits = _limits(texts)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, automaton in _shards(batches):
            cuts = [0, *(automaton.place(limit) for limit in limits.get(lang, ())), len(automaton.counts)]
            for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
                if start < end:
                    yield pa.RecordBatch.from_pylist([{"lang": lang, "number": number, **automaton.part(start, end)}], _PARTS)

    def unite(parts: pa.Table) -> pa.Table:
        lang, number = parts["lang"][0].as_py(), parts["number"][0].as_py()
        automaton = Automaton.union(row for batch in parts.to_batches(1) for row in batch.to_pylist())
        ends = limits.get(lang, [])[max(0, number - 1) : number + 1]  # phrases that begin a limit occur in several ranges
        phrases, lengths, weights = zip((b"", 0, int(automaton.counts.sum())), *automaton.weights(least, ends))
        return pa.table({"lang": pa.array([lang] * len(phrases)), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                         "length": pa.array(lengths, pa.int32()), "f": pa.array(weights, pa.int64())})

    parts = texts.mapInArrow(build, "lang string, number int, words binary, arcs array<binary>, counts binary")
    united = parts.groupBy("lang", "number").applyInArrow(unite, "lang string, phrase string, length int, f long")
    return united.groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("length") == 0))


def association(a: Column, left: Column, right: Column, n: Column) -> Column:
    """How many thousandths of its expected count a phrase of two parts reaches: ``floor(1000 a n / (left right))``, exactly."""
    a, left, right, n = (c.cast("decimal(18,0)") for c in (a, left, right, n))
    return F.call_function("div", a * n * F.lit(1000).cast("decimal(4,0)"), left * right)


def _part() -> Column:
    """One of ``PARTS`` random parts for each phrase."""
    return F.pmod(F.xxhash64("phrase"), F.lit(PARTS))


def _highest(rows: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language, first within random parts of it, then among those."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = Window.partitionBy("lang", _part()).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, *, lang_column: str = "lang", text_column: str = "text", least: int = LEAST, top: int = TOP,
                 share: int = 100) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Phrases of two to five words are counted by :func:`count_phrases` and cut into
    two parts after each of their words; the cut with the lowest
    :func:`association`, at ties the first, gives the ``score``.  A phrase is left
    out if one with more words contains it and occurs at least ``share`` percent
    as often.  Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count),
    ``l`` and ``r`` (those of the parts), ``n`` (all words) and ``score``; ties go
    to the more frequent phrase, then to the smaller text.

    Repeated rows count as often as they occur.  Without phrases that occur
    ``least`` times the result is empty.
    """
    counts = Stored(count_phrases(docs, lang_column=lang_column, text_column=text_column, least=least), "phrases").df
    phrases = counts.where("length > 1").withColumnRenamed("f", "a")

    def words(n: Column) -> Column:
        """The first n words of the phrase, or the last -n."""
        return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n.cast("int"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns({"left": words(F.col("k")), "right": words(F.col("k") - F.col("length"))})
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    # the total of a language meets its phrases in many parts, since one language may have most of them
    totals = counts.where("length = 0").select("lang", F.col("f").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    cuts = cuts.withColumn("part", _part()).join(totals, ["lang", "part"])
    score = association(F.col("a"), F.col("l"), F.col("r"), F.col("n"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # a phrase occurs at least as often as any that contains it, so those with one more word decide
    longer = phrases.where("length > 2").select("lang", F.explode(F.array(words(F.col("length") - 1), words(1 - F.col("length")))).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    free = weakest.join(longer, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < share * F.col("a")))
    return _highest(free.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
