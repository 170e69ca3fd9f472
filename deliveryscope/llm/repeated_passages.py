"""Removal of long passages that a document with a smaller id has, too.

Only places that lie in a difference cover are looked up: with the period 31, any
two places in two documents can be moved on by the same number of words, fewer
than 31, so that both lie in the cover.  So any two equal passages of 50 words
hold an equal anchor, a run of 20 words that starts in the cover of both
documents, and a fifth of all places is enough to find them all.

Anchors that several documents have are then extended: the windows of 50 words
around them are hashed whole, and the document with the smallest id keeps each.

Before every shuffle, a task settles what its own documents show.  So a passage
that very many documents have is sent once by each task, not once by each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .shipping import send_package
from .words import small_batches

WINDOW = 50
PERIOD = 31
#: Every number is, modulo the period, a difference of two of these.
COVER = (1, 5, 11, 24, 25, 27)
#: Places that a task compares among themselves before it sends them on.
CHUNK = 1_000_000
#: Distinct words whose hashes a task remembers.
WORDS = 500_000
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxh3_64_intdigest(word)
        return found


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Words:
    """The words of several documents in a row; ``place`` counts them within each document."""

    def __init__(self, texts: pa.Array, hashes: _WordHashes):
        if len(hashes) > WORDS:
            hashes.clear()
        split = [text.split() for text in texts.cast(pa.binary()).to_pylist()]
        self.lengths = np.fromiter(map(len, split), np.int64, len(split))
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.words = np.fromiter(map(hashes.__getitem__, chain.from_iterable(split)), np.uint64, self.lengths.sum())
        self.owner = np.repeat(np.arange(len(split)), self.lengths)
        self.place = np.arange(len(self.words)) - self.firsts[self.owner]

    def runs(self, at: np.ndarray, length: int, base: int) -> np.ndarray:
        """Hashes of the ``length`` words from each of the positions ``at``."""
        n = len(self.words) + 1
        up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        sums = np.zeros(n, np.uint64)
        np.cumsum(_mix(self.words ^ np.uint64(base)) * np.cumprod(up)[:-1], out=sums[1:])
        return _mix((sums[at + length] - sums[at]) * np.cumprod(down)[at])


def _chunks(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Join arrays until they hold a chunk of places."""
    waiting, n = [], 0
    for arrays in found:
        waiting.append(arrays)
        n += len(arrays[0])
        if n >= CHUNK:
            yield [np.concatenate(column) for column in zip(*waiting)]
            waiting, n = [], 0
    if n:
        yield [np.concatenate(column) for column in zip(*waiting)]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _rows(columns: dict[str, np.ndarray], place: np.ndarray) -> pa.RecordBatch:
    """A row for each combination of the columns, by which all rows are sorted: its first place, and a list if there are more."""
    starts = _starts(*columns.values())
    ends = np.append(starts, len(place)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(place.astype(np.int32)), mask=pa.array(np.diff(ends) == 1))
    arrays = {name: pa.array(column[starts]) for name, column in columns.items()}
    rows = pa.RecordBatch.from_pydict({**arrays, "place": pa.array(place[starts].astype(np.int32)), "places": lists})
    return rows.take(pa.array(np.lexsort((place[starts], columns["id"][starts]))))  # neighbours that are alike compress better


def _settled(documents: dict[str, np.ndarray], place: np.ndarray, keys: dict[str, type]) -> pa.RecordBatch:
    """Places that need no answer from other tasks, a row for each document, marked by -1; keys of their own spread them evenly."""
    order = np.lexsort(list(documents.values()))
    documents, place = {name: column[order] for name, column in documents.items()}, place[order]
    starts = _starts(*documents.values())
    own = _mix(documents["id"][starts].view(np.uint64)).view(np.int64)
    lists = pa.ListArray.from_arrays(np.append(starts, len(place)).astype(np.int32), place.astype(np.int32))
    arrays = {**{name: own.astype(kind) for name, kind in keys.items()}, **{name: column[starts] for name, column in documents.items()}}
    return pa.RecordBatch.from_pydict({**{name: pa.array(column) for name, column in arrays.items()}, "place": pa.array(np.full(len(starts), -1, np.int32)), "places": lists})


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys, where the group of each row starts and ends."""
    starts = _starts(*keys)
    sizes = np.diff(np.append(starts, len(keys[0])))
    return np.repeat(starts, sizes), np.repeat(starts + sizes - 1, sizes)


def _find_anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Anchors (``key``) of the documents; those that two documents of one chunk share are settled."""
    hashes, length = _WordHashes(), window - PERIOD + 1
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def anchors() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in small_batches(batches):
            words = _Words(batch["text"], hashes)
            total = words.lengths[words.owner]
            at = np.flatnonzero(in_cover[words.place % PERIOD] & (words.place + length <= total) & (total >= window))
            yield words.runs(at, length, BASES[0]).view(np.int64), batch["id"].to_numpy()[words.owner[at]], words.place[at]

    for key, document, place in _chunks(anchors()):
        order = np.lexsort((place, document, key))
        key, document, place = key[order], document[order], place[order]
        first, last = _groups(key)
        shared = document[first] != document[last]
        asked = ~shared | (document == document[first]) | (document == document[last])  # two are enough to tell other tasks
        yield _rows({"key": key[asked], "id": document[asked]}, place[asked])
        yield _settled({"id": document[shared]}, place[shared], {"key": np.int64})


def _find_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Windows around shared anchors; those that a smaller document of the same chunk has are settled."""
    hashes = _WordHashes()

    def windows() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in small_batches(batches):
            words = _Words(batch["text"], hashes)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(batch["places"].offsets.to_numpy()))
            anchor = batch["places"].flatten().to_numpy()
            inside = anchor < words.lengths[owner]  # another text with the same id may be longer
            first, anchor = words.firsts[owner[inside]], anchor[inside]
            n = len(words.words) + 1
            change = np.bincount(first + np.maximum(anchor - PERIOD + 1, 0), minlength=n) - np.bincount(first + anchor + 1, minlength=n)
            at = np.flatnonzero((np.cumsum(change)[:-1] > 0) & (words.place + window <= words.lengths[words.owner]))
            key, check = (words.runs(at, window, base).view(np.int64) for base in BASES)
            owner = words.owner[at]
            yield key, check.astype(np.int32), batch["id"].to_numpy()[owner], batch["version"].to_numpy()[owner], words.place[at]

    for found in _chunks(windows()):
        order = np.lexsort(found[::-1])
        key, check, document, version, place = (column[order] for column in found)
        repeated = document > document[_groups(key, check)[0]]
        asked = ~repeated
        yield _rows({"key": key[asked], "check": check[asked], "id": document[asked], "version": version[asked]}, place[asked])
        yield _settled({"id": document[repeated], "version": version[repeated]}, place[repeated], {"key": np.int64, "check": np.int32})


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their repeated windows."""
    for batch in small_batches(batches):
        kept, n_words, n_removed = [], [], []
        for text, places in zip(batch["text"].to_pylist(), batch["places"]):
            words = text.encode().split()
            n_words.append(len(words))
            if places.is_valid:
                starts = np.unique(places.values.to_numpy())
                change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                                          "text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Every document without the words that lie in a passage of ``window`` words of a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words that
    stay, joined by one space.  Words are separated by ASCII white space.  All
    passages are judged on the texts as given, so a passage stays in the
    smallest document that has it, whatever else is removed there.

    Ids are integers.  A null text has no words.  Rows with one id do not remove
    passages from each other, and a row without an id neither loses words nor
    takes any from others.  Repeated rows are returned as often as they occur.
    ``window`` is at least 31.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    send_package(docs.sparkSession)
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    name = docs[id_column].cast("long")
    # both joins below use the same columns of the texts, so that these are shuffled once
    texts = docs.select(name.alias("doc"), F.coalesce(name, F.xxhash64(text)).alias("id"), F.hash(text).alias("version"), text.alias("text"))
    places = F.coalesce("places", F.array("place")).alias("places")

    anchors = texts.where("doc is not null").select("id", "text").mapInArrow(lambda batches: _find_anchors(batches, window), "key long, id long, place int, places array<int>")
    same = Window.partitionBy("key")
    shared = anchors.withColumn("shared", (F.col("place") < 0) | (F.min("id").over(same) != F.max("id").over(same))).where("shared")
    shared = shared.select("id", places).groupBy("id").agg(F.flatten(F.collect_list("places")).alias("places"))

    own = F.when(F.col("doc").isNotNull(), F.col("places")).alias("places")
    windows = texts.join(shared, "id").select("id", "version", "text", own).mapInArrow(
        lambda batches: _find_windows(batches, window), "key long, check int, id long, version int, place int, places array<int>")
    same = Window.partitionBy("key", "check")
    repeated = windows.withColumn("repeated", (F.col("place") < 0) | (F.col("id") > F.min("id").over(same))).where("repeated")
    repeated = repeated.select("id", F.struct("version", places).alias("found")).groupBy("id").agg(F.collect_list("found").alias("found"))
    own = F.filter("found", lambda found: found["version"] == F.col("version"))
    cut = texts.join(repeated, "id", "left").select("doc", "text", F.when(F.col("doc").isNotNull(), F.flatten(F.transform(own, lambda found: found["places"]))).alias("places"))
    return cut.mapInArrow(lambda batches: _cut(batches, window), "doc_id long, n_words long, n_removed long, text string")
