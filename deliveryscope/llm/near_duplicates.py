"""Near-duplicate documents by order min-hash and banded alignment.

A document is read as its runs of five words, each labelled with how often it
has occurred before in the same document.  A sketch takes the two runs with
the smallest hashes and keeps them in the order in which the text has them, so
two documents share it only if they agree in content and in order.  Documents
that share one of ten such sketches are compared: their words are aligned, and
words that match out of order do not count.  A changed word costs a short text
many of its runs, but only one of its aligned words.

Equal texts are one class from the start, so only one of them is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shipping import send_package
from .storage import Stored
from .words import small_batches

RUN = 5
SIMILARITY = 0.8
SKETCHES = 10
#: Documents compared in one go; a larger bucket is dealt into several parts, and all pairs of parts are compared.
PART = 1500
#: A text with more than one in this many documents is joined apart from the others; there are fewer such texts than this.
HOT_TEXTS = 1000
NONE = np.uint64(2**64 - 1)
PLACE_BITS = np.uint64(28)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _label_repeats(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Change each value that its document (``counts`` values each) has had before, so that none repeats in a document."""
    own = _mix(values + np.repeat(np.arange(len(counts), dtype=np.uint64), counts) * np.uint64(0x9E3779B97F4A7C15))
    in_order = np.sort(own)
    repeated = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(repeated):
        return values
    at = np.flatnonzero(np.isin(own, repeated))
    at = at[np.argsort(own[at], kind="stable")]  # in the order of the text
    first = np.concatenate([[True], own[at[1:]] != own[at[:-1]]])
    since = np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
    labelled = values.copy()
    labelled[at] = np.where(since > 0, _mix(values[at] + since.astype(np.uint64)), values[at])
    return labelled


def labelled_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of the documents in a row, and how many each document has.

    ``words`` are word hashes of the documents in a row; none is empty.  A
    document of fewer than five words is one run.
    """
    if len(lengths) and lengths.min() < RUN:  # padded to the length of one run
        padded = np.maximum(lengths, RUN)
        ends = np.cumsum(padded)
        place = np.arange(ends[-1]) - np.repeat(ends - padded, padded)
        real = place < np.repeat(lengths, padded)
        longer = np.zeros(ends[-1], np.uint64)
        longer[real] = words
        words, lengths = longer, padded
    run = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
    for i in range(RUN):
        run = _mix(run + words[i : len(words) - RUN + 1 + i] + np.uint64(i + 1))
    counts = lengths - RUN + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    run = run[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    return _label_repeats(run, counts), counts


def sketch(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A row for each document with its ``SKETCHES`` order-sensitive hashes."""
    runs, counts = labelled_runs(words, lengths)
    starts = np.cumsum(counts) - counts
    place = (np.arange(len(runs)) - np.repeat(starts, counts)).astype(np.uint64)
    keys = np.empty((len(counts), SKETCHES), np.uint64)
    for s in range(SKETCHES):
        value = (_mix(runs + np.uint64((s + 1) * 0x632BE59BD9B4E019 % 2**64)) >> PLACE_BITS) << PLACE_BITS | place
        least = np.minimum.reduceat(value, starts)
        value[value == np.repeat(least, counts)] = NONE
        second = np.minimum.reduceat(value, starts)
        low = np.uint64(2**28 - 1)
        swap = (second & low) < (least & low)
        a, b = np.where(swap, second, least) >> PLACE_BITS, np.where(swap, least, second) >> PLACE_BITS
        keys[:, s] = _mix(_mix(a) + b + np.uint64(s))
    return keys


def aligned_words(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Most words of ``a`` and ``b`` that match in the same order, at places that differ by ``band`` or little more.

    Equal beginnings and ends match as they are.  Of the rest, each word of
    ``a`` is compared with all places of ``b`` inside the band at once: a bit of
    ``state`` is 0 where one more word of ``b`` has found its match.
    """
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - short + head :][::-1] != b[len(b) - short + head :][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    rest, other = a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist()
    matched, state, low, high, step = head + tail, 0, 0, 0, max(band, 64)
    for start in range(0, len(rest), step):
        bottom, top = min(max(0, start - band), len(other)), min(start + step + band, len(other))
        passed = bottom - low
        matched += passed - (state & ((1 << passed) - 1)).bit_count()
        state = state >> passed | ((1 << (top - high)) - 1) << (high - bottom)
        low, high = bottom, top
        places: dict[int, int] = {}
        for at, word in enumerate(other[low:high]):
            places[word] = places.get(word, 0) | 1 << at
        inside = (1 << (high - low)) - 1
        for word in rest[start : start + step]:
            here = places.get(word)
            if here:
                state = (state + (state & here) | state & ~here) & inside
    return matched + high - low - state.bit_count()


def link_bucket(ids: np.ndarray, side: np.ndarray, keys: np.ndarray, number: int, words: np.ndarray, lengths: np.ndarray,
                similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join all similar documents of one bucket, at most one fewer than documents.

    Pairs that already meet in the bucket of an earlier sketch are left to it.
    With two parts (``side`` 0 and 1), only pairs across them are compared.
    Only pairs with enough words in common, in whatever order, are aligned.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    _, word = np.unique(_label_repeats(words, lengths), return_inverse=True)
    order = np.argsort(word, kind="stable")
    holders, many = np.repeat(np.arange(len(ids)), lengths)[order], np.bincount(word)
    first = np.cumsum(many) - many
    group = np.arange(len(ids))
    both = side.min() != side.max()
    for i in range(len(ids) - 1):
        apart = group[i + 1 :] != group[i]
        if both:
            apart &= side[i + 1 :] != side[i]
        apart[apart] = np.argmax(keys[i + 1 :][apart] == keys[i], axis=1) == number
        if not apart.any():
            continue
        own = word[starts[i] : ends[i]]
        n = many[own]
        at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(holders[at], minlength=len(ids))[i + 1 :]
        needed = similarity / (1 + similarity) * (lengths[i] + lengths[i + 1 :])
        for j in (np.flatnonzero(apart & (common >= needed - 1e-6)) + i + 1).tolist():
            if group[i] == group[j]:
                continue
            total = int(lengths[i] + lengths[j])
            band = int(max(lengths[i], lengths[j]) - similarity / (1 + similarity) * total + 1e-6)
            matched = aligned_words(words[starts[i] : ends[i]], words[starts[j] : ends[j]], band)
            if matched >= similarity * (total - matched) - 1e-6:
                yield int(ids[i]), int(ids[j])
                group[group == group[j]] = group[i]


def _word_hashes(text: Column) -> Column:
    """One hash for each word; white space separates words."""
    words = F.split(F.btrim(text, F.lit(" \t\n\r\f\v")), r"[ \t\n\r\f\x0B]+")
    return F.when(F.btrim(text, F.lit(" \t\n\r\f\v")) != "", F.transform(words, lambda w: F.hash(w)))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy().astype(np.uint32).astype(np.uint64), np.diff(column.offsets.to_numpy())


def _text_digest(text: Column, row_id: Column) -> Column:
    """Equal for equal texts; a null text equals only texts of its own id."""
    return F.coalesce(F.unhex(F.md5(text)), F.concat(F.lit(b"null"), row_id.cast("string").cast("binary")))


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` (smallest id in the class) and ``kept`` (it is that id).

    Documents of one class are linked, directly or through others, by equal
    texts or by a similarity of at least ``similarity``: words that match in the
    same order, over all words of both documents.  Only documents that share a
    sketch of runs of five words are compared.  Ids are integers.  A null
    text or null id is in no class with others.  Texts without words are
    classed with equal texts alone; texts of one to four words are one run.
    Repeated rows are returned as often as they occur, and rows that share an
    id but differ in text are classed each by its own text.  An empty table
    gives an empty result.
    """
    return _classed(docs, id_column, text_column, similarity).drop("same")


def _classed(docs: DataFrame, id_column: str, text_column: str, similarity: float) -> DataFrame:
    """The result of :func:`near_duplicates`, and the digest ``same`` of each text."""
    send_package(docs.sparkSession)
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("string").alias("text"))

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, lengths = _flat(batch.column(2))
            keys = np.zeros((batch.num_rows, SKETCHES), np.int64)
            if len(words):
                keys[lengths > 0] = sketch(words, lengths[lengths > 0]).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * SKETCHES, keys.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lengths > 0), lists], names=["id", "same", "has_words", "keys"])

    texts = texts.withColumn("same", _text_digest(F.col("text"), F.col("id")))
    hashed = texts.where("id is not null").select("id", "same", F.coalesce(_word_hashes(F.col("text")), F.array().cast("array<int>")).alias("words"))
    sketches = Stored(hashed.mapInArrow(sketch_batches, "id long, same binary, has_words boolean, keys array<long>"), "sketches").df

    # one document stands for all with its text
    first = sketches.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    unique = sketches.where("has_words").join(first.select(F.col("first").alias("id"), "same"), ["id", "same"], "left_semi").dropDuplicates(["id", "same"])
    entries = unique.select("id", "same", "keys", F.posexplode("keys").alias("number", "key"))
    shared = entries.groupBy("number", "key").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    mine = F.pmod(F.xxhash64("id"), parts).cast("int")
    # every pair of parts meets once; the rows of a part go to each of its pairs
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least(other, mine).alias("low"), F.greatest(other, mine).alias("high"), (mine > other).cast("int").alias("side")))
    members = entries.join(shared, ["number", "key"]).select("id", "same", "keys", "number", "key", F.explode(pairs).alias("pair"))
    buckets = members.groupBy("id", "same").agg(F.first("keys").alias("keys"), F.collect_list(F.struct("number", "key", "pair")).alias("buckets"))

    full = texts.join(buckets, ["id", "same"]).select("id", "keys", _word_hashes(F.col("text")).alias("words"), F.explode("buckets").alias("bucket"))
    full = full.select("bucket.number", "bucket.key", "bucket.pair.low", "bucket.pair.high", "bucket.pair.side", "id", "keys", "words")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            found = list(link_bucket(table["id"].to_numpy(), table["side"].to_numpy(), np.stack(table["keys"].to_numpy()), table["number"][0].as_py(),
                                     *_flat(table["words"].combine_chunks()), similarity))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    bucket = ["number", "key", "low", "high"]
    links = full.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(link, "a long, b long")
    classes = first.join(connected_components(links), F.col("first") == F.col("node"), "left")
    classes = Stored(classes.select("same", "rows", F.coalesce("component", "first").alias("class_id")), "classes").df

    # rows with a text that very many documents have do not all go to the task of that text
    hot = classes.where(F.col("rows") * HOT_TEXTS > sketches.count()).select("same", F.col("class_id").alias("hot"))
    placed = sketches.select("id", "same").join(F.broadcast(hot), "same", "left")
    others = placed.where("hot is null").join(classes, "same").select("id", "same", "class_id")
    placed = placed.where("hot is not null").select("id", "same", F.col("hot").alias("class_id")).union(others)
    nameless = texts.where("id is null").select("id", "same", F.col("id").alias("class_id"))
    return placed.union(nameless).select(F.col("id").alias("doc_id"), "class_id", F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"), "same")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of the rows with equal first four columns, from batches sorted by them."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(4)]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip([0, *changes.tolist()], [*changes.tolist(), batch.num_rows]):
            key = tuple(c[start] for c in columns)
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def drop_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, without those that :func:`near_duplicates` does not keep.

    Of repeated rows, all stay or all go.  Rows with a null id stay.
    """
    gone = _classed(docs, id_column, text_column, SIMILARITY).where("not kept").select(F.col("doc_id").alias("_id_of_a_copy"), F.col("same").alias("_copy")).distinct()
    copies = (docs[id_column].cast("long") == gone["_id_of_a_copy"]) & (_text_digest(docs[text_column].cast("string"), docs[id_column]) == gone["_copy"])
    return docs.join(gone, copies, "left_anti")
