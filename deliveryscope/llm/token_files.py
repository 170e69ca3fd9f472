"""Compressed binary files of token ids, written and read in parallel.

A data set is a folder with two parts:

* ``data/``: binary files.  A file is a row of segments; each segment starts
  with one frequency table, followed by the blocks that share it.  A block
  holds the ids of whole documents, coded by :mod:`.rans`, and can be decoded
  alone.
* ``index/``: Parquet with one row for each block: where its table and its
  bytes lie, their checksums, and how many ids precede it in its file.  These
  are the checkpoints from which any number of tasks can read at once.

The index is written by Spark's committer and names only files of tasks that
succeeded, so a lost executor or a repeated task leaves no wrong rows behind.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from . import rans
from .shipping import send_package
from .words import WordIndex, small_batches

SEGMENT_TOKENS = 4_000_000
BLOCK_TOKENS = 1_000_000
BLOCKS_A_TASK = 8
WORDS_KEPT = 600_000

INDEX = ("part long, path string, table_at long, table_bytes long, table_crc32 long, block_at long, block_bytes long, "
         "block_crc32 long, before_in_part long, n_tokens long")


class BatchTokenizer:
    """Encodes batches of texts with the ``tokenizers`` library, each distinct word once.

    For byte-level vocabularies whose splitter keeps one leading space with a
    word: a space that something else than white space follows then always starts a new
    piece, so texts can be cut there and put together from encoded words.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.n_bytes[number] = len(token)  # byte-level vocabularies spell a token with one character a byte
        self.space_before_space = regex.compile(r" (?:[\s\x1c-\x1f]|\Z)").search
        self.cut = regex.compile(r" (?=[^\s\x1c-\x1f])").split
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = WordIndex(), np.empty(0, np.uint32)
        self.start, self.length = np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self) -> None:
        """Encode the words that are new since the last call, all in one text."""
        fresh = [" " + word for word in self.words.take_fresh()]
        if not fresh:
            return
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(fresh)], add_special_tokens=False)[0].ids, np.uint32)
        word_ends = np.cumsum([len(word.encode()) for word in fresh])
        cuts = np.searchsorted(np.cumsum(self.n_bytes[ids]), word_ends, side="right")
        starts = np.concatenate([[0], cuts[:-1]])
        self.start = np.concatenate([self.start, starts + len(self.ids)])
        self.length = np.concatenate([self.length, cuts - starts])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        if len(self.words) > WORDS_KEPT:
            self.forget()
        heads, words = [], []
        for text in texts:
            head, *rest = self.cut(text) if self.space_before_space(text) else text.split(" ")
            heads.append(head)
            words.append(np.fromiter(map(self.words.__getitem__, rest), np.int64, len(rest)))
        self._learn()
        first = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(heads, add_special_tokens=False)]
        # the first words follow the remembered ones, so that one gather serves both
        first_length = np.array([len(ids) for ids in first], np.int64)
        pool = np.concatenate([self.ids, *first])
        start = np.concatenate([self.start, len(self.ids) + np.cumsum(first_length) - first_length])
        length = np.concatenate([self.length, first_length])
        order = np.concatenate([part for i, own in enumerate(words) for part in ([len(self.start) + i], own)]).astype(np.int64)
        lengths = length[order]
        ends = np.cumsum(lengths)
        ids = pool[np.repeat(start[order] - ends + lengths, lengths) + np.arange(ends[-1])]
        last_word = np.cumsum([1 + len(own) for own in words]) - 1
        return ids, np.diff(ends[last_word], prepend=0)


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> BatchTokenizer:
    return BatchTokenizer(tokenizer_json)


def _pack(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray, frequency: np.ndarray) -> bytes:
    state, words = rans.encode(ids, frequency)
    known = np.array([i is not None for i in doc_ids], np.uint8)
    names = np.array([i or 0 for i in doc_ids], np.int64)
    head = zlib.compress(known.tobytes() + names.tobytes() + lengths.astype(np.int64).tobytes(), 1)
    sizes = np.array([len(head), len(doc_ids), len(ids), len(state)], np.int64)
    return sizes.tobytes() + head + state.tobytes() + words.tobytes()


def _unpack(block: bytes, decoder: rans.Decoder) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    head_bytes, n_docs, n_tokens, lanes = np.frombuffer(block, np.int64, 4).tolist()
    head = zlib.decompress(block[32 : 32 + head_bytes])
    known, names = np.frombuffer(head, np.uint8, n_docs), np.frombuffer(head, np.int64, n_docs, n_docs)
    lengths = np.frombuffer(head, np.int64, n_docs, 9 * n_docs)
    state = np.frombuffer(block, np.uint64, lanes, 32 + head_bytes)
    words = np.frombuffer(block, np.uint32, offset=32 + head_bytes + 8 * lanes)
    return [i if k else None for i, k in zip(names.tolist(), known)], lengths, decoder.decode(n_tokens, state, words)


def _segment(docs: list[tuple[list, np.ndarray, np.ndarray]]) -> tuple[bytes, list[tuple[bytes, int]]]:
    """The packed table of a segment and its packed blocks with their numbers of ids."""
    frequency = rans.frequencies(np.concatenate([ids for _, _, ids in docs]))
    blocks = []
    for names, lengths, ids in docs:
        # a block ends with the document that fills it
        ends = np.cumsum(lengths)
        block = (ends - lengths) // BLOCK_TOKENS
        for b in np.unique(block):
            own = np.flatnonzero(block == b)
            first, last = own[0], own[-1]
            part = ids[ends[first] - lengths[first] : ends[last]]
            blocks.append((_pack(names[first : last + 1], lengths[first : last + 1], part, frequency), len(part)))
    return zlib.compress(frequency.tobytes(), 1), blocks


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, *, id_column: str = "doc_id", text_column: str = "text",
                 end_id: int = 0) -> None:
    """Encode every whole text and write its ids, in ascending order of the integer ``id_column``.

    ``folder`` is a new folder that all executors reach.  ``end_id`` follows
    the ids of every document.  A null text counts as empty and gives the end
    id alone; null ids come first; equal ids lie next to each other, in the
    order of their texts.  An empty table gives an empty index.
    """
    send_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, path = _tokenizer(tokenizer_json), TaskContext.get().partitionId(), f"data/{uuid.uuid4().hex}.tokens"
        store, root = fs.FileSystem.from_uri(folder)
        rows: list[tuple] = []
        waiting: list[tuple[list, np.ndarray, np.ndarray]] = []
        at = before = 0

        def flush(file) -> None:
            nonlocal at, before
            table, blocks = _segment(waiting)
            waiting.clear()
            file.write(table)
            table_at, at = at, at + len(table)
            for block, n_tokens in blocks:
                file.write(block)
                rows.append((part, path, table_at, len(table), zlib.crc32(table), at, len(block), zlib.crc32(block), before, n_tokens))
                at, before = at + len(block), before + n_tokens

        file = None
        for batch in small_batches(batches):
            if file is None:
                store.create_dir(f"{root}/data", recursive=True)
                file = store.open_output_stream(f"{root}/{path}")
            ids, lengths = tokenizer.encode([text or "" for text in batch.column(1).to_pylist()])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            waiting.append((batch.column(0).to_pylist(), lengths + 1, ids.astype(np.uint32)))
            if sum(len(x[2]) for x in waiting) >= SEGMENT_TOKENS:
                flush(file)
        if file is not None:
            if waiting:
                flush(file)
            file.close()
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])

    names = [field.split()[0] for field in INDEX.split(", ")]
    ordered = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, *, outputs: tuple[str, ...] = ("ids",)) -> DataFrame:
    """Read a folder of :func:`write_tokens`: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``.

    ``outputs`` adds ``ids`` (an array) or ``ids_crc32`` (unsigned CRC-32 of
    the ids as little-endian unsigned 32-bit integers).  Tables and blocks are
    checked against their checksums; a damaged one fails the read.
    """
    send_package(spark)
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = parts.select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("before_part"))
    blocks = index.join(before, "part").withColumn("start", F.col("before_part") + F.col("before_in_part"))
    kinds = {"ids": ("array<long>", pa.list_(pa.int64())), "ids_crc32": ("long", pa.int64())}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        table_of, decoder = None, None

        def load(file, at: int, size: int, crc32: int, path: str) -> bytes:
            file.seek(at)
            data = file.read(size)
            if zlib.crc32(data) != crc32:
                raise ValueError(f"{path}: the bytes from {at} on do not match their checksum")
            return data

        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['path']}") as file:
                    if table_of != (row["path"], row["table_at"]):
                        table = load(file, row["table_at"], row["table_bytes"], row["table_crc32"], row["path"])
                        table_of, decoder = (row["path"], row["table_at"]), rans.Decoder(np.frombuffer(zlib.decompress(table), np.uint32))
                    block = load(file, row["block_at"], row["block_bytes"], row["block_crc32"], row["path"])
                names, lengths, ids = _unpack(block, decoder)
                ends = np.cumsum(lengths)
                columns = [pa.array(names, pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths)]
                if "ids" in outputs:
                    columns.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int64)))
                if "ids_crc32" in outputs:
                    data = memoryview(ids.astype("<u4").tobytes())
                    columns.append(pa.array([zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())], pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", *columns_added])

    columns_added = [c for c in kinds if c in outputs]
    schema = ", ".join(["doc_id long, start long, n_tokens long", *(f"{c} {kinds[c][0]}" for c in columns_added)])
    # a fixed number of tasks: by their few bytes in the index, all blocks would end up in one
    return blocks.repartition(max(1, index.count() // BLOCKS_A_TASK), "path", "table_at").mapInArrow(read, schema)
