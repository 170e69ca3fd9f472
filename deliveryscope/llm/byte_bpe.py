"""Byte-level BPE encoding and decoding by longest match with backtracking.

The merges of byte-pair encoding have one outcome for each text, and a
sequence of tokens is that outcome exactly when every two neighbouring tokens
stay apart when their joined bytes are merged alone.  So instead of replaying
merges, the encoder walks from left to right, always tries the longest token
that starts at the current byte, and keeps it if it fits the token before it.
When nothing fits it steps back once; a position that was left that way is
never entered again, which keeps the work linear in the length of the piece.

Tokens are found with an Aho-Corasick automaton over Latin-1 strings, in which
every character stands for one byte.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .shipping import send_package
from .words import small_batches

#: Splits a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Most words, pieces within words and token pairs that a worker remembers.
WORDS_KEPT = 400_000
PIECES_KEPT = 100_000
PAIRS_KEPT = 500_000
LONGEST_KEPT = 48

OUTPUTS = {
    "n_tokens": (T.LongType(), pa.int64()),
    "ids": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32())),
    "ids_sha256": (T.StringType(), pa.string()),
    "decoded": (T.BinaryType(), pa.binary()),
    "decoded_sha256": (T.StringType(), pa.string()),
}


class _Remembered(dict):
    """Results of ``compute`` by key; when ``most`` are remembered, those not used since half as many go."""

    def __init__(self, compute, most: int):
        super().__init__()
        self.compute, self.half, self.older = compute, most // 2, {}

    def __missing__(self, key: str) -> str:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= LONGEST_KEPT:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class ByteBpe:
    """An encoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, filter(None, rank_lines.splitlines()))}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes_of = {str(rank): token for token, rank in self.ranks.items()}
        # the Unicode property, as \s of this module also takes some control characters
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.space_before_space = regex.compile(r" (?:[\s\x1c-\x1f]|\Z)").search
        self.cut = regex.compile(r" (?=[^\s\x1c-\x1f])").split
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.piece_ids = _Remembered(self._piece, PIECES_KEPT)
        self.word_ids = _Remembered(lambda word: self._join_pieces(" " + word), WORDS_KEPT)

    def _piece(self, piece: str) -> str:
        return ",".join(map(str, self.encode_piece(piece.encode())))

    def _join_pieces(self, text: str) -> str:
        pieces = self.pieces(text)
        if len(pieces) == 1:
            return self._piece(pieces[0])
        # a piece that starts with a space is remembered as a word
        return ",".join([self.word_ids[p[1:]] if p[0] == " " and len(p) > 1 else self.piece_ids[p] for p in pieces])

    def _merge(self, data: bytes) -> list[int]:
        """Replays the merges of a short byte string: lowest rank first, leftmost among equals."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank > len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _fit(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` (-1: nothing before it) in the outcome of the merges."""
        fit = self.fits.get((left, right))
        if fit is None:
            if len(self.fits) >= PAIRS_KEPT:
                self.fits.clear()
            before = [left] if left >= 0 else []
            fit = self._merge(b"".join(self.tokens[t] for t in [*before, right])) == [*before, right]
            self.fits[left, right] = fit
        return fit

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        untried: list[list[tuple[int, int]]] = [[] for _ in range(len(piece) + 1)]
        for last, (rank, length) in self.automaton.iter(piece.decode("latin-1")):
            untried[last + 1 - length].append((rank, last + 1))  # longer ones come later, so pop() takes the longest
        left_behind = bytearray(len(piece) + 1)
        ids, starts, at = [], [], 0
        while at < len(piece):
            before = ids[-1] if ids else -1
            options = untried[at]
            while options:
                rank, end = options.pop()
                if not left_behind[end] and self._fit(before, rank):
                    ids.append(rank)
                    starts.append(at)
                    at = end
                    break
            else:
                left_behind[at] = 1
                ids.pop()
                at = starts.pop()
        return ids

    def encode(self, text: str) -> str:
        """Decimal ids of a whole text, joined by commas.

        A space that something other than white space follows always starts a
        new piece, so text is cut there and repeated words are looked up.
        """
        first, *words = self.cut(text) if self.space_before_space(text) else text.split(" ")
        rest = ",".join(map(self.word_ids.__getitem__, words))
        start = self._join_pieces(first)
        return f"{start},{rest}" if start and rest else start or rest

    def decode(self, ids: str) -> bytes:
        """Bytes of decimal ids joined by commas."""
        return b"".join(map(self.bytes_of.__getitem__, ids.split(","))) if ids else b""


@lru_cache(maxsize=2)
def encoder(rank_lines: bytes, pattern: str) -> ByteBpe:
    """One encoder for each Python worker, kept between tasks."""
    return ByteBpe(rank_lines, pattern)


def encode_texts(docs: DataFrame, rank_file: str, *, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 outputs: tuple[str, ...] = ("n_tokens", "ids"), pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text, and decode it again where asked.

    ``outputs`` are any of ``n_tokens``, ``ids``, ``ids_sha256`` (lowercase hex
    digest of the decimal ids joined by commas), ``decoded`` (bytes made from
    the ids) and ``decoded_sha256``.  ``keep`` names the columns to carry over;
    a kept column with the name of an output is replaced by it.

    A null text counts as empty: no ids, and nothing decoded.  Repeated rows
    give repeated results; an empty table gives an empty one.  Rows stay in
    their partitions and nothing is shuffled.
    """
    send_package(docs.sparkSession)
    with open(rank_file, "rb") as file:
        rank_lines = file.read()
    kept = [c for c in keep if c not in outputs]
    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(c, OUTPUTS[c][0]) for c in outputs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(rank_lines, pattern)
        for batch in small_batches(batches):
            made: dict[str, list] = {c: [] for c in outputs}
            for text in batch.column(len(kept)):
                ids = bpe.encode(text.as_py() or "")
                if "n_tokens" in made:
                    made["n_tokens"].append(ids.count(",") + 1 if ids else 0)
                if "ids" in made:
                    made["ids"].append(np.fromstring(ids, np.int32, sep=","))
                if "ids_sha256" in made:
                    made["ids_sha256"].append(hashlib.sha256(ids.encode()).hexdigest())
                if "decoded" in made or "decoded_sha256" in made:
                    decoded = bpe.decode(ids)
                    if "decoded" in made:
                        made["decoded"].append(decoded)
                    if "decoded_sha256" in made:
                        made["decoded_sha256"].append(hashlib.sha256(decoded).hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *(pa.array(made[c], OUTPUTS[c][1]) for c in outputs)],
                                             names=[*kept, *outputs])

    text = docs[text_column].alias("_text_to_encode")
    return docs.select(*(docs[c] for c in kept), text).mapInArrow(run, schema)
