"""Numbering of words inside one Python worker."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows that a worker handles at once; Spark's own batches can hold many long texts.
ROWS = 500


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough that per-word arrays stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


class WordIndex(dict):
    """Gives each word a number when it is first looked up.

    ``fresh`` lists the words numbered since the caller last took them, so a
    whole batch of new words can be described in one vectorised step instead
    of one call per word.
    """

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def take_fresh(self) -> list[str]:
        fresh, self.fresh = self.fresh, []
        return fresh
