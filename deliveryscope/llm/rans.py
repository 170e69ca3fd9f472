"""Range asymmetric numeral coding of token ids with a static frequency table.

A block of ids is spread over many interleaved lanes.  Each lane is a coder
of its own, so numpy advances all of them in one step.  The state of a lane
is a 64-bit number kept at or above ``LOW``; when it would grow too large,
its lower 32 bits move to the output.  Decoding runs the same steps backwards.
"""

from __future__ import annotations

import numpy as np

PRECISION = 20
TOTAL = 1 << PRECISION
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
#: Ids in a lane of a full block; more lanes run faster, but each stores eight bytes.
LANE_LENGTH = 256
MOST_LANES = 4096


def frequencies(ids: np.ndarray) -> np.ndarray:
    """Share of each id, as counts that add up to ``TOTAL``; ids that occur get at least 1."""
    counts = np.bincount(ids).astype(np.int64)
    present = np.count_nonzero(counts)
    if present > TOTAL // 2:
        raise ValueError(f"{present} different ids; the tables hold at most {TOTAL // 2}")
    if present:
        counts = np.where(counts > 0, 1 + counts * (TOTAL - present) // counts.sum(), 0)
        counts[counts.argmax()] += TOTAL - counts.sum()
    return counts.astype(np.uint32)


def encode(ids: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final lane states (uint64) and the moved words (uint32), in the order in which decoding reads them."""
    lanes = min(MOST_LANES, max(1, -(-len(ids) // LANE_LENGTH)))
    start = np.cumsum(frequency, dtype=np.uint64) - frequency
    share, base = frequency[ids].astype(np.uint64), start[ids]
    state, moved = np.full(lanes, LOW), []
    for at in reversed(range(0, len(ids), lanes)):
        f, b = share[at : at + lanes], base[at : at + lanes]
        x = state[: len(f)]
        full = x >= f << np.uint64(63 - PRECISION)
        moved.append(x[full].astype(np.uint32))
        x = np.where(full, x >> WORD, x)
        whole = x // f
        state[: len(f)] = (whole << np.uint64(PRECISION)) + (x - whole * f) + b
    return state, np.concatenate(moved[::-1]) if moved else np.empty(0, np.uint32)


class Decoder:
    """Decodes blocks that share one frequency table."""

    def __init__(self, frequency: np.ndarray):
        self.symbol = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency)
        self.share = frequency.astype(np.uint64)
        self.start = np.cumsum(frequency, dtype=np.uint64) - frequency

    def decode(self, length: int, state: np.ndarray, words: np.ndarray) -> np.ndarray:
        ids, state, read = np.empty(length, np.uint32), state.copy(), 0
        for at in range(0, length, len(state)):
            x = state[: min(len(state), length - at)]
            slot = x & np.uint64(TOTAL - 1)
            found = self.symbol[slot]
            ids[at : at + len(x)] = found
            x = self.share[found] * (x >> np.uint64(PRECISION)) + slot - self.start[found]
            short = np.flatnonzero(x < LOW)
            x[short] = x[short] << WORD | words[read : read + len(short)]
            read += len(short)
            state[: len(x)] = x
        if read != len(words) or np.any(state != LOW):
            raise ValueError("the block does not end where its encoder began")
        return ids
