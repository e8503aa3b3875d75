"""Fixed-length windows of a sequence, gathered into runs that equal content cuts alike.

Every window of ``length`` symbols names one gram inside it (the one with the
smallest hash, the leftmost of equals). Neighbouring windows mostly name the same
gram, so a document has few runs of windows where it has many windows. Two equal
windows always name the same gram at the same place, hence windows need to be
compared only between runs with the same key. If two runs also have the same
``context`` hash, all their windows are equal pairwise.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from kurslake.llm.texts import BASES, SpanHasher, mixed

POSITION_BITS = 30


class Runs(NamedTuple):
    first: np.ndarray  # first window of the run (its first symbol)
    last: np.ndarray  # last window of the run
    key: np.ndarray  # hash of the gram that the run's windows share
    context: np.ndarray  # hash of all symbols that the run's windows cover, with the gram's place


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, in constant time for each."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def window_runs(symbols: np.ndarray, valid: np.ndarray, length: int, gram: int) -> Runs:
    """Runs of the windows of ``symbols`` that ``valid`` marks (one flag for each window start)."""
    count = len(symbols) - length + 1
    if count <= 0 or not valid[:count].any():
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none)
    hasher = SpanHasher(symbols, BASES[1])
    grams = mixed(hasher.windows(gram))
    low = np.uint64((1 << POSITION_BITS) - 1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    chosen = (sliding_minimum(ranked, length - gram + 1) & low).astype(np.int64)
    valid = valid[:count]
    cut = np.empty(count, dtype=bool)
    cut[0] = True
    cut[1:] = (chosen[1:] != chosen[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(cut)
    last = np.append(first[1:], count) - 1
    kept = valid[first]
    first, last = first[kept], last[kept]
    place = chosen[first]
    context = mixed(hasher(first, last + length) + (place - first).astype(np.uint64) * np.uint64(BASES[2]))
    return Runs(first, last, grams[place].view(np.int64), context.view(np.int64))


def same_row_windows(offsets: np.ndarray, size: int, length: int) -> np.ndarray:
    """Marks the windows that lie within one row, given where each row begins."""
    valid = np.ones(size, dtype=bool)
    for lo, hi in zip(offsets[:-1], offsets[1:]):
        valid[max(lo, hi - length + 1) : hi] = False
    return valid
