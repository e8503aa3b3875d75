"""Whole texts as numpy arrays: bytes, words and window hashes of an Arrow batch.

All functions work on many documents at once, so that the cost per document
stays small whether a table holds short notes or very long reports. Hashes are
64-bit polynomial hashes with a finishing mix; they depend on the content only,
never on a position or a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

MASK = (1 << 64) - 1
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``max_bytes`` of text, so memory stays bounded."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(block)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(lo, hi - lo)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end as UTF-8 bytes, and where each begins (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the row it belongs to."""
    if not len(flat):
        none = np.zeros(0, np.int64)
        return none, none, none
    space = IS_SPACE[flat]
    before = np.empty_like(space)
    before[0], before[1:] = True, space[:-1]
    after = np.empty_like(space)
    after[-1], after[:-1] = True, space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(flat))]
    before[inner] = True
    after[inner - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for every i below ``size``. One table is kept for each base."""
    table = _POWERS.get(base)
    if table is None or len(table) < size:
        table = np.full(1 << max(16, int(size).bit_length()), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _POWERS[base] = table
    return table[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """Hashes of any spans of a sequence, each in constant time, from prefix sums."""

    def __init__(self, symbols: np.ndarray, base: int = BASES[0]):
        self.base = base
        self.sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers(base, len(symbols)), out=self.sums[1:])
        self.undo = powers(pow(base, -1, 1 << 64), len(symbols) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self.undo[starts]
        return mixed(raw + (ends - starts).astype(np.uint64) * np.uint64(BASES[3]))

    def windows(self, length: int) -> np.ndarray:
        """Unmixed hashes of every window of ``length`` symbols."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length : length + count] - self.sums[:count]) * self.undo[:count]
