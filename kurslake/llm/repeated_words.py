"""Passages of words that an earlier document already holds, found behind a count-min sketch.

A window is a fixed number of consecutive words. Every task sketches the windows of its
documents; the merged sketch overestimates how often a window occurs, never the reverse.
A second pass drops the windows that occur once and groups the rest exactly: a window is
a repeat if it also starts in a document with a smaller id.

To keep both passes small, windows are handled in runs that equal texts cut alike (see
``runs``). The sketch also knows whether a run always occurs in the same context. Such
runs are grouped whole, all others window by window, so a collision in the sketch costs
some time but never changes the result. The sketch grows with the corpus up to a fixed
size (96 MB in all); beyond it, more windows reach the second pass.

Windows are judged on the input, not on what is left after removal. Rows that share an
id count as one document. Rows without an id or text lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurslake.llm.runs import Runs, window_runs
from kurslake.llm.spans import LENGTH_BITS, covered, with_spans
from kurslake.llm.texts import BASES, SpanHasher, flat_bytes, mixed, text_blocks, word_bounds
from kurslake.session import fresh_folder

SKETCH_BITS = (16, 28)  # smallest and largest sketch, as powers of two
SLICES = 64
RUNS_AT_ONCE = 1_000_000  # runs sketched together
BLOCK_BYTES = 1 << 18  # text whose words are hashed together
HOT_TIMES = 1000  # occurrences from which a passage may be hot
HOT_HASHES = 100_000  # most passages treated as hot
FETCHES = 4  # jobs that bring the merged sketch to where it is broadcast


def word_runs(column: pa.Array, length: int) -> tuple[Runs, SpanHasher, np.ndarray, np.ndarray]:
    """Runs of word windows, a hasher over the words, each word's row and where rows begin."""
    flat, offsets = flat_bytes(column)
    starts, ends, row = word_bounds(flat, offsets)
    words = SpanHasher(flat)(starts, ends)
    valid = np.zeros(len(row), dtype=bool)
    count = max(0, len(row) - length + 1)
    valid[:count] = row[:count] == row[length - 1 :]
    return window_runs(words, valid, length, max(1, length // 2 - 1)), SpanHasher(words, BASES[2]), row, np.searchsorted(row, np.arange(len(column) + 1))


def cells(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each key in either row of the sketch."""
    keys = keys.view(np.uint64)
    return (keys >> np.uint64(64 - bits)).astype(np.int64), (mixed(keys) >> np.uint64(64 - bits)).astype(np.int64)


class Sketch:
    """Two rows of bits: cells met more than once, and (first row) in more than one context."""

    def __init__(self, bits: int):
        self.bits = bits
        self.repeated = np.zeros((2, 1 << bits >> 3), np.uint8)
        self.varied = np.zeros(1 << bits >> 3, np.uint8)

    @staticmethod
    def _test(flags: np.ndarray, cell: np.ndarray) -> np.ndarray:
        return (flags[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 > 0

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether runs with these keys may be repeated, and whether contexts may differ."""
        first, second = cells(keys, self.bits)
        repeated = self._test(self.repeated[0], first) & self._test(self.repeated[1], second)
        return repeated, repeated & self._test(self.varied, first)


def fitting_bits(documents: DataFrame) -> int:
    """Size of a sketch with about eight cells per run, within the bounds."""
    characters = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    return int(np.clip(np.round(np.log2(characters / 4 + 1)), *SKETCH_BITS))


def merged_sketch(documents: DataFrame, length: int, bits: int) -> Sketch:
    """Sketch every task's runs and merge the sketches slice by slice."""
    width = 1 << bits
    per_slice = width // SLICES

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, contexts, waiting = [], [], 0
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            runs = word_runs(block.column("text"), length)[0]
            keys.append(runs.key.astype(np.int64))
            contexts.append((runs.context.astype(np.int64).view(np.uint64) >> np.uint64(32)).astype(np.uint32))
            waiting += len(runs.key)
            if waiting > RUNS_AT_ONCE:
                yield from slices_of(np.concatenate(keys), np.concatenate(contexts))
                keys, contexts, waiting = [], [], 0
        if waiting:
            yield from slices_of(np.concatenate(keys), np.concatenate(contexts))

    def slices_of(keys: np.ndarray, contexts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for line, cell in enumerate(cells(keys, bits)):
            # A cell and its context in one number; two entries tell as much as more would.
            entries = np.sort(cell.astype(np.uint64) << np.uint64(32) | (contexts if line == 0 else np.uint64(0)))
            cell = entries >> np.uint64(32)
            lowest = np.append(True, cell[1:] != cell[:-1])[: len(cell)]
            highest = np.append(cell[1:] != cell[:-1], True)[: len(cell)]
            entries = entries[lowest | highest]
            bounds = np.searchsorted(entries >> np.uint64(32), np.arange(SLICES + 1) * per_slice)
            local = ((entries >> np.uint64(32)) % np.uint64(per_slice)).astype(np.uint32)
            mark = entries.astype(np.uint32)
            for part, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
                if lo < hi:
                    marks = mark[lo:hi].tobytes() if line == 0 else None
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([line], pa.int32()), pa.array([part], pa.int32()), pa.array([local[lo:hi].tobytes()], pa.binary()), pa.array([marks], pa.binary())],
                        ["line", "part", "cells", "marks"],
                    )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, repeated, varied = (np.zeros(per_slice, bool) for _ in range(3))
        mark = np.zeros(per_slice, np.uint32)
        for batch in batches:
            for row in batch.to_pylist():
                line, part = row["line"], row["part"]
                cell = np.frombuffer(row["cells"], np.uint32)
                marks = np.frombuffer(row["marks"], np.uint32) if row["marks"] else np.zeros(len(cell), np.uint32)
                first = np.append(True, cell[1:] != cell[:-1])
                for turn in (first, ~first):
                    at, now = cell[turn], marks[turn]
                    known = seen[at]
                    repeated[at] |= known
                    varied[at] |= known & (mark[at] != now)
                    mark[at] = np.where(known, mark[at], now)
                    seen[at] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([line], pa.int32()), pa.array([part], pa.int32()), pa.array([np.packbits(repeated).tobytes()]), pa.array([np.packbits(varied).tobytes()])],
            ["line", "part", "repeated", "varied"],
        )

    slices = documents.select("text").mapInArrow(sketched, "line int, part int, cells binary, marks binary")
    slices = slices.groupBy("line", "part").applyInArrow(merged, "line int, part int, repeated binary, varied binary")
    sketch = Sketch(bits)
    size = per_slice >> 3
    for line, part, repeated, varied in slices.repartition(FETCHES).toLocalIterator():  # a fixed number of rows of fixed size
        sketch.repeated[line, part * size : (part + 1) * size] = np.frombuffer(repeated, np.uint8)
        if line == 0:
            sketch.varied[part * size : (part + 1) * size] = np.frombuffer(varied, np.uint8)
    return sketch


def repeated_spans(documents: DataFrame, length: int, bits: int | None = None) -> DataFrame:
    """Spans of words (``doc_id``, ``span``) whose windows also start in a document with a smaller id."""
    documents = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(merged_sketch(documents, length, bits or fitting_bits(documents)))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            runs, hasher, row, begins = word_runs(block.column("text"), length)
            if not len(runs.first):
                continue
            repeated, varied = shared.value(runs.key)
            whole = repeated & ~varied
            sizes = (runs.last - runs.first + 1)[varied]
            single = np.repeat(runs.first[varied], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = np.concatenate([runs.first[whole], single])
            last = np.concatenate([runs.last[whole], single])
            hashes = hasher(first, last + length).view(np.int64)
            of = row[first]
            ids = block.column("doc_id").cast(pa.int64()).to_numpy()[of]
            span = (first - begins[of] << LENGTH_BITS) + last + length - first
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(ids), pa.array(span)], ["hash", "doc_id", "span"])

    return later_spans(documents.mapInArrow(grouped, "hash long, doc_id long, span long"))


def later_spans(candidates: DataFrame) -> DataFrame:
    """Spans (``doc_id``, ``span``) whose ``hash`` also occurs in a document with a smaller id.

    A passage that very many documents share is looked up in a broadcast table of at most
    ``HOT_HASHES`` rows. Its rows are then dealt over the tasks by document instead of meeting in one.
    """
    folder = fresh_folder(candidates.sparkSession, "shared-passages")
    candidates.groupBy("hash").agg(F.min("doc_id").alias("earliest"), F.count("*").alias("times")).where("times > 1").write.parquet(folder)
    shared = candidates.sparkSession.read.parquet(folder)
    least = max(HOT_TIMES, (shared.agg(F.sum("times")).first()[0] or 0) // HOT_HASHES)
    hot = shared.where(F.col("times") > least).select("hash", F.col("earliest").alias("known"))
    rows = candidates.join(F.broadcast(hot), "hash", "left").where("known is null or doc_id > known")
    # Spans found that way go on as negative numbers, which keeps the shuffled rows short.
    unknown = F.col("known").isNull()
    rows = rows.select(
        F.when(unknown, F.col("hash")).otherwise(F.col("doc_id")).alias("hash"), "doc_id",
        F.when(unknown, F.col("span")).otherwise(-F.col("span")).alias("span"),
    )
    rows = rows.join(shared.where(F.col("times") <= least).drop("times"), "hash", "left")
    return rows.where("span < 0 or doc_id > earliest").select("doc_id", F.abs("span").alias("span"))


def remove_repeated_words(documents: DataFrame, length: int = 13, bits: int | None = None, keep_layout: bool = True) -> DataFrame:
    """All rows and columns, with repeated passages removed from ``text``; adds ``n_words`` and ``n_removed``.

    What is left of a text is joined by single blanks. With ``keep_layout``, texts
    that lose nothing stay as they are. Columns that already have the new names are replaced.
    """
    documents = documents.drop("n_words", "n_removed", "own_spans")
    names = documents.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema) + ", n_words long, n_removed long"

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            texts = block.column("text")
            flat, offsets = flat_bytes(texts)
            starts, ends, row = word_bounds(flat, offsets)
            begins = np.searchsorted(row, np.arange(len(texts) + 1))
            gone = covered(block.column("own_spans"), begins)
            n_removed = np.diff(np.append(0, np.cumsum(gone))[begins])
            kept = np.flatnonzero(~gone)
            # Each kept word with the byte behind it, which becomes a blank, but for a row's last.
            inner = np.append(row[kept[1:]] == row[kept[:-1]], False)[: len(kept)]
            ends_with = ends[kept] + inner
            change = np.bincount(starts[kept], minlength=len(flat) + 1) - np.bincount(ends_with, minlength=len(flat) + 1)
            bytes_kept = np.cumsum(change[: len(flat)]) > 0
            out = flat.copy()
            out[ends[kept][inner]] = 32
            bounds = np.append(0, np.cumsum(bytes_kept))[offsets]
            left = out[bytes_kept].tobytes()
            original = texts.to_pylist() if keep_layout else [""] * len(texts)
            new = [
                None if text is None else text if keep_layout and not lost else left[lo:hi].decode()
                for text, lost, lo, hi in zip(original, n_removed, bounds[:-1], bounds[1:])
            ]
            columns = [pa.array(new, pa.string()) if name == "text" else block.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(begins)), pa.array(n_removed)], [*names, "n_words", "n_removed"])

    return with_spans(documents, repeated_spans(documents, length, bits)).mapInArrow(removed, schema)
