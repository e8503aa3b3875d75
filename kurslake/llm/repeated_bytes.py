"""Byte strings that occur more than once in a corpus, by refining suffix buckets.

Only suffixes that can matter are sorted. Windows of the wanted length are first handled
in runs that equal texts cut alike (see ``runs``): a run whose key is unique repeats
nothing, and runs that always occur in one context repeat as a whole. What remains are
the runs at the edges of repeated passages, one of each context.

Their bytes are gathered by key, and bucket pointers decide: suffixes start in buckets by
their first quarter window. Each refinement sorts a suffix by its own bucket and by the
bucket of the suffix behind it, which doubles the length that a bucket stands for and
reuses the buckets just found. Suffixes alone in their bucket drop out. After two
refinements a bucket holds equal windows.

A key with more contexts than one task should hold is not gathered. Its runs are cut again
by longer and longer shared strings, until each key is unique, has one context, or stands
for a whole window. Only hashes meet by key there, so no key has to fit into a task.

Every occurrence counts, also in the same document and overlapping itself. Matches never
cross documents and are judged on the input. Null texts are empty. Rows that share an id
count as one document; rows without an id lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurslake.functions.joins import small_side
from kurslake.llm.runs import same_row_windows, window_runs
from kurslake.llm.spans import LENGTH_BITS, covered, with_spans
from kurslake.llm.texts import SpanHasher, flat_bytes, text_blocks
from kurslake.session import save_once

RUNS_PER_TASK = 2000
RUN_SCHEMA = "key long, context long, doc_id long, first long, last long"
SHORTER_SCHEMA = f"{RUN_SCHEMA}, begin long, alone boolean"


def byte_runs(documents: DataFrame, length: int) -> DataFrame:
    """Runs of the byte windows of every document."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            flat, offsets = flat_bytes(block.column("text"))
            runs = window_runs(flat, same_row_windows(offsets, len(flat), length), length, length // 2)
            row = np.searchsorted(offsets, runs.first, side="right") - 1
            ids = block.column("doc_id").cast(pa.int64()).to_numpy()[row]
            columns = [runs.key, runs.context, ids, runs.first - offsets[row], runs.last - offsets[row]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "context", "doc_id", "first", "last"])

    return documents.mapInArrow(found, RUN_SCHEMA)


def refined(own: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Bucket of every suffix by its own bucket and that of the suffix behind it."""
    return np.unique(own.astype(np.uint64) << np.uint64(32) | behind.astype(np.uint64), return_inverse=True)[1]


def repeated_windows(contents: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, which of its windows of ``length`` bytes occur more than once in all of them."""
    flat = np.frombuffer(b"".join(contents), np.uint8)
    ends = np.cumsum([len(c) for c in contents])
    counts = np.array([max(0, len(c) - length + 1) for c in contents])
    begins = ends - [len(c) for c in contents]
    step = length // 4
    hasher = SpanHasher(flat)
    starts = np.arange(max(0, len(flat) - step + 1))
    bucket = np.unique(hasher(starts, starts + step), return_inverse=True)[1]
    window = np.repeat(begins, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    repeated = np.zeros(len(window), dtype=bool)
    alive = np.flatnonzero(np.bincount(bucket)[bucket[window]] > 1) if len(window) else window
    if len(alive):
        at = window[alive]
        # Halves of the windows still alive are refined together, then the windows themselves.
        halves = refined(np.concatenate([bucket[at], bucket[at + 2 * step]]), np.concatenate([bucket[at + step], bucket[at + 3 * step]]))
        whole = refined(halves[: len(at)], halves[len(at) :])
        if rest := length - 4 * step:
            tail = np.unique(hasher(at + 4 * step, at + 4 * step + rest), return_inverse=True)[1]
            whole = refined(whole, tail)
        repeated[alive] = np.bincount(whole)[whole] > 1
    return np.split(repeated, np.cumsum(counts)[:-1])


def span_of(length: int) -> Column:
    """The bytes that the windows from ``first`` to ``last`` cover."""
    return (F.shiftleft("first", LENGTH_BITS) + F.col("last") - F.col("first") + length).alias("span")


def with_contents(edges: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """The runs in ``edges`` with the bytes that their windows cover."""
    asked = save_once(edges.groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "last", "alone")).alias("asked")))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            for doc_id, text, runs in zip(*(block.column(k).to_pylist() for k in ("doc_id", "text", "asked"))):
                data = text.encode()
                for run in runs:
                    run |= {"doc_id": doc_id, "content": data[run["first"] : run["last"] + length]}
                yield pa.RecordBatch.from_pylist(runs, schema)

    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()), ("alone", pa.bool_()), ("content", pa.binary())])
    texts = documents.join(small_side(asked), "doc_id")
    return texts.mapInArrow(contents, "key long, doc_id long, first long, alone boolean, content binary")


def gathered_spans(edges: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """Repeated spans of the runs in ``edges`` that are ``alone`` in their context, each key in one task."""
    tasks = max(1, -(-edges.count() // RUNS_PER_TASK))

    def decided(group: pa.Table) -> pa.Table:
        alone, first, ids = (group.column(k).to_numpy() for k in ("alone", "first", "doc_id"))
        spans, owners = [], []
        for at, repeated in enumerate(repeated_windows(group.column("content").to_pylist(), length)):
            if alone[at] and repeated.any():
                turns = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
                begin, end = turns[::2], turns[1::2]
                spans.append(((first[at] + begin) << LENGTH_BITS) + end - begin + length - 1)
                owners.append(np.full(len(begin), ids[at]))
        none = np.zeros(0, np.int64)
        return pa.table({"doc_id": np.concatenate([none, *owners]), "span": np.concatenate([none, *spans])})

    return with_contents(edges, documents, length).groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task")).applyInArrow(
        lambda group: decided(group), "doc_id long, span long"
    )


def shorter_runs(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """The windows of ``pieces`` in runs that share ``gram`` bytes; ``begin`` tells the piece."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "content"):
            contents = block.column("content")
            flat = np.frombuffer(b"".join(contents.to_pylist()), np.uint8)
            offsets = np.append(0, np.cumsum(pc.binary_length(contents).to_numpy(), dtype=np.int64))
            runs = window_runs(flat, same_row_windows(offsets, len(flat), length), length, gram)
            row = np.searchsorted(offsets, runs.first, side="right") - 1
            ids, begin, alone = (block.column(k).to_numpy(zero_copy_only=False)[row] for k in ("doc_id", "begin", "alone"))
            shift = begin - offsets[row]
            columns = [runs.key, runs.context, ids, runs.first + shift, runs.last + shift, begin, alone]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "context", "doc_id", "first", "last", "begin", "alone"])

    return pieces.mapInArrow(found, SHORTER_SCHEMA)


def crowded_spans(edges: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """Like ``gathered_spans``, for keys with any number of contexts."""
    pieces = save_once(with_contents(edges, documents, length).select("doc_id", F.col("first").alias("begin"), "alone", "content"))
    spans = pieces.select("doc_id", F.col("begin").alias("span")).limit(0)
    gram = length // 2
    while gram < length and not pieces.isEmpty():
        gram = (gram + length + 1) // 2
        runs = save_once(shorter_runs(pieces, length, gram))
        one = F.min(F.struct("doc_id", "first", "last", "begin", "alone")).alias("one")
        contexts = save_once(runs.groupBy("key", "context").agg(F.count("*").alias("times"), one))
        again = runs.where("alone").join(contexts.where("times > 1").select("key", "context"), ["key", "context"])
        spans = spans.unionAll(again.select("doc_id", span_of(length)))
        alone = (F.col("times") == 1) & F.col("one.alone")
        open_keys = save_once(contexts.groupBy("key").agg(F.count("*").alias("contexts"), F.max(alone).alias("asks")).where("contexts > 1 and asks").select("key"))
        left = contexts.join(small_side(open_keys), "key").select("one.doc_id", "one.begin", "one.first", "one.last", alone.alias("alone"))
        content = F.substring("content", F.col("first") - F.col("begin") + 1, F.col("last") - F.col("first") + length)
        pieces = save_once(left.join(pieces.drop("alone"), ["doc_id", "begin"]).select("doc_id", F.col("first").alias("begin"), "alone", content.alias("content")))
    return spans


def edge_spans(edges: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """Repeated spans of the runs in ``edges`` that are ``alone`` in their context."""
    crowded = save_once(edges.groupBy("key").count().where(F.col("count") > RUNS_PER_TASK).select("key"))
    if crowded.isEmpty():
        return gathered_spans(edges, documents, length)
    few, many = (edges.join(small_side(crowded), "key", how) for how in ("left_anti", "left_semi"))
    return gathered_spans(few, documents, length).unionAll(crowded_spans(many, documents, length))


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """Spans of bytes (``doc_id``, ``span``) covered by strings of ``length`` bytes that occur again."""
    documents = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    runs = byte_runs(documents, length)
    keys = runs.groupBy("key").agg(F.count("*").alias("times"), F.min("context").alias("low"), F.max("context").alias("high"))
    runs = save_once(runs.join(keys.where("times > 1"), "key").select("key", "context", "doc_id", "first", "last", (F.col("low") < F.col("high")).alias("varied")))
    varied = runs.where("varied").drop("varied")
    contexts = varied.groupBy("key", "context").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "first", "last")).alias("one"))
    contexts = save_once(contexts)
    edges = contexts.select("key", "one.*", (F.col("times") == 1).alias("alone"))
    span = span_of(length)
    again = varied.join(contexts.where("times > 1").select("key", "context"), ["key", "context"])
    whole = runs.where("not varied").select("doc_id", span).unionAll(again.select("doc_id", span))
    return whole.unionAll(edge_spans(edges, documents, length))


def remove_repeated_bytes(documents: DataFrame, length: int = 400) -> DataFrame:
    """Per document: size in bytes, bytes and stretches removed, and what is ``kept`` (binary)."""

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            flat, offsets = flat_bytes(block.column("text"))
            gone = covered(block.column("own_spans"), offsets)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(flat)]
            begins[inner] = gone[inner]
            n_removed, n_spans = (np.diff(np.append(0, np.cumsum(marks))[offsets]) for marks in (gone, begins))
            left = flat[~gone].tobytes()
            bounds = offsets - np.append(0, np.cumsum(gone))[offsets]
            kept = [left[lo:hi] for lo, hi in zip(bounds[:-1], bounds[1:])]
            columns = [block.column("doc_id").cast(pa.int64()), *map(pa.array, (np.diff(offsets), n_removed, n_spans)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    documents = documents.select("doc_id", "text")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return with_spans(documents, repeated_spans(documents, length)).mapInArrow(removed, schema)
