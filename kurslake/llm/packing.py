"""Best-fit packing of tokenised documents into training sequences.

Documents become token ids followed by an end id. A document longer than one
sequence is cut into pieces, the odd-sized piece first; everything else stays whole.

Packing works on the number of pieces of each length, which never has more entries
than a sequence has tokens, however many documents there are. One sequence is
planned at a time: fill it greedily with the longest pieces that fit, then replace
its smallest piece with two unpacked pieces that fit the widened gap more tightly.
The plan is repeated for as long as the counts allow, so a few thousand patterns
describe the packing of any corpus, and pieces take their places by their rank among
the pieces of equal length.

Null or empty texts are a single end id. Repeated rows are packed like any others.
Extra columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurslake.llm.texts import text_blocks
from kurslake.session import save_once

# Splits text into the pieces that byte pairs are merged in.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where a blank touches other white space, words can't be encoded one by one.
BLANK_RUN = re.compile(r" \s|\s $")
MEMORY_ENTRIES = 400_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
PACKED_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class _Memory(dict):
    """Ids of words met before, forgotten all at once when there are too many."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY_ENTRIES:
            self.clear()
        ids = self[word] = np.array(self.encode(word), dtype="<u4").tobytes()
        return ids


class ByteEncoder:
    """Encodes whole texts with a byte-level BPE vocabulary given as ranks.

    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = encoding.encode_ordinary
        self.leading = _Memory(self.whole)
        self.following = _Memory(lambda word: self.whole(" " + word))

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if BLANK_RUN.search(text):
            return np.array(self.whole(text), dtype="<u4").tobytes()
        head, *rest = text.split(" ")
        following = self.following
        return (self.leading[head] if head else b"") + b"".join([following[word] for word in rest])


@lru_cache(maxsize=2)
def byte_encoder(ranks_path: str) -> ByteEncoder:
    return ByteEncoder(ranks_path)


def cut_pieces(documents: DataFrame, ranks_path: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids, ranked by length within its task."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(ranks_path)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for block in text_blocks(batches):
            rows = []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                size = total % capacity or capacity
                start = piece = 0
                while start < total:
                    crc = zlib.crc32(ids[4 * start : 4 * (start + size)])
                    rows.append((doc_id, piece, start, size, crc, task, seen[size]))
                    seen[size] += 1
                    start, size, piece = start + size, capacity, piece + 1
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)


def _fill(counts: np.ndarray, capacity: int) -> list[int]:
    """Lengths of one sequence: greedy filling, then the exchange of one piece for two."""
    left = counts.copy()
    lengths: list[int] = []
    gap = capacity
    while gap > 0 and (fitting := np.flatnonzero(left[: gap + 1])).size:
        length = int(fitting[-1])
        take = min(int(left[length]), gap // length)
        lengths += [length] * take
        left[length] -= take
        gap -= take * length
    if gap > 0 and len(lengths) > 1:
        smallest = lengths[-1]
        room = gap + smallest
        # best[x]: longest unpacked length of at most x
        best = np.maximum.accumulate(np.where(left[: room + 1] > 0, np.arange(room + 1), 0))
        first = np.flatnonzero(left[: room + 1])
        second = best[room - first]
        twice = (second == first) & (left[first] < 2)
        second[twice] = best[np.maximum(second[twice] - 1, 0)]
        pairs = np.where(second > 0, first + second, 0)
        if pairs.size and pairs.max() > smallest:
            at = int(pairs.argmax())
            lengths[-1:] = sorted((int(first[at]), int(second[at])), reverse=True)
    return lengths


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for all pieces: rows of (length, first rank, how many, first sequence, offset).

    ``counts[n]`` is the number of pieces of length ``n``.
    """
    counts = counts.astype(np.int64).copy()
    ranks = np.zeros(capacity + 1, dtype=np.int64)
    places: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    while counts.any():
        lengths = _fill(counts, capacity)
        used = np.bincount(lengths, minlength=capacity + 1)
        need = np.flatnonzero(used)
        times = int((counts[need] // used[need]).min())
        offset = 0
        for length in lengths:
            places.append((length, int(ranks[length]), times, sequence, offset))
            ranks[length] += times
            offset += length
        counts -= used * times
        sequence += times
    return np.array(places, dtype=np.int64).reshape(-1, 5)


def pack_documents(documents: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` ids as the method finds.

    Returns one row per piece with its sequence and its gapless offset there.
    """
    spark = documents.sparkSession
    pieces = save_once(cut_pieces(documents, ranks_path, capacity, end_id))
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, number in by_task.groupBy("length").agg(F.sum("pieces")).collect():  # one row per length
        counts[length] = number
    places = plan_sequences(counts, capacity)
    order = np.lexsort((places[:, 1], places[:, 0]))
    plan = spark.sparkContext.broadcast(places[order])
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("task_rank")).alias("rank")
    )

    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        keys = rows[:, 0] << 48 | rows[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, side="right") - 1
            sequence = rows[at, 3] + rank - rows[at, 1]
            columns = [*batch.columns[:5], pa.array(sequence), pa.array(rows[at, 4])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(seated, PACKED_SCHEMA)


def default_ranks_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
