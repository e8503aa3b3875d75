"""Spans of documents, gathered per document and laid over its symbols.

A span is packed into one number: its start and, in the lowest bits, its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurslake.session import save_once

LENGTH_BITS = 20
FLAG_ROWS = 1 << 20  # most rows of 64 flags that tell which documents have spans


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """All documents with their ``spans`` (columns ``doc_id``, ``span``) as ``own_spans``, null where there are none.

    Only documents that may have spans are shuffled. They are told by flags, one for each
    hash of an id, which every task gets. The flags have a fixed size: the more documents
    share one, the more of them are shuffled without need.
    """
    gathered = save_once(spans.groupBy("doc_id").agg(F.collect_list("span").alias("own_spans")))

    def place(rows: DataFrame) -> tuple[Column, Column]:
        hashed = F.xxhash64(rows["doc_id"].cast("long"))
        flag = F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63).cast("int"))
        return F.pmod(F.shiftrightunsigned(hashed, 6), F.lit(FLAG_ROWS)), flag

    slot, bit = place(gathered)
    flags = save_once(gathered.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("flags")))
    slot, bit = place(documents)
    flagged = (slot == flags["slot"]) & (flags["flags"].bitwiseAND(bit) != 0)
    some, none = (documents.join(F.broadcast(flags), flagged, how) for how in ("left_semi", "left_anti"))
    return some.join(gathered, "doc_id", "left").unionByName(none.withColumn("own_spans", F.lit(None).cast("array<long>")))


def covered(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Marks every symbol that a span of its row covers; rows begin at ``offsets``."""
    size = int(offsets[-1])
    values = spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    counts = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(counts)), counts)
    start = offsets[:-1][row] + (values >> LENGTH_BITS)
    end = start + (values & ((1 << LENGTH_BITS) - 1))
    start, end = np.minimum(start, offsets[1:][row]), np.minimum(end, offsets[1:][row])
    change = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
