"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A table of the index turns every unit vector by fast pseudo-rotations (random signs and a
Hadamard transform, three times) and files it under the signed axis nearest to it. A query
looks into the buckets of its nearest axes in every table, and all it finds there is ranked
by exact cosine in double precision.

Buckets are searched in blocks: the vectors and the queries of a large bucket are both cut
into parts of bounded size, and every two parts meet, so a crowd of alike vectors is spread
over many tasks and nothing is left out. Queries that find too few neighbours in their
buckets are compared with all vectors, in blocks too.

Vectors that are null, zero or hold null or non-finite parts take no part, nor do those of
another length than most of the table. Equal vectors are neighbours like any others. Extra
columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurslake.llm.vectors import from_bytes, matrix, norms, to_bytes, usual_length
from kurslake.session import save_once

TABLES = 12
PROBES = 20
BLOCK = 8192
FOUND_SCHEMA = "query_id long, vec_id long, score double"
FILED_SCHEMA = "slot int, part int, asks boolean, vec_id long, vector binary"


def hadamard(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row; the length is a power of two."""
    count, size = values.shape
    half = 1
    while half < size:
        pairs = values.reshape(count, size // (2 * half), 2, half)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        half *= 2
    return values


def nearest_axes(unit: np.ndarray, table: int, probes: int) -> np.ndarray:
    """Numbers of the ``probes`` signed axes nearest to each turned vector, nearest first."""
    size = 1 << max(1, int(unit.shape[1] - 1).bit_length())
    turned = np.zeros((len(unit), size))
    turned[:, : unit.shape[1]] = unit
    rng = np.random.default_rng(table)
    for _ in range(3):
        turned = hadamard(turned * rng.choice([-1.0, 1.0], size)) / np.sqrt(size)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def nearest_of(block: pa.Table, count: int) -> pa.Table:
    """The ``count`` nearest vectors of a block for each of its queries."""
    asks = block.column("asks").to_numpy()
    ids, vectors = block.column("vec_id").to_numpy(), from_bytes(block.column("vector"))
    rows, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
    rows = rows[np.argsort(ids[rows], kind="stable")]
    held, held_ids, held_norms = vectors[rows], ids[rows], norms(vectors[rows])
    found = []
    for lo in range(0, len(queries) if len(rows) else 0, 512):
        some = queries[lo : lo + 512]
        rough = (vectors[some] @ held.T) / held_norms
        rough[ids[some][:, None] == held_ids] = -np.inf
        least = np.partition(rough, -min(count, len(rows)), axis=1)[:, -min(count, len(rows))]
        for query, line, floor in zip(some, rough, least):
            near = np.flatnonzero(line >= floor - 1e-9 * (1 + abs(floor))) if np.isfinite(floor) else np.flatnonzero(np.isfinite(line))
            one = vectors[query]
            exact = (held[near] * one).sum(axis=1) / (held_norms[near] * norms(one[None])[0])
            best = np.lexsort((held_ids[near], -exact))[:count]
            found.append((np.full(len(best), ids[query]), held_ids[near][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def compared_with_all(rows: DataFrame, queries: DataFrame, length: int, count: int) -> DataFrame:
    """The nearest of all ``rows`` for every row whose ``vec_id`` is in ``queries``, from blocks of both."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, at = matrix(batch.column("embedding"), length)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()).take(pa.array(at)), to_bytes(values)], ["vec_id", "vector"])

    held = rows.select("vec_id", "embedding").mapInArrow(packed, "vec_id long, vector binary")
    asking = save_once(held.join(queries, "vec_id", "left_semi"))
    sides = []
    sizes = [max(1, -(-side.count() // BLOCK)) for side in (rows, asking)]
    for asks, side in enumerate((held, asking)):
        own = F.pmod(F.xxhash64("vec_id"), F.lit(sizes[asks])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(sizes[1 - asks] - 1)))
        sides.append(side.select("vec_id", "vector", F.lit(bool(asks)).alias("asks"), own.alias("own"), every.alias("other")))
    blocks = sides[0].withColumnsRenamed({"own": "part", "other": "query_part"}).unionByName(
        sides[1].withColumnsRenamed({"own": "query_part", "other": "part"})
    )
    return blocks.groupBy("part", "query_part").applyInArrow(lambda block: nearest_of(block, count), FOUND_SCHEMA)


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """For every row that ``is_query`` marks: its nearest other rows, with rank and cosine.

    Reads ``vec_id`` and ``embedding``. Ties go to the smaller id. Rows that share an id
    are never neighbours of each other.
    """

    length = usual_length(vectors)

    def filed(sizes: np.ndarray | None):
        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values, rows = matrix(batch.column("embedding"), length)
                if not len(rows):
                    continue
                ids = batch.column("vec_id").cast(pa.int64()).to_numpy()[rows]
                asks = batch.column("asks").to_numpy(zero_copy_only=False)[rows]
                unit = values / norms(values)[:, None]
                packed = to_bytes(values)
                for table in range(tables):
                    axes = nearest_axes(unit, table, probes)
                    for roles, chosen, near in ((False, np.arange(len(ids)), axes[:, :1]), (True, np.flatnonzero(asks), axes[asks])):
                        slot = (table << 20) + near.ravel()
                        at = np.repeat(chosen, near.shape[1])
                        yield from parted(slot, at, roles, ids, packed, sizes)

        return file

    def parted(slot, at, asks, ids, packed, sizes) -> Iterator[pa.RecordBatch]:
        """Rows with the parts of their bucket: those that hold them, each with every part of the other side."""
        if sizes is None:
            part = np.zeros(len(slot), np.int64)
        else:
            _, held, asked = sizes[np.searchsorted(sizes[:, 0], slot)].T
            others = held if asks else asked
            own = np.repeat(ids[at] % (asked if asks else held), others)
            other = np.arange(others.sum()) - np.repeat(np.cumsum(others) - others, others)
            part = other * np.repeat(asked, others) + own if asks else own * np.repeat(asked, others) + other
            slot, at = np.repeat(slot, others), np.repeat(at, others)
        vector = packed.take(pa.array(at)) if sizes is not None else pa.nulls(len(at), pa.binary())
        columns = [pa.array(slot, pa.int32()), pa.array(part, pa.int32()), pa.array(np.full(len(at), asks)), pa.array(ids[at]), vector]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "part", "asks", "vec_id", "vector"])

    rows = vectors.where("vec_id is not null").select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    counted = [F.count_if(F.col("asks") == asks) for asks in (False, True)]
    counts = rows.mapInArrow(filed(None), FILED_SCHEMA).groupBy("slot").agg(*counted).orderBy("slot")
    counts = np.array([tuple(row) for row in counts.collect()], dtype=np.int64).reshape(-1, 3)  # one row per bucket
    counts[:, 1:] = np.maximum(1, -(-counts[:, 1:] // BLOCK))
    blocks = rows.mapInArrow(filed(counts), FILED_SCHEMA).groupBy("slot", "part")
    found = save_once(blocks.applyInArrow(lambda block: nearest_of(block, count), FOUND_SCHEMA).distinct())
    served = found.groupBy("query_id").count().where(F.col("count") >= count)
    short = save_once(rows.where("asks").select("vec_id").join(served, F.col("vec_id") == F.col("query_id"), "left_anti").distinct())
    if not short.isEmpty():
        found = found.unionAll(compared_with_all(rows, short, length, count)).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
