"""Near-duplicate embeddings, found within the cells of a spherical k-means.

Centroids are fitted on a bounded sample; every vector then belongs to the cell of the
centroid nearest in angle. Within a cell, blocks of vectors are compared by matrix products.
A link can also cross the border between two cells, so a vector is a guest in every cell
whose border is closer to it than the distance that a link allows. Hence no link is lost.

Only vectors with equal labels are compared. Large cells are cut into blocks; tasks return
the number of links of each vector and the smallest id of its group in the block, never
pairs. One representative of a group is kept: its smallest id.

Vectors that are null, zero or hold null or non-finite parts, and those without a label,
link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurslake.llm.components import connected_components
from kurslake.llm.vectors import from_bytes, matrix, norms, to_bytes, usual_length
from kurslake.session import save_once

BLOCK = 2048
MEMBER_SCHEMA = "label string, cell int, home boolean, vec_id long, vector binary"


def spherical_centroids(sample: np.ndarray, cells: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Unit centroids of ``sample`` (unit vectors); empty cells keep their old centroid."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        own = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        length = norms(sums)
        centroids = np.where(length[:, None] > 1e-9, sums / np.maximum(length, 1e-9)[:, None], centroids)
    return centroids


def linked_in_block(block: pa.Table, least: float) -> pa.Table:
    """Links of each vector on the left side (``left``) and the smallest id of its group in the block."""
    left = block.column("left").to_numpy()
    ids, unit = block.column("vec_id").to_numpy(), from_bytes(block.column("vector"))
    a, b = np.flatnonzero(left), np.flatnonzero(~left)
    linked = (unit[a] @ unit[b].T >= least) & (ids[a][:, None] != ids[b])
    count = linked.sum(axis=1)
    low_a, low_b = ids[a].copy(), ids[b].copy()
    far = np.iinfo(np.int64).max
    while linked.any():
        new_a = np.minimum(low_a, np.where(linked, low_b, far).min(axis=1))
        new_b = np.minimum(low_b, np.where(linked, new_a[:, None], far).min(axis=0))
        if (new_a == low_a).all() and (new_b == low_b).all():
            break
        low_a, low_b = new_a, new_b
    ids, low = np.concatenate([ids[a], ids[b]]), np.concatenate([low_a, low_b])
    links = np.concatenate([count, np.zeros(len(b), np.int64)])
    kept = (links > 0) | (low != ids)
    return pa.table({"vec_id": ids[kept], "links": links[kept], "low": low[kept]})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, sample_rows: int = 20_000, cells: int | None = None) -> DataFrame:
    """Per vector: how many others of its label have at least the cosine ``least``, and its group's smallest id.

    Without ``cells``, their number grows with the table, from 64 to 2048.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
    usable = rows.where("vec_id is not null and label is not null and embedding is not null")
    picked = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    length = usual_length(usable)
    sample, _ = matrix(picked.column(0).combine_chunks(), length)
    cells = cells or int(np.clip(usable.count() // 4096, 64, 2048))
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    centroids = spherical_centroids(sample / norms(sample)[:, None], cells)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centroids @ centroids.T))
    reach = np.sqrt(2 - 2 * least) + 1e-9

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, at = matrix(batch.column("embedding"), length)
            if not len(at):
                continue
            unit = values / norms(values)[:, None]
            near = unit @ centroids.T
            home = near.argmax(axis=1)
            # How far the border towards each other cell is, times the centroids' distance.
            row, cell = np.nonzero(near.max(axis=1)[:, None] - near <= reach * apart[home])
            names = batch.column("label").take(pa.array(at[row]))
            ids = batch.column("vec_id").cast(pa.int64()).take(pa.array(at[row]))
            columns = [names, pa.array(cell, pa.int32()), pa.array(cell == home[row]), ids, to_bytes(unit).take(pa.array(row))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "cell", "home", "vec_id", "vector"])

    found = save_once(usable.mapInArrow(members, MEMBER_SCHEMA))
    sizes = found.groupBy("label", "cell").agg(F.ceil(F.sum(F.col("home").cast("long")) / BLOCK).alias("lefts"), F.ceil(F.count("*") / BLOCK).alias("rights"))
    found = found.join(F.broadcast(sizes) if sizes.count() <= 100_000 else sizes, ["label", "cell"])
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    left = found.where("home").withColumn("i", own("lefts")).withColumn("j", every("rights")).withColumn("left", F.lit(True))
    right = found.where("lefts > 0").withColumn("i", every("lefts")).withColumn("j", own("rights")).withColumn("left", F.lit(False))
    blocks = left.unionByName(right).select("label", "cell", "i", "j", "left", "vec_id", "vector").groupBy("label", "cell", "i", "j")
    linked = save_once(blocks.applyInArrow(lambda block: linked_in_block(block, least), "vec_id long, links long, low long"))
    counts = linked.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "vec_id")
    return rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
