"""Near-duplicate documents from an inverted index over MinHash signatures.

A document is the set of its word shingles; documents belong together when the sets'
Jaccard similarity reaches a threshold. Each set gets a signature of minimum hashes. A
posting links every coordinate-value pair of a signature to its documents, and two
documents are compared only if enough coordinates collide.

* Equal sets are found by their hashes first; one of each goes on.
* Prefix: a pair with ``MATCHES`` equal coordinates out of ``COORDINATES`` shares at
  least ``SHARED`` among the ``COORDINATES - MATCHES + SHARED`` rarest of either document,
  so only those are posted, and documents with fewer collisions are done. Rarity comes
  from counts of all signatures in a sketch of fixed size.
* Skipping: a posting list is first compared with one document only, the one with most
  collisions. Once the links found have been joined to groups, lists within one group
  are skipped, and only documents of different groups are compared further.
* Documents that share long lists mostly have a passage in common and little else. They
  meet only if they also share one of their rarest shingles, without which they can't be
  similar enough.
* Every link is confirmed on the full shingle sets.

Lower case applies to A-Z. Texts with fewer words than a shingle are one shingle; texts
without words (or null) have an empty set and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurslake.functions.joins import small_side
from kurslake.llm.components import connected_components
from kurslake.llm.texts import BASES, LOWER_ASCII, SpanHasher, flat_bytes, mixed, text_blocks, word_bounds
from kurslake.session import save_once

BLOCK_BYTES = 1 << 18  # text whose shingles are hashed together
COORDINATES = 64
MATCHES = 36  # at a similarity of 0.8, fewer than this many match in under 1 of 100,000 pairs
SHARED = 4
PREFIX = COORDINATES - MATCHES + SHARED
SKETCH_CELLS = 1 << 24
SLICES = 64
FETCHES = 4  # jobs that bring the merged sketch to where it is broadcast
MOST = 255  # counts beyond this are all the same
LONG_LIST = 64  # pairs are not listed from longer posting lists
BLOCK, BLOCK_SHINGLES = 2048, 1 << 20  # most documents, and about the most shingles, on either side of a comparison
FACTORS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
SEEDS = mixed(np.arange(1001, COORDINATES + 1001, dtype=np.uint64))


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row end to end, sorted within the row, and where rows begin."""
    flat, offsets = flat_bytes(column)
    flat = LOWER_ASCII[flat]
    starts, ends, row = word_bounds(flat, offsets)
    word_hashes = SpanHasher(flat)(starts, ends)
    bounds = np.searchsorted(row, np.arange(len(column) + 1))
    first = np.arange(len(row))
    last = np.minimum(first + words, bounds[1:][row])
    whole = (last - first == words) | (first == bounds[:-1][row])
    hashes, row = SpanHasher(word_hashes, BASES[1])(first[whole], last[whole]), row[whole]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """Per document: size and two hashes of its shingle set, and its signature (null if empty)."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            hashes, offsets = shingle_sets(block.column("text"), words)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            begins = offsets[:-1][full]
            sums = np.zeros((2, len(sizes)), np.uint64)
            values = np.zeros((len(full), COORDINATES), np.uint32)
            if len(full):
                for k in (0, 1):
                    sums[k, full] = np.add.reduceat(mixed(hashes ^ np.uint64(BASES[2 + k])), begins)
                for k in range(COORDINATES):
                    ranked = ((hashes ^ SEEDS[k]) * FACTORS[k]) >> np.uint64(32)
                    values[:, k] = np.minimum.reduceat(ranked, begins)
            rows = np.full(len(sizes), None, dtype=object)
            rows[full] = [value.tobytes() for value in values]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.array(sizes), *map(pa.array, sums.view(np.int64)), pa.array(rows, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    return documents.select("doc_id", "text").mapInArrow(signed, schema)


def _items(column: pa.Array) -> np.ndarray:
    """Hash of every coordinate-value pair, a row for each signature."""
    values = np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return mixed(values.astype(np.uint64) * np.uint64(COORDINATES) + np.arange(COORDINATES, dtype=np.uint64))


def rarity_sketch(signed: DataFrame) -> np.ndarray:
    """How often the pairs of each sketch cell occur in all signatures."""
    width = SKETCH_CELLS // SLICES

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_CELLS, np.uint8)
        for batch in batches:
            if batch.num_rows:
                cells, times = np.unique(_items(batch.column(0)) % np.uint64(SKETCH_CELLS), return_counts=True)
                counts[cells] = np.minimum(counts[cells] + times, MOST)
        # Only cells in use leave the task, so what is merged grows with the corpus, not with the number of tasks.
        for at, part in enumerate(counts.reshape(SLICES, width)):
            used = np.flatnonzero(part)
            if len(used):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at], pa.int32()), pa.array([used.astype(np.uint32).tobytes()]), pa.array([part[used].tobytes()])],
                    ["slice", "cells", "counts"],
                )

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.uint16)
        for batch in batches:
            at = batch.column("slice").slice(0, 1)
            for cells, counts in zip(batch.column("cells"), batch.column("counts")):
                used = np.frombuffer(cells.as_buffer(), np.uint32)
                total[used] = np.minimum(total[used] + np.frombuffer(counts.as_buffer(), np.uint8), MOST)
        yield pa.RecordBatch.from_arrays([at, pa.array([total.astype(np.uint8).tobytes()])], ["slice", "counts"])

    slices = signed.select("signature").mapInArrow(counted, "slice int, cells binary, counts binary")
    slices = slices.groupBy("slice").applyInArrow(summed, "slice int, counts binary")
    sketch = np.zeros((SLICES, width), np.uint8)
    for at, counts in slices.repartition(FETCHES).toLocalIterator():  # a fixed number of rows of fixed size
        sketch[at] = np.frombuffer(counts, np.uint8)
    return sketch.ravel()


def postings(signed: DataFrame, sketch: np.ndarray) -> DataFrame:
    """The rarest coordinate-value pairs of each signature with its document."""
    shared = signed.sparkSession.sparkContext.broadcast(sketch)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                items = _items(batch.column("signature"))
                rank = shared.value[(items % np.uint64(SKETCH_CELLS)).astype(np.int64)].astype(np.uint64) << np.uint64(40) | items >> np.uint64(24)
                rarest = np.argpartition(rank, PREFIX - 1, axis=1)[:, :PREFIX]
                chosen = np.take_along_axis(items, rarest, axis=1).view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(chosen), pa.array(np.repeat(batch.column("doc_id").to_numpy(), PREFIX))], ["item", "doc_id"])

    return signed.select("doc_id", "signature").mapInArrow(posted, "item long, doc_id long")


def matching_pairs(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose signatures agree in enough coordinates."""
    side = lambda name: signed.select(F.col("doc_id").alias(name), F.col("signature").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, COORDINATES) for k in ("of_a", "of_b"))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(axis=1) >= MATCHES))

    return both.mapInArrow(alike, "a long, b long")


def full_sets(ids: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and all ``shingles`` of the documents in ``ids``; reads only the texts it needs."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            hashes, offsets = shingle_sets(block.column("text"), words)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), lists], ["doc_id", "shingles"])

    texts = documents.select("doc_id", "text").join(small_side(save_once(ids)), "doc_id", "left_semi")
    return texts.mapInArrow(sets, "doc_id long, shingles array<long>")


def confirmed_links(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    found = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), documents, words)
    side = lambda name: found.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= percent * union).select("a", "b")


def similar_in_block(block: pa.Table, percent: int) -> pa.Table:
    """Links between documents of different groups; ``side`` 0 is compared with 1, and 2 also with itself."""
    ids, group, side = (block.column(k).to_numpy() for k in ("doc_id", "component", "side"))
    shingles = block.column("shingles").combine_chunks()
    sizes = np.diff(shingles.offsets.to_numpy())
    _, column, times = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    # A shingle of one document only is in no intersection.
    shared = times > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        lo, hi = np.searchsorted(column, [first, first + 2048])
        has = np.zeros((len(ids), 2048), np.float32)
        has[owner[lo:hi], column[lo:hi] - first] = 1
        common += has[left] @ has[right].T
    # As 100 * common >= percent * (union of both), for whole numbers that float32 holds.
    a, b = np.nonzero((common > 0) & (group[left][:, None] != group[right]))
    both = common[a, b].astype(np.int64)
    alike = 100 * both >= percent * (sizes[left[a]] + sizes[right[b]] - both)
    a, b = left[a[alike]], right[b[alike]]
    # One link between two groups joins them as well as all of them would.
    _, one = np.unique(np.stack([np.minimum(group[a], group[b]), np.maximum(group[a], group[b])]), axis=1, return_index=True)
    return pa.table({"a": ids[a[one]], "b": ids[b[one]]})


def rarest_shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Postings (``item``, ``doc_id``) that any two of ``sets`` with enough in common share.

    A set has to share ``percent`` of its shingles with a similar one, so at least one of
    the rarest that remain when all but one of these are taken away.
    """
    each = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("item"))
    shared = each.groupBy("item").agg(F.count("*").alias("times")).where("times > 1")
    ranked = each.join(shared, "item").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("times", "item"))).alias("items"))
    spare = F.size("items") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    return ranked.where(spare > 0).select(F.explode(F.slice("items", F.lit(1), spare)).alias("posted"), "doc_id").select("posted.item", "doc_id")


def lists_apart(grouped: DataFrame) -> DataFrame:
    """Posting lists (``item``, ``doc_id``, ``component``) that hold different groups, with their length ``left``."""
    lists = grouped.groupBy("item").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("left"))
    return save_once(grouped.join(lists.where("low < high").select("item", "left"), "item"))


def listed_pairs(lists: DataFrame, shared: int) -> DataFrame:
    """Pairs of different groups that meet in ``shared`` or more of the short lists."""
    one, other = (lists.where(F.col("left") <= LONG_LIST).select("item", F.col("doc_id").alias(k), F.col("component").alias(f"group_{k}")) for k in ("a", "b"))
    pairs = one.join(other, "item").where("a < b and group_a <> group_b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared")).where(F.col("shared") >= shared).select("a", "b")


def links_by_shingles(members: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the groups of ``members`` (``doc_id``, ``component``), from an index of their rarest shingles."""
    members = save_once(members)
    rarest = rarest_shared_shingles(save_once(full_sets(members.select("doc_id"), documents, words)), percent)
    lists = lists_apart(rarest.join(members, "doc_id").select("item", "doc_id", "component"))
    links = save_once(confirmed_links(save_once(listed_pairs(lists, 1)), documents, words, percent))
    long = lists.where(F.col("left") > LONG_LIST)
    if long.isEmpty():
        return links
    return links.unionAll(save_once(links_in_blocks(long, documents, words, percent)))


def links_in_blocks(lists: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between groups that share long posting lists (``item``, ``doc_id``, ``component``).

    Documents that share such lists form a family. Most of them have been joined to one
    group already, whose documents need not meet each other: only those outside the family's
    largest group are compared with all. Both sides are cut into blocks of bounded size,
    any two blocks meet in a task of their own, and only links leave the tasks.
    """
    heads = lists.groupBy("item").agg(F.min("doc_id").alias("a"))
    families = connected_components(lists.join(heads, "item").select("a", F.col("doc_id").alias("b")).distinct())
    members = lists.select("doc_id", "component").distinct().join(families.withColumnsRenamed({"node": "doc_id", "component": "family"}), "doc_id")
    members = save_once(members.join(full_sets(members.select("doc_id"), documents, words), "doc_id"))
    groups = members.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum(F.size("shingles")).alias("shingles"))
    main = groups.groupBy("family").agg(F.max(F.struct("n", "component")).getField("component").alias("main"))
    blocks = lambda rows: F.ceil(F.greatest(F.sum(F.when(rows, F.col("n"))) / BLOCK, F.sum(F.when(rows, F.col("shingles"))) / BLOCK_SHINGLES))
    outside = F.col("component") != F.col("main")
    cuts = groups.join(main, "family").groupBy("family", "main").agg(blocks(outside).alias("n_left"), blocks(F.lit(True)).alias("n_right"))
    members = members.join(save_once(cuts.where("n_left > 0")), "family")
    own = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rows = ["doc_id", "component", "shingles"]
    left = members.where(outside).select("family", own("n_left").alias("i"), every("n_right").alias("j"), F.lit(0).alias("side"), *rows)
    right = members.select("family", every("n_left").alias("i"), own("n_right").alias("j"), F.lit(1).alias("side"), *rows)
    return left.unionAll(right).groupBy("family", "i", "j").applyInArrow(lambda block: similar_in_block(block, percent), "a long, b long")


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: the size of its shingle set and the smallest id it is linked with, directly or not."""
    signed = save_once(signatures(documents, words))
    same = signed.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first"))
    sets = save_once(signed.drop("signature").join(same, ["n_shingles", "set_a", "set_b"], "left").select("doc_id", "n_shingles", "first"))
    signed = signed.select("doc_id", "signature").join(sets.where("doc_id = first").select("doc_id"), "doc_id")
    signed = save_once(signed)
    posted = postings(signed, rarity_sketch(signed))
    lists = posted.groupBy("item").agg(F.count("*").alias("size")).where("size > 1")
    posted = save_once(posted.join(lists, "item"))
    # The document with most collisions is likely what the others were copied from.
    collisions = posted.groupBy("doc_id").agg(F.sum("size").alias("collisions"), F.count("*").alias("shared"))
    posted = save_once(posted.join(collisions.where(F.col("shared") >= SHARED).drop("shared"), "doc_id"))

    def links_of(pairs: DataFrame) -> DataFrame:
        alike = save_once(matching_pairs(pairs, signed))
        return save_once(confirmed_links(alike, documents, words, percent))

    heads = posted.groupBy("item").agg(F.max(F.struct("collisions", "doc_id")).getField("doc_id").alias("head"))
    pair = F.least("head", "doc_id").alias("a"), F.greatest("head", "doc_id").alias("b")
    with_head = posted.join(heads, "item").where("doc_id <> head").groupBy(*pair).agg(F.count("*").alias("shared"))
    links = links_of(with_head.where(F.col("shared") >= SHARED).select("a", "b"))

    # What is still apart in a list although it may belong together.
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    grouped = posted.join(groups, "doc_id", "left").select("item", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    rest = lists_apart(grouped)
    long = rest.where(F.col("left") > LONG_LIST)
    if not long.isEmpty():
        links = links.unionAll(links_by_shingles(long.select("doc_id", "component").distinct(), documents, words, percent))
    # Pairs that share a long list have met; all others share short lists only.
    links = links.unionAll(links_of(listed_pairs(rest, SHARED)))

    groups = connected_components(links).withColumnRenamed("node", "first")
    return sets.join(groups, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
