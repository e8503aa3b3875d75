"""Alignment of the tokens that two tokenizers cut from the same text.

Both tokenizers read a text with one blank in front, so their tokens cover the same bytes.
All tokens of a block of documents are sorted by where they start; a running maximum of
their ends tells how far the tokens so far reach, and a new group begins where a token
starts at or behind that point. Within a group tokens overlap across the cuts of the other
side, and only the last token of either side end together: they are linked.

How often an id pair is linked in the whole corpus is counted in a second pass over the
saved links, and looked up in a third one, a bounded part of the pairs at a time.

Null and empty texts, and texts that a tokenizer can't give back byte for byte, have no
tokens. Repeated rows count like any others. Extra columns are ignored. An empty table
gives an empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurslake.llm.packing import SPLIT_PATTERN
from kurslake.llm.texts import text_blocks
from kurslake.session import save_once

PAIRS_AT_ONCE = 4_000_000  # id pairs whose counts are sent to the workers together
LINKS_AT_ONCE = 4_000_000
COMMA, BAR, SEMICOLON = b",|;"

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


class Vocabulary:
    """The bytes of every id, their number, and the id in decimal digits."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        digits = [str(i).encode() for i in range(len(tokens))]
        self.width = len(digits[-1])
        self.n_digits = np.fromiter(map(len, digits), np.int64, len(tokens))
        self.digits = np.frombuffer(b"".join(d.ljust(self.width, b"\0") for d in digits), np.uint8).reshape(-1, self.width)

    def spells(self, ids, data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == data


class ByteTokenizer:
    """Byte-level BPE from a file of ranks; strings of special tokens are plain text."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode = lambda texts: [encoding.encode_ordinary(" " + text) for text in texts]
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.vocabulary = Vocabulary(tokens)


class PieceTokenizer:
    """A SentencePiece model, which puts the blank in front by itself."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.encode = lambda texts: model.encode(texts, num_threads=1)
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        self.vocabulary = Vocabulary(
            [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        )


@lru_cache(maxsize=2)
def tokenizers(ranks_path: str, model_path: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(ranks_path), PieceTokenizer(model_path)


def token_groups(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all tokens by their start, and the group (from 0) of each token in that order."""
    order = np.lexsort((start,))
    reach = np.maximum.accumulate(end[order])
    cut = np.zeros(len(order), np.int64)
    cut[1:] = start[order[1:]] >= reach[:-1]
    return order, np.cumsum(cut)


def written(ids: np.ndarray, separators: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Decimal ids, each followed by its separator (0: none), as bytes; and how many bytes each takes."""
    n_digits = vocabulary.n_digits[ids]
    out = np.zeros((len(ids), vocabulary.width + 1), np.uint8)
    out[:, :-1] = vocabulary.digits[ids]
    out[np.arange(len(ids)), n_digits] = separators
    return out[out > 0], n_digits + (separators > 0)


def align(texts: list[str | None], first: ByteTokenizer, second: PieceTokenizer) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
    """Per text: numbers of A tokens, B tokens and groups; the groups in writing; linked pairs as A id * B ids + B id."""
    texts = [text or "" for text in texts]
    sides = []
    for tokenizer in (first, second):
        sides.append([ids if text else [] for text, ids in zip(texts, tokenizer.encode(texts))])
    data = [b" " + text.encode() if text else b"" for text in texts]
    sound = [all(t.vocabulary.spells(ids, d) for t, ids in zip((first, second), pair)) for d, pair in zip(data, zip(*sides))]
    flat, counts, ends = [], [], []
    for tokenizer, side in zip((first, second), sides):
        side = [ids if good else [] for ids, good in zip(side, sound)]
        counts.append(np.fromiter(map(len, side), np.int64, len(side)))
        flat.append(np.fromiter(chain.from_iterable(side), np.int64, counts[-1].sum()))
        ends.append(np.cumsum(tokenizer.vocabulary.sizes[flat[-1]]))
    n_first = len(flat[0])
    ids, end = np.concatenate(flat), np.concatenate(ends)
    start = end - np.concatenate([t.vocabulary.sizes[i] for t, i in zip((first, second), flat)])
    order, group = token_groups(start, end)
    of = np.empty(len(order), np.int64)
    of[order] = group
    text = np.concatenate([np.repeat(np.arange(len(texts)), c) for c in counts])

    # In writing, each group names its A tokens first.
    is_second = np.arange(len(ids)) >= n_first
    order = np.argsort(2 * of + is_second, kind="stable")
    after = np.append(order[1:], -1)
    separators = np.where(of[order] != of[after], SEMICOLON, np.where(is_second[order] != is_second[after], BAR, COMMA))
    separators[text[order] != text[after]] = 0
    separators[-1:] = 0
    larger = max((first.vocabulary, second.vocabulary), key=lambda v: len(v.tokens))
    characters, sizes = written(ids[order], separators, larger)
    bounds = np.append(0, np.cumsum(np.bincount(text[order], weights=sizes, minlength=len(texts)).astype(np.int64)))
    writing = characters.tobytes().decode("ascii")

    lasts = [np.flatnonzero(np.append(g[1:] != g[:-1], True)[: len(g)]) for g in (of[:n_first], of[n_first:])]
    links = flat[0][lasts[0]] * len(second.vocabulary.tokens) + flat[1][lasts[1]]
    n_groups = np.bincount(text[lasts[0]], minlength=len(texts))
    linked = np.split(links, np.cumsum(n_groups)[:-1])
    return np.stack([*counts, n_groups]), [writing[lo:hi] for lo, hi in zip(bounds[:-1], bounds[1:])], linked


def align_documents(documents: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Per document: numbers of tokens and groups, the groups as ``a1,a2|b1;a3|b2,b3``, and the linked id pairs.

    ``links`` holds one little-endian number per link, the A id times the size of B's vocabulary plus the B id:
    unsigned 32-bit where all pairs fit, 64-bit otherwise.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = tokenizers(ranks_path, model_path)
        dtype = link_type(first, second)
        for block in text_blocks(batches):
            numbers, groups, links = align(block.column("text").to_pylist(), first, second)
            columns = [block.column("doc_id").cast(pa.int64()), *map(pa.array, numbers), pa.array(groups, pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([x.astype(dtype).tobytes() for x in links], pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
            )

    return documents.select("doc_id", "text").mapInArrow(aligned, ALIGNED_SCHEMA)


def link_type(first: ByteTokenizer, second: PieceTokenizer) -> str:
    return "<u4" if len(first.vocabulary.tokens) * len(second.vocabulary.tokens) <= 1 << 32 else "<u8"


def pair_counts(aligned: DataFrame, dtype: str, second_size: int) -> DataFrame:
    """How often every id pair is linked (``pair``, ``n``), and whether no pair of the same B id is linked more often (``best``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[bytes] = []
        size = 0

        def unique() -> pa.RecordBatch:
            pairs, n = np.unique(np.frombuffer(b"".join(waiting), dtype), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for links in batch.column("links").to_pylist():
                waiting.append(links)
                size += len(links)
                if size > LINKS_AT_ONCE * np.dtype(dtype).itemsize:
                    yield unique()
                    waiting, size = [], 0
        if waiting:
            yield unique()

    pairs = save_once(aligned.select("links").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    of = F.col("pair") % second_size
    highest = pairs.groupBy(of.alias("b")).agg(F.max("n").alias("most"))
    return pairs.join(highest, of == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def count_links(aligned: DataFrame, ranks_path: str, model_path: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``aligned`` with ``links`` replaced by ``n_links``, ``n_best`` and ``count_sum``.

    ``count_sum`` adds up how often each link's id pair is linked in the corpus; ``n_best``
    are the links whose pair is the most frequent one of its B id. Pairs are looked up a
    bounded part at a time, however many there are. Saves ``aligned`` first.
    """
    first, second = tokenizers(ranks_path, model_path)
    dtype = link_type(first, second)
    kept = [name for name in aligned.columns if name != "links"]
    counted = save_once(aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}))
    pairs = save_once(pair_counts(counted, dtype, len(second.vocabulary.tokens)))
    parts = max(1, -(-pairs.count() // pairs_at_once))
    for part in range(parts):
        rows = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).orderBy("pair").toArrow()
        table = counted.sparkSession.sparkContext.broadcast([rows.column(name).to_numpy() for name in ("pair", "n", "best")])

        def looked_up(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            known, n, best = table.value
            for batch in batches:
                sizes = [len(links) for links in batch.column("links").to_pylist()]
                links = np.frombuffer(b"".join(batch.column("links").to_pylist()), dtype).astype(np.int64)
                sums = np.zeros((2, len(links) + 1), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, links), len(known) - 1)
                    hit = known[at] == links
                    sums[0, 1:], sums[1, 1:] = np.cumsum(hit & best[at]), np.cumsum(np.where(hit, n[at], 0))
                bounds = np.append(0, np.cumsum(sizes, dtype=np.int64)) // np.dtype(dtype).itemsize
                for name, added in zip(("n_best", "count_sum"), np.diff(sums[:, bounds])):
                    place = batch.schema.get_field_index(name)
                    batch = batch.set_column(place, name, pa.array(batch.column(place).to_numpy() + added))
                yield batch

        counted = counted.mapInArrow(looked_up, counted.schema)
        if part < parts - 1:
            counted = save_once(counted)
    return counted.select(*kept, F.col("n_groups").alias("n_links"), "n_best", "count_sum")
