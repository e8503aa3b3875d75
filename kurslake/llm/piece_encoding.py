"""Encoding and decoding with a SentencePiece BPE model, in vectorised merge rounds.

No piece of such a model crosses from a word to the blank behind it, so words can be
merged on their own and the ids of a word are the same in every text. New words of a
block are laid end to end in flat numpy arrays of symbols. Each round finds, for every
word at once, the neighbouring pair with the best rank, merges it and compacts the
arrays, until no pair is left that forms a piece. Where merging cannot create a better
or equal pair, all leftmost non-overlapping occurrences merge in the same round;
otherwise only the first one does. The result is that of merging one pair at a time.

Characters without a piece become byte pieces. Null texts are empty and give no ids.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kurslake.llm.texts import text_blocks

SPACE_MARK = "▁"
WORDS = re.compile(r" *[^ ]+| +")
NO_RANK = np.iinfo(np.int64).max
MEMORY_ENTRIES = 300_000
ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceCodec:
    """Ids and text of words under one model; remembers words it has met."""

    def __init__(self, model_path: str):
        from sentencepiece import sentencepiece_model_pb2 as model_format

        model = model_format.ModelProto()
        with open(model_path, "rb") as data:
            model.ParseFromString(data.read())
        kinds = model_format.ModelProto.SentencePiece.Type
        pieces = list(model.pieces)
        normal = {p.piece: i for i, p in enumerate(pieces) if p.type == kinds.NORMAL}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in normal) or model.normalizer_spec.precompiled_charsmap:
            raise ValueError("the model has pieces across words or rewrites characters")
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(pieces) if p.type == kinds.BYTE}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces")
        self.piece_ids = normal
        # Decoded bytes of each id; control pieces decode to nothing.
        self.text_of = [p.piece.replace(SPACE_MARK, " ").encode() if p.type == kinds.NORMAL else b"" for p in pieces]
        for byte, i in self.byte_ids.items():
            self.text_of[i] = bytes([byte])

        order = {score: rank for rank, score in enumerate(sorted({-pieces[i].score for i in normal.values()}))}
        self.rank = np.full(len(pieces), NO_RANK)
        for i in normal.values():
            self.rank[i] = order[-pieces[i].score]
        # One at a time: pieces that begin or end another piece of better or equal rank.
        self.alone = np.zeros(len(pieces), dtype=bool)
        pairs = []
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = normal.get(piece[:cut]), normal.get(piece[cut:])
                for part in (left, right):
                    if part is not None and self.rank[i] <= self.rank[part]:
                        self.alone[part] = True
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, i))
        pairs.sort()
        self.pair_keys = np.array([key for key, _ in pairs], dtype=np.int64)
        self.pair_ids = np.array([i for _, i in pairs], dtype=np.int64)
        self.memory: dict[str, tuple[bytes, int, bytes]] = {}

    def merge(self, words: list[str]) -> list[list[int]]:
        """Ids of each word (blanks as they are in pieces)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        # Characters without a piece get numbers of their own below zero.
        symbols = np.fromiter((self.piece_ids.get(c, -ord(c) - 1) for w in words for c in w), np.int64, len(word))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            merged = self.pair_ids[at]
            fits = (self.pair_keys[at] == keys) & (word[:-1] == word[1:]) & (symbols[:-1] >= 0) & (symbols[1:] >= 0)
            rank = np.append(np.where(fits, self.rank[merged], NO_RANK), NO_RANK)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(begins, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            active = best < NO_RANK
            if not active.all():
                done.append((word[~active], symbols[~active]))
                if not active.any():
                    break
            hits = np.flatnonzero(active & (rank == best))
            hits = self._together(hits, word, merged)
            symbols = symbols.copy()
            symbols[hits] = merged[hits]
            keep = active
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        owner = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
        final = np.concatenate([s for _, s in done]) if done else owner
        order = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[order], np.arange(len(words) + 1))
        flat = final[order].tolist()
        return [self._with_bytes(flat[lo:hi]) for lo, hi in zip(bounds[:-1], bounds[1:])]

    def _together(self, hits: np.ndarray, word: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """Of all best pairs, those to merge in this round: no two overlap."""
        first = np.append(True, word[hits[1:]] != word[hits[:-1]])
        # In a chain of overlapping pairs every second one merges, counted from the left.
        chain = np.append(True, (hits[1:] != hits[:-1] + 1) | first[1:])
        begin = np.maximum.accumulate(np.where(chain, np.arange(len(hits)), 0))
        even = (np.arange(len(hits)) - begin) % 2 == 0
        leader = np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))
        return hits[first | (even & ~self.alone[merged[hits]] & ~self.alone[merged[hits[leader]]])]

    def _with_bytes(self, symbols: list[int]) -> list[int]:
        if not symbols or min(symbols) >= 0:
            return symbols
        return [i for s in symbols for i in ([s] if s >= 0 else [self.byte_ids[b] for b in chr(-s - 1).encode()])]

    def learn(self, words: set[str]) -> None:
        """Merge words not met before; each is kept as joined ids, their number and decoded text."""
        new = [w for w in words if w not in self.memory]
        if len(self.memory) + len(new) > MEMORY_ENTRIES:
            self.memory.clear()
            new = list(words)
        text_of = self.text_of
        for word, ids in zip(new, self.merge([w.replace(" ", SPACE_MARK) for w in new])):
            self.memory[word] = ",".join(map(str, ids)), len(ids), b"".join([text_of[i] for i in ids])

    @staticmethod
    def words(text: str) -> list[str]:
        """Words with the blanks before them; the text gets one blank in front."""
        if not text:
            return []
        text = " " + text.replace(SPACE_MARK, " ")
        if "  " in text:
            return WORDS.findall(text)
        return [" " + word for word in text[1:].split(" ")]

    def encode(self, text: str) -> list[int]:
        words = self.words(text)
        self.learn(set(words))
        return [int(i) for word in words for i in self.memory[word][0].split(",")]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids without the blank put in front."""
        data = b"".join([self.text_of[i] for i in ids])
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_codec(model_path: str) -> PieceCodec:
    return PieceCodec(model_path)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Per document: the number of ids, and digests of the ids and of the text decoded from them."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for block in text_blocks(batches):
            texts = [codec.words(text or "") for text in block.column("text").to_pylist()]
            codec.learn({word for words in texts for word in words})
            counts, ids, decoded = [], [], []
            for words in texts:
                parts = [codec.memory[word] for word in words]
                counts.append(sum([n for _, n, _ in parts]))
                ids.append(hashlib.sha256(",".join([joined for joined, _, _ in parts]).encode()).hexdigest())
                text = b"".join([data for _, _, data in parts]).removeprefix(b" ")
                decoded.append(hashlib.sha256(text).hexdigest())
            columns = [block.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(encoded, ENCODED_SCHEMA)


def default_model_path() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
