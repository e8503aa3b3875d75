import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from kurslake.llm.packing import byte_encoder, default_ranks_path, pack_documents, plan_sequences

ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a \n b", "x\n \ny", "tab\t here ", "it's 12 o'clock", "<|endoftext|> is text",
    "ünï çödé ßtraße 你好 世界", "  nbsp  wide", "a\x1f b \x85 c", "word " * 3000, "z" * 5000, "\n\n\n  end  \n ", "b" + " " * 40 + "c",
]


def test_ids_equal_those_of_the_tokenizers_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    encode = byte_encoder(default_ranks_path())
    for _ in range(2):  # the second time from memory
        for text in ODD_TEXTS:
            ids = library.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(encode(text or ""), "<u4").tolist() == ids, repr(text)[:60]


def test_plan_places_every_piece_once_without_overflow():
    rng = np.random.default_rng(3)
    counts = np.bincount(np.minimum(rng.geometric(0.01, 5000), 200), minlength=201)
    places = plan_sequences(counts, 200)
    used: dict[int, list[tuple[int, int]]] = {}
    ranks: dict[int, list[int]] = {}
    for length, rank, times, sequence, offset in places.tolist():
        for k in range(times):
            used.setdefault(sequence + k, []).append((offset, length))
            ranks.setdefault(length, []).append(rank + k)
    for slots in used.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 200
    assert all(sorted(r) == list(range(counts[n])) for n, r in ranks.items())
    assert sum(map(len, ranks.values())) == counts.sum()
    total = int((counts * np.arange(201)).sum())
    assert len(used) <= total / 200 * 1.01 + 1


def test_two_pieces_replace_the_smallest_where_they_fit_more_tightly():
    counts = np.zeros(11, dtype=int)
    counts[[6, 3, 2]] = [1, 1, 2]  # 6 + 3 leaves a gap of 1; 6 + 2 + 2 leaves none
    places = plan_sequences(counts, 10)
    assert sorted(p[0] for p in places.tolist() if p[3] == 0) == [2, 2, 6]


def test_documents_are_packed_whole(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS + ["same"] * 50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    packed = pack_documents(documents, default_ranks_path(), capacity=64).toPandas()
    encode = byte_encoder(default_ranks_path())
    end = np.array([2], "<u4").tobytes()
    for doc_id, text, _ in rows:
        ids = encode(text or "") + end
        pieces = packed[packed.doc_id == doc_id].sort_values("piece")
        assert pieces.piece.tolist() == list(range(len(pieces)))
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert pieces.length.sum() * 4 == len(ids) and (pieces.length[1:] == 64).all()
        for piece in pieces.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[4 * piece.start : 4 * (piece.start + piece.length)])
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 64


def test_an_empty_table_gives_an_empty_result(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, default_ranks_path()).count() == 0
