import hashlib

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from kurslake.llm.piece_encoding import default_model_path, encode_documents, piece_codec

ODD_TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "a  b", "word " * 3000, "aaaaaaaaaaaaaaaaaaaaaaa", "\n\n x \t", "▁mark ▁▁ inside", "<s> </s> <unk> <0x41>",
    "ünï çödé 你好世界 😀😀", "x" * 3000, " " * 50, "The the  banana bananas", "\x00\x01", "ananananas tintintin ----- ======== ....",
]


def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


def test_odd_texts_equal_the_library():
    codec, exact = piece_codec(default_model_path()), library()
    for text in ODD_TEXTS:
        ids = exact.encode(text or "")
        assert codec.encode(text or "") == ids, repr(text)[:50]
        assert codec.decode(ids) == exact.decode(ids), repr(text)[:50]


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text(max_size=40), st.text(alphabet="aeinrst <▁\n.=", max_size=60)))
def test_any_text_equals_the_library(text):
    codec, exact = piece_codec(default_model_path()), EXACT
    ids = exact.encode(text)
    assert codec.encode(text) == ids
    assert codec.decode(ids) == exact.decode(ids)


EXACT = library()


def test_documents_table(spark):
    rows = [(i, text, i) for i, text in enumerate(ODD_TEXTS)] + [(1, "", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    result = encode_documents(documents, default_model_path()).collect()
    assert len(result) == len(rows)
    for row in result:
        ids = EXACT.encode(ODD_TEXTS[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(EXACT.decode(ids).encode()).hexdigest()
    assert encode_documents(documents.limit(0), default_model_path()).count() == 0
