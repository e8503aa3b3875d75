"""Alignment of two tokenizers against a plain walk over token ends."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from kurslake.llm import token_alignment
from kurslake.llm.packing import default_ranks_path
from kurslake.llm.piece_encoding import default_model_path

# Made up for the test, with odd characters and strings that look like special tokens.
TEXTS = [
    "The quick brown fox, naïve and tired.",
    "The quick brown fox",
    "The quick brown fox",
    "  two  blanks\n\tand a tab ",
    "<|endoftext|> </s> <0x41> 😀 漢字",
    "a mark ▁ that decodes to a blank",
    "",
    None,
    " ",
    "x" * 3000,
    "word " * 500,
]


def token_ends():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Printable stand-ins of the byte-level vocabulary.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def of(text):
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        return a, b

    return of


def brute_force(texts):
    of = token_ends()
    rows, links = [], []
    for text in texts:
        a, b = of(text) if text else ([], [])
        if {b"".join(t for _, t in a), b"".join(t for _, t in b)} != {(" " + (text or "")).encode()} or not text:
            a = b = []
        groups, linked, i, j, end_a, end_b = [], [], 0, 0, 0, 0
        group = ([], [])
        while i < len(a) or j < len(b):
            if end_a <= end_b and i < len(a):
                group[0].append(a[i][0])
                end_a += len(a[i][1])
                i += 1
            else:
                group[1].append(b[j][0])
                end_b += len(b[j][1])
                j += 1
            if end_a == end_b:
                groups.append(group)
                linked.append((group[0][-1], group[1][-1]))
                group = ([], [])
        rows.append((len(a), len(b), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)))
        links.append(linked)
    counts = Counter(pair for linked in links for pair in linked)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [
        (*row, len(linked), sum(counts[p] == most[p[1]] for p in linked), sum(counts[p] for p in linked))
        for row, linked in zip(rows, links)
    ]


@pytest.mark.parametrize("pairs_at_once", [1_000_000, 20])
def test_same_as_walking_over_token_ends(spark, pairs_at_once):
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    paths = default_ranks_path(), default_model_path()
    aligned = token_alignment.align_documents(documents, *paths)
    rows = token_alignment.count_links(aligned, *paths, pairs_at_once=pairs_at_once).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows] == brute_force(TEXTS)
    assert [rows[i].n_a for i in (5, 6, 7)] == [0, 0, 0]


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    paths = default_ranks_path(), default_model_path()
    assert token_alignment.count_links(token_alignment.align_documents(documents, *paths), *paths).count() == 0
