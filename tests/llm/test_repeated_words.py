import re

import numpy as np

from kurslake.llm import repeated_words
from kurslake.llm.repeated_words import remove_repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, length):
    words = {i: WORD.findall(text or "") for i, text, *_ in rows}
    earliest = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            earliest.setdefault(tuple(words[i][k : k + length]), i)
    result = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - length + 1):
            if earliest[tuple(own[k : k + length])] < i:
                gone |= set(range(k, k + length))
        result[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return result


def invented_rows(seed, count):
    """Made-up documents that share passages, repeat themselves or copy each other."""
    rng = np.random.default_rng(seed)
    word = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 5000, n))
    passages = [word(int(n)) for n in rng.integers(5, 40, 12)]
    rows = [(900, None, 1), (901, "", 1), (902, " \n\t ", 1), (903, "only  some\nwords ", 1), (904, "é" * 50 + "\x1c x", 1), (905, "same " * 60, 1), (906, "same " * 40, 1)]
    for i in range(count):
        parts = []
        for _ in range(int(rng.integers(1, 6))):
            parts += [word(int(rng.integers(0, 25))), passages[int(rng.integers(len(passages)))]]
        text = "\n".join(parts)
        rows.append((i, rows[-1][1] if i % 7 == 3 else text, 1))
    return rows


def test_removal_equals_brute_force(spark):
    rows = invented_rows(1, 300)
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(6)
    for length, bits in ((13, 20), (13, 12), (4, 14)):  # the small sketches are full of collisions
        expected = brute_force(rows, length)
        found = remove_repeated_words(documents, length, bits, keep_layout=False).collect()
        assert len(found) == len(rows)
        for r in found:
            assert (r.n_words, r.n_removed, r.text or "") == expected[r.doc_id], r.doc_id


def test_texts_that_lose_nothing_keep_their_layout(spark):
    rows = [(1, "a  b\nc", "s"), (2, None, "s"), (2, None, "s"), (None, "x y", "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, own_spans string")
    assert sorted((r.text or "") for r in remove_repeated_words(documents, 13, 12).collect()) == ["", "", "a  b\nc", "x y"]
    assert remove_repeated_words(documents.limit(0), 13, 12).count() == 0


def test_passages_in_very_many_documents_are_looked_up(spark, monkeypatch):
    monkeypatch.setattr(repeated_words, "HOT_TIMES", 5)
    rows = [(h, d, d * 100 + h) for h in range(4) for d in range(h, 3 + h * 10)] + [(9, 7, 1), (9, 7, 2)]
    found = repeated_words.later_spans(spark.createDataFrame(rows, "hash long, doc_id long, span long")).collect()
    earliest = {h: min(d for g, d, _ in rows if g == h) for h, _, _ in rows}
    assert sorted(map(tuple, found)) == sorted((d, s) for h, d, s in rows if d > earliest[h])
