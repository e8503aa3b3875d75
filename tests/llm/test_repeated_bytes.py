from collections import Counter

import numpy as np

from kurslake.llm import repeated_bytes
from kurslake.llm.repeated_bytes import remove_repeated_bytes, repeated_windows


def brute_force(rows, length):
    texts = {i: (text or "").encode() for i, text in rows}
    times = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    result = {}
    for i, own in texts.items():
        gone = np.zeros(len(own) + 1, bool)
        for k in range(len(own) - length + 1):
            if times[own[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if own else 0
        result[i] = (len(own), int(gone.sum()), runs, bytes(b for b, g in zip(own, gone) if not g))
    return result


def test_windows_of_a_few_strings():
    contents = [b"abcdefghij", b"xbcdefghiy", b"qqqqqqqqqq", b"short"]
    found = repeated_windows(contents, 8)
    assert [w.tolist() for w in found] == [[False, True, False], [False, True, False], [True, True, True], []]


def test_removal_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    letters = np.array(list("abcdefgh éß\n"))
    some = lambda n: "".join(rng.choice(letters, n))
    passages = [some(int(n)) for n in rng.integers(10, 120, 8)]
    rows = [(900, None), (901, ""), (902, "ab" * 100), (903, "x" * 39), (904, "y" * 40), (905, "z" * 41)]
    for i in range(250):
        text = "".join(some(int(rng.integers(0, 60))) + passages[int(rng.integers(8))] for _ in range(int(rng.integers(1, 5))))
        rows.append((i, rows[-1][1] if i % 9 == 4 else text))
    documents = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, kept int").repartition(5)
    for length in (40, 23):
        expected = brute_force(rows, length)
        found = remove_repeated_bytes(documents, length).collect()
        assert len(found) == len(rows)
        for r in found:
            assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id], r.doc_id


def test_a_notice_with_many_surroundings_does_not_meet_in_one_task(spark, monkeypatch):
    def bounded(contents, length):
        assert len(contents) < 300
        return repeated_windows(contents, length)

    monkeypatch.setattr(repeated_bytes, "repeated_windows", bounded)
    monkeypatch.setattr(repeated_bytes, "RUNS_PER_TASK", 50)
    rng = np.random.default_rng(5)
    some = lambda n: "".join(rng.choice(list("abcdeé"), n))
    notices = [some(n) for n in (20, 33, 60)]
    rows = [(i, some(int(rng.integers(0, 50))) + notices[i % 3] + some(int(rng.integers(0, 50)))) for i in range(1500)]
    expected = brute_force(rows, 40)
    assert sum(n > 0 for _, n, _, _ in expected.values()) > 600
    for r in remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 40).collect():
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id], r.doc_id


def test_empty_table_and_rows_without_id(spark):
    documents = spark.createDataFrame([(None, "x" * 90), (1, "y")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_bytes(documents, 40).collect()) == [0, 0]
    assert remove_repeated_bytes(documents.limit(0)).count() == 0
