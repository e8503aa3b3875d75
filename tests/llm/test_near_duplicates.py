import numpy as np
import pyarrow as pa

from kurslake.llm import near_duplicates
from kurslake.llm.components import connected_components
from kurslake.llm.near_duplicates import near_duplicate_groups, similar_in_block


def shingles(text, words):
    parts = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    if len(parts) < words:
        return {tuple(parts)} if parts else set()
    return {tuple(parts[i : i + words]) for i in range(len(parts) - words + 1)}


def smallest_reachable(nodes, links):
    component = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def brute_force(rows, words):
    sets = {i: shingles(text, words) for i, text, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return sets, smallest_reachable(sets, links)


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(1000, None, "x"), (1001, "", "x"), (1002, " \n ", "x"), (1003, "One", "x"), (1004, "oNE", "x"), (1005, "one two", "x"), (1006, "É a", "x"), (1007, "é a", "x")]
    originals = [rng.choice(vocabulary, int(rng.integers(5, 80))) for _ in range(60)]
    for i in range(600):  # many copies of the first text, few of the others
        words = originals[0 if i % 2 else i % 60].copy()
        edits = rng.integers(0, len(words), int(rng.integers(0, 1 + len(words) // 12)))
        words[edits] = rng.choice(vocabulary, len(edits))
        rows.append((i, " ".join(words), "x"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)
    for words in (2, 5):
        sets, expected = brute_force(rows, words)
        found = near_duplicate_groups(documents, words=words, percent=80).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
        assert {r.doc_id: r.component_id for r in found} == expected


def test_a_common_passage_brings_no_documents_together(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", 4)
    passage = " ".join(f"p{i}" for i in range(70))
    rows = [(i, f"{passage} " + " ".join(f"w{i}x{k}" for k in range(30)), "x") for i in range(40)]
    rows += [(100 + i, rows[i][1] + " more", "x") for i in range(5)]

    def met(*_):
        raise AssertionError("documents that share a passage only are compared with each other")

    monkeypatch.setattr(near_duplicates, "links_in_blocks", met)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, x string"), words=2, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_force(rows, 2)[1]


def test_an_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (260, 7), (9, 300), (300, 9), (300, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link}
    assert found == {n: c for n, c in smallest_reachable(nodes, links).items() if n != 5}


def test_blocks_find_one_link_between_groups():
    base = list(range(20))
    sets = [base, base[:-1] + [50], list(range(100, 120)), base]
    table = pa.table({"doc_id": [1, 2, 3, 4], "component": [1, 2, 3, 2], "side": [2, 2, 2, 2], "shingles": pa.array(sets, pa.list_(pa.int64()))})
    links = similar_in_block(table, 80).to_pylist()
    assert len(links) == 1 and {links[0]["a"], links[0]["b"]} <= {1, 2, 4}
