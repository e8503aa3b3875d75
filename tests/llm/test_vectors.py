import numpy as np

from kurslake.llm.neighbours import hadamard, nearest_neighbours
from kurslake.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def invented_vectors(seed=1, count=600, size=24):
    """Made-up vectors: groups around a few centres, loners, and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((8, size))
    rows = []
    for i in range(count):
        crowd = i % 3 == 0
        value = centres[0 if crowd else i % 8] + rng.standard_normal(size) * (0.06 if i % 2 or crowd else 1.0)
        rows.append((i, [float(np.float32(x)) for x in value], i % 2 if i % 50 else None, "x"))
    rows[7] = (7, rows[6][1], rows[6][2], "x")
    odd = [None, [], [0.0] * size, [float("nan")] * size, [None] * size, [1.0] * (size - 1) + [float("inf")], [1.0]]
    return rows + [(count + k, value, 1, None) for k, value in enumerate(odd)]


def usable(rows, size=24):
    rows = [r for r in rows if r[1] and len(r[1]) == size and None not in r[1]]
    values = np.array([r[1] for r in rows], dtype=np.float64)
    good = np.isfinite(values).all(axis=1) & values.any(axis=1)
    values = values[good]
    unit = values / np.sqrt((values**2).sum(axis=1))[:, None]
    return [r for r, g in zip(rows, good) if g], unit @ unit.T


def test_the_transform_is_orthogonal():
    h = hadamard(np.eye(8))
    assert (h @ h.T == 8 * np.eye(8)).all()


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rows = invented_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = nearest_neighbours(vectors, vectors.vec_id % 20 == 0).toPandas()
    used, cosine = usable(rows)
    ids = np.array([r[0] for r in used])
    hits = total = 0
    for at in np.flatnonzero(ids % 20 == 0):
        order = np.lexsort((ids, -np.where(ids == ids[at], -9, cosine[at])))[:5]
        own = found[found.query_id == ids[at]].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and ids[at] not in set(own.vec_id)
        assert (np.diff(own.score) <= 0).all()
        assert np.allclose(own.score, [cosine[at][np.flatnonzero(ids == v)[0]] for v in own.vec_id], atol=1e-12)
        hits, total = hits + len(set(own.vec_id) & set(ids[order])), total + 5
    assert hits / total >= 0.9
    assert set(found.query_id) == set(ids[ids % 20 == 0])


def test_ties_go_to_the_smaller_id_and_few_rows_give_few_neighbours(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0], 1, "") for i in (9, 4, 0, 7)], SCHEMA)
    found = nearest_neighbours(vectors, vectors.vec_id == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 4), (2, 7), (3, 9)]
    assert nearest_neighbours(vectors.limit(0), vectors.vec_id == 0).count() == 0


def test_opposed_vectors_find_each_other(spark):
    """Three directions and their opposites: no query's buckets hold its far side."""
    rows = [(i, [float(x) for x in np.roll([1.0, 0.1 * i, 0.0, 0.0], i % 3) * (-1) ** (i > 2)], 1, "") for i in range(6)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(vectors, vectors.vec_id >= 0).toPandas()
    assert found.groupby("query_id").vec_id.apply(set).to_dict() == {i: set(range(6)) - {i} for i in range(6)}
    assert sorted(found["rank"]) == sorted([1, 2, 3, 4, 5] * 6)


def test_vectors_of_two_lengths(spark):
    """The length that is usual in the whole table decides, however the rows are dealt out."""
    rows = [(i, [1.0, i / 10, 0.5][: 2 if i % 3 == 0 else 3], 1, "") for i in range(12)]
    for parts in (1, 12):
        vectors = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        found = nearest_neighbours(vectors, vectors.vec_id == 4, count=9).toPandas()
        assert set(found.vec_id) == {1, 2, 5, 7, 8, 10, 11}
        groups = {r.vec_id: r.n_links for r in near_duplicate_vectors(vectors, 0.0).collect()}
        assert groups == {i: 0 if i % 3 == 0 else 7 for i in range(12)}


def test_duplicates_equal_brute_force(spark):
    rows = invented_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    used, cosine = usable(rows)
    ids = np.array([r[0] for r in used])
    labels = np.array([-1 if r[2] is None else r[2] for r in used])
    linked = (cosine >= 0.98) & (labels[:, None] == labels) & (labels >= 0)[:, None]
    np.fill_diagonal(linked, False)
    low = ids.copy()
    for _ in range(len(ids)):
        low = np.minimum(low, np.where(linked, low, 10**9).min(axis=1))
    expected = {r[0]: (0, r[0]) for r in rows} | {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), low)}
    found = near_duplicate_vectors(vectors, 0.98, cells=16).collect()
    assert len(found) == len(rows) and linked.sum() > 1000
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0
