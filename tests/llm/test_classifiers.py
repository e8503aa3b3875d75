import numpy as np

from kurslake.llm import quality, toxicity
from kurslake.llm.labelled import calibrate, probability

CLEAN = "the river runs past old mills and quiet fields where people meet to talk about rain bread and music".split()


def invented_documents(seed, count=240):
    """Made-up texts: toxic ones hold an insult somewhere, bad ones shout noise."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        words = [CLEAN[k] + "xyz"[int(rng.integers(3))] for k in rng.integers(0, len(CLEAN), int(rng.integers(5, 200)))]
        toxic, bad = i % 4 == 0, i % 3 == 0
        if bad:
            words = [w.upper() + "!!" for w in words]
        if toxic:
            words[int(rng.integers(len(words)))] = ["Blockhead!", "nitwit"][i % 2]
        rows.append((seed * 1000 + i, " ".join(words), int(not bad), int(toxic)))
    return rows


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = toxicity.GatedNetwork(dtype=np.float64)
    x, labels = rng.standard_normal((6, toxicity.INPUTS, 5)), np.array([0.0, 1, 1, 0, 1])
    _, gradient = network.gradients(x, labels)
    for name, values in network.p.items():
        for at in rng.integers(0, values.size, 4):
            old = values.flat[at]
            values.flat[at] = old + 1e-5
            up, _ = network.gradients(x, labels)
            values.flat[at] = old - 1e-5
            down, _ = network.gradients(x, labels)
            values.flat[at] = old
            assert abs((up - down) / 2e-5 - gradient[name].flat[at]) < 1e-6, name


def test_windows_cover_every_word():
    offsets = np.cumsum([0, 0, 1, 31, 32, 33, 48, 49, 500])
    starts, text = toxicity.window_starts(offsets)
    for k, (lo, hi) in enumerate(zip(offsets[:-1], offsets[1:])):
        own = starts[text == k]
        covered = {w for s in own for w in range(s, min(s + toxicity.WINDOW, hi))}
        assert len(own) >= 1 and covered == set(range(lo, hi))


def test_held_out_texts_are_classified(spark):
    known, new = invented_documents(1, 800), invented_documents(2)
    tables = [spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int") for rows in (known, new)]
    truth = {row[0]: row for row in new}
    model = toxicity.fit_toxicity(tables[0].select("doc_id", "text"), tables[0].select("doc_id", "toxic"))
    scores = toxicity.score_toxicity(tables[1], model).collect()
    assert np.mean([(r.toxicity_score >= 0.3) == (truth[r.doc_id][3] == 1) for r in scores]) > 0.97
    model = quality.fit_quality(tables[0].select("doc_id", "text"), tables[0].select("doc_id", "quality"))
    scores = quality.score_quality(tables[1], model).collect()
    assert np.mean([(r.score >= 0.5) == (truth[r.doc_id][2] == 1) for r in scores]) > 0.95


def test_odd_rows_and_missing_labels(spark):
    odd = spark.createDataFrame([(1, None, "s"), (2, "", "s"), (2, "", "s"), (3, "word " * 100_000, None)], "doc_id long, text string, score string")
    known = spark.createDataFrame(invented_documents(1), "doc_id long, text string, quality int, toxic int")
    no_labels = known.select("doc_id", "quality", "toxic").limit(0)
    for labels in (known, no_labels):
        toxic = toxicity.score_toxicity(odd, toxicity.fit_toxicity(known, labels.select("doc_id", "toxic"))).collect()
        good = quality.score_quality(odd, quality.fit_quality(known, labels.select("doc_id", "quality"))).collect()
        assert len(toxic) == len(good) == 4
        assert all(0 <= r.toxicity_score <= 1 for r in toxic) and all(0 <= r.score <= 1 for r in good)
    assert toxicity.score_toxicity(odd.limit(0), 0.1).count() == 0


def test_calibration_restores_the_common_share():
    values, labels = np.zeros(100), np.arange(100) % 2
    slope, intercept = calibrate(values, labels, 0.1)
    assert abs(probability(np.array([intercept]))[0] - 0.1) < 0.02
