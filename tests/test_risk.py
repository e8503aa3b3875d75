"""Correlations and risk forecasts on made-up histories, against plain Python."""

from __future__ import annotations

import random
import statistics
from itertools import combinations

import numpy as np
import pytest

from kurslake.operators import risk

DAY = 86400


def _histories(seed, symbols, days):
    """Random closes with gaps; the first symbol never moves."""
    rng = random.Random(seed)
    rows = []
    for at, symbol in enumerate(symbols):
        close = 100.0
        for day in range(days):
            close *= 1 + (rng.gauss(0, 0.005 * (at + 1)) if at else 0)
            if rng.random() < 0.8:
                rows.append((symbol, day * DAY + rng.randrange(DAY), close))
    return rows


def _gains(rows):
    closes = {}
    for symbol, timestamp, close in sorted(rows):
        closes.setdefault(symbol, {})[timestamp // DAY] = close
    return {s: {d: c[d] / c[b] - 1 for b, d in zip(sorted(c), sorted(c)[1:])} for s, c in closes.items()}


def test_correlations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(risk, "BLOCK_SYMBOLS", 2)
    rows = _histories(3, ["A.VI", "B.VI", "é.VI", "D.VI", "b.VI", "A.DE", "B.DE", "C.XX", "D"], 60) + [("E.VI", 0, 1.0), ("E.VI", DAY, 2.0)]
    bars = spark.createDataFrame(rows, "symbol string, timestamp long, close double")
    exchanges = spark.createDataFrame([("VI",), ("DE",)], "prefix string")
    expected = {}
    for (one, first), (two, second) in combinations(sorted(_gains(rows).items()), 2):
        common = sorted(first.keys() & second.keys())
        if one[-3:] == two[-3:] and one[-3:] in (".VI", ".DE") and len(common) > 1:
            a, b = [first[d] for d in common], [second[d] for d in common]
            flat = len(set(a)) == 1 or len(set(b)) == 1
            expected[one[-2:], one, two] = (len(common), None if flat else pytest.approx(statistics.correlation(a, b), abs=1e-9))
    found = risk.return_correlations(bars, exchanges).collect()
    assert {(r.exchange, r.symbol_a, r.symbol_b): (r.n_days, r.correlation) for r in found} == expected
    assert len(found) == len(expected) > 8
    assert risk.return_correlations(bars.limit(0), exchanges).count() == 0


def test_histories_travel_once_unless_an_exchange_is_very_large(spark, monkeypatch):
    series = spark.range(1000).selectExpr("'VI' AS exchange", "string(id) AS symbol")
    assert risk.block_pairs(series).count() == 1000
    monkeypatch.setattr(risk, "BLOCK_SYMBOLS", 250)
    assert risk.block_pairs(series).count() == 4000


def test_sums_over_a_tile_are_as_precise_as_single_pairs():
    rng = np.random.default_rng(8)
    gains = rng.normal(0, 0.01, (12, 50))
    gains[1], gains[2], gains[3, 7], gains[4, :40] = 0.25, 0.25 + gains[2] * 1e-9, 1e6, 0.1
    known = rng.random(gains.shape) < 0.7
    gains[~known] = 0
    rows = np.arange(len(gains))
    middle = np.array([np.median(row[there]) for row, there in zip(gains, known)])
    n_days, found = risk.tile_correlations(gains, known, middle, rows, rows[1:])
    for row in rows:
        expected = risk.correlations(gains[row], gains[1:], known[1:] & known[row])
        assert found[row] == pytest.approx(expected, abs=1e-9, nan_ok=True)
        assert (n_days[row] == (known[1:] & known[row]).sum(axis=1)).all()
    assert np.isnan(found[1]).all() and not np.isnan(found[0, 1:]).any()


def test_forecasts_use_earlier_bars_only_and_beat_the_mean(spark):
    rows = _histories(5, [f"S{n}" for n in range(8)], 700)
    schema = "symbol string, timestamp long, close double"
    found = {(r.month, r.symbol): r for r in risk.forecast_risk(spark.createDataFrame(rows, schema)).collect()}
    early = [r for r in rows if r[1] < 365 * DAY]
    before = {(r.month, r.symbol): r for r in risk.forecast_risk(spark.createDataFrame(early, schema)).collect()}
    for key, row in before.items():
        assert row.predicted == pytest.approx(found[key].predicted, abs=1e-12) and row.predicted >= 0
    assert sum(r.actual is None for r in before.values()) == 8
    known = [r for r in found.values() if r.actual is not None]
    mean = statistics.fmean(r.actual for r in known)
    assert len(known) > 100
    assert sum(abs(r.actual - r.predicted) for r in known) < 0.8 * sum(abs(r.actual - mean) for r in known)
