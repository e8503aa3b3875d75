"""Adjusted closes, exchange indexes and the backtest on small histories, by hand and by brute force."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from kurslake.operators import returns

DAY = 86400
BARS = "symbol string, row_index bigint, timestamp bigint, close double"
DIVIDENDS = "symbol string, timestamp bigint, amount double"


def _at(year, month, day, hour=0):
    return int(dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc).timestamp())


def _bars(spark, rows):
    """Rows of (symbol, timestamp, close)."""
    return spark.createDataFrame([(s, i, t, c) for i, (s, t, c) in enumerate(rows)], BARS)


def test_adjusted_closes_by_hand(spark):
    bars = _bars(spark, [
        ("A", 0, 10.0), ("A", DAY, 20.0), ("A", DAY + 5, None), ("A", 2 * DAY, 30.0), ("A", 9 * DAY, 40.0),
        ("B", 5 * DAY, 8.0), ("C", 0, 1.0),
    ])
    dividends = spark.createDataFrame([
        ("A", 2 * DAY + 7, 5.0),  # a quarter of 20
        ("A", 5 * DAY, 3.0),  # a tenth of 30
        ("A", 5 * DAY, 30.0), ("A", 6 * DAY, -1.0), ("B", 5 * DAY, 4.0),  # without effect
    ], DIVIDENDS)
    got = {(r.symbol, r.timestamp): r.adj_close for r in returns.adjusted_closes(bars, dividends).collect()}
    assert got == pytest.approx({
        ("A", 0): 10 * 0.75 * 0.9, ("A", DAY): 20 * 0.75 * 0.9, ("A", DAY + 5): None, ("A", 2 * DAY): 27.0, ("A", 9 * DAY): 40.0,
        ("B", 5 * DAY): 8.0, ("C", 0): 1.0,
    })


def test_adjusted_closes_by_brute_force(spark):
    """Random histories with ties, repeated lines and times before 1970."""
    rng = random.Random(2)
    rows = [(rng.choice("AB"), rng.randint(-9, 9) * DAY // 2, rng.choice([None, 2.0, 3.0, 5.0])) for _ in range(60)]
    paid = [(rng.choice("ABC"), rng.randint(-9, 9) * DAY // 2, rng.choice([0.0, 0.5, 2.0, -1.0])) for _ in range(14)]
    paid += paid[:4]
    expected = []
    for symbol, time, close in rows:
        for payer, when, amount in paid:
            known = [(t, c) for s, t, c in rows if s == payer and c is not None and t // DAY < when // DAY]
            if payer == symbol and when // DAY > time // DAY and close is not None and known and 0 <= amount < max(known)[1]:
                close *= 1 - amount / max(known)[1]
        expected.append(close)
    got = returns.adjusted_closes(_bars(spark, rows), spark.createDataFrame(paid, DIVIDENDS)).orderBy("row_index").collect()
    assert [r.adj_close for r in got] == pytest.approx(expected)


def test_index_with_a_gap_and_a_late_listing(spark):
    exchanges = spark.createDataFrame([("X",), ("Y",)], "prefix string")
    day = lambda n: _at(2024, 1, n)
    bars = _bars(spark, [
        ("A.X", day(1), 10.0), ("A.X", day(1) + 5, 20.0), ("A.X", day(2), 30.0), ("A.X", day(5), 15.0),
        ("B.X", day(2), 1.0), ("B.X", day(3), 2.0), ("B.X", day(5), 3.0), ("B.X", day(5), 4.0), ("B.X", day(6), 0.0),
        ("C.Z", day(1), 1.0), ("C.Z", day(2), 1.0), ("X", day(1), 1.0), ("X", day(2), 1.0), ("D.X.Y", day(1), 4.0), ("D.X.Y", day(2), 5.0),
    ])
    date = lambda n: dt.date(2024, 1, n)
    got = sorted(tuple(r) for r in returns.exchange_index(bars, exchanges).collect())
    expected = [
        ("X", date(2), 1, 0.5, 150.0), ("X", date(3), 1, 1.0, 300.0), ("X", date(5), 2, 0.25, 375.0), ("Y", date(2), 1, 0.25, 125.0),
    ]
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert [r[3:] for r in got] == [pytest.approx(r[3:]) for r in expected]


def _backtest(rows, k):
    month_of = lambda t: dt.datetime.fromtimestamp(t, dt.timezone.utc).date().replace(day=1)
    by_company = defaultdict(list)
    for symbol, time, close in rows:
        if close:
            by_company[symbol].append((month_of(time), time, close))
    found = []
    for month in sorted({m for bars in by_company.values() for m, _, _ in bars})[1:]:
        ranked = []
        for company, bars in by_company.items():
            known = [(t, c) for m, t, c in bars if m < month]
            here = [(t, c) for m, t, c in bars if m == month]
            if known:
                closes, last = [c for _, c in known], max(known)[1]
                std = statistics.stdev(closes) if len(closes) > 1 else -1
                ranked.append(((-last, -max(closes), round(std, 9), company), max(here)[1] / last - 1 if here else 0.0))
        gains = [gain for _, gain in sorted(ranked)]
        found.append((month, len(gains), statistics.fmean(gains[:k]), statistics.fmean(gains)))
    return found


def test_backtest_by_brute_force_and_without_looking_ahead(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ABCDEF"), _at(2023, rng.randint(1, 12), rng.randint(1, 28)), rng.choice([None, 0.0, 4.0, 5.0, 6.5])) for _ in range(90)]
    rows += [("G", _at(2023, 2, 1), 50.0), ("H", _at(2024, 3, 1), 9.0)]
    got = sorted(tuple(r) for r in returns.backtest_ranking(_bars(spark, rows), 2).collect())
    expected = _backtest(rows, 2)
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert [r[2:] for r in got] == [pytest.approx(r[2:]) for r in expected]
    known = [row for row in rows if row[1] < _at(2023, 7, 1)]
    earlier = sorted(tuple(r) for r in returns.backtest_ranking(_bars(spark, known), 2).collect())
    assert [r[0] for r in earlier] == [r[0] for r in got][: len(earlier)]
    assert [r[1:] for r in earlier] == [pytest.approx(r[1:]) for r in got[: len(earlier)]]


def test_nothing_stored(spark):
    bars, dividends = _bars(spark, []), spark.createDataFrame([], DIVIDENDS)
    assert returns.adjusted_closes(bars, dividends).count() == 0
    assert returns.backtest_ranking(bars).count() == 0
    assert returns.exchange_index(bars, spark.createDataFrame([("X",)], "prefix string")).count() == 0
