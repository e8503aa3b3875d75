"""Gaps, drift and dividend yield on small histories with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from kurslake.operators import histories

BARS = "symbol string, timestamp bigint, close double"


def _at(year, month, day, hour=0):
    return int(dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc).timestamp())


def test_gaps_are_weekdays_between_first_and_last_bar(spark):
    bars = [
        ("A.VI", _at(2024, 1, 4), 1.0),  # a Thursday
        ("A.VI", _at(2024, 1, 4, 9), None),
        ("A.VI", _at(2024, 1, 10), 1.0),
        ("B.VI", _at(2024, 1, 8), None),
        ("C.F", _at(2024, 1, 5), 1.0),
        ("C.F", 10**17, 1.0),
        ("C.F", None, 1.0),
    ]
    got = histories.close_history_gaps(spark.createDataFrame(bars, BARS)).collect()
    assert sorted(map(tuple, got)) == [
        ("A.VI", dt.date(2024, 1, 5), False),
        ("A.VI", dt.date(2024, 1, 8), True),
        ("A.VI", dt.date(2024, 1, 9), False),
    ]


def test_drift_compares_the_last_close_of_each_day(spark):
    day = _at(2024, 1, 4)
    stored = [("A", day, 1.0), ("A", day + 5, 2.0), ("A", day + 5, None), ("B", day, None), ("C", day, None), ("D", day, 4.0), ("E", day, 1.0)]
    charted = [("A", day + 9, 2.5), ("B", day, 3.0), ("C", day, None), ("D", day, 4.0), ("F", day, 1.0)]
    got = histories.stored_vs_chart_drift(*(spark.createDataFrame(rows, BARS) for rows in (stored, charted))).collect()
    date = dt.date(2024, 1, 4)
    assert {tuple(row) for row in got} == {("A", date, 2.0, 2.5, 0.5), ("B", date, None, 3.0, None)}


def test_yield_per_year_with_either_side_missing(spark):
    bars = [("A", _at(2023, 12, 31, 23), 10.0), ("A", _at(2024, 1, 1), 20.0), ("A", _at(2024, 5, 1), 30.0), ("Z", _at(2024, 1, 1), 0.0)]
    paid = [("A", _at(2024, 2, 1), 2.0), ("A", _at(2024, 3, 1), 3.0), ("B", _at(2024, 2, 1), 1.0)]
    dividends = spark.createDataFrame(paid, "symbol string, timestamp bigint, amount double")
    got = {tuple(row) for row in histories.dividend_yield(spark.createDataFrame(bars, BARS), dividends).collect()}
    assert got == {("A", 2023, 0.0, 10.0, 0.0), ("A", 2024, 5.0, 25.0, 0.2), ("B", 2024, 1.0, None, None), ("Z", 2024, 0.0, 0.0, None)}
