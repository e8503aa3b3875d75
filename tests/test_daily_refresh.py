"""The daily refresh: what each day changes, a stop midway, and days that come again."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from kurslake.schemas import CHART_RESPONSES
from kurslake.sources import versions

BARS = "symbol string, timestamp bigint, high double, low double, open double, close double, volume bigint"


def _body(bars):
    """A chart document made up for the test; bars are (timestamp, close)."""
    times, closes = [t for t, _ in bars], [c for _, c in bars]
    quote = {name: closes for name in ("high", "low", "open", "close")} | {"volume": [1] * len(bars)}
    return json.dumps({"chart": {"result": [{"timestamp": times, "indicators": {"quote": [quote]}}]}})


@pytest.fixture
def stored(spark):
    bars = [("A", 1, 1.0), ("A", 2, 2.0), ("A", 2, None), ("A", 3, None), ("B", 1, 1.0), ("C", 9, 9.0)]
    return spark.createDataFrame([(s, t, c, c, c, c, 1) for s, t, c in bars], BARS)


@pytest.fixture
def replies(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    rows = [
        (1, "A", at(2, 9), 200, _body([(1, 7.0)])),  # a later reply of the day counts
        (2, "A", at(2, 10), 200, _body([(2, 2.0), (3, 3.0), (None, 5.0), (4, None)])),
        (2, "A", at(2, 10), 200, _body([(2, 2.0), (3, 3.0), (None, 5.0), (4, None)])),
        (3, "B", at(2, 10), 500, "down"),
        (5, "B", at(4, 8), 200, _body([])),
        (4, "A", at(4, 23), 200, _body([(4, 1.0), (5, 1.0)])),
        (6, "NEW", at(5, 1), 200, _body([(1, 1.0)])),
    ]
    names = ["response_id", "symbol", "requested_at", "status", "body"]
    rows = [dict(zip(names, row)) for row in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in CHART_RESPONSES.names) for row in rows], CHART_RESPONSES)


CHANGES = [
    (dt.date(2024, 1, 2), "A", 3, 3, 1, 1, 1),
    (dt.date(2024, 1, 4), "A", 3, 2, 1, 2, 1),
    (dt.date(2024, 1, 4), "B", 1, 0, 0, 1, 0),
    (dt.date(2024, 1, 5), "NEW", 0, 1, 1, 0, 0),
]


def _bars(spark, root):
    return sorted((r.symbol, r.timestamp, r.close) for r in versions.read_bars(spark, root).collect())


def test_an_empty_store(spark, scratch_dir):
    assert versions.read_bars(spark, os.path.join(scratch_dir, "none")).count() == 0
    assert versions.change_log(spark, os.path.join(scratch_dir, "none")).count() == 0
