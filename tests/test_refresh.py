"""Store refresh on small inputs: partly filled stores, charts without bars, spelling of replies."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from kurslake.operators import charts
from kurslake.schemas import CHART_RESPONSES

BARS = "symbol string, timestamp bigint, high double, low double, open double, close double, volume bigint"


def _body(times, volume=5, dividends=None):
    quote = {name: [1.0] * len(times) for name in ("high", "low", "open", "close")} | {"volume": [volume] * len(times)}
    result = {"timestamp": times, "indicators": {"quote": [quote]}}
    return json.dumps({"chart": {"result": [result | ({"events": {"dividends": dividends}} if dividends else {})]}})


def _replies(spark, bodies):
    """Chart replies made up for the tests."""
    rows = [
        {"response_id": i, "symbol": symbol, "requested_at": dt.datetime(2024, 1, 1), "status": 200, "body": body}
        for i, (symbol, body) in enumerate(bodies)
    ]
    return spark.createDataFrame([tuple(row.get(name) for name in CHART_RESPONSES.names) for row in rows], CHART_RESPONSES)


def test_replies_must_be_one_json_document(spark):
    good = _body([1])
    cases = {
        "plain": (good, "ok"),
        "spaced": (f"\n {good} \n", "ok"),
        "fraction": (_body([1], 291.0), "ok"),
        "followed by text": (good + " end", "malformed"),
        "twice": (good + good, "malformed"),
        "single quotes": (good.replace('"', "'"), "malformed"),
        "not a number": (good.replace("1.0", "NaN", 1), "malformed"),
        "cut": (good[:-3], "malformed"),
        "empty": ("", "malformed"),
    }
    replies = _replies(spark, [(name, body) for name, (body, _) in cases.items()])
    got = {row.symbol: row.outcome for row in charts.chart_outcomes(replies).collect()}
    assert got == {name: outcome for name, (_, outcome) in cases.items()}
    volumes = {row.symbol: row.volume for row in charts.chart_to_prices(replies).collect()}
    assert volumes == {"plain": 5, "spaced": 5, "fraction": 291}
