"""Operators on small inputs built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from kurslake.functions.formatting import two_decimals
from kurslake.functions.sequence import numbered
from kurslake.operators import charts as CH
from kurslake.operators import ranking, scraped, statistics
from kurslake.operators.words import word_count
from kurslake.schemas import CHART_RESPONSES, SCRAPED_ROWS
from kurslake.sources import store
from kurslake.sources.stored_files import discover_files, price_bars, price_rejects

BARS = "symbol string, row_index bigint, timestamp bigint, high double, low double, open double, close double, volume bigint"


def _bars(spark, closes):
    rows = []
    for symbol, values in closes.items():
        for i, c in enumerate(values):
            rows.append((symbol, i, 1_700_000_000 + i * 86400, c, c, c, c, 10))
    return spark.createDataFrame(rows, BARS)


CLOSES = {
    "AAA.VI": [10.0, 12.0, None, 12.0, 18.0, None],
    "BBB.F": [20.0, 18.0],
    "CCC.VI": [18.0],
    "DDD.VI": [None],
}


def test_close_summary_and_profile_edge_cases(spark):
    bars = _bars(spark, CLOSES)
    summary = {r.symbol: r for r in statistics.close_summary(bars).collect()}
    assert (summary["AAA.VI"].max, summary["AAA.VI"].min, summary["AAA.VI"].median) == (18.0, 10.0, 12.0)
    assert summary["AAA.VI"].mean == 13.0
    assert summary["BBB.F"].median == 19.0
    assert summary["DDD.VI"].max is None and summary["DDD.VI"].median is None
    ranked = {r.company: r for r in ranking.rank_companies(statistics.company_profile(bars)).collect()}
    assert ranked["AAA.VI"].last == 18.0
    assert abs(ranked["AAA.VI"].std - 3.4641016) < 1e-6
    assert ranked["CCC.VI"].std is None
    assert {c: r.rank for c, r in ranked.items()} == {"BBB.F": 1, "CCC.VI": 2, "AAA.VI": 3, "DDD.VI": 4}
    top = ranking.top_companies(statistics.company_profile(bars), 2).collect()
    assert sorted((r.company, r.rank) for r in top) == [("BBB.F", 1), ("CCC.VI", 2)]


def test_numbering_matches_a_window_with_a_hot_group(spark):
    # One symbol holds most rows; ties in timestamp are broken by row_index.
    rows = [("HOT", i, i // 3) for i in range(3000)] + [(f"S{i % 7}", i, i % 5) for i in range(700)]
    df = spark.createDataFrame(rows, "symbol string, row_index bigint, timestamp bigint")
    got = numbered(df, ["symbol"], [F.col("timestamp").asc(), F.col("row_index").asc()], "n")
    w = Window.partitionBy("symbol").orderBy("timestamp", "row_index")
    want = df.withColumn("n", F.row_number().over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    overall = numbered(df, [], [F.col("row_index").desc()], "n")
    assert sorted(r.n for r in overall.collect()) == list(range(1, 3701))


def test_two_decimals_rounds_the_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1234.5,), (None,), (-1.005,), (1e7 + 0.5,)], "x double")
    got = [r.s for r in df.select(two_decimals(F.col("x")).alias("s")).collect()]
    assert got == ["2.67", "0.12", "1234.50", None, "%.2f" % -1.005, "%.2f" % (1e7 + 0.5)]


def test_word_count_splits_unicode_white_space(spark):
    texts = spark.createDataFrame([(" buy  hold buy",), ("Buy",), ("",), (None,), ("a b\nbuy",)], "text string")
    got = {r.word: r.n for r in word_count(texts).collect()}
    assert got == {"buy": 3, "hold": 1, "Buy": 1, "a": 1, "b": 1}


def test_scraped_row_cleaning(spark):
    rows = spark.createDataFrame(
        [
            ("X", 0, ["Jan 4, 2024", "1,234.50", "-", "9"]),
            ("X", 1, ["Jan 3, 2024", "0.50 Dividend"]),
            ("X", 2, ["Jan 2, 2024", "", "-1.5", "7"]),
            ("X", 3, ["Dec 29, 2023", "1.00", "1.10", "0.90", "1.05", "+0.05", "1,200"]),
            ("X", 4, ["not a date", "1.00", "1.10", "0.90", "1.05", "+0.05", "1,200"]),
        ],
        SCRAPED_ROWS,
    )
    cleaned = {r.row_pos: (r.kind, r.cells) for r in scraped.clean_cells(rows).collect()}
    assert cleaned[0] == ("price", ["Jan 4 2024", "1234.50", "0"])
    assert cleaned[1] == ("dividend", ["Jan 3, 2024", "0.50 Dividend"])
    assert cleaned[2] == ("price", ["Jan 2 2024", "01.5"])
    safe = {r.row_pos: r.cells for r in scraped.clean_cells_safe(rows).collect()}
    assert safe[0] == ["Jan 4 2024", "1234.50", None]
    assert safe[2] == ["Jan 2 2024", None, "-1.5"]
    positions = {r.row_pos: r.position for r in scraped.reverse_rows(rows).collect()}
    assert positions == {4: 1, 3: 2, 2: 3, 0: 4}
    typed = scraped.scraped_price_rows(rows).collect()
    assert len(typed) == 1 and typed[0].date == dt.date(2023, 12, 29)
    assert typed[0].change == 0.05 and typed[0].volume == 1200 and typed[0].position == 1


def _doc(ts, close, dividends=True):
    result = {
        "timestamp": ts,
        "indicators": {"quote": [{"high": close, "low": close, "open": close, "close": close,
                                  "volume": [100 if c is not None else None for c in close]}]},
    }
    if dividends:
        result["events"] = {"dividends": {"1704268500": {"amount": 0.5}, "1704182100": {"amount": 0.25}}}
    return json.dumps({"chart": {"result": [result]}})


def test_chart_reply_variants(spark):
    t = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    good = _doc([1704182100, 1704268500], [10.0, None])
    rows = [
        (1, "A.X", "u", t, t, 200, good, None),
        (1, "A.X", "u", t, t, 200, good, None),  # a redelivered copy
        (2, "B.X", "u", t, t, 200, _doc([1704182100, 1704268500], [1.0, 2.0], dividends=False), None),
        (3, "C.X", "u", t, t, 200, _doc([1, 2, 3], [1.0, 2.0]), None),
        (4, "D.X", "u", t, t, 200, json.dumps({"chart": {"result": []}}), None),
        (5, "E.X", "u", t, t, 200, good[:40], None),
        (6, "F.X", "u", t, None, None, None, "timeout"),
        (7, "G.X", "u", t, t, 200, "<html>busy</html>", None),
        # A late, older reply never replaces the newer one of the same symbol.
        (8, "A.X", "u", t - dt.timedelta(days=3), t, 200, _doc([1], [99.0]), None),
    ]
    replies = spark.createDataFrame(rows, CHART_RESPONSES)
    outcomes = {r.response_id: (r.outcome, r.n_bars) for r in CH.chart_outcomes(replies).collect()}
    assert outcomes == {1: ("ok", 2), 2: ("ok", 2), 3: ("malformed", None), 4: ("malformed", None),
                        5: ("malformed", None), 6: ("fetch_failed", None), 7: ("malformed", None),
                        8: ("ok", 1)}
    prices = CH.chart_to_prices(replies).where("response_id = 1").orderBy("pos").collect()
    assert [(p.pos, p.close, p.volume) for p in prices] == [(0, 10.0, 100), (1, None, None)]
    assert CH.chart_to_dividends(replies).where("response_id = 2").count() == 0
    assert CH.chart_to_dividends(replies).where("response_id = 1").count() == 2
    latest = {r.symbol: r.response_id for r in CH.latest_usable(replies).collect()}
    assert latest == {"A.X": 1, "B.X": 2}


def test_store_round_trip_and_subset_overwrite(spark, scratch_dir):
    # Made-up stored files, including a header-only file, a truncated line
    # and a dividend file that price scans must skip.
    contents = [
        ("/data/stocks/AAA.VI.csv", ";timestamp;high;low;open;close;volume\n0;100;1.5;1.0;1.2;1.25;291.0\n1;50;;;;;\n2;200;2.5;2.0;2.2;2.25;0.0\n3;300;3.1;3"),
        ("/data/stocks/BBB.F.csv", ";timestamp;high;low;open;close;volume\r\n0;10;5.0;4.0;4.5;31.299999237060547;7\r\n"),
        ("/data/stocks/EEE.VI.csv", ";timestamp;high;low;open;close;volume\n"),
        ("/data/stocks/AAA.VI.div.csv", ";timestamp;amount\n0;100;0.5\n"),
        ("/data/stocks/.AAA.VI.csv.tmp", "junk"),
    ]
    files = spark.createDataFrame(contents, "path string, content string").select(
        "path",
        F.lit(None).cast("timestamp").alias("modified_at"),
        F.length("content").cast("bigint").alias("length"),
        "content",
    )
    bars = price_bars(files)
    assert sorted((r.symbol, r.row_index) for r in bars.collect()) == [
        ("AAA.VI", 0), ("AAA.VI", 1), ("AAA.VI", 2), ("BBB.F", 0)
    ]
    assert [(r.line_no, r.text) for r in price_rejects(files).collect()] == [(5, "3;300;3.1;3")]
    kinds = {r.path: (r.symbol, r.kind, r.header_only) for r in discover_files(files).collect()}
    assert kinds["/data/stocks/EEE.VI.csv"] == ("EEE.VI", "price", True)
    assert kinds["/data/stocks/AAA.VI.div.csv"] == ("AAA.VI", "dividend", False)
    assert "/data/stocks/.AAA.VI.csv.tmp" not in kinds

    for fmt in ("csv", "parquet"):
        root = os.path.join(scratch_dir, fmt)
        store.write_prices(bars, root, fmt)
        back = store.read_prices(spark, root, fmt)
        want = bars.drop("row_index")
        assert back.drop("row_index").exceptAll(want).count() == 0
        assert want.exceptAll(back.drop("row_index")).count() == 0
        index = {(r.symbol, r.timestamp): r.row_index for r in back.collect()}
        assert index[("AAA.VI", 50)] == 0 and index[("AAA.VI", 200)] == 2
        # Rewriting one symbol replaces it and leaves the other.
        store.write_prices(bars.where("symbol = 'AAA.VI' AND timestamp = 200"), root, fmt)
        after = sorted((r.symbol, r.timestamp) for r in store.read_prices(spark, root, fmt).collect())
        assert after == [("AAA.VI", 200), ("BBB.F", 10)]
        # Dividends share the root without being read as prices.
        divs = spark.createDataFrame([("AAA.VI", 100, 0.5)], "symbol string, timestamp bigint, amount double")
        store.write_dividends(divs, root, fmt)
        assert store.read_prices(spark, root, fmt).count() == 2
        assert store.read_dividends(spark, root, fmt).count() == 1
