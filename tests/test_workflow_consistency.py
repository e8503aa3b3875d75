"""Workflow jobs that parse HTML have no SQL statement; they are checked here
against compositions of jobs that are themselves checked against SQL."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from comparison import assert_same_rows, data_root, rows_of_spark
from kurslake.jobs import charts, listings, stored, workflows

SCALES = ["sf0.01", "odd"]


def _tables(scale):
    return os.path.join(data_root(), scale)


def test_analysis_is_summary_of_listed_symbols(spark):
    for scale in SCALES:
        d = _tables(scale)
        with_files = listings.symbols_with_prices(spark, d)
        summary = stored.close_summary(spark, d)
        want = with_files.join(summary, "symbol", "left").select(
            "exchange", "isin", "symbol", "max", "min", "mean", "median"
        )
        got = workflows.analyse_all_exchanges(spark, d).drop("exchange_name")
        assert_same_rows(rows_of_spark(got), rows_of_spark(want))
        one = workflows.analyse_exchange(spark, d, exchange="WX")
        assert_same_rows(rows_of_spark(one), rows_of_spark(want.where("exchange = 'WX'")))


def test_resolved_and_missing_split_the_instruments(spark):
    for scale in SCALES:
        d = _tables(scale)
        resolved = listings.filter_resolved(spark, d).select("exchange", "isin", "symbol")
        have = listings.symbols_with_prices(spark, d).select("exchange", "isin", "symbol")
        missing = listings.symbols_missing_prices(spark, d)
        assert_same_rows(rows_of_spark(have.unionByName(missing)), rows_of_spark(resolved))


def test_ingest_takes_latest_chart_of_resolved_symbols(spark):
    for scale in SCALES:
        d = _tables(scale)
        resolved = listings.filter_resolved(spark, d).select("exchange", "symbol").distinct()
        chart_bars = workflows.refresh_stored_prices(spark, d).where("source = 'chart'").drop("source")
        want = resolved.join(chart_bars, "symbol")
        got = workflows.ingest_all_exchanges(spark, d)
        assert_same_rows(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))
        outcomes = {r.outcome for r in workflows.ingest_outcomes(spark, d).collect()}
        assert outcomes <= {"unresolved", "fetch_failed", "malformed", "ok"}


def test_ranking_of_listed_companies_matches_profiles(spark):
    for scale in SCALES:
        d = _tables(scale)
        ranked = workflows.rank_listed_companies(spark, d)
        listed = listings.symbols_with_prices(spark, d).select(F.col("symbol").alias("company")).distinct()
        profiles = stored.company_profile(spark, d).join(listed, "company")
        assert_same_rows(rows_of_spark(ranked.drop("rank")), rows_of_spark(profiles))
        ranks = sorted(r["rank"] for r in ranked.collect())
        assert ranks == list(range(1, len(ranks) + 1))
        per_exchange = workflows.rank_within_exchange(spark, d).collect()
        by_exchange = {}
        for r in per_exchange:
            by_exchange.setdefault(r.exchange, []).append(r["rank"])
        for values in by_exchange.values():
            assert sorted(values) == list(range(1, len(values) + 1))


def test_approximate_median_has_bounded_rank_error(spark):
    d = _tables("sf0.01")
    approx = {r.symbol: r.median_approx for r in stored.close_summary_approx(spark, d).collect()}
    closes = {}
    for r in stored.scan_prices_csv(spark, d).collect():
        if r.close is not None:
            closes.setdefault(r.symbol, []).append(r.close)
    for symbol, values in closes.items():
        values.sort()
        n = len(values)
        m = approx[symbol]
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= max(1, 0.01 * n)


def test_chart_requests_cover_every_resolved_symbol(spark):
    d = _tables("sf0.01")
    requests = listings.chart_requests(spark, d).collect()
    symbols = {r.symbol for r in listings.filter_resolved(spark, d).collect()}
    assert {r.symbol for r in requests} == symbols
    for r in requests:
        assert r.url.startswith(f"https://query.charts.example.net/v8/finance/chart/{r.symbol}?symbol={r.symbol}&")
        assert f"period2={r.period2}&" in r.url and "%7C" in r.url
    assert charts.chart_outcomes(spark, d).count() > 0
