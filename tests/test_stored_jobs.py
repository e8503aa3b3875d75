"""Stored-file jobs against their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from comparison import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from kurslake.jobs import stored

CASES = [
    (stored.scan_prices_csv, stored.SCAN_PRICES_CSV_SQL),
    (stored.close_summary, stored.CLOSE_SUMMARY_SQL),
    (stored.close_dispersion, stored.CLOSE_DISPERSION_SQL),
    (stored.company_profile, stored.COMPANY_PROFILE_SQL),
    (stored.rank_companies, stored.RANK_COMPANIES_SQL),
    (stored.top_companies, stored.TOP_COMPANIES_SQL),
    (stored.order_bars, stored.ORDER_BARS_SQL),
    (stored.format_summary, stored.FORMAT_SUMMARY_SQL),
    (stored.intraday_final_bars, stored.INTRADAY_FINAL_BARS_SQL),
    (stored.scan_dividends_csv, stored.SCAN_DIVIDENDS_CSV_SQL),
    (stored.scan_daily_export, stored.SCAN_DAILY_EXPORT_SQL),
    (stored.rank_exports, stored.RANK_EXPORTS_SQL),
    (stored.dividends_without_prices, stored.DIVIDENDS_WITHOUT_PRICES_SQL),
    (stored.discover_symbols, stored.DISCOVER_SYMBOLS_SQL),
    (stored.union_price_sources, stored.UNION_PRICE_SOURCES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    tables = os.path.join(data_root(), scale)
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck(tables), sql)
    assert_same_rows(got, want)
