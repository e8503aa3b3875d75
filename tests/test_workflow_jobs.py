"""End-to-end jobs that need no HTML parsing, against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from comparison import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from kurslake.jobs import workflows as W

CASES = [
    (W.refresh_stored_prices, W.REFRESH_STORED_PRICES_SQL),
    (W.refresh_stored_dividends, W.REFRESH_STORED_DIVIDENDS_SQL),
    (W.load_symbols, W.LOAD_SYMBOLS_SQL),
    (W.union_all, W.UNION_ALL_SQL),
    (W.write_prices, W.WRITE_PRICES_SQL),
    (W.write_dividends, W.WRITE_DIVIDENDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    tables = os.path.join(data_root(), scale)
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck(tables), sql)
    assert_same_rows(got, want)
