"""Chart-reply jobs against their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from comparison import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from kurslake.jobs import charts

CASES = [
    (charts.chart_outcomes, charts.CHART_OUTCOMES_SQL),
    (charts.chart_to_prices, charts.CHART_TO_PRICES_SQL),
    (charts.chart_to_dividends, charts.CHART_TO_DIVIDENDS_SQL),
    (charts.latest_chart_per_symbol, charts.LATEST_CHART_PER_SYMBOL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    tables = os.path.join(data_root(), scale)
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck(tables), sql)
    assert_same_rows(got, want)
