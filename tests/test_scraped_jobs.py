"""Scraped-row and text jobs against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from comparison import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from kurslake.jobs import scraped

CASES = [
    (scraped.route_rows, scraped.ROUTE_ROWS_SQL),
    (scraped.clean_cells, scraped.CLEAN_CELLS_SQL),
    (scraped.clean_cells_safe, scraped.CLEAN_CELLS_SAFE_SQL),
    (scraped.reverse_rows, scraped.REVERSE_ROWS_SQL),
    (scraped.word_count, scraped.WORD_COUNT_SQL),
    (scraped.scraped_price_rows, scraped.SCRAPED_PRICE_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    tables = os.path.join(data_root(), scale)
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck(tables), sql)
    assert_same_rows(got, want)
