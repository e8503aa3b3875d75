"""Jobs over fetched listing and detail pages: the instrument table and its uses.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. HTML cannot be
parsed by a SQL engine, so these jobs are checked against hand-built pages
and a brute-force reading in the test suite instead of SQL statements.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurslake.operators import instruments as I
from kurslake.operators.pages import listing_rows, successful
from kurslake.session import fresh_folder
from kurslake.sources.fetch import Ask, fetch_missing, fetch_responses, http_get, recorded_answers
from kurslake.sources.tables import read_table

# Chart request URL of the price-chart service; {symbol} and {period2} are
# filled per instrument. The '%7C' escapes are part of the URL as written.
CHART_URL_TEMPLATE = (
    "https://query.charts.example.net/v8/finance/chart/{symbol}?symbol={symbol}"
    "&interval=1d&period1=1&period2={period2}&includePrePost=true"
    "&events=div%7Csplit%7Cearn&lang=en-US&region=US&crumb=Zq81xKf0pLm"
    "&corsDomain=query.charts.example.net"
)
DEFAULT_AS_OF = dt.datetime(2026, 12, 18, 17, 45, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.resolve_symbols(
        _t(spark, tables_dir, "listing_pages"),
        _t(spark, tables_dir, "detail_pages"),
        _t(spark, tables_dir, "exchanges"),
    )


def extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed ISINs of every successful listing fetch, in page order, repeats kept."""
    return listing_rows(successful(_t(spark, tables_dir, "listing_pages")))


def extract_tickers(spark: SparkSession, tables_dir: str, label: str = I.DEFAULT_LABEL) -> DataFrame:
    """Ticker of every successfully fetched detail page (null when none).

    ``label`` is the text a ``th`` must contain for its next ``td`` to hold
    the ticker.
    """
    return I.extract_tickers(_t(spark, tables_dir, "detail_pages"), label)


def resolve_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The instrument table: one row per listed exchange and ISIN."""
    return instruments(spark, tables_dir)


def filter_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed instruments that resolve to a symbol."""
    return I.filter_resolved(instruments(spark, tables_dir))


def symbols_with_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved instruments with a stored price file."""
    return I.symbols_with_prices(
        I.filter_resolved(instruments(spark, tables_dir)), _t(spark, tables_dir, "stock_files")
    )


def symbols_missing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved instruments without a stored price file."""
    return I.symbols_missing_prices(
        I.filter_resolved(instruments(spark, tables_dir)), _t(spark, tables_dir, "stock_files")
    )


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISINs listed more than once in an exchange's current company list."""
    return I.duplicate_listings(
        _t(spark, tables_dir, "listing_pages"), _t(spark, tables_dir, "exchanges")
    )


def follow_first_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed company row, the first anchor to its detail page and the fetched target."""
    return I.follow_first_link(
        _t(spark, tables_dir, "listing_pages"),
        _t(spark, tables_dir, "detail_pages"),
        _t(spark, tables_dir, "exchanges"),
    )


def chart_requests(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Chart request URL for every resolved symbol as of ``as_of``."""
    period2 = int(as_of.timestamp())
    symbols = I.filter_resolved(instruments(spark, tables_dir)).select("symbol").distinct()
    url = F.replace(
        F.replace(F.lit(CHART_URL_TEMPLATE), F.lit("{symbol}"), F.col("symbol")),
        F.lit("{period2}"),
        F.lit(str(period2)),
    )
    return symbols.select("symbol", url.alias("url"), F.lit(period2).cast("bigint").alias("period2"))


def fetch_detail_pages(spark: SparkSession, tables_dir: str, transport=None, concurrency: int = 8) -> DataFrame:
    """Fetch the detail page of every currently listed company (network job).

    ``transport`` is ``url -> (status, body, error)``; the default is a plain
    HTTP GET. Save the result before deriving anything from it.
    """
    registry = I.small_registry(_t(spark, tables_dir, "exchanges"))
    listed = I.listed_companies(_t(spark, tables_dir, "listing_pages"), registry)
    prefixes = registry.select(F.col("prefix").alias("exchange"), "detail_url")
    urls = listed.join(prefixes, "exchange").select(F.concat("detail_url", "isin").alias("url"))
    return fetch_responses(urls, transport or http_get, concurrency)


def fetch_chart_replies(
    spark: SparkSession,
    tables_dir: str,
    transport=None,
    concurrency: int = 8,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Request the chart of every resolved symbol (network job)."""
    return fetch_responses(chart_requests(spark, tables_dir, as_of), transport or http_get, concurrency)


def fetch_queued(spark: SparkSession, tables_dir: str, saved: str | None = None, ask: Ask | None = None) -> DataFrame:
    """Answers of all URLs of ``fetch_queue``, each asked for once.

    Without ``ask``, answers come from ``recorded_replies``; pass ``fetch_responses`` for the
    network. With ``saved``, the folder of an earlier run, only URLs without an answer there
    are asked for; by default a new folder beside the checkpoints is used.
    """
    ask = ask or recorded_answers(_t(spark, tables_dir, "recorded_replies"))
    return fetch_missing(_t(spark, tables_dir, "fetch_queue"), saved or fresh_folder(spark, "replies"), ask)
