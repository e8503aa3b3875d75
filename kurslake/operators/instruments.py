"""The instrument table: listed companies, their tickers and exchange symbols.

An exchange is data -- a registry row with its listing URL and detail-page
URL prefix -- so all exchanges are resolved in one plan. The registry is a
handful of rows that does not grow with the data; it is broadcast behind an
explicit row-count check (:func:`small_registry`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurslake.operators.pages import (
    DEFAULT_LABEL,
    first_matching_anchor,
    isin_from_url,
    latest_fetch,
    listing_rows,
    page_tickers,
    successful,
)
from kurslake.sources.stored_files import STOCKS_DIR, header_only

# Largest registry that is broadcast; above it the joins shuffle instead.
REGISTRY_BROADCAST_LIMIT = 10_000


def small_registry(exchanges: DataFrame) -> DataFrame:
    """The registry, broadcast when it is proven small.

    Counting a table of a few rows is cheap and gives the size bound the
    broadcast needs; a registry beyond the limit is joined normally.
    """
    n = exchanges.count()
    return F.broadcast(exchanges) if n <= REGISTRY_BROADCAST_LIMIT else exchanges


def current_listing_pages(listing_pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Per listing URL of a registered exchange, its latest successful fetch.

    ``registry`` is the exchanges table, usually already passed through
    :func:`small_registry`.
    """
    registered = listing_pages.join(
        registry.select(F.col("prefix").alias("exchange")), "exchange", "left_semi"
    )
    return latest_fetch(registered)


def listed_companies(listing_pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct (exchange, isin) pairs of the current company lists."""
    rows = listing_rows(current_listing_pages(listing_pages, registry))
    return rows.select("exchange", "isin").distinct()


def duplicate_listings(listing_pages: DataFrame, exchanges: DataFrame) -> DataFrame:
    """ISINs listed more than once in an exchange's current company list."""
    rows = listing_rows(current_listing_pages(listing_pages, small_registry(exchanges)))
    return (
        rows.groupBy("exchange", "isin")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("page_id").alias("n_pages"))
        .where(F.col("n_rows") >= 2)
    )


def resolve_symbols(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    exchanges: DataFrame,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """One row per listed (exchange, isin): ticker, symbol and detail_found.

    The detail page is the latest successful fetch of exactly
    ``detail_url || isin``; the ticker comes from it (null when there is no
    page or no ticker). ``symbol = ticker || '.' || exchange``, null with the
    ticker. Companies without a symbol are kept here.
    """
    registry = small_registry(exchanges)
    companies = listed_companies(listing_pages, registry)
    prefixes = registry.select(F.col("prefix").alias("exchange"), "detail_url")
    wanted = companies.join(prefixes, "exchange").select(
        "exchange", "isin", F.concat("detail_url", "isin").alias("url")
    )
    # Detail pages are about one per listed company, so every latest fetch is
    # tokenised once rather than re-deriving the wanted URLs for a filter.
    tickers = page_tickers(latest_fetch(detail_pages), label)
    resolved = wanted.join(tickers, "url", "left")
    return resolved.select(
        "exchange",
        "isin",
        "ticker",
        F.concat(F.col("ticker"), F.lit("."), F.col("exchange")).alias("symbol"),
        F.col("page_id").isNotNull().alias("detail_found"),
    )


def filter_resolved(instruments: DataFrame) -> DataFrame:
    """Instruments that resolve to a symbol."""
    return instruments.where(F.col("symbol").isNotNull()).select(
        "exchange", "isin", "ticker", "symbol"
    )


def _price_files(stock_files: DataFrame, stocks_dir: str) -> DataFrame:
    return stock_files.select(
        F.col("path").alias("price_path"), header_only(F.col("content")).alias("header_only")
    )


def _with_path(resolved: DataFrame, stocks_dir: str) -> DataFrame:
    return resolved.withColumn(
        "price_path", F.concat(F.lit(stocks_dir), F.col("symbol"), F.lit(".csv"))
    )


def symbols_with_prices(
    resolved: DataFrame, stock_files: DataFrame, stocks_dir: str = STOCKS_DIR
) -> DataFrame:
    """Resolved instruments whose price file ``<stocks_dir>SYMBOL.csv`` exists."""
    files = stock_files.where(F.col("path").startswith(stocks_dir))
    return _with_path(resolved, stocks_dir).join(
        _price_files(files, stocks_dir), "price_path"
    ).select("exchange", "isin", "symbol", "header_only")


def symbols_missing_prices(
    resolved: DataFrame, stock_files: DataFrame, stocks_dir: str = STOCKS_DIR
) -> DataFrame:
    """Resolved instruments with no price file; the complement of the above."""
    files = stock_files.where(F.col("path").startswith(stocks_dir)).select(
        F.col("path").alias("price_path")
    )
    return _with_path(resolved, stocks_dir).join(files, "price_path", "left_anti").select(
        "exchange", "isin", "symbol"
    )


def extract_tickers(detail_pages: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """Ticker of every successfully fetched detail page, one row per page_id."""
    pages = successful_distinct(detail_pages)
    return page_tickers(pages, label).select(
        "page_id", "url", isin_from_url(F.col("url")).alias("isin"), "ticker"
    )


def successful_distinct(pages: DataFrame) -> DataFrame:
    """Successful fetches, a page delivered twice counting once."""
    return successful(pages).dropDuplicates(["page_id"])


SCHEME_HOST = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"


def follow_first_link(
    listing_pages: DataFrame, detail_pages: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """For each listed company row, the first anchor to its detail path and
    the latest successful fetch of the page it points at."""
    pages = successful(listing_pages)
    registry = small_registry(exchanges).select(
        F.col("prefix").alias("exchange"),
        F.regexp_replace("detail_url", SCHEME_HOST, "").alias("detail_path"),
    )
    pages = pages.join(registry, "exchange", "left")
    companies = listing_rows(pages)
    linked = first_matching_anchor(pages, companies.select("page_id", "row_pos", "isin", "url"))
    target = F.when(
        F.col("href").isNotNull(),
        F.concat(F.regexp_extract(F.col("url"), SCHEME_HOST, 1), F.col("href")),
    )
    linked = linked.withColumn("target_url", target)
    fetched = latest_fetch(detail_pages.select("page_id", "url", "fetched_at", "status", "html"))
    return linked.join(
        fetched.select(F.col("url").alias("target_url"), F.col("page_id").alias("target_page_id")),
        "target_url",
        "left",
    ).select("page_id", "row_pos", "isin", "href", "target_url", "target_page_id")
