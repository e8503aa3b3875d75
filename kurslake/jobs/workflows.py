"""End-to-end jobs: analysis and ranking of listed companies, ingest, refresh,
and the store's writers and readers.

Each job takes ``(spark, tables_dir)`` plus optional parameters and returns a
DataFrame. Jobs that write files take a destination; without one they write
to a fresh folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurslake.functions.joins import small_side
from kurslake.jobs.charts import DECODED_CTE
from kurslake.jobs.stored import DIVIDEND_ROWS_CTE, PRICE_BARS_CTE
from kurslake.operators.bars import union_all as union_by_position
from kurslake.operators.charts import chart_to_prices
from kurslake.plans import analysis, ingest
from kurslake.session import fresh_folder, save_once
from kurslake.sources import store
from kurslake.sources.stored_files import STOCKS_DIR, dividend_rows, price_bars
from kurslake.sources.tables import read_table

DEFAULT_EXCHANGE = "WX"

# DuckDB statements for the jobs that need no HTML parsing, over the input
# tables registered as views under their own names.
CHOSEN_REPLIES_CTE = """
chosen AS (
    SELECT symbol, arg_max(response_id, (requested_at, response_id)) AS response_id
    FROM usable GROUP BY symbol
),
chosen_replies AS (
    SELECT u.* FROM usable u JOIN chosen c USING (symbol, response_id)
)
"""

REFRESH_STORED_PRICES_SQL = f"""
WITH {PRICE_BARS_CTE}, {DECODED_CTE}, {CHOSEN_REPLIES_CTE}
SELECT symbol, ts[i] AS timestamp, q.high[i] AS high, q.low[i] AS low, q.open[i] AS open,
       q.close[i] AS close, q.volume[i] AS volume, 'chart' AS source
FROM chosen_replies, unnest(generate_series(1, len(ts))) AS u(i)
UNION ALL
SELECT symbol, timestamp, high, low, open, close, volume, 'file' AS source
FROM bars WHERE symbol NOT IN (SELECT symbol FROM chosen)
"""

REFRESH_STORED_DIVIDENDS_SQL = f"""
WITH {DIVIDEND_ROWS_CTE}, {DECODED_CTE}, {CHOSEN_REPLIES_CTE},
keyed AS (
    SELECT symbol, divs, unnest(json_keys(divs)) AS k
    FROM chosen_replies WHERE json_type(divs) = 'OBJECT'
)
SELECT symbol, CAST(k AS BIGINT) AS timestamp,
       CAST(json_extract(json_extract(divs, '$."' || k || '"'), '$.amount') AS DOUBLE) AS amount,
       'chart' AS source
FROM keyed WHERE regexp_matches(k, '^[+-]?[0-9]+$')
UNION ALL
SELECT symbol, timestamp, amount, 'file' AS source
FROM divs WHERE symbol NOT IN (SELECT symbol FROM chosen)
"""

LOAD_SYMBOLS_SQL = f"""
WITH {PRICE_BARS_CTE}
SELECT symbol, row_index, timestamp, high, low, open, close, volume
FROM bars WHERE symbol IN (SELECT symbol FROM chart_responses)
"""

UNION_ALL_SQL = f"""
WITH {PRICE_BARS_CTE}, {DECODED_CTE}
SELECT symbol, timestamp, high, low, open, close, volume FROM bars
UNION ALL
SELECT symbol, ts[i], q.high[i], q.low[i], q.open[i], q.close[i], q.volume[i]
FROM usable, unnest(generate_series(1, len(ts))) AS u(i)
"""

WRITE_PRICES_SQL = f"""
WITH {PRICE_BARS_CTE}
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY timestamp, row_index) - 1 AS row_index,
       timestamp, high, low, open, close, volume
FROM bars
"""

WRITE_DIVIDENDS_SQL = f"""
WITH {DIVIDEND_ROWS_CTE}
SELECT symbol, timestamp, amount,
       row_number() OVER (PARTITION BY symbol ORDER BY timestamp, amount) - 1 AS row_index
FROM divs
"""


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _pages(spark, tables_dir):
    return (
        _t(spark, tables_dir, "listing_pages"),
        _t(spark, tables_dir, "detail_pages"),
        _t(spark, tables_dir, "exchanges"),
    )


# ---------------------------------------------------------------- analysis


def analyse_exchange(spark: SparkSession, tables_dir: str, exchange: str = DEFAULT_EXCHANGE) -> DataFrame:
    """Close statistics of one exchange's listed, resolved companies with a price file."""
    lp, dp, ex = _pages(spark, tables_dir)
    return analysis.analyse(lp, dp, ex, _t(spark, tables_dir, "stock_files"), exchange=exchange)


def analyse_all_exchanges(
    spark: SparkSession,
    tables_dir: str,
    destination: str | None = None,
    fmt: str = "parquet",
    mode: str = "errorifexists",
) -> DataFrame:
    """Close statistics of every registered exchange in one job.

    With ``destination`` the result is also written there as csv or parquet
    (``mode`` as in Spark's writer; by default the folder must be new).
    """
    lp, dp, ex = _pages(spark, tables_dir)
    result = analysis.analyse(lp, dp, ex, _t(spark, tables_dir, "stock_files"))
    if destination:
        if fmt not in ("csv", "parquet"):
            raise ValueError(f"unknown format {fmt!r}")
        writer = result.write.mode(mode)
        if fmt == "csv":
            writer.option("header", True).csv(destination)
        else:
            writer.parquet(destination)
    return result


def rank_listed_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed, resolved companies with a price file, profiled and ranked."""
    lp, dp, ex = _pages(spark, tables_dir)
    return analysis.rank_listed(lp, dp, ex, _t(spark, tables_dir, "stock_files"))


def rank_within_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking of listed companies, restarted within each exchange."""
    lp, dp, ex = _pages(spark, tables_dir)
    return analysis.rank_within_exchange(lp, dp, ex, _t(spark, tables_dir, "stock_files"))


# ------------------------------------------------------------------ ingest


def ingest_exchange(
    spark: SparkSession,
    tables_dir: str,
    exchange: str = DEFAULT_EXCHANGE,
    store_root: str | None = None,
    fmt: str = "csv",
    outcomes_dir: str | None = None,
) -> DataFrame:
    """Ingest one exchange: bars of each resolved symbol's latest usable chart."""
    lp, dp, ex = _pages(spark, tables_dir)
    return ingest.ingest(
        lp, dp, ex, _t(spark, tables_dir, "chart_responses"),
        exchange=exchange, store_root=store_root, fmt=fmt, outcomes_dir=outcomes_dir,
    )


def ingest_all_exchanges(
    spark: SparkSession,
    tables_dir: str,
    store_root: str | None = None,
    fmt: str = "csv",
    outcomes_dir: str | None = None,
) -> DataFrame:
    """Ingest every registered exchange in one run."""
    lp, dp, ex = _pages(spark, tables_dir)
    return ingest.ingest(
        lp, dp, ex, _t(spark, tables_dir, "chart_responses"),
        exchange=None, store_root=store_root, fmt=fmt, outcomes_dir=outcomes_dir,
    )


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ingest outcome per listed company of every registered exchange."""
    lp, dp, ex = _pages(spark, tables_dir)
    inst = ingest.resolved_instruments(lp, dp, ex)
    return ingest.outcomes(inst, _t(spark, tables_dir, "chart_responses"))


def refresh_stored_prices(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, fmt: str = "csv"
) -> DataFrame:
    """Stored bars upserted with each symbol's latest usable chart."""
    responses = _t(spark, tables_dir, "chart_responses")
    merged = ingest.refreshed_prices(price_bars(_t(spark, tables_dir, "stock_files")), responses)
    if store_root:
        ingest.apply_price_refresh(merged, ingest.chart_symbols(responses), store_root, fmt)
    return merged


def refresh_stored_dividends(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, fmt: str = "csv"
) -> DataFrame:
    """Stored dividends upserted with the dividends of each symbol's latest usable chart."""
    responses = _t(spark, tables_dir, "chart_responses")
    merged = ingest.refreshed_dividends(dividend_rows(_t(spark, tables_dir, "stock_files")), responses)
    if store_root:
        ingest.apply_dividend_refresh(merged, ingest.chart_symbols(responses), store_root, fmt)
    return merged


def refresh_store_daily(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the price store day after day and log what changed per symbol.

    ``root`` may be the store of an earlier run, which is then continued.
    """
    bars = price_bars(_t(spark, tables_dir, "stock_files"))
    return ingest.refresh_daily(bars, _t(spark, tables_dir, "chart_responses"), root or fresh_folder(spark, "store"))


# ------------------------------------------------------------------ loading


def load_symbols(
    spark: SparkSession, tables_dir: str, symbols: list[str] | None = None
) -> DataFrame:
    """Stored bars of the given symbols (default: every requested chart symbol).

    Only the requested files are parsed: with an explicit list the path
    filter is pushed into the Parquet scan; otherwise the wanted paths are
    semi-joined before any file is split into lines.
    """
    files = _t(spark, tables_dir, "stock_files")
    if symbols is not None:
        wanted = files.where(F.col("path").isin([f"{STOCKS_DIR}{s}.csv" for s in symbols]))
    else:
        requested = _t(spark, tables_dir, "chart_responses").select("symbol").distinct()
        paths = requested.select(F.concat(F.lit(STOCKS_DIR), "symbol", F.lit(".csv")).alias("path"))
        wanted = files.join(small_side(save_once(paths)), "path", "left_semi")
    return price_bars(wanted)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars followed by the bars of every usable chart reply, by position."""
    cols = ["symbol", "timestamp", "high", "low", "open", "close", "volume"]
    stored = price_bars(_t(spark, tables_dir, "stock_files")).select(*cols)
    charted = chart_to_prices(_t(spark, tables_dir, "chart_responses")).select(*cols)
    return union_by_position(stored, charted)


def write_prices(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    fmt: str = "csv",
    mode: str = "overwrite",
) -> DataFrame:
    """Write every stored symbol's bars to the store and read them back."""
    root = root or fresh_folder(spark, "prices")
    bars = price_bars(_t(spark, tables_dir, "stock_files"))
    store.write_prices(bars, root, fmt, mode)
    return store.read_prices(spark, root, fmt)


def write_dividends(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    fmt: str = "csv",
    mode: str = "overwrite",
) -> DataFrame:
    """Write every stored symbol's dividends to the store and read them back."""
    root = root or fresh_folder(spark, "dividends")
    divs = dividend_rows(_t(spark, tables_dir, "stock_files"))
    store.write_dividends(divs, root, fmt, mode)
    return store.read_dividends(spark, root, fmt).select("symbol", "timestamp", "amount", "row_index")
