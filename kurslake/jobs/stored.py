"""Jobs over the stored price, dividend and export files.

Each job takes ``(spark, tables_dir)``, reads the ``stock_files`` table (one row
per stored file) and returns a DataFrame. The ``*_SQL`` constants state the same
results as DuckDB statements over the input tables registered as views under
their own names; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurslake.functions.formatting import two_decimals
from kurslake.operators import ranking, statistics
from kurslake.operators.bars import union_price_sources as combine_price_sources
from kurslake.sources import stored_files as SF
from kurslake.sources.tables import read_table

# Integer, decimal and whole-number patterns of the stored-file grammar.
_INT = r"'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_WHOLE = r"'^[+-]?[0-9]+(\.0*)?$'"

_PRICE_NAME = r"regexp_extract(path, '^/data/stocks/([^/]+)\.csv$', 1)"
_DIV_NAME = r"regexp_extract(path, '^/data/stocks/([^/]+)\.div\.csv$', 1)"
_EXPORT_NAME = r"regexp_extract(path, '^/data/exports/([^/]+)\.csv$', 1)"


def _lines(name_expr: str, extra_where: str = "") -> str:
    return f"""
    SELECT path, symbol, i AS line_no, regexp_replace(lines[i], '\\r$', '') AS text
    FROM (
        SELECT path, {name_expr} AS symbol, string_split(content, chr(10)) AS lines
        FROM stock_files
        WHERE {name_expr} <> '' {extra_where}
    ) pf, unnest(generate_series(2, len(lines))) AS u(i)
    """


PRICE_BARS_CTE = f"""
price_lines AS ({_lines(_PRICE_NAME, f"AND NOT ends_with({_PRICE_NAME}, '.div')")}),
price_fields AS (
    SELECT path, symbol, line_no, string_split(text, ';') AS f
    FROM price_lines WHERE text <> ''
),
bars AS (
    SELECT symbol,
           TRY_CAST(f[1] AS BIGINT) AS row_index,
           TRY_CAST(f[2] AS BIGINT) AS timestamp,
           TRY_CAST(NULLIF(f[3], '') AS DOUBLE) AS high,
           TRY_CAST(NULLIF(f[4], '') AS DOUBLE) AS low,
           TRY_CAST(NULLIF(f[5], '') AS DOUBLE) AS open,
           TRY_CAST(NULLIF(f[6], '') AS DOUBLE) AS close,
           TRY_CAST(NULLIF(regexp_extract(f[7], '^([+-]?[0-9]+)', 1), '') AS BIGINT) AS volume
    FROM price_fields
    WHERE len(f) = 7
      AND regexp_matches(f[1], {_INT}) AND regexp_matches(f[2], {_INT})
      AND (f[3] = '' OR regexp_matches(f[3], {_DEC}))
      AND (f[4] = '' OR regexp_matches(f[4], {_DEC}))
      AND (f[5] = '' OR regexp_matches(f[5], {_DEC}))
      AND (f[6] = '' OR regexp_matches(f[6], {_DEC}))
      AND (f[7] = '' OR regexp_matches(f[7], {_WHOLE}))
)
"""

DIVIDEND_ROWS_CTE = f"""
div_lines AS ({_lines(_DIV_NAME)}),
div_fields AS (
    SELECT path, symbol, line_no, string_split(text, ';') AS f
    FROM div_lines WHERE text <> ''
),
divs AS (
    SELECT path, symbol, TRY_CAST(f[1] AS BIGINT) AS row_index,
           TRY_CAST(f[2] AS BIGINT) AS timestamp, TRY_CAST(f[3] AS DOUBLE) AS amount
    FROM div_fields
    WHERE len(f) = 3 AND regexp_matches(f[1], {_INT}) AND regexp_matches(f[2], {_INT})
      AND regexp_matches(f[3], {_DEC})
)
"""

EXPORT_ROWS_CTE = f"""
export_lines AS ({_lines(_EXPORT_NAME)}),
export_fields AS (
    SELECT path, symbol, line_no, string_split(text, ',') AS f
    FROM export_lines WHERE text <> ''
),
exports AS (
    SELECT symbol, TRY_CAST(f[1] AS DATE) AS date,
           TRY_CAST(f[2] AS DOUBLE) AS open, TRY_CAST(f[3] AS DOUBLE) AS high,
           TRY_CAST(f[4] AS DOUBLE) AS low, TRY_CAST(f[5] AS DOUBLE) AS close,
           TRY_CAST(f[6] AS DOUBLE) AS adj_close,
           TRY_CAST(regexp_extract(f[7], '^([+-]?[0-9]+)', 1) AS BIGINT) AS volume
    FROM export_fields
    WHERE len(f) = 7 AND regexp_matches(f[1], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
      AND TRY_CAST(f[1] AS DATE) IS NOT NULL
      AND regexp_matches(f[2], {_DEC}) AND regexp_matches(f[3], {_DEC})
      AND regexp_matches(f[4], {_DEC}) AND regexp_matches(f[5], {_DEC})
      AND regexp_matches(f[6], {_DEC}) AND regexp_matches(f[7], {_WHOLE})
)
"""

SCAN_PRICES_CSV_SQL = f"""
WITH {PRICE_BARS_CTE}
SELECT symbol, row_index, timestamp, high, low, open, close, volume FROM bars
"""

CLOSE_SUMMARY_SQL = f"""
WITH {PRICE_BARS_CTE}
SELECT symbol, max(close) AS max, min(close) AS min, avg(close) AS mean,
       median(close) AS median
FROM bars GROUP BY symbol
"""

CLOSE_DISPERSION_SQL = f"""
WITH {PRICE_BARS_CTE}
SELECT symbol, max(close) AS max, min(close) AS min, avg(close) AS mean,
       stddev_samp(close) AS std
FROM bars GROUP BY symbol
"""

_PROFILE = """
SELECT symbol AS company, max(close) AS max, median(close) AS median,
       arg_max(close, {order}) FILTER (WHERE close IS NOT NULL) AS last,
       avg(close) AS average, stddev_samp(close) AS std
FROM {source} GROUP BY symbol
"""

_RANKED = """
SELECT *, CAST(row_number() OVER (ORDER BY last DESC NULLS LAST, max DESC NULLS LAST,
       std ASC NULLS FIRST, company ASC) AS INTEGER) AS rank
FROM profiles
"""

COMPANY_PROFILE_SQL = f"""
WITH {PRICE_BARS_CTE}
{_PROFILE.format(order="(timestamp, close)", source="bars")}
"""

RANK_COMPANIES_SQL = f"""
WITH {PRICE_BARS_CTE}, profiles AS ({_PROFILE.format(order="(timestamp, close)", source="bars")})
{_RANKED}
"""

TOP_COMPANIES_SQL = f"""
WITH {PRICE_BARS_CTE}, profiles AS ({_PROFILE.format(order="(timestamp, close)", source="bars")}),
ranked AS ({_RANKED})
SELECT * FROM ranked WHERE rank <= 10
"""

ORDER_BARS_SQL = f"""
WITH {PRICE_BARS_CTE}
SELECT symbol, row_index, timestamp,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp, row_index) AS INTEGER) AS bar_no
FROM bars
"""

FORMAT_SUMMARY_SQL = f"""
WITH {PRICE_BARS_CTE},
summary AS (
    SELECT symbol, max(close) AS max, min(close) AS min, avg(close) AS mean,
           median(close) AS median
    FROM bars GROUP BY symbol
)
SELECT symbol,
       CASE WHEN max IS NOT NULL THEN format('{{:.2f}}', max) END AS max,
       CASE WHEN min IS NOT NULL THEN format('{{:.2f}}', min) END AS min,
       CASE WHEN mean IS NOT NULL THEN format('{{:.2f}}', mean) END AS mean,
       CASE WHEN median IS NOT NULL THEN format('{{:.2f}}', median) END AS median
FROM summary
"""

INTRADAY_FINAL_BARS_SQL = f"""
WITH {PRICE_BARS_CTE}
SELECT symbol, max(timestamp) AS last_timestamp,
       (max(timestamp) % 86400 + 86400) % 86400 NOT IN (24900, 28500) AS intraday,
       count(*) AS n_bars
FROM bars GROUP BY symbol
"""

SCAN_DIVIDENDS_CSV_SQL = f"""
WITH {DIVIDEND_ROWS_CTE}
SELECT symbol, row_index, timestamp, amount FROM divs
"""

SCAN_DAILY_EXPORT_SQL = f"""
WITH {EXPORT_ROWS_CTE}
SELECT symbol, date, open, high, low, close, adj_close, volume FROM exports
"""

RANK_EXPORTS_SQL = f"""
WITH {EXPORT_ROWS_CTE}, profiles AS ({_PROFILE.format(order="(date, close)", source="exports")})
{_RANKED}
"""

DIVIDENDS_WITHOUT_PRICES_SQL = f"""
WITH {DIVIDEND_ROWS_CTE},
div_files AS (
    SELECT path, {_DIV_NAME} AS symbol FROM stock_files WHERE {_DIV_NAME} <> ''
)
SELECT d.symbol, (SELECT count(*) FROM divs v WHERE v.path = d.path) AS n_dividends
FROM div_files d
WHERE NOT EXISTS (
    SELECT 1 FROM stock_files s WHERE s.path = '/data/stocks/' || d.symbol || '.csv'
)
"""

DISCOVER_SYMBOLS_SQL = r"""
WITH named AS (
    SELECT path, content,
           regexp_extract(path, '^/data/(stocks|exports)/([^/]+)\.csv$', 1) AS folder,
           regexp_extract(path, '^/data/(stocks|exports)/([^/]+)\.csv$', 2) AS name
    FROM stock_files
    WHERE regexp_matches(path, '^/data/(stocks|exports)/[^/]+\.csv$')
)
SELECT path,
       CASE WHEN ends_with(name, '.div') THEN name[1:len(name) - 4] ELSE name END AS symbol,
       CASE WHEN ends_with(name, '.div') THEN 'dividend'
            WHEN folder = 'exports' THEN 'export'
            ELSE 'price' END AS kind,
       len(list_filter(list_transform(string_split(content, chr(10))[2:],
                                      lambda x: regexp_replace(x, '\r$', '')),
                       lambda x: x <> '')) = 0 AS header_only
FROM named
"""

UNION_PRICE_SOURCES_SQL = f"""
WITH {PRICE_BARS_CTE}, {EXPORT_ROWS_CTE}
SELECT symbol, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS date, timestamp,
       open, high, low, close, CAST(NULL AS DOUBLE) AS adj_close, volume, 'stored' AS source
FROM bars
UNION ALL
SELECT symbol, date, CAST(NULL AS BIGINT) AS timestamp, open, high, low, close, adj_close,
       volume, 'export' AS source
FROM exports
"""


# ---------------------------------------------------------------- Spark jobs


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_files")


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SF.price_bars(_files(spark, tables_dir))


def scan_prices_csv(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every good line of every stored price file as a typed bar.

    With ``quarantine_dir``, lines that do not parse are saved there with
    their path, line number and text.
    """
    files = _files(spark, tables_dir)
    if quarantine_dir:
        SF.write_rejects(SF.price_rejects(files), quarantine_dir)
    return SF.price_bars(files)


def scan_dividends_csv(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every good line of every stored dividend file: symbol, row_index, timestamp, amount."""
    files = _files(spark, tables_dir)
    if quarantine_dir:
        SF.write_rejects(SF.dividend_rejects(files), quarantine_dir)
    return SF.dividend_rows(files)


def scan_daily_export(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every good line of every daily export, with the adjusted close."""
    files = _files(spark, tables_dir)
    if quarantine_dir:
        SF.write_rejects(SF.export_rejects(files), quarantine_dir)
    return SF.export_rows(files)


def close_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored symbol: max, min, mean and exact median close."""
    return statistics.close_summary(_bars(spark, tables_dir))


def close_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored symbol: max, min, mean and sample standard deviation of close."""
    return statistics.close_dispersion(_bars(spark, tables_dir))


def close_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored symbol: exact max, min, mean and an approximate median close."""
    return statistics.close_summary_approx(_bars(spark, tables_dir))


def company_profile(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Per stored symbol: company, max, median, last, average and std of close."""
    return statistics.company_profile(_bars(spark, tables_dir), names=names)


def rank_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored companies ranked by last close, maximum and dispersion."""
    return ranking.rank_companies(statistics.company_profile(_bars(spark, tables_dir)))


def top_companies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` companies of the ranking."""
    return ranking.top_companies(statistics.company_profile(_bars(spark, tables_dir)), k)


def order_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored symbol's bars numbered in ascending time order."""
    return ranking.order_bars(_bars(spark, tables_dir))


def format_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The close summary as text with two decimals, for reports."""
    summary = statistics.close_summary(_bars(spark, tables_dir))
    return summary.select(
        "symbol", *[two_decimals(F.col(c)).alias(c) for c in ("max", "min", "mean", "median")]
    )


def intraday_final_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored histories whose final bar is an intraday snapshot.

    Daily bars are stamped 08:55 exchange time, i.e. 06:55 or 07:55 UTC
    depending on daylight saving; any other second of the day is intraday.
    """
    bars = _bars(spark, tables_dir)
    agg = bars.groupBy("symbol").agg(
        F.max("timestamp").alias("last_timestamp"), F.count(F.lit(1)).alias("n_bars")
    )
    second_of_day = F.pmod(F.col("last_timestamp"), F.lit(86400))
    return agg.select(
        "symbol",
        "last_timestamp",
        (~second_of_day.isin(24900, 28500)).alias("intraday"),
        "n_bars",
    )


def discover_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files with symbol, kind and whether they hold only a header."""
    return SF.discover_files(_files(spark, tables_dir))


def dividends_without_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with a stored dividend file but no stored price file."""
    files = _files(spark, tables_dir)
    div_files = files.select(
        "path", SF.dividend_path_symbol(F.col("path")).alias("symbol")
    ).where(F.col("symbol").isNotNull())
    price_paths = files.select("path").where(SF.price_path_symbol(F.col("path")).isNotNull())
    orphans = div_files.join(
        price_paths.withColumnRenamed("path", "price_path"),
        F.concat(F.lit(SF.STOCKS_DIR), F.col("symbol"), F.lit(".csv")) == F.col("price_path"),
        "left_anti",
    )
    counts = (
        SF.dividend_rows(files.join(orphans.select("path"), "path", "left_semi"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return orphans.join(counts, "symbol", "left").select(
        "symbol", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_dividends")
    )


def rank_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies of the daily exports profiled by close and ranked."""
    rows = SF.export_rows(_files(spark, tables_dir))
    c = F.col("close")
    profiles = rows.groupBy(F.col("symbol").alias("company")).agg(
        F.max(c).alias("max"),
        F.median(c).alias("median"),
        statistics.last_close(c, F.col("date")).alias("last"),
        F.avg(c).alias("average"),
        F.stddev_samp(c).alias("std"),
    )
    return ranking.rank_companies(profiles)


def union_price_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars and daily exports in one date-keyed table, aligned by name."""
    files = _files(spark, tables_dir)
    return combine_price_sources(SF.price_bars(files), SF.export_rows(files))
