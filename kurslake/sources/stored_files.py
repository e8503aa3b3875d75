"""Parsing of stored price, dividend and export files.

The files arrive as rows of a ``path, modified_at, length, content`` table
(one row per file, the whole text in ``content``), as a file-listing job or a
``binaryFile``/``wholetext`` read would produce them. Splitting into lines is a
narrow ``posexplode`` of each file, so the work is spread by file and never
passes through one task; each line is checked by one regular expression, and
bad ones are set aside with their path, line number and text.

Layout of the stored folder:

* ``<stocks_dir>SYMBOL.csv``     -- ';'-separated bars with a 0-based index column
  (header ``;timestamp;high;low;open;close;volume``)
* ``<stocks_dir>SYMBOL.div.csv`` -- ';'-separated dividends (``;timestamp;amount``)
* ``<exports_dir>SYMBOL.csv``    -- ','-separated daily exports
  (``Date,Open,High,Low,Close,Adj Close,Volume``)
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurslake.functions.parsing import DECIMAL, INTEGER, ISO_DATE, WHOLE, LineFormat, optional

STOCKS_DIR = "/data/stocks/"
EXPORTS_DIR = "/data/exports/"

PRICE_LINE = LineFormat(
    ";",
    (
        ("row_index", INTEGER, "bigint"),
        ("timestamp", INTEGER, "bigint"),
        ("high", optional(DECIMAL), "double"),
        ("low", optional(DECIMAL), "double"),
        ("open", optional(DECIMAL), "double"),
        ("close", optional(DECIMAL), "double"),
        ("volume", optional(WHOLE), "bigint"),
    ),
)
DIVIDEND_LINE = LineFormat(
    ";", (("row_index", INTEGER, "bigint"), ("timestamp", INTEGER, "bigint"), ("amount", DECIMAL, "double"))
)
EXPORT_LINE = LineFormat(
    ",",
    (
        ("date", ISO_DATE, "date"),
        ("open", DECIMAL, "double"),
        ("high", DECIMAL, "double"),
        ("low", DECIMAL, "double"),
        ("close", DECIMAL, "double"),
        ("adj_close", DECIMAL, "double"),
        ("volume", WHOLE, "bigint"),
    ),
)


def _name_pattern(folder: str, suffix: str) -> str:
    """Regex matching ``<folder><name><suffix>`` with the name in group 1."""
    return "^" + re.escape(folder) + r"([^/]+)" + re.escape(suffix) + "$"


def price_path_symbol(path: Column, stocks_dir: str = STOCKS_DIR) -> Column:
    """Symbol of a stored price file path, or null when it is not one.

    ``SYMBOL.div.csv`` files and names not ending in ``.csv`` are not price files.
    """
    name = F.regexp_extract(path, _name_pattern(stocks_dir, ".csv"), 1)
    return F.when((name != F.lit("")) & ~name.endswith(".div"), name)


def dividend_path_symbol(path: Column, stocks_dir: str = STOCKS_DIR) -> Column:
    name = F.regexp_extract(path, _name_pattern(stocks_dir, ".div.csv"), 1)
    return F.when(name != F.lit(""), name)


def export_path_symbol(path: Column, exports_dir: str = EXPORTS_DIR) -> Column:
    name = F.regexp_extract(path, _name_pattern(exports_dir, ".csv"), 1)
    return F.when(name != F.lit(""), name)


def under(folder: str, suffix: str) -> Column:
    """Pushable prefilter on ``path`` (prefix and suffix), so the Parquet scan
    can skip row groups by their path statistics before any regex runs."""
    return F.col("path").startswith(folder) & F.col("path").endswith(suffix)


def header_only(content: Column) -> Column:
    """True when no non-empty line follows the first line of the file."""
    return ~content.rlike(r"\n\r*[^\r\n]")


def without_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def file_lines(files: DataFrame, symbol: Column) -> DataFrame:
    """Data lines of each file: ``path, symbol, line_no, text``.

    ``line_no`` is 1-based. A trailing carriage return is dropped, the first
    line (the header) and empty lines are skipped.
    """
    exploded = files.select(
        "path",
        symbol.alias("symbol"),
        F.posexplode(F.split("content", "\n")).alias("pos", "raw"),
    )
    return exploded.select(
        "path",
        "symbol",
        (F.col("pos") + 1).alias("line_no"),
        without_return(F.col("raw")).alias("text"),
    ).where((F.col("line_no") > 1) & (F.col("text") != F.lit("")))


# ------------------------------------------------------------ prices, dividends


def price_lines(files: DataFrame, stocks_dir: str = STOCKS_DIR) -> DataFrame:
    """Data lines of every stored price file."""
    symbol = price_path_symbol(F.col("path"), stocks_dir)
    return file_lines(files.where(under(stocks_dir, ".csv") & symbol.isNotNull()), symbol)


def price_bars(files: DataFrame, stocks_dir: str = STOCKS_DIR) -> DataFrame:
    """Good lines of every stored price file as typed bars.

    A good line has exactly 7 ';' fields: integer index and timestamp; high,
    low, open and close empty or decimal; volume empty or a whole number.
    """
    return PRICE_LINE.parsed(price_lines(files, stocks_dir))


def price_rejects(files: DataFrame, stocks_dir: str = STOCKS_DIR) -> DataFrame:
    """Lines of stored price files that do not parse: path, line_no, text."""
    return PRICE_LINE.rejected(price_lines(files, stocks_dir))


def dividend_lines(files: DataFrame, stocks_dir: str = STOCKS_DIR) -> DataFrame:
    """Data lines of every stored dividend file."""
    symbol = dividend_path_symbol(F.col("path"), stocks_dir)
    return file_lines(files.where(under(stocks_dir, ".div.csv") & symbol.isNotNull()), symbol)


def dividend_rows(files: DataFrame, stocks_dir: str = STOCKS_DIR) -> DataFrame:
    """Good lines of every stored dividend file: symbol, row_index, timestamp, amount.

    A good line has exactly 3 ';' fields: integer index, integer timestamp and
    a non-empty decimal amount.
    """
    return DIVIDEND_LINE.parsed(dividend_lines(files, stocks_dir))


def dividend_rejects(files: DataFrame, stocks_dir: str = STOCKS_DIR) -> DataFrame:
    return DIVIDEND_LINE.rejected(dividend_lines(files, stocks_dir))


# --------------------------------------------------------------- export files


def export_lines(files: DataFrame, exports_dir: str = EXPORTS_DIR) -> DataFrame:
    """Data lines of every daily export."""
    symbol = export_path_symbol(F.col("path"), exports_dir)
    return file_lines(files.where(under(exports_dir, ".csv") & symbol.isNotNull()), symbol)


def export_rows(files: DataFrame, exports_dir: str = EXPORTS_DIR) -> DataFrame:
    """Good lines of every daily export: symbol, date, open, high, low, close, adj_close, volume.

    A good line has exactly 7 ',' fields, matched by position to the header
    ``Date,Open,High,Low,Close,Adj Close,Volume``: an ISO date, five decimal
    numbers and a whole-number volume, none empty.
    """
    return EXPORT_LINE.parsed(export_lines(files, exports_dir))


def export_rejects(files: DataFrame, exports_dir: str = EXPORTS_DIR) -> DataFrame:
    return EXPORT_LINE.rejected(export_lines(files, exports_dir))


# ------------------------------------------------------------------- listing


def discover_files(
    files: DataFrame, stocks_dir: str = STOCKS_DIR, exports_dir: str = EXPORTS_DIR
) -> DataFrame:
    """List stored files with the symbol and kind each holds, without parsing bars.

    Columns: path, symbol, kind, header_only. A name ending in '.div.csv' is
    a dividend file in either folder; other '.csv' files are exports under
    ``exports_dir`` and price files under ``stocks_dir``. Names not ending in
    '.csv' (such as '.csv.tmp' leftovers) are not listed.
    """
    path = F.col("path")
    in_stocks = F.regexp_extract(path, _name_pattern(stocks_dir, ".csv"), 1)
    in_exports = F.regexp_extract(path, _name_pattern(exports_dir, ".csv"), 1)
    name = F.when(in_stocks != F.lit(""), in_stocks).when(in_exports != F.lit(""), in_exports)
    is_div = name.endswith(".div")
    kind = (
        F.when(name.isNull(), F.lit(None))
        .when(is_div, F.lit("dividend"))
        .when(in_exports != F.lit(""), F.lit("export"))
        .otherwise(F.lit("price"))
    )
    symbol = F.when(is_div, F.regexp_replace(name, r"\.div$", "")).otherwise(name)
    return files.select(
        "path",
        symbol.alias("symbol"),
        kind.alias("kind"),
        header_only(F.col("content")).alias("header_only"),
    ).where(F.col("kind").isNotNull())


def write_rejects(rejects: DataFrame, quarantine_dir: str, mode: str = "errorifexists") -> None:
    """Save set-aside lines (path, line_no, text) as Parquet for inspection.

    By default the folder must not exist yet, so earlier findings are never
    replaced by accident; pass ``mode="append"`` to collect several runs.
    """
    rejects.write.mode(mode).parquet(quarantine_dir)
