"""The per-symbol price and dividend store.

Layout under a root folder (prices and dividends may share it)::

    <root>/kind=price/symbol=SYMBOL/part-*.csv      ';'-separated bars
    <root>/kind=dividend/symbol=SYMBOL/part-*.csv   ';'-separated dividends

CSV files carry the header ``;timestamp;high;low;open;close;volume`` (or
``;timestamp;amount``) and a 0-based index column; numbers are written in
their shortest round-trip form and nulls as empty fields. The Parquet layout
has the same partitions with typed columns.

Writes use dynamic partition overwrite, so writing a set of symbols replaces
exactly those symbols and leaves every other one in place; rewriting the same
rows is idempotent, so a job restarted after a stop ends with the same store.
A large symbol may span several part files; readers order bars by the index
column, never by file.

A symbol whose new content is empty is written as one all-empty line (a row of
nulls in Parquet) so its partition is still replaced; readers skip that line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kurslake.functions.sequence import numbered
from kurslake.sources.stored_files import DIVIDEND_LINE, PRICE_LINE, without_return

PRICE_VALUES = ["timestamp", "high", "low", "open", "close", "volume"]
DIVIDEND_VALUES = ["timestamp", "amount"]
FORMATS = ("csv", "parquet")


def _check_format(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"unknown store format {fmt!r}; expected one of {FORMATS}")


def _write(frame: DataFrame, root: str, fmt: str, mode: str) -> None:
    writer = (
        frame.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("kind", "symbol")
    )
    if fmt == "csv":
        (
            writer.option("sep", ";")
            .option("header", True)
            .option("emptyValue", "")
            .option("nullValue", "")
            .csv(root)
        )
    else:
        writer.parquet(root)


def _indexed(rows: DataFrame, values: list[str], order: list) -> DataFrame:
    """Number rows per symbol 0, 1, ... and range-partition them by that order,
    so each task writes a contiguous run of one or a few symbols."""
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_no = numbered(rows, ["symbol"], order, "_no")
    out = with_no.select(
        "symbol", (F.col("_no") - 1).cast("bigint").alias("index"), *values
    )
    return out.repartitionByRange(n, "symbol", "index").sortWithinPartitions("symbol", "index")


def write_prices(
    bars: DataFrame,
    root: str,
    fmt: str = "csv",
    mode: str = "overwrite",
    empty_symbols: DataFrame | None = None,
) -> None:
    """Write bars per symbol, replacing only the symbols present.

    ``bars`` has symbol, timestamp, high, low, open, close, volume and may
    have ``row_index``; the written index follows timestamp, then the former
    row_index. ``empty_symbols`` (a ``symbol`` column) are replaced by empty
    histories.
    """
    _check_format(fmt)
    order = [F.col("timestamp").asc_nulls_first()]
    cols = list(PRICE_VALUES)
    if "row_index" in bars.columns:
        order.append(F.col("row_index").asc_nulls_first())
        src = bars.select("symbol", "row_index", *cols)
    else:
        src = bars.select("symbol", *cols)
    rows = _indexed(src, cols, order)
    if empty_symbols is not None:
        rows = rows.unionByName(_blank(empty_symbols, ["index", *cols], rows))
    _write(_for_format(rows, "price", fmt), root, fmt, mode)


def write_dividends(
    dividends: DataFrame,
    root: str,
    fmt: str = "csv",
    mode: str = "overwrite",
    empty_symbols: DataFrame | None = None,
) -> None:
    """Write dividends per symbol (``SYMBOL`` partition of kind ``dividend``).

    A price read of the same root never sees these files.
    """
    _check_format(fmt)
    order = [F.col("timestamp").asc_nulls_first(), F.col("amount").asc_nulls_first()]
    rows = _indexed(dividends.select("symbol", *DIVIDEND_VALUES), DIVIDEND_VALUES, order)
    if empty_symbols is not None:
        rows = rows.unionByName(_blank(empty_symbols, ["index", *DIVIDEND_VALUES], rows))
    _write(_for_format(rows, "dividend", fmt), root, fmt, mode)


def _blank(symbols: DataFrame, cols: list[str], like: DataFrame) -> DataFrame:
    types = dict(like.dtypes)
    return symbols.select(
        "symbol", *[F.lit(None).cast(types[c]).alias(c) for c in cols]
    ).distinct()


def _for_format(rows: DataFrame, kind: str, fmt: str) -> DataFrame:
    """Add the ``kind`` partition; CSV names the index column '' for the header."""
    values = [c for c in rows.columns if c not in ("symbol", "index")]
    index = F.col("index").alias("" if fmt == "csv" else "row_index")
    return rows.select(F.lit(kind).alias("kind"), "symbol", index, *values)


def stored_symbols(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Symbols that have a history of this kind (``price`` or ``dividend``), empty ones included.

    Only the names of the partition folders are read; a missing root has none.
    """
    files = spark.read.format("binaryFile").option("basePath", root)
    schema = "path string, modificationTime timestamp, length long, content binary, kind string, symbol string"
    try:
        found = files.schema(schema).load(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "symbol string")
    return found.where(F.col("kind") == kind).select("symbol").distinct()


def _read_text(spark: SparkSession, root: str, kind: str) -> DataFrame:
    files = (
        spark.read.schema("value string, kind string, symbol string")
        .option("basePath", root)
        .text(root, wholetext=True)
        .where(F.col("kind") == kind)
    )
    exploded = files.select(
        F.col("_metadata.file_path").alias("path"),
        "symbol",
        F.posexplode(F.split("value", "\n")).alias("pos", "raw"),
    )
    return exploded.select(
        "path",
        "symbol",
        (F.col("pos") + 1).alias("line_no"),
        without_return(F.col("raw")).alias("text"),
    ).where((F.col("line_no") > 1) & (F.col("text") != F.lit("")))


def read_prices(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    """Bars of the store: symbol, row_index, timestamp, high, low, open, close, volume.

    A missing root is an error; a symbol that is not stored gives no rows.
    """
    _check_format(fmt)
    if fmt == "csv":
        return PRICE_LINE.parsed(_read_text(spark, root, "price"))
    schema = (
        "row_index bigint, timestamp bigint, high double, low double, open double, "
        "close double, volume bigint, kind string, symbol string"
    )
    rows = spark.read.schema(schema).option("basePath", root).parquet(root)
    return rows.where((F.col("kind") == "price") & F.col("row_index").isNotNull()).select(
        "symbol", "row_index", *PRICE_VALUES
    )


def read_dividends(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    """Dividends of the store: symbol, row_index, timestamp, amount."""
    _check_format(fmt)
    if fmt == "csv":
        return DIVIDEND_LINE.parsed(_read_text(spark, root, "dividend"))
    schema = "row_index bigint, timestamp bigint, amount double, kind string, symbol string"
    rows = spark.read.schema(schema).option("basePath", root).parquet(root)
    return rows.where((F.col("kind") == "dividend") & F.col("row_index").isNotNull()).select(
        "symbol", "row_index", *DIVIDEND_VALUES
    )
