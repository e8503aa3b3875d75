"""Rows read off price-history web tables (``symbol, row_pos, cells``).

Pages list the newest day first. A row with at least four cells is a price
row; shorter rows (dividend notes, footnotes) are dividend rows. All cleaning
is done with higher-order array functions (``slice``, ``filter``,
``transform``), which run in the JVM per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurslake.functions.parsing import strip_unicode_space
from kurslake.functions.sequence import numbered

PRICE_MIN_CELLS = 4
# Signed decimal after trimming and removing thousands separators.
_SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_WHOLE = r"^[+-]?[0-9]+$"


def kind(cells: Column) -> Column:
    return F.when(F.size(cells) >= PRICE_MIN_CELLS, F.lit("price")).otherwise(F.lit("dividend"))


def route_rows(rows: DataFrame) -> DataFrame:
    """Tag each row 'price' or 'dividend' by its number of cells."""
    return rows.select(
        "symbol",
        "row_pos",
        F.size("cells").alias("n_cells"),
        kind(F.col("cells")).alias("kind"),
    )


def _without_last(cells: Column) -> Column:
    return F.slice(cells, 1, F.size(cells) - 1)


def clean_cells(rows: DataFrame) -> DataFrame:
    """Clean price-row cells by the compact rule, which loses positions and signs.

    Drop the last cell, drop empty strings, remove every ',' and turn every
    '-' into '0' (so '-0.45' becomes '00.45' and dropping empties shifts later
    values left). Dividend rows are returned unchanged.
    """
    cleaned = F.transform(
        F.filter(_without_last(F.col("cells")), lambda x: x != F.lit("")),
        lambda x: F.translate(x, "-,", "0"),
    )
    k = kind(F.col("cells"))
    return rows.select(
        "symbol",
        "row_pos",
        k.alias("kind"),
        F.when(k == "price", cleaned).otherwise(F.col("cells")).alias("cells"),
    )


def clean_cells_safe(rows: DataFrame) -> DataFrame:
    """Clean price-row cells keeping positions and signs.

    Drop the last cell; an empty or '-' cell becomes null, others lose their
    ',' separators. Dividend rows are returned unchanged.
    """
    cleaned = F.transform(
        _without_last(F.col("cells")),
        lambda x: F.when((x == F.lit("")) | (x == F.lit("-")), F.lit(None)).otherwise(
            F.translate(x, ",", "")
        ),
    )
    k = kind(F.col("cells"))
    return rows.select(
        "symbol",
        "row_pos",
        k.alias("kind"),
        F.when(k == "price", cleaned).otherwise(F.col("cells")).alias("cells"),
    )


def reverse_rows(rows: DataFrame) -> DataFrame:
    """Number each symbol's price rows from the bottom of the page (oldest) up."""
    prices = rows.where(kind(F.col("cells")) == "price").select("symbol", "row_pos")
    return numbered(prices, ["symbol"], [F.col("row_pos").desc()], "position")


def _number(cell: Column, pattern: str) -> Column:
    text = F.translate(strip_unicode_space(cell), ",", "")
    return F.when(
        (text != F.lit("")) & (text != F.lit("-")) & text.rlike(pattern), text
    )


def scraped_price_rows(rows: DataFrame) -> DataFrame:
    """Typed daily bars from price rows of exactly seven cells.

    Cells: date ('Nov 5, 2026'), open, high, low, close, change, volume.
    Values are trimmed and lose ',' separators; empty or '-' is null, as is a
    value that does not parse. Rows whose date does not parse are dropped.
    ``position`` numbers a symbol's kept rows from the greatest row_pos down.
    """
    c = F.col("cells")
    seven = rows.where(F.size(c) == 7)
    date = F.try_to_date(strip_unicode_space(F.get(c, 0)), "MMM d, yyyy")
    typed = seven.select(
        "symbol",
        "row_pos",
        date.alias("date"),
        *[
            _number(F.get(c, i), _SIGNED_DECIMAL).cast("double").alias(name)
            for i, name in enumerate(["open", "high", "low", "close", "change"], start=1)
        ],
        F.regexp_replace(_number(F.get(c, 6), r"^[+-]?[0-9]+(\.0*)?$"), r"\.0*$", "")
        .cast("bigint")
        .alias("volume"),
    ).where(F.col("date").isNotNull())
    return numbered(typed, ["symbol"], [F.col("row_pos").desc()], "position")
