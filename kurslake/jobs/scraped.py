"""Jobs over scraped price-history rows and over free text.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The ``*_SQL``
constants state the same results as DuckDB statements over the input tables
registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurslake.operators import scraped as S
from kurslake.operators.words import word_count as count_words
from kurslake.sources.tables import read_table

_KIND = "CASE WHEN len(cells) >= 4 THEN 'price' ELSE 'dividend' END"

ROUTE_ROWS_SQL = f"""
SELECT symbol, row_pos, CAST(len(cells) AS INTEGER) AS n_cells, {_KIND} AS kind FROM scraped_rows
"""

CLEAN_CELLS_SQL = f"""
SELECT symbol, row_pos, {_KIND} AS kind,
       CASE WHEN len(cells) >= 4
            THEN list_transform(list_filter(cells[1:len(cells) - 1], lambda x: x <> ''),
                                lambda x: replace(replace(x, ',', ''), '-', '0'))
            ELSE cells END AS cells
FROM scraped_rows
"""

CLEAN_CELLS_SAFE_SQL = f"""
SELECT symbol, row_pos, {_KIND} AS kind,
       CASE WHEN len(cells) >= 4
            THEN list_transform(cells[1:len(cells) - 1],
                                lambda x: CASE WHEN x = '' OR x = '-' THEN NULL ELSE replace(x, ',', '') END)
            ELSE cells END AS cells
FROM scraped_rows
"""

REVERSE_ROWS_SQL = """
SELECT symbol, row_pos,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY row_pos DESC) AS INTEGER) AS position
FROM scraped_rows WHERE len(cells) >= 4
"""

_TRIM = r"regexp_replace({x}, '^[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+|[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+$', '', 'g')"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_WHOLE = r"'^[+-]?[0-9]+(\.0*)?$'"


def _cell(i: int) -> str:
    return "replace(" + _TRIM.format(x=f"cells[{i}]") + ", ',', '')"


SCRAPED_PRICE_ROWS_SQL = rf"""
WITH typed AS (
    SELECT symbol, row_pos,
           CAST(try_strptime({_TRIM.format(x='cells[1]')}, '%b %d, %Y') AS DATE) AS date,
           {_cell(2)} AS c2, {_cell(3)} AS c3, {_cell(4)} AS c4, {_cell(5)} AS c5,
           {_cell(6)} AS c6, {_cell(7)} AS c7
    FROM scraped_rows WHERE len(cells) = 7
)
SELECT symbol, row_pos, date,
       CASE WHEN regexp_matches(c2, {_DEC}) THEN CAST(c2 AS DOUBLE) END AS open,
       CASE WHEN regexp_matches(c3, {_DEC}) THEN CAST(c3 AS DOUBLE) END AS high,
       CASE WHEN regexp_matches(c4, {_DEC}) THEN CAST(c4 AS DOUBLE) END AS low,
       CASE WHEN regexp_matches(c5, {_DEC}) THEN CAST(c5 AS DOUBLE) END AS close,
       CASE WHEN regexp_matches(c6, {_DEC}) THEN CAST(c6 AS DOUBLE) END AS change,
       CASE WHEN regexp_matches(c7, {_WHOLE})
            THEN CAST(regexp_replace(c7, '\.0*$', '') AS BIGINT) END AS volume,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY row_pos DESC) AS INTEGER) AS position
FROM typed WHERE date IS NOT NULL
"""

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r\x{85}\p{Z}]+')) AS word
      FROM documents WHERE text IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scraped_rows")


def route_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scraped row tagged 'price' or 'dividend' by its cell count."""
    return S.route_rows(_rows(spark, tables_dir))


def clean_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-row cells cleaned by the compact rule (positions not kept)."""
    return S.clean_cells(_rows(spark, tables_dir))


def clean_cells_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-row cells cleaned keeping positions and signs."""
    return S.clean_cells_safe(_rows(spark, tables_dir))


def reverse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's price rows numbered oldest first."""
    return S.reverse_rows(_rows(spark, tables_dir))


def scraped_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily bars from scraped price rows, numbered oldest first."""
    return S.scraped_price_rows(_rows(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences over all document texts."""
    return count_words(read_table(spark, tables_dir, "documents"))
