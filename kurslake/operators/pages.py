"""Extraction of companies, tickers and links from fetched pages.

Only the tokenising runs in Python (see :mod:`kurslake.functions.html`); the
rules -- which rows count, which cell wins, trimming -- are Spark expressions
over the element rows, and "first"/"latest" choices are ``min_by``/``max_by``
aggregations, so no page's rows need a window or a sort in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurslake.functions.html import page_elements
from kurslake.functions.parsing import strip_unicode_space

DEFAULT_LABEL = "Kürzel"


def successful(pages: DataFrame) -> DataFrame:
    """Fetches with status 200-299 and a body."""
    return pages.where(F.col("status").between(200, 299) & F.col("html").isNotNull())


def latest_fetch(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Per URL, the successful fetch with the greatest fetched_at, then page_id.

    Returns the chosen rows (all columns). Copies of a delivered row collapse.
    """
    ok = successful(pages)
    chosen = ok.groupBy(url_col).agg(
        F.max(F.struct("fetched_at", "page_id")).getField("page_id").alias("page_id")
    )
    return ok.join(chosen, [url_col, "page_id"], "left_semi").dropDuplicates(["page_id"])


def listing_rows(pages: DataFrame, panel_class: str = "panel-primary") -> DataFrame:
    """Companies listed on each page: page_id, url, exchange, row_pos, isin.

    Rows are the ``tr`` elements with more than one ``td`` inside the first
    element whose class list has ``panel_class``, in document order; the ISIN
    is the trimmed text of the row's first ``td``. Repeats are kept. The page
    keys travel through the tokenising step, so each page is parsed once.
    """
    rows = page_elements(pages, "panel_rows", ["page_id", "url", "exchange"]).where(F.col("n_td") > 1)
    # Number kept rows per page: a page holds tens of rows, so a window
    # partitioned by page is bounded by the page size.
    w = Window.partitionBy("page_id").orderBy("seq")
    return rows.select(
        "page_id",
        "url",
        "exchange",
        (F.row_number().over(w) - 1).cast("int").alias("row_pos"),
        strip_unicode_space(F.col("first_td")).alias("isin"),
    )


def page_tickers(pages: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """Ticker of each detail page: page_id, url, ticker (null when there is none).

    The ticker is the text of the first ``td``, in document order, that is a
    later sibling of a ``th`` whose text contains ``label``; it is trimmed and
    an empty text counts as no ticker. Every page yields a row, found or not.
    """
    cells = page_elements(pages, "label_cells", ["page_id", "url"], keep_pages=True)
    match = F.col("th_text").contains(label) & F.col("td_seq").isNotNull()
    first = cells.groupBy("page_id", "url").agg(
        F.min_by(F.when(match, F.col("td_text")), F.when(match, F.col("td_seq"))).alias("raw")
    )
    ticker = strip_unicode_space(F.col("raw"))
    return first.select("page_id", "url", F.when(ticker != F.lit(""), ticker).alias("ticker"))


def isin_from_url(url) -> F.Column:
    """Value of the ``ISIN`` query parameter of a URL."""
    value = F.regexp_extract(url, r"[?&]ISIN=([^&#]*)", 1)
    return F.when(value != F.lit(""), value)


def first_matching_anchor(pages: DataFrame, companies: DataFrame) -> DataFrame:
    """For each company row, the first anchor of its page whose href contains
    the company's detail path.

    ``pages`` has page_id, html and ``detail_path`` (the exchange's detail URL
    without scheme and host); ``companies`` has page_id and isin (other
    columns are kept). The wanted path is ``detail_path + isin``, so an href
    contains it exactly when some occurrence of ``detail_path`` in the href
    is followed by the ISIN. Each anchor therefore proposes, as candidate
    ISINs, every prefix of the text after each occurrence -- at most as long
    as the page's longest ISIN -- and an equi-join on ``(page_id, isin)`` finds the
    matches without pairing every anchor with every company of the page.
    """
    wanted = companies.select("page_id", "isin").distinct()
    longest = wanted.groupBy("page_id").agg(F.max(F.length("isin")).alias("longest"))
    links = page_elements(pages, "anchors", ["page_id", "detail_path"]).join(longest, "page_id")
    quoted = F.concat(F.lit("\\Q"), F.col("detail_path"), F.lit("\\E"))
    parts = F.split(F.col("href"), quoted, -1)
    tails = F.slice(parts, F.lit(2), F.size(parts))
    candidates = links.where(F.col("detail_path").isNotNull() & F.col("href").contains(F.col("detail_path"))).select(
        "page_id", "seq", "href", "longest", F.explode(tails).alias("tail")
    ).select(
        "page_id",
        "seq",
        "href",
        F.explode(
            F.transform(F.sequence(F.lit(0), F.least(F.length("tail"), F.col("longest"))), lambda k: F.substring(F.col("tail"), 1, k))
        ).alias("isin"),
    )
    first = (
        candidates.join(wanted, ["page_id", "isin"], "left_semi")
        .groupBy("page_id", "isin")
        .agg(F.min_by("href", "seq").alias("href"))
    )
    return companies.join(first, ["page_id", "isin"], "left")
