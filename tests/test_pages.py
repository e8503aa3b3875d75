"""HTML extraction on hand-built pages, and against a brute-force reading of the tables.

The pages below are made up for the tests; they mimic exchange listing and
detail pages, including markup that is not well-formed XML.
"""

from __future__ import annotations

import datetime as dt
from html.parser import HTMLParser

from pyspark.sql import functions as F

from comparison import scale_dir
from kurslake.functions import html as H
from kurslake.operators import instruments as I
from kurslake.operators import pages as PG
from kurslake.schemas import DETAIL_PAGES, EXCHANGES, LISTING_PAGES
from kurslake.sources.tables import read_table

LISTING = """<html><body>
<table class="menu"><tr><td>OUTSIDE</td><td>x</td></tr></table>
<div class="panel panel-primary"><div>Companies<br></div><table>
  <tr><th>ISIN</th><th>Name</th></tr>
  <tr><td><a href="/q?ISIN=XX0000000001&amp;p=1"> XX0000000001 </a></td><td>Alpha</td></tr>
  <tr><td colspan="2">One cell only</td></tr>
  <tr><td>&nbsp;XX0000000002
  </td><td><a name="b">Beta</a><img src="x.png"></td></tr>
  <tr><td>XX0000000001</td><td>Alpha again</td></tr>
</table></div>
<div class="panel-primary"><table>
  <tr><th>K&uuml;rzel:</th><td>AAA</td><td><a href="/q?ISIN=XX0000000001&amp;p=2">more</a></td></tr>
</table></div>
</body></html>"""

DETAIL_OK = """<div class="panel panel-primary"><table>
<tr><th>Name</th><td>Alpha</td></tr>
<tr><th>K&uuml;rzel:</th><td> AAA
 </td><td>second</td></tr>
<tr><th>Kürzel (alt)</th><td>OLD</td></tr>
</table></div><p>note<br><img src="logo.png">"""

DETAIL_EMPTY = """<table><tr><th>Kürzel</th><td>  </td></tr></table>"""
DETAIL_NONE = """<table><tr><th>Name</th><td>Beta</td></tr></table>"""

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def test_panel_rows_follow_the_first_panel_only():
    rows = H.panel_rows(LISTING)
    kept = [r for r in rows if r[1] > 1]
    assert [r[2].strip() for r in kept] == ["XX0000000001", "XX0000000002", "XX0000000001"]


def test_label_cells_take_the_first_later_sibling():
    cells = H.label_cells(DETAIL_OK)
    labelled = [c for c in cells if "Kürzel" in c[1]]
    assert labelled[0][3].strip() == "AAA"
    assert labelled[1][3] == "OLD"


def _exchanges(spark):
    return spark.createDataFrame(
        [("XX", "xx", "Example", "https://ex.example.com/list/", "https://ex.example.com/q?ISIN=")],
        EXCHANGES,
    )


def test_listing_rows_and_resolution(spark):
    listing = spark.createDataFrame(
        [
            (1, "XX", "https://ex.example.com/list/?seite=1", T0, 200, LISTING),
            # An older fetch of the same URL that lists a company since removed.
            (0, "XX", "https://ex.example.com/list/?seite=1", T0 - dt.timedelta(days=1), 200,
             LISTING.replace("XX0000000002", "XX0000000009")),
            # A failed later fetch does not replace the good one.
            (2, "XX", "https://ex.example.com/list/?seite=1", T0 + dt.timedelta(days=1), 503, None),
        ],
        LISTING_PAGES,
    )
    rows = PG.listing_rows(PG.successful(listing)).where("page_id = 1").orderBy("row_pos").collect()
    assert [(r.row_pos, r.isin) for r in rows] == [
        (0, "XX0000000001"), (1, "XX0000000002"), (2, "XX0000000001")
    ]
    details = spark.createDataFrame(
        [
            (10, "https://ex.example.com/q?ISIN=XX0000000001", T0, 200, DETAIL_OK),
            (10, "https://ex.example.com/q?ISIN=XX0000000001", T0, 200, DETAIL_OK),
            (11, "https://ex.example.com/q?ISIN=XX0000000002", T0, 200, DETAIL_EMPTY),
        ],
        DETAIL_PAGES,
    )
    inst = {r.isin: r for r in I.resolve_symbols(listing, details, _exchanges(spark)).collect()}
    assert set(inst) == {"XX0000000001", "XX0000000002"}
    assert inst["XX0000000001"].symbol == "AAA.XX" and inst["XX0000000001"].detail_found
    assert inst["XX0000000002"].ticker is None and inst["XX0000000002"].symbol is None
    assert inst["XX0000000002"].detail_found
    dups = I.duplicate_listings(listing, _exchanges(spark)).collect()
    assert [(d.isin, d.n_rows, d.n_pages) for d in dups] == [("XX0000000001", 2, 1)]


def test_first_link_follows_the_detail_path(spark):
    listing = spark.createDataFrame(
        [(1, "XX", "https://ex.example.com/list/?seite=1", T0, 200, LISTING)], LISTING_PAGES
    )
    details = spark.createDataFrame(
        [(10, "https://ex.example.com/q?ISIN=XX0000000001&p=1", T0, 200, DETAIL_OK)], DETAIL_PAGES
    )
    rows = I.follow_first_link(listing, details, _exchanges(spark)).orderBy("row_pos").collect()
    assert rows[0].href == "/q?ISIN=XX0000000001&p=1"
    assert rows[0].target_url == "https://ex.example.com/q?ISIN=XX0000000001&p=1"
    assert rows[0].target_page_id == 10
    assert rows[1].href is None and rows[1].target_page_id is None


class _Brute(HTMLParser):
    """An independent, flat reading: texts of td cells of rows after the
    first panel-primary opens, counted per tr (for well-nested test pages)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.panel_depth = None
        self.done = False
        self.rows = []
        self.cell = None
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag in H.VOID_ELEMENTS:
            return
        self.depth += 1
        classes = (dict(attrs).get("class") or "").split()
        if self.panel_depth is None and not self.done and "panel-primary" in classes:
            self.panel_depth = self.depth
        if self.panel_depth is None:
            return
        if tag == "tr":
            self.row = []
        elif tag == "td" and self.row is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if tag in H.VOID_ELEMENTS:
            return
        if self.panel_depth is not None:
            if tag == "td" and self.cell is not None:
                self.row.append("".join(self.cell))
                self.cell = None
            elif tag == "tr" and self.row is not None:
                self.rows.append(self.row)
                self.row = None
        if self.panel_depth == self.depth:
            self.panel_depth = None
            self.done = True
        self.depth -= 1

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def test_listing_extraction_matches_brute_force_on_table_pages(spark):
    pages = read_table(spark, scale_dir("sf0.01"), "listing_pages")
    got = {}
    for r in PG.listing_rows(PG.successful(pages)).collect():
        got.setdefault(r.page_id, []).append((r.row_pos, r.isin))
    for p in PG.successful(pages).collect():
        brute = _Brute()
        brute.feed(p.html)
        want = [row[0].strip() for row in brute.rows if len(row) > 1]
        assert [isin for _, isin in sorted(got.get(p.page_id, []))] == want


def test_deeply_nested_markup_does_not_exhaust_recursion():
    # Made-up page with thousands of unclosed tags around the panel.
    page = "<div>" * 5000 + LISTING + "</span>" * 10
    kept = [r for r in H.panel_rows(page) if r[1] > 1]
    assert [r[2].strip() for r in kept] == ["XX0000000001", "XX0000000002", "XX0000000001"]
    assert H.label_cells("<b>" * 5000 + DETAIL_OK)[1][3].strip() == "AAA"
