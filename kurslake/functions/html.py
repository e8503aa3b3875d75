"""Turning fetched HTML pages into flat element rows.

Spark's ``xpath`` functions need well-formed XML and fail on ordinary HTML
(unclosed ``<br>``/``<img>``, omitted end tags). Pages are therefore tokenised
with the standard library's ``html.parser`` inside ``mapInPandas`` -- one
Arrow batch of pages at a time, spread over the cluster by the pages'
partitioning -- and emitted as flat rows. Choosing which rows matter
(filtering, "first" and "latest" rules, trimming) stays in Spark expressions.

Three row shapes are produced:

* ``panel_rows``  -- each ``tr`` inside the first element whose class list has
  the given class: ``seq`` (document order), ``n_td`` (``td`` descendants) and
  ``first_td`` (text of its first ``td`` descendant);
* ``label_cells`` -- each ``th`` with its text and the first later sibling ``td``
  (its document position and text);
* ``anchors``     -- each ``a`` with an ``href``: document position and value.

Text is entity-decoded and untrimmed.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Table-cell and row elements whose end tag may be omitted.
_CELLS = ("td", "th")


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent", "seq")

    def __init__(self, tag, attrs, parent, seq):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.seq = seq


class _TreeBuilder(HTMLParser):
    """Builds a lenient element tree: void elements, implied end tags of
    cells and rows, and stray end tags are handled as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None, -1)
        self.stack = [self.root]
        self.count = 0

    def _open(self, tag):
        for node in reversed(self.stack):
            if node.tag == tag:
                return True
        return False

    def _close_until(self, tag, stop_at=()):
        """Pop to and including the nearest open ``tag`` unless a ``stop_at``
        element is nearer."""
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return
            if t in stop_at:
                return

    def handle_starttag(self, tag, attrs):
        if tag in _CELLS:
            for cell in _CELLS:
                self._close_until(cell, stop_at=("tr", "table"))
        elif tag == "tr":
            self._close_until("tr", stop_at=("table",))
        elif tag == "p":
            self._close_until("p", stop_at=("div", "table", "td", "th"))
        parent = self.stack[-1]
        node = _Node(tag, dict(attrs), parent, self.count)
        self.count += 1
        parent.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.stack[-1]
        node = _Node(tag, dict(attrs), parent, self.count)
        self.count += 1
        parent.children.append(node)

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS or not self._open(tag):
            return
        self._close_until(tag)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _walk(node: _Node):
    """Elements below ``node`` in document order.

    Iterative, so deeply nested markup (thousands of unclosed tags) cannot
    exhaust the interpreter's recursion limit.
    """
    stack = [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            continue
        if isinstance(child, _Node):
            yield child
            stack.append(iter(child.children))


def text_of(node: _Node) -> str:
    """Concatenated text below ``node``, in document order."""
    parts = []
    stack = [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, str):
            parts.append(child)
        else:
            stack.append(iter(child.children))
    return "".join(parts)


def _has_class(node: _Node, name: str) -> bool:
    classes = node.attrs.get("class") or ""
    return name in classes.split()


def panel_rows(html: str, panel_class: str = "panel-primary") -> list[tuple[int, int, str | None]]:
    root = parse(html)
    panel = next((n for n in _walk(root) if _has_class(n, panel_class)), None)
    if panel is None:
        return []
    rows = []
    for n in _walk(panel):
        if n.tag == "tr":
            tds = [d for d in _walk(n) if d.tag == "td"]
            rows.append((n.seq, len(tds), text_of(tds[0]) if tds else None))
    return rows


def label_cells(html: str) -> list[tuple[int, str, int | None, str | None]]:
    root = parse(html)
    out = []
    for n in _walk(root):
        if n.tag != "th":
            continue
        siblings = [c for c in n.parent.children if isinstance(c, _Node)]
        later = siblings[siblings.index(n) + 1 :]
        td = next((c for c in later if c.tag == "td"), None)
        out.append((n.seq, text_of(n), td.seq if td else None, text_of(td) if td else None))
    return out


def anchors(html: str) -> list[tuple[int, str]]:
    root = parse(html)
    return [
        (n.seq, n.attrs["href"])
        for n in _walk(root)
        if n.tag == "a" and n.attrs.get("href") is not None
    ]


_SHAPES = {
    "panel_rows": (
        panel_rows,
        [("seq", T.IntegerType()), ("n_td", T.IntegerType()), ("first_td", T.StringType())],
    ),
    "label_cells": (
        label_cells,
        [
            ("th_seq", T.IntegerType()),
            ("th_text", T.StringType()),
            ("td_seq", T.IntegerType()),
            ("td_text", T.StringType()),
        ],
    ),
    "anchors": (anchors, [("seq", T.IntegerType()), ("href", T.StringType())]),
}


def page_elements(
    pages: DataFrame,
    shape: str,
    key_cols: list[str],
    html_col: str = "html",
    keep_pages: bool = False,
) -> DataFrame:
    """Tokenise every page's HTML into rows of the given shape.

    Returns ``key_cols`` plus the shape's columns, one row per element. Pages
    with a null body give no rows. With ``keep_pages`` every page also gets
    one row whose element columns are null, so pages without any element
    still appear.
    """
    extract, fields = _SHAPES[shape]
    key_fields = [pages.schema[c] for c in key_cols]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField(name, dtype) for name, dtype in fields]
    )
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rec in batch.itertuples(index=False):
                html = getattr(rec, html_col)
                if html is None or (isinstance(html, float) and pd.isna(html)):
                    continue
                keys = tuple(getattr(rec, c) for c in key_cols)
                if keep_pages:
                    out.append(keys + (None,) * len(fields))
                for element in extract(html):
                    out.append(keys + tuple(element))
            yield pd.DataFrame(out, columns=names).astype(
                {n: "Int64" for n, dt in zip(names, schema.fields) if isinstance(dt.dataType, (T.IntegerType, T.LongType))}
            ) if out else pd.DataFrame({n: pd.Series(dtype="object") for n in names})

    return pages.select(*key_cols, html_col).mapInPandas(run, schema)
