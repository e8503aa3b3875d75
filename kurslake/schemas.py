"""Declared schemas of the input tables and of the chart document.

Every read uses one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

EXCHANGES = T.StructType(
    [
        T.StructField("prefix", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("listing_url", T.StringType()),
        T.StructField("detail_url", T.StringType()),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

DETAIL_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

CHART_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

STOCK_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

SCRAPED_ROWS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

FETCH_QUEUE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("queued_at", T.TimestampType()),
    ]
)

RECORDED_REPLIES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

TABLES = {
    "fetch_queue": FETCH_QUEUE,
    "recorded_replies": RECORDED_REPLIES,
    "exchanges": EXCHANGES,
    "listing_pages": LISTING_PAGES,
    "detail_pages": DETAIL_PAGES,
    "chart_responses": CHART_RESPONSES,
    "stock_files": STOCK_FILES,
    "scraped_rows": SCRAPED_ROWS,
    "documents": DOCUMENTS,
}

# Typed bars and dividends as the jobs produce them.
PRICE_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

DIVIDENDS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

# The part of a chart-service reply that the jobs read. Fields not named here
# (meta, splits, earnings, the dividend date) are skipped by the JSON reader.
_QUOTE = T.StructType(
    [
        T.StructField("high", T.ArrayType(T.DoubleType())),
        T.StructField("low", T.ArrayType(T.DoubleType())),
        T.StructField("open", T.ArrayType(T.DoubleType())),
        T.StructField("close", T.ArrayType(T.DoubleType())),
        T.StructField("volume", T.ArrayType(T.DoubleType())),
    ]
)

_RESULT = T.StructType(
    [
        T.StructField("timestamp", T.ArrayType(T.LongType())),
        T.StructField(
            "indicators",
            T.StructType([T.StructField("quote", T.ArrayType(_QUOTE))]),
        ),
        T.StructField(
            "events",
            T.StructType(
                [
                    T.StructField(
                        "dividends",
                        T.MapType(
                            T.StringType(),
                            T.StructType([T.StructField("amount", T.DoubleType())]),
                        ),
                    )
                ]
            ),
        ),
    ]
)

CHART_DOCUMENT = T.StructType(
    [
        T.StructField(
            "chart",
            T.StructType([T.StructField("result", T.ArrayType(_RESULT))]),
        )
    ]
)
