"""Column expressions over chart-service replies.

A reply body is decoded once with ``from_json`` and a declared schema that
names only the fields the jobs read, so the JSON reader skips everything else
(meta data, splits, earnings). Under ANSI mode ``result[0]`` raises on an
empty array, so elements are taken with ``get``, which yields null instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurslake.schemas import CHART_DOCUMENT

MEASURES = ["high", "low", "open", "close", "volume"]


def decode(body: Column) -> Column:
    """The chart document as a struct; null fields when the body is not JSON.

    The JSON reader stops behind the first value. Decoding the body as a field of
    an enclosing object makes it see, and refuse, text behind the document.
    """
    enclosed = F.concat(F.lit('{"reply":'), body, F.lit("}"))
    schema = T.StructType([T.StructField("reply", CHART_DOCUMENT)])
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(enclosed, schema, strict).getField("reply")


def fetched(status: Column, body: Column) -> Column:
    """A reply arrived: status 200-299 and a body."""
    return status.isNotNull() & status.between(200, 299) & body.isNotNull()


def with_chart_fields(responses: DataFrame) -> DataFrame:
    """Add the decoded arrays of the first result and first quote.

    Adds ``fetched``, ``usable``, ``n_bars``, ``ts`` (timestamps), the five
    measure arrays and ``dividends`` (map of key -> struct<amount>). A reply is
    usable when it was fetched, decodes, has a non-empty ``chart.result`` and
    its first result has ``timestamp`` and ``indicators.quote[0]`` with all
    five measure arrays, all six of equal length.
    """
    doc = decode(F.col("body"))
    # Decode once into a column; everything below reads that column, so the
    # body is parsed a single time per reply.
    staged = responses.withColumn("_r0", F.get(doc.getField("chart").getField("result"), 0))
    r0 = F.col("_r0")
    q0 = F.get(r0.getField("indicators").getField("quote"), 0)
    ts = r0.getField("timestamp")
    arrays = {m: q0.getField(m) for m in MEASURES}
    got = fetched(F.col("status"), F.col("body"))
    ok = got & r0.isNotNull() & ts.isNotNull() & q0.isNotNull()
    for a in arrays.values():
        ok = ok & a.isNotNull()
    for a in arrays.values():
        ok = ok & (F.size(a) == F.size(ts))
    usable = F.coalesce(ok, F.lit(False))
    return staged.select(
        *responses.columns,
        got.alias("fetched"),
        usable.alias("usable"),
        F.when(usable, F.size(ts).cast("bigint")).alias("n_bars"),
        F.when(usable, ts).alias("ts"),
        *[F.when(usable, arrays[m]).alias(m) for m in MEASURES],
        F.when(usable, r0.getField("events").getField("dividends")).alias("dividends"),
    )


def outcome(fetched_col: Column, usable_col: Column) -> Column:
    """'fetch_failed' without a fetched body, else 'ok' or 'malformed'."""
    return (
        F.when(~fetched_col, F.lit("fetch_failed"))
        .when(usable_col, F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def explode_bars(chosen: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array position: ``keep`` columns, pos and the six values.

    Volumes may be spelled with a fraction (``291.0``); one that is no whole number is null.
    """
    zipped = F.arrays_zip(
        F.col("ts").alias("timestamp"), *[F.col(m).alias(m) for m in MEASURES]
    )
    return chosen.select(*keep, F.posexplode(zipped).alias("pos", "bar")).select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("bar.timestamp").alias("timestamp"),
        *[F.col(f"bar.{m}").alias(m) for m in MEASURES[:-1]],
        F.when(F.col("bar.volume") % 1 == 0, F.col("bar.volume").try_cast("bigint")).alias("volume"),
    )


def explode_dividends(chosen: DataFrame, keep: list[str]) -> DataFrame:
    """One row per dividend map entry: ``keep``, dividend_key, timestamp, amount.

    The time is the map key read as an integer (null if it is not one).
    """
    return chosen.select(*keep, F.explode("dividends").alias("dividend_key", "entry")).select(
        *keep,
        "dividend_key",
        F.when(F.col("dividend_key").rlike(r"^[+-]?[0-9]+$"), F.col("dividend_key").try_cast("bigint")).alias(
            "timestamp"
        ),
        F.col("entry.amount").alias("amount"),
    )
