"""Chart-service replies: flattening, classification and choice per symbol.

Replies can be redelivered (same ``response_id``, identical row), arrive late
or fail. Every operator here decodes each body once, drops the raw body right
after decoding and only then shuffles, so shuffles carry typed arrays or a few
scalars instead of JSON text.

The reply that counts for a symbol is its usable reply with the greatest
``requested_at``, then ``response_id`` -- never the latest to arrive. It is
chosen with ``max_by`` in a ``groupBy(symbol)``: partial aggregation keeps one
candidate per symbol and partition before the shuffle, so a symbol polled far
more often than others costs no more than one row per partition, and copies of
a redelivered reply collapse on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurslake.functions import charts as C

_KEY = ["response_id", "symbol", "requested_at"]


def decoded(responses: DataFrame) -> DataFrame:
    """Replies with decoded fields and without the raw body."""
    parsed = C.with_chart_fields(responses)
    return parsed.select(
        *_KEY, "status", "fetched", "usable", "n_bars", "ts", *C.MEASURES, "dividends"
    )


def response_summary(responses: DataFrame) -> DataFrame:
    """One small row per distinct reply: key, outcome, n_bars, n_dividends, last_timestamp."""
    parsed = decoded(responses)
    return parsed.select(
        *_KEY,
        "fetched",
        "usable",
        C.outcome(F.col("fetched"), F.col("usable")).alias("outcome"),
        "n_bars",
        F.when(F.col("usable"), F.when(F.col("dividends").isNull(), 0).otherwise(F.size("dividends")).cast("bigint")).alias(
            "n_dividends"
        ),
        F.when(F.col("usable"), F.array_max("ts")).alias("last_timestamp"),
    ).dropDuplicates(["response_id"])


def chart_outcomes(responses: DataFrame) -> DataFrame:
    """Each distinct reply classified as fetch_failed, malformed or ok."""
    return response_summary(responses).select(*_KEY, "outcome", "n_bars")


def usable_replies(responses: DataFrame) -> DataFrame:
    """Decoded usable replies, one row per distinct ``response_id``.

    Copies collapse first and the usability filter comes after, so the
    filter cannot be pushed beneath the decoding projection (where it would
    inline ``from_json`` once per condition).
    """
    return decoded(responses).dropDuplicates(["response_id"]).where("usable")


def chart_to_prices(responses: DataFrame) -> DataFrame:
    """One bar per array position of every usable reply."""
    return C.explode_bars(usable_replies(responses), ["response_id", "symbol"])


def chart_to_dividends(responses: DataFrame) -> DataFrame:
    """One row per dividend entry of every usable reply."""
    return C.explode_dividends(usable_replies(responses), ["response_id", "symbol"])


def latest_usable(responses: DataFrame, daily: bool = False) -> DataFrame:
    """Per symbol, the usable reply that counts, with its arrays.

    Columns: symbol, response_id, requested_at, n_bars, ts, the five measure
    arrays and dividends. With ``daily``, one reply is chosen for every UTC day
    of ``requested_at``, named ``run_date``.
    """
    keys = ["symbol", F.to_date("requested_at").alias("run_date")] if daily else ["symbol"]
    parsed = decoded(responses)
    payload = F.struct(
        "response_id", "requested_at", "n_bars", "ts", *C.MEASURES, "dividends"
    )
    # Unusable replies get a null ordering, which max_by skips; filtering
    # after the aggregation keeps the body decoded once per reply.
    order = F.when(F.col("usable"), F.struct("requested_at", "response_id"))
    chosen = parsed.groupBy(*keys).agg(F.max_by(payload, order).alias("c"))
    return chosen.where(F.col("c").isNotNull()).select(*chosen.columns[:-1], "c.*")


def latest_bars(responses: DataFrame) -> DataFrame:
    """Bars of each symbol's chosen reply: symbol, requested_at, pos, timestamp, five values."""
    return C.explode_bars(latest_usable(responses), ["symbol", "response_id", "requested_at"])


def latest_dividends(responses: DataFrame) -> DataFrame:
    """Dividends of each symbol's chosen reply."""
    return C.explode_dividends(latest_usable(responses), ["symbol", "response_id", "requested_at"])


def latest_chart_per_symbol(responses: DataFrame) -> DataFrame:
    """Per requested symbol: request counts and the reply that counts."""
    s = response_summary(responses)
    key = F.when(F.col("usable"), F.struct("requested_at", "response_id"))
    chosen = F.max_by(F.struct("response_id", "requested_at", "n_bars", "last_timestamp"), key)
    agg = s.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("usable"), F.lit(1))).alias("n_usable"),
        chosen.alias("c"),
    )
    return agg.select(
        "symbol",
        "n_requests",
        "n_usable",
        F.col("c.response_id").alias("chosen_response_id"),
        F.col("c.requested_at").alias("chosen_requested_at"),
        F.col("c.n_bars").alias("n_bars"),
        F.col("c.last_timestamp").alias("last_timestamp"),
    )


def latest_outcome_per_symbol(responses: DataFrame) -> DataFrame:
    """Per symbol: whether any reply is usable, the chosen usable reply's
    n_bars and n_dividends, and the outcome of the latest reply overall."""
    s = response_summary(responses)
    usable_key = F.when(F.col("usable"), F.struct("requested_at", "response_id"))
    return s.groupBy("symbol").agg(
        F.max(F.col("usable")).alias("any_usable"),
        F.max_by(F.struct("n_bars", "n_dividends"), usable_key).alias("best"),
        F.max_by(F.col("outcome"), F.struct("requested_at", "response_id")).alias("latest_outcome"),
    ).select(
        "symbol",
        "any_usable",
        F.col("best.n_bars").alias("n_bars"),
        F.col("best.n_dividends").alias("n_dividends"),
        "latest_outcome",
    )
