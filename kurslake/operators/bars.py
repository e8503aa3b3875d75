"""Combining bar tables from different sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAR_COLUMNS = ["symbol", "timestamp", "high", "low", "open", "close", "volume"]


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by position, keeping duplicates; names come from the first input.

    The plan is one flat ``Union`` whatever the number of inputs.
    """
    if not frames:
        raise ValueError("union_all needs at least one input")
    return reduce(DataFrame.union, frames)


def union_price_sources(stored_bars: DataFrame, exports: DataFrame) -> DataFrame:
    """Stored bars and daily exports in one table, aligned by column name.

    Stored bars get the UTC calendar date of their timestamp and a null
    adjusted close; exports get a null timestamp. ``source`` tells them apart.
    """
    stored = stored_bars.select(
        "symbol",
        F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")).alias("date"),
        "timestamp",
        "open",
        "high",
        "low",
        "close",
        F.lit(None).cast("double").alias("adj_close"),
        "volume",
        F.lit("stored").alias("source"),
    )
    exported = exports.select(
        "symbol",
        "date",
        F.lit(None).cast("bigint").alias("timestamp"),
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        "volume",
        F.lit("export").alias("source"),
    )
    return stored.unionByName(exported)
