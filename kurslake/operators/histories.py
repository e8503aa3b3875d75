"""Checks and yearly figures over stored histories: gaps, drift against charts, dividend yield.

A bar or dividend belongs to the UTC day of its timestamp. Rows without a timestamp, or
dated outside the years 1 to 9999, are ignored. Symbols match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799  # years 1 to 9999


def dated(rows: DataFrame) -> DataFrame:
    """Rows with a usable timestamp and their ``date``."""
    days = F.floor(F.col("timestamp") / 86400).cast("int")
    return rows.where(F.col("timestamp").between(FIRST_SECOND, LAST_SECOND)).withColumn("date", F.date_from_unix_date(days))


def close_history_gaps(bars: DataFrame) -> DataFrame:
    """Weekdays between a symbol's first and last bar on which it has none.

    ``traded`` tells whether another symbol of the same market (the text behind the last
    dot) has a bar on that day, so days worth a refetch differ from public holidays.
    """
    days = dated(bars).select("symbol", "date").distinct()
    before = F.lag("date").over(Window.partitionBy("symbol").orderBy("date"))
    holes = days.withColumn("before", before).where(F.datediff("date", "before") > 1)
    missing = holes.select("symbol", F.explode(F.sequence(F.date_add("before", 1), F.date_sub("date", 1))).alias("date"))
    missing = missing.where(F.weekday("date") < 5)
    market = F.regexp_extract("symbol", r"(?s)\.([^.]*)$", 1).alias("market")
    open_days = days.select(market, "date").distinct().withColumn("open", F.lit(True))
    found = missing.select("symbol", "date", market).join(open_days, ["market", "date"], "left")
    return found.select("symbol", "date", F.coalesce("open", F.lit(False)).alias("traded"))


def _daily_close(bars: DataFrame, name: str) -> DataFrame:
    """Per symbol and day, the close of the last bar; of several at that time, the greatest."""
    latest = F.max(F.struct("timestamp", "close")).getField("close")
    return dated(bars).groupBy("symbol", "date").agg(latest.alias(name))


def stored_vs_chart_drift(stored: DataFrame, charted: DataFrame) -> DataFrame:
    """Days on which a symbol's stored close differs from the close of its latest chart."""
    both = _daily_close(stored, "stored_close").join(_daily_close(charted, "chart_close"), ["symbol", "date"])
    differs = ~F.col("stored_close").eqNullSafe(F.col("chart_close"))
    return both.where(differs).withColumn("diff", F.col("chart_close") - F.col("stored_close"))


def dividend_yield(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Per symbol and year: dividends paid, mean close, and the first over the second."""
    keys = ["symbol", F.year("date").alias("year")]
    closes = dated(bars).groupBy(*keys).agg(F.avg("close").alias("mean_close"))
    paid = dated(dividends).groupBy(*keys).agg(F.sum("amount").alias("dividends"))
    both = closes.join(paid, ["symbol", "year"], "full")
    share = F.when(F.col("mean_close") != 0, F.coalesce("dividends", F.lit(0.0)) / F.col("mean_close"))
    return both.select("symbol", "year", F.coalesce("dividends", F.lit(0.0)).alias("dividends"), "mean_close", share.alias("dividend_yield"))
