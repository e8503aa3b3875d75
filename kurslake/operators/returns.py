"""What holding shares would have earned: dividend-adjusted closes, exchange indexes and a test of the ranking.

Bars are first reduced to one row per symbol and day, month or time between dividends, with
partial aggregation on every partition. Only these reduced rows are put in order per symbol,
so however often a symbol is traded, its group is no longer than the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurslake.functions.joins import small_side
from kurslake.operators.histories import dated
from kurslake.operators.ranking import ranking_order
from kurslake.operators.statistics import last_close
from kurslake.session import save_once


# Whole UTC days since 1970, also for times beyond the calendar that dates can hold.
DAY_NUMBER = "timestamp div 86400 - if(timestamp % 86400 < 0, 1, 0)"


def adjusted_closes(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Every bar with its close reduced by the dividends paid after its day.

    A dividend takes the share ``amount / close`` off all earlier closes, where ``close`` is
    the symbol's last one before the dividend's day. It is ignored if there is no such close
    or if it is negative or not below that close.

    Bars meet the few dividend days of their symbol, not each other: each bar looks up the
    next dividend day, and the closes before each dividend and the products of all later
    shares are worked out on rows of (symbol, dividend day).
    """
    day = F.expr(DAY_NUMBER)
    paid = dividends.select("symbol", day.alias("next"), "amount")
    schedule = save_once(paid.groupBy("symbol").agg(F.collect_set("next").alias("days")))
    ahead = bars.select("symbol", "row_index", "timestamp", "close").join(small_side(schedule), "symbol", "left")
    ahead = ahead.withColumn("next", F.array_min(F.filter("days", lambda d: d > day))).drop("days")

    closes = ahead.where("next is not null").groupBy("symbol", "next").agg(last_close(F.col("close"), F.col("timestamp")).alias("close"))
    up_to = Window.partitionBy("symbol").orderBy("next")
    payable = schedule.select("symbol", F.explode("days").alias("next")).join(closes, ["symbol", "next"], "left")
    payable = payable.withColumn("close", F.last("close", ignorenulls=True).over(up_to))
    kept = F.when((F.col("amount") >= 0) & (F.col("amount") < F.col("close")), 1 - F.col("amount") / F.col("close")).otherwise(1.0)
    shares = paid.join(payable, ["symbol", "next"]).groupBy("symbol", "next").agg(F.product(kept).alias("share"))
    later = Window.partitionBy("symbol").orderBy(F.desc("next"))
    shares = save_once(shares.withColumn("share", F.product("share").over(later)))
    adjusted = F.col("close") * F.coalesce("share", F.lit(1.0))
    return ahead.join(small_side(shares), ["symbol", "next"], "left").select(
        "symbol", "row_index", "timestamp", "close", adjusted.alias("adj_close")
    )


def daily_gains(bars: DataFrame) -> DataFrame:
    """Per symbol and date but its first: ``gain``, the last close over that of the date before, minus 1."""
    daily = dated(bars.where("close > 0")).groupBy("symbol", "date").agg(last_close(F.col("close"), F.col("timestamp")).alias("close"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    return daily.withColumn("gain", F.col("close") / before - 1).where("gain is not null")


def listed_gains(bars: DataFrame, exchanges: DataFrame) -> DataFrame:
    """The daily gains of symbols that end with the prefix of a registered exchange, which is added."""
    market = F.regexp_extract("symbol", r"(?s)\.([^.]*)$", 1)
    prefixes = small_side(exchanges.select(F.col("prefix").alias("exchange")))
    listed = bars.where("contains(symbol, '.')").withColumn("exchange", market).join(prefixes, "exchange", "left_semi")
    return daily_gains(listed).withColumn("exchange", market)


def exchange_index(bars: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per exchange and day: mean return of its companies since each one's previous day, and the index made of these means.

    The index starts at 100 before the first return. A company without a bar on a day plays
    no part in it; its next return spans the gap.
    """
    means = listed_gains(bars, exchanges).groupBy("exchange", "date").agg(F.count("*").alias("n_companies"), F.avg("gain").alias("mean_return"))
    so_far = Window.partitionBy("exchange").orderBy("date")
    return means.withColumn("level", 100 * F.product(1 + F.col("mean_return")).over(so_far))


def monthly_states(bars: DataFrame) -> DataFrame:
    """Per symbol and month with a bar: what the ranking knows at its end (``last``, ``max``, ``std``).

    Statistics are carried from month to month, so the history is read once.
    """
    close = F.col("close")
    monthly = dated(bars.where("close > 0")).groupBy(F.col("symbol").alias("company"), F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.avg(close).alias("mean"), F.var_pop(close).alias("spread"), F.max(close).alias("max"),
        last_close(close, F.col("timestamp")).alias("last"),
    )
    so_far = Window.partitionBy("company").orderBy("month")
    # Squares are taken around the first month's mean, where they lose the least precision.
    off = F.col("mean") - F.first("mean").over(so_far)
    monthly = monthly.withColumn("off", off)
    n, total = F.sum("n").over(so_far), F.sum(F.col("n") * F.col("off")).over(so_far)
    squares = F.sum(F.col("n") * (F.col("spread") + F.col("off") * F.col("off"))).over(so_far)
    deviation = F.sqrt(F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1))
    return monthly.select(
        "company", "month", F.when(n > 1, deviation).alias("std"), F.max("max").over(so_far).alias("max"), "last"
    )


def backtest_ranking(bars: DataFrame, k: int = 10) -> DataFrame:
    """Per month: the mean return of the ``k`` companies ranked first at its start, and that of all ranked ones.

    Companies are ranked by their bars before the month only. A company without a bar in the
    month returns 0.
    """
    states = save_once(monthly_states(bars))
    # The calendar bounds the number of months, which are numbered in one task.
    months = states.select("month").distinct().withColumn("number", F.row_number().over(Window.orderBy("month")))
    months = save_once(months)
    n_months = months.count()
    following = Window.partitionBy("company").orderBy("number")
    states = states.join(F.broadcast(months), "month").drop("month").withColumns(
        {"next": F.lead("number").over(following), "next_last": F.lead("last").over(following)}
    )
    # A state holds from the month behind it to the next one with a bar.
    held = states.where(F.col("number") < n_months).withColumn(
        "number", F.explode(F.sequence(F.col("number") + 1, F.coalesce("next", F.lit(n_months))))
    )
    gain = F.when(F.col("number") == F.col("next"), F.col("next_last") / F.col("last") - 1).otherwise(0.0)
    held = held.withColumn("gain", gain)
    market = held.groupBy("number").agg(F.count("*").alias("n_ranked"), F.avg("gain").alias("market_return"))
    place = F.row_number().over(Window.partitionBy("number").orderBy(*ranking_order()))
    first = held.withColumn("place", place).where(F.col("place") <= k).groupBy("number").agg(F.avg("gain").alias("held_return"))
    return months.join(market, "number").join(first, "number").select("month", "n_ranked", "held_return", "market_return")
