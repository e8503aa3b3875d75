"""Closing-price statistics per symbol.

All statistics are one ``groupBy`` with partial aggregation before the
shuffle, so a symbol with a very long history is pre-aggregated on every
partition and costs one small buffer in the final task. The exact median
(``median``) keeps a value -> count map per group, which is bounded by the
number of distinct closes of a symbol rather than its number of bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = ["symbol", "max", "min", "mean", "median"]
DISPERSION_COLUMNS = ["symbol", "max", "min", "mean", "std"]
PROFILE_COLUMNS = ["company", "max", "median", "last", "average", "std"]


def last_close(close: Column, timestamp: Column) -> Column:
    """Close of the latest bar that has one; the greater close on a tied time.

    An empty final bar does not make the result null.
    """
    return F.max_by(close, F.when(close.isNotNull(), F.struct(timestamp, close)))


def close_summary(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Maximum, minimum, mean and exact median of the non-null closes per key.

    The median of an even count is the mean of the two middle values. A key
    whose closes are all null gets a row of nulls.
    """
    c = F.col("close")
    return bars.groupBy(key).agg(
        F.max(c).alias("max"),
        F.min(c).alias("min"),
        F.avg(c).alias("mean"),
        F.median(c).alias("median"),
    )


def close_dispersion(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Maximum, minimum, mean and sample standard deviation of the closes.

    The deviation uses divisor n - 1 and is null below two closes.
    """
    c = F.col("close")
    return bars.groupBy(key).agg(
        F.max(c).alias("max"),
        F.min(c).alias("min"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
    )


def close_summary_approx(bars: DataFrame, key: str = "symbol", accuracy: int = 10000) -> DataFrame:
    """Exact max, min and mean with an approximate median of bounded rank error.

    ``percentile_approx`` keeps a fixed-size sketch per group, so memory does
    not grow with the history; its rank error is at most n / ``accuracy``.
    """
    c = F.col("close")
    return bars.groupBy(key).agg(
        F.max(c).alias("max"),
        F.min(c).alias("min"),
        F.avg(c).alias("mean"),
        F.percentile_approx(c, 0.5, accuracy).alias("median_approx"),
    )


def company_profile(
    bars: DataFrame,
    key: str = "symbol",
    names: list[str] | None = None,
) -> DataFrame:
    """Profile row per key: company, max, median, last, average, std of close.

    ``names`` overrides the six output column names, in that order.
    """
    c = F.col("close")
    profile = bars.groupBy(F.col(key).alias("company")).agg(
        F.max(c).alias("max"),
        F.median(c).alias("median"),
        last_close(c, F.col("timestamp")).alias("last"),
        F.avg(c).alias("average"),
        F.stddev_samp(c).alias("std"),
    )
    if names is not None:
        if len(names) != len(PROFILE_COLUMNS):
            raise ValueError(f"expected {len(PROFILE_COLUMNS)} column names, got {len(names)}")
        profile = profile.toDF(*names)
    return profile
