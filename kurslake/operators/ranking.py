"""Ranking of company profiles and ordering of bars.

The ranking order is: last close descending, maximum descending, standard
deviation ascending, then company name; nulls sort last for ``last`` and
``max`` and first for ``std``. Nothing is predicted: the order is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurslake.functions.sequence import numbered


def ranking_order(company: str = "company") -> list:
    return [
        F.col("last").desc_nulls_last(),
        F.col("max").desc_nulls_last(),
        F.col("std").asc_nulls_first(),
        F.col(company).asc_nulls_first(),
    ]


def rank_companies(profiles: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Add ``rank`` = 1, 2, ... in ranking order, restarting per group if given.

    Uses the distributed numbering of :func:`numbered`, so neither the whole
    ranking nor one large group is sorted in a single task.
    """
    return numbered(profiles, group_cols or [], ranking_order(), "rank")


def top_companies(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` profiles in ranking order, with their ``rank``.

    Planned as a distributed top-k (each partition keeps its best ``k``),
    so only ``k`` rows per partition reach the final merge.
    """
    top = profiles.orderBy(*ranking_order()).limit(k)
    # At most k rows remain, so a single-partition window is bounded by k.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ranking_order())))


def order_bars(bars: DataFrame) -> DataFrame:
    """Number each symbol's bars 1, 2, ... by timestamp, ties by row_index."""
    return numbered(
        bars.select("symbol", "row_index", "timestamp"),
        ["symbol"],
        [F.col("timestamp").asc_nulls_first(), F.col("row_index").asc_nulls_first()],
        "bar_no",
    )
