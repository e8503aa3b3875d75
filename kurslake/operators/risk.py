"""How much prices fluctuate: which companies move together, and how far each may move next month."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurslake.operators.returns import daily_gains, listed_gains
from kurslake.session import save_once

BLOCK_SYMBOLS = 1024  # symbols compared together with those of another block
TILE_SYMBOLS = 128  # symbols of a block worked on at once
LEAST_SPREAD = 1e-4  # share of the squares that must be left around the mean for sums to be precise
RECENT_MONTHS = 3

PAIRS = "exchange string, symbol_a string, symbol_b string, n_days long, correlation double"


def gain_table(days: list[np.ndarray], gains: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Gains of each symbol on each day of all, and where they are known."""
    calendar = np.unique(np.concatenate(days))
    table = np.zeros((len(days), len(calendar)))
    known = np.zeros(table.shape, dtype=bool)
    for row, (own, values) in enumerate(zip(days, gains)):
        at = np.searchsorted(calendar, own)
        table[row, at], known[row, at] = values, True
    return table, known


def correlations(gains: np.ndarray, others: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Of one symbol with each of ``others``, from the gains' distances to their means on common days."""
    n_days = common.sum(axis=1)
    spreads, equal = [], np.zeros(len(others), dtype=bool)
    for values in (np.broadcast_to(gains, common.shape), others):
        equal |= np.where(common, values, -np.inf).max(axis=1) == np.where(common, values, np.inf).min(axis=1)
        mean = np.where(common, values, 0).sum(axis=1) / n_days
        spreads.append(np.where(common, values - mean[:, None], 0))
    one, two = spreads
    size = np.sqrt((one * one).sum(axis=1)) * np.sqrt((two * two).sum(axis=1))
    size[equal | (size == 0)] = np.nan
    return np.clip((one * two).sum(axis=1) / size, -1, 1)


def tile_correlations(gains: np.ndarray, known: np.ndarray, middle: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of all symbols in ``one`` with all in ``two`` (rows of the table).

    Matrix products sum up all pairs at once. Pairs whose gains hardly differ on their
    common days, for which such sums are too coarse, are worked out one by one.
    """
    (x, in_x), (y, in_y) = ((np.where(known[at], gains[at] - middle[at, None], 0), known[at].astype(float)) for at in (one, two))
    n_days = in_x @ in_y.T
    with np.errstate(all="ignore"):
        sum_x, sum_y = x @ in_y.T, in_x @ y.T
        squares_x, squares_y = (x * x) @ in_y.T, in_x @ (y * y).T
        spread_x, spread_y = squares_x - sum_x * sum_x / n_days, squares_y - sum_y * sum_y / n_days
        found = np.clip((x @ y.T - sum_x * sum_y / n_days) / (np.sqrt(spread_x) * np.sqrt(spread_y)), -1, 1)
        precise = (spread_x > LEAST_SPREAD * squares_x) & (spread_y > LEAST_SPREAD * squares_y) & np.isfinite(found)
        for row, symbol in enumerate(one):
            at = np.flatnonzero(~precise[row] & (n_days[row] > 1))
            if len(at):
                found[row, at] = correlations(gains[symbol], gains[two[at]], known[two[at]] & known[symbol])
    return n_days.astype(np.int64), found


def correlated_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Correlations between the symbols of two blocks, or within one if both are the same."""
    group = pa.Table.from_batches(batches)
    exchange, low, high = (group.column(name)[0].as_py() for name in ("exchange", "low", "high"))
    symbols = np.array(group.column("symbol").to_pylist(), dtype=object)
    block = group.column("block").to_numpy()
    gains, known = gain_table(*([row.values.to_numpy() for row in group.column(name)] for name in ("days", "gains")))
    del group
    middle = np.array([np.median(row[there]) for row, there in zip(gains, known)])
    tiles = [[rows[at : at + TILE_SYMBOLS] for at in range(0, len(rows), TILE_SYMBOLS)] for rows in (np.flatnonzero(block == b) for b in (low, high))]
    for number, one in enumerate(tiles[0]):
        for two in tiles[1][number if low == high else 0 :]:
            n_days, correlation = tile_correlations(gains, known, middle, one, two)
            row, other = np.nonzero((n_days > 1) & ((one[:, None] < two) | (low != high)))
            a, b = symbols[one[row]], symbols[two[other]]
            in_order = (a < b).astype(bool)
            columns = [
                pa.array([exchange] * len(row), pa.string()), pa.array(np.where(in_order, a, b), pa.string()), pa.array(np.where(in_order, b, a), pa.string()),
                pa.array(n_days[row, other]), pa.array(correlation[row, other], from_pandas=True),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PAIRS.split(", ")])


def block_pairs(series: DataFrame) -> DataFrame:
    """Every symbol's row once for each block it is compared with; ``low`` and ``high`` are the two blocks."""
    most = series.groupBy("exchange").count().agg(F.max("count")).first()[0] or 0
    blocks = -(-most // BLOCK_SYMBOLS) or 1
    placed = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def return_correlations(bars: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per exchange and pair of its symbols with two common dates or more: Pearson's correlation of their daily gains.

    The result has a row for every pair, so its size is the square of an exchange's
    symbols. Histories are not joined day by day for that: each travels once as an array to
    every block of symbols it is compared with, and a task compares two blocks. Blocks are
    as large as a task can hold, so that histories travel seldom.
    """
    day = F.struct(F.unix_date("date").alias("day"), "gain")
    series = listed_gains(bars, exchanges).groupBy("exchange", "symbol").agg(F.sort_array(F.collect_list(day)).alias("series"))
    series = save_once(series.select("exchange", "symbol", F.col("series.day").alias("days"), F.col("series.gain").alias("gains")))
    return block_pairs(series).groupBy("exchange", "low", "high").applyInArrow(correlated_pairs, PAIRS)


def forecast_risk(bars: DataFrame) -> DataFrame:
    """Per month and symbol: the sample deviation of its daily gains (``actual``) and what was ``predicted`` before.

    The forecast lies between the deviation of all earlier gains and that of the last months
    with gains. Sums are carried from month to month, so a history is read once, and later
    bars never change a forecast. The month behind the last gain of all has no ``actual`` yet.
    """
    gains = daily_gains(bars)
    monthly = save_once(gains.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.avg("gain").alias("mean"), F.var_pop("gain").alias("spread"), F.stddev_samp("gain").alias("actual")
    ))
    following = monthly.agg(F.add_months(F.max("month"), 1).alias("month"))
    coming = monthly.select("symbol").distinct().join(F.broadcast(following)).select("symbol", "month", F.lit(0).alias("n"))
    rows = monthly.unionByName(coming, allowMissingColumns=True)

    def deviation(months: int) -> F.Column:
        before = Window.partitionBy("symbol").orderBy("month").rowsBetween(months, -1)
        n = F.sum("n").over(before)
        mean = F.sum(F.col("n") * F.col("mean")).over(before) / n
        squares = F.sum(F.col("n") * (F.col("spread") + F.col("mean") * F.col("mean"))).over(before) / n
        return F.sqrt(F.greatest(squares - mean * mean, F.lit(0.0)))

    ever = Window.unboundedPreceding
    earlier = F.sum("n").over(Window.partitionBy("symbol").orderBy("month").rowsBetween(ever, -1))
    rows = rows.withColumns({"earlier": earlier, "predicted": (deviation(ever) + deviation(-RECENT_MONTHS)) / 2})
    return rows.where("earlier > 1 and n <> 1").select("month", "symbol", "actual", "predicted")
