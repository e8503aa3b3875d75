"""A price store that keeps what every run wrote, so that a run can't be half done.

Layout under a root folder, all Parquet::

    <root>/bars/run=ID/      bars of the symbols that the run replaced
    <root>/symbols/run=ID/   every stored symbol after the run: which run holds its bars, and what it changed
    <root>/runs/             one row per finished run

A run writes its bars, then its symbols, and last its row in ``runs``, a single small file.
Readers follow the last finished run only, so they never see what a stopped run left
behind, and the next attempt writes to folders of its own. Nothing is ever overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kurslake.sources.tables import read_saved

BARS = "symbol string, timestamp bigint, high double, low double, open double, close double, volume bigint"
CHANGES = ["n_before", "n_after", "n_added", "n_removed", "n_changed"]
SYMBOLS = "symbol string, holder string, run_date date, " + ", ".join(f"{name} bigint" for name in CHANGES)
RUNS = "number int, run_date date, run string"


def finished_runs(spark: SparkSession, root: str) -> list[Row]:
    """The store's runs in their order; the first one filled it and has no date."""
    return sorted(read_saved(spark, f"{root}/runs", RUNS).collect(), key=lambda run: run.number)


def _symbols(spark: SparkSession, root: str, run: str) -> DataFrame:
    return read_saved(spark, f"{root}/symbols/run={run}", SYMBOLS)


def bar_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per symbol, how many bars there are and how many came, went or have another close.

    Bars are told apart by their time; of several with one time, the greatest close counts.
    """
    close = F.col("close")
    both = before.select("symbol", "timestamp", close.alias("old"), F.lit(1).alias("was"), F.lit(None).cast("double").alias("new"), F.lit(0).alias("is"))
    both = both.unionAll(after.select("symbol", "timestamp", F.lit(None).cast("double"), F.lit(0), close, F.lit(1)))
    bars = both.where("timestamp is not null").groupBy("symbol", "timestamp").agg(*[F.max(name).alias(name) for name in ("old", "was", "new", "is")])
    was, now = F.col("was") == 1, F.col("is") == 1
    counted = [was, now, now & ~was, was & ~now, was & now & ~F.col("old").eqNullSafe(F.col("new"))]
    return bars.groupBy("symbol").agg(*[F.count_if(rule).alias(name) for name, rule in zip(CHANGES, counted)])


def read_bars(spark: SparkSession, root: str, only: DataFrame | None = None, runs: list[Row] | None = None) -> DataFrame:
    """The store's bars after its last finished run, of all symbols or of those in ``only``.

    ``runs`` saves looking up the finished runs again.
    """
    runs = finished_runs(spark, root) if runs is None else runs
    if not runs:
        return spark.createDataFrame([], BARS)
    symbols = _symbols(spark, root, runs[-1].run).select("symbol", F.col("holder").alias("run"))
    if only is not None:
        symbols = symbols.join(only, "symbol", "left_semi")
    holders = sorted(row.run for row in symbols.select("run").distinct().collect())  # one row per run at most
    if not holders:
        return spark.createDataFrame([], BARS)
    folders = [f"{root}/bars/run={run}" for run in holders]
    bars = spark.read.schema(BARS + ", run string").option("basePath", f"{root}/bars").parquet(*folders)
    return bars.join(symbols, ["symbol", "run"], "left_semi").drop("run")


def add_run(
    spark: SparkSession, root: str, runs: list[Row], bars: DataFrame, replaced: DataFrame, run_date: dt.date | None = None
) -> list[Row]:
    """Replace all bars of the symbols in ``replaced`` (one row each) by those in ``bars``; other symbols keep theirs.

    ``runs`` are the finished runs, which are returned with the new one.
    """
    run = Row(number=len(runs), run_date=run_date, run=uuid.uuid4().hex)
    bars.select("symbol", "timestamp", "high", "low", "open", "close", "volume").write.parquet(f"{root}/bars/run={run.run}")
    replaced = replaced.select("symbol")
    if runs:
        changes = bar_changes(read_bars(spark, root, replaced, runs), read_saved(spark, f"{root}/bars/run={run.run}", BARS))
        own = replaced.join(changes, "symbol", "left").select("symbol", *[F.coalesce(name, F.lit(0)).alias(name) for name in CHANGES])
    else:
        own = replaced.select("symbol", *[F.lit(None).cast("bigint").alias(name) for name in CHANGES])
    own = own.select("symbol", F.lit(run.run).alias("holder"), F.lit(run_date).cast("date").alias("run_date"), *CHANGES)
    if runs:
        own = own.unionByName(_symbols(spark, root, runs[-1].run).join(replaced, "symbol", "left_anti"))
    own.write.parquet(f"{root}/symbols/run={run.run}")
    mark = spark.range(0, 1, 1, 1).select(F.lit(run.number).alias("number"), F.lit(run_date).cast("date").alias("run_date"), F.lit(run.run).alias("run"))
    mark.write.mode("append").parquet(f"{root}/runs")
    return [*runs, run]


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """What every finished run changed: ``run_date``, ``symbol`` and the numbers of bars."""
    dated = [run.run for run in finished_runs(spark, root) if run.run_date is not None]
    if not dated:
        return spark.createDataFrame([], SYMBOLS).select("run_date", "symbol", *CHANGES)
    folders = [f"{root}/symbols/run={run}" for run in dated]
    symbols = spark.read.schema(SYMBOLS + ", run string").option("basePath", f"{root}/symbols").parquet(*folders)
    return symbols.where("holder = run").select("run_date", "symbol", *CHANGES)
