"""Jobs that examine stored histories; each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurslake.operators import charts, histories, returns, risk
from kurslake.sources.stored_files import dividend_rows, price_bars
from kurslake.sources.tables import read_table


def close_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays missing from each stored history, to see which ones need a refetch."""
    return histories.close_history_gaps(price_bars(read_table(spark, tables_dir, "stock_files")))


def stored_vs_chart_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose stored close differs from the latest usable chart reply."""
    stored = price_bars(read_table(spark, tables_dir, "stock_files"))
    return histories.stored_vs_chart_drift(stored, charts.latest_bars(read_table(spark, tables_dir, "chart_responses")))


def dividend_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividends of each year over its mean close, from stored bars and dividends."""
    files = read_table(spark, tables_dir, "stock_files")
    return histories.dividend_yield(price_bars(files), dividend_rows(files))


def adjusted_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored closes reduced by later dividends, so that returns over time include them."""
    files = read_table(spark, tables_dir, "stock_files")
    return returns.adjusted_closes(price_bars(files), dividend_rows(files))


def exchange_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equally weighted daily index of every registered exchange, from the stored histories."""
    bars = price_bars(read_table(spark, tables_dir, "stock_files"))
    return returns.exchange_index(bars, read_table(spark, tables_dir, "exchanges"))


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which companies of an exchange rise and fall together, to spread a selection over unlike ones."""
    bars = price_bars(read_table(spark, tables_dir, "stock_files"))
    return risk.return_correlations(bars, read_table(spark, tables_dir, "exchanges"))


def forecast_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each price will fluctuate in the coming month, beside how past forecasts did."""
    return risk.forecast_risk(price_bars(read_table(spark, tables_dir, "stock_files")))


def backtest_ranking(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Whether holding the ``k`` companies ranked first would have beaten holding all, month by month."""
    return returns.backtest_ranking(price_bars(read_table(spark, tables_dir, "stock_files")), k)
