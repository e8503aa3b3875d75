"""Jobs that write: the store after ingest and refresh, reruns, quarantine and destinations."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from comparison import assert_same_rows, rows_of_spark, scale_dir
from kurslake.jobs import stored, workflows
from kurslake.sources import store


def test_ingest_writes_store_and_outcomes_and_rerun_is_stable(spark, scratch_dir):
    d = scale_dir("odd")
    root = os.path.join(scratch_dir, "store")
    outcomes_dir = os.path.join(scratch_dir, "outcomes")
    bars = workflows.ingest_all_exchanges(spark, d, store_root=root, outcomes_dir=outcomes_dir)
    expected = rows_of_spark(bars.select("symbol", "timestamp", "high", "low", "open", "close", "volume"))
    first = rows_of_spark(store.read_prices(spark, root).drop("row_index"))
    assert_same_rows(first, expected)
    dividends_first = rows_of_spark(store.read_dividends(spark, root))
    # A rerun, as after a stop, ends with the same stored tables.
    workflows.ingest_all_exchanges(spark, d, store_root=root, outcomes_dir=outcomes_dir)
    assert_same_rows(rows_of_spark(store.read_prices(spark, root).drop("row_index")), expected)
    assert_same_rows(rows_of_spark(store.read_dividends(spark, root)), dividends_first)
    saved = spark.read.parquet(outcomes_dir)
    assert_same_rows(rows_of_spark(saved.select(*workflows.ingest_outcomes(spark, d).columns)),
                     rows_of_spark(workflows.ingest_outcomes(spark, d)))


def test_refresh_seeds_then_rewrites_only_chart_symbols(spark, scratch_dir):
    d = scale_dir("odd")
    root = os.path.join(scratch_dir, "store")
    merged = workflows.refresh_stored_prices(spark, d, store_root=root)
    want = rows_of_spark(merged.drop("source"))
    assert_same_rows(rows_of_spark(store.read_prices(spark, root).drop("row_index")), want)
    # Running again on its own output changes nothing.
    workflows.refresh_stored_prices(spark, d, store_root=root)
    assert_same_rows(rows_of_spark(store.read_prices(spark, root).drop("row_index")), want)
    divs = workflows.refresh_stored_dividends(spark, d, store_root=root)
    got = rows_of_spark(store.read_dividends(spark, root).drop("row_index"))
    assert_same_rows(got, rows_of_spark(divs.drop("source")))


def test_analysis_written_as_csv_and_parquet(spark, scratch_dir):
    d = scale_dir("sf0.01")
    for fmt in ("csv", "parquet"):
        dest = os.path.join(scratch_dir, fmt)
        result = workflows.analyse_all_exchanges(spark, d, destination=dest, fmt=fmt)
        if fmt == "csv":
            back = spark.read.schema(result.schema).option("header", True).csv(dest)
        else:
            back = spark.read.parquet(dest)
        assert_same_rows(rows_of_spark(back), rows_of_spark(result))


def test_scans_quarantine_bad_lines(spark, scratch_dir):
    d = scale_dir("odd")
    q = os.path.join(scratch_dir, "quarantine")
    good = stored.scan_prices_csv(spark, d, quarantine_dir=q)
    bad = spark.read.parquet(q)
    assert set(bad.columns) == {"path", "line_no", "text"}
    files = spark.read.parquet(os.path.join(d, "stock_files.parquet")).where(
        F.col("path").rlike(r"^/data/stocks/[^/]+\.csv$") & ~F.col("path").endswith(".div.csv")
    )
    lines = files.select(F.explode(F.split("content", "\n")).alias("l")).where(F.col("l") != "")
    # Every data line is either a bar or quarantined (headers excluded).
    assert good.count() + bad.count() == lines.count() - files.count() + files.where(
        F.col("content").startswith("\n")
    ).count()
