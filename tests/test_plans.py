"""Plan shape: filters reach the scan, statistics need no sort, and Python
workers appear only where HTML is tokenised."""

from __future__ import annotations

import contextlib
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from comparison import scale_dir
from kurslake.functions.sequence import numbered
from kurslake.jobs import charts, listings, stored

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_close_summary_pushes_path_filters_and_does_not_sort(spark):
    plan = plan_of(stored.close_summary(spark, scale_dir("sf0.01")))
    assert "StringStartsWith(path,/data/stocks/)" in plan
    assert "ReadSchema: struct<path:string,content:string>" in plan
    assert "Sort " not in plan and "SortAggregate" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_chart_jobs_stay_in_the_jvm(spark):
    for job in (charts.chart_to_prices, charts.chart_outcomes, charts.latest_chart_per_symbol):
        plan = plan_of(job(spark, scale_dir("sf0.01")))
        assert not any(node in plan for node in PYTHON_NODES)


def test_page_jobs_use_python_only_for_tokenising(spark):
    plan = plan_of(listings.resolve_symbols(spark, scale_dir("sf0.01")))
    assert "MapInPandas" in plan
    assert not any(node in plan for node in PYTHON_NODES if node != "MapInPandas")


@settings(max_examples=8, deadline=None)
@given(
    keys=st.lists(st.sampled_from(["A", "B", "HOT", None]), min_size=1, max_size=60),
    parts=st.integers(min_value=1, max_value=9),
)
def test_numbering_ignores_partitioning(spark, keys, parts):
    rows = [(k, i, (i * 7) % 5) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k string, id bigint, t bigint").repartition(parts)
    got = numbered(df, ["k"], [F.col("t").asc(), F.col("id").asc()], "n", num_partitions=parts)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
