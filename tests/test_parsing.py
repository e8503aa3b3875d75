"""Numbers beyond 64 bits set their line aside and leave the others alone."""

from pyspark.sql import functions as F

from kurslake.functions.charts import decode
from kurslake.sources.stored_files import DIVIDEND_LINE

HUGE = "9" * 20


def test_long_numbers_make_only_their_line_bad(spark):
    texts = ["0;1700000000;0.5", f"{HUGE};1700000000;0.5", f"1;{HUGE};0.5", "2;1700086400;0.25"]
    lines = spark.createDataFrame([("p", "A.WX", i, t) for i, t in enumerate(texts)], "path string, symbol string, line_no int, text string")
    rows = DIVIDEND_LINE.classified(lines).orderBy("line_no").collect()
    assert [r.good for r in rows] == [True, False, False, True]
    assert [r.timestamp for r in rows] == [1700000000, None, None, 1700086400]


def test_chart_documents_must_be_strict_json(spark):
    bodies = ['{"chart":{"result":[]}}', "{'chart':{'result':[]}}"]  # the second one is made up: single quotes
    found = spark.createDataFrame(list(enumerate(bodies)), "id int, body string").select("id", decode(F.col("body")).alias("d")).orderBy("id").collect()
    assert found[0].d.chart is not None and (found[1].d is None or found[1].d.chart is None)
