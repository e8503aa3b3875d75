"""Word counting over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Runs of Unicode white space: ASCII controls tab to carriage return, NEL and
# every space, line and paragraph separator (no-break space included).
WHITE_SPACE_RUN = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"


def word_count(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each white-space separated token, case-sensitively.

    Tokens are exploded per row and counted with a partial aggregation, so a
    very frequent word is summed on every partition before the shuffle.
    """
    tokens = texts.where(F.col(text_col).isNotNull()).select(
        F.explode(F.split(F.col(text_col), WHITE_SPACE_RUN)).alias("word")
    )
    return tokens.where(F.col("word") != F.lit("")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
