"""The exchange registry as a multi-line JSON array file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurslake.schemas import EXCHANGES


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry written as one JSON array of objects with keys
    prefix, path, name, listing_url and detail_url (declared schema).

    Registered exchanges that list no companies are rows like any other.
    """
    return spark.read.schema(EXCHANGES).option("multiLine", True).json(path)


def write_registry(exchanges: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the registry as a single multi-line JSON array file.

    The registry is a handful of rows that does not grow with the data, so
    it is gathered into one partition and written as one text file.
    """
    rows = exchanges.select(F.to_json(F.struct(*[f.name for f in EXCHANGES.fields])).alias("j"))
    document = rows.coalesce(1).agg(
        F.concat(F.lit("[\n"), F.array_join(F.sort_array(F.collect_list("j")), ",\n"), F.lit("\n]")).alias("value")
    )
    document.write.mode(mode).text(path)
