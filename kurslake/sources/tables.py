"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from kurslake import schemas

# Tables whose rows are whole documents (file contents, reply bodies, HTML):
# a few bytes of key and up to megabytes of text, parsed row by row.
DOCUMENT_TABLES = frozenset(
    {"stock_files", "chart_responses", "listing_pages", "detail_pages", "documents"}
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks when the scan gives fewer.

    A Parquet file is split by row group, so a table of few, large document
    rows may arrive as one partition and be parsed by one task. Tables that
    already span enough splits are left alone, so no shuffle is added at
    scale.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table (``<tables_dir>/<name>.parquet``).

    Project tables are read with their declared schema so that a changed
    writer cannot silently change types; other tables keep the file schema.
    Document tables are spread over the cluster before any parsing.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    return spread(df) if name in DOCUMENT_TABLES else df


def read_saved(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Rows that earlier runs saved in ``folder`` as Parquet; none if it doesn't exist yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
