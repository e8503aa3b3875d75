"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents its predecessor kept and returns documents with the same
columns; the last one returns the packed pieces. Between stages the documents are written
as Parquet to the shared checkpoint folder, so that a lost executor costs one stage at most.

Null and empty texts pass every stage and are packed as a single end token. Rows that share
an id are judged together by the duplicate stages. Other columns are kept as they are, whatever
their names, but for ``n_chars``, which follows the text. An empty table stays empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurslake.functions.joins import small_side
from kurslake.llm import labelled, packing, pii, toxicity
from kurslake.llm.near_duplicates import near_duplicate_groups
from kurslake.llm.repeated_words import remove_repeated_words
from kurslake.session import require_checkpoint_dir, save_once, send_few_rows_at_once
from kurslake.sources.tables import read_table

TOXIC_FROM = 0.3


def _applied(documents: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str = "true") -> DataFrame:
    """Rows that ``operator`` returns and that meet ``condition``, with the columns of ``documents``.

    Other columns than id and text have names of their own meanwhile, so they can't clash
    with those that the operator adds. The number of characters is measured again.
    """
    send_few_rows_at_once(documents.sparkSession)
    names = {name: name if name in ("doc_id", "text") else f"own column {at}" for at, name in enumerate(documents.columns)}
    after = operator(documents.toDF(*names.values())).where(condition)
    size = F.length("text").cast(documents.schema["n_chars"].dataType) if "n_chars" in names else None
    return after.select([size.alias(name) if name == "n_chars" else F.col(own).alias(name) for name, own in names.items()])


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model accepts."""
    labels = read_table(spark, tables_dir, "labels").where(~labelled.is_held_out(4, 2))
    model = toxicity.fit_toxicity(documents, labels)
    return _applied(documents, lambda rows: toxicity.score_toxicity(rows, model), f"toxicity_score < {TOXIC_FROM}")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    send_few_rows_at_once(spark)
    groups = near_duplicate_groups(documents, words=5, percent=80)
    dropped = save_once(groups.where("doc_id <> component_id").select("doc_id").distinct())
    return documents.join(small_side(dropped), "doc_id", "left_anti").select(documents.columns)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 13 words and more that an earlier document holds."""
    return _applied(documents, remove_repeated_words)


def mask_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _applied(documents, pii.mask_personal_data)


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 token ids."""
    send_few_rows_at_once(spark)
    return packing.pack_documents(documents, packing.default_ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    documents = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, documents, tables_dir)
