"""The operators of this package applied to whole tables, each returning one DataFrame.

Every function takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurslake.llm import labelled, packing, pii, piece_encoding, quality, token_alignment, toxicity
from kurslake.llm.near_duplicates import near_duplicate_groups
from kurslake.llm.neighbours import nearest_neighbours
from kurslake.llm.repeated_bytes import remove_repeated_bytes
from kurslake.llm.repeated_words import remove_repeated_words
from kurslake.llm.vector_duplicates import near_duplicate_vectors
from kurslake.sources.tables import read_table

PREDICTED_FROM = 0.3


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 token ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), packing.default_ranks_path())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = labelled.is_held_out(4, 2)
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return _predictions(scored.withColumnRenamed("toxicity_score", "score"), held_out)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.report_personal_data(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every document under the piece model, and the text decoded from them, as digests."""
    return piece_encoding.encode_documents(read_table(spark, tables_dir, "documents"), piece_encoding.default_model_path())


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = labelled.is_held_out(5, 0)
    model = quality.fit_quality(documents, labels.where(~held_out))
    return _predictions(quality.score_quality(documents, model), held_out)


def _predictions(scores: DataFrame, held_out) -> DataFrame:
    predicted = (F.col("score") >= PREDICTED_FROM).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs; the smallest id of each is kept."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, count=5)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 13 words that an earlier one holds, as a digest."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = remove_repeated_words(documents, length=13, keep_layout=False)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once, as a digest."""
    left = remove_repeated_bytes(read_table(spark, tables_dir, "documents"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of 0.98 or more; the smallest id of each is kept."""
    groups = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), least=0.98)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and links between the byte tokens and the pieces of every document, with corpus-wide counts of linked ids."""
    paths = packing.default_ranks_path(), piece_encoding.default_model_path()
    aligned = token_alignment.align_documents(read_table(spark, tables_dir, "documents"), *paths)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), *paths)
