"""Prepare a documents table for training: recognise, de-duplicate, decontaminate, redact and pack.

``run(spark, folder)`` applies the stages to the folder's ``documents`` table.
Each stage takes (spark, documents, folder) and works on what the stage before it
kept; between stages the documents are written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm import decontamination, language, near_duplicates, packing, personal_data
from navlake.llm.components import stored


def recognise_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told; they have no text, no letters or two equally likely languages."""
    return language.keep_recognised(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id.

    Rows are told apart by a number of their own, in a column that no other one is
    named like, so doc_id may be null or repeated; a null one comes last.
    """
    row = "row_number" + "_" * max(map(len, docs.columns))
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), row)
    kept = numbered.select(row, order.alias("order")).join(groups, row).groupBy("component_id").agg(F.min("order").alias("first"))
    return numbered.join(kept.select(f"first.{row}"), row, "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts and bring the length column up to date."""
    redacted = personal_data.redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the token ids of every document in sequences of 2048."""
    return packing.pack_pieces(packing.token_pieces(docs, packing.tokenizer_definition()))


STAGES = [
    ("recognise_language", recognise_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("redact_personal_data", redact_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
