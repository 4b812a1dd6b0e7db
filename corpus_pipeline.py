"""Turns raw documents into packed training sequences, stage by stage.

Each stage gets the session, the documents that the stage before it kept and the folder of
the source tables. All but the last return documents with their original columns; mixing
adds their ``position`` in the training order, which packing follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veeduria.llm.mixing import balanced_weights, mixed_order
from veeduria.llm.near_duplicates import near_duplicates
from veeduria.llm.packing import pack_documents
from veeduria.llm.quality_model import ACCEPTED, fitted, quality
from veeduria.llm.secrets import without_secrets
from veeduria.llm.tokens import tokenizer_json
from veeduria.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    model = fitted(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality(model) >= ACCEPTED)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id."""
    kept = near_duplicates(docs).where("component_id = doc_id").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")


def safe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks secrets in the texts and counts their characters anew."""
    masked = docs.withColumn("text", without_secrets())
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Gives the documents a ``position`` in an order in which every source keeps its target share."""
    return mixed_order(docs, balanced_weights(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences that follow the mix."""
    return pack_documents(docs, tokenizer_json(), with_ids=True, in_order=True)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", safe_documents),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``folder``; each stage's result is stored."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
