"""Ready-to-run corpus jobs: each takes a session and the folder that holds the tables
``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veeduria.llm.byte_tokens import decode_documents, encode_documents, ranks_file
from veeduria.llm.language_model import language_scores
from veeduria.llm.mixing import balanced_weights, mixed_order
from veeduria.llm.near_duplicates import near_duplicates
from veeduria.llm.packing import pack_documents
from veeduria.llm.quality_model import ACCEPTED, fitted, quality
from veeduria.llm.quality_rules import quality_rules
from veeduria.llm.ranked_search import ranked_documents
from veeduria.llm.secrets import secret_spans
from veeduria.llm.texts import crc32_remainder
from veeduria.llm.token_files import read_token_files, write_token_files
from veeduria.llm.tokens import tokenizer_json
from veeduria.llm.vectors import near_vectors
from veeduria.llm.warc import read_archives, write_archives
from veeduria.session import scratch_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces placed in training sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_json())


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files in ``doc_id`` order, then listed from the files."""
    path = scratch_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_json())
    return read_token_files(spark, path)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives, then listed from the archives."""
    path = scratch_dir(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return (read_archives(spark, path, with_payload=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its class of near duplicates."""
    return near_duplicates(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of links and its class of near-equal vectors."""
    return near_vectors(table(spark, folder, "embeddings"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a quarter of the labels is held out of the training."""
    docs, held_out = table(spark, folder, "documents"), crc32_remainder("doc_id", 4) == 2
    model = fitted(docs, table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def documents_like_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by plain rules and by its likeness to documents labelled good."""
    trusted = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return quality_rules(table(spark, folder, "documents"), trusted)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under models of six sevenths of the documents."""
    docs, held_out = table(spark, folder, "documents"), crc32_remainder("doc_id", 7) == 2
    scores = language_scores(docs, docs.where(~held_out))
    return scores.withColumn("held_out", crc32_remainder("doc_id", 7) == 2)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets found in it."""
    return secret_spans(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in an order that holds each source to its target weight throughout."""
    docs = table(spark, folder, "documents").select("doc_id", "source")
    return mixed_order(docs, balanced_weights(docs))


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by a byte-level tokenizer and decoded again, as digests of both."""
    ranks = ranks_file()
    texts = decode_documents(encode_documents(table(spark, folder, "documents"), ranks), ranks)
    return texts.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
