"""Writes a tokenised corpus as compact binary files and reads it back.

Token ids are renumbered by how often they occur in the corpus, so frequent ids are small
numbers. Numbers are stored in one to four whole bytes; the byte counts, two bits each,
lie apart in control bytes, so a reader decodes a whole block with one table lookup.

A folder of token files holds ``ids`` (the id of every rank) and ``blocks``: Parquet rows
in ascending ``doc_id`` order, each with the documents' ids and token counts, the control
bytes and the data bytes of some thousand documents, its file's number (``shard``) and
the tokens before it in that file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from veeduria.llm.texts import crc32, pieces, text_or_empty
from veeduria.llm.tokens import encoder
from veeduria.session import stored

BLOCK = "shard long, start long, doc_ids array<long>, lengths array<long>, control binary, data binary"
TOKENS_AT_ONCE = 2_000_000

# For each control byte: which of the four bytes of each of its four numbers are stored.
STORED_BYTES = np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    fours[:len(numbers)] = extra
    control = (fours.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(1, dtype=np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    places = STORED_BYTES[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[places] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encodes every whole text (null: empty), adds ``end_id`` and writes the folder ``path``.

    Rows come out in ascending ``doc_id`` order over all files. An empty table gives
    empty files. Columns other than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession

    # two bytes hold an id of most vocabularies
    width = "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, total = encoder(tokenizer), np.zeros(0, np.int64)
        for frame in pieces(frames):
            ids, ends = encode.all(frame["text"])
            ids = np.insert(ids.astype(width), ends, end_id)
            found = np.bincount(ids, minlength=len(total))
            found[:len(total)] += total
            total = found
            data, ends = ids.tobytes(), (ends + np.arange(1, len(ends) + 1)) * ids.itemsize
            yield pd.DataFrame({"doc_id": frame["doc_id"], "ids": [data[a:b] for a, b in zip([0, *ends], ends)], "times": None})
        if len(total):  # one more row for the whole partition: how often each id occurs in it
            yield pd.DataFrame({"doc_id": pd.array([None], "Int64"), "ids": [None], "times": [total]})

    plain = stored(docs.select("doc_id", text_or_empty()).mapInPandas(encoded, "doc_id long, ids binary, times array<long>"), "token-ids")
    times = plain.where("times IS NOT NULL").select(F.posexplode("times").alias("id", "times")).groupBy("id").agg(F.sum("times").alias("times")).where("times > 0")
    by_rank = [row["id"] for row in times.orderBy(F.desc("times"), "id").collect()]  # at most the vocabulary
    spark.createDataFrame(pd.DataFrame({"rank": range(len(by_rank)), "id": by_rank}, dtype="int64"), "rank long, id long") \
        .coalesce(1).write.parquet(f"{path}/ids")
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, start = TaskContext.get().partitionId(), 0
        for frame in frames:
            lengths = frame["ids"].str.len().to_numpy() // np.dtype(width).itemsize
            for _, rows in frame.groupby(lengths.cumsum() // TOKENS_AT_ONCE):
                counts = lengths[rows.index]
                control, data = pack_numbers(ranks[np.frombuffer(b"".join(rows["ids"]), width)])
                yield pd.DataFrame({"shard": [shard], "start": [start], "doc_ids": [rows["doc_id"].to_numpy()],
                                    "lengths": [counts], "control": [control], "data": [data]})
                start += int(counts.sum())

    (plain.where("times IS NULL").select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(blocks, BLOCK)
     .write.option("compression", "zstd").option("maxRecordsPerFile", 0).parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a folder of token files: ``doc_id, start`` (tokens of all
    documents before it), ``n_tokens, ids_crc32`` and, on request, ``ids``."""
    table = spark.read.parquet(f"{path}/ids").toPandas()  # one row per id of the vocabulary
    by_rank = np.zeros(len(table), np.uint32)
    by_rank[table["rank"]] = table["id"]
    schema = "shard long, doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ends = np.cumsum(row.lengths)
                ids = by_rank[unpack_numbers(row.control, row.data, int(ends[-1]))]
                parts = np.split(ids, ends[:-1])
                out = {"shard": row.shard, "doc_id": row.doc_ids, "start": row.start + ends - row.lengths,
                       "n_tokens": row.lengths, "ids_crc32": [crc32(part.tobytes()) for part in parts]}
                yield pd.DataFrame(out | ({"ids": [part.astype(np.int32) for part in parts]} if with_ids else {}))

    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    ends = blocks.groupBy("shard").agg(F.max(F.col("start") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = ends.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = blocks.mapInPandas(documents, schema).join(offsets, "shard")
    return rows.withColumn("start", F.col("start") + F.col("before")).drop("shard", "before")
