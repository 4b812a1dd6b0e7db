"""Finds near-equal embedding vectors of the same label through binary codes.

Iterative quantisation learns a rotation that turns vectors into balanced bits: directions
of large variance are rotated so that their signs lose as little as possible. The bits are
cut into chunks, and each chunk is a hash table: vectors that are close differ in few bits
and so agree in some chunk. Vectors that meet in a table are compared by the cosine of the
original vectors, in double precision.

Chunks get longer as the table grows, so a table's entries stay short, and more chunks,
from further rotations, keep the chance of a miss below ``MISS`` for a pair at the limit.
Equal vectors are compared once; large entries are compared in tiles.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from veeduria.llm.tiles import compared, new_pairs, smallest_linked
from veeduria.operators.components import connected_components
from veeduria.session import stored

COSINE = 0.98
MISS = 0.002
SAMPLE = 20_000  # vectors that the rotations are learnt on
ENTRY = 64  # wanted vectors per table entry
BLOCK = 1024


def learnt_rotation(vectors: np.ndarray, seed: int, rounds: int = 40) -> np.ndarray:
    """A projection whose signs are balanced bits of unit vectors (one bit a dimension)."""
    values, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = axes[:, np.argsort(-values)]
    projected = vectors @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1], axes.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    return axes @ turn


def tables_for(rows: int, dimensions: int) -> tuple[int, int]:
    """Bits per chunk and number of chunks for a table of so many vectors."""
    bits = min(dimensions, max(4, math.ceil(math.log2(max(rows, 1) / ENTRY + 1))))
    agree = (1 - math.acos(COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log(1 - agree))


def chunk_codes(vectors: np.ndarray, rotations: list[np.ndarray], bits: int, chunks: int) -> np.ndarray:
    """For every vector the number that each chunk of its bits spells."""
    per_rotation = rotations[0].shape[1] // bits
    signs = [(vectors @ r > 0)[:, :per_rotation * bits].reshape(len(vectors), per_rotation, bits) for r in rotations]
    return (np.concatenate(signs, 1)[:, :chunks] @ (1 << np.arange(bits, dtype=np.int64))).astype(np.int64)


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def coder(rotations: list[np.ndarray], bits: int, chunks: int):
    def codes(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(chunk_codes(unit(vectors), rotations, bits, chunks)), dtype=object)

    return F.pandas_udf(codes, "array<long>")


def near_vectors(embeddings: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Two vectors link when their labels are equal and not null and their cosine is at least
    0.98. ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable over links, and ``kept`` marks the vector that has it.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do vectors of different lengths. The rotations are learnt on at most
    ``sample`` vectors; all vectors are indexed. ``vec_id`` must be unique.
    """
    spark = embeddings.sparkSession
    element = embeddings.schema["embedding"].dataType.elementType  # single precision stays as short as it is
    vector = F.col("embedding").cast("array<float>" if element == FloatType() else "array<double>")
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0))
    equal = stored(embeddings.where(usable).groupBy("label", vector.alias("vector"))
                   .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors")
    coded = equal.limit(0).withColumn("codes", F.array(F.lit(0).cast("long")))
    # per length of vector; a table of embeddings has one
    for dimensions, rows in [tuple(r) for r in equal.groupBy(F.size("vector")).count().collect()]:
        own = equal.where(F.size("vector") == dimensions)
        learnt = unit(own.orderBy(F.xxhash64("first")).limit(sample).select("vector").toPandas()["vector"])
        bits, chunks = tables_for(rows, dimensions)
        rotations = [learnt_rotation(learnt, seed) for seed in range(math.ceil(chunks / (dimensions // bits)))]

        coded = coded.unionByName(own.withColumn("codes", coder(rotations, bits, chunks)("vector")))

    def links(rows: pd.DataFrame, side: np.ndarray | None) -> pd.DataFrame | None:
        ids, codes, copies = rows["first"].to_numpy(), np.stack(rows["codes"].to_list()), rows["copies"].to_numpy()
        vectors = unit(rows["vector"])
        linked = new_pairs(side, len(rows)) & (vectors @ vectors.T >= COSINE)
        lowest = smallest_linked(linked, ids)
        for earlier in range(int(rows["table"][0])):  # a pair counts in the first table where it meets
            linked &= codes[:, earlier, None] != codes[:, earlier]
        return pd.DataFrame({"a": ids, "b": lowest, "links": linked @ copies})

    coded = stored(coded.withColumn("size", F.size("vector")), "codes")
    entries = coded.select("*", F.posexplode("codes").alias("table", "code"))
    found = stored(compared(entries, ["label", "size", "table", "code"], "first", links, "a long, b long, links long", BLOCK, 4000), "links")
    classes = connected_components(found.select("a", "b"))
    links_of = found.groupBy("a").agg(F.sum("links").alias("links"))
    rows = equal.join(links_of, equal["first"] == links_of["a"], "left").join(classes, equal["first"] == classes["node"], "left")
    rows = stored(rows.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                              F.coalesce("component", "first").alias("component_id")), "classes")
    key = F.when(usable, F.xxhash64("label", vector))
    rows = rows.select("n_links", "component_id", F.xxhash64("label", "vector").alias("key"), F.col("label").alias("l"), "vector")
    all_rows = embeddings.select("vec_id", F.when(usable, vector).alias("own"), "label", key.alias("own_key"))
    return (all_rows.join(rows, (F.col("own_key") == F.col("key")) & (F.col("label") == F.col("l")) & (F.col("own") == F.col("vector")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
