"""Mines hard negatives: for an anchor and one that belongs with it, the nearest that do not.

Vectors are rounded to whole numbers, so scores are exact inner products. To score few of
them, every vector is stored with a one-bit code: the signs of its components after a
rotation, and how well the code is aligned with the vector. An anchor is compared with the
codes first. Bit counts give its inner product with the code; what the code leaves out of a
vector can add at most the product of two known lengths (Cauchy-Schwarz). So each score lies
in a known interval, and only vectors whose interval reaches the range that is looked for
are scored. No pair is missed.

Anchors are a query set: each task reads its part of the stored vectors once per some
thousand anchors and returns a few candidates for each, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veeduria.session import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these percentages of the positive's score.
LEAST, MOST = 50, 95
ANCHORS_AT_ONCE = 20_000
PLANES = 8  # bits that an anchor's components keep in the comparison with codes


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, dimensions)))[0]


def words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector: its signs after the rotation, its inner product with the unit vector of
    those signs, and the length of what that leaves out."""
    turned = vectors @ rotation(vectors.shape[1])
    aligned = np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])
    return words(turned > 0), aligned, np.sqrt(np.maximum(0, (turned * turned).sum(1) - aligned ** 2))


class Anchor:
    """One anchor, ready to be compared with codes."""

    def __init__(self, vec_id: int, label, vector: np.ndarray, ranges: list[tuple[int, int]] | None = None):
        self.vec_id, self.label, self.vector, self.ranges = vec_id, label, vector, ranges or []
        turned = vector @ rotation(len(vector))
        self.low, self.total, self.square = turned.min(), turned.sum(), (turned * turned).sum()
        self.step = (turned.max() - self.low) / (2 ** PLANES - 1) or 1.0
        levels = np.rint((turned - self.low) / self.step).astype(np.int64)
        self.planes = words(levels >> np.arange(PLANES)[:, None] & 1)

    def interval(self, code: np.ndarray, aligned: np.ndarray, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the most that the inner product with each vector can be."""
        ones = np.bitwise_count(code).sum(1, dtype=np.int64)
        level_sum = sum(np.bitwise_count(code & plane).sum(1, dtype=np.int64) << k for k, plane in enumerate(self.planes))
        root = np.sqrt(len(self.vector))
        with_code = (2 * (self.low * ones + self.step * level_sum) - self.total) / root
        unsure = self.step * ones / root  # each component of the anchor is off by half a step at most
        beside_code = np.sqrt(np.maximum(0, self.square - np.maximum(0, np.abs(with_code) - unsure) ** 2))
        middle, width = aligned * with_code, aligned * unsure + left_out * beside_code
        width += 0.01 + 1e-9 * (np.abs(middle) + width)  # rounding errors
        return middle - width, middle + width


def best_rows(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def positives_of(anchor: Anchor, rows: dict, count: int) -> list[tuple]:
    """The ``count`` best-scoring other rows of the anchor's label, as ``anchor_id, slot, vec_id, score``."""
    at = np.flatnonzero((rows["label"] == anchor.label) & (rows["vec_id"] != anchor.vec_id))
    if len(at) > count:
        low, high = anchor.interval(rows["code"][at], rows["aligned"][at], rows["left_out"][at])
        at = at[high >= np.partition(low, -count)[-count]]
    scores = rows["vector"][at] @ anchor.vector
    return [(anchor.vec_id, 0, int(rows["vec_id"][at[i]]), int(scores[i])) for i in best_rows(rows["vec_id"][at], scores, count)]


def negatives_of(anchor: Anchor, rows: dict, count: int) -> list[tuple]:
    """For each range of scores the ``count`` best rows of other labels in it, as
    ``anchor_id, slot, vec_id, score``; ``slot`` is the range's number."""
    other = np.flatnonzero(rows["label"] != anchor.label)
    low, high = anchor.interval(rows["code"][other], rows["aligned"][other], rows["left_out"][other])
    needed = np.zeros(len(other), bool)
    for least, most in anchor.ranges:
        possible = (high >= least) & (low <= most)
        sure = low[(low >= least) & (high <= most)]
        if len(sure) >= count:
            possible &= high >= np.partition(sure, -count)[-count]
        needed |= possible
    other = other[needed]
    ids, scores = rows["vec_id"][other], rows["vector"][other] @ anchor.vector
    out = []
    for slot, (least, most) in enumerate(anchor.ranges):
        inside = np.flatnonzero((scores >= least) & (scores <= most))
        out += [(anchor.vec_id, slot, int(ids[inside[i]]), int(scores[inside[i]])) for i in best_rows(ids[inside], scores[inside], count)]
    return out


def coded(vectors: DataFrame) -> DataFrame:
    """``vectors`` with their codes."""

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, own in frame.groupby(frame["vector"].str.len(), sort=False):
                signs, aligned, left_out = codes(np.stack(own["vector"].to_list()))
                yield own.assign(code=[row.tobytes() for row in signs], aligned=aligned, left_out=left_out)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInPandas(code, f"{fields}, code binary, aligned double, left_out double")


def searched(rows: DataFrame, anchors: list[Anchor], find: Callable[[Anchor, dict, int], list[tuple]], count: int) -> DataFrame:
    """What ``find`` returns for all anchors and rows, the best ``count`` per anchor and slot."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, own in frame.groupby(frame["vector"].str.len(), sort=False):
                block = {name: own[name].to_numpy() for name in ("vec_id", "label", "aligned", "left_out")}
                block["vector"] = np.stack(own["vector"].to_list())
                block["code"] = np.frombuffer(b"".join(own["code"]), np.uint64).reshape(len(own), -1)
                found = [row for anchor in anchors if len(anchor.vector) == size for row in find(anchor, block, count)]
                yield pd.DataFrame(found, columns=["anchor_id", "slot", "vec_id", "score"])

    best = Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "vec_id")
    return (rows.mapInPandas(search, "anchor_id long, slot int, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))


def score_range(positive: int, least: int, most: int) -> tuple[int, int]:
    """The whole scores from ``least`` to ``most`` percent of a positive's score."""
    return -(-least * positive // 100), most * positive // 100


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id`` (unique), ``label`` and ``embedding``; other columns are not
    read. Each component becomes the largest whole number up to 256 times it, and scores are
    inner products of those. An anchor's positives are the ``positives`` best-scoring other
    rows of its label. For each, the ``negatives`` best-scoring rows of other labels follow
    whose score is ``least`` to ``most`` percent of the positive's; equal scores come by
    ascending ``vec_id``. There may be fewer, or none; then there is no row.

    Rows with a null label, a null or empty vector or a null or non-finite component take no
    part. Vectors of different lengths are not compared. Scores are exact as long as they
    stay below 2^63.
    """
    spark = embeddings.sparkSession
    parts = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = embeddings.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long"), "label", F.transform(parts, lambda x: F.floor(x * SCALE)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = stored(coded(whole), "vector-codes")
    chosen = rows.where("is_anchor").select("vec_id", "label", "vector")
    blocks = -(-chosen.count() // anchors_at_once)
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in range(blocks):
        own = [(row["vec_id"], row["label"], np.array(row["vector"]))
               for row in chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()]
        # a few rows for each anchor of the block
        near = searched(rows, [Anchor(*anchor) for anchor in own], positives_of, positives).toPandas().sort_values(["anchor_id", "rank"])
        near["slot"] = near["rank"] - 1
        ranges = near["score"].map(lambda score: score_range(score, least, most)).groupby(near["anchor_id"]).agg(list).to_dict()
        anchors = [Anchor(*anchor, ranges[anchor[0]]) for anchor in own if anchor[0] in ranges]
        pairs = spark.createDataFrame(near[["anchor_id", "slot", "vec_id", "score"]], "anchor_id long, slot int, positive_id long, positive_score long")
        found = searched(rows, anchors, negatives_of, negatives)
        out = out.unionByName(found.join(F.broadcast(pairs), ["anchor_id", "slot"])
                              .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return out
