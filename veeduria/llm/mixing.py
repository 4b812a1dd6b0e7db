"""Orders documents so that every source keeps its target share all along.

Documents of a source form blocks, and the run is a row of slots of one block each. With a
share s of the run, the k-th block of a source (from 0) may start at slot ``floor(k / s)``
and is due by ``ceil((k + 1) / s)``. Of the blocks that may start, the one due first is
next. In such a schedule every source is always within one block of its exact share.

Blocks grow with the run, so the schedule has at most ``SLOTS`` slots (or four for each
source) whatever the corpus; up to that length a block is a single document. Shares are
multiples of ``1 / WHOLE``, so nothing adds up over a long run.

No document is dropped or repeated: when a source runs out its slots stay empty, and the
others go on in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veeduria.llm.ranking import numbered
from veeduria.session import stored

WHOLE = 1 << 40
SLOTS = 100_000


def balanced_weights(docs: DataFrame, power: float = 0.7) -> dict[str | None, float]:
    """Weights that favour small sources: in proportion to their documents to a power below 1."""
    return {row["source"]: row["count"] ** power for row in docs.groupBy("source").count().collect()}


def exact_shares(weights: list[float]) -> list[int]:
    """Shares in proportion to ``weights``, as whole numbers above 0 that sum to ``WHOLE``."""
    total = sum(weights)
    shares = [max(1, round(weight / total * WHOLE)) for weight in weights]
    shares[shares.index(max(shares))] += WHOLE - sum(shares)
    return shares


def schedule(shares: list[int], slots: int) -> np.ndarray:
    """The source whose block comes in each slot: of the released blocks the one due first."""
    waiting = [(0, source, 0) for source in range(len(shares))]  # release, source, block
    heapify(waiting)
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    order = np.empty(slots, np.int64)
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heappop(waiting)
            heappush(ready, (-(-(block + 1) * WHOLE // shares[source]), source, block))
        _, source, block = ready[0]
        order[slot] = source
        release = (block + 1) * WHOLE // shares[source]
        if release <= slot + 1:
            heapreplace(ready, (-(-(block + 2) * WHOLE // shares[source]), source, block + 1))
        else:
            heappop(ready)
            heappush(waiting, (release, source, block + 1))
    return order


def mixed_order(docs: DataFrame, weights: Mapping[str | None, float], slots: int = SLOTS) -> DataFrame:
    """Adds ``position`` to ``docs``: unique, and in the order of the mix.

    Documents without a source are a source of their own (``None`` in ``weights``); every
    source needs a weight above 0. Within a source the order is pseudo-random and fixed by
    ``doc_id``, which must be unique. A column ``position`` that ``docs`` has is replaced. An
    empty table stays empty.
    """
    rows = stored(docs.select("doc_id", "source"), "mixing")
    sizes = {row["source"]: row["count"] for row in rows.groupBy("source").count().collect()}
    if missing := [name for name in sizes if not weights.get(name, 0) > 0]:
        raise ValueError(f"sources without a weight above 0: {missing[:5]}")
    if not sizes:
        return docs.withColumn("position", F.lit(None).cast("long"))
    names = sorted(weights, key=lambda name: (name is None, name or ""))
    shares = exact_shares([weights[name] for name in names])
    # the run lasts until the source that needs longest has placed its last document
    run = max(-(-sizes.get(name, 0) * WHOLE // share) for name, share in zip(names, shares))
    block = -(-run // max(slots, 4 * len(names)))
    # by the end of the run a source has at most one block left, which is not due yet
    order = np.concatenate([schedule(shares, -(-run // block)), np.arange(len(names))])
    by_source = np.argsort(order, kind="stable")  # each source's slots, in order
    first = np.searchsorted(order[by_source], np.arange(len(names)))
    index = {name: at for at, name in enumerate(names)}

    def place(source: pd.Series, number: pd.Series) -> pd.Series:
        at = np.fromiter((index[None if name is None or name != name else name] for name in source), np.int64, len(source))
        turn, inside = np.divmod(number.to_numpy(), block)
        return pd.Series(by_source[first[at] + turn] * block + inside)

    placed = numbered(rows, "source", ["doc_id"], "number")
    placed = placed.select(F.col("doc_id").alias("_id"), F.pandas_udf(place, "long")("source", "number").alias("position"))
    return docs.drop("position").join(placed, F.col("doc_id") == F.col("_id")).drop("_id")
