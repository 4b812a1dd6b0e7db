"""Compares the members of groups with each other, whatever the size of a group.

A group of up to ``block`` members is one tile. A larger group is split into blocks, and
every pair of blocks is a tile that is loaded alone, so no frame holds more than two blocks
of it. Small groups are loaded several at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veeduria.llm.texts import broadcast_if_small
from veeduria.session import stored


def dealt(members: DataFrame, group: list[str], member: str, block: int, rows_per_task: int) -> DataFrame:
    """A row per member and tile, with its ``_tile`` and ``_side`` there and the ``_task`` that
    loads the tile. Only groups of more than one block are looked up, so rows are not shuffled."""
    large = stored(members.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block), "large-groups")
    rows = members.join(broadcast_if_small(large), group, "left").withColumn("_blocks", F.coalesce(F.ceil(F.col("_n") / block), F.lit(1).cast("long")))
    rows = rows.withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    tasks = -(-members.count() // rows_per_task) or 1
    tile = F.xxhash64(*group, low, high)
    task = F.when(F.col("_blocks") > 1, tile).otherwise(F.pmod(tile, F.lit(tasks)))
    return (rows.withColumn("_tile", tile).withColumn("_side", F.when(low != high, (F.col("_own") == high).cast("int")))
            .withColumn("_task", task).drop("_n", "_blocks", "_own", "_other"))


def compared(members: DataFrame, group: list[str], member: str, found: Callable[[pd.DataFrame, np.ndarray | None], pd.DataFrame | None],
             schema: str, block: int, rows_per_task: int) -> DataFrame:
    """Applies ``found`` to every tile of ``members``, distinct members per group (read three
    times and shuffled once).

    ``found(rows, side)`` gets the rows of one tile. ``side`` is None where all pairs are to
    be compared, else 0 or 1 for each row: only pairs with different sides are new.
    """

    def each(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in frame.groupby("_tile", sort=False):
            if len(part) > 1:
                side = part["_side"].to_numpy()
                out.append(found(part.reset_index(drop=True), None if np.isnan(side.astype(float)).any() else side.astype(int)))
        out = [x for x in out if x is not None]
        return pd.concat(out) if out else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    return dealt(members, group, member, block, rows_per_task).groupBy("_task").applyInPandas(each, schema)


def smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For a square matrix of links: the smallest id that each member can reach."""
    lowest = ids.copy()
    top = np.iinfo(ids.dtype).max
    while True:
        lower = np.minimum(lowest, np.where(linked, lowest, top).min(1))
        if (lower == lowest).all():
            return lowest
        lowest = lower


def new_pairs(side: np.ndarray | None, count: int) -> np.ndarray:
    """The pairs that a tile is to decide, as a square matrix."""
    return ~np.eye(count, dtype=bool) if side is None else side[:, None] != side


def runs(lengths: np.ndarray) -> np.ndarray:
    """0 as often as the first length says, then 1, and so on."""
    return np.repeat(np.arange(len(lengths)), lengths)
