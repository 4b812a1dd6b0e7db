"""Relational building blocks: deterministic de-duplication, watchlist membership and
size-checked broadcasting.

* :func:`keep_first` keeps the first row per key under a total order. It is written as
  ``row_number() == 1`` so Catalyst plans a partial ``WindowGroupLimit`` before the
  shuffle: every map task forwards at most one row per key, so a key holding a third of
  all rows costs one row per task, not one giant sort.
* :func:`key_set` reduces a registry to its distinct non-NULL keys before any join, so a
  registry listing a person twice never multiplies the fact rows.
* :func:`bounded_broadcast` broadcasts a key set only after proving it is small (a
  ``limit(n + 1).count()`` on the key set); otherwise the key set is salted (replicated
  over a fixed number of salt values) so the shuffle join spreads hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Key sets at most this many rows are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Larger key sets are replicated this many times so hot keys spread over as many tasks.
SALTS = 32


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` value (NULL is one value): the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def key_set(df: DataFrame, column: Column | str, alias: str = "key") -> DataFrame:
    """Distinct non-NULL values of one column (or expression), as a one-column frame."""
    col = F.col(column) if isinstance(column, str) else column
    return df.select(col.alias(alias)).where(F.col(alias).isNotNull()).distinct()


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check runs one small job over the key set; at most ``max_rows + 1`` rows are
    counted, so the cost is bounded even when the set is large.
    """
    return bounded_broadcasts({"k": df}, max_rows)["k"]


def bounded_broadcasts(frames: dict, max_rows: int = DEFAULT_BROADCAST_ROWS) -> dict:
    """:func:`bounded_broadcast` for several key sets, checked together in one job."""
    static = {k: v for k, v in frames.items() if not v.isStreaming}
    if not static:
        return dict(frames)
    sizes = None
    for i, (name, df) in enumerate(static.items()):
        part = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        sizes = part if sizes is None else sizes.unionByName(part)
    counts = {row["i"]: row["n"] for row in sizes.collect()}
    out = dict(frames)
    for i, name in enumerate(static):
        out[name] = F.broadcast(static[name]) if counts[i] <= max_rows else salted(static[name])
    return out


def salted(keys: DataFrame, salts: int = SALTS) -> DataFrame:
    """A key set too large to broadcast, replicated once per salt value (``_salt``).

    Joining it with :func:`_keyed_join` spreads the fact rows of every key over
    ``salts`` tasks, so one key holding a third of the fact rows (even as exact copies)
    no longer lands in a single task. Each fact row matches exactly one replica, so the
    result is the same as the plain join.
    """
    return keys.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))


def _keyed_join(df: DataFrame, column: str, keys: DataFrame, how: str) -> DataFrame:
    if "_salt" not in keys.columns:
        return df.join(keys, df[column] == keys["key"], how)
    salts = SALTS
    spread = df.withColumn("_fact_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    joined = spread.join(keys, (spread[column] == keys["key"]) & (spread["_fact_salt"] == keys["_salt"]), how)
    return joined.drop("_fact_salt", "_salt")


def semi_join(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys`` (a one-column ``key`` frame,
    sized with :func:`bounded_broadcasts`: broadcast when small, salted otherwise)."""
    return _keyed_join(df, column, keys, "left_semi")


def flag(df: DataFrame, column: str, keys: DataFrame, flag_name: str) -> DataFrame:
    """Adds boolean ``flag_name``: true when ``column`` is among ``keys``; every row kept."""
    k = keys.withColumn(f"_{flag_name}_hit", F.lit(True))
    k = k.select(*[c for c in k.columns if c in ("key", "_salt", f"_{flag_name}_hit")])
    out = _keyed_join(df, column, k, "left")
    return (out.withColumn(flag_name, F.coalesce(F.col(f"_{flag_name}_hit"), F.lit(False)))
               .drop("key", f"_{flag_name}_hit"))


def listed_join(df: DataFrame, column: str, listings: DataFrame) -> DataFrame:
    """Fact rows matched to per-key listing counts (``key``, ``listed``), inner join."""
    return _keyed_join(df, column, listings, "inner").drop("key")


def multiplicity(df: DataFrame, column: str) -> DataFrame:
    """How often each non-NULL value of ``column`` is listed: ``key``, ``listed``.

    Joining fact rows to these counts gives the same totals as joining to the raw
    registry (each listing a pair) without materialising the pairs.
    """
    return (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("key"))
              .agg(F.count(F.lit(1)).alias("listed")))
