"""Row numbers within groups that may hold any share of the table.

A plain ``row_number`` window sorts a whole group in one task. Here each group is dealt
over buckets of bounded size by a hash of the order column; rows are numbered inside
their bucket and the bucket's offset is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 20_000


def numbered(df: DataFrame, group: str, by: list[str], name: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``df`` with ``name``: a gapless number from 0 within each value of ``group``.

    The order is a fixed pseudo-random one given by the columns ``by``, which should
    identify a row. ``df`` is read three times, so pass a stored table. Null is a group
    of its own.
    """
    buckets = -(-df.count() // bucket_rows) or 1
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)))
    sizes = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(group).alias("_g"), F.col("_bucket").alias("_b"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*by)
    rows = dealt.withColumn("_row", F.row_number().over(inside) - 1)
    return (rows.join(offsets, rows[group].eqNullSafe(offsets["_g"]) & (rows["_bucket"] == offsets["_b"]))
            .withColumn(name, F.col("_offset") + F.col("_row")).drop("_bucket", "_row", "_g", "_b", "_offset"))
