"""Row numbers within groups."""

from pyspark.sql import functions as F

from veeduria.llm.ranking import numbered


def test_numbers_are_gapless_within_groups(spark):
    df = spark.range(1000).withColumn("g", F.when(F.col("id") % 10 > 6, F.col("id") % 3))
    rows = numbered(df, "g", ["id"], "n", bucket_rows=30).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["g"], []).append(r["n"])
    assert sum(map(len, groups.values())) == 1000 and len(groups) == 4
    assert all(sorted(v) == list(range(len(v))) for v in groups.values())
