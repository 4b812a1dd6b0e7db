"""End-to-end jobs: the weekly indicator run, the daily alert re-screen, and the
day-level event copies.

They chain the normaliser, the lake layout of :mod:`veeduria.sources.lake` and the
indicator/alert plans. Every write replaces exactly what the run owns (one snapshot
date, one result date, one event day), so any job can be rerun after a failure.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veeduria.plans import alerts as al
from veeduria.plans import indicators as ind
from veeduria.plans import watchlists as wl
from veeduria.plans.datasets import DATASETS, EXPORT_TABLES, FURTHER_TABLES, normalize
from veeduria.sources import lake
from veeduria.sources.exports import EVENT_SCHEMA, read_export, typed_exports

ALERT_REGISTRIES = ("processes", "companies", "pep", "sensitive_posts", "cancelled_contracts", "fines",
                    "unfinished_works", "fiscal_liability")


def load_snapshots(spark: SparkSession, raw_root: str, lake_root: str, as_of: dt.date, datasets=None,
                   parallel: int = 4) -> list[str]:
    """Normalises raw exports and stores each as the ``as_of`` snapshot of its dataset.

    The datasets are independent map-only jobs, so up to ``parallel`` of them are
    submitted at once: small registries then share the cluster with the large exports
    instead of running one after another. Each write replaces only its own date folder,
    so a failed run can simply be repeated.
    """
    names = list(EXPORT_TABLES) if datasets is None else list(datasets)

    def load(name):
        typed = normalize(read_export(spark, raw_root, (EXPORT_TABLES | FURTHER_TABLES)[name]), DATASETS[name], as_of)
        return lake.write_snapshot(typed, lake_root, name, as_of)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(load, names))


def weekly_run(spark: SparkSession, raw_root: str, lake_root: str, as_of: dt.date) -> DataFrame:
    """Normalise the ten exports for ``as_of``, compute the ten indicators from those
    snapshots only, store the results as JSON and publish them. Returns the run's rows
    as stored. A rerun for the same ``as_of`` replaces every output it wrote before."""
    load_snapshots(spark, raw_root, lake_root, as_of)
    tables = {name: lake.read_snapshot(spark, lake_root, name, as_of) for name in EXPORT_TABLES}
    lake.write_results(ind.indicator_report(tables, as_of), lake_root)
    lake.publish(spark, lake_root, as_of)
    return lake.read_results(spark, lake_root, as_of)


def programme_purchase_screening(spark: SparkSession, raw_root: str, lake_root: str, as_of: dt.date) -> DataFrame:
    """Stores the ``as_of`` snapshots of school-meal processes, online-store orders and suppliers,
    and returns the stored purchases from suppliers on a watchlist of the exports."""
    load_snapshots(spark, raw_root, lake_root, as_of, FURTHER_TABLES)
    own = {name: lake.read_snapshot(spark, lake_root, name, as_of) for name in FURTHER_TABLES}
    registries = typed_exports(spark, raw_root, as_of, [dataset for dataset, _ in ind.WATCHLISTS.values()])
    return wl.screened_purchases(wl.programme_purchases(own["pae_processes"], own["store_orders"]), registries, own["suppliers"])


DAILY_ALERT_SCHEMA = T.StructType([
    T.StructField("dia", T.DateType()),
    T.StructField("id_no_contrato", T.StringType()),
    T.StructField("nombre_grupo_indicador", T.StringType()),
    T.StructField("nombre_indicador", T.StringType()),
    T.StructField("tipo_alerta_irregularidad", T.StringType()),
    T.StructField("monto_contrato", T.DecimalType(30, 3)),
    T.StructField("window", T.StructType([T.StructField("start", T.TimestampNTZType()), T.StructField("end", T.TimestampNTZType())])),
    T.StructField("fecha_ejecucion", T.TimestampNTZType()),
])


def rescreen_days(spark: SparkSession, events: DataFrame, lake_root: str, days: list[dt.date], alerts_root: str) -> DataFrame:
    """Recompute the alerts of some event days against the newest registry snapshots and replace
    those days in the serving alert table, all in one write. Returns the whole table."""
    if days:
        registries = lake.latest_snapshots(spark, lake_root, ALERT_REGISTRIES)
        lake.replace_days(al.alerts_by_day(events.where(F.col("event_date").isin(days)), registries), alerts_root, days)
    return lake.read_days(spark, alerts_root, DAILY_ALERT_SCHEMA)


def rescreen_day(spark: SparkSession, events: DataFrame, lake_root: str, day: dt.date | None, alerts_root: str) -> DataFrame:
    """Re-screens one day; see :func:`rescreen_days`. Returns the day's alerts, none without a day."""
    table = rescreen_days(spark, events, lake_root, [] if day is None else [day], alerts_root)
    return table.where(F.col("dia") == F.lit(day)).select(*al.ALERT_COLUMNS)


def take_in_events(spark: SparkSession, landing: str, typed_root: str, error_root: str) -> DataFrame:
    """Stores landed newline-delimited JSON events as typed Parquet per event day, and the raw
    text of every unreadable line and undated event under ``error_root``. Returns the stored
    events. Blank lines are not events. A rerun replaces what it wrote before."""
    kept = T.StructType([*EVENT_SCHEMA.fields, T.StructField("_corrupt_record", T.StringType())])
    lines = (spark.read.text(landing).where(F.length(F.trim("value")) > 0)
             .withColumn("e", F.from_json("value", kept, {"mode": "PERMISSIVE"})))
    readable = F.col("e._corrupt_record").isNull() & F.col("e.event_date").isNotNull()
    (lines.where(readable).select(*[f"e.{f.name}" for f in EVENT_SCHEMA.fields]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(typed_root))
    lines.where(~readable).select("value").write.mode("overwrite").text(error_root)
    return spark.read.schema(EVENT_SCHEMA).parquet(typed_root)


def daily_alert_run(spark: SparkSession, landing: str, lake_root: str, out_root: str) -> DataFrame:
    """Takes in landed events, screens every event day and refreshes the serving alert table,
    which it returns. Typed events, rejected lines and alerts lie under ``out_root``."""
    events = take_in_events(spark, landing, f"{out_root}/events", f"{out_root}/rejected")
    days = [row[0] for row in events.select("event_date").distinct().collect()]  # calendar days
    return rescreen_days(spark, events, lake_root, days, f"{out_root}/alerts")


def rewrite_event_day(spark: SparkSession, landed: DataFrame, typed_root: str, day: dt.date | None) -> DataFrame:
    """Re-read one day of landed events and replace that day's typed Parquet folder;
    other days stay untouched and a rerun gives the same rows. Without a day nothing is
    written or returned."""
    if day is None:
        return spark.createDataFrame([], EVENT_SCHEMA)
    rows = landed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])
    path = f"{typed_root.rstrip('/')}/event_date={day.isoformat()}"
    rows.where(F.col("event_date") == F.lit(day)).drop("event_date").write.mode("overwrite").parquet(path)
    return (spark.read.schema(EVENT_SCHEMA).parquet(typed_root)
            .where(F.col("event_date") == F.lit(day)).select(*[f.name for f in EVENT_SCHEMA.fields]))


def route_events(spark: SparkSession, landing: str, out_root: str, error_root: str) -> DataFrame:
    """Route landed newline-delimited JSON events to ``event_date=<date>`` folders, and
    undatable events and broken lines, with their raw text, to ``error_root``. Returns the
    rows written per destination, which sum to the lines landed."""
    kept = T.StructType([*EVENT_SCHEMA.fields, T.StructField("_corrupt_record", T.StringType())])
    lines = spark.read.text(landing).where(F.length(F.trim("value")) > 0)
    events = lines.select(F.from_json("value", kept, {"mode": "PERMISSIVE"}).alias("e")).select("e.*")
    (events.where(F.col("event_date").isNotNull()).drop("_corrupt_record").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(out_root))
    events.where(F.col("event_date").isNull()).withColumnRenamed("_corrupt_record", "raw_line").write.mode("overwrite").json(error_root)
    dated = spark.read.schema(EVENT_SCHEMA).parquet(out_root).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("filas"))
    undated = spark.read.text(error_root).agg(F.count(F.lit(1)).alias("filas")).select(
        F.lit(None).cast("date").alias("event_date"), "filas").where(F.col("filas") > 0)
    return dated.unionByName(undated)


def newest_event_day(events: DataFrame) -> dt.date | None:
    """The latest event date present (one scalar)."""
    return events.agg(F.max("event_date")).first()[0]
