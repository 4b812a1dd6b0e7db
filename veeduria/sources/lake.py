"""Dated snapshots, indicator results and the serving table on any Hadoop filesystem.

Layout under a lake root::

    <root>/snapshots/<dataset>/fecha_corte_datos=<date>/<sub-partitions>/part-*.parquet
    <root>/results/fecha_ejecucion=<date>/nombre_indicador=<label>/part-*.json
    <root>/serving/version=<n>/part-*.parquet

* A snapshot write replaces exactly one date folder (sub-partitions included, so a
  category that disappeared leaves nothing stale) and never touches other dates.
* A blank category has a folder of its own, so it comes back blank and not as NULL.
* Tables kept by day (``version=<n>/dia=<date>``) are written a version at a time. A version
  holds whole days, and readers take each day from the newest complete version that covers it.
* Result writes replace exactly the (date, indicator) partitions they carry.
* Publishing writes a new immutable version of the serving table; readers take the
  newest version whose ``_SUCCESS`` marker exists, so they never see a half-written or
  empty table, and a second publish of the same run yields the same rows.
* Newest snapshot dates are found by listing folder names, then read with a literal
  partition filter, so only that date's files are scanned.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veeduria.plans.datasets import DATASETS, SNAPSHOT_COLUMN, rule_type
from veeduria.plans.indicators import SUMMARY_COLUMNS

# Folder value of a blank category; a folder name cannot tell a blank from NULL.
BLANK = "__BLANK__"

RESULTS_SCHEMA = T.StructType([
    T.StructField("nombre_grupo_indicador", T.StringType()),
    T.StructField("nombre_indicador", T.StringType()),
    T.StructField("cantidad_irregularidades", T.LongType()),
    T.StructField("cantidad_contratos_irregularidades", T.LongType()),
    T.StructField("monto_total_irregularidades", T.DecimalType(30, 3)),
    T.StructField("cantidad_contratos_totales", T.LongType()),
    T.StructField("fecha_ejecucion", T.DateType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_partitions(spark: SparkSession, path: str, column: str, complete_only: bool = False) -> list[str]:
    """Values of ``column=<value>`` folders directly under ``path`` (sorted); with
    ``complete_only`` only folders holding a ``_SUCCESS`` marker."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{column}="):
            if complete_only and not fs.exists(st.getPath().suffix("/_SUCCESS")):
                continue
            out.append(name.split("=", 1)[1])
    return sorted(out)


def snapshot_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/snapshots/{dataset}"


def write_snapshot(df: DataFrame, root: str, dataset: str, as_of: dt.date) -> str:
    """Writes typed rows as the ``as_of`` snapshot of ``dataset``, replacing that date's
    whole folder."""
    path = f"{snapshot_path(root, dataset)}/{SNAPSHOT_COLUMN}={as_of.isoformat()}"
    ds = DATASETS[dataset]
    types = {f.out: rule_type(f.rule) for f in ds.fields}
    types.update({d[0]: d[2] for d in ds.derived})
    # every snapshot of a dataset has the same folder layout, even when an export lacks
    # a partition column
    for c in ds.partitions:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(types.get(c, "string")))
        if types.get(c, "string") == "string":
            df = df.withColumn(c, F.when(F.col(c) == "", BLANK).otherwise(F.col(c)))
    # static: a session set to dynamic overwrite would keep categories that have disappeared
    (df.drop(SNAPSHOT_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*ds.partitions).parquet(path))
    return path


def snapshot_dates(spark: SparkSession, root: str, dataset: str) -> list[dt.date]:
    return [dt.date.fromisoformat(v) for v in
            list_partitions(spark, snapshot_path(root, dataset), SNAPSHOT_COLUMN, complete_only=True)]


def read_snapshot(spark: SparkSession, root: str, dataset: str, as_of: dt.date | None = None) -> DataFrame:
    """One snapshot of ``dataset``: the ``as_of`` date, or the newest complete one."""
    if as_of is None:
        dates = snapshot_dates(spark, root, dataset)
        if not dates:
            raise FileNotFoundError(f"no snapshot of {dataset} under {root}")
        as_of = dates[-1]
    path = snapshot_path(root, dataset)
    folder = f"{path}/{SNAPSHOT_COLUMN}={as_of.isoformat()}"
    # types come from the column map, of which an export may lack columns; only the
    # requested date's folder is listed, and the base path keeps the date as a column
    ds = DATASETS[dataset]
    types = {f.out: rule_type(f.rule) for f in ds.fields} | {d[0]: d[2] for d in ds.derived} | {SNAPSHOT_COLUMN: "date"}
    reader = spark.read.option("basePath", path)
    try:
        stored = set(reader.parquet(folder).columns)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        stored = set(types)  # an empty partitioned snapshot has no files
    names = [name for name in types if name in stored]
    rows = reader.schema(", ".join(f"`{name}` {types[name]}" for name in names)).parquet(folder)
    # filters on these expressions still choose folders, as they use partition columns only
    return rows.select(*[F.when(F.col(n) != BLANK, F.col(n)).when(F.col(n) == BLANK, "").alias(n)
                         if n in ds.partitions and types[n] == "string" else n for n in names])


def latest_snapshots(spark: SparkSession, root: str, datasets) -> dict:
    """Each dataset at its own newest snapshot date."""
    return {d: read_snapshot(spark, root, d) for d in datasets}


def snapshot_rowcounts(spark: SparkSession, root: str, datasets: dict) -> DataFrame:
    """Per dataset (``datasets`` maps dataset -> export table name): its newest snapshot
    date and row count, 0 for an empty one. One small aggregation per dataset, unioned."""
    frames = []
    for dataset, table in datasets.items():
        day = snapshot_dates(spark, root, dataset)[-1]
        frames.append(read_snapshot(spark, root, dataset, day).agg(F.count(F.lit(1)).alias("filas"))
                      .select(F.lit(table).alias("tabla"), F.lit(day).alias(SNAPSHOT_COLUMN), "filas"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- results

def results_path(root: str) -> str:
    return f"{root.rstrip('/')}/results"


def write_results(summary: DataFrame, root: str) -> None:
    """Stores summary rows as JSON under ``fecha_ejecucion=<date>/nombre_indicador=<label>``;
    a rerun replaces those partitions instead of appending."""
    (summary.select(*SUMMARY_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("fecha_ejecucion", "nombre_indicador").json(results_path(root)))


def read_results(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    df = spark.read.schema(RESULTS_SCHEMA).json(results_path(root)).select(*SUMMARY_COLUMNS)
    return df if as_of is None else df.where(F.col("fecha_ejecucion") == F.lit(as_of))


def result_dates(spark: SparkSession, root: str) -> list[dt.date]:
    return [dt.date.fromisoformat(v) for v in list_partitions(spark, results_path(root), "fecha_ejecucion")]


# ---------------------------------------------------------------- tables kept by day

def _new_version(spark: SparkSession, path: str) -> str:
    existing = list_partitions(spark, path, "version")
    return f"{max(time.time_ns(), int(existing[-1]) + 1 if existing else 0):020d}"


def replace_days(rows: DataFrame, root: str, days: list[dt.date]) -> None:
    """Replaces the given days of the table under ``root`` by ``rows`` (with a column ``dia``),
    all in one write. A day without rows becomes empty; other days stay as they are."""
    spark = rows.sparkSession
    version = _new_version(spark, f"{root}/rows")
    # first the days that the version covers; nobody reads them before its rows are complete
    (spark.createDataFrame([(day,) for day in days], "dia date").coalesce(1)
     .write.mode("errorifexists").parquet(f"{root}/days/version={version}"))
    rows.where(F.col("dia").isin(days)).write.mode("errorifexists").partitionBy("dia").parquet(f"{root}/rows/version={version}")


def read_days(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table that :func:`replace_days` keeps under ``root``; ``schema`` is that of its rows,
    ``dia`` included. Without any version it is empty."""
    versions = list_partitions(spark, f"{root}/rows", "version", complete_only=True)
    if not versions:
        return spark.createDataFrame([], schema)
    part = T.StructField("version", T.StringType())
    covered = spark.read.schema(T.StructType([T.StructField("dia", T.DateType()), part])).parquet(f"{root}/days")
    newest = covered.where(F.col("version").isin(versions)).groupBy("dia").agg(F.max("version").alias("version"))
    rows = spark.read.schema(T.StructType([*schema.fields, part])).parquet(f"{root}/rows")
    # a row per calendar day; both columns are folders, so only the chosen folders are read
    return rows.join(F.broadcast(newest), ["dia", "version"], "left_semi").select(schema.names)


# ---------------------------------------------------------------- serving table

def serving_path(root: str) -> str:
    return f"{root.rstrip('/')}/serving"


def publish(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Replaces the serving table with the run of ``as_of``, or the newest stored one, in
    one write: a new immutable version that becomes visible only once complete."""
    dates = result_dates(spark, root)
    if not dates:
        raise FileNotFoundError(f"no indicator results under {root}")
    rows = read_results(spark, root, as_of or dates[-1])
    version = _new_version(spark, serving_path(root))
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{serving_path(root)}/version={version}")
    return read_serving(spark, root)


def read_serving(spark: SparkSession, root: str) -> DataFrame:
    versions = list_partitions(spark, serving_path(root), "version", complete_only=True)
    if not versions:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.schema(RESULTS_SCHEMA).parquet(f"{serving_path(root)}/version={versions[-1]}")
