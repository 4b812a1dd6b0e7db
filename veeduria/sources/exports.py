"""Readers for raw open-data exports and landed contract events.

Exports arrive as Parquet tables (one per dataset), as header CSV files, or as
multi-line JSON arrays. Every reader returns the columns as delivered; typing is done by
:func:`veeduria.plans.datasets.normalize`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from veeduria.plans.datasets import DATASETS, EXPORT_TABLES, normalize
from veeduria.sources.fs import path_exists

# The fixed schema of a contract event, as producers send it.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("id_no_contrato", T.StringType()),
    T.StructField("id_nit_entidad", T.StringType()),
    T.StructField("id_nit_proveedor", T.StringType()),
    T.StructField("id_nit_empresa", T.StringType()),
    T.StructField("id_portafolio", T.StringType()),
    T.StructField("nombre_proveedor", T.StringType()),
    T.StructField("nombre_responsable_fiscal", T.StringType()),
    T.StructField("monto_contrato", T.DecimalType(30, 3)),
])
EVENTS_TABLE = "eventos_contrato"


def export_path(root: str, table: str, kind: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{kind}"


def read_export(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One raw export under ``root``, as Parquet (``<table>.parquet``), as delivered
    header CSV (``<table>.csv``) or as a JSON array (``<table>.json``), whichever
    exists, in that order."""
    for kind in ("parquet", "csv", "json"):
        path = export_path(root, table, kind)
        if not path_exists(spark, path):
            continue
        if kind == "csv":
            return read_csv_export(spark, path, partitions=spark.sparkContext.defaultParallelism)
        if kind == "json":
            return read_json_export(spark, path, partitions=spark.sparkContext.defaultParallelism)
        return spark.read.parquet(path)
    raise FileNotFoundError(f"no export {table} under {root}")


def read_csv_export(spark: SparkSession, path: str, multi_line: bool = True, partitions: int | None = None) -> DataFrame:
    """A header CSV export; every column is read as text (headers may hold spaces and
    accents). With ``multi_line`` quoted fields may span lines; a file is then read by a
    single task, so the rows are spread over ``partitions`` tasks before any further work.
    Without it, Spark splits large files."""
    df = spark.read.csv(path, header=True, inferSchema=False, multiLine=multi_line, escape='"')
    return df.repartition(partitions) if multi_line and partitions else df


def read_json_export(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     partitions: int | None = None) -> DataFrame:
    """A whole-file JSON array export. A multi-line file is read by a single task, so
    the rows are spread over ``partitions`` tasks before any further work."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    return df.repartition(partitions) if partitions else df


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Landed newline-delimited JSON contract events (plain or Snappy-compressed files)
    under the fixed event schema."""
    return spark.read.schema(EVENT_SCHEMA).json(path)


# The typed columns the indicators, alerts and analyses read from each dataset.
ANALYSIS_COLUMNS = {
    "processes": ["id_proceso", "id_portafolio", "id_nit_entidad", "id_nit_proveedor", "nombre_proveedor",
                  "nombre_contrato", "fecha_publicacion", "monto_precio_base", "monto_total_adjudicado"],
    "offers": ["id_proceso_compra", "id_oferta", "id_nit_proveedor", "nombre_proveedor", "fecha_registro_oferta",
               "monto_oferta", "id_nit_entidad"],
    "deliveries": ["id_contrato", "cant_recibir", "cant_recibida"],
    "companies": ["id_empresa", "id_nit_empresa", "tipo_estado_matricula"],
    "pep": ["id_nit_pep"],
    "sensitive_posts": ["id_nit_identificacion"],
    "cancelled_contracts": ["id_nit_rep_legal"],
    "fines": ["nombre_contratista_sancionado"],
    "unfinished_works": ["nombre_rol_1"],
    "fiscal_liability": ["nombre_responsable_fiscal"],
}


def typed_exports(spark: SparkSession, root: str, as_of: dt.date, datasets=None,
                  columns: dict | None = ANALYSIS_COLUMNS) -> dict:
    """Typed frames of the raw exports under ``root``, keyed by dataset name. By default
    only the columns the analyses read are typed; pass ``columns=None`` for all."""
    names = list(EXPORT_TABLES) if datasets is None else datasets
    return {n: normalize(read_export(spark, root, EXPORT_TABLES[n]), DATASETS[n], as_of,
                         None if columns is None else columns.get(n)) for n in names}
