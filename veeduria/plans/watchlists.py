"""The seven supplier watchlists on their own: who is on them, who came and went, and which
purchases of any kind were made from a listed supplier."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veeduria.operators.matching import bounded_broadcast, flag, key_set
from veeduria.plans import indicators as ind
from veeduria.sources import lake

# What each list is compared with: a supplier's id or its name.
COMPARED_WITH = {
    "inactive_suppliers": "id_nit_proveedor",
    "pep_suppliers": "id_nit_proveedor",
    "sensitive_posts": "id_nit_proveedor",
    "cancelled_contractors": "id_nit_proveedor",
    "fined_suppliers": "nombre_proveedor",
    "unfinished_works": "nombre_proveedor",
    "fiscal_liability": "nombre_proveedor",
}


def listed_keys(spark: SparkSession, lake_root: str, as_of: dt.date) -> DataFrame:
    """Everything that the watchlists of one snapshot date list: ``nombre_indicador, columna, clave``."""
    parts = []
    for name, (dataset, keys_of) in ind.WATCHLISTS.items():
        keys = keys_of(lake.read_snapshot(spark, lake_root, dataset, as_of))
        parts.append(keys.select(F.lit(ind.LABELS[name][1]).alias("nombre_indicador"), F.lit(COMPARED_WITH[name]).alias("columna"), F.col("key").alias("clave")))
    return reduce(DataFrame.unionByName, parts)


def watchlist_changes(spark: SparkSession, lake_root: str, older: dt.date, newer: dt.date, processes: DataFrame) -> DataFrame:
    """Who entered ('alta') or left ('baja') each watchlist between two stored snapshots, and how
    many processes were awarded to that supplier. Both snapshots are compared in one aggregation."""
    sides = [listed_keys(spark, lake_root, day).withColumn("nuevo", F.lit(day == newer)) for day in (older, newer)]
    changes = (sides[0].unionByName(sides[1]).groupBy("nombre_indicador", "columna", "clave")
               .agg(F.bool_or("nuevo").alias("now"), F.bool_and("nuevo").alias("only_now")).where("now = only_now"))
    awarded = processes.select("id_proceso", F.explode(F.create_map(*[x for c in ("id_nit_proveedor", "nombre_proveedor") for x in (F.lit(c), F.col(c))])).alias("columna", "clave"))
    counts = awarded.dropna().distinct().groupBy("columna", "clave").agg(F.count(F.lit(1)).alias("procesos"))
    return (changes.join(counts, ["columna", "clave"], "left")
            .select("nombre_indicador", "clave", F.when(F.col("now"), "alta").otherwise("baja").alias("cambio"), F.coalesce("procesos", F.lit(0)).alias("procesos")))


PURCHASE = ["canal", "id_registro", "id_nit_proveedor", "nombre_proveedor"]


def screened_purchases(purchases: DataFrame, t: dict, registered: DataFrame) -> DataFrame:
    """One row per purchase and watchlist that holds its supplier.

    ``purchases`` has ``canal, id_registro, id_nit_proveedor, nombre_proveedor, monto``; equal ones
    count once, with the largest amount. ``registered`` is the supplier registry, and
    ``registrado`` tells whether the supplier's id is in it.
    """
    rows = purchases.groupBy(*PURCHASE).agg(F.max("monto").alias("monto"))
    for name, keys in ind.watchlist_keys(t).items():
        rows = flag(rows, COMPARED_WITH[name], keys, name)
    rows = flag(rows, "id_nit_proveedor", bounded_broadcast(key_set(registered, "id_proveedor")), "registrado")
    labels = F.array_compact(F.array(*[F.when(F.col(name), ind.LABELS[name][1]) for name in COMPARED_WITH]))
    return rows.select(*PURCHASE, F.explode(labels).alias("nombre_indicador"), "monto", "registrado")


def programme_purchases(meals: DataFrame, orders: DataFrame) -> DataFrame:
    """School-meal processes ('pae') and state online-store orders ('tienda') as purchases."""
    return (meals.select(F.lit("pae").alias("canal"), F.col("id_proceso").alias("id_registro"), "id_nit_proveedor",
                         F.upper("nombre_proveedor").alias("nombre_proveedor"), F.col("monto_total_adjudicado").alias("monto"))
            .unionByName(orders.select(F.lit("tienda").alias("canal"), F.col("id_orden_compra").alias("id_registro"), "id_nit_proveedor",
                                       "nombre_proveedor", F.col("monto_total_orden_compra").alias("monto"))))
