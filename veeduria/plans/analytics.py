"""Analyses over typed procurement tables beyond the ten indicators.

All of them are aggregations with map-side partial aggregation; none gathers a group's
rows into one task:

* per-group "first row" picks use ``min`` over a struct of the ordering keys, which is
  combined per map task before the shuffle;
* the top-bidder cut ranks the small histogram of bid counts, not the suppliers;
* distinct bidders per buyer are counted over distinct pairs, spread by both ids;
* co-bidding groups are connected components over stored tables, so adaptive execution can
  split a hub or a giant group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veeduria.operators.components import connected_components
from veeduria.operators.matching import flag
from veeduria.plans import indicators as ind
from veeduria.session import stored

TOP_BIDDERS = 20
QUANTILE_ACCURACY = 10_000


def _null_last(*names: str) -> list[Column]:
    out = []
    for n in names:
        out += [F.col(n).isNull(), F.col(n)]
    return out


def cheapest_offer_per_portfolio(offers: DataFrame) -> DataFrame:
    """Cheapest bid of every portfolio (unknown amounts last) and the portfolio's bid count."""
    best = F.min(F.struct(*_null_last("monto_oferta", "fecha_registro_oferta", "id_oferta", "id_nit_proveedor",
                                       "nombre_proveedor")))
    return (offers.groupBy("id_proceso_compra")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("cantidad_ofertas"))
            .select("id_proceso_compra", "b.id_oferta", "b.id_nit_proveedor", "b.nombre_proveedor", "b.monto_oferta",
                    "b.fecha_registro_oferta", "cantidad_ofertas"))


def portfolio_bid_summary(offers: DataFrame) -> DataFrame:
    return (offers.groupBy("id_proceso_compra")
            .agg(F.count(F.lit(1)).alias("ofertas"), F.count_distinct("id_nit_proveedor").alias("oferentes"),
                 F.min("monto_oferta").alias("monto_min"), F.max("monto_oferta").alias("monto_max")))


def top_bidders(offers: DataFrame, k: int = TOP_BIDDERS) -> DataFrame:
    """Suppliers ranked by bid count; rank = 1 + suppliers with strictly more bids; all
    suppliers with rank <= k (ties at the cut included).

    Ranks are computed on the histogram "bid count -> number of suppliers", whose size
    is the number of distinct counts, and joined back to the suppliers.
    """
    counts = (offers.where(F.col("id_nit_proveedor").isNotNull())
              .groupBy("id_nit_proveedor").agg(F.count(F.lit(1)).alias("ofertas")))
    hist = counts.groupBy("ofertas").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.col("ofertas").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (hist.withColumn("rango", (F.lit(1) + F.coalesce(F.sum("n").over(above), F.lit(0))).cast("int"))
             .where(F.col("rango") <= k).select("ofertas", "rango"))
    # ranks holds at most k rows (one per distinct count ranked <= k)
    return counts.join(F.broadcast(ranks), "ofertas").select("id_nit_proveedor", "ofertas", "rango")


def approx_distinct_bidders_per_buyer(offers: DataFrame) -> DataFrame:
    """Distinct bidders per buying entity, counted exactly from the distinct buyer-bidder pairs;
    the bids of a large buyer spread over tasks by bidder."""
    pairs = offers.select("id_nit_entidad", "id_nit_proveedor").dropna().distinct()
    return pairs.groupBy("id_nit_entidad").agg(F.count(F.lit(1)).alias("oferentes_aprox"))


def award_amount_quantiles(processes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile awarded amount per publication year (approximate
    within 1/accuracy of the group size in rank; values are present in the data)."""
    rows = ind.dedup_processes(processes).where(F.col("monto_total_adjudicado") > 0)
    q = F.percentile_approx("monto_total_adjudicado", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(F.year("fecha_publicacion").alias("anio"))
            .agg(F.count(F.lit(1)).alias("procesos"), q.alias("q"))
            .select("anio", "procesos", *[F.col("q")[i].cast("decimal(30,3)").alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])]))


def buyer_supplier_concentration(processes: DataFrame) -> DataFrame:
    """Per buyer and year: awards, distinct suppliers, and the share of the top supplier
    (most awards; ties to the smallest id)."""
    per_pair = (ind.awarded(processes)
                .groupBy("id_nit_entidad", F.year("fecha_publicacion").alias("anio"), "id_nit_proveedor")
                .agg(F.count(F.lit(1)).alias("n")))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("id_nit_proveedor").alias("id")))
    return (per_pair.groupBy("id_nit_entidad", "anio")
            .agg(F.sum("n").alias("procesos"), F.count(F.lit(1)).alias("proveedores"), top.alias("t"))
            .select("id_nit_entidad", "anio", F.col("procesos").cast("bigint").alias("procesos"),
                    "proveedores", F.col("t.id").alias("top_proveedor"),
                    (-F.col("t.neg")).cast("bigint").alias("top_procesos"),
                    (-F.col("t.neg") / F.col("procesos")).cast("double").alias("participacion")))


LISTS = ("inactivo", "pep", "puesto_sensible", "rep_cancelado", "multado", "obra_inconclusa", "resp_fiscal")


def supplier_risk_profile(t: dict) -> DataFrame:
    """Each awarded supplier with its awards, base amount and the watchlists it is on."""
    rows = ind.awarded(t["processes"])
    keys = ind.watchlist_keys(t)
    checks = [
        ("inactivo", "id_nit_proveedor", "inactive_suppliers"),
        ("pep", "id_nit_proveedor", "pep_suppliers"),
        ("puesto_sensible", "id_nit_proveedor", "sensitive_posts"),
        ("rep_cancelado", "id_nit_proveedor", "cancelled_contractors"),
        ("multado", "nombre_proveedor", "fined_suppliers"),
        ("obra_inconclusa", "nombre_proveedor", "unfinished_works"),
        ("resp_fiscal", "nombre_proveedor", "fiscal_liability"),
    ]
    for name, column, indicator_name in checks:
        rows = flag(rows, column, keys[indicator_name], name)
    prof = rows.groupBy("id_nit_proveedor").agg(
        F.count(F.lit(1)).alias("procesos"),
        F.sum("monto_precio_base").cast("decimal(38,3)").alias("monto_precio_base_total"),
        *[F.max(n).alias(n) for n in LISTS])
    listas = sum(F.col(n).cast("int") for n in LISTS)
    return prof.withColumn("listas", listas.cast("int"))


def delivery_shortfall_by_supplier(short_contracts: DataFrame) -> DataFrame:
    """Short-delivery contracts, lines and distinct base amounts per supplier."""
    return (short_contracts.groupBy("id_nit_proveedor")
            .agg(F.count_distinct("serial").alias("contratos"),
                 F.sum("cantidad_lineas_incumplidas").cast("bigint").alias("lineas"),
                 F.sum_distinct("monto_precio_base").cast("decimal(38,3)").alias("monto_precio_base_total")))


def co_bidding_groups(offers: DataFrame) -> DataFrame:
    """Suppliers linked by bidding on a common portfolio, grouped into connected
    components: ``grupo`` is the smallest supplier id of the component.

    Every bidder of a portfolio is linked to its smallest bidder, which keeps the number of
    links below the number of bids.
    """
    bids = stored(offers.select(F.col("id_nit_proveedor").alias("s"), F.col("id_proceso_compra").alias("p")).distinct(), "co-bidding")
    first = bids.dropna().groupBy("p").agg(F.min("s").alias("first"))
    groups = connected_components(bids.join(first, "p").select("s", "first"))
    labels = stored(bids.select("s").dropna().distinct().join(groups, F.col("s") == F.col("node"), "left")
                    .select("s", F.coalesce("component", "s").alias("label")), "co-bidding")
    sizes = stored(labels.groupBy("label").agg(F.count(F.lit(1)).alias("tamano_grupo")), "co-bidding")
    return (labels.join(sizes, "label")
            .select(F.col("s").alias("id_nit_proveedor"), F.col("label").alias("grupo"), "tamano_grupo"))
