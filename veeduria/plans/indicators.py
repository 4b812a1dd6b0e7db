"""The ten batch red-flag indicators, their evidence rows and the combined report.

Every indicator reads typed snapshots (see :mod:`veeduria.plans.datasets`) and yields
one summary row::

    nombre_grupo_indicador, nombre_indicador, cantidad_irregularidades,
    cantidad_contratos_irregularidades, monto_total_irregularidades,
    cantidad_contratos_totales, fecha_ejecucion

Design notes for large inputs:

* De-duplication keeps the first row per key under a total order (highest base price
  first), via :func:`keep_first`, which is skew-safe.
* Watchlists are reduced to distinct keys (or to per-key listing counts) before they
  meet the process table, and broadcast only behind a size check. Indicators that count
  registry duplicates multiply by the listing count instead of emitting every pair.
* The costly-offer indicator never materialises the bid x process product of a
  portfolio: both sides are aggregated per portfolio first (count plus first row), and
  the pair count is the product of the two counts.
* Counts are 0 and amounts NULL when nothing matches.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veeduria.functions.cleaning import (
    NOT_DEFINED,
    clamped_difference,
    differs,
    is_supplier_sentinel,
    parse_decimal,
    serial_from,
)
from veeduria.operators.matching import (
    DEFAULT_BROADCAST_ROWS,
    asc,
    bounded_broadcasts,
    desc,
    keep_first,
    key_set,
    listed_join,
    multiplicity,
    semi_join,
)
from veeduria.session import stored

OTHERS = "otros indicadores"
NON_COMPLIANCE = "indicadores incumplimiento"
DISQUALIFIED = "indicadores por inhabilidad"

# (group, label) of each indicator, as the serving tables and dashboards name them.
LABELS = {
    "repeat_awards": (OTHERS, "abuso de la contratación"),
    "costly_offers": (OTHERS, "ofertas Costosas"),
    "inactive_suppliers": (OTHERS, "contratos con proveedores inactivos"),
    "pep_suppliers": (OTHERS, "contratos con proveedores PEP"),
    "sensitive_posts": (OTHERS, "contratos con proveedores con puestos sensibles"),
    "cancelled_contractors": (NON_COMPLIANCE, "contratistas con contratos cancelados"),
    "short_deliveries": (NON_COMPLIANCE, "contratos con incumplimiento de entregas"),
    "fined_suppliers": (DISQUALIFIED, "inhabilitados por multa"),
    "unfinished_works": (DISQUALIFIED, "inhabilitados por obras inconclusas"),
    "fiscal_liability": (DISQUALIFIED, "inhabilitados por responsabilidad fiscal"),
}
ORDER = list(LABELS)

# A buyer-supplier pair with this many awards in one year is flagged.
REPEAT_AWARD_THRESHOLD = 3
CANCELLED_STATUS = "CANCELADA"

PROCESS_COLUMNS = [
    "id_proceso", "id_portafolio", "id_nit_entidad", "id_nit_proveedor", "nombre_proveedor",
    "nombre_contrato", "fecha_publicacion", "monto_precio_base", "monto_total_adjudicado",
]

SUMMARY_COLUMNS = [
    "nombre_grupo_indicador", "nombre_indicador", "cantidad_irregularidades",
    "cantidad_contratos_irregularidades", "monto_total_irregularidades",
    "cantidad_contratos_totales", "fecha_ejecucion",
]


def process_order() -> list[Column]:
    """Total order that decides which copy of a process is kept: highest base price."""
    return [
        asc("id_proceso"), desc("monto_precio_base"), asc("id_portafolio"), asc("id_nit_entidad"),
        asc("id_nit_proveedor"), asc("nombre_proveedor"), asc("fecha_publicacion"),
        asc("monto_total_adjudicado"), asc("nombre_contrato"),
    ]


def process_facts(processes: DataFrame) -> DataFrame:
    return processes.select(*PROCESS_COLUMNS)


def dedup_processes(processes: DataFrame, key: str = "id_proceso") -> DataFrame:
    """One row per ``key`` (NULL is one value), the first in :func:`process_order`."""
    return keep_first(process_facts(processes), [key], process_order())


def awarded(processes: DataFrame) -> DataFrame:
    """De-duplicated processes whose supplier id is a real id (no NULL or placeholder)."""
    return dedup_processes(processes).where(~is_supplier_sentinel("id_nit_proveedor"))


def _summary(measures: DataFrame, total: DataFrame | None, name: str, as_of: dt.date) -> DataFrame:
    """The labelled summary row. ``measures`` holds ``i``, ``c``, ``m`` (and ``t`` when
    ``total`` is None); ``total`` is a one-row count joined on when the denominator
    comes from another table."""
    group, label = LABELS[name]
    both = measures if total is None else measures.crossJoin(total)
    return both.select(
        F.lit(group).alias("nombre_grupo_indicador"),
        F.lit(label).alias("nombre_indicador"),
        F.coalesce(F.col("i"), F.lit(0)).cast("bigint").alias("cantidad_irregularidades"),
        F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("cantidad_contratos_irregularidades"),
        F.col("m").cast("decimal(30,3)").alias("monto_total_irregularidades"),
        F.coalesce(F.col("t"), F.lit(0)).cast("bigint").alias("cantidad_contratos_totales"),
        F.lit(as_of).cast("date").alias("fecha_ejecucion"),
    )


def _row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("t"))


# ---------------------------------------------------------------- repeat awards

def repeat_award_groups_all(processes: DataFrame) -> DataFrame:
    return (awarded(processes)
            .groupBy("id_nit_entidad", "id_nit_proveedor", F.year("fecha_publicacion").alias("anio"))
            .agg(F.count(F.lit(1)).alias("cantidad_asignadas"),
                 F.sum("monto_precio_base").cast("decimal(30,3)").alias("monto_precio_base_total")))


def repeat_award_groups(processes: DataFrame, threshold: int = REPEAT_AWARD_THRESHOLD) -> DataFrame:
    """Buyer-supplier-year groups with ``threshold`` or more awards, largest first."""
    return (repeat_award_groups_all(processes)
            .where(F.col("cantidad_asignadas") >= threshold)
            .orderBy(F.col("cantidad_asignadas").desc(), asc("id_nit_entidad"), asc("id_nit_proveedor"),
                     asc("anio")))


def repeat_awards(processes: DataFrame, as_of: dt.date, threshold: int = REPEAT_AWARD_THRESHOLD) -> DataFrame:
    groups = repeat_award_groups_all(processes)
    hit = F.col("cantidad_asignadas") >= threshold
    measures = groups.agg(
        F.count_if(hit).alias("i"),
        F.sum(F.when(hit, F.col("cantidad_asignadas"))).alias("c"),
        F.sum(F.when(hit, F.col("monto_precio_base_total"))).alias("m"),
        F.count(F.lit(1)).alias("t"),
    )
    return _summary(measures, None, "repeat_awards", as_of)


# ---------------------------------------------------------------- costly offers

def _null_last(*names: str) -> list[Column]:
    out = []
    for n in names:
        out += [F.col(n).isNull(), F.col(n)]
    return out


def cheapest_pairs(processes: DataFrame, offers: DataFrame, nulls_first: bool = False) -> DataFrame:
    """Per portfolio: the first (bid, process) pair and the number of pairs.

    The pairs of a portfolio are the product of its processes and its bids, and the
    pair order is bid amount, bid date, bid id, then process id. So the first pair is
    the first bid combined with the first process, and the pair count is the product of
    the two counts: both come from plain aggregations, with no pair ever built.
    ``nulls_first`` sorts unknown bid amounts and dates first instead of last.
    """
    procs = dedup_processes(processes).where(F.col("id_portafolio").isNotNull())
    by_portfolio = procs.groupBy("id_portafolio").agg(
        F.count(F.lit(1)).alias("procesos"),
        F.min(F.struct(*_null_last("id_proceso"), "id_nit_proveedor", "nombre_proveedor",
                       "monto_precio_base", "monto_total_adjudicado")).alias("p"),
    )
    if nulls_first:
        bid_key = [F.col("monto_oferta").isNotNull(), F.col("monto_oferta"),
                   F.col("fecha_registro_oferta").isNotNull(), F.col("fecha_registro_oferta")]
    else:
        bid_key = _null_last("monto_oferta", "fecha_registro_oferta")
    bids = offers.where(F.col("id_proceso_compra").isNotNull()).groupBy("id_proceso_compra").agg(
        F.count(F.lit(1)).alias("ofertas"),
        F.min(F.struct(*bid_key, *_null_last("id_oferta"), "id_nit_proveedor", "nombre_proveedor")).alias("o"),
    )
    return (bids.join(by_portfolio, bids["id_proceso_compra"] == by_portfolio["id_portafolio"], "inner")
            .select(
                "id_proceso_compra",
                (F.col("procesos") * F.col("ofertas")).alias("pares"),
                F.col("p.id_proceso").alias("id_proceso"),
                F.col("p.id_nit_proveedor").alias("id_nit_proveedor"),
                F.col("p.nombre_proveedor").alias("nombre_proveedor"),
                F.col("p.monto_precio_base").alias("monto_precio_base"),
                F.col("p.monto_total_adjudicado").alias("monto_total_adjudicado"),
                F.col("o.id_oferta").alias("id_oferta"),
                F.col("o.id_nit_proveedor").alias("oferta_id_nit_proveedor"),
                F.col("o.nombre_proveedor").alias("oferta_nombre_proveedor"),
                F.col("o.monto_oferta").alias("monto_oferta"),
            ))


def _costly(pairs: DataFrame) -> Column:
    return ((F.col("monto_total_adjudicado") > F.col("monto_oferta"))
            & differs("id_nit_proveedor", "oferta_id_nit_proveedor")
            & differs("nombre_proveedor", "oferta_nombre_proveedor"))


def costly_offer_evidence(processes: DataFrame, offers: DataFrame, nulls_first: bool = False) -> DataFrame:
    """Portfolios whose cheapest bid came from another supplier below the awarded amount."""
    pairs = cheapest_pairs(processes, offers, nulls_first)
    return (pairs.where(F.coalesce(_costly(pairs), F.lit(False)))
            .select("id_proceso_compra", "id_proceso", "id_nit_proveedor", "nombre_proveedor",
                    "monto_precio_base", "monto_total_adjudicado", "id_oferta", "oferta_id_nit_proveedor",
                    "oferta_nombre_proveedor", "monto_oferta",
                    clamped_difference("monto_total_adjudicado", "monto_oferta").cast("decimal(30,3)")
                    .alias("monto_diferencia_valor")))


def costly_offers(processes: DataFrame, offers: DataFrame, as_of: dt.date, nulls_first: bool = False) -> DataFrame:
    pairs = cheapest_pairs(processes, offers, nulls_first)
    hit = F.coalesce(_costly(pairs), F.lit(False))
    measures = pairs.agg(
        F.count_if(hit).alias("i"),
        F.count_if(hit).alias("c"),
        F.sum(F.when(hit, F.col("monto_precio_base"))).alias("m"),
        F.sum("pares").alias("t"),
    )
    return _summary(measures, None, "costly_offers", as_of)


# ---------------------------------------------------------------- watchlists

def cancelled_company_ids(companies: DataFrame) -> DataFrame:
    """Both ids of every company whose registration is cancelled (exact status)."""
    k = companies.where(F.col("tipo_estado_matricula") == CANCELLED_STATUS)
    # both ids unpivoted in one pass, then one membership test (an OR of two equalities
    # would force a nested-loop join)
    return key_set(k.select(F.explode(F.array("id_empresa", "id_nit_empresa")).alias("id")), "id")


def legal_rep_ids(cancelled_contracts: DataFrame) -> DataFrame:
    return key_set(cancelled_contracts.where(F.col("id_nit_rep_legal") != NOT_DEFINED), "id_nit_rep_legal")


def sanctioned_names(fines: DataFrame) -> DataFrame:
    return key_set(fines, "nombre_contratista_sancionado")


def unfinished_work_names(unfinished_works: DataFrame, normalize_names: bool = False) -> DataFrame:
    """Role-holder names of unfinished works. They are stored trimmed but not
    upper-cased, so by default case matters when they meet upper-cased supplier names;
    ``normalize_names`` upper-cases them first."""
    col = F.upper(F.trim("nombre_rol_1")) if normalize_names else F.col("nombre_rol_1")
    return key_set(unfinished_works, col)


def fiscal_names(fiscal_liability: DataFrame, normalize_names: bool = False) -> DataFrame:
    """Names of fiscally liable parties, copied untrimmed from the registry (a trailing
    space prevents a match); ``normalize_names`` trims and upper-cases them first."""
    col = F.upper(F.trim("nombre_responsable_fiscal")) if normalize_names else F.col("nombre_responsable_fiscal")
    return key_set(fiscal_liability, col)


# indicator -> (registry dataset, key set builder). The PEP and sensitive-post lists
# keep how often each id is listed, because those indicators count every listing.
WATCHLISTS = {
    "inactive_suppliers": ("companies", cancelled_company_ids),
    "pep_suppliers": ("pep", lambda d: multiplicity(d, "id_nit_pep")),
    "sensitive_posts": ("sensitive_posts", lambda d: multiplicity(d, "id_nit_identificacion")),
    "cancelled_contractors": ("cancelled_contracts", legal_rep_ids),
    "fined_suppliers": ("fines", sanctioned_names),
    "unfinished_works": ("unfinished_works", unfinished_work_names),
    "fiscal_liability": ("fiscal_liability", fiscal_names),
}


def watchlist_keys(t: dict, names=None, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   normalize_names: bool = False) -> dict:
    """Key sets of the watchlist indicators whose registry is in ``t``, each broadcast
    when proven small; all sizes are checked in one job. ``normalize_names`` trims and
    upper-cases the unfinished-works and fiscal-liability names before matching."""
    builders = dict(WATCHLISTS)
    if normalize_names:
        builders["unfinished_works"] = ("unfinished_works", lambda d: unfinished_work_names(d, True))
        builders["fiscal_liability"] = ("fiscal_liability", lambda d: fiscal_names(d, True))
    frames = {n: build(t[ds]) for n, (ds, build) in builders.items()
              if ds in t and (names is None or n in names)}
    return bounded_broadcasts(frames, max_rows)


def inactive_supplier_rows(processes: DataFrame, company_ids: DataFrame) -> DataFrame:
    """Processes awarded to a cancelled company, one row per supplier."""
    hits = semi_join(process_facts(processes), "id_nit_proveedor", company_ids)
    return keep_first(hits, ["id_nit_proveedor"], process_order())


def inactive_suppliers(processes: DataFrame, company_ids: DataFrame, as_of: dt.date) -> DataFrame:
    rows = inactive_supplier_rows(processes, company_ids)
    measures = rows.agg(F.count(F.lit(1)).alias("i"), F.count("id_proceso").alias("c"),
                        F.sum("monto_precio_base").alias("m"))
    return _summary(measures, _row_count(processes), "inactive_suppliers", as_of)


def _listed_pairs(facts: DataFrame, column: str, listings: DataFrame) -> DataFrame:
    """Fact rows matched to a registry, with how often the registry lists the key."""
    return listed_join(facts, column, listings)


def pep_pairs(processes: DataFrame, pep_listings: DataFrame) -> DataFrame:
    return _listed_pairs(dedup_processes(processes), "id_nit_proveedor", pep_listings)


def sensitive_post_pairs(processes: DataFrame, post_listings: DataFrame) -> DataFrame:
    return _listed_pairs(process_facts(processes), "id_nit_proveedor", post_listings)


def _pair_summary(pairs: DataFrame, processes: DataFrame, name: str, as_of: dt.date) -> DataFrame:
    measures = pairs.agg(F.sum("listed").alias("i"), F.sum("listed").alias("c"),
                         F.sum(F.col("monto_precio_base") * F.col("listed")).alias("m"))
    return _summary(measures, _row_count(processes), name, as_of)


def pep_suppliers(processes: DataFrame, pep_listings: DataFrame, as_of: dt.date) -> DataFrame:
    """Processes awarded to politically exposed persons; each listing of a person counts."""
    return _pair_summary(pep_pairs(processes, pep_listings), processes, "pep_suppliers", as_of)


def sensitive_posts(processes: DataFrame, post_listings: DataFrame, as_of: dt.date) -> DataFrame:
    """Process rows x registry rows of officials in sensitive posts; nothing de-duplicated."""
    return _pair_summary(sensitive_post_pairs(processes, post_listings), processes, "sensitive_posts", as_of)


def cancelled_contractor_rows(processes: DataFrame, rep_ids: DataFrame) -> DataFrame:
    return semi_join(dedup_processes(processes, "id_portafolio"), "id_nit_proveedor", rep_ids)


def fined_supplier_rows(processes: DataFrame, names: DataFrame) -> DataFrame:
    return semi_join(dedup_processes(processes, "id_portafolio"), "nombre_proveedor", names)


def unfinished_work_rows(processes: DataFrame, names: DataFrame) -> DataFrame:
    return semi_join(dedup_processes(processes, "id_portafolio"), "nombre_proveedor", names)


def fiscal_liability_rows(processes: DataFrame, names: DataFrame) -> DataFrame:
    return semi_join(process_facts(processes), "nombre_proveedor", names)


def _distinct_summary(rows: DataFrame, who: str, processes: DataFrame, name: str, as_of: dt.date) -> DataFrame:
    measures = rows.agg(F.count_distinct(who).alias("i"), F.count_distinct("id_portafolio").alias("c"),
                        F.sum("monto_precio_base").alias("m"))
    return _summary(measures, _row_count(processes), name, as_of)


def cancelled_contractors(processes: DataFrame, rep_ids: DataFrame, as_of: dt.date) -> DataFrame:
    rows = cancelled_contractor_rows(processes, rep_ids)
    return _distinct_summary(rows, "id_nit_proveedor", processes, "cancelled_contractors", as_of)


def fined_suppliers(processes: DataFrame, names: DataFrame, as_of: dt.date) -> DataFrame:
    rows = fined_supplier_rows(processes, names)
    return _distinct_summary(rows, "nombre_proveedor", processes, "fined_suppliers", as_of)


def unfinished_works(processes: DataFrame, names: DataFrame, as_of: dt.date) -> DataFrame:
    rows = unfinished_work_rows(processes, names)
    return _distinct_summary(rows, "nombre_proveedor", processes, "unfinished_works", as_of)


def fiscal_liability(processes: DataFrame, names: DataFrame, as_of: dt.date) -> DataFrame:
    rows = fiscal_liability_rows(processes, names)
    return _distinct_summary(rows, "nombre_proveedor", processes, "fiscal_liability", as_of)


# ---------------------------------------------------------------- short deliveries

def short_lines_per_contract(deliveries: DataFrame, compare: str = "decimal") -> DataFrame:
    """Delivery lines that received less than due, counted per contract.

    Quantities are compared as ``decimal(30,3)``; text that is not a plain number is
    never short. ``compare="text"`` compares the raw text instead.
    """
    due, got = F.col("cant_recibir"), F.col("cant_recibida")
    if compare == "text":
        short = got < due
    else:
        short = parse_decimal(got) < parse_decimal(due)
    lines = deliveries.where(got.isNotNull() & (got != NOT_DEFINED) & (due != NOT_DEFINED)
                             & F.coalesce(short, F.lit(False)))
    return (lines.groupBy("id_contrato").agg(F.count(F.lit(1)).alias("cantidad_lineas_incumplidas"))
            .withColumn("serial", serial_from("id_contrato", 12)))


def short_delivery_contracts(processes: DataFrame, deliveries: DataFrame, compare: str = "decimal") -> DataFrame:
    """Contracts with short deliveries, joined by serial to the distinct awarded process tuples."""
    tuples = (process_facts(processes).where(~is_supplier_sentinel("id_nit_proveedor"))
              .select("id_proceso", "id_nit_proveedor", "monto_precio_base", "nombre_contrato").distinct()
              .withColumn("p_serial", serial_from("id_proceso", 9)))
    lines = short_lines_per_contract(deliveries, compare)
    return (lines.join(tuples, lines["serial"] == tuples["p_serial"], "inner")
            .select("id_contrato", "serial", "cantidad_lineas_incumplidas", "id_proceso", "id_nit_proveedor",
                    "monto_precio_base", "nombre_contrato"))


def short_deliveries(processes: DataFrame, deliveries: DataFrame, as_of: dt.date, compare: str = "decimal") -> DataFrame:
    rows = short_delivery_contracts(processes, deliveries, compare)
    measures = rows.agg(F.sum("cantidad_lineas_incumplidas").alias("i"), F.count_distinct("serial").alias("c"),
                        F.sum_distinct("monto_precio_base").alias("m"))
    return _summary(measures, _row_count(processes), "short_deliveries", as_of)


# ---------------------------------------------------------------- report

def indicator(name: str, t: dict, as_of: dt.date, keys: dict | None = None) -> DataFrame:
    """One indicator's summary row from typed tables keyed by dataset name. ``keys`` are
    watchlist key sets from :func:`watchlist_keys` (built here when not given)."""
    p = t["processes"]
    if name == "repeat_awards":
        return repeat_awards(p, as_of)
    if name == "costly_offers":
        return costly_offers(p, t["offers"], as_of)
    if name == "short_deliveries":
        return short_deliveries(p, t["deliveries"], as_of)
    if keys is None or name not in keys:
        keys = watchlist_keys(t, [name])
    measure = {
        "inactive_suppliers": inactive_suppliers, "pep_suppliers": pep_suppliers,
        "sensitive_posts": sensitive_posts, "cancelled_contractors": cancelled_contractors,
        "fined_suppliers": fined_suppliers, "unfinished_works": unfinished_works,
        "fiscal_liability": fiscal_liability,
    }[name]
    return measure(p, keys[name], as_of)


def indicator_report(t: dict, as_of: dt.date) -> DataFrame:
    """The ten summary rows of one run as one table: a union of the ten plans.

    The process table is read and typed once; the indicators share the stored columns that
    they need, and the shuffles of equal de-duplication stages.
    """
    t = t | {"processes": stored(process_facts(t["processes"]), "process-facts")}
    keys = watchlist_keys(t)
    return reduce(DataFrame.unionByName, [indicator(n, t, as_of, keys) for n in ORDER])


# ---------------------------------------------------------------- evidence

def watchlist_matches(t: dict) -> DataFrame:
    """Every process row a watchlist indicator counts, tagged with the indicator label.

    Pair indicators (PEP, sensitive posts) repeat a row once per registry listing, as
    their counts do; the repeats are generated from the listing count.
    """
    p = t["processes"]
    cols = ["id_proceso", "id_portafolio", "id_nit_proveedor", "nombre_proveedor", "monto_precio_base"]

    def tag(df, name):
        return df.select(F.lit(LABELS[name][1]).alias("nombre_indicador"), *cols)

    def repeat(pairs):
        return pairs.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("listed").cast("int")))).drop("_n")

    keys = watchlist_keys(t)
    parts = [
        tag(inactive_supplier_rows(p, keys["inactive_suppliers"]), "inactive_suppliers"),
        tag(repeat(pep_pairs(p, keys["pep_suppliers"])), "pep_suppliers"),
        tag(repeat(sensitive_post_pairs(p, keys["sensitive_posts"])), "sensitive_posts"),
        tag(cancelled_contractor_rows(p, keys["cancelled_contractors"]), "cancelled_contractors"),
        tag(fined_supplier_rows(p, keys["fined_suppliers"]), "fined_suppliers"),
        tag(unfinished_work_rows(p, keys["unfinished_works"]), "unfinished_works"),
        tag(fiscal_liability_rows(p, keys["fiscal_liability"]), "fiscal_liability"),
    ]
    return reduce(DataFrame.unionByName, parts)
