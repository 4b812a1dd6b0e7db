"""Analyses that look for patterns across awards, bids and registries.

They join large tables, in which one supplier or buyer may hold a large share of the rows:

* names are compared as distinct short forms, so how often a name occurs plays no part;
* listings are turned into periods that do not overlap, so an award meets at most one;
* awards and contests that must be read in date order are first summed up per day, so the
  ordered part has at most a row per day and group.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veeduria.functions.cleaning import is_supplier_sentinel, money
from veeduria.operators.matching import asc, bounded_broadcast, bounded_broadcasts, flag, keep_first, listed_join
from veeduria.plans import analytics as an
from veeduria.plans import indicators as ind
from veeduria.session import stored

NO_SUPPLIER_NAMES = ("NO ADJUDICADO", "NO DEFINIDO")
FOREVER = dt.date(9999, 12, 31)


# ---------------------------------------------------------------- misspelt names

@cache
def _accented() -> tuple[str, str]:
    """All characters that decompose to an ASCII letter or digit with marks, and those letters."""
    pairs = []
    for point in range(128, 0x110000):
        first, *marks = unicodedata.normalize("NFD", chr(point))
        if first.isascii() and first.isalnum() and all(map(unicodedata.combining, marks)):
            pairs.append((chr(point), first))
    return tuple(map("".join, zip(*pairs)))


def bare_name(name: str) -> Column:
    """A name without accents, case, spaces and punctuation: only A-Z and 0-9 stay."""
    return F.regexp_replace(F.upper(F.translate(name, *_accented())), "[^A-Z0-9]", "")


def _with_deletions(names: DataFrame, bare: str, form: str) -> DataFrame:
    """Each name of column ``bare`` with itself and with every form that lacks one character."""
    at = F.sequence(F.lit(1), F.length(bare))
    shorter = F.transform(at, lambda i: F.concat(F.substring(bare, F.lit(1), i - 1), F.substring(bare, i + 1, F.length(bare))))
    return names.select(bare, F.explode(F.array_distinct(F.array_append(shorter, F.col(bare)))).alias(form))


def near_names(first: DataFrame, second: DataFrame) -> DataFrame:
    """Pairs ``a, b, distancia`` of bare names that are equal (0) or one typing error apart (1).

    Names one error apart share a form that lacks at most one character, so they meet in a
    join on those forms. A form belongs to a few hundred different names at most.
    """
    forms = _with_deletions(first, "a", "form").join(_with_deletions(second, "b", "form"), "form").select("a", "b").distinct()
    return forms.withColumn("distancia", F.levenshtein("a", "b")).where(F.col("distancia") <= 1)


def misspelt_sanction_matches(t: dict) -> DataFrame:
    """Sanctioned names that an awarded supplier bears in another spelling.

    One row per list, listed name and supplier name that differ as text but agree when bare,
    or are then one inserted, deleted or replaced character apart; with the number of
    processes awarded under the supplier's name. Names without letters or digits match nothing.
    """
    lists = {"multa": ("fines", "nombre_contratista_sancionado"), "obra": ("unfinished_works", "nombre_rol_1"),
             "fiscal": ("fiscal_liability", "nombre_responsable_fiscal")}
    listed = None
    for name, (dataset, column) in lists.items():
        part = t[dataset].select(F.lit(name).alias("lista"), F.col(column).alias("nombre_listado")).distinct()
        listed = part if listed is None else listed.unionByName(part)
    listed = stored(listed.withColumn("a", bare_name("nombre_listado")).where("a <> ''"), "listed-names")
    awards = t["processes"].where(~F.col("nombre_proveedor").isin(*NO_SUPPLIER_NAMES)).select("nombre_proveedor", "id_proceso").distinct()
    suppliers = awards.groupBy("nombre_proveedor").agg(F.count("id_proceso").alias("procesos"))
    suppliers = stored(suppliers.withColumn("b", bare_name("nombre_proveedor")).where("b <> ''"), "supplier-names")
    pairs = near_names(listed.select("a").distinct(), suppliers.select("b").distinct())
    return (pairs.join(listed, "a").join(suppliers, "b").where("nombre_listado <> nombre_proveedor")
            .select("lista", "nombre_listado", "nombre_proveedor", "distancia", "procesos"))


# ---------------------------------------------------------------- awards while listed

def separate_periods(listings: DataFrame) -> DataFrame:
    """From listings ``lista, key, desde, hasta`` the periods in which each start is the earliest
    of all listings in force: ``lista, key, desde, primero, hasta``, for one key never overlapping.

    A null start is in force never, a null end is open. There is at most a row per key and day,
    however often a key is listed.
    """
    ends = (listings.withColumn("hasta", F.coalesce("hasta", F.lit(FOREVER))).where("key IS NOT NULL AND desde <= hasta")
            .groupBy("lista", "key", "desde").agg(F.max("hasta").alias("hasta")))
    earlier = Window.partitionBy("lista", "key").orderBy("desde").rowsBetween(Window.unboundedPreceding, -1)
    return (ends.withColumn("_before", F.max("hasta").over(earlier)).where("_before IS NULL OR hasta > _before")
            .select("lista", "key", "desde", F.greatest("desde", F.date_add("_before", 1)).alias("primero"), "hasta"))


def awards_while_listed(t: dict) -> DataFrame:
    """Awards made while the supplier was in public office ('pep', 'puesto'), fined ('multa') or
    struck off the company registry ('matricula'), judged on the award date.

    One row per award and list, with the earliest start among the listings in force and the
    days since. First and last day count. Awards without a date or a real supplier id are left out.
    """
    awards = (t["processes"].where(F.col("fecha_adjudicacion").isNotNull() & ~is_supplier_sentinel("id_nit_proveedor"))
              .select("id_proceso", "id_nit_proveedor", "nombre_proveedor", "fecha_adjudicacion").distinct())

    def listing(df: DataFrame, lista: str, key: str, since: str, until: Column | None = None) -> DataFrame:
        return df.select(F.lit(lista).alias("lista"), F.col(key).alias("key"), F.to_date(since).alias("desde"),
                         (F.lit(None) if until is None else until).cast("date").alias("hasta"))

    closed = t["companies"].where(F.col("tipo_estado_matricula") == ind.CANCELLED_STATUS)
    by_id = (listing(t["pep"], "pep", "id_nit_pep", "fecha_vinculacion", F.to_date("fecha_desvinculacion"))
             .unionByName(listing(t["sensitive_posts"], "puesto", "id_nit_identificacion", "fecha_vinculacion"))
             .unionByName(listing(closed, "matricula", "id_empresa", "fecha_cancelacion"))
             .unionByName(listing(closed, "matricula", "id_nit_empresa", "fecha_cancelacion")))
    by_name = listing(t["fines"], "multa", "nombre_contratista_sancionado", "fecha_registro_sanacion")
    periods = bounded_broadcasts({"id_nit_proveedor": separate_periods(by_id), "nombre_proveedor": separate_periods(by_name)})
    found = [listed_join(awards, column, own).where("fecha_adjudicacion BETWEEN primero AND hasta") for column, own in periods.items()]
    return (found[0].unionByName(found[1]).withColumn("dias", F.date_diff("fecha_adjudicacion", "desde"))
            .select("id_proceso", "id_nit_proveedor", "nombre_proveedor", "fecha_adjudicacion", "lista", "desde", "dias"))


# ---------------------------------------------------------------- split awards

def price_limits(limits: DataFrame) -> DataFrame:
    """The highest price per buyer, procurement modality and year, the smallest if several."""
    return (limits.select(F.struct(*[F.trim(F.col(c).cast("string")).alias(c) for c in ("nit_entidad", "modalidad_de_contratacion", "anio")]).alias("key"),
                          money("valor_maximo").alias("limite"))
            .groupBy("key").agg(F.min("limite").alias("limite")).where("limite IS NOT NULL"))


def split_awards(awards: DataFrame, limits: DataFrame, share: Decimal = Decimal("0.9"), gap_days: int = 30, least: int = 3) -> DataFrame:
    """Runs of awards from one buyer to one supplier, each priced just below the limit of its modality.

    ``awards`` are typed processes, ``limits`` the raw registry of price limits. An award is
    close to its limit from ``share`` of it on. Close awards form a run while each comes at most
    ``gap_days`` days after the one before; runs of ``least`` or more awards are returned.
    """
    own = keep_first(awards.select(*ind.PROCESS_COLUMNS, "tipo_contratacion"), ["id_proceso"], [*ind.process_order(), asc("tipo_contratacion")])
    own = own.where(~is_supplier_sentinel("id_nit_proveedor")).withColumn("_key", F.struct(
        F.col("id_nit_entidad").alias("nit_entidad"), F.col("tipo_contratacion").alias("modalidad_de_contratacion"),
        F.year("fecha_publicacion").cast("string").alias("anio")))
    group = ["id_nit_entidad", "id_nit_proveedor", "tipo_contratacion"]
    price = F.col("monto_precio_base")
    close = listed_join(own, "_key", bounded_broadcast(price_limits(limits))).where((price >= F.lit(share) * F.col("limite")) & (price < F.col("limite")))
    days = close.groupBy(*group, F.col("fecha_publicacion").alias("dia")).agg(F.count(F.lit(1)).alias("n"), F.sum(price).alias("monto"))
    in_order = Window.partitionBy(*group).orderBy("dia")
    new_run = F.coalesce((F.date_diff("dia", F.lag("dia").over(in_order)) > gap_days).cast("int"), F.lit(0))
    runs = days.withColumn("_new", new_run).withColumn("_run", F.sum("_new").over(in_order))
    return (runs.groupBy(*group, "_run")
            .agg(F.min("dia").alias("fecha_inicio"), F.max("dia").alias("fecha_fin"), F.sum("n").alias("adjudicaciones"),
                 F.sum("monto").cast("decimal(38,3)").alias("monto_total"))
            .where(F.col("adjudicaciones") >= least).drop("_run"))


# ---------------------------------------------------------------- bid rotation

def _turns(day: Window, contests: DataFrame) -> DataFrame:
    """Adds ``_turn``: whether the winner differs from that of the row before."""
    return contests.withColumn("_turn", F.coalesce((F.col("gano_a") != F.lag("gano_a").over(day)).cast("int"), F.lit(0)))


def bid_rotation_patterns(processes: DataFrame, offers: DataFrame) -> DataFrame:
    """Pairs of suppliers that contest the same portfolios of one buyer and each win some.

    Two suppliers contest a portfolio when one won it and the other bid on it; losers are not
    paired with each other. ``turnos`` counts how often the winner changes from one contested
    portfolio to the next, by publication date (unknown last), then portfolio id.
    """
    wins = (ind.dedup_processes(processes, "id_portafolio").where(F.col("id_portafolio").isNotNull() & ~is_supplier_sentinel("id_nit_proveedor"))
            .select("id_portafolio", "id_nit_entidad", F.col("id_nit_proveedor").alias("winner"), "fecha_publicacion"))
    bids = (offers.where(~is_supplier_sentinel("id_nit_proveedor"))
            .select(F.col("id_proceso_compra").alias("id_portafolio"), F.col("id_nit_proveedor").alias("bidder")).distinct())
    contests = (wins.join(bids, "id_portafolio").where("winner <> bidder")
                .select("id_nit_entidad", F.least("winner", "bidder").alias("proveedor_a"), F.greatest("winner", "bidder").alias("proveedor_b"),
                        "id_portafolio", F.coalesce("fecha_publicacion", F.lit(FOREVER)).alias("dia"), (F.col("winner") < F.col("bidder")).alias("gano_a")))
    pair = ["id_nit_entidad", "proveedor_a", "proveedor_b"]
    # changes of winner within a day, then between one day's last and the next day's first portfolio
    inside = _turns(Window.partitionBy(*pair, "dia").orderBy("id_portafolio"), contests)
    days = inside.groupBy(*pair, "dia").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("gano_a").alias("a"), F.sum("_turn").alias("turnos"),
        F.min_by("gano_a", "id_portafolio").alias("first"), F.max_by("gano_a", "id_portafolio").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*pair).orderBy("dia"))
    days = days.withColumn("turnos", F.col("turnos") + F.coalesce((F.col("first") != before).cast("int"), F.lit(0)))
    return (days.groupBy(*pair).agg(F.sum("n").alias("disputados"), F.sum("a").alias("ganados_a"), F.sum("turnos").alias("turnos"))
            .withColumn("ganados_b", F.col("disputados") - F.col("ganados_a")).where("ganados_a > 0 AND ganados_b > 0")
            .select(*pair, "disputados", "ganados_a", "ganados_b", "turnos"))


# ---------------------------------------------------------------- red flags per buyer

def buyer_red_flags(t: dict) -> DataFrame:
    """Every buyer with its awards, their base amount and how many of them raise each red flag.

    An award counts once per flag, however much evidence there is. ``grupos_repetidos`` counts
    the buyer's supplier-years with repeat awards instead.
    """
    p, offers = t["processes"], t["offers"]
    awards = stored(ind.awarded(p), "awards")
    bidders = offers.where("id_proceso_compra IS NOT NULL").select("id_proceso_compra", "id_nit_proveedor").dropna().distinct()
    evidence = {
        "ofertas_costosas": ("id_proceso", ind.costly_offer_evidence(p, offers).select("id_proceso")),
        "entregas_incompletas": ("id_proceso", ind.short_delivery_contracts(p, t["deliveries"]).select("id_proceso")),
        "oferente_unico": ("id_portafolio", bidders.groupBy("id_proceso_compra").count().where("count = 1").select("id_proceso_compra")),
    }
    rows = awards
    for name, (column, found) in evidence.items():
        found = stored(found.toDF("_key").distinct(), "evidence")  # a plain side, so that a hot key can be split
        rows = rows.join(found, rows[column] == found["_key"], "left").withColumn(name, F.col("_key").isNotNull()).drop("_key")
    listed = an.supplier_risk_profile(t).where("listas >= 1").select(F.col("id_nit_proveedor").alias("key"))
    rows = flag(rows, "id_nit_proveedor", bounded_broadcast(listed), "proveedor_listado")
    flags = ["ofertas_costosas", "entregas_incompletas", "proveedor_listado", "oferente_unico"]
    buyers = rows.groupBy("id_nit_entidad").agg(F.count(F.lit(1)).alias("adjudicaciones"), F.sum("monto_precio_base").cast("decimal(38,3)").alias("monto_total"),
                                                *[F.count_if(name).alias(name) for name in flags])
    repeated = (ind.repeat_award_groups_all(p).where(F.col("cantidad_asignadas") >= ind.REPEAT_AWARD_THRESHOLD)
                .groupBy(F.col("id_nit_entidad").alias("_buyer")).agg(F.count(F.lit(1)).alias("_groups")))
    return (buyers.join(repeated, F.col("id_nit_entidad") == F.col("_buyer"), "left")
            .select("id_nit_entidad", "adjudicaciones", "monto_total", F.coalesce("_groups", F.lit(0)).alias("grupos_repetidos"), *flags))
