"""Ready-to-run jobs over a folder of raw exports.

Each function takes a ``SparkSession`` and the folder that holds the raw export tables
(``procesos.parquet``, ``ofertas.parquet``, ...) and returns a DataFrame. The run date of
indicators defaults to today in America/Bogota.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from veeduria.plans import alerts as al
from veeduria.plans import analytics as an
from veeduria.plans import indicators as ind
from veeduria.plans import investigations as inv
from veeduria.plans.datasets import EXPORT_TABLES, normalize
from veeduria.plans import jobs
from veeduria.session import scratch_dir
from veeduria.sources import lake
from veeduria.sources.exports import EVENT_SCHEMA, EVENTS_TABLE, read_export, typed_exports
from veeduria.streaming import events as ev

BOGOTA = ZoneInfo("America/Bogota")


def today() -> dt.date:
    """Run date: the current date in America/Bogota."""
    return dt.datetime.now(BOGOTA).date()


def _typed(spark, root, *names, as_of=None):
    return typed_exports(spark, root, as_of or today(), list(names))


def _events(spark, root) -> DataFrame:
    return read_export(spark, root, EVENTS_TABLE)


# ---------------------------------------------------------------- normalisers

def _etl(dataset: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        as_of, lake_root = today(), scratch_dir(spark, "snapshots")
        jobs.load_snapshots(spark, root, lake_root, as_of, [dataset])
        return lake.read_snapshot(spark, lake_root, dataset, as_of)
    run.__name__ = f"normalize_{dataset}"
    run.__doc__ = f"Stores the {dataset.replace('_', ' ')} export as today's typed snapshot and returns its rows."
    return run


normalize_processes = _etl("processes")
normalize_offers = _etl("offers")
normalize_cancelled_contracts = _etl("cancelled_contracts")
normalize_companies = _etl("companies")
normalize_pep = _etl("pep")
normalize_sensitive_posts = _etl("sensitive_posts")
normalize_fines = _etl("fines")
normalize_unfinished_works = _etl("unfinished_works")
normalize_fiscal_liability = _etl("fiscal_liability")
normalize_deliveries = _etl("deliveries")
normalize_suppliers = _etl("suppliers")
normalize_pae_processes = _etl("pae_processes")
normalize_store_orders = _etl("store_orders")


# ---------------------------------------------------------------- indicators

def _stored_results(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """Writes summary rows as dated JSON results and returns them as stored."""
    lake_root = scratch_dir(spark, "results")
    lake.write_results(summary, lake_root)
    return lake.read_results(spark, lake_root)


def _indicator(name: str, *datasets: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        as_of = today()
        return _stored_results(spark, ind.indicator(name, _typed(spark, root, "processes", *datasets, as_of=as_of), as_of))
    run.__name__ = name
    run.__doc__ = f"Computes and stores the summary row of the '{ind.LABELS[name][1]}' indicator over the exports in ``root``."
    return run


repeat_awards = _indicator("repeat_awards")
costly_offers = _indicator("costly_offers", "offers")
inactive_suppliers = _indicator("inactive_suppliers", "companies")
pep_suppliers = _indicator("pep_suppliers", "pep")
sensitive_posts = _indicator("sensitive_posts", "sensitive_posts")
cancelled_contractors = _indicator("cancelled_contractors", "cancelled_contracts")
short_deliveries = _indicator("short_deliveries", "deliveries")
fined_suppliers = _indicator("fined_suppliers", "fines")
unfinished_works = _indicator("unfinished_works", "unfinished_works")
fiscal_liability = _indicator("fiscal_liability", "fiscal_liability")


def indicator_report(spark: SparkSession, root: str) -> DataFrame:
    """Computes and stores the ten indicator rows of one run."""
    as_of = today()
    return _stored_results(spark, ind.indicator_report(typed_exports(spark, root, as_of), as_of))


def dedup_processes(spark: SparkSession, root: str) -> DataFrame:
    """One row per process id: the copy with the highest base price (a total order breaks ties)."""
    return ind.dedup_processes(_typed(spark, root, "processes")["processes"])


def repeat_award_groups(spark: SparkSession, root: str) -> DataFrame:
    """Buyer-supplier-year groups with three or more awards, largest first."""
    return ind.repeat_award_groups(_typed(spark, root, "processes")["processes"])


def costly_offer_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Portfolios whose cheapest bid came from another supplier below the awarded amount."""
    t = _typed(spark, root, "processes", "offers")
    return ind.costly_offer_evidence(t["processes"], t["offers"])


def short_delivery_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts with short delivery lines, joined by serial to their processes."""
    t = _typed(spark, root, "processes", "deliveries")
    return ind.short_delivery_contracts(t["processes"], t["deliveries"])


REGISTRIES = ("companies", "pep", "sensitive_posts", "cancelled_contracts", "fines", "unfinished_works",
              "fiscal_liability")


def watchlist_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every process row a watchlist indicator counts, tagged with the indicator label."""
    return ind.watchlist_matches(_typed(spark, root, "processes", *REGISTRIES))


# ---------------------------------------------------------------- alerts

def _alert(rule: str, *datasets: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return al.screen(_events(spark, root), _typed(spark, root, *datasets), [rule])
    run.__name__ = f"alert_{rule}"
    run.__doc__ = f"One '{rule.replace('_', ' ')}' alert row per incoming contract."
    return run


alert_repeat_awards = _alert("repeat_awards", "processes")
alert_inactive_supplier = _alert("inactive_supplier", "companies")
alert_pep = _alert("pep", "pep")
alert_sensitive_post = _alert("sensitive_post", "sensitive_posts")
alert_cancelled_contractor = _alert("cancelled_contractor", "cancelled_contracts")
alert_fined = _alert("fined", "fines")
alert_unfinished_works = _alert("unfinished_works", "unfinished_works")
alert_fiscal_liability = _alert("fiscal_liability", "fiscal_liability")


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every incoming contract screened against all eight rules."""
    return al.alert_feed(_events(spark, root), _typed(spark, root, "processes", *REGISTRIES))


def alert_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per event day and indicator: events screened, 'Si' alerts and their amount."""
    return al.daily_summary(alert_feed(spark, root))


# ---------------------------------------------------------------- analytics

def cheapest_offer_per_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """The cheapest bid of every portfolio (unknown amounts last) with the bid count."""
    return an.cheapest_offer_per_portfolio(_typed(spark, root, "offers")["offers"])


def portfolio_bid_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bids, distinct bidders and bid range per portfolio."""
    return an.portfolio_bid_summary(_typed(spark, root, "offers")["offers"])


def top_bidders(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers with the most bids (rank <= 20, ties at the cut kept)."""
    return an.top_bidders(_typed(spark, root, "offers")["offers"])


def approx_distinct_bidders_per_buyer(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bidders per buying entity (sketch estimate, exact when small)."""
    return an.approx_distinct_bidders_per_buyer(_typed(spark, root, "offers")["offers"])


def co_bidding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers grouped into connected components of co-bidding on portfolios."""
    return an.co_bidding_groups(_typed(spark, root, "offers")["offers"])


def buyer_supplier_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer and year: awards, suppliers and the top supplier's share."""
    return an.buyer_supplier_concentration(_typed(spark, root, "processes")["processes"])


def award_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile awarded amount per year."""
    return an.award_amount_quantiles(_typed(spark, root, "processes")["processes"])


def supplier_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each awarded supplier with its awards, base amount and watchlist flags."""
    return an.supplier_risk_profile(_typed(spark, root, "processes", *REGISTRIES))


def delivery_shortfall_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Short-delivery contracts, lines and distinct amounts per supplier."""
    return an.delivery_shortfall_by_supplier(short_delivery_contracts(spark, root))


# ---------------------------------------------------------------- investigations

def misspelt_sanction_matches(spark: SparkSession, root: str) -> DataFrame:
    """Sanctioned names that an awarded supplier bears in another spelling or with one typing error."""
    return inv.misspelt_sanction_matches(_typed(spark, root, "processes", "fines", "unfinished_works", "fiscal_liability"))


LISTING_DATES = {
    "processes": ["id_proceso", "id_nit_proveedor", "nombre_proveedor", "fecha_adjudicacion"],
    "pep": ["id_nit_pep", "fecha_vinculacion", "fecha_desvinculacion"],
    "sensitive_posts": ["id_nit_identificacion", "fecha_vinculacion"],
    "fines": ["nombre_contratista_sancionado", "fecha_registro_sanacion"],
    "companies": ["id_empresa", "id_nit_empresa", "tipo_estado_matricula", "fecha_cancelacion"],
}


def awards_while_listed(spark: SparkSession, root: str) -> DataFrame:
    """Awards made while the supplier was in public office, already fined or already struck off."""
    return inv.awards_while_listed(typed_exports(spark, root, today(), list(LISTING_DATES), LISTING_DATES))


def split_awards(spark: SparkSession, root: str) -> DataFrame:
    """Runs of awards from one buyer to one supplier, each just below its modality's price limit."""
    columns = [*ind.PROCESS_COLUMNS, "tipo_contratacion"]
    own, meals = (normalize(read_export(spark, root, table), "processes", today(), columns) for table in ("procesos", "pae_processes"))
    return inv.split_awards(own.unionByName(meals), read_export(spark, root, "umbrales_modalidad"))


def bid_rotation_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of suppliers that bid on the same portfolios of one buyer and take turns winning."""
    t = _typed(spark, root, "processes", "offers")
    return inv.bid_rotation_patterns(t["processes"], t["offers"])


def buyer_red_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer with the number of its awards that raise each red flag."""
    return inv.buyer_red_flags(_typed(spark, root, "processes", "offers", "deliveries", *REGISTRIES))


# ---------------------------------------------------------------- end-to-end jobs

def weekly_indicator_run(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots, indicators, stored results and the published serving table for today,
    in a fresh lake under the cluster's shared folder."""
    return jobs.weekly_run(spark, root, scratch_dir(spark, "weekly"), today())


def programme_purchase_screening(spark: SparkSession, root: str) -> DataFrame:
    """Stores school-meal processes, online-store orders and suppliers, and screens the purchases
    against the seven watchlists."""
    return jobs.programme_purchase_screening(spark, root, scratch_dir(spark, "programmes"), today())


def rescreen_day(spark: SparkSession, root: str) -> DataFrame:
    """Re-screens the newest event day against the newest registry snapshots."""
    lake_root = scratch_dir(spark, "rescreen")
    jobs.load_snapshots(spark, root, lake_root, today(), jobs.ALERT_REGISTRIES)
    events = _events(spark, root)
    return jobs.rescreen_day(spark, events, lake_root, jobs.newest_event_day(events), f"{lake_root}/alerts")


def event_day_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Rewrites the typed copy of the newest event day from the landed events."""
    events = _events(spark, root)
    return jobs.rewrite_event_day(spark, events, scratch_dir(spark, "event-days"), jobs.newest_event_day(events))


# ---------------------------------------------------------------- streams

def _event_stream(spark, root):
    # as a pattern, the path may name a single file as well as a folder of files; with the base
    # path, the names of its subfolders count as columns
    return ev.read_event_stream(spark, f"{root.rstrip('/')}/{{{EVENTS_TABLE}}}.parquet", "parquet",
                                stored=_events(spark, root).schema, basePath=root)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Runs the checkpointed ingest stream over the landed events until caught up and
    returns the typed events it wrote."""
    base = scratch_dir(spark, "ingest")
    ev.run_to_end(ev.start_ingest(_event_stream(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{base}/out")


def stream_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Runs the deduplicating event stream until caught up and returns one event per contract."""
    base = scratch_dir(spark, "dedup")
    ev.run_to_end(ev.start_dedup(_event_stream(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return ev.read_first_events(spark, f"{base}/out")


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Runs the one-query alert stream until caught up and returns the alerts written."""
    base = scratch_dir(spark, "alerts")
    registries = _typed(spark, root, "processes", *REGISTRIES)
    ev.run_to_end(ev.start_alerts(_event_stream(spark, root), registries, f"{base}/out", f"{base}/checkpoint"))
    return ev.read_alerts(spark, f"{base}/out", f"{base}/checkpoint")


def alerts_with_fresh_registries(spark: SparkSession, root: str) -> DataFrame:
    """Alert stream whose micro-batches read the newest registry snapshots of a lake."""
    base = scratch_dir(spark, "fresh-alerts")
    jobs.load_snapshots(spark, root, f"{base}/lake", today(), jobs.ALERT_REGISTRIES)

    def newest():
        return lake.latest_snapshots(spark, f"{base}/lake", jobs.ALERT_REGISTRIES)

    ev.run_to_end(ev.start_alerts_with_fresh_registries(_event_stream(spark, root), newest, f"{base}/out",
                                                        f"{base}/checkpoint"))
    return ev.read_alerts(spark, f"{base}/out", f"{base}/checkpoint")


def stream_window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per contract and 5-minute window totals from the window stream, run until caught up;
    events count however late they arrive."""
    base = scratch_dir(spark, "windows")
    ev.run_to_end(ev.start_window_updates(_event_stream(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return ev.read_window_totals(spark, f"{base}/out")


def late_event_drops(spark: SparkSession, root: str) -> DataFrame:
    """Events a 5-minute event-time watermark would discard as late, with the watermark."""
    return ev.late_events(_events(spark, root))


# ---------------------------------------------------------------- audits
