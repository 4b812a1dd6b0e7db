"""Per-contract alerts: screen incoming contract events against eight watchlist rules.

Each event (one per contract id, see :func:`dedup_events`) gets one ``Si``/``No`` row
per rule; the repeat-award rule skips events whose supplier id is NULL or a placeholder.
The same functions run on batch DataFrames and on streaming DataFrames (the stream side
is always the events; registries are static key sets).

All eight rules are answered in one pass over the events: each registry becomes a
distinct key set, each key set adds one boolean column through a left join (broadcast
when the key set is proven small), and the eight flags are turned into rows with
``inline`` over an array of structs. No rule re-reads the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veeduria.functions.cleaning import event_time, is_supplier_sentinel
from veeduria.operators.matching import DEFAULT_BROADCAST_ROWS, asc, bounded_broadcasts, desc, flag, keep_first
from veeduria.plans import indicators as ind
from veeduria.session import stored

EVENT_COLUMNS = [
    "event_date", "event_time", "id_no_contrato", "id_nit_entidad", "id_nit_proveedor", "id_nit_empresa",
    "id_portafolio", "nombre_proveedor", "nombre_responsable_fiscal", "monto_contrato",
]
ALERT_COLUMNS = [
    "id_no_contrato", "nombre_grupo_indicador", "nombre_indicador", "tipo_alerta_irregularidad",
    "monto_contrato", "window", "fecha_ejecucion",
]
WINDOW = "5 minutes"
# A buyer-supplier pair with this many earlier awards makes a new award suspicious.
REPEAT_AWARD_HISTORY = 2

# rule -> (indicator whose labels it shares, event column it tests)
RULES = {
    "repeat_awards": ("repeat_awards", None),
    "inactive_supplier": ("inactive_suppliers", "id_nit_empresa"),
    "pep": ("pep_suppliers", "id_nit_proveedor"),
    "sensitive_post": ("sensitive_posts", "id_nit_proveedor"),
    "cancelled_contractor": ("cancelled_contractors", "id_nit_proveedor"),
    "fined": ("fined_suppliers", "nombre_proveedor"),
    "unfinished_works": ("unfinished_works", "nombre_proveedor"),
    "fiscal_liability": ("fiscal_liability", "nombre_responsable_fiscal"),
}


def timed_events(events: DataFrame) -> DataFrame:
    """Events with their wall-clock time ``hora_evento``; events without one are dropped."""
    return events.withColumn("hora_evento", event_time()).where(F.col("hora_evento").isNotNull())


def event_order() -> list[Column]:
    """Which copy of a contract event counts: earliest, then the larger amount."""
    return [asc("hora_evento"), desc("monto_contrato")] + [
        asc(c) for c in EVENT_COLUMNS if c not in ("id_no_contrato", "monto_contrato")]


def dedup_events(events: DataFrame, by_day: bool = False) -> DataFrame:
    """One event per contract id, or per contract id and event day, with ``hora_evento``."""
    keys = ["id_no_contrato", "event_date"] if by_day else ["id_no_contrato"]
    return keep_first(timed_events(events.select(*EVENT_COLUMNS)), keys, event_order())


def repeat_pairs(processes: DataFrame, history: int = REPEAT_AWARD_HISTORY) -> DataFrame:
    """Buyer-supplier pairs already holding ``history`` or more awards (any year)."""
    return (ind.awarded(processes).groupBy("id_nit_entidad", "id_nit_proveedor").count()
            .where(F.col("count") >= history)
            .select(F.col("id_nit_entidad").alias("_pair_buyer"), F.col("id_nit_proveedor").alias("_pair_supplier")))


def registry_keys(t: dict, rules=None, max_rows: int = DEFAULT_BROADCAST_ROWS, keep: bool = False) -> dict:
    """Key set of every rule, from typed tables keyed by dataset name. Registry key sets
    are broadcast when proven small (all sizes checked in one job). With ``keep`` all key
    sets are stored first, so that using them again does not read the registries again."""
    rules = list(RULES) if rules is None else rules
    build = {
        "repeat_awards": lambda: repeat_pairs(t["processes"]),
        "inactive_supplier": lambda: ind.cancelled_company_ids(t["companies"]),
        "pep": lambda: ind.key_set(t["pep"], "id_nit_pep"),
        "sensitive_post": lambda: ind.key_set(t["sensitive_posts"], "id_nit_identificacion"),
        "cancelled_contractor": lambda: ind.legal_rep_ids(t["cancelled_contracts"]),
        "fined": lambda: ind.sanctioned_names(t["fines"]),
        "unfinished_works": lambda: ind.unfinished_work_names(t["unfinished_works"]),
        "fiscal_liability": lambda: ind.fiscal_names(t["fiscal_liability"]),
    }
    # the pair table grows with the process data and is joined by shuffle; as a stored table it
    # is a plain side of that join, so adaptive execution can split the events of a hot pair
    sets = {r: stored(build[r](), "registry-keys") if keep or r == "repeat_awards" else build[r]() for r in rules}
    keys = sets | bounded_broadcasts({r: df for r, df in sets.items() if r != "repeat_awards"}, max_rows)
    return {r: keys[r] for r in rules}


def flag_events(events: DataFrame, keys: dict) -> DataFrame:
    """Adds one boolean column ``hit_<rule>`` per rule in ``keys``."""
    out = events
    for rule, key_df in keys.items():
        if rule == "repeat_awards":
            pairs = key_df.withColumn("_pair_hit", F.lit(True))
            out = (out.join(pairs, (out["id_nit_entidad"] == pairs["_pair_buyer"])
                            & (out["id_nit_proveedor"] == pairs["_pair_supplier"]), "left")
                   .withColumn("hit_repeat_awards", F.coalesce(F.col("_pair_hit"), F.lit(False)))
                   .drop("_pair_buyer", "_pair_supplier", "_pair_hit"))
        else:
            out = flag(out, RULES[rule][1], key_df, f"hit_{rule}")
    return out


def alert_rows(flagged: DataFrame, rules) -> DataFrame:
    """Turns the ``hit_<rule>`` columns into one alert row per event and rule."""
    entries = []
    for rule in rules:
        group, label = ind.LABELS[RULES[rule][0]]
        entry = F.struct(F.lit(group).alias("nombre_grupo_indicador"), F.lit(label).alias("nombre_indicador"),
                         F.when(F.col(f"hit_{rule}"), "Si").otherwise("No").alias("tipo_alerta_irregularidad"))
        if rule == "repeat_awards":
            entry = F.when(~is_supplier_sentinel("id_nit_proveedor"), entry)
        entries.append(entry)
    w = F.window("hora_evento", WINDOW)
    return (flagged
            .select("id_no_contrato", "monto_contrato", "hora_evento", F.array_compact(F.array(*entries)).alias("_a"))
            .select("id_no_contrato", F.inline("_a"), F.col("monto_contrato").cast("decimal(30,3)").alias("monto_contrato"),
                    F.struct(w.start.alias("start"), w.end.alias("end")).alias("window"),
                    F.col("hora_evento").alias("fecha_ejecucion"))
            .select(*ALERT_COLUMNS))


def screen(events: DataFrame, t: dict, rules=None, deduplicate: bool = True,
           max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Alert rows for ``events`` under ``rules`` (default all eight).

    ``events`` are raw contract events; with ``deduplicate`` they are first reduced to
    one event per contract id. Pass ``deduplicate=False`` for events already reduced
    (they must carry ``hora_evento``).
    """
    rules = list(RULES) if rules is None else list(rules)
    e = dedup_events(events) if deduplicate else events
    return alert_rows(flag_events(e, registry_keys(t, rules, max_rows)), rules)


def alert_feed(events: DataFrame, t: dict) -> DataFrame:
    return screen(events, t)


def alerts_by_day(events: DataFrame, t: dict) -> DataFrame:
    """Every event day screened on its own: the alert feed with its day ``dia`` in front. A
    contract sent on two days has rows under both."""
    alerts = screen(dedup_events(events, by_day=True), t, deduplicate=False)
    return alerts.select(F.to_date("fecha_ejecucion").alias("dia"), *ALERT_COLUMNS)


def daily_summary(alerts: DataFrame) -> DataFrame:
    """Alerts per event day and indicator: rows, ``Si`` rows and the ``Si`` amount."""
    si = F.col("tipo_alerta_irregularidad") == "Si"
    return (alerts.groupBy(F.to_date("fecha_ejecucion").alias("dia"), "nombre_indicador")
            .agg(F.first("nombre_grupo_indicador").alias("nombre_grupo_indicador"),
                 F.count(F.lit(1)).alias("eventos"),
                 F.count_if(si).alias("alertas_si"),
                 F.sum(F.when(si, F.col("monto_contrato"))).cast("decimal(38,3)").alias("monto_si"))
            .select("dia", "nombre_grupo_indicador", "nombre_indicador", "eventos", "alertas_si", "monto_si"))

