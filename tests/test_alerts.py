"""Alert rules on hand-made events (all values made up)."""

from __future__ import annotations

from decimal import Decimal

from veeduria.plans import alerts as al

from compare import same_rows
from rows import companies, event, events, one_column, process, processes


def rules_of(rows):
    return {r.nombre_indicador: r.tipo_alerta_irregularidad for r in rows}


def registries(spark, history):
    return {
        "processes": processes(spark, [process(f"CO1.REQ.0000000{i}") for i in range(history)] or
                               [process("CO1.REQ.00000009", supplier="otro")]),
        "companies": companies(spark, [("900000002", "800", "CANCELADA")]),
        "pep": one_column(spark, "pep", "numero_documento", ["123"]),
        "sensitive_posts": one_column(spark, "sensitive_posts", "identificacion_funcionario", ["123"]),
        "cancelled_contracts": one_column(spark, "cancelled_contracts", "identificaci_n_representante", ["123"]),
        "fines": one_column(spark, "fines", "nombre_proveedor_objeto_de_la_multa", ["otro"]),
        "unfinished_works": one_column(spark, "unfinished_works", "nombre_2006", ["otro"]),
        "fiscal_liability": spark.createDataFrame([("NADIE", None)], "responsable_fiscal string, r string"),
    }


def fiscal(spark, t):
    from veeduria.plans.datasets import normalize
    from rows import AS_OF
    t = dict(t)
    t["fiscal_liability"] = normalize(t["fiscal_liability"], "fiscal_liability", AS_OF)
    return t


def test_repeat_award_needs_two_earlier_awards_and_reports_own_amount(spark):
    for history, expected in [(1, "No"), (2, "Si")]:
        t = fiscal(spark, registries(spark, history))
        out = al.screen(events(spark, [event("CO1.REQ.10000001", amount="50")]), t).collect()
        hit = [r for r in out if r.nombre_indicador == "abuso de la contratación"]
        assert [(r.tipo_alerta_irregularidad, r.monto_contrato) for r in hit] == [(expected, Decimal("50.000"))]


def test_placeholder_supplier_gets_seven_rows(spark):
    t = fiscal(spark, registries(spark, 2))
    out = al.screen(events(spark, [event("CO1.REQ.10000001", supplier="No Adjudicado")]), t).collect()
    assert len(out) == 7 and "abuso de la contratación" not in rules_of(out)


def test_company_id_matches_either_registry_id(spark):
    t = fiscal(spark, registries(spark, 0))
    for company in ["900000002", "800"]:
        out = rules_of(al.screen(events(spark, [event("CO1.REQ.1", company=company)]), t).collect())
        assert out["contratos con proveedores inactivos"] == "Si"


def test_same_event_twice_gives_one_row_per_rule(spark):
    t = fiscal(spark, registries(spark, 2))
    e = events(spark, [event("CO1.REQ.1"), event("CO1.REQ.1")])
    assert len(al.screen(e, t).collect()) == 8


def test_earliest_copy_wins_then_larger_amount(spark):
    t = fiscal(spark, registries(spark, 0))
    e = events(spark, [event("CO1.REQ.1", time="101500", amount="5"), event("CO1.REQ.1", time="101000", amount="7"),
                       event("CO1.REQ.1", time="101000", amount="9")])
    got = {r.monto_contrato for r in al.screen(e, t).collect()}
    assert got == {Decimal("9.000")}


def test_event_without_valid_time_is_skipped(spark):
    t = fiscal(spark, registries(spark, 0))
    assert al.screen(events(spark, [event("CO1.REQ.1", time="250000")]), t).count() == 0


def test_feed_does_not_depend_on_repeats_or_order(spark, small_dir):
    from veeduria import queries as q
    from veeduria.sources.exports import read_export
    t = q._typed(spark, small_dir, "processes", *q.REGISTRIES)
    ev = read_export(spark, small_dir, "eventos_contrato")
    base = al.alert_feed(ev, t).collect()
    shuffled = ev.unionByName(ev.sample(0.3, seed=3)).repartition(5)
    assert same_rows(al.alert_feed(shuffled, t).collect(), base)


def test_salted_registry_keys_give_the_same_alerts(spark, small_dir):
    from veeduria import queries as q
    from veeduria.sources.exports import read_export
    t = q._typed(spark, small_dir, "processes", *q.REGISTRIES)
    ev = read_export(spark, small_dir, "eventos_contrato")
    assert same_rows(al.screen(ev, t, max_rows=0).collect(), al.screen(ev, t).collect())
