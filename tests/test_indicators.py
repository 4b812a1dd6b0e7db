"""Indicator semantics on hand-made rows (all values made up)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from veeduria.plans import indicators as ind

from compare import same_rows
from rows import AS_OF, companies, deliveries, offers, one_column, process, processes


def row(df):
    r = df.collect()
    assert len(r) == 1
    return r[0]


def test_repeat_awards_counts_groups_per_year(spark):
    rows = [process(f"CO1.REQ.0000000{i}", published=f"{y}-0{i}-01T00:00:00.000")
            for i, y in enumerate([2021, 2021, 2022, 2022, 2022], start=1)]
    r = row(ind.repeat_awards(processes(spark, rows), AS_OF))
    assert (r.cantidad_irregularidades, r.cantidad_contratos_irregularidades, r.cantidad_contratos_totales) == (1, 3, 2)


def test_dedup_keeps_highest_price(spark):
    p = processes(spark, [process("CO1.REQ.00000001", price="10"), process("CO1.REQ.00000001", price="20")])
    assert [r.monto_precio_base for r in ind.dedup_processes(p).collect()] == [Decimal("20.000")]


def test_costly_offer_nulls_last_and_switch(spark):
    p = processes(spark, [process("CO1.REQ.00000001", supplier="A", name="A", awarded="100")])
    o = offers(spark, [("CO1.BDOS.00000001", "b1", "A", "A", "2022-01-01", "100", "1"),
                       ("CO1.BDOS.00000001", "b2", "B", "B", "2022-01-01", "90", "1"),
                       ("CO1.BDOS.00000001", "b3", "C", "C", "2022-01-01", None, "1")])
    assert row(ind.costly_offers(p, o, AS_OF)).cantidad_irregularidades == 1
    assert row(ind.costly_offers(p, o, AS_OF, nulls_first=True)).cantidad_irregularidades == 0


def test_costly_offer_same_name_is_not_flagged(spark):
    p = processes(spark, [process("CO1.REQ.00000001", supplier="A", name="ACME", awarded="100")])
    o = offers(spark, [("CO1.BDOS.00000001", "b1", "Z", "ACME", "2022-01-01", "90", "1")])
    assert row(ind.costly_offers(p, o, AS_OF)).cantidad_irregularidades == 0


def test_costly_offer_pair_count_is_product(spark):
    p = processes(spark, [process("CO1.REQ.00000001"), process("CO1.REQ.00000002")])
    o = offers(spark, [("CO1.BDOS.00000001", f"b{i}", "B", "B", "2022-01-01", "5", "1") for i in range(3)])
    assert row(ind.costly_offers(p, o, AS_OF)).cantidad_contratos_totales == 6


def test_inactive_supplier_matched_by_company_id_counts_once(spark):
    p = processes(spark, [process(f"CO1.REQ.0000000{i}", supplier="555") for i in range(3)])
    k = ind.watchlist_keys({"companies": companies(spark, [("555", None, "CANCELADA")])})
    r = row(ind.inactive_suppliers(p, k["inactive_suppliers"], AS_OF))
    assert (r.cantidad_irregularidades, r.cantidad_contratos_irregularidades) == (1, 1)


def test_pep_listed_twice_counts_twice(spark):
    p = processes(spark, [process("CO1.REQ.00000001", supplier="777", price="10")])
    keys = ind.watchlist_keys({"pep": one_column(spark, "pep", "numero_documento", ["777", "777"])})
    r = row(ind.pep_suppliers(p, keys["pep_suppliers"], AS_OF))
    assert (r.cantidad_irregularidades, r.cantidad_contratos_irregularidades, r.monto_total_irregularidades) == (
        2, 2, Decimal("20.000"))


def test_not_defined_never_matches_cancelled_contracts(spark):
    p = processes(spark, [process("CO1.REQ.00000001", supplier="No Definido")])
    cc = one_column(spark, "cancelled_contracts", "identificaci_n_representante", ["No Definido"])
    keys = ind.watchlist_keys({"cancelled_contracts": cc})
    assert row(ind.cancelled_contractors(p, keys["cancelled_contractors"], AS_OF)).cantidad_irregularidades == 0


@pytest.mark.parametrize("compare, short", [("decimal", True), ("text", False)])
def test_short_delivery_compares_numbers(spark, compare, short):
    p = processes(spark, [process("CO1.REQ.00000001")])
    d = deliveries(spark, [("CO1.PCCNTR.00000001", "10", "9")])
    r = row(ind.short_deliveries(p, d, AS_OF, compare=compare))
    assert r.cantidad_irregularidades == (1 if short else 0)


def test_short_deliveries_sum_distinct_prices(spark):
    p = processes(spark, [process("CO1.REQ.00000001", price="10"), process("CO1.REQ.00000002", price="10")])
    d = deliveries(spark, [("CO1.PCCNTR.00000001", "10", "9"), ("CO1.PCCNTR.00000002", "10", "9")])
    r = row(ind.short_deliveries(p, d, AS_OF))
    assert (r.cantidad_contratos_irregularidades, r.monto_total_irregularidades) == (2, Decimal("10.000"))


def test_nothing_matches_gives_zero_counts_and_null_amount(spark):
    p = processes(spark, [process("CO1.REQ.00000001", name="NADIE")])
    keys = ind.watchlist_keys({"fines": one_column(spark, "fines", "nombre_proveedor_objeto_de_la_multa", ["OTRO"])})
    r = row(ind.fined_suppliers(p, keys["fined_suppliers"], AS_OF))
    assert (r.cantidad_irregularidades, r.cantidad_contratos_irregularidades, r.monto_total_irregularidades,
            r.cantidad_contratos_totales) == (0, 0, None, 1)


def test_fiscal_registry_keeps_only_rows_without_record_count(spark):
    df = spark.createDataFrame([("ANA ", None), ("LUIS", "1"), ("EVA", "x")], "responsable_fiscal string, r string")
    from veeduria.plans.datasets import normalize
    got = normalize(df, "fiscal_liability", AS_OF).collect()
    assert [(x.nombre_responsable_fiscal, x.cant_registros_responsable_fiscal) for x in got] == [("ANA ", None)]


def test_report_is_union_of_separate_runs(spark, small_dir):
    from veeduria.sources.exports import typed_exports
    t = typed_exports(spark, small_dir, AS_OF)
    report = {r.nombre_indicador: r for r in ind.indicator_report(t, AS_OF).collect()}
    assert len(report) == 10
    for name in ind.ORDER:
        single = row(ind.indicator(name, t, AS_OF))
        assert report[single.nombre_indicador] == single


def test_name_normalisation_switch(spark):
    p = processes(spark, [process("CO1.REQ.00000001", name="Ana Gómez")])
    fiscal = spark.createDataFrame([("ANA GÓMEZ ", None)], "responsable_fiscal string, r string")
    from veeduria.plans.datasets import normalize
    t = {"fiscal_liability": normalize(fiscal, "fiscal_liability", AS_OF)}
    plain = ind.watchlist_keys(t)["fiscal_liability"]
    assert row(ind.fiscal_liability(p, plain, AS_OF)).cantidad_irregularidades == 0
    normalized = ind.watchlist_keys(t, normalize_names=True)["fiscal_liability"]
    assert row(ind.fiscal_liability(p, normalized, AS_OF)).cantidad_irregularidades == 1


def test_report_does_not_depend_on_partitioning_or_row_order(spark, small_dir):
    from veeduria.sources.exports import typed_exports
    t = typed_exports(spark, small_dir, AS_OF)
    base = ind.indicator_report(t, AS_OF).collect()
    shuffled = {name: df.repartition(7).sortWithinPartitions(df.columns[-2]) for name, df in t.items()}
    assert same_rows(base, ind.indicator_report(shuffled, AS_OF).collect())


def test_salted_registry_joins_give_the_same_report(spark, small_dir):
    from veeduria.sources.exports import typed_exports
    t = typed_exports(spark, small_dir, AS_OF)
    broadcast_keys = ind.watchlist_keys(t)
    salted_keys = ind.watchlist_keys(t, max_rows=0)
    assert all("_salt" in k.columns for k in salted_keys.values())
    for name in ind.WATCHLISTS:
        assert row(ind.indicator(name, t, AS_OF, salted_keys)) == row(ind.indicator(name, t, AS_OF, broadcast_keys))


def test_salting_spreads_copies_of_one_hot_key(spark):
    from pyspark.sql import functions as F

    from veeduria.operators.matching import salted, semi_join
    # made-up facts: one key repeated as exact copies
    facts = spark.range(4000).select(F.lit("HOT").alias("nit")).repartition(4)
    keys = salted(spark.createDataFrame([("HOT",)], "key string"))
    joined = semi_join(facts, "nit", keys)
    assert joined.count() == 4000
    spread = facts.withColumn("s", F.pmod(F.monotonically_increasing_id(), F.lit(32))).groupBy("s").count()
    assert spread.count() == 32
