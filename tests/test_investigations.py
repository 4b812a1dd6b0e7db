"""Investigations on small made-up rows that the export tables do not hold."""

import datetime as dt
import itertools
import random
import string

from pyspark.sql import functions as F

from veeduria.plans import investigations as inv

from rows import one_column, processes, process

DAY = dt.date(2022, 1, 1)


def later(days):
    return None if days is None else DAY + dt.timedelta(days)


def test_near_names_match_all_pairs(spark):
    rng = random.Random(2)
    names = {"".join(rng.choices("AB1", k=rng.randint(1, 6))) for _ in range(150)} | {"A" * 300, "A" * 299 + "B", "A" * 301}

    def near(a, b):
        if a == b:
            return True
        long, short = sorted((a, b), key=len, reverse=True)
        if len(long) == len(short):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    first, second = sorted(names)[::2], sorted(names)[1::3]
    found = inv.near_names(spark.createDataFrame([(n,) for n in first], "a string"), spark.createDataFrame([(n,) for n in second], "b string"))
    assert {(r["a"], r["b"], r["distancia"]) for r in found.collect()} == {(a, b, int(a != b)) for a in first for b in second if near(a, b)}


def test_spellings_meet_and_equal_text_does_not(spark):
    names = ["JOSÉ PEÑA & CÍA", "jose pena  cia", "JOSE PENA Y CIA", "ACME", "ACNE", "STRASSE", "…", "ﬁrma"]
    supplied = [process(f"CO1.REQ.{i}", name=name) for i, name in enumerate(["José Peña & Cía", "ACME", "ACME", "Straße", "??", "No Definido", None])]
    t = {"processes": processes(spark, supplied + supplied), "fines": one_column(spark, "fines", "nombre_proveedor_objeto_de_la_multa", ["No Definido", None]),
         "unfinished_works": one_column(spark, "unfinished_works", "nombre_2006", names * 2),
         "fiscal_liability": one_column(spark, "fiscal_liability", "responsable_fiscal", [" ACME"])}
    found = {(r["lista"], r["nombre_listado"], r["nombre_proveedor"], r["distancia"], r["procesos"]) for r in inv.misspelt_sanction_matches(t).collect()}
    assert found == {("obra", "jose pena  cia", "JOSÉ PEÑA & CÍA", 0, 1), ("obra", "JOSE PENA Y CIA", "JOSÉ PEÑA & CÍA", 1, 1),
                     ("obra", "ACNE", "ACME", 1, 2), ("fiscal", " ACME", "ACME", 0, 2)}


def test_periods_give_the_earliest_start_in_force(spark):
    rng = random.Random(4)
    rows = [(str(rng.randint(0, 9)), later(rng.choice([None, *range(40)])), later(rng.choice([None, *range(60)]))) for _ in range(200)] + [(None, DAY, None)]
    listings = spark.createDataFrame([("x", *r) for r in rows], "lista string, key string, desde date, hasta date")
    periods = inv.separate_periods(listings).collect()
    for key, day in itertools.product(string.digits, map(later, range(-1, 62))):
        starts = [since for k, since, until in rows if k == key and since and since <= day and (until is None or day <= until)]
        assert [p["desde"] for p in periods if p["key"] == key and p["primero"] <= day <= p["hasta"]] == ([min(starts)] if starts else [])


def test_runs_end_after_a_long_gap(spark):
    days = [0, 30, 60, 91, 92, 92, 200]  # 31 days between the third and the fourth
    awards = [process(f"CO1.REQ.{i}", published=f"{later(d)}T00:00:00.000", price="95") for i, d in enumerate(days)]
    awards += [process("CO1.REQ.90", published="2022-02-01", price="89.999"), process("CO1.REQ.91", published="2022-02-01", price="100"), process("CO1.REQ.92", published="x", price="95")]
    typed = processes(spark, awards + awards).withColumn("tipo_contratacion", F.lit("menor"))
    limits = spark.createDataFrame([("800000001", " menor", 2022, v) for v in ("100", "250", "mucho")], "nit_entidad string, modalidad_de_contratacion string, anio int, valor_maximo string")
    found = [(r["fecha_inicio"], r["fecha_fin"], r["adjudicaciones"], int(r["monto_total"])) for r in inv.split_awards(typed, limits).collect()]
    assert sorted(found) == [(later(0), later(60), 3, 285), (later(91), later(92), 3, 285)]
    assert inv.split_awards(typed, limits.limit(0)).count() == inv.split_awards(typed.limit(0), limits).count() == 0
