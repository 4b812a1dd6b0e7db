"""Analyses without a SQL statement, checked against brute force or tolerances.

Hand-written bids in these tests are made up.
"""

from __future__ import annotations

import math
from collections import defaultdict

from veeduria import queries as q
from veeduria.plans import analytics as an

from rows import offers


def test_co_bidding_groups_match_union_find(spark, small_dir):
    got = {r.id_nit_proveedor: (r.grupo, r.tamano_grupo) for r in q.co_bidding_groups(spark, small_dir).collect()}
    bids = q._typed(spark, small_dir, "offers")["offers"].select("id_nit_proveedor", "id_proceso_compra").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_portfolio = defaultdict(list)
    for b in bids:
        if b.id_nit_proveedor is None:
            continue
        parent.setdefault(b.id_nit_proveedor, b.id_nit_proveedor)
        if b.id_proceso_compra is not None:
            by_portfolio[b.id_proceso_compra].append(b.id_nit_proveedor)
    for members in by_portfolio.values():
        for m in members[1:]:
            a, c = find(members[0]), find(m)
            if a != c:
                parent[max(a, c)] = min(a, c)
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    expected = {s: (min(ms), len(ms)) for ms in groups.values() for s in ms}
    assert got == expected


def test_co_bidding_chain_needs_several_rounds(spark):
    # made-up chain of suppliers linked portfolio by portfolio
    rows = [(f"P{i}", f"b{i}a", f"S{i:02d}", "x", None, "1", "1") for i in range(12)]
    rows += [(f"P{i}", f"b{i}b", f"S{i + 1:02d}", "x", None, "1", "1") for i in range(12)]
    got = an.co_bidding_groups(offers(spark, rows)).collect()
    assert {(r.grupo, r.tamano_grupo) for r in got} == {("S00", 13)}


def test_top_bidders_keeps_ties_at_the_cut(spark):
    rows = [("P", f"b{s}{i}", s, "x", None, "1", "1") for s, n in [("A", 3), ("B", 2), ("C", 2), ("D", 1)]
            for i in range(n)]
    got = {r.id_nit_proveedor: r.rango for r in an.top_bidders(offers(spark, rows), k=2).collect()}
    assert got == {"A": 1, "B": 2, "C": 2}


def test_award_quantiles_within_rank_tolerance(spark, small_dir):
    p = q._typed(spark, small_dir, "processes")["processes"]
    from veeduria.plans import indicators as ind
    amounts = defaultdict(list)
    for r in ind.dedup_processes(p).collect():
        if r.monto_total_adjudicado is not None and r.monto_total_adjudicado > 0:
            year = r.fecha_publicacion.year if r.fecha_publicacion else None
            amounts[year].append(r.monto_total_adjudicado)
    for r in an.award_amount_quantiles(p).collect():
        values = sorted(amounts[r.anio])
        assert r.procesos == len(values)
        for quantile, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            exact_rank = max(1, math.ceil(quantile * len(values)))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(values))


def test_distinct_bidders_are_exact(spark, small_dir):
    o = q._typed(spark, small_dir, "offers")["offers"]
    exact = defaultdict(set)
    for r in o.collect():
        if r.id_nit_entidad is not None and r.id_nit_proveedor is not None:
            exact[r.id_nit_entidad].add(r.id_nit_proveedor)
    got = {r.id_nit_entidad: r.oferentes_aprox for r in an.approx_distinct_bidders_per_buyer(o).collect()}
    assert got == {k: len(v) for k, v in exact.items()}
