"""Connected components against plain Python."""

import random

import pytest

from veeduria.operators.components import connected_components


def _brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent if find(x) != x}


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(200)],
    [(0, i) for i in range(1, 300)] + [(500, i) for i in range(1, 300, 50)],
    [(5, 5), (None, 3), (7, 6), (6, 7), (6, 7)],
    [],
    [(random.Random(1).randrange(10**9) % 400, i) for i in range(400)],
    [tuple(random.Random(i).sample(range(600), 2)) for i in range(420)],
])
def test_components_match_union_find(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {r["node"]: r["component"] for r in got} == _brute(edges)
    assert len(got) == len({r["node"] for r in got})
