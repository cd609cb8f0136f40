"""Connected components against a union-find over the same edges."""

import random

from starmart.operators.components import connected_components
from starmart.operators.identity import resolve_identities


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_random_graph_with_a_hub_and_repeated_edges(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    edges += [(1000, x) for x in range(1001, 1200)] + [(7, 7), (2000, 2000)] + edges[:20]
    found = connected_components(spark.createDataFrame(edges, "A long, B long"))
    assert {r.NODE: r.COMPONENT for r in found.collect()} == union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "A long, B long")).count() == 0


def test_long_falling_chain_of_shared_names_is_one_group(spark):
    # Made-up customers: each shares one name with the next.
    rows = [(1000 - i, f"name {j}") for i in range(1000) for j in (i, i + 1)]
    groups = resolve_identities(spark.createDataFrame(rows, "id long, name string"), "id", "name")
    assert groups.select("GROUPID").distinct().collect() == [(1,)]
    assert groups.count() == 1000
