"""Connected components against union-find, with long chains and hubs."""

import random

from nftlens.operators.components import star_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_chain_hub_and_random_graph(spark):
    rng = random.Random(3)
    chain = list(range(2000))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [(5000, 5001 + i) for i in range(500)]
    edges += [(rng.randrange(10_000, 11_000), rng.randrange(10_000, 11_000)) for _ in range(700)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame([*edges, *edges[:50], (7, 7), (None, 3)], "a long, b long")
    rows = star_components(df).collect()
    got = {r.node: r.component for r in rows}
    assert len(got) == len(rows)
    assert got == union_find(edges)


def test_no_edges(spark):
    assert star_components(spark.createDataFrame([], "a string, b string")).count() == 0
