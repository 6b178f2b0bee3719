"""Connected components against a plain union-find on shuffled chains, hubs and random graphs."""

from __future__ import annotations

import random

from screenlake.operators.clusters import component_labels, connected_components


def expected_labels(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def test_chain_of_shuffled_ids_settles(spark):
    ids = list(range(10_000))
    random.Random(7).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "a long, b long")
    labels = component_labels(edges)
    assert labels.count() == 10_000
    assert labels.where("component != 0").count() == 0


def test_random_graph_with_a_hub(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1200)] + [(2999, i) for i in range(500)]
    found = {r.id: r.component for r in component_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {k: v for k, v in expected_labels(edges).items() if any(k in e and e[0] != e[1] for e in edges)}
    assert found == expected


def test_shared_keys_and_unlinked_nodes(spark):
    members = spark.createDataFrame([(5, "a"), (9, "a"), (9, "b"), (2, "b"), (7, "c"), (7, "c")], "id int, link string")
    nodes = spark.createDataFrame([(i,) for i in (2, 5, 7, 8, 9, 9)], "id int")
    found = {r.id: r.component for r in connected_components(spark, members, nodes).collect()}
    assert found == {2: 2, 5: 2, 9: 2, 7: 7, 8: 8}
