import random

from needledrop.operators.graph import connected_components


def labels(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    return {r["node"]: r["component"] for r in rows}


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    found = labels(spark, list(zip(order, order[1:])))
    assert found == {i: 0 for i in range(300)}


def test_random_graph_against_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(7, 7), (400, 400), (None, 3)]
    parent = {i: i for link in links if None not in link for i in link}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in links:
        if a is not None:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    assert labels(spark, links) == {i: root(i) for i in parent}


def test_no_links(spark):
    assert labels(spark, []) == {}
