"""Connected components against a union-find written in plain Python."""

import random

from cardlake.operators import components
from cardlake.operators.components import connected_components


def brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def run(spark, nodes, edges):
    found = connected_components(spark.createDataFrame([(n,) for n in nodes], "id long"),
                                 spark.createDataFrame(edges, "src long, dst long"))
    return {r["id"]: r["component"] for r in found.collect()}


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    assert set(run(spark, order, list(zip(order, order[1:]))).values()) == {0}


def test_random_graph_with_hub_loops_and_repeats(spark):
    rng = random.Random(8)
    nodes = list(range(400))
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(150)]
    edges += [(399, n) for n in range(300, 360)] + edges[:20] + [(7, 7)]
    assert run(spark, nodes, edges) == brute_force(nodes, edges)


def test_links_that_no_single_task_can_join(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 5)
    rng = random.Random(3)
    nodes = list(range(200))
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + list(zip(range(120, 199), range(121, 200)))
    assert run(spark, nodes, edges) == brute_force(nodes, edges)


def test_text_ids_null_ends_and_no_links(spark):
    nodes = spark.createDataFrame([("b",), ("é",), ("a",), ("z",), ("Z",)], "id string")
    edges = spark.createDataFrame([("b", "é"), ("z", None), ("é", "z")], "src string, dst string")
    found = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert found == {"a": "a", "b": "b", "é": "b", "z": "b", "Z": "Z"}
    assert connected_components(nodes, edges.where("src = 'none'")).where("id = component").count() == 5
