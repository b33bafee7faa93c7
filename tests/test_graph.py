"""Graph metrics against brute force and a small network worked by hand."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from freightlens.operators import graph, star
from freightlens.sources.tables import ROUTES

# Made-up routes: a triangle AM-PA-RR both ways round, AC hanging off PA, and TO on its own.
ROUTES_MADE_UP = [("AM", "PA", 900, 4000), ("PA", "RR", 1100, 5200), ("RR", "AM", 750, 3100),
                  ("PA", "AM", 900, 3800), ("PA", "AC", 2300, 9000), ("TO", "TO", 40, 300)]


def brute_triangles(n, edges):
    adj = {v: set() for v in range(n)}
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    count = {v: 0 for v in range(n)}
    for a, b, c in itertools.combinations(range(n), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            for v in (a, b, c):
                count[v] += 1
    return count


def brute_components(n, edges):
    reach = [{v} for v in range(n)]
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            new = reach[b] - reach[a]
            if new:
                reach[a] |= new
                changed = True
    return {v: min(u for u in range(n) if v in reach[u] and u in reach[v]) for v in range(n)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    n = 14
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(30)]
    edges += [(0, 0), (1, 2), (1, 2)]  # a loop and a parallel edge
    v = spark.createDataFrame([(i,) for i in range(n)], "id int")
    e = spark.createDataFrame(edges, "src int, dst int")
    tri = {r.id: r.triangles for r in graph.triangle_counts(v, e).collect()}
    assert tri == brute_triangles(n, edges)
    comp = {r.id: r.component for r in graph.strong_components(v, e).collect()}
    assert comp == brute_components(n, edges)


def test_chain_cycles_isolated_and_empty(spark):
    v = spark.createDataFrame([(i,) for i in range(1, 10)], "id int")
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 6), (7, 8)],
                              "src int, dst int")
    comp = {r.id: r.component for r in graph.strong_components(v, e).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9}
    empty = spark.createDataFrame([], "src int, dst int")
    assert graph.strong_components(v.limit(0), empty).count() == 0


def test_iteration_limit_fails_instead_of_partial_labels(spark):
    v = spark.createDataFrame([(i,) for i in range(6)], "id int")
    e = spark.createDataFrame([(i, i + 1) for i in range(5)] + [(5, 0)], "src int, dst int")
    with pytest.raises(graph.IterationLimitReached):
        graph.strong_components(v, e, max_rounds=2)


def test_metrics_of_a_small_network(spark):
    routes = spark.createDataFrame(ROUTES_MADE_UP, ROUTES)
    got = {r.UF: (r["count"], r.Recebe, r.Destina, r.qtd_triangulos)
           for r in star.graph_metrics(routes).collect()}
    assert got == {"AC": (1, 1, 0, 0), "AM": (3, 2, 1, 1), "PA": (4, 1, 3, 1),
                   "RR": (2, 1, 1, 1), "TO": (2, 1, 1, 0)}
    index = {r.UF: r["index"] for r in star.dimension_index(star.state_dimension(routes)).collect()}
    assert index == {"AC": 1, "AM": 2, "PA": 3, "RR": 4, "TO": 5}
    components = {r.UF: r.component for r in star.strong_components(routes).collect()}
    assert components["AM"] == components["PA"] == components["RR"]
    assert len(set(components.values())) == 3
    assert star.star_join(routes).count() == 6


def test_lower_case_codes_are_one_vertex(spark):
    routes = spark.createDataFrame([("sp", "RJ", 1, 1), (" SP ", "rj", 1, 1)], ROUTES)
    dim = star.state_dimension(routes).collect()
    assert sorted((r.UF, r["count"]) for r in dim) == [("RJ", 2), ("SP", 2)]
    assert star.star_join(routes).count() == 2


def test_long_cycle_and_path_take_few_rounds(spark):
    n = 2000
    edges = [(i, (i + 7) % n) for i in range(n)]  # 7 and 2000 share no factor: a single cycle
    edges += [(n + i, n + i + 1) for i in range(300)] + [(5, n)]
    v = spark.range(n + 302)
    e = spark.createDataFrame(edges, "src long, dst long")
    comp = {r.id: r.component for r in graph.strong_components(v, e, max_rounds=40).collect()}
    assert comp == {i: 0 if i < n else i for i in range(n + 302)}


def test_link_scores_equal_a_dense_solution(spark):
    rng = random.Random(4)
    n, follow = 40, 0.85
    links = {(rng.randrange(n - 5), rng.randrange(n)): rng.randrange(1, 9) for _ in range(120)}  # 5 dead ends
    move = np.full((n, n), 1 / n)
    for i in range(n):
        ways = {d: k for (s, d), k in links.items() if s == i}
        if ways:
            move[:, i] = (1 - follow) / n
            for d, k in ways.items():
                move[d, i] += follow * k / sum(ways.values())
    values, vectors = np.linalg.eig(move)
    exact = np.real(vectors[:, np.argmax(np.real(values))])
    exact /= exact.sum()
    v = spark.range(n)
    e = spark.createDataFrame([(*k, c) for k, c in links.items()], "src long, dst long, n long")
    got = {r.id: r.score for r in graph.link_scores(v, e, follow).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[i] / exact[i] - 1) < 0.01 for i in range(n))
    with pytest.raises(graph.IterationLimitReached):
        graph.link_scores(v, e, follow, max_rounds=2)


def test_lists_of_neighbours_hold_numbers_instead_of_long_labels(spark):
    names = [c * 300 for c in "abcd"]
    edges = spark.createDataFrame([(names[i], names[j]) for i, j in [(0, 1), (1, 2), (2, 0), (2, 3)]],
                                  "src string, dst string")
    counts = graph.triangle_counts(spark.createDataFrame([(n,) for n in names], "id string"), edges)
    assert {r.id[0]: r.triangles for r in counts.collect()} == {"a": 1, "b": 1, "c": 1, "d": 0}
    plan = counts._jdf.queryExecution().optimizedPlan().toJSON().replace(" ", "")
    assert '"elementType":"long"' in plan and '"elementType":"string"' not in plan
