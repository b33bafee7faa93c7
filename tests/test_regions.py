"""Regions of a network: no single change may improve them, by a plain count over all edges."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from freightlens.operators import graph, regions
from freightlens.plans import network


def modularity(edges, region):
    m = sum(edges.values())
    inside, ends = Counter(), Counter()
    for (a, b), n in edges.items():
        ends[region[a]] += n
        ends[region[b]] += n
        inside[region[a]] += n * (region[a] == region[b])
    return sum(inside[r] / m - (ends[r] / (2 * m)) ** 2 for r in ends)


def check(edges, region, start, moves=None):
    """``moves``: vertices whose moves are tried, all by default."""
    members, near = defaultdict(set), defaultdict(set)
    for v, r in region.items():
        members[r].add(v)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    for r, cities in members.items():
        assert r == min(cities)
        seen, todo = {r}, [r]
        while todo:
            new = (near[todo.pop()] & cities) - seen
            seen |= new
            todo += new
        assert seen == cities
    quality = modularity(edges, region)
    assert quality >= modularity(edges, start) - 1e-12
    for v in moves or region:
        for r in {region[x] for x in near[v]} | {"a new one"}:
            assert modularity(edges, {**region, v: r}) <= quality + 1e-5
    for a, b in {(region[x], region[y]) for x, y in edges if region[x] < region[y]}:
        assert modularity(edges, {v: a if r == b else r for v, r in region.items()}) <= quality + 1e-5


def test_no_move_or_merge_improves_regions(spark):
    rng = random.Random(8)
    edges = Counter()
    for _ in range(260):  # four groups, a hub that trades with all, and loops
        a = rng.randrange(40)
        b = rng.choice([0, a, rng.randrange(40)] + [rng.randrange(10) * 4 + a % 4] * 6)
        edges[f"v{a:02}", f"v{b:02}"] += rng.randrange(1, 4)
    edges["w1", "w2"] += 1  # apart from the rest
    edges["w3", "w3"] += 2
    pairs = spark.createDataFrame([(*k, n) for k, n in edges.items()], "src string, dst string, n long")
    got = {r.id: r.region for r in regions.find_regions(pairs, F.substring("id", 3, 1)).collect()}
    assert set(got) == {v for pair in edges for v in pair}
    check(edges, got, {v: v[2:] for v in got})
    with pytest.raises(graph.IterationLimitReached):
        regions.find_regions(pairs, F.substring("id", 3, 1), max_rounds=1)


def test_no_edges(spark):
    assert regions.find_regions(spark.createDataFrame([], "src string, dst string, n long"), F.col("id")).count() == 0


def test_regions_of_the_history(spark, sf001):
    edges = Counter((r.source, r.target) for r in network.city_edges_query(spark, sf001).collect())
    got = {r.label: r.region for r in network.freight_regions_query(spark, sf001).collect()}
    assert set(got) == {v for pair in edges for v in pair}
    check(edges, got, {v: v.split(" - ")[0] for v in got}, random.Random(1).sample(sorted(got), min(60, len(got))))
