"""Values of network jobs against plain Python."""

from __future__ import annotations

from collections import defaultdict
from statistics import quantiles

import pytest
from pyspark.sql import functions as F

from freightlens.operators import approx, lifetimes, network
from freightlens.plans import etl
from freightlens.plans import network as jobs
from freightlens.sources.tables import FREIGHT_HISTORY, read_table


def test_comparable_ads_keep_the_price_text(spark, sf001, tmp_path):
    jobs.comparable_ads_query(spark, sf001).write.parquet(f"{tmp_path}/ads")
    rows = spark.read.parquet(f"{tmp_path}/ads").collect()
    text = {r.ad_id: r.Preco for r in read_table(spark, sf001, "freight_history").collect()}
    assert rows
    for r in rows:
        assert r.Preco == text[r.ad_id]
        assert r.preco_reais == int(r.Preco.rpartition(",")[0].replace(".", "").strip())
        assert r.preco_km == r.preco_reais / r.KM


@pytest.mark.parametrize("job", [etl.parse_distance_query, jobs.price_whole_units_query])
def test_columns_have_distinct_names(spark, sf001, job):
    names = [c.lower() for c in job(spark, sf001).columns]
    assert len(names) == len(set(names))


def test_price_quartiles_by_pair(spark, sf001):
    edges = jobs.city_edges_query(spark, sf001)
    prices = defaultdict(list)
    for e in edges.collect():
        prices[e.source, e.target].append(e.preco_km)
    rows = network.city_price_per_km_by_pair(edges).collect()
    assert len(rows) == len(prices)
    for r in rows:
        values = prices[r.source, r.target]
        want = quantiles(values, n=4, method="inclusive") if len(values) > 1 else values * 3
        assert r.ads == len(values)
        assert [r.p25_preco_km, r.median_preco_km, r.p75_preco_km] == pytest.approx(want)


def test_run_churn(spark):
    def ad(i, run, city, goods="Milho", price=" 1,00"):
        return [i, run, "BA", "SP", city, "Salvador", "10", "0", "0", price, goods, "-", None, None,
                "2021", "2", "1"]

    # Made-up runs: a repeated and a repriced ad, one that returns, one in other case.
    rows = [ad(1, "a", "Santos"), ad(2, "a", "Santos"), ad(3, "a", "Jundiaí"),
            ad(4, "b", "SANTOS", price=" 2,00"), ad(5, "b", "Santos", None),
            ad(6, "c", "Jundiaí"), ad(7, "c", "Santos", None)]
    got = {r.run_stamp: (r.ads, r.new_ads, r.gone_ads)
           for r in network.run_churn(spark.createDataFrame(rows, FREIGHT_HISTORY)).collect()}
    assert got == {"a": (2, 2, 0), "b": (2, 1, 1), "c": (2, 0, 1)}


def test_sketches_against_exact_counts(spark, sf01):
    exact = {r.label: r["size"] for r in network.appearance_counts(jobs.city_edges_query(spark, sf01)).collect()}
    rows = jobs.approx_city_demand_query(spark, sf01).collect()
    assert rows
    for r in rows:
        label, size = r[0], r[1]
        assert abs(size - exact[label]) <= 0.01 * exact[label]


def test_sketch_fails_rather_than_guess(spark):
    edges = spark.range(20_000).selectExpr("cast(id as string) source", "'hub' target")
    assert approx.top_labels(edges, k=1, tracked=2000).first().est_size == pytest.approx(20_000, rel=0.01)
    with pytest.raises(Exception, match="raise `tracked`"):
        approx.top_labels(edges, k=5, tracked=2000).collect()


def test_distinct_estimates_against_exact_counts(spark, sf01):
    edges = jobs.city_edges_query(spark, sf01).selectExpr("left(source, 2) uf", "source", "target")
    got = approx.distinct_estimates(edges, "uf", {"n": F.col("target")})
    exact = {r.uf: r.n for r in edges.groupBy("uf").agg(F.countDistinct("target").alias("n")).collect()}
    assert {r.uf: r.n for r in got.collect()} == pytest.approx(exact, rel=0.05)


def test_identity_key_keeps_different_ads_apart(spark):
    same = "1", "20210201_2330", "RJ", "SP", "A", "B", "100", "0", "0", " 1.000,00", "x", "y", None, None, "2021", "2", "1"
    columns = [f.name for f in FREIGHT_HISTORY.fields]

    def row(**changes):
        return [int(same[0]), *({**dict(zip(columns, same)), **changes}[c] for c in columns[1:])]

    rows = [row(), row(Origem="a", Preco=None, PED="1"),  # case, price and flags don't matter
            row(Veiculo_1=""), row(Veiculo_1="-"), row(Produto="x1:y", Especie=""), row(Produto="", Especie="x1:y"),
            row(KM=None)]
    keys = [bytes(r[0]) for r in spark.createDataFrame(rows, FREIGHT_HISTORY).select(network.identity_key()).collect()]
    assert keys[0] == keys[1] and len(set(keys)) == len(keys) - 1 and {len(k) for k in keys} == {16}


def test_rows_of_an_ad_meet_once_and_as_small_rows(spark):
    history = spark.createDataFrame([], FREIGHT_HISTORY)
    for job, uses in ((network.run_churn, 2), (lifetimes.price_history, 1)):  # churn joins its counts with themselves
        plan = job(history)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(ad#") == uses and "Produto" not in plan.split("Exchange hash")[0]
        assert "run_stamp#" not in "".join(x for x in plan.splitlines() if "hashpartitioning(ad#" in x)
