"""Spellings, cleaning, prices over time, return loads and missing fetches, with rows worked by hand."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from freightlens.operators import curation, lifetimes, network
from freightlens.plans import network as plans
from freightlens.sources.tables import FREIGHT_HISTORY, read_table


def made_up_history(spark, rows):
    """History rows with these values; the rest is the same for all."""
    usual = {"UF_Destino": "SP", "UF_origem": "MG", "Origem": "Araxá", "Destino": "Santos", "KM": "100", "PED": "0",
             "Pton": "0", "Preco": " 1.000,00", "Produto": "-", "Especie": "-", "Ano": "2021", "Mes": "2", "Dia": "1"}
    names = FREIGHT_HISTORY.fieldNames()
    return spark.createDataFrame([tuple({**usual, "ad_id": i, **r}.get(c) for c in names)
                                  for i, r in enumerate(rows, 1)], FREIGHT_HISTORY)


def test_a_returning_price_is_a_new_version(spark):
    prices = [("r1", " 900,00"), ("r2", " 900,00"), ("r2", None), ("r3", None), ("r5", " 900,00"), ("r6", " 950,00"),
              ("r7", " 900,00"), ("r7", " 901,00")]
    history = made_up_history(spark, [{"run_stamp": r, "Preco": p} for r, p in prices])
    rows = sorted(map(tuple, lifetimes.price_history(history).collect()))
    assert rows == [(1, 1, 900, "r1", "r5", 3), (1, 2, 950, "r6", "r6", 1), (1, 3, 901, "r7", "r7", 1)]


def test_loads_within_a_city_and_back(spark):
    home = {"Destino": "Araxá", "UF_Destino": "MG"}
    back = {"Origem": "Santos", "UF_origem": "SP", "Destino": "Araxá", "UF_Destino": "MG"}
    history = made_up_history(spark, [{"run_stamp": "r1", **r} for r in (
        home, {**home, "Preco": " 2.000,00"}, {**home, "Preco": " 2.000,00"}, {}, back, {**back, "Preco": " 3.000,00"})]
        + [{"run_stamp": "r2"}, {"run_stamp": "r2", **home}])
    rows = network.return_loads(network.route_edges(history, keep=["run_stamp"])).collect()
    assert {r.ad_id: (r.return_ads, r.return_ad_id, r.return_preco_km) for r in rows} == {
        1: (2, 2, 20.0), 2: (2, 3, 20.0), 3: (2, 2, 20.0), 4: (2, 6, 30.0), 5: (1, 4, 10.0), 6: (1, 4, 10.0),
        7: (0, None, None), 8: (0, None, None)}


def test_spellings_of_a_city(spark, sf001):
    def plain(name):
        letters = [c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M")]
        return " ".join("".join(letters).upper().split())

    history = read_table(spark, sf001, "freight_history")
    counts = Counter((state.upper(), city) for r in history.collect()
                     for state, city in ((r.UF_origem, r.Origem), (r.UF_Destino, r.Destino))
                     if state is not None and city is not None)
    cities = defaultdict(list)
    for (state, city), n in counts.items():
        cities[state, plain(city)].append((-n, city.encode(), city))
    rows = curation.city_spellings(history).collect()
    assert {(r.state, r.spelling): (r.canonical, r.appearances) for r in rows} == {
        (s, c): (min(cities[s, plain(c)])[2], n) for (s, c), n in counts.items()}
    assert len(rows) == len(counts) > len(cities)


def test_curated_history_keeps_each_ad_once_a_run(spark, sf001):
    history = made_up_history(spark, [
        {"run_stamp": "r1"}, {"run_stamp": "r1", "Origem": "ARAXA", "Preco": None}, {"run_stamp": "r2"},
        {"run_stamp": "r1", "UF_origem": "mg", "KM": "7"}, {"run_stamp": "r1", "UF_Destino": "CF"},
        {"run_stamp": "r1", "Destino": None}])
    clean, rejected = curation.curated_history(history)
    assert {r.ad_id: (r.run_stamp, r.Origem, r.Preco, r.history_rows) for r in clean.collect()} == {
        2: ("r1", "Araxá", None, 2), 3: ("r2", "Araxá", " 1.000,00", 1), 4: ("r1", "Araxá", " 1.000,00", 1)}
    assert {r.ad_id: r.reason for r in rejected.collect()} == {5: "unknown state", 6: "missing place"}

    whole = read_table(spark, sf001, "freight_history")
    clean, rejected = curation.curated_history(whole)
    assert clean.agg(F.sum("history_rows")).first()[0] + rejected.count() == whole.count()


def test_hub_scores_add_up(spark, sf001):
    rows = plans.city_hub_scores_query(spark, sf001).collect()
    assert abs(sum(r.score for r in rows) - 1) < 0.001 and min(r.score for r in rows) > 0
    assert len(rows) == plans.city_degrees_query(spark, sf001).count()
