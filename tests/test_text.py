"""Parsing of raw ad texts and of the history's text columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightlens.functions import numbers, places, text
from freightlens.operators import normalize
from freightlens.sources.tables import FREIGHT_HISTORY, RAW_ADS


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("loc,state,city", [
    ("MA - São Luís", "MA", "São Luís"),
    ("SP - Mogi-Mirim", "SP", "Mogi-Mirim"),
    ("rj-Resende", "rj", "Resende"),
    ("Brasília", None, None),
    (None, None, None),
    (" sp -\n Santos \t", "sp", "Santos"),
    ("SP -", "SP", ""),
])
def test_split_location(spark, loc, state, city):
    assert one(spark, loc, lambda c: text.split_location(c)[0]) == state
    assert one(spark, loc, lambda c: text.split_location(c)[1]) == city


@pytest.mark.parametrize("km,value", [
    ("1365 Km", 1365), ("100Km", 100), ("350", 350), ("Não informado", None),
    ("1.234 Km", None), ("12 km", None), (None, None), ("0 Km", 0), ("99999999999 Km", None),
    ("  42 Km\n", 42),
])
def test_parse_distance(spark, km, value):
    assert one(spark, km, text.parse_distance) == value


@pytest.mark.parametrize("valor,ped,preco", [
    ("R$ 4.800,00", 0, "4.800,00"),
    ("R$ 150,99", 0, "150,99"),
    ("R$ 9.100,50 + Pedágio", 1, "9.100,50"),
    ("R$ 700,00 + pedágio", 0, "700,00"),
    ("A Combinar", 0, None),
    ("a combinar R$ 10", 0, None),
    ("R$ 4800", 0, "4800"),
    ("Consulte", 0, None),
    (None, 0, None),
    ("R$ + Pedágio", 1, None),
    ("Valor: R$ 1.000,00\n", 0, "1.000,00"),
])
def test_price_text(spark, valor, ped, preco):
    assert one(spark, valor, text.toll_flag) == ped
    assert one(spark, valor, text.extract_price) == preco


@pytest.mark.parametrize("ton,flag", [("por tonelada", 1), ("Por Tonelada", 0), ("", 0), (None, 0)])
def test_per_ton(spark, ton, flag):
    assert one(spark, ton, text.per_ton_flag) == flag
    assert one(spark, ton, text.ton_text) == (ton or "")


@pytest.mark.parametrize("lst,v1,v2", [
    ("['Truck']", "Truck", None),
    ("['Truck', 'Toco', 'Carreta']", "Truck", "Toco"),
    ("['Truck, longo', 'Toco']", "Truck, longo", "Toco"),
    ("[]", None, None),
    ('["Caminhão d\'água", \'3/4\']', "Caminhão d'água", "3/4"),
    ("not a list", None, None),
    (None, None, None),
])
def test_vehicle_list(spark, lst, v1, v2):
    assert one(spark, lst, lambda c: text.first_two(text.parse_vehicle_list(c))[0]) == v1
    assert one(spark, lst, lambda c: text.first_two(text.parse_vehicle_list(c))[1]) == v2


@pytest.mark.parametrize("preco,whole", [
    (" 4.800,99", 4800), (" 1,00", 1), (" 4800", None), (None, None), ("2.469,00", 2469),
    ("1ˆ234,00", 1234), ("abc,00", None), ("1,2,3", 12),
])
def test_price_whole_units(spark, preco, whole):
    assert one(spark, preco, numbers.price_whole_units) == whole


@pytest.mark.parametrize("preco,km,text_form", [
    (4800, 1365, "3.5165"), (150, 100, "1.5000"), (1, 32, "0.0312"), (2469, 2, "1,234.5000"),
    (500, 0, None), (None, 10, None), (500, None, None),
])
def test_price_per_km(spark, preco, km, text_form):
    df = spark.createDataFrame([(preco, km)], "p bigint, k int")
    row = df.select(numbers.ratio("p", "k").alias("r")).select(
        "r", numbers.ratio_text("r").alias("t")).first()
    assert row["t"] == text_form
    if text_form is not None:
        assert row["r"] == pytest.approx(preco / km)


@pytest.mark.parametrize("km,value", [("1234", 1234), ("1234.0", 1234), ("Não informado", None),
                                      (None, None), ("12.5", None), ("NaN", None), ("3e9", None)])
def test_whole_int(spark, km, value):
    assert one(spark, km, numbers.whole_int) == value


def test_labels_keep_accents_and_nulls(spark):
    df = spark.createDataFrame([("sp", "são paulo"), ("RJ", None)], "uf string, city string")
    rows = df.select(places.city_label("uf", "city").alias("c"),
                     places.state_label("uf").alias("s")).collect()
    assert rows[0]["c"] == "SP - SÃO PAULO" and rows[0]["s"] == "SP"
    assert rows[1]["c"] is None


def test_scrub_keeps_words_and_marks(spark):
    decomposed = "São Paulo!? R$ 1.000,00 (aprox) - 50% #1_a/b"
    assert one(spark, decomposed, text.scrub) == "São Paulo R$ 1.000,00 (aprox) - 50 1_a/b"
    assert one(spark, None, text.scrub) is None


def test_normalize_ads_one_select(spark):
    raw = spark.createDataFrame([
        (1, "BA - Salvador", "CE - Sobral", "1365 Km", "R$ 4.800,00", None, "Café", "Caixas",
         "['Truck', 'Toco']"),
        (2, "Brasília", None, None, None, None, None, None, None),
    ], RAW_ADS)
    rows = {r["ad_id"]: r for r in normalize.normalize_ads(raw).collect()}
    assert normalize.normalize_ads(raw).columns == ["ad_id", *normalize.NORMALIZED_COLUMNS]
    r = rows[1]
    assert (r.UF_Destino, r.UF_origem, r.Origem, r.Destino) == ("BA", "CE", "Sobral", "Salvador")
    assert (r.KM, r.PED, r.Pton, r.Preco) == (1365, 0, 0, "4.800,00")
    assert (r.Produto, r.Especie, r.Veiculo_1, r.Veiculo_2) == ("Café", "Caixas", "Truck", "Toco")
    r = rows[2]
    assert (r.UF_Destino, r.KM, r.PED, r.Pton, r.Preco, r.Veiculo_1) == (None, None, 0, 0, None, None)


def test_freight_typed(spark):
    row = ([7, "20210201_2330", "BA", "CE", "Sobral", "Salvador", "1234.0", "0", "x",
            " 4.800,00", "Café", "-", "'Truck'", None, "2021", "2", "1"])
    typed = normalize.freight_typed(spark.createDataFrame([row], FREIGHT_HISTORY)).first()
    assert (typed.KM, typed.PED, typed.Pton, typed.Veiculo_1, typed.Veiculo_2) == (
        1234, 0, None, "Truck", None)
    assert (typed.Ano, typed.Mes, typed.Dia, typed.Preco) == (2021, 2, 1, " 4.800,00")
