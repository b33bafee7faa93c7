"""Staging files, run snapshots and drawing exports round-trip exactly."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from freightlens.plans import etl
from freightlens.session import new_work_dir
from freightlens.sources import export, staging
from freightlens.sources.tables import  RAW_ADS

# Made-up raw ads with the awkward values a staging file must keep.
ODD_RAW = [
    (1, " SP - Santos ", "RJ;Rio", "1 Km", 'R$ "10"', "", "a\nb", "-", "['Truck, longo']"),
    (2, None, "", None, "R$ 1,00", None, "Café & chá", "x\r\ny", "[]"),
    (2, None, "", None, "R$ 1,00", None, "Café & chá", "x\r\ny", "[]"),
    (3, " MG - Ouro Preto", '""', "\\", "'", " ", "São João d'Aliança", ";", None),
]


def test_staging_round_trip(spark):
    df = spark.createDataFrame(ODD_RAW, RAW_ADS)
    path = new_work_dir(spark, "staging-test")
    staging.write_staging(df, path)
    back = staging.read_staging(spark, path, RAW_ADS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD_RAW, key=str)


def test_load_stamps_one_run_time(spark):
    normalized = spark.createDataFrame([(5, "BA")], "ad_id long, UF_Destino string")
    for c in etl.normalize.NORMALIZED_COLUMNS[1:]:
        normalized = normalized.withColumn(c, normalized["UF_Destino"].substr(0, 0))
    stamped, stamp = etl.stamp_run(normalized, datetime(2021, 2, 2, 2, 30, tzinfo=timezone.utc))
    row = stamped.first()
    assert stamp == "20210201_2330" and (row.Ano, row.Mes, row.Dia) == (2021, 2, 1)


def test_graph_records_are_json(spark):
    nodes = spark.createDataFrame([("SP", 12, "Arestas:12 SP"), ("AC", 10, None)],
                                  "label string, size bigint, title string")
    edges = spark.createDataFrame([("SP", "AC", 7, 70, "10.0000", 1)],
                                  "source string, target string, km int, preco bigint, "
                                  "preco_km_text string, weight int")
    out = export.write_graph_records(export.graph_records(nodes, edges),
                                     new_work_dir(spark, "export-test"))
    recs = {(r.kind, r.name): json.loads(r.record) for r in out.collect()}
    assert recs[("node", "AC")] == {"id": "AC", "label": "AC", "size": 10, "shape": "dot",
                                    "font": {"color": "white"}}
    assert recs[("edge", "SP>AC")] == {"from": "SP", "to": "AC", "km": "7", "preco": "70",
                                       "preco_km": "10.0000", "weight": 1, "arrows": "to"}
