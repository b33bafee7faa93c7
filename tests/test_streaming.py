"""Incremental ingestion and running demand survive restarts and replays."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from freightlens.operators import network
from freightlens.session import new_work_dir
from freightlens.sources.tables import FREIGHT_HISTORY
from freightlens.streaming import demand


def page(origin, dest):
    # Made-up ad page markup for the test.
    return (f"<div class='route'><strong>{origin}</strong><strong>{dest}</strong></div>"
            "<div class='details-payment'><strong>R$ 1.000,00</strong></div>"
            "<p class='information information--icon-distance information-distance'>"
            "<strong>100 Km</strong></p>")


def test_running_demand_equals_batch(spark):
    work = new_work_dir(spark, "demand-test")
    rows = []
    for i, (stamp, o, d) in enumerate([("20210201_2330", "SP", "RJ"), ("20210201_2330", "sp", "SP"),
                                       ("20210202_2330", "MG", "RJ"), ("20210203_2330", "RJ", None)]):
        rows.append([i, stamp, d, o, "A", "B", "100", "0", "0", " 1.000,00", "x", "y", None, None,
                     "2021", "2", stamp[6:8]])
    history = spark.createDataFrame(rows, FREIGHT_HISTORY)
    for stamp in sorted({r[1] for r in rows}):
        history.where(F.col("run_stamp") == stamp).coalesce(1).write.parquet(
            f"{work}/runs/{stamp}")
    demand.run_state_demand(spark, f"{work}/runs", f"{work}/out", f"{work}/ckpt")
    demand.run_state_demand(spark, f"{work}/runs", f"{work}/out", f"{work}/ckpt")  # restart: no-op
    got = {r.label: r.size for r in demand.latest_table(spark, f"{work}/out").collect()}
    want = {r.label: r.size for r in network.appearance_counts(
        network.route_edges(history, "state")).collect()}
    assert got == want == {"SP": 3, "RJ": 2, "MG": 1}


def test_a_large_run_file_is_read_by_several_tasks(spark):
    work = new_work_dir(spark, "demand-tasks")
    texts = {"UF_Destino": "RJ", "UF_origem": "SP", "KM": "100", "PED": "0", "Pton": "0", "Preco": " 1.000,00"}
    rows = spark.range(120_000).select(
        F.col("id").alias("ad_id"), F.lit("20210201_2330").alias("run_stamp"),
        *[F.sha2(F.col("id").cast("string"), 256).alias(c) if c == "Produto" else F.lit(texts.get(c)).cast("string").alias(c)
          for c in FREIGHT_HISTORY.names[2:]])
    rows.coalesce(1).write.options(**demand.RUN_FILE_WRITE).parquet(f"{work}/runs")
    runs = []

    class Started(StreamingQueryListener):
        def onQueryStarted(self, event):
            runs.append(str(event.runId))

        def onQueryProgress(self, event):
            pass

        def onQueryIdle(self, event):
            pass

        def onQueryTerminated(self, event):
            pass

    listener = Started()
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.streams.addListener(listener)
    try:
        demand.run_state_demand(spark, f"{work}/runs", f"{work}/out", f"{work}/ckpt")
    finally:
        spark.streams.removeListener(listener)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(runs[0]) for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) >= 3
    assert {r.label: r.size for r in demand.latest_table(spark, f"{work}/out").collect()} == {"SP": 120_000, "RJ": 120_000}
