"""Ads over several runs: how their price moved and how long they stayed online.

The history writes an ad again in every run while it is online. Its rows are told apart from those of other
ads by :func:`freightlens.operators.network.identity_key`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freightlens.functions import numbers
from freightlens.operators.network import identity_key


def _appearances(history: DataFrame) -> DataFrame:
    """A row for each ad and run. All rows of an ad are dealt to one task, once."""
    rows = history.select("run_stamp", "ad_id", numbers.price_whole_units("Preco").alias("preco"),
                          identity_key().alias("ad")).repartition("ad")
    priced_id = F.when(F.col("preco").isNotNull(), F.col("ad_id"))  # the last row with a price gives it
    return rows.groupBy("run_stamp", "ad").agg(
        F.min("ad_id").alias("first_ad_id"), F.max_by("preco", priced_id).alias("preco"))


def price_history(history: DataFrame) -> DataFrame:
    """One row for each price of an ad and the stretch of runs in which it held.

    Runs without the ad or without a price don't end a stretch; a price that returns after another one is a new
    version. ``first_ad_id`` names the ad by its smallest row id. Ads that never have a price have no row.
    """
    in_order = Window.partitionBy("ad").orderBy("run_stamp")
    priced = (_appearances(history).withColumn("first_ad_id", F.min("first_ad_id").over(Window.partitionBy("ad")))
              .where(F.col("preco").isNotNull())
              .withColumn("changed", (~F.lag("preco").over(in_order).eqNullSafe(F.col("preco"))).cast("int"))
              .withColumn("version", F.sum("changed").over(in_order).cast("int")))
    return (priced.groupBy("ad", "first_ad_id", "version")
            .agg(F.first("preco").alias("preco"), F.min("run_stamp").alias("from_run"),
                 F.max("run_stamp").alias("to_run"), F.count("*").alias("runs")).drop("ad"))


def time_online(history: DataFrame) -> DataFrame:
    """How long the ads of each origin state stay online, in runs, with those still online accounted for.

    ``gone`` ads left after ``runs_online`` runs, of ``at_risk`` that were online for so long at least.
    ``share_left``, the Kaplan-Meier estimate, is the share of ads that stay longer. An ad of the latest run is still
    online: it counts as at risk up to its present age.
    """
    runs = history.select("run_stamp").distinct().withColumn(
        "run", F.row_number().over(Window.orderBy("run_stamp")))  # one row per run
    rows = history.select("run_stamp", identity_key().alias("ad"), F.upper("UF_origem").alias("UF_origem"))
    last = runs.agg(F.max("run").alias("last_run"))  # one row
    ages = (rows.join(F.broadcast(runs), "run_stamp").drop("run_stamp")
            .groupBy(*[c for c in rows.columns if c != "run_stamp"])
            .agg(F.min("run").alias("from"), F.max("run").alias("to"))
            .join(F.broadcast(last), F.lit(True))
            .where(F.col("UF_origem").isNotNull())
            .groupBy(F.col("UF_origem").alias("origin_state"), (F.col("to") - F.col("from") + 1).alias("runs_online"))
            .agg(F.count("*").alias("ads"), F.count_if(F.col("to") < F.col("last_run")).alias("gone")))
    longest_first = Window.partitionBy("origin_state").orderBy(F.desc("runs_online"))
    shortest_first = Window.partitionBy("origin_state").orderBy("runs_online")
    at_risk = ages.withColumn("at_risk", F.sum("ads").over(longest_first)).where("gone > 0")
    left = F.transform(F.collect_list(F.struct("gone", "at_risk")).over(shortest_first),
                       lambda r: 1 - r["gone"] / r["at_risk"])
    return at_risk.select("origin_state", "runs_online", "at_risk", "gone",
                          F.aggregate(left, F.lit(1.0), lambda product, x: product * x).alias("share_left"))
