"""Sketch-based summaries for dashboards over very large histories.

Both sketches are mergeable aggregation buffers of bounded size: each task
folds its rows into one sketch, and only sketches cross the shuffle, so a
hub label holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items tracked by the frequent-items sketch. Counts are exact while the
# number of distinct labels stays well below it, approximate beyond.
DEFAULT_TRACKED = 20_000
# Largest relative error of a reported count.
MAX_ERROR = 0.01
# HLL precision: 2**14 registers, about 0.8% relative standard error, and
# exact counts in the sketch's small-cardinality list mode.
DEFAULT_LG_K = 14


def top_labels(edges: DataFrame, k: int = 10, tracked: int = DEFAULT_TRACKED) -> DataFrame:
    """The ``k`` labels appearing most often at either end, with estimated counts.

    Fails if a count may be off by more than ``MAX_ERROR``, which can happen with more
    labels than ``tracked``. Then track more.
    """
    ends = edges.select(F.explode(F.array("source", "target")).alias("label"))
    top = ends.agg(
        F.call_function("approx_top_k", F.col("label"), F.lit(k), F.lit(tracked)).alias("top"),
        F.count("label").alias("n"), F.approx_count_distinct("label", 0.01).alias("labels"))
    # The sketch keeps its items in a map of a power of two, filled to three quarters at most.
    error = 3.5 / 2 ** math.ceil(math.log2(tracked / 0.75)) * F.col("n")
    # Labels that it can't tell from rarer ones are missing.
    sure = (F.col("labels") < 0.95 * tracked) | (
        (error <= MAX_ERROR * F.col("count")) & (F.col("found") >= k))
    return (top.select("n", "labels", F.size("top").alias("found"), F.inline("top"))
            .select(F.col("item").alias("label"), F.when(sure, F.col("count")).otherwise(
                F.raise_error(F.lit("too many labels for the sketch: raise `tracked`")))
                .cast("bigint").alias("est_size")))


def distinct_estimates(df: DataFrame, by: str, columns: dict, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per ``by`` group, the estimated number of distinct values of each column."""
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(expr, lg_k)).cast("bigint").alias(name)
            for name, expr in columns.items()]
    return df.groupBy(by).agg(*aggs)
