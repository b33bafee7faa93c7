"""Row numbers within groups that may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Low bits of the row numbers that Spark gives within a partition.
_ROW_BITS = 33


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 within each ``group`` by ``order``, and ``n``, the rows of the group.

    ``group`` must not be null. The rows are range-partitioned by group and order, so a large group
    spreads over many tasks; each task's share of a group then starts where the shares before it end.
    """
    placed = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumn("_place", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_place", _ROW_BITS)).checkpoint())
    by_part = Window.partitionBy(group).orderBy("_part")  # a row for each part of a group
    shares = placed.groupBy("_part", group).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    shares = shares.select(
        "_part", group, "_first", F.sum("_rows").over(Window.partitionBy(group)).alias("n"),
        (F.sum("_rows").over(by_part) - F.col("_rows")).alias("_before"))
    return (placed.join(shares, ["_part", group])
            .withColumn("rank", F.col("_place") - F.col("_first") + F.col("_before"))
            .drop("_part", "_place", "_first", "_before"))
