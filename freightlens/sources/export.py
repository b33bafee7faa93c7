"""Node and edge records of a demand drawing, as JSON lines for a browser viewer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_SHAPE = "dot"
FONT_COLOR = "white"
ARROWS = "to"


def graph_records(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``kind, name, record`` rows: one per node and one per collapsed edge.

    A node without a title omits the key. Distances and prices are decimal
    text and the price per km is the 4-decimal text of the collapsed edge.
    """
    node_rec = nodes.select(
        F.lit("node").alias("kind"), F.col("label").alias("name"),
        F.to_json(F.struct(F.col("label").alias("id"), "label", "size", "title",
                           F.lit(NODE_SHAPE).alias("shape"),
                           F.struct(F.lit(FONT_COLOR).alias("color")).alias("font")))
        .alias("record"))
    edge_rec = edges.select(
        F.lit("edge").alias("kind"),
        F.concat(F.col("source"), F.lit(">"), F.col("target")).alias("name"),
        F.to_json(F.struct(F.col("source").alias("from"), F.col("target").alias("to"),
                           F.col("km").cast("string").alias("km"),
                           F.col("preco").cast("string").alias("preco"),
                           F.col("preco_km_text").alias("preco_km"),
                           F.col("weight"), F.lit(ARROWS).alias("arrows")))
        .alias("record"))
    return node_rec.unionByName(edge_rec)


def write_graph_records(records: DataFrame, path: str) -> DataFrame:
    """Write records as JSON lines under ``path/kind=node`` and ``path/kind=edge``
    and return them read back from the written files."""
    records.select("kind", "record").write.mode("errorifexists").partitionBy("kind").text(path)
    back = records.sparkSession.read.text(path)
    name = F.when(F.col("kind") == "node", F.get_json_object("value", "$.label")).otherwise(
        F.concat(F.get_json_object("value", "$.from"), F.lit(">"),
                 F.get_json_object("value", "$.to")))
    return back.select("kind", name.alias("name"), F.col("value").alias("record"))
