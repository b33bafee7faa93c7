"""The route star schema: hashed state keys, a dimension, a fact and graph metrics.

A state code is normalized as ``upper(trim(code))`` and keyed by the MD5
of that text. Grouping happens on the normalized code, so ``'sp'``,
``' SP '`` and ``'SP'`` are one vertex and one dimension row; the hash is
computed once per group after the aggregation, not once per route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from freightlens.functions import places
from freightlens.operators import graph

FACT_VIEW = "route_fact"
DIMENSION_VIEW = "state_dimension"


def hash_keys_md5(routes: DataFrame) -> DataFrame:
    """Every route with MD5 keys of its normalized endpoint codes."""
    return routes.select(places.md5_key("UF_ori").alias("key_ori"), "UF_ori",
                         places.md5_key("UF_dst").alias("key_dst"), "UF_dst", "Km", "Preco")


def hash_keys_sha256(routes: DataFrame) -> DataFrame:
    """Every route with the SHA-256 of its origin code exactly as stored."""
    return routes.select("UF_ori", "UF_dst", "Km", "Preco",
                         places.sha256_raw("UF_ori").alias("hash_value"))


def _ends(routes: DataFrame) -> DataFrame:
    """Normalized codes of both ends of every route (a bag, self-loops twice)."""
    return routes.select(F.explode(F.array(places.normalized_code("UF_ori"),
                                           places.normalized_code("UF_dst"))).alias("UF"))


def state_dimension(routes: DataFrame) -> DataFrame:
    """One row per state key: ``keys``, normalized ``UF`` and its endpoint ``count``."""
    return (_ends(routes).groupBy("UF").agg(F.count(F.lit(1)).alias("count"))
            .select(F.md5("UF").alias("keys"), "UF", "count"))


def route_fact(routes: DataFrame) -> DataFrame:
    """Hashed endpoint keys with distance and price; the codes are dropped."""
    return hash_keys_md5(routes).drop("UF_ori", "UF_dst")


def register_views(routes: DataFrame, fact_view: str = FACT_VIEW,
                   dimension_view: str = DIMENSION_VIEW) -> None:
    """Name the fact and the dimension so that SQL can query them.

    The dimension is computed first. Joins are then planned with its measured size, and
    as long as it is small the fact isn't shuffled on its few keys.
    """
    route_fact(routes).createOrReplaceTempView(fact_view)
    dimension = state_dimension(routes).persist()
    dimension.count()
    dimension.createOrReplaceTempView(dimension_view)


# Star join of the fact to the dimension at both ends; the ratio is not rounded.
STAR_JOIN_SQL = """
SELECT o.UF AS src, d.UF AS dst, f.Km, f.Preco,
       try_divide(CAST(f.Preco AS DOUBLE), CAST(f.Km AS DOUBLE)) AS Preco_KM
FROM {fact} f
JOIN {dimension} o ON f.key_ori = o.keys
JOIN {dimension} d ON f.key_dst = d.keys
"""


def star_join(routes: DataFrame, fact_view: str = FACT_VIEW,
              dimension_view: str = DIMENSION_VIEW) -> DataFrame:
    """Routes with normalized codes recovered through the dimension at both ends."""
    spark = routes.sparkSession
    register_views(routes, fact_view, dimension_view)
    return spark.sql(STAR_JOIN_SQL.format(fact=fact_view, dimension=dimension_view))


def _directed(routes: DataFrame) -> DataFrame:
    return routes.select(places.normalized_code("UF_ori").alias("src"),
                         places.normalized_code("UF_dst").alias("dst"))


def in_degrees(routes: DataFrame) -> DataFrame:
    """Routes into each state with at least one (parallels and loops count)."""
    return (_directed(routes).groupBy(F.col("dst").alias("UF"))
            .agg(F.count(F.lit(1)).alias("Recebe")))


def out_degrees(routes: DataFrame) -> DataFrame:
    """Routes out of each state with at least one."""
    return (_directed(routes).groupBy(F.col("src").alias("UF"))
            .agg(F.count(F.lit(1)).alias("Destina")))


def busy_receivers(routes: DataFrame, minimum: int = 10) -> DataFrame:
    """States receiving at least ``minimum`` routes, with their key."""
    return (in_degrees(routes).where(F.col("Recebe") >= minimum)
            .select("UF", F.md5("UF").alias("keys"), "Recebe"))


def degree_distribution(routes: DataFrame) -> DataFrame:
    """Number of states per in-degree and per out-degree, highest degree first."""
    both = (in_degrees(routes).select(F.lit("in").alias("direction"), F.col("Recebe").alias("degree"))
            .unionByName(out_degrees(routes).select(F.lit("out").alias("direction"),
                                                    F.col("Destina").alias("degree"))))
    return (both.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("vertices"))
            .orderBy("direction", F.desc("degree")))


def edges_from_vertex(routes: DataFrame, code: str = "SP") -> DataFrame:
    """Routes leaving one state (repeats kept); the row count is its out-degree."""
    wanted = code.strip(" ").upper()
    return (routes.where(places.normalized_code("UF_ori") == F.lit(wanted))
            .select(places.md5_key("UF_ori").alias("src"), places.md5_key("UF_dst").alias("dst"),
                    places.normalized_code("UF_dst").alias("UF_dst"), "Km", "Preco"))


def distinct_endpoints(routes: DataFrame) -> DataFrame:
    """Distinct (key, normalized code) pairs over both route ends."""
    return _ends(routes).distinct().select(F.md5("UF").alias("keys"), "UF")


def dimension_index(dimension: DataFrame, order: str = "UF", buckets: int | None = None) -> DataFrame:
    """Number rows from 1 in ``order`` without moving them all to one task.

    Rows are range-partitioned on the order column and materialized once;
    each bucket numbers its own rows and adds the row count of the buckets
    before it, taken from a table of one row per bucket.
    """
    spark = dimension.sparkSession
    from freightlens.session import checkpoint_root
    checkpoint_root(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = (dimension.repartitionByRange(n, order)
                .withColumn("_bucket", F.spark_partition_id())
                .checkpoint(eager=True))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    local = bucketed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(order)))
    return (local.join(F.broadcast(offsets), "_bucket")
            .select((F.col("_offset") + F.col("_rank")).cast("bigint").alias("index"),
                    *[c for c in dimension.columns]))


def vertices_and_edges(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The route graph over state keys: ``vertices(id)`` and ``edges(src, dst)``."""
    vertices = state_dimension(routes).select(F.col("keys").alias("id"))
    edges = hash_keys_md5(routes).select(F.col("key_ori").alias("src"),
                                         F.col("key_dst").alias("dst"))
    return vertices, edges


def triangles(routes: DataFrame) -> DataFrame:
    """Triangles through each state of the undirected simple route graph."""
    vertices = _ends(routes).distinct().select(F.col("UF").alias("id"))
    counts = graph.triangle_counts(vertices, _directed(routes))
    return counts.select(F.col("id").alias("UF"), F.col("triangles").alias("qtd_triangulos"))


def strong_components(routes: DataFrame, max_rounds: int = graph.DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Each state's component, labelled by the smallest key inside it."""
    vertices, edges = vertices_and_edges(routes)
    comps = graph.strong_components(vertices, edges, max_rounds=max_rounds)
    dim = state_dimension(routes).select("keys", "UF")
    return (comps.join(dim, comps["id"] == dim["keys"])
            .select("UF", "keys", "component"))


# Per-state metrics from the named star schema: routes are counted per pair of
# keys before the joins, which then see one row for each pair.
GRAPH_METRICS_SQL = """
WITH pairs AS (SELECT key_ori, key_dst, count(*) AS n FROM {fact} GROUP BY key_ori, key_dst),
star AS (
  SELECT p.key_ori AS src, p.key_dst AS dst, p.n
  FROM pairs p
  JOIN {dimension} o ON p.key_ori = o.keys
  JOIN {dimension} d ON p.key_dst = d.keys
),
ins AS (SELECT dst AS id, sum(n) AS Recebe FROM star GROUP BY dst),
outs AS (SELECT src AS id, sum(n) AS Destina FROM star GROUP BY src)
SELECT dim.UF, dim.keys, dim.count,
       coalesce(ins.Recebe, 0) AS Recebe,
       coalesce(outs.Destina, 0) AS Destina
FROM {dimension} dim
LEFT JOIN ins ON ins.id = dim.keys
LEFT JOIN outs ON outs.id = dim.keys
"""


def graph_metrics(routes: DataFrame, fact_view: str = FACT_VIEW,
                  dimension_view: str = DIMENSION_VIEW) -> DataFrame:
    """Per state: endpoint count, in-degree, out-degree and triangle count."""
    spark = routes.sparkSession
    register_views(routes, fact_view, dimension_view)
    metrics = spark.sql(GRAPH_METRICS_SQL.format(fact=fact_view, dimension=dimension_view))
    tri = triangles(routes)
    return (metrics.join(tri, "UF", "left")
            .select("UF", "keys", "count", "Recebe", "Destina",
                    F.coalesce("qtd_triangulos", F.lit(0).cast("bigint")).alias("qtd_triangulos")))
