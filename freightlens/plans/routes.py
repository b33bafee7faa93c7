"""Jobs over the typed state routes: star schema, degrees, triangles, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import star
from freightlens.sources.tables import read_table


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routes")


def hash_keys_md5_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.hash_keys_md5(_routes(spark, data_dir))


def hash_keys_sha256_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.hash_keys_sha256(_routes(spark, data_dir))


def state_dimension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.state_dimension(_routes(spark, data_dir)).orderBy("UF")


def route_fact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.route_fact(_routes(spark, data_dir))


def route_star_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_join(_routes(spark, data_dir))


def state_in_degrees_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.in_degrees(_routes(spark, data_dir))


def state_out_degrees_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.out_degrees(_routes(spark, data_dir))


def busy_receivers_query(spark: SparkSession, data_dir: str, minimum: int = 10) -> DataFrame:
    return star.busy_receivers(_routes(spark, data_dir), minimum)


def degree_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.degree_distribution(_routes(spark, data_dir))


def edges_from_vertex_query(spark: SparkSession, data_dir: str, code: str = "SP") -> DataFrame:
    return star.edges_from_vertex(_routes(spark, data_dir), code)


def distinct_endpoints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.distinct_endpoints(_routes(spark, data_dir))


def dimension_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dimension_index(star.state_dimension(_routes(spark, data_dir)))


def state_triangles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.triangles(_routes(spark, data_dir))


def state_strong_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.strong_components(_routes(spark, data_dir))


def route_graph_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.graph_metrics(_routes(spark, data_dir))


# --- reference SQL (DuckDB dialect) for tests of the jobs above ------------------

_KEYED_SQL = """
WITH keyed AS (
  SELECT md5(upper(trim(UF_ori))) AS key_ori, UF_ori, md5(upper(trim(UF_dst))) AS key_dst,
         UF_dst, upper(trim(UF_ori)) AS o, upper(trim(UF_dst)) AS d, Km, Preco
  FROM routes
),
ends AS (SELECT o AS UF FROM keyed UNION ALL SELECT d AS UF FROM keyed),
dim AS (SELECT md5(UF) AS keys, UF, count(*) AS count FROM ends GROUP BY UF)
"""

HASH_KEYS_MD5_SQL = _KEYED_SQL + "SELECT key_ori, UF_ori, key_dst, UF_dst, Km, Preco FROM keyed"

HASH_KEYS_SHA256_SQL = "SELECT UF_ori, UF_dst, Km, Preco, sha256(UF_ori) AS hash_value FROM routes"

STATE_DIMENSION_SQL = _KEYED_SQL + "SELECT keys, UF, count FROM dim ORDER BY UF"

ROUTE_FACT_SQL = _KEYED_SQL + "SELECT key_ori, key_dst, Km, Preco FROM keyed"

ROUTE_STAR_JOIN_SQL = _KEYED_SQL + """
SELECT a.UF AS src, b.UF AS dst, k.Km, k.Preco,
       CASE WHEN k.Km <> 0 THEN k.Preco::DOUBLE / k.Km END AS Preco_KM
FROM keyed k JOIN dim a ON k.key_ori = a.keys JOIN dim b ON k.key_dst = b.keys
"""

STATE_IN_DEGREES_SQL = _KEYED_SQL + "SELECT d AS UF, count(*) AS Recebe FROM keyed GROUP BY d"

STATE_OUT_DEGREES_SQL = _KEYED_SQL + "SELECT o AS UF, count(*) AS Destina FROM keyed GROUP BY o"

BUSY_RECEIVERS_SQL = _KEYED_SQL + """
SELECT d AS UF, md5(d) AS keys, count(*) AS Recebe FROM keyed GROUP BY d HAVING count(*) >= 10
"""

DEGREE_DISTRIBUTION_SQL = _KEYED_SQL + """
SELECT direction, degree, count(*) AS vertices FROM (
  SELECT 'in' AS direction, count(*) AS degree FROM keyed GROUP BY d
  UNION ALL SELECT 'out', count(*) FROM keyed GROUP BY o)
GROUP BY direction, degree ORDER BY direction, degree DESC
"""

EDGES_FROM_VERTEX_SQL = _KEYED_SQL + """
SELECT key_ori AS src, key_dst AS dst, d AS UF_dst, Km, Preco FROM keyed WHERE o = 'SP'
"""

DISTINCT_ENDPOINTS_SQL = _KEYED_SQL + "SELECT DISTINCT md5(UF) AS keys, UF FROM ends"

DIMENSION_INDEX_SQL = _KEYED_SQL + """
SELECT row_number() OVER (ORDER BY UF) AS index, keys, UF, count FROM dim
"""
