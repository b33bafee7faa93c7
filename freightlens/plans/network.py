"""Demand-network jobs over the freight history.

Each job takes a session and the folder holding the tables, reads
``freight_history`` with its declared schema and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import numbers, places
from freightlens.operators import approx, curation, graph, lifetimes, network, regions
from freightlens.operators.normalize import freight_typed
from freightlens.session import new_work_dir
from freightlens.sources import export
from freightlens.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "freight_history")


def _edges(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    return network.route_edges(_history(spark, data_dir), level)


def freight_typed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with typed distance, flags and date parts."""
    return freight_typed(_history(spark, data_dir))


def price_whole_units_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole reais of every history price text."""
    return _history(spark, data_dir).select(
        "ad_id", "Preco", numbers.price_whole_units("Preco").alias("preco_reais"))


def price_per_km_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per km of every history row, as a number and as 4-decimal text."""
    return (network.priced(_history(spark, data_dir))
            .select("ad_id", "preco", F.col("KM").alias("km"), "preco_km",
                    numbers.ratio_text("preco_km").alias("preco_km_text")))


def place_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and state labels of both ends of every history row."""
    return _history(spark, data_dir).select(
        "ad_id",
        places.city_label("UF_origem", "Origem").alias("city_source"),
        places.city_label("UF_Destino", "Destino").alias("city_target"),
        places.state_label("UF_origem").alias("state_source"),
        places.state_label("UF_Destino").alias("state_target"))


def comparable_ads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.comparable_ads(_history(spark, data_dir))


def city_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _edges(spark, data_dir, "city")


def state_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _edges(spark, data_dir, "state")


def row_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.row_counts(_history(spark, data_dir))


def run_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.run_counts(_history(spark, data_dir))


def city_demand_query(spark: SparkSession, data_dir: str,
                      threshold: int = network.DEFAULT_THRESHOLD) -> DataFrame:
    return network.demand(_edges(spark, data_dir, "city"), threshold)


def state_demand_query(spark: SparkSession, data_dir: str,
                       threshold: int = network.DEFAULT_THRESHOLD) -> DataFrame:
    """States above the demand threshold, busiest first (ties by label)."""
    return network.ranked(network.demand(_edges(spark, data_dir, "state"), threshold))


def top_cities_query(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return network.top_k(network.demand(_edges(spark, data_dir, "city")), k)


def top_states_query(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    return network.top_k(network.demand(_edges(spark, data_dir, "state")), k)


def endpoint_union_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.endpoint_union(_edges(spark, data_dir, "state"))


def collapse_city_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.collapse_edges(_edges(spark, data_dir, "city"))


def collapse_state_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.collapse_edges(_edges(spark, data_dir, "state"))


def city_display_vertices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.demand_nodes(_edges(spark, data_dir, "city"))


def city_degrees_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.degrees(_edges(spark, data_dir, "city"))


def state_pair_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.pair_counts(_edges(spark, data_dir, "state"))


def demand_by_run_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.demand_by_run_day(_history(spark, data_dir))


def preview_rows_query(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` history rows with the smallest ids, as stored."""
    return _history(spark, data_dir).orderBy("ad_id").limit(n)



# --- drawings -----------------------------------------------------------------

def demand_drawing(spark: SparkSession, data_dir: str, level: str,
                   threshold: int = network.DEFAULT_THRESHOLD,
                   default_size: int = network.DEFAULT_SIZE) -> DataFrame:
    """Node and collapsed-edge records of a demand drawing, written as JSON lines.

    Returns the records read back from the written files.
    """
    edges = _edges(spark, data_dir, level)
    nodes = network.demand_nodes(edges, threshold, default_size)
    records = export.graph_records(nodes, network.collapse_edges(edges))
    return export.write_graph_records(records, new_work_dir(spark, f"{level}-drawing"))


def _nodes_of(records: DataFrame) -> DataFrame:
    node = F.from_json("record", "label string, size bigint, title string")
    return (records.where(F.col("kind") == "node")
            .select(node.alias("n")).select("n.label", "n.size", "n.title"))


def city_demand_network_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city of the comparable network with its drawing size and title; the
    node and edge records are written for the viewer."""
    return _nodes_of(demand_drawing(spark, data_dir, "city"))


def state_demand_network_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _nodes_of(demand_drawing(spark, data_dir, "state"))


def city_graph_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_drawing(spark, data_dir, "city")


def state_graph_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_drawing(spark, data_dir, "state")


# --- graph metrics of the city network ------------------------------------------

def _city_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    vertices = (edges.select(F.explode(F.array("source", "target")).alias("id")).distinct())
    return vertices, edges.select(F.col("source").alias("src"), F.col("target").alias("dst"))


def city_triangles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = _city_graph(_edges(spark, data_dir, "city"))
    return (graph.triangle_counts(vertices, edges)
            .select(F.col("id").alias("label"), "triangles"))


def city_strong_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = _city_graph(_edges(spark, data_dir, "city"))
    return (graph.strong_components(vertices, edges)
            .select(F.col("id").alias("label"), "component"))


def sparse_city_slice_metrics_query(spark: SparkSession, data_dir: str,
                                    day: str = "1") -> DataFrame:
    """Size, degrees, triangles and component of every city in the slice of runs
    made on one day of the month (the filter reaches the Parquet scan)."""
    history = _history(spark, data_dir).where(F.col("Dia") == day)
    edges = network.route_edges(history, "city").checkpoint(eager=True)
    vertices, simple = _city_graph(edges)
    sizes = network.appearance_counts(edges)
    degs = network.degrees(edges)
    tri = graph.triangle_counts(vertices, simple).withColumnRenamed("id", "label")
    comp = graph.strong_components(vertices, simple).withColumnRenamed("id", "label")
    return (sizes.join(degs, "label").join(tri, "label").join(comp, "label")
            .select("label", "size", "in_degree", "out_degree", "triangles", "component"))


# --- sketches ---------------------------------------------------------------------

def approx_city_demand_query(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return approx.top_labels(_edges(spark, data_dir, "city"), k)


def approx_distinct_routes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin state, estimated distinct city routes and distinct destination cities."""
    history = _history(spark, data_dir).withColumn("origin_state", places.state_label("UF_origem"))
    edges = network.route_edges(history, "city", keep=["origin_state"])
    return approx.distinct_estimates(edges, "origin_state", {
        "routes": F.xxhash64("source", "target"),
        "cities": F.col("target"),
    })


def city_price_per_km_by_pair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.city_price_per_km_by_pair(city_edges_query(spark, data_dir))


def city_hub_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the flow of freight leads to each city through the whole network."""
    pairs = network.pair_counts(_edges(spark, data_dir, "city")).toDF("src", "dst", "n")
    work = new_work_dir(spark, "city-pairs")
    pairs.write.parquet(work)  # for the cities and for the walk
    pairs = spark.read.parquet(work)
    cities = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return graph.link_scores(cities, pairs).select(F.col("id").alias("label"), "score")


def freight_regions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities grouped into regions that trade mostly within themselves, for placing depots and trucks."""
    pairs = network.pair_counts(_edges(spark, data_dir, "city")).toDF("src", "dst", "n")
    state = F.substring_index("id", " - ", 1)
    return regions.find_regions(pairs, state).withColumnRenamed("id", "label")


def return_loads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.return_loads(network.route_edges(_history(spark, data_dir), "city", keep=["run_stamp"]))


def run_churn_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.run_churn(read_table(spark, data_dir, "freight_history"))


def city_spellings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.city_spellings(_history(spark, data_dir))


def curated_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned history for later analyses and the rejected rows with their reasons."""
    work = new_work_dir(spark, "curated")
    clean, rejected = curation.curated_history(_history(spark, data_dir))
    clean.write.parquet(f"{work}/history")
    rejected.write.parquet(f"{work}/rejects")
    return spark.read.schema(clean.schema).parquet(f"{work}/history")


def ad_price_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetimes.price_history(_history(spark, data_dir))


def ad_time_online_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetimes.time_online(_history(spark, data_dir))


# --- reference SQL (DuckDB dialect) for tests of the jobs above ------------------
# The history's text columns read the way the jobs read them: whole reais before
# the last comma, whole-number distance, integer flags.

_COMPARABLE_SQL = r"""
WITH priced AS (
  SELECT *,
    CASE WHEN Preco LIKE '%,%' THEN TRY_CAST(trim(translate(
      regexp_replace(Preco, ',[^,]*$', ''), '.,ˆ', '')) AS BIGINT) END AS whole_reais,
    CASE WHEN TRY_CAST(KM AS DOUBLE) = floor(TRY_CAST(KM AS DOUBLE))
          AND abs(TRY_CAST(KM AS DOUBLE)) <= 2147483647
         THEN CAST(TRY_CAST(KM AS DOUBLE) AS INTEGER) END AS whole_km
  FROM freight_history
),
comparable AS (
  SELECT *, whole_reais / whole_km AS ratio FROM priced
  WHERE whole_reais IS NOT NULL AND whole_km IS NOT NULL AND whole_km <> 0
    AND TRY_CAST(PED AS INTEGER) = 0 AND TRY_CAST(Pton AS INTEGER) = 0
),
city_edges AS (
  SELECT ad_id, upper(UF_origem || ' - ' || Origem) AS source,
         upper(UF_Destino || ' - ' || Destino) AS target, whole_km AS km,
         whole_reais AS preco, ratio AS preco_km
  FROM comparable
  WHERE UF_origem IS NOT NULL AND Origem IS NOT NULL
    AND UF_Destino IS NOT NULL AND Destino IS NOT NULL
),
state_edges AS (
  SELECT ad_id, upper(UF_origem) AS source, upper(UF_Destino) AS target, whole_km AS km,
         whole_reais AS preco, ratio AS preco_km
  FROM comparable WHERE UF_origem IS NOT NULL AND UF_Destino IS NOT NULL
)
"""

CITY_EDGES_SQL = _COMPARABLE_SQL + "SELECT * FROM city_edges"

STATE_EDGES_SQL = _COMPARABLE_SQL + "SELECT * FROM state_edges"

ROW_COUNTS_SQL = _COMPARABLE_SQL + """
SELECT (SELECT count(*) FROM freight_history) AS ads,
       (SELECT count(*) FROM comparable) AS comparable
"""

RUN_COUNTS_SQL = _COMPARABLE_SQL + """
SELECT p.run_stamp, min(TRY_CAST(p.Ano AS INTEGER)) AS Ano, min(TRY_CAST(p.Mes AS INTEGER)) AS Mes,
       min(TRY_CAST(p.Dia AS INTEGER)) AS Dia, count(*) AS ads,
       count(c.ad_id) AS comparable
FROM priced p LEFT JOIN comparable c ON c.ad_id = p.ad_id
GROUP BY p.run_stamp
"""

_APPEARANCES = """
appearances AS (
  SELECT label, count(*) AS size FROM (
    SELECT source AS label FROM {edges} UNION ALL SELECT target AS label FROM {edges})
  GROUP BY label)
"""

STATE_DEMAND_SQL = (_COMPARABLE_SQL + ", " + _APPEARANCES.format(edges="state_edges") + """
SELECT label, size, 'Arestas:' || size || ' ' || label AS title
FROM appearances WHERE size > 4 ORDER BY size DESC, label
""")

CITY_DEMAND_SQL = (_COMPARABLE_SQL + ", " + _APPEARANCES.format(edges="city_edges") + """
SELECT label, size, 'Arestas:' || size || ' ' || label AS title
FROM appearances WHERE size > 4
""")

TOP_STATES_SQL = STATE_DEMAND_SQL.rstrip().rstrip(";") + " LIMIT 30"

TOP_CITIES_SQL = CITY_DEMAND_SQL + " ORDER BY size DESC, label LIMIT 10"

CITY_DISPLAY_VERTICES_SQL = (_COMPARABLE_SQL + ", " + _APPEARANCES.format(edges="city_edges") + """
SELECT label, CASE WHEN size > 4 THEN size ELSE 10 END AS size,
       CASE WHEN size > 4 THEN 'Arestas:' || size || ' ' || label END AS title
FROM appearances
""")

ENDPOINT_UNION_SQL = _COMPARABLE_SQL + """
SELECT ad_id, 'source' AS "end", source AS label FROM state_edges
UNION ALL
SELECT ad_id, 'target' AS "end", target AS label FROM state_edges
"""

CITY_DEGREES_SQL = _COMPARABLE_SQL + """
SELECT label, sum(i) AS in_degree, sum(o) AS out_degree FROM (
  SELECT source AS label, 0 AS i, 1 AS o FROM city_edges
  UNION ALL SELECT target AS label, 1 AS i, 0 AS o FROM city_edges)
GROUP BY label
"""

STATE_PAIR_COUNTS_SQL = _COMPARABLE_SQL + """
SELECT source, target, count(*) AS ads FROM state_edges GROUP BY source, target
"""

COLLAPSE_STATE_EDGES_NUMBERS_SQL = _COMPARABLE_SQL + """
SELECT source, target, arg_max(ad_id, ad_id) AS ad_id, arg_max(km, ad_id) AS km,
       arg_max(preco, ad_id) AS preco, arg_max(preco_km, ad_id) AS preco_km, 1 AS weight
FROM state_edges GROUP BY source, target
"""

DEMAND_BY_RUN_DAY_SQL = _COMPARABLE_SQL + """
SELECT run_date, label, count(*) AS size FROM (
  SELECT make_date(TRY_CAST(Ano AS INTEGER), TRY_CAST(Mes AS INTEGER), TRY_CAST(Dia AS INTEGER))
         AS run_date, upper(UF_origem) AS label
  FROM comparable WHERE UF_origem IS NOT NULL AND UF_Destino IS NOT NULL
  UNION ALL
  SELECT make_date(TRY_CAST(Ano AS INTEGER), TRY_CAST(Mes AS INTEGER), TRY_CAST(Dia AS INTEGER)),
         upper(UF_Destino)
  FROM comparable WHERE UF_origem IS NOT NULL AND UF_Destino IS NOT NULL)
GROUP BY run_date, label
"""

PRICE_WHOLE_UNITS_SQL = _COMPARABLE_SQL + "SELECT ad_id, Preco, whole_reais AS preco_reais FROM priced"

PLACE_LABELS_SQL = """
SELECT ad_id, upper(UF_origem || ' - ' || Origem) AS city_source,
       upper(UF_Destino || ' - ' || Destino) AS city_target,
       upper(UF_origem) AS state_source, upper(UF_Destino) AS state_target
FROM freight_history
"""

PREVIEW_ROWS_SQL = "SELECT * FROM freight_history ORDER BY ad_id LIMIT 10"

RETURN_LOADS_SQL = _COMPARABLE_SQL + """
, runs AS (SELECT e.*, h.run_stamp FROM city_edges e JOIN freight_history h USING (ad_id))
SELECT a.ad_id, a.run_stamp, a.source, a.target, count(b.ad_id) AS return_ads,
       first(b.ad_id ORDER BY b.preco_km DESC, b.ad_id) AS return_ad_id,
       first(b.preco_km ORDER BY b.preco_km DESC, b.ad_id) AS return_preco_km
FROM runs a LEFT JOIN runs b
  ON a.run_stamp = b.run_stamp AND a.source = b.target AND a.target = b.source AND a.ad_id <> b.ad_id
GROUP BY ALL
"""

# Rows of one ad, numbered: grouping takes NULLs as equal.
_ADS_SQL = _COMPARABLE_SQL + """
, ads AS (
  SELECT ad_id, run_stamp, whole_reais, upper(UF_origem) AS origin_state,
         dense_rank() OVER (ORDER BY upper(UF_origem), upper(Origem), upper(UF_Destino), upper(Destino),
                            whole_km, Produto, Especie, Veiculo_1, Veiculo_2) AS ad
  FROM priced)
"""

AD_PRICE_HISTORY_SQL = _ADS_SQL + """
, prices AS (
  SELECT ad, run_stamp, arg_max(whole_reais, ad_id) AS preco FROM ads WHERE whole_reais IS NOT NULL GROUP BY ALL),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY ad ORDER BY run_stamp)
          - row_number() OVER (PARTITION BY ad, preco ORDER BY run_stamp) AS island FROM prices),
versions AS (
  SELECT ad, preco, min(run_stamp) AS from_run, max(run_stamp) AS to_run, count(*) AS runs
  FROM islands GROUP BY ad, preco, island)
SELECT first_ad_id, CAST(row_number() OVER (PARTITION BY ad ORDER BY from_run) AS INTEGER) AS version,
       preco, from_run, to_run, runs
FROM versions JOIN (SELECT ad, min(ad_id) AS first_ad_id FROM ads GROUP BY ad) USING (ad)
"""

AD_TIME_ONLINE_SQL = _ADS_SQL + """
, runs AS (SELECT run_stamp, dense_rank() OVER (ORDER BY run_stamp) AS run FROM (SELECT DISTINCT run_stamp FROM ads)),
ages AS (
  SELECT origin_state, max(run) - min(run) + 1 AS t, max(run) < (SELECT max(run) FROM runs) AS gone
  FROM ads JOIN runs USING (run_stamp) WHERE origin_state IS NOT NULL GROUP BY ad, origin_state),
counted AS (
  SELECT g.origin_state, g.t, count(*) AS at_risk, count(*) FILTER (a.gone AND a.t = g.t) AS gone
  FROM (SELECT DISTINCT origin_state, t FROM ages WHERE gone) g
  JOIN ages a ON a.origin_state = g.origin_state AND a.t >= g.t GROUP BY ALL)
SELECT origin_state, CAST(t AS INTEGER) AS runs_online, at_risk, gone,
       product(1 - gone / at_risk) OVER (PARTITION BY origin_state ORDER BY t) AS share_left
FROM counted
"""
