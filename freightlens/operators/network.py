"""Demand networks over the freight history.

An edge is one comparable ad: a priced, toll-free, not-per-ton ad with a
known positive distance. Edges connect upper-cased place labels at city
level (``'UF - CITY'``) or state level (``'UF'``). Every count here is a
grouped count with map-side partial aggregation, so a hub city holding a
large share of the ads costs one pre-aggregated row per task, not a hot
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freightlens.functions import numbers, places
from freightlens.operators.normalize import freight_typed

DEFAULT_THRESHOLD = 4
DEFAULT_SIZE = 10


def priced(history: DataFrame) -> DataFrame:
    """Typed history plus ``preco`` (whole reais) and ``preco_km`` (price per km)."""
    typed = freight_typed(history)
    return (typed
            .withColumn("preco", numbers.price_whole_units("Preco"))
            .withColumn("preco_km", numbers.ratio("preco", "KM")))


def comparable_condition() -> Column:
    """Known price per km, no toll, not priced per ton (NULL flags fail)."""
    return (F.col("preco_km").isNotNull()
            & F.coalesce(F.col("PED") == 0, F.lit(False))
            & F.coalesce(F.col("Pton") == 0, F.lit(False)))


def _prefilter(history: DataFrame) -> DataFrame:
    # Implied by a non-NULL price per km; stated so the scan can skip rows.
    return history.where(F.col("Preco").contains(",") & F.col("KM").isNotNull())


def comparable_ads(history: DataFrame) -> DataFrame:
    """History rows that enter the networks, typed, with price and price per km.

    ``Preco`` is the price text as stored, ``preco_reais`` the whole reais in it.
    """
    with_text = _prefilter(history).withColumn("price_text", F.col("Preco"))
    return (priced(with_text)
            .where(comparable_condition())
            .select("ad_id", "run_stamp", "UF_Destino", "UF_origem", "Origem", "Destino",
                    "KM", F.col("price_text").alias("Preco"), F.col("preco").alias("preco_reais"),
                    "preco_km"))


def city_price_per_km_by_pair(edges: DataFrame) -> DataFrame:
    """Quartiles of the price per km for each ordered pair of places, for route pricing.

    Exact, interpolated between neighbouring values; tasks send on counts of distinct
    values, not rows.
    """
    quartiles = F.percentile("preco_km", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (edges.groupBy("source", "target")
            .agg(F.count(F.lit(1)).alias("ads"), quartiles.alias("q"))
            .select("source", "target", "ads", F.col("q")[0].alias("p25_preco_km"),
                    F.col("q")[1].alias("median_preco_km"), F.col("q")[2].alias("p75_preco_km")))


def identity_columns() -> list[Column]:
    """What tells ads apart in the history, which has no id that lasts over several runs.

    Rows are the same ad if their places (whatever the case), distance, goods, cargo type and
    vehicles agree; price and flags may change.
    """
    return [*[F.upper(c).alias(c) for c in ("UF_origem", "Origem", "UF_Destino", "Destino")],
            numbers.whole_int("KM").alias("KM"), "Produto", "Especie", "Veiculo_1", "Veiculo_2"]


def identity_key() -> Column:
    """The columns that tell ads apart as 16 bytes of their checksum, so that rows stay small where ads meet.

    Each value goes in with its length, so different ads never give the same text; null differs from all values.
    """
    values = [F.coalesce(F.concat(F.length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
              for c in (F.col(c) if isinstance(c, str) else c for c in identity_columns())]
    return F.substring(F.unhex(F.sha2(F.concat(*values), 256)), 1, 16)


def run_churn(history: DataFrame) -> DataFrame:
    """Per run: its distinct ads, those in no earlier run, and the previous run's that are gone."""
    runs = history.select("run_stamp").distinct().withColumn(
        "run", F.row_number().over(Window.orderBy("run_stamp")))  # one row per run
    # dealt by ad first: the distinct rows and the windows then need no further exchange
    ads = (history.select("run_stamp", identity_key().alias("ad")).repartition("ad").distinct()
           .join(F.broadcast(runs), "run_stamp"))
    seen = Window.partitionBy("ad").orderBy("run")
    counts = (ads.select("run_stamp", "run", F.row_number().over(seen).alias("time"),
                         F.lead("run").over(seen).alias("next"))
              .groupBy("run_stamp", "run")
              .agg(F.count(F.lit(1)).alias("ads"), F.count_if(F.col("time") == 1).alias("new_ads"),
                   F.count_if(F.col("next").isNull() | (F.col("next") > F.col("run") + 1)).alias("left")))
    before = counts.select((F.col("run") + 1).alias("run"), F.col("left").alias("gone"))
    return counts.join(before, "run", "left").select(
        "run_stamp", "ads", "new_ads", F.coalesce("gone", F.lit(0).cast("bigint")).alias("gone_ads"))


def route_edges(history: DataFrame, level: str = "city", keep: list[str] | None = None) -> DataFrame:
    """One directed edge per comparable ad at ``'city'`` or ``'state'`` level.

    Self-loops and parallel edges stay. ``keep`` carries extra history
    columns (such as the run date parts) along with each edge.
    """
    keep = keep or []
    ads = priced(_prefilter(history)).where(comparable_condition())
    if level == "city":
        source = places.city_label("UF_origem", "Origem")
        target = places.city_label("UF_Destino", "Destino")
    elif level == "state":
        source = places.state_label("UF_origem")
        target = places.state_label("UF_Destino")
    else:
        raise ValueError(f"unknown level {level!r}")
    return (ads
            .select("ad_id", source.alias("source"), target.alias("target"),
                    F.col("KM").alias("km"), "preco", "preco_km", *keep)
            .where(F.col("source").isNotNull() & F.col("target").isNotNull()))


def endpoint_union(edges: DataFrame) -> DataFrame:
    """Both ends of every edge stacked into ``label`` (a bag union), in one scan."""
    ends = F.array(
        F.struct(F.lit("source").alias("end"), F.col("source").alias("label")),
        F.struct(F.lit("target").alias("end"), F.col("target").alias("label")))
    return (edges.select("ad_id", F.inline(ends)))


def appearance_counts(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Appearances of each label at either end (a self-loop counts twice)."""
    by = by or []
    return (edges
            .select(*by, F.explode(F.array("source", "target")).alias("label"))
            .groupBy(*by, "label")
            .agg(F.count(F.lit(1)).alias("size")))


def _title(size: Column, label: Column) -> Column:
    return F.concat(F.lit("Arestas:"), size.cast("string"), F.lit(" "), label)


def demand(edges: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Labels appearing more than ``threshold`` times, with their drawing title."""
    return (appearance_counts(edges)
            .where(F.col("size") > threshold)
            .select("label", "size", _title(F.col("size"), F.col("label")).alias("title")))


def demand_nodes(edges: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                 default_size: int = DEFAULT_SIZE) -> DataFrame:
    """Every label at either end with its drawing size and title.

    Labels above the threshold get their count and a title; the rest stay
    with the default size and no title (sizes count ads before collapsing).
    """
    counts = appearance_counts(edges)
    busy = F.col("size") > threshold
    return counts.select(
        "label",
        F.when(busy, F.col("size")).otherwise(F.lit(default_size).cast("bigint")).alias("size"),
        F.when(busy, _title(F.col("size"), F.col("label"))).alias("title"))


def ranked(nodes: DataFrame) -> DataFrame:
    """Busiest first; ties broken by label so the order is repeatable."""
    return nodes.orderBy(F.desc("size"), F.asc("label"))


def top_k(nodes: DataFrame, k: int) -> DataFrame:
    """The ``k`` busiest labels (a top-k sort, not a full sort)."""
    return ranked(nodes).limit(k)


def collapse_edges(edges: DataFrame) -> DataFrame:
    """One edge per ordered pair; the ad with the greatest ``ad_id`` wins.

    Attributes are not summed or averaged. Weight is always 1 and the
    price per km also comes as half-even 4-decimal text. The winner's
    distance and price are taken with ``max_by`` over primitive columns,
    which keeps the aggregation hash-based with map-side partial results;
    its price per km is recomputed from them.
    """
    return (edges
            .groupBy("source", "target")
            .agg(F.max("ad_id").alias("ad_id"),
                 F.max_by("km", "ad_id").alias("km"),
                 F.max_by("preco", "ad_id").alias("preco"))
            .withColumn("preco_km", numbers.ratio("preco", "km"))
            .select("source", "target", "ad_id", "km", "preco", "preco_km",
                    numbers.ratio_text("preco_km").alias("preco_km_text"),
                    F.lit(1).alias("weight")))


def degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree of every label of a directed multigraph, in one shuffle."""
    ends = F.array(
        F.struct(F.col("source").alias("label"), F.lit(0).alias("inbound")),
        F.struct(F.col("target").alias("label"), F.lit(1).alias("inbound")))
    return (edges
            .select(F.inline(ends))
            .groupBy("label")
            .agg(F.sum("inbound").cast("bigint").alias("in_degree"),
                 F.sum(1 - F.col("inbound")).cast("bigint").alias("out_degree")))


def pair_counts(edges: DataFrame) -> DataFrame:
    """Number of edges per ordered (source, target) pair."""
    return edges.groupBy("source", "target").agg(F.count(F.lit(1)).alias("ads"))


def row_counts(history: DataFrame) -> DataFrame:
    """All history rows and the comparable ones, in one pass."""
    ads = priced(history)
    return ads.agg(F.count(F.lit(1)).alias("ads"),
                   F.count_if(comparable_condition()).alias("comparable"))


def run_counts(history: DataFrame) -> DataFrame:
    """Per run: its date parts, rows written, and comparable rows among them."""
    ads = priced(history)
    return (ads.groupBy("run_stamp")
            .agg(F.min("Ano").alias("Ano"), F.min("Mes").alias("Mes"), F.min("Dia").alias("Dia"),
                 F.count(F.lit(1)).alias("ads"),
                 F.count_if(comparable_condition()).alias("comparable")))


def run_date_column() -> Column:
    """The run date of a history row from its text date parts (NULL if invalid)."""
    return F.try_to_date(F.concat_ws("-", F.trim("Ano"), F.trim("Mes"), F.trim("Dia")), "y-M-d")


def demand_by_run_day(history: DataFrame) -> DataFrame:
    """State appearance counts per run date; runs of one date pool together."""
    edges = route_edges(history.withColumn("run_date", run_date_column()), "state",
                        keep=["run_date"])
    return appearance_counts(edges, by=["run_date"]).select("run_date", "label", "size")


def return_loads(edges: DataFrame) -> DataFrame:
    """For each edge the best-paying one back in the same run, and how many there are.

    ``edges`` has ``run_stamp``. Each ordered pair of places keeps its number of loads and the two
    best a run; the second one serves the best load within a single place, which can't be its own return. So
    the edges meet two rows a pair at most, however many loads a busy pair has. Ties go to the smaller ad id.
    """
    pair = ["run_stamp", "source", "target"]
    best = Window.partitionBy(*pair).orderBy(F.desc("preco_km"), "ad_id")
    offer = F.struct(F.col("ad_id").alias("ad"), F.col("preco_km").alias("pays"))
    top = (edges.select(*pair, offer.alias("offer"), F.row_number().over(best).alias("place")).where("place <= 2")
           .groupBy(*pair).agg(*[F.max(F.when(F.col("place") == i, F.col("offer"))).alias(name)
                                 for i, name in ((1, "first"), (2, "second"))]))
    back = (edges.groupBy(*pair).agg(F.count("*").alias("loads")).join(top, pair)
            .select("run_stamp", F.col("target").alias("source"), F.col("source").alias("target"),
                    "loads", "first", "second"))
    own = (F.col("source") == F.col("target")).cast("bigint")
    chosen = F.when(F.col("first.ad") == F.col("ad_id"), F.col("second")).otherwise(F.col("first"))
    return (edges.join(back, pair, "left").withColumn("back", chosen)
            .select("ad_id", *pair, (F.coalesce("loads", F.lit(0)) - F.when(F.col("loads") > 0, own).otherwise(0))
                    .alias("return_ads"),
                    F.col("back.ad").alias("return_ad_id"), F.col("back.pays").alias("return_preco_km")))
