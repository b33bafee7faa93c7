"""The daily extract-transform-load pipeline and its field-level jobs.

Extract parses fetched ad pages into raw ad records and quarantines pages
that yield no ad; transform normalizes raw ads into the 12-column freight
schema; load stamps them with one run time and writes them as a named run
of the history. Each job takes a session and the folder holding the
tables; jobs that write take their output folders under the session's
shared checkpoint folder, a fresh one per run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.functions import dates, numbers, text
from freightlens.operators import extraction, network, normalize
from freightlens.session import checkpoint_root, new_work_dir
from freightlens.sources import snapshots, staging
from freightlens.sources.tables import RAW_ADS, read_table

SITE = "https://fretes.example"
LISTING_PATH = "/fretes/"
DEFAULT_PAGES = 5
DAILY_RUN_TIME = datetime(2022, 3, 1, 2, 30, tzinfo=timezone.utc)
LOAD_RUN_TIME = datetime(2021, 2, 2, 2, 30, tzinfo=timezone.utc)

SNAPSHOT_COLUMNS = ["ad_id", "run_stamp", *normalize.NORMALIZED_COLUMNS, "Ano", "Mes", "Dia"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_ads")


def _parsed_ad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "ad_pages")
    return extraction.distinct_pages(extraction.parse_ad_pages(pages, keep=["url", "fetched_at"]))


# --- field-level parsing of staged raw ads ------------------------------------

def split_location_query(spark: SparkSession, data_dir: str) -> DataFrame:
    uf_ori, city_ori = text.split_location("origem")
    uf_dst, city_dst = text.split_location("destino")
    return _raw(spark, data_dir).select("ad_id", uf_ori.alias("UF_origem"), city_ori.alias("Origem"),
                                        uf_dst.alias("UF_Destino"), city_dst.alias("Destino"))


def parse_distance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select(
        "ad_id", F.col("km").alias("km_text"), text.parse_distance("km").alias("KM"))


def toll_flag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("ad_id", "valor", text.toll_flag("valor").alias("PED"))


def per_ton_flag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("ad_id", text.ton_text("ton").alias("ton_text"),
                                        text.per_ton_flag("ton").alias("Pton"))


def extract_price_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("ad_id", "valor", text.extract_price("valor").alias("Preco"))


def vehicle_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    v1, v2 = text.first_two(text.parse_vehicle_list("veiculo"))
    return _raw(spark, data_dir).select("ad_id", v1.alias("Veiculo_1"), v2.alias("Veiculo_2"))


def normalize_ads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_ads(_raw(spark, data_dir))


def scrub_text(raw: DataFrame) -> DataFrame:
    """Remove special characters from every text column (off in the daily job)."""
    return raw.select([text.scrub(f.name).alias(f.name) if f.dataType.typeName() == "string"
                       else F.col(f.name) for f in raw.schema.fields])


def scrub_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrub_text(_raw(spark, data_dir))


def skip_leading_rows(raw: DataFrame, n: int = 2, order: str = "ad_id") -> DataFrame:
    """Drop the rows holding the ``n`` smallest distinct ``order`` values.

    The ``n`` smallest values come from a top-``n`` over distinct values (a
    bounded, ``n``-row result) and leave through a broadcast anti join.
    """
    leading = raw.select(order).distinct().orderBy(order).limit(n)
    return raw.join(F.broadcast(leading), order, "left_anti").select(*raw.columns)


def skip_leading_rows_query(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return skip_leading_rows(_raw(spark, data_dir), n)


# --- page extraction -------------------------------------------------------------

def ad_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_parsed_ad_pages(spark, data_dir).where(F.col("has_html"))
            .select("page_id", *extraction.AD_FIELDS))


def ad_lists_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_parsed_ad_pages(spark, data_dir).where(F.col("has_html"))
            .select("page_id", "veiculo", "carroceria"))


def page_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.rejects(_parsed_ad_pages(spark, data_dir))


def fetch_date_parts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = dates.local_date_parts("fetched_at")
    pages = read_table(spark, data_dir, "ad_pages").select("page_id", "fetched_at")
    return (pages.dropDuplicates(["page_id"])
            .select("page_id", *[parts[k].alias(k) for k in ("Ano", "Mes", "Dia", "run_stamp")]))


def listing_links_query(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    return extraction.listing_links(read_table(spark, data_dir, "listing_pages"), site)


def listing_page_plan(pages: DataFrame, site: str = SITE, n: int | None = DEFAULT_PAGES,
                      from_count: bool = False) -> DataFrame:
    """Listing page URLs to fetch for each crawl, from its first listing page.

    By default every first page plans ``n`` pages. With ``from_count`` the
    page count is the site total of the count header divided by the links
    on the first page, rounded up; no header or no links plans nothing.
    """
    first = pages.where(~F.col("url").contains("?"))
    if from_count:
        parsed = extraction.distinct_pages(extraction.parse_listing_pages(first))
        links = F.coalesce(F.size("cards"), F.lit(0))
        count = F.when((links > 0) & F.col("total").isNotNull(),
                       F.ceil(F.col("total") / links).cast("int"))
        planned = parsed.select("page_id", count.alias("n"))
    else:
        planned = first.select("page_id").distinct().select("page_id", F.lit(n).alias("n"))
    pages_no = (planned.where(F.col("n") >= 1)
                .select("page_id", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page_no")))
    base = F.lit(site + LISTING_PATH)
    url = F.when(F.col("page_no") == 1, base).otherwise(
        F.concat(base, F.lit("?pagina="), F.col("page_no").cast("string")))
    return pages_no.select("page_id", F.col("page_no").cast("int"), url.alias("url"))


def listing_page_plan_query(spark: SparkSession, data_dir: str, n: int = DEFAULT_PAGES,
                            from_count: bool = False) -> DataFrame:
    return listing_page_plan(read_table(spark, data_dir, "listing_pages"), n=n,
                             from_count=from_count)


def linked_ad_extract_query(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    """Ads reached by following listing links to the fetched ad pages at those URLs."""
    work = new_work_dir(spark, "linked-extract")
    parsed = _parsed_ad_pages(spark, data_dir).checkpoint()  # for the rejects and the join
    extraction.rejects(parsed).write.parquet(f"{work}/rejects")
    ads = (parsed.where(F.col("has_route"))
           .select("url", F.col("page_id").alias("ad_page_id"), "destino", "origem", "km",
                   "valor", "ton", "natureza", "tipo"))
    links = listing_links_query(spark, data_dir, site)
    return links.join(ads, "url").select("page_id", "pos", "url", "ad_page_id", "destino",
                                         "origem", "km", "valor", "ton", "natureza", "tipo")


def equipment_demand(parsed: DataFrame) -> DataFrame:
    """Ads and median price per km for each pair of a vehicle and a body type that an ad asks for.

    An ad is a url and counts once, by its latest page that yields an ad. Price and distance are judged as for the
    demand networks.
    """
    latest = (parsed.where("has_route").groupBy("url")
              .agg(F.max_by(F.struct(*[c for c in parsed.columns if c != "url"]),
                            F.struct("fetched_at", "page_id")).alias("page")).select("page.*"))
    lists = [F.array_distinct(F.filter(F.transform(c, text.strip), lambda name: name != "")).alias(c)
             for c in ("veiculo", "carroceria")]
    ads = (latest.withColumn("ad_id", F.col("page_id")).select("*", F.struct(*lists).alias("lists")))
    priced = (normalize.normalize_ads(ads, keep=["lists"])
              .select("lists", "KM", "PED", "Pton", numbers.price_whole_units("Preco").alias("preco"))
              .withColumn("preco_km", numbers.ratio("preco", "KM")))
    pairs = (priced.withColumn("preco_km", F.when(network.comparable_condition(), F.col("preco_km")))
             .select(F.explode("lists.veiculo").alias("vehicle"), "lists", "preco_km")
             .select("vehicle", F.explode("lists.carroceria").alias("body"), "preco_km"))
    return pairs.groupBy("vehicle", "body").agg(
        F.count("*").alias("ads"), F.count("preco_km").alias("comparable"),
        F.percentile("preco_km", F.lit(0.5)).alias("median_preco_km"))


def equipment_demand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return equipment_demand(_parsed_ad_pages(spark, data_dir))


def missing_ad_fetches(listings: DataFrame, parsed: DataFrame, site: str = SITE) -> DataFrame:
    """Urls that ``listings`` link to and that no page in ``parsed`` has yielded an ad for.

    Each with the number of listing pages that link to it, when it was last listed, how often it was fetched and why the
    latest attempt gave no ad.
    """
    pages = extraction.distinct_pages(extraction.parse_listing_pages(listings, keep=["fetched_at"]))
    whole = F.col("href").rlike("(?i)^https?://")
    linked = (pages.select("page_id", "fetched_at", F.inline("cards"))
              .select("page_id", "fetched_at",
                      F.when(whole, F.col("href")).otherwise(F.concat(F.lit(site), F.col("href"))).alias("url"))
              .distinct().groupBy("url")
              .agg(F.count("*").alias("listings"), F.max("fetched_at").alias("last_listed_at")))
    reason = F.when(~F.col("has_html"), F.lit("no_html")).otherwise(F.lit("no_route"))
    tried = parsed.groupBy("url").agg(
        F.count("*").alias("attempts"), F.max("has_route").alias("found"),
        F.max_by(reason, F.struct("fetched_at", "page_id")).alias("last_reason"))
    return (linked.join(tried, "url", "left").where(~F.coalesce("found", F.lit(False)))
            .select("url", "listings", "last_listed_at",
                    F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"), "last_reason"))


def missing_ad_fetches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_ad_fetches(read_table(spark, data_dir, "listing_pages"), _parsed_ad_pages(spark, data_dir))


# --- pipeline tasks ---------------------------------------------------------------

def extract_stage(pages: DataFrame, staging_path: str, rejects_path: str) -> None:
    """Parse each fetched ad page once; stage ad records and write the rejects."""
    checkpoint_root(pages.sparkSession)
    parsed = extraction.distinct_pages(
        extraction.parse_ad_pages(pages, keep=["url", "fetched_at"])).checkpoint(eager=True)
    staging.write_staging(extraction.ad_records(parsed), staging_path)
    extraction.rejects(parsed).write.mode("errorifexists").parquet(rejects_path)


def extract_stage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "extract")
    extract_stage(read_table(spark, data_dir, "ad_pages"), f"{work}/extract", f"{work}/rejects")
    staged = staging.read_staging(spark, f"{work}/extract", RAW_ADS)
    return staged.withColumn("veiculo", text.parse_vehicle_list("veiculo"))


def transform_stage(spark: SparkSession, staging_path: str, out_path: str) -> None:
    """Normalize staged raw ads and stage the 12-column result (no rows dropped)."""
    raw = staging.read_staging(spark, staging_path, RAW_ADS)
    staging.write_staging(normalize.normalize_ads(raw), out_path)


def transform_stage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "transform")
    staging.write_staging(_raw(spark, data_dir), f"{work}/extract")
    transform_stage(spark, f"{work}/extract", f"{work}/transform")
    return staging.read_staging(spark, f"{work}/transform", NORMALIZED_STAGE_SCHEMA)


def _stage_schema() -> T.StructType:
    ints = {"KM", "PED", "Pton"}
    return T.StructType([T.StructField("ad_id", T.LongType())] + [
        T.StructField(c, T.IntegerType() if c in ints else T.StringType())
        for c in normalize.NORMALIZED_COLUMNS])


NORMALIZED_STAGE_SCHEMA = _stage_schema()


def stamp_run(normalized: DataFrame, run_time: datetime) -> tuple[DataFrame, str]:
    """Add the run's date parts, read once from ``run_time``; return rows and stamp."""
    rd = dates.run_date(run_time)
    stamped = normalized.select(*normalize.NORMALIZED_COLUMNS,
                                F.lit(rd.year).alias("Ano"), F.lit(rd.month).alias("Mes"),
                                F.lit(rd.day).alias("Dia"), "ad_id")
    return stamped, rd.stamp


def load_snapshot(normalized: DataFrame, history_root: str, run_time: datetime,
                  fmt: str = "parquet") -> str:
    """Write normalized ads as a named run of the history; return the run name."""
    stamped, stamp = stamp_run(normalized, run_time)
    return snapshots.write_run(stamped, history_root, stamp, fmt)


def _read_snapshot(spark: SparkSession, history_root: str, name: str) -> DataFrame:
    runs = spark.read.option("basePath", history_root).parquet(
        snapshots.run_path(history_root, name))
    return runs.select(*SNAPSHOT_COLUMNS)


def load_snapshot_query(spark: SparkSession, data_dir: str,
                        run_time: datetime = LOAD_RUN_TIME) -> DataFrame:
    root = new_work_dir(spark, "history")
    name = load_snapshot(normalize.normalize_ads(_raw(spark, data_dir)), root, run_time)
    return _read_snapshot(spark, root, name)


def daily_etl(pages: DataFrame, history_root: str, rejects_root: str,
              run_time: datetime = DAILY_RUN_TIME) -> str:
    """One daily batch: pages to a dated run of normalized ads; rejects quarantined.

    Returns the run name. Extraction, normalization and stamping form one
    plan with no shuffle besides removing repeated fetches.
    """
    checkpoint_root(pages.sparkSession)
    parsed = extraction.distinct_pages(
        extraction.parse_ad_pages(pages, keep=["url", "fetched_at"])).checkpoint(eager=True)
    normalized = normalize.normalize_ads(extraction.ad_records(parsed))
    name = load_snapshot(normalized, history_root, run_time)
    extraction.rejects(parsed).write.mode("errorifexists").parquet(
        snapshots.run_path(rejects_root, name))
    return name


def daily_etl_query(spark: SparkSession, data_dir: str,
                    run_time: datetime = DAILY_RUN_TIME) -> DataFrame:
    work = new_work_dir(spark, "daily")
    root = f"{work}/history"
    name = daily_etl(read_table(spark, data_dir, "ad_pages"), root, f"{work}/rejects", run_time)
    return _read_snapshot(spark, root, name)


# --- reference SQL (DuckDB dialect) for tests of the jobs above ------------------

TOLL_FLAG_SQL = """
SELECT ad_id, valor, CASE WHEN valor LIKE '%Pedágio%' THEN 1 ELSE 0 END AS PED FROM raw_ads
"""

PER_TON_FLAG_SQL = """
SELECT ad_id, coalesce(ton, '') AS ton_text,
       CASE WHEN coalesce(ton, '') LIKE '%tonelada%' THEN 1 ELSE 0 END AS Pton
FROM raw_ads
"""

SKIP_LEADING_ROWS_SQL = """
SELECT * FROM raw_ads
WHERE ad_id NOT IN (SELECT DISTINCT ad_id FROM raw_ads ORDER BY ad_id LIMIT 2)
"""

FETCH_DATE_PARTS_SQL = """
SELECT page_id, year(t) AS Ano, month(t) AS Mes, day(t) AS Dia, strftime(t, '%Y%m%d_%H%M') AS run_stamp
FROM (SELECT DISTINCT page_id, timezone('America/Sao_Paulo', fetched_at) AS t FROM ad_pages)
"""

LISTING_PAGE_PLAN_SQL = """
SELECT page_id, n AS page_no,
       CASE WHEN n = 1 THEN 'https://fretes.example/fretes/'
            ELSE 'https://fretes.example/fretes/?pagina=' || n END AS url
FROM (SELECT DISTINCT page_id FROM listing_pages WHERE url NOT LIKE '%?%'),
     range(1, 6) r(n)
"""
