"""Declared schemas of the freight tables and a reader that applies them.

Every scan states its schema instead of inferring it, so a job fails
fast on a drifted file instead of silently re-typing a column, and
Parquet column pruning and filter pushdown see the exact read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", _S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", _S),
])

AD_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", _S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("html", _S),
])

# Raw ads as the extract stage stages them: nine texts, the vehicle list as text.
RAW_ADS = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("destino", _S),
    T.StructField("origem", _S),
    T.StructField("km", _S),
    T.StructField("valor", _S),
    T.StructField("ton", _S),
    T.StructField("natureza", _S),
    T.StructField("tipo", _S),
    T.StructField("veiculo", _S),
])

# The fifteen columns of a run file, in the order the load step writes them.
FREIGHT_COLUMNS = ["UF_Destino", "UF_origem", "Origem", "Destino", "KM", "PED", "Pton",
                   "Preco", "Produto", "Especie", "Veiculo_1", "Veiculo_2",
                   "Ano", "Mes", "Dia"]

# The dated history exactly as the run files hold it: all text except the row id.
FREIGHT_HISTORY = T.StructType(
    [T.StructField("ad_id", T.LongType()), T.StructField("run_stamp", _S)]
    + [T.StructField(c, _S) for c in FREIGHT_COLUMNS])

ROUTES = T.StructType([
    T.StructField("UF_ori", _S),
    T.StructField("UF_dst", _S),
    T.StructField("Km", T.IntegerType()),
    T.StructField("Preco", T.IntegerType()),
])

SCHEMAS = {
    "listing_pages": LISTING_PAGES,
    "ad_pages": AD_PAGES,
    "raw_ads": RAW_ADS,
    "freight_history": FREIGHT_HISTORY,
    "routes": ROUTES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the freight tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
