"""Normalization of raw ads and typing of the history.

Both are single projections: one ``select`` per table, so Catalyst fuses
them with the scan and with whatever filter follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions import numbers, text
from freightlens.sources.tables import FREIGHT_HISTORY

_HISTORY_COLUMNS = set(FREIGHT_HISTORY.fieldNames())

NORMALIZED_COLUMNS = ["UF_Destino", "UF_origem", "Origem", "Destino", "KM", "PED", "Pton",
                      "Preco", "Produto", "Especie", "Veiculo_1", "Veiculo_2"]


def vehicles(raw: DataFrame, column: str = "veiculo"):
    """The vehicle list column as an array, parsing list text when needed."""
    field = raw.schema[column].dataType
    if field.typeName() == "array":
        return F.col(column)
    return text.parse_vehicle_list(column)


def normalize_ads(raw: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Raw ads to the fixed 12-column freight schema, plus ``ad_id`` and ``keep``.

    Built as one ``select`` because ``origem``/``Origem`` and ``km``/``KM``
    differ only in case and would overwrite each other in chained
    ``withColumn`` calls. Flags are 0 or 1, never NULL.
    """
    uf_dst, city_dst = text.split_location("destino")
    uf_ori, city_ori = text.split_location("origem")
    v1, v2 = text.first_two(vehicles(raw))
    return raw.select(
        F.col("ad_id"),
        uf_dst.alias("UF_Destino"),
        uf_ori.alias("UF_origem"),
        city_ori.alias("Origem"),
        city_dst.alias("Destino"),
        text.parse_distance("km").alias("KM"),
        text.toll_flag("valor").alias("PED"),
        text.per_ton_flag("ton").alias("Pton"),
        text.extract_price("valor").alias("Preco"),
        F.col("natureza").alias("Produto"),
        F.col("tipo").alias("Especie"),
        v1.alias("Veiculo_1"),
        v2.alias("Veiculo_2"),
        *keep,
    )


def freight_typed(history: DataFrame) -> DataFrame:
    """Cast the all-text history once into typed columns.

    ``KM`` keeps whole numbers (``'1234.0'`` gives 1234), flags and date parts
    become ints, vehicle names lose their surrounding quote marks. Columns
    that are not part of the history (derived by the caller) pass through.
    A history without run names stays without them.
    """
    extras = [c for c in history.columns if c not in _HISTORY_COLUMNS]
    return history.select(
        *[c for c in ("ad_id", "run_stamp") if c in history.columns],
        "UF_Destino", "UF_origem", "Origem", "Destino",
        numbers.whole_int("KM").alias("KM"),
        numbers.int_or_null("PED").alias("PED"),
        numbers.int_or_null("Pton").alias("Pton"),
        "Preco", "Produto", "Especie",
        text.unquote("Veiculo_1").alias("Veiculo_1"),
        text.unquote("Veiculo_2").alias("Veiculo_2"),
        numbers.int_or_null("Ano").alias("Ano"),
        numbers.int_or_null("Mes").alias("Mes"),
        numbers.int_or_null("Dia").alias("Dia"),
        *extras,
    )
