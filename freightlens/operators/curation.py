"""One spelling for each city, and a cleaned history for all analyses."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freightlens.functions import places
from freightlens.operators.normalize import freight_typed

#: The codes of the 27 Brazilian states.
STATES = ("AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO").split()


def plain_name(name: Column) -> Column:
    """The name without accents, in upper case and with single spaces: equal for all spellings of a city."""
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        from unicodedata import category, normalize

        def of(text: str) -> str:
            letters = (c for c in normalize("NFD", text) if category(c)[0] != "M")
            return " ".join("".join(letters).upper().split())

        return names.map(of, na_action="ignore")

    return plain(name)


def city_spellings(history: DataFrame) -> DataFrame:
    """Every ``spelling`` of a city in a state, how often it occurs, and the ``canonical`` one.

    The canonical spelling is the most frequent of those that differ only in accents, case or white space; of
    equally frequent ones, the first in binary order. Names are counted before they are compared, so
    the comparison sees each spelling once.
    """
    ends = F.array(F.struct(places.state_label("UF_origem").alias("state"), F.col("Origem").alias("spelling")),
                   F.struct(places.state_label("UF_Destino").alias("state"), F.col("Destino").alias("spelling")))
    counted = (history.select(F.inline(ends)).dropna()
               .groupBy("state", "spelling").agg(F.count("*").alias("appearances")))
    same_city = Window.partitionBy("state", "city").orderBy(F.desc("appearances"), "spelling")
    return (counted.withColumn("city", plain_name(F.col("spelling")))
            .select("state", "spelling", F.first("spelling").over(same_city).alias("canonical"), "appearances"))


def curated_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed history with valid places, one spelling for each city and each ad once a run; and the rejects.

    Of rows of one run that agree in everything but price and flags, the last one stays; ``history_rows`` says for how
    many it stands. Rejected rows have a place or state missing, or a code that is no state, which ``reason`` names.
    """
    names = city_spellings(history).select("state", "spelling", "canonical")
    rows = freight_typed(history)
    columns = rows.columns
    for state, city in (("UF_origem", "Origem"), ("UF_Destino", "Destino")):
        spelled = names.select(F.col("state").alias(state), F.col("spelling").alias(city), "canonical")
        rows = (rows.withColumn(state, places.state_label(state)).join(spelled, [state, city], "left")
                .withColumn(city, F.col("canonical")).drop("canonical"))
    ends = ["UF_origem", "UF_Destino", "Origem", "Destino"]
    missing = F.when(F.greatest(*[F.col(c).isNull() for c in ends]), F.lit("missing place"))
    no_state = F.when(~(F.col("UF_origem").isin(STATES) & F.col("UF_Destino").isin(STATES)), F.lit("unknown state"))
    rows = rows.withColumn("reason", F.coalesce(missing, no_state))

    kept = ["ad_id", "PED", "Pton", "Preco"]
    ad = [c for c in columns if c not in kept]
    clean = (rows.where("reason IS NULL").groupBy(*ad)
             .agg(F.max_by(F.struct(*kept), "ad_id").alias("last"), F.count("*").alias("history_rows"))
             .select("*", "last.*").select(*columns, "history_rows"))
    return clean, rows.where("reason IS NOT NULL").select("ad_id", "reason")
