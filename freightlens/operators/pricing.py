"""Price quotes for freight ads, learned from earlier months."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.operators import ml
from freightlens.session import written

#: What a quote may depend on besides distance and season. Hashing gives values that are new a place as well.
TRAITS = ["source", "target", "Origem", "Destino", "Produto", "Especie", "Veiculo_1", "Veiculo_2"]
HASHED_FEATURES = 2 ** 14
#: How strongly the traits' influence is held back, from hardly to almost wholly.
PENALTIES = [0.01, 0.3, 10.0]


def split_by_month(ads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ads of the months before the latest one that has any, and those of the latest."""
    dated = ads.withColumn("month", 12 * F.col("Ano").try_cast("int") + F.col("Mes").try_cast("int"))
    latest = dated.agg(F.max("month")).first()[0] or 0
    return dated.where(F.col("month") < latest), dated.where(F.col("month") == latest)


def _with_features(ads: DataFrame) -> DataFrame:
    turn = 2 * 3.141592653589793 * F.col("Mes").try_cast("int") / 12
    return (ads.withColumn("log_km", F.log1p(F.abs("km").cast("double")))
            .withColumn("season_sin", F.sin(turn)).withColumn("season_cos", F.cos(turn)))


def _fit(rows: DataFrame, penalty: float) -> LinearRegressionModel:
    """Fit priced rows; each stands for ``weight`` equal ones, which the penalty allows for."""
    priced = rows.where((F.col("preco") > 0) & (F.col("km") > 0)).withColumn("log_rate", F.log(F.col("preco") / F.col("km")))
    # features and prices are both scaled by their deviation, so only its root enters here
    regression = LinearRegression(labelCol="log_rate", predictionCol="log_quote", maxIter=50, weightCol="weight",
                                  regParam=penalty * ml.variance_ratio(priced) ** 0.5)
    model = regression.fit(priced)
    return model.copy({model.regParam: penalty})


def fit_quotes(ads: DataFrame) -> PipelineModel:
    """A regression of the logarithm of the price per km, so that errors count by their share of the price.

    An ad is written again in every run while it is online, so there is less to learn from than there are rows. How
    far the traits may move a quote from the usual price per km is therefore tried on the latest month: the
    penalty with the smallest error there is used to fit all months. A single month gets the largest one.
    The features are hashed once for all fits, and equal rows of a month are kept once with their number.
    """
    hasher = FeatureHasher(inputCols=["log_km", "season_sin", "season_cos", *TRAITS], outputCol="features",
                           numFeatures=HASHED_FEATURES)
    columns = ["Ano", "Mes", "km", "preco", *TRAITS]
    different = ads.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    rows = written(hasher.transform(_with_features(different)).select("Ano", "Mes", "km", "preco", "features", "weight"),
                   "hashed")
    earlier, latest = split_by_month(rows)
    penalty = PENALTIES[-1]
    if not earlier.isEmpty():
        error = F.sum(F.abs(_quote() - F.col("preco")) * F.col("weight"))
        penalty = min(PENALTIES, key=lambda p: _fit(earlier, p).transform(latest).agg(error).first()[0])
    return PipelineModel(stages=[hasher, _fit(rows, penalty)])


def _quote() -> Column:
    return F.round(F.exp("log_quote") * F.abs("km"), 2)


def quoted(model: PipelineModel, ads: DataFrame) -> DataFrame:
    """Add ``predicted_preco``, in reais with cents; the ad's own price is not used."""
    return model.transform(_with_features(ads)).withColumn("predicted_preco", _quote())
