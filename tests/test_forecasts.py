"""Price quotes, demand forecasts and model comparison against plain rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightlens.operators import pricing


def test_quotes_hash_features_once_and_learn_from_every_row(spark, monkeypatch):
    ads = spark.createDataFrame(
        [("2021", str(1 + i % 3), 100 + 10 * i, (100 + 10 * i) * (3 + i % 2), "SP", "RJ", "A", f"B{i % 5}", "x", "y", None, None)
         for i in range(60) for _ in range(1 + i % 4)],
        "Ano string, Mes string, km int, preco long, " + ", ".join(f"{c} string" for c in pricing.TRAITS))
    hashed = []
    transform = pricing.FeatureHasher.transform
    monkeypatch.setattr(pricing.FeatureHasher, "transform", lambda self, df: hashed.append(1) or transform(self, df))
    hasher, got = pricing.fit_quotes(ads).stages
    assert len(hashed) == 1
    rows = hasher.transform(pricing._with_features(ads)).withColumn("log_rate", F.log(F.col("preco") / F.col("km")))
    want = pricing.LinearRegression(labelCol="log_rate", regParam=got.getOrDefault("regParam"), maxIter=50).fit(rows)
    assert abs(got.coefficients.toArray() - want.coefficients.toArray()).max() < 1e-4
    assert abs(got.intercept - want.intercept) < 1e-3
