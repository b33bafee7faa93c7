"""Forecasts of the freight demand of each state."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.network import demand_by_run_day, run_date_column

TEST_DATES = 28
RECENT_DATES = 28
COMING_DAYS = 7


def _on_dates(labels: DataFrame, dates: list[date]) -> DataFrame:
    return labels.select("label", F.explode(F.lit(dates).cast("array<date>")).alias("run_date"))


def _forecasts(labels: DataFrame, sizes: DataFrame, known: list[date], wanted: list[date]) -> DataFrame:
    """``plain``, each label's mean demand on the last known dates, and ``weekly``, the same with the
    ups and downs of the week that all labels share."""
    recent = known[-RECENT_DATES:]
    means = (sizes.where(F.col("run_date").isin(recent)).groupBy("label")
             .agg((F.sum("size") / len(recent)).alias("mean")))
    days = known[-2 * RECENT_DATES:]
    totals = {r.run_date: r.total for r in sizes.where(F.col("run_date").isin(days)).groupBy("run_date")
              .agg(F.sum("size").alias("total")).collect()}  # a row a date
    by_day = [[totals.get(d, 0) for d in days if d.weekday() == i] for i in range(7)]
    usual = sum(totals.values()) / len(days)
    shape = [sum(t) / len(t) / usual if t and usual else 1.0 for t in by_day]
    factor = F.get(F.array(*map(F.lit, shape)), F.weekday("run_date"))
    plain = F.coalesce("mean", F.lit(0.0))
    return (_on_dates(labels, wanted).join(means, "label", "left")
            .select("label", "run_date", plain.alias("plain"), (plain * factor).alias("weekly")))


def _better(labels: DataFrame, sizes: DataFrame, known: list[date], tested: list[date]) -> str:
    """The forecast with the smaller absolute error on ``tested``."""
    if not known or not tested:
        return "plain"
    size = F.coalesce("size", F.lit(0))
    errors = (_forecasts(labels, sizes, known, tested).join(sizes, ["label", "run_date"], "left")
              .agg(*[F.sum(F.abs(F.col(c) - size)).alias(c) for c in ("plain", "weekly")]).first())
    return "weekly" if (errors.weekly or 0) < (errors.plain or 0) else "plain"


def state_demand_forecast(history: DataFrame) -> DataFrame:
    """Demand of each state on the latest run dates, forecast from earlier ones, and on the coming days.

    Of two forecasts, the one is used that was better on the dates before. ``size`` is the true demand, null for the
    days to come. States that first appear on the test dates are left out.
    """
    dates = sorted(r[0] for r in history.select(run_date_column()).distinct().dropna().collect())  # calendar days
    sizes = demand_by_run_day(history).where(F.col("run_date").isNotNull()).checkpoint()
    known, tested = dates[:-TEST_DATES], dates[-TEST_DATES:]
    labels = sizes.where(F.col("run_date").isin(known)).select("label").distinct().checkpoint()
    coming = [dates[-1] + timedelta(days=i) for i in range(1, COMING_DAYS + 1)] if known else []

    empty = _on_dates(labels, []).select("run_date", "label", F.lit(None).cast("bigint").alias("size"),
                                         F.lit(0.0).alias("predicted_size"))
    if not known:
        return empty
    past = _forecasts(labels, sizes, known, tested).join(sizes, ["label", "run_date"], "left")
    best = _better(labels, sizes, known[:-TEST_DATES], known[-TEST_DATES:])
    next_best = _better(labels, sizes, known, tested)
    return (past.select("run_date", "label", F.coalesce("size", F.lit(0).cast("bigint")).alias("size"),
                        F.col(best).alias("predicted_size"))
            .union(_forecasts(labels, sizes, dates, coming)
                   .select("run_date", "label", F.lit(None).cast("bigint"), next_best)))
