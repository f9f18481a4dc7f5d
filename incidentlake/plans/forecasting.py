"""Decomposition, stationarity tests and forecasts of the monthly case series.

The regional series and every entity's zero-filled series are fitted in one
``applyInPandas`` job each, grouped by series key.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlake.operators import timeseries as ts
from incidentlake.operators.evaluation import regression_report
from incidentlake.operators.stats import with_scalars
from incidentlake.plans.layers import Layers, calendar_basis
from incidentlake.plans.models import model_dir, write_metrics

REGION_KEY = "REGION"


def regional_input(L: Layers) -> DataFrame:
    return L.series.select(F.lit(REGION_KEY).alias("series"), F.col("period").alias("ds"),
                           F.col("total_cases").alias("y"))


def entity_input(L: Layers, min_months: int = 36) -> DataFrame:
    cal = calendar_basis(L.panel)
    n = cal.groupBy("entity_code").agg(F.count(F.lit(1)).alias("_n"))
    keep = n.filter(F.col("_n") >= min_months).select("entity_code")
    return cal.join(keep, "entity_code", "left_semi").select(
        F.col("entity_code").alias("series"), F.col("period").alias("ds"), F.col("total_cases").alias("y"))


def decompose_regional_series(spark: SparkSession, root: str) -> DataFrame:
    return ts.decompose(Layers(spark, root).series)


def stationarity_test(spark: SparkSession, root: str) -> DataFrame:
    """ADF test of the regional series and of every entity series; under three years there is no decision."""
    L = Layers(spark, root)
    return ts.adf(regional_input(L).unionByName(entity_input(L, min_months=1)))


FORECAST_SETTINGS = {"mode": "multiplicative", "trend_prior": 0.05, "season_prior": 10.0}

# Grid of the tuning job: trend priors x season priors x modes (32 settings).
TREND_PRIORS = (0.001, 0.01, 0.1, 0.5)
SEASON_PRIORS = (0.01, 0.1, 1.0, 10.0)
MODES = ("additive", "multiplicative")


def tried_settings(series: DataFrame, holdout: int = 24) -> DataFrame:
    """Mean absolute error of every setting of the grid on the last ``holdout`` months, fitted in one grouped job."""
    spark = series.sparkSession
    grid = spark.createDataFrame([(m, t, s) for m in MODES for t in TREND_PRIORS for s in SEASON_PRIORS],
                                 "mode string, trend_prior double, season_prior double").withColumn("setting", F.concat_ws("/", "mode", "trend_prior", "season_prior"))
    runs = series.select("ds", "y").crossJoin(F.broadcast(grid.withColumnRenamed("setting", "series")))
    scored = ts.fit_forecasts(runs, holdout=holdout).join(series.select("ds", "y"), "ds")
    errors = scored.groupBy(F.col("series").alias("setting")).agg(F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("holdout_mae"))
    best = F.row_number().over(Window.orderBy(F.col("holdout_mae").asc_nulls_last(), "mode", "trend_prior", "season_prior"))  # one row a setting
    return grid.join(errors, "setting", "left").select("mode", "trend_prior", "season_prior", "holdout_mae", F.when(best == 1, 1).otherwise(0).alias("chosen"))


def best_settings(tried: DataFrame) -> dict:
    return tried.where("chosen = 1").select(*FORECAST_SETTINGS).first().asDict()


def holdout_metrics(series: DataFrame, holdout: int = 24, **settings) -> DataFrame:
    """Fit without the last ``holdout`` months and score them: MAE, RMSE, R2, MAPE, coverage, last-value MAE."""
    scored = ts.fit_forecasts(series, holdout=holdout, **settings)
    actual = series.select("series", "ds", "y")
    j = scored.join(actual, ["series", "ds"])
    last_value = series.join(scored.groupBy("series").agg(F.min("ds").alias("_first_out")), "series") \
        .filter(F.col("ds") < F.col("_first_out")).groupBy("series").agg(F.max_by("y", "ds").alias("_last"))
    j = j.join(last_value, "series")
    rep = regression_report(j.select(F.col("y").alias("actual"), F.col("yhat").alias("prediction")))
    extra = j.agg(F.avg(F.when((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper")), 1.0)
                        .otherwise(0.0)).alias("coverage"),
                  F.avg(F.abs(F.col("y") - F.col("_last"))).alias("last_value_mae"))
    return rep.select("n", "mae", "rmse", "r2", F.col("mape_y").alias("mape")).crossJoin(extra)


def save_forecast(series: DataFrame, settings: dict, path: str, horizon: int = 12) -> DataFrame:
    """Fit on all history and write the settings, the fitted months and the forecast; returns the forecast."""
    spark = series.sparkSession
    spark.createDataFrame([(json.dumps(settings),)], "settings string").coalesce(1).write.json(os.path.join(path, "settings"))
    ts.fit_forecasts(series, horizon=horizon, **settings).coalesce(1).write.parquet(os.path.join(path, "fitted"))
    forecast = spark.read.parquet(os.path.join(path, "fitted")).where("is_future").select("ds", "horizon", "yhat", "yhat_lower", "yhat_upper")
    forecast.coalesce(1).write.parquet(os.path.join(path, "forecast"))
    return spark.read.parquet(os.path.join(path, "forecast"))


def forecast_series(series: DataFrame, path: str, holdout: int = 24) -> DataFrame:
    """Twelve months ahead, with the settings that did best before the holdout months.

    The holdout takes no part in the choice, so its error and coverage, written
    as metrics, are those of a forecast made at that time.
    """
    series = series.cache()
    latest = series.agg(F.max("ds").alias("_latest"))
    earlier = with_scalars(series, latest).where(F.col("ds") <= F.add_months("_latest", -holdout)).drop("_latest")
    long_enough = series.count() >= 36 + 2 * holdout
    settings = best_settings(tried_settings(earlier, holdout)) if long_enough else FORECAST_SETTINGS
    write_metrics(series.sparkSession, holdout_metrics(series, holdout, **settings), path)
    return save_forecast(series, settings, path)


def forecast_regional(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    return forecast_series(regional_input(Layers(spark, root)), model_dir(spark, "regional_forecast", base))


def forecast_entities(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    series = with_scalars(entity_input(L), L.panel.agg(F.max("period").alias("end")))
    fc = ts.fit_forecasts(series, horizon=12, **FORECAST_SETTINGS).filter(F.col("is_future"))
    return fc.select(F.col("series").alias("entity_code"), "ds", "horizon", "yhat", "yhat_lower", "yhat_upper")


def backtest(series: DataFrame, path: str, cutoffs=(12, 24, 36), horizon: int = 12, min_months: int = 36) -> DataFrame:
    """Forecasts as they would have been made ``cutoffs`` months before the last one, scored by horizon.

    One grouped job fits every series at every cutoff on the months up to it.
    All forecasts are written with what happened.
    """
    spark = series.sparkSession
    ends = series.agg(F.max("ds").alias("_latest")).select(F.explode(F.array(*(F.add_months("_latest", -c) for c in cutoffs))).alias("end"))
    known = series.join(F.broadcast(ends), F.col("ds") <= F.col("end"))
    known = known.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("series", "end"))).where(F.col("_n") >= min_months).drop("_n")
    forecasts = ts.fit_forecasts(known, by=("series", "end"), horizon=horizon, **FORECAST_SETTINGS).where("is_future")
    at_cutoff = known.where(F.col("ds") == F.col("end")).select("series", F.col("end").alias("cutoff"), F.col("y").alias("naive"))
    (forecasts.withColumnRenamed("origin", "cutoff").drop("is_future").join(series.select("series", "ds", F.col("y").alias("actual")), ["series", "ds"], "left")
     .join(at_cutoff, ["series", "cutoff"], "left").write.parquet(os.path.join(path, "forecasts")))

    written = spark.read.parquet(os.path.join(path, "forecasts")).where(F.col("actual").isNotNull())
    inside = F.col("actual").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double")
    scores = written.groupBy("cutoff", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("actual") - F.col("yhat"))).alias("mae"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"), F.avg(inside).alias("coverage"))
    every = ends.select(F.col("end").alias("cutoff"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return every.join(scores, ["cutoff", "horizon"], "left").select("cutoff", "horizon", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mae", "naive_mae", "coverage")


def backtest_entity_forecasts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    return backtest(entity_input(Layers(spark, root), min_months=1).cache(), model_dir(spark, "entity_backtest", base))


def forecast_anomalies(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    fitted = ts.fit_forecasts(regional_input(L), **FORECAST_SETTINGS).filter(~F.col("is_future"))
    actual = L.series.select("period", F.col("total_cases").alias("actual"))
    return ts.interval_anomalies(actual, fitted.select("ds", "yhat_lower", "yhat_upper"))


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    return ts.summarize_forecast(forecast_regional(spark, root))


def tune_forecast(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Holdout error of every setting on the regional series; the best one is marked, refitted on all history and saved."""
    series, path = regional_input(Layers(spark, root)).cache(), model_dir(spark, "tuned_forecast", base)
    tried_settings(series).coalesce(1).write.parquet(os.path.join(path, "tried"))
    tried = spark.read.parquet(os.path.join(path, "tried"))
    save_forecast(series, best_settings(tried), path)
    return tried
