"""Model comparisons, forecast calibration and cluster profiles on small series that the tests make."""

from __future__ import annotations

import datetime as dt
import math
import random
import threading

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from incidentlake.operators.evaluation import classification_report, weighted_scores
from incidentlake.plans import comparison, forecasting, models
from incidentlake.plans.layers import Layers


@pytest.fixture(scope="module")
def rows(spark):
    """Counts that follow the previous count, for 12 places over 12 years."""
    draw, out = random.Random(8), []
    for place in range(12):
        last = 5.0 + place
        for month in range(144):
            count = float(max(0, round(0.7 * last + 0.3 * (5 + place) + 2 * math.sin(month / 2) + draw.gauss(0, 1))))
            tier = "ALTO" if count > 14 else "MEDIO" if count > 8 else "BAJO"
            out.append((f"{place:05d}", 2013 + month // 12, month % 12 + 1, last, float(place), None if month % 9 == 0 else 1.0, count, tier, int(count > last)))
            last = count
    return spark.createDataFrame(out, "entity_code string, year int, month int, lag_1 double, size double, gap double, total_cases double, risk_tier string, increase int").cache()


def test_regressors_are_ranked_by_validation_and_saved(spark, rows, tmp_path):
    board = {r.model: r for r in comparison.compare_counts(rows, f"{tmp_path}/m", ["lag_1", "size", "gap"], trees=5).collect()}
    written = spark.read.parquet(f"{tmp_path}/m/predictions")
    assert sorted(board) == ["DECISION_TREE", "ELASTIC_NET", "GRADIENT_BOOSTING", "LASSO", "LINEAR", "RANDOM_FOREST", "RIDGE"]
    mean = rows.where("year < 2023").agg(F.avg("total_cases")).first()[0]
    naive = rows.where("year >= 2023").agg(F.avg(F.abs(F.col("total_cases") - mean))).first()[0]
    order = sorted(board.values(), key=lambda r: (r.val_mae, r.model))
    assert [r["rank"] for r in order] == list(range(1, 8))
    for r in board.values():
        test = written.where((F.col("model") == r.model) & (F.col("part") == "TEST"))
        assert r.n_test == test.count() == 12 * 24 and r.test_mae < naive
        assert r.test_mae == pytest.approx(test.agg(F.avg(F.abs(F.col("actual") - F.col("prediction")))).first()[0])
        assert r.overfit == int(r.train_r2 - r.test_r2 > 0.1)
    assert {r.year for r in written.where("part = 'VALIDATION'").select("year").distinct().collect()} == {2021, 2022}
    again = PipelineModel.load(f"{tmp_path}/m/model").transform(rows.where("year >= 2023")).agg(F.avg(F.abs(F.col("total_cases") - F.col("prediction")))).first()[0]
    assert again == pytest.approx(order[0].test_mae)


@pytest.mark.parametrize("target", ["risk_tier", "increase"])
def test_classifiers_beat_the_commonest_class(spark, rows, tmp_path, target):
    board = comparison.compare_labels(rows, target, f"{tmp_path}/m", ["lag_1", "size", "gap"], trees=5).collect()
    assert {r.model for r in board} == {"LOGISTIC", "RANDOM_FOREST", "BOOSTED_TREES"} and len({r.n_test for r in board}) == 1
    chosen, = (r for r in board if r.chosen)
    assert chosen.val_f1 == max(r.val_f1 for r in board)
    test = spark.read.parquet(f"{tmp_path}/m/predictions").where((F.col("part") == "TEST") & (F.col("model") == chosen.model))
    commonest = test.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    majority = weighted_scores(test.withColumn("prediction", F.lit(commonest)), ["part"]).first()
    assert chosen.f1_weighted > majority.weighted_f1
    report = classification_report(test).where("class = 'ALL'").first()
    assert (chosen.accuracy, chosen.f1_weighted, chosen.f1_macro) == pytest.approx((report.precision, report.weighted_f1, report.f1))
    PipelineModel.load(f"{tmp_path}/m/model")


def test_targets_and_parts_are_fitted_at_the_same_time(spark, rows, tmp_path, monkeypatch):
    together, fit_all = threading.Barrier(4), comparison.fit_all

    def meet(*args):
        together.wait(timeout=60)  # two targets, each without and with the validation rows
        return fit_all(*args)

    monkeypatch.setattr(comparison, "fit_all", meet)
    board = comparison.compare_targets(rows, ["risk_tier", "increase"], str(tmp_path), ["lag_1", "size", "gap"], trees=2).collect()
    assert len({(r.target, r.model) for r in board}) == len(board) == 6 and sum(r.chosen for r in board) == 2


def monthly(spark, names, months=130):
    draw = random.Random(2)
    return spark.createDataFrame(
        [(n, dt.date(2014 + m // 12, m % 12 + 1, 1), max(0.0, 60 + 0.2 * m + 15 * math.sin(m * math.pi / 6) + draw.gauss(0, 6))) for n in names for m in range(months)],
        "series string, ds date, y double")


def test_intervals_hold_their_share_of_later_months(spark, tmp_path):
    series = monthly(spark, [f"s{k}" for k in range(12)])
    scores = forecasting.backtest(series, str(tmp_path)).collect()
    assert len(scores) == 36 and all(r.n == 12 for r in scores)
    assert 0.65 <= sum(r.coverage for r in scores) / 36 <= 0.95
    assert sum(r.mae for r in scores) < sum(r.naive_mae for r in scores)


def test_later_months_do_not_change_a_past_forecast(spark, tmp_path):
    series = monthly(spark, ["a", "b"])
    changed = series.withColumn("y", F.when(F.col("ds") > F.lit(dt.date(2023, 10, 1)), 0.0).otherwise(F.col("y")))
    forecasts = []
    for name, table in (("x", series), ("y", changed)):
        forecasting.backtest(table, f"{tmp_path}/{name}")
        forecasts.append(sorted(map(tuple, spark.read.parquet(f"{tmp_path}/{name}/forecasts").where("cutoff = '2023-10-01'").select("series", "ds", "yhat", "yhat_lower", "yhat_upper").collect())))
    assert len(forecasts[0]) == 24 and forecasts[0] == forecasts[1]


def test_short_series_are_left_out_of_the_backtest(spark, tmp_path):
    scores = forecasting.backtest(monthly(spark, ["a"], months=50), str(tmp_path)).collect()
    assert sorted((r.cutoff, r.n) for r in scores) == [(dt.date(2015, 2, 1), 0)] * 12 + [(dt.date(2016, 2, 1), 0)] * 12 + [(dt.date(2017, 2, 1), 1)] * 12


def test_forecast_uses_settings_chosen_before_the_holdout(spark, tmp_path):
    series = monthly(spark, ["REGION"])
    forecast = forecasting.forecast_series(series, f"{tmp_path}/f").orderBy("horizon").collect()
    assert [r.horizon for r in forecast] == list(range(1, 13)) and all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in forecast)
    metrics = spark.read.json(f"{tmp_path}/f/metrics").first()
    assert metrics.coverage >= 0.6 and metrics.mae < metrics.last_value_mae
    tried = forecasting.tried_settings(series).collect()
    assert len(tried) == 32 and [r.holdout_mae for r in tried if r.chosen] == [min(r.holdout_mae for r in tried)]


def test_cluster_features_and_profile(spark, small_root):
    L = Layers(spark, small_root)
    assert len(models.ENTITY_CLUSTER_FEATURES) == 12
    clusters = models.entity_clusters(L).cache()
    points = [(r.cluster, [r[c] for c in models.ENTITY_CLUSTER_FEATURES]) for r in clusters.collect()]
    means = {k: [sum(x) / len(x) for x in zip(*(p for c, p in points if c == k))] for k in range(4)}
    assert all(min(means, key=lambda k: math.dist(means[k], p)) == c for c, p in points)
    features = models.entity_cluster_features(L).drop("log_total")
    labels = clusters.select("entity_code", F.when(F.col("entity_code") > "31100", "X").alias("label"))
    rows = models.cluster_profile(clusters, features, {"TREND": labels}).collect()
    assert sum(r.value for r in rows if r.kind == "TREND") == labels.where("label = 'X'").count()
    for name in models.ENTITY_CLUSTER_FEATURES:
        assert sum(r.z_score for r in rows if r.item == name) == pytest.approx(0, abs=1e-9)
