"""Random search and replayed retraining on small panels that the tests make."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from incidentlake.operators import boosting
from incidentlake.plans import retraining

FEATURES = ["lag_1", "size", "gap"]


def panel(spark, change=lambda year, count: count):
    draw, out = random.Random(8), []
    for place in range(10):
        last = 5.0 + place
        for month in range(150):
            year = 2012 + month // 12
            count = change(year, float(max(0, round(0.7 * last + 0.3 * (5 + place) + draw.gauss(0, 1)))))
            tier = "ALTO" if count > 12 else "MEDIO" if count > 8 else "BAJO"
            out.append((f"{place:05d}", year, month % 12 + 1, dt.date(year, month % 12 + 1, 1), last, float(place), None if month % 9 == 0 else 1.0, count, tier))
            last = count
    return spark.createDataFrame(out, "entity_code string, year int, month int, period date, lag_1 double, size double, gap double, total_cases double, risk_tier string")


def test_boosted_trees_learn_steps_and_gaps():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(3000, 3))
    x[draw.random(3000) < 0.2, 1] = np.nan
    x[:, 2] = np.nan
    y = np.where(x[:, 0] > 0.5, 4.0, 1.0) + np.where(np.isnan(x[:, 1]), 3.0, 0.0)
    trees = boosting.fit(x[:2000], y[:2000], boosting.Setting(60, 3, 0.2, 0.8))
    assert np.abs(boosting.predict(trees, x[2000:]) - y[2000:]).mean() < 0.1
    again = boosting.from_table(boosting.to_table(trees))
    assert np.array_equal(boosting.predict(again, x), boosting.predict(trees, x))
    assert boosting.predict(boosting.fit(x[:1], y[:1], boosting.Setting(3)), x[:2]).tolist() == [y[0]] * 2


def test_search_judges_on_earlier_periods_and_saves_the_model(spark, tmp_path):
    draws = retraining.random_settings()
    assert draws == retraining.random_settings() and len(draws) == 31
    assert all(50 <= s.trees < 300 and 3 <= s.depth <= 14 and 0.01 <= s.learning_rate <= 0.31 and 0.6 <= s.subsample <= 1 for s in draws)
    settings = [boosting.Setting(), boosting.Setting(5, 2, 0.02), boosting.Setting(40, 3, 0.1, 0.8)]
    rows = panel(spark).cache()
    board = {r.draw: r for r in retraining.search_settings(rows, f"{tmp_path}/a", FEATURES, settings=settings).collect()}
    best, = (r for r in board.values() if r.chosen)
    assert best.cv_mae == min(r.cv_mae for r in board.values()) and {d for d, r in board.items() if r.test_mae is not None} == {0, best.draw}
    folds = spark.read.parquet(f"{tmp_path}/a/validation").where("draw = 0").groupBy("fold").agg(F.min("year").alias("low"), F.max("year").alias("high"), F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae")).orderBy("fold").collect()
    assert len(folds) == 3 and folds[-1].high == 2022 and folds[0].low > 2012
    assert board[0].cv_mae == pytest.approx(sum(f.mae for f in folds) / 3)
    test, mean = rows.where("year >= 2023"), rows.where("year < 2023").agg(F.avg("total_cases")).first()[0]
    error = lambda guess: F.avg(F.abs(F.col("total_cases") - guess))
    again, naive = retraining.score_boosted(test, f"{tmp_path}/a/models/draw={best.draw}", FEATURES).agg(error(F.col("prediction")), error(F.lit(mean))).first()
    assert again == pytest.approx(best.test_mae) and again < naive
    changed = rows.withColumn("total_cases", F.when(F.col("year") >= 2023, 0.0).otherwise(F.col("total_cases")))
    assert {r.draw: r.cv_mae for r in retraining.search_settings(changed, f"{tmp_path}/b", FEATURES, settings=settings).collect()} == pytest.approx({d: r.cv_mae for d, r in board.items()})


def test_replay_uses_only_earlier_rows(spark, tmp_path):
    rows = panel(spark).cache()
    board = sorted(retraining.replay_retraining(rows, f"{tmp_path}/a", FEATURES, num_trees=10, max_depth=4).collect())
    assert [r.quarter for r in board] == [dt.date(2023, m, 1) for m in (1, 4, 7, 10)] + [dt.date(2024, 1, 1), dt.date(2024, 4, 1)]
    assert board[0].frozen_f1 == board[0].retrained_f1 and sum(r.n for r in board) == rows.where("year >= 2023").count()
    for kind in ("frozen_f1", "retrained_f1"):
        assert sum(r.n * r[kind] for r in board) > sum(r.n * r.majority_f1 for r in board)
    PipelineModel.load(f"{tmp_path}/a/model")
    changed = rows.withColumn("risk_tier", F.when(F.col("period") >= "2023-07-01", "BAJO").otherwise(F.col("risk_tier")))
    later = sorted(retraining.replay_retraining(changed, f"{tmp_path}/b", FEATURES, num_trees=10, max_depth=4).collect())
    assert later[:2] == board[:2]
