"""How models of monthly cases and risk are set and kept up: random search over periods, and retraining replayed.

Every figure is computed from written predictions, and no model sees a row later
than those that it predicts.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlake.operators import boosting, ml
from incidentlake.operators.evaluation import regression_scores, weighted_scores
from incidentlake.plans.analysis import PANEL_KEYS
from incidentlake.plans.comparison import compact, stacked
from incidentlake.plans.layers import Layers
from incidentlake.plans.models import COUNT_FEATURES, EARLIER_FEATURES, count_rows, model_dir, model_rows

# ---------------------------------------------------------------- random search

SETTING = "draw int, trees int, depth int, learning_rate double, subsample double"


def random_settings(draws: int = 30, seed: int = 42) -> list[boosting.Setting]:
    """The base setting, then ``draws`` random ones; the same seed gives the same settings."""
    draw = random.Random(seed)
    return [boosting.Setting()] + [boosting.Setting(draw.randint(50, 299), draw.randint(3, 14), draw.uniform(0.01, 0.31), draw.uniform(0.6, 1.0)) for _ in range(draws)]


def period_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with ``block``: 0 for the earliest periods up to ``blocks`` - 1 for the latest, cut between periods."""
    periods = rows.select("period").distinct().select("period", (F.ntile(blocks).over(Window.orderBy("period")) - 1).alias("block"))  # one row a month
    return rows.join(F.broadcast(periods), "period")


def training_copies(rows: DataFrame, settings: DataFrame, features: list[str], label: str):
    """The panel once for each setting and fold of ``settings``: rows with ``part`` up to the fold, each copy in its own task.

    A copy grows with entities and months, not with incidents.
    """
    copies = settings.withColumn("fold", F.explode("folds")).drop("folds")
    numbers = [F.col(f).cast("double").alias(f) for f in features]
    together = rows.select(*PANEL_KEYS, *numbers, F.col(label).cast("double").alias("actual"), "part").join(F.broadcast(copies), F.col("part") <= F.col("fold"))
    return together.repartition(max(1, copies.count()), "draw", "fold").groupBy("draw", "fold")


def trained(one: pd.DataFrame, features: list[str]) -> list:
    """Boosted trees on the rows of one copy that lie before its fold; none without such rows."""
    first, train = one.iloc[0], one[one["part"] < one["fold"]].sort_values(PANEL_KEYS)
    setting = boosting.Setting(int(first["trees"]), int(first["depth"]), first["learning_rate"], first["subsample"])
    return boosting.fit(train[features].to_numpy(float), train["actual"].to_numpy(float), setting) if len(train) else []


def validation_predictions(rows: DataFrame, settings: DataFrame, features: list[str], label: str) -> DataFrame:
    columns = ["draw", "fold", *PANEL_KEYS, "actual", "prediction"]

    def validate(one: pd.DataFrame) -> pd.DataFrame:
        later = one[one["part"] == one["fold"]]
        return later.assign(prediction=boosting.predict(trained(one, features), later[features].to_numpy(float)).clip(min=0))[columns]

    return training_copies(rows, settings, features, label).applyInPandas(
        validate, "draw int, fold int, entity_code string, year int, month int, actual double, prediction double")


def boosted_models(rows: DataFrame, settings: DataFrame, features: list[str], label: str) -> DataFrame:
    """Nodes of the trees of each setting, trained on the rows with ``part`` 0."""
    def nodes(one: pd.DataFrame) -> pd.DataFrame:
        return boosting.to_table(trained(one, features)).assign(draw=one["draw"].iloc[0])

    return training_copies(rows, settings.withColumn("folds", F.array(F.lit(1))), features, label).applyInPandas(nodes, f"draw int, {boosting.NODES}")


def score_boosted(rows: DataFrame, path: str, features: list[str] = COUNT_FEATURES) -> DataFrame:
    """``rows`` with the ``prediction`` of a saved model, whose trees (a few megabytes at most) go to every task."""
    trees = boosting.from_table(rows.sparkSession.read.parquet(path).toPandas())

    @F.pandas_udf("double")
    def prediction(values: pd.DataFrame) -> pd.Series:
        return pd.Series(boosting.predict(trees, values.to_numpy(float)).clip(min=0))

    return rows.withColumn("prediction", prediction(F.struct(*[F.col(f).cast("double").alias(f) for f in features])))


def search_settings(rows: DataFrame, path: str, features: list[str] = COUNT_FEATURES, label: str = "total_cases",
                    settings: list[boosting.Setting] | None = None, folds: int = 3, test_from: int = 2023) -> DataFrame:
    """One row for each setting with its error over past periods; the best and the base also with that on test years.

    Validation and test predictions, the setting and the trees of both models are written.
    """
    spark, rows = rows.sparkSession, compact(rows)
    drawn = [(n, s.trees, s.depth, s.learning_rate, s.subsample) for n, s in enumerate(settings or random_settings())]
    table = spark.createDataFrame(drawn, SETTING)
    earlier, test = rows.where(F.col("year") < test_from), rows.where(F.col("year") >= test_from)
    parts = period_blocks(earlier, folds + 1).withColumnRenamed("block", "part")
    validation_predictions(parts, table.withColumn("folds", F.sequence(F.lit(1), F.lit(folds))), features, label).write.parquet(f"{path}/validation")

    by_fold = regression_scores(spark.read.parquet(f"{path}/validation"), ["draw", "fold"])
    place = F.row_number().over(Window.orderBy(F.col("cv_mae").asc_nulls_last(), "draw"))  # one row a setting
    ranked = table.join(by_fold.groupBy("draw").agg(F.avg("mae").alias("cv_mae")), "draw", "left").withColumn("chosen", F.when(place == 1, 1).otherwise(0)).cache()
    ranked.where("chosen = 1").coalesce(1).write.json(f"{path}/setting")

    finalists = ranked.where("chosen = 1 or draw = 0").select(*table.columns)
    boosted_models(earlier.withColumn("part", F.lit(0)), finalists, features, label).write.partitionBy("draw").parquet(f"{path}/models")
    draws = [r["draw"] for r in finalists.collect()]
    scored = [score_boosted(test, f"{path}/models/draw={d}", features).select(F.lit(d).alias("draw"), *PANEL_KEYS, F.col(label).alias("actual"), "prediction") for d in draws]
    stacked(scored).write.parquet(f"{path}/test")
    tested = regression_scores(spark.read.parquet(f"{path}/test"), ["draw"]).select("draw", F.col("mae").alias("test_mae"))
    return ranked.join(tested, "draw", "left").select(*table.columns, "cv_mae", "chosen", "test_mae")


def tune_count_regressor(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Thirty random settings of boosted trees for monthly cases against the base setting."""
    return search_settings(count_rows(Layers(spark, root)), model_dir(spark, "count_search", base))


# ---------------------------------------------------------------- retraining

def replay_retraining(rows: DataFrame, path: str, features: list[str] = EARLIER_FEATURES, label: str = "risk_tier", start: int = 2023,
                      parallelism: int = 4, **forest) -> DataFrame:
    """F1 in each quarter from ``start`` on of a model trained once, one trained anew each quarter, and the commonest class."""
    rows = compact(rows.select(*PANEL_KEYS, "period", *features, label, F.trunc("period", "quarter").alias("quarter")))
    quarters = [r["quarter"] for r in rows.where(F.col("year") >= start).select("quarter").distinct().orderBy("quarter").collect()]
    before = lambda quarter: rows.where(F.col("period") < F.lit(quarter))
    fit = lambda train: ml.fit_classifier(train, features, label, prefix="tier", **forest)
    frozen = fit(rows.where(F.col("year") < start))
    alike = [before(q).where(F.col("year") >= start).isEmpty() for q in quarters]  # no newer rows: the same model

    with ThreadPoolExecutor(parallelism) as pool:
        retrained = list(pool.map(lambda q, same: frozen if same else fit(before(q)), quarters, alike))

    def predicted(name: str, some: DataFrame, prediction) -> DataFrame:
        return some.select("quarter", F.lit(name).alias("model"), *PANEL_KEYS, F.col(label).alias("label"), prediction.alias("prediction"))

    parts = []
    for quarter, model in zip(quarters, retrained):
        now = rows.where(F.col("quarter") == F.lit(quarter))
        commonest = before(quarter).groupBy(label).count().orderBy(F.desc("count"), label).first()[label]
        parts += [predicted("MAJORITY", now, F.lit(commonest)), predicted("FROZEN", frozen.transform(now), F.col("tier_prediction")),
                  predicted("RETRAINED", model.transform(now), F.col("tier_prediction"))]
    (stacked(parts) if parts else predicted("", rows.limit(0), F.col(label))).write.parquet(f"{path}/predictions")
    (retrained[-1] if retrained else frozen).save(f"{path}/model")

    scores = weighted_scores(rows.sparkSession.read.parquet(f"{path}/predictions"), ["quarter", "model"])
    f1 = lambda model: F.max(F.when(F.col("model") == model, F.col("weighted_f1"))).alias(f"{model.lower()}_f1")
    return scores.groupBy("quarter").agg(F.max("n").alias("n"), f1("MAJORITY"), f1("FROZEN"), f1("RETRAINED"))


def replay_quarterly_retraining(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Whether retraining the risk-tier model each quarter since 2023 would have paid."""
    return replay_retraining(model_rows(Layers(spark, root)), model_dir(spark, "risk_retraining", base))
