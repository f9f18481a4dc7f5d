"""Several kinds of model trained on the same panel rows, compared, and the best one kept.

Candidates are ranked by rows held out of training; test rows are only reported.
All predictions are written beside the saved model, and every figure is computed
from them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, OneVsRest, RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StandardScaler, StringIndexer
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlake.operators import ml
from incidentlake.operators.evaluation import regression_scores, weighted_scores
from incidentlake.plans.analysis import PANEL_KEYS, stratified
from incidentlake.plans.layers import Layers
from incidentlake.plans.models import COUNT_FEATURES, EARLIER_FEATURES, count_rows, model_dir, model_rows
from incidentlake.session import checkpoint_dir

#: Rows that one task trains on; panels grow with places and months, not with incidents.
ROWS_PER_TASK = 50_000


def compact(df: DataFrame) -> DataFrame:
    """A written copy in as few partitions as its size needs, so that small training jobs stay short."""
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return df.coalesce(max(1, -(-df.count() // ROWS_PER_TASK))).cache()


def fit_all(train: DataFrame, stages: list, candidates: dict, parallelism: int = 8) -> dict[str, PipelineModel]:
    """Fit shared preparation once and every candidate's stages on its result, several at a time."""
    prepared = Pipeline(stages=stages).fit(train)
    rows = prepared.transform(train).cache()

    def fit(own: list) -> PipelineModel:
        return PipelineModel(stages=[*prepared.stages, *Pipeline(stages=own).fit(rows).stages])

    with ThreadPoolExecutor(parallelism) as pool:
        fitted = dict(zip(candidates, pool.map(fit, candidates.values())))
    rows.unpersist()
    return fitted


def fit_parts(parts: list[DataFrame], stages: Callable[[], list], candidates: Callable[[], dict]) -> list[dict[str, PipelineModel]]:
    """``fit_all`` on each of several sets of rows, all at the same time.

    Boosting runs hundreds of short jobs one after the other, so fits that don't
    wait for each other take hardly longer than one.  Each gets estimators of its
    own, since threads can't share them.
    """
    with ThreadPoolExecutor(len(parts)) as pool:
        return list(pool.map(lambda part: fit_all(part, stages(), candidates()), parts))


def stacked(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_regressors(label: str = "total_cases", trees: int = 100, seed: int = 42) -> dict[str, list]:
    """Seven kinds of regressor; counts are never below zero."""
    line = lambda penalty, mix: LinearRegression(featuresCol="scaled", labelCol=label, predictionCol="raw_prediction", regParam=penalty, elasticNetParam=mix)
    common = {"featuresCol": "features", "labelCol": label, "predictionCol": "raw_prediction", "seed": seed}
    kinds = {
        "LINEAR": line(0.0, 0.0), "RIDGE": line(1.0, 0.0), "LASSO": line(0.1, 1.0), "ELASTIC_NET": line(0.1, 0.5),
        "DECISION_TREE": DecisionTreeRegressor(maxDepth=8, minInstancesPerNode=5, **common),
        "RANDOM_FOREST": RandomForestRegressor(numTrees=trees, maxDepth=10, **common),
        "GRADIENT_BOOSTING": GBTRegressor(maxIter=trees, maxDepth=4, stepSize=0.1, **common),
    }
    floor = SQLTransformer(statement="SELECT *, greatest(raw_prediction, 0D) AS prediction FROM __THIS__")
    return {name: [kind, floor] for name, kind in kinds.items()}


def compare_counts(rows: DataFrame, path: str, features: list[str] = COUNT_FEATURES, label: str = "total_cases",
                   validation_from: int = 2021, test_from: int = 2023, trees: int = 100) -> DataFrame:
    """Train each regressor before the validation years and again before the test years; one row of figures for each."""
    rows = compact(rows)
    stages = lambda: [*ml.assembled(features), StandardScaler(inputCol="features", outputCol="scaled", withMean=True)]
    earlier, train = rows.where(F.col("year") < validation_from), rows.where(F.col("year") < test_from)
    first, final = fit_parts([earlier, train], stages, lambda: count_regressors(label, trees))

    def predictions(name: str, model: PipelineModel, part: str, some: DataFrame) -> DataFrame:
        return model.transform(some).select(F.lit(name).alias("model"), F.lit(part).alias("part"), *PANEL_KEYS, F.col(label).alias("actual"), "prediction")

    stacked([p for name in first for p in (
        predictions(name, first[name], "VALIDATION", train.where(F.col("year") >= validation_from)),
        predictions(name, final[name], "TRAIN", train),
        predictions(name, final[name], "TEST", rows.where(F.col("year") >= test_from)))]).write.parquet(f"{path}/predictions")

    scores = regression_scores(rows.sparkSession.read.parquet(f"{path}/predictions"), ["model", "part"])
    of = lambda part, figure: F.max(F.when(F.col("part") == part, F.col(figure)))
    board = scores.groupBy("model").agg(
        F.coalesce(of("TEST", "n"), F.lit(0)).cast("long").alias("n_test"), of("VALIDATION", "mae").alias("val_mae"), of("TRAIN", "r2").alias("train_r2"),
        of("TEST", "mae").alias("test_mae"), of("TEST", "rmse").alias("test_rmse"), of("TEST", "r2").alias("test_r2"))
    rank = F.row_number().over(Window.orderBy(F.col("val_mae").asc_nulls_last(), "model"))  # one row for each kind of model
    board = board.select("*", F.when(F.col("train_r2") - F.col("test_r2") > 0.1, 1).otherwise(0).alias("overfit"), rank.alias("rank"))
    board.coalesce(1).write.json(f"{path}/metrics")
    best = board.where(F.col("rank") == 1).first()["model"]
    final[best].save(f"{path}/model")
    return board


def compare_count_models(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Seven regressors of an entity's monthly cases, ranked by their error on 2021 and 2022."""
    return compare_counts(count_rows(Layers(spark, root)), model_dir(spark, "count_comparison", base))


def label_classifiers(classes: int, trees: int = 100, seed: int = 42) -> dict[str, object]:
    """Three kinds of classifier; boosted trees tell two classes apart, so more classes get one model each."""
    common = {"labelCol": "label_idx", "predictionCol": "prediction_idx"}
    boosted = GBTClassifier(featuresCol="features", maxIter=trees, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, seed=seed, **common)
    return {
        "LOGISTIC": LogisticRegression(featuresCol="scaled", regParam=0.001, maxIter=200, **common),
        "RANDOM_FOREST": RandomForestClassifier(featuresCol="features", numTrees=trees, maxDepth=8, minInstancesPerNode=5, seed=seed, **common),
        "BOOSTED_TREES": boosted if classes <= 2 else OneVsRest(classifier=boosted, featuresCol="features", parallelism=classes, **common),
    }


def compare_labels(rows: DataFrame, target: str, path: str, features: list[str] = EARLIER_FEATURES, trees: int = 100) -> DataFrame:
    """Train each classifier without and with the validation rows; one row of figures for each.

    A fifth of each class is for testing, and a fifth of the rest for choosing.
    """
    rows = rows.select(*PANEL_KEYS, *features, F.col(target).cast("string").alias("label"))
    tested = stratified(rows, "label", PANEL_KEYS)
    train = stratified(tested.where(F.col("split") == "TRAIN").drop("split"), "label", PANEL_KEYS, seed=43)
    rows = compact(train.withColumn("split", F.when(F.col("split") == "TEST", "VALIDATION").otherwise("TRAIN"))
                   .unionByName(tested.where(F.col("split") == "TEST")))
    train, fitting, test = rows.where("split <> 'TEST'"), rows.where("split = 'TRAIN'"), rows.where("split = 'TEST'")

    labels = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc", handleInvalid="keep").fit(train)
    decoder = lambda: IndexToString(inputCol="prediction_idx", outputCol="prediction", labels=[*labels.labels, "__unknown"])
    stages = lambda: [*ml.assembled(features), StandardScaler(inputCol="features", outputCol="scaled", withMean=True), labels.copy()]
    candidates = lambda: {name: [kind, decoder()] for name, kind in label_classifiers(len(labels.labels), trees).items()}
    first, final = fit_parts([fitting, train], stages, candidates)

    def predictions(name: str, model: PipelineModel, part: str, some: DataFrame) -> DataFrame:
        return model.transform(some).select(F.lit(name).alias("model"), F.lit(part).alias("part"), *PANEL_KEYS, "label", "prediction")

    stacked([p for name in first for p in (predictions(name, first[name], "VALIDATION", rows.where("split = 'VALIDATION'")),
                                          predictions(name, final[name], "TEST", test))]).write.parquet(f"{path}/predictions")
    scores = weighted_scores(rows.sparkSession.read.parquet(f"{path}/predictions"), ["model", "part"])
    of = lambda part, figure: F.max(F.when(F.col("part") == part, F.col(figure)))
    board = scores.groupBy("model").agg(
        F.coalesce(of("TEST", "n"), F.lit(0)).cast("long").alias("n_test"), of("VALIDATION", "weighted_f1").alias("val_f1"),
        of("TEST", "accuracy").alias("accuracy"), of("TEST", "weighted_f1").alias("f1_weighted"), of("TEST", "macro_f1").alias("f1_macro"))
    place = F.row_number().over(Window.orderBy(F.col("val_f1").desc_nulls_last(), "model"))  # one row for each kind of model
    board = board.select(F.lit(target).alias("target"), "*", F.when(place == 1, 1).otherwise(0).alias("chosen"))
    board.coalesce(1).write.json(f"{path}/metrics")
    final[board.where(F.col("chosen") == 1).first()["model"]].save(f"{path}/model")
    return board


def compare_targets(rows: DataFrame, targets: list[str], path: str, features: list[str] = EARLIER_FEATURES, trees: int = 100) -> DataFrame:
    """``compare_labels`` for several targets at the same time, on rows that are computed once."""
    rows = compact(rows.select(*PANEL_KEYS, *features, *targets))
    with ThreadPoolExecutor(len(targets)) as pool:
        return stacked(list(pool.map(lambda target: compare_labels(rows, target, f"{path}/{target}", features, trees), targets)))


def compare_monthly_classifiers(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Three classifiers for the risk tier and for rising cases, each chosen on rows held out of training."""
    return compare_targets(model_rows(Layers(spark, root)), ["risk_tier", "increase"], model_dir(spark, "label_comparison", base))
