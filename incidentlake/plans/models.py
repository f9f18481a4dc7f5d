"""Clustering, projection, classification and regression jobs (MLlib).

Models train on the panels, never on raw incidents, except the incident-level
classifier.  Fitted pipelines are saved under the shared checkpoint folder
(``spark.checkpoint.dir``) or a caller-supplied folder, together with their
metrics as JSON.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlake.functions.numbers import finite_or_null, rate_per
from incidentlake.operators import ml
from incidentlake.operators.evaluation import classification_report, regression_report, roc_points
from incidentlake.operators.stats import unpivot, with_scalars
from incidentlake.plans.analysis import PANEL_KEYS, hash_split, stratified
from incidentlake.plans.layers import Layers, dominant_trailing
from incidentlake.plans.reports import composition, trends
from incidentlake.session import scratch_path
from incidentlake.taxonomy import CATEGORIES, suffix


def model_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new folder for one fitted model and its metrics (never an existing one)."""
    run = f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    parent = os.path.join(base, name) if base else scratch_path(spark, os.path.join("models", name))
    return os.path.join(parent, run)


def write_metrics(spark: SparkSession, metrics: DataFrame, path: str) -> None:
    """Store a (small) metrics table as JSON next to the model."""
    metrics.coalesce(1).write.mode("overwrite").json(os.path.join(path, "metrics"))


# ---------------------------------------------------------------- clustering inputs

CLUSTER_RATES = ("HURTOS", "LESIONES", "VIOLENCIA INTRAFAMILIAR", "HOMICIDIOS", "AMENAZAS")
AGE_SHARES = ["share_menores", "share_adolescentes", "share_adultos"]
ENTITY_CLUSTER_FEATURES = ["rate_total", *(f"rate_{suffix(c)}" for c in CLUSTER_RATES), "log_density", "log_area", "settlements_per_km2", *AGE_SHARES]


def median_filled(df: DataFrame, features: list[str]) -> DataFrame:
    """Features with their column's median in place of null and infinite values."""
    clean = df.withColumns({c: finite_or_null(F.col(c).cast("double")) for c in features})
    medians = clean.agg(*[F.median(c).alias(f"_m_{c}") for c in features])
    return with_scalars(clean, medians).withColumns({c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in features}).drop(*[f"_m_{c}" for c in features])


def quartiles(df: DataFrame, features: list[str]) -> DataFrame:
    """One row with the interpolated quartiles of each feature."""
    return df.agg(*[F.percentile(c, [0.25, 0.5, 0.75]).alias(f"q_{c}") for c in features])


def robust_scaled(df: DataFrame, features: list[str]) -> DataFrame:
    """(x - median) / IQR of features without gaps; an IQR of 0 counts as 1."""
    spread = lambda q: F.when(q[2] == q[0], F.lit(1.0)).otherwise(q[2] - q[0])
    return with_scalars(df, quartiles(df, features)).withColumns(
        {c: (F.col(c) - F.col(f"q_{c}")[1]) / spread(F.col(f"q_{c}")) for c in features}).drop(*[f"q_{c}" for c in features])


def entity_cluster_features(L: Layers) -> DataFrame:
    """Twelve features of each entity, gaps filled: crime rates, density, area, settlements and age structure."""
    shares = L.panel.select("entity_code", "year").join(L.structure, ["entity_code", "year"], "left").groupBy("entity_code").agg(*[F.avg(c).alias(c) for c in AGE_SHARES])
    rates = {f"rate_{suffix(c)}": rate_per(F.col(f"cases_{suffix(c)}"), F.col("population")) for c in CLUSTER_RATES}
    df = L.features.withColumns(rates).join(shares, "entity_code", "left").select("entity_code", "log_total", *ENTITY_CLUSTER_FEATURES)
    return median_filled(df, ENTITY_CLUSTER_FEATURES)


def entity_cluster_input(L: Layers) -> DataFrame:
    return ml.held(robust_scaled(entity_cluster_features(L), ENTITY_CLUSTER_FEATURES))


def fit_assign(df: DataFrame, features: list[str], k: int, restarts: int = 10, seed: int = 42):
    """Best-of-n k-means on the feature columns; returns (assignments with 'cluster', cost, model)."""
    vec = VectorAssembler(inputCols=features, outputCol="_vec").transform(df)
    model, cost = ml.kmeans_best_of(vec, "_vec", k, restarts=restarts, seed=seed)
    assigned = model.transform(vec).withColumnRenamed("prediction", "cluster").drop("_vec").cache()
    return assigned, cost, model


def entity_clusters(L: Layers, k: int = 4, restarts: int = 10) -> DataFrame:
    """Scaled features and cluster of each entity; clusters are numbered by their mean ``log_total``."""
    assigned, _, _ = fit_assign(entity_cluster_input(L), ENTITY_CLUSTER_FEATURES, k, restarts)
    return ml.renumber_by(assigned, "cluster", "log_total").drop("log_total")


def cluster_entities(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Geographic profile of each entity; writes assignments with their features, centroids and scaling."""
    L, path = Layers(spark, root), model_dir(spark, "entity_clusters", base)
    clusters, features = entity_clusters(L).cache(), entity_cluster_features(L)
    features.join(clusters.select("entity_code", "cluster"), "entity_code").write.parquet(os.path.join(path, "assignments"))
    clusters.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in ENTITY_CLUSTER_FEATURES]).coalesce(1).write.json(os.path.join(path, "centroids"))
    quartiles(features, ENTITY_CLUSTER_FEATURES).write.json(os.path.join(path, "scaling"))
    return clusters.select("entity_code", F.col("cluster").cast("int"))


def cluster_profile(assigned: DataFrame, features: DataFrame, labels: dict[str, DataFrame]) -> DataFrame:
    """What sets clusters apart, in one long table: (cluster, kind, item, value, z_score).

    FEATURE rows hold a cluster's mean of each feature and its z-score among the
    clusters, which weigh the same whatever their size.  ``labels`` names tables of
    (entity_code, label); their rows count a cluster's entities with each label.
    """
    assigned = assigned.select("entity_code", F.col("cluster").cast("int").alias("cluster"))
    names = [c for c in features.columns if c != "entity_code"]
    means = unpivot(assigned.join(features, "entity_code").groupBy("cluster").agg(*[F.avg(c).alias(c) for c in names]), ["cluster"], names, "item")
    among = Window.partitionBy("item")
    spread = F.stddev_samp("value").over(among)
    out = means.select("cluster", F.lit("FEATURE").alias("kind"), "item", "value",
                       F.when(spread > 0, (F.col("value") - F.avg("value").over(among)) / spread).alias("z_score"))
    for kind, of in labels.items():
        counts = assigned.join(of.where(F.col("label").isNotNull()), "entity_code").groupBy("cluster", F.col("label").alias("item")).agg(F.count(F.lit(1)).cast("double").alias("value"))
        out = out.unionByName(counts.withColumns({"kind": F.lit(kind), "z_score": F.lit(None).cast("double")}))
    return out


def profile_cluster_features(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return cluster_profile(entity_clusters(L), entity_cluster_features(L).drop("log_total"), {
        "TREND": trends(L.annual).select("entity_code", F.col("trend").alias("label")),
        "DOMINANT_CATEGORY": composition(L.annual).select("entity_code", F.col("dominant").alias("label"))})


def cluster_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return ml.cluster_quality(entity_clusters(Layers(spark, root)), ENTITY_CLUSTER_FEATURES)


cluster_quality = cluster_quality_job


def clustered_by_count(df: DataFrame, features: list[str], ks, restarts: int = 50) -> tuple[DataFrame, DataFrame]:
    """Each row's clusters for every k of ``ks`` (an array), and silhouette and within-cluster sum of squares of each k."""
    vec = VectorAssembler(inputCols=features, outputCol="_vec").transform(df)
    assigned = ml.held(ml.kmeans_by_count(vec, "_vec", list(ks), restarts).drop("_vec"))
    each = assigned.select(*features, F.posexplode("clusters").alias("clustering", "cluster"))
    scores = ml.silhouettes(assigned, features, F.col("clusters")).join(ml.wcss(each, features, by=("clustering",)), "clustering")
    return assigned, scores.select(F.array(*map(F.lit, ks))[F.col("clustering")].alias("k"), "silhouette", "inertia")


def select_k(L: Layers, ks=range(2, 11), restarts: int = 50) -> DataFrame:
    _, scores = clustered_by_count(entity_cluster_input(L), ENTITY_CLUSTER_FEATURES, ks, restarts)
    best = F.row_number().over(Window.orderBy(F.col("silhouette").desc(), F.col("k")))
    return scores.select("k", "silhouette", "inertia", F.when(best == 1, 1).otherwise(0).alias("chosen"))


def select_cluster_count(spark: SparkSession, root: str) -> DataFrame:
    return select_k(Layers(spark, root))


def panel_clusters(L: Layers, k: int = 4, restarts: int = 10) -> DataFrame:
    feats = ["total_cases", "population", "population_density"]
    df = L.panel.select(*PANEL_KEYS, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feats])
    assigned, _, _ = fit_assign(ml.held(df), feats, k, restarts)
    return assigned


def cluster_panel_rows(spark: SparkSession, root: str) -> DataFrame:
    return panel_clusters(Layers(spark, root)).select(*PANEL_KEYS, F.col("cluster").cast("int"))


def pca_scores(L: Layers, k: int = 2) -> tuple[DataFrame, DataFrame]:
    """Scores on the first k principal components of the centred scaled features, and the loadings."""
    df = entity_cluster_input(L)
    means = df.agg(*[F.avg(c).alias(c) for c in ENTITY_CLUSTER_FEATURES])
    centred = with_scalars(df.select("entity_code", *[F.col(c).alias(f"_x_{c}") for c in ENTITY_CLUSTER_FEATURES]), means)
    centred = centred.select("entity_code", *[(F.col(f"_x_{c}") - F.col(c)).alias(c) for c in ENTITY_CLUSTER_FEATURES])
    vec = VectorAssembler(inputCols=ENTITY_CLUSTER_FEATURES, outputCol="_vec").transform(centred)
    model = PCA(k=k, inputCol="_vec", outputCol="_pc").fit(vec)
    pc = model.pc.toArray()
    signs = [1.0 if pc[abs(pc[:, j]).argmax(), j] >= 0 else -1.0 for j in range(k)]
    explained = list(model.explainedVariance.toArray())
    arr = vector_to_array(F.col("_pc"))
    scores = model.transform(vec).select(
        "entity_code", *[(arr[j] * signs[j]).alias(f"pc{j + 1}") for j in range(k)],
        *[F.lit(float(explained[j])).alias(f"explained_{j + 1}") for j in range(k)])
    spark = L.spark
    loadings = spark.createDataFrame(
        [(f, j + 1, float(pc[i, j] * signs[j])) for i, f in enumerate(ENTITY_CLUSTER_FEATURES) for j in range(k)],
        "feature string, component int, loading double")
    return scores, loadings


def pca_projection(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    scores, loadings = pca_scores(Layers(spark, root))
    write_metrics(spark, loadings, model_dir(spark, "pca", base))
    return scores


def peers(assignments: DataFrame, limit: int = 5) -> DataFrame:
    """For each entity, the first ``limit`` other members of its cluster by ascending code.

    Only the first limit+1 members of each cluster can be anyone's peer, so
    those are kept per cluster before the equi-join on cluster; the join
    emits at most limit+1 rows per entity.
    """
    w = Window.partitionBy("cluster").orderBy("entity_code")
    head = assignments.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= limit + 1) \
        .select("cluster", F.col("entity_code").alias("peer_code"), "_r")
    j = assignments.join(head, "cluster").filter(F.col("peer_code") != F.col("entity_code"))
    pos = F.row_number().over(Window.partitionBy("entity_code").orderBy("peer_code"))
    return j.withColumn("pos", pos).filter(F.col("pos") <= limit) \
        .select("entity_code", F.col("pos").cast("int"), "peer_code", F.col("cluster").cast("int"))


def cluster_peers(spark: SparkSession, root: str) -> DataFrame:
    return peers(entity_clusters(Layers(spark, root)))


ANNUAL_PROFILE_RATES = [f"rate_{suffix(c)}" for c in CATEGORIES]


def annual_profile_features(L: Layers) -> tuple[DataFrame, list[str]]:
    annual = L.annual
    means = annual.groupBy("entity_code").agg(
        F.avg("total_cases").alias("total_cases"), *[F.avg(c).alias(c) for c in ANNUAL_PROFILE_RATES],
        F.avg("population").alias("population"), F.avg("population_density").alias("population_density"),
        F.avg("area_km2").alias("area_km2"))
    tr = trends(annual).select("entity_code", "slope", "volatility", "change_pct")
    df = means.join(tr, "entity_code", "left")
    feats = ["total_cases"] + ANNUAL_PROFILE_RATES + ["population", "population_density", "area_km2", "slope",
                                                       "volatility", "change_pct"]
    return df, feats


def standard_scaled(df: DataFrame, features: list[str]) -> DataFrame:
    """Median-filled features scaled by mean and population deviation (zero deviation as 1)."""
    med = df.agg(*[F.median(c).alias(f"_m_{c}") for c in features])
    filled = with_scalars(df, med).withColumns({c: F.coalesce(finite_or_null(F.col(c).cast("double")), F.col(f"_m_{c}"))
                                                for c in features}).drop(*[f"_m_{c}" for c in features])
    st = filled.agg(*[F.avg(c).alias(f"_mu_{c}") for c in features], *[F.stddev_pop(c).alias(f"_sd_{c}") for c in features])
    out = with_scalars(filled, st)
    cols = {c: (F.col(c) - F.col(f"_mu_{c}")) / F.when(F.col(f"_sd_{c}") == 0, 1.0).otherwise(F.col(f"_sd_{c}"))
            for c in features}
    return out.withColumns(cols).select(*[x for x in df.columns if x not in features], *features)


def annual_clusters(L: Layers, ks=range(2, 10), min_k: int = 3, restarts: int = 50):
    """The clustering whose k has the best silhouette, but at least ``min_k`` clusters."""
    raw, feats = annual_profile_features(L)
    scaled = ml.held(standard_scaled(raw, feats))
    assigned, scores = clustered_by_count(scaled, feats, ks, restarts)
    k = max(scores.orderBy(F.col("silhouette").desc(), "k").first()["k"], min_k)
    if k in ks:
        assigned = assigned.withColumn("cluster", F.col("clusters")[ks.index(k)]).drop("clusters")
    else:
        assigned = fit_assign(scaled, feats, k)[0]
    return assigned.withColumn("k", F.lit(k).cast("int")), raw, feats


def cluster_annual_profiles(spark: SparkSession, root: str) -> DataFrame:
    assigned, _, _ = annual_clusters(Layers(spark, root))
    return assigned.select("entity_code", "k", F.col("cluster").cast("int"))


def name_clusters(assigned: DataFrame, raw: DataFrame) -> DataFrame:
    """Size, feature means, members and a level/setting/trend name per cluster against overall entity means."""
    df = assigned.select("entity_code", "cluster").join(raw, "entity_code")
    overall = df.agg(F.avg("total_cases").alias("_t"), F.avg("population_density").alias("_d"))
    prof = df.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.avg("total_cases").alias("mean_total"),
        F.avg("population_density").alias("mean_density"), F.avg("slope").alias("mean_slope"),
        F.avg("rate_total").alias("_rate"), F.sort_array(F.collect_list("entity_code")).alias("members"))
    prof = with_scalars(prof, overall)
    level = F.when(F.col("mean_total") > 1.5 * F.col("_t"), "HIGH").when(F.col("mean_total") < 0.5 * F.col("_t"), "LOW") \
        .otherwise("MEDIUM")
    setting = F.when(F.col("mean_density") > 2 * F.col("_d"), "URBAN").when(F.col("mean_density") < 0.3 * F.col("_d"), "RURAL") \
        .otherwise("MIXED")
    trend = F.when(F.col("mean_slope") > 5, "RISING").when(F.col("mean_slope") < -5, "FALLING").otherwise("STABLE")
    hi = F.row_number().over(Window.orderBy(F.col("_rate").desc_nulls_last(), "cluster"))
    lo = F.row_number().over(Window.orderBy(F.col("_rate").asc_nulls_last(), "cluster"))
    return prof.select(F.col("cluster").cast("int"), "size", "mean_total", "mean_density", "mean_slope", "members",
                       F.concat_ws("_", level, setting, trend).alias("name"),
                       F.when(hi == 1, 1).otherwise(0).alias("is_highest_rate"),
                       F.when(lo == 1, 1).otherwise(0).alias("is_lowest_rate"))


def cluster_profiles_named(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    assigned, raw, _ = annual_clusters(L)
    annual_rate = L.annual.groupBy("entity_code").agg(F.avg("rate_total").alias("rate_total"))
    return name_clusters(assigned, raw.join(annual_rate, "entity_code", "left"))


# ---------------------------------------------------------------- supervised models

# Features known before a row's month: lags, rolling statistics of earlier rows, calendar and exposure.
EARLIER_FEATURES = ["lag_1", "lag_3", "lag_12", "prev_roll_mean_3", "prev_roll_std_3", "prev_roll_mean_12",
                    "prev_roll_std_12", "month_sin", "month_cos", "population", "population_density"]


def model_rows(L: Layers) -> DataFrame:
    """Risk-labelled panel rows with features that only use earlier periods (rows with a previous row)."""
    w = Window.partitionBy("entity_code").orderBy("period")
    df = L.risk.withColumns({
        f"prev_{c}": F.lag(c).over(w) for c in ("roll_mean_3", "roll_std_3", "roll_mean_12", "roll_std_12")})
    return df.filter(F.col("lag_1").isNotNull())


def _save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def risk_tier_model(L: Layers, base: str | None = None, num_trees: int = 100):
    rows = model_rows(L)
    split = ml.held(stratified(rows, "risk_tier", PANEL_KEYS))
    train = split.filter(F.col("split") == "TRAIN")
    model = ml.fit_classifier(train, EARLIER_FEATURES, "risk_tier", prefix="tier", num_trees=num_trees)
    return model, split


def train_risk_tier_classifier(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    L = Layers(spark, root)
    model, split = risk_tier_model(L)
    path = _save(model, model_dir(spark, "risk_tier", base))
    scored = model.transform(split.filter(F.col("split") == "TEST"))
    out = scored.select(*PANEL_KEYS, F.col("risk_tier").alias("label"), F.col("tier_prediction").alias("prediction"),
                        ml.top_probability("tier_probability").alias("probability"))
    report = classification_report(out).filter(F.col("class") == "ALL").select(
        F.col("precision").alias("accuracy"), F.col("f1").alias("macro_f1"), "weighted_f1",
        F.lit(json.dumps(EARLIER_FEATURES)).alias("features"))
    write_metrics(spark, report, path)
    return out


def score_latest(L: Layers, path: str) -> DataFrame:
    """Score each entity's latest panel row with the saved risk-tier pipeline."""
    model = PipelineModel.load(path)
    w = Window.partitionBy("entity_code").orderBy("period")
    rows = L.risk.withColumns({f"prev_{c}": F.lag(c).over(w)
                               for c in ("roll_mean_3", "roll_std_3", "roll_mean_12", "roll_std_12")})
    latest = rows.withColumn("_rn", F.row_number().over(
        Window.partitionBy("entity_code").orderBy(F.col("period").desc()))).filter(
        (F.col("_rn") == 1) & F.col("lag_1").isNotNull())
    scored = model.transform(latest)
    labels = ml.label_indexer(model, "tier").labels
    probs = vector_to_array(F.col("tier_probability"))
    by_label = {lab: probs[i] for i, lab in enumerate(labels)}
    zero = F.lit(0.0)
    return scored.select(*PANEL_KEYS, F.col("tier_prediction").alias("prediction"),
                         by_label.get("BAJO", zero).alias("p_bajo"), by_label.get("MEDIO", zero).alias("p_medio"),
                         by_label.get("ALTO", zero).alias("p_alto"), F.array_max(probs).alias("confidence"))


def score_with_saved_model(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    L = Layers(spark, root)
    path = model_dir(spark, "risk_tier_scoring", base)
    model, _ = risk_tier_model(L)
    _save(model, path)
    return score_latest(L, path)


def train_increase_classifier(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    L = Layers(spark, root)
    rows = model_rows(L).withColumn("increase_label", F.col("increase").cast("string"))
    split = ml.held(stratified(rows, "increase", PANEL_KEYS))
    model = ml.fit_classifier(split.filter(F.col("split") == "TRAIN"), EARLIER_FEATURES, "increase_label",
                              prefix="inc", num_trees=100, balanced=True)
    path = _save(model, model_dir(spark, "increase", base))
    scored = model.transform(split.filter(F.col("split") == "TEST"))
    labels = ml.label_indexer(model, "inc").labels
    one = labels.index("1") if "1" in labels else None
    score = vector_to_array(F.col("inc_probability"))[one] if one is not None else F.lit(0.0)
    out = scored.select(*PANEL_KEYS, F.col("increase").cast("int").alias("label"),
                        F.col("inc_prediction").cast("int").alias("prediction"), score.alias("score"))
    write_metrics(spark, roc_points(out), os.path.join(path, "roc"))
    write_metrics(spark, classification_report(out), path)
    return out


def dominant_model_rows(L: Layers) -> DataFrame:
    trail = dominant_trailing(L.dominant)
    from incidentlake.functions.numbers import cyclic_cos, cyclic_sin
    return trail.withColumns({"month_sin": cyclic_sin(F.col("month")), "month_cos": cyclic_cos(F.col("month"))})


def train_dominant_classifier(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """One pipeline with two forests: dominant category and dominant means (rare means -> OTROS)."""
    L = Layers(spark, root)
    rows = ml.held(dominant_model_rows(L))
    train = rows.filter(F.col("year") < 2023)
    test = rows.filter(F.col("year") >= 2023)
    counts = train.groupBy("dominant_means").agg(F.count(F.lit(1)).alias("_n"))
    keep = counts.filter(F.col("_n") >= 100).select(F.col("dominant_means").alias("_keep"))
    def collapsed(df):
        return df.join(F.broadcast(keep), df["dominant_means"] == keep["_keep"], "left").withColumn(
            "means_class", F.when(F.col("_keep").isNull(), F.lit("OTROS")).otherwise(F.col("dominant_means"))).drop("_keep")
    train, test = collapsed(train), collapsed(test)
    # Each entity's most frequent dominant category over the training months only (ties: smallest name).
    prior = (train.groupBy("entity_code", "dominant_category").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("entity_code").agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("dominant_category"))).alias("_p"))
             .select("entity_code", F.col("_p.dominant_category").alias("entity_prior")))
    train = train.join(prior, "entity_code", "left").fillna({"entity_prior": "NONE"})
    test = test.join(prior, "entity_code", "left").fillna({"entity_prior": "NONE"})
    # The year is no feature: a tree would carry the last training year forward to all later ones.
    feats = ["entity_idx", "lag_1", "lag_2", "lag_3", "trailing_mean", "month_sin", "month_cos"]
    ent = StringIndexer(inputCol="entity_code", outputCol="entity_idx", handleInvalid="keep")
    # Shallow forests with large leaves: the labels are noisy, so splits must be backed by many months.
    cat_stages, _ = ml.classifier_stages("dominant_category", "cat", num_trees=100, max_depth=6, min_instances=20)
    mea_stages, _ = ml.classifier_stages("means_class", "mea", num_trees=100, max_depth=6, min_instances=20)
    prior_idx = StringIndexer(inputCol="entity_prior", outputCol="prior_idx", handleInvalid="keep")
    fitted = Pipeline(stages=[ent, prior_idx, ml.as_numeric(["entity_idx"])]
                      + ml.assembled([f for f in feats if f != "entity_idx"], out="_num")
                      + [VectorAssembler(inputCols=["entity_idx_num", "prior_idx", "_num"], outputCol="features")]
                      + cat_stages + mea_stages).fit(train)
    stages = list(fitted.stages)
    model = PipelineModel(stages=stages + [ml.decoder(ml.label_indexer(fitted, "cat"), "cat"),
                                           ml.decoder(ml.label_indexer(fitted, "mea"), "mea")])
    path = _save(model, model_dir(spark, "dominant", base))
    scored = model.transform(test)
    out = scored.select(*PANEL_KEYS, F.col("dominant_category").alias("category_label"),
                        F.col("cat_prediction").alias("category_pred"), F.col("means_class").alias("means_label"),
                        F.col("mea_prediction").alias("means_pred"))
    out = L.keep(out)  # scored once, for the metrics and the caller
    f1c = classification_report(out, "category_label", "category_pred").filter(F.col("class") == "ALL")
    f1m = classification_report(out, "means_label", "means_pred").filter(F.col("class") == "ALL")
    metrics = f1c.select(F.col("weighted_f1").alias("category_weighted_f1")).crossJoin(
        f1m.select(F.col("weighted_f1").alias("means_weighted_f1")))
    write_metrics(spark, metrics.withColumn("mean_weighted_f1", (F.col("category_weighted_f1") + F.col("means_weighted_f1")) / 2), path)
    return out


def train_incident_classifier(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Incident-level forests for offence category and victim profile (gender and age are not features)."""
    L = Layers(spark, root)
    # Events are gold incidents with more columns, so the calendar flags are there already.
    rows = L.events.select("origin", "source_id", "entity_code", "month", "category", "means", "profile", "month_sin", "month_cos", "lag_1_ctx",
                           *[F.col(c).cast("double") for c in ("weekday", "is_weekend", "is_holiday")]).filter(F.col("month").isNotNull())
    split = L.keep(hash_split(rows, ["origin", "source_id"], "category"))
    ent = StringIndexer(inputCol="entity_code", outputCol="entity_idx", handleInvalid="keep")
    mea = StringIndexer(inputCol="means", outputCol="means_idx", handleInvalid="keep")
    num = ["month_sin", "month_cos", "weekday", "is_weekend", "is_holiday", "lag_1_ctx"]
    cat_stages, _ = ml.classifier_stages("category", "cat", num_trees=100, max_depth=10)
    pro_stages, _ = ml.classifier_stages("profile", "pro", num_trees=100, max_depth=10)
    fitted = Pipeline(stages=[ent, mea, ml.as_numeric(["entity_idx", "means_idx"])] + ml.assembled(num, out="_num")
                      + [VectorAssembler(inputCols=["entity_idx_num", "means_idx_num", "_num"], outputCol="features")]
                      + cat_stages + pro_stages).fit(split.filter(F.col("split") == "TRAIN"))
    stages = list(fitted.stages)
    model = PipelineModel(stages=stages + [ml.decoder(ml.label_indexer(fitted, "cat"), "cat"),
                                           ml.decoder(ml.label_indexer(fitted, "pro"), "pro")])
    path = _save(model, model_dir(spark, "incident", base))
    scored = model.transform(split.filter(F.col("split") == "TEST"))
    out = scored.select("origin", "source_id", F.col("category").alias("category_label"),
                        F.col("cat_prediction").alias("category_pred"), F.col("profile").alias("profile_label"),
                        F.col("pro_prediction").alias("profile_pred"))
    out = L.keep(out)  # scored once, for the metrics and the caller
    rep = classification_report(out, "category_label", "category_pred").withColumn("target", F.lit("category")) \
        .unionByName(classification_report(out, "profile_label", "profile_pred").withColumn("target", F.lit("profile")))
    write_metrics(spark, rep, path)
    return out


# Monthly count features: earlier-period statistics, calendar and structure.
COUNT_FEATURES = ["lag_1", "lag_3", "lag_12", "prev_roll_mean_3", "prev_roll_std_3", "prev_roll_mean_12",
                  "prev_roll_std_12", "month_sin", "month_cos", "population", "population_density", "area_km2"]


def count_rows(L: Layers, min_months: int = 12) -> DataFrame:
    """Rows of count models: entities with at least ``min_months`` observed months, each month but their first."""
    enough = L.analytics.groupBy("entity_code").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") >= min_months)
    return model_rows(L).join(enough.select("entity_code"), "entity_code", "left_semi")


def monthly_count_model(L: Layers, num_trees: int = 100):
    rows = count_rows(L).cache()
    train = rows.filter(F.col("year") < 2023)
    rf = RandomForestRegressor(featuresCol="features", labelCol="total_cases", numTrees=num_trees, maxDepth=10,
                               seed=42, predictionCol="prediction")
    model = Pipeline(stages=ml.assembled(COUNT_FEATURES) + [rf]).fit(train)
    return model, rows


def train_monthly_count_regressor(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    L = Layers(spark, root)
    model, rows = monthly_count_model(L)
    path = _save(model, model_dir(spark, "monthly_count", base))
    scored = model.transform(rows.filter(F.col("year") >= 2023))
    out = scored.select(*PANEL_KEYS, F.col("total_cases").alias("actual"),
                        F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"))
    write_metrics(spark, regression_report(out).select("n", "mae", "rmse", "r2", F.col("mape_plus1").alias("mape")), path)
    return out


def importance_table(spark: SparkSession, names: list[str], importances: list[float]) -> DataFrame:
    values = [float(v) for v in importances]
    total = sum(values) or 1.0
    df = spark.createDataFrame([(n, v / total) for n, v in zip(names, values)], "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    model, _ = monthly_count_model(Layers(spark, root))
    rf = model.stages[-1]
    return importance_table(spark, COUNT_FEATURES, list(rf.featureImportances.toArray()))


ANNUAL_FEATURES = ["prev_total_1", "prev_total_2", "prev_mean_2", "prev_change", "population", "area_km2",
                   "population_density", "years_since_start", "from_2020"]


def annual_model_rows(L: Layers) -> DataFrame:
    w = Window.partitionBy("entity_code").orderBy("year")
    first = F.min("year").over(Window.partitionBy("entity_code"))
    df = L.annual.withColumns({"prev_total_1": F.lag("total_cases", 1).over(w),
                               "prev_total_2": F.lag("total_cases", 2).over(w),
                               "years_since_start": (F.col("year") - first).cast("double"),
                               "from_2020": F.when(F.col("year") >= 2020, 1.0).otherwise(0.0)})
    df = df.withColumns({"prev_mean_2": (F.col("prev_total_1") + F.col("prev_total_2")) / 2,
                         "prev_change": F.col("prev_total_1") - F.col("prev_total_2")})
    return df.filter(F.col("prev_total_1").isNotNull())


def with_level(rows: DataFrame) -> DataFrame:
    """Add ``prev_level_2``: the total of two rows earlier, moved to the level of all entities one row earlier."""
    both = F.col("prev_total_2").isNotNull()
    change = rows.groupBy("year").agg((F.sum(F.when(both, F.col("prev_total_1"))) / F.sum("prev_total_2")).alias("_change"))
    level = F.coalesce(F.col("prev_total_2") * F.col("_change"), F.col("prev_total_1"))
    return rows.join(F.broadcast(change), "year").withColumn("prev_level_2", level).drop("_change")  # one row a year


def annual_pipeline(weight: float, penalty: float = 1000.0) -> Pipeline:
    """Expect a mix of the two earlier totals, and correct it by a penalised line on the relative deviation."""
    expected = f"greatest((1 - {weight}D) * prev_total_1 + {weight}D * prev_level_2, 1D)"
    relative = SQLTransformer(statement=f"SELECT *, total_cases / {expected} - 1 AS _dev, {expected} AS _weight FROM __THIS__")
    line = LinearRegression(featuresCol="features", labelCol="_dev", predictionCol="_dev_pred", weightCol="_weight", regParam=penalty,
                            elasticNetParam=0.0, standardization=True, fitIntercept=False)
    back = SQLTransformer(statement="SELECT *, greatest(_weight * (1 + _dev_pred), 0D) AS prediction FROM __THIS__")
    return Pipeline(stages=ml.assembled(ANNUAL_FEATURES) + [relative, line, back])


def annual_scores(rows: DataFrame, path: str) -> DataFrame:
    """Train before the last two years, save the model and its figures, and return all rows with predictions.

    A single year is noisy for a small entity.  How far its share of all cases
    leans on the year before is the weight with the least error in training.
    """
    rows = with_level(rows).cache()
    last = rows.agg(F.max("year")).first()[0]
    train = rows.filter(F.col("year") <= last - 2)
    weights = [w / 10 for w in range(8)]
    errors = train.agg(*[F.avg(F.abs(F.col("total_cases") - (1 - w) * F.col("prev_total_1") - w * F.col("prev_level_2"))) for w in weights]).first()
    model = annual_pipeline(min(zip(errors, weights))[1]).fit(train)
    _save(model, path)
    scored = model.transform(rows).select("entity_code", F.col("year").cast("int"), F.col("total_cases").alias("actual"), "prediction",
                                          F.when(F.col("year") > last - 2, "TEST").otherwise("TRAIN").alias("part"))
    train_r2 = regression_report(scored.where("part = 'TRAIN'")).select(F.col("r2").alias("train_r2"))
    rep = regression_report(scored.where("part = 'TEST'")).select("n", "mae", "rmse", "r2", F.col("mape_max1").alias("mape")).crossJoin(train_r2)
    write_metrics(rows.sparkSession, rep.withColumn("overfit", F.when(F.col("train_r2") - F.col("r2") > 0.1, 1).otherwise(0)), path)
    return scored


def train_annual_count_regressor(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Actual and predicted totals of the last two years."""
    scored = annual_scores(annual_model_rows(Layers(spark, root)), model_dir(spark, "annual_count", base))
    return scored.where("part = 'TEST'").drop("part")


def tune_risk(L: Layers, grid=((20, 5), (20, 10), (60, 5), (60, 10)), folds: int = 3, parallelism: int = 8) -> DataFrame:
    """Grid over (trees, depth) scored by mean weighted F1 on expanding period folds of the training rows."""
    spark = L.spark
    rows = model_rows(L)
    split = ml.held(stratified(rows, "risk_tier", PANEL_KEYS))
    train = split.filter(F.col("split") == "TRAIN")
    test = split.filter(F.col("split") == "TEST")
    periods = train.select("period").distinct().withColumn("_i", F.row_number().over(Window.orderBy("period")))
    n = periods.agg(F.max("_i").alias("_n"))
    block = with_scalars(periods, n).withColumn("_fold", F.floor((F.col("_i") - 1) * (folds + 1) / F.col("_n")).cast("int"))
    train = ml.held(train.join(F.broadcast(block.select("period", "_fold")), "period"))
    def weighted_f1(trees: int, depth: int, fit_rows: DataFrame, other: DataFrame) -> float:
        m = ml.fit_classifier(fit_rows, EARLIER_FEATURES, "risk_tier", prefix="tier", num_trees=trees, max_depth=depth)
        s = m.transform(other).select(F.col("risk_tier").alias("label"), F.col("tier_prediction").alias("prediction"))
        return classification_report(s).filter(F.col("class") == "ALL").collect()[0]["weighted_f1"]

    # Every fit is a row of short jobs, so they run side by side; the longest start first.
    with ThreadPoolExecutor(parallelism) as pool:
        untuned = pool.submit(weighted_f1, 100, 10, train, test)
        runs = {(setting, f): pool.submit(weighted_f1, *setting, train.filter(F.col("_fold") < f), train.filter(F.col("_fold") == f))
                for setting in sorted(grid, reverse=True) for f in range(folds, 0, -1)}
        scores = {setting: [runs[setting, f].result() for f in range(1, folds + 1)] for setting in grid}
        results = [(f"numTrees={trees},maxDepth={depth}", float(sum(scores[trees, depth]) / folds), trees, depth) for trees, depth in grid]
        best = max(results, key=lambda r: (r[1], -r[2], -r[3]))
        kept = 1 if weighted_f1(best[2], best[3], train, test) > untuned.result() else 0
    return spark.createDataFrame(
        [(r[0], r[1], 1 if r is best else 0, kept if r is best else 0) for r in results],
        "setting string, mean_val_f1 double, chosen int, kept int")


def tune_risk_classifier(spark: SparkSession, root: str) -> DataFrame:
    return tune_risk(Layers(spark, root))
