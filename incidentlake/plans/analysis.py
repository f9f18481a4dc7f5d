"""Model preparation and evaluation jobs on the panels.

Splits, imputation, label handling and scaling are deterministic DataFrame
transformations; evaluation jobs score rule-made stand-in predictions so
their metrics can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlake.functions.numbers import finite_or_null
from incidentlake.operators.evaluation import classification_report, leaderboard, regression_report, roc_points
from incidentlake.operators.stats import with_scalars
from incidentlake.plans.layers import Layers, tier_of
from incidentlake.taxonomy import RISK_TIERS

PANEL_KEYS = ["entity_code", "year", "month"]


def split_hash(keys: list[str], seed: int) -> F.Column:
    """A stable pseudo-random order of rows from their key and a seed (independent of partitioning)."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def stratified(df: DataFrame, label: str, keys: list[str], test: float = 0.2, seed: int = 42) -> DataFrame:
    """Row-level TRAIN/TEST split keeping class proportions: round(test x class size) rows per class go to test.

    Rows are ordered inside their class by a hash of key and seed, so the
    split repeats for the same input whatever the partitioning or row order.
    """
    w = Window.partitionBy(label).orderBy(split_hash(keys, seed), *keys)
    size = F.count(F.lit(1)).over(Window.partitionBy(label))
    n_test = F.floor(size * test + 0.5)
    return df.withColumn("split", F.when(F.row_number().over(w) <= n_test, "TEST").otherwise("TRAIN"))


def hash_split(df: DataFrame, keys: list[str], label: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """TRAIN/TEST split of fact-sized tables, stratified by ``label``: a hash cut-off for each class.

    The cut-off is the ``test`` quantile of the class's hashes, found by one
    aggregate, so a class holding a third of all rows needs no sort in one task.
    Rows without a label are split as a class of their own.
    """
    hashed = df.withColumn("_hash", F.pmod(split_hash(keys, seed), F.lit(1_000_000_000)))
    cuts = hashed.groupBy(F.col(label).alias("_class")).agg(F.percentile_approx("_hash", test, 10_000).alias("_cut"))
    return (hashed.join(cuts, F.col(label).eqNullSafe(F.col("_class")), "left")
            .withColumn("split", F.when(F.col("_hash") <= F.col("_cut"), "TEST").otherwise("TRAIN")).drop("_hash", "_class", "_cut"))


def split_summary(split: DataFrame, label: str) -> DataFrame:
    return split.groupBy(label).agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_if(F.col("split") == "TRAIN").alias("train"),
                                    F.count_if(F.col("split") == "TEST").alias("test"))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    risk = Layers(spark, root).risk
    return split_summary(stratified(risk, "risk_tier", PANEL_KEYS), "risk_tier")


def time_split(df: DataFrame, cutoff_year: int = 2023, last_months: int = 24) -> DataFrame:
    latest = df.agg(F.max("period").alias("_max"))
    out = with_scalars(df, latest)
    return out.withColumns({
        "split": F.when(F.col("year") >= cutoff_year, "TEST").otherwise("TRAIN"),
        "last24": F.when(F.col("period") > F.add_months(F.col("_max"), -last_months), "TEST").otherwise("TRAIN"),
    }).drop("_max")


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return time_split(Layers(spark, root).analytics).select(*PANEL_KEYS, "split", "last24")


def impute(df: DataFrame, columns: list[str], by: str = "entity_code") -> DataFrame:
    """Fill nulls (and NaN/inf) with the group median, then with the global median of the filled column."""
    clean = df.withColumns({c: finite_or_null(F.col(c).cast("double")) for c in columns})
    w = Window.partitionBy(by)
    first = clean.withColumns({c: F.coalesce(F.col(c), F.median(c).over(w)) for c in columns})
    med = first.agg(*[F.median(c).alias(f"_m_{c}") for c in columns])
    out = with_scalars(first, med)
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in columns}) \
        .drop(*[f"_m_{c}" for c in columns])


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    cols = ["lag_1", "roll_std_3", "pct_change_1"]
    return impute(Layers(spark, root).analytics.select(*PANEL_KEYS, *cols), cols).select(*PANEL_KEYS, *cols)


def collapse_rare(df: DataFrame, col: str, min_count: int = 100, other: str = "OTROS", out: str | None = None):
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    joined = df.join(counts, df[col].eqNullSafe(counts[col]), "left").drop(counts[col])
    return joined.withColumn(out or col, F.when(F.col("_n") < min_count, F.lit(other)).otherwise(F.col(col))).drop("_n")


def collapse_rare_classes(spark: SparkSession, root: str) -> DataFrame:
    dom = Layers(spark, root).dominant
    return collapse_rare(dom, "dominant_means", out="means_class").select(*PANEL_KEYS, "dominant_means", "means_class")


def label_codes(df: DataFrame, col: str) -> DataFrame:
    """Alphabetical 0-based codes of the distinct values; null, when present, takes the next code."""
    values = df.select(F.col(col).alias("value")).distinct()
    coded = values.filter(F.col("value").isNotNull()).withColumn(
        "code", (F.row_number().over(Window.orderBy("value")) - 1).cast("int"))
    n = coded.agg(F.count(F.lit(1)).cast("int").alias("_n"))
    nulls = with_scalars(values.filter(F.col("value").isNull()), n).select("value", F.col("_n").alias("code"))
    return coded.unionByName(nulls)


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    return label_codes(Layers(spark, root).dominant, "dominant_category")


def standardize(df: DataFrame, columns: list[str], train_filter: F.Column, suffix: str = "_z") -> DataFrame:
    """(x - mean) / population std with both taken from the training rows only; zero std counts as 1."""
    stats = df.filter(train_filter).agg(*[F.avg(c).alias(f"_mu_{c}") for c in columns],
                                        *[F.stddev_pop(c).alias(f"_sd_{c}") for c in columns])
    out = with_scalars(df, stats)
    cols = {}
    for c in columns:
        sd = F.when(F.col(f"_sd_{c}").isNull() | (F.col(f"_sd_{c}") == 0), F.lit(1.0)).otherwise(F.col(f"_sd_{c}"))
        cols[f"{c}{suffix}"] = (F.col(c) - F.col(f"_mu_{c}")) / sd
    return out.withColumns(cols)


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    panel = L.panel.select(*PANEL_KEYS, "population_density")
    df = L.analytics.select(*PANEL_KEYS, "lag_1", "roll_mean_3").join(panel, PANEL_KEYS, "left")
    cols = ["lag_1", "roll_mean_3", "population_density"]
    return standardize(df, cols, F.col("year") < 2023).select(*PANEL_KEYS, *[f"{c}_z" for c in cols])


# ---------------------------------------------------------------- evaluation with stand-in predictions

def tier_predictions(risk: DataFrame) -> DataFrame:
    """Predicted tier = the tier the previous row's cases would get with the same cut-offs."""
    rows = risk.filter(F.col("lag_1").isNotNull())
    return rows.select(*PANEL_KEYS, F.col("risk_tier").alias("label"),
                       tier_of(F.col("lag_1"), F.col("q33"), F.col("q66")).alias("prediction"))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return classification_report(tier_predictions(Layers(spark, root).risk))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    risk = Layers(spark, root).risk
    scored = risk.select((F.col("lag_1") - F.col("lag_3")).alias("score"), F.col("increase").alias("label"))
    return roc_points(scored.filter(F.col("score").isNotNull()))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    a = Layers(spark, root).analytics.filter(F.col("lag_1").isNotNull())
    return regression_report(a.select(F.col("total_cases").alias("actual"), F.col("lag_1").alias("prediction")))


def baseline_predictions(analytics: DataFrame, from_year: int = 2023) -> DataFrame:
    """Long table of three naive predictors on the same recent rows: last value and previous 3/12-row means."""
    w = Window.partitionBy("entity_code").orderBy("period")
    df = analytics.withColumns({"_m3": F.lag("roll_mean_3").over(w), "_m12": F.lag("roll_mean_12").over(w)})
    df = df.filter((F.col("year") >= from_year) & F.col("lag_1").isNotNull() & F.col("roll_mean_3").isNotNull()
                   & F.col("roll_mean_12").isNotNull() & F.col("_m3").isNotNull() & F.col("_m12").isNotNull())
    return df.select(*PANEL_KEYS, F.col("total_cases").alias("actual"), F.inline(F.array(
        F.struct(F.lit("LAST").alias("model"), F.col("lag_1").alias("prediction")),
        F.struct(F.lit("MEAN3").alias("model"), F.col("_m3").alias("prediction")),
        F.struct(F.lit("MEAN12").alias("model"), F.col("_m12").alias("prediction")))))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return leaderboard(baseline_predictions(Layers(spark, root).analytics))


def alerts(risk: DataFrame, band: float = 0.15, gap_limit: float = 10.0) -> DataFrame:
    """Alerts from each entity's latest row: predicted = previous 3-row mean floored at 0, against history."""
    w = Window.partitionBy("entity_code").orderBy(F.col("period").desc())
    hist = risk.groupBy("entity_code").agg(F.avg("total_cases").alias("hist_mean"))
    latest = risk.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    df = latest.join(hist, "entity_code")
    predicted = F.when(F.col("roll_mean_3").isNotNull(), F.greatest(F.col("roll_mean_3"), F.lit(0.0)))
    df = df.select("entity_code", predicted.alias("predicted"), F.col("risk_tier").alias("predicted_tier"),
                   "hist_mean", "increase")
    gap = F.when(F.col("hist_mean") != 0, (F.col("predicted") - F.col("hist_mean")) / F.col("hist_mean") * 100)
    df = df.withColumn("gap_pct", gap)
    alert = F.when((F.abs(F.col("gap_pct")) > gap_limit) | (F.col("predicted_tier") == RISK_TIERS[-1])
                   | (F.col("increase") == 1), 1).otherwise(0)
    return df.select("entity_code", "predicted", "predicted_tier", "hist_mean", "gap_pct",
                     (F.col("predicted") * (1 - band)).alias("band_low"), (F.col("predicted") * (1 + band)).alias("band_high"),
                     alert.alias("alert"))


def prediction_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts(Layers(spark, root).risk)
