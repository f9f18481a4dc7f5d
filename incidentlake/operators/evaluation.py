"""Model evaluation as aggregates over scored rows.

Metrics are computed from counts grouped by (label, prediction) or from one
aggregate over residuals, so scoring tables of any size reduce to a handful
of rows before anything is combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.operators.stats import with_scalars


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class support, tp, precision, recall and F1, plus an ALL row.

    ALL: support = n, precision = accuracy, recall = balanced accuracy (mean
    recall over classes with support), f1 = macro F1, weighted_f1 = F1
    weighted by support.  A zero denominator gives 0.
    """
    pairs = scored.groupBy(F.col(label).cast("string").alias("l"), F.col(prediction).cast("string").alias("p")) \
        .agg(F.count(F.lit(1)).alias("n"))
    by_label = pairs.groupBy(F.col("l").alias("class")).agg(F.sum("n").alias("support"),
                                                            F.sum(F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0)).alias("tp"))
    by_pred = pairs.groupBy(F.col("p").alias("class")).agg(F.sum("n").alias("predicted"))
    cls = by_label.join(by_pred, "class", "full").select(
        "class", F.coalesce(F.col("support"), F.lit(0)).alias("support"), F.coalesce(F.col("tp"), F.lit(0)).alias("tp"),
        F.coalesce(F.col("predicted"), F.lit(0)).alias("predicted"))
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    cls = cls.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    cls = cls.withColumn("f1", f1)
    overall = cls.agg(
        F.sum("support").alias("_n"), F.sum("tp").alias("_tp"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("_bal"),
        F.avg("f1").alias("_macro"), F.sum(F.col("f1") * F.col("support")).alias("_wsum"))
    all_row = overall.select(
        F.lit("ALL").alias("class"), F.col("_n").cast("long").alias("support"), F.col("_tp").cast("long").alias("tp"),
        F.when(F.col("_n") > 0, F.col("_tp") / F.col("_n")).otherwise(0.0).alias("precision"),
        F.coalesce(F.col("_bal"), F.lit(0.0)).alias("recall"), F.coalesce(F.col("_macro"), F.lit(0.0)).alias("f1"),
        F.when(F.col("_n") > 0, F.col("_wsum") / F.col("_n")).otherwise(0.0).alias("weighted_f1"))
    rows = cls.select("class", F.col("support").cast("long"), F.col("tp").cast("long"), "precision", "recall", "f1",
                      F.lit(None).cast("double").alias("weighted_f1"))
    return rows.unionByName(all_row)


def weighted_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One-row weighted F1 of a scored table."""
    return classification_report(scored, label, prediction).filter(F.col("class") == "ALL").select("weighted_f1")


def roc_points(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """ROC points for every distinct score threshold (predict 1 when score >= t) and the AUC.

    The +infinity threshold is stored as a null threshold at (0, 0).  Counts
    per distinct score are reduced first; the running sums run over distinct
    scores only.
    """
    spark = scored.sparkSession
    per = scored.filter(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg"))
    totals = per.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    w = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = per.select("threshold", F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"))
    start = spark.createDataFrame([(None, 0, 0)], "threshold double, tp long, fp long")
    pts = with_scalars(cum.unionByName(start), totals)
    pts = pts.select("threshold",
                     F.when(F.col("_P") > 0, F.col("tp") / F.col("_P")).alias("tpr"),
                     F.when(F.col("_N") > 0, F.col("fp") / F.col("_N")).alias("fpr"), "_P", "_N")
    order = Window.orderBy(F.col("fpr"), F.col("tpr"))
    area = (F.col("fpr") - F.lag("fpr").over(order)) * (F.col("tpr") + F.lag("tpr").over(order)) / 2
    seg = pts.withColumn("_seg", area)
    auc = seg.agg(F.sum("_seg").alias("_auc"), F.min("_P").alias("_p"), F.min("_N").alias("_n")).select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_auc")).alias("auc"))
    return with_scalars(pts.select("threshold", "tpr", "fpr"), auc)


def regression_report(scored: DataFrame, label: str = "actual", prediction: str = "prediction") -> DataFrame:
    """MAE, MSE, RMSE, R2 (null when SST is 0), three MAPE variants and residual statistics."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    err = F.abs(y - p)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"), F.avg((y - p) * (y - p)).alias("mse"),
        F.sum((y - p) * (y - p)).alias("_sse"), F.var_pop(y).alias("_var"),
        F.avg(err / (y + 1) * 100).alias("mape_plus1"),
        F.avg(err / F.greatest(y, F.lit(1.0)) * 100).alias("mape_max1"),
        F.avg(F.when(y != 0, err / y * 100)).alias("mape_y"),
        F.avg(y - p).alias("residual_mean"), F.stddev_samp(y - p).alias("residual_std"))
    sst = F.col("_var") * F.col("n")
    return agg.select("n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
                      "mape_plus1", "mape_max1", "mape_y", "residual_mean", "residual_std")


def regression_scores(scored: DataFrame, by: list[str], label: str = "actual", prediction: str = "prediction") -> DataFrame:
    """n, MAE, RMSE and R2 (null when the labels are constant) of each group of rows."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(y - p)).alias("mae"), F.avg((y - p) * (y - p)).alias("_mse"), F.var_pop(y).alias("_var"))
    return agg.select(*by, "n", "mae", F.sqrt("_mse").alias("rmse"), F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"))


def weighted_scores(scored: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, accuracy, and F1 weighted by support and averaged over classes, for each group of rows.

    The F1 of a class that is never predicted is 0.
    """
    pairs = scored.groupBy(*by, F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    hit = F.when(F.col("l") == F.col("p"), F.col("c")).otherwise(0)
    sides = pairs.select(*by, F.col("l").alias("class"), F.col("c").alias("support"), F.lit(0).alias("predicted"), hit.alias("hits")).unionByName(
        pairs.select(*by, F.col("p").alias("class"), F.lit(0).alias("support"), F.col("c").alias("predicted"), F.lit(0).alias("hits")))
    classes = sides.groupBy(*by, "class").agg(*(F.sum(c).alias(c) for c in ("support", "predicted", "hits")))
    f1 = 2 * F.col("hits") / (F.col("support") + F.col("predicted"))
    return classes.groupBy(*by).agg(F.sum("support").alias("n"), (F.sum("hits") / F.sum("support")).alias("accuracy"),
                                    (F.sum(f1 * F.col("support")) / F.sum("support")).alias("weighted_f1"), F.avg(f1).alias("macro_f1"))


def leaderboard(scored_long: DataFrame, model: str = "model", label: str = "actual",
                prediction: str = "prediction") -> DataFrame:
    """MAE, RMSE and R2 per model over a long table of (model, actual, prediction); rank 1 = lowest MAE."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = scored_long.groupBy(model).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(y - p)).alias("mae"), F.avg((y - p) * (y - p)).alias("_mse"),
        F.sum((y - p) * (y - p)).alias("_sse"), F.var_pop(y).alias("_var"))
    sst = F.col("_var") * F.col("n")
    rank = F.row_number().over(Window.orderBy(F.col("mae"), F.col(model)))
    return agg.select(model, "n", "mae", F.sqrt("_mse").alias("rmse"),
                      F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"), rank.cast("int").alias("rank"))
