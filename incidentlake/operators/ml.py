"""MLlib building blocks: feature pipelines, best-of-n k-means, cluster quality, PCA.

Models train with MLlib estimators on DataFrames.  Python in tasks serves two
jobs that MLlib has no counterpart for: k-means for many numbers of clusters in
the same passes, and the exact Euclidean silhouette, computed for pairs of
blocks of points; it never materialises point pairs as rows.
"""

from __future__ import annotations

from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.operators.centres import distances, far_apart, nearest_sums
from incidentlake.operators.stats import with_scalars
from incidentlake.session import checkpoint_dir


def held(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in as few partitions as its size asks for.

    Iterative training runs a job over the same rows hundreds of times.  What a
    join or a grouping returns lies in all shuffle partitions, most of them
    empty, and each would cost a task in every one of those jobs.
    """
    checkpoint_dir(df.sparkSession)
    return df.hint("rebalance").checkpoint()


def assembled(features: list[str], impute: bool = True, out: str = "features") -> list:
    """Stages that median-impute the feature columns and assemble them into one vector."""
    stages = []
    cols = features
    if impute:
        cols = [f"{c}__imp" for c in features]
        stages.append(Imputer(inputCols=features, outputCols=cols, strategy="median"))
    stages.append(VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep"))
    return stages


def as_numeric(columns: list[str]) -> SQLTransformer:
    """Copy index columns as plain numbers (dropping nominal metadata) so trees split them by order.

    Codes of high-cardinality keys such as entity codes would otherwise be
    treated as unordered categories, whose split search grows exponentially.
    """
    exprs = ", ".join(f"CAST({c} AS DOUBLE) AS {c}_num" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def classifier_stages(label: str, prefix: str, features_col: str = "features", num_trees: int = 100,
                      max_depth: int = 10, seed: int = 42, min_instances: int = 1) -> tuple[list, StringIndexer]:
    """Label indexer (alphabetical), a random forest and the decoder of its predictions."""
    indexer = StringIndexer(inputCol=label, outputCol=f"{prefix}_label_idx", stringOrderType="alphabetAsc",
                            handleInvalid="keep")
    rf = RandomForestClassifier(featuresCol=features_col, labelCol=f"{prefix}_label_idx", numTrees=num_trees,
                                maxDepth=max_depth, seed=seed, minInstancesPerNode=min_instances,
                                predictionCol=f"{prefix}_pred_idx", probabilityCol=f"{prefix}_probability",
                                rawPredictionCol=f"{prefix}_raw")
    return [indexer, rf], indexer


def decoder(indexer_model, prefix: str) -> IndexToString:
    return IndexToString(inputCol=f"{prefix}_pred_idx", outputCol=f"{prefix}_prediction", labels=indexer_model.labels)


def balanced_weights(df: DataFrame, label: str, out: str = "class_weight") -> DataFrame:
    """Weight n / (classes x class size) per row, so every class carries the same total weight."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    totals = counts.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = with_scalars(counts, totals).select(label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias(out))
    return df.join(F.broadcast(w), label)


def fit_classifier(train: DataFrame, features: list[str], label: str, prefix: str = "y", balanced: bool = False,
                   **rf) -> PipelineModel:
    """Pipeline: impute -> assemble -> index label -> random forest -> decode prediction.

    ``balanced`` weights rows by n / (classes x class size) so a minority
    class is not drowned out.
    """
    stages, _ = classifier_stages(label, prefix, **rf)
    if balanced:
        train = balanced_weights(train, label)
        stages[-1].setWeightCol("class_weight")
    model = Pipeline(stages=assembled(features) + stages).fit(train)
    label_indexer = model.stages[-2]
    return PipelineModel(stages=list(model.stages) + [decoder(label_indexer, prefix)])


def label_indexer(model: PipelineModel, prefix: str):
    """The fitted label indexer of the classifier stage named by ``prefix``."""
    return next(s for s in model.stages if hasattr(s, "labels") and s.getOutputCol() == f"{prefix}_label_idx")


def top_probability(prob_col: str) -> F.Column:
    return F.array_max(vector_to_array(F.col(prob_col)))


# ---------------------------------------------------------------- k-means

def kmeans_best_of(df: DataFrame, features_col: str, k: int, restarts: int = 10, seed: int = 42,
                   max_iter: int = 60, tol: float = 1e-7, parallelism: int = 8):
    """Fit k-means from ``restarts`` different seeds and keep the run with least within-cluster SS.

    The restarts are independent Spark jobs submitted concurrently (as
    ``CrossValidator(parallelism=...)`` does), so small inputs do not pay
    the per-iteration job latency ten times in a row.
    """
    from concurrent.futures import ThreadPoolExecutor

    def fit(r: int):
        model = KMeans(featuresCol=features_col, k=k, seed=seed + r, maxIter=max_iter, tol=tol,
                       initMode="k-means||").fit(df)
        return model, model.summary.trainingCost

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, restarts))) as pool:
        fits = list(pool.map(fit, range(restarts)))
    return min(fits, key=lambda mc: mc[1])


#: Points that a task of ``kmeans_by_count`` compares with all centres at once, and the most that starts are drawn from.
PASS_POINTS, START_POINTS = 1024, 20_000


def kmeans_by_count(df: DataFrame, features_col: str, ks: list[int], restarts: int = 50, seed: int = 42,
                    max_iter: int = 60, tol: float = 1e-7) -> DataFrame:
    """``df`` with a column ``clusters``: for each k of ``ks``, the cluster of the best of ``restarts`` k-means runs.

    All runs move on together, so a pass over the points is one job however many
    there are; a job for each run and pass would spend most of its time on being
    started, and more restarts cost little; with many clusters ten often end a few
    percent above the least sum of squares.  Only sums by centre leave the tasks.
    Starting points are chosen among at most ``START_POINTS`` rows, and every row
    counts in every pass.
    """
    points = df.select(vector_to_array(F.col(features_col)).alias("x"))
    first = np.array([r.x for r in points.orderBy(F.rand(seed)).limit(START_POINTS).collect()])
    first, draw = first[np.lexsort(first.T)], np.random.default_rng(seed)
    runs = [far_apart(first, k, draw) for k in ks for _ in range(restarts)]
    costs, moving = np.full(len(runs), np.inf), range(len(runs))
    blocks = points.rdd.mapPartitions(lambda rows: (np.array([r.x for r in block]) for block in batched(rows, PASS_POINTS))).cache()
    for _ in range(max_iter):
        sums = blocks.map(partial(nearest_sums, runs=[runs[r] for r in moving])).treeReduce(np.add)
        still, at = [], 0
        for r in moving:
            own, before = sums[at:at + len(runs[r])], runs[r]
            at += len(before)
            size = own[:, -2:-1]
            runs[r], costs[r] = np.where(size > 0, own[:, :-2] / np.maximum(size, 1), before), own[:, -1].sum()
            if ((runs[r] - before) ** 2).sum(1).max() > tol ** 2:
                still.append(r)
        if not (moving := still):
            break
    blocks.unpersist()
    best = [runs[min(range(i * restarts, (i + 1) * restarts), key=costs.__getitem__)] for i in range(len(ks))]

    @F.pandas_udf("array<int>")
    def clusters(x: pd.Series) -> pd.Series:
        points = np.array(x.tolist(), float).reshape(len(x), -1)
        return pd.Series(list(np.stack([distances(points, centres).argmin(1) for centres in best], axis=1))) if len(x) else pd.Series([], dtype=object)

    return df.withColumn("clusters", clusters(vector_to_array(F.col(features_col))))


def wcss(df: DataFrame, features: list[str], cluster: str = "cluster", by: tuple[str, ...] = ()) -> DataFrame:
    """Within-cluster sum of squares around the cluster means: one row, or one for each clustering named by ``by``."""
    means = df.groupBy(*by, cluster).agg(*[F.avg(c).alias(f"_mu_{c}") for c in features])
    j = df.join(F.broadcast(means), [*by, cluster])
    return j.groupBy(*by).agg(F.sum(sum((F.col(c) - F.col(f"_mu_{c}")) ** 2 for c in features)).alias("inertia"))


def cluster_quality(df: DataFrame, features: list[str], cluster: str = "cluster") -> DataFrame:
    """Inertia, Euclidean silhouette, Calinski-Harabasz and Davies-Bouldin of an assignment (one row)."""
    means = df.groupBy(cluster).agg(F.count(F.lit(1)).alias("_size"), *[F.avg(c).alias(f"_mu_{c}") for c in features])
    overall = df.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_g_{c}") for c in features])
    j = df.join(F.broadcast(means), cluster)
    dist2 = sum((F.col(c) - F.col(f"_mu_{c}")) ** 2 for c in features)
    per_cluster = j.groupBy(cluster).agg(F.sum(dist2).alias("_ss"), F.avg(F.sqrt(dist2)).alias("_s"))
    cm = means.join(per_cluster, cluster)
    between = with_scalars(cm, overall).agg(
        F.sum(F.col("_size") * sum((F.col(f"_mu_{c}") - F.col(f"_g_{c}")) ** 2 for c in features)).alias("_between"),
        F.sum("_ss").alias("inertia"), F.count(F.lit(1)).cast("int").alias("k"))
    # Davies-Bouldin: per cluster, the worst (s_i + s_j) / d(c_i, c_j) over the other clusters.
    a = cm.select(*[F.col(x).alias(f"a{x}") for x in [cluster, "_s"] + [f"_mu_{c}" for c in features]])
    b = cm.select(*[F.col(x).alias(f"b{x}") for x in [cluster, "_s"] + [f"_mu_{c}" for c in features]])
    dcc = F.sqrt(sum((F.col(f"a_mu_{c}") - F.col(f"b_mu_{c}")) ** 2 for c in features))
    ratio = a.join(b, F.col(f"a{cluster}") != F.col(f"b{cluster}")).select(
        F.col(f"a{cluster}").alias("_c"), ((F.col("a_s") + F.col("b_s")) / dcc).alias("_r"))
    db = ratio.groupBy("_c").agg(F.max("_r").alias("_m")).agg(F.avg("_m").alias("davies_bouldin"))
    sil = silhouette(df, features, cluster)
    out = with_scalars(with_scalars(with_scalars(between, overall.select("_n")), db), sil)
    ch = F.when((F.col("k") > 1) & (F.col("_n") > F.col("k")) & (F.col("inertia") > 0),
                (F.col("_between") / (F.col("k") - 1)) / (F.col("inertia") / (F.col("_n") - F.col("k"))))
    return out.select("k", F.col("_n").alias("n"), "inertia", "silhouette", ch.alias("calinski_harabasz"),
                      "davies_bouldin")


#: Points in a block of the silhouette; a task holds two blocks and their distances.
BLOCK_POINTS = 2048


def _block_distances(pair: pd.DataFrame) -> pd.DataFrame:
    """Sum of distances from each point of the first block to the points of each cluster in the second, by clustering."""
    left, right = (pair[pair["second"] == side].reset_index(drop=True) for side in (False, True))
    if left.empty or right.empty:
        return pd.DataFrame({"clustering": [], "point": [], "own": [], "other": [], "total": [], "n": []})
    a, b = (np.array(side["x"].tolist(), float) for side in (left, right))
    distance = np.sqrt(sum((a[:, None, f] - b[None, :, f]) ** 2 for f in range(a.shape[1])))
    parts = []
    for i, (own, others) in enumerate(zip(zip(*left["clusters"]), zip(*right["clusters"]))):
        for name, members in pd.Series(others).groupby(list(others), dropna=True).indices.items():
            parts.append(pd.DataFrame({"clustering": i, "point": left["point"], "own": own, "other": name,
                                       "total": distance[:, members].sum(axis=1), "n": len(members)}))
    return pd.concat(parts)


def silhouettes(df: DataFrame, features: list[str], clusters: F.Column) -> DataFrame:
    """Exact mean Euclidean silhouette of several clusterings of the same points: (clustering, silhouette).

    ``clusters`` is an array with a point's cluster in each; ``clustering`` is the
    place in it, from 0.  Points lie in blocks, and each pair of blocks is a task
    of its own that returns sums by cluster, so memory stays bounded.  The work
    grows with the square of the points, as the exact index asks, but distances
    are taken once for all clusterings.  A point alone in its cluster scores 0,
    and so do all points of a single cluster.
    """
    checkpoint_dir(df.sparkSession)
    points = df.select(F.monotonically_increasing_id().alias("point"), clusters.cast("array<string>").alias("clusters"),
                       F.array(*[F.col(c).cast("double") for c in features]).alias("x")).checkpoint()
    blocks = max(1, -(-points.count() // BLOCK_POINTS))
    placed = points.select("*", F.pmod(F.xxhash64("point"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("partner"))
    pairs = placed.withColumn("second", F.lit(False)).unionByName(
        placed.select("point", "clusters", "x", F.col("partner").alias("block"), F.col("block").alias("partner"), F.lit(True).alias("second")))
    sums = pairs.groupBy("block", "partner").applyInPandas(
        _block_distances, "clustering int, point long, own string, other string, total double, n long")
    means = sums.groupBy("clustering", "point", "own", "other").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    inside, outside = F.col("own") == F.col("other"), F.col("own") != F.col("other")
    per_point = means.groupBy("clustering", "point").agg(F.max(F.when(inside & (F.col("n") > 1), F.col("total") / (F.col("n") - 1))).alias("a"),
                                                         F.min(F.when(outside, F.col("total") / F.col("n"))).alias("b"))
    defined = F.col("a").isNotNull() & F.col("b").isNotNull() & (F.greatest("a", "b") > 0)
    score = F.when(defined, (F.col("b") - F.col("a")) / F.greatest("a", "b")).otherwise(0.0)
    return per_point.groupBy("clustering").agg(F.avg(score).alias("silhouette"))


def silhouette(df: DataFrame, features: list[str], cluster: str = "cluster") -> DataFrame:
    """Exact mean Euclidean silhouette of one clustering (one row)."""
    return silhouettes(df, features, F.array(cluster)).agg(F.max("silhouette").alias("silhouette"))


def renumber_by(df: DataFrame, cluster: str, key: str) -> DataFrame:
    """Renumber clusters 0..k-1 by ascending mean of ``key`` (ties by old number)."""
    order = df.groupBy(cluster).agg(F.avg(key).alias("_k"))
    order = order.withColumn("_new", (F.row_number().over(Window.orderBy("_k", cluster)) - 1).cast("int"))
    return df.join(F.broadcast(order.select(cluster, "_new")), cluster).drop(cluster).withColumnRenamed("_new", cluster)
