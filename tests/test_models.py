"""Planted-signal and brute-force checks of clustering, splits and the per-series fitters.

All inputs are generated here with fixed seeds.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from incidentlake.operators import ml
from incidentlake.operators.timeseries import adf, fit_forecasts
from incidentlake.plans.analysis import impute, split_summary, stratified
from incidentlake.plans.models import clustered_by_count


def blobs(spark, n=30, seed=7):
    rnd = random.Random(seed)
    centres = [(0, 0), (10, 10), (-10, 12)]
    rows = [(i * 3 + b, cx + rnd.gauss(0, 0.5), cy + rnd.gauss(0, 0.5), b)
            for i in range(n) for b, (cx, cy) in enumerate(centres)]
    return spark.createDataFrame(rows, "id long, f1 double, f2 double, blob int")


def test_kmeans_recovers_blobs_and_silhouette_matches_brute_force(spark):
    df = blobs(spark)
    vec = VectorAssembler(inputCols=["f1", "f2"], outputCol="v").transform(df)
    model, _ = ml.kmeans_best_of(vec, "v", 3, restarts=3)
    out = model.transform(vec).withColumnRenamed("prediction", "cluster").select("id", "f1", "f2", "blob", "cluster")
    pairs = out.select("blob", "cluster").distinct().collect()
    assert len(pairs) == 3 and len({p["cluster"] for p in pairs}) == 3
    rows = out.collect()
    pts = [(r["f1"], r["f2"], r["cluster"]) for r in rows]
    def d(a, b):
        return math.dist(a[:2], b[:2])
    sil = []
    for p in pts:
        own = [q for q in pts if q[2] == p[2] and q is not p]
        a = sum(d(p, q) for q in own) / len(own)
        b = min(sum(d(p, q) for q in pts if q[2] == c) / sum(1 for q in pts if q[2] == c)
                for c in {q[2] for q in pts} if c != p[2])
        sil.append((b - a) / max(a, b))
    got = ml.silhouette(out, ["f1", "f2"]).collect()[0]["silhouette"]
    assert got == pytest.approx(sum(sil) / len(sil), abs=1e-9)


def test_numbers_of_clusters_are_compared_in_shared_passes(spark):
    spark.sparkContext.setJobGroup("numbers-of-clusters", "k-means for several k")
    assigned, scores = clustered_by_count(blobs(spark).repartition(3), ["f1", "f2"], range(2, 6))
    scores = {r.k: r for r in scores.collect()}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("numbers-of-clusters")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 100  # 200 runs of k-means
    assert max(scores, key=lambda k: scores[k].silhouette) == 3
    rows = assigned.collect()
    assert len({(r.blob, r.clusters[1]) for r in rows}) == 3
    for place, k in enumerate(range(2, 6)):
        groups = [[(r.f1, r.f2) for r in rows if r.clusters[place] == c] for c in range(k)]
        means = [[sum(x) / len(g) for x in zip(*g)] for g in groups]
        assert scores[k].inertia == pytest.approx(sum(math.dist(m, p) ** 2 for m, g in zip(means, groups) for p in g))
        assert all(min(range(k), key=lambda c: math.dist(means[c], p)) == i for i, g in enumerate(groups) for p in g)


def test_stratified_split_is_deterministic_and_proportional(spark):
    rows = [("E%d" % (i % 7), 2020 + i % 5, 1 + i % 12, "ABC"[i % 3] if i % 10 else "C") for i in range(500)]
    df = spark.createDataFrame(rows, "entity_code string, year int, month int, tier string").dropDuplicates(
        ["entity_code", "year", "month"])
    keys = ["entity_code", "year", "month"]
    a = stratified(df, "tier", keys).select(*keys, "split")
    b = stratified(df.repartition(5).orderBy(F.rand(3)), "tier", keys).select(*keys, "split")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    for r in split_summary(stratified(df, "tier", keys), "tier").collect():
        assert r["test"] == math.floor(0.2 * r["rows"] + 0.5)


def test_impute_group_then_global_median(spark):
    rows = [("A", 1, 1.0), ("A", 2, None), ("A", 3, 3.0), ("B", 1, None), ("B", 2, float("nan")), ("C", 1, 10.0)]
    df = spark.createDataFrame(rows, "entity_code string, month int, x double")
    out = {(r["entity_code"], r["month"]): r["x"] for r in impute(df, ["x"]).collect()}
    assert out[("A", 2)] == 2.0
    # B has no values: the global median of the A/C-filled column (1, 2, 3, 10) is 2.5.
    assert out[("B", 1)] == 2.5 and out[("B", 2)] == 2.5


def seasonal_series(spark, months=120, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(months):
        y, m = 2010 + i // 12, i % 12 + 1
        level = 100 + 0.8 * i + (15 if i > 80 else 0)
        rows.append(("S", dt.date(y, m, 1), level * (1 + 0.2 * math.sin(2 * math.pi * m / 12)) + rnd.gauss(0, 3)))
    return spark.createDataFrame(rows, "series string, ds date, y double")


def test_forecast_beats_last_value_and_covers(spark):
    series = seasonal_series(spark)
    scored = fit_forecasts(series, holdout=24).join(series, ["series", "ds"]).collect()
    last = sorted(series.collect(), key=lambda r: r["ds"])[-25]["y"]
    mae = sum(abs(r["y"] - r["yhat"]) for r in scored) / len(scored)
    naive = sum(abs(r["y"] - last) for r in scored) / len(scored)
    cover = sum(1 for r in scored if r["yhat_lower"] <= r["y"] <= r["yhat_upper"]) / len(scored)
    assert len(scored) == 24 and mae < naive and cover >= 0.6
    future = fit_forecasts(series, horizon=12).filter("is_future").collect()
    assert len(future) == 12 and all(r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in future)


def test_adf_separates_noise_from_random_walks(spark):
    rows = []
    for k in range(5):
        rnd = random.Random(100 + k)
        walk = 0.0
        for i in range(200):
            walk += rnd.gauss(0, 1)
            d = dt.date(2000 + i // 12, i % 12 + 1, 1)
            rows += [(f"noise{k}", d, rnd.gauss(0, 1)), (f"walk{k}", d, walk)]
    out = {r["series"]: r for r in adf(spark.createDataFrame(rows, "series string, ds date, y double")).collect()}
    assert all(out[f"noise{k}"]["stationary"] for k in range(5))
    assert sum(1 for k in range(5) if not out[f"walk{k}"]["stationary"]) >= 4
