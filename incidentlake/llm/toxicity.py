"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

Every document is the set of its character n-grams.  For each n-gram the
log-count ratio r says how much more often toxic documents hold it than clean
ones; a logistic regression is then fitted on features whose value is r instead
of 1.  Only n-grams whose ratio differs clearly from zero take part; where labels
are too few for any to do so, the clearest ones do.

Null and empty texts get the score of a text without any known n-gram.  Equal
texts get equal scores.  With labels of one class only (or none) every score is
that class's share among the labels (0 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.arrays import code_points, map_texts
from incidentlake.llm.samples import labelled_sample, texts_of

ORDERS = (3, 4, 5, 6)
TABLE_BITS = 20
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def ngram_keys(text: pa.Array):
    """Yield (keys, rows, kept) by order: a 64-bit key for each n-gram that lies within one text."""
    codes, offsets = code_points(pc.utf8_lower(pc.fill_null(text, "")))
    codes = codes.astype(np.uint64) + np.uint64(1)
    codes[codes <= 33] = 33
    keys = codes
    for order in range(2, max(ORDERS) + 1):
        keys = keys[:-1] * _STEP + codes[order - 1:] if len(keys) > 1 else keys[:0]
        if order in ORDERS:
            yield order, (keys ^ (keys >> np.uint64(29))) * _MIX, offsets


def _within(positions: np.ndarray, order: int, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.searchsorted(offsets, positions, "right") - 1
    inside = positions + order <= offsets[rows + 1]
    return positions[inside], rows[inside]


def _present(text: pa.Array, features: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs: keys themselves, or indexes into sorted ``features``."""
    table = None
    if features is not None:
        table = np.zeros(1 << TABLE_BITS, bool)
        table[features >> np.uint64(64 - TABLE_BITS)] = True
    rows, found = [], []
    for order, keys, offsets in ngram_keys(text):
        at = np.arange(len(keys)) if table is None else np.flatnonzero(table[keys >> np.uint64(64 - TABLE_BITS)])
        at, row = _within(at, order, offsets)
        key = keys[at]
        if features is not None:
            place = np.minimum(np.searchsorted(features, key), len(features) - 1)
            known = features[place] == key
            row, key = row[known], place[known].astype(np.uint64)
        rows.append(row.astype(np.uint64))
        found.append(key)
    row, key = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return row[first].astype(np.int64), key[first]


@dataclass
class ToxicityModel:
    """Sorted n-gram keys with their weights (ratio times coefficient), and the intercept."""

    intercept: float
    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def scores(self, text: pa.Array) -> np.ndarray:
        total = np.full(len(text), self.intercept)
        if len(self.features):
            rows, found = _present(text, self.features)
            total += np.bincount(rows, self.weights[found.astype(np.int64)], len(text))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int,
              penalty: float = 0.1, steps: int = 600) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression on a sparse matrix by accelerated gradient descent."""
    n = len(labels)
    weights, bias, last, last_bias = np.zeros(width), 0.0, np.zeros(width), 0.0
    largest = np.bincount(rows, values ** 2, n).max(initial=1.0)
    rate = 1 / (0.25 * (largest + 1) + penalty / n)
    for k in range(steps):
        pull = k / (k + 3)
        ahead, ahead_bias = weights + pull * (weights - last), bias + pull * (bias - last_bias)
        margin = np.bincount(rows, values * ahead[columns], n) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels
        last, last_bias = weights, bias
        weights = ahead - rate * (np.bincount(columns, values * error[rows], width) / n + penalty / n * ahead)
        bias = ahead_bias - rate * error.mean()
    return weights, bias


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 6_000, min_z: float = 4.0,
                 max_features: int = 20_000, least_features: int = 500) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents (doc_id, toxic) of each class.

    N-gram counts are aggregated by Spark; the driver gets the ``max_features``
    clearest n-grams and which of them each sampled document holds.  Where none
    reaches ``min_z``, the ``least_features`` clearest ones are taken.
    """
    shares = labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()
    totals = {int(r["toxic"]): r["count"] for r in shares}
    if len(totals) < 2:
        return ToxicityModel(50.0 if 1 in totals else -50.0)
    sample = texts_of(documents, labelled_sample(labels, "toxic", per_class))

    def count(part: pa.RecordBatch) -> dict:
        toxic = part.column("label").to_numpy(zero_copy_only=False)
        rows, keys = _present(part.column("text"), None)
        keys, inverse = np.unique(keys, return_inverse=True)
        return {"feature": keys.view(np.int64), "toxic": np.bincount(inverse, toxic[rows], len(keys)).astype(np.int64),
                "held": np.bincount(inverse, minlength=len(keys))}

    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n1, n0 = size.get(1, 0), size.get(0, 0)
    if not n1 or not n0:
        return ToxicityModel(50.0 if n1 else -50.0)
    counts = map_texts(sample, "feature long, toxic long, held long", count).groupBy("feature").agg(
        F.sum("toxic").alias("p"), (F.sum("held") - F.sum("toxic")).alias("q"))
    ratio = F.log((F.col("p") + 1) / (n1 + 2)) - F.log((F.col("q") + 1) / (n0 + 2))
    error = F.sqrt(1 / (F.col("p") + 1) + 1 / (F.col("q") + 1))
    ranked = counts.select("feature", ratio.alias("r"), F.abs(ratio / error).alias("z")).orderBy(F.desc("z"), "feature")
    chosen = ranked.where(F.col("z") >= min_z).limit(max_features).toPandas()
    if chosen.empty:
        chosen = ranked.limit(least_features).toPandas()
    features = chosen["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    features, ratios = features[order], chosen["r"].to_numpy(float)[order]
    intercept = float(np.log(totals[1] / totals[0]))
    if not len(features):
        return ToxicityModel(intercept)

    def hold(part: pa.RecordBatch) -> dict:
        rows, found = _present(part.column("text"), features)
        cuts = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
        return {"label": part.column("label"), "held": pa.ListArray.from_arrays(pa.array(cuts), pa.array(found.astype(np.int32)))}

    held = map_texts(sample, "label int, held array<int>", hold).toPandas()
    columns = np.concatenate([*held["held"], np.zeros(0, np.int32)]).astype(np.int64)
    rows = np.repeat(np.arange(len(held)), held["held"].map(len))
    weights, bias = _logistic(rows, columns, ratios[columns], held["label"].to_numpy(float), len(features))
    return ToxicityModel(bias + intercept - float(np.log(n1 / n0)), features, weights * ratios)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document: the probability that it is toxic."""
    return map_texts(documents.select("doc_id", "text"), "doc_id long, score double",
                     lambda part: {"doc_id": part.column("doc_id"), "score": model.scores(part.column("text"))})
