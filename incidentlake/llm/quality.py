"""Text quality by positive-unlabelled learning.

A linear classifier over the shape of a text (kinds of characters and their
neighbours, repeated and distinct words, word length) learns from trusted good
documents and from unlabelled web text alone.  Training minimises the
non-negative unbiased risk: the loss on unlabelled text taken as bad, less the
share that good text must contribute to it, which may not fall below zero.

Null and empty texts have a shape of zeros and get its score.  Equal texts get
equal scores.  Without trusted documents every score is the class prior.
Unlabelled text is drawn from all documents, whatever their labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.arrays import code_points, map_texts, pieces, row_of, slices, text_column
from incidentlake.llm.samples import labelled_sample, texts_of

#: Kinds of characters: other letter or sign, lower case, upper case, digit, space, line end, sentence mark, symbol.
OTHER, LOWER, UPPER, DIGIT, SPACE, LINE, MARK, SYMBOL = range(8)
_KIND = np.full(0x3000, OTHER, np.uint8)
for _c in range(0x3000):
    _s = chr(_c)
    _KIND[_c] = (LINE if _s == "\n" else SPACE if _s.isspace() else MARK if _s in ".,;:?'\"()-" else DIGIT if _s.isdigit()
                 else UPPER if _s.isupper() else LOWER if _s.isalpha() else SYMBOL)
WIDTH = 64 + 5


def _counts(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text: pairs of kinds; characters, letters, words and repeated words; hashes of distinct words and whose they are."""
    codes, offsets = code_points(text)
    n, rows = len(text), row_of(offsets).astype(np.int32)
    kinds = _KIND[np.minimum(codes, len(_KIND) - 1)]
    same = rows[1:] == rows[:-1]
    pairs = np.bincount((rows[1:] * 64 + kinds[:-1] * 8 + kinds[1:])[same], minlength=n * 64).reshape(n, 64)
    inside = (kinds != SPACE) & (kinds != LINE)
    begins = inside.copy()
    begins[1:] &= ~(inside[:-1] & same)
    starts = np.flatnonzero(begins)
    if not len(starts):
        return pairs, np.column_stack((np.diff(offsets), np.zeros((n, 3), int))), np.zeros(0, np.uint64), np.zeros(0, np.int32)
    place = np.arange(len(codes), dtype=np.uint64)
    place[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, len(codes)))).astype(np.uint64)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * (np.uint64(2) * place + np.uint64(0x9E3779B97F4A7C15))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * inside
    words, owner = np.add.reduceat(mixed, starts), rows[starts]
    again = owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]
    order = np.lexsort((words, owner))
    new = np.ones(len(order), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    sums = np.column_stack((np.diff(offsets), *(np.bincount(x, minlength=n) for x in (rows[inside], owner, again))))
    return pairs, sums, words[order][new], owner[order][new]


def text_shape(text: pa.Array, max_bytes: int = 1 << 20) -> np.ndarray:
    """One row of features per text: square roots of shares of kind pairs, and word statistics.

    A text of more than ``max_bytes`` is counted in pieces cut behind a space, and in the
    middle of a word only if that word is as long as a piece.
    """
    shapes = [np.zeros((0, WIDTH))]
    for part in slices(pa.RecordBatch.from_arrays([text], ["text"]), "text", max_bytes):
        if part.num_rows == 1:
            found = [_counts(pa.array([piece])) for piece in pieces(part.column(0)[0].as_py() or "", max_bytes)]
            pairs, sums = (sum(f[i] for f in found) for i in (0, 1))
            distinct = np.array([len(np.unique(np.concatenate([f[2] for f in found])))])
        else:
            pairs, sums, _, owner = _counts(part.column(0))
            distinct = np.bincount(owner, minlength=part.num_rows)
        size, letters, count, repeated = sums.T
        some = np.maximum(count, 1)
        shapes.append(np.column_stack((np.sqrt(pairs / np.maximum(size, 1)[:, None]), np.sqrt(repeated / some), distinct / some,
                                       np.log1p(letters / some), np.log1p(count) / 10, count > 0)))
    return np.concatenate(shapes)


@dataclass
class QualityModel:
    """Weights over standardised shape features."""

    prior: float
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, text: pa.Array) -> np.ndarray:
        margin = (text_shape(text) - self.mean) / self.spread @ self.weights + self.intercept
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def minimise_nn_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float = 1e-5,
                     steps: int = 3_000, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the non-negative unbiased risk under the logistic loss (Adam steps).

    Where the estimated risk on bad text falls below zero, the step undoes
    that instead of going further.
    """
    good, unlabelled = (np.column_stack((x, np.ones(len(x)))) for x in (good, unlabelled))
    theta = np.zeros(good.shape[1])
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        g, u = good @ theta, unlabelled @ theta
        bad_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
        p, q = 1 / (1 + np.exp(-g)), 1 / (1 + np.exp(-u))
        slope = unlabelled.T @ q / len(u) - prior * (good.T @ p) / len(g)
        slope = prior * (good.T @ (p - 1)) / len(g) + slope if bad_risk >= 0 else -slope
        slope[:-1] += penalty * theta[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        theta = theta - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_quality(documents: DataFrame, labels: DataFrame, prior: float | None = None, per_class: int = 8_000) -> QualityModel:
    """Fit on at most ``per_class`` trusted documents (quality 1) and as many unlabelled ones.

    ``prior`` is the share of good text among unlabelled text; by default it is
    estimated from the share of label 1 among the labels given.
    """
    if prior is None:
        seen = labels.where("quality in (0, 1)").agg(F.avg("quality").alias("share"), F.count("*").alias("n")).first()
        prior = ((seen["share"] or 0.0) * seen["n"] + 1) / (seen["n"] + 2)
    trusted = labelled_sample(labels.where("quality = 1"), "quality", per_class)
    unlabelled = labelled_sample(documents.select("doc_id", F.lit(0).alias("quality")), "quality", per_class)

    def shapes(sample: DataFrame) -> list[np.ndarray]:
        found = map_texts(
            texts_of(documents, sample), "label int, shape array<float>",
            lambda part: {"label": part.column("label"), "shape": pa.array(list(text_shape(part.column("text"))))}).toPandas()
        return [np.array(found["shape"][found["label"] == c].tolist(), float).reshape(-1, WIDTH) for c in (0, 1)]

    rest, good = shapes(trusted.unionByName(unlabelled))
    if not len(good) or not len(rest):
        return QualityModel(prior, np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), float(np.log(prior / (1 - prior))))
    mean, spread = rest.mean(0), rest.std(0) + 1e-3
    weights, intercept = minimise_nn_risk((good - mean) / spread, (rest - mean) / spread, prior)
    return QualityModel(prior, mean, spread, weights, intercept)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every document: the probability that its text is good."""
    return map_texts(documents.select("doc_id", "text"), "doc_id long, score double",
                     lambda part: {"doc_id": part.column("doc_id"), "score": model.scores(part.column("text"))})


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents whose score reaches ``threshold``, with all their columns."""
    return documents.where(text_column(model.scores, "double") >= threshold)
