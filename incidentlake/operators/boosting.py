"""Boosted regression trees for tables that fit one task, so that many settings train side by side.

Each setting is a group of a Spark job.  A tree grows level by level on
quantile bins; missing values have a bin of their own and go left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

BINS = 32


@dataclass(frozen=True)
class Setting:
    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 1.0


def grow(codes: np.ndarray, target: np.ndarray, depth: int, least: int, shrink: float) -> tuple[np.ndarray, ...]:
    """Feature (-1: leaf), last bin that goes left, left child and value of each node; the right child follows the left."""
    feature, limit, child, value = ([np.array([x])] for x in (-1, 0, 0, target.mean()))
    rows, place, total = np.arange(len(target)), np.zeros(len(target), np.int64), 1
    for _ in range(depth):
        nodes = len(feature[-1])
        best, split, at = np.full(nodes, 1e-9), np.full(nodes, -1), np.zeros(nodes, np.int64)
        for f in range(codes.shape[1]):
            cell = place * BINS + codes[rows, f]
            n = np.bincount(cell, minlength=nodes * BINS).reshape(nodes, BINS).cumsum(1)
            s = np.bincount(cell, target[rows], nodes * BINS).reshape(nodes, BINS).cumsum(1)
            right, rest = n[:, -1:] - n, s[:, -1:] - s
            gain = s ** 2 / (n + shrink) + rest ** 2 / (right + shrink) - s[:, -1:] ** 2 / (n[:, -1:] + shrink)
            gain[(n < least) | (right < least)] = 0
            top = gain.argmax(1)
            better = gain[np.arange(nodes), top] > best
            best[better], split[better], at[better] = gain[np.arange(nodes), top][better], f, top[better]
        parents = np.flatnonzero(split >= 0)
        if not len(parents):
            break
        rank = np.zeros(nodes, np.int64)
        rank[parents] = np.arange(len(parents))
        feature[-1], limit[-1], child[-1] = split, at, np.where(split >= 0, total + 2 * rank, 0)
        going = split[place] >= 0
        rows, place = rows[going], place[going]
        place = 2 * rank[place] + (codes[rows, split[place]] > at[place])
        n = np.bincount(place, minlength=2 * len(parents))
        value.append(np.bincount(place, target[rows], 2 * len(parents)) / (n + shrink))
        feature.append(np.full(len(n), -1)), limit.append(np.zeros(len(n), np.int64)), child.append(np.zeros(len(n), np.int64))
        total += len(n)
    return tuple(np.concatenate(x) for x in (feature, limit, child, value))


def walk(tree: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    feature, limit, child, value = tree
    at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(rows):
        rows = rows[feature[at[rows]] >= 0]
        node = at[rows]
        at[rows] = child[node] + (x[rows, feature[node]] > limit[node])
    return value[at]


def fit(x: np.ndarray, y: np.ndarray, setting: Setting, seed: int = 42, least: int = 5, shrink: float = 1.0) -> list[tuple[np.ndarray, ...]]:
    """Trees whose values add up to the prediction; ``least`` rows and ``shrink`` extra rows of zero steady each leaf."""
    known = [column[~np.isnan(column)] for column in x.T]
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) if len(column) else np.zeros(0) for column in known]
    codes = np.stack([np.searchsorted(e, column) + 1 for e, column in zip(edges, x.T)], axis=1)
    codes[np.isnan(x)] = 0
    bounds = np.full((len(edges), BINS), np.inf)  # the greatest value of each bin
    bounds[:, 0] = -np.inf
    for row, e in zip(bounds, edges):
        row[1:len(e) + 1] = e
    draw, fitted = np.random.default_rng(seed), np.full(len(y), y.mean())
    trees = [(np.array([-1]), np.zeros(1), np.zeros(1, np.int64), fitted[:1].copy())]
    for _ in range(setting.trees):
        seen = np.sort(draw.permutation(len(y))[:max(1, round(setting.subsample * len(y)))])
        feature, limit, child, value = grow(codes[seen], (y - fitted)[seen], setting.depth, least, shrink)
        trees.append((feature, bounds[feature, limit], child, setting.learning_rate * value))
        fitted += walk(trees[-1], x)
    return trees


def predict(trees: list[tuple[np.ndarray, ...]], x: np.ndarray) -> np.ndarray:
    return sum((walk(tree, x) for tree in trees), np.zeros(len(x)))


NODES = "tree int, node int, feature int, threshold double, child long, value double"


def to_table(trees: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """A row for each node, to be written as a table."""
    return pd.concat([pd.DataFrame({"tree": n, "node": np.arange(len(t[0])), "feature": t[0], "threshold": t[1], "child": t[2], "value": t[3]}) for n, t in enumerate(trees)])


def from_table(nodes: pd.DataFrame) -> list[tuple[np.ndarray, ...]]:
    return [tuple(t[c].to_numpy() for c in ("feature", "threshold", "child", "value")) for _, t in nodes.sort_values(["tree", "node"]).groupby("tree")]
