"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F


from incidentlake.llm.hard_negatives import mine_hard_negatives

KIND = "vec_id long, embedding array<float>, label int, id string, slot int"


def by_hand(rows, every):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, other, v in usable if i != anchor)
        for positive, i, _ in [x for x in scored if x[2]][:5]:
            fits = [(s, j) for s, j, same in scored if not same and -50 * positive <= -100 * s <= -95 * positive][:3]
            out += [(anchor, i, rank, j, -positive, -s) for rank, (s, j) in enumerate(fits, 1)]
    return sorted(out)


def test_equals_comparing_everything(spark):
    draw = random.Random(3)
    steps = [x / 8 for x in range(-3, 6)]  # few values, so that scores tie
    rows = [(i, [draw.choice(steps) for _ in range(4)], draw.randrange(3), "x", 1) for i in range(700)]
    rows += [(i, rows[10][1], 1, None, None) for i in range(700, 760)]
    rows += [(800, None, 1, "x", 1), (805, [0.5, None, 0.1, 0.1], 1, "x", 1), (810, [float("nan")] * 4, 1, "x", 1), (815, [float("inf")] * 4, 1, "x", 1),
             (820, [0.5] * 4, None, "x", 1), (None, [0.5] * 4, 1, "x", 1), (825, [], 1, "x", 1), (830, [0.5, 0.5], 2, "x", 1), (-5, [0.25] * 4, 9, "x", 1)]
    table = spark.createDataFrame(rows, KIND).repartition(3)
    got = sorted(tuple(r) for r in mine_hard_negatives(table, F.col("id") % 5 == 0).collect())
    assert got and got == by_hand(rows, 5)


def test_repeated_and_missing_rows(spark):
    rows = [(i, [1.0 - i / 50, 0.2], i % 2, "x", 1) for i in range(20)]
    table = spark.createDataFrame(rows + rows, KIND)
    assert sorted(tuple(r) for r in mine_hard_negatives(table, F.col("id") % 5 == 0).collect()) == by_hand(rows, 5)
    assert mine_hard_negatives(table.limit(0), F.col("id") % 5 == 0).count() == 0
