"""Hard negatives: rows that score nearly as high for an anchor as its positives, but have another label.

Every positive of an anchor sets a window of scores.  The windows' upper limits
cut the scores into slots that don't overlap.  Each task keeps the best rows of
each slot, tasks are merged slot by slot, and joining the slots from the lowest
up answers all windows at once.

Anchors are compared with all rows in blocks: a task holds one block of anchors
and reads its share of the rows as a stream.  No rows pass through the driver.

Rows take no part if the id, label or vector is null, or if a component is null,
infinite or undefined.  Rows that repeat an id count once (the smallest label,
then vector).  Missing components of shorter vectors count as zero.  Equal scores
go by smaller id.  Scores are exact up to 2^50.  An empty table gives no rows.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlake.session import scratch_path

#: Rows compared at once are told apart by the last 12 bits of a ranking number.
ROWS = 1 << 12
EMPTY = np.iinfo(np.int64).min
BEST = "array<struct<score:bigint,minus_id:bigint>>"


def usable_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(id, label, vector): the rows that take part, with components ``floor(scale * x)``."""
    undefined = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return (rows.select("vec_id", "label", "embedding").dropna().where(~undefined)
            .groupBy(F.col("vec_id").alias("id")).agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("id", "row.label", "row.vector"))


def _dense(vectors: pa.Array, width: int) -> np.ndarray:
    dense = np.zeros((len(vectors), width))
    sizes = np.diff(vectors.offsets.to_numpy())
    dense[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return dense


def _best_of(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` best allowed rows for each anchor, best first; of equal scores the earlier row."""
    ranked = np.where(allowed, scores << 12 | (ROWS - 1 - np.arange(len(ids))), EMPTY)
    if len(ids) > keep:
        ranked = np.partition(ranked, len(ids) - keep, axis=1)[:, -keep:]
    ranked = np.sort(ranked, axis=1)[:, ::-1]
    return np.where(ranked == EMPTY, EMPTY, ranked >> 12), ids[np.minimum(ROWS - 1 - (ranked & (ROWS - 1)), len(ids) - 1)]


def best_by_slot(anchors: DataFrame, rows: DataFrame, keep: int, same_label: bool, anchor_block: int = 1 << 16) -> DataFrame:
    """(anchor, slot, best): for each anchor and slot the ``keep`` best rows as (score, -id), best first.

    A row's slot is the number of the anchor's ``limits`` that its score doesn't
    exceed (0: none, left out).  Rows have the anchor's label or another one.
    """
    sizes = rows.agg(F.max(F.size("vector")).alias("width")).first(), anchors.agg(F.count("*").alias("n"), F.max(F.size("limits")).alias("slots")).first()
    width, slots, blocks = sizes[0]["width"] or 0, sizes[1]["slots"] or 0, max(1, -(-sizes[1]["n"] // anchor_block))
    shares = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // blocks)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = (anchors.select(own(blocks).alias("block"), every(shares).alias("share"), F.lit(0).alias("side"), "id", "label", "vector", "limits")
             .unionByName(rows.select(every(blocks).alias("block"), own(shares).alias("share"), F.lit(1).alias("side"), "id", "label", "vector",
                                      F.lit(None).cast("array<bigint>").alias("limits")))
             .repartition("block", "share").sortWithinPartitions("block", "share", "side", "id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, held, anchor = {}, [], None

        def columns(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            coded = part.column("label").dictionary_encode()
            of = np.array([codes.setdefault(x, len(codes)) for x in coded.dictionary.to_pylist()], np.int64)
            return part.column("id").to_numpy(), of[coded.indices.to_numpy()], _dense(part.column("vector"), width)

        for batch in batches:
            first = int(np.searchsorted(batch.column("side").to_numpy(), 1))
            if first:
                held.append(batch.slice(0, first))
            if first == batch.num_rows or not held:
                continue
            if anchor is None:
                anchor = [np.concatenate(c) for c in zip(*map(columns, held))]
                limits = np.full((len(anchor[0]), slots), EMPTY)
                for row, own_limits in enumerate(x for part in held for x in part.column("limits").to_pylist()):
                    limits[row, :len(own_limits)] = own_limits
                best = np.full((slots, len(anchor[0]), keep), EMPTY)
                best_ids = np.zeros_like(best)
            for start in range(first, batch.num_rows, ROWS):
                ids, labels, vectors = columns(batch.slice(start, ROWS))
                for low in range(0, len(anchor[0]), 256):
                    tile = slice(low, low + 256)
                    scores = (anchor[2][tile] @ vectors.T).astype(np.int64)
                    allowed = ((anchor[1][tile, None] == labels) == same_label) & (anchor[0][tile, None] != ids)
                    slot = sum((limits[tile, s, None] >= scores).astype(np.int8) for s in range(slots)) * allowed
                    for s in range(slots):
                        found = _best_of(scores, slot == s + 1, ids, keep)
                        both, both_ids = (np.concatenate((old[s, tile], new), axis=1) for old, new in zip((best, best_ids), found))
                        order = np.argsort(~both, axis=1, kind="stable")[:, :keep]  # rows come by id, so earlier ones win ties
                        best[s, tile], best_ids[s, tile] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)
        if anchor is not None:
            s, a, k = np.nonzero(best != EMPTY)
            yield pa.RecordBatch.from_arrays([pa.array(anchor[0][a]), pa.array((s + 1).astype(np.int32)), pa.array(best[s, a, k]), pa.array(-best_ids[s, a, k])],
                                             ["anchor", "slot", "score", "minus_id"])

    found = pairs.groupBy("block", "share").applyInArrow(compare, "anchor long, slot int, score long, minus_id long")
    ranked = F.sort_array(F.collect_list(F.struct("score", "minus_id")), asc=False)  # at most ``keep`` from each share
    return found.groupBy("anchor", "slot").agg(F.slice(ranked, 1, keep).alias("best"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lower_percent: int = 50,
                        upper_percent: int = 95, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and each of its best positives.

    Positives are the anchor's best rows of its own label.  A negative has another
    label and a score between the two percentages of the positive's.  ``rows`` has
    vec_id, label and embedding; ``is_anchor`` is a condition on ``id``.
    """
    path = scratch_path(rows.sparkSession, f"vectors-{uuid4().hex}")
    usable_vectors(rows, scale).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    anchors = rows.where(is_anchor)

    nearest = best_by_slot(anchors.withColumn("limits", F.array(F.lit(1 << 62))), rows, positives, same_label=True)
    nearest = nearest.select(F.col("anchor").alias("id"), F.col("best").alias("positives"), F.expr(
        f"transform(best, p -> ({upper_percent} * p.score - pmod({upper_percent} * p.score, 100)) div 100)").alias("limits"))
    nearest.write.parquet(f"{path}-positives")
    nearest = rows.sparkSession.read.parquet(f"{path}-positives")

    slots = best_by_slot(anchors.join(nearest.select("id", "limits"), "id"), rows, negatives, same_label=False)
    windows = F.expr(f"""aggregate(sequence({positives}, 1, -1), array(cast(array() as {BEST})), (lower, s) -> array_prepend(lower,
        slice(sort_array(concat(coalesce(try_element_at(slots, s), cast(array() as {BEST})), lower[0]), false), 1, {negatives})))""")
    found = (slots.groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("slot", "best"))).alias("slots"))
             .select("id", windows.alias("windows")).join(nearest, "id")
             .select("id", "windows", "limits", F.posexplode("positives").alias("place", "positive")))
    window = F.expr(f"filter(windows[size(filter(limits, u -> u >= limits[place])) - 1], n -> 100 * n.score >= {lower_percent} * positive.score)")
    return found.select("id", "positive", F.posexplode(window).alias("rank", "negative")).select(
        F.col("id").alias("anchor_id"), (-F.col("positive.minus_id")).alias("positive_id"), (F.col("rank") + 1).alias("rank"),
        (-F.col("negative.minus_id")).alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"))
