"""Every document beside the text of the next one."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIRST = np.iinfo(np.int64).min


def with_next_text(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): the next document by ascending doc_id, and after the last one the first.

    Null ids come first; rows that share an id follow each other by a hash of
    their text.  Ids are cut into ranges of like size, several to a shuffle
    partition; a range also receives the head of the following one, so texts
    move once and no task needs its neighbour's rows.
    """
    spark = documents.sparkSession
    keyed = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(_FIRST)).alias("key"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / (8 * partitions) for k in range(1, 8 * partitions)]
    found = keyed.agg(F.percentile_approx("key", shares, 16 * partitions).alias("cuts")).first()["cuts"]
    cuts = np.unique(np.array(found or [], np.int64))

    def range_of(keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(cuts, keys, "right")

    @F.pandas_udf("long")
    def number(keys):
        return pd.Series(range_of(keys.to_numpy()))

    first = {r["range"]: r["head"] for r in keyed.select("key", number("key").alias("range")).groupBy("range").agg(F.min("key").alias("head")).collect()}
    ranges = np.array(sorted(first), np.int64)
    heads = np.array([first[r] for r in ranges.tolist()], np.int64)

    def deal(batches):
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            own = range_of(keys)
            at = np.searchsorted(ranges, own)
            lead = np.flatnonzero(heads[at] == keys)
            for rows, target, extra in ((batch, own, False), (batch.take(pa.array(lead)), ranges[at[lead] - 1], True)):
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(target, pa.int64()), pa.array(np.full(len(target), extra))],
                    ["doc_id", "text", "key", "range", "extra"])

    def pair(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            held = table.slice(table.num_rows - 1)
            own = table.slice(0, table.num_rows - 1)
            after = table.column("text").slice(1)
            keep = pc.invert(own.column("extra"))
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id").filter(keep), own.column("text").filter(keep), after.filter(keep)], ["doc_id", "text", "next_text"])

    return (keyed.mapInArrow(deal, "doc_id long, text string, key long, range long, extra boolean")
            .repartition(partitions, "range").sortWithinPartitions("range", "extra", "key", F.xxhash64("text"))
            .mapInArrow(pair, "doc_id long, text string, next_text string"))
