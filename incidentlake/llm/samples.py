"""Folds by document id and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id's text modulo ``folds``; a null id counts as empty text (remainder 0)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows (doc_id, label) of each class 0 and 1, the first by a hash of the id.

    The bound keeps model fitting on one machine possible at any corpus size.
    Ids or labels that are null are left out, and an id with several labels
    counts once, with its smallest.
    """
    rows = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
            .groupBy("doc_id").agg(F.min("label").alias("label")))
    first = [rows.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    return first[0].unionByName(first[1])


def texts_of(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Texts of a bounded sample of ids, which is small enough to broadcast."""
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
