"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.session import checkpoint_dir


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v): component is the smallest node reachable.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Both are
    aggregates and joins, so no component is gathered in one task; links are
    written to the shared checkpoint folder after each pass.  Loops and
    repeated links do no harm; an empty graph has no components.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        handed = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = handed.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        last, state = state, _state(links)
        if state == last:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
