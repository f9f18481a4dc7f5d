"""Sinks: versioned layer tables, JSON-lines and report exports.

A layer is a folder of versions, each written by one Spark job.  A version
counts from the moment its job has put down the ``_SUCCESS`` mark, so there is
nothing to publish afterwards: an interrupted run leaves the earlier versions as
they were.  All access goes through Spark and its Hadoop file system, which
makes layers work on any storage that the cluster can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.operators.stats import with_scalars


def versions(spark: SparkSession, base: str, name: str) -> dict[int, str]:
    """Number and folder of every finished version of a layer, oldest first.

    Of several versions with one number (a batch that was run again) the last by name counts.
    """
    context = spark.sparkContext
    new_path = context._jvm.org.apache.hadoop.fs.Path
    layer = new_path(f"{base}/{name}")
    files = layer.getFileSystem(context._jsc.hadoopConfiguration())
    if not files.exists(layer):
        return {}
    folders = [f.getPath() for f in files.listStatus(layer)]
    done = sorted(f.toString() for f in folders if f.getName().startswith("version=") and files.exists(new_path(f, "_SUCCESS")))
    return {int(f.rsplit("version=", 1)[1].split("-")[0]): f for f in done}


def write_layer(df: DataFrame, base: str, name: str, partition_by: tuple[str, ...] | list[str] = (),
                number: int | None = None) -> str:
    """Write ``df`` as a new Parquet version of layer ``name`` under ``base`` and return its folder.

    ``number`` defaults to one more than the last version's; streams pass their batch number.
    """
    if number is None:
        number = max(versions(df.sparkSession, base, name), default=-1) + 1
    target = f"{base}/{name}/version={number:012d}-{uuid.uuid4().hex[:8]}"
    w = df.write.mode("error")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def read_layer(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the last finished version of layer ``name``."""
    found = versions(spark, base, name)
    if not found:
        raise FileNotFoundError(f"layer {name!r} has no finished version under {base}")
    return spark.read.parquet(found[max(found)])


def read_parts(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    """Read all versions of a layer whose versions add to each other; an absent layer has no rows."""
    found = versions(spark, base, name)
    return spark.read.schema(schema).parquet(*found.values()) if found else spark.createDataFrame([], schema)


def write_geojson(df: DataFrame, feature: str, path: str) -> str:
    """Write a column of GeoJSON features into a new folder, one a line."""
    df.select(F.col(feature).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """(properties, geometry) as text for each feature in files that hold a feature collection or a feature a line."""
    collection = F.from_json("value", "features array<string>")["features"]
    features = F.when(F.get_json_object("value", "$.type") == "FeatureCollection", collection).otherwise(F.filter(F.split("value", "\n"), lambda x: F.trim(x) != ""))
    return spark.read.text(path, wholetext=True).select(F.explode(features).alias("value")).select(
        F.get_json_object("value", "$.properties").alias("properties"), F.get_json_object("value", "$.geometry").alias("geometry"))


def write_keyed_report(df: DataFrame, key: str, path: str) -> str:
    """Write one JSON object with a member for each row, named by ``key``, into a new folder.

    The files hold consecutive parts of the object, so joining them in order of
    their names gives the whole; a small report is a single file.  Rows without a
    key are left out, and keys must differ.
    """
    rows = df.where(F.col(key).isNotNull()).withColumn("_name", F.col(key).cast("string"))
    member = F.to_json(F.create_map("_name", F.struct(*[c for c in df.columns if c != key])), {"ignoreNullFields": "false"})
    comma = F.when(F.col("_name") == F.col("_first"), "").otherwise(",")
    members = with_scalars(rows, rows.agg(F.min("_name").alias("_first"))).select(
        F.lit(1).alias("part"), F.col("_name").alias("name"), F.concat(comma, F.substr(member, F.lit(2), F.length(member) - 2)).alias("value"))
    ends = df.sparkSession.createDataFrame([(0, "", "{"), (2, "", "}")], "part int, name string, value string")
    members.unionByName(ends).orderBy("part", "name").select("value").write.mode("errorifexists").text(path)
    return path
