"""Spark session settings used by the command-line entry points and the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "incidentlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, ANSI mode, AQE and no UI.

    On a cluster ``master`` is left to ``spark-submit``; ``shuffle_partitions``
    should then be sized so that one shuffle partition holds roughly
    100-200 MB of the largest aggregate input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def compile_all(spark: SparkSession) -> None:
    """Let Spark split up generated code that the JVM would only interpret.

    HotSpot never compiles a method of more than 8,000 bytes of code.  Spark fuses
    the conforming of a row with what follows, such as a sum by month, into one
    method that may be longer, and then each row takes many times as long.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage, as configured on the cluster.

    ``spark.checkpoint.dir`` names a folder every executor can reach.  Only a
    local run may leave it unset and gets a fresh local folder; a cluster's
    executors would each write to their own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="incidentlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), name)
