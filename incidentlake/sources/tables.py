"""Parquet table scans.

Raw inputs live as one Parquet table per name under a root folder.  Scans
select columns up front so that only those columns are read; filters written
after the scan are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from incidentlake.session import compile_all


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; a missing table raises ``FileNotFoundError``."""
    path = table_path(root, name)
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(f"required table {name!r} not found under {root}")
    compile_all(spark)
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
