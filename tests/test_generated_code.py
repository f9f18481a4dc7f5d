"""The costly steps must stay in a form that the JVM compiles, and training data in few partitions."""

from __future__ import annotations

import re

from incidentlake.operators import ml
from incidentlake.plans import ingest
from incidentlake.sources.tables import read_table
from incidentlake.streaming import jobs


def test_police_rows_are_conformed_by_methods_small_enough_to_be_compiled(spark):
    cells = spark.createDataFrame([], "file_name string, row_idx long, cells array<string>").repartition(1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ingest.police_incidents(cells)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", debug.codegenString(plan))]
    assert sizes and max(sizes) < 8000


def test_held_rows_fill_no_more_partitions_than_they_need(spark):
    grouped = spark.range(80).groupBy("id").count().repartition(64, "id")
    held = ml.held(grouped)
    assert held.rdd.getNumPartitions() == 1
    assert sorted(held.collect()) == [(i, 1) for i in range(80)]


def test_streams_keep_their_state_in_no_more_partitions_than_cores(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "200")
    try:
        with jobs.state_per_core(spark):
            assert int(spark.conf.get(name)) == spark.sparkContext.defaultParallelism
        assert spark.conf.get(name) == "200"
    finally:
        spark.conf.set(name, before)


def test_cells_stay_in_place_when_loaded_workbooks_are_left_out(spark, tmp_path):
    cells = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "file_name string, row_idx long")
    (spark.createDataFrame([("a",)], "file_name string").write.parquet(str(tmp_path / "police/version=000000000000-a")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = jobs.not_loaded(cells, str(tmp_path / "police"))
        assert [r.file_name for r in left.collect()] == ["b"]
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reading_a_table_keeps_fused_code_within_what_the_jvm_compiles(spark, small_root):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    read_table(spark, small_root, "police_cells")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
