"""Edge cases of ingestion, splits, crosstabs and series jobs on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incidentlake.operators import timeseries as ts
from incidentlake.plans.analysis import hash_split
from incidentlake.plans.ingest import exposure
from incidentlake.plans.reports import crosstab

POPULATION = "codigo_entidad string, anio string, dato_numerico string, indicador string, unidad_medida string, vintage string"


def test_later_census_counts_whole_and_overlap_is_an_error(spark):
    early = ("31001", "2009", "1.200,00", "De 0 a 4 años", "Hombres", "censo_2018")
    assert [r["population"] for r in exposure(spark.createDataFrame([early], POPULATION)).collect()] == [1200]
    both = [("31001", "2015", "10", "De 0 a 4 años", "Hombres", v) for v in ("censo_2005", "censo_2018")]
    with pytest.raises(Exception, match="overlap"):
        exposure(spark.createDataFrame(both, POPULATION)).collect()


def test_crosstab_fills_every_pair_and_takes_any_text(spark):
    rows = [("a", "x`y"), ("a", "x`y"), ("b", "plain.dot"), ("b", None), (None, "x`y")]
    found = {(r["c"], r["m"]): (r["rows"], r["is_leading"]) for r in crosstab(spark.createDataFrame(rows, "c string, m string"), "c", "m").collect()}
    assert found == {("a", "x`y"): (2, 1), ("a", "plain.dot"): (0, 0), ("b", "x`y"): (0, 0), ("b", "plain.dot"): (1, 1)}


def test_hash_split_keeps_each_class_in_proportion(spark):
    rows = spark.range(3_000).select("id", F.when(F.col("id") < 200, "rare").when(F.col("id") < 2_900, "common").alias("label"))
    split = hash_split(rows, ["id"], "label")
    shares = {r["label"]: r["share"] for r in split.groupBy("label").agg(F.avg((F.col("split") == "TEST").cast("int")).alias("share")).collect()}
    assert set(shares) == {"rare", "common", None} and all(s == pytest.approx(0.2, abs=0.011) for s in shares.values())
    assert split.count() == 3_000


def months(name: str, count: int, first: int = 0) -> list[tuple]:
    return [(name, dt.date(2015 + (first + k) // 12, (first + k) % 12 + 1, 1), float((k * 7) % 11 + 3)) for k in range(count)]


def test_short_series_have_no_stationarity_decision(spark):
    series = spark.createDataFrame(months("long", 60) + months("short", 20), "series string, ds date, y double")
    decision = {r["series"]: r["stationary"] for r in ts.adf(series).collect()}
    assert decision["short"] is None and decision["long"] is not None


def test_horizons_count_from_the_common_end(spark):
    series = spark.createDataFrame(months("full", 60) + months("early", 50), "series string, ds date, y double")
    future = ts.fit_forecasts(series.withColumn("end", F.lit(dt.date(2019, 12, 1))), horizon=12).where("is_future")
    for name in ("full", "early"):
        rows = future.where(F.col("series") == name).orderBy("ds").collect()
        assert [r["horizon"] for r in rows] == list(range(1, 13)) and rows[0]["ds"] == dt.date(2020, 1, 1)
