"""Patterns, hot spots, source overlap and standardised risk against reference SQL and their laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from incidentlake.plans import patterns


def test_equal_incidents_pair_up_once(spark):
    schema = "entity_code string, incident_date string, category string, gender string"
    dated = lambda rows: spark.createDataFrame(rows, schema).withColumn("incident_date", F.to_date("incident_date"))
    same = ("31001", "2020-01-02", "AMENAZAS", "MASCULINO")
    police = dated([same] * 3 + [("31001", "2020-01-02", "AMENAZAS", None), ("31001", None, "AMENAZAS", "MASCULINO")])
    records = dated([same] * 4 + [("31001", "2020-01-02", "AMENAZAS", None)]).withColumn("record_id", F.monotonically_increasing_id())
    assert [tuple(r) for r in patterns.source_overlap(police, records).collect()] == [("AMENAZAS", 2020, 4, 5, 3, 1, 2, 60.0)]
    assert patterns.unpaired_open_data(police, records).count() == 2


def test_cells_follow_numbers_as_written(spark):
    city = spark.createDataFrame([("A", 7.115, -73.1231, 1.0), ("A", 7.12, -73.1231, 2.0), ("A", None, 1.0, 1.0)], "category_raw string, latitude double, longitude double, weight double")
    assert sorted((r.cell_lat, r.cell_lon) for r in patterns.hotspots(city).collect()) == [(1423, -14625), (1424, -14625)]
