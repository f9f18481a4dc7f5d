"""Reports read published layers, and exports are read back."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from incidentlake.plans import ingest, models, reports
from incidentlake.plans.layers import Layers
from incidentlake.sources.sinks import read_layer
from incidentlake.streaming.jobs import refresh
from tests.sqlcheck import canon


@pytest.fixture(scope="module")
def published(spark, small_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("layers"))
    rows = {r.layer: r.rows for r in refresh(spark, small_root, out).collect()}
    assert rows["ingest_police_national"] > rows["ingest_police_workbooks"] > 0
    return out


@pytest.mark.parametrize("name", ["entity_trends", "category_summary", "rate_vs_target", "temporal_breakdown", "dashboard_slice_totals", "risk_tier_mix"])
def test_reports_need_no_raw_tables(spark, small_root, published, name):
    job = getattr(reports, name)
    rows = lambda root: sorted((repr(canon(r)) for r in job(spark, root).collect()))
    assert rows(published) == rows(small_root)


def test_refresh_counts_city_duplicates(spark, small_root, published):
    found = read_layer(spark, published, "report_city_duplicates").first()
    assert tuple(found) == (spark.read.parquet(f"{small_root}/city_reports.parquet").count(), ingest.ingest_city_reports(spark, small_root).count())


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_annual_model_beats_last_years_total(spark, data_dir, tmp_path, tables):
    rows = models.annual_model_rows(Layers(spark, os.path.join(data_dir, tables))).cache()
    test = models.annual_scores(rows, f"{tmp_path}/m").where("part = 'TEST'").join(rows.select("entity_code", "year", "prev_total_1"), ["entity_code", "year"])
    errors = test.agg(F.avg(F.abs(F.col("actual") - F.col("prediction"))), F.avg(F.abs(F.col("actual") - F.col("prev_total_1")))).first()
    assert errors[0] < errors[1]
