"""Reports on the sources: reference SQL where it states the result, and laws that tie reports to layers."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from incidentlake.plans import audits, ingest, layers

JOBS = ["build_population_structure", "backfill_report", "victim_group_rates", "reconcile_city_police", "nowcast_recent_months"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_police_row_is_kept_or_removed_once(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    report = {r.file_name: r for r in audits.police_rejection_report(spark, root).collect()}
    kept = {r.file_name: r["count"] for r in ingest.ingest_police_workbooks(spark, root).groupBy("file_name").count().collect()}
    files = {r.file_name for r in spark.read.parquet(f"{root}/police_cells.parquet").select("file_name").distinct().collect()}
    assert set(report) == files
    for name, r in report.items():
        assert r.kept == kept.get(name, 0)
        assert r.data_rows == r.removed_department + r.removed_age + r.removed_gender + r.removed_weight + r.kept


def test_rejection_rules_apply_in_order(spark):
    header = ["DEPARTAMENTO", "MUNICIPIO", "CODIGO DANE", "FECHA HECHO", "GENERO", "EDAD", "CANTIDAD", None]
    rows = [["ALTOLLANO", "A", "31001", "01/02/2020", "MASCULINO", "ADULTOS", "1", None], ["OTRO", None, None, None, None, None, None, None],
            ["ALTOLLANO", None, None, None, None, "-", None, None], ["ALTOLLANO", None, None, None, None, "ADULTOS", None, None],
            ["ALTOLLANO", None, None, None, "FEMENINO", "ADULTOS", "x", None], [None] * 7 + ["note"], ["TOTAL", None, None, None, None, None, "4", None]]
    cells = [("2020_amenazas.xlsx", 10 + i, r) for i, r in enumerate([header, *rows])] + [("2021_empty.xlsx", 3, [None, None])]
    report = {r.file_name: tuple(r)[1:] for r in ingest.police_rejections(spark.createDataFrame(cells, "file_name string, row_idx long, cells array<string>")).collect()}
    assert report == {"2020_amenazas.xlsx": (1, 6, 2, 1, 1, 1, 1), "2021_empty.xlsx": (0, 0, 0, 0, 0, 0, 0)}


def test_backfill_explains_the_size_of_the_gold_layer(spark, small_root):
    effect = audits.backfill_report(spark, small_root).agg(F.sum("rows_appended") - F.sum("rows_replaced")).first()[0]
    assert layers.build_gold_incidents(spark, small_root).count() == ingest.ingest_police_workbooks(spark, small_root).count() + effect


def test_outer_rings_keep_numbers_as_written(spark, small_root):
    ring, hole = "[[-73.90,6.81],[-73.8,6.8],[1e1,6.9],[-73.90,6.81]]", "[[1,2],[3,4],[1,2]]"
    rows = [("31001", "31", '{"type": "Polygon", "coordinates": [%s, %s]}' % (ring.replace(",", ", "), hole)), ("31002", "31", None),
            ("31003", "31", '{"coordinates":[[%s],[%s,%s]],"type":"MultiPolygon"}' % (hole, ring, hole)), ("05001", "05", '{"type":"Polygon","coordinates":[%s]}' % hole)]
    found = ingest.outer_rings(spark.createDataFrame(rows, "mpio_ccnct string, dpto_ccdgo string, geometry string")).collect()
    assert sorted(map(tuple, found)) == [("31001", 0, ring), ("31003", 0, hole), ("31003", 1, ring)]
    parts = {r.entity_code: r["count"] for r in audits.polygon_parts_rings(spark, small_root).groupBy("entity_code").count().collect()}
    assert parts == {r.entity_code: r.n_parts for r in ingest.ingest_geography(spark, small_root).where("n_parts > 0").collect()}


def test_nowcast_grows_known_cases_by_what_older_months_gained(spark):
    day = lambda m: dt.datetime(2025, m, 15)
    record = lambda month, n: json.dumps({"fecha_hecho": f"2025-{month:02d}-03", "cod_muni": "31001", "cantidad": n})
    rows = [(1, "amenazas.json", day(9), record(9, 4)), (2, "amenazas.json", day(10), record(9, 2)), (3, "amenazas.json", day(10), record(10, 10)),
            (4, "amenazas.json", dt.datetime(2025, 12, 1), record(10, 7)), (5, "amenazas.json", day(10), record(9, 4))]
    found = {r.period.month: (r.age, r.known, r.expected, r.final) for r in audits.nowcast(spark.createDataFrame(rows, "record_id long, file_name string, loaded_at timestamp, record string")).collect()}
    assert found == {9: (1, 6.0, 6.0, 6.0), 10: (0, 10.0, 15.0, 17.0)}
