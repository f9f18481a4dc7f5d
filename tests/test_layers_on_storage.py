"""Layer versions, totals of replayed batches, incremental workbooks and the silhouette over several blocks."""

from __future__ import annotations

import math

import pytest

from incidentlake.operators import ml
from incidentlake.plans.layers import Layers, gold_incidents
from incidentlake.sources.sinks import read_layer, read_parts, versions, write_layer
from incidentlake.streaming import jobs


def test_unfinished_version_is_not_read(spark, tmp_path):
    base = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_layer(spark, base, "totals")
    write_layer(spark.range(3), base, "totals")
    unfinished = write_layer(spark.range(5), base, "totals")
    (tmp_path / "totals" / unfinished.rsplit("/", 1)[1] / "_SUCCESS").unlink()
    assert read_layer(spark, base, "totals").count() == 3
    write_layer(spark.range(7), base, "totals")
    assert read_layer(spark, base, "totals").count() == 7
    assert read_parts(spark, base, "totals", "id long").count() == 10


def test_replayed_batch_counts_once(spark, tmp_path):
    base, schema = str(tmp_path), "k string, cases double"
    batches = [spark.createDataFrame(rows, schema) for rows in ([("a", 1.0), ("b", 2.0)], [("a", 5.0)])]
    for epoch in (0, 0, 1, 1):
        jobs.add_batch(batches[epoch], ["k"], base, "sums", schema, epoch)
    assert sorted(map(tuple, read_layer(spark, base, "sums").collect())) == [("a", 6.0), ("b", 2.0)]
    assert list(versions(spark, base, "sums")) == [0, 1]


def test_workbook_without_kept_rows_is_loaded_once(spark, tmp_path):
    # An invented workbook that holds nothing but a title.
    cells = spark.createDataFrame([("2019_amenazas_x.xlsx", 0, ["TITLE", None])], "file_name string, row_idx long, cells array<string>")
    target = str(tmp_path / "police")
    assert [jobs.ingest_new_workbooks(cells, target) for _ in range(2)] == [1, 0]
    assert jobs.read_incremental(spark, target).count() == 0


@pytest.mark.parametrize("block_points", [7, 2048])
def test_silhouette_over_blocks_matches_definition(spark, monkeypatch, block_points):
    monkeypatch.setattr(ml, "BLOCK_POINTS", block_points)
    rows = [(i % 3 if i else 9, float(i % 3 * 4 + i % 5), float(i * i % 7)) for i in range(40)]
    got = ml.silhouette(spark.createDataFrame(rows, "cluster int, x double, y double"), ["x", "y"]).first()[0]
    scores = []
    for i, (own, *p) in enumerate(rows):
        apart = {c: [math.dist(p, q) for j, (d, *q) in enumerate(rows) if d == c and j != i] for c in {r[0] for r in rows}}
        mine = apart.pop(own)
        a, b = (sum(mine) / len(mine) if mine else None), min(sum(d) / len(d) for d in apart.values())
        scores.append((b - a) / max(a, b) if mine and max(a, b) > 0 else 0.0)
    assert got == pytest.approx(sum(scores) / len(scores))


def test_later_filters_do_not_parse_text_again(spark, small_root):
    L = Layers(spark, small_root, materialize=False)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    dated = "incident_date IS NOT NULL"
    assert plan(L.open_data.where(dated)).count("from_json(") == 1
    assert plan(L.police.where(dated)).count("regexp_extract(") == plan(L.police).count("regexp_extract(")


def test_incidents_need_only_open_data_that_rules_name(spark, small_root):
    L = Layers(spark, small_root, materialize=False)
    whole = gold_incidents(L.police, L.open_data, L.holidays)
    assert L.supplements.count() < L.open_data.count()
    assert L.gold.exceptAll(whole).isEmpty() and whole.exceptAll(L.gold).isEmpty()


def test_refresh_reads_written_layers_instead_of_raw_tables(spark, small_root, tmp_path, monkeypatch):
    read, write = {}, jobs.write_layer
    monkeypatch.setattr(jobs, "write_layer", lambda df, out, name, *rest: (read.update({name: df.inputFiles()}), write(df, out, name, *rest)))
    monkeypatch.setattr(jobs, "write_quality_reports", lambda *_: None)
    wanted = ("ingest_police_workbooks", "ingest_open_data_records", "build_gold_incidents")
    monkeypatch.setattr(jobs, "LAYER_ORDER", [x for x in jobs.LAYER_ORDER if x[0] in wanted])
    jobs.refresh(spark, small_root, str(tmp_path))
    assert any("police_cells" in f for f in read["ingest_police_workbooks"])
    assert not any("police_cells" in f or "open_data_records.parquet" in f for f in read["build_gold_incidents"])
