"""Known answers of the link catalog, pending downloads and feature preparation on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incidentlake.plans.analysis import collapse_rare, label_codes, standardize

PAGE = """<html><link rel="next" href="?page=2"><table><tr><td>menu</td><td>x</td><td><a href="/no">no</a></td></tr></table>
<div class="table-responsive"><table><tr><th>Delito</th><th>Año</th><th></th></tr>
<tr><td> Hurto a personas </td><td>2021</td><td><a href="/other.pdf">pdf</a> <a class="file-link" href="files/a.xlsx?v=1">xlsx</a></td></tr>
<tr><td>Extorsión</td><td>2022</td><td><a href="/b.xlsx">xlsx</a></td></tr>
<tr><td>No link</td><td>2022</td><td>-</td></tr>
<tr><td>two cells</td><td><a href="/c.xlsx">xlsx</a></td></tr></table></div></html>"""


def test_rare_classes_codes_and_scales(spark):
    rows = spark.createDataFrame([("b", 1.0)] * 3 + [("a", 4.0)] * 2 + [("c", None)] + [(None, 4.0)] * 2, "label string, x double")
    kept = collapse_rare(rows, "label", min_count=2, out="kept").groupBy("label", "kept").count()
    assert {tuple(r) for r in kept.collect()} == {("b", "b", 3), ("a", "a", 2), ("c", "OTROS", 1), (None, None, 2)}
    assert {r["value"]: r["code"] for r in label_codes(rows, "label").collect()} == {"a": 0, "b": 1, "c": 2, None: 3}
    scaled = standardize(rows, ["x"], F.col("label").isin("a", "b")).where("label = 'a'").first()["x_z"]
    assert scaled == pytest.approx((4 - 2.2) / 2.16 ** 0.5)
    assert standardize(rows, ["x"], F.col("label") == "b").where("label = 'a'").first()["x_z"] == 3.0
