"""Known-answer tests of the column expressions on small rows built here (odd values included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from incidentlake.functions.codes import normalize_code, prefix_short_code, strip_code_suffix
from incidentlake.functions.dates import month_number, normalize_time, parse_mixed_date, split_ordinal_label
from incidentlake.functions.numbers import clean_coordinate, parse_locale_number, to_number
from incidentlake.functions.text import normalize_header, normalize_missing, slugify
from incidentlake.plans.ingest import life_stage, split_legal_reference


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_code(spark):
    got = one_col(spark, ["68755000", "68001", "5001.0", None, " 31001000.0 "], normalize_code)
    assert got == ["68755", "68001", "05001", "00000", "31001"]


def test_strip_code_suffix(spark):
    assert one_col(spark, ["68001000", "68001"], strip_code_suffix) == ["68001", "68"]


def test_prefix_short_code(spark):
    df = spark.createDataFrame([("076", "05"), ("31001", "31"), ("76", None)], "c string, d string")
    got = [r[0] for r in df.select(normalize_code(prefix_short_code(F.col("c"), F.col("d")))).collect()]
    assert got == ["05076", "31001", "00076"]


def test_parse_locale_number(spark):
    assert one_col(spark, ["1.234,50", "1.235,50", "23.425,63", None, "x"], parse_locale_number) == [
        1234, 1236, 23426, None, None]


def test_coordinates(spark):
    assert one_col(spark, ["7,12", "90", "91", "x", None], lambda c: clean_coordinate(c, True)) == [
        7.12, 90.0, None, None, None]
    assert one_col(spark, ["-181.5", "-73,1"], lambda c: clean_coordinate(c, False)) == [None, -73.1]


def test_parse_mixed_date(spark):
    got = one_col(spark, ["03/01/2003", "2003-01-03T00:00:00.000", "01/13/2012", "31/02/2020", "6/1/2010 10:30",
                          None, "junk", "2020-02-30"], parse_mixed_date)
    assert got == [dt.date(2003, 1, 3), dt.date(2003, 1, 3), dt.date(2012, 1, 13), None, dt.date(2010, 1, 6),
                   None, None, None]


def test_month_and_weekday_labels(spark):
    assert one_col(spark, ["01. ENERO", "setiembre", "Septiembre", "x", "13. X"], month_number) == [1, 9, 9, None, 13]
    got = one_col(spark, ["05. VIERNES", "lunes"], split_ordinal_label)
    assert [(r["num"], r["name"]) for r in got] == [(5, "VIERNES"), (None, "LUNES")]


def test_normalize_time(spark):
    got = one_col(spark, ["14:30:00", "2:05", "2:05 PM", "12:10 AM", "25:00", "junk", None], normalize_time)
    assert got == ["14:30:00", "02:05:00", "14:05:00", "00:10:00", None, None, None]


def test_missing_tokens_and_numbers(spark):
    got = one_col(spark, [None, "-", " no reporta ", "NO REPOTADO", "", "Arma de fuego"], normalize_missing)
    assert got == ["NO REPORTADO"] * 4 + ["", "ARMA DE FUEGO"]
    got = one_col(spark, ["", "x"], lambda c: normalize_missing(c, empty_is_missing=True))
    assert got == ["NO REPORTADO", "X"]
    assert one_col(spark, ["1", "1.0", " 1 ", None, "abc", "nan"], to_number) == [1.0, 1.0, 1.0, None, None, None]


def test_header_and_slug(spark):
    got = one_col(spark, ["*Código_Dane ", "MUNICIPIO  HECHO", "Género"], normalize_header)
    assert got == ["CODIGO DANE", "MUNICIPIO HECHO", "GENERO"]
    assert one_col(spark, ["Violencia intrafamiliar", "  Extorsión!! "], slugify) == [
        "Violencia_intrafamiliar", "Extorsion"]


def test_life_stage_and_article(spark):
    got = one_col(spark, ["6", "7", "18", "19", "60", "-1", "34.0", "N/A", None], life_stage)
    assert got == ["01. PRIMERA INFANCIA", "02. INFANCIA", "03. ADOLESCENCIA", "04. JOVENES", "06. PERSONA MAYOR",
                   "NO REPORTADO", "05. ADULTEZ", "NO REPORTADO", "NO REPORTADO"]
    df = spark.createDataFrame([("Articulo 9. Texto",), ("Texto",), ("  ",), (None,)], "v string")
    art, cond = split_legal_reference(F.col("v"))
    assert [tuple(r) for r in df.select(art, cond).collect()] == [
        ("ARTICULO 9", "Texto"), (None, "Texto"), (None, None), (None, None)]
