"""Known answers and properties of panel, report, statistics and evaluation operators.

Inputs are small tables built in the tests, with nulls, ties and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from incidentlake.operators.evaluation import classification_report, regression_report, roc_points
from incidentlake.operators.timeseries import decompose, interval_anomalies
from incidentlake.plans.layers import analytics_panel, dominant_labels, risk_labels
from incidentlake.plans.reports import baseline_forecast, composition, describe, trends
from incidentlake.taxonomy import CATEGORIES, suffix


def panel_rows(spark, values, entity="A", start_year=2020):
    rows = []
    for i, v in enumerate(values):
        y, m = start_year + i // 12, i % 12 + 1
        rows.append((entity, y, m, dt.date(y, m, 1), float(v), 1000))
    return spark.createDataFrame(rows, "entity_code string, year int, month int, period date, total_cases double, population bigint")


def test_rolling_lags_and_changes(spark):
    a = analytics_panel(panel_rows(spark, [2, 4, 6])).orderBy("period").collect()
    assert [r["roll_mean_3"] for r in a] == [None, None, 4.0]
    assert a[2]["roll_std_3"] == pytest.approx(2.0)
    assert [r["lag_1"] for r in a] == [None, 2.0, 4.0]
    b = analytics_panel(panel_rows(spark, [0, 2, 4])).orderBy("period").collect()
    assert [r["pct_change_1"] for r in b] == [None, None, 1.0]


def test_risk_tiers_known_cuts(spark):
    r = risk_labels(analytics_panel(panel_rows(spark, [1, 2, 3, 10]))).orderBy("period").collect()
    assert r[0]["q33"] == pytest.approx(1.99) and r[0]["q66"] == pytest.approx(2.98)
    assert [x["risk_tier"] for x in r] == ["BAJO", "MEDIO", "ALTO", "ALTO"]
    assert [x["increase"] for x in r] == [0, 1, 1, 1]


def test_dominant_ties_go_to_smallest(spark):
    rows = [("A", dt.date(2020, 1, d), 2020, 1, c, "X") for d, c in enumerate(["B", "A", "B", "A"], start=1)]
    gold = spark.createDataFrame(rows, "entity_code string, incident_date date, year int, month int, category string, means string")
    out = dominant_labels(gold).collect()
    assert [(r["dominant_category"], r["category_rows"]) for r in out] == [("A", 2)]


def test_composition_concentration(spark):
    cases = {f"cases_{suffix(c)}": 0.0 for c in CATEGORIES}
    cases.update({"cases_hurtos": 50.0, "cases_lesiones": 30.0, "cases_amenazas": 20.0})
    row = {"entity_code": "A", "year": 2020, "total_cases": 100.0, **cases}
    df = spark.createDataFrame([row])
    out = composition(df).collect()[0]
    assert out["concentration"] == pytest.approx(0.38)
    assert out["dominant"] == "HURTOS"


def test_describe_moments(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = describe(df, ["x"]).collect()[0]
    assert r["skewness"] == pytest.approx(1.763633, rel=1e-5)
    assert r["kurtosis"] == pytest.approx(3.228, rel=1e-3)


def test_trend_classification(spark):
    df = spark.createDataFrame([("A", 2020, 10.0), ("A", 2021, 20.0), ("A", 2022, 30.0), ("B", 2020, 5.0)],
                               "entity_code string, year int, total_cases double")
    out = {r["entity_code"]: r for r in trends(df).collect()}
    a = out["A"]
    assert a["slope"] == pytest.approx(10) and a["r2"] == pytest.approx(1)
    assert a["change_pct"] == pytest.approx(200) and a["volatility"] == pytest.approx(40.8248, rel=1e-5)
    assert a["trend"] == "RISING" and out["B"]["trend"] == "NO_DATA"


def test_baseline_forecast(spark):
    df = spark.createDataFrame([("A", y, w) for y, w in [(2016, 5.0), (2018, 10.0), (2019, 20.0), (2022, 30.0)]]
                               + [("B", None, 3.0), ("C", 2025, 4.0)], "entity_code string, year int, weight double")
    out = {r["entity_code"]: r for r in baseline_forecast(df, 2023).collect()}
    assert out["A"]["forecast"] == pytest.approx(20.0) and out["A"]["n_years"] == 3
    assert "B" not in out and "C" not in out


def test_regression_report_known(spark):
    df = spark.createDataFrame([(1.0, 2.0), (4.0, 2.0)], "actual double, prediction double")
    r = regression_report(df).collect()[0]
    assert r["mae"] == pytest.approx(1.5)
    assert r["mape_plus1"] == pytest.approx(45) and r["mape_max1"] == pytest.approx(75) and r["mape_y"] == pytest.approx(75)


def test_classification_report_matches_brute_force(spark):
    pairs = [("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), ("c", "a"), ("c", "c")]
    df = spark.createDataFrame(pairs, "label string, prediction string")
    rep = {r["class"]: r for r in classification_report(df).collect()}
    f1s = {}
    for c in "abc":
        tp = sum(1 for l, p in pairs if l == c and p == c)
        pp = sum(1 for _, p in pairs if p == c)
        sup = sum(1 for l, _ in pairs if l == c)
        pr, rc = (tp / pp if pp else 0), (tp / sup if sup else 0)
        f1s[c] = (2 * pr * rc / (pr + rc) if pr + rc else 0, sup)
        assert rep[c]["f1"] == pytest.approx(f1s[c][0])
    assert rep["ALL"]["precision"] == pytest.approx(4 / 6)
    assert rep["ALL"]["weighted_f1"] == pytest.approx(sum(f * s for f, s in f1s.values()) / 6)


def test_roc_auc_matches_pairwise_count(spark):
    rows = [(0.1, 0), (0.4, 1), (0.35, 0), (0.8, 1), (0.4, 0), (0.9, 1)]
    df = spark.createDataFrame(rows, "score double, label int")
    auc = roc_points(df).collect()[0]["auc"]
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc == pytest.approx(brute)


def test_decomposition_recovers_line_and_season(spark):
    pattern = [5, -3, 2, 0, -1, 4, -6, 1, 3, -2, 0, -3]
    rows = [(dt.date(2018 + i // 12, i % 12 + 1, 1), 10 + 0.5 * i + pattern[i % 12]) for i in range(48)]
    df = spark.createDataFrame(rows, "period date, total_cases double")
    out = decompose(df).orderBy("period").collect()
    assert all(r["trend"] is None for r in out[:6] + out[-6:])
    for i, r in enumerate(out[6:-6], start=6):
        assert r["trend"] == pytest.approx(10 + 0.5 * i)
        assert r["residual"] == pytest.approx(0, abs=1e-9)
        assert r["seasonal"] == pytest.approx(pattern[i % 12])


def test_interval_anomaly(spark):
    actual = spark.createDataFrame([(dt.date(2020, 1, 1), 110.0)], "period date, actual double")
    bands = spark.createDataFrame([(dt.date(2020, 1, 1), 80.0, 100.0)], "ds date, yhat_lower double, yhat_upper double")
    r = interval_anomalies(actual, bands).collect()[0]
    assert r["status"] == "HIGH" and r["excess_pct"] == pytest.approx(10.0)
