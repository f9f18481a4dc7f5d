"""Gold layers: the incident table every consumer reads, and the panels built on it.

``Layers(spark, root)`` wires the jobs together lazily: each attribute is a
DataFrame plan built once per instance, so a report that needs the panel and
the incidents shares one definition of each (and Spark reuses identical
exchanges inside one query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlake.functions.dates import calendar_flags
from incidentlake.functions.numbers import cyclic_cos, cyclic_sin, log1p_or_null, rate_per
from incidentlake.functions.text import NOT_REPORTED
from incidentlake.operators.windows import increase_flag, lag_of, ordered, pct_change, rolling, trailing_mean
from incidentlake.plans import ingest
from incidentlake.session import checkpoint_dir
from incidentlake.sources.sinks import read_layer, versions
from incidentlake.sources.tables import read_table
from incidentlake.sources.workbooks import file_stem, map_category
from incidentlake.taxonomy import BACKFILL_RULES, CATEGORIES, CYBER_CATEGORY, RISK_TIERS, suffix

GOLD_COLUMNS = ["origin", "source_id", "entity_code", "incident_date", "year", "month", "day", "category",
                "means", "gender", "age_group", "weight", "weekday", "is_weekend", "is_holiday", "holiday_name",
                "is_working_day", "is_month_end"]

CASE_COLUMNS = [f"cases_{suffix(c)}" for c in CATEGORIES]


# ---------------------------------------------------------------- gold incidents

def _rules_frame(spark: SparkSession, rules) -> DataFrame:
    return spark.createDataFrame([(c, int(y), m) for c, y, m in rules], "category string, year int, mode string")


def _as_facts(police: DataFrame, open_data: DataFrame):
    p = police.select(
        F.lit("POLICIA").alias("origin"),
        F.concat_ws("#", F.col("file_name"), F.col("row_idx").cast("string")).alias("source_id"),
        "entity_code", "incident_date", "category", "means", "gender", "age_group", "weight")
    o = open_data.select(
        F.lit("DATOS_ABIERTOS").alias("origin"), F.col("record_id").cast("string").alias("source_id"),
        "entity_code", "incident_date", "category", "means", "gender",
        F.lit(None).cast("string").alias("age_group"), "weight")
    return p, o


def backfill(police: DataFrame, open_data: DataFrame, rules=BACKFILL_RULES) -> DataFrame:
    """Police facts with open-data slices appended or substituted per (category, year) rule.

    A replace rule whose open-data slice is empty leaves the police slice
    alone.  Rules are a tiny broadcast table; the emptiness test is a
    distinct of slice keys, never a driver-side count.
    """
    spark = police.sparkSession
    p, o = _as_facts(police, open_data)
    r = F.broadcast(_rules_frame(spark, rules))
    slices = (o.withColumn("_y", F.year("incident_date"))
              .join(r.withColumnRenamed("year", "_y"), ["category", "_y"], "inner"))
    replaced = slices.filter(F.col("mode") == "replace").select("category", "_y").distinct()
    kept = (p.withColumn("_y", F.year("incident_date"))
            .join(F.broadcast(replaced), ["category", "_y"], "left_anti"))
    return kept.drop("_y").unionByName(slices.drop("_y", "mode"))


def backfill_effects(police: DataFrame, open_data: DataFrame, rules=BACKFILL_RULES) -> DataFrame:
    """Rows and cases of the police slice of each rule, of what open data adds, and of what that replaces."""
    slices = _rules_frame(police.sparkSession, rules).withColumn("mode", F.upper("mode"))
    for side, facts in (("police", police), ("appended", open_data)):
        sums = facts.groupBy("category", F.year("incident_date").alias("year")).agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), F.sum("weight").alias(f"{side}_cases"))
        slices = slices.join(sums, ["category", "year"], "left")
    slices = slices.fillna(0)
    replaced = lambda c: F.when((F.col("mode") == "REPLACE") & (F.col("appended_rows") > 0), F.col(c)).otherwise(F.lit(0))
    return slices.select("category", "year", "mode", "police_rows", "police_cases", F.col("appended_rows").alias("rows_appended"),
                         F.col("appended_cases").alias("cases_appended"), replaced("police_rows").alias("rows_replaced"), replaced("police_cases").alias("cases_replaced"))


def with_calendar(facts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar parts, weekend/month-end flags and holiday flag and name."""
    cal = calendar_flags(F.col("incident_date"))
    h = F.broadcast(holidays.select(F.col("holiday_date").alias("incident_date"), "holiday_name"))
    df = facts.join(h, "incident_date", "left").withColumns(cal)
    is_holiday = F.when(F.col("holiday_name").isNotNull(), 1).otherwise(0)
    working = F.when(F.col("incident_date").isNotNull() & (F.col("weekday") < 5) & (is_holiday == 0), 1).otherwise(0)
    return df.withColumns({"is_holiday": is_holiday, "is_working_day": working})


def gold_incidents(police: DataFrame, open_data: DataFrame, holidays: DataFrame, rules=BACKFILL_RULES) -> DataFrame:
    return with_calendar(backfill(police, open_data, rules), holidays).select(*GOLD_COLUMNS)


# ---------------------------------------------------------------- panels

def monthly_panel(gold: DataFrame, ents: DataFrame, expo: DataFrame, settlements: DataFrame,
                  categories=CATEGORIES) -> DataFrame:
    """Entity x month panel over every entity of the dimension.

    Incidents are summed by category first (partial aggregation absorbs hot
    entities); the small result is then turned into columns.  An entity without
    incidents keeps one row with null period and zero counts.
    """
    dim = F.broadcast(ents.select("entity_code", "entity_name", "area_km2"))
    inc = gold.filter(F.col("incident_date").isNotNull()).join(dim.select("entity_code"), "entity_code", "left_semi")
    keys, days = ["entity_code", "year", "month"], ["weekend_rows", "holiday_rows", "working_day_rows"]
    by_category = inc.groupBy(*keys, "category").agg(
        F.sum("weight").alias("cases"), F.count(F.lit(1)).alias("rows"),
        F.sum("is_weekend").alias("weekend_rows"), F.sum("is_holiday").alias("holiday_rows"), F.sum("is_working_day").alias("working_day_rows"))
    agg = by_category.groupBy(*keys).agg(
        F.sum("cases").alias("total_cases"),
        *[F.sum(F.when(F.col("category") == c, F.col("cases")).otherwise(0.0)).alias(f"cases_{suffix(c)}") for c in categories],
        F.sum(F.col("rows") - F.col("weekend_rows")).alias("weekday_rows"), *[F.sum(c).alias(c) for c in days])
    panel = agg.join(dim, "entity_code", "right")
    zero = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ["total_cases"] + [f"cases_{suffix(c)}" for c in categories]}
    zero.update({c: F.coalesce(F.col(c), F.lit(0)).cast("long")
                 for c in ["weekday_rows", "weekend_rows", "holiday_rows", "working_day_rows"]})
    panel = panel.withColumns(zero)
    pop = ingest.exposure_by_year(expo)
    panel = panel.join(pop, ["entity_code", "year"], "left")
    sett = F.broadcast(settlements.select("entity_code", "n_settlements"))
    panel = panel.join(sett, "entity_code", "left")
    density = F.when((F.col("area_km2") > 0) & F.col("population").isNotNull(),
                     F.col("population") / F.col("area_km2"))
    return panel.select(
        "entity_code", "entity_name", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.make_date(F.col("year"), F.col("month"), F.lit(1)).alias("period"),
        "total_cases", *[f"cases_{suffix(c)}" for c in categories],
        F.col("population").cast("long").alias("population"), "area_km2", density.alias("population_density"),
        F.coalesce(F.col("n_settlements"), F.lit(0)).cast("long").alias("n_settlements"),
        "weekday_rows", "weekend_rows", "holiday_rows", "working_day_rows")


def analytics_panel(panel: DataFrame) -> DataFrame:
    """Monthly panel rows with a period, plus rates, cyclic month and row-basis lag features."""
    df = panel.filter(F.col("period").isNotNull())
    w = ordered("entity_code", "period")
    cols = {
        "rate_total": rate_per(F.col("total_cases"), F.col("population")),
        "month_sin": cyclic_sin(F.col("month")),
        "month_cos": cyclic_cos(F.col("month")),
    }
    for k in (1, 3, 12):
        cols[f"lag_{k}"] = lag_of("total_cases", k, w).cast("double")
    for n in (3, 12):
        cols[f"roll_mean_{n}"] = rolling("total_cases", n, w, "mean")
        cols[f"roll_std_{n}"] = rolling("total_cases", n, w, "std")
    df = df.withColumns(cols)
    return df.withColumns({f"pct_change_{k}": pct_change(F.col("total_cases"), F.col(f"lag_{k}"))
                           for k in (1, 3, 12)})


ANALYTICS_COLUMNS = ["entity_code", "year", "month", "period", "total_cases", "population", "rate_total",
                     "month_sin", "month_cos", "lag_1", "lag_3", "lag_12", "roll_mean_3", "roll_std_3",
                     "roll_mean_12", "roll_std_12", "pct_change_1", "pct_change_3", "pct_change_12"]


def tier_cuts(df: DataFrame, value: str = "total_cases", probs=(0.33, 0.66)) -> DataFrame:
    """One-row table of exact interpolated quantiles used as tier cut-offs."""
    return df.agg(F.percentile(F.col(value), list(probs)).alias("_q")).select(
        F.col("_q")[0].alias("q33"), F.col("_q")[1].alias("q66"))


def tier_of(value, q33, q66, labels=RISK_TIERS):
    """Low up to q33, medium up to q66, else high; upper bounds inclusive (null -> middle)."""
    return (F.when(value <= q33, labels[0]).when(value <= q66, labels[1])
            .when(value > q66, labels[2]).otherwise(labels[1]))


def risk_labels(analytics: DataFrame) -> DataFrame:
    """Risk tier from global quantiles of cases, and whether cases rose from the previous row."""
    cuts = tier_cuts(analytics)
    df = analytics.crossJoin(F.broadcast(cuts))
    return df.withColumns({
        "risk_tier": tier_of(F.col("total_cases"), F.col("q33"), F.col("q66")),
        "increase": F.when(F.col("pct_change_1") > 0, 1).otherwise(0),
    })


def dominant_labels(gold: DataFrame) -> DataFrame:
    """Per observed entity-month: most frequent category and means by row count (ties -> smallest)."""
    inc = gold.filter(F.col("incident_date").isNotNull())
    keys = ["entity_code", "year", "month"]
    def dominant(col: str, name: str, count_name: str) -> DataFrame:
        counts = inc.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col(col).alias("v"))).alias("b"))
        return best.select(*keys, F.col("b.v").alias(name), (-F.col("b.neg")).cast("long").alias(count_name))
    cat = dominant("category", "dominant_category", "category_rows")
    means = dominant("means", "dominant_means", "means_rows")
    return cat.join(means, keys, "full").select(*keys, "dominant_category", "category_rows", "dominant_means", "means_rows")


def annual_panel(panel: DataFrame, categories=CATEGORIES) -> DataFrame:
    df = panel.filter(F.col("year").isNotNull())
    sums = ["total_cases"] + [f"cases_{suffix(c)}" for c in categories]
    agg = df.groupBy("entity_code", "year").agg(
        F.count(F.lit(1)).alias("months_observed"),
        *[F.sum(c).alias(c) for c in sums],
        F.avg("population").alias("population"),
        F.max("area_km2").alias("area_km2"),
        F.avg("population_density").alias("population_density"))
    rates = {"rate_total": rate_per(F.col("total_cases"), F.col("population"))}
    rates.update({f"rate_{suffix(c)}": rate_per(F.col(f"cases_{suffix(c)}"), F.col("population")) for c in categories})
    return agg.withColumns(rates)


ANNUAL_COLUMNS = ["entity_code", "year", "months_observed", "total_cases"] + CASE_COLUMNS + [
    "population", "area_km2", "population_density", "rate_total", "rate_hurtos", "rate_homicidios", "rate_lesiones"]


def regional_series(panel: DataFrame, expo: DataFrame, ents: DataFrame) -> DataFrame:
    """One monthly series for the region: cases, regional population, rate, lags and changes.

    The series has one row per month, so its window has no partition key; it
    is bounded by the number of months, not by the data volume.
    """
    monthly = (panel.filter(F.col("period").isNotNull())
               .groupBy("period").agg(F.sum("total_cases").alias("total_cases")))
    regional = expo.join(F.broadcast(ents.select("entity_code")), "entity_code", "left_semi")
    pop = regional.groupBy("year").agg(F.sum("population").alias("population"))
    df = monthly.withColumns({"year": F.year("period"), "month": F.month("period")}).join(F.broadcast(pop), "year", "left")
    w = Window.orderBy("period")
    cols = {"rate": rate_per(F.col("total_cases"), F.col("population"))}
    for k in (1, 3, 12):
        cols[f"lag_{k}"] = F.lag("total_cases", k).over(w).cast("double")
    for n in (3, 12):
        cols[f"roll_mean_{n}"] = rolling("total_cases", n, w, "mean")
    df = df.withColumns(cols)
    df = df.withColumns({
        "pct_change_1": pct_change(F.col("total_cases"), F.col("lag_1")),
        "pct_change_12": pct_change(F.col("total_cases"), F.col("lag_12")),
        "month_sin": cyclic_sin(F.col("month")), "month_cos": cyclic_cos(F.col("month")),
    })
    return df.select("period", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                     "total_cases", F.col("population").cast("long").alias("population"), "rate",
                     "lag_1", "lag_3", "lag_12", "roll_mean_3", "roll_mean_12", "pct_change_1", "pct_change_12",
                     "month_sin", "month_cos")


def entity_features(panel: DataFrame, categories=CATEGORIES) -> DataFrame:
    """One feature row per entity over the whole period (entities without incidents included)."""
    sums = ["total_cases"] + [f"cases_{suffix(c)}" for c in categories]
    agg = panel.groupBy("entity_code").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.avg("population").alias("population"),
        F.max("area_km2").alias("area_km2"),
        F.max("n_settlements").alias("n_settlements"))
    def per_area(x):
        return F.when(F.col("area_km2").isNotNull() & (F.col("area_km2") != 0), x / F.col("area_km2"))
    denom = F.when(F.col("total_cases") == 0, F.lit(1.0)).otherwise(F.col("total_cases"))
    density = per_area(F.col("population"))
    cols = {
        "rate_total": rate_per(F.col("total_cases"), F.col("population")),
        "cases_per_km2": per_area(F.col("total_cases")),
        "settlements_per_km2": per_area(F.col("n_settlements").cast("double")),
        "population_density": density,
    }
    cols.update({f"share_{suffix(c)}": F.col(f"cases_{suffix(c)}") / denom for c in categories})
    cols.update({"log_population": log1p_or_null(F.col("population")), "log_density": log1p_or_null(density),
                 "log_area": log1p_or_null(F.col("area_km2")), "log_total": log1p_or_null(F.col("total_cases"))})
    return agg.withColumns(cols)


ENTITY_FEATURE_COLUMNS = ["entity_code", "total_cases", "population", "rate_total", "area_km2", "cases_per_km2",
                          "settlements_per_km2", "share_hurtos", "share_lesiones", "share_violencia_intrafamiliar",
                          "log_population", "log_density", "log_area", "log_total"]


def event_dataset(gold: DataFrame, analytics: DataFrame) -> DataFrame:
    """Each incident with its entity-month context and a gender/age profile label."""
    ctx = analytics.select("entity_code", "year", "month",
                           F.col("total_cases").alias("total_cases_ctx"),
                           F.col("rate_total").alias("rate_total_ctx"),
                           F.col("lag_1").alias("lag_1_ctx"))
    df = gold.join(ctx, ["entity_code", "year", "month"], "left")
    profile = F.concat_ws("_", F.coalesce(F.col("gender"), F.lit(NOT_REPORTED)),
                          F.coalesce(F.col("age_group"), F.lit(NOT_REPORTED)))
    return df.withColumns({"profile": profile,
                           "month_sin": F.when(F.col("month").isNotNull(), cyclic_sin(F.col("month"))),
                           "month_cos": F.when(F.col("month").isNotNull(), cyclic_cos(F.col("month")))})


EVENT_COLUMNS = ["origin", "source_id", "entity_code", "year", "month", "category", "means", "gender", "age_group",
                 "profile", "month_sin", "month_cos", "total_cases_ctx", "rate_total_ctx", "lag_1_ctx"]


def dashboard_facts(gold: DataFrame, city: DataFrame, open_data: DataFrame, ents: DataFrame,
                    expo: DataFrame, targets: DataFrame) -> DataFrame:
    """Police (gold), city and cyber incidents in one tagged fact view with name, population and targets."""
    police = gold.select(F.lit("POLICIA").alias("source"), "source_id",
                         "entity_code", "incident_date", "year", "category", "weight")
    cty = city.select(F.lit("CIUDAD").alias("source"), F.col("report_no").cast("string").alias("source_id"),
                      "entity_code", "incident_date", "year", F.col("category_raw").alias("category"), "weight")
    cyber = open_data.filter(F.col("category") == CYBER_CATEGORY).select(
        F.lit("CIBER").alias("source"), F.col("record_id").cast("string").alias("source_id"),
        "entity_code", "incident_date", F.col("year").cast("int").alias("year"), "category", "weight")
    facts = police.unionByName(cty, allowMissingColumns=True).unionByName(cyber, allowMissingColumns=True)
    pop = ingest.exposure_by_year(expo)
    df = (facts.join(F.broadcast(ents.select("entity_code", "entity_name")), "entity_code", "left")
          .join(F.broadcast(pop), ["entity_code", "year"], "left")
          .join(F.broadcast(targets), "year", "left"))
    return df.select("source", "source_id", "entity_code", "entity_name", "incident_date", "year", "category",
                     F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"),
                     F.col("population").cast("long").alias("population"), "term",
                     "target_homicides", "target_thefts", "target_injuries")


def calendar_basis(panel: DataFrame) -> DataFrame:
    """Each entity's span of months zero-filled, with lags measured in calendar months."""
    df = panel.filter(F.col("period").isNotNull()).select("entity_code", "period", "total_cases")
    span = df.groupBy("entity_code").agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    months = span.select("entity_code", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("period"))
    filled = (months.join(df, ["entity_code", "period"], "left")
              .withColumns({"filled": F.when(F.col("total_cases").isNull(), 1).otherwise(0),
                            "total_cases": F.coalesce(F.col("total_cases"), F.lit(0.0))}))
    w = ordered("entity_code", "period")
    filled = filled.withColumns({f"cal_lag_{k}": F.lag("total_cases", k).over(w) for k in (1, 3, 12)})
    return filled.withColumn("cal_pct_change_1", pct_change(F.col("total_cases"), F.col("cal_lag_1")))


def dominant_trailing(dominant: DataFrame) -> DataFrame:
    """Lags 1-3 of dominant-category counts and the trailing mean of up to three earlier rows."""
    w = ordered("entity_code", ["year", "month"])
    cols = {f"lag_{k}": F.lag("category_rows", k).over(w) for k in (1, 2, 3)}
    cols["trailing_mean"] = trailing_mean("category_rows", 3, w)
    return dominant.withColumns(cols)


def next_month_rows(dominant: DataFrame) -> DataFrame:
    """One scoring row per entity for the month after its latest observed month."""
    w = ordered("entity_code", [F.col("year").desc(), F.col("month").desc()])
    ranked = dominant.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 3)
    agg = ranked.groupBy("entity_code").agg(
        F.max(F.when(F.col("_rn") == 1, F.struct("year", "month"))).alias("latest"),
        F.max(F.when(F.col("_rn") == 1, F.col("category_rows"))).alias("lag_1"),
        F.max(F.when(F.col("_rn") == 2, F.col("category_rows"))).alias("lag_2"),
        F.max(F.when(F.col("_rn") == 3, F.col("category_rows"))).alias("lag_3"))
    nxt = F.add_months(F.make_date(F.col("latest.year"), F.col("latest.month"), F.lit(1)), 1)
    lags = [F.col("lag_1"), F.col("lag_2"), F.col("lag_3")]
    n = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in lags)
    s = sum(F.coalesce(c, F.lit(0)) for c in lags)
    return agg.select(
        "entity_code", F.year(nxt).alias("next_year"), F.month(nxt).alias("next_month"),
        F.col("lag_1").cast("long").alias("lag_1"), F.col("lag_2").cast("long").alias("lag_2"),
        F.col("lag_3").cast("long").alias("lag_3"),
        F.when(n > 0, s.cast("double") / n).alias("trailing_mean"),
        cyclic_sin(F.month(nxt)).alias("month_sin"), cyclic_cos(F.month(nxt)).alias("month_cos"))


# ---------------------------------------------------------------- wiring

class Layers:
    """Wiring of every layer over the raw tables under ``root``.

    With ``materialize=True`` (the default) the gold incident table and the
    monthly panel are checkpointed to the shared checkpoint folder the first
    time they are needed: every report that reads them in several branches
    then scans the written layer instead of re-running ingestion per branch.
    With ``materialize=False`` everything stays a lazy plan.

    ``root`` may also be a folder of published layers (see the layer refresh).
    They are then read as they are, with column pruning and filters down to the
    files, and no raw table is touched.
    """

    def __init__(self, spark: SparkSession, root: str, materialize: bool = True):
        self.spark = spark
        self.root = root
        self.materialize = materialize

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the shared checkpoint folder and continue from the written copy."""
        if not self.materialize:
            return df
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    def published(self, name: str, build) -> DataFrame:
        """The last published version of a layer, or what ``build`` makes of the raw tables."""
        return read_layer(self.spark, self.root, name) if versions(self.spark, self.root, name) else build()

    def table(self, name: str, columns=None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)

    @cached_property
    def cells(self) -> DataFrame:
        return self.table("police_cells", ["file_name", "row_idx", "cells"])

    @cached_property
    def records(self) -> DataFrame:
        return self.table("open_data_records", ["record_id", "file_name", "loaded_at", "record"])

    @cached_property
    def police(self) -> DataFrame:
        return self.published("ingest_police_workbooks", lambda: ingest.police_incidents(self.cells))

    @cached_property
    def open_data(self) -> DataFrame:
        return self.published("ingest_open_data_records", lambda: ingest.open_data_incidents(self.records))

    @cached_property
    def supplements(self) -> DataFrame:
        """Open-data incidents of the categories that backfill rules name; records of others are not even parsed."""
        named = map_category(file_stem(F.col("file_name"))).isin(*{category for category, _, _ in BACKFILL_RULES})
        return self.published("ingest_open_data_records", lambda: ingest.open_data_incidents(self.records.where(named)))

    @cached_property
    def city(self) -> DataFrame:
        return self.published("ingest_city_reports", lambda: ingest.clean_city_reports(self.table("city_reports")))

    @cached_property
    def exposure(self) -> DataFrame:
        return self.published("ingest_population", lambda: ingest.exposure(self.table("population_rows")))

    @cached_property
    def structure(self) -> DataFrame:
        return ingest.population_structure(self.exposure)

    @cached_property
    def entities(self) -> DataFrame:
        return self.published("ingest_geography", lambda: ingest.entities(self.table("municipalities")))

    @cached_property
    def settlements(self) -> DataFrame:
        return self.published("ingest_settlements", lambda: ingest.settlement_counts(self.table("settlements")))

    @cached_property
    def targets(self) -> DataFrame:
        return self.published("ingest_targets", lambda: ingest.terms_with_targets(self.table("office_terms"), self.table("term_targets")))

    @cached_property
    def holidays(self) -> DataFrame:
        return self.table("holiday_dates", ["holiday_date", "holiday_name"])

    @cached_property
    def gold(self) -> DataFrame:
        return self.published("build_gold_incidents", lambda: self.keep(gold_incidents(self.police, self.supplements, self.holidays)))

    @cached_property
    def panel(self) -> DataFrame:
        return self.published("build_monthly_panel", lambda: self.keep(monthly_panel(self.gold, self.entities, self.exposure, self.settlements)))

    @cached_property
    def analytics(self) -> DataFrame:
        return analytics_panel(self.panel)

    @cached_property
    def risk(self) -> DataFrame:
        return risk_labels(self.analytics)

    @cached_property
    def dominant(self) -> DataFrame:
        return dominant_labels(self.gold)

    @cached_property
    def annual(self) -> DataFrame:
        return annual_panel(self.panel)

    @cached_property
    def series(self) -> DataFrame:
        return regional_series(self.panel, self.exposure, self.entities)

    @cached_property
    def features(self) -> DataFrame:
        return entity_features(self.panel)

    @cached_property
    def events(self) -> DataFrame:
        return event_dataset(self.gold, self.analytics)

    @cached_property
    def dashboard(self) -> DataFrame:
        return dashboard_facts(self.gold, self.city, self.open_data, self.entities, self.exposure, self.targets)


# ---------------------------------------------------------------- jobs of (spark, root)
# Jobs that read each upstream layer once stay fully lazy (materialize=False);
# jobs that read a layer in several branches let Layers checkpoint it.

def build_gold_incidents(spark, root):
    return Layers(spark, root, materialize=False).gold


def build_monthly_panel(spark, root):
    return Layers(spark, root, materialize=False).panel


def build_analytics_panel(spark, root):
    return Layers(spark, root, materialize=False).analytics.select(*ANALYTICS_COLUMNS)


def build_risk_labels(spark, root):
    return Layers(spark, root).risk.select("entity_code", "year", "month", "total_cases", "risk_tier", "increase")


def build_dominant_labels(spark, root):
    return Layers(spark, root).dominant


def build_annual_panel(spark, root):
    return Layers(spark, root, materialize=False).annual.select(*ANNUAL_COLUMNS)


def build_regional_series(spark, root):
    return Layers(spark, root, materialize=False).series


def build_entity_features(spark, root):
    return Layers(spark, root, materialize=False).features.select(*ENTITY_FEATURE_COLUMNS)


def build_event_dataset(spark, root):
    return Layers(spark, root).events.select(*EVENT_COLUMNS)


def build_dashboard_facts(spark, root):
    return Layers(spark, root, materialize=False).dashboard


def calendar_basis_features(spark, root):
    return calendar_basis(Layers(spark, root).panel).select(
        "entity_code", "period", "total_cases", "filled", "cal_lag_1", "cal_lag_3", "cal_lag_12", "cal_pct_change_1")


def trailing_mean_features(spark, root):
    return dominant_trailing(Layers(spark, root).dominant).select(
        "entity_code", "year", "month", "category_rows", "lag_1", "lag_2", "lag_3", "trailing_mean")


def next_month_scoring_rows(spark, root):
    return next_month_rows(Layers(spark, root).dominant)
