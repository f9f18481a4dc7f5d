"""Descriptive reports over the incident table and the panels.

Every report is an aggregate over a gold layer: only the small result is
ever returned, and global figures (totals, quantiles, baselines) are one-row
aggregates attached by broadcast.  Rankings over entities use windows whose
size is bounded by the number of entities, not by incident volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlake.operators.stats import (
    least_squares, pearson, sample_kurtosis, sample_skewness, unpivot, with_scalars,
)
from incidentlake.plans import ingest
from incidentlake.plans.layers import Layers
from incidentlake.taxonomy import CATEGORIES, RISK_TIERS, TARGET_COLUMNS, suffix


def _pos(order: list[Column], partition: list[str] | None = None) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.row_number().over(w)


# ---------------------------------------------------------------- dashboard

def slice_facts(facts: DataFrame, years=None, entities=(), categories=()) -> DataFrame:
    """Inclusive year range (swapped if reversed) and optional entity/category lists (empty = all)."""
    df = facts
    if years is not None:
        lo, hi = sorted(years)
        df = df.filter(F.col("year").between(lo, hi))
    if entities:
        df = df.filter(F.col("entity_code").isin(list(entities)))
    if categories:
        df = df.filter(F.col("category").isin(list(categories)))
    return df


def slice_totals(facts: DataFrame, years=(2023, 2016), entities=(), categories=("HURTOS", "LESIONES", "AMENAZAS")):
    return (slice_facts(facts, years, entities, categories)
            .groupBy("year", "category")
            .agg(F.sum("weight").alias("cases"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("entity_code").alias("entities")))


def dashboard_slice_totals(spark: SparkSession, root: str) -> DataFrame:
    return slice_totals(Layers(spark, root).dashboard)


def rate_vs_target_from(facts: DataFrame, years=(2016, 2023), targets=TARGET_COLUMNS) -> DataFrame:
    """Rate per 100,000 against the term target per target category.

    Population counts each (entity, year) pair once; the target is the mean
    over distinct (year, target) pairs; a zero target means none.
    """
    spark = facts.sparkSession
    spec = spark.createDataFrame(list(targets), "category string, target_col string")
    target = F.lit(None).cast("double")
    for cat, col in targets:
        target = F.when(F.col("category") == cat, F.col(col)).otherwise(target)
    rows = slice_facts(facts, years).join(F.broadcast(spec.select("category")), "category", "left_semi") \
        .withColumn("target", target)
    cases = rows.groupBy("category").agg(F.sum("weight").alias("cases"))
    pop = (rows.select("category", "entity_code", "year", "population").dropDuplicates(["category", "entity_code", "year"])
           .groupBy("category").agg(F.sum("population").alias("population")))
    tgt = (rows.filter(F.col("target").isNotNull()).select("category", "year", "target").distinct()
           .groupBy("category").agg(F.avg("target").alias("target")))
    df = spec.join(cases, "category", "left").join(pop, "category", "left").join(tgt, "category", "left")
    rate = F.when(F.coalesce(F.col("population"), F.lit(0)) == 0, F.lit(0.0)) \
        .otherwise(F.coalesce(F.col("cases"), F.lit(0.0)) / F.col("population") * 100000)
    target_v = F.coalesce(F.col("target"), F.lit(0.0))
    return df.select(
        "category", F.coalesce(F.col("cases"), F.lit(0.0)).alias("cases"),
        F.coalesce(F.col("population"), F.lit(0)).cast("long").alias("population"),
        rate.alias("rate"), target_v.alias("target"),
        F.when(target_v != 0, (rate - target_v) / target_v * 100).alias("gap_pct"))


def rate_vs_target(spark: SparkSession, root: str) -> DataFrame:
    return rate_vs_target_from(Layers(spark, root).dashboard)


def dashboard_filter_options(spark: SparkSession, root: str) -> DataFrame:
    facts = Layers(spark, root).dashboard
    years = (facts.filter(F.col("year").isNotNull()).select("year").distinct()
             .select(F.lit("year").alias("filter"), _pos([F.col("year")]).alias("pos"),
                     F.col("year").cast("string").alias("value")))
    def text(col, name):
        d = facts.filter(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
        return d.select(F.lit(name).alias("filter"), _pos([F.col("value")]).alias("pos"), "value")
    out = years.unionByName(text("entity_name", "entity")).unionByName(text("category", "category"))
    return out.select("filter", F.col("pos").cast("int").alias("pos"), "value")


def baseline_forecast(gold: DataFrame, target_year: int = 2025, n: int = 3) -> DataFrame:
    """Mean of each entity's last n observed yearly totals before the target year."""
    yearly = (gold.filter(F.col("year").isNotNull() & (F.col("year") < target_year))
              .groupBy("entity_code", "year").agg(F.sum("weight").alias("total")))
    ranked = yearly.withColumn("_rn", _pos([F.col("year").desc()], ["entity_code"])).filter(F.col("_rn") <= n)
    return ranked.groupBy("entity_code").agg(F.avg("total").alias("forecast"), F.count(F.lit(1)).cast("int").alias("n_years")) \
        .select("entity_code", F.lit(target_year).alias("target_year"), "forecast", "n_years")


def baseline_year_forecast(spark: SparkSession, root: str) -> DataFrame:
    return baseline_forecast(Layers(spark, root).gold)


# ---------------------------------------------------------------- incident table summaries

def _top_names(df: DataFrame, col: str, k: int) -> DataFrame:
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.withColumn("_rn", _pos([F.col("n").desc(), F.col(col)])).filter(F.col("_rn") <= k)
    return top.agg(F.transform(F.sort_array(F.collect_list(F.struct("_rn", col))), lambda s: s[col]).alias(f"top_{col}"))


def digest(gold: DataFrame, k: int = 10, sample_rows: int = 5) -> DataFrame:
    years = gold.agg(F.min("year").cast("int").alias("min_year"), F.max("year").cast("int").alias("max_year"))
    cats = _top_names(gold, "category", k).withColumnRenamed("top_category", "top_categories")
    ents = _top_names(gold, "entity_code", k).withColumnRenamed("top_entity_code", "top_entities")
    cols = gold.sparkSession.range(1).select(F.array(*[F.lit(c) for c in gold.columns]).alias("columns"))
    js = F.to_json(F.struct(*gold.columns), {"ignoreNullFields": "false"})
    first = gold.orderBy("origin", "source_id").limit(sample_rows).select("origin", "source_id", js.alias("j"))
    sample = first.agg(F.transform(F.sort_array(F.collect_list(F.struct("origin", "source_id", "j"))),
                                   lambda s: s["j"]).alias("sample"))
    out = with_scalars(with_scalars(with_scalars(with_scalars(years, cats), ents), cols), sample)
    return out.select("min_year", "max_year", "top_categories", "top_entities", "columns", "sample")


def dataset_digest(spark: SparkSession, root: str) -> DataFrame:
    return digest(Layers(spark, root).gold)


def coverage(gold: DataFrame, panel: DataFrame, ents: DataFrame, expo: DataFrame) -> DataFrame:
    """One-row coverage summary of the incident table and the peak entity-month of the panel."""
    inc = gold.agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("weight").alias("total_cases"),
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"),
        F.count_distinct("year").alias("n_years"), F.count_distinct("entity_code").alias("n_entities"),
        F.count_distinct("year", "month").alias("n_periods"), F.count_distinct("category").alias("n_categories"))
    peak = (panel.filter(F.col("period").isNotNull())
            .agg(F.min(F.struct((-F.col("total_cases")).alias("neg"), F.col("entity_code"), F.col("period"))).alias("p"))
            .select(F.col("p.entity_code").alias("peak_entity"), F.col("p.period").alias("peak_period")))
    pop = (ingest.exposure_by_year(expo).join(F.broadcast(ents.select("entity_code")), "entity_code", "left_semi")
           .groupBy("year").agg(F.sum("population").alias("pop")))
    out = with_scalars(inc, peak)
    out = out.join(F.broadcast(pop), out["last_year"] == pop["year"], "left")
    return out.select(
        "n_rows", "total_cases", "first_year", "last_year", "n_years", "n_entities", "n_periods", "n_categories",
        F.try_divide(F.col("total_cases"), F.col("n_years")).alias("cases_per_year"),
        F.try_divide(F.col("total_cases"), F.col("n_entities")).alias("cases_per_entity"),
        F.try_divide(F.col("total_cases"), F.col("n_periods")).alias("cases_per_period"),
        "peak_entity", "peak_period", F.coalesce(F.col("pop"), F.lit(0)).cast("long").alias("population_covered"))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return coverage(L.gold, L.panel, L.entities, L.exposure)


def frequency(df: DataFrame, col: str) -> DataFrame:
    """Row count, share (null values stay in the denominator), rank and max/min imbalance per value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_all"))
    listed = counts.filter(F.col(col).isNotNull())
    extremes = listed.agg(F.max("rows").alias("_max"), F.min("rows").alias("_min"))
    out = with_scalars(with_scalars(listed, total), extremes)
    return out.select(col, "rows", (F.col("rows") / F.col("_all") * 100).alias("pct"),
                      _pos([F.col("rows").desc(), F.col(col)]).cast("int").alias("rank"),
                      (F.col("_max") / F.col("_min")).alias("imbalance"))


def category_frequency(spark: SparkSession, root: str) -> DataFrame:
    return frequency(Layers(spark, root).gold, "category")


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Zero-filled row x column counts with row and column percentages and the leading column per row."""
    counts = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(row, col).agg(F.count(F.lit(1)).alias("_n"))
    observed = counts.agg(F.collect_set(col).alias("_values"))
    pairs = with_scalars(counts.select(row).distinct(), observed).select(row, F.explode("_values").alias(col))
    long = pairs.join(counts, [row, col], "left").select(row, col, F.coalesce("_n", F.lit(0)).cast("long").alias("rows"))
    row_tot = F.sum("rows").over(Window.partitionBy(row))
    col_tot = F.sum("rows").over(Window.partitionBy(col))
    lead = F.row_number().over(Window.partitionBy(row).orderBy(F.col("rows").desc(), F.col(col)))
    return long.select(row, col, "rows", (F.col("rows") / row_tot * 100).alias("row_pct"),
                       (F.col("rows") / col_tot * 100).alias("col_pct"),
                       F.when(lead == 1, 1).otherwise(0).alias("is_leading"))


def category_means_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return crosstab(Layers(spark, root).gold, "category", "means")


def temporal_breakdown_from(gold: DataFrame) -> DataFrame:
    """Counts by year, month, quarter, weekend and holiday flags, from one scan."""
    dated = gold.filter(F.col("incident_date").isNotNull())
    dims = [("year", F.col("year")), ("month", F.col("month")), ("quarter", F.quarter("incident_date")),
            ("is_weekend", F.col("is_weekend")), ("is_holiday", F.col("is_holiday"))]
    long = dated.select("weight", F.inline(F.array(*[
        F.struct(F.lit(n).alias("dimension"), c.cast("string").alias("value")) for n, c in dims])))
    agg = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"), F.sum("weight").alias("cases"))
    total = dated.agg(F.count(F.lit(1)).alias("_all"))
    return with_scalars(agg, total).select("dimension", "value", "rows", "cases",
                                            (F.col("rows") / F.col("_all") * 100).alias("share"))


def temporal_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return temporal_breakdown_from(Layers(spark, root).gold)


def seasonality(panel: DataFrame, value: str = "total_cases") -> DataFrame:
    m = (panel.filter(F.col("month").isNotNull()).groupBy("month")
         .agg(F.sum(value).alias("total"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std")))
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    pos = _pos([F.col("mean").desc(), F.col("month")])
    hi = F.max("mean").over(Window.partitionBy(F.lit(1)))
    lo = F.min("mean").over(Window.partitionBy(F.lit(1)))
    df = m.select("month", "total", "mean", "std", pos.cast("int").alias("position"), n.alias("_n"),
                  F.when(lo != 0, (hi - lo) / lo * 100).alias("variation_pct"))
    return df.select("month", "total", "mean", "std", "position",
                     F.when(F.col("position") <= 3, 1).otherwise(0).alias("is_peak"),
                     F.when(F.col("position") > F.col("_n") - 3, 1).otherwise(0).alias("is_trough"),
                     "variation_pct")


def seasonality_profile(spark: SparkSession, root: str) -> DataFrame:
    return seasonality(Layers(spark, root).panel)


def entity_summary_from(panel: DataFrame) -> DataFrame:
    df = panel.filter(F.col("period").isNotNull())
    return df.groupBy("entity_code").agg(
        F.sum("total_cases").alias("total"), F.avg("total_cases").alias("mean"),
        F.median("total_cases").alias("median"), F.stddev_samp("total_cases").alias("std"),
        F.min("total_cases").alias("min"), F.max("total_cases").alias("max"),
        F.count(F.lit(1)).alias("months"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.max_by("population", "period").alias("latest_population"),
        F.max_by("population_density", "period").alias("latest_density"))


def entity_summary(spark: SparkSession, root: str) -> DataFrame:
    return entity_summary_from(Layers(spark, root).panel)


# ---------------------------------------------------------------- rankings and changes

def ranking(panel: DataFrame) -> DataFrame:
    totals = panel.groupBy("entity_code").agg(F.sum("total_cases").alias("total"))
    return totals.select("entity_code", "total",
                         _pos([F.col("total").desc(), F.col("entity_code")]).cast("int").alias("position"))


def entity_ranking(spark: SparkSession, root: str) -> DataFrame:
    return ranking(Layers(spark, root).panel)


def top_bottom(ranked: DataFrame, k: int = 10) -> DataFrame:
    total = ranked.agg(F.sum("total").alias("_sum"))
    top = ranked.withColumn("pos", _pos([F.col("total").desc(), F.col("entity_code")])).filter(F.col("pos") <= k) \
        .withColumn("side", F.lit("TOP"))
    bottom = ranked.withColumn("pos", _pos([F.col("total").asc(), F.col("entity_code")])).filter(F.col("pos") <= k) \
        .withColumn("side", F.lit("BOTTOM"))
    out = with_scalars(top.unionByName(bottom), total)
    return out.select("side", F.col("pos").cast("int").alias("pos"), "entity_code", "total",
                      F.when(F.col("_sum") != 0, F.col("total") / F.col("_sum") * 100).alias("share"))


def top_entities(spark: SparkSession, root: str) -> DataFrame:
    return top_bottom(ranking(Layers(spark, root).panel))


def leaders(gold: DataFrame, k: int = 10) -> DataFrame:
    counts = gold.groupBy("category", "entity_code").agg(F.count(F.lit(1)).alias("rows"))
    lead = (counts.withColumn("_rn", _pos([F.col("rows").desc(), F.col("entity_code")], ["category"]))
            .filter(F.col("_rn") == 1).select(F.lit("LEADER").alias("kind"), "entity_code", "category", "rows"))
    per_entity = gold.groupBy("entity_code").agg(F.count(F.lit(1)).alias("n"))
    top = per_entity.withColumn("_rn", _pos([F.col("n").desc(), F.col("entity_code")])).filter(F.col("_rn") <= k)
    breakdown = (counts.join(F.broadcast(top.select("entity_code")), "entity_code", "left_semi")
                 .select(F.lit("BREAKDOWN").alias("kind"), "entity_code", "category", "rows"))
    return lead.unionByName(breakdown)


def leader_per_category(spark: SparkSession, root: str) -> DataFrame:
    return leaders(Layers(spark, root).gold)


def latest_change(annual: DataFrame, band: float = 5.0) -> DataFrame:
    last = annual.groupBy("entity_code").agg(F.max("year").alias("last_year"))
    cur = annual.select("entity_code", F.col("year").alias("last_year"), F.col("total_cases").alias("last_total"),
                        F.col("months_observed").alias("months_in_last_year"))
    prev = annual.select("entity_code", (F.col("year") + 1).alias("last_year"), F.col("total_cases").alias("prev_total"))
    df = last.join(cur, ["entity_code", "last_year"]).join(prev, ["entity_code", "last_year"], "left")
    prev_total = F.coalesce(F.col("prev_total"), F.lit(0.0))
    change = F.when(prev_total == 0, F.lit(0.0)).otherwise((F.col("last_total") - prev_total) / prev_total * 100)
    df = df.select("entity_code", F.col("last_year").cast("int").alias("last_year"), "last_total",
                   prev_total.alias("prev_total"), change.alias("change_pct"), "months_in_last_year")
    direction = F.when(F.col("change_pct") > band, "RISING").when(F.col("change_pct") < -band, "FALLING").otherwise("STABLE")
    return df.select("entity_code", "last_year", "last_total", "prev_total", "change_pct", direction.alias("direction"),
                     "months_in_last_year")


def latest_year_change(spark: SparkSession, root: str) -> DataFrame:
    return latest_change(Layers(spark, root).annual)


def movers(changes: DataFrame, k: int = 5) -> DataFrame:
    inc = (changes.filter(F.col("change_pct") > 0)
           .withColumn("pos", _pos([F.col("change_pct").desc(), F.col("entity_code")])).filter(F.col("pos") <= k)
           .select(F.lit("INCREASE").alias("side"), "pos", "entity_code", F.col("change_pct").alias("magnitude")))
    dec = (changes.filter(F.col("change_pct") < 0)
           .withColumn("pos", _pos([F.col("change_pct").asc(), F.col("entity_code")])).filter(F.col("pos") <= k)
           .select(F.lit("DECREASE").alias("side"), "pos", "entity_code", F.abs("change_pct").alias("magnitude")))
    return inc.unionByName(dec).select("side", F.col("pos").cast("int").alias("pos"), "entity_code", "magnitude")


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    return movers(latest_change(Layers(spark, root).annual))


def yearly(gold: DataFrame) -> DataFrame:
    y = gold.filter(F.col("year").isNotNull()).groupBy("year").agg(F.sum("weight").alias("total"),
                                                                  F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("year")
    prev = F.lag("total").over(w)
    ends = y.agg(F.min_by("total", "year").alias("_first"), F.max_by("total", "year").alias("_last"))
    out = with_scalars(y, ends)
    return out.select(F.col("year").cast("int").alias("year"), "total", "rows",
                      F.when(prev.isNotNull() & (prev != 0), (F.col("total") - prev) / prev * 100).alias("change_pct"),
                      F.when(F.col("_last") > F.col("_first"), "RISING").otherwise("FALLING").alias("overall"))


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return yearly(Layers(spark, root).gold)


# ---------------------------------------------------------------- trends

def trends(annual: DataFrame, slope_band: float = 2.0, r2_min: float = 0.3, volatility_max: float = 50.0) -> DataFrame:
    fit = least_squares("year", "total_cases")
    agg = annual.groupBy("entity_code").agg(
        F.count(F.lit(1)).alias("n_years"), fit["slope"].alias("_slope"), fit["r2"].alias("_r2"),
        F.min_by("total_cases", "year").alias("_first"), F.max_by("total_cases", "year").alias("_last"),
        F.stddev_pop("total_cases").alias("_sd"), F.avg("total_cases").alias("_mean"))
    enough = F.col("n_years") >= 3
    base = F.when(F.col("_first") <= 0, F.lit(1.0)).otherwise(F.col("_first"))
    df = agg.select(
        "entity_code", "n_years",
        F.when(enough, F.col("_slope")).alias("slope"), F.when(enough, F.col("_r2")).alias("r2"),
        F.when(enough, (F.col("_last") - F.col("_first")) / base * 100).alias("change_pct"),
        F.when(enough & (F.col("_mean") != 0), F.col("_sd") / F.col("_mean") * 100).alias("volatility"))
    r2 = F.coalesce(F.col("r2"), F.lit(-1.0))
    trend = (F.when(F.col("slope").isNull(), "NO_DATA")
             .when((F.col("volatility") > volatility_max) & (r2 < r2_min), "VOLATILE")
             .when((F.col("slope") > slope_band) & (r2 >= r2_min), "RISING")
             .when((F.col("slope") < -slope_band) & (r2 >= r2_min), "FALLING")
             .otherwise("STABLE"))
    return df.withColumn("trend", trend)


def entity_trends(spark: SparkSession, root: str) -> DataFrame:
    return trends(Layers(spark, root).annual)


def mean_trend(panel: DataFrame, band: float = 0.5) -> DataFrame:
    ym = panel.filter(F.col("year").isNotNull()).groupBy("entity_code", "year").agg(F.avg("total_cases").alias("m"))
    ym = ym.withColumn("x", (_pos([F.col("year")], ["entity_code"]) - 1).cast("double"))
    agg = ym.groupBy("entity_code").agg(F.count(F.lit(1)).alias("n_years"), F.regr_slope("m", "x").alias("_s"))
    slope = F.when(F.col("n_years") >= 2, F.col("_s"))
    df = agg.select("entity_code", "n_years", slope.alias("slope"))
    label = (F.when(F.col("slope").isNull(), "NO_DATA").when(F.col("slope") > band, "RISING")
             .when(F.col("slope") < -band, "FALLING").otherwise("STABLE"))
    return df.withColumn("label", label)


def mean_trend_by_entity(spark: SparkSession, root: str) -> DataFrame:
    return mean_trend(Layers(spark, root).panel)


# ---------------------------------------------------------------- distributions

def urban_rural(features: DataFrame) -> DataFrame:
    df = features.withColumn("density", F.when(F.col("area_km2") != 0, F.col("population") / F.col("area_km2"))) \
        .filter(F.col("density").isNotNull())
    med = df.agg(F.median("density").alias("median"))
    df = with_scalars(df, med).withColumn("side", F.when(F.col("density") >= F.col("median"), "URBAN").otherwise("RURAL"))
    return df.groupBy("side").agg(F.count(F.lit(1)).alias("entities"), F.avg("rate_total").alias("mean_rate"),
                                  F.avg("density").alias("mean_density"), F.first("median").alias("median"))


def urban_rural_split(spark: SparkSession, root: str) -> DataFrame:
    return urban_rural(Layers(spark, root).features)


def profile_columns(df: DataFrame) -> DataFrame:
    """Null count, null share, distinct count and a kind for every column, in one pass."""
    kinds = {}
    for f in df.schema.fields:
        t = f.dataType.typeName()
        kinds[f.name] = "TEXT" if t == "string" else "DATE" if t in ("date", "timestamp", "timestamp_ntz") else "NUMBER"
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n__{c}"), F.count_distinct(F.col(c)).alias(f"d__{c}")]
    one = df.agg(*aggs)
    long = one.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"), F.col(f"d__{c}").alias("distinct"),
                 F.lit(kinds[c]).alias("_k")) for c in df.columns])))
    kind = (F.when(F.col("_k") != "NUMBER", F.col("_k")).when(F.col("distinct") <= 1, "CONSTANT")
            .when(F.col("distinct") == 2, "BINARY").when(F.col("distinct") <= 10, "DISCRETE").otherwise("CONTINUOUS"))
    return long.select("column_name", "nulls", (F.col("nulls") / F.col("_rows") * 100).alias("null_pct"),
                       "distinct", kind.alias("kind"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile_columns(Layers(spark, root).panel)


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    long = unpivot(df, [], columns).filter(F.col("value").isNotNull())
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"), F.max("value").alias("max"),
        F.skewness("value").alias("_g1"), F.kurtosis("value").alias("_g2"), F.var_pop("value").alias("_vp"))
    varies = F.col("_vp") > 0
    return agg.select("column_name", "count", "mean", "std", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
                      F.when(varies, sample_skewness(F.col("count"), F.col("_g1"))).alias("skewness"),
                      F.when(varies, sample_kurtosis(F.col("count"), F.col("_g2"))).alias("kurtosis"))


def describe_panel(spark: SparkSession, root: str) -> DataFrame:
    return describe(Layers(spark, root).analytics, ["total_cases", "rate_total", "pct_change_1"])


def iqr_outliers_from(df: DataFrame, value: str = "total_cases", k: float = 1.5) -> DataFrame:
    stats = df.agg(F.percentile(value, [0.25, 0.75]).alias("_q"), F.count(F.lit(1)).alias("_n")).select(
        (F.col("_q")[0] - k * (F.col("_q")[1] - F.col("_q")[0])).alias("_lo"),
        (F.col("_q")[1] + k * (F.col("_q")[1] - F.col("_q")[0])).alias("_hi"), "_n")
    flagged = with_scalars(df, stats).withColumn(
        "side", F.when(F.col(value) < F.col("_lo"), "LOW").when(F.col(value) > F.col("_hi"), "HIGH"))
    out = flagged.filter(F.col("side").isNotNull())
    share = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))) / F.col("_n") * 100
    return out.select("entity_code", "year", "month", value, "side", share.alias("share"))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return iqr_outliers_from(Layers(spark, root).analytics)


def histogram(df: DataFrame, value: str = "total_cases", bins: int = 50) -> DataFrame:
    spark = df.sparkSession
    rng = df.agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    width = (F.col("_max") - F.col("_min")) / bins
    b = F.when(width > 0, F.least(F.floor((F.col(value) - F.col("_min")) / width) + 1, F.lit(bins))).otherwise(1)
    counts = (with_scalars(df.filter(F.col(value).isNotNull()), rng).groupBy(b.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    grid = with_scalars(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), rng)
    out = grid.join(counts, "bin", "left")
    return out.select("bin", (F.col("_min") + (F.col("bin") - 1) * width).alias("lower"),
                      (F.col("_min") + F.col("bin") * width).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).alias("count"))


def histogram_cases(spark: SparkSession, root: str) -> DataFrame:
    return histogram(Layers(spark, root).analytics)


CORRELATION_COLUMNS = ["total_cases", "rate_total", "lag_1", "lag_3", "lag_12", "roll_mean_3", "roll_mean_12", "population"]


def correlations(df: DataFrame, columns=CORRELATION_COLUMNS, strong: float = 0.7) -> DataFrame:
    """Pairwise-complete Pearson correlations of every column pair, from one aggregate."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(b).cast("double"), F.col(a).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}"), F.regr_sxy(y, x).alias(f"sxy{i}")]
    one = df.agg(*aggs)
    long = one.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{i}").alias("n"),
                 pearson(F.col(f"n{i}"), F.col(f"sxx{i}"), F.col(f"syy{i}"), F.col(f"sxy{i}")).alias("r"))
        for i, (a, b) in enumerate(pairs)])))
    return long.withColumn("strong", F.when(F.abs(F.col("r")) > strong, 1).otherwise(0))


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlations(Layers(spark, root).analytics)


# ---------------------------------------------------------------- tiers, composition, labels

def tier_mix(risk: DataFrame, labels=RISK_TIERS) -> DataFrame:
    agg = risk.groupBy("entity_code").agg(
        F.count(F.lit(1)).alias("months"),
        *[F.count_if(F.col("risk_tier") == t).alias(f"_n_{t}") for t in labels])
    modal = F.array_min(F.array(*[F.struct((-F.col(f"_n_{t}")).alias("neg"), F.lit(t).alias("tier")) for t in labels]))
    return agg.select("entity_code", "months",
                      *[(F.col(f"_n_{t}") / F.col("months") * 100).alias(f"pct_{t.lower()}") for t in labels],
                      modal["tier"].alias("modal_tier"))


def risk_tier_mix(spark: SparkSession, root: str) -> DataFrame:
    return tier_mix(Layers(spark, root).risk)


def category_summary_from(panel: DataFrame, categories=CATEGORIES) -> DataFrame:
    df = panel.filter(F.col("period").isNotNull())
    long = df.select("entity_code", "year", F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(f"cases_{suffix(c)}").alias("cases")) for c in categories])))
    n_rows = df.agg(F.count(F.lit(1)).alias("_rows"), F.max("year").cast("int").alias("last_year"))
    per_cat = long.groupBy("category").agg(F.sum("cases").alias("total"))
    all_cases = per_cat.agg(F.sum("total").alias("_all"))
    ent = long.groupBy("category", "entity_code").agg(F.sum("cases").alias("s"))
    lead = ent.groupBy("category").agg(F.min(F.struct((-F.col("s")).alias("neg"), F.col("entity_code"))).alias("_l"))
    yr = long.groupBy("category", "year").agg(F.sum("cases").alias("ys"))
    out = with_scalars(with_scalars(per_cat.join(lead, "category"), n_rows), all_cases)
    cur = yr.select("category", F.col("year").alias("last_year"), F.col("ys").alias("_cur"))
    prev = yr.select("category", (F.col("year") + 1).alias("last_year"), F.col("ys").alias("_prev"))
    out = out.join(cur, ["category", "last_year"], "left").join(prev, ["category", "last_year"], "left")
    base = F.coalesce(F.col("_prev"), F.lit(0.0))
    change = F.when(base == 0, F.lit(0.0)).otherwise((F.coalesce(F.col("_cur"), F.lit(0.0)) - base) / base * 100)
    return out.select("category", "total", (F.col("total") / F.col("_rows")).alias("monthly_mean"),
                      F.when(F.col("_all") != 0, F.col("total") / F.col("_all") * 100).alias("share"),
                      F.col("_l.entity_code").alias("leading_entity"), "last_year", change.alias("change_pct"))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return category_summary_from(Layers(spark, root).panel)


def composition(annual: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Rounded category shares, dominant category and concentration index of the rounded shares."""
    sums = annual.groupBy("entity_code").agg(F.sum("total_cases").alias("total_cases"),
                                             *[F.sum(f"cases_{suffix(c)}").alias(f"cases_{suffix(c)}") for c in categories])
    df = sums.filter(F.col("total_cases") > 0)
    pcts = {f"pct_{suffix(c)}": F.bround(F.col(f"cases_{suffix(c)}") / F.col("total_cases") * 100, 2) for c in categories}
    df = df.withColumns(pcts)
    best = F.array_min(F.array(*[F.struct((-F.col(f"pct_{suffix(c)}")).alias("neg"), F.lit(i).alias("i"),
                                          F.lit(c).alias("name")) for i, c in enumerate(categories)]))
    conc = sum(F.pow(F.col(f"pct_{suffix(c)}") / 100, 2) for c in categories)
    return df.withColumns({"dominant": best["name"], "dominant_pct": -best["neg"], "concentration": conc})


COMPOSITION_COLUMNS = ["entity_code", "total_cases", "pct_hurtos", "pct_lesiones", "pct_violencia_intrafamiliar",
                       "pct_amenazas", "dominant", "dominant_pct", "concentration"]


def entity_composition(spark: SparkSession, root: str) -> DataFrame:
    return composition(Layers(spark, root).annual).select(*COMPOSITION_COLUMNS)


def label_variability(dominant: DataFrame) -> DataFrame:
    per = dominant.groupBy("entity_code").agg(F.count_distinct("dominant_category").alias("n_labels"))
    counts = per.agg(F.count_if(F.col("n_labels") == 1).alias("entities_1"),
                     F.count_if(F.col("n_labels") >= 2).alias("entities_2plus"),
                     F.count_if(F.col("n_labels") >= 3).alias("entities_3plus"))
    return with_scalars(per, counts)


def dominant_label_variability(spark: SparkSession, root: str) -> DataFrame:
    return label_variability(Layers(spark, root).dominant)


def compare_to_mean(panel: DataFrame) -> DataFrame:
    means = panel.filter(F.col("period").isNotNull()).groupBy("entity_code").agg(F.avg("total_cases").alias("entity_mean"))
    base = means.agg(F.avg("entity_mean").alias("baseline"))
    df = with_scalars(means, base)
    above = F.when(F.col("entity_mean") > F.col("baseline"), 1).otherwise(0)
    df = df.select("entity_code", "entity_mean", "baseline",
                   F.when(F.col("baseline") != 0, (F.col("entity_mean") - F.col("baseline")) / F.col("baseline") * 100).alias("gap_pct"),
                   above.alias("above"))
    counts = df.agg(F.sum("above").cast("long").alias("n_above"), F.count_if(F.col("above") == 0).alias("n_not_above"))
    return with_scalars(df, counts)


def compare_to_regional_mean(spark: SparkSession, root: str) -> DataFrame:
    return compare_to_mean(Layers(spark, root).panel)


# ---------------------------------------------------------------- approximate aggregates

def approx_places_days(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (entity, day) pairs per category; the row count is exact."""
    df = gold.filter(F.col("incident_date").isNotNull() & F.col("category").isNotNull())
    return df.groupBy("category").agg(
        F.approx_count_distinct(F.struct("entity_code", "incident_date"), rsd).alias("approx_pairs"),
        F.count(F.lit(1)).alias("exact_rows"))


def approx_distinct_places_days(spark: SparkSession, root: str) -> DataFrame:
    return approx_places_days(Layers(spark, root).gold)


def approx_hour_quartiles(city: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quartiles of the minute of day per raw category (rank error <= n / accuracy)."""
    df = city.filter(F.col("time_of_day").isNotNull()).withColumn(
        "minute_of_day", F.substring("time_of_day", 1, 2).cast("int") * 60 + F.substring("time_of_day", 4, 2).cast("int"))
    agg = df.groupBy("category_raw").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("minute_of_day", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select("category_raw", "n", F.col("_q")[0].cast("int").alias("q25"),
                      F.col("_q")[1].cast("int").alias("q50"), F.col("_q")[2].cast("int").alias("q75"))


def approx_hour_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_hour_quartiles(Layers(spark, root).city)


# ---------------------------------------------------------------- profiles and narratives

def peak_months(panel: DataFrame) -> DataFrame:
    """Each entity's calendar month with the largest summed cases (ties to the smaller month)."""
    m = panel.filter(F.col("month").isNotNull()).groupBy("entity_code", "month").agg(F.sum("total_cases").alias("s"))
    return m.groupBy("entity_code").agg(F.min(F.struct((-F.col("s")).alias("neg"), F.col("month"))).alias("_p")) \
        .select("entity_code", F.col("_p.month").alias("peak_month"))


def profiles(L: Layers) -> DataFrame:
    ranked = ranking(L.panel)
    summ = entity_summary_from(L.panel).select("entity_code", F.col("mean").alias("monthly_mean"))
    comp = composition(L.annual).select("entity_code", "dominant", "concentration")
    tr = trends(L.annual).select("entity_code", "trend", "slope")
    ch = latest_change(L.annual).select("entity_code", "direction")
    mix = tier_mix(L.risk).select("entity_code", "modal_tier")
    df = ranked
    for part in (summ, comp, tr, ch, mix, peak_months(L.panel)):
        df = df.join(part, "entity_code", "left")
    return df.select("entity_code", "position", "total", "monthly_mean", "dominant", "concentration", "trend", "slope",
                     "direction", "modal_tier", F.col("peak_month").cast("int").alias("peak_month"))


def entity_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles(Layers(spark, root))


def narratives(L: Layers, high: float = 500.0, medium: float = 100.0) -> DataFrame:
    prof = profiles(L)
    yearly_mean = L.annual.groupBy("entity_code").agg(F.avg("total_cases").alias("_ym"))
    n = prof.agg(F.count(F.lit(1)).alias("_n"))
    df = with_scalars(prof.join(yearly_mean, "entity_code", "left")
                      .join(F.broadcast(L.entities.select("entity_code", "entity_name")), "entity_code", "left"), n)
    level = F.when(F.col("_ym") > high, "HIGH").when(F.col("_ym") > medium, "MEDIUM").otherwise("LOW")
    def part(c):
        return F.coalesce(c.cast("string"), F.lit("n/a"))
    text = F.format_string("%s ranks %s of %s with %s cases; level %s; mostly %s; peak month %s; trend %s.",
                           part(F.col("entity_name")), part(F.col("position")), part(F.col("_n")),
                           part(F.col("total").cast("long")), level, part(F.col("dominant")),
                           part(F.col("peak_month")), part(F.col("trend")))
    return df.select("entity_code", level.alias("level"), text.alias("text"))


def entity_narratives(spark: SparkSession, root: str) -> DataFrame:
    return narratives(Layers(spark, root))


def answers(L: Layers, k: int = 5) -> DataFrame:
    """Precomputed answers as (topic, subject, answer) text rows, for a chat assistant.

    Overall: total cases, incident rows, busiest month and year; per category:
    total, leading entity and busiest month; per leading entity: its total and
    main category; and the entities with fewest cases.
    """
    gold, panel = L.gold, L.panel
    overall = gold.agg(F.sum("weight").alias("cases"), F.count(F.lit(1)).alias("rows"))
    rows = [overall.select(F.lit("overall").alias("topic"), F.lit("total_cases").alias("subject"),
                           F.format_number(F.col("cases"), 0).alias("answer")),
            overall.select(F.lit("overall"), F.lit("incident_rows"), F.col("rows").cast("string"))]
    by_month = panel.filter(F.col("month").isNotNull()).groupBy("month").agg(F.sum("total_cases").alias("s"))
    rows.append(by_month.agg(F.min(F.struct((-F.col("s")).alias("n"), F.col("month"))).alias("p"))
                .select(F.lit("overall"), F.lit("peak_month"), F.col("p.month").cast("string")))
    by_year = gold.filter(F.col("year").isNotNull()).groupBy("year").agg(F.sum("weight").alias("s"))
    rows.append(by_year.agg(F.min(F.struct((-F.col("s")).alias("n"), F.col("year"))).alias("p"))
                .select(F.lit("overall"), F.lit("peak_year"), F.col("p.year").cast("string")))
    cat = gold.groupBy("category").agg(F.sum("weight").alias("s"))
    rows.append(cat.select(F.lit("category_total"), F.col("category"), F.format_number(F.col("s"), 0)))
    ce = gold.groupBy("category", "entity_code").agg(F.sum("weight").alias("s"))
    rows.append(ce.groupBy("category").agg(F.min(F.struct((-F.col("s")).alias("n"), F.col("entity_code"))).alias("p"))
                .select(F.lit("category_leader"), F.col("category"), F.col("p.entity_code")))
    cm = gold.filter(F.col("month").isNotNull()).groupBy("category", "month").agg(F.sum("weight").alias("s"))
    rows.append(cm.groupBy("category").agg(F.min(F.struct((-F.col("s")).alias("n"), F.col("month"))).alias("p"))
                .select(F.lit("category_peak_month"), F.col("category"), F.col("p.month").cast("string")))
    ranked = ranking(panel)
    lead = ranked.filter(F.col("position") <= k)
    main = ce.groupBy("entity_code").agg(F.min(F.struct((-F.col("s")).alias("n"), F.col("category"))).alias("p"))
    rows.append(lead.join(main, "entity_code", "left").select(
        F.lit("leading_entity"), F.col("entity_code"),
        F.format_string("rank %d, %s cases, mostly %s", F.col("position"), F.format_number(F.col("total"), 0),
                        F.coalesce(F.col("p.category"), F.lit("n/a")))))
    safe = ranked.withColumn("_r", _pos([F.col("total").asc(), F.col("entity_code")])).filter(F.col("_r") <= k)
    rows.append(safe.select(F.lit("safest_entity"), F.col("entity_code"),
                            F.format_string("%s cases", F.format_number(F.col("total"), 0))))
    out = rows[0]
    for r in rows[1:]:
        out = out.union(r)
    return out


def answer_table(spark: SparkSession, root: str) -> DataFrame:
    return answers(Layers(spark, root))
