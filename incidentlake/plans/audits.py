"""What the sources hold, lose and disagree on: reports for the people who run the ingestion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlake.functions.text import NOT_REPORTED
from incidentlake.plans import ingest
from incidentlake.plans.layers import Layers, backfill_effects
from incidentlake.sources.sinks import write_layer
from incidentlake.sources.tables import read_table
from incidentlake.session import scratch_path
from incidentlake.taxonomy import CAPITAL_CODE


def police_rejection_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every police workbook by the first rule that removes them, and the rows kept."""
    return ingest.police_rejections(read_table(spark, root, "police_cells", ["file_name", "row_idx", "cells"]))


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and cases that each open-data rule adds to the police incidents or puts in their place."""
    L = Layers(spark, root)
    return backfill_effects(L.police, L.open_data)


def polygon_parts_rings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outer rings of all boundary parts, written as the side table of the entity dimension."""
    rings = ingest.outer_rings(read_table(spark, root, "municipalities"))
    return spark.read.parquet(write_layer(rings, out or scratch_path(spark, "layers"), "polygon_rings"))


def build_population_structure(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Population by gender and age group side by side, written as a layer."""
    structure = ingest.population_structure(ingest.ingest_population(spark, root))
    return spark.read.parquet(write_layer(structure, out or scratch_path(spark, "layers"), "population_structure"))


# ---------------------------------------------------------------- city feed against police

# The city feed's names for categories that the police count under one name.
CITY_CATEGORIES = {
    "HURTO A PERSONAS": "HURTOS", "HURTO A RESIDENCIAS": "HURTOS", "HURTO A COMERCIO": "HURTOS",
    "LESIONES PERSONALES": "LESIONES", "HOMICIDIO": "HOMICIDIOS",
}
# Entries of the city feed that are no offences.
NO_OFFENCE = "NO REPORTA|OMISI[OÓ]N DE DENUNCIA"


def reconcile(gold: DataFrame, city: DataFrame, entity_code: str = CAPITAL_CODE) -> DataFrame:
    """Cases of one city by month and category in the police incidents and in its own feed."""
    names = F.create_map(*(F.lit(x) for pair in CITY_CATEGORIES.items() for x in pair))
    raw = F.upper(F.trim("category_raw"))
    police = gold.where(F.col("entity_code") == entity_code).select("incident_date", F.upper(F.trim("category")).alias("category"), F.col("weight").alias("police"), F.lit(0.0).alias("city"))
    own = city.where(~raw.rlike(NO_OFFENCE)).select("incident_date", F.coalesce(F.try_element_at(names, raw), raw).alias("category"), F.lit(0.0).alias("police"), F.col("weight").alias("city"))
    both = police.unionByName(own).where(F.col("incident_date").isNotNull() & F.col("category").isNotNull())
    sums = both.groupBy(F.year("incident_date").alias("year"), F.month("incident_date").alias("month"), "category").agg(
        F.coalesce(F.sum("police"), F.lit(0.0)).alias("police_cases"), F.coalesce(F.sum("city"), F.lit(0.0)).alias("city_cases"))
    gap = F.col("city_cases") - F.col("police_cases")
    return sums.select("*", gap.alias("gap"), F.when(F.col("police_cases") != 0, gap / F.col("police_cases") * 100).alias("gap_pct"))


def reconcile_city_police(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root, materialize=False)
    return reconcile(L.gold, L.city)


# ---------------------------------------------------------------- victims

def group_rates(gold: DataFrame, exposure: DataFrame, ents: DataFrame) -> DataFrame:
    """Yearly cases, rate and share of each gender and age group within each category.

    Incidents are summed before they meet the population, so each inhabitant counts once.
    """
    group = ["year", "gender", "age_group"]
    reported = lambda c: F.coalesce(F.col(c), F.lit(NOT_REPORTED)).alias(c)
    cases = (gold.where(F.col("year").isNotNull()).groupBy(F.col("year").cast("int").alias("year"), "category", reported("gender"), reported("age_group"))
             .agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("cases")))
    people = exposure.join(F.broadcast(ents.select("entity_code")), "entity_code", "left_semi").groupBy(*group).agg(F.sum("population").alias("population"))
    total = F.sum("cases").over(Window.partitionBy("year", "category"))
    return cases.join(people, group, "left").select(
        "year", "category", "gender", "age_group", "cases", "population",
        F.when(F.col("population") != 0, F.col("cases") / F.col("population") * 100_000).alias("rate"),
        F.when(total != 0, F.col("cases") / total * 100).alias("share"))


def victim_group_rates(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root, materialize=False)
    return group_rates(L.gold, L.exposure, L.entities)


# ---------------------------------------------------------------- late records

# The last month that the incident sources cover.
LAST_MONTH = dt.date(2025, 10, 1)


def nowcast(records: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Cases of each month known by the end of ``last_month``, expected in the end, and known today.

    Months of a later age show by how much the cases known at each age still
    grow; a month's known cases grow by all ages that it has yet to reach.
    Republished records count once, when they first came.
    """
    first = records.groupBy("record").agg(F.min(F.struct("loaded_at", "record_id", "file_name")).alias("r")).select("record", "r.*")
    months = lambda later, earlier: ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
    now = F.lit(last_month)
    cells = (ingest.open_data_incidents(first).where(F.col("incident_date") < F.add_months(now, 1))
             .groupBy(F.trunc("incident_date", "month").alias("period"), F.greatest(months(F.col("loaded_at"), F.col("incident_date")), F.lit(0)).alias("delay"))
             .agg(F.sum("weight").alias("cases")).withColumn("age", months(now, F.col("period"))))

    # One row for each month, delay and age at which the month was watched: months squared, whatever the number of records.
    watched = cells.where(F.greatest(F.col("delay") - 1, F.lit(0)) < F.col("age")).select(
        "delay", "cases", F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)).alias("at"))
    growth = watched.groupBy("at").agg(F.sum("cases").alias("after"), F.sum(F.when(F.col("delay") <= F.col("at"), F.col("cases")).otherwise(0.0)).alias("before"))
    rates = growth.agg(F.map_from_entries(F.collect_list(F.struct("at", F.when(F.col("before") != 0, F.col("after") / F.col("before")).otherwise(1.0)))).alias("rates"),
                       F.max("at").alias("oldest"))

    known = cells.groupBy("period", "age").agg(F.sum(F.when(F.col("delay") <= F.col("age"), F.col("cases")).otherwise(0.0)).alias("known"), F.sum("cases").alias("final"))
    ahead = F.when(F.col("age") <= F.col("oldest"), F.sequence("age", F.col("oldest"))).otherwise(F.array().cast("array<int>"))
    factor = F.aggregate(ahead, F.lit(1.0), lambda product, at: product * F.coalesce(F.try_element_at("rates", at), F.lit(1.0)))
    return known.crossJoin(F.broadcast(rates)).select("period", "age", "known", (F.col("known") * factor).alias("expected"), "final")


def nowcast_recent_months(spark: SparkSession, root: str) -> DataFrame:
    return nowcast(read_table(spark, root, "open_data_records", ["record_id", "file_name", "loaded_at", "record"]))
