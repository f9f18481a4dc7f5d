"""Where and with whom incidents concentrate, and how far two sources tell of the same ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from incidentlake.functions.text import NOT_REPORTED
from incidentlake.operators.stats import with_scalars
from incidentlake.plans.ingest import AGE_GROUPS
from incidentlake.plans.layers import Layers
from incidentlake.session import scratch_path
from incidentlake.sources.sinks import write_layer
from incidentlake.taxonomy import CYBER_CATEGORY

# ---------------------------------------------------------------- combinations of features

PATTERN_COLUMNS = ["entity_code", "means", "gender", "age_group"]


def incident_patterns(gold: DataFrame, columns: list[str] = PATTERN_COLUMNS, least_share: float = 0.001) -> DataFrame:
    """Support, confidence and lift of each category for every combination of one or more columns' values.

    Incidents are counted by all columns first; the combinations are summed from
    those counts.  ``*`` stands in the columns that a combination leaves open.
    """
    named = gold.select(*[F.coalesce(F.col(c), F.lit(NOT_REPORTED)).alias(c) for c in [*columns, "category"]])
    counts = named.groupBy(*columns, "category").agg(F.count(F.lit(1)).alias("n"))
    every = counts.groupBy("category").agg(F.sum("n").alias("_category_rows"))
    rows = every.agg(F.sum("_category_rows").alias("_rows"))

    combined = counts.cube(*columns, "category").agg(F.sum("n").alias("n"), F.grouping_id().alias("_open"))
    combined = combined.where(F.col("_open") < (2 ** len(columns) - 1) * 2).fillna("*", columns)  # a bit for each open column, the category's last
    frequent = with_scalars(combined.where("_open % 2 = 0").drop("_open"), rows).where(F.col("n") >= least_share * F.col("_rows"))
    patterns = combined.where("_open % 2 = 1").select(*columns, F.col("n").alias("pattern_rows"))
    confidence = F.col("n") / F.col("pattern_rows")
    return frequent.join(patterns, columns).join(every, "category").select(
        *columns, "category", "n", "pattern_rows", (F.col("n") / F.col("_rows")).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("_category_rows") / F.col("_rows"))).alias("lift"))


def find_incident_patterns(spark: SparkSession, root: str) -> DataFrame:
    return incident_patterns(Layers(spark, root).gold)


# ---------------------------------------------------------------- hot spots

def hotspots(city: DataFrame, cells_per_degree: int = 200, hot_from: float = 1.96) -> DataFrame:
    """Cases by category and grid cell, with the Getis-Ord score of each cell and its neighbours.

    A cell adds its cases to the nine cells around and including it, so
    neighbours meet in one sum instead of a join of cells with cells.
    """
    cell = lambda c: F.floor(F.col(c).cast("decimal(18,12)") * cells_per_degree).cast("int")
    cells = (city.where("category_raw is not null and latitude is not null and longitude is not null")
             .groupBy("category_raw", cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon")).agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("cases")))
    near = F.array(F.lit(-1), F.lit(0), F.lit(1))
    around = (cells.withColumn("_dy", F.explode(near)).withColumn("_dx", F.explode(near))
              .groupBy("category_raw", (F.col("cell_lat") + F.col("_dy")).alias("cell_lat"), (F.col("cell_lon") + F.col("_dx")).alias("cell_lon"))
              .agg(F.count(F.lit(1)).alias("_w"), F.sum("cases").alias("_c")))
    overall = cells.groupBy("category_raw").agg(F.count(F.lit(1)).alias("_n"), F.avg("cases").alias("_m"), F.stddev_pop("cases").alias("_s"), F.min("cases").alias("_least"), F.max("cases").alias("_most"))
    n, w = F.col("_n"), F.col("_w")
    score = F.when((n != w) & (F.col("_least") != F.col("_most")), (F.col("_c") - F.col("_m") * w) / (F.col("_s") * F.sqrt((n * w - w * w) / (n - 1))))
    return (cells.join(around, ["category_raw", "cell_lat", "cell_lon"]).join(overall, "category_raw").withColumn("z_score", score)
            .select("category_raw", "cell_lat", "cell_lon", "cases", "z_score", F.when(F.col("z_score") > hot_from, 1).otherwise(0).alias("hot")))


def map_city_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return hotspots(Layers(spark, root).city)


# ---------------------------------------------------------------- two sources of the same incidents

PAIR_KEYS = ["entity_code", "incident_date", "category", "gender"]


def source_overlap(police: DataFrame, open_data: DataFrame) -> DataFrame:
    """Pairs of equal incidents by category and year, each incident in one pair at most.

    Incidents with equal keys are interchangeable, so the number of pairs is the
    smaller of the two counts.  A null key fits nothing.
    """
    dated = lambda df, side: df.where(F.col("incident_date").isNotNull()).groupBy(*PAIR_KEYS).agg(F.count(F.lit(1)).alias(side))
    both = dated(police, "police").unionByName(dated(open_data, "open"), allowMissingColumns=True).groupBy(*PAIR_KEYS).agg(
        *(F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("police", "open")))
    whole = F.col("entity_code").isNotNull() & F.col("category").isNotNull() & F.col("gender").isNotNull()
    sums = both.groupBy("category", F.year("incident_date").alias("year")).agg(
        F.sum("police").alias("police_rows"), F.sum("open").alias("open_rows"), F.sum(F.when(whole, F.least("police", "open")).otherwise(0)).alias("matched"))
    return sums.select("*", (F.col("police_rows") - F.col("matched")).alias("police_only"), (F.col("open_rows") - F.col("matched")).alias("open_only"),
                       F.when(F.col("open_rows") > 0, F.col("matched") / F.col("open_rows") * 100).alias("open_matched_pct"))


def unpaired_open_data(police: DataFrame, open_data: DataFrame) -> DataFrame:
    """Open-data incidents left without a police incident; of equal ones the latest records."""
    dated = open_data.where(F.col("incident_date").isNotNull())
    whole = dated.dropna(subset=PAIR_KEYS)
    place = F.row_number().over(Window.partitionBy(*PAIR_KEYS).orderBy("record_id"))
    counts = police.dropna(subset=PAIR_KEYS).groupBy(*PAIR_KEYS).agg(F.count(F.lit(1)).alias("_police"))
    left = whole.withColumn("_place", place).join(counts, PAIR_KEYS, "left").where(F.col("_place") > F.coalesce("_police", F.lit(0)))
    return left.select(*open_data.columns).unionByName(dated.where(F.greatest(*(F.col(c).isNull().cast("int") for c in PAIR_KEYS)) == 1))


def match_police_open_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overlap of both sources; the unpaired open-data incidents are written as a layer."""
    L = Layers(spark, root)
    police, open_data = L.keep(L.police.select(*PAIR_KEYS)), L.keep(L.open_data.where(F.col("category") != CYBER_CATEGORY))
    write_layer(unpaired_open_data(police, open_data), out or scratch_path(spark, "layers"), "unpaired_open_data")
    return source_overlap(police, open_data)


# ---------------------------------------------------------------- risk by age and gender

def standardised_risk(gold: DataFrame, exposure: DataFrame, ents: DataFrame) -> DataFrame:
    """Cases of each entity and category against those expected from its gender and age mix.

    ``smoothed_ratio`` draws ratios that rest on few expected cases towards 1, by
    how much the ratios of a category vary beyond chance.
    """
    group = ["gender", "age_group"]
    ents = ents.select("entity_code")
    cases = (gold.where(F.col("year").isNotNull() & F.col("gender").isin("MASCULINO", "FEMENINO") & F.col("age_group").isin([a for _, a in AGE_GROUPS]))
             .join(F.broadcast(ents), "entity_code", "left_semi").groupBy("entity_code", "category", *group).agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("cases")))
    people = exposure.join(F.broadcast(ents), "entity_code", "left_semi").groupBy("entity_code", *group).agg(F.sum("population").alias("people"))
    rates = cases.groupBy("category", *group).agg(F.sum("cases").alias("_cases")).join(people.groupBy(*group).agg(F.sum("people").alias("_people")), group)
    expected = people.join(rates.where("_people > 0"), group).groupBy("entity_code", "category").agg(F.sum(F.col("people") * F.col("_cases") / F.col("_people")).alias("expected"))

    categories = cases.agg(F.collect_set("category").alias("_all"))
    df = (with_scalars(ents, categories).select("entity_code", F.explode("_all").alias("category"))
          .join(cases.groupBy("entity_code", "category").agg(F.sum("cases").alias("cases")), ["entity_code", "category"], "left")
          .join(expected, ["entity_code", "category"], "left").fillna(0.0, ["cases", "expected"]))
    df = df.withColumn("ratio", F.when(F.col("expected") > 0, F.col("cases") / F.col("expected")))
    spread = df.where("expected > 0").groupBy("category").agg(
        F.greatest((F.sum(F.col("expected") * (F.col("ratio") - 1) ** 2) - F.count(F.lit(1))) / F.sum("expected"), F.lit(0.0)).alias("_a"))
    s = F.col("_a") * F.col("expected")
    return df.join(spread, "category", "left").select("entity_code", "category", "cases", "expected", "ratio", (1 + (F.col("ratio") - 1) * s / (s + 1)).alias("smoothed_ratio"))


def standardise_entity_risk(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return standardised_risk(L.gold, L.exposure, L.entities)
