"""Streaming and incremental jobs.

* open-data records as a stream: parse, quarantine, count republications once,
  keep entity-month-category totals current (stateful aggregation, upserted
  into a target table per micro-batch)
* the city feed as a stream: drop exact duplicates whenever they arrive and
  keep daily counts per raw category; cleaned rows are appended to a table
* police workbooks incrementally: only files not yet loaded, each file
  published whole
* the batch refresh of every layer in data-dependency order

State, progress and outputs live under folders passed in by the caller
(normally inside the shared ``spark.checkpoint.dir``), so a restarted job
resumes from its checkpoint without losing or double-counting input.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType, StringType, StructField, StructType, TimestampType,
)

from incidentlake.plans import ingest, layers
from incidentlake.session import checkpoint_dir
from incidentlake.sources.sinks import read_layer, read_parts, versions, write_layer

OPEN_DATA_SCHEMA = StructType([
    StructField("record_id", LongType()), StructField("file_name", StringType()),
    StructField("loaded_at", TimestampType()), StructField("record", StringType())])

MONTHLY_KEYS = ["entity_code", "year", "month", "category"]


def _read_or_empty(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    return read_layer(spark, base, name) if versions(spark, base, name) else spark.createDataFrame([], schema)


def add_batch(delta: DataFrame, keys: list[str], base: str, name: str, schema: str, epoch: int) -> None:
    """Add a micro-batch's sums to the totals in layer ``name``, once.

    The version's number is the batch's, so totals and progress are published
    in one step, and a batch that is replayed after a stop is known by it.
    """
    spark = delta.sparkSession
    if max(versions(spark, base, name), default=-1) >= epoch:
        return
    merged = _read_or_empty(spark, base, name, schema).unionByName(delta).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in delta.columns if c not in keys])
    write_layer(merged, base, name, number=epoch)


MONTHLY_SCHEMA = "entity_code string, year int, month int, category string, cases double, records long"


def open_data_monthly_stream(spark: SparkSession, source_dir: str, work_dir: str,
                             max_files_per_trigger: int = 4) -> DataFrame:
    """Stream landed open-data files (in arrival order) into entity-month-category totals.

    Republished records (same text as an earlier record) are dropped by a
    keyed deduplication on the SHA-256 of the text, kept in the state store;
    nothing is dropped for lateness.  Changed totals of each micro-batch are
    upserted into ``<work_dir>/monthly`` and unparseable records appended to
    ``<work_dir>/quarantine``.  Returns the final totals table.
    """
    checkpoint_dir(spark)
    stream = (spark.readStream.schema(OPEN_DATA_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))
    # Unparseable records are told apart by their number, so that each one reaches the quarantine.
    parsed = ingest.parse_records(stream).withColumn("record_key", F.sha2(F.concat_ws(
        "\n", F.col("record"), F.when(F.col("fields").isNull(), F.col("record_id").cast("string"))), 256))

    def upsert(batch: DataFrame, epoch: int) -> None:
        bad = batch.filter(F.col("fields").isNull()).select("record_id", "file_name", "loaded_at", "record")
        write_layer(bad, work_dir, "quarantine", number=epoch)
        good = batch.filter(F.col("fields").isNotNull()).dropDuplicates(["record_key"])
        rows = ingest.conform_open_data(good).filter(F.col("incident_date").isNotNull()) \
            .withColumn("month", F.month("incident_date")).withColumn("year", F.col("year").cast("int"))
        delta = rows.groupBy(*MONTHLY_KEYS).agg(F.sum("weight").alias("cases"), F.count(F.lit(1)).alias("records"))
        add_batch(delta, MONTHLY_KEYS, work_dir, "monthly", MONTHLY_SCHEMA, epoch)

    # Republications are removed before the batch reaches the sink: the
    # streaming deduplication keeps every key seen so far in its state.
    deduped = parsed.dropDuplicates(["record_key"])
    with state_per_core(spark):
        q = (deduped.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    q.awaitTermination()
    return _read_or_empty(spark, work_dir, "monthly", MONTHLY_SCHEMA)


CITY_DAILY_SCHEMA = "incident_date date, category_raw string, reports long, cases double"


@contextmanager
def state_per_core(spark: SparkSession):
    """Streams that start inside keep their state in no more partitions than the cluster has cores.

    Every micro-batch opens and saves each partition of the state, also empty ones.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), max(2, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def city_daily_stream(spark: SparkSession, source_dir: str, work_dir: str, schema,
                      max_files_per_trigger: int = 4) -> DataFrame:
    """Stream landed city-feed files, drop exact duplicates whenever they arrive, keep daily counts.

    Exact duplicates are recognised by the SHA-256 of the whole raw row held in
    the deduplication state.  Cleaned rows are appended to
    ``<work_dir>/city_incidents``; the daily counts are upserted into
    ``<work_dir>/daily``.  Returns the final daily table.
    """
    checkpoint_dir(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    cols = [f.name for f in schema.fields]
    keyed = stream.withColumn("_row_key", F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256))
    deduped = keyed.dropDuplicates(["_row_key"]).drop("_row_key")

    def upsert(batch: DataFrame, epoch: int) -> None:
        clean = spark.read.parquet(write_layer(ingest.conform_city_reports(batch), work_dir, "city_incidents", number=epoch))
        delta = clean.filter(F.col("incident_date").isNotNull()).groupBy("incident_date", "category_raw").agg(
            F.count(F.lit(1)).alias("reports"), F.sum("weight").alias("cases"))
        add_batch(delta, ["incident_date", "category_raw"], work_dir, "daily", CITY_DAILY_SCHEMA, epoch)

    with state_per_core(spark):
        q = (deduped.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    q.awaitTermination()
    return _read_or_empty(spark, work_dir, "daily", CITY_DAILY_SCHEMA)


# ---------------------------------------------------------------- incremental police ingestion

INCREMENTAL_COLUMNS = ["file_name", "row_idx", "entity_code", "incident_date", "file_year", "category", "weight"]


INCREMENTAL_SCHEMA = "file_name string, row_idx long, entity_code string, incident_date date, file_year int, category string, weight double"


def _loaded(spark: SparkSession, target: str) -> DataFrame:
    return read_parts(spark, *target.rstrip("/").rsplit("/", 1), INCREMENTAL_SCHEMA)


def not_loaded(cells: DataFrame, target: str) -> DataFrame:
    """Cells of workbooks absent from ``target``; only the loaded files' names, which are few, are sent to them."""
    loaded = F.broadcast(_loaded(cells.sparkSession, target).select("file_name").distinct())
    return cells.where("file_name is not null").join(loaded, "file_name", "left_anti")


def ingest_new_workbooks(cells: DataFrame, target: str, files: list[str] | None = None) -> int:
    """Conform the workbooks absent from ``target`` and add them in one step.

    Each workbook also leaves a row with nothing but its name, which records it
    as loaded even if none of its rows was kept.  A stopped run adds nothing
    and is simply run again.  Returns the number of workbooks added.
    """
    todo = not_loaded(cells, target)
    if files is not None:
        todo = todo.filter(F.col("file_name").isin(list(files)))
    names = todo.select("file_name").distinct()
    added = names.count()
    if added:
        rows = ingest.police_incidents(todo).select(*INCREMENTAL_COLUMNS)
        write_layer(rows.unionByName(names, allowMissingColumns=True), *target.rstrip("/").rsplit("/", 1))
    return added


def read_incremental(spark: SparkSession, target: str) -> DataFrame:
    """Incidents of all workbooks loaded so far."""
    return _loaded(spark, target).where("row_idx is not null")


# ---------------------------------------------------------------- batch refresh

LAYER_ORDER = [
    ("ingest_police_workbooks", lambda L: L.police),
    ("ingest_police_national", lambda L: ingest.police_incidents(L.cells, national=True)),
    ("ingest_open_data_records", lambda L: L.open_data),
    ("ingest_city_reports", lambda L: L.city),
    ("ingest_population", lambda L: L.exposure),
    ("build_population_structure", lambda L: L.structure),
    ("ingest_geography", lambda L: L.entities),
    ("ingest_settlements", lambda L: L.settlements),
    ("ingest_targets", lambda L: L.targets),
    ("build_gold_incidents", lambda L: L.gold),
    ("build_monthly_panel", lambda L: L.panel),
    ("build_analytics_panel", lambda L: L.analytics.select(*layers.ANALYTICS_COLUMNS)),
    ("build_risk_labels", lambda L: L.risk.select("entity_code", "year", "month", "total_cases", "risk_tier", "increase")),
    ("build_dominant_labels", lambda L: L.dominant),
    ("build_annual_panel", lambda L: L.annual.select(*layers.ANNUAL_COLUMNS)),
    ("build_regional_series", lambda L: L.series),
    ("build_event_dataset", lambda L: L.events.select(*layers.EVENT_COLUMNS)),
]


# Layers written partitioned, so year filters prune whole folders.
LAYER_PARTITIONS = {"ingest_police_workbooks": ("file_year",), "ingest_police_national": ("file_year",), "build_gold_incidents": ("year",)}


# What later layers read of a written one, instead of working through the raw tables again.
LAYER_INPUTS = {
    "ingest_police_workbooks": ("police",), "ingest_open_data_records": ("open_data", "supplements"), "ingest_city_reports": ("city",),
    "ingest_population": ("exposure",), "ingest_geography": ("entities",), "ingest_settlements": ("settlements",), "ingest_targets": ("targets",),
    "build_gold_incidents": ("gold",), "build_monthly_panel": ("panel",)}


def write_quality_reports(L: layers.Layers, out: str) -> None:
    """Rows that each police workbook loses, backfill effects, unreadable records and boundary parts."""
    write_layer(ingest.police_rejections(L.cells), out, "report_police_rejections")
    write_layer(layers.backfill_effects(L.police, L.open_data), out, "report_backfill")
    write_layer(ingest.city_duplicates(L.table("city_reports")), out, "report_city_duplicates")
    write_layer(ingest.open_data_quarantine(L.records), out, "report_open_data_quarantine")
    write_layer(ingest.outer_rings(L.table("municipalities")), out, "polygon_rings")


def refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Rebuild every layer from the raw tables in dependency order, publishing each as a new version.

    Each later layer is computed from the published version of the layers it
    reads, so a run is a sequence of written tables and parses each source once; the
    first failure stops the run and the error propagates with the layers
    already published left intact.  Returns (layer, seq, rows).
    """
    L = layers.Layers(spark, root, materialize=False)
    report = []
    for seq, (name, build) in enumerate(LAYER_ORDER, start=1):
        df = build(L)
        write_layer(df, out, name, LAYER_PARTITIONS.get(name, ()))
        written = read_layer(spark, out, name)
        L.__dict__.update(dict.fromkeys(LAYER_INPUTS.get(name, ()), written))
        report.append((name, seq, written.count()))
    write_quality_reports(L, out)
    return spark.createDataFrame(report, "layer string, seq int, rows long")


def refresh_layers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Batch entry point: refresh every layer under ``out`` (default: a new folder in the checkpoint area)."""
    from incidentlake.session import scratch_path
    return refresh(spark, root, out or scratch_path(spark, f"layers-{uuid.uuid4().hex[:8]}"))
