"""Ingestion jobs: raw sources -> conformed silver tables.

* police workbooks (cell grids)      -> police incidents, regional or national
* open-data JSON records             -> open-data incidents (+ quarantine)
* the capital city's report feed     -> city incidents
* population rows                    -> exposure by entity, year, gender, age group
* municipality boundaries            -> entity dimension (+ polygon parts)
* settlements list                   -> settlement counts per entity
* terms of office and targets        -> year -> term -> targets
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from incidentlake.functions.codes import normalize_code, parent_code, prefix_short_code
from incidentlake.functions.dates import (
    date_from_parts, date_parts, fill_date_from_parts, month_number, split_ordinal_label, time_from_parts,
    time_parts,
)
from incidentlake.functions.numbers import clean_coordinate, parse_locale_number, to_number
from incidentlake.functions.text import NOT_REPORTED, clean_text, normalize_missing, squish
from incidentlake.operators.stats import computed_once
from incidentlake.sources.tables import read_table
from incidentlake.sources.workbooks import (
    POLICE_HEADER_ALIASES, category_token, data_rows, detect_headers, extract_fields, file_stem,
    file_year, map_category, with_field_positions,
)
from incidentlake.taxonomy import CAPITAL_CODE, REGION_CODE, REGION_NAME

# ---------------------------------------------------------------- police workbooks

POLICE_COLUMNS = ["file_name", "row_idx", "entity_code", "municipality", "incident_date", "file_year",
                  "category", "means", "gender", "age_group", "weight"]


def police_candidates(cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every data row of every workbook with conformed values, before rejection rules."""
    cells = cells.select("file_name", "row_idx", "cells")
    headers = detect_headers(cells) if headers is None else headers
    # Everything that depends only on the file is computed once per file.
    headers = with_field_positions(headers, POLICE_HEADER_ALIASES).withColumns({
        "file_year": file_year(F.col("file_name")),
        "category": map_category(category_token(F.col("file_name"))),
    })
    rows = data_rows(cells, headers)
    v = extract_fields(rows, POLICE_HEADER_ALIASES)
    # Raw fields and date parts are materialised first so each cell is read once.
    named = F.exists(F.arrays_zip("cells", "header"), lambda x: x["cells"].isNotNull() & x["header"].isNotNull())
    raw = rows.select("file_name", "row_idx", "file_year", "category", named.alias("in_named_column"), *[c.alias(f"raw_{k}") for k, c in v.items()])
    raw = computed_once(raw.withColumn("date_parts", date_parts(F.col("raw_date"))), "incident_date", date_from_parts(F.col("date_parts")))
    return raw.select(
        "file_name", "row_idx",
        clean_text(F.col("raw_department")).alias("department"),
        normalize_code(F.col("raw_code")).alias("entity_code"),
        clean_text(F.col("raw_municipality")).alias("municipality"),
        "incident_date",
        "file_year", "category",
        normalize_missing(F.col("raw_means")).alias("means"),
        clean_text(F.col("raw_gender")).alias("gender"),
        normalize_missing(F.col("raw_age_group"), empty_is_missing=True).alias("age_group"),
        to_number(F.col("raw_weight")).alias("weight"),
        "in_named_column",
    )


def police_incidents(cells: DataFrame, region_name: str | None = REGION_NAME,
                     national: bool = False) -> DataFrame:
    """Conformed police incidents.

    Regional: rows whose department is ``region_name`` (trimmed,
    case-insensitive).  National: every department, with ``dept_code`` taken
    from the entity code.  Rows with unreported age group, null gender or
    unparseable weight are dropped; repeated rows stay.
    """
    df = police_candidates(cells)
    if not national and region_name is not None:
        df = df.filter(F.col("department") == F.lit(region_name.strip().upper()))
    df = df.filter((F.col("age_group") != NOT_REPORTED) & F.col("gender").isNotNull()
                   & F.col("weight").isNotNull())
    cols = list(POLICE_COLUMNS)
    if national:
        df = df.withColumn("dept_code", parent_code(F.col("entity_code")))
        cols = ["file_name", "row_idx", "dept_code"] + [c for c in POLICE_COLUMNS[2:] if c != "municipality"]
    return df.select(*cols)


def police_rejections(cells: DataFrame, region_name: str = REGION_NAME) -> DataFrame:
    """Data rows of each workbook by the first rule that removes them, in the order department, age, gender, weight.

    Workbooks without a header row, or that lose every row, have a row too.
    """
    keeps = {"department": F.col("department") == region_name.upper(), "age": F.col("age_group") != NOT_REPORTED,
             "gender": F.col("gender").isNotNull(), "weight": F.col("weight").isNotNull()}
    fate = F.lit("kept")
    for rule, passes in reversed(keeps.items()):
        fate = F.when(F.coalesce(passes, F.lit(False)), fate).otherwise(F.lit(f"removed_{rule}"))
    fates = [*(f"removed_{rule}" for rule in keeps), "kept"]
    headers = detect_headers(cells.select("file_name", "row_idx", "cells"))
    counts = (police_candidates(cells, headers).where("in_named_column").groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("data_rows"), *(F.count_if(fate == f).alias(f) for f in fates)))
    found = cells.groupBy("file_name").agg(F.lit(1)).select("file_name").join(headers.select("file_name", F.lit(1).alias("has_header")), "file_name", "left")
    return found.join(counts, "file_name", "left").fillna(0).select("file_name", "has_header", "data_rows", *fates)


def ingest_police_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Regional police incident layer from the workbook cell grids."""
    return police_incidents(read_table(spark, root, "police_cells", ["file_name", "row_idx", "cells"]))


def ingest_police_national(spark: SparkSession, root: str) -> DataFrame:
    """National police incident layer: every department, with its code."""
    return police_incidents(read_table(spark, root, "police_cells", ["file_name", "row_idx", "cells"]),
                            national=True)


# ---------------------------------------------------------------- open-data records

OPEN_DATA_COLUMNS = ["record_id", "entity_code", "incident_date", "year", "category", "means", "gender",
                     "weight", "loaded_at"]


def _first_key(m, *keys):
    """Value of the first key present in the map (a present key may hold null)."""
    expr = F.lit(None).cast("string")
    for k in reversed(keys):
        expr = F.when(F.map_contains_key(m, k), F.element_at(m, F.lit(k))).otherwise(expr)
    return expr


def parse_records(records: DataFrame) -> DataFrame:
    """Records parsed into a string map; ``fields`` is null when the JSON does not parse."""
    parsed = F.from_json(F.col("record"), MapType(StringType(), StringType()), {"mode": "PERMISSIVE"})
    return computed_once(records, "fields", parsed)


def record_code(m):
    """The municipality code of a record's fields as written, short codes with their department's in front."""
    return prefix_short_code(_first_key(m, "cod_muni", "codigo_dane"), F.element_at(m, F.lit("cod_depto")))


def conform_open_data(parsed: DataFrame, region_prefix: str | None = REGION_CODE) -> DataFrame:
    m = F.col("fields")
    raw = parsed.filter(m.isNotNull()).select(
        "record_id", "loaded_at", "file_name",
        record_code(m).alias("raw_code"),
        date_parts(F.element_at(m, F.lit("fecha_hecho"))).alias("date_parts"),
        _first_key(m, "armas_medios", "arma_medio").alias("raw_means"),
        _first_key(m, "genero", "sexo").alias("raw_gender"),
        F.element_at(m, F.lit("cantidad")).alias("raw_weight"))
    def text(c):
        return F.coalesce(clean_text(F.col(c)), F.lit(NOT_REPORTED))
    raw = computed_once(raw, "incident_date", date_from_parts(F.col("date_parts")))
    df = raw.select(
        "record_id",
        normalize_code(F.col("raw_code")).alias("entity_code"),
        "incident_date", F.year("incident_date").alias("year"),
        map_category(file_stem(F.col("file_name"))).alias("category"),
        text("raw_means").alias("means"),
        text("raw_gender").alias("gender"),
        to_number(F.col("raw_weight"), default=1).alias("weight"),
        "loaded_at",
    )
    if region_prefix:
        df = df.filter(F.col("entity_code").startswith(region_prefix))
    return df.select(*OPEN_DATA_COLUMNS)


def open_data_incidents(records: DataFrame, region_prefix: str | None = REGION_CODE) -> DataFrame:
    """Conformed open-data incidents (one row per parsed record, republished copies included)."""
    return conform_open_data(parse_records(records), region_prefix)


def open_data_quarantine(records: DataFrame) -> DataFrame:
    """Records whose JSON does not parse, kept aside with their id and file."""
    return parse_records(records).filter(F.col("fields").isNull()).select("record_id", "file_name", "loaded_at", "record")


def ingest_open_data_records(spark: SparkSession, root: str) -> DataFrame:
    """Regional open-data incident layer."""
    return open_data_incidents(read_table(spark, root, "open_data_records",
                                                 ["record_id", "file_name", "loaded_at", "record"]))


# ---------------------------------------------------------------- city report feed

CITY_COLUMNS = ["report_no", "entity_code", "incident_date", "year", "month", "weekday_num", "weekday_name",
                "time_of_day", "gender", "life_stage", "category_raw", "article", "conduct", "latitude",
                "longitude", "weight"]

# Life stages by completed years of age: (lowest age, label) for 0-6, 7-11, 12-18, 19-28, 29-59, 60+.
LIFE_STAGES = ((0, "01. PRIMERA INFANCIA"), (7, "02. INFANCIA"), (12, "03. ADOLESCENCIA"),
               (19, "04. JOVENES"), (29, "05. ADULTEZ"), (60, "06. PERSONA MAYOR"))


def life_stage(age_text) -> F.Column:
    """Life stage from the integer part of an age; null or negative is not reported."""
    raw = to_number(age_text)
    age = F.floor(raw)
    expr = F.lit(NOT_REPORTED)
    for lo, label in LIFE_STAGES:
        expr = F.when(age >= lo, F.lit(label)).otherwise(expr)
    return F.when(raw.isNull() | (raw < 0), F.lit(NOT_REPORTED)).otherwise(expr)


def split_legal_reference(c):
    """(article, conduct): a leading 'ARTICULO n' upper-cased, and the text after 'n.'."""
    s = squish(c)
    lead = r"(?i)^(ARTICULO\s+\d+)"
    with_text = r"(?i)^ARTICULO\s+\d+\.\s*(.*)"
    article = F.when(s.rlike(lead), F.upper(F.regexp_extract(s, lead, 1)))
    after = F.when(s.rlike(with_text), squish(F.regexp_extract(s, with_text, 1))).otherwise(s)
    return article, F.when(after != "", after)


def clean_city_reports(reports: DataFrame, entity_code: str = CAPITAL_CODE) -> DataFrame:
    """The city feed conformed; exact duplicate rows are removed first."""
    return conform_city_reports(reports.dropDuplicates(), entity_code)


def conform_city_reports(df: DataFrame, entity_code: str = CAPITAL_CODE) -> DataFrame:
    """Each report of the city feed conformed, copies included."""
    year = F.coalesce(to_number(F.col("ano_num")), to_number(F.col("a_o_num"))).cast("int")
    iso_day = F.call_function("try_to_date", F.regexp_extract(squish(F.col("fecha_hecho")), r"^(\d{4}-\d{1,2}-\d{1,2})", 1),
                              F.lit("yyyy-M-d"))
    date = fill_date_from_parts(iso_day, year, to_number(F.col("mes_num")).cast("int"),
                                to_number(F.col("dia_num")).cast("int"))
    df = df.withColumns({"_tp": time_parts(F.col("hora_hecho")), "_wd": split_ordinal_label(F.col("dia_semana")),
                         "_desc": squish(F.col("descripcion_conducta"))})
    wd = F.col("_wd")
    article, conduct = split_legal_reference(F.col("_desc"))
    return df.select(
        "report_no",
        F.lit(entity_code).alias("entity_code"),
        date.alias("incident_date"),
        year.alias("year"),
        month_number(F.col("mes")).alias("month"),
        wd["num"].alias("weekday_num"),
        wd["name"].alias("weekday_name"),
        time_from_parts(F.col("_tp")).alias("time_of_day"),
        clean_text(F.col("sexo")).alias("gender"),
        life_stage(F.col("edad")).alias("life_stage"),
        clean_text(F.col("delito_solo")).alias("category_raw"),
        article.alias("article"),
        conduct.alias("conduct"),
        clean_coordinate(F.col("latitud"), True).alias("latitude"),
        clean_coordinate(F.col("longitud"), False).alias("longitude"),
        to_number(F.col("cantidad_unica"), default=1).alias("weight"),
    )


def city_duplicates(reports: DataFrame) -> DataFrame:
    """One row: reports delivered, and reports left without exact copies."""
    copies = reports.groupBy(*reports.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))


def ingest_city_reports(spark: SparkSession, root: str) -> DataFrame:
    return clean_city_reports(read_table(spark, root, "city_reports"))


# ---------------------------------------------------------------- population

# Census vintages and the years taken from each; the later census counts whole.
VINTAGE_YEARS = (("censo_2005", 2010, 2017), ("censo_2018", 0, 9999))

# Age bands by the first number in the label: (lowest age, group).
AGE_GROUPS = ((0, "MENORES"), (12, "ADOLESCENTES"), (18, "ADULTOS"))


def age_group_from_label(label) -> F.Column:
    first = F.regexp_extract(label, r"(\d+)", 1)
    age = F.when(first != "", first.cast("int"))
    expr = F.lit(None).cast("string")
    for lo, name in AGE_GROUPS:
        expr = F.when(age >= lo, F.lit(name)).otherwise(expr)
    return F.when(age.isNotNull(), expr)


def exposure(rows: DataFrame, vintages=VINTAGE_YEARS) -> DataFrame:
    """Population by entity, year, gender and age group, stitched across census vintages.

    A year taken from two vintages would be double counted; such overlap stops
    the job with an error instead.
    """
    year = F.col("anio").try_cast("int")
    keep = None
    for name, lo, hi in vintages:
        cond = (F.col("vintage") == name) & year.between(lo, hi)
        keep = cond if keep is None else keep | cond
    unit = F.lower(F.col("unidad_medida"))
    gender = F.when(unit.contains("hombre"), "MASCULINO").when(unit.contains("mujer"), "FEMENINO")
    df = (rows.filter(keep)
          .select(normalize_code(F.col("codigo_entidad")).alias("entity_code"),
                  year.alias("year"), gender.alias("gender"),
                  age_group_from_label(F.col("indicador")).alias("age_group"),
                  parse_locale_number(F.col("dato_numerico")).alias("value"),
                  F.col("vintage"))
          .filter(F.col("gender").isNotNull() & F.col("age_group").isNotNull()))
    agg = df.groupBy("entity_code", "year", "gender", "age_group").agg(
        F.sum("value").alias("population"), F.count_distinct("vintage").alias("n_vintages"))
    checked = F.when(F.col("n_vintages") > 1,
                     F.raise_error(F.lit("population vintages overlap for one entity-year"))
                     ).otherwise(F.col("population")).cast("long")
    return agg.select("entity_code", "year", "gender", "age_group", checked.alias("population"))


def exposure_by_year(expo: DataFrame) -> DataFrame:
    """Exposure reduced to entity x year before it meets any fact table."""
    return expo.groupBy("entity_code", "year").agg(F.sum("population").alias("population"))


def population_structure(expo: DataFrame) -> DataFrame:
    """One row per entity and year: population by gender and age group, totals, and the share of each age group."""
    groups = [name for _, name in AGE_GROUPS]
    cells = {f"{g}_{a}".lower(): F.coalesce(F.sum(F.when((F.col("gender") == g) & (F.col("age_group") == a), F.col("population"))), F.lit(0)).cast("long")
             for g in ("FEMENINO", "MASCULINO") for a in groups}
    by_age = {f"population_{a}".lower(): F.col(f"femenino_{a.lower()}") + F.col(f"masculino_{a.lower()}") for a in groups}
    df = expo.groupBy("entity_code", "year").agg(*(c.alias(n) for n, c in cells.items())).withColumns(by_age)
    df = df.withColumn("population", sum((F.col(c) for c in by_age), F.lit(0)).cast("long"))
    return df.withColumns({f"share_{a}".lower(): F.when(F.col("population") != 0, F.col(f"population_{a}".lower()) / F.col("population")) for a in groups})


def ingest_population(spark: SparkSession, root: str) -> DataFrame:
    return exposure(read_table(spark, root, "population_rows"))


# ---------------------------------------------------------------- geography

def entities(municipalities: DataFrame, region_code: str = REGION_CODE) -> DataFrame:
    """Entity dimension: one row per municipality of the region."""
    g = F.col("geometry")
    gtype = F.get_json_object(g, "$.type")
    n_parts = (F.when(g.isNull(), 0)
               .when(gtype == "MultiPolygon", F.json_array_length(F.get_json_object(g, "$.coordinates")))
               .when(gtype == "Polygon", 1).otherwise(0))
    return municipalities.filter(F.col("dpto_ccdgo") == region_code).select(
        F.col("mpio_ccnct").alias("entity_code"),
        clean_text(F.col("dpto_ccdgo")).alias("region_code"),
        clean_text(F.col("dpto_cnmbr")).alias("region_name"),
        clean_text(F.col("mpio_cnmbr")).alias("entity_name"),
        F.col("mpio_narea").cast("double").alias("area_km2"),
        g.isNotNull().alias("has_geometry"),
        n_parts.cast("int").alias("n_parts"),
    )


def polygon_parts(municipalities: DataFrame, region_code: str = REGION_CODE) -> DataFrame:
    """One row per polygon part (0-based) with its outer ring as text and its point count."""
    g = F.col("geometry")
    gtype = F.get_json_object(g, "$.type")
    poly = F.from_json(F.get_json_object(g, "$.coordinates"), "array<array<array<double>>>")
    multi = F.from_json(F.get_json_object(g, "$.coordinates"), "array<array<array<array<double>>>>")
    parts = F.when(gtype == "MultiPolygon", multi).when(gtype == "Polygon", F.array(poly))
    df = (municipalities.filter((F.col("dpto_ccdgo") == region_code) & g.isNotNull())
          .select(F.col("mpio_ccnct").alias("entity_code"), F.posexplode(parts).alias("part", "rings")))
    outer = F.element_at(F.col("rings"), 1)
    return df.select(
        "entity_code", F.col("part").cast("int").alias("part"),
        F.size(outer).cast("int").alias("ring_points"),
        F.lit("EPSG:4326").alias("crs"),
        F.to_json(outer).alias("outer_ring"),
    )


def outer_rings(municipalities: DataFrame, region_code: str = REGION_CODE) -> DataFrame:
    """(entity_code, part, ring): the outer ring of each polygon part as text, with its numbers as they were written."""
    coordinates = F.regexp_extract(F.regexp_replace("geometry", r"\s+", ""), r'"coordinates":([\[\]0-9eE+.,-]*\])', 1)
    points = F.regexp_replace(coordinates, r"\[([^\[\]]*)\]", "($1)")  # brackets are left for rings and polygons only
    rings = F.regexp_extract_all(points, F.lit(r"(?<=\[)\[\([^\[\]]*\]"), F.lit(0))  # a hole follows a comma
    return (municipalities.where((F.col("dpto_ccdgo") == region_code) & F.col("geometry").isNotNull())
            .select(F.col("mpio_ccnct").alias("entity_code"), F.posexplode(rings).alias("part", "ring")).withColumn("ring", F.translate("ring", "()", "[]")))


def ingest_geography(spark: SparkSession, root: str) -> DataFrame:
    return entities(read_table(spark, root, "municipalities"))


def explode_polygon_parts(spark: SparkSession, root: str) -> DataFrame:
    return polygon_parts(read_table(spark, root, "municipalities")).select("entity_code", "part", "ring_points", "crs")


# ---------------------------------------------------------------- settlements, terms

def settlement_counts(settlements: DataFrame) -> DataFrame:
    return (settlements.select(normalize_code(F.col("cod_municipio")).alias("entity_code"),
                               clean_text(F.col("clase")).alias("clase"))
            .groupBy("entity_code")
            .agg(F.count(F.lit(1)).alias("n_settlements"),
                 F.count_if(F.col("clase") == "CM").alias("n_urban_centres")))


def ingest_settlements(spark: SparkSession, root: str) -> DataFrame:
    return settlement_counts(read_table(spark, root, "settlements"))


def terms_with_targets(terms: DataFrame, targets: DataFrame) -> DataFrame:
    """Each year with its term of office and that term's targets (left join)."""
    t = targets.select(F.col("mandato"),
                       F.col("meta_homicidios").cast("double").alias("target_homicides"),
                       F.col("meta_hurtos").cast("double").alias("target_thefts"),
                       F.col("meta_lesiones").cast("double").alias("target_injuries"))
    return (terms.select(F.col("anio").cast("int").alias("year"), F.col("mandato"))
            .join(F.broadcast(t), "mandato", "left")
            .select("year", F.col("mandato").alias("term"), "target_homicides", "target_thefts", "target_injuries"))


def ingest_targets(spark: SparkSession, root: str) -> DataFrame:
    return terms_with_targets(read_table(spark, root, "office_terms"), read_table(spark, root, "term_targets"))
