"""Workbook cell grids: header detection, file lineage and column extraction.

A workbook arrives as rows ``(file_name, sheet, row_idx, cells)``: a preamble,
a header row somewhere in a small band of rows, data rows, then trailer rows.
Header detection is one aggregate per file (a tiny table) broadcast back to
the cell rows, so the cell grid itself is scanned in place and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlake.functions.text import normalize_header
from incidentlake.taxonomy import CATEGORY_TOKENS

# Canonical field -> accepted header names (after header normalisation), in preference order.
POLICE_HEADER_ALIASES = {
    "department": ("DEPARTAMENTO",),
    "municipality": ("MUNICIPIO", "MUNICIPIO HECHO"),
    "code": ("CODIGO DANE",),
    "date": ("FECHA HECHO", "FECHA"),
    "means": ("ARMA MEDIO", "ARMAS MEDIOS"),
    "age_group": ("AGRUPA EDAD PERSONA", "EDAD"),
    "gender": ("GENERO",),
    "weight": ("CANTIDAD",),
}


def non_null_count(cells: Column) -> Column:
    return F.size(F.filter(cells, lambda x: x.isNotNull()))


def has_value(cells: Column) -> Column:
    """True when at least one cell is non-null (``array_max`` skips nulls)."""
    return F.array_max(cells).isNotNull()


def detect_headers(cells: DataFrame, lo: int = 9, hi: int = 12, file_col: str = "file_name") -> DataFrame:
    """Per file, the row in ``lo..hi`` with most non-null cells (lowest row on ties).

    Returns ``(file_col, header_row, header)`` with ``header`` the normalised
    names; files whose band is missing or entirely empty are absent.  Only the band rows are inspected.
    """
    band = (cells.filter(F.col("row_idx").between(lo, hi))
            .select(file_col, "row_idx", "cells", non_null_count(F.col("cells")).alias("nn"))
            .filter(F.col("nn") > 0))
    best = band.groupBy(file_col).agg(
        F.min(F.struct((-F.col("nn")).alias("neg_nn"), F.col("row_idx"), F.col("cells"))).alias("b"))
    return best.select(
        file_col,
        F.col("b.row_idx").alias("header_row"),
        F.transform(F.col("b.cells"), lambda x: normalize_header(x)).alias("header"),
    )


def _pos_col(field: str, i: int) -> str:
    return f"_pos_{field}_{i}"


def with_field_positions(headers: DataFrame, aliases: dict[str, tuple[str, ...]]) -> DataFrame:
    """Add, per file, the 1-based position of every alias in the header (null when absent)."""
    return headers.withColumns({
        _pos_col(field, i): F.nullif(F.array_position(F.col("header"), F.lit(name)).cast("int"), F.lit(0))
        for field, names in aliases.items() for i, name in enumerate(names)})


def extract_fields(rows: DataFrame, aliases: dict[str, tuple[str, ...]]) -> dict[str, Column]:
    """Column per canonical field: the first non-null cell among its alias columns.

    Positions come from ``with_field_positions`` (computed once per file), so
    a data row only pays for ``element_at``.  Keep these expressions short: the
    JVM never compiles a generated method of more than 8,000 bytes of code, and
    runs it many times slower.
    """
    out = {}
    for field, names in aliases.items():
        picks = [F.try_element_at(F.col("cells"), F.col(_pos_col(field, i))) for i, _ in enumerate(names)]
        out[field] = F.coalesce(*picks) if len(picks) > 1 else picks[0]
    return out


def data_rows(cells: DataFrame, headers: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Rows below each file's header that hold at least one value, with the header attached.

    The header table has one row per workbook file - metadata whose size is
    set by the number of files delivered, not by the rows inside them - so it
    is broadcast to the cell scan, which is never shuffled.
    """
    return (cells.join(F.broadcast(headers), file_col, "inner")
            .filter((F.col("row_idx") > F.col("header_row")) & has_value(F.col("cells"))))


def file_stem(file_col: Column) -> Column:
    """File name without folders or extension."""
    base = F.regexp_extract(file_col, r"([^/\\]+)$", 1)
    return F.regexp_replace(base, r"\.[^.]*$", "")


def file_year(file_col: Column) -> Column:
    """The first four-digit token of the stem split on '_'."""
    tokens = F.split(file_stem(file_col), "_")
    years = F.filter(tokens, lambda t: t.rlike("^[0-9]{4}$"))
    return F.when(F.size(years) > 0, F.element_at(years, 1).cast("int"))


def category_token(file_col: Column) -> Column:
    """The first non-numeric token of the stem split on '_'."""
    tokens = F.split(file_stem(file_col), "_")
    words = F.filter(tokens, lambda t: ~t.rlike("^[0-9]+$"))
    return F.when(F.size(words) > 0, F.element_at(words, 1))


def map_category(token: Column, mapping: dict[str, str] = CATEGORY_TOKENS) -> Column:
    """Canonical category of a file token or stem; unknown tokens pass through upper-cased."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    key = F.lower(token)
    return F.coalesce(F.try_element_at(lookup, key), F.upper(token))
