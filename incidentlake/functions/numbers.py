"""Numeric parsing and feature expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentlake.functions.text import squish


def finite_or_null(x: Column) -> Column:
    """NaN and +/-infinity become null."""
    return F.when(F.abs(x) < float("inf"), x)  # NaN counts as larger than infinity


def to_number(c: Column, default=None) -> Column:
    """Number from text or a number; unparseable gives null, then ``default``."""
    x = finite_or_null(squish(c.cast("string")).try_cast("double"))
    return x if default is None else F.coalesce(x, F.lit(float(default)))


def parse_locale_number(c: Column) -> Column:
    """'23.425,63' -> 23426: '.' groups thousands, ',' marks decimals, rounded half to even."""
    txt = F.regexp_replace(F.regexp_replace(squish(c), r"\.", ""), ",", ".")
    x = finite_or_null(txt.try_cast("double"))
    return F.bround(x, 0).cast("long")


def clean_coordinate(c: Column, is_lat: bool) -> Column:
    """Latitude or longitude accepting a decimal comma; null outside +/-90 or +/-180."""
    x = finite_or_null(F.regexp_replace(squish(c), ",", ".").try_cast("double"))
    bound = 90.0 if is_lat else 180.0
    return F.when(x.between(-bound, bound), x)


def rate_per(count: Column, exposure: Column, scale: float = 100000.0) -> Column:
    """count / exposure * scale, null when exposure is null or 0."""
    return F.when(exposure.isNull() | (exposure == 0), F.lit(None).cast("double")) \
        .otherwise(count.cast("double") / exposure.cast("double") * F.lit(scale))


def cyclic_sin(c: Column, period: int = 12) -> Column:
    return F.sin(F.lit(2 * math.pi) * c.cast("double") / F.lit(float(period)))


def cyclic_cos(c: Column, period: int = 12) -> Column:
    return F.cos(F.lit(2 * math.pi) * c.cast("double") / F.lit(float(period)))


def log1p_or_null(c: Column) -> Column:
    """ln(1 + x), null for null x."""
    return F.when(c.isNotNull(), F.log1p(c.cast("double")))
