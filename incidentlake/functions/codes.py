"""Administrative code expressions (municipality and department codes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentlake.functions.text import squish


def normalize_code(c: Column, width: int = 5) -> Column:
    """Five-character municipality code.

    Null gives zeros; otherwise trim, cut at the first '.', keep the first
    ``width`` characters and left-pad with '0' (so '5001.0' -> '05001',
    '31001000' -> '31001').
    """
    s = F.substring(F.substring_index(squish(c), ".", 1), 1, width)
    return F.when(c.isNull(), F.lit("0" * width)).otherwise(F.lpad(s, width, "0"))


def prefix_short_code(code: Column, parent: Column, max_len: int = 3) -> Column:
    """Prefix a code of at most ``max_len`` digits with its parent code when present."""
    s = F.substring_index(squish(code), ".", 1)
    short = (F.length(s) <= max_len) & s.rlike("^[0-9]+$") & parent.isNotNull()
    return F.when(short, F.concat(squish(parent), s)).otherwise(code)


def parent_code(code: Column, n: int = 2) -> Column:
    """Department code: the first ``n`` characters of a municipality code."""
    return F.substring(code, 1, n)


def strip_code_suffix(c: Column, n: int = 3) -> Column:
    """Drop the last ``n`` characters when longer than ``n``, then keep digits only."""
    s = squish(c)
    kept = F.when(F.length(s) > n, s.substr(F.lit(1), F.length(s) - n)).otherwise(s)
    return F.regexp_replace(kept, r"[^0-9]", "")
