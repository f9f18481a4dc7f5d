"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and their unaccented forms, position by position.
ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇáàâäãéèêëíìîïóòôöõúùûüñç"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUNCaaaaaeeeeiiiiooooouuuunc"

# Tokens that mean "not reported" in the police workbooks, after trim and upper case.
MISSING_TOKENS = ("-", "NO REPORTA", "NO REPORTADO", "NO REPOTADO")
NOT_REPORTED = "NO REPORTADO"


# Characters removed from both ends of text: space, tab, line breaks, form feed, no-break space.
WHITESPACE = " \t\n\r\u000b\f\u00a0"


def squish(c: Column) -> Column:
    """Trim every kind of whitespace (Spark's plain ``trim`` leaves tabs)."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_text(c: Column) -> Column:
    """Trimmed, upper-cased text; null stays null."""
    return F.upper(squish(c))


def fold_accents(c: Column) -> Column:
    """Remove accents from Latin letters, keeping case."""
    return F.translate(c, ACCENTED, UNACCENTED)


def slugify(c: Column) -> Column:
    """Fold accents, turn each run of non-alphanumerics into '_', strip outer '_'; keeps case."""
    s = F.regexp_replace(fold_accents(c), r"[^A-Za-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def normalize_header(c: Column) -> Column:
    """Canonical header text: '_' read as space, trimmed, upper case, no accents, no leading '*'."""
    s = F.regexp_replace(c, "_", " ")
    s = F.upper(fold_accents(squish(s)))
    s = F.regexp_replace(s, r"^\*+\s*", "")
    return F.regexp_replace(s, r"\s+", " ")


def normalize_missing(c: Column, tokens=MISSING_TOKENS, fill: str = NOT_REPORTED,
                      empty_is_missing: bool = False) -> Column:
    """Trimmed upper-case text where null and the missing tokens become ``fill``."""
    absent = [*tokens, ""] if empty_is_missing else list(tokens)
    s = clean_text(c)
    return F.coalesce(F.when(~s.isin(*absent), s), F.lit(fill))  # a null is in no list, and not outside one either
