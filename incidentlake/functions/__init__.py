"""Column expressions used across the ingestion and feature jobs.

Every function takes and returns a ``pyspark.sql.Column`` built from native
Spark functions, so they stay inside whole-stage code generation.
"""

from incidentlake.functions.codes import normalize_code, parent_code, prefix_short_code, strip_code_suffix
from incidentlake.functions.dates import (
    calendar_flags, month_number, parse_mixed_date, period_start, split_ordinal_label, normalize_time,
)
from incidentlake.functions.numbers import (
    clean_coordinate, cyclic_cos, cyclic_sin, log1p_or_null, parse_locale_number, rate_per, to_number,
)
from incidentlake.functions.text import (
    clean_text, fold_accents, normalize_header, normalize_missing, slugify, squish,
)

__all__ = [
    "calendar_flags", "clean_coordinate", "clean_text", "cyclic_cos", "cyclic_sin", "fold_accents",
    "log1p_or_null", "month_number", "normalize_code", "normalize_header", "normalize_missing",
    "normalize_time", "parent_code", "parse_locale_number", "parse_mixed_date", "period_start",
    "prefix_short_code", "rate_per", "slugify", "split_ordinal_label", "squish", "strip_code_suffix",
    "to_number",
]
