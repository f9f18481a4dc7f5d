"""Domain vocabularies: offence categories, their file tokens and column suffixes.

These are the published category names of the incident sources; every job
that pivots, labels or backfills by category takes them from here.
"""

from __future__ import annotations

# The eight canonical offence categories, in reporting order.
CATEGORIES = (
    "HURTOS", "LESIONES", "VIOLENCIA INTRAFAMILIAR", "AMENAZAS",
    "DELITOS SEXUALES", "HOMICIDIOS", "EXTORSION", "ABIGEATO",
)

# Workbook file-name tokens and open-data file stems -> canonical category.
CATEGORY_TOKENS = {
    "hurto-personas": "HURTOS",
    "lesiones-personales": "LESIONES",
    "violencia-intrafamiliar": "VIOLENCIA INTRAFAMILIAR",
    "amenazas": "AMENAZAS",
    "delitos-sexuales": "DELITOS SEXUALES",
    "delitos": "DELITOS SEXUALES",
    "homicidios": "HOMICIDIOS",
    "extorsion": "EXTORSION",
    "abigeato": "ABIGEATO",
    "hurtos_personas": "HURTOS",
    "lesiones_personales": "LESIONES",
    "violencia_intrafamiliar": "VIOLENCIA INTRAFAMILIAR",
    "delitos_sexuales": "DELITOS SEXUALES",
    "delitos_informaticos": "DELITOS INFORMATICOS",
}

CYBER_CATEGORY = "DELITOS INFORMATICOS"

# Risk tiers, lowest first, and their labels.
RISK_TIERS = ("BAJO", "MEDIO", "ALTO")

# Region of interest: department code and name.
REGION_CODE = "31"
REGION_NAME = "ALTOLLANO"
CAPITAL_CODE = "31001"

# Targets per term of office: category -> target column.
TARGET_COLUMNS = (
    ("HOMICIDIOS", "target_homicides"),
    ("HURTOS", "target_thefts"),
    ("LESIONES", "target_injuries"),
)

# Open-data slices that fill known gaps of the police workbooks:
# (category, incident year, mode) where mode is "append" or "replace".
BACKFILL_RULES = (
    ("DELITOS SEXUALES", 2021, "append"),
    ("HURTOS", 2022, "replace"),
)


def suffix(category: str) -> str:
    """Column suffix of a category: lower case, '_' for space."""
    return category.lower().replace(" ", "_")


CATEGORY_SUFFIXES = tuple(suffix(c) for c in CATEGORIES)
