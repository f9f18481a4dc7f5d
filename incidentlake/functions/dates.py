"""Date, time and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentlake.functions.text import fold_accents, squish

# Spanish month names and their numbers; September has two accepted spellings.
MONTH_NUMBERS = {
    "ENERO": 1, "FEBRERO": 2, "MARZO": 3, "ABRIL": 4, "MAYO": 5, "JUNIO": 6, "JULIO": 7,
    "AGOSTO": 8, "SEPTIEMBRE": 9, "SETIEMBRE": 9, "OCTUBRE": 10, "NOVIEMBRE": 11, "DICIEMBRE": 12,
}

def _day(y: Column, m: Column, d: Column) -> Column:
    """The date of three numbers, or null; a month past December is told apart first, which is cheap and common."""
    return F.when((y >= 1) & (m <= 12), F.call_function("try_make_timestamp_ntz", y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def date_parts(c: Column) -> Column:
    """Numeric parts of a date text: struct(p1, p2, p3, kind) with kind 'slash', 'iso' or null.

    Materialise this struct as a column before ``date_from_parts`` so the
    text is scanned once however many times the parts are used.
    """
    day_part = F.regexp_extract(squish(c), r"^([^\sT]+)", 1)
    parts = F.split(day_part, "[/-]")
    kind = (F.when(day_part.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.lit("slash"))
            .when(day_part.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.lit("iso")))
    return F.struct(*[F.try_element_at(parts, F.lit(i)).try_cast("int").alias(f"p{i}") for i in (1, 2, 3)],
                    kind.alias("kind"))


def date_from_parts(parts: Column) -> Column:
    """Date from ``date_parts``: day-first, else month-first when day-first is impossible, or ISO."""
    p1, p2, p3, kind = parts["p1"], parts["p2"], parts["p3"], parts["kind"]
    return F.coalesce(F.when(kind == "slash", F.coalesce(_day(p3, p2, p1), _day(p3, p1, p2))), F.when(kind == "iso", _day(p1, p2, p3)))


def parse_mixed_date(c: Column) -> Column:
    """Date from day-first, ISO or month-first text, decided per value.

    'd/m/yyyy' is read day-first and falls back to month-first only when the
    day-first reading is impossible; 'yyyy-m-d' is ISO.  A time suffix (after
    a space or 'T') is ignored; anything else, or an impossible day, gives
    null.  For wide projections prefer ``date_parts`` +
    ``date_from_parts`` with the struct materialised in between.
    """
    return date_from_parts(date_parts(c))


def period_start(year: Column, month: Column) -> Column:
    """First day of the month, null when either part is null or out of range."""
    return F.call_function("try_make_timestamp_ntz", year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def fill_date_from_parts(date: Column, year: Column, month: Column, day: Column) -> Column:
    """Keep an existing date, else build one from parts; impossible dates give null."""
    built = F.call_function("try_make_timestamp_ntz", year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.coalesce(date, built)


def month_number(c: Column, names: dict[str, int] = MONTH_NUMBERS) -> Column:
    """Month from a leading integer (no range check), else from the name after the last '.'."""
    s = squish(c)
    lead = F.regexp_extract(s, r"^(\d+)", 1)
    name = F.upper(fold_accents(squish(F.substring_index(s, ".", -1))))
    lookup = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.when(lead != "", lead.cast("int")).otherwise(F.try_element_at(lookup, name))


def split_ordinal_label(c: Column) -> Column:
    """'05. VIERNES' -> struct(num=5, name='VIERNES'); without a number: (null, upper text)."""
    s = squish(c)
    pattern = r"^(\d+)\s*\.\s*(.*)$"
    matched = s.rlike(pattern)
    num = F.when(matched, F.regexp_extract(s, pattern, 1).cast("int"))
    name = F.when(matched, F.upper(squish(F.regexp_extract(s, pattern, 2)))).otherwise(F.upper(s))
    return F.struct(num.alias("num"), name.alias("name"))


TIME_PATTERN = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?\s*(AM|PM|A\.M\.|P\.M\.)?$"


def time_parts(c: Column) -> Column:
    """struct(h, m, s, ap, ok) of a time text (24-hour or AM/PM)."""
    s = F.upper(squish(c))
    sec = F.regexp_extract(s, TIME_PATTERN, 3)
    return F.struct(
        F.regexp_extract(s, TIME_PATTERN, 1).try_cast("int").alias("h"),
        F.regexp_extract(s, TIME_PATTERN, 2).try_cast("int").alias("m"),
        F.when(sec == "", F.lit(0)).otherwise(sec.try_cast("int")).alias("s"),
        F.substring(F.regexp_extract(s, TIME_PATTERN, 4), 1, 1).alias("ap"),
        s.rlike(TIME_PATTERN).alias("ok"))


def time_from_parts(parts: Column) -> Column:
    """HH:MM:SS from ``time_parts``, or null when the text is not a valid time."""
    h, m, sec, ap = parts["h"], parts["m"], parts["s"], parts["ap"]
    hour = (F.when(ap == "A", F.when(h == 12, 0).otherwise(h))
            .when(ap == "P", F.when(h == 12, 12).otherwise(h + 12)).otherwise(h))
    valid_hour = F.when(ap == "", h.between(0, 23)).otherwise(h.between(1, 12))
    valid = parts["ok"] & valid_hour & m.between(0, 59) & sec.between(0, 59)
    return F.when(valid, F.format_string("%02d:%02d:%02d", hour, m, sec))


def normalize_time(c: Column) -> Column:
    """Time of day as HH:MM:SS from 24-hour or AM/PM text; anything else gives null."""
    return time_from_parts(time_parts(c))


def calendar_flags(date: Column) -> dict[str, Column]:
    """Calendar parts and 0/1 flags of a date; the flags are 0 when the date is null."""
    wd = F.weekday(date)
    def flag(cond: Column) -> Column:
        return F.when(date.isNotNull() & cond, 1).otherwise(0)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "weekday": wd,
        "is_weekend": flag(wd >= 5),
        "is_month_end": flag(date == F.last_day(date)),
    }
