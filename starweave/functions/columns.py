"""Column expressions shared by the jobs: time conversion, calendar parts,
code decoding and text clean-up.  All are built-in Spark expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Day zero of SAS date values.
SAS_EPOCH = "1960-01-01"

# Travel-mode codes of the arrival records and their labels.
TRAVEL_MODES = {1: "Air", 2: "Sea", 3: "Land", 9: "Not Reported"}

# Visa-category codes of the arrival records and their labels.
VISA_CATEGORIES = {1: "Business", 2: "Pleasure", 3: "Student"}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_second(ts: ColumnOrName) -> Column:
    """Timestamp of epoch milliseconds, whole seconds (the remainder dropped)."""
    return F.timestamp_seconds(F.floor(_col(ts) / 1000))


def epoch_ms_to_timestamp(ts: ColumnOrName) -> Column:
    """Timestamp of epoch milliseconds, keeping the milliseconds."""
    return F.timestamp_millis(_col(ts))


def weekday_from_sunday0(t: ColumnOrName) -> Column:
    """Weekday as int, Sunday = 0 to Saturday = 6."""
    return F.dayofweek(_col(t)) - 1


def weekday_from_monday1(t: ColumnOrName) -> Column:
    """Weekday as int, Monday = 1 to Sunday = 7."""
    return F.weekday(_col(t)) + 1


def weekday_from_sunday1(t: ColumnOrName) -> Column:
    """Weekday as int, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(t))


def time_parts(t: ColumnOrName) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and year of a timestamp."""
    t = _col(t)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
    }


def sas_days_to_date(days: ColumnOrName) -> Column:
    """Date of a SAS day number (days since 1960-01-01); NULL stays NULL."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), truncate_to_int(days))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Date of ``YYYY-MM-DD`` text; malformed or NULL text gives NULL."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def truncate_to_int(x: ColumnOrName) -> Column:
    """A double truncated toward zero to int; NULL, NaN or out of range gives NULL."""
    return _col(x).try_cast("int")


def whole_decimal(x: ColumnOrName, rounded: bool = False) -> Column:
    """A number, or its text, as a whole decimal(18,0): truncated toward zero, or with
    ``rounded`` the nearest whole number, halves away from zero."""
    number = _col(x).try_cast("double")
    if rounded:
        # Through text, so that a half is one in the number as written.
        return number.cast("string").try_cast("decimal(38,18)").try_cast("decimal(18,0)")
    return number.try_cast("bigint").try_cast("decimal(18,0)")


def text_to_long(x: ColumnOrName) -> Column:
    """Decimal text (``'1.5E+12'``, ``'42'``) to bigint, truncating; bad text gives NULL."""
    d = _col(x).try_cast("decimal(38,18)")
    return F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).try_cast("bigint")


def text_to_int(x: ColumnOrName) -> Column:
    """Integer text to int; empty, fractional or bad text gives NULL."""
    return _col(x).try_cast("int")


def text_to_float(x: ColumnOrName) -> Column:
    """Decimal text to a 32-bit float; empty or bad text gives NULL."""
    return _col(x).try_cast("float")


def decode_enum(code: ColumnOrName, mapping: Mapping[int, str]) -> Column:
    """Label of an integer code (given as a number); unknown codes give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(int(k)), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), truncate_to_int(code))


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """One row per day from ``start`` to ``end`` inclusive (use in a select)."""
    return F.explode(F.sequence(_col(start), _col(end), F.expr("INTERVAL 1 DAY")))


def normalize_name(name: ColumnOrName) -> Column:
    """Upper-case, remove every parenthesised or bracketed part, trim trailing blanks.

    A part runs from ``(`` or ``[`` to the next ``)`` or ``]``.
    """
    upper = F.upper(_col(name))
    no_parts = F.regexp_replace(upper, r"[(\[][^)\]]*[)\]]", "")
    return F.regexp_replace(no_parts, r"[ \t]+$", "")


def divide_as(a: ColumnOrName, b: ColumnOrName, type_name: str) -> Column:
    """True division cast to ``type_name``; division by zero or NULL gives NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double")).try_cast(type_name)


def strip_label(text: ColumnOrName) -> Column:
    """Strip a quoted label: blanks, then ';', then blanks, then single quotes, then blanks."""
    t = _col(text)
    for pattern in (r"^\s+|\s+$", r"^;+|;+$", r"^\s+|\s+$", r"^'+|'+$", r"^\s+|\s+$"):
        t = F.regexp_replace(t, pattern, "")
    return t


def non_empty(c: ColumnOrName) -> Column:
    """The value, or NULL when it is the empty string."""
    return F.nullif(_col(c), F.lit(""))
