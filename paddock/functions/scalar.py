"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Spark runs in ANSI mode, so the tolerant ``try_`` and ``get``
forms are used wherever dirty input must become NULL instead of failing a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a race start: the race date and its clock time, read as UTC.
RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Display format of a birth date.
DISPLAY_DATE_FORMAT = "dd-MM-yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fn_concat(*parts: Column | str) -> Column:
    """Join strings; NULL if any part is NULL (unlike ``concat_ws``)."""
    return F.concat(*[_col(p) for p in parts])


def fn_split_index(s: Column | str, sep: str, index: int) -> Column:
    """Zero-based token of a split; NULL when the string has fewer tokens."""
    return F.get(F.split(_col(s), sep), F.lit(index))


def fn_upper(s: Column | str) -> Column:
    """Upper case by Unicode rules."""
    return F.upper(_col(s))


def fn_to_timestamp(date: Column | str, clock: Column | str) -> Column:
    """A date plus an ``HH:mm:ss`` clock string, as a UTC timestamp.

    NULL when either part is NULL or the clock is not a valid time (``\\N``,
    ``TBC``, ``25:61:00``).  The explicit ``+0000`` offset makes the result
    independent of the session time zone.
    """
    text = F.concat(_col(date).cast("string"), F.lit(" "), _col(clock), F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_FORMAT + " xx"))


def fn_date_format(date: Column | str, fmt: str = DISPLAY_DATE_FORMAT) -> Column:
    """Format a date, by default as ``dd-MM-yyyy``."""
    return F.date_format(_col(date), fmt)


def fn_case_when(predicate: Column, value: Column) -> Column:
    """A value where the predicate holds, NULL elsewhere."""
    return F.when(predicate, value)


def fn_position_score(position: Column | str) -> Column:
    """Era-neutral score of a finish: 11 minus the position (10 for a win)."""
    return F.lit(11) - _col(position)


def cast_to_schema(df, schema: str):
    """Cast and order columns to a declared schema (names must exist in ``df``)."""
    from pyspark.sql.types import _parse_datatype_string

    fields = _parse_datatype_string(schema).fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


# A lap time as delivered: minutes, two-digit seconds and milliseconds ("1:41.958").
LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})$"


def fn_lap_time_ms(s: Column | str) -> Column:
    """A ``m:ss.SSS`` lap time in milliseconds; NULL for ``\\N``, blanks or anything else."""
    c = _col(s)
    part = [F.regexp_extract(c, LAP_TIME_PATTERN, i) for i in (1, 2, 3)]
    return part[0].try_cast("int") * 60000 + part[1].try_cast("int") * 1000 + part[2].try_cast("int")
