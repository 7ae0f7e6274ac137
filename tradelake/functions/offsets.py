"""Source ``datetimeoffset`` values carried as text.

The source writes them as ``YYYY-MM-DD HH:MM:SS[.fffffff] +HH:MM``: a wall
clock and its offset from UTC. Spark keeps microseconds, so a seventh
fraction digit is truncated. All results are ``timestamp_ntz``, which keeps
them independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET_TEXT = r"^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2})(\.\d+)?\s*([+-])(\d{2}):?(\d{2})\s*$"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _canonical(c: Column) -> Column:
    """True for the source's fixed-width form ``YYYY-MM-DD HH:MM:SS.fffffff +HH:MM``."""
    return ((F.length(c) == 34) & (F.substring(c, 20, 1) == ".") & (F.substring(c, 28, 1) == " ")
            & F.substring(c, 29, 1).isin("+", "-") & (F.substring(c, 32, 1) == ":"))


def wall_clock(col: Column | str) -> Column:
    """The local wall clock of an offset text, truncated to microseconds.

    The source's fixed-width form is cut by position; any other layout goes
    through the general pattern.
    """
    c = _as_col(col)
    fast = F.substring(c, 1, 26).try_cast("timestamp_ntz")
    return F.when(_canonical(c), fast).otherwise(_wall_clock_general(c))


def _wall_clock_general(c: Column) -> Column:
    base = F.regexp_extract(c, _OFFSET_TEXT, 1)
    frac = F.regexp_extract(c, _OFFSET_TEXT, 2)
    micro = F.rpad(F.substring(F.concat(frac, F.lit(".")), 2, 6), 6, "0")
    text = F.concat(F.translate(base, "T", " "), F.lit("."), micro)
    return F.when(c.rlike(_OFFSET_TEXT), text.try_cast("timestamp_ntz"))


def offset_minutes(col: Column | str) -> Column:
    """The offset from UTC in minutes, east positive."""
    c = _as_col(col)
    fast_sign = F.when(F.substring(c, 29, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    fast = fast_sign * (F.substring(c, 30, 2).try_cast("int") * 60 + F.substring(c, 33, 2).try_cast("int"))
    return F.when(_canonical(c), fast).otherwise(_offset_minutes_general(c))


def _offset_minutes_general(c: Column) -> Column:
    sign = F.when(F.regexp_extract(c, _OFFSET_TEXT, 3) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(c, _OFFSET_TEXT, 4).cast("int")
    minutes = F.regexp_extract(c, _OFFSET_TEXT, 5).cast("int")
    return F.when(c.rlike(_OFFSET_TEXT), sign * (hours * 60 + minutes))


def _add_minutes(ts: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, ts)


def stamp_to_utc(col: Column | str) -> Column:
    """Change stamp in UTC: wall clock minus offset, at any year, no repair."""
    return _add_minutes(wall_clock(col), -offset_minutes(col))


def repair_offset_timestamp(col: Column | str) -> Column:
    """The extraction's four-way rule for offset timestamps other than STAMP.

    Before 1900 the wall clock is moved to year 1900 (29 February becomes
    28 February); a negative offset then takes three hours off. From 1900 on
    a negative offset takes three hours off the wall clock and any other
    offset gives UTC.
    """
    local = wall_clock(col)
    off = offset_minutes(col)
    early = F.year(local) < 1900
    moved = F.timestamp_add("YEAR", F.lit(1900) - F.year(local), local)
    base = F.when(early, moved).otherwise(local)
    return (
        F.when(off < 0, _add_minutes(base, F.lit(-180)))
        .when(early, base)
        .otherwise(_add_minutes(local, -off))
    )
