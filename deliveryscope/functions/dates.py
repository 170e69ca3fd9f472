"""Parsing of the tracker's date texts.

Three clocks are in play: creation times are read as wall-clock values with
any offset dropped, update times as instants with the offset applied, and
plan dates as day-first calendar dates.  Only the listed forms are read;
anything else becomes NULL in its own row, never an error for the job.
The session time zone must be UTC (see ``session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, strip_ws

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d{2}:?\d{2})"

# ISO date and time with an optional offset, the offset kept apart.
_ISO_WALL = rf"^({_DATE})T({_TIME}){_OFFSET}?$"
_PLAIN_WALL = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DAY_FIRST = r"^\d{1,2}/\d{1,2}/\d{4}$"
_ISO_DAY = rf"^{_DATE}$"
_INSTANT = rf"^({_DATE})[T ]({_TIME})({_OFFSET})?$"


def parse_created(raw: Column | str) -> Column:
    """Creation text as a wall-clock ``timestamp_ntz``, offset dropped.

    Accepted after trimming: ISO ``yyyy-MM-ddTHH:mm:ss[.f][offset]``,
    ``yyyy-MM-dd HH:mm:ss`` and day-first ``d/M/yyyy`` at midnight.
    """
    s = strip_ws(raw)
    iso = F.concat_ws(" ", F.regexp_extract(s, _ISO_WALL, 1), F.regexp_extract(s, _ISO_WALL, 2))
    day_first = F.call_function("try_to_date", s, F.lit("d/M/yyyy"))
    return (
        F.when(s.rlike(_ISO_WALL), iso.try_cast("timestamp_ntz"))
        .when(s.rlike(_PLAIN_WALL), s.try_cast("timestamp_ntz"))
        .when(s.rlike(_DAY_FIRST), day_first.cast("timestamp_ntz"))
    )


def parse_instant(raw: Column | str) -> Column:
    """Date-time text as a UTC instant, its offset applied; no offset means UTC.

    Accepted: ``yyyy-MM-dd``, 'T' or a space, ``HH:mm:ss[.f]`` and an
    optional ``Z``, ``±HHMM`` or ``±HH:MM`` offset.
    """
    s = col_of(raw)
    offset = F.regexp_extract(s, _INSTANT, 3)
    offset = (
        F.when(offset == "", F.lit("Z"))
        .when(offset.rlike(r"^[+-]\d{4}$"), F.concat(F.substring(offset, 1, 3), F.lit(":"), F.substring(offset, 4, 2)))
        .otherwise(offset)
    )
    text = F.concat(F.regexp_extract(s, _INSTANT, 1), F.lit("T"), F.regexp_extract(s, _INSTANT, 2), offset)
    return F.when(s.rlike(_INSTANT), text.try_cast("timestamp"))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC (the session zone)."""
    return F.to_date(col_of(ts))


def parse_due(raw: Column | str) -> Column:
    """Planned finish date: day-first ``d/M/yyyy``, else ISO ``yyyy-MM-dd``."""
    s = strip_ws(raw)
    return (
        F.when(s.rlike(_DAY_FIRST), F.call_function("try_to_date", s, F.lit("d/M/yyyy")))
        .when(s.rlike(_ISO_DAY), F.call_function("try_to_date", s, F.lit("yyyy-MM-dd")))
    )
