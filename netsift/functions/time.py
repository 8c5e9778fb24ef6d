"""Year-less syslog header times (`Mon DD HH:MM:SS`) to timestamps.

The header carries no year and no zone; the caller supplies the year and the
text is read as UTC. Invalid months, days, hours, minutes or seconds give
null rather than rolling over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
_HEADER = r"(?U)^(\w{3})\s+([0-9]+)\s+([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_EPOCH0 = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_header_time(col: Column | str, year: int) -> Column:
    """timestamp_ntz of a header time in `year`, or null when it is not a valid time.

    The pattern runs once: the anchored match is replaced by its five groups
    joined by spaces (no group holds whitespace, and a match always holds a
    colon, so the result differs from the text exactly when it matches).
    """
    text = _c(col)
    month_map = F.create_map(*[x for i, m in enumerate(_MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    joined = F.regexp_replace(text, _HEADER, "$1 $2 $3 $4 $5")
    parts = F.split(joined, " ")
    matched = joined != text
    month = F.try_element_at(month_map, F.lower(parts[0]))
    day = parts[1].try_cast("int")
    hour = parts[2].try_cast("int")
    minute = parts[3].try_cast("int")
    second = parts[4].try_cast("int")
    valid = matched & (hour <= 23) & (minute <= 59) & (second <= 59)
    ts = F.try_make_timestamp_ntz(F.lit(year), month, day, hour, minute, second)
    return F.when(valid, ts)


def header_time(col: Column | str, year: int) -> Column:
    return parse_header_time(col, year)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a timestamp_ntz, independent of the session zone."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH0), ts)


def header_epoch(col: Column | str, year: int) -> Column:
    return epoch_seconds(parse_header_time(col, year))
