"""Text parsing helpers with the forgiving rules of the notice and log feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leading_int(text: Column) -> Column:
    """The integer at the start of ``text`` (leading white space and a sign
    allowed, digits up to the first non-digit); 0 when there is none, when it
    is 0 or when it does not fit an int."""
    digits = F.regexp_extract(text, r"^\s*([+-]?\d+)", 1)
    value = F.when(digits != "", digits.try_cast("int"))
    return F.coalesce(F.when(value != 0, value), F.lit(0))


def iso_instant(text: Column) -> Column:
    """An ISO-8601 date or timestamp in ``text``, white space around it aside, as a timestamp.

    A missing offset means the session zone (UTC here); anything that does
    not parse, such as ``n/a``, a day-first date or a time alone, gives NULL.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^\d{4}-\d\d-\d\d([T ]|$)"), F.try_to_timestamp(trimmed))


def iso_utc(ts: Column, millis: bool = False) -> Column:
    """A timestamp as ISO-8601 UTC text, such as ``2026-03-01T00:00:00Z``."""
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'" if millis else "yyyy-MM-dd'T'HH:mm:ss'Z'"
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)
