"""Time, text and number expressions used across the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The facility's business day is local time, UTC+8 (no daylight saving).
LOCAL_OFFSET_HOURS = 8
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local calendar date of an instant, independent of the session time zone."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def to_instant(value: str | dt.datetime) -> dt.datetime:
    """Parse an ISO instant; text without an offset is taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def ts_lit(value: str | dt.datetime) -> Column:
    """Timestamp literal of an instant (see :func:`to_instant`)."""
    return F.lit(to_instant(value))


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Null for null, empty or all-blank text, else the stripped text."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def tag(c: Column | str) -> Column:
    """Normalised RFID tag: stripped and upper-cased."""
    return F.upper(strip_ws(c))


def coffee_type(c: Column | str) -> Column:
    """Coffee type with case and space drift removed: stripped, first letter upper, rest lower."""
    s = strip_ws(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def nonneg_weight(c: Column | str) -> Column:
    """Weight with null and non-positive values counted as 0."""
    w = _col(c)
    return F.when(w > 0, w).otherwise(F.lit(0.0))


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero at ``scale`` decimals, returned as double.

    The value first goes through decimal(38,10), so a binary sum or mean that lands a hair below
    a half (3.2249999999999996 for 3.225) still rounds up as it would on paper."""
    return F.round(_col(c).cast("decimal(38,10)"), scale).cast("double")
