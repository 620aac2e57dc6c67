"""Parsing of text that arrives from sheets and forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beanline.functions.core import LOCAL_OFFSET_HOURS

# Leading decimal number: optional sign, digits, optional fraction, after leading white space.
LEADING_NUMBER = r"^\s*([+-]?\d+(\.\d+)?)"


def parse_weight_text(text: Column) -> Column:
    """Weight typed as text ('12.5', '12.5 kg', 'N/A', '') as a number; anything unreadable, empty
    or not positive becomes 0 (trailing units and notes are ignored)."""
    number = F.regexp_extract(text, LEADING_NUMBER, 1).try_cast("double")
    return F.when(number > 0, number).otherwise(F.lit(0.0))


# English month abbreviations in calendar order, as sheets write them ('14-May-2025').
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
# Day 0 of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"
# Two-digit years below the pivot are 20xx, the rest 19xx.
TWO_DIGIT_YEAR_PIVOT = 70

_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})([T ].*)?$"
_NUMERIC = r"^(\d{1,2})[/.-](\d{1,2})[/.-](\d{4}|\d{2})$"
_NAMED = r"^(\d{1,2})[- ]([A-Za-z]{3})[A-Za-z]*[- ,]+(\d{4}|\d{2})$"
_SERIAL = r"^(\d{5})(\.\d+)?$"


def _full_year(y: Column) -> Column:
    yi = y.cast("int")
    return F.when(F.length(y) == 2, F.when(yi < TWO_DIGIT_YEAR_PIVOT, yi + 2000).otherwise(yi + 1900)).otherwise(yi)


def _date_of(y: Column, m: Column, d: Column) -> Column:
    """Calendar date or null when the parts do not form a real date."""
    return F.try_to_date(F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd")


def parse_date_text(text: Column, order: str) -> Column:
    """Date typed in a sheet, or null when unreadable. Layouts: ISO 'YYYY-MM-DD' (time ignored);
    numeric day, month and year separated by '/', '.' or '-' read in ``order`` ('dmy' or 'mdy'),
    with day and month swapped when the month part is above 12; 'D-Mon-YYYY'; two-digit years
    pivot at 70; a five-digit number is a spreadsheet serial day."""
    if order not in ("dmy", "mdy"):
        raise ValueError("order must be 'dmy' or 'mdy'")
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    iso = _date_of(F.regexp_extract(s, _ISO, 1).cast("int"), F.regexp_extract(s, _ISO, 2).cast("int"),
                   F.regexp_extract(s, _ISO, 3).cast("int"))
    a = F.regexp_extract(s, _NUMERIC, 1).cast("int")
    b = F.regexp_extract(s, _NUMERIC, 2).cast("int")
    day, month = (a, b) if order == "dmy" else (b, a)
    swap = month > 12
    numeric = _date_of(_full_year(F.regexp_extract(s, _NUMERIC, 3)),
                       F.when(swap, day).otherwise(month), F.when(swap, month).otherwise(day))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                                F.lower(F.regexp_extract(s, _NAMED, 2)))
    named = _date_of(_full_year(F.regexp_extract(s, _NAMED, 3)), F.when(month_no > 0, month_no),
                     F.regexp_extract(s, _NAMED, 1).cast("int"))
    serial = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.regexp_extract(s, _SERIAL, 1).cast("int"))
    return (F.when(s.rlike(_ISO), iso).when(s.rlike(_NUMERIC), numeric)
            .when(s.rlike(_NAMED), named).when(s.rlike(_SERIAL), serial))


_DATE_TIME = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?)?(Z?)$"


def parse_local_datetime(text: Column) -> Column:
    """Instant of a date and time typed in the facility's local time, or in UTC with a ``Z`` behind it;
    seconds or the whole time may be missing (then 0). Null when unreadable or no real date."""
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    part = lambda n, default: F.coalesce(F.nullif(F.regexp_extract(s, _DATE_TIME, n), F.lit("")), F.lit(default))
    zone = F.when(part(4, "") == "Z", "+00:00").otherwise(f"+{LOCAL_OFFSET_HOURS:02d}:00")
    full = F.concat(part(1, ""), F.lit(" "), part(2, "00:00"), part(3, ":00"), zone)
    return F.when(s.rlike(_DATE_TIME), F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ssxxx")))


NUMBER_KINDS = ("decimal_comma", "thousands", "rupiah", "minutes", "temperature")


def parse_number_text(text: Column, kind: str) -> Column:
    """Number typed in a sheet, or null when unreadable.

    * ``decimal_comma``: '1.234,5' or '12,5' (dots group thousands, comma is the decimal mark)
    * ``thousands``: '1,234.5' (commas group thousands)
    * ``rupiah``: 'Rp1.234,50' or 'Rp 1.234' (currency mark, then decimal_comma)
    * ``temperature``: '195.5' or '195,5', also with a time behind it ('195.5 / 9:40', '195.5, 9:40')
    * ``minutes``: 'mm:ss' as minutes (12:30 is 12.5), or a plain number of minutes
    """
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    if kind == "decimal_comma":
        return F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", ".").try_cast("double")
    if kind == "thousands":
        return F.regexp_replace(s, ",", "").try_cast("double")
    if kind == "rupiah":
        return parse_number_text(F.regexp_replace(s, r"^(?i)rp\.?\s*", ""), "decimal_comma")
    if kind == "temperature":
        number = r"^(\d+(?:[.,]\d+)?)(?![\d:.]|,(?!\s*\d+:))"
        return F.regexp_replace(F.regexp_extract(s, number, 1), ",", ".").try_cast("double")
    if kind == "minutes":
        mmss = r"^(\d+):([0-5]\d)$"
        return (F.when(s.rlike(mmss), F.regexp_extract(s, mmss, 1).cast("double")
                       + F.regexp_extract(s, mmss, 2).cast("double") / 60.0)
                .otherwise(F.regexp_replace(s, ",", ".").try_cast("double")))
    raise ValueError(f"kind must be one of {NUMBER_KINDS}")
