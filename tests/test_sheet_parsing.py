"""Date and number text layouts found in the facility sheets."""

from __future__ import annotations

import datetime as dt

import pytest

from beanline.functions.parsing import parse_number_text
from beanline.plans.sheets import build_date_text_parse, build_number_text_parse

D = dt.date


@pytest.mark.parametrize("order, text, expected", [
    ("dmy", "2025-05-14", D(2025, 5, 14)),
    ("dmy", "2025-05-14T08:30:00", D(2025, 5, 14)),
    ("dmy", "14/05/2025", D(2025, 5, 14)),
    ("dmy", "5/14/2025", D(2025, 5, 14)),       # month part above 12: day and month swapped
    ("mdy", "05/14/2025", D(2025, 5, 14)),
    ("mdy", "14/05/2025", D(2025, 5, 14)),
    ("dmy", "14.05.25", D(2025, 5, 14)),
    ("dmy", "01-02-69", D(2069, 2, 1)),         # two-digit years below 70 are 20xx
    ("dmy", "01-02-70", D(1970, 2, 1)),
    ("dmy", "14-May-2025", D(2025, 5, 14)),
    ("dmy", " 3 Sept 25 ", D(2025, 9, 3)),
    ("dmy", "45791", D(2025, 5, 14)),           # spreadsheet serial day
    ("dmy", "31/02/2025", None),
    ("dmy", "13/13/2025", None),
    ("dmy", "not a date", None),
    ("dmy", None, None),
])
def test_date_layouts(spark, order, text, expected):
    df = spark.createDataFrame([(text,)], "date_text STRING")
    assert build_date_text_parse(df, order).collect()[0]["parsed"] == expected


@pytest.mark.parametrize("kind, text, expected", [
    ("decimal_comma", "12,5", 12.5),
    ("decimal_comma", "1.234,5", 1234.5),
    ("thousands", "1,234.50", 1234.5),
    ("rupiah", "Rp1.234,50", 1234.5),
    ("rupiah", "Rp 25.000", 25000.0),
    ("minutes", "12:30", 12.5),
    ("minutes", "9,5", 9.5),
    ("minutes", "12:75", None),
    ("thousands", "n/a", None),
])
def test_number_kinds(spark, kind, text, expected):
    df = spark.createDataFrame([(kind, text)], "kind STRING, text STRING")
    assert build_number_text_parse(df).collect()[0]["parsed"] == expected


def test_temperatures(spark):
    df = spark.createDataFrame([("195.5", 195.5), ("195,5", 195.5), ("201.5 9:40", 201.5), ("9:40", None), ("-", None)], "t STRING, e DOUBLE")
    assert all(r.got == r.e for r in df.select("e", parse_number_text(df.t, "temperature").alias("got")).collect())
