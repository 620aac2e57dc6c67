"""Sheet text parsing jobs: dates and numbers typed into spreadsheets, read back into values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beanline.functions import parse_date_text, parse_number_text


def build_date_text_parse(date_texts: DataFrame, order: str = "dmy") -> DataFrame:
    """Rows with a ``date_text`` column gain ``parsed`` (date, null when unreadable)."""
    return date_texts.withColumn("parsed", parse_date_text(F.col("date_text"), order))


def build_number_text_parse(number_texts: DataFrame) -> DataFrame:
    """Rows with ``kind`` and ``text`` columns gain ``parsed`` (double, null when unreadable)."""
    kind = F.col("kind")
    parsed = F.lit(None).cast("double")
    for k in ("decimal_comma", "thousands", "rupiah", "minutes"):
        parsed = F.when(kind == k, parse_number_text(F.col("text"), k)).otherwise(parsed)
    return number_texts.withColumn("parsed", parsed)
