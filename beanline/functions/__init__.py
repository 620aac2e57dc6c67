"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs), so
they stay inside whole-stage code generation."""

from beanline.functions.core import (
    LOCAL_OFFSET_HOURS, blank_to_null, coffee_type, date_lit, local_date, nonneg_weight,
    round_half_up, strip_ws, tag, ts_lit, to_instant,
)
from beanline.functions.parsing import parse_date_text, parse_local_datetime, parse_number_text, parse_weight_text

__all__ = ["parse_date_text", "parse_local_datetime", "parse_number_text", "parse_weight_text",
    "LOCAL_OFFSET_HOURS", "blank_to_null", "coffee_type", "date_lit", "local_date", "nonneg_weight",
    "round_half_up", "strip_ws", "tag", "ts_lit", "to_instant",
]
