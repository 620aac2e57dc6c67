"""Top-1 per key."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (compared left to right; nulls
    rank lowest). Done as a partially aggregated ``max_by`` over a struct of all columns, so the
    rows of a busy key are reduced inside each task before the shuffle instead of being sorted
    together in one task."""
    cols = [c for c in df.columns]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("__row"))
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in cols])
