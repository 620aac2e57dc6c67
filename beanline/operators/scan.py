"""Skew-safe ordered scans: running sums and maxima, and the previous row's value, per key.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task; when one key
holds a large share of the data (a gateway device, a busy stock item) that task holds it all. These
operators split each key's rows into ordered buckets (a column that never decreases along the
order, such as the day of the ordering timestamp or a range of arrival ids), scan each bucket in
its own window partition, and add a carry-in from the earlier buckets of the same key. The carry
comes from one row per (key, bucket), so its window is as long as the number of buckets, not the
number of rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}
_COMBINE = {"max": F.greatest, "min": F.least}


def _combine(func: str, carry: Column, local: Column) -> Column:
    if func == "sum":
        # null + x is null: a side without rows contributes nothing
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    return _COMBINE[func](carry, local)


def running_agg(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column | str], value: Column | str,
                out: str, func: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add ``out`` = ``func`` (sum, max or min) of ``value`` over the rows of the same ``keys`` up
    to this row in ``order`` (this row included unless ``inclusive`` is false).

    ``bucket`` names a column of ``df`` that never decreases along ``order`` within a key.
    Null values are skipped; ``out`` is null when no earlier value exists (for sums as well)."""
    agg = _AGGS[func]
    val = F.col(value) if isinstance(value, str) else value
    part = [*keys, bucket]
    upper = 0 if inclusive else -1
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local = df.withColumn("__val", val).withColumn("__local", agg("__val").over(within))
    # The totals are one row per key and bucket; the input is read a second time to compute them.
    per_bucket = local.groupBy(*part).agg(agg("__val").alias("__bucket"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*part, agg("__bucket").over(earlier).alias("__carry"))
    return (local.join(carry, part)
            .withColumn(out, _combine(func, F.col("__carry"), F.col("__local")))
            .drop("__val", "__local", "__carry"))


def previous_value(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column | str],
                   value: str, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same ``keys`` in ``order`` (null for the
    first row), computed per bucket with the last value of the nearest earlier bucket carried in.

    ``order`` must end in columns that make the order total, so "previous" is well defined."""
    part = [*keys, bucket]
    within = Window.partitionBy(*part).orderBy(*order)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    local = df.withColumn("__prev", F.lag(value).over(within))
    last_in_bucket = local.groupBy(*part).agg(F.max_by(F.col(value), F.struct(*order_cols)).alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy(bucket)
    carry = last_in_bucket.select(*part, F.lag("__last").over(earlier).alias("__carry"))
    first_in_bucket = F.row_number().over(within) == 1
    return (local.withColumn("__first", first_in_bucket)
            .join(carry, part)
            .withColumn(out, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev")))
            .drop("__prev", "__carry", "__first"))
