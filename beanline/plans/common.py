"""Derived frames several jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beanline.functions import coffee_type


def distinct_batches(receiving: DataFrame) -> DataFrame:
    """One row per delivered batch. Repeated receiving rows of a batch are identical copies, so one
    is kept; the result is hash-partitioned by batchNumber, which later joins on that key reuse."""
    return receiving.dropDuplicates(["batchNumber"])


def typed_batches(receiving: DataFrame) -> DataFrame:
    """Distinct batches of the two coffee types, with ``ctype`` = 'Arabica' or 'Robusta'."""
    return (distinct_batches(receiving)
            .withColumn("ctype", coffee_type("type"))
            .where(F.col("ctype").isin("Arabica", "Robusta")))


def batch_price(cherry_qc: DataFrame) -> DataFrame:
    """Cherry price of a batch: the highest non-null price among its quality checks (partial
    aggregation before the shuffle, so a batch with many checks costs one row per task)."""
    return (cherry_qc.where(F.col("price").isNotNull())
            .groupBy("batchNumber").agg(F.max("price").alias("price")))


def errors_array(*rules) -> F.Column:
    """Array of the messages whose condition holds, in the order given; each rule is
    ``(condition, message)``. Null conditions never add a message."""
    return F.filter(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in rules]), lambda x: x.isNotNull())
