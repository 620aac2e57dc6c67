"""A log of what micro-batches brought, kept by part (a day, say), so that a later micro-batch can read
again just the parts that it touches.

A micro-batch that is repeated after a failure overwrites the files it wrote before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def log_parts(rows: DataFrame, path: str, part: str, batch_id: int) -> None:
    """Add ``rows`` of one micro-batch; column ``part`` says where each belongs."""
    (rows.withColumn("micro_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part, "micro_batch").parquet(path))


def read_parts(spark: SparkSession, path: str, schema: str, part: str, batch_id: int) -> DataFrame:
    """All logged rows, up to this micro-batch, of the parts that this micro-batch touched. Other parts
    are neither read nor, once their names are known, listed."""
    log = spark.read.schema(f"{schema}, micro_batch BIGINT").parquet(path)
    touched = [r[0] for r in log.where(F.col("micro_batch") == batch_id).select(part).distinct().collect()]
    return log.where(F.col(part).isin(touched) & (F.col("micro_batch") <= batch_id))
