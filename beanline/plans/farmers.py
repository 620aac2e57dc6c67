"""Farmer register jobs: the directory summary and the register rule check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import nonneg_weight, round_half_up, strip_ws
from beanline.plans.common import batch_price, distinct_batches, errors_array
from beanline.sources import read_table

# Farm types the register accepts, exactly as stored.
FARM_TYPES = ("Arabica", "Robusta", "Mix", "Mixed")


def elevation_label(lo: F.Column, hi: F.Column) -> F.Column:
    """'min–max m' (en dash, whole metres), one value when both are equal or only one is known,
    null when neither is; a minimum above the maximum is shown as stored."""
    lo_s = F.round(lo, 0).cast("bigint").cast("string")
    hi_s = F.round(hi, 0).cast("bigint").cast("string")
    return (F.when(lo.isNull() & hi.isNull(), F.lit(None).cast("string"))
            .when(lo.isNull(), F.concat(hi_s, F.lit(" m")))
            .when(hi.isNull() | (lo == hi), F.concat(lo_s, F.lit(" m")))
            .otherwise(F.concat(lo_s, F.lit("–"), hi_s, F.lit(" m"))))


def build_farmer_directory_summary(farmers: DataFrame, receiving: DataFrame, cherry_qc: DataFrame) -> DataFrame:
    deliveries = (distinct_batches(receiving).where(F.col("farmerID").isNotNull())
                  .select("batchNumber", "farmerID", "weight", "receivingDate")
                  .join(batch_price(cherry_qc), "batchNumber", "left"))
    w = nonneg_weight("weight")
    priced_w = F.when(F.col("price").isNotNull() & (F.col("weight") > 0), F.col("weight"))
    per_farmer = deliveries.groupBy("farmerID").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(w).alias("total_weight"),
        F.min("receivingDate").alias("first_delivery"),
        F.max("receivingDate").alias("last_delivery"),
        F.sum(priced_w * F.col("price")).alias("pw"),
        F.sum(priced_w).alias("pw_weight"),
    )
    return (farmers.join(per_farmer, "farmerID", "left")
            .select("farmerID", "farmerName", "farmType",
                    F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
                    F.coalesce("total_weight", F.lit(0.0)).alias("total_weight"),
                    "first_delivery", "last_delivery",
                    F.when(F.coalesce("pw_weight", F.lit(0.0)) != 0,
                           round_half_up(F.col("pw") / F.col("pw_weight"), 2)).alias("avg_price"),
                    elevation_label(F.col("elevationMin"), F.col("elevationMax")).alias("elevation")))


def farmer_directory_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Farmer directory with delivery count, weight, first/last delivery, weight-averaged price
    and elevation label."""
    return build_farmer_directory_summary(read_table(spark, base_dir, "farmers"),
                                          read_table(spark, base_dir, "receiving"),
                                          read_table(spark, base_dir, "cherry_qc"))


def build_farmer_rule_checks(farmers: DataFrame) -> DataFrame:
    errors = errors_array(
        (F.coalesce(strip_ws("farmerName") == "", F.lit(True)), "name missing"),
        (F.coalesce(~F.col("farmType").isin(*FARM_TYPES), F.lit(True)), "unknown farm type"),
        (F.col("farmerLandArea") < 0, "negative land area"),
        (F.col("elevationMin") > F.col("elevationMax"), "elevation min above max"),
    )
    return farmers.select("farmerID", errors.alias("errors")).withColumn("valid", F.size("errors") == 0)


def farmer_rule_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule check of the farmer register: name, farm type, land area, elevation order."""
    return build_farmer_rule_checks(read_table(spark, base_dir, "farmers"))
