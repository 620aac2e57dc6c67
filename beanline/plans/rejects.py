"""Wet-mill rejects: those of a day and producer become one new batch.

The rejects of a day are only merged when they come from two batches or more. The new batch belongs to the
farmer with the most rejected weight in it and gets the next free ``-RJ`` number of its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions import local_date, strip_ws
from beanline.operators import insert_if_absent
from beanline.plans.common import distinct_batches
from beanline.plans.receiving import format_batch_id, parse_batch_id
from beanline.sources import read_member, read_table

SUFFIX = "-RJ"


def _weighed(weighings: DataFrame, receiving: DataFrame) -> DataFrame:
    """Rejected weight per local day and batch, with the batch's producer and farmer."""
    batches = distinct_batches(receiving).select("batchNumber", "producer", "farmerID", strip_ws("farmerName").alias("farmerName"))
    return (weighings.where("rejectWeight > 0").groupBy(local_date("weighed_at").alias("day"), "batchNumber")
            .agg(F.sum("rejectWeight").alias("weight"), F.max("weighed_at").alias("weighed_at")).join(batches, "batchNumber", "left"))


def build_merge_rejects(weighings: DataFrame, receiving: DataFrame) -> DataFrame:
    """One row per day and producer with rejects: the new batch, its weight, sources and farmer, or the
    ``reason`` why none is made. Weighings of nothing are left out. Farmers are compared by weight, then by smaller id."""
    sources = _weighed(weighings, receiving)
    farmers = (sources.where("farmerID IS NOT NULL").groupBy("day", "producer", "farmerID").agg(F.sum("weight").alias("w"), F.min("farmerName").alias("farmerName"))
               .groupBy("day", "producer").agg(F.max_by(F.struct("farmerID", "farmerName"), F.struct("w", -F.col("farmerID"))).alias("farmer")))
    groups = (sources.groupBy("day", "producer").agg(F.count(F.lit(1)).alias("sources"), F.sum("weight").alias("weight"), F.max("weighed_at").alias("weighed_at"))
              .join(farmers, ["day", "producer"], "left"))
    reason = F.when(F.col("producer").isNull(), "batches not received").when(F.col("sources") < 2, "single source").when(F.col("farmer").isNull(), "no farmer")
    id_date, seq, kind = parse_batch_id(F.col("batchNumber"))
    used = receiving.where(kind == "rejects").groupBy(id_date.alias("day")).agg(F.max(seq).alias("used"))
    place = F.row_number().over(Window.partitionBy("day", "reason").orderBy("producer"))  # a day has few producers
    number = format_batch_id(F.col("day"), F.coalesce("used", F.lit(0)) + F.col("place"), F.lit(SUFFIX))
    return (groups.withColumn("reason", reason).withColumn("place", place).join(used, "day", "left")
            .select("day", "producer", F.when(F.col("reason").isNull(), number).alias("batchNumber"), "weight", "sources", "farmer.farmerID", "farmer.farmerName", "weighed_at",
                    F.when(F.col("reason").isNull(), "merged").otherwise("rejected").alias("status"), "reason"))


def merge_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wet-mill rejects of each day merged into new batches."""
    return build_merge_rejects(read_member(spark, base_dir, "requests", "reject_weighings"), read_table(spark, base_dir, "receiving"))


def build_reject_sources(weighings: DataFrame, receiving: DataFrame, merges: DataFrame) -> DataFrame:
    """Lineage rows of the new batches: ``parent``, ``child`` and the weight that went from one to the other."""
    made = merges.where("status = 'merged'").select("day", "producer", F.col("batchNumber").alias("child"))
    return _weighed(weighings, receiving).join(made, ["day", "producer"]).select(F.col("batchNumber").alias("parent"), "child", "weight")


def reject_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batches from which each new batch of rejects came."""
    weighings, receiving = read_member(spark, base_dir, "requests", "reject_weighings"), read_table(spark, base_dir, "receiving")
    return build_reject_sources(weighings, receiving, build_merge_rejects(weighings, receiving))


def add_reject_batches(receiving: DataFrame, merges: DataFrame) -> DataFrame:
    """Next receiving table: with the new batches of rejects, received when the last of them was weighed."""
    rows = merges.where("status = 'merged'").select(
        "batchNumber", "farmerID", "farmerName", "weight", F.lit(1).alias("totalBags"), F.lit("Reject").alias("type"), "producer", F.lit("Cherry").alias("commodityType"),
        F.col("weighed_at").alias("receivingDate"), F.lit(0).alias("currentAssign"), F.lit(False).alias("merged"), F.col("weighed_at").alias("createdAt"))
    return insert_if_absent(receiving, rows, ["batchNumber"])
