"""Batch merge job: validate each merge group, roll the members up into the merged batch, and
produce the next receiving table with sources marked merged and the merged batches added.

A group is rejected, for the first reason that applies, when it has fewer than two members, names a
batch that was never received, is merged already or is no cherry delivery, shares a member with another merge, mixes
coffee types or producers, or has a member of which nothing is left. The merged batch weighs what
is left of its members: received less already processed.
All groups are validated together with joins and one aggregation per group; nothing loops over
groups on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import coffee_type, nonneg_weight
from beanline.operators import insert_if_absent
from beanline.plans.common import distinct_batches
from beanline.plans.lineage import build_merge_group_conflicts, merge_members
from beanline.sources import read_table

# Rejection reasons in the order they are checked.
REJECT_REASONS = ("no members", "member not received", "member merged already", "member claimed by another merge",
                  "mixed coffee types", "mixed producers", "single member", "member is not cherry",
                  "nothing left of a member")


def build_merge_batches(receiving: DataFrame, preprocessing: DataFrame, cherry_qc: DataFrame,
                        batch_merges: DataFrame) -> DataFrame:
    batches = distinct_batches(receiving).select(
        F.col("batchNumber").alias("original"), F.lit(True).alias("received"), coffee_type("type").alias("ctype"),
        F.coalesce("merged", F.lit(False)).alias("gone"), "producer", nonneg_weight("weight").alias("w"), "totalBags", "receivingDate",
        (F.lower(F.trim("commodityType")) == "green bean").alias("green"))
    conflicts = build_merge_group_conflicts(batch_merges).select(F.col("batchNumber").alias("original"),
                                                                 F.lit(True).alias("conflict"))
    processed = preprocessing.groupBy(F.col("batchNumber").alias("original")).agg(
        F.sum(F.coalesce("weightProcessed", F.lit(0.0))).alias("pw"))
    checks = cherry_qc.groupBy(F.col("batchNumber").alias("original")).agg(F.count(F.lit(1)).alias("qc"))
    members = (merge_members(batch_merges).select("id", "original")
               .join(batches, "original", "left").join(conflicts, "original", "left")
               .join(processed, "original", "left").join(checks, "original", "left"))
    left = F.greatest(F.coalesce("w", F.lit(0.0)) - F.coalesce("pw", F.lit(0.0)), F.lit(0.0))
    only = lambda name: F.when(F.countDistinct(name) == 1, F.max(name))  # null for a mixed group
    per_group = members.groupBy("id").agg(
        F.count(F.lit(1)).alias("members"),
        F.bool_and(F.coalesce("received", F.lit(False))).alias("all_received"),
        F.bool_or("gone").alias("any_gone"), F.bool_or(F.coalesce("conflict", F.lit(False))).alias("any_conflict"),
        F.countDistinct("ctype").alias("types"), F.countDistinct("producer").alias("producers"),
        F.sum(left).alias("weight"), F.min(left).alias("least_left"),
        F.bool_or(F.coalesce("green", F.lit(False))).alias("any_green"), F.sum("totalBags").alias("totalBags"),
        only("ctype").alias("type"), only("producer").alias("producer"),
        F.min("receivingDate").alias("first_received"),
        F.sum(F.coalesce("pw", F.lit(0.0))).alias("processed_weight"),
        F.sum(F.coalesce("qc", F.lit(0))).alias("qc_checks"))
    g = batch_merges.select("id", "new_batch_number", "merged_at").join(per_group, "id", "left")
    reason = (F.when(F.coalesce("members", F.lit(0)) == 0, REJECT_REASONS[0])
              .when(~F.col("all_received"), REJECT_REASONS[1])
              .when(F.col("any_gone"), REJECT_REASONS[2])
              .when(F.col("any_conflict"), REJECT_REASONS[3])
              .when(F.col("types") > 1, REJECT_REASONS[4])
              .when(F.col("producers") > 1, REJECT_REASONS[5])
              .when(F.col("members") == 1, REJECT_REASONS[6])
              .when(F.col("any_green"), REJECT_REASONS[7])
              .when(F.col("least_left") <= 0, REJECT_REASONS[8]))
    return g.select(
        "id", "new_batch_number", "merged_at",
        F.when(reason.isNull(), "merged").otherwise("rejected").alias("status"), reason.alias("reason"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("weight", F.lit(0.0)).alias("weight"), F.col("totalBags").cast("bigint").alias("totalBags"),
        "type", "producer", "first_received",
        F.coalesce("processed_weight", F.lit(0.0)).alias("processed_weight"),
        F.coalesce("qc_checks", F.lit(0)).cast("bigint").alias("qc_checks"))


def merge_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every merge group validated and rolled up: status, reason, members, weight, bags, type,
    producer, first receipt, processed weight and cherry checks of the members."""
    return build_merge_batches(*(read_table(spark, base_dir, t)
                                 for t in ("receiving", "preprocessing", "cherry_qc", "batch_merges")))


def merge_lineage(merges: DataFrame, batch_merges: DataFrame) -> DataFrame:
    """Lineage rows of the merges that took place: ``parent`` (a member) and ``child`` (the new batch)."""
    done = merges.where(F.col("status") == "merged").select("id", "new_batch_number")
    return (merge_members(batch_merges).select("id", "original").join(done, "id")
            .select(F.col("original").alias("parent"), F.col("new_batch_number").alias("child")).distinct())


def apply_merges(receiving: DataFrame, merges: DataFrame, batch_merges: DataFrame) -> DataFrame:
    """Next receiving table: members of merged groups flagged ``merged``; each merged batch added
    as a new row (weight, bags, type, producer, first receipt) unless it is already there."""
    done = merges.where(F.col("status") == "merged")
    sources = (merge_members(batch_merges).join(done.select("id"), "id", "left_semi")
               .select(F.col("original").alias("batchNumber")).distinct().withColumn("__src", F.lit(True)))
    flagged = (receiving.join(sources, "batchNumber", "left")
               .withColumn("merged", F.when(F.col("__src"), F.lit(True)).otherwise(F.col("merged"))).drop("__src"))
    new_rows = done.select(F.col("new_batch_number").alias("batchNumber"), F.col("weight"),
                           F.col("totalBags").cast("int").alias("totalBags"), "type", "producer",
                           F.col("first_received").alias("receivingDate"), F.lit(False).alias("merged"),
                           F.col("merged_at").alias("createdAt"))
    return insert_if_absent(flagged.select(*receiving.columns), new_rows, ["batchNumber"]).select(*receiving.columns)
