"""Merge lineage jobs: edges, transitive closure with shortest depth, roots, one-level lookup,
conflicting merge claims and the roll-up of each merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions import blank_to_null, nonneg_weight, strip_ws
from beanline.plans.common import distinct_batches
from beanline.sources import read_table, write_intermediate


def merge_members(batch_merges: DataFrame) -> DataFrame:
    """(id, new_batch_number, merged_at, original) with originals stripped, blanks dropped and a
    repeated member of one list kept once."""
    return (batch_merges
            .select("id", "new_batch_number", "merged_at",
                    F.explode(F.array_distinct(F.filter(
                        F.transform("original_batch_numbers", lambda x: blank_to_null(x)),
                        lambda x: x.isNotNull()))).alias("original")))


def build_lineage_edges(batch_merges: DataFrame) -> DataFrame:
    members = merge_members(batch_merges).withColumn("child", strip_ws("new_batch_number"))
    return (members.where(F.col("original") != F.col("child"))
            .groupBy(F.col("original").alias("parent"), "child")
            .agg(F.min("merged_at").alias("merged_at"), F.countDistinct("id").alias("merges")))


def lineage_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge lineage as distinct (original batch -> merged batch) edges."""
    return build_lineage_edges(read_table(spark, base_dir, "batch_merges"))


def build_lineage_closure(edges: DataFrame) -> DataFrame:
    """All (ancestor, descendant, shortest depth) pairs reachable over ``edges`` (parent, child).

    Breadth-first: each round extends only the pairs found in the previous round by one edge and
    keeps the pairs not seen before, so every pair is produced at its shortest depth. Each round's
    new pairs are written once, which keeps the plan from growing, and the rounds are joined at the
    end. Stops when a round finds nothing new."""
    step = edges.select(F.col("parent").alias("mid"), F.col("child").alias("next")).distinct()
    first = (edges.where(F.col("parent") != F.col("child"))
             .select(F.col("parent").alias("ancestor"), F.col("child").alias("descendant"))
             .distinct().withColumn("depth", F.lit(1)))
    frontier = known = write_intermediate(first, "lineage")
    depth = 1
    while True:
        depth += 1
        reached = (frontier.join(step, frontier["descendant"] == step["mid"])
                   .select("ancestor", F.col("next").alias("descendant"))
                   .where(F.col("ancestor") != F.col("descendant")).distinct()
                   .join(known, ["ancestor", "descendant"], "left_anti")
                   .withColumn("depth", F.lit(depth)))
        frontier = write_intermediate(reached, "lineage")
        if frontier.isEmpty():
            return known.select("ancestor", "descendant", F.col("depth").cast("int"))
        known = known.unionByName(frontier)


def lineage_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ancestor-descendant pair of the merge lineage with its shortest distance."""
    return build_lineage_closure(lineage_edges(spark, base_dir))


def build_lineage_roots(edges: DataFrame, closure: DataFrame, receiving: DataFrame) -> DataFrame:
    children = edges.select(F.col("child").alias("batchNumber")).distinct()
    weights = distinct_batches(receiving).select(F.col("batchNumber").alias("ancestor"),
                                                 F.coalesce("weight", F.lit(0.0)).alias("w"))
    roots = (closure.join(edges.select(F.col("child").alias("ancestor")).distinct(), "ancestor", "left_anti")
             .select("ancestor", "descendant").distinct()
             .join(weights, "ancestor", "left")
             .groupBy(F.col("descendant").alias("batchNumber"))
             .agg(F.sort_array(F.collect_list("ancestor")).alias("roots"),
                  F.sum(F.coalesce("w", F.lit(0.0))).alias("root_weight")))
    return (children.join(roots, "batchNumber", "left")
            .select("batchNumber", F.coalesce("roots", F.array().cast("array<string>")).alias("roots"),
                    F.coalesce(F.size("roots"), F.lit(0)).cast("int").alias("root_count"),
                    F.coalesce("root_weight", F.lit(0.0)).alias("root_weight")))


def lineage_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every merged batch, the delivered batches it ultimately came from and their weight."""
    edges = lineage_edges(spark, base_dir)
    return build_lineage_roots(edges, build_lineage_closure(edges), read_table(spark, base_dir, "receiving"))


def build_lineage_lookup(edges: DataFrame) -> DataFrame:
    into = edges.groupBy(F.col("parent").alias("batchNumber")).agg(F.sort_array(F.collect_set("child")).alias("merged_into"))
    from_ = edges.groupBy(F.col("child").alias("batchNumber")).agg(F.sort_array(F.collect_set("parent")).alias("merged_from"))
    empty = F.array().cast("array<string>")
    return (from_.join(into, "batchNumber", "full")
            .select("batchNumber", F.coalesce("merged_from", empty).alias("merged_from"),
                    F.coalesce("merged_into", empty).alias("merged_into")))


def lineage_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each batch in the lineage, the batches it was merged from and merged into."""
    return build_lineage_lookup(lineage_edges(spark, base_dir))


def build_merge_group_conflicts(batch_merges: DataFrame) -> DataFrame:
    claims = merge_members(batch_merges).select(F.col("original").alias("batchNumber"), "new_batch_number").distinct()
    return (claims.groupBy("batchNumber")
            .agg(F.count(F.lit(1)).alias("merges"), F.sort_array(F.collect_list("new_batch_number")).alias("new_batch_numbers"))
            .where(F.col("merges") >= 2))


def merge_group_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Original batches claimed by more than one merge."""
    return build_merge_group_conflicts(read_table(spark, base_dir, "batch_merges"))


def build_merge_rollup(batch_merges: DataFrame, receiving: DataFrame) -> DataFrame:
    batches = distinct_batches(receiving).select(
        F.col("batchNumber").alias("original"), "farmerID", strip_ws("farmerName").alias("farmerName"),
        "receivingDate", nonneg_weight("weight").alias("w"))
    members = merge_members(batch_merges).select("id", "original").join(batches, "original")
    totals = members.groupBy("id").agg(
        F.count(F.lit(1)).alias("members"), F.sum("w").alias("total_weight"),
        F.min("receivingDate").alias("first_received"), F.max("receivingDate").alias("last_received"),
        F.array_join(F.sort_array(F.collect_set("farmerName")), ", ").alias("farmer_names"))
    dominant = (members.where(F.col("farmerID").isNotNull())
                .groupBy("id", "farmerID").agg(F.sum("w").alias("fw"))
                .groupBy("id").agg(F.max_by("farmerID", F.struct(F.col("fw"), -F.col("farmerID"))).alias("dominant_farmer")))
    return (batch_merges.select("id", "new_batch_number")
            .join(totals, "id", "left").join(dominant, "id", "left")
            .select("id", "new_batch_number", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                    F.coalesce("total_weight", F.lit(0.0)).alias("total_weight"), "first_received", "last_received",
                    F.coalesce("farmer_names", F.lit("")).alias("farmer_names"), "dominant_farmer"))


def merge_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll-up of each merge: members, weight, date span, farmer names and dominant farmer."""
    return build_merge_rollup(read_table(spark, base_dir, "batch_merges"), read_table(spark, base_dir, "receiving"))


def parent_origins(green_stock: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """(parentBatchNumber, origin): the batches at the start of all merges that led to each parent batch
    of a stored lot; a parent that was never merged is its own origin."""
    merged = edges.select(F.col("child").alias("parentBatchNumber")).distinct()
    of_merged = (closure.select(F.col("descendant").alias("parentBatchNumber"), F.col("ancestor").alias("origin"))
                 .join(merged.withColumnRenamed("parentBatchNumber", "origin"), "origin", "left_anti")
                 .select("parentBatchNumber", "origin"))
    parents = green_stock.where("parentBatchNumber IS NOT NULL").select("parentBatchNumber").distinct()
    unmerged = parents.join(merged, "parentBatchNumber", "left_anti").withColumn("origin", F.col("parentBatchNumber"))
    return of_merged.join(parents, "parentBatchNumber", "left_semi").union(unmerged)


def build_lot_provenance(green_stock: DataFrame, edges: DataFrame, closure: DataFrame, receiving: DataFrame) -> DataFrame:
    origins = parent_origins(green_stock, edges, closure)
    batches = distinct_batches(receiving).select(F.col("batchNumber").alias("origin"), "farmerID", nonneg_weight("weight").alias("w"))
    total = F.sum("delivered").over(Window.partitionBy("parentBatchNumber"))
    farmers = (origins.join(batches, "origin").groupBy("parentBatchNumber", "farmerID")
               .agg(F.count(F.lit(1)).alias("origins"), F.sum("w").alias("delivered"))
               .withColumn("total", total)
               .withColumn("share", F.when(F.col("total") > 0, F.col("delivered") / F.col("total"))))
    return (green_stock.select("batchNumber", "parentBatchNumber", "weight").join(farmers, "parentBatchNumber", "left")
            .select("batchNumber", "farmerID", F.coalesce("origins", F.lit(0)).cast("bigint").alias("origins"),
                    F.coalesce("delivered", F.lit(0.0)).alias("delivered"), "share",
                    (F.col("share") * F.col("weight")).alias("farmer_weight")))


def lot_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The farmers behind every stored green-bean lot, through all merges, with each one's share of
    the delivered weight. A lot without any received origin has one row without a farmer."""
    edges = lineage_edges(spark, base_dir)
    return build_lot_provenance(read_table(spark, base_dir, "green_stock"), edges, build_lineage_closure(edges),
                                read_table(spark, base_dir, "receiving"))
