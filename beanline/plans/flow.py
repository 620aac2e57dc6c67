"""Weight flow through the facility: per-batch stage weights, the facility-wide flow chart, the
batch-by-batch flow links and the batch tracking board.

Stage order: Receiving, Preprocessing, Wet Mill, Fermentation, Drying, Dry Mill. Every fact table
is aggregated per batchNumber first (partial aggregation, then one shuffle on batchNumber), so the
joins that put the stages side by side run on co-partitioned inputs without a further exchange.
The flow rules themselves (ordering stages, pairing neighbours, losses) are array expressions
evaluated inside each row, which keeps them in generated code with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions import blank_to_null, coffee_type, nonneg_weight, round_half_up
from beanline.plans.common import distinct_batches
from beanline.sources import read_table

# Flow stages in processing order: (label, weight column).
STAGES = (
    ("Receiving", "receiving_weight"),
    ("Preprocessing", "preprocessing_weight"),
    ("Wet Mill", "wetmill_weight"),
    ("Fermentation", "fermentation_weight"),
    ("Drying", "drying_weight"),
    ("Dry Mill", "dry_mill_weight"),
)
DRY_MILL_INDEX = 5
LINKS_TYPE = "array<struct<from_node:string,to_node:string,value:double>>"


def batch_stage_facts(receiving: DataFrame, preprocessing: DataFrame, weight_measurements: DataFrame,
                      dry_mill_events: DataFrame) -> DataFrame:
    """One row per received batch with every stage's weight, dates and row counts."""
    prep = preprocessing.groupBy("batchNumber").agg(
        F.sum(F.coalesce("weightProcessed", F.lit(0.0))).alias("preprocessing_weight"),
        F.min("processingDate").alias("first_processed_at"),
        F.count(F.lit(1)).alias("preprocessing_rows"))
    stage = F.col("stage")
    w = F.coalesce("weight", F.lit(0.0))
    weighings = weight_measurements.groupBy("batchNumber").agg(
        F.sum(F.when(stage == "wetmill", w)).alias("wetmill_weight"),
        F.sum(F.when(stage == "drying", w)).alias("drying_weight"),
        F.max(F.when(stage == "wetmill", F.col("measurement_date"))).alias("wetmill_last_date"),
        F.max(F.when(stage == "drying", F.col("measurement_date"))).alias("drying_last_date"),
        F.count(F.when(stage == "wetmill", 1)).alias("wetmill_rows"),
        F.count(F.when(stage == "drying", 1)).alias("drying_rows"))
    dry_mill = dry_mill_events.groupBy("batchNumber").agg(
        F.sum(F.when(F.col("processStep") == "Bagging", F.coalesce("outputWeight", F.lit(0.0)))).alias("dry_mill_weight"),
        F.min("createdAt").alias("dry_mill_started_at"),
        F.count(F.lit(1)).alias("dry_mill_rows"))
    batches = distinct_batches(receiving).select(
        "batchNumber", "processingType", "producer", F.col("receivingDate").alias("received_at"),
        nonneg_weight("weight").alias("receiving_weight"))
    joined = (batches.join(prep, "batchNumber", "left").join(weighings, "batchNumber", "left")
              .join(dry_mill, "batchNumber", "left"))
    zero_if_null = ["preprocessing_weight", "wetmill_weight", "drying_weight", "dry_mill_weight",
                    "preprocessing_rows", "wetmill_rows", "drying_rows", "dry_mill_rows"]
    return (joined.fillna(0, subset=zero_if_null)
            .withColumn("fermentation_weight", F.lit(0.0)))


def build_batch_stage_weights(receiving, preprocessing, weight_measurements, dry_mill_events) -> DataFrame:
    facts = batch_stage_facts(receiving, preprocessing, weight_measurements, dry_mill_events)
    return facts.select("batchNumber", "processingType", "producer",
                        *[F.col(c).cast("double").alias(c) for _, c in STAGES])


def _stage_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, base_dir, t)
                 for t in ("receiving", "preprocessing", "weight_measurements", "dry_mill_events"))


def batch_stage_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per received batch with its weight at each processing stage."""
    return build_batch_stage_weights(*_stage_inputs(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# link building, shared by the facility chart and the batch-by-batch links


def _stages_array(weights: list[Column]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(label).alias("name"), w.cast("double").alias("w"))
                     for i, ((label, _), w) in enumerate(zip(STAGES, weights))])


def _by_weight_desc(a: Column, b: Column) -> Column:
    """Comparator: Receiving first, then heavier stages first, ties in stage order."""
    return (F.when(a["idx"] == 0, -1).when(b["idx"] == 0, 1)
            .when(a["w"] > b["w"], -1).when(a["w"] < b["w"], 1)
            .when(a["idx"] < b["idx"], -1).when(a["idx"] > b["idx"], 1).otherwise(0))


def _chain_links(ordered: Column) -> Column:
    """Links between consecutive stages of ``ordered``: (A, B, weight B), plus (A, 'A Loss',
    difference) when A is heavier."""
    pairs = F.transform(F.sequence(F.lit(0), F.size(ordered) - 2),
                        lambda i: F.struct(F.element_at(ordered, i + 1).alias("a"), F.element_at(ordered, i + 2).alias("b")))
    per_pair = F.transform(pairs, lambda p: F.array(
        F.struct(p["a"]["name"].alias("from_node"), p["b"]["name"].alias("to_node"), p["b"]["w"].alias("value")),
        F.when(p["a"]["w"] > p["b"]["w"],
               F.struct(p["a"]["name"].alias("from_node"), F.concat(p["a"]["name"], F.lit(" Loss")).alias("to_node"),
                        (p["a"]["w"] - p["b"]["w"]).alias("value")))))
    # sequence(0, -1) is [0, -1] in Spark, so a single stage must give no pairs explicitly
    return F.when(F.size(ordered) >= 2, F.filter(F.flatten(per_pair), lambda x: x.isNotNull())).otherwise(_no_links())


def _no_links() -> Column:
    return F.array().cast(LINKS_TYPE)


def _link(from_node: Column, to_node: Column, value: Column) -> Column:
    return F.struct(from_node.alias("from_node"), to_node.alias("to_node"), value.cast("double").alias("value"))


def _sum_links(links: DataFrame) -> DataFrame:
    return (links.groupBy("from_node", "to_node").agg(F.sum("value").alias("value"))
            .select("from_node", "to_node", round_half_up("value", 2).alias("value"))
            .where(F.col("value") > 0))


# ---------------------------------------------------------------------------------------------
# weight_flow_sankey


def build_weight_flow_sankey(receiving, preprocessing, weight_measurements, dry_mill_events, green_stock) -> DataFrame:
    weights = build_batch_stage_weights(receiving, preprocessing, weight_measurements, dry_mill_events)
    totals = weights.agg(*[F.sum(c).alias(c) for _, c in STAGES])
    # Stored grades of received batches; the grade list is a small dimension (one entry per grade).
    received = distinct_batches(receiving).select(F.col("batchNumber").alias("parentBatchNumber"))
    grades = (green_stock.where(F.col("weight") > 0).join(received, "parentBatchNumber", "left_semi")
              .groupBy("quality").agg(F.sum("weight").alias("w")))
    grade_list = grades.select(F.coalesce(F.collect_list(F.struct("quality", "w")),
                                          F.array().cast("array<struct<quality:string,w:double>>"))).scalar()
    stages = _stages_array([F.coalesce(F.col(c), F.lit(0.0)) for _, c in STAGES])
    last_positive = F.array_max(F.transform(F.filter("stages", lambda s: s["w"] > 0), lambda s: s["idx"]))
    kept = F.filter("stages", lambda s: s["idx"] <= F.col("last_positive"))
    ordered = F.array_sort(kept, _by_weight_desc)
    grade_sum = F.aggregate(F.col("grades"), F.lit(0.0), lambda acc, g: acc + g["w"])
    last_total = F.element_at(F.col("stages"), F.col("last_positive") + 1)["w"]
    remainder = F.when(last_total > 0, last_total).otherwise(F.col("grade_sum")) - F.col("grade_sum")
    grade_links = F.transform(F.col("grades"), lambda g: _link(F.lit("Dry Mill"), F.concat(F.lit("Stored: "), g["quality"]), g["w"]))
    loss = F.when(F.col("remainder") > 0, F.array(_link(F.lit("Dry Mill"), F.lit("Dry Mill Loss"), F.col("remainder"))))
    links = (totals.select(stages.alias("stages"), grade_list.alias("grades"))
             .withColumn("last_positive", last_positive)
             .select("stages", "grades", "last_positive", ordered.alias("ordered"), grade_sum.alias("grade_sum"))
             .where(F.element_at(F.col("stages"), 1)["w"] > 0)
             .withColumn("remainder", remainder)
             .select(F.explode(F.concat(_chain_links(F.col("ordered")), grade_links,
                                        F.coalesce(loss, _no_links()))).alias("l"))
             .select("l.*"))
    return _sum_links(links)


def weight_flow_sankey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facility-wide weight-flow links between stages, losses and stored grades."""
    return build_weight_flow_sankey(*_stage_inputs(spark, base_dir), read_table(spark, base_dir, "green_stock"))


# ---------------------------------------------------------------------------------------------
# batch_flow_links


def build_batch_flow_links(receiving, preprocessing, weight_measurements, dry_mill_events, green_stock) -> DataFrame:
    weights = build_batch_stage_weights(receiving, preprocessing, weight_measurements, dry_mill_events)
    # Grade weights per parent batch: at most one entry per grade for each batch.
    grades = (green_stock.where(F.col("parentBatchNumber").isNotNull())
              .groupBy("parentBatchNumber", "quality").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("w"))
              .groupBy(F.col("parentBatchNumber").alias("batchNumber"))
              .agg(F.collect_list(F.struct("quality", "w")).alias("grades")))
    positive = F.filter(F.col("grades"), lambda g: g["w"] > 0)
    stages = _stages_array([F.col(c) for _, c in STAGES])
    active = F.filter(F.col("stages"), lambda s: (s["idx"] == 0) | (s["w"] > 0))
    ordered = F.array_sort(F.col("active"), _by_weight_desc)
    dry_mill_w = F.element_at(F.col("stages"), DRY_MILL_INDEX + 1)["w"]
    has_dry_mill = dry_mill_w > 0
    grade_sum = F.aggregate(positive, F.lit(0.0), lambda acc, g: acc + g["w"])
    grade_links = F.when(has_dry_mill & F.col("grades").isNotNull(), F.concat(
        F.transform(positive, lambda g: _link(F.lit("Dry Mill"), F.concat(F.lit("Stored: "), g["quality"]), g["w"])),
        F.when(dry_mill_w - grade_sum > 0,
               F.array(_link(F.lit("Dry Mill"), F.lit("Dry Mill Loss"), dry_mill_w - grade_sum)))
        .otherwise(_no_links())))
    per_batch = (weights.join(grades, "batchNumber", "left")
                 .select(stages.alias("stages"), "grades")
                 .where(F.exists("stages", lambda s: s["w"] > 0))
                 .withColumn("active", active)
                 .withColumn("ordered", ordered)
                 .withColumn("reordered", F.col("ordered") != F.col("active")))
    # One pass: every batch's links plus one marker row per reordered batch (to_node null), summed
    # together; the marker total becomes the reordered_batches column.
    exploded = per_batch.select(F.explode(F.concat(
        _chain_links(F.col("ordered")),
        F.coalesce(grade_links, _no_links()),
        F.when(F.col("reordered"), F.array(_link(F.lit("reordered"), F.lit(None).cast("string"), F.lit(1.0))))
        .otherwise(_no_links()))).alias("l")).select("l.*")
    summed = exploded.groupBy("from_node", "to_node").agg(F.sum("value").alias("value"))
    reordered = summed.where(F.col("to_node").isNull()).select(F.sum("value").cast("bigint")).scalar()
    return (summed.where(F.col("to_node").isNotNull())
            .select("from_node", "to_node", round_half_up("value", 2).alias("value"))
            .where(F.col("value") > 0)
            .withColumn("reordered_batches", F.coalesce(reordered, F.lit(0)).cast("bigint")))


def batch_flow_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight-flow links built batch by batch (zero stages dropped per batch) and summed, with
    the number of batches whose stage order changed."""
    return build_batch_flow_links(*_stage_inputs(spark, base_dir), read_table(spark, base_dir, "green_stock"))


# ---------------------------------------------------------------------------------------------
# batch_tracking


def build_batch_tracking(receiving, preprocessing, weight_measurements, dry_mill_events, green_stock, green_qc) -> DataFrame:
    facts = batch_stage_facts(receiving, preprocessing, weight_measurements, dry_mill_events)
    done = green_qc.where(F.col("isCompleted")).select("batchNumber", F.lit(True).alias("qc_done"))
    lots = (green_stock.where(F.col("parentBatchNumber").isNotNull())
            .join(done, "batchNumber", "left")
            .groupBy(F.col("parentBatchNumber").alias("batchNumber"))
            .agg(F.count(F.lit(1)).alias("stored_lots"),
                 F.sum(F.coalesce("weight", F.lit(0.0))).alias("stored_weight"),
                 F.bool_or(F.coalesce("qc_done", F.lit(False))).alias("green_qc_done")))
    t = facts.join(lots, "batchNumber", "left").fillna(0, subset=["stored_lots", "stored_weight"])
    last_stage = (F.when(F.col("stored_lots") > 0, "Stored")
                  .when(F.col("dry_mill_rows") > 0, "Dry Mill")
                  .when(F.col("drying_rows") > 0, "Drying")
                  .when(F.col("wetmill_rows") > 0, "Wet Mill")
                  .when(F.col("preprocessing_rows") > 0, "Preprocessing")
                  .otherwise("Receiving"))
    return t.select("batchNumber", "received_at", F.col("receiving_weight").cast("double"), "first_processed_at",
                    F.col("preprocessing_weight").cast("double"), "wetmill_last_date",
                    F.col("wetmill_weight").cast("double"), "drying_last_date", F.col("drying_weight").cast("double"),
                    "dry_mill_started_at", F.col("dry_mill_weight").cast("double"),
                    F.col("stored_lots").cast("bigint"), F.col("stored_weight").cast("double"),
                    F.coalesce("green_qc_done", F.lit(False)).alias("green_qc_done"), last_stage.alias("last_stage"))


def batch_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per batch with every stage's dates, weights and the furthest stage reached."""
    return build_batch_tracking(*_stage_inputs(spark, base_dir), read_table(spark, base_dir, "green_stock"),
                                read_table(spark, base_dir, "green_qc"))


# ---------------------------------------------------------------------------------------------
# cherry_to_product_flow

CHERRY_NODE = "Cherries"
PROCESSED_NODE = "Processed cherries"
UNPROCESSED_NODE = "Unprocessed cherries"
FINISHED_NODE = "Finished green beans"
LOSS_NODE = "Processing loss and unfinished"
UNSPECIFIED = "Unspecified"


def build_cherry_to_product_flow(receiving: DataFrame, preprocessing: DataFrame, green_stock: DataFrame) -> DataFrame:
    """Where the cherries of each coffee type went, as links (type, from_node, to_node, value):

    * cherries -> processed and unprocessed cherries (unmerged cherry deliveries)
    * processed cherries -> finished green beans, and what was lost or is not finished yet
    * finished green beans -> producer -> quality -> product line -> processing type

    Where no cherries are left unprocessed, finished green beans count as processed cherries too, since they
    can come from earlier deliveries. Deliveries and stored lots are each summed once; a difference is the sum
    of signed links from both. Names carry their level ('Line: Micro Lot'), missing ones show as 'Unspecified';
    values are rounded to 2 decimals and links without a positive value dropped."""
    def label(prefix: str, name: str) -> F.Column:
        return F.concat(F.lit(f"{prefix}: "), F.coalesce(blank_to_null(name), F.lit(UNSPECIFIED))).alias(name)

    def link(from_node, to_node, value) -> F.Column:
        return F.struct(from_node.alias("from_node"), to_node.alias("to_node"), value.cast("double").alias("value"))

    cherries, processed, unprocessed, finished, loss = (F.lit(n) for n in (CHERRY_NODE, PROCESSED_NODE, UNPROCESSED_NODE, FINISHED_NODE, LOSS_NODE))
    done = preprocessing.groupBy("batchNumber").agg(F.sum(nonneg_weight("weightProcessed")).alias("p"))
    deliveries = (distinct_batches(receiving).where(~F.coalesce("merged", F.lit(False)) & (F.lower(F.trim("commodityType")) == "cherry"))
                  .join(done, "batchNumber", "left").groupBy(coffee_type("type").alias("type"))
                  .agg(F.sum(nonneg_weight("weight")).alias("r"), F.coalesce(F.sum("p"), F.lit(0.0)).alias("p")))
    r, p, w = F.col("r"), F.col("p"), F.col("w")
    of_deliveries = deliveries.select("type", F.inline(F.array(link(cherries, processed, p), link(cherries, unprocessed, r - p), link(processed, loss, p))))
    levels = [("Producer", "producer"), ("Quality", "quality"), ("Line", "productLine"), ("Processing", "processingType")]
    lots = green_stock.groupBy(coffee_type("type").alias("type"), *[label(*level) for level in levels]).agg(F.sum(nonneg_weight("weight")).alias("w"))
    path = [finished, *[F.col(name) for _, name in levels]]
    of_lots = lots.select("type", F.inline(F.array(link(cherries, processed, F.lit(0.0)), link(processed, finished, w), link(processed, loss, -w),
                                                   *[link(a, b, w) for a, b in zip(path, path[1:])])))
    summed = of_deliveries.union(of_lots).groupBy("type", "from_node", "to_node").agg(round_half_up(F.sum("value"), 2).alias("value"))
    of_type = lambda node: F.coalesce(F.sum(F.when(F.col("to_node") == node, F.col("value"))).over(Window.partitionBy("type")), F.lit(0.0))  # a few dozen links
    value = F.when((F.col("to_node") == processed) & (F.col("left") == 0), F.col("value") + F.col("made")).otherwise(F.col("value"))
    return (summed.withColumn("left", of_type(unprocessed)).withColumn("made", of_type(finished))
            .select("type", "from_node", "to_node", value.alias("value")).where("value > 0"))


def cherry_to_product_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow from cherries to products: processed, unprocessed, lost, and finished by producer, quality,
    product line and processing type."""
    return build_cherry_to_product_flow(read_table(spark, base_dir, "receiving"),
                                        read_table(spark, base_dir, "preprocessing"),
                                        read_table(spark, base_dir, "green_stock"))
