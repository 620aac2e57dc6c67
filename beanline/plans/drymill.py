"""Dry-mill jobs: yield per process step, output per step and grade, the dry-mill board, weight
still available after storing lots, and warehouse position validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import blank_to_null, round_half_up, strip_ws
from beanline.sources import read_table

# Dry-mill process steps in their fixed order.
STEP_ORDER = ("Hulling", "Density Sorting", "Size Grading", "Hand Sorting", "Bagging")
# Warehouse positions: rows A to E, columns 1 to 10.
WAREHOUSE_ROWS = ("A", "B", "C", "D", "E")
WAREHOUSE_COLUMNS = (1, 10)
POSITION_PAIR_ERROR = "row and column must both be set or both empty"


def step_order(step: F.Column) -> F.Column:
    """1-based position of a step in :data:`STEP_ORDER`, null for any other step."""
    pos = F.array_position(F.array(*[F.lit(s) for s in STEP_ORDER]), step)
    return F.when(pos > 0, pos.cast("int"))


def build_dry_mill_step_yield(events: DataFrame) -> DataFrame:
    totals = events.groupBy("processStep").agg(F.sum("inputWeight").alias("i"), F.sum("outputWeight").alias("o"))
    return totals.select(
        "processStep", step_order(F.col("processStep")).alias("step_order"),
        round_half_up("i", 2).alias("input_total"), round_half_up("o", 2).alias("output_total"),
        F.when(F.coalesce(F.col("i"), F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise(round_half_up(F.lit(100.0) * F.col("o") / F.col("i"), 2)).alias("yield_pct"))


def dry_mill_step_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input and output totals and percent yield per dry-mill step, with the step's fixed order."""
    return build_dry_mill_step_yield(read_table(spark, base_dir, "dry_mill_events"))


def build_dry_mill_step_grade_totals(events: DataFrame) -> DataFrame:
    return (events.groupBy("processStep", "grade")
            .agg(F.coalesce(F.sum("outputWeight"), F.lit(0.0)).alias("o"), F.count(F.lit(1)).alias("events"))
            .select("processStep", "grade", F.round(F.col("o").cast("decimal(38,10)"), 2).cast("decimal(18,2)").alias("output_total"),
                    "events"))


def dry_mill_step_grade_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry-mill output weight per process step and grade."""
    return build_dry_mill_step_grade_totals(read_table(spark, base_dir, "dry_mill_events"))


def build_dry_mill_board(events: DataFrame, preprocessing: DataFrame) -> DataFrame:
    board = events.groupBy("batchNumber").agg(F.min("createdAt").alias("entered_at"),
                                              F.countDistinct("processStep").alias("steps"))
    latest = (preprocessing.groupBy("batchNumber")
              .agg(F.max_by(F.struct("lotNumber", "referenceNumber"), F.struct("processingDate", "id")).alias("p")))

    def shown(c: F.Column) -> F.Column:
        return F.when(blank_to_null(c).isNull(), F.lit("N/A")).otherwise(c)

    return (board.join(latest, "batchNumber", "left")
            .select("batchNumber", "entered_at", F.col("steps").cast("bigint"),
                    shown(F.col("p.lotNumber")).alias("lotNumber"), shown(F.col("p.referenceNumber")).alias("referenceNumber")))


def dry_mill_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches in the dry mill with first entry, number of steps, lot and reference numbers."""
    return build_dry_mill_board(read_table(spark, base_dir, "dry_mill_events"), read_table(spark, base_dir, "preprocessing"))


def build_dry_mill_sample_weights(weight_measurements: DataFrame, green_stock: DataFrame) -> DataFrame:
    drying = (weight_measurements.where(F.col("stage") == "drying")
              .groupBy("batchNumber", "processingType")
              .agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("drying_weight")))
    stored = (green_stock.where(F.col("parentBatchNumber").isNotNull())
              .groupBy(F.col("parentBatchNumber").alias("sb"), F.col("processingType").alias("spt"))
              .agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("stored")))
    joined = drying.join(stored, (drying["batchNumber"] == stored["sb"])
                         & drying["processingType"].eqNullSafe(stored["spt"]), "left")
    sw = F.coalesce("stored", F.lit(0.0))
    return joined.select("batchNumber", "processingType", "drying_weight", sw.alias("stored_weight"),
                         round_half_up(F.col("drying_weight") - sw, 2).alias("available_weight"))


def dry_mill_sample_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch and processing type: drying weight less stored green lots."""
    return build_dry_mill_sample_weights(read_table(spark, base_dir, "weight_measurements"),
                                         read_table(spark, base_dir, "green_stock"))


def build_storage_position_check(events: DataFrame) -> DataFrame:
    row = F.upper(strip_ws("warehouseRow"))
    row_norm = F.when(row.isin(*WAREHOUSE_ROWS), row)
    col = F.col("warehouseColumn").cast("int")
    col_norm = F.when(col.between(*WAREHOUSE_COLUMNS), col)
    row_given = F.coalesce(F.col("warehouseRow") != "", F.lit(False))
    error = (F.when(row_given & row_norm.isNull(), "bad row")
             .when(col.isNotNull() & col_norm.isNull(), "bad column")
             .when(row_norm.isNull() != col_norm.isNull(), POSITION_PAIR_ERROR))
    return events.select("event_id", row_norm.alias("row_norm"), col_norm.alias("col_norm"), error.alias("error"))


def storage_position_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse positions on dry-mill events checked: row A-E, column 1-10, both or neither."""
    return build_storage_position_check(read_table(spark, base_dir, "dry_mill_events"))
