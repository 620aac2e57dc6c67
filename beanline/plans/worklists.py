"""Worklists of the quality team: where each batch stands between drying and its green-bean check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import round_half_up, ts_lit
from beanline.plans.common import distinct_batches
from beanline.plans.gates import DRY_MILL, gate_stays, is_drying
from beanline.sources import read_table


def build_qc_worklists(stays: DataFrame, receiving: DataFrame, green_stock: DataFrame, green_qc: DataFrame, as_of: str) -> DataFrame:
    # Only what had happened by then counts; a stay that ended later was still open.
    by_then = lambda time: F.col(time) <= ts_lit(as_of)
    stays = stays.where(by_then("entered_at")).withColumn("exited_at", F.when(by_then("exited_at"), F.col("exited_at")))
    receiving, green_stock, green_qc = receiving.where(by_then("receivingDate")), green_stock.where(by_then("storedDate")), green_qc.where(by_then("createdAt"))
    station = F.col("station")
    stay = F.struct("entered_at", "station", "exited_at")
    places = stays.groupBy("batchNumber").agg(F.max(F.when(is_drying(station), stay)).alias("drying"),
                                              F.max(F.when(station == DRY_MILL, stay)).alias("milling"))
    checks = green_qc.groupBy("batchNumber").agg(F.bool_or("isCompleted").alias("done"),
                                                 F.max(F.struct("createdAt", "kelembapan")).alias("check"))
    lots = (green_stock.where("parentBatchNumber IS NOT NULL").select("batchNumber", "parentBatchNumber").distinct()
            .join(checks, "batchNumber", "left").groupBy(F.col("parentBatchNumber").alias("batchNumber"))
            .agg(F.count(F.lit(1)).alias("lots"), F.count_if(~F.coalesce("done", F.lit(False))).alias("open_lots"),
                 F.max("check").alias("check")))
    batches = distinct_batches(receiving).where(~F.coalesce("merged", F.lit(False))).select("batchNumber", "farmerName")
    worklist = (F.when(F.col("open_lots") > 0, "ready for QC")
                .when(F.col("lots") > 0, None)  # all its lots are checked
                .when(F.col("milling").isNotNull(), "awaiting roast")
                .when(F.col("drying.exited_at").isNotNull(), "dried")
                .when(F.col("drying").isNotNull(), "in drying"))
    # A batch that went on without an exit scan has no known end of drying.
    left = F.coalesce("drying.exited_at", F.when(F.col("worklist") == "in drying", ts_lit(as_of)))
    dwell = (F.unix_micros(left) - F.unix_micros("drying.entered_at")) / F.lit(86_400e6)
    return (batches.join(places.join(lots, "batchNumber", "full"), "batchNumber").withColumn("worklist", worklist)
            .where("worklist IS NOT NULL")
            .select("worklist", "batchNumber", "farmerName", F.col("drying.station").alias("drying_area"),
                    F.col("drying.entered_at").alias("drying_from"), F.col("drying.exited_at").alias("drying_until"),
                    round_half_up(dwell, 1).alias("drying_days"), F.coalesce("open_lots", F.lit(0)).alias("open_lots"),
                    F.col("check.createdAt").alias("latest_check"), F.col("check.kelembapan").alias("latest_moisture")))


def qc_worklists(spark: SparkSession, base_dir: str, as_of: str = "2026-12-31 23:59:59") -> DataFrame:
    """Every unmerged batch that still awaits a quality step, on one list each: in drying, dried,
    awaiting roast (in the dry mill, nothing stored yet) or ready for QC (stored lots unchecked)."""
    return build_qc_worklists(gate_stays(spark, base_dir), read_table(spark, base_dir, "receiving"),
                              read_table(spark, base_dir, "green_stock"), read_table(spark, base_dir, "green_qc"), as_of)
