"""Green-bean jobs: defect grading, outcome summary, pending checks, lots per parent batch and
stock statistics per grade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import date_lit, local_date, round_half_up
from beanline.operators import patch
from beanline.sources import read_table

# Defect weights of the 300 g green-bean sample, one per defect count column.
DEFECT_WEIGHTS = {
    "bijiHitam": "1", "bijiHitamSebagian": "0.5", "bijiHitamPecah": "0.5", "kopiGelondong": "1",
    "bijiCoklat": "0.25", "kulitKopiBesar": "1", "kulitKopiSedang": "0.5", "kulitKopiKecil": "0.2",
    "bijiBerKulitTanduk": "0.5", "kulitTandukBesar": "0.5", "kulitTandukSedang": "0.2", "kulitTandukKecil": "0.1",
    "bijiPecah": "0.2", "bijiMuda": "0.2", "bijiBerlubangSatu": "0.1", "bijiBerlubangLebihSatu": "0.2",
    "bijiBertutul": "0.1", "rantingBesar": "5", "rantingSedang": "2", "rantingKecil": "1",
}
# Grade classes by highest defect score (inclusive); higher scores are 'Unknown'.
GRADE_LIMITS = (("Specialty", 5), ("Grade 1", 11), ("Grade 2", 25), ("Grade 3", 44), ("Grade 4a", 60),
                ("Grade 4b", 80), ("Grade 5", 150), ("Grade 6", 225))
SAMPLE_GRAMS = 300
REJECT_MOISTURE = 20
REJECT_DEFECT_PCT = 20


def defect_score(df_cols=DEFECT_WEIGHTS) -> F.Column:
    """Weighted defect count, summed exactly in decimals; null when any count is null."""
    terms = [F.col(c).cast("decimal(12,0)") * F.lit(w).cast("decimal(6,2)") for c, w in df_cols.items()]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def build_green_bean_grading(green_qc: DataFrame, green_stock: DataFrame) -> DataFrame:
    score = defect_score()
    grade = F.when(score.isNull(), "Unknown")
    for name, limit in GRADE_LIMITS:
        grade = grade.when(score <= limit, name)
    grade = grade.otherwise("Unknown")
    bobot = F.col("totalBobotKotoran")
    quality = (F.when(F.col("seranggaHidup"), "Rejected, insect")
               .when(F.col("bijiBauBusuk"), "Rejected, rotten smell")
               .when(F.col("kelembapan") >= REJECT_MOISTURE, "Rejected, high moisture")
               .when(bobot * 100 >= REJECT_DEFECT_PCT * SAMPLE_GRAMS, "Rejected, defect weight too much")
               .otherwise("Approved"))
    stored = green_stock.select("batchNumber", "storedDate")
    return (green_qc.where(F.col("isCompleted")).join(stored, "batchNumber", "left")
            .select("batchNumber", local_date("storedDate").alias("stored_date"), local_date("createdAt").alias("qc_date"),
                    quality.alias("general_quality"), score.cast("double").alias("defect_score"),
                    round_half_up(bobot / SAMPLE_GRAMS * 100, 1).alias("defect_weight_pct"),
                    grade.alias("actual_grade")))


def green_bean_grading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed green-bean checks graded: defect score, reject reason and grade class per lot."""
    return build_green_bean_grading(read_table(spark, base_dir, "green_qc"), read_table(spark, base_dir, "green_stock"))


def build_grade_outcome_summary(grading: DataFrame) -> DataFrame:
    per_outcome = grading.groupBy("actual_grade", "general_quality").agg(F.count(F.lit(1)).alias("n"))
    return (per_outcome.groupBy("actual_grade")
            .agg(F.sum("n").cast("bigint").alias("total"),
                 F.map_from_entries(F.collect_list(F.struct("general_quality", "n"))).alias("outcomes")))


def grade_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grade class: number of completed checks and their split by quality outcome."""
    return build_grade_outcome_summary(green_bean_grading(spark, base_dir))


def build_green_qc_pending(green_stock: DataFrame, green_qc: DataFrame, as_of_date) -> DataFrame:
    checks = green_qc.select("batchNumber", F.col("isCompleted"), F.lit(True).alias("has_row"))
    return (green_stock.join(checks, "batchNumber", "left")
            .where(~F.coalesce(F.col("isCompleted"), F.lit(False)))
            .select("batchNumber", "parentBatchNumber", "quality", "weight", "storedDate",
                    F.coalesce("has_row", F.lit(False)).alias("has_draft"),
                    F.datediff(date_lit(as_of_date), local_date("storedDate")).alias("days_waiting")))


def green_qc_pending(spark: SparkSession, base_dir: str, as_of_date: str = "2026-12-31") -> DataFrame:
    """Stored lots still lacking a completed green-bean check, with days waiting."""
    return build_green_qc_pending(read_table(spark, base_dir, "green_stock"), read_table(spark, base_dir, "green_qc"),
                                  as_of_date)


def build_green_lots_by_parent(green_stock: DataFrame) -> DataFrame:
    return (green_stock.where(F.col("parentBatchNumber").isNotNull())
            .groupBy("parentBatchNumber")
            .agg(F.sort_array(F.collect_list(F.struct("batchNumber", "quality", "weight"))).alias("lots"),
                 F.sum(F.coalesce("weight", F.lit(0.0))).alias("total_weight"),
                 F.min("storedDate").alias("first_stored"), F.max("storedDate").alias("last_stored")))


def green_lots_by_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored lots grouped under their parent batch, with per-parent totals."""
    return build_green_lots_by_parent(read_table(spark, base_dir, "green_stock"))


def build_grade_stock_stats(green_stock: DataFrame) -> DataFrame:
    return (green_stock.groupBy("quality")
            .agg(F.count(F.lit(1)).alias("lots"), round_half_up(F.sum("weight"), 2).alias("total_weight"),
                 round_half_up(F.avg("weight"), 2).alias("avg_weight"), F.sum("totalBags").cast("bigint").alias("bags")))


def grade_stock_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, total and average stored weight of green lots per grade."""
    return build_grade_stock_stats(read_table(spark, base_dir, "green_stock"))


GREEN_QC_PATCH_COLUMNS = ("isCompleted", "kelembapan", "waterActivity")


def build_green_qc_patch(green_qc: DataFrame, patches: DataFrame) -> DataFrame:
    """Green checks after a patch keyed by batchNumber; a null in the patch keeps the stored value."""
    patched = patch(green_qc, patches, ["batchNumber"], GREEN_QC_PATCH_COLUMNS)
    return patched.select("batchNumber", *GREEN_QC_PATCH_COLUMNS, "changed")
