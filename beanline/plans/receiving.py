"""Receiving and cherry-QC jobs: backlogs, first checks, remaining weight, daily totals, inventory
status, tag and hand-off code checks, batch id parsing and assignment, rule checks, and the
farmer-register and orphan-check maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions import coffee_type, local_date, nonneg_weight, round_half_up, strip_ws, tag, ts_lit
from beanline.plans.common import distinct_batches, errors_array
from beanline.sources import read_table, write_snapshot

# ---------------------------------------------------------------------------------------------
# receiving_without_qc


def build_receiving_without_qc(receiving: DataFrame, cherry_qc: DataFrame) -> DataFrame:
    """Received batches with no cherry check of exactly the same batchNumber; merged ('-MB')
    batches are left out because their members carry the checks."""
    batches = distinct_batches(receiving).where(~F.col("batchNumber").endswith("-MB"))
    return (batches.join(cherry_qc.select("batchNumber"), "batchNumber", "left_anti")
            .select("batchNumber", "farmerID", "type", "weight", "receivingDate"))


def receiving_without_qc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backlog of received batches that still wait for a cherry quality check."""
    return build_receiving_without_qc(read_table(spark, base_dir, "receiving"),
                                      read_table(spark, base_dir, "cherry_qc"))


# ---------------------------------------------------------------------------------------------
# receiving_first_qc


def build_receiving_first_qc(receiving: DataFrame, cherry_qc: DataFrame) -> DataFrame:
    checks = (cherry_qc.groupBy("batchNumber").agg(
        F.count(F.lit(1)).alias("qc_count"),
        F.min("qcDate").alias("first_qc_at"),
        # newest check first (a missing date ranks below every date), then the greatest id
        F.max_by("price", F.struct(F.col("qcDate").isNotNull(), F.col("qcDate"), F.col("id"))).alias("latest_price"),
    ))
    return (distinct_batches(receiving).select("batchNumber", "receivingDate")
            .join(checks, "batchNumber", "left")
            .select("batchNumber", "receivingDate",
                    F.coalesce("qc_count", F.lit(0)).cast("bigint").alias("qc_count"),
                    "first_qc_at", "latest_price"))


def receiving_first_qc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every received batch with its first cherry QC date, number of checks and newest price."""
    return build_receiving_first_qc(read_table(spark, base_dir, "receiving"),
                                    read_table(spark, base_dir, "cherry_qc"))


# ---------------------------------------------------------------------------------------------
# batch_remaining_weight


def build_batch_remaining_weight(receiving: DataFrame, preprocessing: DataFrame) -> DataFrame:
    processed = preprocessing.groupBy("batchNumber").agg(
        F.sum(F.coalesce("weightProcessed", F.lit(0.0))).alias("processed"),
        F.bool_or(F.coalesce("finished", F.lit(False))).alias("finished"),
        F.count(F.lit(1)).alias("records"),
    )
    received = F.coalesce("weight", F.lit(0.0))
    processed_col = F.coalesce("processed", F.lit(0.0))
    return (distinct_batches(receiving).join(processed, "batchNumber", "left")
            .select("batchNumber", received.alias("received"), processed_col.alias("processed"),
                    round_half_up(received - processed_col, 2).alias("remaining"),
                    F.coalesce("finished", F.lit(False)).alias("finished"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def batch_remaining_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of each received batch still available for processing, with its finished flag."""
    return build_batch_remaining_weight(read_table(spark, base_dir, "receiving"),
                                        read_table(spark, base_dir, "preprocessing"))


# ---------------------------------------------------------------------------------------------
# daily_receiving_totals


def build_daily_receiving_totals(receiving: DataFrame) -> DataFrame:
    return (distinct_batches(receiving)
            .groupBy(local_date("receivingDate").alias("day"), coffee_type("type").alias("type"))
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.sum(nonneg_weight("weight")).alias("weight"),
                 F.coalesce(F.sum("totalBags"), F.lit(0)).cast("bigint").alias("bags")))


def daily_receiving_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches, received weight and bags per local day and coffee type."""
    return build_daily_receiving_totals(read_table(spark, base_dir, "receiving"))


# ---------------------------------------------------------------------------------------------
# cherry_inventory_status


def build_cherry_inventory_status(receiving: DataFrame, preprocessing: DataFrame, green_stock: DataFrame,
                                  as_of) -> DataFrame:
    assigned = distinct_batches(receiving).where(F.col("currentAssign") == 1)
    has_lots = (green_stock.where(F.col("parentBatchNumber").isNotNull())
                .select(F.col("parentBatchNumber").alias("batchNumber")).distinct()
                .withColumn("has_lots", F.lit(True)))
    prep = preprocessing.select("batchNumber", F.col("id").alias("preprocessing_id"), "processingDate")
    joined = assigned.join(prep, "batchNumber", "left").join(has_lots, "batchNumber", "left")
    status = (F.when(F.col("preprocessing_id").isNull(), "Stored")
              .when(F.col("processingDate") > ts_lit(as_of) - F.expr("INTERVAL 2 DAYS"), "In Dry Mill")
              .when(F.col("processingDate").isNotNull() & F.col("has_lots").isNull(), "Drying")
              .otherwise("Processed"))
    return joined.select("batchNumber", "preprocessing_id", "farmerName", "type", "weight", "receivingDate",
                         status.alias("status"))


def cherry_inventory_status(spark: SparkSession, base_dir: str, as_of: str = "2026-06-30 12:00:00") -> DataFrame:
    """Cherry batches whose tag is still assigned, with a derived inventory status at ``as_of``."""
    return build_cherry_inventory_status(read_table(spark, base_dir, "receiving"),
                                         read_table(spark, base_dir, "preprocessing"),
                                         read_table(spark, base_dir, "green_stock"), as_of)


# ---------------------------------------------------------------------------------------------
# tag_conflicts


def build_tag_conflicts(receiving: DataFrame) -> DataFrame:
    held = (receiving.where((F.col("currentAssign") == 1) & F.col("rfid").isNotNull())
            .select(tag("rfid").alias("tag"), "batchNumber").distinct())
    return (held.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("batches"), F.sort_array(F.collect_list("batchNumber")).alias("batch_numbers"))
            .where(F.col("batches") >= 2))


def tag_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags marked as currently assigned to more than one batch."""
    return build_tag_conflicts(read_table(spark, base_dir, "receiving"))


# ---------------------------------------------------------------------------------------------
# handoff_code_check

HANDOFF_CODE_ERROR = "code must be exactly 6 letters or numbers"


def normalise_handoff_code(raw: F.Column) -> F.Column:
    """Hand-off code: ASCII letters and digits only, upper-cased, first six characters."""
    return F.substring(F.upper(F.regexp_replace(raw, "[^A-Za-z0-9]", "")), 1, 6)


def build_handoff_code_check(receiving: DataFrame) -> DataFrame:
    code = normalise_handoff_code(F.col("driverPickupHandoffCode"))
    valid = F.length(code) == 6
    return (distinct_batches(receiving)
            .where(F.col("driverPickupHandoffCode").isNotNull() & (F.col("driverPickupHandoffCode") != ""))
            .select("batchNumber", F.col("driverPickupHandoffCode").alias("raw"),
                    F.when(valid, code).alias("code"), valid.alias("valid"),
                    F.when(~valid, F.lit(HANDOFF_CODE_ERROR)).alias("error")))


def handoff_code_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver hand-off codes normalised to six letters or digits, unusable ones flagged."""
    return build_handoff_code_check(read_table(spark, base_dir, "receiving"))


# ---------------------------------------------------------------------------------------------
# batch_id_parse

# Batch ids: local receipt date, a day sequence of four or more digits, optional kind suffix.
BATCH_ID_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(\d{4,})(-MB|-RJ)?\z"


def parse_batch_id(batch: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """(id_date, seq, kind) of a batch id, all null when it does not follow the pattern or the
    date is not a real calendar date."""
    matches = batch.rlike(BATCH_ID_PATTERN)
    id_date = F.when(matches, F.try_to_date(F.regexp_extract(batch, BATCH_ID_PATTERN, 1), "yyyy-MM-dd"))
    ok = id_date.isNotNull()
    seq = F.when(ok, F.regexp_extract(batch, BATCH_ID_PATTERN, 2).try_cast("bigint"))
    suffix = F.regexp_extract(batch, BATCH_ID_PATTERN, 3)
    kind = F.when(ok, F.when(suffix == "-MB", "merged").when(suffix == "-RJ", "rejects").otherwise("regular"))
    return id_date, seq, kind


def build_batch_id_parse(receiving: DataFrame) -> DataFrame:
    id_date, seq, kind = parse_batch_id(F.col("batchNumber"))
    return (distinct_batches(receiving)
            .select("batchNumber", id_date.alias("id_date"), seq.alias("seq"), kind.alias("kind"),
                    (id_date == local_date("receivingDate")).alias("date_matches")))


def batch_id_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every batch id split into receipt date, day sequence and kind; malformed ids get nulls."""
    return build_batch_id_parse(read_table(spark, base_dir, "receiving"))


# ---------------------------------------------------------------------------------------------
# batch_id_assignment


def format_batch_id(day: F.Column, seq: F.Column, suffix: F.Column) -> F.Column:
    """'YYYY-MM-DD-NNNN' + suffix; the sequence is zero-padded to at least four digits and never cut."""
    digits = seq.cast("string")
    padded = F.when(F.length(digits) >= 4, digits).otherwise(F.lpad(digits, 4, "0"))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("-"), padded, suffix)


def build_batch_id_assignment(receiving: DataFrame, start_seq: int = 0) -> DataFrame:
    batches = distinct_batches(receiving).withColumn("day", local_date("receivingDate"))
    # Batches of one day are numbered by a window over that day only; the partition is bounded by
    # a day's deliveries.
    order = Window.partitionBy("day").orderBy("receivingDate", "batchNumber")
    seq = (F.row_number().over(order) + F.lit(start_seq)).cast("bigint")
    suffix = (F.when(F.col("batchNumber").endswith("-MB"), "-MB")
              .when(F.col("batchNumber").endswith("-RJ"), "-RJ").otherwise(""))
    return (batches.withColumn("seq", seq)
            .select("batchNumber", format_batch_id(F.col("day"), F.col("seq"), suffix).alias("new_id"), "seq"))


def batch_id_assignment(spark: SparkSession, base_dir: str, start_seq: int = 0) -> DataFrame:
    """Per-day sequence ids date-NNNN for received batches, merged and reject suffixes kept."""
    return build_batch_id_assignment(read_table(spark, base_dir, "receiving"), start_seq)


# ---------------------------------------------------------------------------------------------
# receiving_rule_checks


def build_receiving_rule_checks(receiving: DataFrame, farmers: DataFrame) -> DataFrame:
    known = farmers.select("farmerID", F.lit(True).alias("known_farmer"))
    checked = distinct_batches(receiving).join(known, "farmerID", "left")
    errors = errors_array(
        (F.coalesce(F.col("weight") <= 0, F.lit(True)), "weight must be positive"),
        (F.coalesce(~coffee_type("type").isin("Arabica", "Robusta"), F.lit(True)), "unknown type"),
        (F.col("known_farmer").isNull(), "unknown farmer"),
        (F.coalesce(F.col("totalBags") < 1, F.lit(True)), "bags missing"),
    )
    return (checked.select("batchNumber", errors.alias("errors"))
            .withColumn("valid", F.size("errors") == 0))


def receiving_rule_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule check of received batches: positive weight, known type, known farmer, bags present."""
    return build_receiving_rule_checks(read_table(spark, base_dir, "receiving"),
                                       read_table(spark, base_dir, "farmers"))


def write_receiving_rule_checks(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write valid and invalid batches (full receiving rows plus their errors) to two outputs."""
    checks = receiving_rule_checks(spark, base_dir)
    rows = distinct_batches(read_table(spark, base_dir, "receiving")).join(checks, "batchNumber")
    valid_path = write_snapshot(rows.where("valid").drop("errors", "valid"), f"{out_dir}/valid")
    invalid_path = write_snapshot(rows.where(~F.col("valid")).drop("valid"), f"{out_dir}/invalid")
    return {"valid": valid_path, "invalid": invalid_path}


# ---------------------------------------------------------------------------------------------
# register_missing_farmers


def build_register_missing_farmers(farmers: DataFrame, receiving: DataFrame) -> DataFrame:
    deliveries = distinct_batches(receiving).where(F.col("farmerID").isNotNull())
    missing = (deliveries.join(farmers.select("farmerID"), "farmerID", "left_anti")
               .groupBy("farmerID")
               .agg(F.max_by(strip_ws("farmerName"), F.struct("receivingDate", "batchNumber")).alias("farmerName"))
               .withColumn("inserted", F.lit(True)))
    return (farmers.select("farmerID", "farmerName", F.lit(False).alias("inserted"))
            .unionByName(missing))


def register_missing_farmers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next farmer register: existing farmers untouched plus farmers deliveries name but the
    register lacks, named as on their latest delivery."""
    return build_register_missing_farmers(read_table(spark, base_dir, "farmers"),
                                          read_table(spark, base_dir, "receiving"))


# ---------------------------------------------------------------------------------------------
# orphan_qc_cleanup


def build_orphan_qc_cleanup(cherry_qc: DataFrame, receiving: DataFrame) -> DataFrame:
    """Next cherry_qc table: checks whose batchNumber names a received batch."""
    return cherry_qc.join(receiving.select("batchNumber"), "batchNumber", "left_semi")


def orphan_qc_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cherry checks kept after deleting those that point at no received batch (id, batchNumber)."""
    kept = build_orphan_qc_cleanup(read_table(spark, base_dir, "cherry_qc"), read_table(spark, base_dir, "receiving"))
    return kept.select("id", "batchNumber")


def write_orphan_qc_cleanup(spark: SparkSession, base_dir: str, out_path: str) -> dict:
    """Write the next cherry_qc snapshot (all columns) and report how many checks were removed."""
    qc = read_table(spark, base_dir, "cherry_qc")
    kept = build_orphan_qc_cleanup(qc, read_table(spark, base_dir, "receiving"))
    write_snapshot(kept, out_path)
    kept_rows = spark.read.parquet(out_path).count()
    return {"path": out_path, "kept": kept_rows, "removed": qc.count() - kept_rows}
