"""RFID gate jobs: scan validation, tag-to-batch resolution, stays built from toggling scans,
stage-order violations, dwell times, drying-area load, area moves, daily traffic, the assigned-tag
board and the pending-drying list.

Stays are built per batch and station. A batch passes each gate a handful of times, so these
partitions stay small; scans whose tag resolves to no batch never enter them. Tag resolution is an
as-of lookup over a tag's history, in one window per tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions import local_date, round_half_up, tag, ts_lit
from beanline.plans.common import distinct_batches
from beanline.sources import read_table, write_snapshot

# Scanner names the gates report, exactly as sent.
KNOWN_SCANNERS = ("Receiving", "QC", "Wet_Mill_Entrance", "Wet_Mill_Exit", "Drying Area 1", "Drying Area 2",
                  "Drying Area 3", "Drying Area 4", "Drying Area 5", "Drying Sun Dry", "Sundry Net", "DryMill",
                  "Drying Room", "Warehouse_Entrance", "Warehouse_Exit")
WET_MILL_ENTRANCE = "Wet_Mill_Entrance"
WET_MILL_EXIT = "Wet_Mill_Exit"
WET_MILL = "Wet Mill"
DRY_MILL = "DryMill"
DRYING_PREFIX = "Drying"
_MICROS_PER_DAY = 86_400_000_000


# ---------------------------------------------------------------------------------------------
# valid_scans


def classify_scans(gate_scans: DataFrame) -> DataFrame:
    """All scans with normalised ``tag`` and ``reason`` (null when the scan is usable)."""
    t = tag("rfid")
    reason = (F.when(~F.col("scanned_at").isin(*KNOWN_SCANNERS), "unknown scanner")
              .when(F.coalesce(t, F.lit("")) == "", "empty tag"))
    return gate_scans.select("id", t.alias("tag"), F.col("scanned_at").alias("scanner"), "created_at",
                             "rfid", reason.alias("reason"))


def build_valid_scans(gate_scans: DataFrame) -> DataFrame:
    return classify_scans(gate_scans).where(F.col("reason").isNull()).select("id", "tag", "scanner", "created_at")


def valid_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate scans from known scanners with normalised tags."""
    return build_valid_scans(read_table(spark, base_dir, "gate_scans"))


def write_valid_scans(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write accepted scans and rejected scans (with their reason) to two outputs."""
    scans = classify_scans(read_table(spark, base_dir, "gate_scans"))
    accepted = write_snapshot(scans.where(F.col("reason").isNull()).select("id", "tag", "scanner", "created_at"),
                              f"{out_dir}/accepted")
    rejected = write_snapshot(scans.where(F.col("reason").isNotNull())
                              .select("id", "rfid", "scanner", "created_at", "reason"), f"{out_dir}/rejected")
    return {"accepted": accepted, "rejected": rejected}


# ---------------------------------------------------------------------------------------------
# scan_tag_resolution


def tag_assignments(receiving: DataFrame) -> DataFrame:
    """(tag, batchNumber, receivingDate) of every delivered batch that carried a tag."""
    return (distinct_batches(receiving).where(F.col("rfid").isNotNull())
            .select(tag("rfid").alias("tag"), "batchNumber", "receivingDate")
            .where(F.col("tag") != ""))


def build_scan_tag_resolution(scans: DataFrame, receiving: DataFrame) -> DataFrame:
    """As-of lookup: each scan gets the batch whose tag assignment is the latest one not after the
    scan (ties by greatest batchNumber). Assignments and scans are merged into one timeline per tag
    and the running maximum of (receivingDate, batchNumber) over that timeline is the answer."""
    assigns = tag_assignments(receiving).select(
        "tag", F.col("receivingDate").alias("ts"), F.lit(0).alias("kind"), "batchNumber",
        F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("scanner"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.struct(F.col("receivingDate").alias("at"), F.col("batchNumber").alias("batch")).alias("assignment"))
    scan_rows = scans.select(
        "tag", F.col("created_at").alias("ts"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("batchNumber"),
        "id", "scanner", "created_at", F.lit(None).cast("struct<at:timestamp,batch:string>").alias("assignment"))
    timeline = assigns.unionByName(scan_rows)
    # A tag is read a few dozen times in its life; more data means more tags, not longer timelines.
    so_far = (Window.partitionBy("tag").orderBy("ts", "kind", "batchNumber", "id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    resolved = timeline.withColumn("current", F.max("assignment").over(so_far))
    return (resolved.where(F.col("kind") == 1)
            .select("id", "tag", "scanner", "created_at", F.col("current.batch").alias("batchNumber")))


def scan_tag_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid scan with the batch carrying its tag at scan time."""
    return build_scan_tag_resolution(valid_scans(spark, base_dir), read_table(spark, base_dir, "receiving"))


# ---------------------------------------------------------------------------------------------
# gate_stays


def build_gate_stays(resolved: DataFrame) -> DataFrame:
    """Stays from resolved scans (id, tag, scanner, created_at, batchNumber).

    Wet mill: an entrance opens a stay unless one is open, an exit closes the open one; repeated
    entrances or exits are ignored. Drying areas and the dry mill: each scan toggles the station,
    so the 1st, 3rd, ... scans open and the 2nd, 4th, ... close."""
    scans = resolved.where(F.col("batchNumber").isNotNull())
    wet = (scans.where(F.col("scanner").isin(WET_MILL_ENTRANCE, WET_MILL_EXIT))
           .withColumn("is_entry", F.col("scanner") == WET_MILL_ENTRANCE))
    in_batch = Window.partitionBy("batchNumber").orderBy("created_at", "id")
    effective = (wet.withColumn("prev_entry", F.lag("is_entry").over(in_batch))
                 .where(F.when(F.col("prev_entry").isNull(), F.col("is_entry"))
                        .otherwise(F.col("is_entry") != F.col("prev_entry"))))
    wet_stays = (effective.withColumn("next_at", F.lead("created_at").over(in_batch))
                 .where(F.col("is_entry"))
                 .select("batchNumber", F.lit(WET_MILL).alias("station"), F.col("created_at").alias("entered_at"),
                         F.col("next_at").alias("exited_at"), "tag"))
    toggles = scans.where(F.col("scanner").startswith(DRYING_PREFIX) | (F.col("scanner") == DRY_MILL))
    in_station = Window.partitionBy("batchNumber", "scanner").orderBy("created_at", "id")
    toggle_stays = (toggles.withColumn("n", F.row_number().over(in_station))
                    .withColumn("next_at", F.lead("created_at").over(in_station))
                    .where(F.col("n") % 2 == 1)
                    .select("batchNumber", F.col("scanner").alias("station"), F.col("created_at").alias("entered_at"),
                            F.col("next_at").alias("exited_at"), "tag"))
    return wet_stays.unionByName(toggle_stays)


def gate_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wet-mill, drying-area and dry-mill stays with entry and exit times from the gate scans."""
    return build_gate_stays(scan_tag_resolution(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# stays-based reports


def is_drying(station: F.Column) -> F.Column:
    return station.startswith(DRYING_PREFIX)


def build_stage_order_violations(stays: DataFrame) -> DataFrame:
    """One pass over the stays, one window per batch: the earliest wet-mill exit and the earliest
    drying exit of the batch, and its drying stays (a handful per batch) for the overlap test."""
    st = F.col("station")
    per_batch = Window.partitionBy("batchNumber")
    drying_stay = F.struct(F.col("station").alias("s"), F.col("entered_at").alias("i"), F.col("exited_at").alias("o"))
    s = (stays.select("batchNumber", "station", "entered_at", "exited_at")
         .withColumn("first_wet_exit", F.min(F.when(st == WET_MILL, F.col("exited_at"))).over(per_batch))
         .withColumn("first_drying_exit", F.min(F.when(is_drying(st), F.col("exited_at"))).over(per_batch))
         .withColumn("drying", F.collect_list(F.when(is_drying(st), drying_stay)).over(per_batch)))
    entered, exited = F.col("entered_at"), F.col("exited_at")
    overlaps = F.exists("drying", lambda b: (b["s"] != st) & (b["o"].isNull() | (entered < b["o"]))
                        & (exited.isNull() | (b["i"] < exited)))
    rules = F.array(
        F.when(is_drying(st) & ~F.coalesce(F.col("first_wet_exit") <= entered, F.lit(False)), F.lit("no wet mill exit")),
        F.when((st == DRY_MILL) & ~F.coalesce(F.col("first_drying_exit") <= entered, F.lit(False)), F.lit("no drying exit")),
        F.when(is_drying(st) & overlaps, F.lit("two drying areas")))
    return (s.select("batchNumber", "station", "entered_at", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))


def stage_order_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays that break the stage order: drying before the wet mill was left, dry mill before
    drying was left, two drying areas at once."""
    return build_stage_order_violations(gate_stays(spark, base_dir))


def build_stay_dwell_days(stays: DataFrame) -> DataFrame:
    micros = F.unix_micros("exited_at") - F.unix_micros("entered_at")
    return stays.select("batchNumber", "station", "entered_at",
                        round_half_up(micros / F.lit(float(_MICROS_PER_DAY)), 1).alias("dwell_days"))


def stay_dwell_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dwell time in days of every stay (null while open)."""
    return build_stay_dwell_days(gate_stays(spark, base_dir))


def build_drying_area_load(stays: DataFrame, weight_measurements: DataFrame, as_of) -> DataFrame:
    at = ts_lit(as_of)
    present = (stays.where(is_drying(F.col("station")) & (F.col("entered_at") <= at)
                           & (F.col("exited_at").isNull() | (F.col("exited_at") > at)))
               .select("station", "batchNumber").distinct())
    wet = (weight_measurements.where(F.col("stage") == "wetmill")
           .groupBy("batchNumber").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("w")))
    return (present.join(wet, "batchNumber", "left")
            .groupBy("station").agg(F.count(F.lit(1)).alias("batches"),
                                    F.sum(F.coalesce("w", F.lit(0.0))).alias("weight")))


def drying_area_load(spark: SparkSession, base_dir: str, as_of: str = "2026-06-30 12:00:00") -> DataFrame:
    """Batches and wet-mill weight lying in each drying area at an instant."""
    return build_drying_area_load(gate_stays(spark, base_dir), read_table(spark, base_dir, "weight_measurements"), as_of)


def build_previous_drying_area(stays: DataFrame) -> DataFrame:
    """One aggregation per batch: its drying stays (a handful) as (entered_at, station) pairs; the
    greatest pair is the current area, the greatest earlier-or-equal pair at another station the
    previous one."""
    per_batch = (stays.where(is_drying(F.col("station")))
                 .groupBy("batchNumber")
                 .agg(F.collect_list(F.struct(F.col("entered_at").alias("i"), F.col("station").alias("s"))).alias("d"))
                 .where(F.size(F.array_distinct(F.transform("d", lambda x: x["s"]))) >= 2)
                 .withColumn("cur", F.array_max("d")))
    before = F.filter("d", lambda x: (x["s"] != F.col("cur")["s"]) & (x["i"] <= F.col("cur")["i"]))
    return per_batch.select("batchNumber", F.col("cur")["s"].alias("current_area"),
                            F.array_max(before)["s"].alias("previous_area"))


def previous_drying_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """For batches that were in two or more drying areas: current area and the area before it."""
    return build_previous_drying_area(gate_stays(spark, base_dir))


# Sketch size of the daily tag estimate: 2^14 registers keeps the relative error near 0.8 %, and
# the sketch counts small sets exactly before it switches to registers.
TRAFFIC_SKETCH_LG_K = 14


def build_daily_gate_traffic_approx(scans: DataFrame) -> DataFrame:
    return (scans.groupBy(local_date("created_at").alias("day"), "scanner")
            .agg(F.count(F.lit(1)).alias("scans"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("tag", TRAFFIC_SKETCH_LG_K)).alias("tags_approx")))


def daily_gate_traffic_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scans and an estimate of distinct tags per local day and scanner, from mergeable sketches."""
    return build_daily_gate_traffic_approx(valid_scans(spark, base_dir))


def build_assigned_tag_board(receiving: DataFrame, stays: DataFrame) -> DataFrame:
    assigned = (distinct_batches(receiving).where((F.col("currentAssign") == 1) & F.col("rfid").isNotNull())
                .select(tag("rfid").alias("tag"), "batchNumber"))
    st = F.col("station")
    open_stays = (stays.where(F.col("exited_at").isNull())
                  .groupBy("batchNumber")
                  .agg(F.sort_array(F.collect_set("station")).alias("active_stations"),
                       F.bool_or(st == WET_MILL).alias("in_wet_mill"),
                       F.bool_or(is_drying(st)).alias("in_drying"),
                       F.bool_or(st == DRY_MILL).alias("in_dry_mill")))
    return (assigned.join(open_stays, "batchNumber", "left")
            .select("tag", "batchNumber", F.coalesce("active_stations", F.array().cast("array<string>")).alias("active_stations"),
                    *[F.coalesce(c, F.lit(False)).alias(c) for c in ("in_wet_mill", "in_drying", "in_dry_mill")]))


def assigned_tag_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags currently assigned, with their batch and the stations where it is now present."""
    return build_assigned_tag_board(read_table(spark, base_dir, "receiving"), gate_stays(spark, base_dir))


def build_pending_drying(preprocessing: DataFrame, stays: DataFrame, year: str) -> DataFrame:
    dried = stays.where(is_drying(F.col("station"))).select("batchNumber")
    return (preprocessing.where(F.col("batchNumber").startswith(year))
            .groupBy("batchNumber")
            .agg(F.min("processingDate").alias("first_processed_at"),
                 F.sum(F.coalesce("weightProcessed", F.lit(0.0))).alias("processed_weight"))
            .join(dried, "batchNumber", "left_anti"))


def pending_drying(spark: SparkSession, base_dir: str, year: str = "2026") -> DataFrame:
    """Batches of a year that were processed but never entered a drying area."""
    return build_pending_drying(read_table(spark, base_dir, "preprocessing"), gate_stays(spark, base_dir), year)
