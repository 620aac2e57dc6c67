"""Imports of the drying-area, roast and dry-mill sheets.

Batches typed into a sheet drift in case and outer spaces. Every row of a sheet comes back with what became
of it, so the result is preview and report at once. Where a batch is typed again, its last row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import LOCAL_OFFSET_HOURS, blank_to_null, parse_date_text, parse_number_text, parse_weight_text, strip_ws
from beanline.operators import latest_per_key
from beanline.plans.common import distinct_batches
from beanline.plans.gates import gate_stays, is_drying
from beanline.sources import read_member, read_table

# Names of the drying areas in the sheets, and their stations.
AREAS = {"GH1": "Drying Area 1", "GH2": "Drying Area 2", "GH3": "Drying Area 3", "GH4": "Drying Area 4", "GH5": "Drying Area 5",
         "SUNDRY": "Drying Sun Dry", "DRY ROOM": "Drying Room"}
HULLING = "Hulling"
HOTTEST_MINUTE = 100  # larger numbers in the column of minutes are temperatures


def _matched(sheet: DataFrame, batches: DataFrame) -> DataFrame:
    """``sheet`` with the ``batch`` that each row means, null if there is none."""
    known = batches.select(F.upper(strip_ws("batchNumber")).alias("_known"), F.col("batchNumber").alias("batch")).dropDuplicates(["_known"])
    return sheet.join(known, F.upper(strip_ws("batchNumber")) == F.col("_known"), "left").drop("_known")


def _mark_last(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` without a ``flaw`` get the flaw "typed again" unless they are the last of their ``key``."""
    last = rows.where("flaw IS NULL").groupBy(*key).agg(F.max("id").alias("_last"))
    again = F.when(F.col("flaw").isNull() & (F.col("id") < F.col("_last")), "typed again")
    return rows.join(last, list(key), "left").withColumn("flaw", F.coalesce("flaw", again)).drop("_last")


def build_area_corrections(area_sheet: DataFrame, stays: DataFrame, receiving: DataFrame) -> DataFrame:
    """The sheet's area of each batch against that of its last drying stay: ``corrected`` where they differ,
    ``unchanged``, or ``skipped`` with a reason."""
    areas = F.create_map(*[F.lit(x) for pair in AREAS.items() for x in pair])
    last = (latest_per_key(stays.where(is_drying(F.col("station"))), ["batchNumber"], ["entered_at", "station"])
            .select(F.col("batchNumber").alias("batch"), F.col("station").alias("old_area"), "entered_at"))
    rows = _matched(area_sheet, distinct_batches(receiving)).withColumn("new_area", F.try_element_at(areas, F.upper(blank_to_null("label")))).join(last, "batch", "left")
    flaw = F.when(F.col("batch").isNull(), "unknown batch").when(F.col("new_area").isNull(), "unknown area").when(F.col("old_area").isNull(), "never dried")
    rows = _mark_last(rows.withColumn("flaw", flaw), "batch")
    status = F.when(F.col("flaw").isNotNull(), "skipped").when(F.col("old_area") == F.col("new_area"), "unchanged").otherwise("corrected")
    return rows.select("id", F.coalesce("batch", strip_ws("batchNumber")).alias("batchNumber"), "entered_at", "old_area", "new_area", status.alias("status"), F.col("flaw").alias("reason"))


def area_correction_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preview of the drying areas that the sheet corrects."""
    return build_area_corrections(read_member(spark, base_dir, "sheets", "area_sheet"), gate_stays(spark, base_dir), read_table(spark, base_dir, "receiving"))


def corrected_stays(stays: DataFrame, corrections: DataFrame) -> DataFrame:
    """The stays with all corrections; no others change."""
    keys = ["batchNumber", "station", "entered_at"]
    new = corrections.where("status = 'corrected'").select("batchNumber", F.col("old_area").alias("station"), "entered_at", "new_area")
    return stays.join(new, keys, "left").withColumn("station", F.coalesce("new_area", "station")).select(*stays.columns)


def build_roast_log(roast_sheet: DataFrame, green_stock: DataFrame) -> DataFrame:
    """Roasts as typed, at noon of their local day, with minutes to the first crack and end temperature as
    numbers. A batch has one roast a day. Rows without a date or a stored batch are ``skipped``."""
    stored = green_stock.where("parentBatchNumber IS NOT NULL").select(F.col("parentBatchNumber").alias("batchNumber")).distinct()
    day = parse_date_text(F.col("roast_date"), "dmy")
    minutes = parse_number_text(F.col("first_crack"), "minutes")
    rows = _matched(roast_sheet, stored).withColumn("day", day)
    flaw = F.when(F.col("day").isNull(), "no date").when(F.col("batch").isNull(), "batch not stored")
    rows = _mark_last(rows.withColumn("flaw", flaw), "batch", "day")
    noon = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400 + (12 - LOCAL_OFFSET_HOURS) * 3600)
    return rows.select("id", F.coalesce("batch", strip_ws("batchNumber")).alias("batchNumber"), noon.alias("roasted_at"), blank_to_null("roaster").alias("roaster"),
                       blank_to_null("notes").alias("notes"), F.when(minutes < HOTTEST_MINUTE, minutes).alias("first_crack_minutes"),
                       parse_number_text(F.col("end_temp"), "temperature").alias("end_temp"),
                       F.when(F.col("flaw").isNull(), "imported").otherwise("skipped").alias("status"), F.col("flaw").alias("reason"))


def roast_log_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """The roast log as imported from its sheet, and what was skipped."""
    return build_roast_log(read_member(spark, base_dir, "sheets", "roast_sheet"), read_table(spark, base_dir, "green_stock"))


def build_dry_mill_import(dry_mill_sheet: DataFrame, preprocessing: DataFrame, stays: DataFrame, events: DataFrame) -> DataFrame:
    """Hulled weights of a sheet against the recorded hulling: ``inserted`` where a batch has none, ``updated``
    where its weight is missing or differs, ``unchanged``, or ``skipped``, for the first reason that
    applies. Hulling starts when the batch left drying."""
    processed = latest_per_key(preprocessing, ["batchNumber"], ["createdAt", "id"]).select("batchNumber", "processingType", "producer")
    left = (stays.where(is_drying(F.col("station")) & F.col("exited_at").isNotNull()).groupBy(F.col("batchNumber").alias("batch"))
            .agg(F.max("exited_at").alias("entered_at")))
    hulled = (latest_per_key(events.where(F.col("processStep") == HULLING), ["batchNumber"], ["createdAt", "event_id"])
              .select(F.col("batchNumber").alias("batch"), "event_id", F.col("outputWeight").alias("old_weight")))
    number = lambda text: F.nullif(parse_weight_text(F.replace(F.col(text), F.lit(","))), F.lit(0.0))
    rows = (_matched(dry_mill_sheet, processed).join(processed.withColumnRenamed("batchNumber", "batch"), "batch", "left").join(left, "batch", "left").join(hulled, "batch", "left")
            .withColumn("inputWeight", number("input_weight")).withColumn("outputWeight", number("hulled_weight")))
    flaw = (F.when(F.col("batch").isNull(), "never processed").when(F.col("entered_at").isNull(), "never left drying")
            .when(F.col("outputWeight").isNull(), "no hulled weight"))
    rows = _mark_last(rows.withColumn("flaw", flaw), "batch")
    status = (F.when(F.col("flaw").isNotNull(), "skipped").when(F.col("event_id").isNull(), "inserted")
              .when(F.col("old_weight") == F.col("outputWeight"), "unchanged").otherwise("updated"))
    return rows.select("id", F.coalesce("batch", strip_ws("batchNumber")).alias("batchNumber"), "processingType", "producer", "entered_at", "inputWeight", "outputWeight",
                       "event_id", "old_weight", status.alias("status"), F.col("flaw").alias("reason"))


def dry_mill_sheet_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the dry-mill sheet adds to the recorded hulling, changes in it, or fails to."""
    return build_dry_mill_import(read_member(spark, base_dir, "sheets", "dry_mill_sheet"), read_table(spark, base_dir, "preprocessing"), gate_stays(spark, base_dir),
                                 read_table(spark, base_dir, "dry_mill_events"))


def hulled_events(events: DataFrame, imported: DataFrame) -> DataFrame:
    """The dry-mill events after the import. New ones have no ``event_id`` until they are stored."""
    changed = imported.where("status = 'updated'").select("event_id", F.col("outputWeight").alias("_weight"))
    new = imported.where("status = 'inserted'").select("batchNumber", "processingType", F.lit(HULLING).alias("processStep"), "producer", "inputWeight", "outputWeight",
                                                       F.col("entered_at").alias("createdAt"))
    return (events.join(changed, "event_id", "left").withColumn("outputWeight", F.coalesce("_weight", "outputWeight")).select(*events.columns)
            .unionByName(new, allowMissingColumns=True))
