"""Fermentation: records with their tanks, free tanks and batches, and the daily check-ins done or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import LOCAL_OFFSET_HOURS, blank_to_null, coffee_type, round_half_up, strip_ws, ts_lit
from beanline.plans.common import distinct_batches
from beanline.plans.gates import gate_stays, is_drying
from beanline.sources import read_member, read_table

# Local hours in which a check-in is due: from, until.
CHECK_IN_HOURS = {"morning": (6, 12), "evening": (17, 21)}
ACTIVE = "in progress"


def build_checkin_status(fermentations: DataFrame, checkins: DataFrame, as_of: str, days: int) -> DataFrame:
    """One row per fermenting batch and check-in that was due by ``as_of``, on its local day and the
    ``days - 1`` days before: ``done``, ``pending`` while it may still be made, ``overdue`` after. A check-in
    is due if the batch was fermenting before its hours ended."""
    local = F.unix_seconds(ts_lit(as_of)) + LOCAL_OFFSET_HOURS * 3600
    slots = F.array(*[F.struct(F.lit(name).alias("period"), F.lit(start).alias("start"), F.lit(end).alias("end")) for name, (start, end) in CHECK_IN_HOURS.items()])
    active = fermentations.where((F.lower(strip_ws("status")) == ACTIVE) & F.col("batchNumber").isNotNull())
    due = (active.select(F.col("id").alias("fermentationId"), "batchNumber", "tanks", (F.unix_seconds("startDate") + LOCAL_OFFSET_HOURS * 3600).alias("started"),
                         F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("back"), slots.alias("slots"))
           .withColumn("day", F.floor(local / 86400) - F.col("back")).select("*", F.inline("slots"))
           .withColumn("opens", F.col("day") * 86400 + F.col("start") * 3600).withColumn("closes", F.col("day") * 86400 + F.col("end") * 3600)
           .where((F.col("opens") <= local) & F.coalesce(F.col("started") < F.col("closes"), F.lit(True))))
    made = checkins.select(F.col("fermentationId").alias("of"), F.col("checkInDate").alias("made_on"), F.lower(strip_ws("period")).alias("made_in")).distinct()
    day = F.date_from_unix_date(F.col("day").cast("int"))
    status = F.when(F.col("of").isNotNull(), "done").when(local < F.col("closes"), "pending").otherwise("overdue")
    return due.withColumn("checkInDate", day).join(
        made, (F.col("fermentationId") == F.col("of")) & (F.col("checkInDate") == F.col("made_on")) & (F.col("period") == F.col("made_in")), "left").select(
        "fermentationId", "batchNumber", "tanks", "checkInDate", "period", status.alias("status"))


def checkin_status(spark: SparkSession, base_dir: str, as_of: str = "2026-12-31 10:00:00", days: int = 3) -> DataFrame:
    """Check-ins of all fermenting batches over the last days, done or missing."""
    return build_checkin_status(read_member(spark, base_dir, "facility", "fermentations"), read_member(spark, base_dir, "facility", "fermentation_checkins"), as_of, days)


WAITING = "awaiting batch"


def clean_tanks(tanks: str = "tanks") -> F.Column:
    """Tanks as they are labelled, each once, in the order given; blanks are left out."""
    return F.coalesce(F.array_distinct(F.filter(F.transform(tanks, lambda t: F.upper(blank_to_null(t))), lambda t: t.isNotNull())), F.array().cast("array<string>"))


def _in_use(fermentations: DataFrame) -> DataFrame:
    """One row per running fermentation and tank."""
    running = fermentations.where(F.lower(strip_ws("status")) == ACTIVE)
    return running.select("id", "batchNumber", "startDate", F.explode(clean_tanks()).alias("tank"))


def build_tank_availability(tanks: DataFrame, fermentations: DataFrame) -> DataFrame:
    """One row per tank: how many fermentations run in it, the last one's batch, and whether it is free.
    Shared tanks are never full. Tanks in use that no list names are added and can be filled up."""
    used = _in_use(fermentations).groupBy("tank").agg(F.count(F.lit(1)).alias("running"), F.max_by("batchNumber", F.struct("startDate", "id")).alias("last_batch"))
    listed = tanks.select(F.upper(strip_ws("tank")).alias("tank"), F.coalesce("blocking", F.lit(True)).alias("blocking"))
    rows = listed.join(used, "tank", "full").fillna(True, ["blocking"]).fillna(0, ["running"])
    return rows.select("tank", "blocking", "running", "last_batch", (~F.col("blocking") | (F.col("running") == 0)).alias("free"))


def tank_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """All fermentation tanks, in use or free."""
    return build_tank_availability(read_member(spark, base_dir, "facility", "fermentation_tanks"), read_member(spark, base_dir, "facility", "fermentations"))


def build_fermentation_board(fermentations: DataFrame, tanks: DataFrame, receiving: DataFrame) -> DataFrame:
    """One row per fermentation with its tanks, batch and hours so far as recorded. ``double_booked`` names
    the tanks that another running fermentation has filled too; drafts have no batch yet."""
    full = build_tank_availability(tanks, fermentations).where("blocking AND running > 1").select("tank")
    clashes = _in_use(fermentations).join(full, "tank").groupBy("id").agg(F.sort_array(F.collect_set("tank")).alias("double_booked"))
    batches = distinct_batches(receiving).select("batchNumber", coffee_type("type").alias("type"), F.col("farmerName").alias("grower"), "weight")
    hours = (F.unix_seconds("endDate") - F.unix_seconds("startDate")) / 3600
    return (fermentations.join(batches, "batchNumber", "left").join(clashes, "id", "left")
            .select("id", "batchNumber", F.coalesce(blank_to_null("farmerName"), strip_ws("grower")).alias("farmerName"), "type", "weight", strip_ws("status").alias("status"),
                    clean_tanks().alias("tanks"), "startDate", "endDate", round_half_up(hours, 1).alias("hours"),
                    F.coalesce("double_booked", F.array().cast("array<string>")).alias("double_booked")))


def fermentation_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """All fermentations with their tanks and batches."""
    return build_fermentation_board(read_member(spark, base_dir, "facility", "fermentations"), read_member(spark, base_dir, "facility", "fermentation_tanks"),
                                    read_table(spark, base_dir, "receiving"))


def build_batches_to_ferment(receiving: DataFrame, preprocessing: DataFrame, stays: DataFrame, fermentations: DataFrame) -> DataFrame:
    """Unmerged cherry deliveries that neither dry nor dried and are in no running or planned fermentation,
    with the first of their lot numbers."""
    busy = fermentations.where(F.lower(strip_ws("status")).isin(ACTIVE, WAITING)).select("batchNumber")
    dried = stays.where(is_drying(F.col("station"))).select("batchNumber")
    lots = preprocessing.groupBy("batchNumber").agg(F.min(blank_to_null("lotNumber")).alias("lotNumber"))
    cherries = distinct_batches(receiving).where(~F.coalesce("merged", F.lit(False)) & (F.lower(strip_ws("commodityType")) == "cherry"))
    return (cherries.join(busy, "batchNumber", "left_anti").join(dried, "batchNumber", "left_anti").join(lots, "batchNumber", "left")
            .select("batchNumber", strip_ws("farmerName").alias("farmerName"), coffee_type("type").alias("type"), "weight", "lotNumber"))


def batches_to_ferment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches that can go into a fermentation tank now."""
    return build_batches_to_ferment(read_table(spark, base_dir, "receiving"), read_table(spark, base_dir, "preprocessing"), gate_stays(spark, base_dir),
                                    read_member(spark, base_dir, "facility", "fermentations"))
