"""Targets and prices: season goals, land contracts, weight targets of reference numbers and the
price band of each delivery.

Facts are summed per key before they meet the targets, so no target multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import blank_to_null, coffee_type, date_lit, local_date, nonneg_weight, round_half_up, strip_ws
from beanline.operators import latest_per_key
from beanline.plans.common import typed_batches
from beanline.sources import read_member, read_table

CHERRY_PER_GREEN = {"Arabica": 6.0, "Robusta": 2.5}  # kg of cherries for one kg of green beans


def _unmerged_cherries(receiving: DataFrame) -> DataFrame:
    """Cherry deliveries; merged batches are left out, since their members count already."""
    return receiving.where(~F.col("merged") & (F.col("commodityType") == "Cherry"))


def _name_key(name: str) -> F.Column:
    """Names are typed by hand: case and outer spaces do not tell two of them apart."""
    return F.lower(blank_to_null(name))


def build_price_bands(receiving: DataFrame, price_periods: DataFrame) -> DataFrame:
    """Bands meet deliveries by type and day, so that neither of the two types becomes one big key;
    the exact instants decide among the bands of that day, and of several the newest holds."""
    batches = typed_batches(receiving).select("batchNumber", F.col("ctype").alias("type"), "receivingDate")
    last = receiving.select(F.max("receivingDate")).scalar()
    until = F.least(F.coalesce("validUntil", last), last)
    bands = (price_periods.withColumn("type", coffee_type("type")).where(F.col("validAt") <= until)
             .select("type", F.struct("validAt", "id", "validUntil", "minPrice", "maxPrice").alias("band"),
                     F.explode(F.sequence(F.to_date("validAt"), F.to_date(until))).alias("day")))
    valid = ((F.col("band.validAt") <= F.col("receivingDate"))
             & (F.col("band.validUntil").isNull() | (F.col("band.validUntil") >= F.col("receivingDate"))))
    newest = (batches.withColumn("day", F.to_date("receivingDate")).join(bands, ["type", "day"]).where(valid)
              .groupBy("batchNumber").agg(F.max("band").alias("band")))
    return (batches.join(newest, "batchNumber", "left")
            .select("batchNumber", "type", "receivingDate", "band.minPrice", "band.maxPrice", "band.validAt", "band.validUntil"))


def price_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price band that was valid for each batch when it was received; nulls where none was."""
    return build_price_bands(read_table(spark, base_dir, "receiving"), read_member(spark, base_dir, "trade", "price_periods"))


def build_season_targets(season_goals: DataFrame, preprocessing: DataFrame, receiving: DataFrame, as_of_date: str) -> DataFrame:
    keys = ["type", "processingType", "producer"]
    batches = typed_batches(_unmerged_cherries(receiving)).select("batchNumber", F.col("ctype").alias("type"))
    done = (preprocessing.groupBy("batchNumber", "processingType", "producer").agg(F.sum("weightProcessed").alias("w"))
            .join(batches, "batchNumber").groupBy(*keys).agg(F.sum("w").alias("processed")))
    processed = F.coalesce("processed", F.lit(0.0))
    ratio = F.create_map(*[F.lit(x) for pair in CHERRY_PER_GREEN.items() for x in pair])[F.col("type")]
    missing = F.greatest(F.col("cherryTarget") - processed, F.lit(0.0))
    days = F.datediff("deadline", date_lit(as_of_date))
    return (season_goals.withColumn("type", coffee_type("type")).join(done, keys, "left")
            .select("id", *keys, "deadline", processed.alias("processed_cherry"), (processed / ratio).alias("projected_green"),
                    "cherryTarget", "greenTarget", missing.alias("cherry_deficit"),
                    F.when(days > 0, missing / days).alias("needed_per_day")))


def season_targets(spark: SparkSession, base_dir: str, as_of_date: str = "2026-06-30") -> DataFrame:
    """Season goals with the cherries processed, the green beans these will give, what is missing and
    how much a day must bring until the deadline (null once it has passed)."""
    return build_season_targets(read_member(spark, base_dir, "facility", "season_goals"),
                                read_table(spark, base_dir, "preprocessing"), read_table(spark, base_dir, "receiving"), as_of_date)


def build_land_contract_progress(land_contracts: DataFrame, farmers: DataFrame, receiving: DataFrame) -> DataFrame:
    per_farmer = (_unmerged_cherries(receiving).dropDuplicates(["batchNumber"])
                  .groupBy("farmerID").agg(F.sum(nonneg_weight("weight")).alias("w")))
    names = farmers.select("farmerID", _name_key("farmerName").alias("name")).distinct()
    per_name = per_farmer.join(names, "farmerID").groupBy("name").agg(F.sum("w").alias("w"))
    delivered = F.coalesce("w", F.lit(0.0))
    return (land_contracts.withColumn("name", _name_key("farmerName")).join(per_name, "name", "left")
            .select("id", strip_ws("farmerName").alias("farmerName"), "brokerName", F.col("askingPrice").alias("contract_value"),
                    "cherryEstimate", delivered.alias("delivered"), (delivered - F.col("cherryEstimate")).alias("difference"),
                    F.when(delivered > 0, F.col("askingPrice") / delivered).alias("value_per_kg")))


def land_contract_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cherries delivered under each land contract against the estimate, and its value per kilogram."""
    return build_land_contract_progress(read_member(spark, base_dir, "trade", "land_contracts"),
                                        read_table(spark, base_dir, "farmers"), read_table(spark, base_dir, "receiving"))


def build_target_attainment(target_metrics: DataFrame, green_stock: DataFrame, start: str, end: str) -> DataFrame:
    first, last = date_lit(start), date_lit(end)
    stored = (green_stock.where(local_date("storedDate").between(first, last))
              .groupBy(_name_key("referenceNumber").alias("reference")).agg(F.sum("weight").alias("stored")))
    achieved = F.when(F.col("metric") == "Total Weight Produced", F.coalesce("stored", F.lit(0.0)))
    return (target_metrics.where((F.col("startDate") <= last) & (F.col("endDate") >= first))
            .withColumn("reference", _name_key("referenceNumber")).join(stored, "reference", "left")
            .select("id", F.upper("reference").alias("referenceNumber"), "metric", "startDate", "endDate", "targetValue",
                    achieved.alias("achieved"),
                    F.when(F.col("targetValue") > 0, round_half_up(F.lit(100.0) * achieved / F.col("targetValue"), 2)).alias("attained_pct")))


def target_attainment(spark: SparkSession, base_dir: str, start: str = "2026-01-01", end: str = "2026-06-30") -> DataFrame:
    """Targets whose time overlaps a period, with the weight stored in it for their reference number.
    Metrics other than produced weight have no achievement here."""
    return build_target_attainment(read_member(spark, base_dir, "facility", "target_metrics"),
                                   read_table(spark, base_dir, "green_stock"), start, end)


LOT_CHERRY_PER_GREEN = 5.0  # kg of cherries that lots are planned with for one kg of green beans


def build_lot_targets(lot_goals: DataFrame, preprocessing: DataFrame, weight_measurements: DataFrame, green_stock: DataFrame) -> DataFrame:
    """One row per lot with a goal (the newest, if it has several): cherries processed into it, their weight
    at drying, green beans stored and still to be expected, each against the goal. A batch that went into
    several lots counts for each by its share of the processed weight, so nothing counts twice."""
    parts = (preprocessing.groupBy("batchNumber", blank_to_null("lotNumber").alias("lotNumber"))
             .agg(F.sum(nonneg_weight("weightProcessed")).alias("cherry")))
    per_batch = preprocessing.groupBy("batchNumber").agg(F.sum(nonneg_weight("weightProcessed")).alias("processed"))
    drying = (latest_per_key(weight_measurements.where("stage = 'drying'"), ["batchNumber", "bagNumber", "measurement_date"], ["created_at", "id"])
              .groupBy("batchNumber", "measurement_date").agg(F.sum(nonneg_weight("weight")).alias("dried"))
              .groupBy("batchNumber").agg(F.max_by("dried", "measurement_date").alias("dried")))
    stored = green_stock.groupBy(F.col("parentBatchNumber").alias("batchNumber")).agg(F.sum(nonneg_weight("weight")).alias("stored"))
    share = F.when(F.col("processed") > 0, F.col("cherry") / F.col("processed")).otherwise(0.0)
    lots = (parts.where("lotNumber IS NOT NULL").join(per_batch, "batchNumber").join(drying, "batchNumber", "left").join(stored, "batchNumber", "left")
            .groupBy("lotNumber").agg(F.sum("cherry").alias("cherry"), F.sum(share * F.coalesce("dried", F.lit(0.0))).alias("dried"),
                                      F.sum(share * F.coalesce("stored", F.lit(0.0))).alias("stored")))
    goals = latest_per_key(lot_goals.withColumn("lotNumber", strip_ws("lotNumber")), ["lotNumber"], ["id"])
    rows = goals.join(lots, "lotNumber", "left").fillna(0.0, ["cherry", "dried", "stored"])
    forecast = F.floor(F.col("cherry") / LOT_CHERRY_PER_GREEN).cast("double")
    return rows.select("lotNumber", "cherryTarget", F.col("cherry").alias("cherry_weight"), (F.col("cherry") - F.col("cherryTarget")).alias("cherry_gap"),
                       F.col("dried").alias("drying_weight"), "greenTarget", forecast.alias("green_forecast"), (forecast - F.col("greenTarget")).alias("forecast_gap"),
                       F.col("stored").alias("green_weight"), (F.col("stored") - F.col("greenTarget")).alias("green_gap"))


def lot_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goals of all planned lots against what was processed, dried and stored."""
    return build_lot_targets(read_member(spark, base_dir, "facility", "lot_goals"), *(read_table(spark, base_dir, t) for t in ("preprocessing", "weight_measurements", "green_stock")))
