"""Bag weighing jobs: de-duplication, lot mapping, bag-set checks, and the processing-type check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import blank_to_null, parse_weight_text, strip_ws
from beanline.operators import latest_per_key, upsert
from beanline.sources import read_table, write_snapshot

WEIGHING_KEY = ["batchNumber", "stage", "bagNumber", "measurement_date"]
# Processing types the facility runs (canonical names).
PROCESSING_TYPES = ("Natural", "Washed", "Honey", "Anaerobic Natural", "Carbonic Washed")


def build_weighing_dedupe(weight_measurements: DataFrame) -> DataFrame:
    latest = latest_per_key(weight_measurements, WEIGHING_KEY, ["created_at", "id"])
    return latest.select(*WEIGHING_KEY, "id", "weight", "created_at")


def weighing_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One weighing per bag and day, the most recently entered."""
    return build_weighing_dedupe(read_table(spark, base_dir, "weight_measurements"))


def build_measurements_with_lots(weight_measurements: DataFrame, preprocessing: DataFrame) -> DataFrame:
    lots = (preprocessing.where(blank_to_null("lotNumber").isNotNull())
            .groupBy("batchNumber").agg(F.sort_array(F.collect_set("lotNumber")).alias("lots")))
    return (weight_measurements.join(lots, "batchNumber", "left")
            .select("id", "batchNumber", "stage", "bagNumber", "weight", "measurement_date",
                    F.coalesce("lots", F.array().cast("array<string>")).alias("lots")))


def measurements_with_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wet-mill and drying weighings with the lot numbers their batch was processed into."""
    return build_measurements_with_lots(read_table(spark, base_dir, "weight_measurements"),
                                        read_table(spark, base_dir, "preprocessing"))


def build_bag_sequence_check(weight_measurements: DataFrame) -> DataFrame:
    groups = weight_measurements.groupBy("batchNumber", "stage", "measurement_date").agg(
        F.count(F.lit(1)).alias("bags"), F.countDistinct("bagNumber").alias("distinct_bags"),
        F.min("bagNumber").alias("lo"), F.max("bagNumber").alias("hi"),
        F.bool_or(F.coalesce(F.col("weight") <= 0, F.lit(True))).alias("bad_weight"))
    contiguous = (F.col("lo") == 1) & (F.col("hi") == F.col("bags")) & (F.col("hi") == F.col("distinct_bags"))
    error = (F.when(F.col("lo") < 1, "bag number below 1")
             .when(F.col("bad_weight"), "weight must be greater than 0")
             .when(~F.coalesce(contiguous, F.lit(False)), "bag numbers must be contiguous from 1"))
    return groups.select("batchNumber", "stage", "measurement_date", "bags",
                         F.col("distinct_bags").cast("bigint"), error.alias("error"))


def bag_sequence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's bag set per batch and stage checked: numbers contiguous from 1, weights positive."""
    return build_bag_sequence_check(read_table(spark, base_dir, "weight_measurements"))


def canonical_processing_type(c: F.Column) -> F.Column:
    """Canonical processing-type name for free text, compared stripped and case-insensitively."""
    lookup = F.create_map(*[x for name in PROCESSING_TYPES for x in (F.lit(name.lower()), F.lit(name))])
    return F.try_element_at(lookup, F.lower(strip_ws(c)))


def build_processing_type_check(preprocessing: DataFrame) -> DataFrame:
    canonical = canonical_processing_type(F.col("processingType"))
    return preprocessing.select("id", "processingType", canonical.alias("canonical"),
                                canonical.isNotNull().alias("valid"))


def processing_type_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preprocessing rows checked against the processing-type list, canonical name attached."""
    return build_processing_type_check(read_table(spark, base_dir, "preprocessing"))


def build_weight_text_parse(weights_as_text: DataFrame) -> DataFrame:
    """(id, w_text) -> (id, w_text, parsed): stage weights typed as text, read as numbers."""
    return weights_as_text.select("id", "w_text", parse_weight_text(F.col("w_text")).alias("parsed"))


def build_measurement_upsert(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Next measurement table after applying a change set of weighings on the weighing key; both
    sides are first reduced to the latest entry per key."""
    cols = [*WEIGHING_KEY, "id", "weight", "created_at"]
    current = build_weighing_dedupe(target).select(*cols)
    incoming = build_weighing_dedupe(changes).select(*cols)
    return upsert(current, incoming, WEIGHING_KEY).select(*cols, "action")


def write_measurement_upsert(next_table: DataFrame, path: str) -> dict:
    """Write the next measurement table as a new snapshot and report inserted and updated keys."""
    write_snapshot(next_table, path)
    counts = {r["action"]: r["n"] for r in
              next_table.sparkSession.read.parquet(path).groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {"path": path, "inserted": counts.get("inserted", 0), "updated": counts.get("updated", 0)}
