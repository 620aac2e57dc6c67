"""Changes to batches and stored lots: splits by weight, splits into grades, and new sets of bags.

Requests are taken in the order of time, whole or not at all; each comes back with its outcome. The
functions ``next_...`` give the tables as they stand after the accepted ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import blank_to_null, nonneg_weight, strip_ws, tag
from beanline.operators import insert_if_absent, latest_per_key, replace_children, replay
from beanline.plans.common import distinct_batches
from beanline.sources import read_member, read_table

_SUB_BATCH = r"^(.*?)(?:-SB-(\d+))?$"  # a batch made by a split, and its number
_ROUNDING = 1e-6  # kg

ALLOWED_GRADES = ("Specialty Grade", "Grade 1", "Grade 2", "Grade 3", "Grade 4", "Asalan")


def _share_out(state: dict | None, request: dict) -> tuple[dict, dict | None]:
    """Weigh a request against what earlier ones left of its batch. Parts get whole bags in proportion
    to their weight, counted over all parts, so that none is lost; the rest stays with the batch."""
    state = state or {"next": request["last_number"] + 1}
    if request["flaw"]:
        return state, None
    weight, bags = state.get(request["known"], (request["available"], request["bags"]))
    total, shares, given = 0.0, [], 0
    for part in request["weights"]:
        total += part
        upto = bags if total >= weight - _ROUNDING else math.floor(bags * total / weight) if weight > 0 else 0
        shares.append(upto - given)
        given = upto
    if total > weight + _ROUNDING:
        return state, None
    first, left = state["next"], (max(weight - total, 0.0), bags - given)
    return state | {request["known"]: left, "next": first + len(shares)}, {"first": first, "bags": shares, "weight_left": left[0], "bags_left": left[1]}


def build_split_batches(requests: DataFrame, receiving: DataFrame, preprocessing: DataFrame) -> DataFrame:
    """Every split request with ``status``, ``reason``, the new batches (``parts``: id, weight, bags and tag)
    and what is left of the old one. New ids go on from the highest that the batch has; the first part
    keeps the batch's tag."""
    batches = distinct_batches(receiving)
    numbers = batches.groupBy(F.upper(F.regexp_extract("batchNumber", _SUB_BATCH, 1)).alias("base")).agg(
        F.coalesce(F.max(F.regexp_extract("batchNumber", _SUB_BATCH, 2).try_cast("int")), F.lit(0)).alias("last_number"))
    used = preprocessing.groupBy(F.upper("batchNumber").alias("processed")).agg(F.sum(F.coalesce("weightProcessed", F.lit(0.0))).alias("used"))
    open_ = batches.where(~F.coalesce("merged", F.lit(False)) & ~F.coalesce(F.lower(strip_ws("commodityType")) == "green bean", F.lit(False)))
    known = (open_.select(F.upper("batchNumber").alias("known"), F.col("batchNumber").alias("named"), nonneg_weight("weight").alias("w"),
                          F.coalesce("totalBags", F.lit(0)).alias("bags"), tag("rfid").alias("own_tag"))
             .join(used, F.col("known") == F.col("processed"), "left")
             .withColumn("available", F.greatest(F.col("w") - F.coalesce("used", F.lit(0.0)), F.lit(0.0))))
    tags = F.transform(F.coalesce("rfids", F.array().cast("array<string>")), lambda t: F.coalesce(tag(t), F.lit("")))
    asked = (requests.select("id", "requested_at", strip_ws("batchNumber").alias("batchNumber"), F.coalesce("weights", F.array().cast("array<double>")).alias("weights"), tags.alias("tags"))
             .withColumn("base", F.upper(F.regexp_extract("batchNumber", _SUB_BATCH, 1)))
             .join(known, F.upper("batchNumber") == F.col("known"), "left").join(numbers, "base", "left").fillna(0, ["last_number"]))
    every_tag = F.concat(F.array(F.coalesce("own_tag", F.lit(""))), F.col("tags"))
    flaw = (F.when(F.col("known").isNull(), "batch not found").when(F.size("weights") < 2, "fewer than two parts")
            .when(F.exists("weights", lambda w: ~F.coalesce(w > 0, F.lit(False))), "weight not positive")
            .when((F.size("tags") != F.size("weights") - 1) | F.array_contains("tags", ""), "tag missing")
            .when(F.size(F.array_distinct(every_tag)) < F.size(every_tag), "tag repeated"))
    kind = "struct<first: int, bags: array<int>, weight_left: double, bags_left: int>"
    judged = replay(asked.withColumn("flaw", flaw), "base", ["requested_at", "id"], _share_out, "split", kind)
    reason = F.coalesce("flaw", F.when(F.col("split").isNull(), "more than is left"))
    stem = F.regexp_extract("named", _SUB_BATCH, 1)
    part = lambda w, k: F.struct(F.format_string("%s-SB-%03d", stem, F.col("split.first") + k).alias("batchNumber"), w.alias("weight"),
                                 F.get("split.bags", k).alias("totalBags"), F.when(k == 0, F.col("own_tag")).otherwise(F.get("tags", k - 1)).alias("rfid"))
    return judged.select("id", "requested_at", "batchNumber", F.when(reason.isNull(), "applied").otherwise("rejected").alias("status"), reason.alias("reason"),
                         F.when(reason.isNull(), F.transform("weights", part)).alias("parts"), "split.weight_left", "split.bags_left")


def split_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of all requests to split a batch by weight."""
    return build_split_batches(read_member(spark, base_dir, "requests", "split_requests"), read_table(spark, base_dir, "receiving"), read_table(spark, base_dir, "preprocessing"))


def _new_batches(splits: DataFrame) -> DataFrame:
    return splits.where("status = 'applied'").select(F.upper("batchNumber").alias("_from"), "requested_at", F.explode("parts").alias("_part"))


def next_receiving(receiving: DataFrame, splits: DataFrame) -> DataFrame:
    """The receiving table after the splits: new batches take what they don't have themselves from the
    old one, which keeps the rest of weight and bags and gives up its tag."""
    new = (distinct_batches(receiving).withColumn("_old", F.upper("batchNumber")).join(_new_batches(splits), F.col("_old") == F.col("_from"))
           .withColumns({c: F.col(f"_part.{c}") for c in ("batchNumber", "weight", "totalBags", "rfid")})
           .withColumns({"currentAssign": F.lit(1), "createdAt": F.col("requested_at")}).select(*receiving.columns))
    last = splits.where("status = 'applied'").groupBy(F.upper("batchNumber").alias("_from")).agg(
        F.max_by(F.struct("weight_left", "bags_left"), F.struct("requested_at", "id")).alias("_left"))
    old = receiving.join(last, F.upper("batchNumber") == F.col("_from"), "left")
    kept = lambda c, value: F.when(F.col("_left").isNotNull(), value).otherwise(F.col(c))
    old = old.withColumns({"weight": kept("weight", F.col("_left.weight_left")), "totalBags": kept("totalBags", F.col("_left.bags_left")),
                           "currentAssign": kept("currentAssign", F.lit(0))}).select(*receiving.columns)
    return insert_if_absent(old, new, ["batchNumber"])


def copied_checks(cherry_qc: DataFrame, splits: DataFrame) -> DataFrame:
    """Cherry checks of the new batches: those of the batch they came from. They have no ids yet."""
    return (cherry_qc.withColumn("_old", F.upper("batchNumber")).join(_new_batches(splits), F.col("_old") == F.col("_from"))
            .withColumns({"batchNumber": F.col("_part.batchNumber"), "id": F.lit(None).cast("bigint"), "merged": F.lit(False)}).select(*cherry_qc.columns))


def build_split_grades(requests: DataFrame, dry_mill_events: DataFrame, preprocessing: DataFrame) -> DataFrame:
    """Every request to store a dry-milled batch by grade, with ``status``, ``reason`` and the ``lots`` it
    makes: id, grade, lot and reference number, weight and numbered bags. Grades without bags are passed over."""
    milled = dry_mill_events.groupBy(F.upper("batchNumber").alias("milled")).agg(F.min("batchNumber").alias("batch"))
    kinds = preprocessing.select(F.upper("batchNumber").alias("processed"), strip_ws("processingType").alias("way")).groupBy("processed", F.lower("way").alias("kind")).agg(F.min("way").alias("way"))
    bagged = F.filter(F.coalesce("grades", F.array().cast(requests.schema["grades"].dataType)), lambda g: F.size(F.coalesce(g["bagWeights"], F.array().cast("array<double>"))) > 0)
    asked = (requests.select("id", "requested_at", strip_ws("batchNumber").alias("batchNumber"), strip_ws("processingType").alias("processingType"), bagged.alias("grades"))
             .join(milled, F.upper("batchNumber") == F.col("milled"), "left")
             .join(kinds, (F.upper("batchNumber") == F.col("processed")) & (F.lower("processingType") == F.col("kind")), "left"))
    no = lambda test: F.exists("grades", lambda g: ~F.coalesce(test(g), F.lit(False)))
    reason = (F.when(F.col("milled").isNull(), "not in the dry mill").when(F.col("kind").isNull(), "batch not processed this way").when(F.size("grades") == 0, "no bags")
              .when(no(lambda g: g["grade"].isin(*ALLOWED_GRADES)), "unknown grade").when(no(lambda g: strip_ws(g["lotNumber"]) != ""), "no lot number")
              .when(no(lambda g: F.forall(g["bagWeights"], lambda w: F.coalesce(w > 0, F.lit(False)))), "weight not positive"))
    lot = lambda g: F.struct(F.concat_ws("-", "batchNumber", F.replace(g["grade"], F.lit(" "), F.lit("-"))).alias("lot"), g["grade"].alias("grade"), strip_ws(g["lotNumber"]).alias("lotNumber"),
                             blank_to_null(g["referenceNumber"]).alias("referenceNumber"), F.round(F.aggregate(g["bagWeights"], F.lit(0.0), lambda t, w: t + w), 2).alias("weight"),
                             F.transform(g["bagWeights"], lambda w, k: F.struct((k + 1).alias("bagNumber"), w.alias("weight"))).alias("bags"))
    asked = asked.withColumns({"batchNumber": F.coalesce("batch", "batchNumber"), "processingType": F.coalesce("way", "processingType")})  # as the tables write them
    return asked.select("id", "requested_at", "batchNumber", "processingType", F.when(reason.isNull(), "applied").otherwise("rejected").alias("status"), reason.alias("reason"),
                        F.when(reason.isNull(), F.transform("grades", lot)).alias("lots"))


def stored_grades(split: DataFrame) -> DataFrame:
    """The lots after all applied requests: of several requests for one lot the last one counts."""
    lots = split.where("status = 'applied'").select("id", "requested_at", "batchNumber", "processingType", F.explode("lots").alias("l")).select("*", "l.*").drop("l")
    return latest_per_key(lots, ["lot", "processingType"], ["requested_at", "id"]).drop("id")


def split_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of all requests to store dry-milled batches by grade."""
    return build_split_grades(read_member(spark, base_dir, "requests", "grade_split_requests"), read_table(spark, base_dir, "dry_mill_events"), read_table(spark, base_dir, "preprocessing"))


def build_lot_bag_changes(changes: DataFrame, green_stock: DataFrame) -> DataFrame:
    """Every new set of bags with its ``status``: applied, replaced by a later one, or rejected with a
    ``reason``; and the ``weight`` and number of ``bags`` it gives its lot."""
    lots = green_stock.select(F.upper("batchNumber").alias("known"), F.col("batchNumber").alias("lot"), F.col("weight").alias("old_weight"))
    asked = changes.select("id", "changed_at", strip_ws("batchNumber").alias("asked"), "bagWeights").join(lots, F.upper("asked") == F.col("known"), "left")
    bags = F.coalesce("bagWeights", F.array().cast("array<double>"))
    reason = (F.when(F.col("lot").isNull(), "lot not found").when(F.size(bags) == 0, "no bags")
              .when(F.exists(bags, lambda w: ~F.coalesce(w > 0, F.lit(False))), "weight not positive"))
    asked = asked.withColumn("reason", reason).withColumn("at", F.struct("changed_at", "id"))
    last = asked.where("reason IS NULL").groupBy(F.col("lot").alias("last_lot")).agg(F.max("at").alias("last_at"))
    status = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("at") == F.col("last_at"), "applied").otherwise("replaced")
    total = F.round(F.aggregate(bags, F.lit(0.0), lambda t, w: t + w), 2)
    return asked.join(last, F.col("lot") == F.col("last_lot"), "left").select(
        "id", "changed_at", F.coalesce("lot", "asked").alias("batchNumber"), status.alias("status"), "reason", "old_weight",
        F.when(F.col("reason").isNull(), total).alias("weight"), F.size(bags).alias("bags"), "bagWeights")


def next_lot_bags(lot_bags: DataFrame, changes: DataFrame) -> DataFrame:
    """The bag table after the applied changes: their lots have the new bags, numbered from 1, and no others."""
    done = changes.where("status = 'applied'")
    return replace_children(lot_bags, done.select("batchNumber", F.posexplode("bagWeights").alias("n", "weight"))
                            .select("batchNumber", (F.col("n") + 1).alias("bagNumber"), "weight"), done, "batchNumber")


def rewritten_months(lot_bags: DataFrame, changes: DataFrame) -> DataFrame:
    """The part of the next bag table that has to be written, with its ``month``: all lots of the months,
    by receipt, in which a lot changed. Written with dynamic partition overwrite, other months stay untouched."""
    month = F.substring("batchNumber", 1, 7)
    touched = changes.where("status = 'applied'").select(month.alias("month")).distinct()
    return next_lot_bags(lot_bags.withColumn("month", month).join(touched, "month", "left_semi").drop("month"), changes).withColumn("month", month)


def replace_lot_bags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of all new sets of bags for stored lots."""
    return build_lot_bag_changes(read_member(spark, base_dir, "requests", "lot_bag_changes"), read_table(spark, base_dir, "green_stock")).drop("bagWeights")
