"""Transport of deliveries: what is owed for it, and where drivers picked the cherries up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import blank_to_null, coffee_type, local_date, round_half_up, strip_ws
from beanline.plans.common import distinct_batches
from beanline.plans.receiving import normalise_handoff_code
from beanline.sources import read_member, read_table

WORK = ("loading", "unloading", "harvest")  # work paid by the head
ROUTES = ("transportCostFarmToCollection", "transportCostCollectionToFacility")
HANDOFF_CODE_LENGTH = 6


def _amount(value: Column | str) -> Column:
    return F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0.0))


def _work_cost(work: str) -> Column:
    return _amount(F.col(f"{work}WorkerCount") * F.col(f"{work}WorkerCostPerPerson"))


def total_transport_cost() -> Column:
    """All that one row of transport costs adds up to; what was left empty costs nothing."""
    return sum((_work_cost(w) for w in WORK), sum((_amount(r) for r in ROUTES), _amount("cost")))


def build_transport_payables(transport_costs: DataFrame, receiving: DataFrame) -> DataFrame:
    """One payable per row of costs, split into transport and labour; ``refused`` with a ``reason`` where it
    names no delivered batch, payee or payment method, or where there is nothing to pay."""
    known = distinct_batches(receiving).select(F.upper("batchNumber").alias("known"), F.col("batchNumber").alias("batch"))
    costs = transport_costs.join(known, F.upper(strip_ws("batchNumber")) == F.col("known"), "left")
    total = total_transport_cost()
    reason = (F.when(F.col("batch").isNull(), "unknown batch").when(blank_to_null("paidTo").isNull(), "no payee")
              .when(blank_to_null("paymentMethod").isNull(), "no payment method").when(total <= 0, "nothing to pay"))
    return costs.select("id", F.coalesce("batch", "batchNumber").alias("batchNumber"), "farmerID", blank_to_null("paidTo").alias("payee"),
                        blank_to_null("paymentMethod").alias("payment_method"), local_date("createdAt").alias("day"),
                        sum((_amount(r) for r in ROUTES), _amount("cost")).alias("transport"), sum((_work_cost(w) for w in WORK[1:]), _work_cost(WORK[0])).alias("labour"),
                        total.alias("total_amount"), F.when(reason.isNull(), "payable").otherwise("refused").alias("status"), reason.alias("reason"))


def transport_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery's transport costs turned into something to pay, or refused with a reason."""
    return build_transport_payables(read_member(spark, base_dir, "trade", "transport_costs"), read_table(spark, base_dir, "receiving"))


def build_payee_balances(payables: DataFrame) -> DataFrame:
    """What each payee is owed by payment method, with the number and the days of the payables."""
    return (payables.where("status = 'payable'").groupBy("payee", "payment_method")
            .agg(F.count(F.lit(1)).alias("payables"), round_half_up(F.sum("total_amount"), 2).alias("amount"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def payee_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment board: who is owed how much for transport and labour."""
    return build_payee_balances(transport_payables(spark, base_dir))


def valid_handoff_code(raw: Column) -> Column:
    """The normalised hand-off code, or null if it is incomplete."""
    code = normalise_handoff_code(raw)
    return F.when(F.length(code) == HANDOFF_CODE_LENGTH, code)


def on_map() -> Column:
    """Whether a pick-up's coordinates are a place on earth."""
    return F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))


def build_driver_pickup_map(driver_pickups: DataFrame, receiving: DataFrame) -> DataFrame:
    """One row per pick-up with the batch delivered under its hand-off code: of several unmerged ones the one
    entered last. Pick-ups without a delivery have no batch; ``on_map`` tells usable coordinates."""
    delivered = (distinct_batches(receiving).where(~F.coalesce("merged", F.lit(False)))
                 .select(valid_handoff_code(F.col("driverPickupHandoffCode")).alias("code"), "batchNumber", "farmerName", "receivingDate", "weight", "createdAt")
                 .where("code IS NOT NULL").groupBy("code")
                 .agg(F.max_by(F.struct("batchNumber", "farmerName", "receivingDate", "weight"), F.struct("createdAt", "batchNumber")).alias("batch")))
    pickups = driver_pickups.withColumn("code", valid_handoff_code(F.col("handoff_code")))
    return pickups.join(delivered, "code", "left").select(
        "id", "code", coffee_type("species").alias("species"), "estimated_weight", "latitude", "longitude", on_map().alias("on_map"), "arrival_timestamp", "created_at",
        "batch.batchNumber", "batch.farmerName", "batch.receivingDate", F.col("batch.weight").alias("received_weight"))


def driver_pickup_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """All driver pick-ups with the batches that they became."""
    return build_driver_pickup_map(read_member(spark, base_dir, "trade", "driver_pickups"), read_table(spark, base_dir, "receiving"))


def newest_map_points(spark: SparkSession, base_dir: str, species: str | None = None, points: int = 500) -> DataFrame:
    """The newest pick-ups that can be drawn on a map, of one species or of all."""
    pickups = driver_pickup_map(spark, base_dir).where("on_map")
    if species:
        pickups = pickups.where(F.col("species") == coffee_type(F.lit(species)))
    return pickups.orderBy(F.desc("created_at"), F.desc("id")).limit(points)
