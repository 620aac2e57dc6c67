"""Stock requests: reserve a batch for an order, let it leave with that order, or move it.

A batch in store is reserved once and leaves once; nothing undoes either. So the first valid reservation
of a batch counts, and then the first exit for the same order. Both are found as minima per batch, which
Spark takes in part before the shuffle: no task replays the requests of a busy batch. Only moves look at
the request before them, in pieces of a batch's requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import blank_to_null, strip_ws
from beanline.operators.scan import previous_value
from beanline.sources import read_member

RESERVE, EXIT, MOVE = "reserve", "exit", "move"
IN_TRANSIT = "in transit"  # status of an order whose goods may leave


def build_inventory_moves(requests: DataFrame, inventory: DataFrame, orders: DataFrame) -> DataFrame:
    """Every request with ``status`` (applied or rejected), the ``reason`` of a rejection, and, for moves,
    the place the batch came from.

    Requests count in the order of time, then id. ``inventory`` has one row per batch."""
    text = lambda c: F.lower(strip_ws(c))
    known = orders.select(F.col("order_id").alias("known_order"), (text("status") == IN_TRANSIT).alias("in_transit"))
    stock = inventory.select(F.upper(strip_ws("batchNumber")).alias("batch"), text("status").alias("stock_status"), F.col("order_id").alias("stock_order"),
                             "location", F.col("exited_at").isNotNull().alias("gone"))
    asked = (requests.select("id", "requested_at", text("action").alias("action"), strip_ws("batchNumber").alias("batchNumber"), "order_id",
                             blank_to_null("new_location").alias("new_location"))
             .withColumn("batch", F.upper("batchNumber")).withColumn("at", F.struct("requested_at", "id"))
             .join(stock, "batch", "left").join(known, F.col("order_id") == F.col("known_order"), "left"))
    is_open = F.col("gone") == F.lit(False)

    can_reserve = (F.col("action") == RESERVE) & is_open & (F.col("stock_status") == "stored") & F.col("known_order").isNotNull()
    reserved = asked.where(can_reserve).groupBy("batch").agg(F.min(F.struct("at", "order_id")).alias("reserved"))
    asked = (asked.join(reserved, "batch", "left")
             .withColumn("reserved_at", F.col("reserved.at"))
             .withColumn("holder", F.when(F.col("stock_status") == "reserved", F.col("stock_order")).otherwise(F.col("reserved.order_id"))))
    held = (F.col("stock_status") == "reserved") | F.coalesce(F.col("reserved_at") < F.col("at"), F.lit(False))
    can_leave = (F.col("action") == EXIT) & is_open & held & F.coalesce(F.col("order_id") == F.col("holder"), F.lit(False)) & F.coalesce("in_transit", F.lit(False))
    left = asked.where(can_leave).groupBy("batch").agg(F.min("at").alias("left_at"))
    asked = asked.join(left, "batch", "left")
    away = F.coalesce(F.col("left_at") < F.col("at"), F.lit(False))

    # After any move request the batch is where it names, whether it went there or was there before.
    moves = (asked.where((F.col("action") == MOVE) & F.col("new_location").isNotNull()).select("batch", "requested_at", "id", "new_location")
             .withColumn("day", F.to_date("requested_at")))
    before = previous_value(moves, ["batch"], "day", ["requested_at", "id"], "new_location", "moved_to").select("id", "moved_to")
    asked = asked.join(before, "id", "left").withColumn("from_location", F.coalesce("moved_to", "location"))

    reason = (F.when(~F.coalesce(F.col("action").isin(RESERVE, EXIT, MOVE), F.lit(False)), "unknown action")
              .when(F.col("gone").isNull(), "not in stock")
              .when(F.col("gone") | away, "already left")
              .when(F.col("action") == MOVE, F.when(F.col("new_location").isNull(), "no new place")
                    .when(F.col("new_location") == F.col("from_location"), "already there"))
              .when(F.col("known_order").isNull(), "unknown order")
              .when((F.col("action") == RESERVE) & (~F.col("stock_status").eqNullSafe("stored") | (F.col("reserved_at") < F.col("at"))), "already reserved")
              .when((F.col("action") == EXIT) & ~(held & F.col("order_id").eqNullSafe(F.col("holder"))), "not reserved for this order")
              .when((F.col("action") == EXIT) & ~F.col("in_transit"), "order not in transit"))
    return asked.select("id", "requested_at", "action", "batchNumber", "order_id", F.when(F.col("action") == MOVE, F.col("from_location")).alias("from_location"),
                        "new_location", F.when(reason.isNull(), "applied").otherwise("rejected").alias("status"), reason.alias("reason"))


def next_inventory(inventory: DataFrame, moves: DataFrame) -> DataFrame:
    """The stock after all applied requests, with the columns of ``inventory``."""
    done = moves.where("status = 'applied'").withColumn("at", F.struct("requested_at", "id"))
    when = lambda action, value: F.when(F.col("action") == action, F.col(value))
    per_batch = done.groupBy(F.upper("batchNumber").alias("_batch")).agg(
        F.max(when(RESERVE, "order_id")).alias("_order"), F.max(when(EXIT, "requested_at")).alias("_exit"),
        F.max_by("new_location", F.when(F.col("action") == MOVE, F.col("at"))).alias("_place"))
    status = F.when(F.col("_exit").isNotNull(), "Picked").when(F.col("_order").isNotNull(), "Reserved").otherwise(F.col("status"))
    return inventory.join(per_batch, F.upper(strip_ws("batchNumber")) == F.col("_batch"), "left").select(
        "batchNumber", "commodity", status.alias("status"), F.coalesce("_order", "order_id").alias("order_id"),
        F.coalesce("_place", "location").alias("location"), F.coalesce("_exit", "exited_at").alias("exited_at"))


def inventory_moves_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of all stock requests: what was applied, and why the rest was not."""
    return build_inventory_moves(read_member(spark, base_dir, "requests", "inventory_requests"), read_member(spark, base_dir, "facility", "inventory_status"),
                                 read_member(spark, base_dir, "trade", "sales_orders"))
