"""Sales orders: the order board, payments, and what is in store and promised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import local_date, round_half_up, strip_ws
from beanline.plans.common import distinct_batches
from beanline.sources import read_member, read_table

# Statuses of an order, and the column with the time it first had each.
FIRST_TIMES = {"processing": "process_at", "ready for shipment": "ready_at", "in transit": "ship_at", "arrived": "arrive_at", "rejected": "reject_at"}
PROMISED = ("pending", "processing", "ready for shipment")  # statuses of orders whose goods are still here


def build_orders_board(orders: DataFrame, customers: DataFrame, items: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per order: customer, when it first had each status, number and weight of its items, and the
    items as JSON, newest first. A status that comes again keeps its first time."""
    status = F.lower(strip_ws("status"))
    times = changes.groupBy("order_id").agg(*[F.min(F.when(status == name, F.col("changed_at"))).alias(column) for name, column in FIRST_TIMES.items()])
    newest_first = (-F.unix_micros("created_at")).alias("order")
    item = F.struct("id", "batchNumber", "quantity", "price", "bag_weight_kg", "created_at")
    listed = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"), F.sum("quantity").alias("quantity"),
                                           F.array_sort(F.collect_list(F.struct(newest_first, F.col("id").alias("nr"), item.alias("item")))).alias("listed"))
    named = customers.select("customer_id", F.col("name").alias("customer"), "country")
    return (orders.join(named, "customer_id", "left").join(times, "order_id", "left").join(listed, "order_id", "left")
            .select("order_id", "customer", "country", "status", "price", "tax_percentage", "created_at", *FIRST_TIMES.values(),
                    F.coalesce("n_items", F.lit(0)).alias("n_items"), F.coalesce("quantity", F.lit(0.0)).alias("quantity"),
                    F.coalesce(F.to_json("listed.item"), F.lit("[]")).alias("items")))


def orders_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sales orders with their customers, items and status times."""
    return build_orders_board(*(read_member(spark, base_dir, "trade", t) for t in ("sales_orders", "sales_customers", "sales_order_items", "order_status_changes")))


def build_payment_status(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order the amount ``due`` with tax, what was ``paid``, what is ``open``, and ``payment``: unpaid,
    partial or paid. An order without a price is due nothing and counts as paid once something came in."""
    paid = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"), F.max("payment_date").alias("last_payment"))
    due = round_half_up(F.coalesce("price", F.lit(0.0)) * (1 + F.coalesce("tax_percentage", F.lit(0.0)) / 100), 2)
    rows = orders.join(paid, "order_id", "left").select("order_id", "customer_id", due.alias("due"), round_half_up(F.coalesce("paid", F.lit(0.0)), 2).alias("paid"), "last_payment")
    payment = F.when(F.col("paid") <= 0, "unpaid").when(F.col("paid") < F.col("due"), "partial").otherwise("paid")
    return rows.withColumn("open", round_half_up(F.greatest(F.col("due") - F.col("paid"), F.lit(0.0)), 2)).withColumn("payment", payment)


def payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments of all sales orders against the amount due."""
    return build_payment_status(read_member(spark, base_dir, "trade", "sales_orders"), read_member(spark, base_dir, "trade", "order_payments"))


def build_green_bean_inventory(green_stock: DataFrame, receiving: DataFrame, inventory: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    types = distinct_batches(receiving).select(F.col("batchNumber").alias("parentBatchNumber"), "type")
    stock = inventory.where("commodity = 'greenbeans'").select("batchNumber", "status", "location", "order_id", "exited_at")
    waiting = orders.where(F.lower(strip_ws("status")).isin(*PROMISED)).select("order_id")
    promised = (items.where("batchNumber IS NOT NULL").join(waiting, "order_id", "left_semi")
                .groupBy("batchNumber").agg(F.sum(F.coalesce("quantity", F.lit(0.0))).alias("promised")))
    lots = green_stock.select("batchNumber", "parentBatchNumber", "quality", "weight", local_date("storedDate").alias("stored_day"))
    rows = lots.join(types, "parentBatchNumber", "left").join(stock, "batchNumber", "left").join(promised, "batchNumber", "left").fillna(0.0, ["promised"])
    free = F.when(F.col("exited_at").isNotNull(), 0.0).otherwise(round_half_up(F.coalesce("weight", F.lit(0.0)) - F.col("promised"), 2))
    return rows.select("batchNumber", "type", "quality", "weight", "stored_day", "status", "location", "order_id", "promised", free.alias("free"))


def green_bean_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored green-bean lot with its state in store and what sales orders still claim of it. A
    negative ``free`` weight shows a lot that is sold more than once."""
    member = lambda table, name: read_member(spark, base_dir, table, name)
    return build_green_bean_inventory(read_table(spark, base_dir, "green_stock"), read_table(spark, base_dir, "receiving"), member("facility", "inventory_status"),
                                      member("trade", "sales_order_items"), member("trade", "sales_orders"))
