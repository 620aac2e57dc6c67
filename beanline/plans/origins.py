"""From sold and stored green beans back to the deliveries behind them: places and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import nonneg_weight
from beanline.plans.common import batch_price, distinct_batches
from beanline.plans.lineage import build_lineage_closure, lineage_edges, parent_origins
from beanline.plans.transport import on_map, total_transport_cost, valid_handoff_code
from beanline.sources import read_member, read_table


def build_order_origins(orders: DataFrame, items: DataFrame, green_stock: DataFrame, origins: DataFrame, receiving: DataFrame, driver_pickups: DataFrame) -> DataFrame:
    """One row per order and delivered batch behind any of its lots, with the farmer and the place where the
    driver last took cherries over under the batch's hand-off code. Orders that lead to no delivery keep
    one row without an origin, so that gaps show."""
    places = (driver_pickups.where(on_map()).groupBy(valid_handoff_code(F.col("handoff_code")).alias("code"))
              .agg(F.max_by(F.struct("latitude", "longitude"), F.struct("arrival_timestamp", "id")).alias("place")))
    batches = distinct_batches(receiving).select(F.col("batchNumber").alias("origin"), "farmerID", "farmerName", "receivingDate",
                                                 valid_handoff_code(F.col("driverPickupHandoffCode")).alias("code"))
    lots = (items.select("order_id", "batchNumber").distinct().join(green_stock.select("batchNumber", "parentBatchNumber"), "batchNumber")
            .groupBy("order_id", "parentBatchNumber").agg(F.count(F.lit(1)).alias("lots")))
    traced = (lots.join(origins, "parentBatchNumber").groupBy("order_id", "origin").agg(F.sum("lots").alias("lots"))
              .join(batches, "origin").join(places, "code", "left"))
    return orders.select("order_id").join(traced, "order_id", "left").select(
        "order_id", "origin", F.coalesce("lots", F.lit(0)).cast("bigint").alias("lots"), "farmerID", "farmerName", "receivingDate", "place.latitude", "place.longitude")


def order_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales order with the deliveries, farmers and pick-up places behind it, through all merges."""
    edges = lineage_edges(spark, base_dir)
    green_stock = read_table(spark, base_dir, "green_stock")
    trade = lambda name: read_member(spark, base_dir, "trade", name)
    return build_order_origins(trade("sales_orders"), trade("sales_order_items"), green_stock, parent_origins(green_stock, edges, build_lineage_closure(edges)),
                               read_table(spark, base_dir, "receiving"), trade("driver_pickups"))


def build_lot_costs(green_stock: DataFrame, origins: DataFrame, receiving: DataFrame, cherry_qc: DataFrame, transport_costs: DataFrame) -> DataFrame:
    """Cherry and transport cost of each stored lot. A delivery's cost is divided among all lots that it went
    into by their weight. Lots of one parent batch share their origins, so costs per kilogram are worked
    out once per parent and no lot meets its origins one by one."""
    transport = transport_costs.groupBy(F.col("batchNumber").alias("origin")).agg(F.sum(total_transport_cost()).alias("transport"))
    prices = batch_price(cherry_qc).withColumnRenamed("batchNumber", "origin")
    batches = (distinct_batches(receiving).select(F.col("batchNumber").alias("origin"), nonneg_weight("weight").alias("w"))
               .join(prices, "origin", "left").join(transport, "origin", "left")
               .select("origin", (F.col("w") * F.coalesce("price", F.lit(0.0))).alias("cherry"), F.coalesce("transport", F.lit(0.0)).alias("transport"), F.col("price").isNull().alias("unpriced")))
    parents = green_stock.where("parentBatchNumber IS NOT NULL").groupBy("parentBatchNumber").agg(F.sum(nonneg_weight("weight")).alias("stored"))
    shared = origins.join(batches, "origin").join(parents, "parentBatchNumber")
    per_origin = shared.groupBy("origin").agg(F.sum("stored").alias("all_stored"))
    per_kg = lambda cost: F.sum(F.when(F.col("all_stored") > 0, F.col(cost) / F.col("all_stored")).otherwise(0.0))
    rates = shared.join(per_origin, "origin").groupBy("parentBatchNumber").agg(
        per_kg("cherry").alias("cherry"), per_kg("transport").alias("transport"), F.count_if("unpriced").alias("unpriced"))
    weight = nonneg_weight("weight")
    cost = lambda name: weight * F.coalesce(name, F.lit(0.0))
    return green_stock.select("batchNumber", "parentBatchNumber", "weight").join(rates, "parentBatchNumber", "left").select(
        "batchNumber", cost("cherry").alias("cherry_cost"), cost("transport").alias("transport_cost"),
        F.when(F.col("weight") > 0, (cost("cherry") + cost("transport")) / F.col("weight")).alias("cost_per_kg"), F.coalesce("unpriced", F.lit(0)).cast("bigint").alias("unpriced"))


def lot_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each stored lot cost in cherries and transport, carried through all merges."""
    edges = lineage_edges(spark, base_dir)
    green_stock = read_table(spark, base_dir, "green_stock")
    return build_lot_costs(green_stock, parent_origins(green_stock, edges, build_lineage_closure(edges)), read_table(spark, base_dir, "receiving"),
                           read_table(spark, base_dir, "cherry_qc"), read_member(spark, base_dir, "trade", "transport_costs"))
