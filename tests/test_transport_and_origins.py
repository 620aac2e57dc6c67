"""Transport payables, pick-ups, order origins and lot costs on hand-worked rows, and laws on the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beanline.plans import origins, transport
from beanline.plans.common import batch_price, distinct_batches
from beanline.plans.lineage import build_lineage_closure, lineage_edges, parent_origins
from beanline.sources import read_member, read_table

from facility_testing import member, rows


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)


def test_payables_and_balances(spark):
    costs = member(spark, "trade", "transport_costs",
                   {"id": 1, "batchNumber": " a", "paidTo": "Ann ", "paymentMethod": "Cash", "cost": 10.0, "loadingWorkerCount": 2, "loadingWorkerCostPerPerson": 3.0,
                    "harvestWorkerCount": 4, "transportCostFarmToCollection": 5.0, "createdAt": at(1)},
                   {"id": 2, "batchNumber": "A", "paidTo": "Ann", "paymentMethod": "Cash", "unloadingWorkerCount": 1, "unloadingWorkerCostPerPerson": 4.0, "createdAt": at(3)},
                   {"id": 3, "batchNumber": "Z", "paidTo": "Ann", "paymentMethod": "Cash", "cost": 1.0}, {"id": 4, "batchNumber": "A", "paidTo": " ", "paymentMethod": "Cash", "cost": 1.0},
                   {"id": 5, "batchNumber": "A", "paidTo": "Ann", "cost": 1.0}, {"id": 6, "batchNumber": "A", "paidTo": "Ann", "paymentMethod": "Cash"})
    payables = transport.build_transport_payables(costs, rows(spark, "receiving", {"batchNumber": "A"}, {"batchNumber": "A"}))
    got = {r.id: (r.transport, r.labour, r.total_amount, r.reason) for r in payables.collect()}
    assert got == {1: (15.0, 6.0, 21.0, None), 2: (0.0, 4.0, 4.0, None), 3: (1.0, 0.0, 1.0, "unknown batch"), 4: (1.0, 0.0, 1.0, "no payee"),
                   5: (1.0, 0.0, 1.0, "no payment method"), 6: (0.0, 0.0, 0.0, "nothing to pay")}
    assert [tuple(r) for r in transport.build_payee_balances(payables).collect()] == [("Ann", "Cash", 2, 25.0, dt.date(2026, 3, 1), dt.date(2026, 3, 3))]


def test_pickups_meet_the_delivery_entered_last(spark):
    pickups = member(spark, "trade", "driver_pickups", {"id": 1, "handoff_code": "ab-12cd", "latitude": -8.0, "longitude": 116.0}, {"id": 2, "handoff_code": "AB1", "latitude": 91.0, "longitude": 1.0},
                     {"id": 3, "latitude": float("nan"), "longitude": 1.0}, {"id": 4, "handoff_code": "AB12CD", "longitude": 1.0})
    received = rows(spark, "receiving", *[{"batchNumber": b, "driverPickupHandoffCode": c, "merged": m, "createdAt": at(d)} for b, c, m, d in
                                          [("old", "AB12CD", None, 1), ("new", "ab12cd", False, 2), ("gone", "AB12CD", True, 3), ("short", "AB1", False, 1)]])
    got = {r.id: (r.batchNumber, r.on_map) for r in transport.build_driver_pickup_map(pickups, received).collect()}
    assert got == {1: ("new", True), 2: (None, False), 3: (None, False), 4: ("new", False)}


def test_costs_over_all_lots_are_those_of_their_deliveries(spark, table_dir):
    stock, received = read_table(spark, table_dir, "green_stock"), read_table(spark, table_dir, "receiving")
    edges = lineage_edges(spark, table_dir)
    found = parent_origins(stock, edges, build_lineage_closure(edges))
    weighty = found.join(stock.where("weight > 0"), "parentBatchNumber").select(F.col("origin").alias("batchNumber")).distinct()
    spent = (distinct_batches(received).where("weight > 0").join(weighty, "batchNumber").join(batch_price(read_table(spark, table_dir, "cherry_qc")).withColumnRenamed("price", "paid"), "batchNumber")
             .agg(F.sum(F.col("weight") * F.col("paid"))).first()[0])
    carried = origins.build_lot_costs(stock, found, received, read_table(spark, table_dir, "cherry_qc"), read_member(spark, table_dir, "trade", "transport_costs")).agg(F.sum("cherry_cost")).first()[0]
    assert carried == pytest.approx(spent) and carried > 0


def test_order_origins_through_a_merge(spark):
    stock = rows(spark, "green_stock", *[{"batchNumber": lot, "parentBatchNumber": parent, "weight": 1.0} for lot, parent in [("l1", "M"), ("l2", "M"), ("l3", "A"), ("l4", None)]])
    found = spark.createDataFrame([("M", "A"), ("M", "B"), ("A", "A"), ("M", "never received")], "parentBatchNumber STRING, origin STRING")
    items = member(spark, "trade", "sales_order_items", *[{"id": i, "order_id": o, "batchNumber": b} for i, (o, b) in enumerate([(1, "l1"), (1, "l1"), (1, "l2"), (1, "l3"), (2, "l4"), (2, None), (3, "x")])])
    received = rows(spark, "receiving", *[{"batchNumber": b, "farmerID": f, "driverPickupHandoffCode": "abc123"} for b, f in [("A", 1), ("A", 1), ("B", 2)]])
    pickups = member(spark, "trade", "driver_pickups", *[{"id": i, "handoff_code": "ABC123", "latitude": lat, "longitude": 1.0, "arrival_timestamp": at(d)} for i, lat, d in [(1, 1.0, 5), (2, 2.0, 5), (3, 3.0, 4), (4, None, 9)]])
    orders = member(spark, "trade", "sales_orders", *[{"order_id": o} for o in (1, 2, 3, 4)])
    got = origins.build_order_origins(orders, items, stock, found, received, pickups).collect()
    assert {(r.order_id, r.origin, r.lots, r.farmerID, r.latitude) for r in got} == {(1, "A", 3, 1, 2.0), (1, "B", 2, 2, 2.0), *[(o, None, 0, None, None) for o in (2, 3, 4)]} and len(got) == 5
