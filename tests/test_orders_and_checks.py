"""Order board, payments and fermentation check-ins on hand-worked rows, and laws on the tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from beanline.plans import fermentation, orders
from beanline.sources import SCHEMAS, read_member


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def member(spark, table, name, *rows):
    kind = spark.createDataFrame([], SCHEMAS[table]).schema[name].dataType
    return spark.createDataFrame([tuple(r.get(c) for c in kind.names) for r in rows], kind)


def test_order_board(spark):
    made = member(spark, "trade", "sales_orders", {"order_id": 1, "customer_id": 5, "status": "Arrived"}, {"order_id": 2, "status": "Pending"})
    changes = member(spark, "trade", "order_status_changes", *[{"id": i, "order_id": 1, "status": s, "changed_at": at(d)} for i, (s, d) in enumerate(
        [("Processing", 5), ("processing ", 3), ("In Transit", 7), ("Arrived", 9), ("Lost", 1)])])
    items = member(spark, "trade", "sales_order_items", *[{"id": i, "order_id": 1, "batchNumber": f"l{i}", "quantity": q, "created_at": at(d)} for i, q, d in [(3, 5.0, 1), (1, None, 2), (2, 7.0, 2)]])
    board = orders.build_orders_board(made, member(spark, "trade", "sales_customers", {"customer_id": 5, "name": "Ann"}), items, changes)
    one, two = board.orderBy("order_id").select("*", F.unix_seconds("process_at").alias("p")).collect()
    assert one.customer == "Ann" and one.p == at(3).timestamp() and one.ready_at is None and one.arrive_at and (one.n_items, one.quantity) == (3, 12.0)
    assert [i["id"] for i in json.loads(one["items"])] == [1, 2, 3] and json.loads(two["items"]) == [] and two.process_at is None


def test_payments(spark):
    made = member(spark, "trade", "sales_orders", *[{"order_id": i, "price": p, "tax_percentage": t} for i, p, t in [(1, 100.0, 11.0), (2, 100.0, None), (3, 50.0, 0.0), (4, None, None)]])
    paid = member(spark, "trade", "order_payments", *[{"id": i, "order_id": o, "amount": a} for i, (o, a) in enumerate([(1, 100.0), (1, 11.0), (2, 99.99), (2, None), (9, 5.0)])])
    rows = orders.build_payment_status(made, paid).orderBy("order_id").collect()
    assert [(r.due, r.paid, r.open, r.payment) for r in rows] == [(111.0, 111.0, 0.0, "paid"), (100.0, 99.99, 0.01, "partial"), (50.0, 0.0, 50.0, "unpaid"), (0.0, 0.0, 0.0, "unpaid")]


def test_every_order_is_on_the_boards(spark, table_dir):
    number = read_member(spark, table_dir, "trade", "sales_orders").count()
    assert orders.orders_board(spark, table_dir).count() == orders.payment_status(spark, table_dir).count() == number


@pytest.mark.parametrize("local_hour, morning, evening", [(5.99, None, None), (6, "pending", None), (11.99, "pending", None), (12, "overdue", None), (16.99, "overdue", None),
                                                          (17, "overdue", "pending"), (20.99, "overdue", "pending"), (21, "overdue", "overdue")])
def test_check_ins_at_the_edges_of_their_hours(spark, local_hour, morning, evening):
    rows = [{"id": 1, "batchNumber": "a", "status": "In Progress", "startDate": at(1)}, {"id": 2, "batchNumber": "b", "status": "In Progress", "startDate": at(9, 5)},
            {"id": 3, "status": "In Progress"}, {"id": 4, "batchNumber": "c", "status": "Finished"}]
    made = [{"id": 1, "fermentationId": 1, "checkInDate": dt.date(2026, 3, 9), "period": "morning"}] * 2
    as_of = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc) + dt.timedelta(hours=local_hour - 8)
    got = fermentation.build_checkin_status(member(spark, "facility", "fermentations", *rows), member(spark, "facility", "fermentation_checkins", *made), as_of, 2).collect()
    expected = {(i, 10, period, status) for i in (1, 2) for period, status in (("morning", morning), ("evening", evening)) if status}
    # The second batch started at 13 local time on the 9th, after the morning's hours.
    expected |= {(1, 9, "morning", "done"), (1, 9, "evening", "overdue"), (2, 9, "evening", "overdue")}
    assert {(r.fermentationId, r.checkInDate.day, r.period, r.status) for r in got} == expected and len(got) == len(expected)
