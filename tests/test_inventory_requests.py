"""Stock requests against a plain replay in the order of time, on made-up rows and on the tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from beanline.plans import inventory
from beanline.sources import read_member

T = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
REQUEST = "id BIGINT, requested_at TIMESTAMP, action STRING, batchNumber STRING, order_id BIGINT, new_location STRING"
STOCK = "batchNumber STRING, commodity STRING, status STRING, order_id BIGINT, location STRING, exited_at TIMESTAMP"


def _replay(requests, stock, orders):
    state = {s[0].strip().upper(): [s[2], s[3], s[4], s[5]] for s in stock}
    applied = set()
    for id_, at, action, batch, order, place in sorted(requests, key=lambda r: (r[1], r[0])):
        now = state.get(batch.strip().upper())
        if not now or now[3]:
            continue
        action = (action or "").strip().lower()
        place = (place or "").strip() or None
        if action == "reserve" and order in orders and now[0] == "Stored":
            now[:2] = "Reserved", order
        elif action == "exit" and now[0] == "Reserved" and order is not None and now[1] == order and orders.get(order) == "In Transit":
            now[0], now[3] = "Picked", at
        elif action == "move" and place and place != now[2]:
            now[2] = place
        else:
            continue
        applied.add(id_)
    return applied, {b: tuple(s) for b, s in state.items()}


def _compare(spark, requests, stock, orders):
    frames = (spark.createDataFrame(requests, REQUEST), spark.createDataFrame(stock, STOCK),
              spark.createDataFrame(list(orders.items()), "order_id BIGINT, status STRING"))
    log = inventory.build_inventory_moves(*frames)
    rows = log.collect()
    applied, state = _replay(requests, stock, orders)
    assert sorted(r.id for r in rows) == sorted(r[0] for r in requests)
    assert {r.id for r in rows if r.status == "applied"} == applied
    assert all((r.reason is None) == (r.status == "applied") for r in rows)
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    got = {r.batchNumber.strip().upper(): (r.status, r.order_id, r.location, utc(r.exited_at)) for r in inventory.next_inventory(frames[1], log).collect()}
    assert got == {b: (*s[:3], utc(s[3])) for b, s in state.items()}
    return Counter(r.reason for r in rows)


def test_requests_equal_a_replay(spark):
    random.seed(4)
    stock = [(f"b{i}", "cherry", random.choice(["Stored"] * 3 + ["Reserved"]), None, random.choice(["x", "y", None]), None) for i in range(40)]
    stock = [(b, c, s, 1 if s == "Reserved" else None, p, None) for b, c, s, _, p, _ in stock] + [("gone", "cherry", "Picked", 1, "x", T)]
    orders = {1: "In Transit", 2: "In Transit", 3: "Pending"}
    requests = [(i, T + dt.timedelta(hours=random.randint(0, 200)), random.choice(["reserve", "exit", "exit ", "MOVE", "burn", None]),
                 random.choice(["b0", " B1 ", "none", "gone", *(f"b{k}" for k in range(40))]), random.choice([1, 2, 3, 9, None]), random.choice(["x", "y", "z", " ", None]))
                for i in range(900)]
    assert len(_compare(spark, requests, stock, orders)) == 10  # every reason occurs


def test_tables_equal_a_replay(spark, table_dir):
    rows = lambda table, member: [tuple(r) for r in read_member(spark, table_dir, table, member).collect()]
    orders = {r[0]: r[2] for r in rows("trade", "sales_orders")}
    _compare(spark, rows("requests", "inventory_requests"), rows("facility", "inventory_status"), orders)
