"""Tag requests against a plain replay in the order of time, on made-up rows and on the tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from beanline.plans import tags
from beanline.sources import SCHEMAS, read_member, read_table

T = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
REQUEST = "id BIGINT, requested_at TIMESTAMP, action STRING, batchNumber STRING, rfid STRING"


def _replay(requests, known, carried):
    on, holder, out = dict(carried), {t: b for b, t in carried.items()}, {}
    for id_, _, action, batch, name in sorted(requests, key=lambda r: (r[1], r[0])):
        action, batch, name = (action or "").strip().lower(), (batch or "").strip().upper(), (name or "").strip().upper()
        if action not in ("assign", "release") or batch not in known:
            continue
        if action == "release" and batch in on:
            del holder[on.pop(batch)]
            out[id_] = True
        elif action == "assign" and name and name not in holder:
            if batch in on:
                del holder[on[batch]]
            on[batch], holder[name] = name, batch
            out[id_] = True
    return set(out), on


def _compare(spark, received, requests):
    rows = requests.collect()
    known = {r.batchNumber.upper() for r in received.collect() if not r.merged}
    carried = {r.batchNumber.upper(): r.tag for r in tags.current_tags(received).collect()}
    applied, on = _replay([tuple(r) for r in rows], known, carried)
    changes = tags.build_tag_changes(received, requests)
    got = changes.collect()
    assert sorted(r.id for r in got) == sorted(r.id for r in rows)
    assert {r.id for r in got if r.status == "applied"} == applied and all((r.reason is None) == (r.status == "applied") for r in got)
    after = tags.next_tags(received, changes).where("currentAssign = 1")
    assert {r.batchNumber.upper(): r.tag for r in after.select("batchNumber", F.upper(F.trim("rfid")).alias("tag")).distinct().collect()} == on
    assert len(set(on.values())) == len(on)
    return Counter(r.reason for r in got)


def test_requests_equal_a_replay(spark):
    random.seed(6)
    columns = [f.name for f in spark.createDataFrame([], SCHEMAS["receiving"]).schema]
    batch = lambda i: {"batchNumber": f"b{i}", "receivingDate": T, "createdAt": T, "rfid": f" t{i // 2}", "currentAssign": int(i < 20), "merged": i == 3}
    received = spark.createDataFrame([tuple(batch(i).get(c) for c in columns) for i in [*range(40), 7]], SCHEMAS["receiving"])
    requests = [(i, T + dt.timedelta(minutes=random.randint(0, 5000)), random.choice(["assign", " Assign", "assign", "release", "swap", None]),
                 random.choice([f"B{random.randint(0, 40)} ", "b1"]), random.choice([f"t{random.randint(0, 12)}", "T1 ", " ", None])) for i in range(700)]
    assert len(_compare(spark, received, spark.createDataFrame(requests, REQUEST))) == 7  # every reason occurs


def test_tables_equal_a_replay(spark, table_dir):
    _compare(spark, read_table(spark, table_dir, "receiving"), read_member(spark, table_dir, "requests", "tag_requests"))
