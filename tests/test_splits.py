"""Splits and bag changes: nothing is lost, ids are unique, and every request has an outcome."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from beanline.plans import splits
from beanline.sources import SCHEMAS, read_member, read_table

T = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _table(spark, name, *rows):
    columns = [f.name for f in spark.createDataFrame([], SCHEMAS[name]).schema]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


def _batch(number, **values):
    return {"batchNumber": number, "weight": 100.0, "totalBags": 7, "rfid": f"t-{number}", "merged": False, "commodityType": "Cherry", "receivingDate": T, "currentAssign": 1} | values


def test_parts_share_weight_and_bags(spark):
    received = _table(spark, "receiving", _batch("a"), _batch("a"), _batch("b"), _batch("b-SB-004", weight=50.0), _batch("m", merged=True), _batch("g", commodityType="Green Bean"))
    done = _table(spark, "preprocessing", {"id": 1, "batchNumber": "a", "weightProcessed": 20.0})
    hour = lambda h: T + dt.timedelta(hours=h)
    asked = [(1, hour(2), " A", [30.0, 10.0], ["x"]), (2, hour(1), "a", [20.0, 20.0], ["y"]), (3, hour(3), "a", [1.0, 1.0], ["z"]), (4, hour(1), "b", [10.0, 10.0, 10.0], ["u", "v"]),
             (5, hour(2), "b-SB-004", [25.0, 25.0], ["w"]), (6, hour(1), "m", [1.0, 1.0], ["q"]), (7, hour(1), "g", [1.0, 1.0], ["q"]), (8, hour(1), "b", [1.0], []), (9, hour(1), "b", [1.0, 0.0], ["q"]),
             (10, hour(1), "b", [1.0, 1.0], [" "]), (11, hour(1), "b", [1.0, 1.0], ["T-B "]), (12, hour(1), "zz", None, None), (13, hour(9), "b", [70.0, 0.5], ["q"])]
    got = splits.build_split_batches(spark.createDataFrame(asked, "id BIGINT, requested_at TIMESTAMP, batchNumber STRING, weights ARRAY<DOUBLE>, rfids ARRAY<STRING>"), received, done)
    rows = {r.id: r for r in got.collect()}
    parts = lambda i: [tuple(p) for p in rows[i].parts]
    assert parts(2) == [("a-SB-001", 20.0, 1, "T-A"), ("a-SB-002", 20.0, 2, "Y")] and (rows[2].weight_left, rows[2].bags_left) == (40.0, 4)
    assert parts(1) == [("a-SB-003", 30.0, 3, "T-A"), ("a-SB-004", 10.0, 1, "X")] and (rows[1].weight_left, rows[1].bags_left) == (0.0, 0)
    assert [p[0] for p in parts(4)] == ["b-SB-005", "b-SB-006", "b-SB-007"] and [p[0] for p in parts(5)] == ["b-SB-008", "b-SB-009"]
    assert {i: r.reason for i, r in rows.items() if r.reason} == {
        3: "more than is left", 6: "batch not found", 7: "batch not found", 8: "fewer than two parts", 9: "weight not positive", 10: "tag missing", 11: "tag repeated", 12: "batch not found", 13: "more than is left"}
    after = splits.next_receiving(received, got)
    assert after.columns == received.columns and after.where("batchNumber LIKE 'a-SB%'").agg(F.sum("weight"), F.sum("totalBags")).first() == (80.0, 7)
    checks = _table(spark, "cherry_qc", {"id": 1, "batchNumber": "b", "ripeness": "ripe"}, {"id": 2, "batchNumber": "m"})
    assert {r.batchNumber for r in splits.copied_checks(checks, got).collect()} == {"b-SB-005", "b-SB-006", "b-SB-007"}


def test_splits_of_the_tables(spark, table_dir):
    received, done = read_table(spark, table_dir, "receiving"), read_table(spark, table_dir, "preprocessing")
    got = splits.split_batches(spark, table_dir)
    rows = got.collect()
    assert len(rows) == read_member(spark, table_dir, "requests", "split_requests").count() and Counter(r.status for r in rows)["applied"]
    new = [p.batchNumber.upper() for r in rows for p in r.parts or []]
    assert len(set(new)) == len(new) and not set(new) & {r[0].upper() for r in received.select("batchNumber").collect()}
    used = {r[0]: r[1] for r in done.groupBy("batchNumber").agg(F.sum("weightProcessed")).collect()}
    batches = {r.batchNumber.upper(): r for r in received.collect()}
    by_batch = defaultdict(list)
    for r in sorted((r for r in rows if r.parts), key=lambda r: (r.requested_at, r.id)):
        by_batch[r.batchNumber.upper()].append(r)
    for name, made in by_batch.items():
        batch, parts = batches[name], [p for r in made for p in r.parts]
        assert sum(p.weight for p in parts) + made[-1].weight_left == pytest.approx(batch.weight - (used.get(batch.batchNumber) or 0))
        assert sum(p.totalBags for p in parts) + made[-1].bags_left == (batch.totalBags or 0)


def test_grades(spark):
    grade = lambda g="Grade 1", lot="L", bags=(2.0, 3.5): (g, lot, " ", None if bags is None else list(bags))
    asked = [(1, T, "a", "washed ", [grade(), grade("Asalan", bags=[])]), (2, T + dt.timedelta(1), " A", "Washed", [grade(bags=[9.0])]), (3, T, "a", "Natural", [grade()]), (4, T, "x", "Washed", [grade()]),
             (5, T, "a", "Washed", [grade(bags=None)]), (6, T, "a", "Washed", [grade(), grade("Grade 5")]), (7, T, "a", "Washed", [grade(lot=" ")]), (8, T, "a", "Washed", [grade(bags=[1.0, -1.0])]), (9, T, "a", "Washed", None)]
    schema = "id BIGINT, requested_at TIMESTAMP, batchNumber STRING, processingType STRING, grades ARRAY<STRUCT<grade: STRING, lotNumber: STRING, referenceNumber: STRING, bagWeights: ARRAY<DOUBLE>>>"
    events, done = _table(spark, "dry_mill_events", {"event_id": 1, "batchNumber": "a"}), _table(spark, "preprocessing", {"id": 1, "batchNumber": "a", "processingType": " Washed"})
    got = splits.build_split_grades(spark.createDataFrame(asked, schema), events, done)
    assert {r.id: r.reason for r in got.collect()} == {1: None, 2: None, 3: "batch not processed this way", 4: "not in the dry mill", 5: "no bags", 6: "unknown grade", 7: "no lot number", 8: "weight not positive", 9: "no bags"}
    first = got.where("id = 1").first().lots
    assert [(l.lot, l.weight, [tuple(b) for b in l.bags]) for l in first] == [("a-Grade-1", 5.5, [(1, 2.0), (2, 3.5)])]
    assert [(r.lot, r.weight) for r in splits.stored_grades(got).collect()] == [("a-Grade-1", 9.0)]


def test_every_grade_request_of_the_tables_has_an_outcome(spark, table_dir):
    got = splits.split_grades(spark, table_dir)
    requests = read_member(spark, table_dir, "requests", "grade_split_requests")
    assert got.count() == requests.count() and got.where("(status = 'applied') != (reason IS NULL) OR (status = 'applied') != (lots IS NOT NULL)").count() == 0
    asked = requests.join(got.where("status = 'applied'").select("id"), "id").select(F.explode("grades").alias("g")).select(F.explode("g.bagWeights").alias("w")).agg(F.sum("w")).first()[0]
    assert got.select(F.explode("lots").alias("l")).agg(F.sum("l.weight")).first()[0] == pytest.approx(asked, abs=1)


def test_lots_have_the_bags_of_their_last_change(spark, table_dir):
    bags, stock = read_member(spark, table_dir, "facility", "lot_bags"), read_table(spark, table_dir, "green_stock")
    changes = splits.build_lot_bag_changes(read_member(spark, table_dir, "requests", "lot_bag_changes"), stock)
    expected = defaultdict(list)
    for r in bags.collect():
        expected[r.batchNumber].append((r.bagNumber, r.weight))
    last = {}
    for r in sorted(read_member(spark, table_dir, "requests", "lot_bag_changes").collect(), key=lambda r: (r.changed_at, r.id)):
        if r.bagWeights and all(w and w > 0 for w in r.bagWeights):
            last[r.batchNumber.strip().upper()] = r.bagWeights
    names = {r.batchNumber.upper(): r.batchNumber for r in stock.select("batchNumber").collect()}
    expected |= {names[lot]: list(enumerate(weights, 1)) for lot, weights in last.items() if lot in names}
    after = splits.next_lot_bags(bags, changes)
    got = defaultdict(list)
    for r in after.collect():
        got[r.batchNumber].append((r.bagNumber, r.weight))
    order = lambda lots: {lot: sorted(b, key=str) for lot, b in lots.items()}
    assert order(got) == order(expected)
    assert {r.batchNumber: r.weight for r in changes.where("status = 'applied'").collect()} == {names[lot]: pytest.approx(sum(w), abs=0.01) for lot, w in last.items() if lot in names}

    path = f"{tempfile.mkdtemp(prefix='bags-')}/bags"
    bags.withColumn("month", F.substring("batchNumber", 1, 7)).write.partitionBy("month").parquet(path)
    splits.rewritten_months(bags, changes).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    columns = ["batchNumber", "bagNumber", "weight"]
    assert spark.read.parquet(path).select(*columns).exceptAll(after.select(*columns)).count() == 0 and spark.read.parquet(path).count() == after.count()
