"""Finish requests, merged rejects, lot goals and fermentation tanks on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beanline.functions import parse_local_datetime
from beanline.plans import fermentation, finishing, rejects, targets

from facility_testing import member, rows

STAYS = "batchNumber STRING, station STRING, entered_at TIMESTAMP, exited_at TIMESTAMP, tag STRING"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("text, expected", [("2026-03-10T14:00:00", at(10, 6)), ("2026-03-10 14:00", at(10, 6)), ("2026-03-10", at(9, 16)), (" 2026-03-10T14:00:00Z ", at(10, 14)),
                                            ("2026-02-30 10:00", None), ("2026-03-10 25:00", None), ("10/3/2026", None), ("", None), (None, None)])
def test_local_times(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t STRING").select(F.unix_seconds(parse_local_datetime(F.col("t")))).first()[0]
    assert got == (expected and int(expected.timestamp()))


def test_each_request_closes_the_stay_that_began_last(spark):
    stays = spark.createDataFrame([("A", "Drying Area 1", at(1), None, "t"), ("A", "Drying Room", at(5), None, "t"), ("A", "DryMill", at(9), None, "t"), ("B", "Drying Room", at(1), at(2), "t")], STAYS)
    asked = member(spark, "requests", "finish_requests", *[{"id": i, "requested_at": at(d, 12), "batchNumber": b, "exited_at": t} for i, d, b, t in [
        (1, 22, "A", "2026-03-04"), (2, 21, "a ", "2026-03-08"), (3, 20, "A", "2026-03-04"), (4, 23, "A", "2026-03-09"), (5, 20, "B", "2026-03-09"), (6, 20, "C", "2026-03-09"),
        (7, 20, "A", "2027-03-09"), (8, 20, "A", "soon"), (9, 20, "A", None)]])
    done = finishing.build_finish_stays(asked, stays, rows(spark, "receiving", {"batchNumber": "A"}, {"batchNumber": "B"}))
    assert {r.id: r.reason or r.station for r in done.collect()} == {
        3: "ends before it began", 2: "Drying Room", 1: "Drying Area 1", 4: "no open stay", 5: "no open stay", 6: "unknown batch", 7: "time in the future", 8: "no readable time", 9: "no readable time"}
    after = finishing.closed_stays(stays, done)
    assert after.count() == 4 and [r.station for r in after.where("exited_at IS NULL").collect()] == ["DryMill"]


def test_rejects_of_a_day_become_one_batch(spark):
    received = rows(spark, "receiving", *[{"batchNumber": b, "producer": p, "farmerID": f, "farmerName": f"F{f}"} for b, p, f in
                                          [("A", "P", 1), ("B", "P", 2), ("C", "P", 2), ("D", "Q", 3), ("E", "Q", 4), ("F", "R", 5), ("2026-03-02-0007-RJ", "P", 1)]])
    weighed = member(spark, "requests", "reject_weighings", *[{"id": i, "batchNumber": b, "rejectWeight": w, "weighed_at": at(2)} for i, (b, w) in enumerate(
        [("A", 5.0), ("B", 3.0), ("C", 3.0), ("D", 2.0), ("E", 2.0), ("F", 9.0), ("F", 1.0), ("A", None), ("B", 0.0), ("lost", 1.0)])])
    merges = rejects.build_merge_rejects(weighed, received)
    got = {r.producer: (r.batchNumber, r.weight, r.sources, r.farmerID, r.reason) for r in merges.collect()}
    assert got == {"P": ("2026-03-02-0008-RJ", 11.0, 3, 2, None), "Q": ("2026-03-02-0009-RJ", 4.0, 2, 3, None), "R": (None, 10.0, 1, 5, "single source"), None: (None, 1.0, 1, None, "batches not received")}
    edges = rejects.build_reject_sources(weighed, received, merges).groupBy("child").agg(F.sum("weight"), F.count("parent")).collect()
    assert sorted(map(tuple, edges)) == [("2026-03-02-0008-RJ", 11.0, 3), ("2026-03-02-0009-RJ", 4.0, 2)]
    assert rejects.add_reject_batches(received, merges).count() == 9


def test_a_batch_in_two_lots_is_shared(spark):
    processed = rows(spark, "preprocessing", *[{"id": i, "batchNumber": b, "lotNumber": lot, "weightProcessed": w} for i, (b, lot, w) in enumerate([("A", "L1", 75.0), ("A", " L2", 25.0), ("B", "L1", 10.0), ("C", " ", 99.0)])])
    weighed = rows(spark, "weight_measurements", *[{"id": i, "batchNumber": "A", "stage": s, "bagNumber": bag, "weight": w, "measurement_date": at(d).date(), "created_at": at(d)} for i, (s, bag, w, d) in enumerate(
        [("drying", 1, 60.0, 3), ("drying", 1, 20.0, 5), ("drying", 2, 19.0, 5), ("drying", 2, 20.0, 5), ("wetmill", 1, 90.0, 9)])])
    stock = rows(spark, "green_stock", {"batchNumber": "a1", "parentBatchNumber": "A", "weight": 8.0}, {"batchNumber": "b1", "parentBatchNumber": "B", "weight": 1.0})
    goals = member(spark, "facility", "lot_goals", *[{"id": i, "lotNumber": lot, "cherryTarget": 100.0, "greenTarget": g} for i, lot, g in [(1, "L1", 1.0), (2, "L1", 20.0), (3, "L2", 5.0), (4, "L3", 5.0)]])
    got = {r.lotNumber: (r.cherry_weight, r.cherry_gap, r.drying_weight, r.green_forecast, r.green_weight, r.green_gap) for r in targets.build_lot_targets(goals, processed, weighed, stock).collect()}
    assert got == {"L1": (85.0, -15.0, 30.0, 17.0, 7.0, -13.0), "L2": (25.0, -75.0, 10.0, 5.0, 2.0, -3.0), "L3": (0.0, -100.0, 0.0, 0.0, 0.0, -5.0)}


def test_tanks_and_batches_for_fermentation(spark):
    made = member(spark, "facility", "fermentations", *[{"id": i, "batchNumber": b, "status": s, "tanks": t, "startDate": at(i)} for i, b, s, t in [
        (1, "A", "In Progress", ["t1", " T1 ", "S"]), (2, "B", "in progress", ["T1", "S", ""]), (3, "C", "Finished", ["T2"]), (4, "D", "Awaiting Batch", None), (5, None, "In Progress", ["T9"])]])
    tanks = member(spark, "facility", "fermentation_tanks", *[{"tank": t, "blocking": b} for t, b in [("T1", True), ("T2", True), ("S", False)]])
    got = {r.tank: (r.running, r.last_batch, r.free) for r in fermentation.build_tank_availability(tanks, made).collect()}
    assert got == {"T1": (2, "B", False), "T2": (0, None, True), "S": (2, "B", True), "T9": (1, None, False)}
    received = rows(spark, "receiving", *[{"batchNumber": b, "commodityType": "Cherry", "merged": m} for b, m in [("A", None), ("C", None), ("C", None), ("D", False), ("E", False), ("F", True), ("G", False)]])
    board = {r.id: (r.tanks, r.double_booked) for r in fermentation.build_fermentation_board(made, tanks, received).collect()}
    assert board == {1: (["T1", "S"], ["T1"]), 2: (["T1", "S"], ["T1"]), 3: (["T2"], []), 4: ([], []), 5: (["T9"], [])}
    stays = spark.createDataFrame([("E", "Drying Room", at(1), None, "t"), ("G", "Wet Mill", at(1), None, "t")], STAYS)
    assert sorted(r.batchNumber for r in fermentation.build_batches_to_ferment(received, rows(spark, "preprocessing"), stays, made).collect()) == ["C", "G"]
