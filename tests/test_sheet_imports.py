"""Area, roast and dry-mill sheets on rows made up for the tests; every row of a sheet comes back once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beanline.plans import sheet_imports as imports
from beanline.sources import read_member

from facility_testing import member, rows

STAYS = "batchNumber STRING, station STRING, entered_at TIMESTAMP, exited_at TIMESTAMP, tag STRING"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def test_area_corrections(spark):
    stays = spark.createDataFrame([("A", "Drying Area 2", at(1), None, "t"), ("A", "Drying Area 1", at(3), None, "t"), ("B", "Drying Room", at(1), None, "t"), ("C", "DryMill", at(1), None, "t")], STAYS)
    sheet = member(spark, "sheets", "area_sheet", *[{"id": i, "batchNumber": b, "label": a} for i, b, a in [
        (1, "A", "GH5"), (2, " a", "gh3 "), (3, "B", "Dry Room"), (4, "C", "GH1"), (5, "Z", "GH1"), (6, "A", "Roof"), (7, "B", None)]])
    found = imports.build_area_corrections(sheet, stays, rows(spark, "receiving", *[{"batchNumber": b} for b in "ABC"]))
    assert {r.id: r.reason or r.status for r in found.collect()} == {
        1: "typed again", 2: "corrected", 3: "unchanged", 4: "never dried", 5: "unknown batch", 6: "unknown area", 7: "unknown area"}
    after = imports.corrected_stays(stays, found)
    assert sorted((r.batchNumber, r.station) for r in after.collect()) == [("A", "Drying Area 2"), ("A", "Drying Area 3"), ("B", "Drying Room"), ("C", "DryMill")]


def test_roast_log(spark):
    sheet = member(spark, "sheets", "roast_sheet", *[{"id": i, "batchNumber": b, "roast_date": d, "first_crack": c, "end_temp": t} for i, b, d, c, t in [
        (1, "A", "10/3/2026", "7:30", "208,6"), (2, "a ", "2026-03-10", "195", "208.1, 7:51"), (3, "A", "11/3/2026", "6.8", "205"), (4, "A", None, None, None), (5, "Z", "11/3/2026", None, None)]])
    got = {r.id: (r.status, r.reason, r.first_crack_minutes, r.end_temp) for r in imports.build_roast_log(sheet, rows(spark, "green_stock", {"batchNumber": "a1", "parentBatchNumber": "A"})).collect()}
    assert got == {1: ("skipped", "typed again", 7.5, 208.6), 2: ("imported", None, None, 208.1), 3: ("imported", None, 6.8, 205.0), 4: ("skipped", "no date", None, None), 5: ("skipped", "batch not stored", None, None)}


def test_dry_mill_import(spark):
    stays = spark.createDataFrame([(b, "Drying Room", at(1), None if b == "D" else at(3), "t") for b in "ABCDE"], STAYS)
    processed = rows(spark, "preprocessing", *[{"id": i, "batchNumber": b, "processingType": "Honey", "producer": "P"} for i, b in enumerate("ABCDE")])
    events = rows(spark, "dry_mill_events", *[{"event_id": i, "batchNumber": b, "processStep": s, "outputWeight": w} for i, b, s, w in [(1, "B", "Hulling", 5.0), (2, "C", "Hulling", None), (3, "A", "Bagging", 1.0)]])
    sheet = member(spark, "sheets", "dry_mill_sheet", *[{"id": i, "batchNumber": b, "input_weight": "-", "hulled_weight": w} for i, b, w in [
        (1, "A", "1,200.5 kg"), (2, "B", "5"), (3, "C", "7"), (4, "D", "7"), (5, "E", "-"), (6, "Z", "7"), (7, "c", "8"), (8, "A", None)]])
    found = imports.build_dry_mill_import(sheet, processed, stays, events)
    assert {r.id: r.reason or r.status for r in found.collect()} == {
        1: "inserted", 2: "unchanged", 3: "typed again", 4: "never left drying", 5: "no hulled weight", 6: "never processed", 7: "updated", 8: "no hulled weight"}
    after = imports.hulled_events(events, found).where("processStep = 'Hulling'")
    assert sorted((r.batchNumber, r.outputWeight) for r in after.collect()) == [("A", 1200.5), ("B", 5.0), ("C", 8.0)]


@pytest.mark.parametrize("job, sheet", [(imports.area_correction_import, "area_sheet"), (imports.roast_log_import, "roast_sheet"), (imports.dry_mill_sheet_import, "dry_mill_sheet")])
def test_every_row_of_a_sheet_is_reported_once(spark, table_dir, job, sheet):
    ids = job(spark, table_dir).agg(F.count("id"), F.countDistinct("id")).first()
    assert set(ids) == {read_member(spark, table_dir, "sheets", sheet).count()}
