"""Hand-worked rows for targets, price bands and the quality worklists."""

from __future__ import annotations

import datetime as dt

from beanline.plans import targets, worklists
from beanline.plans.gates import DRYING_PREFIX
from beanline.sources.tables import SCHEMAS


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def table(spark, name: str, *rows: dict):
    columns = [c.name for c in spark.createDataFrame([], SCHEMAS[name]).schema]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


def batch(number: str, **values) -> dict:
    return {"batchNumber": number, "type": "arabica ", "weight": 60.0, "merged": False, "commodityType": "Cherry",
            "farmerID": 1, "receivingDate": at(5, 12)} | values


def test_newest_valid_price_band(spark):
    periods = spark.createDataFrame(
        [(1, "Arabica", 1.0, 2.0, at(1), at(9)), (2, "Arabica", 3.0, 4.0, at(5, 11), None), (3, "Arabica", 5.0, 6.0, at(5, 13), at(20)),
         (4, "Robusta", 7.0, 8.0, at(1), at(2))],
        "id BIGINT, type STRING, minPrice DOUBLE, maxPrice DOUBLE, validAt TIMESTAMP, validUntil TIMESTAMP")
    received = table(spark, "receiving", batch("a"), batch("a"), batch("b", receivingDate=at(2)), batch("c", type="Robusta"))
    rows = {r.batchNumber: r.minPrice for r in targets.build_price_bands(received, periods).collect()}
    assert rows == {"a": 3.0, "b": 1.0, "c": None}


def test_season_goal(spark):
    goals = spark.createDataFrame([(1, "Arabica", "Washed", "X", 100.0, 20.0, dt.date(2026, 3, 11)), (2, "Robusta", "Washed", "X", 5.0, 2.0, dt.date(2026, 3, 1))],
                                  "id BIGINT, type STRING, processingType STRING, producer STRING, cherryTarget DOUBLE, greenTarget DOUBLE, deadline DATE")
    done = table(spark, "preprocessing", *[{"id": i, "batchNumber": b, "weightProcessed": 30.0, "processingType": "Washed", "producer": "X"}
                                           for i, b in enumerate(["a", "a", "merged"])])
    rows = targets.build_season_targets(goals, done, table(spark, "receiving", batch("a"), batch("merged", merged=True)), "2026-03-01").orderBy("id").collect()
    assert (rows[0].processed_cherry, rows[0].projected_green, rows[0].cherry_deficit, rows[0].needed_per_day) == (60.0, 10.0, 40.0, 4.0)
    assert (rows[1].processed_cherry, rows[1].cherry_deficit, rows[1].needed_per_day) == (0.0, 5.0, None)


def test_land_contracts(spark):
    contracts = spark.createDataFrame([(1, " ANN ", "b", 240.0, 100.0), (2, "Bo", "b", 10.0, 5.0)],
                                      "id BIGINT, farmerName STRING, brokerName STRING, askingPrice DOUBLE, cherryEstimate DOUBLE")
    farmers = table(spark, "farmers", {"farmerID": 1, "farmerName": "Ann"}, {"farmerID": 2, "farmerName": "ann "})
    received = table(spark, "receiving", batch("a"), batch("a"), batch("b", farmerID=2))
    rows = targets.build_land_contract_progress(contracts, farmers, received).orderBy("id").collect()
    assert [(r.delivered, r.difference, r.value_per_kg) for r in rows] == [(120.0, 20.0, 2.0), (0.0, -5.0, None)]


def test_target_attainment(spark):
    metrics = spark.createDataFrame(
        [(1, "r-1 ", "Total Weight Produced", 50.0, dt.date(2026, 2, 1), dt.date(2026, 3, 1)), (2, "R-1", "Cupping Score", 80.0, dt.date(2026, 3, 1), dt.date(2026, 4, 1)),
         (3, "R-1", "Total Weight Produced", 50.0, dt.date(2026, 5, 1), dt.date(2026, 6, 1))],
        "id BIGINT, referenceNumber STRING, metric STRING, targetValue DOUBLE, startDate DATE, endDate DATE")
    stock = table(spark, "green_stock", {"batchNumber": "l", "referenceNumber": "R-1", "weight": 20.0, "storedDate": at(3)})
    rows = targets.build_target_attainment(metrics, stock, "2026-03-01", "2026-03-31").orderBy("id").collect()
    assert [(r.id, r.achieved, r.attained_pct) for r in rows] == [(1, 20.0, 40.0), (2, None, None)]


def test_each_batch_is_on_one_worklist(spark):
    stays = spark.createDataFrame(
        [("a", "GH", at(1), None), ("b", "GH", at(1), at(3, 12)), ("c", "GH", at(1), at(2)), ("c", "MILL", at(4), None), ("d", "MILL", at(4), None), ("e", "MILL", at(4), None)],
        "batchNumber STRING, station STRING, entered_at TIMESTAMP, exited_at TIMESTAMP")
    stays = stays.replace({"GH": f"{DRYING_PREFIX}1", "MILL": worklists.DRY_MILL}, subset="station")
    stock = table(spark, "green_stock", {"batchNumber": "d-1", "parentBatchNumber": "d", "storedDate": at(4, 6)}, {"batchNumber": "e-1", "parentBatchNumber": "e", "storedDate": at(4, 6)})
    checks = table(spark, "green_qc", {"batchNumber": "e-1", "isCompleted": True, "createdAt": at(4, 9)}, {"batchNumber": "d-1", "isCompleted": False, "kelembapan": 11.0, "createdAt": at(4, 9)})
    received = table(spark, "receiving", *[batch(b, receivingDate=at(1)) for b in "abcde"])
    rows = worklists.build_qc_worklists(stays, received, stock, checks, "2026-03-05 00:00:00").collect()
    assert {r.batchNumber: (r.worklist, r.drying_days, r.latest_moisture) for r in rows} == {
        "a": ("in drying", 4.0, None), "b": ("dried", 2.5, None), "c": ("awaiting roast", 1.0, None), "d": ("ready for QC", None, 11.0)}
    earlier = worklists.build_qc_worklists(stays, received, stock, checks, "2026-03-02 12:00:00").collect()
    assert {r.batchNumber: (r.worklist, r.drying_days) for r in earlier} == {"a": ("in drying", 1.5), "b": ("in drying", 1.5), "c": ("dried", 1.0)}
