"""Jobs that write next tables or side outputs: what they write and what they report."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from beanline.plans import gates, ledger, receiving

from facility_testing import data_root


def _base():
    return os.path.join(data_root(), "sf0.01")


def _out():
    return tempfile.mkdtemp(prefix="out-")


def test_receiving_checks_split_into_two_outputs(spark):
    paths = receiving.write_receiving_rule_checks(spark, _base(), _out())
    valid = spark.read.parquet(paths["valid"])
    invalid = spark.read.parquet(paths["invalid"])
    checks = receiving.receiving_rule_checks(spark, _base())
    assert valid.count() == checks.where("valid").count()
    assert invalid.count() == checks.where("not valid").count()
    assert invalid.where(F.size("errors") == 0).count() == 0


def test_scan_side_output_has_reasons(spark):
    paths = gates.write_valid_scans(spark, _base(), _out())
    accepted = spark.read.parquet(paths["accepted"]).count()
    rejected = spark.read.parquet(paths["rejected"])
    total = spark.read.parquet(f"{_base()}/gate_scans.parquet").count()
    assert accepted + rejected.count() == total
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"unknown scanner", "empty tag"}


def test_orphan_cleanup_reports_removed_rows(spark):
    out = os.path.join(_out(), "cherry_qc")
    report = receiving.write_orphan_qc_cleanup(spark, _base(), out)
    total = spark.read.parquet(f"{_base()}/cherry_qc.parquet").count()
    assert report["kept"] + report["removed"] == total
    assert report["removed"] > 0


def test_cached_stock_refreshed_from_ledger(spark):
    # made-up item table for the test: cached stock 0 for every item, plus an item without movements
    levels = ledger.item_stock_levels(spark, _base(), as_of_date="2026-06-30")
    ids = [r.itemId for r in levels.select("itemId").collect()]
    items = spark.createDataFrame([(i, "item", 0.0) for i in ids] + [(-1, "unused", 5.0)],
                                  "itemId BIGINT, name STRING, currentStock DOUBLE")
    nxt = ledger.refresh_cached_stock(items, levels)
    joined = nxt.join(levels, "itemId")
    assert joined.where(F.col("currentStock") != F.col("stock")).count() == 0
    assert nxt.where("itemId = -1").collect()[0]["currentStock"] == 5
    assert nxt.where("stock_changed").count() == levels.where("stock != 0").count()
