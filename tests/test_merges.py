"""Merge validation and roll-up on hand-built groups, and laws on the regular tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from beanline.plans import merges
from beanline.sources import SCHEMAS

from facility_testing import data_root

T = dt.datetime(2026, 3, 1, 2, 0, tzinfo=dt.timezone.utc)


def _receiving(spark, rows):
    return spark.createDataFrame(
        [(b, 1, "F", w, 2, t, p, None, None, None, "Cherry", T, None, 0, False, None, None, T) for b, w, t, p in rows],
        SCHEMAS["receiving"])


def test_reasons_and_roll_up(spark):
    rec = _receiving(spark, [("A", 100.0, "Arabica", "P1"), ("B", 50.0, "arabica ", "P1"), ("C", 10.0, "Robusta", "P1"),
                             ("D", 5.0, "Arabica", "P2"), ("E", 7.0, "Arabica", "P1")])
    bm = spark.createDataFrame([
        (1, "M1-MB", [" A", "B", "B"], T),   # repeated and padded members count once
        (2, "M2-MB", ["A", "C"], T),          # mixed types, and A is also claimed by M1
        (3, "M3-MB", ["D", "E"], T),          # mixed producers
        (4, "M4-MB", ["Z"], T),               # Z was never received
        (5, "M5-MB", ["", " "], T),           # no members
    ], SCHEMAS["batch_merges"])
    prep = spark.createDataFrame([], SCHEMAS["preprocessing"])
    qc = spark.createDataFrame([], SCHEMAS["cherry_qc"])
    out = {r.id: r for r in merges.build_merge_batches(rec, prep, qc, bm).collect()}
    assert out[1].reason == "member claimed by another merge"
    assert out[2].reason == "member claimed by another merge"
    assert out[3].reason == "mixed producers"
    assert out[4].reason == "member not received"
    assert out[5].reason == "no members"
    ok = spark.createDataFrame([(6, "M6-MB", ["B", " E"], T)], SCHEMAS["batch_merges"])
    row = merges.build_merge_batches(rec, prep, qc, ok).collect()[0]
    assert (row.status, row.members, row.weight, row.totalBags, row.type, row.producer) == ("merged", 2, 57.0, 4, "Arabica", "P1")
    nxt = merges.apply_merges(rec, merges.build_merge_batches(rec, prep, qc, ok), ok)
    flags = {r.batchNumber: r.merged for r in nxt.collect()}
    assert flags["B"] and flags["E"] and not flags["A"] and flags["M6-MB"] is False


def test_only_what_is_left_is_merged(spark):
    rec = _receiving(spark, [("A", 100.0, "Arabica", "P1"), ("B", 50.0, "Arabica", "P1"), ("C", 10.0, "Arabica", "P1"), ("D", 5.0, "Arabica", "P1")])
    bm = spark.createDataFrame([(1, "M1-MB", ["A", "B"], T), (2, "M2-MB", ["C", "D"], T)], SCHEMAS["batch_merges"])
    prep = spark.createDataFrame([(1, "A", 30.0), (2, "A", 20.0), (3, "C", 12.0)], "id BIGINT, batchNumber STRING, weightProcessed DOUBLE")
    merged = merges.build_merge_batches(rec, prep, spark.createDataFrame([], SCHEMAS["cherry_qc"]), bm)
    out = {r.id: r for r in merged.collect()}
    assert (out[1].status, out[1].weight, out[1].processed_weight) == ("merged", 100.0, 50.0)
    assert (out[2].status, out[2].reason) == ("rejected", "nothing left of a member")
    assert sorted(map(tuple, merges.merge_lineage(merged, bm).collect())) == [("A", "M1-MB"), ("B", "M1-MB")]


def test_a_merged_member_is_not_merged_again(spark):
    rec = _receiving(spark, [("A", 100.0, "Arabica", "P1"), ("B", 50.0, "Arabica", "P1")]).withColumn("merged", F.col("batchNumber") == "B")
    empty = lambda name: spark.createDataFrame([], SCHEMAS[name])
    bm = spark.createDataFrame([(1, "M1-MB", ["A", "B"], T)], SCHEMAS["batch_merges"])
    row = merges.build_merge_batches(rec, empty("preprocessing"), empty("cherry_qc"), bm).first()
    assert (row.status, row.reason) == ("rejected", "member merged already")


def test_laws_on_tables(spark):
    base = os.path.join(data_root(), "sf0.01")
    df = merges.merge_batches(spark, base)
    bm = spark.read.parquet(f"{base}/batch_merges.parquet")
    assert df.count() == bm.count()
    assert df.where((F.col("status") == "merged") & F.col("reason").isNotNull()).count() == 0
    assert df.where((F.col("status") == "rejected") & F.col("reason").isNull()).count() == 0
