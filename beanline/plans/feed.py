"""Facility activity feed: every station's events of the last 90 days in one shape, and a searched,
paged view of it.

The feed is a union of per-source projections. Catalyst pushes the time window into every branch,
so each source's Parquet scan only reads row groups that can fall inside it. A page is served with
a bounded top-N (each task keeps its best ``offset + limit`` rows) rather than a global sort, and
the total count is a separate aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions import to_instant
from beanline.plans.common import distinct_batches
from beanline.sources import read_table

FEED_DAYS = 90
FEED_COLUMNS = ["source", "source_id", "occurred_at", "batch_number", "action"]


def _branch(df: DataFrame, source: str, source_id: str, at: str, batch: F.Column, action: F.Column) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.col(source_id).cast("string").alias("source_id"),
                     F.col(at).alias("occurred_at"), batch.alias("batch_number"), action.alias("action"))


def build_activity_feed(tables: dict[str, DataFrame], as_of, days: int = FEED_DAYS) -> DataFrame:
    end = to_instant(as_of)
    start = end - dt.timedelta(days=days)
    t = {name: df for name, df in tables.items()}
    b = F.col("batchNumber")
    branches = [
        _branch(distinct_batches(t["receiving"].where(F.col("receivingDate") > F.lit(start))), "receiving",
                "batchNumber", "receivingDate", b, F.lit("received")),
        _branch(t["cherry_qc"], "cherry_qc", "id", "qcDate", b, F.lit("cherry qc")),
        _branch(t["preprocessing"], "preprocessing", "id", "processingDate", b, F.lit("processed")),
        _branch(t["weight_measurements"], "weight_measurements", "id", "created_at", b,
                F.concat(F.lit("weighed "), F.col("stage"))),
        _branch(t["gate_scans"], "gate_scans", "id", "created_at", F.lit(None).cast("string"),
                F.concat(F.lit("scan "), F.col("scanned_at"))),
        _branch(t["dry_mill_events"], "dry_mill_events", "event_id", "createdAt", b,
                F.concat(F.lit("dry mill "), F.col("processStep"))),
        _branch(t["green_stock"], "green_stock", "batchNumber", "storedDate", b, F.lit("stored")),
        _branch(t["green_qc"], "green_qc", "batchNumber", "createdAt", b, F.lit("green qc")),
    ]
    feed = branches[0]
    for br in branches[1:]:
        feed = feed.unionByName(br)
    return feed.where((F.col("occurred_at") > F.lit(start)) & (F.col("occurred_at") <= F.lit(end)))


FEED_SOURCES = ("receiving", "cherry_qc", "preprocessing", "weight_measurements", "gate_scans", "dry_mill_events",
                "green_stock", "green_qc")


def activity_feed(spark: SparkSession, base_dir: str, as_of: str = "2026-06-30 12:00:00") -> DataFrame:
    """Events of all stations in the 90 days up to ``as_of``; a source that cannot be read adds
    no rows instead of failing the feed."""
    tables = {name: read_table(spark, base_dir, name, missing_ok=True) for name in FEED_SOURCES}
    return build_activity_feed(tables, as_of)


def build_activity_feed_page(feed: DataFrame, q: str, limit: int, offset: int) -> DataFrame:
    needle = F.lit((q or "").lower())
    hit = (F.coalesce(F.lower("batch_number").contains(needle), F.lit(False))
           | F.coalesce(F.lower("action").contains(needle), F.lit(False)))
    matching = feed.where(hit)
    total = matching.select(F.count(F.lit(1))).scalar()
    order = [F.col("occurred_at").desc(), F.col("source").asc(), F.col("source_id").asc()]
    top = matching.orderBy(*order).limit(offset + limit)
    # The ranking window sees at most offset + limit rows: the bounded top-N above.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return (ranked.where(F.col("rank") > offset)
            .select("rank", *FEED_COLUMNS, total.cast("bigint").alias("total")))


def activity_feed_page(spark: SparkSession, base_dir: str, as_of: str = "2026-06-30 12:00:00", q: str = "dry",
                       limit: int = 100, offset: int = 20) -> DataFrame:
    """One page of the activity feed, newest first, filtered by case-insensitive text search."""
    return build_activity_feed_page(activity_feed(spark, base_dir, as_of), q, limit, offset)
