"""Streaming stays from gate scans.

Scans arrive as files (declared schema), are validated and resolved to the batch that carries the
tag at scan time (a stream-static lookup against each tag's assignment intervals). Because scans
can arrive days late, a stay cannot be closed from arrival order alone; instead every micro-batch
appends its resolved scans to a scan log and rebuilds the stays of the batches it touched from all
of their scans so far, with the same rules as the batch job. Rebuilt stays are written under the
micro-batch id; readers take, per batch, the stays of the newest micro-batch that touched it.
Replaying a micro-batch after a failure overwrites exactly the files it wrote before, so a restart
from the checkpoint neither loses nor duplicates stays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beanline.plans.gates import build_gate_stays, build_valid_scans, tag_assignments
from beanline.sources.tables import SCHEMAS
from beanline.streaming.log import log_parts, read_parts

_SCANS = "id BIGINT, tag STRING, scanner STRING, created_at TIMESTAMP, batchNumber STRING, received STRING"


@dataclass
class StayPaths:
    source: str       # folder gate-scan files arrive in
    scan_log: str     # resolved scans by their batch's day of receipt and micro-batch
    stays: str        # rebuilt stays, one folder per micro-batch
    checkpoint: str


def assignment_intervals(receiving: DataFrame) -> DataFrame:
    """Per tag, the interval during which each batch carries it: from its receivingDate until the
    next assignment of the tag (open-ended for the last). Of assignments at the same instant only
    the greatest batchNumber gets an interval."""
    a = tag_assignments(receiving)
    per_tag = Window.partitionBy("tag").orderBy("receivingDate", "batchNumber")
    return (a.withColumn("valid_to", F.lead("receivingDate").over(per_tag))
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("receivingDate")))
            .select("tag", "batchNumber", F.col("receivingDate").alias("valid_from"), "valid_to"))


def resolve(scans: DataFrame, intervals: DataFrame) -> DataFrame:
    """Scans with the batch whose interval contains the scan time (null if none)."""
    i = intervals.alias("i")
    s = scans.alias("s")
    cond = ((F.col("s.tag") == F.col("i.tag")) & (F.col("i.valid_from") <= F.col("s.created_at"))
            & (F.col("i.valid_to").isNull() | (F.col("s.created_at") < F.col("i.valid_to"))))
    return s.join(i, cond, "left").select("s.id", "s.tag", "s.scanner", "s.created_at", "i.batchNumber")


def read_stays(spark: SparkSession, stays_path: str) -> DataFrame:
    """Current stays: for every batch, the stays written by the newest micro-batch that rebuilt it."""
    log = spark.read.parquet(stays_path)
    newest = log.groupBy("batchNumber").agg(F.max("micro_batch").alias("micro_batch"))
    return log.join(newest, ["batchNumber", "micro_batch"], "left_semi").drop("micro_batch")


def start_gate_stays(spark: SparkSession, receiving: DataFrame, paths: StayPaths,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    intervals = assignment_intervals(receiving).cache()
    reader = spark.readStream.schema(SCHEMAS["gate_scans"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scans = reader.parquet(paths.source)

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        resolved = resolve(build_valid_scans(batch), intervals).where(F.col("batchNumber").isNotNull())
        # Batch ids begin with the day of receipt, so a micro-batch reads again the scans of a few days' batches.
        log_parts(resolved.withColumn("received", F.substring("batchNumber", 1, 10)), paths.scan_log, "received", batch_id)
        log = read_parts(spark, paths.scan_log, _SCANS, "received", batch_id)
        touched = log.where(F.col("micro_batch") == batch_id).select("batchNumber").distinct()
        history = log.join(touched, "batchNumber", "left_semi").drop("micro_batch", "received")
        build_gate_stays(history).write.mode("overwrite").parquet(f"{paths.stays}/micro_batch={batch_id}")

    writer = scans.writeStream.foreachBatch(rebuild).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
