"""Streams of greenhouse readings: ingest, hourly statistics, sessions and latest readings.

Readings arrive as Parquet files in a folder (declared schema, never inferred), some of them days late or
twice. No stream drops a late reading. Each micro-batch logs its readings by day and computes anew
what they change from the logged readings of those days, so every stream ends with the rows of its batch
job. A restart goes on from the saved offsets, and a micro-batch that is repeated writes its files again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beanline.plans.sensors import (build_hourly_sessions, build_latest_reading_per_device, build_sensor_window_stats, join_sessions, unique_readings,
                                    validation_reason)
from beanline.sources.tables import SCHEMAS
from beanline.streaming.log import log_parts, read_parts


@dataclass
class StreamPaths:
    source: str       # folder the readings arrive in
    log: str          # readings by day and micro-batch
    result: str       # what each micro-batch computed
    checkpoint: str


def _start(spark: SparkSession, paths: StreamPaths, change: Callable[[DataFrame, int], None], max_files_per_trigger: int | None, available_now: bool) -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS["sensor_readings"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(paths.source).writeStream.foreachBatch(change).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _hour() -> F.Column:
    return F.floor(F.unix_seconds("recorded_at") / 3600)


def _logged(spark: SparkSession, paths: StreamPaths, batch: DataFrame, batch_id: int) -> DataFrame:
    """Log a micro-batch; all readings so far of the days that it touches."""
    day = F.coalesce(F.floor(_hour() / 24), F.lit(-1)).cast("int")
    log_parts(batch.withColumn("day", day), paths.log, "day", batch_id)
    return read_parts(spark, paths.log, f"{SCHEMAS['sensor_readings']}, day INT", "day", batch_id)


def start_ingest(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Check readings as they arrive and add them to ``paths.result``, each once, with the ``reason`` of
    those that are quarantined. A copy of a reading is known by its id, however much later it comes."""

    def check(batch: DataFrame, batch_id: int) -> None:
        before = _logged(spark, paths, batch, batch_id).where(F.col("micro_batch") < batch_id).select("id")
        reason = validation_reason(F.col("temperature"), F.col("humidity"))
        (unique_readings(batch).join(before, "id", "left_anti").select("id", "device_id", "recorded_at", "temperature", "humidity", reason.alias("reason"))
         .write.mode("overwrite").parquet(f"{paths.result}/micro_batch={batch_id}"))

    return _start(spark, paths, check, max_files_per_trigger, available_now)


def read_accepted(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.parquet(result).where("reason IS NULL").drop("reason", "micro_batch")


def read_quarantine(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.parquet(result).where("reason IS NOT NULL").drop("micro_batch")


def _start_hours(spark: SparkSession, paths: StreamPaths, build: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None, available_now: bool) -> StreamingQuery:
    """Compute anew, with ``build``, every device and hour that a micro-batch brings readings for."""

    def recompute(batch: DataFrame, batch_id: int) -> None:
        log = _logged(spark, paths, batch, batch_id).where("recorded_at IS NOT NULL")
        touched = (log.where(F.col("micro_batch") == batch_id)
                   .select(F.col("device_id").alias("touched_device"), _hour().alias("touched_hour")).distinct())
        same = F.col("device_id").eqNullSafe(F.col("touched_device")) & (_hour() == F.col("touched_hour"))
        build(log.join(touched, same, "left_semi")).write.mode("overwrite").parquet(f"{paths.result}/micro_batch={batch_id}")

    return _start(spark, paths, recompute, max_files_per_trigger, available_now)


def _newest(written: DataFrame, keys: list[str]) -> DataFrame:
    """For each of ``keys``, the rows of the last micro-batch that has it."""
    last = written.groupBy(*keys).agg(F.max("micro_batch").alias("micro_batch"))
    return written.join(last, [*keys, "micro_batch"], "left_semi").drop("micro_batch")


def start_hourly_stats(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly statistics per device up to date."""
    return _start_hours(spark, paths, build_sensor_window_stats, max_files_per_trigger, available_now)


def read_hourly_stats(spark: SparkSession, result: str) -> DataFrame:
    """Current hourly statistics."""
    return _newest(spark.read.parquet(result), ["device_id", "window_start"])


def start_device_sessions(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the runs of readings within each hour up to date, from which sessions are joined. So a late
    reading can make one session of two without any search for them."""
    return _start_hours(spark, paths, build_hourly_sessions, max_files_per_trigger, available_now)


def read_device_sessions(spark: SparkSession, result: str) -> DataFrame:
    """Current sessions per device."""
    return join_sessions(_newest(spark.read.parquet(result), ["device_id", "hour"]))


def start_latest_readings(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the latest valid readings of every device: those of the last micro-batch's result and of
    the new readings, compared again. Needs no log."""

    def compare(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch = batch.unionByName(spark.read.schema(SCHEMAS["sensor_readings"]).parquet(f"{paths.result}/micro_batch={batch_id - 1}"))
        build_latest_reading_per_device(batch).write.mode("overwrite").parquet(f"{paths.result}/micro_batch={batch_id}")

    return _start(spark, paths, compare, max_files_per_trigger, available_now)


def read_latest_readings(spark: SparkSession, result: str) -> DataFrame:
    """Current latest readings."""
    written = spark.read.parquet(result)
    last = written.agg(F.max("micro_batch").alias("micro_batch"))
    return written.join(last, "micro_batch", "left_semi").drop("micro_batch")
