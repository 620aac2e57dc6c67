"""Greenhouse sensor jobs: ingest validation, latest reading per device, trailing week, summaries
per device, per day and per hour, activity sessions and late-arrival report.

One gateway device sends a large share of all readings. Aggregates are partial (combined inside
each task before the shuffle), the latest reading is found by a per-device maximum joined back on
(device, time), sessions are found within hours first, and late rows use the bucketed scan, so that no
device's whole history is sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions import local_date, round_half_up, to_instant, ts_lit
from beanline.operators import running_agg
from beanline.sources import read_table

# Accepted ranges of a greenhouse reading.
TEMPERATURE_RANGE = (0.0, 50.0)
HUMIDITY_RANGE = (0.0, 100.0)
SESSION_GAP_MINUTES = 30
_MICROS_PER_MINUTE = 60_000_000


def unique_readings(sensor_readings: DataFrame) -> DataFrame:
    """Readings delivered more than once under the same id are identical; keep one."""
    return sensor_readings.dropDuplicates(["id"])


def validation_reason(temperature: F.Column, humidity: F.Column) -> F.Column:
    return (F.when(temperature.isNull() | humidity.isNull(), "missing value")
            .when(~temperature.between(*TEMPERATURE_RANGE), "temperature out of range")
            .when(~humidity.between(*HUMIDITY_RANGE), "humidity out of range"))


def build_sensor_ingest_validation(sensor_readings: DataFrame) -> DataFrame:
    reason = validation_reason(F.col("temperature"), F.col("humidity"))
    return (unique_readings(sensor_readings)
            .select("id", "device_id", "recorded_at", "temperature", "humidity",
                    reason.isNull().alias("valid"), reason.alias("reason")))


def sensor_ingest_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading once, with whether it is accepted and the reason it is quarantined."""
    return build_sensor_ingest_validation(read_table(spark, base_dir, "sensor_readings"))


def valid_readings(sensor_readings: DataFrame) -> DataFrame:
    return (build_sensor_ingest_validation(sensor_readings).where("valid")
            .select("id", "device_id", "recorded_at", "temperature", "humidity"))


def build_latest_reading_per_device(sensor_readings: DataFrame) -> DataFrame:
    # The newest time is known before copies are removed, so only the few readings of that time are shuffled by id.
    valid = sensor_readings.where(validation_reason(F.col("temperature"), F.col("humidity")).isNull())
    newest = valid.groupBy("device_id").agg(F.max("recorded_at").alias("recorded_at"))
    return unique_readings(valid.join(newest, ["device_id", "recorded_at"], "left_semi")).select(
        "device_id", "id", "recorded_at", "temperature", "humidity")


def latest_reading_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valid reading of every device, all of them when several share the newest time."""
    return build_latest_reading_per_device(read_table(spark, base_dir, "sensor_readings"))


def build_sensor_trailing_week(sensor_readings: DataFrame, as_of) -> DataFrame:
    end = to_instant(as_of)
    start = end - dt.timedelta(days=7)
    # The time bound is applied to the raw scan too, so Parquet skips row groups outside the week.
    recent = sensor_readings.where(F.col("recorded_at").between(F.lit(start), F.lit(end)))
    return valid_readings(recent)


def sensor_trailing_week(spark: SparkSession, base_dir: str, as_of: str = "2026-06-30 12:00:00") -> DataFrame:
    """Valid readings of the seven days before an instant."""
    return build_sensor_trailing_week(read_table(spark, base_dir, "sensor_readings"), as_of)


def _stats(round_extremes: bool) -> list[F.Column]:
    out = []
    for name in ("temperature", "humidity"):
        c = F.col(name)
        out.append(round_half_up(F.avg(c), 1).alias(f"avg_{name}"))
        mn, mx = F.min(c), F.max(c)
        if round_extremes:
            mn, mx = round_half_up(mn, 1), round_half_up(mx, 1)
        out += [mn.alias(f"min_{name}"), mx.alias(f"max_{name}")]
    return out


def _ordered_stats(df: DataFrame, keys: list[str], round_extremes: bool) -> DataFrame:
    order = [f"{k}_{n}" for n in ("temperature", "humidity") for k in ("avg", "min", "max")]
    return df.select(*keys, "readings", *order)


def build_environment_summary(sensor_readings: DataFrame, start, end) -> DataFrame:
    rng = sensor_readings.where(F.col("recorded_at").between(ts_lit(start), ts_lit(end)))
    agg = valid_readings(rng).groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"), *_stats(True))
    return _ordered_stats(agg, ["device_id"], True)


def environment_summary(spark: SparkSession, base_dir: str, start: str = "2026-06-01 00:00:00",
                        end: str = "2026-06-30 23:59:59.999999") -> DataFrame:
    """Average, minimum and maximum temperature and humidity per device over a period."""
    return build_environment_summary(read_table(spark, base_dir, "sensor_readings"), start, end)


def build_sensor_daily_stats(sensor_readings: DataFrame) -> DataFrame:
    agg = (valid_readings(sensor_readings).groupBy("device_id", local_date("recorded_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("readings"), *_stats(False)))
    return _ordered_stats(agg, ["device_id", "day"], False)


def sensor_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily temperature and humidity statistics per device (local days)."""
    return build_sensor_daily_stats(read_table(spark, base_dir, "sensor_readings"))


def hourly_stats(valid: DataFrame) -> DataFrame:
    """Hourly tumbling-window statistics per device (windows aligned to whole UTC hours)."""
    agg = (valid.groupBy("device_id", F.window("recorded_at", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("readings"), *_stats(False)))
    return _ordered_stats(agg.withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end")),
                          ["device_id", "window_start", "window_end"], False)


def build_sensor_window_stats(sensor_readings: DataFrame) -> DataFrame:
    return hourly_stats(valid_readings(sensor_readings))


def sensor_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly temperature and humidity statistics per device over event time."""
    return build_sensor_window_stats(read_table(spark, base_dir, "sensor_readings"))


def _gap_before(previous: F.Column, gap_minutes: int) -> F.Column:
    long = F.unix_micros("first_at") - F.unix_micros(previous) >= gap_minutes * _MICROS_PER_MINUTE
    return F.coalesce(long, F.lit(True))


def build_hourly_sessions(sensor_readings: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Runs of readings within each device and hour: ``first_at``, ``last_at`` and the number of
    ``readings``. Copies of a reading stand beside each other there, so removing them needs no shuffle of its own."""
    hour = F.floor(F.unix_seconds("recorded_at") / 3600)
    order = Window.partitionBy("device_id", "hour").orderBy("first_at", "id")
    readings = (sensor_readings.select("id", "device_id", hour.alias("hour"), F.col("recorded_at").alias("first_at"))
                .withColumn("new", _gap_before(F.lag("first_at").over(order), gap_minutes).cast("int"))
                .withColumn("copy", F.coalesce(F.lag("id").over(order) == F.col("id"), F.lit(False)))
                .withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return readings.groupBy("device_id", "hour", "run").agg(
        F.min("first_at").alias("first_at"), F.max("first_at").alias("last_at"), F.count_if(~F.col("copy")).alias("readings")).drop("run")


def join_sessions(hourly: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions from the runs of single hours: runs with a shorter gap between them are one. A device has
    a few runs an hour, however many readings it sends."""
    order = Window.partitionBy("device_id").orderBy("first_at")
    runs = (hourly.withColumn("new", _gap_before(F.lag("last_at").over(order), gap_minutes).cast("int"))
            .withColumn("session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy("device_id", "session").agg(F.min("first_at").alias("session_start"), F.max("last_at").alias("last_at"), F.sum("readings").alias("readings"))
            .select("device_id", "session_start", (F.col("last_at") + F.make_dt_interval(mins=F.lit(gap_minutes))).alias("session_end"), "readings"))


def build_device_sessions(sensor_readings: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions per device: a reading less than ``gap_minutes`` after the previous one continues the
    session, a longer gap starts a new one."""
    return join_sessions(build_hourly_sessions(sensor_readings, gap_minutes), gap_minutes)


def device_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity sessions per device: runs of readings with gaps under 30 minutes."""
    return build_device_sessions(read_table(spark, base_dir, "sensor_readings"))


def build_late_reading_report(sensor_readings: DataFrame, id_bucket: int = 1 << 20) -> DataFrame:
    """A reading is late when a reading of the same device with a smaller id (it arrived earlier)
    has a later recorded_at. The running maximum of recorded_at in id order is taken over id
    ranges with the maximum of earlier ranges carried in."""
    readings = (unique_readings(sensor_readings).select("id", "device_id", "recorded_at")
                .withColumn("bucket", F.floor(F.col("id") / F.lit(id_bucket))))
    seen = running_agg(readings, ["device_id"], "bucket", ["id"], "recorded_at", "seen_max", "max", inclusive=False)
    late = F.col("seen_max") > F.col("recorded_at")
    lateness = F.floor((F.unix_micros("seen_max") - F.unix_micros("recorded_at")) / F.lit(_MICROS_PER_MINUTE))
    return (seen.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.count(F.when(late, 1)).alias("late"),
                 F.coalesce(F.max(F.when(late, lateness)), F.lit(0)).cast("bigint").alias("max_lateness_minutes")))


def late_reading_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: readings, how many arrived after newer readings, and the worst lateness."""
    return build_late_reading_report(read_table(spark, base_dir, "sensor_readings"))
