"""Streaming jobs end with the same rows as their batch twins, also across a stop and restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from beanline.plans import gates, sensors
from beanline.sources import read_table
from beanline.streaming import gates as gate_stream
from beanline.streaming import sensors as sensor_stream

from facility_testing import data_root, rows_of_spark


def _split_by_id(table_file: str, out_dir: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in arrival (id) order, returning their paths."""
    t = pq.read_table(table_file).sort_by("id")
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _base():
    return os.path.join(data_root(), "sf0.01")


def _late_and_repeated(spark, start, files_at_once=2):
    """Run a sensor stream over four files, the oldest one last and one of them twice, with a restart."""
    work = tempfile.mkdtemp(prefix="sensors-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = _split_by_id(os.path.join(_base(), "sensor_readings.parquet"), staged, 4)
    shutil.copy(files[2], os.path.join(staged, "again.parquet"))
    paths = sensor_stream.StreamPaths(source, *(os.path.join(work, name) for name in ("log", "result", "checkpoint")))
    for part in (files[1:], [os.path.join(staged, "again.parquet"), files[0]]):
        for f in part:
            os.replace(f, os.path.join(source, os.path.basename(f)))
        start(spark, paths, max_files_per_trigger=files_at_once).awaitTermination()
    return paths.result


def test_ingest_keeps_every_reading_once(spark):
    result = _late_and_repeated(spark, sensor_stream.start_ingest)
    batch = sensors.sensor_ingest_validation(spark, _base())
    assert rows_of_spark(sensor_stream.read_accepted(spark, result)) == rows_of_spark(batch.where("valid").drop("valid", "reason"))
    assert rows_of_spark(sensor_stream.read_quarantine(spark, result)) == rows_of_spark(batch.where("not valid").drop("valid"))


def test_hourly_stats_stream_matches_batch(spark):
    result = _late_and_repeated(spark, sensor_stream.start_hourly_stats)
    assert rows_of_spark(sensor_stream.read_hourly_stats(spark, result)) == rows_of_spark(sensors.sensor_window_stats(spark, _base()))


def test_session_stream_matches_batch(spark):
    result = _late_and_repeated(spark, sensor_stream.start_device_sessions)
    assert rows_of_spark(sensor_stream.read_device_sessions(spark, result)) == rows_of_spark(sensors.device_sessions(spark, _base()))


def test_latest_reading_stream_matches_batch(spark):
    result = _late_and_repeated(spark, sensor_stream.start_latest_readings)
    assert rows_of_spark(sensor_stream.read_latest_readings(spark, result)) == rows_of_spark(sensors.latest_reading_per_device(spark, _base()))


def test_gate_stays_stream_matches_batch(spark):
    work = tempfile.mkdtemp(prefix="stays-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    staged = os.path.join(work, "staged")
    os.makedirs(staged)
    files = _split_by_id(os.path.join(_base(), "gate_scans.parquet"), staged, 4)
    paths = gate_stream.StayPaths(source, os.path.join(work, "scans"), os.path.join(work, "stays"),
                                  os.path.join(work, "ckpt"))
    receiving = read_table(spark, _base(), "receiving")
    for part in (files[:2], files[2:]):
        for f in part:
            os.replace(f, os.path.join(source, os.path.basename(f)))
        gate_stream.start_gate_stays(spark, receiving, paths, max_files_per_trigger=1).awaitTermination()
    streamed = gate_stream.read_stays(spark, paths.stays)
    assert rows_of_spark(streamed) == rows_of_spark(gates.gate_stays(spark, _base()))
