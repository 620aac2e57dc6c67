"""The bucketed scans must give the same answer whatever the bucket size: small buckets force
many carries across bucket edges."""

from __future__ import annotations

import os

from beanline.plans import reference_sql, sensors
from beanline.sources import read_table

from facility_testing import assert_same, data_root, duck


def test_late_readings_with_tiny_id_buckets(spark):
    base = os.path.join(data_root(), "sf0.01")
    df = sensors.build_late_reading_report(read_table(spark, base, "sensor_readings"), id_bucket=97)
    assert_same(df, duck(base), reference_sql("late_reading_report"))


def test_sessions_across_hours(spark):
    """Gaps of just under and just over half an hour, within an hour and at its edges; one copy of a reading."""
    minutes = [0, 29, 58, 61, 90, 121, 150, 180, 200]
    rows = [(i, "a", f"2026-01-01 {m // 60:02d}:{m % 60:02d}:00") for i, m in enumerate(minutes)] + [(3, "a", "2026-01-01 01:01:00"), (99, "b", "2026-01-01 00:10:00")]
    df = spark.createDataFrame(rows, "id BIGINT, device_id STRING, at STRING").selectExpr("id", "device_id", "CAST(at AS TIMESTAMP) AS recorded_at")
    got = sensors.build_device_sessions(df).selectExpr("device_id", "date_format(session_start, 'HH:mm')", "date_format(session_end, 'HH:mm')", "readings")
    assert sorted(map(tuple, got.collect())) == [("a", "00:00", "02:00", 5), ("a", "02:01", "03:00", 2), ("a", "03:00", "03:50", 2), ("b", "00:10", "00:40", 1)]


def test_approximate_daily_traffic_is_close(spark):
    from beanline.plans import gates
    base = os.path.join(data_root(), "sf0.01")
    approx = {(r.day, r.scanner): (r.scans, r.tags_approx) for r in gates.daily_gate_traffic_approx(spark, base).collect()}
    exact = duck(base).execute(reference_sql("valid_scans")).df()
    exact["day"] = (exact["created_at"].dt.tz_convert("UTC").dt.tz_localize(None) + __import__("pandas").Timedelta(hours=8)).dt.date
    counts = exact.groupby(["day", "scanner"]).agg(scans=("id", "size"), tags=("tag", "nunique"))
    assert len(counts) == len(approx)
    for (day, scanner), row in counts.iterrows():
        scans, est = approx[(day, scanner)]
        assert scans == row.scans
        if row.tags < 20:
            assert est == row.tags
        else:
            assert abs(est - row.tags) <= 0.05 * row.tags


def test_previous_value_across_buckets(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from beanline.operators import previous_value
    rows = [(k, i, (i * 37) % 11) for k in ("a", "b") for i in range(40)]
    df = spark.createDataFrame(rows, "k STRING, t INT, v INT").withColumn("bucket", F.floor(F.col("t") / 7))
    got = previous_value(df, ["k"], "bucket", ["t"], "v", "prev")
    w = Window.partitionBy("k").orderBy("t")
    want = df.withColumn("prev", F.lag("v").over(w))
    cols = ["k", "t", "v", "prev"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
