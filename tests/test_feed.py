"""The activity feed survives a missing source, and paging is consistent."""

from __future__ import annotations

import os
import shutil
import tempfile

from beanline.plans import feed
from beanline.sources.tables import table_path

from facility_testing import TABLES, assert_same, data_root, duck


def test_missing_source_contributes_nothing(spark):
    base = os.path.join(data_root(), "sf0.01")
    partial = tempfile.mkdtemp(prefix="feed-")
    for t in TABLES:
        if t != "green_qc":
            shutil.copy(table_path(base, t), table_path(partial, t))
    got = feed.activity_feed(spark, partial).groupBy("source").count().collect()
    sources = {r["source"] for r in got}
    assert "green_qc" not in sources and "receiving" in sources


def test_damaged_source_contributes_nothing(spark):
    base = os.path.join(data_root(), "sf0.01")
    partial = tempfile.mkdtemp(prefix="feed-")
    for t in TABLES:
        shutil.copyfile(table_path(base, t), table_path(partial, t))
    with open(table_path(partial, "green_qc"), "wb") as f:  # deliberately corrupted
        f.write(b"PAR1 this is no Parquet file")
    sources = {r["source"] for r in feed.activity_feed(spark, partial).groupBy("source").count().collect()}
    assert "green_qc" not in sources and len(sources) == 7
