"""Test helpers: a local Spark session, the table folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
import datetime as dt

import duckdb
import pandas as pd

from beanline.session import build_session
from beanline.sources import SCHEMAS

TABLES = ["farmers", "receiving", "cherry_qc", "preprocessing", "weight_measurements", "gate_scans",
          "sensor_readings", "dry_mill_events", "green_stock", "green_qc", "batch_merges", "ledger_moves", "facility", "trade"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def make_session():
    scratch = tempfile.mkdtemp(prefix="beanline-test-")
    session = build_session("beanline-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return session


def rows(spark, table, *values):
    """A DataFrame like ``table`` of dicts; columns that a dict leaves out are null."""
    kind = spark.createDataFrame([], SCHEMAS[table]).schema
    return spark.createDataFrame([tuple(v.get(c) for c in kind.names) for v in values], kind)


def member(spark, table, name, *values):
    """The same for one of the small tables that share the file of ``table``."""
    kind = spark.createDataFrame([], SCHEMAS[table]).schema[name].dataType
    return spark.createDataFrame([tuple(v.get(c) for c in kind.names) for v in values], kind)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if hasattr(v, "asDict"):  # struct values compare as field -> value, like DuckDB structs
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", round(v, 2))
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return (type(v).__name__, v if v is not None else "")
    return repr(tuple(k(v) for v in row))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_sort_key)


def assert_same(spark_df, con, sql: str):
    names, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, bad[:3]
