"""Writers for table snapshots and side outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from beanline.session import checkpoint_root


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a complete new Parquet snapshot at ``path`` (which must not exist yet) and
    return the path. Bulk maintenance jobs produce the next version of a table this way instead of
    changing files in place, so a failed write never leaves a half-updated table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def intermediate_folder(spark, label: str) -> str:
    """Path of a new folder below the shared checkpoint folder, named by no other call."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def write_intermediate(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, write it as Parquet to a new shared folder and return a reader of it.

    It cuts the lineage of iterative jobs and keeps results that several later steps read. The
    files survive the loss of an executor; they stay until the checkpoint folder is cleaned."""
    path = intermediate_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
