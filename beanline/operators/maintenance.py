"""Bulk table maintenance built from joins: each operator takes the current table and a change
set and returns the next table, to be written as a new snapshot. Keys are matched exactly."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Next table: every change row (``action`` 'inserted' for a new key, 'updated' for a key the
    target had) plus the target rows whose key the change set does not touch ('kept').
    Both inputs must hold one row per key."""
    keys = list(keys)
    known = target.select(*keys).withColumn("__known", F.lit(True))
    changed = (changes.join(known, keys, "left")
               .withColumn("action", F.when(F.col("__known"), "updated").otherwise("inserted"))
               .drop("__known"))
    kept = target.join(changes.select(*keys), keys, "left_anti").withColumn("action", F.lit("kept"))
    return changed.unionByName(kept)


def patch(target: DataFrame, patches: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Next table: for target rows with a patch row of the same key, each of ``columns`` takes the
    patch value unless it is null (null means keep); ``changed`` marks the patched rows."""
    keys = list(keys)
    p = patches.select(*keys, *[F.col(c).alias(f"__p_{c}") for c in columns]).withColumn("__patched", F.lit(True))
    joined = target.join(p, keys, "left")
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(f"__p_{c}"), F.col(c)))
    return (joined.withColumn("changed", F.coalesce("__patched", F.lit(False)))
            .drop("__patched", *[f"__p_{c}" for c in columns]))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Next table: the target plus the rows whose key it lacks."""
    return target.unionByName(rows.join(target.select(*keys), list(keys), "left_anti"), allowMissingColumns=True)


def replace_children(target: DataFrame, children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Next table: for every parent in ``parents`` (by ``key``) its rows in ``children`` and no others,
    the target's rows for all other parents."""
    return target.join(parents.select(key).distinct(), key, "left_anti").unionByName(children, allowMissingColumns=True)
