"""Office stock ledger jobs: running balance per item, daily stock report and recomputed stock
levels. Stock items are heavily skewed (a few items carry most movements), so the running balance
uses the bucketed scan in :mod:`beanline.operators.scan` instead of one window partition per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions import date_lit, strip_ws
from beanline.operators import running_agg
from beanline.sources import read_table

BALANCE_TYPE = "decimal(28,4)"


def signed_moves(ledger_moves: DataFrame) -> DataFrame:
    """Movements with ``movement`` (IN/OUT normalised) and ``signed`` quantity: +IN, -OUT, 0 else."""
    movement = F.upper(strip_ws("movementType"))
    q = F.col("quantity")
    return (ledger_moves.withColumn("movement", movement)
            .withColumn("signed", F.when(F.col("movement") == "IN", q)
                        .when(F.col("movement") == "OUT", -q).otherwise(F.lit(0).cast("decimal(18,4)"))))


def build_ledger_running_balance(ledger_moves: DataFrame) -> DataFrame:
    moves = signed_moves(ledger_moves)
    order = [F.col("transactionDate"), F.col("importSortOrder").asc_nulls_last(), F.col("id")]
    with_balance = running_agg(moves, ["itemId"], "transactionDate", order, "signed", "balance", "sum")
    return with_balance.select("id", "itemId", "transactionDate", "movement", "quantity",
                               F.col("balance").cast(BALANCE_TYPE).alias("balance"))


def ledger_running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ledger movement with the item's balance after it."""
    return build_ledger_running_balance(read_table(spark, base_dir, "ledger_moves"))


def build_ledger_daily_report(ledger_moves: DataFrame, start_date, end_date) -> DataFrame:
    moves = signed_moves(ledger_moves)
    start, end = date_lit(start_date), date_lit(end_date)
    d = F.col("transactionDate")
    per_item = moves.groupBy("itemId").agg(
        F.coalesce(F.sum(F.when(d < start, F.col("signed"))), F.lit(0)).alias("opening_start"))
    daily = (moves.where(d.between(start, end))
             .groupBy("itemId", F.col("transactionDate").alias("day"))
             .agg(F.sum(F.when(F.col("movement") == "IN", F.col("quantity"))).alias("qty_in"),
                  F.sum(F.when(F.col("movement") == "OUT", F.col("quantity"))).alias("qty_out")))
    # Every item gets every day of the range: the calendar is generated per item row, no join.
    spine = per_item.withColumn("day", F.explode(F.sequence(start, end)))
    before = Window.partitionBy("itemId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(BALANCE_TYPE)
    report = (spine.join(daily, ["itemId", "day"], "left")
              .withColumn("qty_in", F.coalesce(F.col("qty_in").cast(BALANCE_TYPE), zero))
              .withColumn("qty_out", F.coalesce(F.col("qty_out").cast(BALANCE_TYPE), zero))
              .withColumn("opening", (F.col("opening_start")
                                      + F.coalesce(F.sum(F.col("qty_in") - F.col("qty_out")).over(before), zero))
                          .cast(BALANCE_TYPE)))
    return report.select("itemId", "day", "opening", "qty_in", "qty_out",
                         (F.col("opening") + F.col("qty_in") - F.col("qty_out")).cast(BALANCE_TYPE).alias("closing"))


def ledger_daily_report(spark: SparkSession, base_dir: str, start_date: str = "2026-06-01",
                        end_date: str = "2026-06-30") -> DataFrame:
    """Per item and day of a range: opening balance, quantities in and out, closing balance."""
    return build_ledger_daily_report(read_table(spark, base_dir, "ledger_moves"), start_date, end_date)


def build_item_stock_levels(ledger_moves: DataFrame, as_of_date) -> DataFrame:
    moves = signed_moves(ledger_moves)
    upto = F.col("transactionDate") <= date_lit(as_of_date)
    levels = moves.groupBy("itemId").agg(
        F.coalesce(F.sum(F.when(upto, F.col("signed"))), F.lit(0)).cast(BALANCE_TYPE).alias("stock"),
        F.count(F.when(upto, 1)).alias("movements"),
        F.max(F.when(upto, F.col("transactionDate"))).alias("last_movement"))
    return levels.withColumn("negative", F.col("stock") < 0)


def item_stock_levels(spark: SparkSession, base_dir: str, as_of_date: str = "2026-06-30") -> DataFrame:
    """Recomputed stock per item as of a date, items below zero flagged."""
    return build_item_stock_levels(read_table(spark, base_dir, "ledger_moves"), as_of_date)


def refresh_cached_stock(items: DataFrame, levels: DataFrame, key: str = "itemId",
                         cached: str = "currentStock") -> DataFrame:
    """Next item table: ``cached`` replaced by the recomputed stock for items that have movements
    (items without movements keep their value); adds ``stock_changed`` for the rows that moved."""
    new = levels.select(F.col(key), F.col("stock").alias("__stock"))
    joined = items.join(new, key, "left")
    changed = F.col("__stock").isNotNull() & ~F.col(cached).cast(BALANCE_TYPE).eqNullSafe(F.col("__stock"))
    return (joined.withColumn("stock_changed", changed)
            .withColumn(cached, F.when(F.col("__stock").isNotNull(), F.col("__stock").cast(BALANCE_TYPE))
                        .otherwise(F.col(cached).cast(BALANCE_TYPE)))
            .drop("__stock"))
