"""Facility dashboard jobs: period KPIs per coffee type, month-over-month running series, farmer
KPIs and contributions, ripeness averages and the cherry-to-green yield.

Every fact is reduced to a handful of rows per day or per type with partial (map-side) aggregation
before anything else happens, so the windows that build running series work on at most a few
hundred rows per type whatever the size of the fact tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions import blank_to_null, coffee_type, local_date, nonneg_weight, round_half_up, to_instant, ts_lit
from beanline.functions.core import LOCAL_OFFSET_HOURS
from beanline.plans.common import batch_price, distinct_batches, typed_batches
from beanline.sources import read_member, read_table

COFFEE_TYPES = ("Arabica", "Robusta")


def _type_spine(spark: SparkSession, extra: dict | None = None) -> DataFrame:
    cols = [F.explode(F.array(*[F.lit(t) for t in COFFEE_TYPES])).alias("type")]
    df = spark.range(1).select(*cols)
    for name, values in (extra or {}).items():
        df = df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return df


def _local_day_bounds(first: dt.date, last: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants [start, end) covering local days first..last, for filters the Parquet scan
    can use to skip row groups."""
    offset = dt.timedelta(hours=LOCAL_OFFSET_HOURS)
    start = dt.datetime.combine(first, dt.time(), dt.timezone.utc) - offset
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc) - offset
    return start, end


# ---------------------------------------------------------------------------------------------
# dashboard_kpis


def build_dashboard_kpis(receiving: DataFrame, cherry_qc: DataFrame, preprocessing: DataFrame,
                         cur_start, cur_end, prev_start, prev_end) -> DataFrame:
    spark = receiving.sparkSession
    periods = {"current": (ts_lit(cur_start), ts_lit(cur_end)), "previous": (ts_lit(prev_start), ts_lit(prev_end))}
    lo = min(to_instant(cur_start), to_instant(prev_start))
    hi = max(to_instant(cur_end), to_instant(prev_end))

    def period_of(ts: str) -> F.Column:
        tags = F.array(*[F.when(F.col(ts).between(a, b), F.lit(name)) for name, (a, b) in periods.items()])
        return F.explode(F.filter(tags, lambda x: x.isNotNull()))

    typed = typed_batches(receiving)
    in_range = typed.where(F.col("receivingDate").between(F.lit(lo), F.lit(hi)))
    batch_rows = (in_range.select("batchNumber", "ctype", "weight", "receivingDate").join(batch_price(cherry_qc), "batchNumber", "left")
                  .select("ctype", "price", nonneg_weight("weight").alias("w"), period_of("receivingDate").alias("period"))
                  .groupBy("ctype", "period")
                  .agg(F.count(F.lit(1)).alias("batches"),
                       F.sum("w").alias("weight"),
                       F.sum(F.when(F.col("price").isNotNull(), F.col("w") * F.col("price"))).alias("cost"),
                       F.avg("price").alias("avg_price")))
    processed = (preprocessing.where(F.col("processingDate").between(F.lit(lo), F.lit(hi)))
                 .join(typed.select("batchNumber", "ctype"), "batchNumber")
                 .select("ctype", F.coalesce("weightProcessed", F.lit(0.0)).alias("wp"),
                         period_of("processingDate").alias("period"))
                 .groupBy("ctype", "period").agg(F.sum("wp").alias("processed_weight")))
    spine = _type_spine(spark, {"period": ("current", "previous")}).withColumnRenamed("type", "ctype")
    return (spine.join(batch_rows, ["ctype", "period"], "left").join(processed, ["ctype", "period"], "left")
            .select(F.col("ctype").alias("type"), "period",
                    F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
                    F.coalesce("weight", F.lit(0.0)).alias("weight"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost"),
                    round_half_up("avg_price", 1).alias("avg_price"),
                    F.coalesce("processed_weight", F.lit(0.0)).alias("processed_weight")))


def dashboard_kpis(spark: SparkSession, base_dir: str,
                   cur_start: str = "2026-06-01 00:00:00", cur_end: str = "2026-06-30 23:59:59.999999",
                   prev_start: str = "2026-05-01 00:00:00", prev_end: str = "2026-05-31 23:59:59.999999") -> DataFrame:
    """Dashboard scalars per coffee type for a current and a previous period (inclusive instants):
    batches, received weight, cherry cost, average price and processed weight."""
    return build_dashboard_kpis(read_table(spark, base_dir, "receiving"), read_table(spark, base_dir, "cherry_qc"),
                                read_table(spark, base_dir, "preprocessing"),
                                cur_start, cur_end, prev_start, prev_end)


# ---------------------------------------------------------------------------------------------
# month-over-month running series


def _month_bounds(month: str | dt.date) -> tuple[dt.date, dt.date, dt.date, dt.date]:
    m = dt.date.fromisoformat(month) if isinstance(month, str) else month
    m_start = m.replace(day=1)
    m_end = (m_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    p_end = m_start - dt.timedelta(days=1)
    return m_start, m_end, p_end.replace(day=1), p_end


def _running_by_day(daily: DataFrame, month: str, measures: dict[str, str]) -> DataFrame:
    """Running sums of ``measures`` (output name -> daily column) per type over every day of the
    month and the previous month, previous values aligned by day of month.

    ``daily`` holds (type, day, measure...) rows, already reduced to one per type and day."""
    spark = daily.sparkSession
    m_start, m_end, p_start, p_end = _month_bounds(month)
    # calendar of both months for both coffee types (at most 124 rows), made by two explodes
    spine = _type_spine(spark).withColumn("day", F.explode(F.sequence(F.lit(p_start), F.lit(m_end))))
    month_key = F.trunc("day", "month")
    run = Window.partitionBy("type", month_key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = spine.join(daily, ["type", "day"], "left")
    for out, col in measures.items():
        running = running.withColumn(out, F.sum(F.coalesce(col, F.lit(0))).over(run))
    running = running.withColumn("day_of_month", F.dayofmonth("day"))
    current = running.where(F.col("day") >= F.lit(m_start))
    previous = running.where(F.col("day") <= F.lit(p_end)).select(
        "type", "day_of_month", *[F.col(out).alias(out + "_prev") for out in measures])
    return current.join(previous, ["type", "day_of_month"], "left")


def build_running_received_weight(receiving: DataFrame, month: str) -> DataFrame:
    m_start, m_end, p_start, _ = _month_bounds(month)
    lo, hi = _local_day_bounds(p_start, m_end)
    daily = (typed_batches(receiving.where((F.col("receivingDate") >= F.lit(lo)) & (F.col("receivingDate") < F.lit(hi))))
             .groupBy(F.col("ctype").alias("type"), local_date("receivingDate").alias("day"))
             .agg(F.sum(nonneg_weight("weight")).alias("w")))
    running = _running_by_day(daily, month, {"cum": "w"})
    return running.select("type", "day", F.col("day_of_month").cast("int").alias("day_of_month"),
                          F.col("cum").cast("double").alias("cum_current"),
                          F.col("cum_prev").cast("double").alias("cum_previous"))


def running_received_weight(spark: SparkSession, base_dir: str, month: str = "2026-03-01") -> DataFrame:
    """Daily running received weight per coffee type for a month beside the previous month."""
    return build_running_received_weight(read_table(spark, base_dir, "receiving"), month)


def build_running_price_average(receiving: DataFrame, cherry_qc: DataFrame, month: str) -> DataFrame:
    m_start, m_end, p_start, _ = _month_bounds(month)
    lo, hi = _local_day_bounds(p_start, m_end)
    batches = typed_batches(receiving.where((F.col("receivingDate") >= F.lit(lo)) & (F.col("receivingDate") < F.lit(hi))))
    daily = (batches.select("batchNumber", "ctype", "receivingDate").join(batch_price(cherry_qc), "batchNumber")
             .groupBy(F.col("ctype").alias("type"), local_date("receivingDate").alias("day"))
             .agg(F.sum("price").alias("p"), F.count(F.lit(1)).alias("n")))
    running = _running_by_day(daily, month, {"sp": "p", "np": "n"})

    def mean(s: str, n: str) -> F.Column:
        return F.when(F.col(n) > 0, F.col(s) / F.col(n)).otherwise(F.lit(0.0))

    return running.select(
        "type", "day", F.col("day_of_month").cast("int").alias("day_of_month"),
        round_half_up(mean("sp", "np"), 2).alias("avg_current"),
        F.when(F.col("np_prev").isNotNull(), round_half_up(mean("sp_prev", "np_prev"), 2)).alias("avg_previous"))


def running_price_average(spark: SparkSession, base_dir: str, month: str = "2026-03-01") -> DataFrame:
    """Daily running mean cherry price per coffee type for a month beside the previous month."""
    return build_running_price_average(read_table(spark, base_dir, "receiving"),
                                       read_table(spark, base_dir, "cherry_qc"), month)


RUNNING_METRICS = ("cherry_cost", "processed_weight", "produced_weight")


def build_dashboard_running_series(receiving: DataFrame, cherry_qc: DataFrame, preprocessing: DataFrame,
                                   green_stock: DataFrame, month: str) -> DataFrame:
    _, m_end, p_start, _ = _month_bounds(month)
    lo, hi = _local_day_bounds(p_start, m_end)

    def in_months(df: DataFrame, ts: str) -> DataFrame:
        return df.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi))).withColumn("day", local_date(ts))

    def amounts(df: DataFrame, metric: str, kind: str, amount: F.Column) -> DataFrame:
        """Daily sums of one metric; the other metrics' columns stay null."""
        return (df.groupBy(F.col(kind).alias("type"), "day").agg(F.sum(amount).alias("amount"))
                .select("type", "day", *[(F.col("amount") if m == metric else F.lit(None).cast("double")).alias(m)
                                         for m in RUNNING_METRICS]))

    bought = typed_batches(in_months(receiving, "receivingDate")).drop("price").join(batch_price(cherry_qc), "batchNumber")
    cost = amounts(bought, "cherry_cost", "ctype",
                   nonneg_weight("weight") * F.col("price"))
    cherries = (typed_batches(receiving.where(~F.col("merged") & (F.col("commodityType") == "Cherry")))
                .where((F.col("weight") > 0) & (F.col("totalBags") > 0))
                .select("batchNumber", "ctype", "weight", "totalBags"))
    bags = in_months(preprocessing, "processingDate").where(F.col("bagsProcessed") > 0)
    processed = amounts(bags.select("batchNumber", "day", "bagsProcessed").join(cherries, "batchNumber"),
                        "processed_weight", "ctype", F.col("bagsProcessed") * F.col("weight") / F.col("totalBags"))
    lots = in_months(green_stock, "storedDate").withColumn("ctype", coffee_type("type"))
    produced = amounts(lots.where(F.col("ctype").isin(*COFFEE_TYPES)), "produced_weight", "ctype", F.col("weight"))

    daily = (cost.union(processed).union(produced).groupBy("type", "day")
             .agg(*[F.sum(m).alias(m) for m in RUNNING_METRICS]))
    running = _running_by_day(daily, month, {f"cum_{m}": m for m in RUNNING_METRICS})
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"cum_{m}").cast("double").alias("current"),
                                        F.col(f"cum_{m}_prev").cast("double").alias("previous"))
                               for m in RUNNING_METRICS]))
    return (running.select("type", "day", F.col("day_of_month").cast("int").alias("day_of_month"), each.alias("r"))
            .select("r.metric", "type", "day", "day_of_month", F.col("r.current").alias("cum_current"),
                    F.col("r.previous").alias("cum_previous")))


def dashboard_running_series(spark: SparkSession, base_dir: str, month: str = "2026-03-01") -> DataFrame:
    """Daily running cherry cost, processed weight and stored green-bean weight per coffee type for a
    month beside the previous month. Processed weight is the share of a batch's bags that was
    processed; merged batches are left out, since their members count already."""
    return build_dashboard_running_series(
        read_table(spark, base_dir, "receiving"), read_table(spark, base_dir, "cherry_qc"),
        read_table(spark, base_dir, "preprocessing"), read_table(spark, base_dir, "green_stock"), month)


# ---------------------------------------------------------------------------------------------
# cumulative_achievement


def build_cumulative_achievement(target_metrics: DataFrame, green_stock: DataFrame, start: str, end: str) -> DataFrame:
    first, last = F.lit(dt.date.fromisoformat(start)), F.lit(dt.date.fromisoformat(end))

    def referenced(df: DataFrame) -> DataFrame:
        return df.withColumn("referenceNumber", F.upper(blank_to_null("referenceNumber"))).where("referenceNumber IS NOT NULL")

    targets = (referenced(target_metrics)
               .where((F.col("metric") == "Total Weight Produced") & F.col("startDate").between(first, last))
               .groupBy("referenceNumber").agg(F.sum(F.coalesce("targetValue", F.lit(0.0))).alias("target")))
    # Weight stored outside the period counts for nothing, but its reference is known.
    day = local_date("storedDate")
    daily = (referenced(green_stock).groupBy("referenceNumber", F.when(day.between(first, last), day).alias("day"))
             .agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("stored")))
    days = (targets.join(daily.select("referenceNumber"), "referenceNumber", "left_semi")
            .withColumn("day", F.explode(F.sequence(first, last))))
    so_far = Window.partitionBy("referenceNumber").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    achieved = F.sum(F.coalesce("stored", F.lit(0.0))).over(so_far)
    return (days.join(daily, ["referenceNumber", "day"], "left").withColumn("achieved", achieved)
            .select("referenceNumber", "day", "achieved",
                    F.when(F.col("target") != 0, round_half_up(F.lit(100.0) * F.col("achieved") / F.col("target"), 2))
                    .otherwise(F.lit(0.0)).alias("achievement_pct")))


def cumulative_achievement(spark: SparkSession, base_dir: str, start: str = "2026-01-01",
                           end: str = "2026-06-30") -> DataFrame:
    """Running percentage of each reference number's production target reached, for every day of a period."""
    return build_cumulative_achievement(read_member(spark, base_dir, "facility", "target_metrics"),
                                        read_table(spark, base_dir, "green_stock"), start, end)


# ---------------------------------------------------------------------------------------------
# farmer_kpis and farmer_contribution


def build_farmer_kpis(farmers: DataFrame) -> DataFrame:
    ft = F.col("farmType")
    aggs = []
    for t in COFFEE_TYPES:
        aggs.append(F.sum(F.when(ft.isin(t, "Mix", "Mixed"), F.col("isActive"))).alias(f"active_{t}"))
        aggs.append(F.sum(F.when((ft == t) & (F.col("isActive") == 1), F.coalesce("farmerLandArea", F.lit(0.0))))
                    .alias(f"land_{t}"))
    totals = farmers.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(t).alias("type"), F.col(f"active_{t}").alias("a"), F.col(f"land_{t}").alias("l"))
        for t in COFFEE_TYPES]))
    return (totals.select(stacked.alias("r"))
            .select(F.col("r.type").alias("type"),
                    F.coalesce("r.a", F.lit(0)).cast("bigint").alias("active_farmers"),
                    F.coalesce("r.l", F.lit(0.0)).cast("double").alias("land_area")))


def farmer_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active farmers and land area per coffee type; mixed farms count for both types."""
    return build_farmer_kpis(read_table(spark, base_dir, "farmers"))


def build_farmer_contribution(receiving: DataFrame, farmers: DataFrame, start, end) -> DataFrame:
    in_range = (receiving.where(F.col("receivingDate").between(ts_lit(start), ts_lit(end))))
    per_farmer = (distinct_batches(in_range)
                  .groupBy("farmerID").agg(F.sum(nonneg_weight("weight")).alias("weight")))
    # Two scalar sub-queries over the (small) per-farmer totals; Spark computes each once.
    total = per_farmer.select(F.sum("weight")).scalar()
    attributed = per_farmer.where(F.col("farmerID").isNotNull()).select(F.sum("weight")).scalar()
    names = farmers.select("farmerID", "farmerName")
    return (per_farmer.join(names, "farmerID", "left")
            .select("farmerID", "farmerName", "weight",
                    F.when(total != 0, round_half_up(F.lit(100.0) * F.col("weight") / total, 2)).alias("share_pct"),
                    F.greatest(total - F.coalesce(attributed, F.lit(0.0)), F.lit(0.0)).alias("unattributed")))


def farmer_contribution(spark: SparkSession, base_dir: str, start: str = "2026-01-01 00:00:00",
                        end: str = "2026-06-30 23:59:59.999999") -> DataFrame:
    """Each farmer's share of the weight received in a period, unattributed remainder beside it."""
    return build_farmer_contribution(read_table(spark, base_dir, "receiving"), read_table(spark, base_dir, "farmers"),
                                     start, end)


# ---------------------------------------------------------------------------------------------
# daily_ripeness_average

RIPENESS = {"unripe": "unripePercentage", "semiripe": "semiripePercentage",
            "ripe": "ripePercentage", "overripe": "overripePercentage"}


def build_daily_ripeness_average(cherry_qc: DataFrame) -> DataFrame:
    per_batch = (cherry_qc.groupBy("batchNumber")
                 .agg(F.min("qcDate").alias("first_qc"), *[F.avg(c).alias(k) for k, c in RIPENESS.items()])
                 .where(F.col("first_qc").isNotNull()))
    return (per_batch.groupBy(local_date("first_qc").alias("day"))
            .agg(F.count(F.lit(1)).alias("batches"), *[round_half_up(F.avg(k), 2).alias(k) for k in RIPENESS]))


def daily_ripeness_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average ripeness percentages per day, as the average of per-batch averages."""
    return build_daily_ripeness_average(read_table(spark, base_dir, "cherry_qc"))


# ---------------------------------------------------------------------------------------------
# stage_yield


def build_stage_yield(receiving: DataFrame, green_stock: DataFrame, start, end) -> DataFrame:
    received = (typed_batches(receiving.where(F.col("receivingDate").between(ts_lit(start), ts_lit(end))))
                .groupBy(F.col("ctype").alias("type")).agg(F.sum(nonneg_weight("weight")).alias("received_weight")))
    stored = (green_stock.where(F.col("storedDate").between(ts_lit(start), ts_lit(end)))
              .withColumn("type", coffee_type("type")).where(F.col("type").isin(*COFFEE_TYPES))
              .groupBy("type").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("stored_weight")))
    both = received.join(stored, "type", "full")
    rw = F.coalesce("received_weight", F.lit(0.0))
    sw = F.coalesce("stored_weight", F.lit(0.0))
    return both.select("type", rw.alias("received_weight"), sw.alias("stored_weight"),
                       F.when(rw != 0, round_half_up(F.lit(100.0) * sw / rw, 2)).alias("yield_pct"))


def stage_yield(spark: SparkSession, base_dir: str, start: str = "2025-01-01 00:00:00",
                end: str = "2026-12-31 23:59:59.999999") -> DataFrame:
    """Percent yield from received cherry to stored green bean per coffee type over a period."""
    return build_stage_yield(read_table(spark, base_dir, "receiving"), read_table(spark, base_dir, "green_stock"),
                             start, end)
