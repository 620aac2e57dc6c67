"""End of drying: requests close the open stays of their batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions import parse_local_datetime, strip_ws
from beanline.operators import replay
from beanline.plans.common import distinct_batches
from beanline.plans.gates import gate_stays, is_drying
from beanline.sources import read_member, read_table

_VERDICT = "struct<station: string, entered: bigint, reason: string>"


def _close_newest(still_open: list[dict] | None, request: dict) -> tuple[list[dict], dict]:
    """A request ends the stay that began last, unless it names an earlier time than that."""
    stays = (request["open_stays"] or []) if still_open is None else still_open
    if not stays:
        return stays, {"reason": "no open stay"}
    if request["ended"] < stays[0]["entered"]:
        return stays, {"reason": "ends before it began"}
    return stays[1:], {"station": stays[0]["station"], "entered": stays[0]["entered"]}


def build_finish_stays(requests: DataFrame, stays: DataFrame, receiving: DataFrame) -> DataFrame:
    """Every request with the drying stay that it closes, or the ``reason`` why it closes none: its time is
    missing, unreadable or later than the request itself, its batch is unknown or dries nowhere, or
    drying began later. Requests count in the order of time, then id, and each closes one stay."""
    batches = distinct_batches(receiving).select(F.upper("batchNumber").alias("known"), F.col("batchNumber").alias("batch"))
    # A batch has one open stay in each area at most, so its list is short.
    open_stays = (stays.where(is_drying(F.col("station")) & F.col("exited_at").isNull()).groupBy(F.col("batchNumber").alias("batch"))
                  .agg(F.sort_array(F.collect_list(F.struct(F.unix_micros("entered_at").alias("entered"), "station")), asc=False).alias("open_stays")))
    asked = (requests.select("id", "requested_at", strip_ws("batchNumber").alias("batchNumber"), parse_local_datetime(F.col("exited_at")).alias("exited_at"))
             .join(batches, F.upper("batchNumber") == F.col("known"), "left").drop("known"))
    flaw = (F.when(F.col("exited_at").isNull(), "no readable time").when(F.col("exited_at") > F.col("requested_at"), "time in the future")
            .when(F.col("batch").isNull(), "unknown batch"))
    asked = asked.withColumn("flaw", flaw)
    valid = asked.where("flaw IS NULL").select("id", "requested_at", "batch", F.unix_micros("exited_at").alias("ended")).join(open_stays, "batch", "left")
    judged = replay(valid, "batch", ["requested_at", "id"], _close_newest, "verdict", _VERDICT).select("id", "verdict")
    reason = F.coalesce("flaw", "verdict.reason")
    return asked.join(judged, "id", "left").select(
        "id", "requested_at", F.coalesce("batch", "batchNumber").alias("batchNumber"), "exited_at", "verdict.station", F.timestamp_micros("verdict.entered").alias("entered_at"),
        F.when(reason.isNull(), "closed").otherwise("rejected").alias("status"), reason.alias("reason"))


def finish_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """All requests to end a batch's drying, applied in order or rejected with a reason."""
    return build_finish_stays(read_member(spark, base_dir, "requests", "finish_requests"), gate_stays(spark, base_dir), read_table(spark, base_dir, "receiving"))


def closed_stays(stays: DataFrame, finishes: DataFrame) -> DataFrame:
    """The stays after all requests: those closed have their time of exit."""
    keys = ["batchNumber", "station", "entered_at"]
    done = finishes.where("status = 'closed'").select(*keys, F.col("exited_at").alias("finished_at"))
    return stays.join(done, keys, "left").withColumn("exited_at", F.coalesce("exited_at", "finished_at")).select(*stays.columns)
