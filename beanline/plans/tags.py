"""Tag requests: give a tag to a batch, or take a batch's tag back, in the order of time.

A tag is on one batch at a time and a batch has one tag, so whether a request holds depends on earlier
requests for its tag and for its batch, and so on from tag to batch to tag. No single grouping sees all
that. Instead all requests are judged again and again, each time with the last verdicts on the others: how
long each batch keeps the tags that it got, then which requests find their tag free. A verdict is final
once those before it are, so the rounds end with the same result as one replay of all requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions import blank_to_null, strip_ws, tag
from beanline.operators import replay
from beanline.plans.common import distinct_batches
from beanline.sources import read_member, read_table, write_intermediate

ASSIGN, RELEASE = "assign", "release"
_FOREVER = (1 << 63) - 1


def _unmerged(receiving: DataFrame) -> DataFrame:
    return distinct_batches(receiving).where(~F.coalesce("merged", F.lit(False)))


def current_tags(receiving: DataFrame) -> DataFrame:
    """``batchNumber`` and ``tag`` of the batches that carry one now. Of several batches that are down
    for one tag, the one received last has it; batches merged into others have none."""
    carried = (_unmerged(receiving).where((F.col("currentAssign") == 1) & blank_to_null("rfid").isNotNull())
               .groupBy(tag("rfid").alias("tag")).agg(F.max(F.struct("receivingDate", "batchNumber")).alias("last")))
    return carried.select("last.batchNumber", "tag")


def _if_free(busy_until: int | None, request: dict) -> tuple[int | None, bool]:
    """A request gets its tag if no batch has it then, and keeps it until ``until``."""
    free = busy_until is None or busy_until <= request["place"]
    return (request["until"] if free else busy_until), free


def _judge(events: DataFrame) -> DataFrame:
    """``events`` with ``applied`` as it follows from the last verdicts on the other events."""
    by_batch = Window.partitionBy("batchNumber").orderBy("place")
    before, after = by_batch.rowsBetween(Window.unboundedPreceding, -1), by_batch.rowsBetween(1, Window.unboundedFollowing)
    done = lambda value: F.when(F.col("applied"), value)
    seen = (events.withColumn("held", F.last(done(F.struct("tag")), ignorenulls=True).over(before)["tag"])
            .withColumn("until", F.coalesce(F.first(done(F.col("place")), ignorenulls=True).over(after), F.lit(_FOREVER))))
    wanted = seen.where(F.col("tag").isNotNull() & ~F.col("held").eqNullSafe(F.col("tag"))).select("place", "tag", "until")
    free = replay(wanted, "tag", ["place"], _if_free, "free", "boolean").select("place", "free")
    holds = F.when(F.col("tag").isNull(), F.col("held").isNotNull()).otherwise(F.coalesce("free", F.lit(False)))
    return seen.join(free, "place", "left").select("place", "id", "batchNumber", "tag", "held", holds.alias("applied"), F.col("applied").alias("was"))


def build_tag_changes(receiving: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request with ``status`` (applied or rejected), the ``reason`` of a rejection and the tag
    that the batch gave up. Equal times count in the order of ids."""
    batches = _unmerged(receiving).select(F.upper("batchNumber").alias("known"), F.col("batchNumber").alias("batch"))
    asked = (requests.select("id", "requested_at", F.lower(strip_ws("action")).alias("action"), strip_ws("batchNumber").alias("batchNumber"),
                             F.when(tag("rfid") != "", tag("rfid")).alias("tag"))
             .join(batches, F.upper("batchNumber") == F.col("known"), "left"))
    flaw = (F.when(~F.coalesce(F.col("action").isin(ASSIGN, RELEASE), F.lit(False)), "unknown action").when(F.col("batch").isNull(), "unknown batch")
            .when((F.col("action") == ASSIGN) & F.col("tag").isNull(), "no tag given"))
    order = ["requested_at", "id"]
    asked = write_intermediate(asked.withColumn("flaw", flaw).repartitionByRange(*order).sortWithinPartitions(*order)
                               .withColumn("place", F.monotonically_increasing_id() + 1), "tag-requests")
    # What batches carry at the start comes first, below all places.
    start = current_tags(receiving).select((-1 - F.monotonically_increasing_id()).alias("place"), F.lit(None).cast("bigint").alias("id"), "batchNumber", "tag")
    valid = asked.where("flaw IS NULL").select("place", "id", F.col("batch").alias("batchNumber"), F.when(F.col("action") == ASSIGN, F.col("tag")).alias("tag"))
    events = write_intermediate(start.union(valid).withColumn("applied", F.lit(True)), "tag-events")
    while True:
        judged = write_intermediate(_judge(events), "tag-events")
        if judged.where("applied != was").isEmpty():
            break
        events = judged.drop("held", "was")
    verdicts = judged.where("id IS NOT NULL").select("place", "held", "applied")
    reason = F.coalesce("flaw", F.when(~F.col("applied"), F.when(F.col("action") == RELEASE, "batch has no tag")
                                       .when(F.col("held") == F.col("tag"), "batch has this tag").otherwise("tag in use")))
    return asked.join(verdicts, "place", "left").select(
        "id", "requested_at", "action", "batchNumber", "tag", F.when(reason.isNull(), "applied").otherwise("rejected").alias("status"),
        reason.alias("reason"), F.when(reason.isNull(), F.col("held")).alias("freed_tag"))


def next_tags(receiving: DataFrame, changes: DataFrame) -> DataFrame:
    """The receiving table after all applied requests. No tag is on two batches in it."""
    last = (changes.where("status = 'applied'").groupBy(F.upper("batchNumber").alias("_batch"))
            .agg(F.max_by(F.struct("action", "tag"), F.struct("requested_at", "id")).alias("_last")))
    carried = current_tags(receiving).select(F.col("batchNumber").alias("_carrier"))
    joined = (receiving.join(last, F.upper("batchNumber") == F.col("_batch"), "left").join(carried, F.col("batchNumber") == F.col("_carrier"), "left"))
    given: Column = F.col("_last.action") == ASSIGN
    on = F.when(F.col("_last").isNotNull(), given).otherwise(F.col("_carrier").isNotNull()).cast("int")
    return joined.withColumn("rfid", F.when(given, F.col("_last.tag")).otherwise(F.col("rfid"))).withColumn("currentAssign", on).select(*receiving.columns)


def apply_tag_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of all tag requests: what was applied, and why the rest was not."""
    return build_tag_changes(read_table(spark, base_dir, "receiving"), read_member(spark, base_dir, "requests", "tag_requests"))
