"""Mix sources to target weights by repeating or dropping whole documents.

Each source gets a target in words; its documents share one expected number of copies, the target
over the source's size. The whole part of that number is certain. The fraction is settled by pivotal
rounding: of two documents with open fractions, one hands words to the other, in a random direction
that keeps both expectations, until one of them is whole; the other goes on to the next document.
The words taken stay the same at every step. The last open document of a source is rounded to the
nearer number, so a source misses its target by half a document at most.

Pairs are settled within small groups first. The one open document that a group leaves goes to a
group of the next level, and so on: a reduction tree of fixed depth, whatever the size of a source.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from beanline.llm.words import WORD
from beanline.sources import write_intermediate

SHARE = 1.5  # words of the mix, as a share of all words
MOST_COPIES = 2
WEIGHTS = (5.0, 2.0, 1.0)  # by source in code-point order, repeating
TREE = (4096, 64, 1)  # groups of a source at each level
SEED = 17


def text_size(text) -> F.Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Targets follow the weights but stop at :data:`MOST_COPIES` times a source's size; what is over
    goes to the others by weight until none is above. That fixes one number of words per unit of
    weight for all sources below their limit. It is found by ordering the sources by the number at
    which each one fills up, in one task, which sees one row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    sources = sources.withColumn("limit", F.col("source_size").cast("double") * MOST_COPIES)
    everything = Window.partitionBy()
    upto = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    sources = (sources.withColumn("total", F.sum("source_size").over(everything) * share)
               .withColumn("filled", F.sum("limit").over(upto))
               .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(upto)))
    full = F.col("filled") + F.col("open_weight") * F.col("limit") / F.col("weight") <= F.col("total")
    sources = sources.withColumn("full", full)
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    unit = rest / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return sources.select("source", "source_size",
                          F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * unit)).alias("target"))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the rows of each group in order. ``fraction`` is 0 or 1 afterwards for all rows of a
    group but at most one, its last to come out."""
    group, held = None, None  # held: the open row of this group, as [values, size, fraction]
    schema = None

    def settled(rows: list[list]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)

    for batch in batches:
        schema, names = batch.schema, batch.schema.names
        at, size_at, fraction_at, chance_at = (names.index(c) for c in ("group", "size", "fraction", "chance"))
        out = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[at] != group:
                if held:
                    out.append(held)
                group, held = row[at], None
            new = list(row)
            if not 0 < new[fraction_at] < 1:
                out.append(new)
                continue
            if held is None:
                held = new
                continue
            p, q, ratio = held[fraction_at], new[fraction_at], new[size_at] / held[size_at]
            up, down = min(1 - p, q * ratio), min(p, (1 - q) * ratio)
            if new[chance_at] * (up + down) < down:
                p, q = (1.0, q - (1 - p) / ratio) if 1 - p <= q * ratio else (p + q * ratio, 0.0)
            else:
                p, q = (0.0, q + p / ratio) if p <= (1 - q) * ratio else (p - (1 - q) * ratio, 1.0)
            held[fraction_at], new[fraction_at] = p, min(max(q, 0.0), 1.0)
            if 0 < p < 1:
                out.append(new)
            else:
                out.append(held)
                held = new
                if not 0 < new[fraction_at] < 1:
                    out.append(held)
                    held = None
        yield settled(out)
    if held:
        yield settled([held])


def choose_copies(sizes: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """``sizes`` (``doc_id``, ``source``, ``size``) with ``source_size``, ``target`` and ``copies``.

    The same rows and seed give the same copies. Rows that are equal in all three columns may swap
    theirs. An empty document counts nothing; it gets its expected copies, rounded down."""
    known = sizes.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    expected = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    rows = (known.withColumn("whole", F.least(F.floor(expected), F.lit(MOST_COPIES)))
            .withColumn("fraction", F.when(F.col("size") > 0, F.greatest(expected - F.col("whole"), F.lit(0.0))).otherwise(0.0)))
    done = []
    for level, groups in enumerate(TREE):
        group = F.xxhash64("source", F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups)))
        dealt = (rows.withColumn("group", group).withColumn("chance", _chance(seed + level))
                 .repartition("group").sortWithinPartitions("group", "doc_id", "size"))
        settled = write_intermediate(dealt.mapInArrow(_settle, dealt.schema).drop("group", "chance"), "mixing")
        is_open = (F.col("fraction") > 0) & (F.col("fraction") < 1)
        done.append(settled.where(~is_open))
        rows = settled.where(is_open)
    done.append(rows.withColumn("fraction", F.round("fraction")))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.withColumn("copies", (F.col("whole") + F.col("fraction")).cast("int")).drop("whole", "fraction")


def _chance(seed: int) -> F.Column:
    return F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)


def document_sizes(docs: DataFrame) -> DataFrame:
    return write_intermediate(docs.select("doc_id", "source", text_size("text").alias("size")), "sizes")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken, with their columns.

    Rows are matched by ``doc_id``, ``source`` and size; rows alike in these share what was taken of
    them evenly, the first ones one more. A row without a source belongs to the null source. An
    empty table stays empty."""
    sizes = document_sizes(docs)
    copies = choose_copies(sizes, source_targets(sizes, weights, share), seed)
    taken = (copies.groupBy(F.xxhash64("doc_id", "source", "size").alias("key"))
             .agg(F.sum("copies").alias("taken"), F.count("*").alias("alike")).where(F.col("taken") > 0))
    # Whole rows travel in one column, so that no column name of theirs can clash.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "source", text_size("text")).alias("key")).join(taken, "key")
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    times = F.floor(F.col("taken") / F.col("alike")) + (number <= F.col("taken") % F.col("alike")).cast("int")
    return (keyed.withColumn("times", times.cast("int")).where(F.col("times") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all ``documents``: ``doc_id``, ``size``, ``source_size``, ``target`` of its source and
    ``taken``, the words that the mix takes of it, repeats counted."""
    sizes = document_sizes(spark.read.parquet(f"{base_dir}/documents.parquet"))
    mixed = choose_copies(sizes, source_targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
