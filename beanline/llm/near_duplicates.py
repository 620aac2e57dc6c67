"""Near-equal documents by b-bit MinHash.

A document is the set of its shingles, runs of four words unless told otherwise. 128 minima of hashed shingles sketch a set: bands of
four minima make candidates of documents that share one, and the lowest four bits of each minimum
stay as a packed signature, whose equal groups of bits, corrected for chance agreement, estimate how
similar two candidates are. Pairs that may reach the limit are confirmed on their full sets.

Documents with equal sets are one node from the start. Within a band, all members are first compared
with one pivot, the best-connected member; whoever is linked to it joins its component. Only bands
that still hold several components go on: their members are compared in blocks of bounded size,
which return the links that join components and no other pairs. So no pair of a band is left out,
and a large group of copies costs one row for each copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.llm.words import mix, row_slices, sequence_hashes, words_of
from beanline.sources import write_intermediate

SHINGLE_WORDS = 4
LEAST_PERCENT = 80
BANDS, BAND_ROWS = 32, 4  # two sets at the limit share no band in one of 20 million cases
KEPT_BITS = 4
# Estimates vary by 0.036 around a similarity of 0.8; this is more than five times as far below.
LEAST_ESTIMATE = 0.6
# A block of a band holds about so many members and shingles.
BLOCK_MEMBERS, BLOCK_SHINGLES = 2048, 1 << 19

_N = BANDS * BAND_ROWS
_RANDOM = np.random.default_rng(20_011)
_FLIP = _RANDOM.integers(0, 1 << 32, _N, dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 1 << 31, _N, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SKETCH = "doc_id BIGINT, n_shingles BIGINT, set_key BINARY, signature ARRAY<BIGINT>, bands ARRAY<BIGINT>"
_SET = "node BIGINT, shingles ARRAY<BIGINT>"
_LOWEST = sum(1 << k for k in range(0, 63, KEPT_BITS))  # the lowest bit of each packed group


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[list[np.ndarray]]:
    """Sorted distinct hashes of each text's shingles, a slice of rows at a time. A text with fewer
    words is one shingle; one without words has none."""
    for _, data, bounds in row_slices(column):
        words = words_of(data, bounds, lower=True)
        rows = (words.hashes[a:b] for a, b in zip(words.first, words.first[1:]))
        yield [np.unique(sequence_hashes(h, min(len(h), size))) if len(h) else h for h in rows]


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of all hash functions for non-empty sets: a row per set."""
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((values ^ flip) * factor, first) for flip, factor in zip(_FLIP, _FACTOR)], axis=1)


def _signature(minima: np.ndarray) -> np.ndarray:
    """The low bits of all minima, packed into 64-bit numbers."""
    each = 64 // KEPT_BITS
    low = (minima & np.uint32((1 << KEPT_BITS) - 1)).astype(np.uint64).reshape(len(minima), _N // each, each)
    return np.bitwise_or.reduce(low << (np.arange(each, dtype=np.uint64) * np.uint64(KEPT_BITS)), axis=2)


def _band_keys(minima: np.ndarray) -> np.ndarray:
    rows = minima.astype(np.uint64).reshape(len(minima), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys


def _lists(values: np.ndarray, of_row: np.ndarray) -> pa.Array:
    """A list per row of ``of_row``, which counts the non-empty sets before it; empty ones get null."""
    width = values.shape[1]
    offsets = pa.array(np.append(of_row[:-1] * width, of_row[-1] * width).astype(np.int32), mask=np.append(of_row[1:] == of_row[:-1], False))
    return pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.uint64).view(np.int64).ravel()))


def _sketcher(shingle_words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in shingle_sets(batch.column(1), shingle_words):
                full = [s for s in sets if len(s)]
                minima = _minima(full) if full else np.zeros((0, _N), np.uint32)
                of_row = np.cumsum([0] + [len(s) > 0 for s in sets])
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                     _lists(_signature(minima), of_row), _lists(_band_keys(minima), of_row)],
                    names=["doc_id", "n_shingles", "set_key", "signature", "bands"])
                row += len(sets)

    return sketch


def _set_maker(shingle_words: int):
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in shingle_sets(batch.column(1), shingle_words):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                                 names=["node", "shingles"])
                row += len(sets)

    return full_sets


def _differing(signatures: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Number of differing groups of bits between each packed signature and ``one``."""
    z = signatures ^ one
    z |= z >> np.uint64(1)
    z |= z >> np.uint64(2)
    return np.bitwise_count(z & np.uint64(_LOWEST)).sum(axis=1)


def _block_comparer(least_percent: int):
    """Function that finds links between the components of one block's members."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        nodes, component = block["node"].to_numpy(), block["component"].to_numpy()
        signatures = np.stack(block["signature"].to_numpy()).view(np.uint64)
        shingles = block["shingles"].combine_chunks()
        n = np.diff(shingles.offsets.to_numpy())
        first = np.cumsum(n) - n
        _, values = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        most = _N * (1 - LEAST_ESTIMATE) * (1 - 2.0 ** -KEPT_BITS)
        links, has = [], np.zeros(len(values), np.int32)
        for i in range(len(nodes) - 1):
            near = np.flatnonzero((component != component[i]) & (_differing(signatures, signatures[i]) <= most))
            near = near[near > i]
            if not len(near):
                continue
            own = values[first[i]:first[i] + n[i]]
            has[own] = 1
            if len(near) < 16:
                shared = np.array([has[values[first[j]:first[j] + n[j]]].sum() for j in near])
            else:
                shared = np.add.reduceat(has[values], first)[near]
            has[own] = 0
            for j in near[100 * shared >= least_percent * (n[i] + n[near] - shared)]:
                if component[j] != component[i]:
                    links.append((min(nodes[i], nodes[j]), max(nodes[i], nodes[j])))
                    component = np.where(component == component[j], component[i], component)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed signatures. Groups of bits that differ are counted
    by folding each group's bits into its lowest; ``2**-KEPT_BITS`` of unequal minima agree by chance."""
    def differing(x: Column, y: Column) -> Column:
        z = x.bitwiseXOR(y)
        for shift in (1, 2):
            z = z.bitwiseOR(F.shiftrightunsigned(z, shift))
        return F.bit_count(z.bitwiseAND(F.lit(_LOWEST)))

    unequal = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    return 1 - unequal / float(_N) / (1 - 2.0 ** -KEPT_BITS)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of ``links`` (``a``,
    ``b``). Labels move along links and then along themselves, so few rounds are needed."""
    both = write_intermediate(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = write_intermediate(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        far = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        following = write_intermediate(moved.join(far, F.col("new") == F.col("via")).select("node", "old", F.least("new", "far").alias("component")), "labels")
        if following.where("old != component").isEmpty():
            return labels
        labels = following.drop("old")


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Pairs whose sets reach the limit: by size, by estimate, then by the sets themselves."""
    side = lambda df, name: df.toDF(*(name if c == "node" else f"{c}_{name}" for c in df.columns))
    sketches = sets.select("node", "n", "signature")
    near = (pairs.join(side(sketches, "a"), "a").join(side(sketches, "b"), "b")
            .where(100 * F.least("n_a", "n_b") >= least_percent * F.greatest("n_a", "n_b"))
            .where(estimated_similarity(F.col("signature_a"), F.col("signature_b")) >= LEAST_ESTIMATE).select("a", "b", "n_a", "n_b"))
    near = write_intermediate(near, "near-pairs")
    full = sets.select("node", "shingles")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (near.join(side(full, "a"), "a").join(side(full, "b"), "b").withColumn("shared", shared)
            .where(100 * F.col("shared") >= least_percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"))


def find_near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored): ``n_shingles``,
    ``component_id``, the smallest id that links of at least ``least_percent`` reach, and ``kept``,
    true for that document. Null, empty and wordless texts are linked with nothing. Each row is
    judged by its own text, also where ids repeat; a row without an id has no component and is kept."""
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sketches = write_intermediate(rows.mapInArrow(_sketcher(shingle_words), _SKETCH), "sketches")
    classes = write_intermediate(
        sketches.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"), F.first("bands").alias("bands")), "classes")

    banded = classes.select("node", "n", F.explode("bands").alias("band"))
    shared = write_intermediate(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "bands")
    members = write_intermediate(banded.join(shared, "band"), "members")
    linked = write_intermediate(members.groupBy("node").agg(F.sum("size").alias("degree")), "linked")
    sketched = classes.select("node", "n", "signature").join(linked.select("node"), "node", "left_semi")
    sets = write_intermediate(rows.join(linked, F.col("doc_id") == F.col("node"), "left_semi").mapInArrow(_set_maker(shingle_words), _SET)
                              .dropDuplicates(["node"]).join(sketched, "node"), "sets")

    best = F.max(F.struct("degree", (-F.col("node")).alias("order")))
    pivots = members.join(linked, "node").groupBy("band").agg(best.alias("best")).select("band", (-F.col("best.order")).alias("pivot"))
    pivots = write_intermediate(pivots, "pivots")
    pairs = (members.join(pivots, "band").where("node != pivot")
             .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct())
    links = write_intermediate(_confirmed(pairs, sets, least_percent), "links")
    labels = components(links)

    current = (members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
               .select("band", "node", "n", "component"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    open_ = (current.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"), blocks.alias("blocks"))
             .where("low < high AND size > 2").select("band", "blocks"))  # of two members, one was the pivot
    open_ = write_intermediate(open_, "open-bands")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (current.join(open_, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "component"))
    more = dealt.join(sets.drop("n"), "node").groupBy("band", "i", "j").applyInArrow(_block_comparer(least_percent), "a BIGINT, b BIGINT")
    more = write_intermediate(more, "links")
    if not more.isEmpty():
        labels = components(links.union(more))

    named = classes.select("set_key", "node").join(labels, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    named = write_intermediate(named, "components")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` that stand for their component, those with the smallest id. Of rows equal
    in id and text one stays. Different texts under one id are judged apart, each by a number of its
    own. Rows without an id stay."""
    named = docs.where("doc_id IS NOT NULL").select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("bigint").alias("id"), "text")
    text = F.xxhash64("text")
    shared = named.groupBy("id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low < high").select("id", F.lit(True).alias("shared"))
    named = (named.join(write_intermediate(shared, "shared-ids"), "id", "left")
             .select("row", "text", F.when(F.col("shared"), F.xxhash64("id", "text")).otherwise(F.col("id")).alias("doc_id")))
    kept = write_intermediate(find_near_duplicates(named, least_percent, shingle_words).where("kept").select("doc_id"), "kept")
    return (named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")
            .union(docs.where("doc_id IS NULL")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return find_near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
