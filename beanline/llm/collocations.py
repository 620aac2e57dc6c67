"""Phrase mining: runs of words that come together far more often than their parts would by chance.

Phrases grow by one word a pass. A phrase of k + 1 words is a pair of overlapping phrases of k words,
and only pairs of frequent phrases can be frequent, so each pass counts pairs of neighbours among the
phrases that the pass before found. Phrases are ranked by frequency anew each time. Pairs of ranked
phrases fall into square tiles: a tile that is well filled is counted with one number per cell, addressed
by the two ranks; the pairs of thin tiles, and those of phrases beyond the ranks, are sorted and counted.
Tasks send on one count per different pair, and Spark adds these up.

Each task knows the ranks and a bitmap of all frequent phrases. Both have a fixed size, whatever the size
of the corpus. A fuller bitmap lets more rare pairs through, which the final counts then drop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.llm.words import mix, row_slices, words_of
from beanline.sources import write_intermediate

LEAST_COUNT, MOST_WORDS, BEST_PHRASES = 100, 5, 2000
RANKS, TILE_BITS = 8192, 10
BITMAP_BITS = 26  # 8 MB
_WORDS_AT_ONCE = 1 << 21
_WELL_FILLED = 1 << (2 * TILE_BITS - 4)  # pairs in a tile

_ENDS = np.arange(256, dtype=np.uint8)  # punctuation ends a piece, as a line break does
_ENDS[list(b".,;:!?")] = 10
_IS_END = (_ENDS >= 10) & (_ENDS <= 13)
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32
_JOIN = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Frequent:
    """What tasks know about the frequent phrases of one length: the keys of the most frequent ones in
    order of rank, and a bitmap of all keys."""

    ranked: np.ndarray
    bitmap: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - BITMAP_BITS)
        return (self.bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each key, -1 beyond the ranks."""
        if not len(self.ranked):
            return np.full(len(keys), -1)
        order = np.argsort(self.ranked)
        place = np.minimum(np.searchsorted(self.ranked, keys, sorter=order), len(order) - 1)
        return np.where(self.ranked[order[place]] == keys, order[place], -1)


@dataclass
class _Slice:
    """Words of some rows: keys (of language and word), the row and byte range of each, and how many
    words follow in its piece, itself included."""

    keys: np.ndarray
    row: np.ndarray
    left: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _slices(batch: pa.RecordBatch) -> Iterator[_Slice]:
    """``batch``: language keys and texts."""
    languages = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
    for first, data, bounds in row_slices(batch.column(1)):
        data = _ENDS[data]
        words = words_of(data, bounds, lower=True)
        counts = np.diff(words.first)
        row = np.repeat(np.arange(first, first + len(counts)), counts)
        if not len(row):
            continue
        ends = np.zeros(len(data) + 1, np.int64)
        np.cumsum(_IS_END[data], out=ends[1:])
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (ends[words.start[1:]] > ends[words.end[:-1]]) | (row[1:] != row[:-1])
        borders = np.flatnonzero(new)
        left = np.repeat(borders[1:], np.diff(borders)) - np.arange(len(row))
        yield _Slice(mix(words.hashes + languages[row]), row, left, data, words.start, words.end)


def _texts(part: _Slice, words: np.ndarray) -> pa.Array:
    """Text of the words with these numbers, in lower case."""
    bounds = np.stack([part.start, part.end], axis=1).ravel()
    everything = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_UPPER[part.data]))
    return everything.take(pa.array(words * 2)).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of each slice; a row without a word holds the number of all words of a language."""
    for batch in batches:
        languages = batch.column(0)
        for part in _slices(batch):
            keys, at, counts = np.unique(part.keys, return_index=True, return_counts=True)
            spoken, row, total = np.unique(languages.to_numpy(zero_copy_only=False)[part.row], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([languages.take(pa.array(part.row[at])), pa.array(spoken, pa.int64())]),
                 pa.array(np.concatenate([keys, np.zeros(len(spoken), np.uint64)]).view(np.int64)),
                 pa.concat_arrays([_texts(part, at), pa.nulls(len(spoken), pa.string())]),
                 pa.array(np.concatenate([counts, total]), pa.int64())], names=["language", "phrase", "text", "a"])


def _joined(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Keys of the phrases that begin with ``first`` and end with ``rest``, all words but one shared."""
    return mix(first * _JOIN + rest)


def _add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, rest = (batch.column(k).to_numpy().view(np.uint64) for k in range(2))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_joined(first, rest).view(np.int64))], names=["first", "rest", "a", "phrase"])


def count_pairs(frequent: Frequent, left: np.ndarray, right: np.ndarray, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs: the number of one occurrence of each, and how often it comes. ``phrase`` is the key
    of the pair of ``left`` and ``right``."""
    one, two = frequent.ranks(left), frequent.ranks(right)
    ranked = (one >= 0) & (two >= 0)
    thin = [np.flatnonzero(~ranked)]
    found, counts = [], []
    places = np.flatnonzero(ranked)
    one, two = one[places], two[places]
    tile = (one >> TILE_BITS) * (RANKS >> TILE_BITS) + (two >> TILE_BITS)
    filled = np.bincount(tile)
    for number in np.flatnonzero(filled >= _WELL_FILLED):
        inside = tile == number
        cell = ((one[inside] & ((1 << TILE_BITS) - 1)) << TILE_BITS) + (two[inside] & ((1 << TILE_BITS) - 1))
        cells = np.bincount(cell, minlength=1 << (2 * TILE_BITS))
        used, somewhere = np.flatnonzero(cells), np.zeros(len(cells), np.int64)
        somewhere[cell] = places[inside]
        found.append(somewhere[used])
        counts.append(cells[used])
    thin.append(places[filled[tile] < _WELL_FILLED])
    rest = np.concatenate(thin)
    _, at, times = np.unique(phrase[rest], return_index=True, return_counts=True)
    return np.concatenate([*found, rest[at]]), np.concatenate([*counts, times])


def _pair_counter(frequent, length: int) -> Callable:
    """Counts pairs of neighbouring frequent phrases of ``length`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            left, right, phrase = (np.concatenate(part) if waiting else np.zeros(0, np.uint64) for part in (zip(*waiting) if waiting else [()] * 3))
            at, times = count_pairs(frequent.value, left, right, phrase)
            return pa.RecordBatch.from_arrays([*(pa.array(keys[at].view(np.int64)) for keys in (left, right)), pa.array(times, pa.int64())],
                                              names=["first", "rest", "a"])

        for batch in batches:
            for part in _slices(batch):
                keys = part.keys
                for _ in range(length - 1):
                    keys = _joined(keys[:-1], keys[1:])
                known = frequent.value.has(keys)
                at = np.flatnonzero(known[:-1] & known[1:] & (part.left[:len(keys) - 1] > length)) if len(keys) > 1 else np.zeros(0, np.int64)
                waiting.append((keys[at], keys[at + 1], _joined(keys[at], keys[at + 1])))
                size += len(at)
                if size >= _WORDS_AT_ONCE:
                    yield counted()
                    waiting, size = [], 0
        yield counted()

    return count


def _frequent(phrases: DataFrame) -> Frequent:
    """Ranks and bitmap of ``phrases``: at most :data:`RANKS` keys and 2 ** 20 words of the bitmap reach
    the driver."""
    ranked = phrases.orderBy(F.desc("a"), "phrase").limit(RANKS).select("phrase").toPandas()["phrase"].to_numpy(np.int64)
    place = F.shiftrightunsigned("phrase", 64 - BITMAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
    words = phrases.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return Frequent(ranked.view(np.uint64), bitmap.view(np.uint8))


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, words: int = MOST_WORDS) -> list[DataFrame]:
    """Tables of all phrases of 1, 2, ... ``words`` words that come at least ``least`` times: ``phrase``
    (key), ``lang``, ``text``, ``a``, and the counts ``heads`` and ``tails`` of the first and the last 1, 2, ...
    words. The first table also has a row without a text for each language, with the number of its words."""
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("language"), "text")
    names = docs.select(F.xxhash64(lang).alias("language"), lang.alias("lang")).distinct()
    counted = (texts.mapInArrow(_count_words, "language BIGINT, phrase BIGINT, text STRING, a BIGINT")
               .groupBy("language", "phrase", "text").agg(F.sum("a").alias("a")).where(F.col("a") >= least))
    tables = [write_intermediate(counted.join(names, "language").select("phrase", "lang", "text", "a", F.array("a").alias("heads"), F.array("a").alias("tails")), "phrases")]
    for length in range(1, words):
        known = tables[-1].where("text IS NOT NULL")
        frequent = spark.sparkContext.broadcast(_frequent(known))
        pairs = (texts.mapInArrow(_pair_counter(frequent, length), "first BIGINT, rest BIGINT, a BIGINT")
                 .groupBy("first", "rest").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
                 .mapInArrow(_add_keys, "first BIGINT, rest BIGINT, a BIGINT, phrase BIGINT"))
        head = known.select(F.col("phrase").alias("first"), "lang", F.col("text").alias("head"), "heads")
        tail = known.select(F.col("phrase").alias("rest"), F.substring_index("text", " ", -1).alias("tail"), "tails")
        longer = pairs.join(head, "first").join(tail, "rest").select(
            "phrase", "lang", F.concat_ws(" ", "head", "tail").alias("text"), "a", F.array_append("heads", F.col("a")).alias("heads"),
            F.array_append("tails", F.col("a")).alias("tails"), "first", "rest")
        tables.append(write_intermediate(longer, "phrases"))
    return tables


def score_phrases(tables: list[DataFrame]) -> DataFrame:
    """All phrases of several words that no equally frequent longer one contains, with their weakest
    cut: ``lang``, ``phrase``, ``a``, the counts ``l`` and ``r`` of both parts, ``n`` words of the language
    and ``score``, a thousand times the count over the one that chance would give."""
    total = tables[0].where("text IS NULL").select("lang", F.col("a").alias("n"))
    out = []
    for length, table in enumerate(tables[1:], start=2):
        if length < len(tables):
            longer = tables[length]
            within = (longer.select(F.explode(F.array("first", "rest")).alias("phrase"), F.col("a").alias("_longest"))
                      .groupBy("phrase").agg(F.max("_longest").alias("_longest")))
            table = table.join(within, "phrase", "left").where("_longest IS NULL OR _longest < a")
        out.append(table.select("lang", "text", "a", "heads", "tails"))
    phrases = out[0]
    for more in out[1:]:
        phrases = phrases.unionByName(more)
    cuts = F.expr("""transform(sequence(1, size(heads) - 1), k -> struct(
        (1000 * cast(a AS DECIMAL(19, 0)) * cast(n AS DECIMAL(19, 0))) div (cast(heads[k - 1] AS DECIMAL(19, 0)) * tails[size(tails) - k - 1]) AS score,
        k, heads[k - 1] AS l, tails[size(tails) - k - 1] AS r))""")
    return phrases.join(total, "lang").withColumn("cut", F.array_min(cuts)).select(
        "lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(scored: DataFrame, most: int = BEST_PHRASES) -> DataFrame:
    """The first ``most`` phrases of each language by score, count and text, with their ``rank``. Parts
    of a language are ranked first, so no task sees all its phrases."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
            .where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of each language of all ``documents``. Rows without a language count as ``und``,
    null texts as empty; without documents, or without a frequent phrase, there are no rows."""
    return best_phrases(score_phrases(count_phrases(spark.read.parquet(f"{base_dir}/documents.parquet"))))
