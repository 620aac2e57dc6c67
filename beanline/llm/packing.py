"""Pack token sequences into fixed-length sequences by exact complements, then by best fit.

How many pieces of each length there are is all that packing needs to know: at most as many numbers
as a sequence has places, however large the collection. On these counts, from the longest length
down, the gap that a piece leaves is looked up among the sums of one, two and three other lengths,
and as many sequences are closed at once as the counts allow. What finds no exact complement is
packed by best fit: the longest piece that still fits goes in. Spark then numbers the pieces within
each length and hands every number its place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from beanline.llm.tokens import default_tokenizer, encoder
from beanline.sources import write_intermediate

SEQUENCE_TOKENS = 2048
END_ID = 0
# A length's pieces are numbered in so many parts, so that a very common length is no single group.
PARTS = 256

_PIECE = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"


def _pair(have: np.ndarray, total: int) -> Iterator[tuple[int, int]]:
    """Available lengths that sum to ``total``, the most unequal first."""
    half = total // 2
    for a in np.flatnonzero(have[1:half + 1] & have[total - 1:total - half - 1:-1]) + 1:
        yield int(total - a), int(a)


def _complements(have: np.ndarray, gap: int) -> Iterator[tuple[int, ...]]:
    """One, two or three available lengths that sum to ``gap``."""
    if have[gap]:
        yield (gap,)
    yield from _pair(have, gap)
    for a in np.flatnonzero(have[1:gap - 1])[::-1] + 1:
        if 3 * a < gap:
            break
        yield from ((int(a), *rest) for rest in _pair(have, gap - int(a)) if rest[0] <= a)


def plan_sequences(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, each with the number of sequences it fills. ``counts[n]`` is the
    number of pieces of length ``n``, up to ``size``."""
    left, plan = counts.astype(np.int64).copy(), []

    def use(lengths: tuple[int, ...]) -> bool:
        times = min(left[n] // k for n, k in Counter(lengths).items())
        if times:
            plan.append((lengths, int(times)))
            for n in lengths:
                left[n] -= times
        return times > 0

    if left[size]:
        use((size,))
    for longest in range(size - 1, 0, -1):
        while left[longest] and any(use((longest, *rest)) for rest in _complements(left > 0, size - longest)):
            pass
    while left.any():
        lengths, gap, rest = [], size, left.copy()
        while len(fits := np.flatnonzero(rest[:gap + 1])):
            lengths.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            gap -= lengths[-1]
        use(tuple(lengths))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], size: int) -> np.ndarray:
    """Rows of (length, first number, sequence of that number, offset), ordered by the first two."""
    rows, sequence, used = [], 0, np.zeros(size + 1, np.int64)
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _cutter(tokenizer: str, size: int, end_id: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)) + (part,) * with_ids)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return cut


def cut_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
               with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: ids of the whole text and ``end_id``, cut only where longer
    than ``size``. ``with_ids`` adds the ids as little-endian 32-bit integers."""
    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(_cutter(tokenizer, size, end_id, with_ids), _PIECE + ", ids BINARY" * with_ids))


def _placer(places: np.ndarray):
    keys = (places[:, 0] << 48) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy()
            row = places[np.searchsorted(keys, (batch["length"].to_numpy() << 48) + number, "right") - 1]
            kept = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])],
                                             names=[*kept, "sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """A place for every piece of every row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored): ``sequence_id`` and the gapless ``offset`` in it, beside ``doc_id``, ``piece``,
    ``start``, ``length`` and the CRC-32 of its ids. A null or empty text is the end id alone;
    repeated rows and ids are packed each for itself; an empty table gives no rows."""
    pieces = write_intermediate(cut_pieces(docs, tokenizer, size, end_id), "pieces")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))
    pieces = pieces.withColumn("part", part)
    counted = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    first = counted.select("length", "part", F.coalesce(before, F.lit(0)).alias("first"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in counted.groupBy("length").agg(F.sum("n")).collect():  # at most ``size`` rows
        counts[length] = n
    places = _places(plan_sequences(counts, size), size)
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = pieces.withColumn("within", within).join(first, ["length", "part"])
    return (numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("within") - 1).alias("number"))
            .mapInArrow(_placer(places), _PIECE + ", sequence_id BIGINT, offset BIGINT"))


def build_sequences(docs: DataFrame, packed: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                    end_id: int = END_ID) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids`` as little-endian 32-bit
    integers. ``packed`` is the result of :func:`pack_documents` for the same rows and settings."""
    key = ["doc_id", "piece", "length", "ids_crc32"]
    ids = cut_pieces(docs, tokenizer, size, end_id, with_ids=True).dropDuplicates(key)
    same = [packed[c].eqNullSafe(ids[c]) for c in key]
    placed = packed.join(ids, same).select("sequence_id", F.struct("offset", ids["ids"]).alias("part"))
    parts = F.array_sort(F.collect_list("part"))  # one sequence's pieces: at most ``size`` ids
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids")))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all ``documents`` into sequences of :data:`SEQUENCE_TOKENS` tokens."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack_documents(docs, tokenizer or default_tokenizer())
