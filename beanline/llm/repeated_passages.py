"""Passages that occur in several documents, by sorted hashes of 13-word passages.

A passage starts at each word of a text that has 12 more after it, and is known by the hash of its
words. Spark's range partitioning sorts the passages and cuts the order into tasks of about equal size, so
that equal ones are neighbours. The document with the smallest id is where a repeated passage stays.
A longer repeat is a run of repeated passages, so covering their words removes it whole.

Most passages are unique and are never sorted. Every passage of 13 words holds an anchor: the
smallest hash among its runs of seven words, the same wherever the passage stands. Only passages whose
anchor occurs in two documents can be repeated. Documents with equal words are compared once.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.llm.words import row_slices, sequence_hashes, words_of
from beanline.sources import write_intermediate

PASSAGE_WORDS = 13
ANCHOR_WORDS = 7
PREFIXES = (1, 3, 6)  # words of the beginnings that order suffixes, before the whole passage

_TEXT = "doc_id BIGINT, text_key BIGINT, n_words BIGINT, sequence BINARY, kept_sha256 STRING, anchors ARRAY<BIGINT>"
_SUFFIX = "doc_id BIGINT, place BIGINT, prefix BIGINT, passage BIGINT"  # place: text key and position
_EMPTY_SHA = hashlib.sha256(b"").hexdigest()


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of the passage that starts at each word."""
    runs = sequence_hashes(hashes, ANCHOR_WORDS)
    width = PASSAGE_WORDS - ANCHOR_WORDS + 1
    return np.lib.stride_tricks.sliding_window_view(runs, width).min(axis=1) if len(runs) >= width else runs[:0]


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Row number, bytes and word hashes of each text."""
    for row, data, bounds in row_slices(batch[column]):
        words = words_of(data, bounds)
        for r in range(len(bounds) - 1):
            yield row + r, data[bounds[r]:bounds[r + 1]].tobytes(), words.hashes[words.first[r]:words.first[r + 1]]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts, sequences, digests, anchors = [], [], [], [], []
        for _, text, hashes in _texts(batch, "text"):
            keys.append(zlib.crc32(text))
            counts.append(len(hashes))
            sequences.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
            digests.append(hashlib.sha256(b" ".join(text.split())).hexdigest())
            anchors.append(np.unique(_anchors(hashes)).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array(sequences, pa.binary()),
                                          pa.array(digests), pa.array(anchors, pa.list_(pa.int64()))],
                                         names=["doc_id", "text_key", "n_words", "sequence", "kept_sha256", "anchors"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes that may be repeated: their texts' passages with an anchor from ``anchors``."""
    names = ["doc_id", "place", "prefix", "passage"]
    for batch in batches:
        marked, ids, keys = batch["anchors"], batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
        parts, size = [], 0
        for row, _, hashes in _texts(batch, "text"):
            at = np.flatnonzero(np.isin(_anchors(hashes), marked[row].values.to_numpy().view(np.uint64)))
            prefix = np.zeros(len(at), np.int64)
            for n in PREFIXES:  # 21 bits each, shortest beginning first
                prefix = (prefix << 21) + (sequence_hashes(hashes, n)[at] >> np.uint64(43)).astype(np.int64)
            parts.append([np.full(len(at), ids[row]), (keys[row] << 31) + at, prefix, sequence_hashes(hashes, PASSAGE_WORDS)[at].view(np.int64)])
            size += len(at)
            if size > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=names)
                parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=names)


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read suffixes in order, by document id within a passage, and return those of each node that
    do not belong to its first document.

    A node may begin in an earlier task or go on in a later one. So all suffixes of a task's first
    node are returned with their passage as ``edge``, and so is the first document of its last node,
    at place -1; :func:`_later_suffixes` judges them together."""
    edge, node, first = None, None, None
    for batch in batches:
        if not len(batch):
            continue
        passage, ids = batch["passage"].to_numpy(), batch["doc_id"].to_numpy()
        edge = passage[0] if edge is None else edge
        starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
        owners = ids[starts].copy()
        if passage[0] == node:
            owners[0] = first
        node, first = passage[-1], owners[-1]
        at_edge = passage == edge
        later = pa.array(at_edge | (ids > np.repeat(owners, np.diff(np.append(starts, len(ids))))))
        edges = pa.array(passage, mask=~at_edge)
        yield pa.RecordBatch.from_arrays([c.filter(later) for c in (batch["doc_id"], batch["place"], edges)], names=["doc_id", "place", "edge"])
    if node != edge:
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (first, -1, node)], names=["doc_id", "place", "edge"])


def _after_first(first: dict[int, int]):
    """Keep suffixes within a task, and those at an edge that do not belong to the ``first``
    document of their passage."""
    passages = np.array(sorted(first), np.int64)
    owners = np.array([first[p] for p in passages.tolist()], np.int64)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = owners.take(np.searchsorted(passages, batch["edge"].fill_null(0).to_numpy()), mode="clip")
            later = (batch["doc_id"].to_numpy() > owner) & (batch["place"].to_numpy() >= 0)
            later |= batch["edge"].is_null().to_numpy(zero_copy_only=False)
            yield batch.select(["doc_id", "place"]).filter(pa.array(later))

    return keep


def _later_suffixes(suffixes: DataFrame) -> DataFrame:
    """Suffixes whose passage also starts in a document with a smaller id. Ids belong to the order
    that is cut into tasks, so a passage found in very many documents is shared among several."""
    order = ["prefix", "passage", "doc_id"]
    nodes = write_intermediate(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                               .mapInArrow(_deep_nodes, "doc_id BIGINT, place BIGINT, edge BIGINT"), "nodes")
    first = dict(nodes.where("edge IS NOT NULL").groupBy("edge").agg(F.min("doc_id")).collect())  # two for each task at most
    return nodes.mapInArrow(_after_first(first), "doc_id BIGINT, place BIGINT") if first else nodes.select("doc_id", "place")


def _covered(positions: np.ndarray, n_words: int) -> np.ndarray:
    """Words that lie in a passage starting at one of ``positions``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, positions, 1)
    np.add.at(edges, positions + PASSAGE_WORDS, -1)
    return np.cumsum(edges[:-1]) > 0


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept = [], []
        for text, positions in zip(batch["text"], batch["positions"]):
            words = text.as_py().encode().split()
            gone = _covered(positions.values.to_numpy(), len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join(words[i] for i in np.flatnonzero(~gone)).decode())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         names=["doc_id", "text_key", "n_removed", "kept"])


def _keyed(docs: DataFrame) -> DataFrame:
    """Ids and texts; the key tells rows apart that share an id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.crc32(text.cast("binary")).alias("text_key"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored): ``n_words``,
    ``n_removed`` and ``kept_sha256`` of the words that stay, joined by single spaces.

    A word goes if it lies in a passage of 13 words that also starts in a document with a smaller
    id. Rows without an id neither lose words nor take any from others. Null and empty texts have no
    words. Rows that repeat an id keep the passages they share with each other."""
    texts = write_intermediate(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_describe, _TEXT), "texts")
    long_ = texts.where((F.col("n_words") >= PASSAGE_WORDS) & F.col("doc_id").isNotNull())
    first = write_intermediate(long_.groupBy("sequence").agg(F.min("doc_id").alias("doc_id")), "sequences")
    # Copies have their first document's sequence, so an anchor they share with it alone does not count.
    anchors = long_.select("doc_id", "text_key", F.xxhash64("sequence").alias("words"), F.explode("anchors").alias("anchor"))
    shared = (anchors.groupBy("anchor").agg(F.min("words").alias("low"), F.max("words").alias("high"))
              .where("low < high").select("anchor"))
    shared = write_intermediate(shared, "anchors")
    leading = long_.select("doc_id", "text_key", "sequence").join(first, ["sequence", "doc_id"], "left_semi").select("doc_id", "text_key").distinct()
    marked = anchors.select("doc_id", "text_key", "anchor").join(shared, "anchor").groupBy("doc_id", "text_key").agg(F.collect_set("anchor").alias("anchors"))
    affected = write_intermediate(_keyed(docs).join(marked.join(leading, ["doc_id", "text_key"]), ["doc_id", "text_key"]), "affected")

    repeats = _later_suffixes(affected.mapInArrow(_suffixes, _SUFFIX))
    position = F.col("place").bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
    found = repeats.groupBy("doc_id", F.shiftright("place", 31).alias("text_key")).agg(F.collect_list(position).alias("positions"))
    cut = (affected.drop("anchors").dropDuplicates(["doc_id", "text_key"]).join(found, ["doc_id", "text_key"])
           .mapInArrow(_without, "doc_id BIGINT, text_key BIGINT, n_removed BIGINT, kept STRING")
           .select("doc_id", "text_key", "n_removed", F.sha2("kept", 256).alias("cut_sha256")))
    cut = write_intermediate(cut, "cut")

    # Copies of an earlier document lose all their words; the first one is compared with the others.
    copies = long_.join(first, ["sequence", "doc_id"], "left_anti").select("doc_id", "text_key", F.col("n_words").alias("n_removed"), F.lit(_EMPTY_SHA).alias("cut_sha256"))
    changed = cut.union(copies.distinct())
    return (texts.select("doc_id", "text_key", "n_words", "kept_sha256").join(changed, ["doc_id", "text_key"], "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("cut_sha256", "kept_sha256").alias("kept_sha256")))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages removed from all ``documents``."""
    return remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
