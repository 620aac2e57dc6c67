"""Files of raw token ids with a minimal perfect hash index for keyed access.

A store is a folder:

* ``ids/<name>.bin``  - one shard: the token ids of consecutive documents, little-endian, two bytes
  an id where the vocabulary allows it and four otherwise, with nothing between documents.
* ``shards``          - a table of the shards in document order, with each one's first position in
  the whole sequence of ids.
* ``records``         - a table with the place of every document.
* ``index``           - a table of hash buckets. A bucket holds a minimal perfect hash of its keys
  (cascading bit arrays: keys that collide in one array move on to the next; a key's slot is the
  number of set bits before its own) and, by slot, a fingerprint of the key and its place. A lookup
  reads one bucket and computes one slot, however many documents there are; the fingerprint turns
  away keys that were never stored.

Documents lie in ascending order of their id, documents without an id first. A key is the document
id and a copy number, 0 for the first row with that id, so repeated ids keep all their rows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from beanline.llm.tokens import default_tokenizer, encoder
from beanline.llm.words import mix
from beanline.sources import intermediate_folder

END_ID = 1
KEYS_PER_BUCKET = 1 << 15
_SPARSE = 2  # bits per key in each bit array

_RECORD = "doc_id BIGINT, copy INT, shard INT, file STRING, width INT, position BIGINT, n_tokens BIGINT"
_BUCKET = "bucket BIGINT, n_keys BIGINT, sizes BINARY, bits BINARY, prints BINARY, shard BINARY, position BINARY, n_tokens BINARY"
_PLACE = "doc_id BIGINT, copy INT, shard INT, position BIGINT, n_tokens BIGINT"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _shard_writer(folder: str, tokenizer: str, end_id: int):
    """Task that writes its documents, which come in order, to one new file and yields their places.
    A task that is run again writes another file; only the places of the run that counted remain."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if max(encode.size, end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        shard, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.bin"
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        position, last, copy = 0, object(), 0
        with system.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                copies, positions, counts = [], [], []
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(encode(text.as_py()) + end, "<u4")
                    out.write(ids.astype("<u2").tobytes() if width == 2 else ids.tobytes())
                    copy = copy + 1 if key == last else 0
                    last = key
                    copies.append(copy)
                    positions.append(position)
                    counts.append(len(ids))
                    position += len(ids)
                n = len(counts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(copies, pa.int32()), pa.array([shard] * n, pa.int32()),
                    pa.array([name] * n), pa.array([width] * n, pa.int32()),
                    pa.array(positions, pa.int64()), pa.array(counts, pa.int64())],
                    names=["doc_id", "copy", "shard", "file", "width", "position", "n_tokens"])

    return write


def _with_hashes(df: DataFrame, buckets: int) -> DataFrame:
    """Two independent 64-bit hashes of the key, and the bucket that holds it."""
    return (df.withColumn("h1", F.xxhash64(F.lit(1), "doc_id", "copy"))
            .withColumn("h2", F.xxhash64(F.lit(2), "copy", "doc_id"))
            .withColumn("bucket", F.pmod("h1", F.lit(buckets))))


def _bit(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(h1 + np.uint64(level) * (h2 | np.uint64(1))) % np.uint64(size)


def perfect_hash(h1: np.ndarray, h2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the bit arrays and all their bits, packed, for keys with distinct hash pairs."""
    sizes, arrays = [], []
    while len(h1):
        size = _SPARSE * len(h1) + 7 & ~7
        at = _bit(h1, h2, len(sizes), size)
        hits = np.bincount(at.astype(np.int64), minlength=size)
        arrays.append(hits == 1)
        sizes.append(size)
        left = hits[at.astype(np.int64)] > 1
        h1, h2 = h1[left], h2[left]
    return np.array(sizes, np.int64), np.packbits(np.concatenate(arrays) if arrays else np.zeros(0, bool))


def slots(h1: np.ndarray, h2: np.ndarray, sizes: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Slot of each key, -1 for keys that no bit array holds."""
    bits = np.unpackbits(packed).astype(bool)
    before = np.cumsum(bits) - bits
    out, open_, base = np.full(len(h1), -1, np.int64), np.arange(len(h1)), 0
    for level, size in enumerate(sizes):
        at = base + _bit(h1[open_], h2[open_], level, int(size)).astype(np.int64)
        found = bits[at]
        out[open_[found]] = before[at[found]]
        open_ = open_[~found]
        base += int(size)
    return out


def _unsigned(column) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _build_bucket(rows: pa.Table) -> pa.Table:
    h1, h2 = _unsigned(rows["h1"]), _unsigned(rows["h2"])
    sizes, bits = perfect_hash(h1, h2)
    order = np.argsort(slots(h1, h2, sizes, bits))
    pick = lambda name, kind: [rows[name].to_numpy()[order].astype(kind).tobytes()]
    return pa.table({
        "bucket": rows["bucket"][:1], "n_keys": [len(h1)], "sizes": [sizes.tobytes()], "bits": [bits.tobytes()],
        "prints": [(h2[order] >> np.uint64(32)).astype("<u4").tobytes()], "shard": pick("shard", "<i4"),
        "position": pick("position", "<i8"), "n_tokens": pick("n_tokens", "<i8")})


def _find_in_bucket(keys: pa.Table, index: pa.Table) -> pa.Table:
    if not (len(keys) and len(index)):
        return pa.table({"doc_id": pa.array([], pa.int64()), "copy": pa.array([], pa.int32()), "shard": pa.array([], pa.int32()),
                         "position": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64())})
    row = {name: index[name][0].as_py() for name in index.column_names}
    h1, h2 = _unsigned(keys["h1"]), _unsigned(keys["h2"])
    slot = slots(h1, h2, np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["bits"], np.uint8))
    known = slot >= 0
    known[known] = np.frombuffer(row["prints"], "<u4")[slot[known]] == (h2[known] >> np.uint64(32))
    slot = slot[known]
    return pa.table({"doc_id": keys["doc_id"].filter(pa.array(known)), "copy": keys["copy"].filter(pa.array(known)),
                     "shard": np.frombuffer(row["shard"], "<i4")[slot], "position": np.frombuffer(row["position"], "<i8")[slot],
                     "n_tokens": np.frombuffer(row["n_tokens"], "<i8")[slot]})


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every row of ``docs`` (``doc_id``, ``text``) with the tokenizer file and write a store
    to ``folder``, a new path that all machines see. Each document ends with ``end_id``; a null or
    empty text is stored as that id alone. Other columns are ignored. The order among rows of one
    id follows their texts' hashes. An empty table gives a store without documents."""
    spark = docs.sparkSession
    (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(_shard_writer(f"{folder}/ids", tokenizer, end_id), _RECORD)
     .write.parquet(f"{folder}/records"))
    records = spark.read.schema(_RECORD).parquet(f"{folder}/records")
    # One row per shard: few enough to number in one task.
    shards = records.groupBy("shard", "file", "width").agg(F.sum("n_tokens").alias("size"), F.count("*").alias("n_documents"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards.withColumn("first", F.coalesce(before, F.lit(0))).write.parquet(f"{folder}/shards")
    buckets = max(1, -(-records.count() // KEYS_PER_BUCKET))
    (_with_hashes(records.drop("file", "width"), buckets).groupBy("bucket").applyInArrow(_build_bucket, _BUCKET)
     .write.parquet(f"{folder}/index"))


def find(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Places of the documents that ``keys`` (``doc_id``, ``copy``) names, by the index: shard,
    position of the first id in it and number of ids. Keys that are not stored give no row."""
    index = spark.read.schema(_BUCKET).parquet(f"{folder}/index")
    # Keys were dealt to buckets by their number, which the stored counts give back.
    n_keys = index.agg(F.sum("n_keys")).first()[0] or 0
    hashed = _with_hashes(keys.select("doc_id", "copy"), max(1, -(-n_keys // KEYS_PER_BUCKET)))
    return hashed.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_find_in_bucket, _PLACE)


def _reader(folder: str, digest: bool):
    """Task that reads the ids of located documents from their shards, a stretch of a file at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        name, file = None, None
        for batch in batches:
            values = []
            for path, width, position, count in zip(*(batch[c].to_pylist() for c in ("file", "width", "position", "n_tokens"))):
                if path != name:
                    name, file = path, system.open_input_file(f"{root}/{path}")
                ids = np.frombuffer(file.read_at(count * width, position * width), f"<u{width}").astype("<u4")
                values.append(zlib.crc32(ids.tobytes()) if digest else ids.astype(np.int64))
            kept = [batch["doc_id"], batch["copy"], batch["start"], batch["n_tokens"]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(values, pa.int64() if digest else pa.list_(pa.int64()))],
                                             names=["doc_id", "copy", "start", "n_tokens", "value"])

    return read


def read_ids(spark: SparkSession, folder: str, places: DataFrame, digest: bool = False) -> DataFrame:
    """Read located documents: ``doc_id``, ``copy``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``, or with ``digest`` their unsigned CRC-32 as ``ids_crc32``."""
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "file", "width", "first")
    placed = places.join(shards, "shard").withColumn("start", F.col("first") + F.col("position"))
    name, kind = ("ids_crc32", "BIGINT") if digest else ("ids", "ARRAY<BIGINT>")
    # A stretch of a shard per task, in order, so that each file is read forwards.
    return (placed.repartitionByRange("start").sortWithinPartitions("start")
            .mapInArrow(_reader(f"{folder}/ids", digest), f"doc_id BIGINT, copy INT, start BIGINT, n_tokens BIGINT, value {kind}")
            .withColumnRenamed("value", name))


def stored_token_ids(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all ``documents`` to a new store and look every document up in it:
    ``doc_id``, ``start``, ``n_tokens`` (with the end id) and ``ids_crc32`` as read from the files."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = intermediate_folder(spark, "token-store")
    write_store(docs, folder, tokenizer or default_tokenizer())
    copies = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    keys = copies.select(F.col("doc_id").cast("bigint"), F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)).alias("copy"))
    return read_ids(spark, folder, find(spark, folder, keys), digest=True).select("doc_id", "start", "n_tokens", "ids_crc32")
