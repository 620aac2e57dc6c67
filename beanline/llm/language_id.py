"""Language of a text from a recurrent network over its bytes.

Two gated recurrent units read a text's bytes, one forwards and one backwards. Together they label
every byte with language probabilities; a document's probabilities are the mean over all its bytes.
The network is trained in numpy by backpropagation through time on a bounded sample of labelled
rows. Texts are read in stretches of a fixed number of bytes, many side by side, to the last byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.llm.words import row_slices

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 3000  # labelled texts that training sees at most
SAMPLE_GROUPS, GROUP_DOCUMENTS = 16, 64  # each language is sampled in so many groups of so many texts
SAMPLE_CHARACTERS = 200  # from each, at a place that depends on the row
STRETCH = 64  # bytes that the network reads in one go
HIDDEN = 8
STEPS, BATCH, RATE = 400, 256, 0.02
LEAST_SCORE = 0.4  # documents below are rejected
_AT_ONCE = 2048  # stretches side by side
_SPACE = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Unit:
    """A gated recurrent unit. ``bytes`` holds what each byte value adds to the three gates."""

    def __init__(self, rng: np.random.Generator):
        self.bytes = rng.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32)
        self.gates = rng.normal(0, 0.3, (2 * HIDDEN, HIDDEN)).astype(np.float32)
        self.state = rng.normal(0, 0.3, (HIDDEN, HIDDEN)).astype(np.float32)

    def step(self, x: np.ndarray, h: np.ndarray):
        """New state and what backpropagation needs of this step. ``x`` has the gates' input."""
        zr = _sigmoid(x[:2 * HIDDEN] + self.gates @ h)
        q = self.state @ h
        z, r = zr[:HIDDEN], zr[HIDDEN:]
        c = np.tanh(x[2 * HIDDEN:] + r * q)
        return h + z * (c - h), (h, zr, q, c)

    def run(self, data: np.ndarray, keep: bool = False):
        """States after each of the bytes ``data[t]``; with ``keep`` also each step's record."""
        h = np.zeros((HIDDEN, data.shape[1]), np.float32)
        states, records = np.empty((len(data), *h.shape), np.float32), []
        for t, row in enumerate(data):
            h, record = self.step(np.take(self.bytes, row, axis=0).T, h)
            states[t] = h
            if keep:
                records.append(record)
        return states, records

    def gradients(self, data: np.ndarray, records: list, d_states: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: gradients of ``bytes``, ``gates`` and ``state``."""
        d_gates, d_state, carried = np.zeros_like(self.gates), np.zeros_like(self.state), 0.0
        d_inputs = np.empty((len(data), data.shape[1], 3 * HIDDEN), np.float32)
        for t in range(len(data) - 1, -1, -1):
            h, zr, q, c = records[t]
            z, r = zr[:HIDDEN], zr[HIDDEN:]
            d = d_states[t] + carried
            d_c = d * z * (1 - c * c)
            d_zr = np.concatenate([d * (c - h), d_c * q]) * zr * (1 - zr)
            d_q = d_c * r
            d_gates += d_zr @ h.T
            d_state += d_q @ h.T
            carried = d * (1 - z) + self.gates.T @ d_zr + self.state.T @ d_q
            d_inputs[t] = np.concatenate([d_zr, d_c]).T
        flat = d_inputs.reshape(-1, 3 * HIDDEN)
        d_bytes = np.stack([np.bincount(data.ravel(), flat[:, k], 256) for k in range(3 * HIDDEN)], axis=1)
        return [d_bytes.astype(np.float32), d_gates, d_state]


class LanguageModel:
    """The two units and the output layer for ``languages``."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Unit(rng), Unit(rng)
        self.out = rng.normal(0, 0.3, (len(languages), 2 * HIDDEN)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def _labels(self, states: np.ndarray) -> np.ndarray:
        logits = np.matmul(self.out, states) + self.bias
        scores = np.exp(logits - logits.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Probabilities of each byte: ``[position, language, stretch]`` for bytes ``[position, stretch]``."""
        ahead, _ = self.forward.run(data)
        behind, _ = self.backward.run(data[::-1])
        return self._labels(np.concatenate([ahead, behind[::-1]], axis=1))

    def train(self, stretches: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 5) -> None:
        """Fit to stretches (a row each) and their language numbers, all languages alike often."""
        rng = np.random.default_rng(seed)
        weights = 1 / np.bincount(labels)[labels]
        units = (self.forward, self.backward)
        values = [v for u in units for v in (u.bytes, u.gates, u.state)] + [self.out, self.bias]
        mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            chosen = rng.choice(len(labels), BATCH, p=weights / weights.sum())
            data = np.ascontiguousarray(stretches[chosen].T)
            ahead, ahead_records = self.forward.run(data, keep=True)
            behind, behind_records = self.backward.run(data[::-1], keep=True)
            states = np.concatenate([ahead, behind[::-1]], axis=1)
            d = self._labels(states)
            d[:, labels[chosen], np.arange(BATCH)] -= 1
            d /= data.size
            d_states = np.matmul(self.out.T, d)
            gradients = [*self.forward.gradients(data, ahead_records, d_states[:, :HIDDEN]),
                         *self.backward.gradients(data[::-1], behind_records, d_states[::-1, HIDDEN:]),
                         np.tensordot(d, states, axes=([0, 2], [0, 2])), d.sum(axis=(0, 2))[:, None]]
            rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            for v, g, m, s in zip(values, gradients, mean, square):  # Adam
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def documents(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean probabilities of the texts that ``bounds`` marks in ``data``; 0 for empty ones."""
        counts = -(-np.diff(bounds) // STRETCH)
        row = np.repeat(np.arange(len(counts)), counts)
        start = bounds[row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRETCH
        length = np.minimum(STRETCH, bounds[row + 1] - start)
        sums = np.zeros((len(counts), len(self.languages)))
        padded = np.append(data, np.full(STRETCH, _SPACE, np.uint8))
        step = np.arange(STRETCH)[:, None]
        for k in range(0, len(row), _AT_ONCE):
            part = slice(k, k + _AT_ONCE)
            inside = step < length[part]
            block = np.where(inside, padded[start[part] + step], _SPACE)
            np.add.at(sums, row[part], np.einsum("tlb,tb->bl", self.positions(block), inside.astype(np.float32)))
        return sums / np.maximum(np.diff(bounds), 1)[:, None]


def _sample(labelled: DataFrame) -> list:
    """A bounded sample of ``text`` and ``lang``: a piece of each distinct text, by hash, with the
    languages in turn, so that neither copies nor a common language crowd out the others. Groups
    within a language keep its texts from meeting in one task."""
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1))).cast("int") + 1
    piece = F.substring("text", place, F.lit(SAMPLE_CHARACTERS))
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = rows.select(F.xxhash64("text").alias("order"), "lang", piece.alias("piece")).distinct()
    texts = texts.withColumn("group", F.pmod("order", F.lit(SAMPLE_GROUPS)))
    turn = F.row_number().over(Window.partitionBy("lang", "group").orderBy("order"))
    return texts.withColumn("turn", turn).where(F.col("turn") <= GROUP_DOCUMENTS).orderBy("turn", "group", "lang", "order").limit(SAMPLE_DOCUMENTS).collect()


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``labelled`` (``text``, ``lang``), or None without a labelled text.
    It sees pieces of :data:`SAMPLE_DOCUMENTS` texts at most."""
    sample = _sample(labelled)
    if not sample:
        return None
    model = LanguageModel(sorted({r["lang"] for r in sample}))
    stretches, labels = [], []
    for r in sample:
        piece = r["piece"].encode()
        for k in range(0, max(1, len(piece) - STRETCH + 1), STRETCH):
            stretches.append(np.frombuffer(piece[k:k + STRETCH].ljust(STRETCH), np.uint8))
            labels.append(model.languages.index(r["lang"]))
    model.train(np.stack(stretches), np.array(labels))
    return model


def _labeller(model: LanguageModel):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in row_slices(batch["_text"]):
                scores = model.documents(data, bounds)
                best, empty = scores.argmax(axis=1), np.diff(bounds) == 0
                names = np.where(empty, UNKNOWN, np.array(model.languages, object)[best])
                part = batch.slice(row, len(best)).drop_columns(["_text"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(np.minimum(scores.max(axis=1), 1.0))],
                                                 names=[*part.schema.names, "lang_pred", "score"])

    return label


def predict_language(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row of ``docs`` with ``lang_pred`` and ``score``, the mean
    probability of that language, from ``text`` alone. Texts that are null or hold no letter are
    'und' with score 0, and so are all texts without a model."""
    if model is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(*keep, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("_text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return rows.mapInArrow(_labeller(model), f"{kinds}, lang_pred STRING, score DOUBLE")


def held_out() -> Column:
    """Rows kept from training, a third by document id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _keeper(model: LanguageModel):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"]
            texts = pc.if_else(batch["letters"], pc.struct_field(rows, "text"), None)
            # A text without letters has no bytes here, so its scores are 0.
            known = [model.documents(data, bounds).max(axis=1) >= LEAST_SCORE for _, data, bounds in row_slices(texts)]
            yield pa.RecordBatch.from_arrays([rows.filter(pa.array(np.concatenate(known)))] if known else [rows], names=["row"])

    return keep


def identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` whose language the model knows with a score of :data:`LEAST_SCORE`,
    with all their columns. Without a model there are none."""
    if model is None:
        return docs.limit(0)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(_keeper(model), rows.select("row").schema).select("row.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from the rows that are not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").withColumn("held_out", held_out())
    return predict_language(docs, train_language_model(docs.where("NOT held_out")), ["doc_id", "held_out"])
