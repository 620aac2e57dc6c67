"""Personal data, source targets, stored ids, packed pieces and network gradients against short plain versions, on texts made up here."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest

from beanline.llm import language_id, mixing, packing, personal_data, token_store
from beanline.llm.tokens import default_tokenizer, encoder
from beanline.sources import intermediate_folder

RANDOM = np.random.default_rng(3)
PARTS = ["joe", "@", ".", "com", "a-b", " ", " ", "-", "+", "(", ")", "1", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "4111111111111112", "+62 812-3456-789", "é", "%", "\n", "日本"]
TEXTS = [None, "", "x"] + ["".join(RANDOM.choice(PARTS, int(n))) for n in RANDOM.integers(1, 60, 300)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(7 * i, t, 1) for i, t in enumerate(TEXTS)], "doc_id BIGINT, text STRING, spans INT").repartition(3).cache()


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
}


def test_patterns_of_personal_data(docs):
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.train_field(docs)).collect()}
    seen = 0
    for i, text in enumerate(TEXTS):
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if holds(m[0])] for kind, (pattern, holds) in KINDS.items()}
        row = found[7 * i]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(s) for s in spans.values()], text
        flat = [s for kind in spans.values() for s in kind]
        assert row.base_sha256 == hashlib.sha256(",".join(flat).encode()).hexdigest() and set(flat) <= set(row.spans.split(","))
        seen += len(flat)
    assert len(found) == len(TEXTS) and seen > 100


def test_source_targets(spark):
    sizes = {"b": 10, "a": 400, "é": 90, "Z": 5, None: 30}
    rows = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate(sizes.items())]
    got = {r.source: r.target for r in mixing.source_targets(mixing.document_sizes(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING"))).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        share = {s: rest * weight[s] / sum(weight[t] for t in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if full else share[s] for s in full or free}
        rest, free = rest - sum(2 * sizes[s] for s in full), free - full if full else set()
    assert got == pytest.approx(target)


def _crc(ids) -> int:
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def test_stored_ids_and_their_places(docs, spark):
    folder = intermediate_folder(spark, "store-test")
    token_store.write_store(docs, folder, default_tokenizer())
    places = token_store.find(spark, folder, docs.selectExpr("doc_id", "0 AS copy"))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_store.read_ids(spark, folder, places, digest=True).collect()}
    encode, start = encoder(default_tokenizer()), 0
    for i, text in enumerate(TEXTS):
        ids = [*np.frombuffer(encode(text or ""), "<u4"), 1]
        assert got[7 * i] == (start, len(ids), _crc(ids))
        start += len(ids)


def test_packed_pieces_hold_their_ids(docs):
    encode, expected = encoder(default_tokenizer()), set()
    for i, text in enumerate(TEXTS):
        ids = [*np.frombuffer(encode(text or ""), "<u4"), 0]
        expected |= {(7 * i, k, 32 * k, len(ids[32 * k:32 * k + 32]), _crc(ids[32 * k:32 * k + 32])) for k in range(-(-len(ids) // 32))}
    packed = packing.pack_documents(docs, default_tokenizer(), size=32).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert set(map(tuple, packed)) == expected and len(packed) == len(expected)


def test_gradients_equal_differences():
    """Backpropagation through time against the change of a loss when one weight moves a little."""
    unit = language_id.Unit(np.random.default_rng(2))
    data = RANDOM.integers(97, 100, (12, 4)).astype(np.uint8)
    states, records = unit.run(data, keep=True)
    slope = RANDOM.normal(size=states.shape).astype(np.float32)
    loss = lambda: float((unit.run(data)[0].astype(float) * slope).sum())
    for weights, gradient in zip((unit.bytes, unit.gates, unit.state), unit.gradients(data, records, slope)):
        for at in [(97, 0), (98, 20), (99, -1)] if weights is unit.bytes else [(0, 0), (3, 5), (-1, -1)]:
            before = weights[at]
            weights[at] = before + 0.01
            above = loss()
            weights[at] = before - 0.01
            below = loss()
            weights[at] = before
            assert (above - below) / 0.02 == pytest.approx(gradient[at], rel=0.02, abs=0.005)
