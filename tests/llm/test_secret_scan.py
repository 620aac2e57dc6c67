"""Secrets against plain pattern searches. All keys and tokens here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from beanline.llm import secret_scan

ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)


def _plain(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{secret_scan.KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def _with_checksum(prefix, body):
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        digits, value = secret_scan.BASE_62[value % 62] + digits, value // 62
    return prefix + body + digits


TOKEN = _with_checksum("ghp_", "madeUpForThisTest0123456789abc")
PARTS = ["password", "PassWD", "secret", "ſecret", "toKen", "api_key", "apiKEY", "=", ":", " ", "  ", "\"", "'", "abc", "AKIA", "AKIAKIA", "ABCDEFGH12345678", "0123456789abcdef",
         "deadbeef", "ABCDEF", "é", "日", "\n", "x", "==", "-._", "a" * 24, "K"]
TEXTS = [None, "", " ", "token=short", "token = 'long-enough'", f"clone with {TOKEN} today", f"clone with {TOKEN[:-1]}x today", "é" * 30 + "secret:abcdefg" + "0" * 5000,
         "password:" * 300, "AKIA" * 2000, "K" * 50]


def test_every_kind_matches_a_plain_search():
    random.seed(3)
    for text in [*filter(None, TEXTS), *("".join(random.choices(PARTS, k=random.randint(1, 40))) for _ in range(4000))]:
        found = [s for s in secret_scan.secret_spans(text) if secret_scan.KINDS[s[1]] in secret_scan.COUNTED]
        assert secret_scan._listed(found) == _plain(text), text


def test_tokens_with_a_right_checksum():
    assert secret_scan._listed(secret_scan.secret_spans(TEXTS[5])) == "github:11:51"
    assert secret_scan.secret_spans(TEXTS[6]) == [] and secret_scan.secret_spans(TOKEN + "x") == []


def test_rows_keep_their_ids_and_columns(spark):
    rows = [(i, t, "made", 1.5) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[4], (None, "token: abcdef", None, None)], "doc_id BIGINT, text STRING, spans STRING, n_hex DOUBLE").repartition(3)
    found = secret_scan.find_secrets(docs).collect()
    assert len(found) == len(rows) + 2 and [r.n_assign for r in found if r.doc_id in (4, None)] == [1, 1, 1]
    for r in found:
        text = "token: abcdef" if r.doc_id is None else TEXTS[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(_plain(text or "").encode()).hexdigest()
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
    clean = secret_scan.remove_secrets(docs)
    assert clean.columns == docs.columns and {r.text for r in clean.where("doc_id IN (0, 1, 4, 5)").collect()} == {None, "", "<assign>'", "clone with <github> today"}
