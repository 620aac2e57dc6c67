"""Secrets in texts: keyword search first, exact patterns at its hits, then embedded checksums.

One Aho-Corasick automaton reads each text once. It sees a coarse copy of it, in which letters have one
case and all hexadecimal digits are alike, so the same pass finds key names, token prefixes and long
hexadecimal runs. A pattern is tried only where a keyword was found, and only at that place. Tokens
that carry a checksum of their own are reported when it is right: such a token is no accident.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind of secret: the keywords that announce it, its pattern, and the fewest characters of the
# pattern's last group (or of the whole match).
ANNOUNCED = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"),
               rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
    "access": (("AKIA",), rb"AKIA[A-Z0-9]+", 20),
    "hex": (("0" * 24,), rb"[0-9a-f]+", 24),
    # Prefix, 30 random characters, then their CRC-32 in six base-62 digits.
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), rb"gh[pousr]_([A-Za-z0-9]+)", 36),
    "npm": (("npm_",), rb"npm_([A-Za-z0-9]+)", 36),
}
KINDS = tuple(ANNOUNCED)
COUNTED = ("assign", "access", "hex")  # found by form alone; the others need a right checksum
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_COARSE = bytes(ord("0") if chr(c).lower() in "0123456789abcdef" else ord(chr(c).lower()) if c < 128 else c for c in range(256))
_PATTERNS = [(re.compile(pattern), least) for _, pattern, least in ANNOUNCED.values()]
Span = tuple[int, int, int]  # start, kind, end


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (keywords, _, _) in enumerate(ANNOUNCED.values()):
        for word in keywords:
            coarse = word.encode().translate(_COARSE).decode("latin-1")
            automaton.add_word(coarse, (kind, len(coarse)))
    automaton.make_automaton()
    return automaton


def checksum_is_right(body: bytes) -> bool:
    """Whether the last six characters are the CRC-32 of those before, in base 62."""
    if len(body) != 36:
        return False
    value, digits = zlib.crc32(body[:30]), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE_62[digit] + digits
    return body[30:] == digits.encode()


def secret_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all secrets by start, then kind; matches of one kind never overlap,
    the leftmost counts. Positions are characters. The time is linear in the text."""
    data = text.encode()
    ends, spans = [0] * len(KINDS), []
    for last, (kind, length) in _automaton().iter(data.translate(_COARSE).decode("latin-1")):
        start = last + 1 - length
        if start < ends[kind]:
            continue
        pattern, least = _PATTERNS[kind]
        match = pattern.match(data, start)
        if not match:
            continue
        # A long hexadecimal run is hit once for each place it could start at; the first one counts.
        ends[kind] = match.end()
        body = match[match.lastindex or 0]
        if len(body) >= least and (KINDS[kind] in COUNTED or checksum_is_right(body)):
            spans.append((start, kind, match.end()))
    spans.sort()
    return spans if len(data) == len(text) else _in_characters(data, spans)


def _in_characters(data: bytes, spans: list[Span]) -> list[Span]:
    places, at, count = {}, 0, 0
    for place in sorted({p for start, _, end in spans for p in (start, end)}):
        count += len(data[at:place].decode())
        places[place], at = count, place
    return [(places[start], kind, places[end]) for start, kind, end in spans]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [secret_spans(text) if text else [] for text in batch.column(1).to_pylist()]
        base = [[s for s in spans if KINDS[s[1]] in COUNTED] for spans in found]
        counts = [pa.array([sum(KINDS[s[1]] == kind for s in spans) for spans in base], pa.int64()) for kind in COUNTED]
        digests = pa.array([hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in base], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, pa.array(map(_listed, found), pa.string())],
                                         names=["doc_id", *(f"n_{kind}" for kind in COUNTED), "base_sha256", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored, repeated rows
    and missing ids stay): counts by kind, ``base_sha256`` of the list of what was found by form alone,
    and ``spans``, the list of all (``kind:start:end`` in characters, end exclusive, by start). A null
    or empty text has none, an empty table gives no rows."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _report, "doc_id BIGINT, n_assign BIGINT, n_access BIGINT, n_hex BIGINT, base_sha256 STRING, spans STRING")


def hide_secrets(text: str, spans: list[Span]) -> str:
    """``text`` with each secret replaced by its kind in angle brackets; overlapping ones become one."""
    parts, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def remove_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all secrets in ``text`` hidden; other columns and all rows stay as they are."""

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t and hide_secrets(t, secret_spans(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(hide, docs.schema)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
