"""Personal data in texts: fixed patterns, completed by a skip-chain conditional random field.

Patterns find e-mail addresses, IPv4 addresses, card numbers and phone numbers in their usual form.
The same address or number often comes again in a form that no pattern accepts: a phone number
without its plus sign, a card number with a digit missing. The field labels all tokens with a digit or
an at sign. Neighbouring tokens share potentials, and so do distant tokens with the same first or last
characters: each is linked with the nearest pattern match that it resembles, however far away, or
else with the last token that it resembles. Messages passed along these links until they settle carry
a label from a clear mention to an unclear one. Tokens within pattern matches are given, and
plain words are no personal data, so neither needs inference.

The field is trained on pattern matches of a bounded sample and on copies of them with their decisive
mark removed: beside the full form such a copy keeps its label; alone, or repeated, it has none.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2000, 1000
LEAST_PROBABILITY = 0.6  # of a kind, for a span that no pattern found
_SETTLED = 5e-4  # a message that moves less is at rest
_FREE_MOVES = 50  # after so many, a message moves less each time, so that none swings for ever
_TOKENS_AT_ONCE = 20_000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always ends with its last digit, so the next one never starts within a run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_CANDIDATE = re.compile(r"[0-9@]")
_EDGES = "\"'.,;:!?()[]{}<>#*$%&|="
Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping pattern matches of each kind, by kind and start. Linear in the text."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        local = _LOCAL.match(text[end:at][::-1])
        domain = local and _DOMAIN.match(text, at + 1)
        if domain:
            spans.append((0, at - local.end(), domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((3, *m.span()))
    return spans


@dataclass
class Tokens:
    """Words with a digit or an at sign: positions, features, given labels (-1: open) and links."""

    spans: list[tuple[int, int]]
    features: list[list[float]]
    given: list[int]
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]


def _features(word: str) -> list[float]:
    digits = sum(c.isdigit() for c in word)
    letters = sum(c.isalpha() for c in word)
    return [1, *(low <= digits <= high for low, high in ((1, 2), (3, 4), (5, 7), (8, 12), (13, 19), (20, 1 << 30))),
            "@" in word, "+" in word, "-" in word, "(" in word, "." in word, word.count(".") >= 3,
            letters > 0, letters > digits, any(c in word for c in "=:\"'/_")]


def _keys(word: str) -> list[str]:
    """What repeated or similar tokens have in common: a mailbox, or a number that is the same but for
    its last digit or its first few (a country code). Fewer equal digits say nothing."""
    if "@" in word:
        return ["@" + word.strip(_EDGES).split("@")[0].lower()]
    digits = "".join(c for c in word if c.isdigit())
    return list(dict.fromkeys([digits, digits[:-1], f"-{digits[-9:]}"])) if len(digits) >= 9 else [digits] if len(digits) >= 6 else []


def tokens_of(text: str, spans: list[Span]) -> Tokens:
    """The field's tokens of one text; those within ``spans`` get their kind's label (from 1)."""
    out, last, similar = Tokens([], [], [], [], []), None, {}
    ordered, k = sorted((s, e, kind) for kind, s, e in spans), 0
    at = _CANDIDATE.search(text)
    while at:
        # The word around the next digit or at sign.
        start = at.start()
        floor = out.spans[-1][1] if out.spans else 0
        while start > floor and text[start - 1] not in " \t\n\x0b\x0c\r":
            start -= 1
        word = _WORD.match(text, start)
        while k < len(ordered) and ordered[k][1] <= start:
            k += 1
        number = len(out.spans)
        inside = k < len(ordered) and ordered[k][0] < word.end()
        out.given.append(ordered[k][2] + 1 if inside else -1)
        if last is not None and not text[last:start].strip(" \t\n\x0b\x0c\r"):
            out.chain.append((number - 1, number))
        for key in _keys(word[0]):
            similar.setdefault(key, []).append(number)
        out.spans.append(word.span())
        out.features.append(_features(word[0]))
        last = word.end()
        at = _CANDIDATE.search(text, last)
    for numbers in similar.values():
        clear = [n for n in numbers if out.given[n] >= 0]
        out.skip += zip(clear or numbers, (clear or numbers)[1:])
        for n in numbers if clear else ():
            if out.given[n] < 0:
                k = bisect.bisect(clear, n)
                out.skip.append((min(clear[max(k - 1, 0):k + 1], key=lambda c: abs(c - n)), n))
    return out


class SkipChainField:
    """Potentials: of a token's features, of neighbours, and of distant tokens that resemble. The last
    one favours equal labels, all labels alike: repeating a number makes it no more of a kind."""

    def __init__(self):
        n = len(KINDS) + 1
        self.node = np.zeros((len(_features("")), n))
        self.chain, self.skip = np.zeros((n, n)), np.zeros((n, n))

    def train(self, texts: list[Tokens], labels: list[list[int]], steps: int = 400, rate: float = 0.1) -> None:
        """Maximise the pseudo-likelihood: each label given its features and its neighbours' labels."""
        features, y, chain, skip = _joined(texts, np.concatenate([np.array(l) for l in labels]))
        one = np.eye(len(KINDS) + 1)[y]
        total = lambda edges, values, to, of: np.stack([np.bincount(edges[:, to], values[edges[:, of], k], len(y)) for k in range(values.shape[1])], axis=1)
        before, after = total(chain, one, 1, 0), total(chain, one, 0, 1)
        distant = total(skip, one, 1, 0) + total(skip, one, 0, 1)
        values = [self.node, self.chain, self.skip]
        mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            logits = features @ self.node + before @ self.chain + after @ self.chain.T + distant @ self.skip
            d = (_softmax(logits) - one) / len(y)
            agreement = np.eye(len(self.skip)) * np.sum(distant * d)
            gradients = [features.T @ d, before.T @ d + d.T @ after, agreement]
            for v, g, m, s in zip(values, gradients, mean, square):  # Adam with a small pull towards 0
                g = g + 1e-4 * v
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def marginals(self, texts: list[Tokens]) -> np.ndarray:
        """Label probabilities of all tokens by loopy belief propagation, all texts side by side."""
        given = np.concatenate([np.array(t.given) for t in texts])
        features, _, chain, skip = _joined(texts, given)
        own = features @ self.node
        own[given >= 0] = -50
        own[given >= 0, given[given >= 0]] = 50
        source = np.concatenate([chain[:, 0], chain[:, 1], skip[:, 0], skip[:, 1]])
        target = np.concatenate([chain[:, 1], chain[:, 0], skip[:, 1], skip[:, 0]])
        n, m = len(chain), len(skip)
        back = np.concatenate([np.arange(n) + n, np.arange(n), np.arange(m) + 2 * n + m, np.arange(m) + 2 * n])
        kinds = np.stack([self.chain, self.chain.T, self.skip])
        pair = kinds[np.repeat([0, 1, 2], [n, n, 2 * m])]
        messages, belief = np.zeros((len(source), own.shape[1])), own.copy()
        open_ = given[target] < 0  # a given label stays, whatever other tokens say
        moves, active = np.zeros(len(source)), np.flatnonzero(open_)
        while len(active):
            scores = (belief[source[active]] - messages[back[active]])[:, :, None] + pair[active]
            top = scores.max(axis=1)
            new = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
            new -= new.max(axis=1, keepdims=True)
            step = (new - messages[active]) * (0.5 * 0.95 ** np.maximum(moves[active] - _FREE_MOVES, 0))[:, None]
            messages[active] += step
            belief += np.stack([np.bincount(target[active], step[:, k], len(own)) for k in range(own.shape[1])], axis=1)
            # Messages go on that still move themselves or start at a token that heard something new.
            moving = active[np.abs(step).max(axis=1) > _SETTLED]
            moves[moving] += 1
            heard = np.zeros(len(own), bool)
            heard[target[moving]] = True
            again = heard[source] & open_
            again[moving] = True
            active = np.flatnonzero(again)
        return _softmax(belief)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _joined(texts: list[Tokens], labels: np.ndarray):
    """One graph of all texts' tokens."""
    first = np.cumsum([0] + [len(t.spans) for t in texts])
    edges = lambda name: np.concatenate([np.array(getattr(t, name), np.int64).reshape(-1, 2) + f for t, f in zip(texts, first)])
    return np.array([f for t in texts for f in t.features], float), labels, edges("chain"), edges("skip")


def _weakened(kind: int, mention: str) -> str:
    """A mention without the mark by which its pattern knows it."""
    if kind == 0:
        return mention.rsplit(".", mention.split("@")[1].count("."))[0]
    return mention[1:] if kind == 3 else mention[:-1] if kind == 2 else mention.rsplit(".", 1)[0]


def _few_texts(docs: DataFrame) -> DataFrame:
    """Pieces of about twice :data:`SAMPLE_DOCUMENTS` different texts that hold a digit or an at sign,
    or of all if there are fewer: those whose hashes are smallest, below a bound that their number gives."""
    place = F.greatest(F.regexp_instr("text", F.lit("[0-9@]")) - SAMPLE_CHARACTERS // 4, F.lit(1))
    piece = F.substring("text", place, F.lit(SAMPLE_CHARACTERS))
    rows = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("order"), piece.alias("piece"))
    number = rows.agg(F.approx_count_distinct("order").alias("n")).first()["n"]
    below = 2**64 * 2 * SAMPLE_DOCUMENTS // max(number, 2 * SAMPLE_DOCUMENTS) - 1 - 2**63
    return rows.where(F.col("order") <= below).distinct()


def train_field(docs: DataFrame) -> SkipChainField:
    """Train on pieces of :data:`SAMPLE_DOCUMENTS` different texts at most. The rows that reach the
    driver don't grow with the table. Without any text with a digit or an at sign the field labels nothing."""
    return _trained_on([r["piece"] for r in _few_texts(docs).orderBy("order", "piece").limit(SAMPLE_DOCUMENTS).collect()])


def _trained_on(pieces: list[str]) -> SkipChainField:
    texts, labels, loose = [], [], []

    def add(text: str, marked: list[Span]) -> None:
        tokens = tokens_of(text, marked)
        if tokens.spans:
            texts.append(tokens)
            labels.append([max(g, 0) for g in tokens.given])

    for text in pieces:
        spans = pattern_spans(text)
        add(text, spans)
        for kind, start, end in spans[:1]:
            weak = _weakened(kind, text[start:end])
            longer = f"{text} word {weak}"
            add(longer, [*spans, (kind, len(longer) - len(weak), len(longer))])
            loose.append(weak)
    for weak in loose:
        add(f"word {weak} word", [])
        add(f"word {weak} word {weak} word {weak}", [])
    field = SkipChainField()
    if texts:
        field.train(texts, labels)
    else:
        field.node[0, 0] = 50
    return field


def _added(text: str, tokens: Tokens, scores: np.ndarray, spans: list[Span]) -> list[Span]:
    """Runs of neighbouring open tokens with one likely kind, without punctuation at their ends."""
    kinds, joined, out = scores.argmax(axis=1), {b for _, b in tokens.chain}, []
    for i, (start, end) in enumerate(tokens.spans):
        if tokens.given[i] >= 0 or not kinds[i] or scores[i].max() < LEAST_PROBABILITY:
            continue
        if out and i in joined and out[-1][0] == i - 1 and out[-1][1] == kinds[i]:
            out[-1] = (i, kinds[i], out[-1][2], end)
        else:
            out.append((i, kinds[i], start, end))
    trimmed = ((int(kind) - 1, end - len(text[start:end].lstrip(_EDGES)), start + len(text[start:end].rstrip(_EDGES))) for _, kind, start, end in out)
    return [s for s in trimmed if s[1] < s[2]]


def find_spans(texts: list[str | None], field: SkipChainField) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text, in order: the pattern matches, and the spans that the field adds."""
    waiting, size = [], 0

    def settled():
        open_ = [t for _, _, t in waiting if t and -1 in t.given]
        scores, at = field.marginals(open_) if open_ else None, 0
        for text, spans, tokens in waiting:
            more = []
            if tokens and -1 in tokens.given:
                more = _added(text, tokens, scores[at:at + len(tokens.spans)], spans)
                at += len(tokens.spans)
            yield spans, more

    for text in texts:
        spans = pattern_spans(text) if text else []
        tokens = tokens_of(text, spans) if text else None
        waiting.append((text, spans, tokens))
        size += len(tokens.spans) if tokens else 0
        if size > _TOKENS_AT_ONCE:
            yield from settled()
            waiting, size = [], 0
    yield from settled()


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def _reporter(field: SkipChainField):
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(find_spans(batch.column(1).to_pylist(), field))
            counts = [pa.array([sum(s[0] == k for s in spans) for spans, _ in found], pa.int64()) for k in range(len(KINDS))]
            digests = [hashlib.sha256(_listed(spans).encode()).hexdigest() for spans, _ in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(digests), pa.array([_listed(a + b) for a, b in found]),
                                              pa.array([len(b) for _, b in found], pa.int64())],
                                             names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    return report


def _with_candidates(text: str = "text"):
    """The text where it can hold personal data at all, else null: most texts stay out of Python."""
    return F.when(F.col(text).rlike("[0-9@]"), F.col(text))


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored): numbers of
    pattern matches by kind, ``base_sha256`` of their list, ``spans`` with those that the field adds
    (``kind:start:end`` in characters, end exclusive) and ``n_added``. A null or empty text has none."""
    kinds = "doc_id BIGINT, n_email BIGINT, n_ip BIGINT, n_card BIGINT, n_phone BIGINT, base_sha256 STRING, spans STRING, n_added BIGINT"
    return docs.select(F.col("doc_id").cast("bigint"), _with_candidates().alias("text")).mapInArrow(_reporter(field), kinds)


def mask_text(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, end = [], 0
    for start, stop, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with all found spans in ``text`` masked; other columns stay as they are."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = iter(find_spans([t if t and _CANDIDATE.search(t) else None for t in texts], field))
            masked = [mask_text(t, a + b) if a or b else t for t, (a, b) in zip(texts, found)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(masked, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def documents_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all ``documents``, with a field trained on a sample of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return find_personal_data(docs, train_field(docs))
