"""Phrases against plain counts of all runs of words, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from beanline.llm import collocations
from beanline.llm.collocations import Frequent, best_phrases, count_pairs, count_phrases, score_phrases

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, phrase STRING, a DOUBLE"


def _plain(rows, least, most):
    counts, total = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = lambda p: any(len(q) > len(p) and f[q] >= f[p] and any(q[i:i + len(p)] == p for i in range(len(q))) for q in frequent)
        scored = []
        for p in frequent:
            if not inside(p):
                score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def _rows():
    random = np.random.default_rng(11)
    vocabulary = ["the", "The", "of", "bean", "roast", "crème", "日本", "x", "green", "mill", "dry", "lot"]
    phrases = ["the green bean of", "x x x x x x", "New York City Hall", "\tdry\t mill"]
    texts = []
    for _ in range(120):
        parts = [random.choice(phrases) if random.random() < 0.2 else random.choice(vocabulary) + random.choice(["", "", "", ".", ", ", "\n", " ?", "\x85"]) for _ in range(60)]
        texts.append(" ".join(parts))
    rows = [(i, t, ["en", "fr", None, "und"][i % 4], "p", 1.5) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, None, "en", None, None), (1, "", "de", None, None), (2, "?!\n .", None, None, None), (3, "alone", "it", None, None)]


@pytest.mark.parametrize("least, most", [(3, 10_000), (12, 15)])
def test_phrases_equal_plain_counts(spark, least, most):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = best_phrases(score_phrases(count_phrases(docs, least)), most).collect()
    assert sorted(map(tuple, found)) == _plain(rows, least, most)


def test_no_documents(spark):
    assert best_phrases(score_phrases(count_phrases(spark.createDataFrame([], SCHEMA)))).count() == 0


def test_tiles_and_sorted_pairs_count_alike(monkeypatch):
    random = np.random.default_rng(2)
    keys = random.integers(0, 1 << 63, 9000, dtype=np.uint64)
    left, right = (keys[np.minimum(random.zipf(1.3, 400_000), 9000) - 1] for _ in range(2))
    phrase = collocations._joined(left, right)
    frequent = Frequent(keys[:collocations.RANKS], np.zeros(0, np.uint8))
    expected = Counter(phrase.tolist())
    for filled in (1, 1000, 1 << 60):
        monkeypatch.setattr(collocations, "_WELL_FILLED", filled)
        at, counts = count_pairs(frequent, left, right, phrase)
        assert dict(zip(phrase[at].tolist(), counts.tolist())) == expected and len(at) == len(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n = 3 * 10**12 + 7, 9 * 10**15 + 11
    schema = "phrase BIGINT, lang STRING, text STRING, a BIGINT, heads ARRAY<BIGINT>, tails ARRAY<BIGINT>"
    one = spark.createDataFrame([(0, "en", None, n, [n], [n])], schema)
    two = spark.createDataFrame([(1, "en", "x y", a, [a + 1, a], [a + 2, a], )], schema)
    assert score_phrases([one, two]).collect()[0].score == 1000 * a * n // ((a + 1) * (a + 2))
