"""Operators on documents against plain Python versions, on small rows made up for the tests:
nulls, empty and wordless texts, repeated rows and ids, copies, and extra columns with odd names."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from beanline.llm import licence_notices, licence_texts, mixing, near_duplicates, packing, personal_data, quality_rules, repeated_passages, token_store, tokens
from beanline.llm.tokens import default_tokenizer, encoder
from beanline.sources import intermediate_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = np.random.default_rng(1)
VOCABULARY = ["the", "of", "Bean", "crème", "x1", "roast,", "日本", "and", "mill", "dry", "wet", "lot"]


def _prose(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY, n))


LONG = _prose(300)
EDITED = LONG.split()
EDITED[40] = "changed"
TEXTS = [None, "", " \n\t ", "one", "two words", LONG, LONG, LONG.upper().replace("È", "è").replace("CRèME", "crème"), " ".join(EDITED), _prose(3000),
         "a b c d\na b c d\n\nx # $ <b>", _prose(60) + "\n" + " ".join(LONG.split()[100:140]), "\x1c odd \x85 spaces\xa0here <|endoftext|>", "é" * 50, _prose(12), _prose(13)]
ROWS = [(i, t, "made", 1.5) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id BIGINT, text STRING, source STRING, score DOUBLE"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, a repeated id with another text, and rows without an id."""
    return spark.createDataFrame([*ROWS, ROWS[5], (5, "another text", None, None), (None, LONG, None, None), (None, None, None, None)], SCHEMA)


def _words(text):
    return WORD.findall(text or "")


def _shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_near_duplicates_match_all_pairs(docs, odd, spark):
    sets = {i: _shingles(t) for i, t, *_ in ROWS}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {k: new if v == old else v for k, v in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), c, c == i) for i, c in component.items()}
    assert near_duplicates.find_near_duplicates(odd).count() == len(ROWS) + 4
    assert near_duplicates.drop_near_duplicates(odd).columns == odd.columns
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0


def test_corpus_keeps_texts_that_differ_in_two_places(spark):
    """Similarity 0.79 on runs of five words, 0.83 on runs of four."""
    words = [f"w{i}" for i in range(90)]
    other = [*words[:30], "new", *words[31:60], "newer", *words[61:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other)), (3, " ".join(words[:-1]))], "doc_id BIGINT, text STRING")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == [1, 2]
    assert [r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()] == [1]


def test_block_comparison_finds_links_that_no_pivot_shows():
    """Two pairs of near sets in one block, given as four components."""
    import pyarrow as pa
    base = [np.sort(RANDOM.integers(1, 1 << 62, 50, dtype=np.uint64)) for _ in range(2)]
    sets = [base[0], np.sort(np.append(base[0][1:], np.uint64(7))), base[1], np.sort(np.append(base[1][2:], np.uint64(9)))]
    signatures = near_duplicates._signature(near_duplicates._minima(sets)).view(np.int64)
    block = pa.table({"node": [1, 2, 3, 4], "component": [1, 2, 3, 4], "signature": [list(map(int, s)) for s in signatures],
                      "shingles": [s.view(np.int64).tolist() for s in sets]})
    assert near_duplicates._block_comparer(80)(block).to_pylist() == [{"a": 1, "b": 2}, {"a": 3, "b": 4}]


def test_repeated_passages_match_plain_windows(docs, odd):
    seen = {}
    for i, text, *_ in ROWS:
        for k in range(len(_words(text)) - 12):
            seen.setdefault(tuple(_words(text)[k:k + 13]), i)
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for i, text, *_ in ROWS:
        words = _words(text)
        gone = {k + j for k in range(len(words) - 12) if seen[tuple(words[k:k + 13])] < i for j in range(13)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i] == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert repeated_passages.remove_repeated_passages(odd).count() == len(ROWS) + 4
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_passages_shared_by_several_tasks(spark):
    """One passage in 400 documents, others in two, one or none, over more tasks than passages."""
    passages = [7] * 400 + [1, 1, 2, 8, 8, 9]
    rows = [(int(d), i, p // 4, p) for i, (d, p) in enumerate(zip(RANDOM.integers(0, 300, len(passages)), passages))]
    first = {p: min(d for d, _, _, q in rows if q == p) for p in set(passages)}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        suffixes = spark.createDataFrame(rows, "doc_id BIGINT, place BIGINT, prefix BIGINT, passage BIGINT")
        found = repeated_passages._later_suffixes(suffixes).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, found)) == sorted((d, i) for d, i, _, p in rows if d > first[p])


def test_quality_counts_match_plain_counts(docs, odd):
    for r in quality_rules.measure_quality(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words, lines = _words(text), [l for l in text.split("\n") if _words(l)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.measure_quality(odd).count() == len(ROWS) + 4


def test_licence_notices(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "this work is licensed under the gnu general public license version 3"),
            (3, "Released yesterday under the old bridge."), (4, None), (5, ""), (6, "...")]
    found = licence_notices.find_notices(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert sorted((r.doc_id, r.sentence, r.licence, round(r.dice, 3)) for r in found) == [(1, 1, "MIT", 1.0), (2, 0, "GPL-3.0", 1.0)]


def test_licence_notices_across_lines_and_inside_sentences(spark):
    full = dict(licence_texts.FULL_TEXTS)
    header = dict(licence_texts.HEADERS)["GPL-3.0"]
    wrapped = lambda text: "\n".join(re.findall(r"\S+(?:\s+\S+){0,7}", text))
    rows = [(1, f"Copyright (c) 2020 Somebody\n\n{wrapped(full['MIT'])}\n\nint main() {{}}"), (2, wrapped(full["BSD-3-Clause"]).replace("copyright holder", "University")),
            (3, f"/* {wrapped(header)} */"), (4, "Intro.\nThis project is licensed under\nthe terms of the MIT License\nand more text follows here"),
            (5, "This package, its tests and its documentation are released under the MIT License"),
            (6, "İ. Released under the MIT License. Licensed under CC BY 4.0."), (7, "This machine is free of charge under the terms of the lease. " * 30)]
    found = licence_notices.find_notices(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(1, "MIT"), (2, "BSD-3-Clause"), (3, "GPL-3.0"), (4, "MIT"), (5, "MIT"), (6, "CC-BY-4.0"), (6, "MIT")]
    notices = {(r.doc_id, r.licence): (r.sentence, r.notice) for r in found}
    assert notices[4, "MIT"] == (1, "This project is licensed under\nthe terms of the MIT License")
    assert notices[5, "MIT"] == (0, "released under the MIT License") and notices[6, "MIT"] == (1, "Released under the MIT License.")


def test_encoder_equals_whole_texts():
    whole = Tokenizer.from_file(default_tokenizer())
    for text in [t or "" for t in TEXTS] + ["it's IT'S o'll .'s ''s", "ΣΑΣ İx ²½", "a<|endoftext|>b", "“It's” IT'S, Été×2 ſ Kg ÿŸ e\u0301t\u00e9 a\x00B\x7f C'RE"]:
        assert encoder(default_tokenizer())(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_encoder_looks_pieces_up_whatever_surrounds_them(monkeypatch):
    encoded = []
    missing = tokens._Remembered.__missing__
    monkeypatch.setattr(tokens._Remembered, "__missing__", lambda self, key: encoded.append(key) or missing(self, key))
    encode = tokens.Encoder(default_tokenizer())
    encode("mill Mill, (mill) MILL's, mill's")
    assert sorted(encoded) == ["'s", "(", ")", ",", "mill"]
    encode("“Mill” Mill, mill")  # only the word in curly quotes is new
    assert encoded[5:] == ["“Mill”", "Mill"]


def test_token_store_round_trip(docs, odd, spark):
    folder = intermediate_folder(spark, "store-test")
    token_store.write_store(odd, folder, default_tokenizer())
    keys = spark.createDataFrame([(5, 0), (5, 1), (5, 2), (9, 0), (None, 0), (77, 0), (9, 1)], "doc_id BIGINT, copy INT")
    rows = {(r.doc_id, r.copy): r for r in token_store.read_ids(spark, folder, token_store.find(spark, folder, keys)).collect()}
    assert set(rows) == {(5, 0), (5, 1), (5, 2), (9, 0), (None, 0)}  # unknown keys give nothing
    ids = lambda text: list(np.frombuffer(encoder(default_tokenizer())(text), "<u4")) + [1]
    assert rows[9, 0].ids == ids(TEXTS[9])
    assert sorted(rows[5, k].ids for k in range(3)) == sorted([ids(LONG), ids(LONG), ids("another text")])


def test_perfect_hash_is_minimal():
    h1, h2 = RANDOM.integers(0, 1 << 63, (2, 5000), dtype=np.uint64)
    assert sorted(token_store.slots(h1, h2, *token_store.perfect_hash(h1, h2))) == list(range(5000))


def test_packing_places_every_piece_once(docs, odd):
    for rows, count in ((docs, len(ROWS)), (odd, len(ROWS) + 4), (docs.limit(0), 0)):
        packed = packing.pack_documents(rows, default_tokenizer(), size=128)
        filled = {}
        for r in packed.collect():
            filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
        for parts in filled.values():
            parts.sort()
            assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 128
        assert packed.where("piece = 0").count() == count
    sequences = packing.build_sequences(docs, packing.pack_documents(docs, default_tokenizer(), size=128), default_tokenizer(), size=128)
    encode = encoder(default_tokenizer())
    assert sum(len(r.ids) for r in sequences.collect()) == sum(len(encode(t)) + 4 for t in TEXTS)


def test_plan_fills_exact_complements():
    counts = np.zeros(11, int)
    counts[[10, 7, 5, 3, 2, 1]] = [2, 2, 1, 1, 3, 3]
    plan = packing.plan_sequences(counts, 10)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 10
        used.update({n: k * times for n, k in Counter(lengths).items()})
    assert used == {n: c for n, c in enumerate(counts) if c} and sum(t for _, t in plan) == 6  # 57 places, no fewer than 6


def test_mix_reaches_targets(spark):
    rows = [(i, _prose(int(n)), s) for i, (n, s) in enumerate(zip(RANDOM.integers(1, 40, 900), ["a", "b", None] * 300))]
    table = spark.createDataFrame([*rows, (900, None, "a")], "doc_id BIGINT, text STRING, source STRING")
    sizes = mixing.document_sizes(table)
    targets = {r.source: r for r in mixing.source_targets(sizes).collect()}
    total = sum(r.source_size for r in targets.values())
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * total)
    assert targets["a"].target == 2 * targets["a"].source_size
    one, two = (sorted(map(tuple, mixing.choose_copies(sizes, mixing.source_targets(sizes)).select("doc_id", "copies", "size", F_source()).collect())) for _ in range(2))
    assert one == two and max(c for _, c, *_ in one) <= 2
    for name, target in targets.items():
        assert abs(sum(c * n for _, c, n, s in one if s == (name or "")) - target.target) <= 20
    assert mixing.mix_documents(table).where("text IS NOT NULL").count() == sum(c for _, c, n, _ in one if n)
    assert mixing.mix_documents(table.limit(0)).count() == 0


def test_mix_keeps_large_and_missing_ids_and_clashing_columns(spark):
    large = 2**62 + 1
    rows = [(large + i, _prose(30), "a", i, "x") for i in range(300)] + [(None, _prose(20), "a", 300, "y")]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, _taken INT, times STRING").coalesce(1)
    sizes = mixing.document_sizes(table)
    copies = {r.doc_id: r.copies for r in mixing.choose_copies(sizes, mixing.source_targets(sizes)).collect()}
    assert copies.keys() == {r[0] for r in rows}
    mixed = mixing.mix_documents(table)
    assert mixed.columns == table.columns
    taken = Counter((r.doc_id, r._taken) for r in mixed.collect())
    assert taken == {(r[0], r[3]): copies[r[0]] for r in rows if copies[r[0]]} and abs(sum(copies.values()) - 451) <= 2


def test_near_duplicate_removal_judges_texts_under_one_id_apart(spark):
    rows = [(1, LONG, 0), (1, _prose(80), 1), (1, LONG, 0), (2, LONG + " end", 2), (3, "other words here", 3), (None, LONG, 4)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, low INT")).collect()
    numbers = sorted(r.low for r in kept)
    assert numbers in ([0, 1, 3, 4], [1, 2, 3, 4])  # of LONG and its copy with one more word, one stays


def F_source():
    from pyspark.sql import functions as F
    return F.coalesce("source", F.lit("")).alias("source")


def test_personal_data(spark):
    # Made-up addresses and numbers.
    rows = [(1, "mail joe.x@ab.com or +1 (234) 567-8901, host 10.0.0.255 not 10.0.0.256"), (2, "pay 4111 1111 1111 1111"), (3, None), (4, ""), (5, "plain"),
            (6, "joe.x@ab.com wrote; answer joe.x@ab"), (7, "@" * 300 + "1" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    field = personal_data.train_field(docs)
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, field).collect()}
    assert (got[1].n_email, got[1].n_phone, got[1].n_ip, got[2].n_card) == (1, 1, 1, 1)
    assert got[1].base_sha256 == hashlib.sha256(b"email:5:17,ip:45:55,phone:21:38").hexdigest()
    assert got[3].spans == got[4].spans == got[5].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, field).collect()}
    assert masked[2] == "pay <card>" and masked[3] is None and masked[5] == "plain"
