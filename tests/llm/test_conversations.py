"""Conversation repair against a plain search through all ways, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from beanline.llm import conversations
from beanline.llm.conversations import conversation_report, crossings, piece_borders, piece_edits, piece_step, repair_conversations, repaired_turns, turn_step

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, place STRING"


def _best(rows):
    """Cheapest edits, first by audit, of ``(role, text, must go, truncated)`` rows; all ways by state."""
    ways = {"": (0, "", [])}  # by initials so far, shortened to the last two
    short = lambda roles: roles if len(roles) < 2 else roles[-1]

    def spread(ways):
        for _ in range(2):
            for roles, (cost, audit, turns) in list(ways.items()):
                role = "a" if roles[-1:] == "u" else "u"
                keep(ways, role, cost + 5, audit + "I", [*turns, ({"u": "user", "a": "assistant"}[role], "")])
        return ways

    def keep(ways, roles, cost, audit, turns):
        if roles not in ways or (cost, audit) < ways[roles][:2]:
            ways[roles] = (cost, audit, turns)

    for role, text, gone, truncated in rows:
        after = {}
        for roles, (cost, audit, turns) in spread(ways).items():
            keep(after, roles, cost + 2, audit + "D", turns)
            if gone:
                continue
            need = "a" if roles[-1:] == "u" else "u"
            stay = 5 * truncated
            keep(after, need, cost + 1 + stay, audit + "R", [*turns, ({"u": "user", "a": "assistant"}[need], text)])
            if role[:1] == need:
                keep(after, need, cost + stay, audit + "K", [*turns, (role, text)])
            if role[:1] == "s" and roles == "":
                keep(after, "s", cost + stay, audit + "K", [*turns, (role, text)])
        ways = after
    return min((way for roles, way in spread(ways).items() if roles in ("", "a")), key=lambda way: way[:2])


def _plain_report(turns):
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    seen, rows, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in turns:
        stripped = text.strip(conversations.SPACES)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None
        seen.add((role, text))
        counts.update({fault: counts[fault] + 1} if fault else {})
        rows.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = [t for known, t, *_ in turns if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, repaired = _best(rows)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return (gaps, *counts.values(), illegal, cost, audit, digest)


def test_halving_equals_a_search_through_all_ways():
    random.seed(5)
    for _ in range(1500):
        kinds = "".join(random.choices("suaxdSUAX", [2, 6, 6, 1, 1, 1, 1, 1, 1], k=random.randint(1, 14)))
        rows = [({"s": "system", "u": "user", "a": "assistant"}.get(k.lower(), "x"), str(i), k == "d", k.isupper()) for i, k in enumerate(kinds)]
        cost, audit, _ = _best(rows)
        cut = random.randint(0, len(kinds))
        for pieces in ([kinds], [kinds[:cut], kinds[cut:]], list(kinds)):
            pieces = [p for p in pieces if p]
            borders = piece_borders([piece_step(p) for p in pieces])
            found = [e for k, p in enumerate(pieces) for e in piece_edits(p, borders[k], borders[k + 1], k == len(pieces) - 1)]
            assert "".join(a for a, _ in found) == audit, kinds


def test_a_way_may_need_inserted_turns():
    """No cheapest repair of a whole conversation inserts a turn, but a part of one may have to."""
    states = crossings([turn_step("a"), turn_step("")], conversations.START, conversations.START)
    assert states == [0, 0, 0]
    assert piece_edits("a", conversations.START, conversations.ASSISTANT, True) == [("IK", [("user", False), (None, True)])]


TEXTS = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Yes. ", "日本。", "Well…"]
ROLES = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]


@pytest.fixture(scope="module")
def turns(spark):
    random.seed(7)
    rows = [(c, random.choice([None, *range(9)]), random.choice(ROLES), random.choice(TEXTS), "extra") for c in range(60) for _ in range(random.randint(1, 12))]
    rows += [(100, t, ROLES[t % 2], f"Turn {t}.", None) for t in range(3000)]  # one conversation over many tasks
    rows += [(101, 5, "user", "Again.", None)] * 500 + [(None, 1, "user", "Hello.", None), (None, 2, "assistant", "Hi.", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_reports_equal_plain_ones(turns, spark):
    plain = {}
    for r in turns.collect():
        plain.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        repaired = repair_conversations(turns)
    finally:
        spark.conf.set(setting, before)
    asked = turns.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id BIGINT"))
    got = {r.conv_id: tuple(r)[1:] for r in conversation_report(repaired, asked).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {c: _plain_report(rows) for c, rows in plain.items()}
    roles = {}
    for r in repaired_turns(repaired).orderBy("place", "number").collect():
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert all(re.fullmatch("s?(ua)+", r) for r in roles.values()) and len(roles[100]) == 3000


def test_no_turns(turns):
    repaired = repair_conversations(turns.limit(0))
    assert repaired.count() == 0 and conversation_report(repaired, turns.limit(0)).count() == 0
