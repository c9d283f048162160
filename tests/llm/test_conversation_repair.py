"""Repaired conversations, against a search over all edits of one turn after another."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from citystream.llm import conversation_repair as repairs


def by_search(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]], dict[str, int]]:
    """Cost, edits, repaired turns and faults of (role, text) pairs in order."""
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    follows = {"": "us", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at: int, before: str, inserts: int) -> tuple[int, str, tuple]:
        ways = [(0, "", ())] if at == len(turns) and before in ("", "a") else []

        def way(cost, letter, turn, *state):
            more, letters, rest = best(*state)
            ways.append((cost + more, letter + letters, (*turn, *rest)))

        if inserts < 3:
            for role in follows[before].replace("s", ""):
                way(5, "I", [({"u": "user", "a": "assistant"}[role], "")], at, role, inserts + 1)
        if at < len(turns):
            role, text = turns[at]
            way(2, "D", [], at + 1, before, 0)
            if faults[at] in ("", "truncated"):
                extra = 5 if faults[at] else 0
                if role[:1] and role[0] in follows[before]:
                    way(extra, "K", [(role, text)], at + 1, role[0], 0)
                for other in ("user", "assistant"):
                    if other[0] in follows[before]:
                        way(extra + 1, "R", [(other, text)], at + 1, other[0], 0)
        return min(ways) if ways else (10 ** 6, "", ())

    cost, letters, repaired = best(0, "", 0)
    return cost, letters, list(repaired), {fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")}


def test_grammar_writes_the_texts_back():
    rng = random.Random(5)
    texts = [np.array([rng.randrange(3) for _ in range(rng.choice([1, 2, 7, 60]))]) for _ in range(60)] + [np.zeros(99, int)]
    rules, written = repairs.write_grammar([text.copy() for text in texts], 3)

    def spelled(symbol):
        return [symbol] if symbol < 3 else [part for half in rules[symbol - 3] for part in spelled(half)]

    assert [[part for symbol in text for part in spelled(symbol)] for text in written] == [text.tolist() for text in texts]
    assert sum(map(len, written)) < 0.6 * sum(map(len, texts))
    assert repairs.write_grammar([], 3) == ([], [])


# Made-up chat turns, some of them damaged on purpose.
TEXTS = ["Fine.", "Well?", "Cut off", " \n", "", "One.", "Two!", "Three. \t"]
ROLES = ["user", "user", "assistant", "assistant", "system", "tool", ""]


@pytest.mark.parametrize("chunk_bits", [1, 16])
def test_repairs(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(repairs, "CHUNK_BITS", chunk_bits)
    rng = random.Random(chunk_bits)
    conversations = {i: [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 9))] for i in range(250)}
    conversations[300] = [("user" if i % 2 else "assistant", f"Text {i}.") for i in range(90)]
    conversations[None] = [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hello!")]
    rows = [(name, turn * 2, role or None, text or None, "extra") for name, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    reports, repaired = repairs.repair(turns)
    digests = {row.conversation: row for row in repairs.digest_repairs(repaired).collect()}
    made = defaultdict(list)
    for row in sorted(repaired.collect(), key=lambda row: (row.place, row.step)):
        if row.role is not None:
            made[row.conversation].append((row.role, row.text))
    found = reports.collect()
    assert {row.conv_id for row in found} == set(conversations) and len(found) == len(conversations)
    for row in found:
        own = conversations[row.conv_id]
        cost, letters, expected, faults = by_search(own)
        initials = "".join(role[:1] or "-" for role, _ in own)
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        assert (row.cost, row.illegal, row.gaps) == (cost, illegal, len(own) - 1)
        assert {fault: row[fault] for fault in faults} == faults
        assert made[row.conversation] == expected
        text = "\n".join(f"{role}:{text}" for role, text in expected)
        assert (digests[row.conversation].audit, digests[row.conversation].repaired_sha256) == (
            letters, hashlib.sha256(text.encode()).hexdigest())


def test_missing_and_repeated_numbers(spark):
    rows = [(1, None, "user", "A."), (1, 3, "assistant", "B."), (1, 3, "assistant", "B."), (1, 7, "user", "C."),
            (2, None, "user", "A."), (2, None, "assistant", "B.")]
    reports, repaired = repairs.repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {row.conv_id: (row.gaps, row.duplicate, row.cost) for row in reports.collect()}
    assert got[1] == (3, 1, 4) and got[2][:2] == (0, 0)
    empty = [table.count() for table in repairs.repair(repaired.limit(0).selectExpr("place conv_id", "place turn", "role", "text"))]
    assert empty == [0, 0]
