"""Benchmark passages in documents, against a search for every run of words."""

from __future__ import annotations

import random

import pytest

from citystream.llm.decontamination import (PART_WORDS, PassageAutomaton, find_passages, merged, remove_passages,
                                            words_of)


def by_search(words: list[bytes], items: list[tuple[str, list[bytes], int]]) -> tuple[set[int], set[str]]:
    """Places of words inside any passage, and the items that have passages, by trying every one."""
    hit, names = set(), set()
    for name, own, size in items:
        runs = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in runs:
                hit.update(range(i, i + size))
                names.add(name)
    return hit, names


@pytest.mark.parametrize("letters", [b"ab", b"abcdef"])
def test_automaton_finds_what_a_search_finds(letters):
    rng = random.Random(3)

    def some(most: int) -> list[bytes]:
        return [bytes([rng.choice(letters)]) for _ in range(rng.randint(1, most))]

    for _ in range(150):
        items = []
        for name in range(rng.randint(1, 6)):
            words = some(12)
            items.append((str(name % 4), words, rng.randint(1, min(5, len(words)))))
        automaton = PassageAutomaton(iter(items))
        for _ in range(5):
            words = some(40)
            spans, names = automaton.passages(words)
            assert ({place for start, stop in spans for place in range(start, stop)}, names) == by_search(words, items)
            assert spans == merged(spans)


def test_words():
    assert words_of("Ab-c1, É_x\x00y") == [b"ab", b"c1", "É".encode(), b"x", b"y"]
    assert words_of(None) == words_of(" .") == []


#: Made-up test items and documents.
ITEMS = [(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "Short, item!"), (2, "Short, item!"),
         (3, None), (4, "..."), (None, "nameless thing")]
DOCS = [(1, "x ONE two three: four five six seven eight nine ten y"), (2, "one two three four five six seven eight nine"),
        (3, "a short item and a SHORT item"), (4, None), (5, ""), (6, "nameless thing"), (6, "nameless thing"),
        (None, "z " * 50_000 + "two three four five six seven eight nine ten eleven twelve")]


@pytest.mark.parametrize("block_words", [400_000, 8])
def test_found_passages(spark, block_words):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    docs = spark.createDataFrame([(*row, "kept") for row in DOCS], "doc_id int, text string, passages string")
    found = find_passages(docs, items, block_words=block_words).select("doc_id", "passages.*").collect()
    got = sorted(((r.doc_id or 0, r.n_words, list(zip(r.starts, r.stops)), r["items"]) for r in found), key=str)
    assert got == sorted([(1, 12, [(1, 11)], ["1"]), (2, 9, [], []), (3, 7, [(1, 3), (5, 7)], ["2"]), (4, 0, [], []),
                          (5, 0, [], []), (6, 2, [(0, 2)], [""]), (6, 2, [(0, 2)], [""]),
                          (0, 50_011, [(50_000, 50_011)], ["1"])], key=str)


def test_parts_of_items(spark):
    """Half of an item is enough here, and a long item is cut without losing a passage."""
    long = [f"w{i}" for i in range(3 * PART_WORDS)]
    items = spark.createDataFrame([(1, " ".join(long)), (2, "a b c d")], "item_id int, text string")
    docs = spark.createDataFrame([(i, " ".join(long[i:i + 10])) for i in range(PART_WORDS - 30, PART_WORDS + 30)]
                                 + [(0, "x c d x a x")], "doc_id int, text string")
    found = find_passages(docs, items, coverage=0.5).select("doc_id", "passages.*").collect()
    assert all(list(zip(r.starts, r.stops)) == ([(0, 10)] if r.doc_id else [(1, 3)]) for r in found)


def test_removed_passages(spark):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    docs = spark.createDataFrame([(*row, "kept") for row in DOCS], "doc_id int, text string, passages string")
    left = {(row.doc_id, row.text[:20] if row.text else row.text, row.passages)
            for row in remove_passages(docs, items).collect()}
    assert left == {(1, "x  y", "kept"), (2, "one two three four f", "kept"), (3, "a  and a ", "kept"),
                    (4, None, "kept"), (5, "", "kept"), (6, "", "kept"), (None, "z " * 10, "kept")}


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    docs = spark.createDataFrame(DOCS, "doc_id int, text string")
    assert find_passages(docs.limit(0), items).count() == 0
    assert not any(row.passages.starts for row in find_passages(docs, items.limit(0)).collect())
