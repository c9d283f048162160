"""Exact and SimHash deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from citystream.llm import exact_dedup, simhash

PAIRS = [(1, "a b"), (2, "a b"), (3, None), (4, ""), (5, "A b"), (None, "a b"), (6, "x"), (6, "x"), (7, "a b\n"),
         *((i, "copy") for i in range(100, 160))]


def test_exact_groups(corpus):
    rows = exact_dedup.duplicate_groups(corpus(PAIRS)).collect()
    members = defaultdict(list)
    for doc_id, text in PAIRS:
        members[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == Counter(
        (i, max(x for x in ids if x is not None), len(ids), digest) for digest, ids in members.items() for i in ids)
    kept = Counter(r.text_sha256 for r in rows if r.kept)
    assert kept == Counter(members.keys()) and all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_exact_filter_keeps_one_row_of_each_text_and_all_columns(corpus):
    docs = corpus(PAIRS)
    for name in ("kept", "row", "__digest", "__size", "__keep", "__rank", "a.b"):
        docs = docs.withColumn(name, F.lit("clash"))
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.doc_id) for r in kept.collect()) == [
        ("", 4), ("A b", 5), ("a b", 2), ("a b\n", 7), ("copy", 159), ("x", 6)]


def test_empty_tables(corpus):
    assert exact_dedup.duplicate_groups(corpus([])).count() == 0
    assert exact_dedup.drop_exact_duplicates(corpus([])).count() == 0
    assert simhash.drop_near_duplicates(corpus([])).count() == 0


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "one TWO", "É a b c\u00a0d e  f\n g", "a b c " * 40, None])
def test_fingerprint(text):
    assert simhash.fingerprint(text or "") & (1 << 64) - 1 == brute_fingerprint(text)


def test_native_hash_agrees(spark):
    assert spark.sql("select xxhash64('one two')").first()[0] & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"one two", 42)


def components(prints, distance):
    """Smallest id reachable from each (id, fingerprint), by comparing all pairs."""
    label = [i for i, _ in prints]
    changed = True
    while changed:
        changed = False
        for a, (_, x) in enumerate(prints):
            for b, (_, y) in enumerate(prints):
                if (x ^ y).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: c for (i, _), c in zip(prints, label)}


@pytest.mark.parametrize("slice_rows", [20_000, 7])
def test_groups_match_all_pairs(spark, monkeypatch, slice_rows):
    """Chains of fingerprints a few bits apart, dense clusters, copies and strangers, with and without slices."""
    monkeypatch.setattr(simhash, "SLICE", slice_rows)
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = random.Random(5)
    prints = []
    for _ in range(12):
        center = rng.getrandbits(64)
        for _ in range(12):
            prints.append(center)
            center ^= sum(1 << b for b in rng.sample(range(64), rng.choice((0, 1, 2, 3, 4))))
    prints += [rng.getrandbits(64) for _ in range(60)] + [0, 0, 7]
    rows = [(1000 - i, p) for i, p in enumerate(prints)]
    table = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in rows],
                                  "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(table).collect()}
    assert got == components(rows, 3)


def test_near_duplicate_filter(corpus):
    words = [f"word{i}" for i in range(400)]
    near = [*words[:399], "other"]
    docs = corpus([(3, " ".join(words)), (2, " ".join(near)), (9, "something else entirely here"), (4, None), (5, ""),
                   (9, "something else entirely here")])
    for name in ("key", "row", "copy", "fingerprint"):
        docs = docs.withColumn(name, F.lit("clash"))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.filter("key = 'clash' and row = 'clash' and copy = 'clash' and fingerprint = 'clash'").count() == 3
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 9]


def test_near_duplicate_filter_keeps_unrelated_texts_with_missing_or_repeated_ids(corpus):
    missing = ["rain fell on the harbour", "seven green bicycles", "prices rose again in March"]
    repeated = ["a quiet street at night", "copper wires and glass"]
    docs = corpus([*((None, t) for t in missing), (None, missing[0]), *((7, t) for t in repeated), (7, repeated[1])])
    kept = simhash.drop_near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [*((0, t) for t in missing), *((7, t) for t in repeated)])
