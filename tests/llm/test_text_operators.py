"""URL rules, BPE, sharding, packing and quality rules on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citystream.llm import byte_bpe, packing, quality, sharding, url_filter, word_encoder

ODD_TEXTS = [None, "", " ", "  two  spaces \n\n and\ttabs \u3000 x ", "Don't SHOUT, it's 123 o'clock...", "é e\u0301 ß İ ΑΣ",
             "\x00\x01\x1c \x1d", "👨‍👩‍👧 emoji", "a" * 5000, " " * 3000, "x_y <|endoftext|> <unk> ▁ |", "Ends. With, points."]


# ---- URLs ----

@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://a.example.net/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://A.Example.NET/EN/1", "a.example.net", "/EN/1", "net/", "block"),
    ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("https://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
    ("http://x.org/fr/a://b", "x.org", "/fr/a://b", "org/fr/", "allow"),
    ("http://x.net?q", "x.net", "", None, "allow"),
    ("x.net/a", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("ftp://casino-win.example.com/a", "casino-win.example.com", "/a", None, "block"),
    ("http://casinos.example.com/", "casinos.example.com", "/", None, "allow")])
def test_url_verdict(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    judged = url_filter.judge_urls(pages).first()["judged"]
    assert (judged.host, judged.path, judged.rule, judged.verdict) == (host, path, rule, verdict)


def test_indexed_rules_find_what_all_rules_find(spark):
    rng = random.Random(2)
    parts = ["casino", "ads", "example", "net", "org", "fr", "en", "de", "poker", "x"]
    urls = ["http://" + ".".join(rng.choices(parts, k=3)) + "/" + "/".join(rng.choices(parts, k=2)) for _ in range(300)]
    rules = url_filter.SITE_RULES + url_filter.WORD_RULES
    judged = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    import re
    for row in judged:
        place = "".join(url_filter.split_url(row.url))
        fits = [r for r in rules if re.match(r.expression, place)]
        best = max(fits, key=lambda r: (r.is_site, len(r.name), r.name), default=None)
        assert row.judged.verdict == (best.action if best else "allow")


# ---- BPE ----

def test_bpe_matches_tiktoken_and_decodes(corpus, tokenizer_dir):
    tokens = byte_bpe.load_ranks(tokenizer_dir)
    expected = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={t: i for i, t in enumerate(tokens)})
    docs = corpus(enumerate(ODD_TEXTS))
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, tokens), tokens).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
        assert byte_bpe.decimal_list(row.ids) == ",".join(map(str, ids)).encode()


def test_bpe_forgets_and_learns_again(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(word_encoder, "REMEMBERED", 5)
    monkeypatch.setattr(word_encoder, "TOGETHER", 3)
    tokens = byte_bpe.load_ranks(tokenizer_dir)
    texts = ["one two three", "two three four", "", "one"] * 3
    assert [byte_bpe.decode_ids(ids, tokens).decode() for ids in byte_bpe.ByteBpe(tokens).encode(texts)] == texts


# ---- shards ----

@pytest.mark.parametrize("texts", [
    [random.Random(i).choice("abc") * random.Random(i).randrange(400) + str(i) for i in range(900)],
    ["the same text"] * 500 + [f"text {i}" for i in range(300)], [None, "", "é"], []])
def test_shards(corpus, texts):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    docs = corpus(enumerate(texts)).withColumn("slot", F.lit("clash"))
    rows = sharding.shard_documents(docs, 6, size).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append((r.slot, len((r.text or "").encode()) + 8))
    sizes = [sum(n for _, n in shards[s]) for s in range(6)]
    longest = max((n for own in shards.values() for _, n in own), default=0)
    assert max(sizes) - min(sizes) <= 2 * longest + 0.05 * sum(sizes) / 6
    assert all(sorted(slot for slot, _ in own) == list(range(len(own))) for own in shards.values())


# ---- packing ----

def test_packing_is_whole(corpus, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, packing.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    texts = [*ODD_TEXTS, *(f"document {i} says hello world, again. " * (i * 7 % 90) for i in range(120))]
    rows = packing.pack_documents(corpus(enumerate(texts)), packing.load_definition(tokenizer_dir)).collect()
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    for i, text in enumerate(texts):
        joined = [x for start in sorted(pieces[i]) for x in pieces[i][start]]
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
    for own in sequences.values():
        place = 0
        for offset in sorted(own):
            assert offset == place
            place += own[offset]
        assert place <= packing.SEQUENCE_TOKENS


def test_words_are_encoded_once_for_all_spellings():
    texts = pa.array(["The end. The END,\nthe end!", None, "", " an end's end"])
    pieces = packing.cut_words(texts)
    assert sorted(pieces.distinct) == [b" an", b" end", b" the", b"!", b"'s", b",", b".", b"the"]
    assert pieces.joined(pieces.distinct).to_pylist() == [b"the end. the end, the end!", b"", b"", b" an end's end"]


def test_word_tokenizer_on_odd_characters(tokenizer_dir):
    definition = packing.load_definition(tokenizer_dir)
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    rng = random.Random(4)
    # Made-up texts of characters that combine, change their length in lower case or look like spaces.
    some = [*"aAbHTWÉéßİIK.,'s!=<7×«µª-_ \n\t\x00\x01\x0b\x1c\x85\u3000\u0300\u0331\u0338\u0307\u1dca가가😀", " ", " ", "'s", "'LL"]
    texts = [*ODD_TEXTS, *("".join(rng.choices(some, k=rng.randrange(40))) for _ in range(3000))]
    encoded = packing.WordTokenizer(definition).encode(pa.array(texts, pa.string())).to_pylist()
    for text, ids in zip(texts, encoded):
        assert np.frombuffer(ids, "<u2").tolist() == plain.encode(text or "", add_special_tokens=False).ids, ascii(text)


def test_hilbert_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


# ---- quality rules ----

def brute_statistics(text):
    words = text.encode().split()
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if line.encode().split():
            repeated_lines += line in seen
            seen.add(line)
    passages = defaultdict(list)
    for i in range(len(words) - 7):
        passages[tuple(words[i:i + 8])].append(i)
    covered = {p + k for places in passages.values() if len(places) > 1 for p in places for k in range(8)}
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(covered))


@pytest.mark.parametrize("text", ["", " \n ", "a b", "é\u00a0x # | y\n\n", "a b c d e f g h " * 3, "l m\nl m\n\nl m \n",
                                  " ".join(random.Random(1).choices("ab", k=300))])
def test_rule_statistics(text):
    assert quality.statistics(text)[:5] == brute_statistics(text)


def test_forest_finds_junk_and_keeps_good_documents(spark, corpus):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(500)]

    def text(good):
        words = rng.choices(vocabulary, k=rng.randrange(40, 300))
        return " ".join(words) if good else " ".join(w + rng.choice(("###", "***", "$$$")) for w in words)

    texts = {i: (i % 12 > 0, text(i % 12 > 0)) for i in range(1200)}
    docs = corpus([(i, t) for i, (_, t) in texts.items()] + [(5000, None), (5001, "short")])
    labels = spark.createDataFrame([(i, int(good), 0) for i, (good, _) in texts.items() if i < 600] + [(7, None, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.judge_quality(docs, labels).filter("kept").collect()}
    good, bad = {i for i, (g, _) in texts.items() if g}, {i for i, (g, _) in texts.items() if not g}
    assert len(good & kept) >= 0.98 * len(good) and len(bad & kept) <= 0.1 * len(bad)
    assert not kept & {5000, 5001}
    unlabelled = quality.judge_quality(docs, labels.limit(0))
    assert unlabelled.filter("kept").count() == len(texts)


def test_expected_path():
    assert quality.expected_path(1) == 0 and quality.expected_path(2) == 1
    assert quality.expected_path(256) == pytest.approx(10.24, abs=0.01)
