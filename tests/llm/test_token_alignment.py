"""Aligned tokens, against whole texts encoded by the tokenizers' own libraries and cut at all common ends."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from citystream.llm import token_alignment as alignment

#: Made-up texts with odd white space, special tokens, other scripts and characters that only bytes can spell.
TEXTS = ["", None, " ", "a ", "  ", "a  \n  b ;\r\n x", "▁a", "x▁ b", "\x00", "<|endoftext|> <s> <0x41>",
         "日本語のテキスト　です。 " * 30, "1234567890" * 20, "\n\n  x", "　a  b", "😀😀 é", "tab\t\tx  ",
         "don't we'll unbelievably mistokenise", "b a", "a b a b", "ünïcödé" * 400]


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    with (open(os.path.join(tokenizer_dir, alignment.BYTE_LEVEL_FILE), encoding="utf-8") as definition,
          open(os.path.join(tokenizer_dir, alignment.PIECE_FILE), "rb") as model):
        return definition.read(), model.read()


@pytest.fixture(scope="module")
def encoded(files):
    """Each text's tokens on both sides as (id, bytes), from the tokenizers' libraries."""
    import sentencepiece
    import tokenizers
    first, second = tokenizers.Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    def encode(text):
        sides = ([(i, alignment.byte_level_bytes(first.id_to_token(i)))
                  for i in first.encode(" " + text, add_special_tokens=False).ids] if text else [],
                 [(i, piece(i)) for i in second.encode(text)] if text else [])
        return sides if text and all(b"".join(t for _, t in side) == (" " + text).encode() for side in sides) else ([], [])

    return [encode(text) for text in TEXTS]


def by_comparison(first, second):
    """Groups as text, and all pairs of ids whose bytes overlap."""
    sides = []
    for side in (first, second):
        ends = list(accumulate(len(token) for _, token in side))
        sides.append([(i, end - len(token), end) for (i, token), end in zip(side, ends)])
    shared = sorted({end for *_, end in sides[0]} & {end for *_, end in sides[1]})
    groups = ["|".join(",".join(str(i) for i, _, end in side if start < end <= stop) for side in sides)
              for start, stop in zip([0, *shared], shared)]
    return ";".join(groups), Counter((a, b) for a, start, end in sides[0] for b, begin, stop in sides[1]
                                     if start < stop and begin < end)


def test_shared_cuts():
    rng = random.Random(1)
    for density in (0.02, 0.3, 0.9):
        ends, other, sizes, at = [], [], [], 0
        for _ in range(60):
            length = rng.randint(1, 200)
            for side in (ends, other):
                side += [at + place for place in range(1, length) if rng.random() < density] + [at + length]
            sizes.append(sum(at < end for end in ends))
            at += length
        ends, other = np.array(ends), np.array(other)
        assert ends[alignment.shared_cuts(ends, other, np.array(sizes))].tolist() == np.intersect1d(ends, other).tolist()


@pytest.mark.parametrize("common_pairs", [1_000_000, 5, 0])
def test_alignments_and_their_support(spark, files, encoded, common_pairs):
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(TEXTS)], "id int, text string, links string")
    rows = alignment.align_documents(docs, *files)
    size = len(alignment.piece_side(files[1]).lengths)
    expected = [by_comparison(*sides) for sides in encoded]
    texts = Counter(pair for _, links in expected for pair in links)
    best = {a: max(n for (other, _), n in texts.items() if other == a) for a, _ in texts}
    for row in rows.collect():
        groups, links = expected[row.id]
        assert (row.links, row.alignment.groups, row.alignment.n_first, row.alignment.n_second) == (
            "kept", groups, len(encoded[row.id][0]), len(encoded[row.id][1])), TEXTS[row.id]
        assert Counter(divmod(int(pair), size) for pair in np.frombuffer(row.alignment.links, "<u8")) == links
    supported = alignment.with_link_support(rows.select("id", "alignment.links"), size, common_pairs).collect()
    assert {(row.id, row.n_best, row.count_sum) for row in supported} == {
        (i, sum(n for (a, b), n in links.items() if texts[a, b] == best[a]), sum(n * texts[pair] for pair, n in links.items()))
        for i, (_, links) in enumerate(expected)}


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "id int, text string")
    rows = alignment.align_documents(docs, *files).select("id", "alignment.links")
    assert alignment.with_link_support(rows, 32_000).collect() == []


def test_aligners_are_shared_until_freed(files):
    aligner = alignment.shared_aligner(*files)
    assert alignment.shared_aligner(*files) is aligner
    alignment.free_aligners()
    assert alignment.shared_aligner(*files) is not aligner


def test_new_words_are_aligned_in_bounded_groups(files, monkeypatch):
    texts = pa.array([*TEXTS, " ".join(map(str, range(50)))], pa.string())
    whole = alignment.Aligner(*sides(files)).align(texts).to_pylist()
    sizes, align_words = [], alignment.align_words
    monkeypatch.setattr(alignment, "ALIGNED_TOGETHER", 7)
    monkeypatch.setattr(alignment, "REMEMBERED", 20)
    monkeypatch.setattr(alignment, "align_words", lambda words, *own: sizes.append(len(words)) or align_words(words, *own))
    aligner = alignment.Aligner(*sides(files))
    assert [aligner.align(texts[i:i + 1]).to_pylist()[0] for i in range(len(texts))] == whole
    assert max(sizes) == 7


def sides(files):
    return alignment.byte_level_side(files[0]), alignment.piece_side(files[1])


def test_pairs_are_counted_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(alignment, "HELD_PAIRS", 3)
    rows = [[1, 1, 2], [], [2, 3], [1], [2, 2, 9], [9]]
    links = spark.createDataFrame([(bytearray(np.array(row, "<u8").tobytes()),) for row in rows], "links binary")
    assert dict(alignment.count_pairs(links.coalesce(1)).collect()) == {1: 2, 2: 3, 3: 1, 9: 2}
