"""Aligning the tokens that two tokenizers make of the same text.

Both token sequences are laid over the text's bytes.  Where a token of each ends
at one byte, both can be cut; these shared cuts divide a text into the smallest
groups of tokens that cover the same bytes.  The cuts are found by divide and
conquer: a common end near the middle of a stretch is located by bisection, and
both halves go on by themselves.  A stretch without a common end is a group.  Many
stretches are divided at once, so that each level is a few array operations.

Both kinds of tokenizer always cut before a space that follows a visible character.
So texts are first cut there in whole batches, and each word is encoded and divided
once and then remembered.  A text without spaces is one long word.

Tokens whose bytes overlap are linked.  How many texts hold a pair of ids linked
shows which tokens of the two vocabularies stand for each other.  These counts
cover the whole corpus: tasks add up their texts' pairs before the shuffle, the
most common pairs are sent to every task, and the others are joined.

A text that is null or empty, or whose tokens do not give back its bytes, has no
tokens.  An empty table gives an empty result.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystream.llm.byte_bpe import SPLIT_PATTERN
from citystream.llm.corpus import in_small_batches, read_table
from citystream.llm.word_encoder import Pieces, WordMemory, laid_out
from citystream.sources.staging import stage

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of words that each Python worker remembers, about.
REMEMBERED = 1_500_000
#: Bytes of texts, about, and new words that are aligned together: what is made of them takes many times their memory.
TEXT_BYTES, ALIGNED_TOGETHER = 1_500_000, 10_000
#: The most common pairs of ids, whose counts are sent to every task.
COMMON_PAIRS = 1_000_000
#: Pairs that a counting task holds before it passes on their counts.
HELD_PAIRS = 1_500_000

#: White space in UTF-8: single bytes, and as numbers the characters of two and three bytes.
_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_LONG_BLANKS = [int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x3001)) if c.isspace()]
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def cut_words(texts: pa.Array) -> Pieces:
    """Texts with a space before them, cut before each space that follows a visible character.

    A text's last white space stays with its last word.  Empty texts have no words.
    """
    texts = texts.cast(pa.string()).fill_null("")
    raw, places = laid_out(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
    data = np.frombuffer(raw, np.uint8)
    spaces = np.flatnonzero(data == ord(" "))[1:]  # the first one begins the first text
    before = data[spaces - 1]
    is_blank = _BLANK[before]
    longer = np.flatnonzero(before >= 0x80)
    two = data[spaces[longer] - 2].astype(np.int64) << 8 | before[longer]
    three = data[spaces[longer] - 3].astype(np.int64) << 16 | two
    is_blank[longer] = np.isin(two, _LONG_BLANKS) | np.isin(three, _LONG_BLANKS)
    cuts = spaces[~is_blank]
    is_cut = np.zeros(len(raw), bool)
    is_cut[cuts] = True
    if len(cuts):
        last = cuts[np.maximum(np.searchsorted(cuts, places[1:]) - 1, 0)]
        for start, cut, stop in zip(places.tolist(), last.tolist(), places[1:].tolist()):
            if start < cut < stop and raw[cut:stop].decode().isspace():
                is_cut[cut] = False
    return Pieces(raw, places, is_cut)


class TokenSide:
    """One tokenizer: encodes words that begin with a space, and knows its tokens' bytes.

    ``encode`` gives the ids of strings end to end.
    """

    def __init__(self, encode: Callable[[list[str]], np.ndarray], vocabulary: list[bytes]):
        self._encode, self._vocabulary = encode, pa.array(vocabulary, pa.binary())
        self.lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words that their ids give back, the number of ids of each word, and whether it is one of them."""
        ids, whole = self._encode([word.decode() for word in words]), np.ones(len(words), bool)
        if self._written(ids) != b"".join(words):
            alone = [self._encode([word.decode()]) for word in words]
            whole = np.array([self._written(own) == word for own, word in zip(alone, words)])
            ids = np.concatenate([np.empty(0, np.int64), *compress(alone, whole)])
        sizes = np.zeros(len(words), np.int64)
        stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))[whole])
        sizes[whole] = np.diff(np.searchsorted(np.cumsum(self.lengths[ids]), stops), prepend=-1)
        return ids, sizes, whole

    def _written(self, ids: np.ndarray) -> bytes:
        return laid_out(self._vocabulary.take(pa.array(ids)))[0]


def byte_level_bytes(token: str) -> bytes:
    """The bytes of a token written in the byte-level alphabet.

    Visible Latin-1 characters stand for themselves, the other bytes in order for the characters from 256 on.
    """
    return bytes(map(_BYTE_OF.__getitem__, token))


_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def byte_level_side(definition: str) -> TokenSide:
    """A byte-level BPE tokenizer from its JSON definition; special tokens in a text are plain text.

    Its ids must be in the order of its merges, as usual, for then they are also the ranks.
    """
    import tiktoken
    model = json.loads(definition)
    special = {token["content"] for token in model.get("added_tokens", [])}
    ids, merges = model["model"]["vocab"], model["model"]["merges"]
    merged = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in merges]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids are not in the order of its merges")
    ranks = {byte_level_bytes(token): i for token, i in ids.items() if token not in special}
    encoder = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = [b""] * (max(ids.values()) + 1)
    for token, i in ranks.items():
        vocabulary[i] = token

    def encode(words: list[str]) -> np.ndarray:
        # White space at a word's end would join that of the next word.
        last = [i for i, word in enumerate(words, 1) if word[-1].isspace()]
        texts = ["".join(words[start:stop]) for start, stop in zip([0, *last], [*last, len(words)])]
        return np.concatenate([encoder.encode_to_numpy(text, disallowed_special=()) for text in texts]).astype(np.int64)

    return TokenSide(encode, vocabulary)


def piece_side(model: bytes) -> TokenSide:
    """A sentencepiece tokenizer, which itself puts a space before what it encodes."""
    import sentencepiece
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    vocabulary = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(name)) else name.replace("▁", " ").encode()
                  for name in names]

    def encode(words: list[str]) -> np.ndarray:
        encoded = pieces.encode([word[1:] for word in words], out_type=int, num_threads=1)
        return np.fromiter(chain.from_iterable(encoded), np.int64)

    return TokenSide(encode, vocabulary)


def _ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges one after another, and the range that each is from."""
    sizes = stop - start
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - start, sizes), owner


def _near_middle(ends: np.ndarray, other: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each stretch of ``ends``, the place nearest to its middle whose end is in ``other`` too, or -1.

    The search begins at the middle and widens fourfold while it finds nothing.
    """
    middle, found = (low + high) // 2, np.full(len(low), -1)
    left, width = np.arange(len(low)), 1
    while len(left):
        start, stop = np.maximum(low[left], middle[left] - width), np.minimum(high[left], middle[left] + width)
        place, owner = _ranges(start, stop)
        bisected = np.minimum(np.searchsorted(other, ends[place]), len(other) - 1)
        common = other[bisected] == ends[place]
        place, owner = place[common], left[owner[common]]
        nearest_last = np.argsort(-np.abs(place - middle[owner]), kind="stable")
        found[owner[nearest_last]] = place[nearest_last]
        left = left[(found[left] < 0) & ((start > low[left]) | (stop < high[left]))]
        width *= 4
    return found


def shared_cuts(ends: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places in ``ends``, in order, whose end is shared with ``other``.

    Both hold the rising end bytes of all tokens of several words, which have ``sizes``
    tokens (at least one) in ``ends``.  Each word's last end is shared.
    """
    high = np.cumsum(sizes) - 1
    low, cuts = high + 1 - sizes, [high]
    while len(low):
        found = _near_middle(ends, other, low, high)
        low, high, found = low[found >= 0], high[found >= 0], found[found >= 0]
        cuts.append(found)
        low, high = np.concatenate([low, found + 1]), np.concatenate([found, high])
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(cuts))


def _written_groups(first: np.ndarray, second: np.ndarray, cuts: np.ndarray, other_cuts: np.ndarray,
                    last: np.ndarray) -> Iterator[bytes]:
    """Each word's groups as ``a1,a2|b1;a3|b2,b3;``; ``last`` holds the place of each word's last group."""
    sizes, other_sizes = np.diff(cuts, prepend=-1), np.diff(other_cuts, prepend=-1)
    place = np.arange(len(first)) + np.repeat(other_cuts + 1 - other_sizes, sizes)
    other_place = np.arange(len(second)) + np.repeat(cuts + 1, other_sizes)
    entry = np.empty(len(first) + len(second), np.int64)
    entry[place], entry[other_place] = 3 * first, 3 * second
    entry[place[cuts]] += 1
    entry[other_place[other_cuts]] += 2
    raw, places = laid_out(_marked_numbers(1 << int(entry.max() // 3).bit_length()).take(pa.array(entry)))
    return _pieces(raw, places[1:][other_place[other_cuts[last]]])


@cache
def _marked_numbers(size: int) -> pa.Array:
    """``0,  0|  0;  1,`` and so on."""
    return pa.array([f"{number}{mark}" for number in range(size) for mark in ",|;"])


def _pieces(whole: bytes, stops: np.ndarray) -> Iterator[bytes]:
    stops = stops.tolist()
    return (whole[start:stop] for start, stop in zip([0, *stops[:-1]], stops))


def align_words(words: list[bytes], first: TokenSide, second: TokenSide) -> Iterator[tuple[int, bytes, bytes]]:
    """Each word's number of first tokens, groups and links; none of them if its tokens do not give it back.

    A link is the first id times the size of the second vocabulary plus the second
    id, as an unsigned 64-bit integer.
    """
    (ids, sizes, whole), (other_ids, other_sizes, other_whole) = first.encode(words), second.encode(words)
    whole &= other_whole
    if not whole.all():
        aligned = align_words(list(compress(words, whole)), first, second)
        yield from (next(aligned) if known else (0, b"", b"") for known in whole)
        return
    if not words:
        return
    ends, other_ends = np.cumsum(first.lengths[ids]), np.cumsum(second.lengths[other_ids])
    cuts = shared_cuts(ends, other_ends, sizes)
    other_cuts = np.searchsorted(other_ends, ends[cuts])
    last = np.searchsorted(cuts, np.cumsum(sizes) - 1)
    overlaps = np.concatenate([ends, np.delete(other_ends, other_cuts)])  # every overlap ends where a token ends
    overlaps.sort(kind="stable")
    links = (ids[np.searchsorted(ends, overlaps)] * len(second.lengths)
             + other_ids[np.searchsorted(other_ends, overlaps)]).astype("<u8")
    yield from zip(sizes.tolist(), _written_groups(ids, other_ids, cuts, other_cuts, last),
                   _pieces(links.tobytes(), 8 * np.cumsum(sizes + other_sizes - np.diff(last, prepend=-1))))


class Aligner:
    """Aligns texts word by word, and remembers words of ``REMEMBERED`` bytes in all."""

    def __init__(self, first: TokenSide, second: TokenSide):
        self._sides, self._memory = (first, second), WordMemory(self._learn, REMEMBERED)

    def _learn(self, words: list[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
        for start in range(0, len(words), ALIGNED_TOGETHER):
            yield from align_words(words[start:start + ALIGNED_TOGETHER], *self._sides)

    def align(self, texts: pa.Array) -> pa.Array:
        """``n_first, n_second, n_groups, groups, links`` of each text."""
        words = cut_words(texts)
        sizes, groups, links = zip(*self._memory.recall(words.distinct)) if words.distinct else ((), (), ())
        sizes = np.array(sizes, np.int64)[words.order]
        groups, links = words.joined(groups).view(pa.string()), words.joined(links)
        is_lost = np.diff(np.append(0, np.cumsum(sizes == 0))[words.before]) > 0
        if is_lost.any():
            groups, links = pc.if_else(is_lost, "", groups), pc.if_else(is_lost, b"", links)
        n_first = np.where(is_lost, 0, np.diff(np.append(0, np.cumsum(sizes))[words.before]))
        n_groups = pc.count_substring(groups, ";").to_numpy(zero_copy_only=False).astype(np.int64)
        n_links = pc.binary_length(links).to_numpy(zero_copy_only=False).astype(np.int64) // 8
        return pa.StructArray.from_arrays(
            [pa.array(n_first), pa.array(n_links + n_groups - n_first), pa.array(n_groups), pc.ascii_rtrim(groups, ";"), links],
            ["n_first", "n_second", "n_groups", "groups", "links"])


_ALIGNERS: dict[int, Aligner] = {}


def shared_aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers, built once in each Python worker process."""
    key = hash((definition, model))
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(byte_level_side(definition), piece_side(model))
    return _ALIGNERS[key]


def free_aligners() -> None:
    """Give back the memory of aligners, for work that comes after them in the same process."""
    if _ALIGNERS:
        _ALIGNERS.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


def align_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``docs`` with the column ``alignment``, which replaces one of that name.

    It holds ``n_first, n_second, n_groups``, the ``groups`` as ``a1,a2|b1;a3|b2,b3``
    and the ``links`` of :func:`align_words`, for a byte-level tokenizer's ``definition``
    and a sentencepiece ``model``.
    """
    @F.arrow_udf("n_first long, n_second long, n_groups long, groups string, links binary")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = shared_aligner(definition, model)
        for texts in batches:
            rows = -(-len(texts) // (1 + texts.nbytes // TEXT_BYTES)) or 1
            for start in range(0, len(texts), rows):
                yield aligner.align(texts[start:start + rows])
                pa.default_memory_pool().release_unused()

    return in_small_batches(docs).withColumn("alignment", aligned(F.col("text")))


def count_pairs(links: DataFrame) -> DataFrame:
    """``pair, texts``: how many rows of ``links`` hold each pair."""
    def counted(rows: list[np.ndarray]) -> pd.DataFrame:
        pairs = np.sort(np.concatenate(rows))
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        return pd.DataFrame({"pair": pairs[first].astype(np.int64), "texts": np.diff(first, append=len(pairs))})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_aligners()
        rows, held = [np.empty(0, np.uint64)], 0
        for batch in batches:
            for links in batch["links"]:
                rows.append(np.unique(np.frombuffer(links, "<u8")))
                held += len(rows[-1])
                if held > HELD_PAIRS:
                    yield counted(rows)
                    rows, held = rows[:1], 0
        yield counted(rows)

    return links.mapInPandas(count, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts"))


def with_link_support(links: DataFrame, second_size: int, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``links`` (a table with the binary column ``links``) with ``n_best`` and ``count_sum`` instead of it.

    ``count_sum`` adds, over all links, the number of texts that hold the pair linked;
    ``n_best`` counts the links whose pair is the most frequent one of its first id.
    """
    of_first = Window.partitionBy(F.floor(F.col("pair") / second_size))  # a vocabulary's ids at most
    pairs = stage(count_pairs(links.select("links"))
                  .withColumn("best", F.col("texts") == F.max("texts").over(of_first)), "linked-pairs")
    common = pairs.orderBy(F.desc("texts"), "pair").limit(common_pairs).toPandas().sort_values("pair")
    shared = links.sparkSession.sparkContext.broadcast(
        (common["pair"].to_numpy(np.int64), common["texts"].to_numpy(np.int64), common["best"].to_numpy(bool)))

    @F.pandas_udf("n_best long, count_sum long, rare array<long>")
    def read(rows: pd.Series) -> pd.DataFrame:
        free_aligners()
        known, texts, best = shared.value
        sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 8
        own, row = np.frombuffer(b"".join(rows), "<i8"), np.repeat(np.arange(len(rows)), sizes)
        coded = pa.array(own).dictionary_encode()
        place = np.searchsorted(known, coded.dictionary.to_numpy())[coded.indices.to_numpy()]
        place = np.minimum(place, max(len(known) - 1, 0))
        common = known[place] == own if len(known) else np.zeros(len(own), bool)
        rare = np.split(own[~common], np.cumsum(np.bincount(row[~common], minlength=len(rows)))[:-1])
        row, place = row[common], place[common]
        return pd.DataFrame({"n_best": np.bincount(row[best[place]], minlength=len(rows)),
                             "count_sum": np.bincount(row, texts[place], len(rows)).astype(np.int64),
                             "rare": pd.Series(rare, dtype=object)})

    names = [name for name in links.columns if name != "links"]
    numbered = stage(links.select(F.struct(*names).alias("row"), read("links").alias("read"),
                                  F.monotonically_increasing_id().alias("number")), "linked-texts")
    rare = (numbered.select("number", F.explode("read.rare").alias("pair")).join(pairs, "pair").groupBy("number")
            .agg(F.count_if("best").alias("best"), F.sum("texts").alias("texts")))
    return numbered.join(rare, "number", "left").select(
        "row.*", (F.col("read.n_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("read.count_sum") + F.coalesce("texts", F.lit(0))).alias("count_sum"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment of a byte-level and a sentencepiece vocabulary, with its links' support."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, PIECE_FILE), "rb") as file:
        model = file.read()
    n_first, n_second, n_groups = (F.col(f"alignment.{n}") for n in ("n_first", "n_second", "n_groups"))
    groups = F.col("alignment.groups")
    aligned = stage(align_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), definition, model)
                    .select("doc_id", n_first.alias("n_a"), n_second.alias("n_b"), n_groups.alias("n_groups"),
                            (n_first + n_second - n_groups).alias("n_links"),
                            F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"),
                            F.col("alignment.links").alias("links")), "aligned-tokens")
    return (with_link_support(aligned, len(piece_side(model).lengths))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
