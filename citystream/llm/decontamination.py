"""Removing benchmark passages from training documents with a suffix automaton.

All test items go into one generalised suffix automaton over their words.  The
words of a document run through it, which gives at each word the length of the
longest passage ending there that some item holds too.  A passage is taken out
when it is long enough (``longest`` words) or covers enough of an item
(``coverage``), so short items count when they occur whole.

The automaton's size is bounded: items are dealt into blocks of about
``BLOCK_WORDS`` words, and documents are read once for each block.  Long items are
cut into overlapping parts, so no passage is lost between them.

Words are runs of letters and digits, with A-Z lower-cased; characters beyond
ASCII belong to words.  Nulls have no words.  Repeated items count once, and items
without an ``item_id`` count together as one with an empty id.  Empty tables give
an empty result, or documents without passages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.corpus import in_small_batches, read_table
from citystream.sources.staging import stage

#: Words of all items in one automaton, about; it takes some 500 bytes a word in each Python worker.
BLOCK_WORDS = 400_000
#: Most words in one part of an item.
PART_WORDS = 5_000
_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
#: Lower-cases A-Z and turns every byte that belongs to no word into a space.
_FOLD = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class PassageAutomaton:
    """A suffix automaton of items' words that knows which items hold a passage of each state.

    An item's passages are all runs of ``size`` of its words.
    """

    def __init__(self, items: Iterator[tuple[str, list[bytes], int]]):
        """``items``: id, words and passage size of each."""
        self._number: dict[bytes, int] = {}
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        items = [(name, [self._number.setdefault(word, len(self._number)) for word in words], size)
                 for name, words, size in items]
        for _, words, _ in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # For each state, the passages (size, item ids) it stands for, and the nearest state with passages that are endings.
        self._passages: dict[int, dict[int, set[str]]] = {}
        for name, words, size in items:
            self._mark(name, words, size)
        self._shorter = [-1] * len(self._next)
        self._least = [math.inf] * len(self._next)
        for state in sorted(range(1, len(self._next)), key=self._length.__getitem__):
            link = self._link[state]
            self._shorter[state] = link if link in self._passages else self._shorter[link]
            self._least[state] = min(self._least[link], *self._passages.get(state, [math.inf]))

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self._length.append(length)
        self._link.append(link)
        self._next.append(following)
        return len(self._next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state after ``before`` and ``word``, made to stand for no longer passages than that."""
        state = self._next[before][word]
        length = self._length[before] + 1
        if self._length[state] == length:
            return state
        copy = self._add(length, self._link[state], dict(self._next[state]))
        self._link[state] = copy
        while before >= 0 and self._next[before].get(word) == state:
            self._next[before][word] = copy
            before = self._link[before]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """Add the passages that end in one more ``word`` after state ``last``."""
        if word in self._next[last]:
            return self._split(last, word)
        state = self._add(self._length[last] + 1, 0, {})
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._split(last, word)
        return state

    def _mark(self, name: str, words: list[int], size: int) -> None:
        state, length = 0, 0
        for word in words:
            state, length = self._next[state][word], length + 1
            if length > size:
                length = size
            while self._length[self._link[state]] >= length:
                state = self._link[state]
            if length == size:
                self._passages.setdefault(state, {}).setdefault(size, set()).add(name)

    def passages(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """The spans of ``words`` inside passages, as [start, stop] in order, and the items that hold them."""
        following, links, lengths, least = self._next, self._link, self._length, self._least
        state, length, spans, seen = 0, 0, [], set()
        for stop, word in enumerate(map(self._number.get, words), 1):
            while (after := following[state].get(word)) is None and state:
                state = links[state]
                length = lengths[state]
            if after is None:
                continue
            state, length = after, length + 1
            if length >= least[state]:
                start = stop - self._longest(state, length, seen)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, stop])
        return spans, set().union(*(self._passages[state][size] for state, size in seen))

    def _longest(self, state: int, length: int, seen: set[tuple[int, int]]) -> int:
        """The size of the longest passage that ends here, and all that do are added to ``seen``."""
        longest = 0
        while state > 0:
            for size in self._passages.get(state, ()):
                if size <= length:
                    seen.add((state, size))
                    longest = max(longest, size)
            state = self._shorter[state]
        return longest


def item_parts(items: DataFrame, longest: int, coverage: float) -> DataFrame:
    """``item, words, size``: the distinct items' words, cut into parts of at most ``PART_WORDS`` that overlap."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"]):
                words = words_of(text)
                size = max(1, min(longest, math.ceil(coverage * len(words) - 1e-9)))
                step = max(PART_WORDS, 2 * size) - size + 1
                rows += [(item, b" ".join(words[start:start + step + size - 1]).decode(), size)
                         for start in range(0, len(words) - size + 1, step) if words]
            yield pd.DataFrame(rows, columns=["item", "words", "size"])

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").distinct()
    return named.mapInPandas(cut, "item string, words string, size int")


def find_passages(docs: DataFrame, items: DataFrame, longest: int = 10, coverage: float = 1.0,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with the column ``passages``, which replaces one of that name.

    It holds ``n_words``, the ``starts`` and ``stops`` of the spans of words that are
    in ``items`` too (counted from 0, stops excluded), and the ids of these ``items``.
    A span is made of runs of ``longest`` words of an item, or of fewer if they are
    the share ``coverage`` of it.
    """
    parts = stage(item_parts(items, longest, coverage), "test-items")
    words = parts.agg(F.sum(F.size(F.split("words", " ")))).first()[0] or 0
    blocks = max(1, math.ceil(words / block_words))
    context = in_small_batches(docs).sparkSession.sparkContext
    found = docs.withColumn("passages", F.lit(None).cast(_PASSAGES))
    for block in range(blocks):
        own = parts.filter(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        automaton = PassageAutomaton((row.item, row.words.encode().split(), row.size) for row in own.toLocalIterator())
        found = found.withColumn("passages", _reader(context.broadcast(automaton))("text", "passages"))
        if block < blocks - 1:  # so that one automaton at a time is in memory
            found = stage(found, "passages")
    return found


_PASSAGES = "struct<n_words:bigint,starts:array<bigint>,stops:array<bigint>,items:array<string>>"


def _reader(shared):
    @F.pandas_udf(_PASSAGES)
    def read(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, starts, stops, items in zip(texts, before["starts"], before["stops"], before["items"]):
            words = words_of(text)
            spans, names = shared.value.passages(words)
            if starts is not None:
                spans, names = merged([*spans, *zip(starts, stops)]), names.union(items)
            rows.append((len(words), [start for start, _ in spans], [stop for _, stop in spans], sorted(names)))
        return pd.DataFrame(rows, columns=["n_words", "starts", "stops", "items"])

    return read


def merged(spans: list) -> list[list[int]]:
    """Spans in order, those that overlap or touch as one."""
    whole = []
    for start, stop in sorted(map(tuple, spans)):
        if whole and start <= whole[-1][1]:
            whole[-1][1] = max(whole[-1][1], stop)
        else:
            whole.append([start, stop])
    return whole


def remove_passages(docs: DataFrame, items: DataFrame, longest: int = 10, coverage: float = 1.0) -> DataFrame:
    """``docs`` with the passages of ``items`` cut out of ``text``, from their first to their last word."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.DataFrame) -> pd.Series:
        kept = []
        for text, starts, stops in zip(texts, found["starts"], found["stops"]):
            if len(starts):
                places = [match.span() for match in _WORD.finditer(text)]
                edges = [0, *(edge for start, stop in zip(starts, stops)
                              for edge in (places[start][0], places[stop - 1][1])), len(text)]
                text = "".join(text[start:stop] for start, stop in zip(edges[::2], edges[1::2]))
            kept.append(text)
        return pd.Series(kept, dtype=object)

    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    found = find_passages(docs.select(row, F.col("text")), items, longest, coverage)
    return found.select("row", cut("text", "passages").alias("text")).select(
        *[F.col("text") if name.lower() == "text" else F.col(f"row.`{name}`") for name in docs.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in ``benchmark`` too: runs of ten words, or shorter items whole."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark")).drop("text")
    starts, stops, items = (F.col(f"passages.{name}") for name in ("starts", "stops", "items"))
    n_hit = F.aggregate(F.zip_with(starts, stops, lambda start, stop: stop - start), F.lit(0).cast("long"),
                        lambda total, size: total + size)
    return (found.select("doc_id", F.col("passages.n_words").alias("n_words"), n_hit.alias("n_hit"),
                         F.size(items).cast("long").alias("n_items"),
                         F.sha2(F.array_join(items, ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))
