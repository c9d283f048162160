"""Encoding texts word by word, with a bounded memory of the words met.

Whole batches of texts can be cut at once: their distinct pieces are looked up once
each, and Arrow lays what they stand for end to end again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Characters of words that each Python worker remembers at most.
REMEMBERED = 4_000_000
#: Characters of text after which the new words met so far are encoded together.
TOGETHER = 500_000


class WordMemory:
    """What words stand for, as ``learn`` gives it for new words.

    Words are remembered in two generations: when the recent one is full it becomes
    the older one, and of that only words that occur again are kept.
    """

    def __init__(self, learn: Callable[[list], Iterable], remembered: int | None = None):
        self._learn, self._remembered = learn, remembered
        self._recent: dict = {}
        self._older: dict = {}
        self._held = 0

    def recall(self, words: list) -> list:
        """What each of these words, all different, stands for."""
        if self._held > (self._remembered or REMEMBERED) / 2:
            self._older, self._recent, self._held = self._recent, {}, 0
        found = list(map(self._recent.get, words))
        missing = [i for i, value in enumerate(found) if value is None]
        new = []
        for i in missing:
            found[i] = self._older.get(words[i])
            if found[i] is None:
                new.append(i)
        if new:
            for i, value in zip(new, self._learn([words[i] for i in new])):
                found[i] = value
        self._recent.update((words[i], found[i]) for i in missing)
        self._held += sum(len(words[i]) for i in missing)
        return found


class WordEncoder:
    """Joins the encoded words of texts.

    ``split`` cuts a text into words whose ids do not depend on their neighbours,
    and ``learn`` encodes new words.
    """

    def __init__(self, split: Callable[[str], list[str]], learn: Callable[[list[str]], Iterable[bytes]]):
        self._split, self._memory = split, WordMemory(learn)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        group, size = [], 0
        for text in texts:
            group.append(self._split(text))
            size += len(text)
            if size > TOGETHER:
                yield from self._encode_words(group)
                group, size = [], 0
        yield from self._encode_words(group)

    def _encode_words(self, texts: list[list[str]]) -> Iterator[bytes]:
        different = list(set().union(*texts))
        known = dict(zip(different, self._memory.recall(different)))
        for words in texts:
            yield b"".join(map(known.__getitem__, words))


def laid_out(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins and the last one ends; nulls are empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, places, data = texts.buffers()
    if not len(texts) or data is None:
        return b"", np.zeros(len(texts) + 1, np.int32)
    places = np.frombuffer(places, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return data[places[0]:places[-1]].to_pybytes(), places - places[0]


class Pieces:
    """Texts cut into pieces, of which each distinct one is held once, in ``distinct``.

    A piece begins with each text (``places`` has where) and where ``is_cut`` is set.
    """

    def __init__(self, raw: bytes, places: np.ndarray, is_cut: np.ndarray):
        is_cut[places[places < len(raw)]] = True
        starts = np.append(np.flatnonzero(is_cut), len(raw)).astype(np.int32)
        coded = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(raw)]
                                      ).dictionary_encode()
        self.distinct: list[bytes] = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.order = coded.indices
        #: The number of pieces before each text, and of all.
        self.before = np.searchsorted(starts, places)

    def joined(self, values: Iterable[bytes]) -> pa.Array:
        """For each text the values of its pieces end to end; ``values`` are those of ``distinct``."""
        if not len(self.order):
            return pa.array([b""] * (len(self.before) - 1), pa.binary())
        laid = pa.array(values, pa.binary()).take(self.order)
        _, ends, data = laid.buffers()
        ends = np.frombuffer(ends, np.int32)[laid.offset:][self.before]
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), data])
