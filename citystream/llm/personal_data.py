"""Finding personal data and credentials: fixed patterns and a semi-Markov conditional random field.

The patterns find e-mail and IP addresses, card and phone numbers in their usual
forms.  The random field adds what they miss.  It cuts the surroundings of digits,
``@`` signs, access keys and named values (``password=...``) into segments, each either
one ordinary token or a whole entity of at most ``ENTITY_TOKENS`` tokens.  Features look at a candidate as
a whole (checksums, digit counts, what stands before it), and dynamic programming
over all segmentations picks boundaries and kinds together.  A text is decoded in one pass that
remembers no more than the last ``ENTITY_TOKENS`` tokens, however long it is.

Its weights are fitted here, on windows from the corpus in which the patterns and
the usual ways to write credentials mark the entities.  A corpus without any gives a
field that adds nothing.  Credentials written in a usual way are always found, however
rare their form is in the corpus.  Spans of the patterns always stay; added spans never
overlap them.  Positions are code points, ends exclusive.  A null text is empty, and an
empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.corpus import in_small_batches, read_table, unused_name

KINDS = ("email", "ip", "card", "phone", "secret")
#: Longest entity in tokens and in characters, and characters looked at around a digit or ``@``.
ENTITY_TOKENS, ENTITY_CHARS, AROUND = 16, 1024, 72
#: Windows used to fit the field (in order of a hash), passes over them and step size.  Longer windows are cut.
FITTED_WINDOWS, FITTED_CHARS, PASSES, STEP = 600, 8 * AROUND, 5, 0.3


class Span(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


# ---- fixed patterns ----

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")
#: Digits to the digit sums of their doubles.
_DOUBLED = str.maketrans("0123456789", "0246813579")


def luhn_valid(digits: str) -> bool:
    return sum(map(int, digits[::-2] + digits[-2::-2].translate(_DOUBLED))) % 10 == 0


def is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))


def is_card(text: str) -> bool:
    digits = _NOT_DIGITS.sub("", text)
    return 14 <= len(digits) <= 19 and luhn_valid(digits)


def is_phone(text: str) -> bool:
    return 10 <= len(_NOT_DIGITS.sub("", text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    done = 0
    for domain in iter(lambda: _DOMAIN.search(text, done), None):
        start = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            yield Span(start, 0, domain.end())
            done = domain.end()
        else:
            done = domain.start() + 1


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind.  A match that fails its check is not tried again."""
    found = list(_emails(text)) if "@" in text else []
    for kind, pattern, passes in ((1, _IP, is_address), (2, _CARD, is_card), (3, _PHONE, is_phone)):
        found += [Span(m.start(), kind, m.end()) for m in pattern.finditer(text) if passes(m[0])]
    return sorted(found)


# ---- windows, candidates and their features ----

_TRIGGER = re.compile("[0-9@]+|(?:AKIA|ASIA)[A-Z]{16}")
_TOKEN = re.compile(r"\w+|\s+|[^\w\s]")
#: Names of credentials, and a name with the signs up to its value.
_NAMES = "password|passwd|pwd|token|secret|api_?key"
_NAMED = rf"""(?ai:{_NAMES})["']?\s{{0,3}}[=:]\s{{0,3}}["']?"""
_VALUE = re.compile(_NAMED + r"([\w+/-]+)")
_CREDENTIAL = re.compile(_NAMED + r"([\w+/-]{8,})|\b((?:AKIA|ASIA)[0-9A-Z]{16})\b")
_KEYWORD = re.compile(r"(?i:password|passwd|pwd|token|secret|key|login|auth|bearer)\W{1,6}$")
_MAIL_SHAPE = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")
_QUAD = re.compile(r"\d{1,3}(?:\.\d{1,3}){3}")
_CUT_LEFT, _CUT_RIGHT = re.compile(r"\w$|\w[.@+-]$"), re.compile(r"\w|[.@-]\w")
_FEATURES = ("any", "mail shape", "has @", "address", "quad", "checksum", "plus", "brackets", "spaces", "dots", "hyphens",
             "one token", "mixed", "hex", "capitals and digits", "letters only beside digits", "after keyword",
             "cut left", "after quote or equals", "cut right", *(f"digits {i}" for i in range(8)),
             *(f"length {i}" for i in range(6)))
_DIGIT_STEPS, _LENGTH_STEPS = (1, 4, 8, 10, 12, 14, 20), (6, 12, 16, 24, 40)


def names_credentials(text: str) -> bool:
    """Whether a credential's name may be in the text; much faster than the patterns."""
    lower = text.lower()
    return any(name in lower for name in ("password", "passwd", "pwd", "token", "secret", "api"))


def _triggers(text: str) -> Iterator[tuple[int, int]]:
    """Digits, ``@`` signs, access keys and named values, by their start."""
    marks = (m.span() for m in _TRIGGER.finditer(text))
    if names_credentials(text):
        return heapq.merge(marks, (m.span() for m in _VALUE.finditer(text)))
    return marks


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits, ``@`` signs and named values; nearby ones are one stretch."""
    held = None
    for first, last in _triggers(text):
        start, end = max(0, first - AROUND), last + AROUND
        if held and start <= held[1]:
            held = held[0], max(end, held[1])
        else:
            if held:
                yield held
            held = start, end
    if held:
        yield held


def _features(text: str, left: tuple, right: object) -> list[int]:
    """Indexes of the features that hold for a candidate, given those of its surroundings."""
    digits = _NOT_DIGITS.sub("", text)
    plain = text.isalnum() and text.isascii()
    mail, dots = "@" in text, "." in text
    quad = dots and _QUAD.fullmatch(text)
    held = (True, mail and _MAIL_SHAPE.fullmatch(text), mail, quad and is_address(text), quad,
            len(digits) > 11 and luhn_valid(digits), text[0] == "+", "(" in text, " " in text, dots, "-" in text,
            plain, plain and not text.isdigit() and len(digits) > 2 and len(text) > 11,
            plain and len(text) > 11 and not text.lower().strip("0123456789abcdef"),
            plain and text.isupper() and len(text) > 15, not plain and not mail and text.upper() != text.lower(),
            *left, right)
    steps = (bisect_right(_DIGIT_STEPS, len(digits)), 8 + bisect_right(_LENGTH_STEPS, len(text)))
    return [i for i, holds in enumerate(held) if holds] + [len(held) + s for s in steps]


#: A candidate entity: its first token, start, end and features.
Candidate = tuple[int, int, int, list[int]]


def candidates(text: str, start: int, end: int) -> Iterator[list[Candidate]]:
    """For each token of a stretch of text, the entities that may end with it."""
    end = min(end, len(text))
    named = (m.start(1) for m in _VALUE.finditer(text, start, end))
    next_named = next(named, end)
    recent: deque[tuple] = deque(maxlen=ENTITY_TOKENS)
    for last, token in enumerate(_TOKEN.finditer(text, start, end)):
        a, b = token.span()
        while next_named < a:
            next_named = next(named, end)
        if "\n" in token[0]:
            recent.clear()  # no entity goes over a line's end
            yield []
            continue
        before = text[max(0, a - 16):a]
        left = (_KEYWORD.search(before), _CUT_LEFT.search(before), before[-1:] in tuple("\"'=:"))
        recent.append((last, a, text[a].isalnum() or text[a] in "+(", a == next_named or bool(_TRIGGER.search(text, a, b)),
                       left))
        found: list[Candidate] = []
        if text[b - 1].isalnum():
            right, has_mark = _CUT_RIGHT.match(text[b:b + 2]), False
            for first, a, opens, marked, left in reversed(recent):
                if b - a > ENTITY_CHARS:
                    break
                has_mark = has_mark or marked
                if has_mark and opens:
                    found.append((first, a, b, _features(text[a:b], left, right)))
        yield found


class Window(NamedTuple):
    """Tokens of a short stretch of text and its candidate entities by their last token."""

    tokens: int
    ending: list[list[Candidate]]


def read_window(text: str, start: int, end: int) -> Window:
    ending = list(candidates(text, start, end))
    return Window(len(ending), ending)


# ---- the random field ----

class BestKinds(dict):
    """The best kind and its score by a candidate's features, each worked out once."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self._weights = weights

    def __missing__(self, features: tuple[int, ...]) -> tuple[int, float]:
        scores = self._weights[list(features)].sum(axis=0)
        best = self[features] = int(scores.argmax()), float(scores.max())
        return best


def best_spans(ending: Iterable[list[Candidate]], kinds: BestKinds) -> list[Span]:
    """The entities of the best segmentation.

    Each of the last tokens holds the score of the best way up to it and the
    entities on that way, as a chain that the ways share.
    """
    ways: deque[tuple] = deque([(0.0, None)], maxlen=ENTITY_TOKENS)
    for last, entities in enumerate(ending):
        top, chain = ways[-1]
        for first, start, end, features in entities:
            kind, score = kinds[tuple(features)]
            before, earlier = ways[first - last - 1]
            if before + score > top:
                top, chain = before + score, (Span(start, kind, end), earlier)
        ways.append((top, chain))
    spans, chain = [], ways[-1][1]
    while chain:
        span, chain = chain
        spans.append(span)
    return spans[::-1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def gradient(window: Window, truth: set[Span], weights: np.ndarray) -> np.ndarray:
    """Of the log-likelihood of a window's true entities: features seen less features expected."""
    scores = [[(first, weights[features].sum(axis=0)) for first, _, _, features in entities]
              for entities in window.ending]
    ahead = [0.0]
    for last, candidates in enumerate(scores):
        ahead.append(_log_sum([ahead[last], *(ahead[first] + _log_sum(own.tolist()) for first, own in candidates)]))
    behind = [-math.inf] * window.tokens + [0.0]
    for last in range(window.tokens - 1, -1, -1):
        behind[last] = _log_sum([behind[last], behind[last + 1]])
        for first, own in scores[last]:
            behind[first] = _log_sum([behind[first], behind[last + 1] + _log_sum(own.tolist())])
    change = np.zeros_like(weights)
    for last, entities in enumerate(window.ending):
        for (first, own), (_, start, end, features) in zip(scores[last], entities):
            chances = -np.exp(ahead[first] + own + behind[last + 1] - ahead[-1])
            for kind in range(len(KINDS)):
                chances[kind] += Span(start, kind, end) in truth
            change[features] += chances
    return change


def credential_spans(text: str) -> set[Span]:
    """Credentials written in a usual way: a value after its name, or an access key."""
    return {Span(m.start(m.lastindex), 4, m.end(m.lastindex)) for m in _CREDENTIAL.finditer(text)}


def marked_spans(text: str) -> set[Span]:
    """Entities that the patterns and the usual ways to write credentials mark in a text."""
    secrets = credential_spans(text)
    return secrets | {s for s in pattern_spans(text) if not any(s.start < o.end and o.start < s.end for o in secrets)}


def fit_weights(texts: list[str]) -> np.ndarray:
    """Weights by feature and kind that make the marked entities of short texts likely."""
    weights = np.zeros((len(_FEATURES), len(KINDS)))
    weights[0] = -2.0
    squares = np.full_like(weights, 1.0)
    known = [(read_window(text, 0, len(text)), marked_spans(text)) for text in texts]
    for _ in range(PASSES):
        for window, truth in known:
            change = gradient(window, truth, weights) - 1e-4 * weights
            squares += change ** 2
            weights += STEP * change / np.sqrt(squares)
    return weights


def pieces(text: str) -> Iterator[str]:
    """The windows of a text, long ones cut between words into pieces of at most ``FITTED_CHARS``."""
    for start, end in windows(text):
        end = min(end, len(text))
        while end - start > FITTED_CHARS:
            blank = max(text.rfind(" ", start, start + FITTED_CHARS), text.rfind("\n", start, start + FITTED_CHARS))
            cut = blank + 1 if blank > start else start + FITTED_CHARS
            yield text[start:cut]
            start = cut
        yield text[start:end]


def sample_windows(docs: DataFrame) -> list[str]:
    """At most ``FITTED_WINDOWS`` different windows of the corpus, the same ones for the same corpus."""
    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([list(pieces(t)) for t in texts], dtype=object)

    found = (docs.filter(F.col("text").rlike(f"{_TRIGGER.pattern}|(?i:{_NAMES})"))
             .select(F.explode(cut("text")).alias("window")).distinct())
    return [row["window"] for row in found.orderBy(F.xxhash64("window"), "window").limit(FITTED_WINDOWS).collect()]


def fit_field(docs: DataFrame) -> np.ndarray:
    """Weights of the field for a corpus."""
    return fit_weights(sample_windows(in_small_batches(docs)))


def find_spans(text: str, weights: np.ndarray, kinds: BestKinds | None = None) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and these together with the credentials and the spans that the field adds.

    ``kinds`` may be shared between texts to save time.
    """
    if next(windows(text), None) is None:
        return [], []
    kinds = BestKinds(weights) if kinds is None else kinds
    guesses = [s for start, end in windows(text) for s in best_spans(candidates(text, start, end), kinds)]
    fixed = pattern_spans(text)
    guessed = _apart(guesses, fixed)
    # Of a credential and a guess, the longer one stays.
    secrets = _outside(_apart(sorted(credential_spans(text)), fixed), guessed)
    return fixed, sorted(fixed + secrets + _outside(guessed, secrets))


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that overlap none of the others."""
    return [s for s, near in _neighbours(spans, others) if not any(s.start < o.end and o.start < s.end for o in near)]


def _outside(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that do not lie within one of the others."""
    return [s for s, near in _neighbours(spans, others) if not any(o.start <= s.start and s.end <= o.end for o in near)]


def _neighbours(spans: list[Span], others: list[Span]) -> Iterator[tuple[Span, list[Span]]]:
    """Each span with those of the others that may touch it; both are in order of their start."""
    near: deque[Span] = deque()
    ahead = 0
    for span in spans:
        while ahead < len(others) and others[ahead].start < span.end:
            near.append(others[ahead])
            ahead += 1
        near = deque(o for o in near if o.end > span.start)
        yield span, list(near)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the arrays ``fixed`` and ``spans`` of structs (kind, start, end).

    Columns of ``docs`` with these names are replaced.
    """
    weights = fit_field(docs)
    span = "array<struct<kind: string, start: long, end: long>>"

    @F.pandas_udf(f"fixed {span}, spans {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        kinds = BestKinds(weights)
        both = [find_spans(t or "", weights, kinds) for t in texts]
        return pd.DataFrame([[[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans]
                              for spans in pair] for pair in both], columns=["fixed", "spans"], dtype=object)

    found = unused_name(docs, "found")
    names = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in ("fixed", "spans")]
    return docs.withColumn(found, find("text")).select(*names, f"{found}.fixed", f"{found}.spans")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in angle brackets, such as ``<email>``.

    A null text stays null, and the other columns stay as they are.
    """
    weights = fit_field(docs)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        kinds = BestKinds(weights)
        return pd.Series([t and _replace(t, find_spans(t, weights, kinds)[1]) for t in texts], dtype=object)

    return docs.withColumn("text", redacted("text"))


def _replace(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done:span.start], f"<{KINDS[span.kind]}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    found = with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed("fixed"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
