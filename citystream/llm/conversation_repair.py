"""Repairing the turn structure of conversations at the lowest cost.

A repaired conversation is empty, or it has an optional system turn and then user
and assistant turns in pairs.  Turns can be kept (free), given another role (1) or
deleted (2), and empty turns can be inserted anywhere (5).  Blank and repeated turns
must be deleted; a truncated turn that is not deleted costs 5 more.

Only roles and faults decide, so a conversation is a short text of role and fault
symbols.  Re-Pair writes the texts of many conversations as one grammar: frequent
neighbours become a rule, again and again.  Every rule gets a transfer matrix, which
holds the cheapest edits from each state of the pattern to each other; it is the
min-plus product of the matrices of the rule's two parts.  So a run of turns that
many conversations share is solved once.  Edits are ropes, which share their parts.

Long conversations are cut into chunks of at most ``CHUNK`` turns in order.  Tasks
solve chunks on their own; only the chunks' costs are gathered for a conversation.

Turns are ordered by ``turn``, nulls first, and by a hash of role and text where it
is the same.  Null roles and texts count as empty, and null conversation ids as one
conversation.  An empty table gives empty results; other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.llm.corpus import text_or_empty
from citystream.sources.staging import stage

#: Most turns in one chunk, as a power of two.
CHUNK_BITS = 16
WHITE_SPACE = "\t\n\x0b\x0c\r "
#: Texts that a solving task writes as one grammar have about this many symbols.
GRAMMAR_SYMBOLS = 200_000

# States of the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_STATES = range(4)
# Edits in the order that decides between equally cheap ones: delete, insert a user or an assistant turn, keep, give the
# role of a user or an assistant.
DELETE, INSERT_USER, INSERT_ASSISTANT, KEEP, TO_USER, TO_ASSISTANT = "DIJKRS"
#: The state that a user or an assistant turn leads to, from each state where it may stand.
_AFTER = {"u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "s": {START: SYSTEM}, "-": {}}
#: What has to be inserted at the end, after each state.
_CLOSING = {START: "", SYSTEM: INSERT_USER + INSERT_ASSISTANT, USER: INSERT_ASSISTANT, ASSISTANT: ""}
DELETING, INSERTING, REROLING, TRUNCATED = 2, 5, 1, 5


class Rope:
    """A text made of two others, or of one letter, which knows its length and a hash."""
    __slots__ = ("parts", "letter", "length", "hash", "power")
    _BASE, _MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self, letter: str = "", parts: tuple[Rope, Rope] | None = None):
        self.letter, self.parts = letter, parts
        if parts:
            first, second = parts
            self.length = first.length + second.length
            self.power = first.power * second.power % self._MODULUS
            self.hash = (first.hash * second.power + second.hash) % self._MODULUS
        else:
            self.length, self.power, self.hash = 1, self._BASE, ord(letter)

    def __str__(self) -> str:
        letters, left = [], [self]
        while left:
            rope = left.pop()
            if rope.parts:
                left += reversed(rope.parts)
            else:
                letters.append(rope.letter)
        return "".join(letters)

    def __lt__(self, other: Rope) -> bool:
        """Whether this text comes first; equal parts are passed over by their hashes."""
        own, others = [self], [other]
        while own and others:
            a, b = own.pop(), others.pop()
            if a is b or (a.length == b.length and a.hash == b.hash):
                continue
            if not a.parts and not b.parts:
                return a.letter < b.letter
            if a.length >= b.length:
                own += reversed(a.parts)
                others.append(b)
            else:
                own.append(a)
                others += reversed(b.parts)
        return bool(others)


#: The cheapest edits from one state to another: their cost and a rope of their letters.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def times(first: Matrix, second: Matrix) -> Matrix:
    """The min-plus product; of equally cheap edits the first in the alphabet stay."""
    best: Matrix = {}
    for start, middle, stop in product(_STATES, _STATES, _STATES):
        if (a := first.get((start, middle))) and (b := second.get((middle, stop))):
            known, cost = best.get((start, stop)), a[0] + b[0]
            if not known or cost <= known[0]:
                way = cost, Rope(parts=(a[1], b[1]))
                if not known or way < known:
                    best[start, stop] = way
    return best


def turn_matrix(role: str, fault: str) -> Matrix:
    """The cheapest edits of one turn, with the turns inserted before it.

    ``role`` is u, a, s or - for any other, and ``fault`` b (blank), d (repeated), t (truncated) or -.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in _STATES:
        before = [(0, "", start)]
        for _ in range(2):  # more would only go round in a circle
            cost, letters, state = before[-1]
            turn, letter = ("a", INSERT_ASSISTANT) if state == USER else ("u", INSERT_USER)
            before.append((cost + INSERTING, letters + letter, _AFTER[turn][state]))
        for cost, letters, state in before:
            ways = [(DELETING, DELETE, state)]
            if fault not in "bd":
                more = TRUNCATED if fault == "t" else 0
                ways += [(own + more, letter, _AFTER[turn][state])
                         for own, letter, turn in ((0, KEEP, role), (REROLING, TO_USER, "u"), (REROLING, TO_ASSISTANT, "a"))
                         if state in _AFTER[turn]]
            for own, letter, stop in ways:
                best[start, stop] = min((cost + own, letters + letter), best.get((start, stop), (99, "")))
    matrix = {}
    for states, (cost, letters) in best.items():
        rope = Rope(letters[0])
        for letter in letters[1:]:
            rope = Rope(parts=(rope, Rope(letter)))
        matrix[states] = cost, rope
    return matrix


def write_grammar(texts: list[np.ndarray], symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: rules of two symbols each, and the texts written with them.

    Symbols below ``symbols`` are given; the rules' own follow.  In each round every
    pair that occurs twice is replaced where no more frequent pair overlaps it.
    """
    whole = np.concatenate([part for text in texts for part in (text, [-1])]) if texts else np.empty(0, np.int64)
    rules: list[tuple[int, int]] = []
    while len(whole) > 1:
        size = symbols + len(rules)
        pairs = np.where((whole[:-1] >= 0) & (whole[1:] >= 0), whole[:-1] * size + whole[1:], -1)
        own, place, count = np.unique(pairs, return_inverse=True, return_counts=True)
        count[own < 0] = 0
        rank = np.empty(len(own), np.int64)
        rank[np.argsort(count, kind="stable")] = np.arange(len(own))
        rank[count < 2] = -1
        ranks = rank[place]
        before, after = np.concatenate([[-1], ranks[:-1]]), np.concatenate([ranks[1:], [-1]])
        # In a run of one symbol every other pair is replaced.
        starts = np.maximum.accumulate(np.where(ranks != before, np.arange(len(ranks)), 0))
        chosen = np.flatnonzero((ranks >= 0) & (before <= ranks) & (after <= ranks)
                                & ((np.arange(len(ranks)) - starts) % 2 == 0))
        if not len(chosen):
            break
        used, rule = np.unique(place[chosen], return_inverse=True)
        rules += [(int(pair) // size, int(pair) % size) for pair in own[used]]
        whole[chosen] = size + rule
        whole = np.delete(whole, chosen + 1)
    return rules, [text[:-1] for text in np.split(whole, np.flatnonzero(whole < 0) + 1)[:-1]]


_SYMBOLS = [role + fault for role in "uas-" for fault in "bdt-"]
_CODES = {symbol: code for code, symbol in enumerate(_SYMBOLS)}


def solve(texts: list[str]) -> list[Matrix]:
    """The transfer matrix of each text, which has two letters a turn: role and fault."""
    codes = [np.array([_CODES[text[i:i + 2]] for i in range(0, len(text), 2)]) for text in texts]
    rules, written = write_grammar(codes, len(_SYMBOLS))
    matrices = [turn_matrix(*symbol) for symbol in _SYMBOLS]
    for first, second in rules:
        matrices.append(times(matrices[first], matrices[second]))
    solved = []
    for text in written:
        matrix = matrices[text[0]]
        for symbol in text[1:]:
            matrix = times(matrix, matrices[symbol])
        solved.append(matrix)
    return solved


def judged_turns(turns: DataFrame) -> DataFrame:
    """The turns in order: ``conv_id, turn, role, text, place, symbol``.

    ``place`` grows along each conversation; ``symbol`` is a letter for the role and
    one for the first fault.
    """
    role, text = text_or_empty(F.col("role")), text_or_empty(F.col("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "content"]
    ordered = stage(turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
                    .withColumn("content", F.xxhash64("role", "text"))
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    first = ordered.groupBy("conv_id", digest).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    fault = (F.when(end == "", "b").when(F.col("first").isNull(), "d").when(~end.isin(".", "!", "?"), "t").otherwise("-"))
    return (ordered.join(first, "place", "left")
            .select("conv_id", "turn", "role", "text", "place",
                    F.concat(F.when(initial.isin("u", "a", "s"), initial).otherwise("-"), fault).alias("symbol")))


def solved_chunks(judged: DataFrame) -> DataFrame:
    """Each chunk's ``conv_id``, first ``place``, ``symbols``, turns seen, and cheapest edits between states.

    ``edits`` has one entry for each pair of states: null, or the letters.  ``costs``
    are theirs (-1 for null), and ``ranks`` order those that begin in one state by their letters.
    """
    def solve_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["symbols"].str.len().cumsum() // GRAMMAR_SYMBOLS
            for _, part in batch.groupby(sizes):
                texts = list(part["symbols"].unique())
                rows = {text: _entries(matrix) for text, matrix in zip(texts, solve(texts))}
                yield part.assign(**dict(zip(["edits", "costs", "ranks"], zip(*part["symbols"].map(rows)))))

    turns = F.sort_array(F.collect_list(F.struct("place", "symbol", "turn"))).alias("turns")
    chunks = (judged.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(turns)
              .select("conv_id", F.col("turns")[0]["place"].alias("place"),
                      F.array_join("turns.symbol", "").alias("symbols"),
                      F.array_min("turns.turn").alias("lowest"), F.array_max("turns.turn").alias("highest"),
                      F.size(F.array_distinct(F.array_compact("turns.turn"))).cast("long").alias("distinct")))
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in chunks.schema)
    return chunks.mapInPandas(solve_all, f"{kinds}, edits array<string>, costs array<int>, ranks array<int>")


def _entries(matrix: Matrix) -> tuple[list, list, list]:
    edits, costs, ranks = [None] * 16, [-1] * 16, [-1] * 16
    for start in _STATES:
        own = sorted((rope, stop, cost) for (first, stop), (cost, rope) in matrix.items() if first == start)
        for rank, (rope, stop, cost) in enumerate(own):
            place = 4 * start + stop
            edits[place], costs[place], ranks[place] = str(rope), cost, rank
    return edits, costs, ranks


def cheapest_way(costs: list[list[int]], ranks: list[list[int]]) -> tuple[int, list[int]]:
    """Cost of a conversation and the entry to take from each of its chunks.

    Edits that end in different states differ before either ends, as inserted turns
    belong to the turn after them.  So their order is that of the ranks along the way.
    """
    spent, order, steps = {START: 0}, {START: 0}, []
    for cost, rank in zip(costs, ranks):
        reached = {}
        for state, stop in product(order, _STATES):
            entry = 4 * state + stop
            if cost[entry] >= 0:
                way = spent[state] + int(cost[entry]), order[state], int(rank[entry]), state
                reached[stop] = min(way, reached.get(stop, way))
        steps.append({stop: way[3] for stop, way in reached.items()})
        spent = {stop: way[0] for stop, way in reached.items()}
        order = {stop: i for i, stop in enumerate(sorted(reached, key=lambda stop: reached[stop][1:3]))}
    total, _, state = min((spent[state] + INSERTING * len(_CLOSING[state]), order[state], state) for state in order)
    entries = []
    for step in reversed(steps):
        entries.append(4 * step[state] + state)
        state = step[state]
    return total, entries[::-1]


def _report(chunks: pd.Series) -> pd.DataFrame:
    """What the chunks of one conversation, in order, say together."""
    rows = []
    for parts in chunks:
        cost, entries = cheapest_way([part["costs"] for part in parts], [part["ranks"] for part in parts])
        known = [part for part in parts if part["distinct"]]
        distinct = sum(part["distinct"] for part in known) - sum(
            before["highest"] == after["lowest"] for before, after in zip(known, known[1:]))
        gaps = known[-1]["highest"] - known[0]["lowest"] + 1 - distinct if known else 0
        illegal = sum(part["illegal"] for part in parts) + sum(
            before["last"] + after["first"] not in _LEGAL for before, after in zip(parts, parts[1:]))
        rows.append((cost, gaps, illegal, [part["place"] for part in parts], entries))
    return pd.DataFrame(rows, columns=["cost", "gaps", "illegal", "places", "entries"])


_LEGAL = ("su", "ua", "au")


def _number_of(letter: str) -> Column:
    return F.length("symbols") - F.length(F.replace("symbols", F.lit(letter), F.lit("")))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports on conversations and their repaired turns.

    ``turns`` has ``conv_id, turn, role, text``.  There is one report for each
    conversation: ``conversation`` (its number), ``conv_id, gaps, blank, duplicate,
    truncated, illegal, cost``.  Gaps are missing numbers between the first and last
    turn, and ``illegal`` counts neighbours that may not follow each other.

    The repaired turns have ``conversation, place, step, edit, role, text``; they are in
    order of place and step, and ``edit`` is Keep, Rerole, Insert or Delete.  Deleted
    turns have neither role nor text.
    """
    judged = stage(judged_turns(turns), "judged-turns")
    chunks = stage(solved_chunks(judged), "solved-chunks")
    roles = F.regexp_replace("symbols", "(.).", "$1")
    pairs = F.transform(F.sequence(F.lit(1), F.length(roles)), lambda i: F.substring(roles, i, F.lit(2)))
    illegal = F.size(F.filter(pairs, lambda pair: (F.length(pair) == 2) & ~pair.isin(*_LEGAL)))
    part = F.struct("place", "costs", "ranks", "lowest", "highest", "distinct", illegal.alias("illegal"),
                    F.left("symbols", F.lit(1)).alias("first"), F.left(F.right("symbols", F.lit(2)), F.lit(1)).alias("last"))
    faults = {"blank": "b", "duplicate": "d", "truncated": "t"}
    report = F.pandas_udf(_report, "cost long, gaps long, illegal long, places array<long>, entries array<int>")
    solved = stage(chunks.select("conv_id", part.alias("part"), *[_number_of(letter).alias(name) for name, letter in faults.items()])
                   .groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"),
                                           *[F.sum(name).cast("long").alias(name) for name in faults])
                   .select("conv_id", *faults, F.col("parts")[0]["place"].alias("conversation"), report("parts").alias("report")),
                   "solved-conversations")
    reports = solved.select("conversation", "conv_id", "report.gaps", *faults, "report.illegal", "report.cost")
    taken = (solved.select("conversation", F.posexplode(F.arrays_zip("report.places", "report.entries")).alias("number", "taken"),
                           F.size("report.places").alias("chunks"))
             .select("conversation", F.col("taken.places").alias("place"), F.col("taken.entries").alias("entry"),
                     (F.col("number") == F.col("chunks") - 1).alias("is_last")))
    closing = F.element_at(F.array(*[F.lit(_CLOSING[state]) for state in _STATES]), F.col("entry") % 4 + 1)
    letters = F.concat(F.element_at("edits", F.col("entry") + 1), F.when(F.col("is_last"), closing).otherwise(""))
    edits = (chunks.select("place", "edits").join(taken, "place")
             .select("conversation", "place", F.posexplode(F.regexp_extract_all(
                 letters, F.lit(f"[{INSERT_USER}{INSERT_ASSISTANT}]*[^{INSERT_USER}{INSERT_ASSISTANT}]"
                                f"(?:[{INSERT_USER}{INSERT_ASSISTANT}]+$)?"), F.lit(0))).alias("number", "letters"))
             .select("conversation", (F.col("place") + F.col("number")).alias("place"), "letters"))
    letter = F.col("letter")
    inserted = letter.isin(INSERT_USER, INSERT_ASSISTANT)
    role = (F.when(letter.isin(INSERT_USER, TO_USER), "user").when(letter.isin(INSERT_ASSISTANT, TO_ASSISTANT), "assistant")
            .when(letter == KEEP, F.col("role")))
    repaired = (judged.select("place", "role", "text").join(edits, "place")
                .select("*", F.posexplode(F.split("letters", "(?!^)")).alias("step", "letter"))
                .select("conversation", "place", "step",
                        F.translate(letter, INSERT_ASSISTANT + TO_ASSISTANT, INSERT_USER + TO_USER).alias("edit"),
                        role.alias("role"), F.when(inserted, "").when(letter != DELETE, F.col("text")).alias("text")))
    return reports, repaired


def digest_repairs(repaired: DataFrame) -> DataFrame:
    """``conversation, audit, repaired_sha256``: all edits, and the hash of the repaired turns as ``role:text`` lines.

    Turns stream through in order, so a conversation of any length takes little memory.
    """
    import hashlib

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, audit, hashed, lines = None, [], None, 0
        for batch in batches:
            done = []
            for conversation, edit, role, text in batch.itertuples(index=False):
                if conversation != current:
                    if current is not None:
                        done.append((current, "".join(audit), hashed.hexdigest()))
                    current, audit, hashed, lines = conversation, [], hashlib.sha256(), 0
                audit.append(edit)
                if role is not None:
                    hashed.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            yield pd.DataFrame(done, columns=["conversation", "audit", "repaired_sha256"])
        if current is not None:
            yield pd.DataFrame([(current, "".join(audit), hashed.hexdigest())],
                               columns=["conversation", "audit", "repaired_sha256"])

    return (repaired.repartition("conversation").sortWithinPartitions("conversation", "place", "step")
            .select("conversation", "edit", "role", "text")
            .mapInPandas(digest, "conversation long, audit string, repaired_sha256 string"))
