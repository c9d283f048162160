"""Quality rules: document statistics, fixed limits and an isolation forest over the statistics.

Every document gets counts of words, symbols, repeated lines and repeated
passages.  Two fixed limits reject documents outright.  For the others an
isolation forest looks at the statistics as a whole: its trees split labelled
documents at random, each tree a few of them, and a document that ends up alone after few splits
is unlike the rest.  How short a path may be is read off all labelled documents:
the limit rejects as many bad ones as possible and at most ``GOOD_LOST`` of the
good ones.

A null text has no words and fails the limits.  Without labelled documents of
both kinds there is nothing to calibrate, and only the fixed limits reject.
Labels that are null are left out; if a document has several, the lowest counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.corpus import in_small_batches, read_table, unused_name
from citystream.sources.staging import stage

#: Words of a passage, and the fewest words and largest share (in percent) of repeated ones in a good document.
PASSAGE_WORDS = 8
LEAST_WORDS, MOST_REPEATED = 20, 30
#: A tree splits this many rows.  Only a few are bad ones: kinds of junk that filled a tree would not be alone in it.
TREES, ROWS_PER_TREE, BAD_PER_TREE, TREE_DEPTH = 200, 256, 4, 9
#: Words, and letters in each, that are added to every document before its rates are taken.
PRIOR_WORDS, PRIOR_LETTERS = 100, 5
#: Largest share of good labelled documents that the forest may reject.
GOOD_LOST = 0.001

SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters", "n_marks")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a passage of ``PASSAGE_WORDS`` words found at least twice."""
    places = len(words) - PASSAGE_WORDS + 1
    if places < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    passages = np.zeros(places, np.uint64)
    for i in range(PASSAGE_WORDS):
        passages = passages * np.uint64(0x9E3779B97F4A7C15) + hashes[i:places + i]
    ordered = np.sort(passages)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not repeated.size:
        return 0
    starts = np.flatnonzero(np.isin(passages, repeated))
    covered = np.zeros(len(words), bool)
    for i in range(PASSAGE_WORDS):
        covered[starts + i] = True
    return int(covered.sum())


def statistics(text: str) -> tuple[int, ...]:
    """The counts named in ``_COUNTS`` of a whole text; words are split at ASCII white space."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), sum(map(len, words)) - (len(raw) - len(text)),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            sum(map(bytes.__eq__, words, words[1:])), len(raw) - len(raw.translate(None, b"!?")))


def features(counts: pd.DataFrame) -> np.ndarray:
    """The statistics as rates per word.

    ``PRIOR_WORDS`` ordinary words are added to each document, so that a few odd
    words do not make a short one stand out.
    """
    words = counts["n_words"].to_numpy(float) + PRIOR_WORDS
    return np.column_stack([(counts["word_chars"] + PRIOR_LETTERS * PRIOR_WORDS) / words, counts["n_symbols"] / words,
                            counts["n_marks"] / words, counts["n_stutters"] / words])


@dataclass(frozen=True)
class IsolationForest:
    """Random trees as arrays of (tree, node): a node's feature, split, first child and path length."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    length: np.ndarray

    @staticmethod
    def fit(good: np.ndarray, bad: np.ndarray, seed: int = 11) -> IsolationForest:
        rng = np.random.default_rng(seed)
        shape = (TREES, 2 << TREE_DEPTH)
        forest = IsolationForest(np.zeros(shape, np.int64), np.full(shape, np.inf),
                                 np.tile(np.arange(shape[1]), (TREES, 1)), np.zeros(shape))
        for tree in range(TREES):
            sample = [rows[rng.choice(len(rows), min(size, len(rows)), replace=False)]
                      for rows, size in ((good, ROWS_PER_TREE - BAD_PER_TREE), (bad, BAD_PER_TREE))]
            forest._grow(tree, np.vstack(sample), rng)
        return forest

    def _grow(self, tree: int, sample: np.ndarray, rng: np.random.Generator) -> None:
        free = 1
        todo = [(0, sample, 0)]
        while todo:
            node, rows, depth = todo.pop()
            low, high = rows.min(axis=0), rows.max(axis=0)
            varied = np.flatnonzero(high > low)
            if depth == TREE_DEPTH or not varied.size:
                self.length[tree, node] = depth + expected_path(len(rows))
                continue
            feature = rng.choice(varied)
            split = high[feature] - (high[feature] - low[feature]) * rng.random()  # above low, so both sides have rows
            above = rows[:, feature] >= split
            self.feature[tree, node], self.split[tree, node], self.child[tree, node] = feature, split, free
            todo += [(free, rows[~above], depth + 1), (free + 1, rows[above], depth + 1)]
            free += 2

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits until each row is alone."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, split, child, length in zip(self.feature, self.split, self.child, self.length):
            node = np.zeros(len(rows), np.int64)
            for _ in range(TREE_DEPTH):
                node = child[node] + (rows[each, feature[node]] >= split[node])
            total += length[node]
        return total / len(self.feature)


def expected_path(rows: int) -> float:
    """Mean path length of a random binary tree over so many rows."""
    if rows < 2:
        return 0.0
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else 1.0


def base_failed(counts: pd.DataFrame) -> pd.Series:
    return ((counts["n_words"] < LEAST_WORDS)
            | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"]))


def with_statistics(docs: DataFrame, forest: IsolationForest | None = None, name: str = "rules") -> DataFrame:
    """``docs`` with the struct ``name``: the counts, ``base_failed`` and the mean ``path`` (null without a forest)."""
    fields = ", ".join(f"{name} long" for name in _COUNTS)

    @F.pandas_udf(f"{fields}, base_failed boolean, path double")
    def rules(texts: pd.Series) -> pd.DataFrame:
        counts = pd.DataFrame([statistics(t or "") for t in texts], columns=_COUNTS, dtype="int64")
        path = forest.path_lengths(features(counts)) if forest else None
        return counts.assign(base_failed=base_failed(counts), path=pd.Series(path, counts.index, "float64"))

    return in_small_batches(docs).withColumn(name, rules("text"))


def fit_forest(docs: DataFrame, labels: DataFrame) -> tuple[IsolationForest, float] | None:
    """A forest and its shortest allowed path from labelled documents that pass the fixed limits."""
    known = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality")))
    # Counted ahead of the join, so that no text is shuffled or written; staged, so that each text is counted once.
    counts = stage(with_statistics(docs.select("doc_id", "text")).select("doc_id", "rules.*"), "text-statistics")
    labelled = stage(counts.filter("not base_failed").join(known, "doc_id"), "labelled-statistics")
    good, bad = labelled.filter("quality = 1"), labelled.filter("quality <> 1")
    drawn = [rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TREES * size).toPandas()
             for rows, size in ((good, ROWS_PER_TREE - BAD_PER_TREE), (bad, BAD_PER_TREE))]
    if any(rows.empty for rows in drawn):
        return None
    forest = IsolationForest.fit(*map(features, drawn))

    @F.pandas_udf("double")
    def path(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.path_lengths(features(counts)))

    lost = int(GOOD_LOST * good.count())
    shortest = good.select(path(F.struct(*_COUNTS)).alias("path")).orderBy("path").limit(lost + 1)
    return forest, shortest.agg(F.max("path")).first()[0]


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the struct ``rules`` and the boolean ``kept``; columns with these names are replaced."""
    forest, shortest = fit_forest(docs, labels) or (None, 0.0)
    return with_statistics(docs, forest).withColumn("kept", _passes("rules", shortest))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    forest, shortest = fit_forest(docs, labels) or (None, 0.0)
    rules = unused_name(docs, "rules")
    return with_statistics(docs, forest, rules).filter(_passes(rules, shortest)).drop(rules)


def _passes(rules: str, shortest: float) -> Column:
    usual = F.coalesce(F.col(f"{rules}.path") >= shortest, F.lit(True))
    return ~F.col(f"{rules}.base_failed") & usual


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", *[f"rules.{name}" for name in _COUNTS[:5]], "rules.base_failed", "kept", "rules.path")
