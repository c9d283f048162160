"""Language-model scores from a subword lattice.

The model writes a text word by word, each as pieces of a given vocabulary that
are drawn on their own, and then an end.  A word can usually be cut into pieces
in many ways; its probability is the sum over all of them, taken by the forward
recursion in log space.  The vocabulary is given; the probabilities of its pieces
come from all training documents.

A text without spaces is one long word.  The pieces at all its places are looked up
together, so only the short sums run character by character, and in blocks, so its
length takes no more memory.

Work follows the corpus, not the driver: words are counted once for the whole
corpus, and each distinct word is cut and scored once.  Documents read the scores
of the most common words from a bounded table and join the others.

A null text has no words, only its end.  An empty table gives an empty result,
and without training documents every piece is equally likely.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.corpus import in_small_batches, read_table
from citystream.sources.staging import stage

VOCABULARY_FILE = "piece_bpe_32k.model"
#: Sentencepiece's sign for the space before a word.
SPACE = "▁"
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
#: Added to every count, of words in the base score and of pieces in the lattice.
PSEUDO_COUNT = 0.1
#: The most common words, whose scores are sent to every task, and the smallest share of all words that counts as common.
COMMON_WORDS, COMMON_SHARE = 100_000, 1e-7
#: Distinct words that a counting task holds before it passes them on.
HELD_WORDS = 500_000
#: Words longer than this are summed up by themselves, in blocks of so many characters.
LONG_WORD, BLOCK = 64, 100_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words at ASCII white space, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame, is_training: Column) -> DataFrame:
    """``word, trained, seen``: counts in the training documents and in all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, training in zip(batch["text"], batch["training"]):
                held[bool(training)].update(words_of(text))
                if len(held[True]) + len(held[False]) > HELD_WORDS:
                    yield from passed_on(held)
        yield from passed_on(held)

    def passed_on(held: dict[bool, Counter]) -> Iterator[pd.DataFrame]:
        for training, counts in held.items():
            seen = np.fromiter(counts.values(), np.int64, len(counts))
            words = pd.Series([w.decode() for w in counts], dtype=object)
            yield pd.DataFrame({"word": words, "trained": seen * training, "seen": seen})
            counts.clear()

    return (docs.select("text", is_training.alias("training")).mapInPandas(count, "word string, trained long, seen long")
            .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen")))


class PieceCutter:
    """The vocabulary with its own way of cutting a word, which places the training counts."""

    def __init__(self, model: bytes):
        import sentencepiece
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]

    def count(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece occurs in words that occur so many ``times``."""
        cut = self._model.encode(words, out_type=int, num_threads=1)
        ids = np.fromiter((i for ids in cut for i in ids), np.int64)
        return np.bincount(ids, np.repeat(times, [len(ids) for ids in cut]), len(self.pieces))


def count_pieces(words: DataFrame, model: bytes) -> np.ndarray:
    """Training count of every piece; the driver receives one row for each piece of the vocabulary at most."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = PieceCutter(model)
        total = np.zeros(len(cutter.pieces))
        for batch in batches:
            total += cutter.count(batch["word"].tolist(), batch["trained"].to_numpy())
        used = np.flatnonzero(total)
        yield pd.DataFrame({"piece": used, "count": total[used].astype("int64")})

    counted = (words.filter("trained > 0").select("word", "trained").mapInPandas(count, "piece long, count long")
               .groupBy("piece").agg(F.sum("count").alias("count")).toPandas())
    total = np.zeros(len(PieceCutter(model).pieces))
    total[counted["piece"]] = counted["count"]
    return total


class Lattice:
    """Log10 probabilities of pieces and of words, summed over all ways to cut them."""

    def __init__(self, pieces: list[str], counts: np.ndarray, ends: int):
        """``counts`` of the pieces and of the ``ends`` of texts in the training documents."""
        as_bytes = {i: int(m[1], 16) for i, p in enumerate(pieces) if (m := _BYTE_PIECE.fullmatch(p))}
        # A space only ever begins a word, so pieces with one further on cannot occur.
        usable = {i: p for i, p in enumerate(pieces)
                  if i not in as_bytes and SPACE not in p[1:] and not re.fullmatch("<.*>", p)}
        known = np.array([*usable, *as_bytes])
        total = counts[known].sum() + ends + PSEUDO_COUNT * (len(known) + 1)
        scores = np.log((counts + PSEUDO_COUNT) / total)
        self.end = float(np.log10((ends + PSEUDO_COUNT) / total))
        self._bytes = np.full(256, -np.inf)
        self._bytes[list(as_bytes.values())] = scores[list(as_bytes)]
        self._tables = {}
        for length in sorted({len(p) for p in usable.values()}):
            own = [i for i, p in usable.items() if len(p) == length]
            codes = np.array([[ord(c) for c in usable[i]] for i in own], np.uint64)
            hashes = _prefix_hashes(codes)[:, -1]
            order = np.argsort(hashes)
            self._tables[length] = hashes[order], scores[own][order]

    def score(self, words: list[str]) -> np.ndarray:
        """Log10 probability of each word, with the space before it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        scores = np.empty(len(words))
        for long in np.flatnonzero(lengths > LONG_WORD):
            scores[long] = self._forward_long(SPACE + words[long])
        for length in np.unique(lengths[lengths <= LONG_WORD]):
            own = np.flatnonzero(lengths == length)
            scores[own] = self._forward([SPACE + words[i] for i in own], length + 1)
        return scores / np.log(10)

    def _forward(self, words: list[str], length: int) -> np.ndarray:
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length).astype(np.uint64)
        hashes = _prefix_hashes(codes)
        total = np.zeros((length + 1, len(words)))
        for end in range(1, length + 1):
            ways = [total[end - 1] + self._spelled(codes[:, end - 1])]
            for size, (known, scores) in self._tables.items():
                if size > end:
                    break
                part = hashes[:, end] - hashes[:, end - size] * _power(size)
                place = np.minimum(np.searchsorted(known, part), len(known) - 1)
                ways.append(np.where(known[place] == part, total[end - size] + scores[place], -np.inf))
            total[end] = np.logaddexp.reduce(ways)
        return total[length]

    def _forward_long(self, word: str) -> float:
        """The same sum for one word of any length."""
        codes = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
        longest = max(self._tables, default=1)
        recent = [0.0]  # log probabilities of the beginnings that end at the latest places, the last one last
        for block in range(0, len(codes), BLOCK):
            first = max(0, block - longest + 1)
            ends, sizes, scores = self._pieces_in(codes[first:block + BLOCK], block - first)
            bounds = np.searchsorted(ends, np.arange(block - first + 1, min(block + BLOCK, len(codes)) - first + 2)).tolist()
            sizes, scores = sizes.tolist(), scores.tolist()
            for start, stop in zip(bounds, bounds[1:]):
                ways = [recent[-sizes[i]] + scores[i] for i in range(start, stop)]
                best = max(ways)
                if len(ways) > 1 and best > -np.inf:
                    best += math.log(sum([math.exp(way - best) for way in ways]))
                recent.append(best)
                if len(recent) > 2 * longest + 1000:
                    del recent[:-longest]
        return recent[-1]

    def _pieces_in(self, codes: np.ndarray, skip: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ends (in order), sizes and scores of all pieces in a text that end after ``skip`` characters.

        Every character also counts as a piece that is spelled in bytes.
        """
        found = [(np.arange(1, len(codes) + 1), np.ones(len(codes), np.int64), self._spelled(codes))]
        hashes = np.zeros(len(codes) + 1, np.uint64)
        for size in range(1, min(max(self._tables, default=0), len(codes)) + 1):
            hashes = hashes[:-1] * _MULTIPLIER + codes[size - 1:] + np.uint64(1)
            if size in self._tables:
                known, scores = self._tables[size]
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                start = np.flatnonzero(known[place] == hashes)
                found.append((start + size, np.full(len(start), size), scores[place[start]]))
        ends, sizes, scores = map(np.concatenate, zip(*found))
        order = np.argsort(ends, kind="stable")
        order = order[ends[order] > skip]
        return ends[order], sizes[order], scores[order]

    def _spelled(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of single characters written as byte pieces."""
        distinct, place = np.unique(codes, return_inverse=True)
        return np.array([self._bytes[list(chr(c).encode())].sum() for c in distinct])[place]


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_MULTIPLIER), exponent, 1 << 64))


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every row's beginnings, the empty one first."""
    hashes = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        hashes[:, i + 1] = hashes[:, i] * _MULTIPLIER + codes[:, i] + np.uint64(1)
    return hashes


def score_words(words: DataFrame, model: bytes, ends: int) -> tuple[DataFrame, dict[str, float]]:
    """``words`` with the columns ``base`` and ``score`` (log10 probabilities), and those of the end of a text.

    ``base`` is the add-``PSEUDO_COUNT`` probability of the whole word, and ``score`` that of
    all ways to write it in pieces.
    """
    counted = words.agg(F.sum("trained").alias("n"), F.count_if(F.col("trained") > 0).alias("distinct")).first()
    tokens, distinct = (counted["n"] or 0) + ends, counted["distinct"] + (ends > 0)
    lattice = Lattice(PieceCutter(model).pieces, count_pieces(words, model), ends)

    def base(trained: np.ndarray | int) -> np.ndarray:
        return np.log10((trained + PSEUDO_COUNT) / (tokens + PSEUDO_COUNT * (distinct + 1)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(base=base(batch["trained"].to_numpy()), score=lattice.score(batch["word"].tolist()))

    schema = "word string, trained long, seen long, base double, score double"
    return words.mapInPandas(score, schema), {"trained": ends, "tokens": tokens, "base": float(base(ends)),
                                              "score": lattice.end}


def score_documents(docs: DataFrame, is_training: Column, model: bytes) -> DataFrame:
    """``docs`` without its text, with the model's log10 probability (``score``) of each whole text.

    Also adds ``n_tokens`` (words and the end), ``n_known`` (those that occur in the
    training documents), ``train_tokens`` and ``base_score``.
    """
    spark = in_small_batches(docs).sparkSession
    ends = docs.filter(is_training).count()
    counted = stage(count_words(docs, is_training), "word-counts")
    scored, end = score_words(counted, model, ends)
    words = stage(scored, "word-scores")
    total = words.agg(F.sum("seen")).first()[0] or 0
    common = (words.filter(F.col("seen") >= COMMON_SHARE * total).orderBy(F.desc("seen"), "word")
              .limit(COMMON_WORDS).toPandas())
    shared = spark.sparkContext.broadcast((
        {word.encode(): i for i, word in enumerate(common["word"])},
        np.column_stack([common["trained"] > 0, common["base"], common["score"]]).astype(float)))

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, rare array<string>")
    def read(texts: pd.Series) -> pd.DataFrame:
        place, scores = shared.value
        rows = []
        for text in texts:
            own = words_of(text)
            found = np.fromiter((place.get(word, -1) for word in own), np.int64, len(own))
            known, base, score = scores[found[found >= 0]].sum(axis=0)
            rows.append((len(own) + 1, int(known) + (end["trained"] > 0), base + end["base"], score + end["score"],
                         [own[i].decode() for i in np.flatnonzero(found < 0)]))
        return pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "rare"])

    names = [name for name in docs.columns if name.lower() != "text"]
    read_docs = stage(docs.withColumn("__read", read("text")).withColumn("__row", F.monotonically_increasing_id())
                      .drop("text"), "common-word-scores")
    rare = (read_docs.select("__row", F.explode("__read.rare").alias("word")).join(words, "word").groupBy("__row")
            .agg(F.count_if(F.col("trained") > 0).alias("__known"), F.sum("base").alias("__base"),
                 F.sum("score").alias("__score")))

    def with_rare(name: str) -> Column:
        return F.col(f"__read.{name}") + F.coalesce(f"__{name.removeprefix('n_')}", F.lit(0))

    results = {"n_tokens": F.col("__read.n_tokens"), "n_known": with_rare("n_known"),
               "train_tokens": F.lit(end["tokens"]).cast("long"), "base_score": with_rare("base"),
               "score": with_rare("score")}
    return (read_docs.join(rare, "__row", "left")
            .select(*[F.col(f"`{name}`") for name in names if name.lower() not in results],
                    *[column.alias(name) for name, column in results.items()]))


def load_vocabulary(tokenizer_dir: str, name: str = VOCABULARY_FILE) -> bytes:
    """The serialised vocabulary in the folder of tokenizer files."""
    with open(os.path.join(tokenizer_dir, name), "rb") as file:
        return file.read()


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out)
    return score_documents(docs, ~F.col("held_out"), load_vocabulary(os.environ["TOKENIZER_DIR"]))
