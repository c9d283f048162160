"""Packing neighbouring documents into training sequences along a Hilbert curve.

Every document becomes token ids and a vector of hashed ids.  Fixed random
projections bring the vector down to a few coordinates, and the Hilbert curve
turns these into one key that keeps similar documents close.  The rows are
range-sorted by that key, and each range is cut into sequences as it streams by:
a document starts where its predecessor ended and goes on in the next sequence
if it does not fit.  Only the last sequence of a range can have room left.

Copies share a key; they are spread by document id, so one very common text can
fill several ranges.  A null text is an empty document, which is only its end
token.  An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.corpus import in_small_batches, read_table
from citystream.llm.token_alignment import byte_level_bytes
from citystream.llm.word_encoder import Pieces, WordMemory, laid_out
from citystream.sources.staging import stage

TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN = 1
SEQUENCE_TOKENS = 2048

#: Hashed vector length, curve dimensions and bits of each coordinate.
HASHED_IDS, DIMENSIONS, BITS = 256, 4, 12
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


#: A word of letters below U+0130, which lower-case one by one and need no normalisation.
_PLAIN_WORD = "^ ?[A-Za-zªµºÀ-ÖØ-öø-į]+$"
_WORD_END = b"\x01"

_SPACE, _LETTER, _MARK = 1, 2, 3
_LOWER = bytes.maketrans(b"\t\n\r" + string.ascii_uppercase.encode(), b"   " + string.ascii_lowercase.encode())
_KINDS = bytes(_SPACE if c == " " else _LETTER if c in string.ascii_letters else _MARK if c in string.punctuation else 0
               for c in map(chr, range(256)))


def word_ranks(definition: dict) -> dict[bytes, int]:
    """The ids of a byte-level BPE tokenizer with word ends, which are also the ranks of its merges.

    The end of a word is written as a byte of its own, which joins the byte before it
    ahead of any other merge.  Tokens that hold this byte themselves are left out.
    """
    model = definition["model"]
    suffix, ids = model["end_of_word_suffix"], model["vocab"]
    merged = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids are not in the order of its merges")
    special = {token["content"] for token in definition["added_tokens"]}
    written = {token: byte_level_bytes(token.removesuffix(suffix)) for token in ids if token not in special}
    ranks = {raw + _WORD_END * token.endswith(suffix): ids[token] for token, raw in written.items() if _WORD_END not in raw}
    return ranks | {_WORD_END: max(ids.values()) + 1}


def cut_words(texts: pa.Array) -> Pieces:
    """Texts in lower case, cut before each space and before punctuation that follows a letter.

    Only A-Z are made lower case here, and not before a character that could be combined with the letter.
    """
    raw, places = laid_out(texts)
    lower = np.frombuffer(bytearray(raw.translate(_LOWER)), np.uint8)
    original = np.frombuffer(raw, np.uint8)
    combined = np.flatnonzero(original[1:] >= 0xCC)  # the first byte of U+0300 and all above
    lower[combined] = original[combined]
    kinds = np.frombuffer(raw.translate(_LOWER).translate(_KINDS), np.uint8)
    is_letter = kinds == _LETTER
    # À to ÿ are 0xC3 and a second byte; × and ÷ are no letters.
    is_letter[1:] |= (original[:-1] == 0xC3) & (original[1:] != 0x97) & (original[1:] != 0xB7)
    is_cut = kinds == _SPACE
    is_cut[1:] |= (kinds[1:] == _MARK) & is_letter[:-1]
    return Pieces(lower.tobytes(), places, is_cut)


class WordTokenizer:
    """A tokenizer that never joins characters across spaces, or a letter and the punctuation after it.

    ``encode`` gives each text's ids as little-endian unsigned 16-bit integers.
    Plain words take a shorter way to them, an encoder of nothing but the merges.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the packer keeps ids in 16 bits")
        ranks = word_ranks(json.loads(definition))
        self._merges = tiktoken.Encoding("words", pat_str="[^\x01]+\x01", mergeable_ranks=ranks, special_tokens={})
        self._ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self._ends_word[[i for token, i in ranks.items() if token.endswith(_WORD_END)]] = True
        self._memory = WordMemory(self._learn)

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = cut_words(texts)
        return pieces.joined(self._memory.recall(pieces.distinct))

    def _learn(self, words: list[bytes]) -> list[bytes]:
        is_plain = pc.match_substring_regex(pa.array(words, pa.binary()).cast(pa.string()), _PLAIN_WORD)
        is_plain = is_plain.to_numpy(zero_copy_only=False).tolist()
        plain = self._merge(list(compress(words, is_plain)))
        others = [word.decode() for word, known in zip(words, is_plain) if not known]
        encoded = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        rest = (array("H", one.ids).tobytes() for one in encoded)
        return [next(plain if known else rest) for known in is_plain]

    def _merge(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of plain words, which are merged in one string."""
        written = _WORD_END.join([*words, b""]).replace(b" ", b"").decode().lower()
        ids = self._merges.encode_to_numpy(written).astype("<u2")
        stops = (2 * np.flatnonzero(self._ends_word[ids]) + 2).tolist()
        whole = ids.tobytes()
        return (whole[start:stop] for start, stop in zip([0, *stops], stops))


_TOKENIZERS: dict[int, WordTokenizer] = {}


def shared_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, built once in each Python worker process."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates below ``2 ** bits``."""
    x = points.T.astype(np.int64).copy()
    # Undo the curve's turns from the coarsest bit down: flip or swap the lower bits of the first axis.
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in x:
            is_set = axis >> bit & 1 == 1
            swap = np.where(is_set, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(is_set, lower, swap)
            axis ^= swap
    # Gray decoding over the axes, then over the bits.
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def curve_position(vectors: np.ndarray) -> np.ndarray:
    """Hilbert keys of hashed document vectors (one row each)."""
    signs = np.random.default_rng(7).choice((-1.0, 1.0), (vectors.shape[1], DIMENSIONS))
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    projected = vectors @ signs / np.maximum(norms, 1)
    # Projections of unit vectors have a spread near one: the logistic function fills the unit interval with them.
    return hilbert_key((1 / (1 + np.exp(-1.7 * projected)) * ((1 << BITS) - 1)).astype(np.int64))


def tokenized(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids`` (16-bit, with the end token) and the ``curve`` key of each document."""
    end = np.array([END_TOKEN], "<u2").tobytes()

    @F.arrow_udf("ids binary, curve long")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = shared_tokenizer(definition)
        for texts in batches:
            ids = [found + end for found in tokenizer.encode(texts).to_pylist()]
            vectors = np.zeros((len(ids), HASHED_IDS), np.float32)
            for row, own in zip(vectors, ids):
                row += np.bincount(np.frombuffer(own, "<u2") % HASHED_IDS, minlength=HASHED_IDS)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(curve_position(vectors))], ["ids", "curve"])

    return in_small_batches(docs).select("doc_id", tokenize("text").alias("made")).select("doc_id", "made.ids", "made.curve")


def cut_into_sequences(documents: Iterable[tuple], sequence_id: int) -> Iterator[tuple]:
    """Pieces of (``doc_id``, 16-bit ids) laid end to end, with ids widened to 32 bits."""
    used = 0
    for doc_id, raw in documents:
        ids = np.frombuffer(raw, "<u2").astype("<u4")
        start = 0
        while start < len(ids):
            length = min(len(ids) - start, SEQUENCE_TOKENS - used)
            yield doc_id, start, length, ids[start:start + length].tobytes(), len(ids), sequence_id, used
            start, used = start + length, used + length
            if used == SEQUENCE_TOKENS:
                sequence_id, used = sequence_id + 1, 0


def pack_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Pieces of all documents in sequences of at most ``SEQUENCE_TOKENS`` tokens.

    ``ids`` holds a piece's tokens as little-endian unsigned 32-bit integers;
    ``start`` is its place in the document and ``offset`` its place in the sequence.
    The upper bits of ``sequence_id`` name the range of the curve.
    """
    rows = stage(tokenized(docs.select("doc_id", "text"), definition), "token-ids")
    spread = F.xxhash64("doc_id")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents = (pair for batch in batches for pair in zip(batch["doc_id"], batch["ids"]))
        pieces, columns = [], [part.split()[0] for part in PIECES.split(", ")]
        size = 0
        for piece in cut_into_sequences(documents, TaskContext.get().partitionId() << 40):
            pieces.append(piece)
            size += piece[2]
            if size > 2_000_000:
                yield pd.DataFrame(pieces, columns=columns)
                pieces, size = [], 0
        yield pd.DataFrame(pieces, columns=columns)

    return (rows.withColumn("spread", spread).repartitionByRange("curve", "spread")
            .sortWithinPartitions("curve", "spread").select("doc_id", "ids").mapInPandas(pack, PIECES))


def load_definition(tokenizer_dir: str, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer definition (JSON text) in the folder of tokenizer files."""
    with open(os.path.join(tokenizer_dir, name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies: the packer's columns with ``ids_crc32`` in place of the ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), load_definition(os.environ["TOKENIZER_DIR"]))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
