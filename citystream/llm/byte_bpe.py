"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists the vocabulary's byte strings in merge order.  Its entries
become the pieces of a sentencepiece BPE model: every byte is written as one
character, the score is the negative rank, and normalisation is the identity.
Sentencepiece then merges in the same order as any byte-level BPE encoder of
that vocabulary.  Texts are cut by the vocabulary's split pattern, and each
pre-token is encoded on its own; ids are the ranks.  No pre-token goes on from
visible characters into white space, so a word with the white space before it
always has the same ids; workers remember them.  Decoding looks each id's bytes
up again and joins them.

Ids travel as little-endian unsigned 32-bit integers in a binary column, ready
to be appended to a token file.  A null text is encoded as the empty text,
which has no ids and decodes to no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from citystream.llm.corpus import in_small_batches, read_table
from citystream.llm.word_encoder import WordEncoder

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Visible ASCII bytes are written as themselves, any other byte b as the character 0x100 + b.
_BYTE_CHARS = {b: chr(b if 0x21 <= b <= 0x7E else 0x100 + b) for b in range(256)}


def read_ranks(lines: bytes) -> list[bytes]:
    """The byte strings of a rank file (``base64 rank`` per line), by rank."""
    pairs = [line.split() for line in lines.splitlines() if line.strip()]
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    return [token for _, token in ranked]


def as_characters(raw: bytes) -> str:
    """Bytes as the characters the model knows them by."""
    return raw.decode("latin-1").translate(_BYTE_CHARS)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | bytes | float) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or length-delimited bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(pieces: list[str], scores: list[float]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are positions in ``pieces``.

    Fields of the model message: pieces (1: text 1, score 2, type 3), trainer
    settings (2: model type 3, which is 2 for BPE) and normaliser settings (3:
    name 1, dummy prefix 3, removal of extra white space 4, its escaping 5).
    The unknown piece that every model needs comes last.
    """
    normal, unknown, bpe = 1, 2, 2
    entries = [_field(1, piece.encode()) + _field(2, float(score)) + _field(3, normal)
               for piece, score in zip(pieces, scores)]
    entries.append(_field(1, b"<unk>") + _field(2, min(scores) - 1.0) + _field(3, unknown))
    # ids of the unknown, start, end and padding pieces: only the first exists (-1 as a 64-bit varint)
    none = (1 << 64) - 1
    trainer = (_field(3, bpe) + _field(40, len(pieces)) + _field(41, none) + _field(42, none) + _field(43, none))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, entry) for entry in entries) + _field(2, trainer) + _field(3, normaliser)


#: A run of visible characters with the white space before it, or the white space that ends a text.
#: The white space is that of Unicode, as in the split pattern.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class ByteBpe:
    """Encoder of one vocabulary; ``encode`` gives each text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokens: list[bytes], split_pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece
        self._rank = {as_characters(t): rank for rank, t in enumerate(tokens)}
        self._split = regex.compile(split_pattern).findall
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=sentencepiece_model(list(self._rank), [-float(rank) for rank in self._rank.values()]))
        self.encode = WordEncoder(_WORDS.findall, self._learn).encode

    def _merge(self, pre_tokens: list[str]) -> list[bytes]:
        """Ids of each pre-token; one that is itself a vocabulary entry is that entry."""
        written = [as_characters(t.encode()) for t in pre_tokens]
        whole = list(map(self._rank.get, written))
        merged = self._model.encode([w for w, rank in zip(written, whole) if rank is None], out_type=int, num_threads=1)
        rest = iter(merged)
        return [array("I", next(rest) if rank is None else (rank,)).tobytes() for rank in whole]

    def _learn(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words."""
        cut = [[word] if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()) else self._split(word)
               for word in words]
        pre_tokens = list(dict.fromkeys(chain.from_iterable(cut)))
        ids = dict(zip(pre_tokens, self._merge(pre_tokens)))
        return (b"".join([ids[t] for t in parts]) for parts in cut)


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that ids stand for."""
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))


_ENCODERS: dict[bytes, ByteBpe] = {}


def shared_encoder(tokens: list[bytes], split_pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The encoder of a vocabulary, built once in each Python worker process."""
    key = hashlib.sha256(b"\0".join([split_pattern.encode(), *tokens])).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = ByteBpe(tokens, split_pattern)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, tokens: list[bytes], split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the binary column ``ids``: the whole text's ids."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(tokens, split_pattern)
        for texts in batches:
            yield pd.Series(list(encoder.encode(t or "" for t in texts)), dtype=object)

    return in_small_batches(docs).withColumn("ids", encode(F.col("text")))


def decode_documents(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded`` with the binary column ``decoded``: the bytes its ids stand for."""
    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(x, tokens) for x in ids], dtype=object)

    return encoded.withColumn("decoded", decode(F.col("ids")))


def load_ranks(tokenizer_dir: str, name: str = RANK_FILE) -> list[bytes]:
    """The vocabulary of a rank file in the folder of tokenizer files."""
    with open(os.path.join(tokenizer_dir, name), "rb") as file:
        return read_ranks(file.read())


_POWERS = 10 ** np.arange(9, -1, -1, dtype=np.uint32)


def decimal_list(ids: bytes) -> bytes:
    """Ids as decimal numbers with commas between them."""
    values = np.frombuffer(ids, "<u4")
    powers = _POWERS[-len(str(values.max(initial=0))):]
    digits = np.full((len(values), len(powers) + 1), ord(","), np.uint8)
    for place, power in enumerate(powers):
        digits[:, place] = values // power % 10 + ord("0")
        if power > 1:
            digits[values < power, place] = 0
    return digits[digits != 0].tobytes()[:-1]


@F.pandas_udf(StringType())
def _decimal_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of each list of ids in decimal form."""
    return pd.Series([hashlib.sha256(decimal_list(x)).hexdigest() for x in ids], dtype=object)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    tokens = load_ranks(os.environ["TOKENIZER_DIR"])
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode_documents(encode_documents(docs, tokens).drop("text"), tokens)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        _decimal_digest("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
