"""Cutting a corpus into shards of equal bytes with a histogram sort.

Rows are ordered by a 64-bit key: 40 bits from the text's hash, so equal texts
lie side by side, and 24 bits from the document id's hash, so even one very
common text can be cut.  Each round counts the exact bytes below a set of
candidate keys in every partition, adds the counts up and narrows the interval
of every splitter that is not yet within tolerance.  Candidates fall between
different texts as long as that can meet the tolerance.  Once the splitters
stand, the rows are exchanged once and numbered.

A null text has no bytes, and an empty table gives an empty result.  Rows that
are equal in text and id share a key and stay together.  Columns named
``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystream.llm.corpus import read_table, text_or_empty
from citystream.sources.staging import stage

#: Allowed distance of a splitter from its ideal place, as a share of the bytes between two splitters.
TOLERANCE = 0.01
#: Rows are numbered in blocks of about this many bytes, as long as that makes no more than MOST_BLOCKS.
BLOCK_BYTES = 256 << 20
MOST_BLOCKS = 4096
#: Candidate keys counted in one round, over all splitters.
CANDIDATES = 8192

_ID_BITS = 24
_LOWEST, _HIGHEST = -(1 << 63), 1 << 63


def order_key(doc_id: Column, text: Column) -> Column:
    """The sort key of a row."""
    ids = (1 << _ID_BITS) - 1
    return (F.xxhash64(text_or_empty(text)).bitwiseAND(F.lit(~ids))
            .bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(ids))))


def histogram(sizes: DataFrame, bounds: list[int]) -> pd.DataFrame:
    """Exact bytes and rows between neighbouring ``bounds``, indexed by the number of bounds at or below a key."""
    edges = np.array(bounds, np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, len(edges) + 1), np.int64)
        for rows in batches:
            place = np.searchsorted(edges, rows["key"].to_numpy(), side="right")
            np.add.at(total[0], place, rows["size"].to_numpy())
            total[1] += np.bincount(place, minlength=len(edges) + 1)
        used = np.flatnonzero(total[1])
        yield pd.DataFrame({"place": used, "bytes": total[0][used], "rows": total[1][used]})

    counted = (sizes.mapInPandas(count, "place long, bytes long, rows long")
               .groupBy("place").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")))
    return counted.toPandas().set_index("place").reindex(range(len(edges) + 1), fill_value=0).astype("int64")


def _candidates(low: int, high: int, count: int) -> list[int]:
    """Keys spread over the open interval, at the start of a text's range while the interval has one."""
    spread = {low + (high - low) * i // (count + 1) for i in range(1, count + 1)}
    at_texts = {key >> _ID_BITS << _ID_BITS for key in spread if key >> _ID_BITS << _ID_BITS > low}
    return sorted(at_texts or {key for key in spread if low < key < high})


def find_splitters(sizes: DataFrame, total: int, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """The ``parts - 1`` keys that cut the rows (``key``, ``size``) into parts of equal bytes."""
    allowed = tolerance * total / parts
    goals = [total * i / parts for i in range(1, parts)]
    # per splitter: the nearest keys known to have too few and too many bytes below them
    low = [(_LOWEST, 0)] * len(goals)
    high = [(_HIGHEST, total)] * len(goals)

    def nearest(i: int) -> tuple[int, int]:
        return min(low[i], high[i], key=lambda known: abs(known[1] - goals[i]))

    while True:
        unsettled = [i for i, goal in enumerate(goals)
                     if abs(nearest(i)[1] - goal) > allowed and high[i][0] - low[i][0] > 1]
        if not unsettled:
            return [min(nearest(i)[0], _HIGHEST - 1) for i in range(len(goals))]
        each = max(1, CANDIDATES // len(unsettled))
        tried = sorted({key for i in unsettled for key in _candidates(low[i][0], high[i][0], each)})
        below = histogram(sizes, tried)["bytes"].cumsum().to_numpy()[:-1]
        for i in unsettled:
            over = int(np.searchsorted(below, goals[i], side="right"))
            if over > 0:
                low[i] = max(low[i], (tried[over - 1], int(below[over - 1])))
            if over < len(tried):
                high[i] = min(high[i], (tried[over], int(below[over])))


def shard_documents(docs: DataFrame, shards: int, size: Column, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).

    ``size`` is a row's weight in bytes; the shards' sums of it are near equal.
    """
    key = order_key(docs["doc_id"], docs["text"])
    sizes = stage(docs.select(key.alias("key"), size.cast("long").alias("size")), "shard-keys")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    blocks = max(1, min(math.ceil(total / shards / BLOCK_BYTES), MOST_BLOCKS // shards))
    splitters = find_splitters(sizes, total, shards * blocks, tolerance)
    rows = histogram(sizes, splitters)["rows"].to_numpy().reshape(shards, blocks)
    before = (np.cumsum(rows, axis=1) - rows).ravel()  # rows in earlier blocks of the same shard
    edges = np.array(splitters, np.int64)

    @F.pandas_udf("block int, before long")
    def place(keys: pd.Series) -> pd.DataFrame:
        block = np.searchsorted(edges, keys.to_numpy(), side="right")
        return pd.DataFrame({"block": block.astype("int32"), "before": before[block]})

    in_block = Window.partitionBy("__place.block").orderBy("__key", "doc_id")
    names = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in ("shard", "slot")]
    return (docs.withColumn("__key", key).withColumn("__place", place("__key"))
            .withColumn("__row", F.row_number().over(in_block))
            .select(*names, F.floor(F.col("__place.block") / blocks).cast("int").alias("shard"),
                    (F.col("__place.before") + F.col("__row") - 1).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded documents as Parquet, one folder for each shard."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal bytes, where a document weighs its UTF-8 bytes plus 8.

    Columns: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.octet_length(text_or_empty(F.col("text"))).cast("long") + 8
    measured = docs.withColumn("size", size).withColumn("text_crc32", F.crc32(text_or_empty(F.col("text"))))
    return shard_documents(measured, 24, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
