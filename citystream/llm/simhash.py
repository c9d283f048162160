"""SimHash near-deduplication by exact tiled comparison of fingerprints.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles.  Two documents are linked when their fingerprints differ in at most
``max_distance`` bits, and linked documents form groups.

Equal fingerprints are merged first, so copies are never compared.  The
others are compared in tiles: numpy takes the exclusive-or of two tiles and
counts the bits, and tile pairs are skipped when the population counts of
their fingerprints lie further apart than the radius.  To keep the number of
tiles in proportion to the input, a fingerprint only meets those that agree with
it in one of ``max_distance + 1`` bit ranges; fingerprints within the radius always
agree in at least one.  Within a tile, links are reduced at once to a spanning
forest, so a dense group yields as many links as members, not all its pairs.

A null text counts as empty; documents without words have fingerprint zero and
are linked like any others.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystream.llm.corpus import in_small_batches, read_table, text_or_empty
from citystream.sources.staging import stage

TILE = 256
#: Ranges shared by more fingerprints than this are cut into slices, and each pair of slices is a task of its own.
SLICE = 20_000
_SEED = 42


def fingerprint(text: str, words_per_shingle: int = 3) -> int:
    """The text's 64-bit SimHash, as a signed integer.

    A-Z are lower-cased; words are split at ASCII white space; shingles are
    hashed with XXH64, repeats included.  A text with fewer words than a
    shingle is one shingle.
    """
    import xxhash
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=_SEED), shingles)
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    while (part := np.fromiter(islice(hashes, 65_536), ">u8")).size:
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with the long column ``fingerprint``."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", words_per_shingle) for t in texts], dtype="int64")

    return in_small_batches(docs).withColumn("fingerprint", fingerprints(F.col("text")))


def _union(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of each ``left`` and ``right`` member; ``root`` holds each member's group."""
    while True:
        a, b = root[left], root[right]
        open_links = a != b
        if not open_links.any():
            return
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def tile_links(blocks: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among ``prints`` that share a block.

    Both arrays are in order of block and population count.
    """
    root = np.arange(len(prints))
    counts = np.bitwise_count(prints).astype(np.int64)
    starts = range(0, len(prints), TILE)
    spans = [(counts[s:s + TILE].min(), counts[s:s + TILE].max()) for s in starts]
    for one, start in enumerate(starts):
        tile = prints[start:start + TILE]
        last_block = blocks[min(start + TILE, len(prints)) - 1]
        for other in range(one, len(starts)):
            offset = starts[other]
            if other > one and blocks[offset] != last_block:
                break
            if spans[other][0] - spans[one][1] > max_distance or spans[one][0] - spans[other][1] > max_distance:
                continue
            near = np.bitwise_count(tile[:, None] ^ prints[None, offset:offset + TILE]) <= max_distance
            i, j = np.nonzero(near)
            i, j = i + start, j + offset
            _union(root, i[i < j], j[i < j])
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within the distance, directly or in steps."""
    ranges = max_distance + 1
    width = -(-64 // ranges)
    bits = [F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit((1 << min(width, 64 - i * width)) - 1))
            for i in range(ranges)]
    spread = prints.select("fingerprint", F.posexplode(F.array(*bits)).alias("range", "value"))
    crowded = (spread.groupBy("range", "value").count().filter(F.col("count") > SLICE)
               .withColumn("slices", F.ceil(F.col("count") / SLICE)).drop("count"))
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), slices)
    tasks = (spread.join(crowded, ["range", "value"], "left")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), slices.cast("long") - 1)))
             .select("fingerprint", F.xxhash64("range", "value", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("block")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"block": [], "fingerprint": []}, dtype="int64")
        for batch in batches:
            rows = pd.concat([held, batch])
            complete = (rows["block"] != rows["block"].iloc[-1]).to_numpy()  # the last block may go on
            held = rows[~complete]
            yield found(rows[complete])
        yield found(held)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = tile_links(rows["block"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), max_distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (tasks.repartition("block").sortWithinPartitions("block", F.bit_count("fingerprint"))
            .select("block", "fingerprint").mapInPandas(compare, "a long, b long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (``label``) of each linked ``node``'s component.

    Every round takes the smallest label among a node's neighbours and then the
    label of that label, until no label changes.  Rounds are written to the
    shared folder, so a lost executor costs one round at most.
    """
    both = stage(links.select(F.col("a").alias("node"), F.col("b").alias("near"))
                 .union(links.select("b", "a")).distinct(), "links")
    labels = stage(both.groupBy("node").agg(F.least("node", F.min("near")).alias("label")), "labels")
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "near"), "near")
                   .groupBy("node").agg(F.min("label").alias("offered")))
        step = labels.join(offered, "node").select("node", "label", F.least("label", "offered").alias("next"))
        ahead = labels.select(F.col("node").alias("next"), F.col("label").alias("ahead"))
        moved = stage(step.join(ahead, "next").select("node", F.least("next", "ahead").alias("label"),
                                                      (F.least("next", "ahead") != F.col("label")).alias("changed")),
                      "labels")
        labels = moved.select("node", "label")
        if moved.filter("changed").isEmpty():
            return labels


def labelled_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each ``fingerprint`` with the smallest ``doc_id`` that has it (``first``) and its group's ``label``.

    The label is the group's smallest fingerprint, so no two groups share it.
    """
    firsts = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    labels = connected(fingerprint_links(firsts, max_distance)).withColumnRenamed("node", "fingerprint")
    return firsts.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))


def near_duplicate_groups(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``prints`` (``doc_id, fingerprint`` and any others) with ``component_id``.

    That is the smallest ``doc_id`` that can be reached over links, the
    document's own included.
    """
    labelled = labelled_fingerprints(prints, max_distance)
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    members = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return prints.drop("component_id").join(members, "fingerprint", "left")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest ``doc_id``.

    Documents without a ``doc_id``, or with a repeated one, are told apart by their text.
    """
    key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")),
                      F.md5(text_or_empty(F.col("text"))))
    prints = stage(with_fingerprints(docs.select("doc_id", "text"), words_per_shingle)
                   .select("doc_id", "fingerprint", key.alias("key")), "simhash")
    labels = labelled_fingerprints(prints, max_distance).select("fingerprint", "label")
    staying = (prints.join(labels, "fingerprint").groupBy("label")
               .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).select("first.key"))
    one_copy = Window.partitionBy("key").orderBy("key")
    return (docs.select(F.struct("*").alias("row"), key.alias("key")).join(staying, "key", "left_semi")
            .withColumn("copy", F.row_number().over(one_copy)).filter("copy = 1").select("row.*"))


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``doc_id, fingerprint, component_id``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    prints = stage(with_fingerprints(docs).select("doc_id", "fingerprint"), "simhash")
    return near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
