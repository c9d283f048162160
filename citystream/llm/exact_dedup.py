"""Exact deduplication that keeps very common texts out of the shuffle.

Texts are compared by SHA-256.  A Misra-Gries summary (Spark's
``approx_top_k``) over the digests names every digest that may be frequent.
Those candidates are counted exactly, and their winners, at most ``HEAVY_DIGESTS``
rows, are broadcast: copies of a frequent text are settled where they are
read.  All other digests go through one ordinary shuffle, in which no group
can be large.

Of equal texts the row with the largest ``doc_id`` stays (null ids come last).
A null text counts as empty.  When the winning row itself occurs several times,
exactly one of its copies stays.  An empty table gives an empty result, and
extra columns of any name do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystream.llm.corpus import read_table, text_or_empty
from citystream.sources.staging import stage

#: Most digests treated as frequent, and counters held by the summary.  Every text that makes up more
#: than about 1/3000 of all rows is certain to have a counter.
HEAVY_DIGESTS = 512
SUMMARY_COUNTERS = 8192

_DIGEST, _KEEP, _SIZE, _RANK = "__digest", "__keep", "__size", "__rank"


def text_digest(text: Column) -> Column:
    return F.sha2(text_or_empty(text), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """Exact group size and winner of the most frequent digests.

    ``digests`` has the columns ``doc_id`` and ``__digest``.  The result has at
    most ``HEAVY_DIGESTS`` rows, so it may be broadcast.
    """
    summary = digests.agg(F.expr(f"approx_top_k({_DIGEST}, {HEAVY_DIGESTS}, {SUMMARY_COUNTERS})").alias("top"))
    candidates = summary.select(F.explode("top.item").alias(_DIGEST))
    return (digests.join(F.broadcast(candidates), _DIGEST, "left_semi")
            .groupBy(_DIGEST)
            .agg(F.max("doc_id").alias(_KEEP), F.count(F.lit(1)).alias(_SIZE)))


def _within_group():
    return Window.partitionBy(_DIGEST)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    digests = stage(docs.select("doc_id", text_digest(docs["text"]).alias(_DIGEST)), "text-digests")
    winners = stage(frequent_winners(digests), "frequent-texts")
    marked = digests.join(F.broadcast(winners), _DIGEST, "left")
    settled = ~F.col("doc_id").eqNullSafe(F.col(_KEEP)) & F.col(_SIZE).isNotNull()
    copies = marked.filter(settled).withColumn(_RANK, F.lit(0))
    group = _within_group()
    rest = (marked.filter(~settled)
            .withColumn(_RANK, F.row_number().over(group.orderBy(F.col("doc_id").desc_nulls_last())))
            .withColumn(_KEEP, F.coalesce(_KEEP, F.max("doc_id").over(group)))
            .withColumn(_SIZE, F.coalesce(_SIZE, F.count(F.lit(1)).over(group))))
    return copies.unionByName(rest).select(
        "doc_id", F.col(_KEEP).alias("keep_id"), F.col(_SIZE).alias("group_size"),
        (F.col(_RANK) == 1).alias("kept"), F.col(_DIGEST).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged."""
    digests = stage(docs.select("doc_id", text_digest(docs["text"]).alias(_DIGEST)), "text-digests")
    winners = stage(frequent_winners(digests), "frequent-texts")
    return (docs.select(F.struct("*").alias("row"), "doc_id", text_digest(docs["text"]).alias(_DIGEST))
            .join(F.broadcast(winners), _DIGEST, "left")
            .filter(F.col(_SIZE).isNull() | F.col("doc_id").eqNullSafe(F.col(_KEEP)))
            .withColumn(_RANK, F.row_number().over(_within_group().orderBy(F.col("doc_id").desc_nulls_last())))
            .filter(F.col(_RANK) == 1).select("row.*"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups of the whole ``documents`` table."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
