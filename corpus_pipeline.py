"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and works on all that its
predecessor kept.  Its result is written as Parquet and read again, so a lost
executor never costs more than the current stage.  A stage's files are removed once
the next one is written.  All but the last return the columns of ``documents``.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.corpus import read_table
from citystream.llm.exact_dedup import drop_exact_duplicates
from citystream.llm.packing import load_definition, pack_documents
from citystream.llm.personal_data import redact
from citystream.llm.quality import drop_poor
from citystream.llm.simhash import drop_near_duplicates
from citystream.sources.staging import Steps


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_poor(docs, read_table(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, words_per_shingle=3, max_distance=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of token ids."""
    return pack_documents(docs, load_definition(os.environ["TOKENIZER_DIR"]))


STAGES = [("quality rules", keep_good), ("exact deduplication", keep_distinct),
          ("near deduplication", keep_dissimilar), ("personal data", hide_personal_data), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a corpus folder."""
    docs, steps, read = read_table(spark, data_dir, "documents"), Steps(spark, "corpus"), []
    for name, apply in STAGES:
        written = name.replace(" ", "-")
        docs = steps.write(apply(spark, docs, data_dir), written)
        steps.remove(*read)
        read = [written]
    return docs
