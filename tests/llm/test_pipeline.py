"""The stages from raw documents to packed sequences, on small corpora with odd rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from citystream.session import checkpoint_dir
from corpus_pipeline import run

LABELS = "doc_id long, quality int"


def written(corpus, spark, folder, pairs, labels=()):
    corpus(pairs).withColumn("kept", F.lit("clash")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def stage_folders(spark):
    root = f"{checkpoint_dir(spark).removeprefix('file:')}/citystream/corpus"
    return sorted(name for run_id in os.listdir(root) for name in os.listdir(f"{root}/{run_id}"))


def test_pipeline_with_odd_rows(spark, corpus, tmp_path):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(900)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(6)]
    near = f"{texts[0]} end"
    pairs = [(1, texts[0]), (2, texts[0]), (3, near), (4, texts[1]), (4, texts[2]), (None, texts[3]), (None, texts[4]),
             (5, None), (6, ""), (7, "too short"), (8, f"{texts[5]} a@b.cd")]
    folder = written(corpus, spark, tmp_path, pairs)
    packed = run(spark, folder)
    starts = packed.filter("start = 0").collect()
    assert sorted(r.doc_id or 0 for r in starts) == [0, 0, 2, 4, 4, 8]
    assert packed.agg(F.sum("length")).first()[0] == sum(r.doc_tokens for r in starts)
    assert set(stage_folders(spark)) == {"packing"}


def test_pipeline_of_an_empty_table(spark, corpus, tmp_path):
    assert run(spark, written(corpus, spark, tmp_path, [])).count() == 0
