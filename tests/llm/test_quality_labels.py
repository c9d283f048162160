"""Which labelled documents the quality forest learns from."""

from pyspark.sql import functions as F

from citystream.llm import quality
from citystream.llm.quality import fit_forest


def test_every_labelled_document_counts(spark):
    # Made-up texts; the only bad one comes last in the order of the ids' hashes.
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(F.lit("word"), i + F.col("doc_id"))))
    docs = spark.range(8_100).select(F.col("id").alias("doc_id")).withColumn("text", text)
    last = docs.orderBy(F.xxhash64("doc_id").desc()).first().doc_id
    labels = docs.select("doc_id", F.when(F.col("doc_id") == last, 0).otherwise(1).alias("quality"))
    assert fit_forest(docs, labels) is not None


def test_learning_writes_no_texts(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(quality, "stage", lambda df, label: staged.append(df.columns) or df.localCheckpoint())
    docs = spark.range(60).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 40), i -> i * id)) as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 > 0) as quality")
    assert fit_forest(docs, labels)
    assert staged and not any("text" in columns for columns in staged)
