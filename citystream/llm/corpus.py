"""Reading the corpus tables and the small column helpers the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
_BATCH_CONF, _DEFAULT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder; the folder may be any path Spark can read."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose texts Python workers will get in batches of at most ``BATCH_BYTES``.

    Spark's default batch is sized for narrow rows and takes several times its
    64 MB on the way.  A session that has another limit keeps it.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_CONF) == _DEFAULT_BATCH:
        conf.set(_BATCH_CONF, str(BATCH_BYTES))
    return docs


def text_or_empty(column: Column) -> Column:
    """A text column with nulls read as the empty text."""
    return F.coalesce(column.cast("string"), F.lit(""))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
