"""Intermediate results written to the session's shared checkpoint folder.

Multi-pass jobs stage a result as Parquet and read it back, which cuts the
lineage (a lost executor recomputes from the staged files, not from the
start) and keeps later plans small.  Each staged result gets a new folder, so
concurrent or repeated runs never share files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from citystream.session import job_folder


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return a reader of it."""
    spark = df.sparkSession
    path = job_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Steps:
    """The staged steps of one run of a job, each removed once nothing reads it any more."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = job_folder(spark, job)
        self._written: set[str] = set()

    def write(self, df: DataFrame, step: str) -> DataFrame:
        path = os.path.join(self._folder, step)
        df.write.parquet(path)
        self._written.add(step)
        return self._spark.read.parquet(path)

    def remove(self, *steps: str) -> None:
        """Delete steps that this run wrote; results that still read them must be staged before."""
        for step in steps:
            self._written.remove(step)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self._folder, step))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
