"""Running streaming queries, watching them while they run, and reading back what they emitted.

Each run gets its own folder under the session's shared checkpoint folder,
holding the query checkpoint (offsets and state) and the sink tables, so a
restart with the same folder resumes where the query stopped.

A run can wait for its query to end or leave it running in the background, so
that several jobs run side by side in one session.
"""

from __future__ import annotations

import logging
import os
import threading
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from citystream.session import job_folder

log = logging.getLogger("citystream.streaming")

#: Triggers with which a query ends by itself once it has read all input.
_ENDING_TRIGGERS = {"availableNow", "once"}


class _Reports(StreamingQueryListener):
    """Adds up the progress reports of every query, by the id of its run.

    Spark itself keeps only the latest reports of a query, so the sums must be
    kept as the reports come.
    """

    def __init__(self):
        self.batches: dict[str, set[int]] = defaultdict(set)
        self.dropped: dict[str, int] = defaultdict(int)
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress, run_id = event.progress, str(event.progress.runId)
        self.batches[run_id].add(progress.batchId)
        self.dropped[run_id] += sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def wait_for_last(self, run_id: str) -> None:
        """Reports come a little later than the batches; the end is reported last."""
        self._ended[run_id].wait(timeout=60)


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoint and outputs, and a handle on its queries."""
    spark: SparkSession
    folder: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True})  # or {"processingTime": "10 seconds"}
    background: bool = False  # whether a job's function returns while the query is running
    copies: int = 1  # rows that the query's state holds for each reading
    queries: list = field(default_factory=list)
    _reports: _Reports = field(default_factory=_Reports)

    @classmethod
    def new(cls, spark: SparkSession, job: str, **settings) -> "StreamRun":
        return cls(spark, job_folder(spark, job), **settings)

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def checkpoint(self, name: str = "query") -> str:
        return self.path(f"_checkpoint_{name}")

    @property
    def batches(self) -> int:
        """Micro-batches so far, over all starts of the run."""
        return sum(len(self._reports.batches[str(query.runId)]) for query in self.queries)

    @property
    def dropped_by_watermark(self) -> int:
        """Readings dropped for their lateness so far, also while the query is running."""
        return sum(self._reports.dropped[str(query.runId)] for query in self.queries) // self.copies

    def start(self, writer, name: str = "query") -> None:
        if not self.is_active:
            self.spark.streams.addListener(self._reports)
        self.queries.append(writer.option("checkpointLocation", self.checkpoint(name)).trigger(**self.trigger).start())

    @property
    def is_active(self) -> bool:
        return any(query.isActive for query in self.queries)

    def wait(self) -> "StreamRun":
        """Wait until the queries have ended; a failure is raised."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self._end()
        log.info("%s: %d micro-batches, %d rows dropped by the watermark", self.folder, self.batches,
                 self.dropped_by_watermark)
        return self

    def stop(self) -> "StreamRun":
        """Stop the queries; a new start with the same folder goes on from there."""
        for query in self.queries:
            query.stop()
        self._end()
        return self

    def _end(self) -> None:
        for query in self.queries:
            self._reports.wait_for_last(str(query.runId))
        self.spark.streams.removeListener(self._reports)


def wait_together(*runs: StreamRun) -> None:
    """Wait for jobs that run side by side.

    When one fails, or ends although it should go on, the others are stopped too,
    so that no job runs on for long without its companions.  Jobs that end by
    themselves when all input is read are waited for.
    """
    while any(run.is_active for run in runs):
        for run in runs:
            failed = any(query.exception() for query in run.queries if not query.isActive)
            if failed or (not run.is_active and not _ENDING_TRIGGERS & run.trigger.keys()):
                for other in runs:
                    other.stop()
                break
        else:
            next(run for run in runs if run.is_active or run is runs[-1]).queries[-1].awaitTermination(1)
    for run in runs:
        run.wait()


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_available(writer, run: StreamRun, name: str = "query", state_partitions: int | None = None,
                  start_conf: dict[str, str] | None = None) -> None:
    """Start a configured ``DataStreamWriter`` with the run's trigger, and wait for it unless it is a background run.

    The default trigger takes all available input and stops; with another one
    the query runs until it is stopped.

    A stateful query fixes its number of state partitions (and its state
    store) when it first starts, and keeps them across restarts from the
    checkpoint.  The partition count is taken from ``state_partitions``, by
    default one per core of the cluster (``defaultParallelism``), rather than
    from the session's batch shuffle setting; ``start_conf`` holds further
    settings for the query (such as the state store).  The session's own
    settings are restored once the query has started.
    """
    spark = run.spark
    settings = {SHUFFLE_PARTITIONS: str(state_partitions or spark.sparkContext.defaultParallelism)}
    settings.update(start_conf or {})
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        run.start(writer, name)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if not run.background:
        run.wait()


def append_batch(path: str):
    """A ``foreachBatch`` function that appends each micro-batch, tagged with its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def latest_per_key(emitted: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted row per key (highest batch id) of an update-mode feed, without the batch id.

    A max_by aggregation, combined map-side, rather than a window per key.
    """
    values = [c for c in emitted.columns if c not in keys and c != "batch_id"]
    latest = emitted.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a sink folder, or an empty frame of ``schema`` when nothing was ever written."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


__all__ = ["StreamRun", "run_available", "wait_together", "append_batch", "latest_per_key", "read_or_empty"]
