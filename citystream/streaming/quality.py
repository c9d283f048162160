"""Continuous validation of the air and bus streams, and live dead-letter monitoring.

Validation writes the clean air table, the clean bus table and the
dead-letter table from one pass over each micro-batch: the batch is
validated once, persisted, and both outputs are written from it.  Landed
copies inside a micro-batch are removed there; a copy arriving in a later
micro-batch (or a replayed batch after a restart) can repeat a row, which
readers treat as the same row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citystream.operators import quality as Q
from citystream.operators.messages import dlq_messages, row_messages
from citystream.operators.validate import with_errors
from citystream.sources.messages import AIR_QUALITY, BUS_GPS, Topic
from citystream.sources.sinks import MessageSink
from citystream.sources.streams import Source, stream_landed
from citystream.streaming.runner import StreamRun, append_batch, latest_per_key, read_or_empty, run_available

DLQ_SCHEMA = ("original_topic string, msg_partition int, seq bigint, error_index int, original_key string, "
              "error_type string, error_reason string, failed_at timestamp, event string")
TOPICS = [AIR_QUALITY, BUS_GPS]


def _tagged(spark: SparkSession, data_dir: str, topics: list[Topic], max_files: int | None,
            source: Source | None = None) -> DataFrame:
    streams = [stream_landed(spark, data_dir, t, max_files, source).withColumn("_topic", F.lit(t.name)) for t in topics]
    return reduce(DataFrame.unionByName, streams)


def clean_table(run: StreamRun, topic: Topic) -> str:
    return run.path(f"clean_{topic.table.replace('_msgs', '')}")


def run_validation_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                          max_files_per_trigger: int | None = None, source: Source | None = None,
                          sink: MessageSink | None = None) -> StreamRun:
    """Valid readings go to the run's clean tables and broken rules to its ``dlq`` table.

    With a ``sink``, the broken rules are also sent there as dead-letter messages.
    """
    run = run or StreamRun.new(spark, "validation_stream")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for topic in TOPICS:
            validated = with_errors(batch.where(F.col("_topic") == topic.name).drop("_topic"), topic).persist()
            Q.clean_from_validated(validated, topic).write.mode("append").parquet(clean_table(run, topic))
            envelopes = Q.envelopes_from_validated(validated, topic).persist()
            envelopes.write.mode("append").parquet(run.path("dlq"))
            if sink:
                sink(dlq_messages(envelopes), batch_id)
            envelopes.unpersist()
            validated.unpersist()
        batch.unpersist()

    run_available(_tagged(spark, data_dir, TOPICS, max_files_per_trigger, source).writeStream.foreachBatch(route), run)
    return run


def validation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead-letter table the continuous validation wrote."""
    run = run_validation_stream(spark, data_dir)
    return read_or_empty(spark, run.path("dlq"), DLQ_SCHEMA)


def _window_shares(counts: DataFrame) -> DataFrame:
    """Per window: each type's count and share, plus a TOTAL row."""
    per_window = Window.partitionBy("window_start")
    typed = counts.select("window_start", "window_end", "error_type", "count",
                          Q.half_even_percent(F.col("count"), F.sum("count").over(per_window)).alias("percentage"))
    totals = (counts.groupBy("window_start", "window_end").agg(F.sum("count").cast("bigint").alias("count"))
              .select("window_start", "window_end", F.lit(Q.TOTAL).alias("error_type"), "count",
                      F.lit(100.0).alias("percentage")))
    return typed.unionByName(totals)


def run_dlq_distribution_windows(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                                 max_files_per_trigger: int | None = None, source: Source | None = None,
                                 sink: MessageSink | None = None) -> StreamRun:
    """Count envelopes per 5-minute window of failure time and error type, with shares.

    Each micro-batch appends its envelopes, without their payloads, to a table
    partitioned by hour, and counts the windows it touched again from the
    distinct rows of their hours.  So an envelope counts however late it comes,
    a repeated message or batch counts once, the query keeps no state, and the
    other hours are not even listed.  Changed counts go to the run's ``emitted``
    table and, with a ``sink``, there as messages keyed by error type.
    """
    run = run or StreamRun.new(spark, "dlq_distribution_windows")
    failures, write_shares = run.path("failures"), append_batch(run.path("emitted"))

    def recount(batch: DataFrame, batch_id: int) -> None:
        envelopes = reduce(DataFrame.unionByName, [
            Q.envelopes_from_validated(with_errors(batch.where(F.col("_topic") == t.name).drop("_topic"), t), t,
                                       dedupe=False)
            for t in TOPICS])
        new = envelopes.select("original_topic", "msg_partition", "seq", "error_index",
                               F.coalesce("error_type", F.lit(Q.UNKNOWN)).alias("error_type"),
                               F.window("failed_at", "5 minutes").alias("w"), F.lit(batch_id).alias("batch_id"),
                               F.floor(F.unix_seconds("failed_at") / 3600).cast("bigint").alias("hour")).persist()
        new.write.mode("append").partitionBy("hour").parquet(failures)
        touched = new.select("hour", "w").distinct()
        hours = [row.hour for row in touched.select("hour").distinct().collect()]
        if not hours:
            new.unpersist()
            return
        kept = (spark.read.schema(new.schema).option("basePath", failures)
                .parquet(*[f"{failures}/hour={hour}" for hour in hours]))
        counts = (kept.join(touched, ["hour", "w"], "left_semi").drop("batch_id").distinct()
                  .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "error_type")
                  .agg(F.count(F.lit(1)).alias("count")))
        shares = _window_shares(counts).persist()
        write_shares(shares, batch_id)
        if sink:
            sink(row_messages(shares, "error_type"), batch_id)
        shares.unpersist()
        new.unpersist()

    run_available(_tagged(spark, data_dir, TOPICS, max_files_per_trigger, source).writeStream.foreachBatch(recount), run)
    return run


_WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, error_type string, count bigint, "
                  "percentage double, batch_id bigint")


def dlq_distribution_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counts and shares per 5-minute failure window and error type, with TOTAL rows."""
    run = run_dlq_distribution_windows(spark, data_dir)
    emitted = read_or_empty(spark, run.path("emitted"), _WINDOW_SCHEMA)
    return latest_per_key(emitted, ["window_start", "error_type"]).select(
        "window_start", "window_end", "error_type", "count", "percentage")


def _envelopes_sql() -> str:
    from citystream.plans.quality import DLQ_ENVELOPES_SQL
    return DLQ_ENVELOPES_SQL


# Reference SQL (DuckDB): the dead-letter table the stream writes equals the batch envelopes.
VALIDATION_STREAM_SQL = _envelopes_sql()
