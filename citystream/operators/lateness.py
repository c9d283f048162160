"""How many readings arrive too late for a streaming job's watermark.

A streaming job's watermark is the largest event time seen so far minus a
delay.  In arrival order (ingested_at, then msg_partition, then seq) a row is
late when its event time is earlier than the watermark formed by the rows
that arrived before it.  The running maximum over the whole topic is computed
with the chunked prefix scan over equal parts of the arrival order, so neither
a topic nor a bulk load with one arrival time is ever one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.operators.scan import MAX, running
from citystream.sources.staging import stage

ARRIVAL_ORDER = ["ingested_at", "msg_partition", "seq"]


def arrivals(decoded: DataFrame, topic: str, delay_seconds: float) -> DataFrame:
    """Narrow arrival rows of one topic: topic, arrival order, event time and the topic's delay."""
    return (decoded.where(F.col("event_time").isNotNull())
            .select(F.lit(topic).alias("topic"), "ingested_at", "msg_partition", "seq",
                    F.unix_micros("event_time").alias("t_us"),
                    F.lit(int(delay_seconds * 1_000_000)).alias("delay_us")))


def late_rows(rows: DataFrame, chunk_bits: int = 18, outer_chunk_bits: int = 12) -> DataFrame:
    """Per topic of ``arrivals`` rows: rows, late rows and the largest miss in seconds (0 when none).

    Rows of all topics are scanned together, keyed by topic.  They are sorted
    into ranges whose borders Spark takes from a sample, and numbered; chunks
    hold at most ``2^chunk_bits`` numbers, and chunk prefixes are computed by
    groups of ``2^outer_chunk_bits`` chunks.
    """
    order = ["topic", *ARRIVAL_ORDER]
    rows = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_chunk", F.shiftright(F.monotonically_increasing_id(), chunk_bits)), "lateness-input")
    scanned = running(rows, ["topic"], "_chunk", ARRIVAL_ORDER, {"_max_before": (MAX, F.col("t_us"))},
                      inclusive=False, outer_chunk_bits=outer_chunk_bits)
    miss_us = F.col("_max_before") - F.col("delay_us") - F.col("t_us")
    return (scanned.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(miss_us > 0, 1)).alias("late_rows"),
                 F.coalesce(F.max(F.when(miss_us > 0, miss_us)) / F.lit(1e6), F.lit(0.0)).alias("max_lateness_seconds")))
