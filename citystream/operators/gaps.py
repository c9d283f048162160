"""Reporting gaps per device: how long each sensor, bus, junction or meter went silent.

Gaps inside an hour come from the readings of that hour, gaps across hours
from each hour's first and last reading.  So a device that sends a large share
of all readings is spread over many tasks, and only one row per device and
hour goes further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystream.operators.scan import time_chunk


def device_readings(decoded: DataFrame, topic: str, id_field: str) -> DataFrame:
    """Narrow rows of one topic: topic, device id, arrival keys and event time in microseconds."""
    return (decoded.where(F.col(id_field).isNotNull() & F.col("event_time").isNotNull())
            .select(F.lit(topic).alias("topic"), F.col(id_field).alias("device_id"), "msg_partition", "seq",
                    F.unix_micros("event_time").alias("t_us")))


def reporting_gaps(rows: DataFrame) -> DataFrame:
    """Per topic and device of ``device_readings`` rows: readings, first and last reading, largest gap.

    The gap is null for a device with one reading; among equal largest gaps
    the earliest one is reported.  Rows of all topics are scanned together.
    """
    device = ["topic", "device_id"]

    def gap(since: Column, until: str) -> Column:
        return F.when(since.isNotNull(), F.struct((F.col(until) - since).alias("us"), (-since).alias("start")))

    hourly = rows.withColumn("hour", time_chunk(F.floor(F.col("t_us") / 1000)))
    before = F.lag("t_us").over(Window.partitionBy(*device, "hour").orderBy("t_us"))
    hours = (hourly.withColumn("gap", gap(before, "t_us")).groupBy(*device, "hour")
             .agg(F.count(F.lit(1)).alias("readings"), F.min("t_us").alias("first"), F.max("t_us").alias("last"),
                  F.max("gap").alias("gap")))
    hour_before = F.lag("last").over(Window.partitionBy(*device).orderBy("hour"))
    return (hours.withColumn("gap", F.greatest("gap", gap(hour_before, "first"))).groupBy(*device)
            .agg(F.sum("readings").alias("readings"), F.min("first").alias("first"), F.max("last").alias("last"),
                 F.max("gap").alias("gap"))
            .select(*device, "readings", F.timestamp_micros("first").alias("first_seen"),
                    F.timestamp_micros("last").alias("last_seen"), (F.col("gap.us") / 1e6).alias("max_gap_seconds"),
                    F.timestamp_micros(-F.col("gap.start")).alias("max_gap_start")))
