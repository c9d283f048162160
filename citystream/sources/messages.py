"""Landed message logs: one row per message appended to a topic.

Each log has the columns ``msg_offset, msg_partition, msg_key, payload,
ingested_at``.  ``(msg_partition, msg_offset)`` identifies a message; a row
landed twice is an exact copy and counts once, while a message the producer
sent twice has a new offset and counts twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
MESSAGE_ID = ["msg_partition", "msg_offset"]


@dataclass(frozen=True)
class Topic:
    """A telemetry topic and the table its messages land in."""
    name: str
    table: str
    partitions: int


# Topics of the city platform, with the table each one lands in and its partition count.
AIR_QUALITY = Topic("city.air_quality", "air_quality_msgs", 3)
BUS_GPS = Topic("city.bus_gps", "bus_gps_msgs", 12)
TRAFFIC_SIGNALS = Topic("city.traffic_signals", "traffic_signal_msgs", 6)
SMART_METERS = Topic("city.smart_meters", "smart_meter_msgs", 12)
ROUTE_SCHEDULE = Topic("city.route_schedule", "route_schedule_msgs", 3)

TOPICS = {t.name: t for t in (AIR_QUALITY, BUS_GPS, TRAFFIC_SIGNALS, SMART_METERS, ROUTE_SCHEDULE)}


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser accept objects with a repeated key, as other parsers do; the last value counts.

    Such a payload is a JSON object, so it must not be rejected.  This changes
    the setting of the whole session, unless the session has one of its own.
    """
    if spark.conf.get(REPEATED_KEYS_CONF, "false") == "false":
        spark.conf.set(REPEATED_KEYS_CONF, "true")


def read_messages(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    """The landed messages of a topic, as stored (copies included)."""
    accept_repeated_keys(spark)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, topic.table))
