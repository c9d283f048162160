"""Watermark lateness per topic, for sizing the streaming jobs' watermarks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from citystream.operators.decode import decode
from citystream.operators.lateness import arrivals, late_rows
from citystream.plans.inputs import messages
from citystream.sources.messages import AIR_QUALITY, BUS_GPS, SMART_METERS, TRAFFIC_SIGNALS

# Watermark delay of the streaming jobs that read each topic, in seconds.
WATERMARK_DELAYS = {
    SMART_METERS: 45 * 60,
    AIR_QUALITY: 20 * 60,
    BUS_GPS: 30,
    TRAFFIC_SIGNALS: 30,
}


def watermark_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: decoded rows with an event time, how many are late, and the largest miss."""
    parts = [arrivals(decode(messages(spark, data_dir, topic), topic, fields=[], keep=["ingested_at"]),
                      topic.name, delay)
             for topic, delay in WATERMARK_DELAYS.items()]
    return late_rows(reduce(DataFrame.unionByName, parts))


def _late_sql(table: str, topic: str, delay: int) -> str:
    from citystream.plans.inputs import ARRIVALS_SQL
    return f"""
SELECT '{topic}' AS topic, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE miss > 0) AS BIGINT) AS late_rows,
       coalesce(max(miss) FILTER (WHERE miss > 0), 0) / 1e6 AS max_lateness_seconds
FROM (SELECT (max(epoch_us(event_time)) OVER (ORDER BY ingested_at, msg_partition, seq
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
             - {delay * 1_000_000} - epoch_us(event_time) AS miss
      FROM ({ARRIVALS_SQL[table]}) AS d WHERE event_time IS NOT NULL) AS w"""


# Reference SQL (DuckDB): rows arriving behind each streaming job's watermark, per topic.
WATERMARK_LATE_ROWS_SQL = " UNION ALL ".join(
    _late_sql(topic.table, topic.name, delay) for topic, delay in WATERMARK_DELAYS.items())
