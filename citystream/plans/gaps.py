"""Device reporting gaps over all four telemetry topics, to find silent or intermittent devices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from citystream.operators.decode import decode
from citystream.operators.gaps import device_readings, reporting_gaps
from citystream.plans import inputs
from citystream.plans.inputs import messages
from citystream.sources.messages import AIR_QUALITY, BUS_GPS, SMART_METERS, TRAFFIC_SIGNALS

# The payload field that identifies the reporting device of each topic.
DEVICE_FIELDS = {AIR_QUALITY: "sensor_id", BUS_GPS: "bus_id", TRAFFIC_SIGNALS: "junction_id", SMART_METERS: "meter_id"}


def device_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and device: readings, first and last reading, and the largest silence between readings."""
    parts = [device_readings(decode(messages(spark, data_dir, topic), topic, [field]), topic.name, field)
             for topic, field in DEVICE_FIELDS.items()]
    return reporting_gaps(reduce(DataFrame.unionByName, parts))


def _gaps_sql(table: str, topic: str, field: str) -> str:
    decoded = inputs.sql_decoded(table, [(field, "text")])
    return f"""
SELECT '{topic}' AS topic, device_id, CAST(count(*) AS BIGINT) AS readings,
       make_timestamp(min(t_us)) AS first_seen, make_timestamp(max(t_us)) AS last_seen,
       max(t_us - prev_us) / 1e6 AS max_gap_seconds,
       make_timestamp(arg_max(prev_us, (t_us - prev_us, -prev_us)) FILTER (WHERE prev_us IS NOT NULL)) AS max_gap_start
FROM (SELECT {field} AS device_id, epoch_us(event_time) AS t_us,
             lag(epoch_us(event_time)) OVER (PARTITION BY {field} ORDER BY epoch_us(event_time), seq, msg_partition)
               AS prev_us
      FROM ({decoded}) AS d WHERE {field} IS NOT NULL AND event_time IS NOT NULL) AS g
GROUP BY device_id"""


# Reference SQL (DuckDB): reporting gaps per topic and device.
DEVICE_REPORTING_GAPS_SQL = " UNION ALL ".join(
    _gaps_sql(topic.table, topic.name, field) for topic, field in DEVICE_FIELDS.items())
