"""Validation, dead-letter and data-quality jobs over the air-quality and bus GPS logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from citystream.operators import quality as Q
from citystream.operators import validate as V
from citystream.operators.decode import decode
from citystream.operators.remediation import recovered_messages, remediate
from citystream.plans import inputs
from citystream.plans.inputs import messages
from citystream.sources.messages import AIR_QUALITY, BUS_GPS, TRAFFIC_SIGNALS
from citystream.sources.staging import stage

# The validated topics and their tables of clean readings.
CLEAN_TABLES = ((AIR_QUALITY, "air_quality_clean"), (BUS_GPS, "bus_gps_clean"))


def decode_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed air-quality readings with event time and arrival sequence."""
    return decode(messages(spark, data_dir, AIR_QUALITY), AIR_QUALITY)


def decode_bus_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bus positions with event time and arrival sequence."""
    return decode(messages(spark, data_dir, BUS_GPS), BUS_GPS)


def decode_traffic_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed signal-cycle readings with event time and arrival sequence."""
    return decode(messages(spark, data_dir, TRAFFIC_SIGNALS), TRAFFIC_SIGNALS)


def validate_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered rule violations of each distinct air-quality message."""
    return V.validate(messages(spark, data_dir, AIR_QUALITY), AIR_QUALITY)


def validate_bus_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered rule violations of each distinct bus GPS message."""
    return V.validate(messages(spark, data_dir, BUS_GPS), BUS_GPS)


def air_quality_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid air-quality readings: the clean stream downstream jobs read."""
    return Q.clean(messages(spark, data_dir, AIR_QUALITY), AIR_QUALITY)


def bus_gps_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid bus positions: the clean stream enrichment and bunching read."""
    return Q.clean(messages(spark, data_dir, BUS_GPS), BUS_GPS)


def dlq_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter envelopes of both validated topics, one per broken rule."""
    air = Q.dlq_envelopes(messages(spark, data_dir, AIR_QUALITY), AIR_QUALITY)
    bus = Q.dlq_envelopes(messages(spark, data_dir, BUS_GPS), BUS_GPS)
    return air.unionByName(bus)


def dlq_distribution(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Error-type split of the dead-letter table in [start, end), with a TOTAL row."""
    failures = (Q.failures(messages(spark, data_dir, AIR_QUALITY), AIR_QUALITY)
                .unionByName(Q.failures(messages(spark, data_dir, BUS_GPS), BUS_GPS)))
    return Q.dlq_distribution(failures, start, end)


def validation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages in, valid, rejected and dead-letter rows per validated topic."""
    air = Q.reconciliation(messages(spark, data_dir, AIR_QUALITY), AIR_QUALITY)
    bus = Q.reconciliation(messages(spark, data_dir, BUS_GPS), BUS_GPS)
    return air.unionByName(bus)


def source_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected share of messages per sensor or bus, to find faulty devices."""
    air = Q.source_error_rates(messages(spark, data_dir, AIR_QUALITY), AIR_QUALITY, "sensor_id")
    bus = Q.source_error_rates(messages(spark, data_dir, BUS_GPS), BUS_GPS, "bus_id")
    return air.unionByName(bus)


def dlq_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter envelopes as keyed JSON messages for the dead-letter topic."""
    from citystream.operators.messages import dlq_messages as encode
    return encode(dlq_envelopes(spark, data_dir))


def publish_validated(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the clean air and bus tables and the dead-letter table from one validation pass per topic.

    ``out_dir`` must not hold these tables yet; nothing existing is replaced.

    Each topic's messages are validated once; the validated rows are cached
    and both the clean table and the dead-letter envelopes are written from
    that cache.
    """
    for topic, table in CLEAN_TABLES:
        validated = V.with_errors(messages(spark, data_dir, topic), topic).persist()
        Q.clean_from_validated(validated, topic).write.parquet(os.path.join(out_dir, table))
        Q.envelopes_from_validated(validated, topic).write.mode("append").parquet(os.path.join(out_dir, "dlq"))
        validated.unpersist()


def _remediated(spark: SparkSession, data_dir: str) -> DataFrame:
    return (remediate(messages(spark, data_dir, AIR_QUALITY), AIR_QUALITY)
            .unionByName(remediate(messages(spark, data_dir, BUS_GPS), BUS_GPS)))


def dlq_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected readings after repairing numbers sent as text and times sent as epoch milliseconds."""
    return _remediated(spark, data_dir).drop("msg_key", "ingested_at")


def publish_remediated(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Append recovered readings to the clean tables that ``publish_validated`` wrote.

    Readings already in a clean table are left out, so a second run adds none
    again.  The dead-letter table keeps its envelopes as the record of what
    was rejected; ``dlq_remediation`` tells which of them are still unusable.
    """
    remediated = stage(_remediated(spark, data_dir), "remediated")
    for topic, table in CLEAN_TABLES:
        path = os.path.join(out_dir, table)
        known = spark.read.parquet(path).select("msg_partition", "seq")
        (Q.clean(recovered_messages(remediated, topic), topic).join(known, ["msg_partition", "seq"], "left_anti")
         .write.mode("append").parquet(path))


def write_dlq_report(spark: SparkSession, data_dir: str, path: str, start, end) -> None:
    """Write the error-type report for [start, end) as the remediation CSV."""
    from citystream.sources.sinks import write_dlq_report as write
    distribution = dlq_distribution(spark, data_dir, start, end)
    from pyspark.sql import functions as F
    from citystream.functions.timestamps import instant_literal
    seconds = spark.range(1).select(
        (F.unix_seconds(instant_literal(end)) - F.unix_seconds(instant_literal(start))).cast("int")).first()[0]
    write(distribution, path, start, seconds)


# Reference SQL (DuckDB) for the decoded readings.
DECODE_AIR_QUALITY_SQL = inputs.DECODED_AIR_QUALITY_SQL
DECODE_BUS_GPS_SQL = inputs.DECODED_BUS_GPS_SQL
DECODE_TRAFFIC_SIGNALS_SQL = inputs.DECODED_TRAFFIC_SIGNALS_SQL


# Reference SQL (DuckDB) for validation and the dead-letter path.
_SQL = inputs

VALIDATE_AIR_QUALITY_SQL = f"SELECT msg_partition, msg_offset AS seq, errors FROM ({_SQL.VALIDATED_AIR_QUALITY_SQL}) AS v"
VALIDATE_BUS_GPS_SQL = f"SELECT msg_partition, msg_offset AS seq, errors FROM ({_SQL.VALIDATED_BUS_GPS_SQL}) AS v"
AIR_QUALITY_CLEAN_SQL = _SQL.CLEAN_AIR_QUALITY_SQL
BUS_GPS_CLEAN_SQL = _SQL.CLEAN_BUS_GPS_SQL

DLQ_ENVELOPES_SQL = f"""
WITH v AS (SELECT 'city.air_quality' AS original_topic, * FROM ({_SQL.VALIDATED_AIR_QUALITY_SQL}) AS a
           UNION ALL
           SELECT 'city.bus_gps', * FROM ({_SQL.VALIDATED_BUS_GPS_SQL}) AS b),
e AS (SELECT *, unnest(range(len(errors))) AS i FROM v WHERE len(errors) > 0)
SELECT original_topic, msg_partition, msg_offset AS seq, CAST(i AS INTEGER) AS error_index, msg_key AS original_key,
       errors[i + 1].error_type AS error_type, errors[i + 1].error_reason AS error_reason,
       ingested_at AT TIME ZONE 'UTC' AS failed_at, payload AS event
FROM e
"""

VALIDATION_RECONCILIATION_SQL = f"""
WITH v AS (SELECT 'city.air_quality' AS original_topic, * FROM ({_SQL.VALIDATED_AIR_QUALITY_SQL}) AS a
           UNION ALL
           SELECT 'city.bus_gps', * FROM ({_SQL.VALIDATED_BUS_GPS_SQL}) AS b)
SELECT original_topic, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE len(errors) = 0) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE len(errors) > 0) AS BIGINT) AS rejected,
       CAST(coalesce(sum(len(errors)), 0) AS BIGINT) AS dlq_rows
FROM v GROUP BY original_topic
"""

SOURCE_ERROR_RATES_SQL = f"""
WITH v AS (SELECT 'city.air_quality' AS original_topic,
                  CASE WHEN is_object AND json_type(payload, '$.sensor_id') = 'VARCHAR'
                       THEN json_extract_string(payload, '$.sensor_id') END AS source_id, errors
           FROM ({_SQL.VALIDATED_AIR_QUALITY_SQL}) AS a
           UNION ALL
           SELECT 'city.bus_gps', CASE WHEN is_object AND json_type(payload, '$.bus_id') = 'VARCHAR'
                                       THEN json_extract_string(payload, '$.bus_id') END, errors
           FROM ({_SQL.VALIDATED_BUS_GPS_SQL}) AS b)
SELECT original_topic, source_id, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE len(errors) > 0) AS BIGINT) AS rejected,
       count(*) FILTER (WHERE len(errors) > 0) / count(*) AS rejected_share
FROM v GROUP BY original_topic, source_id
"""

DLQ_DISTRIBUTION_SQL = f"""
WITH e AS (SELECT coalesce(error_type, 'UNKNOWN') AS error_type, failed_at FROM ({DLQ_ENVELOPES_SQL}) AS d),
t AS (SELECT count(*) AS total FROM e),
g AS (SELECT error_type, count(*) AS n, min(failed_at) AS first_failed FROM e GROUP BY error_type),
p AS (SELECT error_type, n, first_failed, (n * 10000) // total AS q, (n * 10000) % total AS r, total FROM g, t),
rows AS (SELECT error_type, n, first_failed, 0 AS is_total,
                (q + CASE WHEN 2 * r > total OR (2 * r = total AND q % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS percentage
         FROM p
         UNION ALL
         SELECT 'TOTAL', total, NULL, 1, CASE WHEN total > 0 THEN 100.0 ELSE 0.0 END FROM t)
SELECT CAST(row_number() OVER (ORDER BY is_total, n DESC, first_failed NULLS LAST, error_type) AS INTEGER) AS position,
       error_type, CAST(n AS BIGINT) AS count, CAST(percentage AS DOUBLE) AS percentage
FROM rows
"""
