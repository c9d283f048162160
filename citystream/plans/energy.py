"""Ward energy jobs over the landed smart-meter log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.operators import energy as E
from citystream.operators import meter_gaps as G
from citystream.operators.decode import decode
from citystream.plans import inputs
from citystream.sources.archive import write_corrections
from citystream.sources.messages import SMART_METERS
from citystream.sources.reference import read_feeder_assignments
from citystream.sources.staging import stage


def decode_smart_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed meter readings, one per distinct message whose payload is a JSON object."""
    return inputs.smart_meters(spark, data_dir)


ENERGY_FIELDS = ["ward_id", "kwh_reading", "voltage", "power_factor"]


def ward_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute energy totals per ward over all meter readings."""
    return E.ward_energy(inputs.smart_meters(spark, data_dir, ENERGY_FIELDS))


def ward_energy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per ward for regulatory reporting."""
    return E.ward_energy_daily(inputs.smart_meters(spark, data_dir, ENERGY_FIELDS))


def ward_peak_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ward's busiest 15-minute window per day."""
    return E.ward_peak_window(ward_energy(spark, data_dir))


def distinct_meters_per_ward_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting meters per ward and day, for coverage monitoring."""
    return E.distinct_meters_per_ward(inputs.smart_meters(spark, data_dir, ["meter_id", "ward_id"]))


def ward_energy_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward energy windows as keyed JSON messages for the ward energy topic."""
    from citystream.operators.messages import ward_energy_messages as encode
    return encode(ward_energy(spark, data_dir))


def ward_energy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward windows that got readings after they had been archived, with corrected totals."""
    readings = decode(inputs.messages(spark, data_dir, SMART_METERS), SMART_METERS, ENERGY_FIELDS, keep=["ingested_at"])
    return E.energy_backfill(stage(E.complete_readings(readings), "backfill-readings"))


def correct_archive(spark: SparkSession, data_dir: str, corrections: str) -> None:
    """Correct the archived windows that got late readings; ``read_archive`` then shows them so.

    Only partitions of the wards and dates concerned get new files in the folder ``corrections``.
    """
    write_corrections(ward_energy_backfill(spark, data_dir), corrections)


def missing_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's missing hourly readings with estimates, so that ward totals can be completed."""
    return G.missing_readings(inputs.smart_meters(spark, data_dir, ["meter_id", *ENERGY_FIELDS]))


def write_completed_ward_days(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write daily totals per ward for the energy audit, measured and estimated energy apart."""
    meters = stage(inputs.smart_meters(spark, data_dir, ["meter_id", *ENERGY_FIELDS]), "audited-readings")
    G.completed_ward_days(meters, G.missing_readings(meters)).write.parquet(path)


def feeder_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per feeder and 15-minute window, customers' use apart from the feeder's own meter."""
    return E.feeder_energy(inputs.smart_meters(spark, data_dir, ["meter_id", *ENERGY_FIELDS]),
                           read_feeder_assignments(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names) for the energy jobs.
WARD_ENERGY_SQL = f"""
WITH meters AS ({inputs.DECODED_SMART_METERS_SQL}),
kept AS (SELECT * FROM meters WHERE ward_id IS NOT NULL AND event_time IS NOT NULL AND kwh_reading IS NOT NULL
         AND power_factor IS NOT NULL AND voltage IS NOT NULL)
SELECT ward_id,
       make_timestamp((epoch_us(event_time) // 900000000) * 900000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 900000000) * 900000000 + 900000000) AS window_end,
       sum(kwh_reading) AS total_kwh_consumed, avg(power_factor) AS avg_power_factor, max(voltage) AS peak_voltage
FROM kept GROUP BY ALL
"""

WARD_ENERGY_DAILY_SQL = f"""
WITH meters AS ({inputs.DECODED_SMART_METERS_SQL}),
kept AS (SELECT * FROM meters WHERE ward_id IS NOT NULL AND event_time IS NOT NULL AND kwh_reading IS NOT NULL
         AND power_factor IS NOT NULL AND voltage IS NOT NULL)
SELECT ward_id, CAST(event_time AS DATE) AS date, sum(kwh_reading) AS total_kwh_consumed,
       CAST(count(*) AS BIGINT) AS readings, avg(power_factor) AS avg_power_factor, max(voltage) AS peak_voltage
FROM kept GROUP BY ALL
"""

WARD_PEAK_WINDOW_SQL = f"""
WITH w AS ({WARD_ENERGY_SQL})
SELECT ward_id, CAST(window_start AS DATE) AS date,
       arg_max(window_start, (total_kwh_consumed, -epoch_us(window_start))) AS window_start,
       max(total_kwh_consumed) AS total_kwh_consumed
FROM w GROUP BY ALL
"""

DECODE_SMART_METERS_SQL = inputs.DECODED_SMART_METERS_SQL

_COMPLETE_SQL = """ward_id IS NOT NULL AND event_time IS NOT NULL AND kwh_reading IS NOT NULL
              AND power_factor IS NOT NULL AND voltage IS NOT NULL"""

# Late readings by the rule itself: the newest reading among all earlier arrivals, in one global order.
WARD_ENERGY_BACKFILL_SQL = f"""
WITH a AS (SELECT DISTINCT msg_partition, msg_offset AS seq, ingested_at FROM smart_meter_msgs),
m AS (SELECT d.*, a.ingested_at, make_timestamp((epoch_us(event_time) // 900000000) * 900000000) AS window_start
      FROM ({inputs.DECODED_SMART_METERS_SQL}) AS d JOIN a USING (msg_partition, seq) WHERE {_COMPLETE_SQL}),
s AS (SELECT *, max(event_time) OVER (ORDER BY ingested_at, msg_partition, seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM m),
l AS (SELECT *, coalesce(newest - INTERVAL 45 MINUTE >= window_start + INTERVAL 15 MINUTE, false) AS late FROM s)
SELECT ward_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, CAST(window_start AS DATE) AS date,
       sum(kwh_reading) FILTER (WHERE NOT late) AS archived_kwh,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_readings, sum(kwh_reading) FILTER (WHERE late) AS late_kwh,
       sum(kwh_reading) AS total_kwh_consumed, avg(power_factor) AS avg_power_factor, max(voltage) AS peak_voltage
FROM l GROUP BY ward_id, window_start HAVING count(*) FILTER (WHERE late) > 0
"""

FEEDER_ENERGY_SQL = f"""
WITH m AS (SELECT *, make_timestamp((epoch_us(event_time) // 900000000) * 900000000) AS window_start
           FROM ({inputs.DECODED_SMART_METERS_SQL}) AS d WHERE {_COMPLETE_SQL}),
f AS (SELECT m.msg_partition, m.seq, m.window_start, m.kwh_reading,
             arg_max({{'feeder': a.feeder_id, 'own': a.is_feeder_meter}}, (a.valid_from, a.assignment_id)) AS entry
      FROM m LEFT JOIN feeder_assignments AS a
        ON a.meter_id = m.meter_id AND a.valid_from AT TIME ZONE 'UTC' <= m.event_time GROUP BY ALL),
g AS (SELECT *, entry.feeder AS feeder_id, coalesce(entry.own, false) AS own FROM f)
SELECT feeder_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       CAST(count(*) FILTER (WHERE NOT own) AS BIGINT) AS customer_readings,
       sum(kwh_reading) FILTER (WHERE NOT own) AS customer_kwh,
       CAST(count(*) FILTER (WHERE own) AS BIGINT) AS feeder_readings, sum(kwh_reading) FILTER (WHERE own) AS feeder_kwh
FROM g GROUP BY feeder_id, window_start
"""


def publish_decoded(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write typed, de-duplicated meter and signal readings once, as Parquet partitioned by UTC event date.

    Jobs that run often over the same history can then read these tables
    (the operators take DataFrames) instead of parsing JSON again; readers
    filtering on ``date`` prune whole partitions.  ``out_dir`` must not hold
    these tables yet; nothing existing is replaced.
    """
    import os
    from citystream.functions.timestamps import utc_date
    for name, decoded in (("smart_meters", inputs.smart_meters(spark, data_dir)),
                          ("traffic_signals", inputs.traffic_signals(spark, data_dir))):
        dated = decoded.withColumn("date", utc_date("event_time"))
        # A day is split by message offset, so that no task writes all of it.
        dated.repartition("date", F.shiftright("seq", 20)).write.partitionBy("date").parquet(os.path.join(out_dir, name))


def meter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and hundredfold-or-more meter readings, to separate metering faults from consumption."""
    return E.meter_anomalies(inputs.smart_meters(spark, data_dir, ["meter_id", "ward_id", "kwh_reading"]))
