"""Route table and bus enrichment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.operators import enrich as En
from citystream.operators import quality as Q
from citystream.operators import routes as R
from citystream.operators.validate import with_errors
from citystream.plans.inputs import CLEAN_BUS_GPS_SQL, messages
from citystream.sources.messages import BUS_GPS, ROUTE_SCHEDULE
from citystream.sources.reference import read_route_file


def decode_route_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed route-schedule changes, marking tombstones and unusable messages."""
    return R.decode_changelog(messages(spark, data_dir, ROUTE_SCHEDULE))


def route_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule file as the seed of the route table, the later line winning."""
    return R.route_file_table(read_route_file(spark, data_dir))


def route_schedule_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule file as a keyed changelog, one JSON message per route."""
    return R.publish_messages(route_file_table(spark, data_dir))


def route_table_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current route table: file seed overlaid by changelog upserts."""
    return R.latest_routes(route_file_table(spark, data_dir), decode_route_schedule(spark, data_dir))


def route_schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which schedule each route had at any time, so that past arrivals are judged by the one then in force."""
    return R.schedule_history(route_file_table(spark, data_dir), decode_route_schedule(spark, data_dir))


def bus_route_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean bus reading with its route's schedule, unmatched readings kept."""
    buses = Q.clean(messages(spark, data_dir, BUS_GPS), BUS_GPS)
    return En.enrich(buses, route_table_latest(spark, data_dir))


def enriched_bus_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched bus readings as keyed JSON messages (original payload plus schedule)."""
    validated = with_errors(messages(spark, data_dir, BUS_GPS), BUS_GPS)
    clean = (validated.where(F.size("errors") == 0)
             .select(*Q.decoded_columns(BUS_GPS), "payload").distinct())
    enriched = En.enrich(clean, route_table_latest(spark, data_dir), extra=["payload"])
    return En.enriched_messages(enriched)


def unmatched_route_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route keys that clean readings use but the route table lacks."""
    return En.unmatched_routes(bus_route_enrichment(spark, data_dir))


# Reference SQL (DuckDB) for the route table jobs.
ROUTE_FILE_TABLE_SQL = """
SELECT route_id, arg_max(route_name, line_no) AS route_name, arg_max(terminal, line_no) AS terminal,
       arg_max(scheduled_arrival_time, line_no) AS scheduled_arrival_time, max(line_no) AS line_no
FROM route_schedule_file WHERE route_id IS NOT NULL GROUP BY route_id
"""

_SQL_ROUTE_FIELD = ("(CASE WHEN NOT is_object THEN NULL ELSE CASE json_type(payload, '$.{f}') "
                    "WHEN 'VARCHAR' THEN json_extract_string(payload, '$.{f}') WHEN 'NULL' THEN NULL "
                    "ELSE CAST(json_extract(payload, '$.{f}') AS VARCHAR) END END)")

DECODE_ROUTE_SCHEDULE_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM route_schedule_msgs),
o AS (SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS is_object FROM m)
SELECT msg_partition, msg_offset AS seq, msg_key, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
       (payload IS NULL OR payload = '') AS tombstone,
       (msg_key IS NOT NULL AND msg_key <> '' AND is_object) AS usable,
       {_SQL_ROUTE_FIELD.format(f="route_id")} AS route_id, {_SQL_ROUTE_FIELD.format(f="route_name")} AS route_name,
       {_SQL_ROUTE_FIELD.format(f="terminal")} AS terminal,
       {_SQL_ROUTE_FIELD.format(f="scheduled_arrival_time")} AS scheduled_arrival_time
FROM o
"""

ROUTE_TABLE_LATEST_SQL = f"""
WITH changes AS ({DECODE_ROUTE_SCHEDULE_SQL}),
seed AS ({ROUTE_FILE_TABLE_SQL}),
candidates AS (
  SELECT route_id AS route_key, route_name, terminal, scheduled_arrival_time, 0 AS is_log, NULL::BIGINT AS seq,
         NULL::INTEGER AS msg_partition FROM seed
  UNION ALL
  SELECT msg_key, route_name, terminal, scheduled_arrival_time, 1, seq, msg_partition FROM changes WHERE usable),
ranked AS (SELECT *, row_number() OVER (PARTITION BY route_key ORDER BY is_log DESC, seq DESC NULLS LAST,
                                                           msg_partition DESC NULLS LAST) AS rn FROM candidates)
SELECT route_key, route_name, terminal, scheduled_arrival_time, CASE WHEN is_log = 1 THEN 'log' ELSE 'seed' END AS source,
       seq
FROM ranked WHERE rn = 1
"""


BUS_ROUTE_ENRICHMENT_SQL = f"""
WITH b AS (SELECT *, CASE WHEN msg_key IS NOT NULL AND msg_key <> '' THEN msg_key ELSE route_id END AS join_key
           FROM ({CLEAN_BUS_GPS_SQL}) AS c),
r AS ({ROUTE_TABLE_LATEST_SQL})
SELECT b.msg_partition, b.seq, b.join_key, b.bus_id, b.route_id, b.lat, b.lon, b.speed_kmh, b.occupancy_pct,
       b.event_time, r.scheduled_arrival_time, r.route_name, r.terminal, r.route_key IS NOT NULL AS schedule_match
FROM b LEFT JOIN r ON b.join_key = r.route_key
"""

UNMATCHED_ROUTE_READINGS_SQL = f"""
SELECT join_key, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT bus_id) AS BIGINT) AS buses,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ({BUS_ROUTE_ENRICHMENT_SQL}) AS e WHERE NOT schedule_match GROUP BY join_key
"""

ROUTE_SCHEDULE_PUBLISH_SQL = f"""
SELECT route_id AS key,
       json_object('route_id', route_id, 'route_name', route_name, 'scheduled_arrival_time', scheduled_arrival_time,
                   'terminal', terminal)::VARCHAR AS value
FROM ({ROUTE_FILE_TABLE_SQL}) AS f
"""
