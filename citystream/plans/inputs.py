"""Decoded inputs shared by the jobs, read from a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.operators import decode as D
from citystream.sources import messages as M


def messages(spark: SparkSession, data_dir: str, topic: M.Topic) -> DataFrame:
    return M.read_messages(spark, data_dir, topic)


def air_quality(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Decoded air-quality readings (all fields unless ``fields`` narrows them)."""
    return D.decode(messages(spark, data_dir, M.AIR_QUALITY), M.AIR_QUALITY, fields)


def bus_gps(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    return D.decode(messages(spark, data_dir, M.BUS_GPS), M.BUS_GPS, fields)


def traffic_signals(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    return D.decode(messages(spark, data_dir, M.TRAFFIC_SIGNALS), M.TRAFFIC_SIGNALS, fields)


def smart_meters(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    return D.decode(messages(spark, data_dir, M.SMART_METERS), M.SMART_METERS, fields)


# DuckDB SQL that decodes landed messages the same way, used as an independent check of the jobs.
# ISO-8601 event-time text with hour, minute, second and offset kept in range.
_SQL_ISO = (r"'\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?"
            r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'")


def _sql_event_time(payload: str = "payload") -> str:
    text = f"(CASE WHEN json_type({payload}, '$.timestamp') = 'VARCHAR' THEN json_extract_string({payload}, '$.timestamp') END)"
    time_part = (f"coalesce(nullif(regexp_replace(regexp_extract({text}, '[T ](\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?)', 1), "
                 f"'(\\.\\d{{6}})\\d+', '\\1'), ''), '00:00')")
    offset = f"coalesce(nullif(replace(regexp_extract({text}, '(Z|[+-]\\d{{2}}:\\d{{2}})$', 1), 'Z', '+00:00'), ''), '+00:00')"
    instant = f"try_cast(substr({text}, 1, 10) || ' ' || {time_part} || {offset} AS TIMESTAMPTZ)"
    return f"(CASE WHEN regexp_full_match({text}, {_SQL_ISO}) THEN ({instant} AT TIME ZONE 'UTC') END)"


def _sql_number(field: str) -> str:
    return (f"(CASE WHEN json_type(payload, '$.{field}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract(payload, '$.{field}') AS DOUBLE) END)")


def _sql_integer(field: str) -> str:
    return (f"(CASE WHEN json_type(payload, '$.{field}') IN ('UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract(payload, '$.{field}') AS BIGINT) END)")


def _sql_text(field: str) -> str:
    return (f"(CASE json_type(payload, '$.{field}') WHEN 'VARCHAR' THEN json_extract_string(payload, '$.{field}') "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(payload, '$.{field}') AS VARCHAR) END)")


def sql_decoded(table: str, fields: list[tuple[str, str]], keep: str = "") -> str:
    typed = {"text": _sql_text, "double": _sql_number, "integer": _sql_integer}
    cols = "".join(f"{typed[kind](name)} AS {name}, " for name, kind in fields)
    return (f"SELECT DISTINCT msg_partition, msg_offset AS seq, msg_key, {cols}{_sql_event_time()} AS event_time{keep} "
            f"FROM (SELECT * FROM {table} WHERE json_valid(payload)) AS m "
            f"WHERE json_type(payload) = 'OBJECT'")


DECODED_SMART_METERS_SQL = sql_decoded("smart_meter_msgs", [
    ("meter_id", "text"), ("ward_id", "text"), ("kwh_reading", "double"), ("voltage", "double"),
    ("power_factor", "double")])
DECODED_TRAFFIC_SIGNALS_SQL = sql_decoded("traffic_signal_msgs", [
    ("junction_id", "text"), ("zone", "text"), ("vehicle_count", "integer"), ("avg_wait_sec", "double"),
    ("signal_phase", "text")])
DECODED_AIR_QUALITY_SQL = sql_decoded("air_quality_msgs", [
    ("sensor_id", "text"), ("zone", "text"), ("pm25", "double"), ("pm10", "double"), ("no2", "double"),
    ("aqi", "double")])
DECODED_BUS_GPS_SQL = sql_decoded("bus_gps_msgs", [
    ("bus_id", "text"), ("route_id", "text"), ("lat", "double"), ("lon", "double"), ("speed_kmh", "double"),
    ("occupancy_pct", "double")])

# Arrival columns (time each message landed) for every telemetry topic, with the decoded event time.
ARRIVALS_SQL = {table: sql_decoded(table, [], ", ingested_at AT TIME ZONE 'UTC' AS ingested_at")
                for table in ("smart_meter_msgs", "air_quality_msgs", "bus_gps_msgs", "traffic_signal_msgs")}


_SQL_NUMERIC = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def _sql_bad_number(field: str, low: float | None, high: float | None) -> str:
    ok = f"json_type(payload, '$.{field}') IN {_SQL_NUMERIC}"
    value = f"TRY_CAST(json_extract(payload, '$.{field}') AS DOUBLE)"
    if low is not None:
        ok += f" AND {value} >= {low}"
    if high is not None:
        ok += f" AND {value} <= {high}"
    return f"NOT coalesce({ok}, false)"


def _sql_error(condition: str, error_type: str, reason: str) -> str:
    return f"CASE WHEN {condition} THEN {{'error_type': '{error_type}', 'error_reason': '{reason}'}} END"


_SQL_BAD_TIME = f"{_sql_event_time()} IS NULL"

# Validation rules in rule order, as SQL conditions over an object payload.
_SQL_RULES = {
    "air_quality_msgs": [
        _sql_error("json_type(payload, '$.aqi') = 'NULL'", "NULL_AQI", "AQI value is null"),
        _sql_error(f"json_type(payload, '$.aqi') <> 'NULL' AND {_sql_bad_number('aqi', 0, 500)}",
                   "AQI_OUT_OF_RANGE", "AQI must be between 0 and 500"),
        _sql_error(_sql_bad_number("pm25", 0, None), "POLLUTANT_OUT_OF_RANGE", "pm25 must be non-negative"),
        _sql_error(_sql_bad_number("pm10", 0, None), "POLLUTANT_OUT_OF_RANGE", "pm10 must be non-negative"),
        _sql_error(_sql_bad_number("no2", 0, None), "POLLUTANT_OUT_OF_RANGE", "no2 must be non-negative"),
        _sql_error(_SQL_BAD_TIME, "INVALID_TIMESTAMP", "timestamp must be ISO-8601"),
    ],
    "bus_gps_msgs": [
        _sql_error(_sql_bad_number("lat", -90, 90), "IMPOSSIBLE_GPS", "Latitude must be between -90 and 90"),
        _sql_error(_sql_bad_number("lon", -180, 180), "IMPOSSIBLE_GPS", "Longitude must be between -180 and 180"),
        _sql_error(_sql_bad_number("speed_kmh", 0, 160), "SPEED_OUT_OF_RANGE", "speed_kmh must be between 0 and 160"),
        _sql_error(_sql_bad_number("occupancy_pct", 0, 100), "OCCUPANCY_OUT_OF_RANGE",
                   "occupancy_pct must be between 0 and 100"),
        _sql_error(_SQL_BAD_TIME, "INVALID_TIMESTAMP", "timestamp must be ISO-8601"),
    ],
}
_SQL_REQUIRED = {
    "air_quality_msgs": ["sensor_id", "zone", "pm25", "pm10", "no2", "aqi", "timestamp"],
    "bus_gps_msgs": ["bus_id", "route_id", "lat", "lon", "speed_kmh", "occupancy_pct", "timestamp"],
}


def _sql_validated(table: str) -> str:
    keys = _SQL_REQUIRED[table]
    absent = ", ".join(f"CASE WHEN json_type(payload, '$.{k}') IS NULL THEN '{k}' END" for k in keys)
    everything = ", ".join(f"'{k}'" for k in keys)
    rules = ", ".join(_SQL_RULES[table])
    return f"""
SELECT *, CASE WHEN len(missing) > 0
            THEN [{{'error_type': 'MISSING_FIELD', 'error_reason': 'Missing fields: ' || array_to_string(missing, ', ')}}]
            ELSE list_filter([{rules}], lambda e: e IS NOT NULL) END AS errors
FROM (SELECT *, CASE WHEN is_object THEN list_filter([{absent}], lambda k: k IS NOT NULL) ELSE [{everything}] END AS missing
      FROM (SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS is_object
            FROM (SELECT DISTINCT * FROM {table}) AS landed) AS typed) AS checked"""


VALIDATED_AIR_QUALITY_SQL = _sql_validated("air_quality_msgs")
VALIDATED_BUS_GPS_SQL = _sql_validated("bus_gps_msgs")


def _sql_clean(validated: str, fields: list[tuple[str, str]]) -> str:
    typed = {"text": _sql_text, "double": _sql_number, "integer": _sql_integer}
    cols = "".join(f"{typed[kind](name)} AS {name}, " for name, kind in fields)
    return (f"SELECT msg_partition, msg_offset AS seq, msg_key, {cols}{_sql_event_time()} AS event_time "
            f"FROM ({validated}) AS v WHERE len(errors) = 0")


CLEAN_AIR_QUALITY_SQL = _sql_clean(VALIDATED_AIR_QUALITY_SQL, [
    ("sensor_id", "text"), ("zone", "text"), ("pm25", "double"), ("pm10", "double"), ("no2", "double"),
    ("aqi", "double")])
CLEAN_BUS_GPS_SQL = _sql_clean(VALIDATED_BUS_GPS_SQL, [
    ("bus_id", "text"), ("route_id", "text"), ("lat", "double"), ("lon", "double"), ("speed_kmh", "double"),
    ("occupancy_pct", "double")])
