"""Producer validation rules for air-quality and bus GPS messages.

Each message gets an ordered list of ``(error_type, error_reason)`` structs,
empty when it is valid.  The rules are column expressions evaluated in the
JVM, row by row, with no shuffle.  A message that is not a JSON object, or
lacks a required key, gets only ``MISSING_FIELD``; otherwise every broken
rule is listed in rule order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.functions import jsonfields as J
from citystream.functions.timestamps import is_iso_text
from citystream.operators.decode import computed_once, with_parsed
from citystream.sources.messages import AIR_QUALITY, BUS_GPS, Topic

# Keys every payload must carry, in the order a MISSING_FIELD reason lists them.
REQUIRED_KEYS = {
    AIR_QUALITY.name: ["sensor_id", "zone", "pm25", "pm10", "no2", "aqi", "timestamp"],
    BUS_GPS.name: ["bus_id", "route_id", "lat", "lon", "speed_kmh", "occupancy_pct", "timestamp"],
}

ERROR_TYPE = "struct<error_type:string,error_reason:string>"


def _error(error_type: str, reason: Column | str) -> Column:
    reason_col = reason if isinstance(reason, Column) else F.lit(reason)
    return F.struct(F.lit(error_type).alias("error_type"), reason_col.alias("error_reason"))


def _bad_number(parsed: Column, name: str, low: float | None, high: float | None) -> Column:
    """True unless the field is a JSON number within [low, high] (either bound optional)."""
    value = J.field(parsed, name)
    number = F.variant_get(value, "$", "double")
    ok = J.is_number(value)
    if low is not None:
        ok = ok & (number >= F.lit(low))
    if high is not None:
        ok = ok & (number <= F.lit(high))
    return ~F.coalesce(ok, F.lit(False))


def _missing_keys(parsed: Column, is_object: Column, keys: list[str]) -> Column:
    """Required keys absent from the payload, in order; all of them for a non-object."""
    absent = F.array_compact(F.array(*[F.when(~J.has_key(parsed, k), F.lit(k)) for k in keys]))
    return F.when(is_object, absent).otherwise(F.array(*[F.lit(k) for k in keys]))


def _with_missing_check(missing: Column, rules: list[Column]) -> Column:
    missing_error = F.array(_error("MISSING_FIELD", F.concat(F.lit("Missing fields: "),
                                                              F.array_join(missing, ", "))))
    return F.when(F.size(missing) > 0, missing_error).otherwise(F.array_compact(F.array(*rules)))


def _bad_timestamp(parsed: Column) -> Column:
    return ~F.coalesce(is_iso_text(J.string_only(parsed, "timestamp")), F.lit(False))


def air_quality_errors(parsed: Column, is_object: Column) -> Column:
    """Ordered rule violations of one air-quality payload."""
    aqi = J.field(parsed, "aqi")
    rules = [
        F.when(J.is_json_null(aqi), _error("NULL_AQI", "AQI value is null")),
        F.when(~J.is_json_null(aqi) & _bad_number(parsed, "aqi", 0, 500),
               _error("AQI_OUT_OF_RANGE", "AQI must be between 0 and 500")),
    ]
    for pollutant in ("pm25", "pm10", "no2"):
        rules.append(F.when(_bad_number(parsed, pollutant, 0, None),
                            _error("POLLUTANT_OUT_OF_RANGE", f"{pollutant} must be non-negative")))
    rules.append(F.when(_bad_timestamp(parsed), _error("INVALID_TIMESTAMP", "timestamp must be ISO-8601")))
    missing = _missing_keys(parsed, is_object, REQUIRED_KEYS[AIR_QUALITY.name])
    return _with_missing_check(missing, rules)


def bus_gps_errors(parsed: Column, is_object: Column) -> Column:
    """Ordered rule violations of one bus GPS payload."""
    rules = [
        F.when(_bad_number(parsed, "lat", -90, 90),
               _error("IMPOSSIBLE_GPS", "Latitude must be between -90 and 90")),
        F.when(_bad_number(parsed, "lon", -180, 180),
               _error("IMPOSSIBLE_GPS", "Longitude must be between -180 and 180")),
        F.when(_bad_number(parsed, "speed_kmh", 0, 160),
               _error("SPEED_OUT_OF_RANGE", "speed_kmh must be between 0 and 160")),
        F.when(_bad_number(parsed, "occupancy_pct", 0, 100),
               _error("OCCUPANCY_OUT_OF_RANGE", "occupancy_pct must be between 0 and 100")),
        F.when(_bad_timestamp(parsed), _error("INVALID_TIMESTAMP", "timestamp must be ISO-8601")),
    ]
    missing = _missing_keys(parsed, is_object, REQUIRED_KEYS[BUS_GPS.name])
    return _with_missing_check(missing, rules)


RULES = {AIR_QUALITY.name: air_quality_errors, BUS_GPS.name: bus_gps_errors}


def with_errors(messages: DataFrame, topic: Topic) -> DataFrame:
    """Landed messages plus ``_json``, ``_is_object`` and the ``errors`` list (no de-duplication)."""
    parsed = with_parsed(messages)
    errors = RULES[topic.name](F.col("_json"), F.col("_is_object")).cast(f"array<{ERROR_TYPE}>")
    return computed_once(parsed.withColumn("errors", errors), ["errors"])


def validate(messages: DataFrame, topic: Topic) -> DataFrame:
    """One row per distinct message: msg_partition, seq and its ordered error list."""
    return (with_errors(messages, topic)
            .select("msg_partition", F.col("msg_offset").alias("seq"), "errors")
            .distinct())
