"""Decode landed JSON messages into typed readings with event time and arrival sequence.

Every decoded row carries ``msg_partition`` and ``seq`` (the message offset):
DataFrames have no order, and per-key arrival order is offset order because
a key always lands in the same partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.functions import jsonfields as J
from citystream.functions.timestamps import iso_instant
from citystream.sources.messages import AIR_QUALITY, BUS_GPS, SMART_METERS, TRAFFIC_SIGNALS, Topic

TEXT, DOUBLE, INTEGER = "text", "double", "integer"

# Payload fields of each telemetry topic, in the producers' field order, with their decoded kind.
FIELDS: dict[str, list[tuple[str, str]]] = {
    AIR_QUALITY.name: [("sensor_id", TEXT), ("zone", TEXT), ("pm25", DOUBLE), ("pm10", DOUBLE),
                       ("no2", DOUBLE), ("aqi", DOUBLE)],
    BUS_GPS.name: [("bus_id", TEXT), ("route_id", TEXT), ("lat", DOUBLE), ("lon", DOUBLE),
                   ("speed_kmh", DOUBLE), ("occupancy_pct", DOUBLE)],
    TRAFFIC_SIGNALS.name: [("junction_id", TEXT), ("zone", TEXT), ("vehicle_count", INTEGER),
                           ("avg_wait_sec", DOUBLE), ("signal_phase", TEXT)],
    SMART_METERS.name: [("meter_id", TEXT), ("ward_id", TEXT), ("kwh_reading", DOUBLE),
                        ("voltage", DOUBLE), ("power_factor", DOUBLE)],
}


def typed_field(parsed: Column, name: str, kind: str) -> Column:
    if kind == DOUBLE:
        return J.number(parsed, name)
    if kind == INTEGER:
        return J.integer(parsed, name)
    return J.text(parsed, name)


def event_time(parsed: Column) -> Column:
    """The payload's ``timestamp`` as a UTC instant when it is valid ISO-8601 text, else NULL."""
    return iso_instant(J.string_only(parsed, "timestamp"))


def computed_once(df: DataFrame, computed: list[str]) -> DataFrame:
    """Keep later filters from re-evaluating the expressions behind the ``computed`` columns.

    Catalyst pushes a filter below a projection by substituting the
    projection's expressions into the filter, and filters get no common
    subexpression elimination, so a null check on a decoded field would
    decode the payload again.  Passing the computed columns through a
    one-row generator keeps filters on them above it: each expression runs
    once, in the projection, where Spark also shares repeated
    subexpressions.  Plain columns stay outside the generator, so filters on
    them (a time range on ``ingested_at``, say) still reach the scan.
    """
    plain = [c for c in df.columns if c not in computed]
    hidden = df.select(*plain, *[F.col(c).alias(f"_once_{c}") for c in computed])
    fenced = hidden.select(*plain, F.inline(F.array(F.struct(*[F.col(f"_once_{c}").alias(c) for c in computed]))))
    return fenced.select(*df.columns)


def with_parsed(messages: DataFrame) -> DataFrame:
    """Add ``_json`` (the payload as VARIANT) and ``_is_object``, parsing each payload once.

    The parse is produced by a one-row generator rather than a projection.
    Catalyst pushes filters through projections by inlining their
    expressions, which would copy the parse into every validation rule that
    a later filter references; it never pushes a filter on generated columns
    below the generator, so the payload is parsed exactly once per row.
    """
    parsed = F.inline(F.array(F.struct(J.parse(F.col("payload")).alias("_json"))))
    return (messages.select("*", parsed)
            .withColumn("_is_object", J.is_object(F.col("payload"), F.col("_json"))))


def decode_rows(messages: DataFrame, topic: Topic, fields: list[str] | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Typed rows of every landed row whose payload is an object, copies not yet removed.

    Streaming jobs use this form and remove copies with watermarked state.
    """
    spec = FIELDS[topic.name]
    if fields is not None:
        spec = [(name, kind) for name, kind in spec if name in fields]
    parsed = with_parsed(messages)
    j = F.col("_json")
    cols = [F.col("msg_partition"), F.col("msg_offset").alias("seq"), F.col("msg_key")]
    cols += [typed_field(j, name, kind).alias(name) for name, kind in spec]
    cols += [event_time(j).alias("event_time")]
    cols += [F.col(c) for c in (keep or [])]
    computed = [name for name, _ in spec] + ["event_time"]
    return computed_once(parsed.where(F.col("_is_object")).select(*cols), computed)


def decode(messages: DataFrame, topic: Topic, fields: list[str] | None = None,
           keep: list[str] | None = None) -> DataFrame:
    """Typed readings of a telemetry topic: one row per distinct message whose payload is an object.

    Columns: msg_partition, seq, msg_key, the topic's fields (or only those
    named in ``fields``), event_time, plus any landed columns named in
    ``keep`` (for example ``ingested_at``).

    Landed copies are identical rows, so they decode to identical rows and a
    ``distinct`` over the decoded columns removes exactly the copies.  Parsing
    runs first so the de-duplicating shuffle carries narrow typed rows, and
    the distinct is a hash aggregate combined map-side.
    """
    return decode_rows(messages, topic, fields, keep).distinct()


def decode_air_quality(messages: DataFrame) -> DataFrame:
    return decode(messages, AIR_QUALITY)


def decode_bus_gps(messages: DataFrame) -> DataFrame:
    return decode(messages, BUS_GPS)


def decode_traffic_signals(messages: DataFrame) -> DataFrame:
    return decode(messages, TRAFFIC_SIGNALS)


def decode_smart_meters(messages: DataFrame) -> DataFrame:
    return decode(messages, SMART_METERS)
