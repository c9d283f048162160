"""The incident feed: AQI emergencies, gridlock and bus bunching in one alert shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.functions.encode import json_object
from citystream.functions.timestamps import iso_millis_text, utc_date, utc_hour
from citystream.operators.bunching import DURATION_SECONDS
from citystream.operators.detectors import AQI_THRESHOLD, RUN_LENGTH

AQI_EMERGENCY = "AQI_EMERGENCY"
TRAFFIC_GRIDLOCK = "TRAFFIC_GRIDLOCK"
BUS_BUNCHING = "BUS_BUNCHING"

DETAIL_FIELDS = [("aqi", "double"), ("threshold", "int"), ("avg_wait_sec", "double"),
                 ("consecutive_cycles", "int"), ("bus_id_1", "string"), ("bus_id_2", "string"),
                 ("route_id", "string"), ("distance_metres", "double"), ("duration_seconds", "int")]

# Detail fields that belong to each incident type.
TYPE_DETAILS = {
    AQI_EMERGENCY: ["aqi", "threshold"],
    TRAFFIC_GRIDLOCK: ["avg_wait_sec", "consecutive_cycles"],
    BUS_BUNCHING: ["bus_id_1", "bus_id_2", "route_id", "distance_metres", "duration_seconds"],
}


def _details(values: dict[str, Column]) -> Column:
    return F.struct(*[(values.get(name, F.lit(None))).cast(kind).alias(name) for name, kind in DETAIL_FIELDS])


def _envelope(kind: str, entity: Column, zone: Column, event_time: Column, details: dict[str, Column]) -> list[Column]:
    return [F.lit(kind).alias("incident_type"), entity.cast("string").alias("entity_id"),
            zone.cast("string").alias("zone"), event_time.alias("event_time"), _details(details).alias("details")]


def incident_feed(aqi_alerts: DataFrame, gridlock_alerts: DataFrame, bunching_alerts: DataFrame,
                  clock: Column | None = None, run_length: int = RUN_LENGTH,
                  threshold: int = AQI_THRESHOLD) -> DataFrame:
    """Union (no ordering, no de-duplication) of the three alert types in the common shape.

    ``detected_at`` is the given clock column, else the current time;
    latency is ``max(0, detected_at - event_time)`` in whole milliseconds.
    """
    aqi = aqi_alerts.select(*_envelope(AQI_EMERGENCY, F.col("sensor_id"), F.col("zone"), F.col("event_time"),
                                       {"aqi": F.col("aqi"), "threshold": F.lit(threshold)}))
    grid = gridlock_alerts.select(*_envelope(TRAFFIC_GRIDLOCK, F.col("junction_id"), F.col("zone"),
                                             F.col("event_time"),
                                             {"avg_wait_sec": F.col("avg_wait_sec"),
                                              "consecutive_cycles": F.lit(run_length)}))
    bunch = bunching_alerts.select(*_envelope(BUS_BUNCHING, F.col("route_id"), F.lit(None), F.col("event_time"),
                                              {"bus_id_1": F.col("bus_id_1"), "bus_id_2": F.col("bus_id_2"),
                                               "route_id": F.col("route_id"),
                                               "distance_metres": F.col("distance_metres"),
                                               "duration_seconds": F.lit(DURATION_SECONDS)}))
    detected = clock if clock is not None else F.current_timestamp()
    latency = F.greatest(F.lit(0), F.unix_millis(detected) - F.unix_millis("event_time"))
    return (aqi.unionByName(grid).unionByName(bunch)
            .select("incident_type", "entity_id", "zone", "event_time", detected.alias("detected_at"),
                    latency.cast("bigint").alias("detection_latency_ms"), "details"))


def incident_messages(feed: DataFrame) -> DataFrame:
    """Unkeyed JSON messages; ``details`` carries only the fields of the incident's type."""
    per_type = None
    for kind, names in TYPE_DETAILS.items():
        obj = json_object({n: F.col(f"details.{n}") for n in names})
        per_type = (F.when(F.col("incident_type") == kind, obj) if per_type is None
                    else per_type.when(F.col("incident_type") == kind, obj))
    value = json_object({
        "incident_type": F.col("incident_type"), "entity_id": F.col("entity_id"), "zone": F.col("zone"),
        "event_time": iso_millis_text(F.col("event_time")), "detected_at": iso_millis_text(F.col("detected_at")),
        "detection_latency_ms": F.col("detection_latency_ms"), "details": F.parse_json(per_type),
    })
    return feed.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def incident_counts_hourly(feed: DataFrame) -> DataFrame:
    """Incidents per type, zone (null is its own group) and UTC hour of event time."""
    return (feed.groupBy("incident_type", "zone", utc_hour("event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def bunching_by_route_day(alerts: DataFrame) -> DataFrame:
    """Bunching alerts and distinct bus pairs per route and UTC date of the deadline."""
    return (alerts.groupBy("route_id", utc_date("event_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("bus_id_1", "bus_id_2").alias("pairs")))
