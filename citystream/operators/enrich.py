"""Enrichment of bus readings with the current route schedule.

The route table has one row per route and does not grow with telemetry, so
Spark broadcasts it to the bus readings as long as its bytes allow; otherwise
the join is a shuffle, where adaptive execution splits a skewed route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.functions.jsonfields import parse
from citystream.operators.routes import SCHEDULE_FIELDS

BUS_COLUMNS = ["bus_id", "route_id", "lat", "lon", "speed_kmh", "occupancy_pct", "event_time"]


def join_key(msg_key: Column, route_id: Column) -> Column:
    """The message key when non-empty, else the payload's route_id."""
    return F.when(msg_key.isNotNull() & (msg_key != ""), msg_key).otherwise(route_id)


def _route_side(routes: DataFrame) -> DataFrame:
    return routes.select(F.col("route_key"), *SCHEDULE_FIELDS, F.lit(True).alias("_matched"))


def enrich(buses: DataFrame, routes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each bus reading once, with the schedule of its route (nulls and match false when none).

    ``schedule_match`` comes from a marker column, so a matched route whose
    name is null still counts as found.  Bus columns are unchanged.
    """
    keyed = buses.withColumn("join_key", join_key(F.col("msg_key"), F.col("route_id")))
    joined = keyed.join(_route_side(routes), keyed["join_key"] == F.col("route_key"), "left")
    return joined.select("msg_partition", "seq", "join_key", *BUS_COLUMNS, *SCHEDULE_FIELDS,
                         F.coalesce("_matched", F.lit(False)).alias("schedule_match"), *(extra or []))


def enriched_messages(enriched: DataFrame) -> DataFrame:
    """Keyed JSON messages: the original payload object with the schedule fields set.

    The payload is kept as a map of JSON values, so every original field,
    extra ones included, passes through unchanged; the four schedule fields
    replace same-named payload fields and nulls are written explicitly.
    """
    payload_map = F.try_variant_get(parse(F.col("payload")), "$", "map<string,variant>")
    added = ["scheduled_arrival_time", "route_name", "terminal", "schedule_match"]
    kept = F.map_filter(payload_map, lambda k, v: ~k.isin(*added))
    pairs = []
    for name in added:
        pairs += [F.lit(name), F.col(name).cast("variant")]
    value = F.to_json(F.map_concat(kept, F.create_map(*pairs)))
    return enriched.select(F.col("join_key").alias("key"), value.alias("value"))


def unmatched_routes(enriched: DataFrame) -> DataFrame:
    """Route keys used by readings but missing from the route table, with volume and time span."""
    return (enriched.where(~F.col("schedule_match"))
            .groupBy("join_key")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("bus_id").alias("buses"),
                 F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time")))
