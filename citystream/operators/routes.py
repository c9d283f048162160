"""The route table: a schedule file overlaid by a keyed changelog.

The changelog is a compacted topic: the latest change per key is the current
route.  Tombstones, empty keys and broken payloads are skipped, so a route is
never deleted.  Reducing to the latest row per key is a ``max_by``
aggregation, which combines map-side: a route updated a million times still
reaches the final aggregation as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citystream.functions import jsonfields as J
from citystream.functions.encode import json_object
from citystream.operators.decode import with_parsed
from citystream.operators.scan import MAX, SUM, running, seq_chunk
from citystream.sources.staging import stage

ROUTE_FIELDS = ["route_id", "route_name", "terminal", "scheduled_arrival_time"]
SCHEDULE_FIELDS = ["route_name", "terminal", "scheduled_arrival_time"]


def decode_changelog(messages: DataFrame) -> DataFrame:
    """Typed change rows: tombstone and usable flags plus the four route fields as text."""
    parsed = with_parsed(messages)
    j, is_obj = F.col("_json"), F.col("_is_object")
    fields = [F.when(is_obj, J.text(j, name)).alias(name) for name in ROUTE_FIELDS]
    tombstone = F.col("payload").isNull() | (F.col("payload") == "")
    usable = F.col("msg_key").isNotNull() & (F.col("msg_key") != "") & is_obj
    return (parsed.select("msg_partition", F.col("msg_offset").alias("seq"), "msg_key", "ingested_at",
                          tombstone.alias("tombstone"), usable.alias("usable"), *fields)
            .distinct())


def route_file_table(file_rows: DataFrame) -> DataFrame:
    """One row per non-null route_id of the schedule file; the line with the largest number wins."""
    winner = F.max_by(F.struct("route_name", "terminal", "scheduled_arrival_time", "line_no"), "line_no")
    return (file_rows.where(F.col("route_id").isNotNull())
            .groupBy("route_id").agg(winner.alias("w"))
            .select("route_id", "w.route_name", "w.terminal", "w.scheduled_arrival_time", "w.line_no"))


def publish_messages(route_table: DataFrame) -> DataFrame:
    """One keyed message per route: a compact JSON object with sorted keys and explicit nulls."""
    value = json_object({name: F.col(name) for name in ROUTE_FIELDS}, sort_keys=True)
    return route_table.select(F.col("route_id").alias("key"), value.alias("value"))


def schedule_history(seed: DataFrame, changes: DataFrame) -> DataFrame:
    """Every schedule a route has had, with the time from and until which it was in force.

    The seed comes first and is valid from no known time, then come the usable
    changes in order.  A change that repeats the schedule before it starts no
    version.  A version begins when the latest of the changes so far had arrived.
    """
    values = F.struct(*SCHEDULE_FIELDS)
    seed_rows = seed.select(F.col("route_id").alias("route_key"), F.lit(0).alias("is_log"), F.lit(0).cast("bigint").alias("seq"),
                            F.lit(0).alias("msg_partition"), F.lit(None).cast("timestamp").alias("ingested_at"), *SCHEDULE_FIELDS)
    log_rows = changes.where(F.col("usable")).select(F.col("msg_key").alias("route_key"), F.lit(1).alias("is_log"), "seq",
                                                     "msg_partition", "ingested_at", *SCHEDULE_FIELDS)
    order = ["is_log", "seq", "msg_partition"]
    rows = seed_rows.unionByName(log_rows).withColumn("_chunk", seq_chunk(F.col("seq")))
    linked = running(rows, ["route_key"], "_chunk", order, {"before": (MAX, F.struct(*order, values.alias("schedule")))}, inclusive=False)
    starts = F.col("before").isNull() | ~F.col("before.schedule").eqNullSafe(values)
    dated = running(stage(linked.withColumn("starts", starts.cast("int")).drop("before"), "schedule-changes"), ["route_key"], "_chunk", order,
                    {"version": (SUM, F.col("starts")), "valid_from": (MAX, F.col("ingested_at"))})
    versions = Window.partitionBy("route_key").orderBy("version")
    return (dated.where("starts = 1").withColumn("valid_to", F.lead("valid_from").over(versions))
            .select("route_key", F.col("version").cast("int").alias("version"), *SCHEDULE_FIELDS, "valid_from", "valid_to"))


def latest_routes(seed: DataFrame, changes: DataFrame) -> DataFrame:
    """Current route per key: the usable change with the largest (seq, msg_partition), else the seed.

    Changes are keyed by their message key, not by the payload's route_id.
    """
    seed_rows = seed.select(F.col("route_id").alias("route_key"), *SCHEDULE_FIELDS,
                            F.lit(0).alias("is_log"), F.lit(None).cast("bigint").alias("seq"),
                            F.lit(None).cast("int").alias("msg_partition"))
    log_rows = (changes.where(F.col("usable"))
                .select(F.col("msg_key").alias("route_key"), *SCHEDULE_FIELDS,
                        F.lit(1).alias("is_log"), "seq", "msg_partition"))
    rank = F.struct("is_log", "seq", "msg_partition")
    winner = F.max_by(F.struct(*SCHEDULE_FIELDS, "is_log", "seq"), rank)
    return (seed_rows.unionByName(log_rows).groupBy("route_key").agg(winner.alias("w"))
            .select("route_key", *[F.col(f"w.{c}").alias(c) for c in SCHEDULE_FIELDS],
                    F.when(F.col("w.is_log") == 1, F.lit("log")).otherwise(F.lit("seed")).alias("source"),
                    F.col("w.seq").alias("seq")))
