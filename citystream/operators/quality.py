"""Routing of validated messages into clean tables and the dead-letter table, and DLQ reports.

Validation runs map-side on each landed row; only after that are copies
removed, so the de-duplicating shuffle of the dead-letter path carries only
rejected messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystream.functions.timestamps import instant_literal
from citystream.operators.decode import FIELDS, computed_once, event_time, typed_field
from citystream.operators.validate import with_errors
from citystream.sources.messages import Topic

TOTAL = "TOTAL"
UNKNOWN = "UNKNOWN"

DLQ_COLUMNS = ["original_topic", "msg_partition", "seq", "error_index", "original_key",
               "error_type", "error_reason", "failed_at", "event"]


def decoded_columns(topic: Topic, fields: list[str] | None = None) -> list[Column]:
    j = F.col("_json")
    spec = [(n, k) for n, k in FIELDS[topic.name] if fields is None or n in fields]
    cols = [F.col("msg_partition"), F.col("msg_offset").alias("seq"), F.col("msg_key")]
    cols += [typed_field(j, name, kind).alias(name) for name, kind in spec]
    return cols + [event_time(j).alias("event_time")]


def clean_from_validated(validated: DataFrame, topic: Topic,
                         fields: list[str] | None = None) -> DataFrame:
    """Decoded rows of the messages whose error list is empty, copies removed.

    ``fields`` narrows the decoded payload fields to those a job needs, so
    the de-duplicating shuffle stays narrow.
    """
    valid = validated.where(F.size("errors") == 0).select(*decoded_columns(topic, fields))
    computed = [c for c in valid.columns if c not in ("msg_partition", "seq", "msg_key")]
    return computed_once(valid, computed).distinct()


def envelopes_from_validated(validated: DataFrame, topic: Topic, dedupe: bool = True) -> DataFrame:
    """One dead-letter envelope per error of each rejected message, copies removed.

    A stream that already removed copies with watermarked state passes
    ``dedupe=False``.
    """
    rejected = (validated.where(F.size("errors") > 0)
                .select("msg_partition", F.col("msg_offset").alias("seq"), "msg_key",
                        "ingested_at", "payload", "errors"))
    if dedupe:
        rejected = rejected.distinct()
    return rejected.select(
        F.lit(topic.name).alias("original_topic"), "msg_partition", "seq",
        F.posexplode("errors").alias("error_index", "error"),
        F.col("msg_key").alias("original_key"), F.col("ingested_at").alias("failed_at"),
        F.col("payload").alias("event"),
    ).select("original_topic", "msg_partition", "seq", F.col("error_index").cast("int"),
             "original_key", "error.error_type", "error.error_reason", "failed_at", "event")


def clean(messages: DataFrame, topic: Topic, fields: list[str] | None = None) -> DataFrame:
    return clean_from_validated(with_errors(messages, topic), topic, fields)


def dlq_envelopes(messages: DataFrame, topic: Topic) -> DataFrame:
    return envelopes_from_validated(with_errors(messages, topic), topic)


def failures(messages: DataFrame, topic: Topic) -> DataFrame:
    """Error type and time of every dead-letter envelope, without the payloads that reports do not need."""
    rejected = (with_errors(messages, topic).where(F.size("errors") > 0)
                .select("msg_partition", "msg_offset", "ingested_at", F.col("errors.error_type").alias("types"))
                .distinct())
    return rejected.select(F.explode("types").alias("error_type"), F.col("ingested_at").alias("failed_at"))


def reconciliation(messages: DataFrame, topic: Topic) -> DataFrame:
    """Messages in, valid, rejected and dead-letter rows of one topic, as one row."""
    per_message = (with_errors(messages, topic)
                   .select("msg_partition", "msg_offset", F.size("errors").alias("n_errors"))
                   .distinct())
    return per_message.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("n_errors") == 0, 1)).alias("valid"),
        F.count(F.when(F.col("n_errors") > 0, 1)).alias("rejected"),
        F.coalesce(F.sum("n_errors"), F.lit(0)).cast("bigint").alias("dlq_rows"),
    ).select(F.lit(topic.name).alias("original_topic"), "*")


def source_error_rates(messages: DataFrame, topic: Topic, id_field: str) -> DataFrame:
    """Per device id (exact text; null ids form one group): messages, rejected and the share."""
    from citystream.functions import jsonfields as J
    per_message = (with_errors(messages, topic)
                   .select("msg_partition", "msg_offset",
                           F.when(F.col("_is_object"), J.string_only(F.col("_json"), id_field))
                           .alias("source_id"),
                           (F.size("errors") > 0).alias("rejected"))
                   .distinct())
    return (per_message.groupBy("source_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("rejected"), 1)).alias("rejected"))
            .select(F.lit(topic.name).alias("original_topic"), "source_id", "messages", "rejected",
                    (F.col("rejected") / F.col("messages")).alias("rejected_share")))


def half_even_percent(count: Column, total: Column) -> Column:
    """100 * count / total rounded half-to-even to 2 decimals, computed exactly in integers.

    Rounding a decimal quotient would round twice (once at the quotient's
    scale, once to 2 places); integer division with the remainder compared
    against half the divisor rounds the exact ratio once.
    """
    scaled = count.cast("bigint") * F.lit(10000)
    exact_multiple = (scaled - scaled % total).cast("decimal(38,0)")
    q = (exact_multiple / total.cast("decimal(38,0)")).cast("bigint")
    r = scaled - q * total
    up = (r * 2 > total) | ((r * 2 == total) & (q % 2 == 1))
    return F.when(total == 0, F.lit(0.0)).otherwise(((q + F.when(up, 1).otherwise(0)) / F.lit(100.0)))


def dlq_distribution(envelopes: DataFrame, start=None, end=None) -> DataFrame:
    """Count and share of each error type among envelopes with start <= failed_at < end.

    ``start`` and ``end`` are ISO text (no offset means UTC) or datetimes.

    A null type counts as UNKNOWN.  The TOTAL row always exists (0 and 0.0 on
    no input).  ``position`` orders by count descending, then earliest
    failure, then type, with TOTAL last.  The grouped result has one row per
    error type, so ordering it needs no wide sort.
    """
    rows = envelopes
    if start is not None:
        rows = rows.where(F.col("failed_at") >= instant_literal(start))
    if end is not None:
        rows = rows.where(F.col("failed_at") < instant_literal(end))
    rows = rows.select(F.coalesce("error_type", F.lit(UNKNOWN)).alias("error_type"), "failed_at")
    per_type = rows.groupBy("error_type").agg(F.count(F.lit(1)).alias("count"),
                                              F.min("failed_at").alias("first_failed_at"))
    total = per_type.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"))
    all_types = Window.partitionBy()
    typed = per_type.select("error_type", "count", "first_failed_at",
                            half_even_percent(F.col("count"), F.sum("count").over(all_types))
                            .alias("percentage"),
                            F.lit(0).alias("is_total"))
    total_row = total.select(F.lit(TOTAL).alias("error_type"), "count",
                             F.lit(None).cast("timestamp").alias("first_failed_at"),
                             F.when(F.col("count") > 0, F.lit(100.0)).otherwise(F.lit(0.0)).alias("percentage"),
                             F.lit(1).alias("is_total"))
    order = Window.orderBy("is_total", F.desc("count"), F.asc_nulls_last("first_failed_at"), "error_type")
    return (typed.unionByName(total_row)
            .select(F.row_number().over(order).cast("int").alias("position"),
                    "error_type", "count", "percentage"))
