"""Recovery of rejected readings whose only faults are in how a value was written.

Two faults can be mended without guessing: a measure sent as text, and a time
sent as epoch milliseconds.  The repaired payload goes through the same
validation rules as any other message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.functions import jsonfields as J
from citystream.functions.timestamps import iso_millis_text
from citystream.operators.decode import DOUBLE, FIELDS, computed_once
from citystream.operators.validate import with_errors
from citystream.sources.messages import Topic

# A number written as text: digits, optionally a leading minus and a decimal point between digits.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# Zeros that JSON does not allow before a number.
LEADING_ZEROS = r"^(-?)0+(?=[0-9])"
LAST_EPOCH_MILLIS = 9_999_999_999_999


def _repaired(name: Column, value: Column, measures: list[str]) -> Column:
    text = F.when(J.json_type(value) == "STRING", F.variant_get(value, "$", "string"))
    millis = F.when(J.json_type(value) == "BIGINT", F.variant_get(value, "$", "bigint"))
    number = F.try_parse_json(F.regexp_replace(text, LEADING_ZEROS, "$1"))
    return (F.when(name.isin(measures) & text.rlike(NUMBER_TEXT), number)
            .when((name == "timestamp") & millis.between(0, LAST_EPOCH_MILLIS),
                  iso_millis_text(F.timestamp_millis(millis)).cast("variant"))
            .otherwise(value))


def remediate(messages: DataFrame, topic: Topic) -> DataFrame:
    """Every rejected message with its repaired payload and the error types that remain.

    A payload that is no JSON object stays as it is and is never recovered.
    """
    measures = [name for name, kind in FIELDS[topic.name] if kind == DOUBLE]
    rejected = with_errors(messages, topic).where(F.size("errors") > 0)
    fields = F.variant_get("_json", "$", "map<string,variant>")
    repaired = F.to_json(F.transform_values(fields, lambda name, value: _repaired(name, value, measures)))
    payload = F.when(F.col("_is_object"), repaired).otherwise(F.col("payload"))
    mended = (computed_once(rejected.select("msg_offset", "msg_partition", "msg_key", "ingested_at",
                                            payload.alias("payload")), ["payload"]).distinct())
    return (with_errors(mended, topic)
            .select(F.lit(topic.name).alias("original_topic"), "msg_partition", F.col("msg_offset").alias("seq"),
                    (F.size("errors") == 0).alias("recovered"),
                    F.col("errors.error_type").alias("remaining_errors"), F.col("payload").alias("event"),
                    "msg_key", "ingested_at"))


def recovered_messages(remediated: DataFrame, topic: Topic) -> DataFrame:
    """The recovered readings of a topic in the shape they landed in, ready to decode."""
    return (remediated.where(F.col("recovered") & (F.col("original_topic") == topic.name))
            .select(F.col("seq").alias("msg_offset"), "msg_partition", "msg_key", F.col("event").alias("payload"),
                    "ingested_at"))
