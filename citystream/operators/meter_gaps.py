"""Missing hourly meter readings and estimates of their consumption.

One meter can send a large share of all readings, so nothing is gathered per
meter: the reading before each one is a running maximum over hour chunks, and
the exact median is found among the few values that a sketch leaves open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citystream.functions.timestamps import utc_date
from citystream.operators.energy import complete_readings
from citystream.operators.scan import MAX, running, time_chunk
from citystream.sources.staging import stage

HOUR_MICROS = 3_600_000_000
#: Relative rank error of the median's sketch is 1 / SKETCH; the exact median is looked for within SPREAD of it.
SKETCH, SPREAD = 10_000, 0.0005


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median``: the exact median per key, the mean of the middle two values if their number is even."""
    bounds = (rows.groupBy(key).agg(F.count(value).alias("n"),
                                    F.percentile_approx(value, [0.5 - SPREAD, 0.5 + SPREAD], SKETCH).alias("range"))
              .select(key, "n", F.col("range")[0].alias("low"), F.col("range")[1].alias("high")))
    # Values below the range are counted together, those within it one by one, those above it not at all.
    counts = (rows.join(bounds, key).where(F.col(value) <= F.col("high"))
              .groupBy(key, "n", F.when(F.col(value) >= F.col("low"), F.col(value)).alias("v"))
              .agg(F.count(F.lit(1)).alias("times")))
    last = F.sum("times").over(Window.partitionBy(key).orderBy(F.col("v").asc_nulls_first()))
    placed = counts.withColumn("last", last)

    def half(rank):
        return F.when((F.col("last") >= rank) & (F.col("last") - F.col("times") < rank), F.col("v") / 2).otherwise(0.0)

    return placed.groupBy(key).agg(F.sum(half(F.floor((F.col("n") + 1) / 2)) + half(F.floor(F.col("n") / 2) + 1)).alias("median"))


def missing_readings(meters: DataFrame) -> DataFrame:
    """One row for each hourly reading that a meter should have sent between two others.

    Readings that are n hours apart, rounded, have n - 1 missing ones between
    them.  Each is estimated as the meter's median reading and belongs to the
    ward of the reading before the gap.
    """
    order = ["event_time", "seq", "msg_partition"]
    rows = stage(complete_readings(meters).where(F.col("meter_id").isNotNull())
                 .select("meter_id", *order, "ward_id", "kwh_reading",
                         time_chunk(F.unix_millis("event_time"), 24 * 3_600_000).alias("_chunk")), "hourly-readings")
    linked = running(rows, ["meter_id"], "_chunk", order, {"before": (MAX, F.struct(*order, "ward_id"))}, inclusive=False)
    apart = F.unix_micros("event_time") - F.unix_micros("before.event_time")
    hours = F.floor((apart + HOUR_MICROS // 2) / HOUR_MICROS)
    gaps = (linked.withColumn("hours", hours).where("hours > 1")
            .select("meter_id", "before.ward_id", F.unix_micros("before.event_time").alias("since"),
                    F.explode(F.sequence(F.lit(1).cast("long"), F.col("hours") - 1)).alias("hour")))
    return (gaps.join(exact_medians(rows, "meter_id", "kwh_reading"), "meter_id")
            .select("meter_id", "ward_id", F.timestamp_micros(F.col("since") + F.col("hour") * HOUR_MICROS).alias("missing_at"),
                    F.col("median").alias("estimated_kwh")))


def completed_ward_days(meters: DataFrame, missing: DataFrame) -> DataFrame:
    """Measured and estimated energy per ward and UTC date, apart."""
    measured = complete_readings(meters).select("ward_id", utc_date("event_time").alias("date"),
                                                F.col("kwh_reading").alias("measured_kwh"), F.lit(None).cast("double").alias("estimated_kwh"))
    estimated = missing.select("ward_id", utc_date("missing_at").alias("date"), F.lit(None).cast("double").alias("measured_kwh"), "estimated_kwh")
    return (measured.unionByName(estimated).groupBy("ward_id", "date")
            .agg(F.count("measured_kwh").alias("readings"), F.count("estimated_kwh").alias("missing"),
                 F.coalesce(F.sum("measured_kwh"), F.lit(0.0)).alias("measured_kwh"),
                 F.coalesce(F.sum("estimated_kwh"), F.lit(0.0)).alias("estimated_kwh")))
