"""Missing meter readings, replayed bus positions and past route schedules, worked by hand (all rows are made up)."""

import random
import statistics

from pyspark.sql import functions as F

from citystream.operators import meter_gaps, routes

DAY = "2026-05-04"


def test_exact_medians(spark):
    rng = random.Random(3)
    values = {"even": [1.0, 4.0], "odd": [3.0, 1.0, 2.0], "same": [2.5] * 40 + [7.0], "one": [-1.0],
              "many": [rng.random() for _ in range(30_001)], "mixed": [rng.choice([0.0, 1.0, rng.random()]) for _ in range(5_000)]}
    rows = spark.createDataFrame([(key, value) for key, own in values.items() for value in own], "meter string, kwh double")
    got = {row.meter: row.median for row in meter_gaps.exact_medians(rows, "meter", "kwh").collect()}
    assert got == {key: statistics.median(own) for key, own in values.items()}


METERS = """
    SELECT meter AS meter_id, ward AS ward_id, kwh AS kwh_reading, 230D AS voltage, 0.9D AS power_factor, 0 AS msg_partition,
           seq, timestamp(concat('2026-05-04 ', at)) AS event_time
    FROM VALUES ('M', 'W1', 1D, 0L, '10:05:00'), ('M', 'W2', 4D, 1L, '13:04:00'), ('M', 'W2', 5D, 2L, '14:33:59'),
                ('M', 'W2', 9D, 3L, '16:03:59'), ('M', 'W2', NULL, 4L, '17:00:00'), ('N', 'W1', 2D, 5L, '10:00:00'),
                ('N', 'W1', 3D, 6L, '10:00:00'), (NULL, 'W1', 3D, 7L, '20:00:00') AS t(meter, ward, kwh, seq, at)"""


def test_missing_readings(spark):
    meters = spark.sql(METERS)
    missing = meter_gaps.missing_readings(meters)
    # 2 h 59 min is three hours; 1 h 29 min 59 s is one, and an hour and a half is two.
    assert sorted((r.meter_id, r.ward_id, str(r.missing_at)[11:], r.estimated_kwh) for r in missing.withColumn(
        "missing_at", F.date_format("missing_at", "yyyy-MM-dd HH:mm:ss")).collect()) == [
        ("M", "W1", "11:05:00", 4.5), ("M", "W1", "12:05:00", 4.5), ("M", "W2", "15:33:59", 4.5)]
    days = {r.ward_id: (r.readings, r.missing, r.measured_kwh, r.estimated_kwh)
            for r in meter_gaps.completed_ward_days(meters, missing).collect()}
    assert days == {"W1": (4, 2, 9.0, 9.0), "W2": (3, 1, 18.0, 4.5)}


def test_past_schedules(spark):
    seed = spark.createDataFrame([("R1", "a", "t", "08:00:00"), ("R2", "b", None, "09:00:00")],
                                 "route_id string, route_name string, terminal string, scheduled_arrival_time string")
    changes = spark.sql("""
        SELECT key AS msg_key, 0 AS msg_partition, seq, timestamp(concat('2026-05-04 ', at)) AS ingested_at, usable,
               name AS route_name, terminal, '08:00:00' AS scheduled_arrival_time
        FROM VALUES ('R1', 1L, '10:00:00', true, 'a', 't'), ('R1', 2L, '12:00:00', true, 'c', 't'), ('R1', 3L, '12:30:00', false, 'x', 't'),
                    ('R1', 4L, '11:00:00', true, 'c', NULL), ('R1', 5L, '13:00:00', true, 'c', NULL),
                    ('R3', 6L, '14:00:00', true, NULL, NULL) AS t(key, seq, at, usable, name, terminal)""")
    hour = lambda name: F.date_format(name, "HH").alias(name)
    rows = routes.schedule_history(seed, changes).select("route_key", "version", "route_name", "terminal", hour("valid_from"), hour("valid_to"))
    assert sorted(map(tuple, rows.collect())) == [
        ("R1", 1, "a", "t", None, "12"), ("R1", 2, "c", "t", "12", "12"), ("R1", 3, "c", None, "12", None),
        ("R2", 1, "b", None, None, None), ("R3", 1, None, None, "14", None)]
