"""AQI emergencies, gridlock and the chunked scan, against row-by-row models."""

import random

from pyspark.sql import functions as F
from citystream.operators.scan import MAX, SUM, running

AIR_SCHEMA = "msg_partition int, seq bigint, sensor_id string, zone string, aqi double, event_time timestamp"
SIGNAL_SCHEMA = "msg_partition int, seq bigint, junction_id string, zone string, avg_wait_sec double, event_time timestamp"


def _air(spark, rows):
    data = [(p, s, sensor, "Z", aqi, None) for sensor, s, p, _, aqi in rows]
    df = spark.createDataFrame(data, AIR_SCHEMA)
    times = spark.createDataFrame([(p, s, t) for _, s, p, t, _ in rows], "msg_partition int, seq bigint, t long")
    return (df.drop("event_time").join(times, ["msg_partition", "seq"])
            .withColumn("event_time", F.timestamp_millis("t")).drop("t"))


def _signals(spark, rows):
    data = [(p, s, j, "Z", w, None) for j, s, p, w in rows]
    return spark.createDataFrame(data, SIGNAL_SCHEMA).withColumn("event_time", F.timestamp_seconds("seq"))


def test_running_matches_prefix_loop(spark):
    rng = random.Random(3)
    data = [(k, i, rng.choice([None, rng.randint(-50, 50)])) for k in ("a", "b", "c") for i in range(200)]
    df = spark.createDataFrame(data, "k string, i long, v long").withColumn("chunk", F.shiftright("i", 3))
    out = running(df, ["k"], "chunk", ["i"], {"mx": (MAX, F.col("v")), "sm": (SUM, F.col("v"))}, inclusive=False)
    got = {(r.k, r.i): (r.mx, r.sm) for r in out.collect()}
    for k in ("a", "b", "c"):
        mx, sm = None, 0
        for kk, i, v in data:
            if kk != k:
                continue
            assert got[(k, i)] == (mx, sm)
            if v is not None:
                mx = v if mx is None else max(mx, v)
                sm += v
