"""Consumer lag jobs, message encoders and report writers."""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from citystream.operators import lag as L
from citystream.operators.incidents import incident_feed, incident_messages
from tests.conftest import ts

OFFSETS = "sampled_at timestamp, consumer_group string, topic string, partition_id int, log_end bigint, committed bigint"


def _offsets(spark, rows):
    return spark.createDataFrame([(ts(a), g, "t", p, e, c) for a, g, p, e, c in rows], OFFSETS)


def test_lag_rules(spark):
    rows = [("2026-05-04T00:00:00Z", "hi", 0, 100, 90), ("2026-05-04T00:00:00Z", "hi", 1, 50, None),
            ("2026-05-04T00:00:00Z", "hi", 1, 50, None), ("2026-05-04T00:00:00Z", "hi", 2, 40, 45),
            ("2026-05-04T00:00:00Z", "lo", 0, 100, None), ("2026-05-04T00:00:05Z", "hi", 0, 120, 100),
            ("2026-05-04T00:00:05Z", "lo", 0, 120, 20), ("2026-05-04T00:00:10Z", "lo", 0, 130, 30)]
    offsets = _offsets(spark, rows)
    lag = L.consumer_lag(offsets)
    got = {(r.sampled_at.strftime("%S"), r.consumer_group): r.total_lag for r in lag.collect()}
    assert got == {("00", "hi"): 10, ("00", "lo"): 0, ("05", "hi"): 20, ("05", "lo"): 100, ("10", "lo"): 100}
    pivot = L.consumer_lag_pivot(lag, "hi", "lo").orderBy("position").collect()
    assert {r.run for r in pivot} == {""}
    assert [(r.position, r.lag_a, r.lag_b) for r in pivot] == [(1, 10, 0), (2, 20, 100), (3, None, 100)]
    summary = {r.consumer_group: r for r in L.consumer_lag_summary(lag).collect()}
    assert (summary["lo"].samples, summary["lo"].max_lag, summary["lo"].final_lag) == (3, 100, 100)
    assert abs(summary["lo"].mean_lag - 200 / 3) < 1e-9
    latest = {(r.consumer_group, r.partition_id): r for r in L.partition_lag_latest(offsets).collect()}
    assert latest[("hi", 2)].lag == -5 and latest[("hi", 1)].lag is None and latest[("hi", 0)].lag == 20


def test_pivot_keeps_runs_apart(spark):
    rows = [(f"2026-05-04T00:{m:02d}:00Z", f"{g}{run}", 0, 100 + run, 50) for m in range(5) for g in ("a-", "b-")
            for run in (1, 2) if (m, g, run) != (3, "b-", 2)]
    lag = L.consumer_lag(_offsets(spark, rows + [("2026-05-04T00:00:00Z", "other", 0, 9, 1)]))
    pivot = L.consumer_lag_pivot(lag, "a-", "b-").orderBy("run", "position").collect()
    assert [(r.run, r.position, r.lag_a, r.lag_b) for r in pivot] == [
        (str(run), m + 1, 50 + run, None if (m, run) == (3, 2) else 50 + run) for run in (1, 2) for m in range(5)]


def test_incident_shape_and_messages(spark):
    aqi = spark.createDataFrame([(0, 1, "S1", None, ts("2026-05-04T10:00:00Z"), 325.0)],
                                "msg_partition int, seq bigint, sensor_id string, zone string, event_time timestamp, aqi double")
    grid = spark.createDataFrame([(0, 2, "J1", "NORTH", ts("2026-05-04T10:00:03Z"), 215.0)],
                                 "msg_partition int, seq bigint, junction_id string, zone string, event_time timestamp, avg_wait_sec double")
    bunch = spark.createDataFrame([("R101", "B1", "B2", ts("2026-05-04T09:59:00Z"), 55.6)],
                                  "route_id string, bus_id_1 string, bus_id_2 string, event_time timestamp, distance_metres double")
    clock = F.lit(ts("2026-05-04T10:00:02Z")).cast("timestamp")
    feed = incident_feed(aqi, grid, bunch, clock=clock)
    rows = {r.incident_type: r for r in feed.collect()}
    assert rows["TRAFFIC_GRIDLOCK"].detection_latency_ms == 0
    assert rows["AQI_EMERGENCY"].detection_latency_ms == 2000 and rows["AQI_EMERGENCY"].details.threshold == 300
    assert rows["BUS_BUNCHING"].zone is None and rows["BUS_BUNCHING"].details.duration_seconds == 300
    msgs = {json.loads(r.value)["incident_type"]: json.loads(r.value) for r in incident_messages(feed).collect()}
    assert msgs["AQI_EMERGENCY"]["details"] == {"aqi": 325.0, "threshold": 300}
    assert msgs["TRAFFIC_GRIDLOCK"]["details"] == {"avg_wait_sec": 215.0, "consecutive_cycles": 3}
    assert msgs["BUS_BUNCHING"]["zone"] is None and set(msgs["BUS_BUNCHING"]["details"]) == {
        "bus_id_1", "bus_id_2", "route_id", "distance_metres", "duration_seconds"}
