"""Summary jobs without reference SQL, against Python counts and exact JSON round trips."""

import json
import random
from collections import Counter
from datetime import timedelta
from citystream.operators import incidents as I
from tests.conftest import ts

T0 = ts("2026-05-04T22:00:00Z")


def _feed(spark, rows):
    schema = ("incident_type string, entity_id string, zone string, event_time timestamp, detected_at timestamp, "
              "detection_latency_ms bigint, details struct<aqi:double,threshold:int,avg_wait_sec:double,"
              "consecutive_cycles:int,bus_id_1:string,bus_id_2:string,route_id:string,distance_metres:double,"
              "duration_seconds:int>")
    return spark.createDataFrame(rows, schema)


def test_incident_counts_hourly_against_python(spark):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        kind = rng.choice(["AQI_EMERGENCY", "TRAFFIC_GRIDLOCK", "BUS_BUNCHING"])
        zone = rng.choice([None, "NORTH", "north", "NORTH "])
        when = T0 + timedelta(minutes=rng.randint(0, 300))
        rows.append((kind, "e", zone, when, when, 0, None))
    rows.append(rows[0])
    got = {(r.incident_type, r.zone, r.hour): r.incidents for r in I.incident_counts_hourly(_feed(spark, rows)).collect()}
    expected = Counter((k, z, w.replace(minute=0, second=0, microsecond=0, tzinfo=None)) for k, _, z, w, *_ in rows)
    assert {(k, z, h.replace(tzinfo=None)): n for (k, z, h), n in got.items()} == dict(expected)
    assert sum(got.values()) == len(rows)


def test_bunching_by_route_day_against_python(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(200):
        a, b = sorted(rng.sample(["B1", "B2", "B3", "B4"], 2))
        rows.append((rng.choice(["R1", "R2"]), a, b, T0 + timedelta(minutes=rng.randint(0, 240)), 50.0))
    rows.append(rows[3])
    alerts = spark.createDataFrame(rows, "route_id string, bus_id_1 string, bus_id_2 string, event_time timestamp, "
                                         "distance_metres double")
    got = {(r.route_id, str(r.date)): (r.alerts, r.pairs) for r in I.bunching_by_route_day(alerts).collect()}
    expected = {}
    for route, a, b, when, _ in rows:
        key = (route, str(when.date()))
        n, pairs = expected.get(key, (0, set()))
        expected[key] = (n + 1, pairs | {(a, b)})
    assert got == {k: (n, len(p)) for k, (n, p) in expected.items()}
