"""Streaming jobs against their batch forms, over input split into several micro-batches."""

import json
import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from citystream.plans import quality as PQ
from citystream.plans import routes as PR
from citystream.streaming import quality as SQ
from citystream.streaming import routes as SR
from citystream.streaming.runner import StreamRun, latest_per_key

T0 = datetime(2026, 5, 4, 8, 0, tzinfo=timezone.utc)
ARROW_SCHEMA = pa.schema([("msg_offset", pa.int64()), ("msg_partition", pa.int32()), ("msg_key", pa.string()),
                          ("payload", pa.string()), ("ingested_at", pa.timestamp("us", tz="UTC"))])


def write_landed(folder, table, batches, first=0):
    """Write each batch of (offset, partition, key, payload dict or text, ingested) rows as one file."""
    path = os.path.join(folder, f"{table}.parquet")
    os.makedirs(path, exist_ok=True)
    for i, rows in enumerate(batches, start=first):
        cols = list(zip(*rows)) if rows else [[] for _ in range(5)]
        payloads = [json.dumps(p) if isinstance(p, dict) else p for p in cols[3]]
        t = pa.table([pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int32()), pa.array(cols[2], pa.string()),
                      pa.array(payloads, pa.string()), pa.array(cols[4], pa.timestamp("us", tz="UTC"))],
                     schema=ARROW_SCHEMA)
        target = os.path.join(path, f"part-{i:03d}.parquet")
        pq.write_table(t, target)
        # The file source takes files in modification-time order; make it the offset order.
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def chunks(rows, n):
    size = (len(rows) + n - 1) // n
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def test_validation_stream_restart(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    air = []
    for i in range(60):
        t = T0 + timedelta(seconds=i)
        payload = {"sensor_id": "S", "zone": "Z", "pm25": 1, "pm10": 1, "no2": 1,
                   "aqi": None if i % 5 == 0 else 100, "timestamp": iso(t)}
        air.append((i, 0, "S", payload if i % 11 else "{oops", t))
    bus = [(i, 1, "R1", {"bus_id": "B", "route_id": "R1", "lat": 91 if i % 4 == 0 else 1.0, "lon": 2.0,
                         "speed_kmh": 10, "occupancy_pct": 5, "timestamp": iso(T0)}, T0) for i in range(40)]
    write_landed(folder, "air_quality_msgs", chunks(air, 2))
    write_landed(folder, "bus_gps_msgs", chunks(bus, 2))
    run = StreamRun.new(spark, "validation-test")
    SQ.run_validation_stream(spark, folder, run, max_files_per_trigger=1)
    write_landed(folder, "air_quality_msgs", [air[:5]], first=9)
    SQ.run_validation_stream(spark, folder, run, max_files_per_trigger=1)
    dlq = spark.read.parquet(run.path("dlq")).distinct()
    expected = PQ.dlq_envelopes(spark, folder)
    assert dlq.exceptAll(expected).count() == 0 and expected.exceptAll(dlq).count() == 0
    clean_air = spark.read.parquet(SQ.clean_table(run, SQ.AIR_QUALITY)).distinct()
    assert clean_air.exceptAll(PQ.air_quality_clean(spark, folder)).count() == 0
    assert clean_air.count() == PQ.air_quality_clean(spark, folder).count()


def test_route_merge_stream_split(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    pq.write_table(pa.table({"line_no": pa.array([2, 3], pa.int32()), "route_id": ["R1", "R2"],
                             "route_name": ["a", "b"], "terminal": ["t", "t"],
                             "scheduled_arrival_time": ["08:00:00", "09:00:00"]}),
                   os.path.join(folder, "route_schedule_file.parquet"))
    changes = []
    for i in range(30):
        rid = f"R{i % 4}"
        payload = None if i % 7 == 0 else {"route_id": rid, "route_name": f"n{i}", "terminal": "x",
                                           "scheduled_arrival_time": "10:00:00"}
        changes.append((i // 3, i % 3, rid if i % 9 else "", payload, T0 + timedelta(seconds=i)))
    write_landed(folder, "route_schedule_msgs", chunks(changes, 3))
    run = StreamRun.new(spark, "merge-test")
    SR.run_route_table_merge(spark, folder, run, max_files_per_trigger=1)
    local = run.path("route_table").replace("file:", "", 1)
    versions = [d for d in os.listdir(local) if d.startswith("v")]
    assert len(versions) == 3  # the seed version plus the two newest batch versions
    table = SR.current_table(spark, run)
    expected = PR.route_table_latest(spark, folder)
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0


def test_dlq_windows_stream_split(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rng = random.Random(6)
    air = []
    for i in range(200):
        t = T0 + timedelta(seconds=20 * i)
        bad = rng.choice([None, "aqi", "pm25", "both"])
        payload = {"sensor_id": "S", "zone": "Z", "pm25": -1 if bad in ("pm25", "both") else 1, "pm10": 1,
                   "no2": 1, "aqi": None if bad in ("aqi", "both") else 90, "timestamp": iso(t)}
        air.append((i, 0, "S", payload, t))
    air.append(air[7])
    write_landed(folder, "air_quality_msgs", chunks(air, 4))
    write_landed(folder, "bus_gps_msgs", [[(0, 0, "R1", "[]", T0)]])
    run = SQ.run_dlq_distribution_windows(spark, folder, max_files_per_trigger=1)
    emitted = spark.read.parquet(run.path("emitted")).drop("window_date")
    live = latest_per_key(emitted, ["window_start", "error_type"]).collect()
    got = {(r.window_start, r.error_type): (r["count"], r.percentage) for r in live}
    env = PQ.dlq_envelopes(spark, folder).withColumn("w", F.window("failed_at", "5 minutes").start)
    counts = {}
    for r in env.collect():
        counts.setdefault(r.w, {}).setdefault(r.error_type, 0)
        counts[r.w][r.error_type] += 1
    expected = {}
    for w, by_type in counts.items():
        total = sum(by_type.values())
        for t, n in by_type.items():
            expected[(w, t)] = (n, round(100 * n / total + 1e-12, 2))
        expected[(w, "TOTAL")] = (total, 100.0)
    assert set(got) == set(expected)
    for k, (n, pct) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - pct) <= 0.01


def test_enrichment_stream_reads_merged_route_table(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    pq.write_table(pa.table({"line_no": pa.array([2], pa.int32()), "route_id": ["R1"], "route_name": ["seeded"],
                             "terminal": ["t"], "scheduled_arrival_time": ["08:00:00"]}),
                   os.path.join(folder, "route_schedule_file.parquet"))
    write_landed(folder, "route_schedule_msgs", [[(0, 0, "R1", {"route_id": "R1", "route_name": "updated",
                                                                "terminal": "t", "scheduled_arrival_time": "09:00:00"},
                                                   T0)]])
    write_landed(folder, "bus_gps_msgs", [[(0, 0, "R1", {"bus_id": "B1", "route_id": "R1", "lat": 1.0, "lon": 2.0,
                                                         "speed_kmh": 10, "occupancy_pct": 5, "timestamp": iso(T0)}, T0),
                                           (1, 0, "R2", {"bus_id": "B2", "route_id": "R2", "lat": 1.0, "lon": 2.0,
                                                         "speed_kmh": 10, "occupancy_pct": 5, "timestamp": iso(T0)}, T0)]])
    routes = SR.run_route_table_merge(spark, folder)
    run = SR.run_enrichment_stream(spark, folder, route_table=routes)
    rows = {r.bus_id: r for r in spark.read.parquet(run.path("enriched")).collect()}
    assert rows["B1"].route_name == "updated" and rows["B1"].schedule_match
    assert not rows["B2"].schedule_match and rows["B2"].route_name is None
