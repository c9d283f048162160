"""Live jobs: message sinks, jobs side by side, counts of dropped rows, restarts."""

import json
import os
import tempfile
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citystream.operators import routes as R
from citystream.sources.messages import SMART_METERS
from citystream.streaming import routes as SR
from tests.test_streaming import T0, iso, write_landed


def meter(i, t, ward="W1", kwh=1.0):
    return (i, 0, "M", {"meter_id": "M", "ward_id": ward, "kwh_reading": kwh, "voltage": 230, "power_factor": 1,
                        "timestamp": iso(t)}, t)


class Collected:
    """A sink of its own kind: keeps the messages it is given."""

    def __init__(self):
        self.messages = []

    def __call__(self, messages, batch_id):
        assert messages.columns == ["key", "value"]
        self.messages += [(batch_id, row.key, json.loads(row.value)) for row in messages.collect()]


@pytest.fixture(scope="module")
def city(spark):
    """One hour of every topic, made up for the tests: one hazardous sensor, one blocked junction, two buses together."""
    folder = tempfile.mkdtemp(prefix="run-")
    air = [(i, 0, "S", {"sensor_id": "S", "zone": "EAST", "pm25": 1, "pm10": 1, "no2": 1, "aqi": 310 if i else None,
                        "timestamp": iso(T0 + timedelta(minutes=i))}, T0) for i in range(3)]
    signals = [(i, 0, "J", {"junction_id": "J", "zone": "EAST", "vehicle_count": 9, "avg_wait_sec": 200,
                            "signal_phase": "NS", "timestamp": iso(T0 + timedelta(minutes=2 * i))}, T0) for i in range(4)]
    buses = [(i, 0, "R1", {"bus_id": f"B{i % 2}", "route_id": "R1", "lat": 12.97, "lon": 77.59 + i % 2 / 10_000,
                           "speed_kmh": 9, "occupancy_pct": 5, "timestamp": iso(T0 + timedelta(seconds=20 * i))}, T0)
             for i in range(30)]
    write_landed(folder, "air_quality_msgs", [air])
    write_landed(folder, "traffic_signal_msgs", [signals])
    write_landed(folder, "bus_gps_msgs", [buses[:20], buses[20:]])
    write_landed(folder, "smart_meter_msgs", [[meter(0, T0)], [meter(1, T0 + timedelta(minutes=1), kwh=2.5)]])
    write_landed(folder, "route_schedule_msgs", [[(0, 0, "R1", {"route_id": "R1", "route_name": "Ring", "terminal": "T",
                                                                "scheduled_arrival_time": "09:00:00"}, T0)]])
    pq.write_table(pa.table({"line_no": pa.array([2], pa.int32()), "route_id": ["R1"], "route_name": ["old"],
                             "terminal": ["T"], "scheduled_arrival_time": ["08:00:00"]}),
                   os.path.join(folder, "route_schedule_file.parquet"))
    pq.write_table(pa.table({"zone": ["EAST"], "zone_name": ["East"], "population": pa.array([10], pa.int32()),
                             "number_of_schools": pa.array([1], pa.int32())}), os.path.join(folder, "zone_profile.parquet"))
    return folder


def test_enrichment_decodes_an_unchanged_changelog_once(spark, city, monkeypatch):
    decoded = []
    decode = R.decode_changelog
    monkeypatch.setattr(R, "decode_changelog", lambda log: decoded.append(1) or decode(log))
    run = SR.run_enrichment_stream(spark, city, max_files_per_trigger=1)
    assert run.batches == 2 and len(decoded) == 1
