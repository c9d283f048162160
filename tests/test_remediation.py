"""Repair of rejected readings, and their return to the clean tables (all readings are made up)."""

import json

from citystream.operators.remediation import remediate
from citystream.plans.quality import publish_remediated, publish_validated
from citystream.sources.messages import AIR_QUALITY, BUS_GPS
from tests.conftest import sequential

AIR = {"sensor_id": "S-7", "zone": "DOCKS", "pm25": 8.5, "pm10": 20, "no2": 3, "aqi": 41,
       "timestamp": "2026-05-04T08:00:00Z"}
BUS = {"bus_id": "B-7", "route_id": "R1", "lat": 50.1, "lon": 8.6, "speed_kmh": 30, "occupancy_pct": 12,
       "timestamp": "2026-05-04T08:00:00Z"}


def _air(**changes):
    return AIR | changes


def test_only_the_two_faults_are_mended(spark):
    payloads = [
        _air(), _air(aqi="123"), _air(aqi="550"), _air(pm25="-1.50"), _air(no2="007"), _air(aqi=" 12"), _air(aqi="1e2"),
        _air(aqi="12\n"), _air(timestamp=1_777_881_600_000), _air(timestamp=12345678901234), _air(timestamp=-5),
        _air(aqi=None, pm10="4", sensor_id="12", note={"aqi": "5", "none": None}), {"aqi": "5"}, "[1]", "{broken", None]
    rows = {r.seq: r for r in remediate(sequential(spark, payloads), AIR_QUALITY).collect()}
    found = {seq: (r.recovered, list(r.remaining_errors)) for seq, r in rows.items()}
    assert found == {
        1: (True, []), 2: (False, ["AQI_OUT_OF_RANGE"]), 3: (False, ["POLLUTANT_OUT_OF_RANGE"]), 4: (True, []),
        5: (False, ["AQI_OUT_OF_RANGE"]), 6: (False, ["AQI_OUT_OF_RANGE"]), 7: (False, ["AQI_OUT_OF_RANGE"]),
        8: (True, []), 9: (False, ["INVALID_TIMESTAMP"]), 10: (False, ["INVALID_TIMESTAMP"]), 11: (False, ["NULL_AQI"]),
        12: (False, ["MISSING_FIELD"]), 13: (False, ["MISSING_FIELD"]), 14: (False, ["MISSING_FIELD"]),
        15: (False, ["MISSING_FIELD"])}
    assert json.loads(rows[1].event) == _air(aqi=123)
    assert json.loads(rows[4].event) == _air(no2=7)
    assert json.loads(rows[8].event)["timestamp"].startswith("2026-05-04T08:00:00")
    assert json.loads(rows[11].event) == payloads[11] | {"pm10": 4}
    assert (rows[13].event, rows[14].event, rows[15].event) == ("[1]", "{broken", None)


def test_recovered_readings_join_the_clean_tables_once(spark, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    sequential(spark, [_air(), _air(aqi="60"), _air(aqi=900)]).write.parquet(f"{landed}/{AIR_QUALITY.table}.parquet")
    sequential(spark, [BUS, BUS | {"lat": "50.2"}, BUS | {"lat": "95"}]).write.parquet(f"{landed}/{BUS_GPS.table}.parquet")
    publish_validated(spark, landed, out)
    for _ in range(2):
        publish_remediated(spark, landed, out)
        air = spark.read.parquet(f"{out}/air_quality_clean").orderBy("seq").collect()
        bus = spark.read.parquet(f"{out}/bus_gps_clean").orderBy("seq").collect()
        assert [(r.seq, r.aqi) for r in air] == [(0, 41.0), (1, 60.0)]
        assert [(r.seq, r.lat) for r in bus] == [(0, 50.1), (1, 50.2)]
