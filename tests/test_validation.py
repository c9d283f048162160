"""Validation rules, routing to clean and dead-letter tables, and the DLQ report."""

import json

from pyspark.sql import functions as F

from citystream.operators import quality as Q
from citystream.operators import validate as V
from citystream.plans import quality
from citystream.sources.messages import AIR_QUALITY, BUS_GPS
from tests.conftest import messages, sequential

# The lowest reading that every rule still accepts.
AIR = {"sensor_id": "S", "zone": "Z", "pm25": 0, "pm10": 0, "no2": 0, "aqi": 0, "timestamp": "2026-05-04"}
BUS = {"bus_id": "B", "route_id": "R", "lat": -90, "lon": -180, "speed_kmh": 0, "occupancy_pct": 0,
       "timestamp": "2026-05-04"}


def air(**changes):
    record = dict(AIR)
    for k, v in changes.items():
        if v is ...:
            record.pop(k)
        else:
            record[k] = v
    return record


def bus(**changes):
    record = dict(BUS)
    for k, v in changes.items():
        if v is ...:
            record.pop(k)
        else:
            record[k] = v
    return record


def error_lists(spark, payloads, topic):
    log = sequential(spark, payloads)
    rows = V.validate(log, topic).orderBy("seq").collect()
    return [[(e.error_type, e.error_reason) for e in r.errors] for r in rows]


def test_air_rules(spark):
    payloads = [
        air(), air(aqi=None), air(aqi=501), air(aqi=0), air(aqi=500), air(zone=None),
        air(aqi="12"), air(aqi=True), air(zone=..., aqi=900), air(pm25=-1, no2=None),
        air(timestamp="2026"), air(timestamp="10:00:00"), air(timestamp="2026-02-30T00:00:00Z"),
        air(timestamp=1746352800000), air(aqi=-3, pm10="5"),
        '{"aqi":79,"no2":44.8', "[]", '""',
    ]
    got = error_lists(spark, payloads, AIR_QUALITY)
    out_of_range = ("AQI_OUT_OF_RANGE", "AQI must be between 0 and 500")
    bad_ts = ("INVALID_TIMESTAMP", "timestamp must be ISO-8601")
    all_missing = [("MISSING_FIELD", "Missing fields: sensor_id, zone, pm25, pm10, no2, aqi, timestamp")]
    assert got[0] == []
    assert got[1] == [("NULL_AQI", "AQI value is null")]
    assert got[2] == [out_of_range]
    assert got[3] == [] and got[4] == [] and got[5] == []
    assert got[6] == [out_of_range] and got[7] == [out_of_range]
    assert got[8] == [("MISSING_FIELD", "Missing fields: zone")]
    assert got[9] == [("POLLUTANT_OUT_OF_RANGE", "pm25 must be non-negative"),
                      ("POLLUTANT_OUT_OF_RANGE", "no2 must be non-negative")]
    assert got[10] == [bad_ts] and got[11] == [bad_ts] and got[12] == [bad_ts] and got[13] == [bad_ts]
    assert got[14] == [out_of_range, ("POLLUTANT_OUT_OF_RANGE", "pm10 must be non-negative")]
    assert got[15] == all_missing and got[16] == all_missing and got[17] == all_missing


def test_bus_rules(spark):
    payloads = [bus(), bus(lat=91), bus(route_id=...), bus(lat=91, lon=181), bus(speed_kmh=161),
                bus(speed_kmh="30"), bus(occupancy_pct=None), bus(lat=None), bus(lat=-90, lon=180, speed_kmh=0,
                                                                                  occupancy_pct=100)]
    got = error_lists(spark, payloads, BUS_GPS)
    lat_err = ("IMPOSSIBLE_GPS", "Latitude must be between -90 and 90")
    assert got[0] == []
    assert got[1] == [lat_err]
    assert got[2] == [("MISSING_FIELD", "Missing fields: route_id")]
    assert got[3] == [lat_err, ("IMPOSSIBLE_GPS", "Longitude must be between -180 and 180")]
    assert got[4] == [("SPEED_OUT_OF_RANGE", "speed_kmh must be between 0 and 160")]
    assert got[5] == [("SPEED_OUT_OF_RANGE", "speed_kmh must be between 0 and 160")]
    assert got[6] == [("OCCUPANCY_OUT_OF_RANGE", "occupancy_pct must be between 0 and 100")]
    assert got[7] == [lat_err]
    assert got[8] == []


def test_routing_laws(spark):
    # A valid message landed twice, a valid message re-sent (new offset), and broken ones.
    rows = [
        (0, 0, "AQ-1", air(), "2026-05-04T00:00:00Z"),
        (0, 0, "AQ-1", air(), "2026-05-04T00:00:00Z"),
        (1, 0, "AQ-1", air(), "2026-05-04T00:00:01Z"),
        (2, 0, "AQ-1", air(aqi=None, pm25=-2), "2026-05-04T00:00:02Z"),
        (2, 0, "AQ-1", air(aqi=None, pm25=-2), "2026-05-04T00:00:02Z"),
        (0, 1, None, "{broken", "2026-05-04T00:00:03Z"),
    ]
    log = messages(spark, rows)
    clean = Q.clean(log, AIR_QUALITY)
    dlq = Q.dlq_envelopes(log, AIR_QUALITY)
    assert clean.count() == 2
    assert sorted(r.seq for r in clean.collect()) == [0, 1]
    envelopes = dlq.orderBy("msg_partition", "seq", "error_index").collect()
    assert [(e.msg_partition, e.seq, e.error_index, e.error_type) for e in envelopes] == [
        (0, 2, 0, "NULL_AQI"), (0, 2, 1, "POLLUTANT_OUT_OF_RANGE"), (1, 0, 0, "MISSING_FIELD")]
    assert envelopes[2].event == "{broken" and envelopes[2].original_key is None
    assert envelopes[0].original_topic == "city.air_quality"
    rec = Q.reconciliation(log, AIR_QUALITY).first()
    assert (rec.messages, rec.valid, rec.rejected, rec.dlq_rows) == (4, 2, 2, 3)


def test_clean_keeps_decoded_values(spark):
    log = sequential(spark, [air(zone="central ", aqi=201.5)])
    row = Q.clean(log, AIR_QUALITY).first()
    assert row.zone == "central " and row.aqi == 201.5 and row.sensor_id == "S"


def _envelopes(spark, counts):
    rows = []
    seq = 0
    for error_type, n in counts:
        for _ in range(n):
            rows.append(("city.air_quality", 0, seq, 0, None, error_type, "r", None, "{}"))
            seq += 1
    schema = ("original_topic string, msg_partition int, seq bigint, error_index int, original_key string, "
              "error_type string, error_reason string, failed_at timestamp, event string")
    return spark.createDataFrame(rows, schema)


def test_dlq_distribution_shares(spark):
    # Of 800, one is 0.125% and three are 0.375%: halves go to the even digit.
    env = _envelopes(spark, [("NULL_AQI", 796), ("IMPOSSIBLE_GPS", 1), ("AQI_OUT_OF_RANGE", 3)])
    env = env.withColumn("failed_at", F.timestamp_seconds(F.col("seq")))
    rows = Q.dlq_distribution(env).orderBy("position").collect()
    assert [(r.error_type, r["count"], r.percentage) for r in rows] == [
        ("NULL_AQI", 796, 99.5), ("AQI_OUT_OF_RANGE", 3, 0.38), ("IMPOSSIBLE_GPS", 1, 0.12), ("TOTAL", 800, 100.0)]


def test_dlq_distribution_empty_and_half_even(spark):
    empty = _envelopes(spark, [])
    rows = Q.dlq_distribution(empty).collect()
    assert [(r.position, r.error_type, r["count"], r.percentage) for r in rows] == [(1, "TOTAL", 0, 0.0)]
    # 1 of 8 is exactly 12.5%; 1 of 1600 is 0.0625% -> 0.06 (half-even); 3 of 1600 is 0.1875% -> 0.19.
    env = _envelopes(spark, [("A", 1), ("B", 3), (None, 1596)])
    env = env.withColumn("failed_at", F.timestamp_seconds(F.col("seq")))
    got = {r.error_type: r.percentage for r in Q.dlq_distribution(env).collect()}
    assert got["A"] == 0.06 and got["B"] == 0.19 and got["UNKNOWN"] == 99.75 and got["TOTAL"] == 100.0


def test_payload_must_be_one_object(spark):
    """Made-up payloads with something after the object."""
    good = json.dumps(BUS)
    payloads = [good, f" {good} ", f"{good} x", good + good, f"{good},{good}", f'{good},"end of payload"', f"[{good}]"]
    assert [errors == [] for errors in error_lists(spark, payloads, BUS_GPS)] == [True, True, *[False] * 5]


def test_objects_with_a_repeated_key_are_objects(spark, tmp_path):
    """A made-up reading that names its AQI twice is read like any other; the last value counts."""
    reading = ('{"sensor_id": "S", "zone": "Z", "pm25": 1, "pm10": 1, "no2": 1, "aqi": 900, "aqi": 90, '
               '"timestamp": "2026-05-04T08:00:00Z"}')
    messages(spark, [(0, 0, "S", reading, "2026-05-04T08:00:00Z")]).write.parquet(str(tmp_path / "air_quality_msgs.parquet"))
    assert [row.errors for row in quality.validate_air_quality(spark, str(tmp_path)).collect()] == [[]]
    assert [row.aqi for row in quality.decode_air_quality(spark, str(tmp_path)).collect()] == [90.0]
