"""Route file table, changelog decoding, latest route table and enrichment."""

import json


from citystream.operators import enrich as En
from citystream.operators import routes as R
from tests.conftest import messages

FILE_SCHEMA = "line_no int, route_id string, route_name string, terminal string, scheduled_arrival_time string"
BUS_SCHEMA = ("msg_partition int, seq bigint, msg_key string, bus_id string, route_id string, lat double, "
              "lon double, speed_kmh double, occupancy_pct double, event_time timestamp")


def route(rid, name="N", terminal="T", arrival="08:00:00"):
    return {"route_id": rid, "route_name": name, "terminal": terminal, "scheduled_arrival_time": arrival}


def test_file_table_later_line_wins(spark):
    rows = [(2, "R1", "First", " Pad ", "08:00:00"), (3, "R2", "", "T", "09:00:00"), (4, "R1", "Second", "X", "10:00:00"),
            (5, None, "orphan", "T", "11:00:00")]
    got = {r.route_id: r for r in R.route_file_table(spark.createDataFrame(rows, FILE_SCHEMA)).collect()}
    assert set(got) == {"R1", "R2"}
    assert got["R1"].route_name == "Second" and got["R1"].line_no == 4
    assert got["R2"].route_name == "" and got["R2"].line_no == 3


def test_changelog_decode_and_latest(spark):
    log = messages(spark, [
        (0, 0, "R1", route("R1", "upserted"), "2026-05-04T00:00:00Z"),
        (1, 0, "R1", None, "2026-05-04T00:00:01Z"),
        (2, 0, "", route("R1", "empty key"), "2026-05-04T00:00:02Z"),
        (3, 0, "R3", route("R9", None), "2026-05-04T00:00:03Z"),
        (4, 0, "R4", "{bad", "2026-05-04T00:00:04Z"),
        (5, 0, "R5", {"route_id": 5, "route_name": {"a": 1}, "terminal": None}, "2026-05-04T00:00:05Z"),
        (0, 1, "R6", route("R6", "p1"), "2026-05-04T00:00:06Z"),
        (0, 2, "R6", route("R6", "p2"), "2026-05-04T00:00:07Z"),
    ])
    changes = R.decode_changelog(log)
    by_seq = {(r.msg_partition, r.seq): r for r in changes.collect()}
    assert by_seq[(0, 1)].tombstone and not by_seq[(0, 1)].usable
    assert not by_seq[(0, 2)].usable and not by_seq[(0, 4)].usable
    five = by_seq[(0, 5)]
    assert five.route_id == "5" and json.loads(five.route_name) == {"a": 1} and five.terminal is None
    assert five.scheduled_arrival_time is None
    seed = spark.createDataFrame([("R1", "seeded", "T", "07:00:00", 2), ("R2", "only seed", "T", "07:30:00", 3)],
                                 "route_id string, route_name string, terminal string, scheduled_arrival_time string, line_no int")
    table = {r.route_key: r for r in R.latest_routes(seed, changes).collect()}
    assert table["R1"].route_name == "upserted" and table["R1"].source == "log" and table["R1"].seq == 0
    assert table["R2"].source == "seed" and table["R2"].seq is None
    assert table["R3"].route_name is None and table["R3"].source == "log"
    assert "R9" not in table and "" not in table and "R4" not in table
    assert table["R6"].route_name == "p2"


def test_publish_messages(spark):
    table = spark.createDataFrame([("R1", None, "T", "08:00:00", 2)], FILE_SCHEMA.replace("line_no int, ", "") + ", line_no int")
    row = R.publish_messages(table).first()
    assert row.key == "R1"
    assert row.value == '{"route_id":"R1","route_name":null,"scheduled_arrival_time":"08:00:00","terminal":"T"}'


def test_enrichment_keys_and_matches(spark):
    buses = spark.createDataFrame([
        (0, 0, "R1", "B1", "R1", 1.0, 2.0, 10.0, 50.0, None),
        (0, 1, "R1", "B2", "R2", 1.0, 2.0, 10.0, 50.0, None),
        (0, 2, "", "B3", "R999", 1.0, 2.0, 10.0, 50.0, None),
        (0, 3, None, "B4", "R7", 1.0, 2.0, 10.0, 50.0, None),
    ], BUS_SCHEMA)
    routes = spark.createDataFrame([("R1", "One", "T1", "08:00:00", "seed", None), ("R7", None, "T7", "09:00:00", "log", 3)],
                                   "route_key string, route_name string, terminal string, scheduled_arrival_time string, "
                                   "source string, seq bigint")
    got = {r.seq: r for r in En.enrich(buses, routes).collect()}
    assert len(got) == 4
    assert got[0].schedule_match and got[0].route_name == "One"
    assert got[1].join_key == "R1" and got[1].route_id == "R2" and got[1].schedule_match
    assert got[2].join_key == "R999" and not got[2].schedule_match and got[2].terminal is None
    assert got[3].schedule_match and got[3].route_name is None and got[3].terminal == "T7"


def test_enriched_message_keeps_payload_fields(spark):
    payload = json.dumps({"bus_id": "B1", "route_id": "R1", "extra": {"x": [1, 2]}, "route_name": "stale"})
    df = spark.createDataFrame([("R1", payload, "08:00:00", "One", None, True)],
                               "join_key string, payload string, scheduled_arrival_time string, route_name string, "
                               "terminal string, schedule_match boolean")
    row = En.enriched_messages(df).first()
    value = json.loads(row.value)
    assert row.key == "R1"
    assert value == {"bus_id": "B1", "route_id": "R1", "extra": {"x": [1, 2]}, "route_name": "One",
                     "scheduled_arrival_time": "08:00:00", "terminal": None, "schedule_match": True}
