"""Hand-worked cases of the reports on late, rejected and unmatched readings (all readings are made up)."""

from citystream.operators.enrich import unmatched_routes
from citystream.operators.lateness import arrivals, late_rows
from citystream.operators.quality import source_error_rates
from citystream.sources.messages import AIR_QUALITY
from tests.conftest import sequential


def test_rows_behind_the_watermark(spark):
    decoded = spark.sql("""
        SELECT timestamp(concat('2026-05-04 ', arrived)) AS ingested_at, part AS msg_partition, seq,
               timestamp(concat('2026-05-04 ', at)) AS event_time
        FROM VALUES ('10:00:00', 0, 0L, '10:00:00'), ('10:00:01', 0, 1L, '09:59:00'), ('10:00:02', 0, 2L, '09:58:59'),
                    ('10:00:03', 1, 0L, '11:00:00'), ('10:00:03', 0, 3L, '10:00:00'), ('10:00:04', 0, 4L, '10:30:00'),
                    ('10:00:05', 0, 5L, NULL) AS t(arrived, part, seq, at)""")
    # With a minute of delay: 09:59:00 is just in time, 09:58:59 one second late.  Of the two rows of 10:00:03,
    # partition 0 comes first, so only the last one misses 10:59:00, by 29 minutes.
    row = late_rows(arrivals(decoded, "t", 60)).first()
    assert (row["rows"], row.late_rows, row.max_lateness_seconds) == (6, 2, 29 * 60.0)


def test_error_rates_per_device(spark):
    good = {"sensor_id": "A", "zone": "Z", "pm25": 1, "pm10": 1, "no2": 1, "aqi": 5, "timestamp": "2026-05-04T08:00:00Z"}
    payloads = [good, good, good | {"aqi": 501, "pm25": -1}, good | {"aqi": None}, good | {"sensor_id": "B"},
                good | {"sensor_id": 7}, "not json", None]
    landed = sequential(spark, payloads)
    rows = source_error_rates(landed.unionByName(landed.where("msg_offset = 2")), AIR_QUALITY, "sensor_id").collect()
    assert {r.source_id: (r.messages, r.rejected, r.rejected_share) for r in rows} == {
        "A": (4, 2, 0.5), "B": (1, 0, 0.0), None: (3, 2, 2 / 3)}


def test_routes_without_a_schedule(spark):
    enriched = spark.sql("""
        SELECT key AS join_key, bus AS bus_id, timestamp(concat('2026-05-04 ', at)) AS event_time, found AS schedule_match
        FROM VALUES ('R1', 'a', '08:00:00', true), ('R9', 'a', '09:00:00', false), ('R9', 'b', '07:00:00', false),
                    ('R9', 'b', '08:00:00', false), ('R8', NULL, '08:00:00', false) AS t(key, bus, at, found)""")
    rows = unmatched_routes(enriched).collect()
    assert {r.join_key: (r.readings, r.buses, r.first_event_time.hour, r.last_event_time.hour) for r in rows} == {
        "R9": (3, 2, 7, 9), "R8": (1, 0, 8, 8)}
