"""Device reporting gaps against a direct computation."""

import random

from pyspark.sql import functions as F

from citystream.operators.gaps import device_readings, reporting_gaps


def test_gaps_against_sorted_differences(spark):
    rng = random.Random(12)
    rows, offset = [], 0
    for device in ["D1", "D2", "D3", None]:
        for _ in range(rng.randint(1, 40)):
            offset += 1
            rows.append((device, offset, offset % 3, rng.randint(0, 20_000) * 1000))
    rows.append(("D9", 999, 0, 5_000_000))
    rows.append(("D1", 1000, 1, rows[0][3]))  # a second reading at the same instant: a zero gap
    df = (spark.createDataFrame(rows, "device string, seq long, msg_partition int, t long")
          .withColumn("event_time", F.timestamp_millis("t")))
    got = {r.device_id: r for r in reporting_gaps(device_readings(df, "t", "device")).collect()}
    for device in ["D1", "D2", "D3", "D9"]:
        times = sorted(t for d, _, _, t in rows if d == device)
        gaps = [(b - a, a) for a, b in zip(times, times[1:])]
        row = got[device]
        assert row.readings == len(times)
        if gaps:
            best = max(g for g, _ in gaps)
            assert row.max_gap_seconds == best / 1000
            assert int(row.max_gap_start.timestamp() * 1000) in {a for g, a in gaps if g == best} or best == 0
        else:
            assert row.max_gap_seconds is None
    assert None not in got
