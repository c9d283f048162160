"""Dead-letter windows when a rejected message lands long after its neighbours (all messages are made up)."""

import os

from citystream.sources.messages import AIR_QUALITY, BUS_GPS
from citystream.streaming.quality import dlq_distribution_windows, run_dlq_distribution_windows
from citystream.streaming.runner import StreamRun, latest_per_key
from tests.conftest import messages


def test_late_envelope_counts_in_a_later_batch(spark, tmp_path):
    broken, landed = "{", str(tmp_path)
    air = os.path.join(landed, f"{AIR_QUALITY.table}.parquet")
    first = messages(spark, [(0, 0, None, broken, "2026-05-04T10:00:00Z"), (1, 0, None, broken, "2026-05-04T12:30:00Z")])
    first.coalesce(1).write.parquet(air)
    first.limit(0).coalesce(1).write.parquet(os.path.join(landed, f"{BUS_GPS.table}.parquet"))
    run = StreamRun.new(spark, "late-envelopes")
    run_dlq_distribution_windows(spark, landed, run)
    # Two hours behind the newest message, together with a second copy of the first one.
    late = messages(spark, [(2, 0, None, broken, "2026-05-04T10:04:59Z"), (0, 0, None, broken, "2026-05-04T10:00:00Z")])
    late.coalesce(1).write.mode("append").parquet(air)
    run_dlq_distribution_windows(spark, landed, run)
    final = latest_per_key(spark.read.parquet(run.path("emitted")), ["window_start", "error_type"])
    found = {(r.start, r.error_type): (r["count"], r.percentage)
             for r in final.selectExpr("date_format(window_start, 'HH:mm') AS start", "*").collect()}
    assert found == {("10:00", "MISSING_FIELD"): (2, 100.0), ("10:00", "TOTAL"): (2, 100.0),
                     ("12:30", "MISSING_FIELD"): (1, 100.0), ("12:30", "TOTAL"): (1, 100.0)}
    assert dlq_distribution_windows(spark, landed).count() == 4
