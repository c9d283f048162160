from datetime import timezone

from pyspark.sql import functions as F

from citystream.functions.timestamps import iso_instant, iso_millis_text, iso_seconds_text
from tests.conftest import ts


def test_iso_forms(spark):
    cases = {
        "2026-05-04T10:31:28.191795Z": ts("2026-05-04T10:31:28.191795Z"),
        "2026-05-04T09:57:23+02:00": ts("2026-05-04T07:57:23Z"),
        "2026-05-04T10:31:28-05:30": ts("2026-05-04T16:01:28Z"),
        "2026-05-04T10:31:28": ts("2026-05-04T10:31:28Z"),
        "2026-05-04 10:31:28": ts("2026-05-04T10:31:28Z"),
        "2026-05-04T10:31Z": ts("2026-05-04T10:31:00Z"),
        "2026-05-04": ts("2026-05-04T00:00:00Z"),
        "2026-05-04T10:31:28.1234567Z": ts("2026-05-04T10:31:28.123456Z"),
        "2026": None, "10:00:00": None, "2026-02-30T00:00:00Z": None, "2026-05-04T24:00:00Z": None,
        "2026-05-04T10:31:60Z": None, "": None, "05/04/2026 10:00": None, "1746352800000": None,
        "2026-5-4": None, "2026-05-04T10:31:28+25:00": None, "soon": None,
        "2026-05-04T10:31:28\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", iso_instant(F.col("s")).alias("t")).collect()}
    for text, expected in cases.items():
        actual = got[text]
        if expected is None:
            assert actual is None, text
        else:
            assert actual is not None and actual.replace(tzinfo=timezone.utc) == expected, text


def test_text_forms(spark):
    df = spark.createDataFrame([(ts("2026-05-04T11:30:00.5Z"),)], "t timestamp")
    row = df.select(iso_seconds_text(F.col("t")).alias("s"), iso_millis_text(F.col("t")).alias("m")).first()
    assert row.s == "2026-05-04T11:30:00Z"
    assert row.m == "2026-05-04T11:30:00.500Z"

