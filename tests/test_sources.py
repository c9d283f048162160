"""CSV dimension readers and the validated-table publisher."""

import glob
import os
import tempfile

from citystream.operators import routes as R
from citystream.plans import quality as PQ
from citystream.sources.reference import read_route_csv, read_zone_csv


def test_route_csv_line_numbers_and_later_line_wins(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "route_schedule.csv")
    with open(path, "w") as f:
        f.write("route_id,route_name,terminal,scheduled_arrival_time\n")
        f.write("R1,First, Pad ,08:00:00\n")
        f.write("R2,,Depot,08:30:00\n")
        f.write("R1,Second,Depot,09:00:00\n")
    rows = read_route_csv(spark, path).orderBy("line_no").collect()
    assert [(r.line_no, r.route_id) for r in rows] == [(2, "R1"), (3, "R2"), (4, "R1")]
    assert rows[0].terminal == " Pad "
    table = {r.route_id: r for r in R.route_file_table(read_route_csv(spark, path)).collect()}
    assert table["R1"].route_name == "Second" and table["R1"].line_no == 4
    assert table["R2"].route_name is None or table["R2"].route_name == ""


def test_zone_csv(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "zone_profile.csv")
    with open(path, "w") as f:
        f.write("zone,zone_name,population,number_of_schools\nCENTRAL,Centre,1000,\nEAST,East,,3\n")
    rows = {r.zone: r for r in read_zone_csv(spark, path).collect()}
    assert rows["CENTRAL"].population == 1000 and rows["CENTRAL"].number_of_schools is None
    assert rows["EAST"].population is None and rows["EAST"].number_of_schools == 3


def test_publish_validated_and_report(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "odd")
    out = tempfile.mkdtemp(prefix="run-")
    PQ.publish_validated(spark, data_dir, out)
    clean_air = spark.read.parquet(os.path.join(out, "air_quality_clean"))
    dlq = spark.read.parquet(os.path.join(out, "dlq"))
    assert clean_air.exceptAll(PQ.air_quality_clean(spark, data_dir)).count() == 0
    assert clean_air.count() == PQ.air_quality_clean(spark, data_dir).count()
    assert dlq.count() == PQ.dlq_envelopes(spark, data_dir).count()
    report = os.path.join(out, "report")
    PQ.write_dlq_report(spark, data_dir, report, "2026-05-04 00:00:00", "2026-05-08 00:00:00")
    lines = open(glob.glob(os.path.join(report, "part-*"))[0]).read().splitlines()
    assert lines[0].startswith("window_started_utc,2026-05-04T00:00:00") and lines[1] == "duration_seconds,345600"
    assert lines[2] == "" and lines[3] == "error_type,count,percentage" and lines[-1].startswith("TOTAL,")
