"""Small reference tables: the route schedule file, zone profiles, offset snapshots.

The route file and zone profiles do not grow with telemetry volume, so jobs
may broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from citystream.sources.messages import table_path

ROUTE_FILE_SCHEMA = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("route_name", T.StringType()),
    T.StructField("terminal", T.StringType()),
    T.StructField("scheduled_arrival_time", T.StringType()),
])

ZONE_PROFILE_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("population", T.IntegerType()),
    T.StructField("number_of_schools", T.IntegerType()),
])

GROUP_OFFSETS_SCHEMA = T.StructType([
    T.StructField("sampled_at", T.TimestampType()),
    T.StructField("consumer_group", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_end", T.LongType()),
    T.StructField("committed", T.LongType()),
])


FEEDER_ASSIGNMENTS_SCHEMA = T.StructType([
    T.StructField("assignment_id", T.LongType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("feeder_id", T.StringType()),
    T.StructField("is_feeder_meter", T.BooleanType()),
    T.StructField("valid_from", T.TimestampType()),
])


def read_route_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route schedule file as landed: line number plus four text columns."""
    return spark.read.schema(ROUTE_FILE_SCHEMA).parquet(table_path(data_dir, "route_schedule_file"))


def read_route_csv(spark: SparkSession, path: str) -> DataFrame:
    """The route schedule CSV (header row, all text), numbered by file line.

    The header is line 1, so the first route is line 2.  Spark reads the
    splits of a file in order and ``monotonically_increasing_id`` grows with
    split and row, so it orders lines; a row number over it gives the exact
    line.  The schedule file is small by nature, so numbering it in one task
    is cheap.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    schema = "route_id string, route_name string, terminal string, scheduled_arrival_time string"
    rows = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).schema(schema).csv(path))
    order = Window.orderBy(F.monotonically_increasing_id())
    return rows.select((F.row_number().over(order) + 1).cast("int").alias("line_no"),
                       "route_id", "route_name", "terminal", "scheduled_arrival_time")


def read_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ZONE_PROFILE_SCHEMA).parquet(table_path(data_dir, "zone_profile"))


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone profiles from the CSV file with a header row."""
    return spark.read.option("header", True).schema(ZONE_PROFILE_SCHEMA).csv(path)


def read_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(GROUP_OFFSETS_SCHEMA).parquet(table_path(data_dir, "group_offsets"))


def read_feeder_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feeder supplies each meter, and since when."""
    return spark.read.schema(FEEDER_ASSIGNMENTS_SCHEMA).parquet(table_path(data_dir, "feeder_assignments"))
