"""Live health advisories from the air-quality stream.

Readings are validated as in the clean table, copies are removed with
watermarked state, and the rolling 10-minute AQI per zone is aggregated in
update mode with a 20-minute watermark.  Each micro-batch joins its changed
windows to the (small, static) zone profiles and emits those above the
threshold; advisories are never retracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.operators import air as A
from citystream.operators.messages import health_advisory_messages
from citystream.operators.quality import decoded_columns
from citystream.operators.validate import with_errors
from citystream.sources.messages import AIR_QUALITY
from citystream.sources.reference import read_zone_profile
from citystream.sources.sinks import MessageSink, folder_sink
from citystream.sources.streams import Source, stream_landed
from citystream.streaming.runner import StreamRun, append_batch, latest_per_key, run_available

WATERMARK = "20 minutes"


def clean_air_rows(air_stream: DataFrame, fields: list[str]) -> DataFrame:
    """Valid air readings of a stream (copies still present)."""
    validated = with_errors(air_stream, AIR_QUALITY)
    return validated.where(F.size("errors") == 0).select(*decoded_columns(AIR_QUALITY, fields))


def rolling_windows(air_stream: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    readings = (clean_air_rows(air_stream, ["zone", "aqi"])
                .withWatermark("event_time", watermark)
                .dropDuplicates(["msg_partition", "seq", "event_time"]))
    return A.rolling_aqi(readings)


def run_health_advisories_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                                 max_files_per_trigger: int | None = None, source: Source | None = None,
                                 sink: MessageSink | None = None) -> StreamRun:
    """Advisories go to ``sink``, by default a folder of the run, and as rows to the run's ``emitted`` table."""
    run = run or StreamRun.new(spark, "health_advisories_stream")
    sink = sink or folder_sink(run.path("messages"))
    zones = A.zone_profiles(read_zone_profile(spark, data_dir))
    write_rows = append_batch(run.path("emitted"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        advisories = A.health_advisories(batch, zones, checked=True).persist()
        write_rows(advisories, batch_id)
        sink(health_advisory_messages(advisories), batch_id)
        advisories.unpersist()

    windows = rolling_windows(stream_landed(spark, data_dir, AIR_QUALITY, max_files_per_trigger, source))
    run_available(windows.writeStream.outputMode("update").foreachBatch(emit), run)
    return run


def health_advisories_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (zone, window) ever advised, with its last emitted values."""
    run = run_health_advisories_stream(spark, data_dir)
    from citystream.streaming.runner import read_or_empty
    emitted = read_or_empty(spark, run.path("emitted"), _ADVISORY_SCHEMA)
    return latest_per_key(emitted, ["zone", "window_start"]).select(*_ADVISORY_COLUMNS)


_ADVISORY_COLUMNS = ["zone", "zone_name", "population", "number_of_schools", "window_start", "window_end",
                     "rolling_avg_aqi", "readings", "advisory_level"]
_ADVISORY_SCHEMA = ("zone string, zone_name string, population int, number_of_schools int, "
                    "window_start timestamp, window_end timestamp, rolling_avg_aqi double, readings bigint, "
                    "advisory_level string, batch_id bigint")


def _advisories_sql() -> str:
    from citystream.plans.air import HEALTH_ADVISORIES_SQL
    return HEALTH_ADVISORIES_SQL


# Reference SQL (DuckDB): read in one micro-batch, the live advisories are the batch advisories.
HEALTH_ADVISORIES_STREAM_SQL = _advisories_sql()
