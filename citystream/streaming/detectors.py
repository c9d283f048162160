"""Streaming detectors with keyed state: AQI emergencies, gridlock and bus bunching.

Each detector is a ``transformWithStateInPandas`` processor grouped by its
entity (sensor, junction, route).  Rows of a key arrive in Arrow batches with
no order, so each call sorts the key's rows by arrival sequence (or by event
time for bunching) before applying the rule.  State lives in the RocksDB
state store and is checkpointed with the query, so a restart resumes with it.

* AQI emergencies keep the last alerted time (milliseconds) per sensor; a
  batch's alerts are the readings later than the running max of earlier
  hazardous times, computed with numpy.  Replays are harmless: a copy is
  never later than the alert it repeats.
* Gridlock keeps the run counter per junction and, per message partition,
  the last offset applied, so a replayed or copied message is skipped; the
  counter of each row is its distance from the last reset, computed with
  numpy.
* Bus bunching keeps, per route and pair of bus classes, each bus's latest position in a grid of cells,
  the pairs that are armed or alerted (idle pairs hold no state) and the readings not yet
  behind the 30-second watermark.  A reading reads and writes only the cells around the bus
  and its pairs.  When the watermark passes, buffered
  readings and due deadlines are applied in event-time order (a deadline
  after the readings at its own time), exactly as the batch detector does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from citystream.operators.bunching import CLOSE_METRES, FRESH_MILLIS, HOLD_MILLIS, by_class_pair
from citystream.operators.decode import decode_rows
from citystream.operators.fleet import Entries as _Entries
from citystream.operators.fleet import Fleet as _Fleet
from citystream.operators.fleet import cell_of as _cell
from citystream.operators.fleet import cells_around as _cells_around
from citystream.operators.fleet import haversine as _haversine
from citystream.operators.messages import row_messages
from citystream.operators.quality import decoded_columns
from citystream.operators.validate import with_errors
from citystream.operators.detectors import AQI_THRESHOLD, RUN_LENGTH, WAIT_LIMIT_SEC
from citystream.sources.messages import AIR_QUALITY, BUS_GPS, TRAFFIC_SIGNALS
from citystream.sources.sinks import MessageSink, folder_sink
from citystream.sources.streams import Source, stream_landed
from citystream.streaming.air import clean_air_rows
from citystream.streaming.runner import StreamRun, read_or_empty, run_available

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BUS_WATERMARK = "30 seconds"

#: What an alert is about.
ENTITIES = {"sensor_id", "junction_id", "route_id"}
AQI_OUTPUT = "msg_partition int, seq bigint, sensor_id string, zone string, event_time timestamp, aqi double"
GRIDLOCK_OUTPUT = ("msg_partition int, seq bigint, junction_id string, zone string, event_time timestamp, "
                   "avg_wait_sec double")
BUNCHING_OUTPUT = "route_id string, bus_id_1 string, bus_id_2 string, event_time timestamp, distance_metres double"


# Keyed-state processors need the RocksDB state store; it is set for each detector query as it starts.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}


def _utc(ms: pd.Series) -> pd.Series:
    return pd.to_datetime(ms, unit="ms", utc=True)


class AqiEmergencyProcessor(StatefulProcessor):
    """Alert on hazardous readings newer than the sensor's last alert."""

    def __init__(self, threshold: float = AQI_THRESHOLD):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last_alert = handle.getValueState("last_alert_ms", "ms long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf = pdf[pdf["aqi"] > self.threshold].sort_values(["seq", "msg_partition"], kind="stable")
        t = pdf["t_ms"].to_numpy(dtype="int64")
        last = self.last_alert.get()[0] if self.last_alert.exists() else None
        start = np.iinfo(np.int64).min if last is None else int(last)
        # The last alert time before each reading is the running max of earlier hazardous times.
        before = np.maximum.accumulate(np.concatenate(([start], t)))[:-1]
        alerts = pdf[t > before]
        if len(t):
            self.last_alert.update((int(max(start, t.max())),))
        yield pd.DataFrame({"msg_partition": alerts["msg_partition"].astype("int32"), "seq": alerts["seq"],
                            "sensor_id": alerts["sensor_id"], "zone": alerts["zone"],
                            "event_time": _utc(alerts["t_ms"]), "aqi": alerts["aqi"]})

    def close(self) -> None:
        pass


class GridlockProcessor(StatefulProcessor):
    """Count consecutive long waits per junction; alert when the count becomes exactly N."""

    def __init__(self, run_length: int = RUN_LENGTH, wait_limit: float = WAIT_LIMIT_SEC):
        self.run_length = run_length
        self.wait_limit = wait_limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counter = handle.getValueState("counter", "n int")
        self.applied = handle.getMapState("applied", "msg_partition int", "seq long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf = pdf.drop_duplicates(["msg_partition", "seq"]).sort_values(["seq", "msg_partition"], kind="stable")
        applied = {}
        for part in pdf["msg_partition"].unique().tolist():
            if self.applied.containsKey((int(part),)):
                applied[int(part)] = self.applied.getValue((int(part),))[0]
        done = pdf["msg_partition"].map(lambda p: applied.get(int(p), -1)).to_numpy(dtype="int64")
        pdf = pdf[pdf["seq"].to_numpy(dtype="int64") > done]
        count = self.counter.get()[0] if self.counter.exists() else 0
        breach = pdf["avg_wait_sec"].to_numpy(dtype="float64") > self.wait_limit
        idx = np.arange(len(pdf))
        # The counter at a row is its distance from the last reset at or before it; before the
        # first reset in this batch it continues the stored counter.
        last_reset = np.maximum.accumulate(np.where(breach, -1, idx)) if len(pdf) else idx
        counter = np.where(~breach, 0, np.where(last_reset >= 0, idx - last_reset, count + idx + 1))
        alerts = pdf[counter == self.run_length]
        if len(pdf):
            self.counter.update((int(counter[-1]),))
            for part, seq in pdf.groupby("msg_partition")["seq"].max().items():
                self.applied.updateValue((int(part),), (int(seq),))
        yield pd.DataFrame({"msg_partition": alerts["msg_partition"].astype("int32"), "seq": alerts["seq"],
                            "junction_id": alerts["junction_id"], "zone": alerts["zone"],
                            "event_time": _utc(alerts["t_ms"]), "avg_wait_sec": alerts["avg_wait_sec"]})

    def close(self) -> None:
        pass


#: The buses of a route are split into this many classes (see ``by_class_pair``).
BUS_CLASSES = 4
_READING = ["t_ms", "seq", "msg_partition", "bus_id", "lat", "lon", "bus_class"]


def _packed(readings: pd.DataFrame) -> bytes:
    batch = pa.RecordBatch.from_pandas(readings[_READING], preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(packed).read_pandas()


class BusBunchingProcessor(StatefulProcessor):
    """Per route and pair of bus classes: apply readings and deadlines in event-time order behind the watermark."""

    def __init__(self, close_metres: float = CLOSE_METRES, hold_millis: int = HOLD_MILLIS,
                 fresh_millis: int = FRESH_MILLIS):
        self.close_metres = close_metres
        self.hold_millis = hold_millis
        self.fresh_millis = fresh_millis

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.cells = handle.getMapState("cells", "row int, column int", "buses array<struct<bus_id:string,t_ms:bigint,"
                                        "lat:double,lon:double,bus_class:int>>")
        self.places = handle.getMapState("places", "bus_id string", "row int, column int")
        self.partners = handle.getMapState("partners", "bus_id string",
                                           "others array<struct<bus_id:string,state:int,deadline:bigint>>")
        self.deadlines = handle.getListState("deadlines", "deadline long, bus_id_1 string, bus_id_2 string")
        # Readings not yet behind the watermark, many in one entry.
        self.waiting = handle.getListState("waiting", "readings binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            self.waiting.appendValue((_packed(pdf),))
        yield from self._advance(key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance(key, timerValues.getCurrentWatermarkInMs())

    def _advance(self, key, watermark: int) -> Iterator[pd.DataFrame]:
        route, low_class, high_class = key
        waiting = [_unpacked(packed) for packed, in self.waiting.get()] if self.waiting.exists() else []
        readings = pd.concat(waiting, ignore_index=True) if waiting else pd.DataFrame(columns=_READING)
        armed = list(map(tuple, self.deadlines.get())) if self.deadlines.exists() else []
        fleet = _Fleet(_Entries(self.cells), _Entries(self.places), _Entries(self.partners), armed,
                       same_class=low_class == high_class)
        due = readings["t_ms"] <= watermark
        alerts, later = [], readings[~due]
        for t, _, _, bus, lat, lon, bus_class in readings[due].sort_values(_READING[:3]).itertuples(index=False, name=None):
            alerts.extend(fleet.fire(t, self.fresh_millis))
            fleet.move(bus, t, lat, lon, bus_class, self.close_metres, self.hold_millis)
        alerts.extend(fleet.fire(watermark + 1, self.fresh_millis))

        fleet.write_back()
        if due.any():
            self.waiting.clear()
            if len(later):
                self.waiting.put([(_packed(later),)])
        deadlines = fleet.deadlines
        if sorted(armed) != sorted(deadlines):
            self.deadlines.clear()
            if deadlines:
                self.deadlines.put(deadlines)
        upcoming = [*later["t_ms"].tolist(), *(pair[0] for pair in deadlines)]
        for timer in self.handle.listTimers():
            self.handle.deleteTimer(timer)
        if upcoming:
            self.handle.registerTimer(min(upcoming))
        found = pd.DataFrame(alerts, columns=["bus_id_1", "bus_id_2", "deadline_ms", "distance_metres"])
        yield found.assign(route_id=route, event_time=_utc(found["deadline_ms"]))[
            ["route_id", "bus_id_1", "bus_id_2", "event_time", "distance_metres"]]

    def close(self) -> None:
        pass


def aqi_alert_stream(spark: SparkSession, data_dir: str, max_files: int | None = None,
                     source: Source | None = None) -> DataFrame:
    air = clean_air_rows(stream_landed(spark, data_dir, AIR_QUALITY, max_files, source), ["sensor_id", "zone", "aqi"])
    rows = (air.where(F.col("sensor_id").isNotNull() & (F.col("aqi") > F.lit(AQI_THRESHOLD)))
            .select("msg_partition", "seq", "sensor_id", "zone", "aqi", F.unix_millis("event_time").alias("t_ms")))
    return rows.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=AqiEmergencyProcessor(), outputStructType=AQI_OUTPUT, outputMode="Append",
        timeMode="None")


def gridlock_alert_stream(spark: SparkSession, data_dir: str, max_files: int | None = None,
                          source: Source | None = None) -> DataFrame:
    signals = decode_rows(stream_landed(spark, data_dir, TRAFFIC_SIGNALS, max_files, source), TRAFFIC_SIGNALS,
                          ["junction_id", "zone", "avg_wait_sec"])
    rows = (signals.where(F.col("junction_id").isNotNull() & F.col("avg_wait_sec").isNotNull()
                          & F.col("event_time").isNotNull())
            .select("msg_partition", "seq", "junction_id", "zone", "avg_wait_sec",
                    F.unix_millis("event_time").alias("t_ms")))
    return rows.groupBy("junction_id").transformWithStateInPandas(
        statefulProcessor=GridlockProcessor(), outputStructType=GRIDLOCK_OUTPUT, outputMode="Append",
        timeMode="None")


def bunching_alert_stream(spark: SparkSession, data_dir: str, max_files: int | None = None,
                          classes: int = BUS_CLASSES, source: Source | None = None) -> DataFrame:
    validated = with_errors(stream_landed(spark, data_dir, BUS_GPS, max_files, source), BUS_GPS)
    clean = validated.where(F.size("errors") == 0).select(*decoded_columns(BUS_GPS, ["bus_id", "route_id",
                                                                                      "lat", "lon"]))
    rows = (clean.where(F.col("bus_id").isNotNull() & F.col("route_id").isNotNull())
            .withWatermark("event_time", BUS_WATERMARK)
            .select("route_id", "bus_id", "msg_partition", "seq", "lat", "lon", "event_time",
                    F.unix_millis("event_time").alias("t_ms")))
    return by_class_pair(rows, classes).groupBy("route_id", "low_class", "high_class").transformWithStateInPandas(
        statefulProcessor=BusBunchingProcessor(), outputStructType=BUNCHING_OUTPUT, outputMode="Append",
        timeMode="EventTime")


def run_alerts(spark: SparkSession, stream: DataFrame, job: str, run: StreamRun | None = None,
               copies: int = 1, sink: MessageSink | None = None) -> StreamRun:
    """Run a detector stream on available input, appending its alerts as Parquet; return the run record.

    The run record holds the micro-batch count and the rows dropped by the
    watermark (bunching only; the other detectors keep late rows).  ``copies``
    is how often the stream holds each reading, so that a dropped one counts
    once.  With a ``sink``, alerts are also sent there, keyed by the sensor,
    junction or route; a batch that is repeated after a failure is then sent
    and appended again.
    """
    run = run or StreamRun.new(spark, job)
    run.copies = copies

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("append").parquet(run.path("alerts"))
        sink(row_messages(batch, next(c for c in batch.columns if c in ENTITIES)), batch_id)
        batch.unpersist()

    writer = stream.writeStream
    writer = writer.foreachBatch(emit) if sink else writer.format("parquet").option("path", run.path("alerts"))
    run_available(writer, run, start_conf=STATE_STORE)
    return run


def aqi_emergencies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI emergency alerts of the continuous detector (state kept across micro-batches)."""
    run = run_alerts(spark, aqi_alert_stream(spark, data_dir), "aqi_emergencies_stream")
    return read_or_empty(spark, run.path("alerts"), AQI_OUTPUT)


def gridlock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gridlock alerts of the continuous detector."""
    run = run_alerts(spark, gridlock_alert_stream(spark, data_dir), "gridlock_stream")
    return read_or_empty(spark, run.path("alerts"), GRIDLOCK_OUTPUT)


def bus_bunching_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bunching alerts of the continuous detector, up to the 30-second bus watermark."""
    run = run_alerts(spark, bunching_alert_stream(spark, data_dir), "bus_bunching_stream", copies=BUS_CLASSES)
    return read_or_empty(spark, run.path("alerts"), BUNCHING_OUTPUT)


INCIDENT_SCHEMA = ("incident_type string, entity_id string, zone string, event_time timestamp, "
                   "detected_at timestamp, detection_latency_ms bigint, details struct<aqi:double,threshold:int,"
                   "avg_wait_sec:double,consecutive_cycles:int,bus_id_1:string,bus_id_2:string,route_id:string,"
                   "distance_metres:double,duration_seconds:int>")


def run_incident_feed_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                             max_files_per_trigger: int | None = None, source: Source | None = None,
                             sink: MessageSink | None = None) -> StreamRun:
    """All three detectors as one streaming query writing one incident feed.

    Only the bus input carries a watermark, so quiet air or traffic inputs
    never hold back bunching deadlines.  Each micro-batch is written as
    incident rows, and as unkeyed JSON messages to ``sink``, by default a
    folder of the run.
    """
    from citystream.operators.incidents import incident_feed, incident_messages
    run = run or StreamRun.new(spark, "incident_feed_stream")
    run.copies = BUS_CLASSES  # only the bus readings can be dropped
    sink = sink or folder_sink(run.path("messages"))
    feed = incident_feed(aqi_alert_stream(spark, data_dir, max_files_per_trigger, source),
                         gridlock_alert_stream(spark, data_dir, max_files_per_trigger, source),
                         bunching_alert_stream(spark, data_dir, max_files_per_trigger, source=source))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("append").parquet(run.path("incidents"))
        sink(incident_messages(batch), batch_id)
        batch.unpersist()

    run_available(feed.writeStream.foreachBatch(emit), run, start_conf=STATE_STORE)
    return run


def incident_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident feed the combined streaming detectors wrote."""
    run = run_incident_feed_stream(spark, data_dir)
    return read_or_empty(spark, run.path("incidents"), INCIDENT_SCHEMA)


def _detector_sql() -> tuple[str, str]:
    from citystream.plans.incidents import AQI_EMERGENCIES_SQL, GRIDLOCK_SQL
    return AQI_EMERGENCIES_SQL, GRIDLOCK_SQL


# Reference SQL (DuckDB): with offsets in order, the continuous detectors give the batch alerts.
AQI_EMERGENCIES_STREAM_SQL, GRIDLOCK_STREAM_SQL = _detector_sql()
