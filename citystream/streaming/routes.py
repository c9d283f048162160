"""A persisted route table kept current from the changelog stream, and live bus enrichment.

The route table is small (one row per route), so each micro-batch writes a
complete new version into a new folder: the previous version merged with the
batch's usable changes, the change with the largest (seq, msg_partition)
winning per key.  Merging is idempotent (re-applying a batch writes an
identical version), which is what makes a replayed batch after a restart
harmless; only versions whose write completed are ever read.  A run keeps
the two newest versions it wrote and removes the older ones it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.operators import enrich as En
from citystream.operators import routes as R
from citystream.operators.quality import decoded_columns
from citystream.operators.validate import with_errors
from citystream.sources.messages import BUS_GPS, ROUTE_SCHEDULE
from citystream.sources.reference import read_route_file
from citystream.sources.sinks import MessageSink
from citystream.sources.staging import stage
from citystream.sources.streams import Source, stream_landed
from citystream.streaming.runner import StreamRun, append_batch, run_available

TABLE_COLUMNS = ["route_key", "route_name", "terminal", "scheduled_arrival_time", "source", "seq", "msg_partition"]
OUTPUT_COLUMNS = ["route_key", "route_name", "terminal", "scheduled_arrival_time", "source", "seq"]


def _version_path(run: StreamRun, version: int) -> str:
    """A new folder for one written version; a replayed batch writes a second, identical version."""
    import uuid
    return run.path(f"route_table/v{version:012d}-{uuid.uuid4().hex}")


def _latest_version(spark: SparkSession, run: StreamRun) -> str | None:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(run.path("route_table"))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    done = [s.getPath().getParent().toString() for s in fs.globStatus(jvm.org.apache.hadoop.fs.Path(
        run.path("route_table/v*/_SUCCESS")))]
    # Versions sort by their zero-padded batch number; complete copies of one batch are identical.
    return max(done, key=lambda p: p.rsplit("/", 1)[-1].split("-")[0]) if done else None


def _remove(spark: SparkSession, path: str) -> None:
    """Delete one table version folder that this process wrote."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def merge_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table with usable changes applied: per key, the largest (is change, seq, partition) wins."""
    current = table.select("route_key", *R.SCHEDULE_FIELDS,
                           (F.col("source") == "log").cast("int").alias("is_log"), "seq", "msg_partition")
    incoming = (changes.where(F.col("usable"))
                .select(F.col("msg_key").alias("route_key"), *R.SCHEDULE_FIELDS, F.lit(1).alias("is_log"),
                        "seq", "msg_partition"))
    rank = F.struct("is_log", "seq", "msg_partition")
    winner = F.max_by(F.struct(*R.SCHEDULE_FIELDS, "is_log", "seq", "msg_partition"), rank)
    return (current.unionByName(incoming).groupBy("route_key").agg(winner.alias("w"))
            .select("route_key", *[F.col(f"w.{c}").alias(c) for c in R.SCHEDULE_FIELDS],
                    F.when(F.col("w.is_log") == 1, "log").otherwise("seed").alias("source"),
                    F.col("w.seq").alias("seq"), F.col("w.msg_partition").alias("msg_partition")))


def seed_table(file_table: DataFrame) -> DataFrame:
    return file_table.select(F.col("route_id").alias("route_key"), *R.SCHEDULE_FIELDS,
                             F.lit("seed").alias("source"), F.lit(None).cast("bigint").alias("seq"),
                             F.lit(None).cast("int").alias("msg_partition"))


def run_route_table_merge(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                          max_files_per_trigger: int | None = None, source: Source | None = None) -> StreamRun:
    run = run or StreamRun.new(spark, "route_table_merge_stream")
    if _latest_version(spark, run) is None:
        seed_table(R.route_file_table(read_route_file(spark, data_dir))).write.parquet(_version_path(run, 0))

    written: list[str] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        previous = spark.read.parquet(_latest_version(spark, run))
        target = _version_path(run, batch_id + 1)
        merged = merge_changes(previous, R.decode_changelog(batch))
        merged.write.parquet(target)
        written.append(target)
        # Versions this call wrote and no longer needs (all but the newest two) are removed.
        while len(written) > 2:
            _remove(spark, written.pop(0))

    stream = stream_landed(spark, data_dir, ROUTE_SCHEDULE, max_files_per_trigger, source)
    run_available(stream.writeStream.foreachBatch(upsert), run)
    return run


def current_table(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.parquet(_latest_version(spark, run)).select(*OUTPUT_COLUMNS)


def route_table_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted route table after the whole changelog stream was upserted."""
    run = run_route_table_merge(spark, data_dir)
    return current_table(spark, run)


def _files_state(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when files under the paths are added, removed or written again."""
    jvm = spark.sparkContext._jvm
    found = []
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return "\n".join(sorted(found))


def run_enrichment_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                          max_files_per_trigger: int | None = None, source: Source | None = None,
                          route_table: StreamRun | None = None, sink: MessageSink | None = None) -> StreamRun:
    """Enrich each bus micro-batch with the route table as it is when the batch is processed.

    With ``route_table`` (the run of a route-table merge stream) each batch
    reads that persisted table's newest version.  Without it the table is built
    from the landed file and changelog, and built again once their files have
    changed.  Enriched readings go to the run's ``enriched`` table and, with a
    ``sink``, there as keyed messages.
    """
    run = run or StreamRun.new(spark, "bus_route_enrichment_stream")
    built: dict[str, DataFrame] = {}  # the newest table, by the state of the files it was built from

    def current_routes() -> DataFrame:
        if route_table is not None:
            return current_table(spark, route_table)
        paths = [f"{data_dir}/{table}.parquet" for table in ("route_schedule_file", ROUTE_SCHEDULE.table)]
        state = _files_state(spark, paths)
        if state not in built:
            table = R.latest_routes(R.route_file_table(read_route_file(spark, data_dir)),
                                    R.decode_changelog(spark.read.parquet(paths[1])))
            built.clear()
            built[state] = stage(table, "route-table")
        return built[state]

    payload = ["payload"] if sink else []  # messages pass it on
    write_rows = append_batch(run.path("enriched"))

    def enrich(batch: DataFrame, batch_id: int) -> None:
        routes = current_routes()
        validated = with_errors(batch, BUS_GPS)
        clean = (validated.where(F.size("errors") == 0).select(*decoded_columns(BUS_GPS), *payload)
                 .dropDuplicates(["msg_partition", "seq"]))
        enriched = En.enrich(clean, routes, payload).persist()
        write_rows(enriched.drop(*payload), batch_id)
        if sink:
            sink(En.enriched_messages(enriched), batch_id)
        enriched.unpersist()

    stream = stream_landed(spark, data_dir, BUS_GPS, max_files_per_trigger, source)
    run_available(stream.writeStream.foreachBatch(enrich), run)
    return run


def bus_route_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched bus reading the live enrichment wrote."""
    run = run_enrichment_stream(spark, data_dir)
    return spark.read.parquet(run.path("enriched")).drop("batch_id")


def _route_table_sql() -> str:
    from citystream.plans.routes import ROUTE_TABLE_LATEST_SQL
    return ROUTE_TABLE_LATEST_SQL


# Reference SQL (DuckDB): after the whole changelog, the merged table is the latest route table.
ROUTE_TABLE_MERGE_STREAM_SQL = _route_table_sql()
