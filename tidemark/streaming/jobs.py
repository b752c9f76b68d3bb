"""Structured Streaming jobs over the metrics topic and over typed metric records.

Each job is written once as a function of a streaming DataFrame, so it runs
unchanged on a live Kafka topic. The ``run_*`` functions here replay an
archived table through it: stateless jobs read the files of the archive in
micro-batches of bounded size (their boundaries do not change the output); windowed jobs replay one
arrival minute per micro-batch (see :mod:`tidemark.streaming.replay`), since
their output depends on when the watermark advances.

Sinks: every micro-batch is written to ``<sink>/batch=<id>`` with overwrite,
so a micro-batch that is re-run after a failure replaces its own output and
the table holds each row once; the checkpoint keeps source offsets, the
watermark and window state, so a restarted query neither repeats nor loses a
window. Windowed jobs also print each result as JSON to the print sink.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.payload import encode_columns
from tidemark.operators import records, windows
from tidemark.plans.tables import read_table, stream_path
from tidemark.schema import METRICS_TOPIC, TOPIC_RECORD
from tidemark.sources.sinks import printed
from tidemark.sources.topic_log import RECORD_ID, read_topic_stream
from tidemark.streaming.replay import land_minute, stage_by_minute
from tidemark.workspace import fresh_dir

StreamTransform = Callable[[DataFrame], DataFrame]

# With one stateful operator, the watermark before a batch both marks its late records and
# closes windows. With several allowed, late records are told by the watermark of the batch before.
ONE_STATEFUL_OPERATOR = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


# A replay has one small folder for each landed minute; listing them takes the driver less time than a Spark job.
LIST_ON_DRIVER = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}

# By default Spark looks up a link for every checkpoint file that it writes. On a mounted folder Hadoop
# starts a process for each lookup, several times in every task of a micro-batch.
CHECKPOINT_WITHOUT_LINKS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def checkpoint_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Settings by which a stream writes its checkpoint fast where ``checkpoint`` lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    scheme = path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme()
    return CHECKPOINT_WITHOUT_LINKS if scheme == "file" else {}


def state_partitions(spark: SparkSession) -> int:
    """State partitions of a windowed replay: one for each core, at most the session's shuffle partitions.

    Each micro-batch loads and commits every state partition, however few windows it
    holds. More of them than cores make a micro-batch longer and share out no more work.
    """
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism)


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings while a query starts (queries copy settings at start)."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@dataclass
class StreamPaths:
    """Folders of one streaming job: input, checkpoint and output table."""

    root: str

    @property
    def staged(self) -> str:
        return f"{self.root}/staged"

    @property
    def source(self) -> str:
        return f"{self.root}/source"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def sink(self) -> str:
        return f"{self.root}/sink"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamPaths":
        return cls(fresh_dir(spark, label))


def batch_writer(sink: str, echo: list[str] | None = None):
    """``foreachBatch`` function: idempotent write per batch, optional JSON echo."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink}/batch={batch_id}"
        # Printed on their way to the table, which saves a second job in each micro-batch.
        rows = printed(batch, encode_columns(echo)) if echo else batch
        rows.write.mode("overwrite").parquet(target)

    return _write


def topic_batch_writer(transform: StreamTransform, table: str, key: list[str], partition_by: list[str]):
    """``foreachBatch`` function: apply a record job to a micro-batch of topic records, each once.

    A source can deliver a record again, for example when a log segment is
    landed twice. The job itself keeps one copy within the micro-batch; records
    that earlier micro-batches have written are found by ``key``, reading only
    the offset ranges of this micro-batch. No watermark is involved, so valid
    records that arrive out of order stay.
    """

    def _write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch)
        if batch_id > 0:
            spark = batch.sparkSession
            # One row per partition of the topic.
            spans = batch.groupBy("partition").agg(F.min("offset"), F.max("offset")).collect()
            inside = [(F.col("partition") == p) & F.col("offset").between(lo, hi) for p, lo, hi in spans]
            fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in key)
            written = spark.read.schema(f"{fields}, batch long").parquet(table).where(F.col("batch") < batch_id)
            rows = rows.join(written.where(reduce(or_, inside, F.lit(False))).select(*key), key, "left_anti")
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table}/batch={batch_id}")

    return _write


def start(
    df: DataFrame,
    paths: StreamPaths,
    *,
    echo: list[str] | None = None,
    available_now: bool = False,
    name: str | None = None,
    writer_fn=None,
):
    """Start a streaming query writing to ``paths.sink`` with ``paths.checkpoint``."""
    writer = (
        df.writeStream.foreachBatch(writer_fn or batch_writer(paths.sink, echo))
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sink(spark: SparkSession, paths: StreamPaths, columns: list[str]) -> DataFrame:
    """The rows a streaming job has written so far."""
    return spark.read.parquet(paths.sink).select(*columns)


# ---------------------------------------------------------------------------
# Stateless jobs on the topic
# ---------------------------------------------------------------------------


# Input bytes of one micro-batch of a topic stream.
MAX_BATCH_BYTES = 16 * 2**30


def run_topic_files(
    spark: SparkSession,
    folder: str,
    transform: StreamTransform,
    paths: StreamPaths,
    *,
    key: list[str] = RECORD_ID,
    partition_by: list[str] = [],
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run a record job over the topic files in ``folder`` that its checkpoint has not seen.

    Returns the whole output table, in which each ``key`` is there once.
    """
    stream = read_topic_stream(spark, path=folder, topic=METRICS_TOPIC, max_bytes_per_trigger=max_batch_bytes)
    writer = topic_batch_writer(transform, paths.sink, key, partition_by)
    start(stream, paths, available_now=True, writer_fn=writer).awaitTermination()
    schema = transform(spark.createDataFrame([], TOPIC_RECORD)).schema
    return spark.read.schema(schema).parquet(paths.sink).select(*schema.names)


def run_topic_stream(
    spark: SparkSession,
    tables_dir: str,
    transform: StreamTransform,
    label: str,
    *,
    split_at=None,
    **options,
) -> DataFrame:
    """Run a record job over the archived topic as a stream; return its output table.

    With ``split_at`` (a broker time) the job runs twice on one checkpoint and
    sink: first over the records before it, then, restarted, over the rest.
    """
    paths = StreamPaths.fresh(spark, label)
    if split_at is None:
        return run_topic_files(spark, stream_path(tables_dir, "topic_records"), transform, paths, **options)
    log = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == METRICS_TOPIC)
    for arrived in (F.col("timestamp") < split_at, F.col("timestamp") >= split_at):
        log.where(arrived).write.mode("append").parquet(paths.source)
        written = run_topic_files(spark, paths.source, transform, paths, **options)
    return written


def run_topic_ingest(
    spark: SparkSession, tables_dir: str, label: str, *, split_at=None
) -> tuple[DataFrame, DataFrame]:
    """Ingest the topic as a stream; return the table of valid records and the quarantine.

    Both are partitions of one table, so each micro-batch is parsed once and
    written at once.
    """
    checked = run_topic_stream(
        spark, tables_dir, records.checked_records, label, split_at=split_at, partition_by=["valid"]
    )
    valid = checked.where("valid").select(*records.PARSED_COLUMNS)
    return valid, checked.where(~F.col("valid")).select(*RECORD_ID, "arrived", "raw")


def midpoint_broker_time(spark: SparkSession, tables_dir: str):
    """The instant halfway between the earliest and latest broker time of the topic; None if it is empty."""
    log = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == METRICS_TOPIC)
    lo_hi = log.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
    if lo_hi[0] is None:
        return None
    return F.timestamp_micros(F.lit((int(lo_hi[0]) + int(lo_hi[1])) // 2))


# ---------------------------------------------------------------------------
# Windowed jobs, one arrival minute per micro-batch
# ---------------------------------------------------------------------------


def watermarked_topic_metrics(stream: DataFrame) -> DataFrame:
    """Valid records of a topic stream, with event time and a 2 s watermark."""
    return windows.with_watermark(records.parse_metrics(stream))


def watermarked_points(stream: DataFrame) -> DataFrame:
    """A stream of typed metric records, with event time and a 2 s watermark."""
    return windows.with_watermark(stream)


@dataclass
class MinuteStream:
    """An archived table staged for replay, one arrival minute per micro-batch.

    While it runs, ``landed`` is the minute of the micro-batch at hand (None for one
    without new data) and ``before`` the minute before it.
    """

    spark: SparkSession
    paths: StreamPaths
    minutes: list[int]
    schema: object
    landed: int | None = None
    before: int | None = None

    @classmethod
    def stage(
        cls, spark: SparkSession, table: DataFrame, arrival: str, label: str, *, dedupe: bool
    ) -> "MinuteStream":
        paths = StreamPaths.fresh(spark, label)
        minutes = stage_by_minute(table, arrival, paths.staged, dedupe=dedupe)
        return cls(spark, paths, minutes, table.schema)

    def read(self) -> DataFrame:
        """The stream of the rows that land."""
        return self.spark.readStream.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.paths.source)

    def run(
        self,
        transform: StreamTransform,
        *,
        echo: list[str] | None = None,
        writer_fn=None,
        beside: Callable[[int, DataFrame], None] | None = None,
        settings: dict[str, str] = {},
        since: int | None = None,
        until: int | None = None,
    ) -> None:
        """Run the job on this checkpoint over the minutes in [since, until), one per micro-batch.

        Each micro-batch lands the next minute once it is written. The stream
        lists its folder only between micro-batches, so it always finds a
        minute whole. After the last one, a batch without new data emits the
        windows that the final watermark closes. ``beside`` is called with each
        minute and its input rows, while the minute's micro-batch is written. ``settings``
        are SQL settings that the job needs when it starts.
        """
        ahead = [m for m in self.minutes if (since is None or m >= since) and (until is None or m < until)]
        if not ahead:
            return
        write = writer_fn or batch_writer(self.paths.sink, echo)

        self.landed = None

        def land_next() -> None:
            if self.landed is not None:
                self.before = self.landed
            self.landed = ahead.pop(0) if ahead else None
            if self.landed is not None:
                land_minute(self.spark, self.paths.staged, self.landed, self.paths.source)

        def write_then_land(batch: DataFrame, batch_id: int) -> None:
            if beside and self.landed is not None:
                landed = self.spark.read.schema(self.schema).parquet(f"{self.paths.source}/{self.landed}")
                with ThreadPoolExecutor(1) as pool:
                    aside = pool.submit(beside, self.landed, landed)
                    write(batch, batch_id)
                    aside.result()
            else:
                write(batch, batch_id)
            land_next()

        land_next()
        own = ONE_STATEFUL_OPERATOR | {SHUFFLE_PARTITIONS: str(state_partitions(self.spark))}
        own |= checkpoint_settings(self.spark, self.paths.checkpoint)
        # The source lists its folder with the settings that the session has at the time.
        with session_conf(self.spark, LIST_ON_DRIVER):
            with session_conf(self.spark, own | settings):
                query = start(transform(self.read()), self.paths, writer_fn=write_then_land)
            try:
                query.processAllAvailable()
            finally:
                query.stop()


def topic_minute_stream(spark: SparkSession, tables_dir: str, label: str) -> MinuteStream:
    """The archived metrics topic staged by broker minute, copies removed."""
    log = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == METRICS_TOPIC)
    return MinuteStream.stage(spark, log, "timestamp", label, dedupe=True)


def points_minute_stream(spark: SparkSession, tables_dir: str, label: str) -> MinuteStream:
    """The typed metric records staged by arrival minute."""
    return MinuteStream.stage(spark, read_table(spark, tables_dir, "metric_points"), "arrived", label, dedupe=False)


def run_windowed(
    replay: MinuteStream,
    transform: StreamTransform,
    columns: list[str],
    *,
    restart_at: int | None = None,
    echo: bool = True,
    **options,
) -> DataFrame:
    """Replay every minute through a windowed job and return its output table.

    Other ``options`` are those of :meth:`MinuteStream.run`; ``writer_fn`` replaces the
    function that writes each micro-batch to the sink.

    With ``restart_at`` (an epoch minute) the job stops before that minute and
    is restarted on the same checkpoint and sink for the rest.
    """
    shown = columns if echo else None
    if restart_at is None:
        replay.run(transform, echo=shown, **options)
    else:
        replay.run(transform, echo=shown, **options, until=restart_at)
        replay.run(transform, echo=shown, **options, since=restart_at)
    if not replay.minutes:
        empty = replay.spark.createDataFrame([], replay.schema)
        return transform(empty).select(*columns)
    return read_sink(replay.spark, replay.paths, columns)
