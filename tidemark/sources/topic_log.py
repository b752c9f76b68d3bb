"""Topic logs: reading a metrics topic from Kafka or from an archived copy.

A topic log has the columns of Spark's Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``). A live
topic is read with ``format("kafka")``; an archive of it is a Parquet table
with the same columns. In an archive, a replayed log segment can leave exact
copies of records; a record is identified by ``(topic, partition, offset)``
and its copies are equal in every column, so one copy is kept.

De-duplication is a shuffle, so it is applied as late as possible, after the
rows have been filtered and narrowed to the columns a job needs. Because
copies are equal everywhere, ``distinct()`` over the narrowed columns keeps
exactly one copy, and it plans as a hash aggregate with a map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.payload import decode_utf8
from tidemark.schema import METRICS_TOPIC, TOPIC_RECORD

RECORD_ID = ["partition", "offset"]


def read_topic_archive(spark: SparkSession, path: str, topic: str = METRICS_TOPIC) -> DataFrame:
    """Batch read of an archived topic log, subscribed to one topic.

    The fixed topic-record schema is applied on read; nothing is inferred.
    The topic filter reaches the Parquet scan as a pushed filter.
    """
    return spark.read.schema(TOPIC_RECORD).parquet(path).where(F.col("topic") == topic)


def read_topic_stream(
    spark: SparkSession,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = METRICS_TOPIC,
    starting_offsets: str = "latest",
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a topic, from Kafka or from a folder of topic-log files.

    With ``bootstrap_servers`` the stream subscribes to ``topic`` on Kafka
    (this needs the ``spark-sql-kafka-0-10`` package on the classpath). With
    ``path`` it reads Parquet files that land in that folder, with the fixed
    topic-record schema, and keeps rows of ``topic``.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .options(**kafka_source_options(bootstrap_servers, topic, starting_offsets))
        )
        return reader.load()
    if not path:
        raise ValueError("give either bootstrap_servers or path")
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path).where(F.col("topic") == topic)


def kafka_source_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> dict:
    """Options of Spark's Kafka source that subscribe to one topic by name."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread a batch scan over all cores before CPU-heavy per-row work.

    Parsing JSON costs far more per byte than reading it. A large archive
    scans as thousands of splits and is left alone; a small one can scan as
    a few splits (one per Parquet row group), and is then spread round-robin
    over the cluster's default parallelism, at the cost of one small shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def one_copy(df: DataFrame) -> DataFrame:
    """Keep one copy of each record of an archived log.

    ``df`` must keep the record identity (``partition`` and ``offset`` of one
    topic) and only columns that are functions of the record. On a stream,
    where Kafka never repeats an offset, this is a no-op.
    """
    if df.isStreaming:
        return df
    return df.distinct()


# Tasks that look for copies, for each split of the log.
TASKS_PER_SPLIT = 8


def dealt_by_record(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Deal whole records over tasks whose number grows with the log, the copies of a record to the same one.

    A task that looks for copies holds all its records. Dealt like this, :func:`one_copy`
    needs no shuffle of its own, and a task holds a fraction of a split, however large the log is.
    The splits are those of ``scan``, the log that ``df`` was made from, or of ``df`` if it
    comes straight from a scan; to count them after a shuffle would run the shuffle.
    """
    if df.isStreaming:
        return df
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, TASKS_PER_SPLIT * (scan or df).rdd.getNumPartitions())
    return df.repartition(tasks, *RECORD_ID)


def topic_records(topic_df: DataFrame) -> DataFrame:
    """Each record once, with its metadata; bytes unchanged, NULLs kept."""
    records = topic_df.select("key", "value", "partition", "offset", "timestamp", "timestampType")
    return one_copy(dealt_by_record(records))


def payload_text(topic_df: DataFrame) -> DataFrame:
    """Each record's payload as UTF-8 text (``raw``), with key and metadata dropped."""
    return one_copy(dealt_by_record(topic_df.select(*RECORD_ID, decode_utf8(F.col("value")).alias("raw"))))


def dump_line(offset: Column, key: Column, value: Column) -> Column:
    """``offset = O, key = K, value = V``, as a console consumer lists a record.

    Key and value are decoded as UTF-8; a NULL one prints as ``null`` and an
    empty one as nothing. No newline is added.
    """
    return F.concat(
        F.lit("offset = "),
        offset.cast("string"),
        F.lit(", key = "),
        F.coalesce(decode_utf8(key), F.lit("null")),
        F.lit(", value = "),
        F.coalesce(decode_utf8(value), F.lit("null")),
    )


def dump_topic(topic_df: DataFrame) -> DataFrame:
    """Every record as one listing line, malformed payloads included."""
    line = dump_line(F.col("offset"), F.col("key"), F.col("value")).alias("line")
    return one_copy(dealt_by_record(topic_df.select(*RECORD_ID, line)))
