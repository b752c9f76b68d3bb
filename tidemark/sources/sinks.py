"""Sinks: tables, the print sink and topic sinks.

* Tables are Parquet folders.
* The print sink writes each element to standard output on the executor that
  holds it, as stream processors print on their workers; nothing is collected
  to the driver.
* The topic sink publishes rows with ``key``, ``value`` and ``topic`` columns to
  a topic archive, which has all columns of a topic log, and from there to Kafka
  if brokers are given.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.workspace import ship_package


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write a batch DataFrame as a Parquet table."""
    df.write.mode(mode).parquet(path)


def window_hour(window_start: str = "window_start"):
    """Partition value of a window: the epoch hour its start falls in."""
    return F.floor(F.col(window_start) / F.lit(3_600_000)).cast("bigint")


def print_rows(rows) -> None:
    """Print each row's first column on its own line to standard output."""
    out = sys.stdout
    out.writelines(f"{row[0]}\n" for row in rows)
    out.flush()


def print_batches(batches):
    """Print the only column of Arrow batches as :func:`print_rows` does, and hand on nothing."""
    for batch in batches:
        print_rows(zip(batch.column(0).to_pylist()))
        yield batch.slice(0, 0)


def print_sink(df: DataFrame, column: str) -> None:
    """Print every element of a batch DataFrame's ``column`` on the executors."""
    ship_package(df.sparkSession)
    text = df.select(F.col(column).cast("string").alias("text"))
    text.mapInArrow(print_batches, "text string").write.format("noop").mode("overwrite").save()


def print_first_column(batches):
    """Print the first column of Arrow batches as :func:`print_rows` does, and hand on the others."""
    for batch in batches:
        print_rows(zip(batch.column(0).to_pylist()))
        yield batch.select(batch.schema.names[1:])


def printed(df: DataFrame, text: Column) -> DataFrame:
    """``df`` unchanged; each row's ``text`` is printed by the executor that makes the row."""
    ship_package(df.sparkSession)
    return df.select(text.cast("string").alias("printed_text"), "*").mapInArrow(print_first_column, df.schema)


def topic_rows(df: DataFrame, topic: str, key=None, value=None) -> DataFrame:
    """Rows ready for a topic sink: ``topic``, ``key`` and ``value`` as bytes."""
    key_col = F.lit(None).cast("binary") if key is None else key.cast("binary")
    return df.select(
        "*",
        F.lit(topic).alias("topic"),
        key_col.alias("key"),
        value.cast("binary").alias("value"),
    )


# Partitions of a topic archive that the topic sink writes.
TOPIC_PARTITIONS = 8


def free_offset(spark: SparkSession, path: str, batch_id: int) -> int:
    """The first offset after those of the batches before ``batch_id`` in a topic archive."""
    if batch_id == 0:
        return 0
    earlier = spark.read.schema("offset long, batch long").parquet(path).where(F.col("batch") < batch_id)
    last = earlier.agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish_batch(
    df: DataFrame, path: str, *, batch_id: int = 0, first: int | None = None, bootstrap_servers: str | None = None
) -> int:
    """Publish rows with ``topic``, ``key`` and ``value`` to the topic archive at ``path``.

    Publishing a batch id again replaces that batch, so a repeated micro-batch
    leaves no copies. Records with equal keys share a partition; offsets are
    unique and rise with the batch id, with gaps. Other columns of ``df`` are
    kept in the archive. With ``bootstrap_servers`` the archived batch is then
    sent to Kafka, which can receive a batch twice if it is repeated.

    Returns the first offset after this batch. Given to the next one as ``first``, it
    saves that batch the search through all earlier ones.
    """
    spark = df.sparkSession
    if first is None:
        first = free_offset(spark, path, batch_id)
    published = Observation()
    spread = F.when(F.col("key").isNull(), F.spark_partition_id()).otherwise(F.hash("key"))
    target = f"{path}/batch={batch_id}"
    df.select(
        "*",
        F.pmod(spread, F.lit(TOPIC_PARTITIONS)).cast("int").alias("partition"),
        (F.lit(first).cast("bigint") + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).observe(published, F.max("offset").alias("last")).write.mode("overwrite").parquet(target)
    if bootstrap_servers:
        # Without a "topic" option the Kafka sink routes each row by its topic column.
        records = spark.read.schema("key binary, value binary, topic string").parquet(target)
        records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    last = published.get["last"]
    return first if last is None else last + 1
