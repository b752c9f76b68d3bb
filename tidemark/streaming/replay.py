"""Staging an archive by arrival minute, so that a stream can read one minute at a time.

What a windowed stream emits depends on when its watermark advances. A replay
therefore lands one minute of arrivals in the folder that Spark's own Parquet stream
source reads, and the next one only when the stream has written that micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MINUTE_COLUMN = "replay_minute"


def minute_of(col: str) -> F.Column:
    """Epoch minute number of a timestamp column."""
    return F.floor(F.unix_millis(F.col(col)) / F.lit(60_000)).cast("bigint")


def stage_by_minute(df: DataFrame, arrival_col: str, staged_dir: str, *, dedupe: bool = False) -> list[int]:
    """Write ``df`` partitioned by arrival minute; return the minutes in order.

    With ``dedupe`` exact copies of rows are removed first (an archive can
    hold copies of replayed log segments). The rows of a minute are dealt by
    their hash over as many files as the cluster has cores, so that a
    micro-batch is parsed by all of them, also where one hot key or topic
    partition dominates. Adaptive execution merges the files of a small table.
    The returned list has one entry per minute of arrivals, which is small.
    """
    rows = df.distinct() if dedupe else df
    share = F.pmod(F.xxhash64(*df.columns), F.lit(df.sparkSession.sparkContext.defaultParallelism))
    staged = rows.withColumn(MINUTE_COLUMN, minute_of(arrival_col)).repartition(MINUTE_COLUMN, share)
    staged.write.mode("overwrite").partitionBy(MINUTE_COLUMN).parquet(staged_dir)
    staged_table = df.sparkSession.read.schema(f"{MINUTE_COLUMN} long").parquet(staged_dir)
    return sorted(r[0] for r in staged_table.select(MINUTE_COLUMN).distinct().collect())


def land_minute(spark: SparkSession, staged_dir: str, minute: int, folder: str) -> None:
    """Move the files of one staged minute into the folder that a stream reads.

    A minute that was moved before stays as it is, so a repeated micro-batch
    lands nothing twice.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    staged, landed = path(f"{staged_dir}/{MINUTE_COLUMN}={minute}"), path(f"{folder}/{minute}")
    fs = staged.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(staged):
        fs.mkdirs(landed.getParent())
        if not fs.rename(staged, landed):
            raise OSError(f"cannot move {staged.toString()} to {landed.toString()}")
