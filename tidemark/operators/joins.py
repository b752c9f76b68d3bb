"""Joining records to a table with one row per minute, partition or group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import fresh_dir

# A table of this many narrow rows takes some tens of megabytes on an executor.
MAX_BROADCAST_ROWS = 1_000_000


def join_to_small(rows: DataFrame, small: DataFrame, on: str | list[str], *, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner join of many ``rows`` to a ``small`` table on columns with few values.

    ``small`` is written to the shared folder once and counted. Up to
    ``max_rows`` rows it is broadcast, so that the records are not shuffled on a
    column in which one value can hold much of them. A larger table has enough
    keys for a shuffled join, in which adaptive execution splits hot ones.
    """
    spark = small.sparkSession
    path = fresh_dir(spark, "small-side")
    small.write.parquet(path)
    stored = spark.read.schema(small.schema).parquet(path)
    return rows.join(F.broadcast(stored) if stored.count() <= max_rows else stored, on)
