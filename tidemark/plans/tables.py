"""Reading the input tables of the jobs from a folder of Parquet tables.

Each table is read with its fixed schema, so a job never depends on schema
inference and a missing column fails at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.schema import CONSUMER_OFFSET, METRIC_POINT, TOPIC_RECORD, WINDOW_PARTIAL

SCHEMAS: dict[str, T.StructType] = {
    "topic_records": TOPIC_RECORD,
    "metric_points": METRIC_POINT,
    "window_partials": WINDOW_PARTIAL,
    "consumer_offsets": CONSUMER_OFFSET,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Pattern for the files of table ``name`` alone; a file stream reads a single file only by a pattern."""
    return f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
