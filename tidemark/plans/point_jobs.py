"""Batch jobs over typed metric records (the ``metric_points`` table).

These records were landed by agents that bypass the topic; they are already
typed, carry an arrival time ``arrived`` and a unique record id ``seq``, and
arrival order is ``(arrived, seq)``. In batch nothing is late: every record
counts, including old strays and timestamps of 0 or in seconds, which fall
into windows near 1970.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.payload import encode_columns, encode_metric
from tidemark.operators import windows
from tidemark.plans.tables import read_table
from tidemark.schema import REPLAY_TOPIC, SUM_COUNT_COLUMNS
from tidemark.sources.sinks import publish_batch, topic_rows
from tidemark.workspace import fresh_dir


def metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed metric records."""
    return read_table(spark, tables_dir, "metric_points")


def encode_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as compact wire JSON text."""
    pts = metric_points(spark, tables_dir)
    raw = encode_metric(F.col("name"), F.col("timestamp"), F.col("value"))
    return pts.select("seq", raw.alias("raw"))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its event time from the millisecond timestamp."""
    pts = metric_points(spark, tables_dir).select("seq", "timestamp")
    return windows.event_time(pts)


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's 5 s tumbling window."""
    pts = metric_points(spark, tables_dir).select("seq", "timestamp")
    return windows.tumbling_window(pts).select("seq", "window_start", "window_end")


def key_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per exact series name."""
    return windows.count_by_name(metric_points(spark, tables_dir))


def window_sum_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and window: 64-bit value sum and record count."""
    return windows.window_sum_count(metric_points(spark, tables_dir))


def window_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and window: last-arrived timestamp and 64-bit value sum."""
    return windows.window_reduce(metric_points(spark, tables_dir))


def window_reduce_wrap32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed reduce with a 32-bit wrapping sum."""
    return windows.window_reduce(metric_points(spark, tables_dir), wrap32=True)


def window_process_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and window: a record with timestamp 0 and the value sum."""
    return windows.window_process_sum(metric_points(spark, tables_dir))


def window_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and window: names joined, last-arrived timestamp and value sum."""
    return windows.window_concat(metric_points(spark, tables_dir))


def results_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each windowed sum-and-count result as one compact JSON object."""
    totals = window_sum_count(spark, tables_dir)
    return totals.select("name", "window_start", encode_columns(SUM_COUNT_COLUMNS).alias("json"))


def publish_metrics_to_topic(
    spark: SparkSession, tables_dir: str, *, bootstrap_servers: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Encode every record as wire JSON and publish it, keyless, to the replay topic.

    The records are written to a topic archive, which also keeps ``seq`` for
    checking, and with ``bootstrap_servers`` sent to Kafka. Returns what was published.
    """
    pts = metric_points(spark, tables_dir)
    raw = encode_metric(F.col("name"), F.col("timestamp"), F.col("value"))
    out = topic_rows(pts.select("seq", raw.alias("raw")), REPLAY_TOPIC, value=F.col("raw")).drop("raw")
    path = out_dir or fresh_dir(spark, "publish-metrics")
    publish_batch(out, path, bootstrap_servers=bootstrap_servers)
    return spark.read.parquet(path).select("seq", "topic", "key", "value")


# DuckDB SQL stating the same results over the ``metric_points`` table; the
# tests compare the jobs with it. ``ws`` is the window start, rounded down
# for negative timestamps too.
_WINDOWED_POINTS = """
    SELECT *, "timestamp" - ((("timestamp" % 5000) + 5000) % 5000) AS ws FROM metric_points
"""

EVENT_TIME_SQL = """
SELECT seq, "timestamp", epoch_ms("timestamp") AS event_time FROM metric_points
"""

TUMBLING_WINDOW_SQL = f"""
SELECT seq, ws AS window_start, ws + 5000 AS window_end FROM ({_WINDOWED_POINTS})
"""

COUNT_PER_NAME_SQL = """
SELECT name, count(*) AS n FROM metric_points GROUP BY name
"""

SUM_COUNT_PER_WINDOW_SQL = f"""
SELECT name, ws AS window_start, ws + 5000 AS window_end,
       CAST(sum(value) AS BIGINT) AS value_sum, count(*) AS n
FROM ({_WINDOWED_POINTS}) GROUP BY name, ws
"""

LAST_ARRIVED_PER_WINDOW_SQL = f"""
SELECT name, ws AS window_start, ws + 5000 AS window_end,
       (list("timestamp" ORDER BY arrived DESC, seq DESC))[1] AS "timestamp",
       CAST(sum(value) AS BIGINT) AS value
FROM ({_WINDOWED_POINTS}) GROUP BY name, ws
"""

LAST_ARRIVED_WRAPPED_PER_WINDOW_SQL = f"""
SELECT name, ws AS window_start, ws + 5000 AS window_end,
       (list("timestamp" ORDER BY arrived DESC, seq DESC))[1] AS "timestamp",
       CAST((((CAST(sum(value) AS BIGINT) + 2147483648) % 4294967296) + 4294967296) % 4294967296
            - 2147483648 AS INTEGER) AS value
FROM ({_WINDOWED_POINTS}) GROUP BY name, ws
"""

ZERO_TIME_SUM_PER_WINDOW_SQL = f"""
SELECT name, ws AS window_start, ws + 5000 AS window_end,
       CAST(0 AS BIGINT) AS "timestamp", CAST(sum(value) AS BIGINT) AS value
FROM ({_WINDOWED_POINTS}) GROUP BY name, ws
"""

NAMES_JOINED_PER_WINDOW_SQL = f"""
SELECT name, ws AS window_start, ws + 5000 AS window_end,
       string_agg(name, '' ORDER BY arrived, seq) AS names,
       (list("timestamp" ORDER BY arrived DESC, seq DESC))[1] AS "timestamp",
       CAST(sum(value) AS BIGINT) AS value
FROM ({_WINDOWED_POINTS}) GROUP BY name, ws
"""

WINDOW_RESULT_JSON_SQL = f"""
SELECT name, window_start,
       '{{' || CASE WHEN name IS NULL THEN '' ELSE '"name":' || to_json(name) || ',' END
           || '"window_start":' || window_start || ',"window_end":' || window_end
           || ',"value_sum":' || value_sum || ',"n":' || n || '}}' AS json
FROM ({SUM_COUNT_PER_WINDOW_SQL})
"""

WIRE_JSON_SQL = """
SELECT seq,
       '{' || CASE WHEN name IS NULL THEN '' ELSE '"name":' || to_json(name) || ',' END
           || '"timestamp":' || "timestamp" || ',"value":' || value || '}' AS raw
FROM metric_points
"""
