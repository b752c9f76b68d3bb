"""Operational reports: watermark progress, late data, consumer lag, printing.

These answer the questions an operator of the metric streams asks: how far
the watermark has moved, which records the windowed stream dropped as late
and what that cost each window, how far each consumer group is behind, and
what a job printed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import lateness, records
from tidemark.plans.point_jobs import metric_points
from tidemark.plans.tables import read_table
from tidemark.plans.topic_jobs import metrics_topic
from tidemark.sources import offsets
from tidemark.sources.sinks import print_sink
from tidemark.sources.topic_log import payload_text
from tidemark.workspace import fresh_dir


def watermark_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watermark after each arrival minute, and the records of that minute."""
    marks = lateness.watermarks_by_minute(metric_points(spark, tables_dir))
    return marks.select("minute_start", F.col("watermark_after").alias("watermark_ms"), "records")


def drop_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records a windowed stream drops because their window had closed."""
    late = lateness.late_records(metric_points(spark, tables_dir))
    return late.select("seq", "name", "timestamp", "window_start", "arrived", "watermark_ms")


def late_data_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window with late records: how many and how much value lateness removed."""
    return lateness.late_impact(metric_points(spark, tables_dir))


def topic_drop_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic records the windowed topic streams drop because their window had closed.

    The topic streams take one broker-time minute per micro-batch; this is
    the same lateness rule applied in batch to the parsed topic, so the
    dropped records can be listed, counted and replayed. The parsed records
    are written once, for the watermarks and for the records themselves.
    """
    path = fresh_dir(spark, "late-parsed")
    records.parse_metrics(metrics_topic(spark, tables_dir)).write.parquet(path)
    parsed = spark.read.parquet(path)
    late = lateness.late_records(parsed, arrival="arrived")
    return late.select("partition", "offset", "name", "timestamp", "window_start", "arrived", "watermark_ms")


def topic_late_data_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and window of the topic with late records: what the topic streams lost."""
    parsed = records.parse_metrics(metrics_topic(spark, tables_dir))
    return lateness.late_impact(parsed, arrival="arrived", cells_dir=fresh_dir(spark, "late-cells"))


def topic_closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window sums and counts the windowed topic stream emits, recomputed in batch.

    Same records, lateness and closing rule as the stream over the topic
    (one broker-time minute per micro-batch, 2 s watermark), without running
    a stream: a cheap way to reconcile a stream's output, or to know what it
    would emit, over a whole archive.
    """
    parsed = records.parse_metrics(metrics_topic(spark, tables_dir))
    return lateness.closed_windows(parsed, arrival="arrived", cells_dir=fresh_dir(spark, "closed-cells"))


def consumer_group_resume_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group: the starting offsets that resume it on the metrics topic."""
    commits = read_table(spark, tables_dir, "consumer_offsets")
    topic = metrics_topic(spark, tables_dir).select("topic", "partition")
    return offsets.starting_offsets_by_group(commits, topic)


def consumer_group_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: current commit, log end offset and lag."""
    commits = read_table(spark, tables_dir, "consumer_offsets")
    topic = metrics_topic(spark, tables_dir).select("partition", "offset")
    return offsets.consumer_lag(commits, topic)


def print_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print every payload of the topic to standard output; return what was printed."""
    text = payload_text(metrics_topic(spark, tables_dir))
    print_sink(text, "raw")
    return text


# DuckDB SQL stating the same results. Micro-batches are arrival minutes; the
# watermark before a minute is the largest earlier event time minus 2 s (0
# before the first), and a record is late when its window ended at or before it.
_MINUTE_MARKS = """
WITH pm AS (
  SELECT *, date_trunc('minute', arrived) AS minute_start,
         "timestamp" - ((("timestamp" % 5000) + 5000) % 5000) AS ws
  FROM metric_points
), per_minute AS (
  SELECT minute_start, count(*) AS records, max("timestamp") AS max_ts FROM pm GROUP BY minute_start
), marks AS (
  SELECT minute_start, records,
         coalesce(max(max_ts) OVER (ORDER BY minute_start
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000, 0) AS wm_before,
         max(max_ts) OVER (ORDER BY minute_start
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2000 AS wm_after
  FROM per_minute
), marked AS (
  SELECT pm.*, marks.wm_before, ws + 5000 <= marks.wm_before AS late
  FROM pm JOIN marks USING (minute_start)
)
"""

WATERMARK_PER_MINUTE_SQL = _MINUTE_MARKS + """
SELECT minute_start, wm_after AS watermark_ms, records FROM marks
"""

LATE_RECORDS_SQL = _MINUTE_MARKS + """
SELECT seq, name, "timestamp", ws AS window_start, arrived, wm_before AS watermark_ms
FROM marked WHERE late
"""

LATE_LOSS_PER_WINDOW_SQL = _MINUTE_MARKS + """
SELECT name, ws AS window_start,
       count(*) FILTER (WHERE late) AS n_late,
       CAST(coalesce(sum(value) FILTER (WHERE late), 0) AS BIGINT) AS value_late,
       count(*) AS n_total,
       count(*) > count(*) FILTER (WHERE late) AS emitted
FROM marked GROUP BY name, ws HAVING count(*) FILTER (WHERE late) > 0
"""

CLOSED_WINDOWS_ON_TIME_SQL = _MINUTE_MARKS + """
SELECT name, ws AS window_start, ws + 5000 AS window_end,
       CAST(sum(value) AS BIGINT) AS value_sum, count(*) AS n
FROM marked
WHERE NOT late AND ws + 5000 <= (SELECT max("timestamp") - 2000 FROM metric_points)
GROUP BY name, ws
"""

CONSUMER_LAG_SQL = """
WITH current AS (
  SELECT group_id, partition, committed_offset, committed_at,
         row_number() OVER (PARTITION BY group_id, partition
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_offsets WHERE topic = 'metrics'
), ends AS (
  SELECT partition, max("offset") + 1 AS end_offset
  FROM topic_records WHERE topic = 'metrics' GROUP BY partition
)
SELECT c.group_id, c.partition, c.committed_offset, c.committed_at, e.end_offset,
       e.end_offset - c.committed_offset AS lag
FROM current c LEFT JOIN ends e USING (partition) WHERE c.rn = 1
"""

STARTING_OFFSETS_SQL = """
WITH current AS (
  SELECT group_id, partition, committed_offset,
         row_number() OVER (PARTITION BY group_id, partition
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_offsets WHERE topic = 'metrics'
), parts AS (
  SELECT DISTINCT topic, partition FROM topic_records WHERE topic = 'metrics'
), groups AS (
  SELECT DISTINCT 'metrics' AS topic, group_id FROM current
), grid AS (
  SELECT g.group_id, p.partition, c.committed_offset
  FROM groups g JOIN parts p ON p.topic = g.topic
  LEFT JOIN current c ON c.group_id = g.group_id AND c.partition = p.partition AND c.rn = 1
)
SELECT group_id, 'metrics' AS topic,
       '{"metrics":{' || string_agg('"' || partition || '":' || coalesce(committed_offset, -1), ','
                                    ORDER BY partition) || '}}' AS starting_offsets,
       count(committed_offset) AS committed_partitions,
       count(*) - count(committed_offset) AS latest_partitions
FROM grid GROUP BY group_id
"""
