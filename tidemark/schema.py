"""Schemas and default settings shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Defaults of the windowed jobs: 5 s tumbling event-time windows and a
# watermark trailing the largest event time seen by 2 s.
WINDOW_MS = 5000
DELAY_MS = 2000

# Topic names: the metrics topic, the replay topic metrics are republished to,
# and the topic that closed-window results are published to.
METRICS_TOPIC = "metrics"
REPLAY_TOPIC = "metrics.replay"
RESULTS_TOPIC = "metrics.windows"

# Separator-free 32-bit two's-complement bounds used by the wrapping sum.
INT32_MIN = -(2**31)
INT32_SPAN = 2**32

# A record of a topic log, with the column names and types of Spark's Kafka
# source. Archived logs in Parquet carry the same columns.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The typed metric record: series name, event time in epoch milliseconds and a
# 32-bit sample.
METRIC = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("value", T.IntegerType()),
    ]
)

# Metric records landed by agents that bypass the topic.
METRIC_POINT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("value", T.IntegerType()),
    ]
)

# Partial (sum, count) accumulators per series and window, emitted by shards.
WINDOW_PARTIAL = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("value_sum", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

# The commit log of consumer groups.
CONSUMER_OFFSET = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Columns of every windowed sum-and-count result.
WINDOW_KEY = ["name", "window_start", "window_end"]
SUM_COUNT_COLUMNS = WINDOW_KEY + ["value_sum", "n"]
