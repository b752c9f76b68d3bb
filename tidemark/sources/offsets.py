"""Consumer-group offsets on the metrics topic: current commits, lag and resume.

The commit log has one row per commit. A group's current commit for a
partition is its latest (largest ``committed_at``; on a tie the larger
offset). A commit that moved backwards (a reset) is honoured when it is the
latest. The commit tables are small (groups x partitions), while the topic log
is large; jobs aggregate the log to one row per partition before joining, or
join the small commits table to it, broadcast after its size is checked.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import join_to_small
from tidemark.operators.windows import arrival_key
from tidemark.schema import METRICS_TOPIC
from tidemark.sources.topic_log import one_copy
from tidemark.workspace import unique_name


def current_commits(commits: DataFrame, topic: str = METRICS_TOPIC) -> DataFrame:
    """The current commit per (group_id, partition) of ``topic``."""
    order = arrival_key(commits, ["committed_at", "committed_offset"])
    return (
        commits.where(F.col("topic") == topic)
        .groupBy("group_id", "topic", "partition")
        .agg(
            F.max_by("committed_offset", order).alias("committed_offset"),
            F.max_by("committed_at", order).alias("committed_at"),
        )
    )


def log_end_offsets(topic_df: DataFrame) -> DataFrame:
    """One past the largest offset of each partition (the next offset to be written)."""
    return topic_df.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, topic_df: DataFrame, topic: str = METRICS_TOPIC) -> DataFrame:
    """Per group and partition with a commit: committed offset, log end and lag."""
    current = current_commits(commits, topic)
    ends = log_end_offsets(topic_df)
    joined = current.join(ends, "partition", "left")
    return joined.select(
        "group_id",
        "partition",
        "committed_offset",
        "committed_at",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def resume_from_commits(topic_df: DataFrame, commits: DataFrame, topic: str = METRICS_TOPIC) -> DataFrame:
    """Records each group reads when it resumes from its current commits.

    For every (group, partition) with a current commit ``c``, the records of
    that partition with ``offset >= c``; partitions a group never committed
    start at the end and give nothing. The scan skips what lies before the
    lowest commit of each partition. Copies in an archive are kept once.
    """
    current = current_commits(commits, topic).select("group_id", "partition", "committed_offset")
    # One row per partition of the topic.
    lowest = current.groupBy("partition").agg(F.min("committed_offset")).collect()
    wanted = [(F.col("partition") == p) & (F.col("offset") >= o) for p, o in lowest]
    needed = topic_df.where(reduce(or_, wanted, F.lit(False))).select("partition", "offset", "value")
    joined = join_to_small(one_copy(needed), current, "partition")
    return joined.where(F.col("offset") >= F.col("committed_offset")).select(
        "group_id", "partition", "offset", "value"
    )


def kafka_starting_offsets(current: list[tuple[int, int]], topic: str = METRICS_TOPIC) -> str:
    """``startingOffsets`` JSON for Spark's Kafka source from (partition, offset) pairs.

    Partitions missing from ``current`` are given -1, which makes Kafka start
    them at the latest offset.
    """
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(current)}})


def starting_offsets_by_group(commits: DataFrame, topic_df: DataFrame, topic: str = METRICS_TOPIC) -> DataFrame:
    """Per consumer group, the ``startingOffsets`` JSON that resumes it on ``topic``.

    Every partition of the topic log appears in each group's map: with the
    group's current committed offset, or -1 (start at the latest offset, as
    a consumer with no commit does) where the group never committed. Columns:
    ``group_id``, ``topic``, ``starting_offsets``, ``committed_partitions``
    and ``latest_partitions``.

    Both sides are reduced before they meet: the log to one sorted list of
    partition numbers per topic, the commits to one row per group and
    partition. The join is on the topic, so no pairs are formed beyond one
    row per group, and each group's map holds one entry per partition.
    """
    partitions = (
        topic_df.where(F.col("topic") == topic)
        .groupBy("topic")
        .agg(F.sort_array(F.collect_set("partition")).alias("partitions"))
    )
    current = current_commits(commits, topic)
    per_group = current.groupBy("group_id", "topic").agg(
        F.map_from_entries(F.collect_list(F.struct("partition", "committed_offset"))).alias("committed")
    )
    joined = per_group.join(partitions, "topic")
    offsets = F.transform(
        F.col("partitions"),
        lambda p: F.struct(
            p.cast("string").alias("key"),
            F.coalesce(F.try_element_at(F.col("committed"), p), F.lit(-1).cast("bigint")).alias("value"),
        ),
    )
    by_partition = F.map_from_entries(offsets)
    resumed = F.size(F.filter(F.col("partitions"), lambda p: F.try_element_at(F.col("committed"), p).isNotNull()))
    return joined.select(
        "group_id",
        "topic",
        F.to_json(F.create_map(F.col("topic"), by_partition)).alias("starting_offsets"),
        resumed.alias("committed_partitions"),
        (F.size("partitions") - resumed).alias("latest_partitions"),
    )


def starts_at(commits: DataFrame, topic_df: DataFrame, at: Column, topic: str = METRICS_TOPIC) -> DataFrame:
    """Rows (group_id, partition, start_offset): where each group starts in every partition at the instant ``at``.

    That is the group's current commit of that time. Without one it is the end of the
    partition then: one past its last offset before ``at``, or its first offset.
    """
    known = commits.where(F.col("topic") == topic)
    before = F.when(F.col("timestamp") < at, F.col("offset") + 1)
    ends = topic_df.groupBy("partition").agg(F.coalesce(F.max(before), F.min("offset")).alias("end_offset"))
    # One entry per partition, for each of the groups.
    listed = ends.collect()
    every = F.map_from_arrays(
        F.array(*[F.lit(p) for p, _ in listed]).cast("array<int>"), F.array(*[F.lit(end) for _, end in listed]).cast("array<long>")
    )
    slots = known.select("group_id").distinct().select("group_id", F.explode(every).alias("partition", "end_offset"))
    current = current_commits(known.where(F.col("committed_at") < at), topic)
    return slots.join(current, ["group_id", "partition"], "left").select(
        "group_id", "partition", F.coalesce("committed_offset", "end_offset").alias("start_offset")
    )


def pinned(starts: DataFrame, path: str) -> DataFrame:
    """The start positions kept at ``path``; at the first call those in ``starts`` are written there.

    A stream that keeps them beside its checkpoint resumes from the same start, however
    far its groups have committed since.
    """
    spark = starts.sparkSession
    file_path = spark._jvm.org.apache.hadoop.fs.Path
    kept = file_path(path)
    fs = kept.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(kept):
        # Renamed when complete, so that a run that fails here leaves no half of a start.
        written = unique_name(path)
        starts.write.parquet(written)
        fs.rename(file_path(written), kept)
    return spark.read.schema(starts.schema).parquet(path)
