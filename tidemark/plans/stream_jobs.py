"""Streaming jobs, run over the archived tables by replaying them as streams.

Each job returns the table its streaming query wrote. Topic jobs read the
``metrics`` topic with the fixed topic-record schema; windowed jobs take
event time from the payload, keep a 2 s watermark, drop records whose window
has closed, and emit each window once when the watermark passes its end. The
broker-time minute is the micro-batch, as a consumer polling once a minute
would see the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.payload import encode_columns
from tidemark.operators import records, windows
from tidemark.operators.custom import (
    APPENDED_STATE,
    aggregate_windows,
    process_windows,
    reduce_windows,
    sum_count_columns,
)
from tidemark.operators.joins import join_to_small
from tidemark.operators.windows import TOPIC_ARRIVAL
from tidemark.plans.callback_jobs import higher_sample, open_high_low_close, window_percentiles
from tidemark.plans.tables import read_table
from tidemark.schema import METRICS_TOPIC, RESULTS_TOPIC, SUM_COUNT_COLUMNS, WINDOW_KEY
from tidemark.sources import offsets, topic_log
from tidemark.sources.sinks import publish_batch, topic_rows
from tidemark.streaming.accounts import RecordAccounts, open_windows, reconcile
from tidemark.streaming.catch_up import SMALLEST_WATERMARK, Backlog, window_sum_count_saved
from tidemark.streaming.jobs import (
    StreamPaths,
    points_minute_stream,
    run_topic_stream,
    run_windowed,
    topic_minute_stream,
    watermarked_points,
    watermarked_topic_metrics,
    midpoint_broker_time,
    run_topic_files,
    run_topic_ingest,
)
from tidemark.streaming.late import late_records, shares_and_late_records
from tidemark.streaming.revisions import revised_totals, revision_writer

REDUCE_COLUMNS = ["name", "window_start", "window_end", "timestamp", "value"]
CONCAT_COLUMNS = ["name", "window_start", "window_end", "names", "timestamp", "value"]


# -- stateless topic streams -------------------------------------------------


def stream_parse_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic as a stream: parse every payload and append valid records."""
    return run_topic_ingest(spark, tables_dir, "stream-parse")[0]


def stream_parse_metrics_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest stream stopped halfway through the topic and restarted on its checkpoint."""
    split = midpoint_broker_time(spark, tables_dir)
    return run_topic_ingest(spark, tables_dir, "stream-parse-restart", split_at=split)[0]


def stream_project_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the series name of every valid record."""
    return run_topic_stream(spark, tables_dir, records.project_name, "stream-names")


def stream_filter_value_gt7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the payloads whose parsed value is strictly greater than 7."""
    def keep(stream: DataFrame) -> DataFrame:
        return records.filter_value_above(stream, 7)

    return run_topic_stream(spark, tables_dir, keep, "stream-gt7")


def stream_filter_value_gt5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the payloads whose parsed value is strictly greater than 5."""
    def keep(stream: DataFrame) -> DataFrame:
        return records.filter_value_above(stream, 5)

    return run_topic_stream(spark, tables_dir, keep, "stream-gt5")


def stream_wrap_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream each valid record wrapped in a one-element list."""
    return run_topic_stream(spark, tables_dir, records.wrap_in_list, "stream-wrap")


def stream_dump_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the topic as a stream and list every record as the console consumer does."""
    return run_topic_stream(spark, tables_dir, topic_log.dump_topic, "stream-dump")


def topic_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every consumer group resumed from its current commits, as a checkpointed stream."""
    commits = read_table(spark, tables_dir, "consumer_offsets")

    def resume(stream: DataFrame) -> DataFrame:
        return offsets.resume_from_commits(stream, commits, METRICS_TOPIC)

    return run_topic_stream(spark, tables_dir, resume, "topic-resume", key=["group_id", "partition", "offset"])


# -- windowed topic streams --------------------------------------------------


def _sum_count(stream: DataFrame) -> DataFrame:
    return windows.window_sum_count(watermarked_topic_metrics(stream))


def _reduce(stream: DataFrame) -> DataFrame:
    return windows.window_reduce(watermarked_topic_metrics(stream), order=TOPIC_ARRIVAL)


def _process_sum(stream: DataFrame) -> DataFrame:
    return windows.window_process_sum(watermarked_topic_metrics(stream))


def _concat(stream: DataFrame) -> DataFrame:
    return windows.window_concat(watermarked_topic_metrics(stream), order=TOPIC_ARRIVAL)


def stream_window_sum_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and closed window: sum and count of on-time values."""
    replay = topic_minute_stream(spark, tables_dir, "stream-sum-count")
    return run_windowed(replay, _sum_count, SUM_COUNT_COLUMNS)


def stream_window_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and closed window: last-arrived timestamp and value sum."""
    replay = topic_minute_stream(spark, tables_dir, "stream-reduce")
    return run_windowed(replay, _reduce, REDUCE_COLUMNS)


def stream_window_process_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and closed window: a record with timestamp 0 and the value sum."""
    replay = topic_minute_stream(spark, tables_dir, "stream-process-sum")
    return run_windowed(replay, _process_sum, REDUCE_COLUMNS)


def stream_window_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and closed window: names joined, last-arrived timestamp, value sum."""
    replay = topic_minute_stream(spark, tables_dir, "stream-concat")
    return run_windowed(replay, _concat, CONCAT_COLUMNS)


def stream_window_sum_count_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed sum and count in two runs on one checkpoint and sink.

    The first run stops before the minute that starts 30 minutes after the
    first broker minute; the second run restarts on its checkpoint, with the
    watermark and open windows carried over.
    """
    replay = topic_minute_stream(spark, tables_dir, "stream-sum-count-restart")
    restart_at = replay.minutes[0] + 30 if replay.minutes else None
    return run_windowed(replay, _sum_count, SUM_COUNT_COLUMNS, restart_at=restart_at)


def stream_late_side_table(spark: SparkSession, tables_dir: str, *, restart_after: int | None = None) -> DataFrame:
    """The records that come too late for their window, written aside by the stream that adds up the others.

    With ``restart_after`` the stream is stopped after so many minutes of the log and restarted on its checkpoint.
    """
    replay = topic_minute_stream(spark, tables_dir, "stream-late-side")
    if not replay.minutes:
        record = "partition int, offset long, arrived timestamp, name string, timestamp long, value int"
        return spark.createDataFrame([], f"{record}, window_start long, watermark_ms long")

    def job(stream: DataFrame) -> DataFrame:
        return shares_and_late_records(watermarked_topic_metrics(stream))

    restart_at = None if restart_after is None else replay.minutes[0] + restart_after
    return late_records(run_windowed(replay, job, ["*"], restart_at=restart_at, echo=False, settings=APPENDED_STATE))


def reconcile_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker minute: how many records the windowed sum and count emitted, dropped or still holds.

    A record whose window was neither emitted nor held would be in ``records`` alone.
    """
    replay = topic_minute_stream(spark, tables_dir, "stream-reconcile")
    accounts = RecordAccounts(spark, f"{replay.paths.root}/accounts")
    totals = run_windowed(replay, _sum_count, SUM_COUNT_COLUMNS, beside=accounts.write)
    # An empty topic starts no stream, which then has no state.
    held = open_windows(spark, replay.paths.checkpoint) if replay.minutes else totals
    log = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == METRICS_TOPIC)
    return reconcile(log, accounts.rows(), totals, held).drop("lost")


def stream_catch_up_windows(spark: SparkSession, tables_dir: str, *, restart_after: int | None = None) -> DataFrame:
    """Windowed sum and count over a backlog, with a watermark that waits for the slowest partition.

    ``n_saved`` counts the records that a common watermark would have dropped. With
    ``restart_after`` the stream is restarted on its checkpoint after so many steps.
    """
    log = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == METRICS_TOPIC)
    backlog = Backlog.stage_partitions(spark, log, "catch-up")
    columns = [*SUM_COUNT_COLUMNS, "n_saved"]
    return run_windowed(backlog, window_sum_count_saved, columns, restart_at=restart_after, settings=SMALLEST_WATERMARK)


def publish_window_results(
    spark: SparkSession, tables_dir: str, *, bootstrap_servers: str | None = None
) -> DataFrame:
    """Publish every closed window's sum and count to the results topic, keyed by name.

    The topic archive also keeps ``name`` and ``window_start`` for checking;
    with ``bootstrap_servers`` the records go to Kafka too.
    """
    replay = topic_minute_stream(spark, tables_dir, "publish-windows")

    def results(stream: DataFrame) -> DataFrame:
        rows = topic_rows(_sum_count(stream), RESULTS_TOPIC, key=F.col("name"), value=encode_columns(SUM_COUNT_COLUMNS))
        return rows.select("name", "window_start", "topic", "key", "value")

    free = None

    def publish(batch: DataFrame, batch_id: int) -> None:
        nonlocal free
        free = publish_batch(batch, replay.paths.sink, batch_id=batch_id, first=free, bootstrap_servers=bootstrap_servers)

    return run_windowed(replay, results, ["name", "window_start", "key", "value"], echo=False, writer_fn=publish)


# -- typed metric record streams ---------------------------------------------


def window_emit_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed sum and count of typed records, each closed window emitted once."""
    replay = points_minute_stream(spark, tables_dir, "emit-once")
    def job(stream: DataFrame) -> DataFrame:
        return windows.window_sum_count(watermarked_points(stream))

    return run_windowed(replay, job, SUM_COUNT_COLUMNS)


def udaf_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed sum and count through a user accumulator kept in streaming state."""
    replay = points_minute_stream(spark, tables_dir, "udaf-aggregate")
    def job(stream: DataFrame) -> DataFrame:
        return aggregate_windows(watermarked_points(stream), sum_count_columns())

    return run_windowed(replay, job, SUM_COUNT_COLUMNS)


def stream_udaf_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and closed window: the highest sample and when it occurred, by a user's reduce function."""
    replay = points_minute_stream(spark, tables_dir, "udaf-reduce")
    def job(stream: DataFrame) -> DataFrame:
        return reduce_windows(watermarked_points(stream), higher_sample)

    return run_windowed(replay, job, REDUCE_COLUMNS)


def stream_udaf_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and closed window: opening, highest, lowest and closing value, by a user's accumulator."""
    replay = points_minute_stream(spark, tables_dir, "udaf-open-close")
    def job(stream: DataFrame) -> DataFrame:
        return aggregate_windows(watermarked_points(stream), open_high_low_close())

    return run_windowed(replay, job, [*WINDOW_KEY, "open_value", "high_value", "low_value", "close_value"])


def stream_udtf_process_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and closed window: three percentiles, by a user's whole-window function."""
    replay = points_minute_stream(spark, tables_dir, "udtf-process-window")
    schema = "name string, window_start long, window_end long, percentile int, value int, n long"
    def job(stream: DataFrame) -> DataFrame:
        return process_windows(watermarked_points(stream), window_percentiles, schema)

    return run_windowed(replay, job, [*WINDOW_KEY, "percentile", "value", "n"], settings=APPENDED_STATE)


def stream_revised_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and window of the topic: the total when the window closes, and a revised one whenever late records come."""
    replay = topic_minute_stream(spark, tables_dir, "revised-totals")
    columns = [*WINDOW_KEY, "revision", "minute_start", "value_sum", "n"]

    def job(stream: DataFrame) -> DataFrame:
        return revised_totals(watermarked_topic_metrics(stream))

    if not replay.minutes:
        schema = "name string, window_start long, window_end long, revision long, minute_start timestamp, value_sum long, n long"
        return spark.createDataFrame([], schema)
    return run_windowed(replay, job, columns, writer_fn=revision_writer(replay), settings=APPENDED_STATE)


START_AFTER_MINUTES = 30
RESTART_AFTER_MINUTES = 15


def resume_from_fixed_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that each consumer group reads from a start that is fixed once, over a restart of the stream.

    The groups start half an hour into the log, and the stream restarts a quarter of an
    hour later. ``run`` tells which of the two runs read a record. Both runs see all
    commits; those made after the start move nothing.
    """
    log = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == METRICS_TOPIC)
    first = log.agg(F.min("timestamp")).first()[0]
    columns = "group_id string, partition int, offset long, run int"
    if first is None:
        return spark.createDataFrame([], columns)
    at = F.date_trunc("minute", F.lit(first)) + F.make_dt_interval(mins=F.lit(START_AFTER_MINUTES))
    restart = at + F.make_dt_interval(mins=F.lit(RESTART_AFTER_MINUTES))
    paths = StreamPaths.fresh(spark, "fixed-start")
    for run, arrived in enumerate((F.col("timestamp") < restart, F.col("timestamp") >= restart), 1):
        log.where(arrived).write.mode("append").parquet(paths.source)
        commits = read_table(spark, tables_dir, "consumer_offsets")
        starts = offsets.pinned(offsets.starts_at(commits, log, at), f"{paths.root}/start")

        def read_by_groups(batch: DataFrame, run: int = run, starts: DataFrame = starts) -> DataFrame:
            records_once = batch.select("partition", "offset").distinct()
            reached = join_to_small(records_once, starts, "partition").where("offset >= start_offset")
            return reached.select("group_id", "partition", "offset", F.lit(run).alias("run"))

        key = ["group_id", "partition", "offset"]
        written = run_topic_files(spark, paths.source, read_by_groups, paths, key=key)
    return written


# DuckDB SQL stating what the resume job returns: every record at or after
# each group's current commit, per partition.
RECORDS_FROM_COMMITS_SQL = """
WITH current AS (
  SELECT group_id, partition, committed_offset,
         row_number() OVER (PARTITION BY group_id, partition
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_offsets WHERE topic = 'metrics'
), recs AS (
  SELECT DISTINCT partition, "offset", value FROM topic_records WHERE topic = 'metrics'
)
SELECT c.group_id, r.partition, r."offset", r.value
FROM recs r JOIN current c ON r.partition = c.partition AND r."offset" >= c.committed_offset
WHERE c.rn = 1
"""
