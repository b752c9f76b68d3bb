"""Batch jobs over an archived metrics topic.

Each job takes the folder holding the ``topic_records`` table, reads the
``metrics`` topic from it and returns its result as a DataFrame. Jobs that
must leave tables behind (the backfill) write them under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import records
from tidemark.operators.windows import window_sum_count
from tidemark.plans.tables import table_path
from tidemark.schema import METRICS_TOPIC, SUM_COUNT_COLUMNS
from tidemark.sources import topic_log
from tidemark.sources.sinks import write_table
from tidemark.sources.topic_log import RECORD_ID
from tidemark.workspace import fresh_dir, remove_own_dir


def metrics_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``metrics`` topic of the archived topic log."""
    return topic_log.read_topic_archive(spark, table_path(tables_dir, "topic_records"), METRICS_TOPIC)


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the topic once, bytes and metadata unchanged."""
    return topic_log.topic_records(metrics_topic(spark, tables_dir))


def topic_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's payload as UTF-8 text."""
    return topic_log.payload_text(metrics_topic(spark, tables_dir))


def dump_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as a console-consumer listing line."""
    return topic_log.dump_topic(metrics_topic(spark, tables_dir))


def parse_metrics(spark: SparkSession, tables_dir: str, report: Observation | None = None) -> DataFrame:
    """Typed metric records parsed from every valid payload; ``report`` counts the malformed ones."""
    return records.parse_metrics(metrics_topic(spark, tables_dir), report=report)


def parse_metrics_failfast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict parse: the job fails at the first payload that cannot be read."""
    return records.parse_metrics(metrics_topic(spark, tables_dir), on_error="fail")


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every record whose payload is malformed to the quarantine table; return it.

    The job never stops on a bad payload: malformed records are set aside
    here with their partition, offset, arrival time and text, while
    :func:`parse_metrics`, which validates the same way, keeps the valid
    records flowing.
    """
    path = f"{out_dir or fresh_dir(spark, 'quarantine')}/quarantine"
    write_table(records.quarantine(metrics_topic(spark, tables_dir)), path)
    return spark.read.parquet(path).select("partition", "offset", "arrived", "raw")


def project_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series name of every valid record."""
    return records.project_name(metrics_topic(spark, tables_dir))


def filter_value_gt7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads whose parsed value is strictly greater than 7."""
    return records.filter_value_above(metrics_topic(spark, tables_dir), 7)


def filter_value_gt5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads whose parsed value is strictly greater than 5."""
    return records.filter_value_above(metrics_topic(spark, tables_dir), 5)


def wrap_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid record wrapped in a one-element list."""
    return records.wrap_in_list(metrics_topic(spark, tables_dir))


def topic_window_sum_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and 5 s window of the archived topic: value sum and count, nothing late."""
    return window_sum_count(records.parse_metrics(metrics_topic(spark, tables_dir)))


def backfill_window_sum_count(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute window totals for the whole archive in batch and write them.

    Malformed payloads go to a quarantine table; valid records are windowed
    and summed, with nothing late. The archive is the range read, so both
    tables are replaced whole: a window or a malformed payload that a corrected
    archive no longer has is gone after the next run. Keep one ``out_dir`` for
    each archive. Returns the totals written.
    """
    out_dir = out_dir or fresh_dir(spark, "backfill")
    # Parse once; both outputs come from this narrow form.
    parsed_path = fresh_dir(spark, "backfill-parsed")
    records.checked_records(metrics_topic(spark, tables_dir)).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    write_table(parsed.where(~F.col("valid")).select(*RECORD_ID, "arrived", "raw"), f"{out_dir}/quarantine")
    write_table(window_sum_count(parsed.where("valid")), f"{out_dir}/window_totals")
    remove_own_dir(spark, parsed_path)
    return spark.read.parquet(f"{out_dir}/window_totals").select(*SUM_COUNT_COLUMNS)


# DuckDB SQL stating what the topic source returns: each record of the
# metrics topic once, bytes and metadata unchanged.
RECORDS_ONCE_SQL = """
SELECT DISTINCT key, value, partition, "offset", "timestamp", timestampType
FROM topic_records WHERE topic = 'metrics'
"""
