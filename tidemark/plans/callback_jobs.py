"""Jobs that run user callbacks over typed metric records.

Each job plugs a concrete callback into a generic operator of
:mod:`tidemark.operators.custom`. The callbacks are the ones the metric jobs
are built around: project a record to its name, keep values above 7, emit a
record zero, one or three times, reduce a window pairwise, and sum a whole
window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import custom
from tidemark.plans.point_jobs import metric_points


def record_name(rec: Column) -> Column:
    """Map callback: a record becomes its series name."""
    return rec["name"]


def value_above_7(rec: Column) -> Column:
    """Filter callback: the value is strictly greater than 7."""
    return rec["value"] > F.lit(7)


def emit_by_value(rec: Column) -> Column:
    """Flat-map callback: no copy for value <= 0, one for 1..7, three above 7."""
    copies = F.when(rec["value"] <= 0, 0).when(rec["value"] <= 7, 1).otherwise(3)
    return F.array_repeat(rec, copies)


def higher_sample(a: tuple, b: tuple) -> tuple:
    """Reduce callback on (name, timestamp, value): the higher value, the earlier arrival on a tie."""
    return b if b[2] > a[2] else a


def open_high_low_close() -> custom.ColumnAccumulator:
    """Accumulator of a window's first, highest, lowest and last value by event time.

    Of several records at the first timestamp the lowest value opens; of
    several at the last the highest closes.
    """

    def timed(rec: Column) -> Column:
        return F.struct(rec["timestamp"].alias("timestamp"), rec["value"].alias("value"))

    def value(rec: Column) -> Column:
        return rec["value"]

    return custom.ColumnAccumulator(
        lift={"first": timed, "high": value, "low": value, "last": timed},
        merge={"first": "min", "high": "max", "low": "min", "last": "max"},
        result=lambda f: {
            "open_value": f["first"]["value"],
            "high_value": f["high"],
            "low_value": f["low"],
            "close_value": f["last"]["value"],
        },
    )


def window_percentiles(key: tuple, chunks: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Whole-window callback: the 50th, 95th and 99th percentile, each a value that occurs."""
    values = np.sort(np.concatenate([chunk["value"].to_numpy() for chunk in chunks]))
    name, start, end = key
    n = len(values)
    for percentile in (50, 95, 99):
        position = -(-percentile * n // 100)
        yield (name, int(start), int(end), percentile, int(values[position - 1]), n)


def udf_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record mapped one-to-one to its name."""
    return custom.map_records(metric_points(spark, tables_dir), record_name)


def udf_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records whose value is strictly greater than 7, unchanged."""
    pts = metric_points(spark, tables_dir)
    return custom.filter_records(pts, value_above_7).select("seq", "name", "timestamp", "value")


def udtf_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record emitted zero, one or three times, numbered by ``copy``."""
    return custom.flat_map_records(metric_points(spark, tables_dir), emit_by_value)


def udaf_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window folded pairwise in arrival order by the metric reduce callback."""
    return custom.fold_windows(metric_points(spark, tables_dir), custom.keep_first_name_last_time_add)


def udtf_process_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window handed whole to the window-sum callback, in arrival order."""
    schema = "name string, window_start long, window_end long, timestamp long, value long"
    return custom.process_windows(metric_points(spark, tables_dir), custom.window_sum_record, schema)


# DuckDB SQL stating what the callback jobs return over ``metric_points``.
NAME_PER_RECORD_SQL = """
SELECT seq, name AS out FROM metric_points
"""

VALUE_ABOVE_7_SQL = """
SELECT seq, name, "timestamp", value FROM metric_points WHERE value > 7
"""

COPIES_BY_VALUE_SQL = """
SELECT seq, CAST(copy AS INTEGER) AS copy, name, "timestamp", value
FROM (
  SELECT *, unnest(range(CASE WHEN value <= 0 THEN 0 WHEN value <= 7 THEN 1 ELSE 3 END)) AS copy
  FROM metric_points
)
"""
