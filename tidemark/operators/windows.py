"""Event time, tumbling windows and the per-series window aggregates.

Every aggregate here groups typed metric records by exact ``name`` (NULL
names form one group) and by a tumbling event-time window aligned to the
epoch, ``[start, start + size)`` with ``start = floor(timestamp / size) * size``.
Results carry the window as ``window_start`` and ``window_end`` in epoch ms.

The same function serves a batch DataFrame and a streaming one:

* In batch, the window is integer arithmetic on the millisecond timestamp;
  nothing is late and every record counts.
* On a stream, the window is Spark's ``window()`` over an event-time column
  carrying a watermark, so Spark drops records whose window has already
  closed and, in append mode, emits each window once after the watermark
  passes its end.

All aggregates are built-in functions with partial (map-side) aggregation, so
a hot series is combined on each executor before the shuffle, and window
state stays one small buffer per series and window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schema import DELAY_MS, INT32_MIN, INT32_SPAN, WINDOW_KEY, WINDOW_MS

# Arrival order of typed metric records: arrival time, then record id.
POINT_ARRIVAL = ["arrived", "seq"]
# Arrival order of topic records: broker time, then partition and offset.
TOPIC_ARRIVAL = ["arrived", "partition", "offset"]


def event_time(df: DataFrame, ts: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Attach the event time taken from the payload's epoch-millisecond timestamp.

    The instant does not depend on the session time zone; broker or arrival
    times are ignored.
    """
    return df.withColumn(out, F.timestamp_millis(F.col(ts)))


def window_start_ms(ts: Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the tumbling window holding ``ts``; rounds down below zero too."""
    return ts - F.pmod(ts, F.lit(size_ms).cast("bigint"))


def tumbling_window(df: DataFrame, ts: str = "timestamp", size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (epoch ms) to every record."""
    start = window_start_ms(F.col(ts), size_ms)
    return df.withColumn("window_start", start).withColumn(
        "window_end", start + F.lit(size_ms).cast("bigint")
    )


def with_watermark(df: DataFrame, ts: str = "timestamp", delay_ms: int = DELAY_MS) -> DataFrame:
    """Event time plus a bounded-disorder watermark, for a streaming DataFrame."""
    return event_time(df, ts).withWatermark("event_time", f"{delay_ms} milliseconds")


def group_by_window(df: DataFrame, size_ms: int, ts: str):
    """Group by exact name and tumbling window, in batch or on a watermarked stream.

    Returns the grouped data and whether it is a stream; pass both to
    :func:`window_result` after aggregating.
    """
    if df.isStreaming:
        if "event_time" not in df.columns:
            raise ValueError("a streaming input needs with_watermark() before windowing")
        window = F.window("event_time", f"{size_ms} milliseconds").alias("window")
        return df.groupBy(F.col("name"), window), True
    start = window_start_ms(F.col(ts), size_ms).alias("window_start")
    return df.groupBy(F.col("name"), start), False


def window_result(agg: DataFrame, streamed: bool, size_ms: int, columns: list[Column]) -> DataFrame:
    """``name``, ``window_start``, ``window_end`` (epoch ms) and ``columns`` of a window aggregate."""
    if streamed:
        start = F.unix_millis(F.col("window.start"))
        end = F.unix_millis(F.col("window.end"))
    else:
        start = F.col("window_start")
        end = F.col("window_start") + F.lit(size_ms).cast("bigint")
    return agg.select(
        F.col("name"), start.alias("window_start"), end.alias("window_end"), *columns
    )


def window_sum_count(df: DataFrame, *, size_ms: int = WINDOW_MS, ts: str = "timestamp") -> DataFrame:
    """Per series and window: the 64-bit sum of values and the record count."""
    grouped, streamed = group_by_window(df, size_ms, ts)
    agg = grouped.agg(
        F.sum(F.col("value").cast("bigint")).alias("value_sum"), F.count(F.lit(1)).alias("n")
    )
    return window_result(agg, streamed, size_ms, [F.col("value_sum"), F.col("n")])


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_KEY = "decimal(38,0)"


def _dec(value: int) -> Column:
    return F.lit(Decimal(value)).cast(_KEY)


def arrival_key(df: DataFrame, order: list[str]) -> Column:
    """A column that sorts the records of ``df`` in arrival order (``order``).

    For the usual order, an arrival TIMESTAMP then one integral tie-breaker,
    the key is one DECIMAL(38,0): ``micros * 10^20 + (tie + 2^63)``. It is
    exact for every Spark timestamp (``|micros| < 10^18``) and every 64-bit
    tie-breaker, and NULLs sort first, as in a struct comparison. A decimal
    is a fixed-width aggregation buffer, so ``max_by`` over it plans as a
    hash aggregate with map-side partial aggregation. Any other order is a
    struct of the columns, compared field by field, which Spark aggregates
    by sorting.
    """
    types = [df.schema[c].dataType for c in order]
    if len(order) != 2 or not isinstance(types[0], T.TimestampType) or not isinstance(types[1], _INTEGRAL):
        return F.struct(*[F.col(c) for c in order])
    micros = F.coalesce(F.unix_micros(F.col(order[0])).cast(_KEY), _dec(1 - 10**18))
    tie = F.coalesce(F.col(order[1]).cast(_KEY) + _dec(2**63), _dec(-1))
    return (micros * _dec(10**20) + tie).cast(_KEY)


def last_arrived(df: DataFrame, value: Column, order: list[str]) -> Column:
    """The ``value`` of the record of ``df`` that arrived last, by the ``order`` columns."""
    return F.max_by(value, arrival_key(df, order))


def wrap_int32(total: Column) -> Column:
    """An exact sum reduced to 32 bits with two's-complement wrap-around."""
    shifted = total + F.lit(-INT32_MIN).cast("bigint")
    return (F.pmod(shifted, F.lit(INT32_SPAN).cast("bigint")) + F.lit(INT32_MIN)).cast("int")


def window_reduce(
    df: DataFrame,
    *,
    order: list[str] = POINT_ARRIVAL,
    size_ms: int = WINDOW_MS,
    ts: str = "timestamp",
    wrap32: bool = False,
) -> DataFrame:
    """Fold each window into one record: last-arrived timestamp and value sum.

    The timestamp is the event time of the record that arrived last (by
    ``order``), not the largest one. The sum is 64-bit, or wraps at 32 bits
    with ``wrap32``, as a pairwise reduce over ``int`` values does.
    """
    grouped, streamed = group_by_window(df, size_ms, ts)
    agg = grouped.agg(
        last_arrived(df, F.col(ts), order).alias("timestamp"),
        F.sum(F.col("value").cast("bigint")).alias("value"),
    )
    value = wrap_int32(F.col("value")).alias("value") if wrap32 else F.col("value")
    return window_result(agg, streamed, size_ms, [F.col("timestamp"), value])


def window_process_sum(df: DataFrame, *, size_ms: int = WINDOW_MS, ts: str = "timestamp") -> DataFrame:
    """Per window, a record with timestamp 0 and the window's 64-bit value sum."""
    grouped, streamed = group_by_window(df, size_ms, ts)
    agg = grouped.agg(F.sum(F.col("value").cast("bigint")).alias("value"))
    return window_result(
        agg, streamed, size_ms, [F.lit(0).cast("bigint").alias("timestamp"), F.col("value")]
    )


def window_concat(
    df: DataFrame,
    *,
    order: list[str] = POINT_ARRIVAL,
    size_ms: int = WINDOW_MS,
    ts: str = "timestamp",
) -> DataFrame:
    """Per window: all names joined without separator, last-arrived timestamp, value sum.

    Every record of a group carries the group's exact name, so the joined
    text is the name repeated once per record; it is built from the count,
    never by collecting the window's names.
    """
    grouped, streamed = group_by_window(df, size_ms, ts)
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        last_arrived(df, F.col(ts), order).alias("timestamp"),
        F.sum(F.col("value").cast("bigint")).alias("value"),
    )
    names = F.repeat(F.col("name"), F.col("n").cast("int")).alias("names")
    return window_result(agg, streamed, size_ms, [names, F.col("timestamp"), F.col("value")])


def merge_partials(partials: DataFrame) -> DataFrame:
    """Add partial (sum, count) accumulators field by field per series and window.

    Every row counts; the result does not depend on row order or on how the
    rows were split.
    """
    agg = partials.groupBy("name", "window_start").agg(
        F.sum("value_sum").alias("value_sum"), F.sum("n").alias("n")
    )
    return agg.select(
        "name",
        "window_start",
        (F.col("window_start") + F.lit(WINDOW_MS).cast("bigint")).alias("window_end"),
        "value_sum",
        "n",
    )


def latest_partials(partials: DataFrame) -> DataFrame:
    """Keep the latest emission of each partial (run, shard, name, window).

    The latest is the one with the largest ``emitted_at``; ties go to the
    larger ``n``, then the larger ``value_sum``. Exact repeats collapse to
    one and corrections replace what they correct.

    Rows are shuffled once, by series and window (a few partials per run and
    shard each, so no hot group). Within each task the largest ``value_sum``
    per (partial, emitted_at, n) is taken first; then ``max_by`` over the
    packed (emitted_at, n) key, which no longer ties, picks the latest. Both
    are hash aggregates, and a later merge per series and window reuses the
    same partitioning.
    """
    key = ["run_id", "shard", "name", "window_start"]
    per_emission = (
        partials.repartition("name", "window_start")
        .groupBy(*key, "emitted_at", "n")
        .agg(F.max("value_sum").alias("value_sum"))
    )
    order = arrival_key(per_emission, ["emitted_at", "n"])
    return per_emission.groupBy(*key).agg(
        F.max_by("value_sum", order).alias("value_sum"),
        F.max_by("n", order).alias("n"),
        F.max("emitted_at").alias("emitted_at"),
    )


def count_by_name(df: DataFrame) -> DataFrame:
    """Records per exact name; NULL names form one key."""
    return df.groupBy("name").agg(F.count(F.lit(1)).alias("n"))


__all__ = [
    "POINT_ARRIVAL",
    "TOPIC_ARRIVAL",
    "WINDOW_KEY",
    "count_by_name",
    "event_time",
    "last_arrived",
    "latest_partials",
    "merge_partials",
    "tumbling_window",
    "window_concat",
    "window_process_sum",
    "window_reduce",
    "window_start_ms",
    "window_sum_count",
    "with_watermark",
    "wrap_int32",
]
