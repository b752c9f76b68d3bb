"""What a watermarked stream drops: watermark progress and late records.

A stream that takes one micro-batch per arrival minute advances its watermark
after each batch to the largest event time seen so far minus the delay. A
record is late, and silently dropped by the windowed aggregate, when its
window had already closed before its batch: ``window_end <= watermark``. A
record behind the watermark whose window is still open is not late.

The stream itself cannot list what it dropped, so these functions recompute
the same rule in batch. The only global step is over one row per arrival
minute (a running maximum), which stays tiny however large the input is; the
per-record work is a join against that per-minute table, which is broadcast
after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import join_to_small
from tidemark.operators.windows import window_start_ms
from tidemark.schema import DELAY_MS, WINDOW_MS


def arrival_minute(col: str) -> F.Column:
    """Start of the arrival minute of a timestamp column."""
    return F.date_trunc("minute", F.col(col))


def watermarks_by_minute(
    df: DataFrame, *, arrival: str = "arrived", ts: str = "timestamp", delay_ms: int = DELAY_MS
) -> DataFrame:
    """One row per arrival minute with records: the watermark before and after it.

    Columns: ``minute_start``, ``records``, ``watermark_before`` (largest event
    time of earlier minutes minus the delay, or 0 before the first minute) and
    ``watermark_after`` (the same, including this minute).
    """
    per_minute = df.groupBy(arrival_minute(arrival).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"), F.max(ts).alias("max_ts")
    )
    return _minute_marks(per_minute, delay_ms)


def _minute_marks(per_minute: DataFrame, delay_ms: int) -> DataFrame:
    """Watermarks from one row per minute carrying ``records`` and ``max_ts``."""
    # One row per minute: ordering all of them in one partition is cheap.
    upto = Window.orderBy("minute_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("minute_start").rowsBetween(Window.unboundedPreceding, -1)
    delay = F.lit(delay_ms).cast("bigint")
    return per_minute.select(
        "minute_start",
        "records",
        F.coalesce(F.max("max_ts").over(before) - delay, F.lit(0).cast("bigint")).alias(
            "watermark_before"
        ),
        (F.max("max_ts").over(upto) - delay).alias("watermark_after"),
    )


def with_lateness(
    df: DataFrame,
    *,
    arrival: str = "arrived",
    ts: str = "timestamp",
    delay_ms: int = DELAY_MS,
    size_ms: int = WINDOW_MS,
) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark_ms`` and ``late`` to every record."""
    marks = watermarks_by_minute(df, arrival=arrival, ts=ts, delay_ms=delay_ms).select(
        "minute_start", F.col("watermark_before").alias("watermark_ms")
    )
    start = window_start_ms(F.col(ts), size_ms)
    rows = df.withColumn("minute_start", arrival_minute(arrival)).withColumn("window_start", start)
    rows = rows.withColumn("window_end", F.col("window_start") + F.lit(size_ms).cast("bigint"))
    joined = join_to_small(rows, marks, "minute_start")
    return joined.withColumn("late", F.col("window_end") <= F.col("watermark_ms")).drop("minute_start")


def lateness_cells(df: DataFrame, *, arrival: str = "arrived", ts: str = "timestamp", size_ms: int = WINDOW_MS) -> DataFrame:
    """Records reduced to one row per (arrival minute, series, window).

    Columns: ``minute_start``, ``name``, ``window_start``, ``n``,
    ``value_sum`` (64-bit) and ``max_ts`` (largest event time). Whether a
    record is late depends only on its window and its arrival minute, so
    every window-level lateness report can be computed from these cells.
    """
    start = window_start_ms(F.col(ts), size_ms).alias("window_start")
    return df.groupBy(arrival_minute(arrival).alias("minute_start"), F.col("name"), start).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("value").cast("bigint")).alias("value_sum"),
        F.max(ts).alias("max_ts"),
    )


def _marked_cells(
    df: DataFrame, *, arrival: str, ts: str, delay_ms: int, size_ms: int, cells_dir: str | None
) -> DataFrame:
    """Cells (see :func:`lateness_cells`) each marked late or not.

    Adds ``window_end``, ``watermark_ms`` (before the cell's minute),
    ``final_watermark_ms`` and ``late``. The watermarks come from the cells
    themselves and the join pairs cells, not records, with one row per
    minute. With ``cells_dir`` the cells are written there once and both
    uses read that table, so the input is read and parsed only once.
    """
    cells = lateness_cells(df, arrival=arrival, ts=ts, size_ms=size_ms)
    if cells_dir is not None:
        cells.write.mode("overwrite").parquet(cells_dir)
        cells = df.sparkSession.read.parquet(cells_dir)
    per_minute = cells.groupBy("minute_start").agg(F.sum("n").alias("records"), F.max("max_ts").alias("max_ts"))
    # One row per minute: the overall maximum is taken over that small table.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marks = _minute_marks(per_minute, delay_ms).select(
        "minute_start",
        F.col("watermark_before").alias("watermark_ms"),
        F.max("watermark_after").over(everything).alias("final_watermark_ms"),
    )
    joined = join_to_small(cells.drop("max_ts"), marks, "minute_start")
    end = F.col("window_start") + F.lit(size_ms).cast("bigint")
    return joined.withColumn("window_end", end).withColumn("late", F.col("window_end") <= F.col("watermark_ms"))


def closed_windows(
    df: DataFrame,
    *,
    arrival: str = "arrived",
    ts: str = "timestamp",
    delay_ms: int = DELAY_MS,
    size_ms: int = WINDOW_MS,
    cells_dir: str | None = None,
) -> DataFrame:
    """Per series and window: the sum and count the watermarked stream emits, recomputed in batch.

    A window is emitted when it has an on-time record and the final
    watermark (largest event time minus the delay) has reached its end; its
    totals cover the on-time records only. Columns: ``name``,
    ``window_start``, ``window_end``, ``value_sum``, ``n``. With
    ``cells_dir`` (a new folder) the cells are materialised there first.
    """
    cells = _marked_cells(df, arrival=arrival, ts=ts, delay_ms=delay_ms, size_ms=size_ms, cells_dir=cells_dir)
    on_time = cells.where(~F.col("late") & (F.col("window_end") <= F.col("final_watermark_ms")))
    totals = on_time.groupBy("name", "window_start").agg(
        F.sum("value_sum").alias("value_sum"), F.sum("n").alias("n")
    )
    return totals.select(
        "name",
        "window_start",
        (F.col("window_start") + F.lit(size_ms).cast("bigint")).alias("window_end"),
        "value_sum",
        "n",
    )


def late_records(df: DataFrame, **kw) -> DataFrame:
    """The records a watermarked windowed stream drops as late."""
    return with_lateness(df, **kw).where("late")


def late_impact(
    df: DataFrame,
    *,
    arrival: str = "arrived",
    ts: str = "timestamp",
    delay_ms: int = DELAY_MS,
    size_ms: int = WINDOW_MS,
    cells_dir: str | None = None,
) -> DataFrame:
    """Per series and window with a late record: what lateness removed.

    Columns: ``name``, ``window_start``, ``n_late``, ``value_late`` (64-bit
    sum of late values), ``n_total`` (all records of the window) and
    ``emitted`` (whether any record of the window was on time, so that the
    stream emits it). Computed from per-minute cells, so only cells meet the
    watermark table; with ``cells_dir`` (a new folder) they are materialised
    there first.
    """
    cells = _marked_cells(df, arrival=arrival, ts=ts, delay_ms=delay_ms, size_ms=size_ms, cells_dir=cells_dir)
    late = F.col("late")
    per_window = cells.groupBy("name", "window_start").agg(
        F.sum(F.when(late, F.col("n")).otherwise(F.lit(0).cast("bigint"))).alias("n_late"),
        F.sum(F.when(late, F.col("value_sum"))).alias("value_late"),
        F.sum("n").alias("n_total"),
    )
    return per_window.where(F.col("n_late") > 0).select(
        "name",
        "window_start",
        "n_late",
        F.coalesce(F.col("value_late"), F.lit(0).cast("bigint")).alias("value_late"),
        "n_total",
        (F.col("n_total") > F.col("n_late")).alias("emitted"),
    )
