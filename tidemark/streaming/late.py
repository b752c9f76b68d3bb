"""Totals of a windowed topic stream, together with the records that come too late for them.

A built-in windowed aggregate drops late records inside Spark, where nothing can
catch them. Here one stateful operator does both: it adds up the records of open
windows, and hands on the others whole. It needs nothing but a watermarked stream,
so it runs on a live topic as on an archive.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.operators.records import PARSED_COLUMNS
from tidemark.operators.windows import window_start_ms
from tidemark.schema import WINDOW_MS

# Parts of a window that different tasks may add up.
SHARES = 8

_OUTPUT = (
    "late boolean, name string, window_start long, value_sum long, n long, "
    "partition int, offset long, arrived_us long, timestamp long, value int, watermark_ms long"
)
_COLUMNS = [field.split()[0] for field in _OUTPUT.split(", ")]
_RECORD = ["name", "partition", "offset", "arrived_us", "timestamp", "value"]


def _share_of_window(size_ms: int) -> StatefulProcessor:
    """The processor that keeps the totals of all series in one share of a window.

    The class is made here so that it is sent by value: Spark also starts it in a Python
    process of the driver, which does not see the files added to the session.
    """
    columns, record = _COLUMNS, _RECORD

    class ShareOfWindow(StatefulProcessor):
        """Adds up on-time records by series until the window closes, and hands on late ones.

        Each micro-batch appends its sums, which are added when the window closes.
        """

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.sums = handle.getListState("sums", "per_series binary")

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            start, watermark = int(key[0]), timerValues.getCurrentWatermarkInMs()
            if start + size_ms <= watermark:
                for batch in rows:
                    known = {"late": True, "window_start": start, "watermark_ms": watermark}
                    yield batch[record].assign(**known).reindex(columns=columns).astype(object)
                return
            values = pd.concat([batch[["name", "value"]] for batch in rows]).astype({"value": "int64"})
            sums = values.groupby("name", dropna=False, sort=False)["value"].agg(value_sum="sum", n="count")
            self.sums.appendValue((pickle.dumps(sums.reset_index()),))
            self.handle.registerTimer(start + size_ms)

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            sums = pd.concat([pickle.loads(block) for (block,) in self.sums.get()])
            self.sums.clear()
            totals = sums.groupby("name", dropna=False, sort=False)[["value_sum", "n"]].sum().reset_index()
            yield totals.assign(late=False, window_start=int(key[0])).reindex(columns=columns).astype(object)

    return ShareOfWindow()


def shares_and_late_records(stream: DataFrame, size_ms: int = WINDOW_MS, shares: int = SHARES) -> DataFrame:
    """Per window that closes, the totals of its shares, and every late record, told apart by ``late``.

    ``stream`` has the parsed columns of a topic and ``event_time`` with a watermark. A
    record is late if its window ended at or before ``watermark_ms``, the watermark
    before its micro-batch. The records of a window are dealt over ``shares`` by their
    offset, so that a hot one is not a single task's work; all its shares close in the same
    micro-batch. Write the rows to a table, from which :func:`window_totals` and
    :func:`late_records` read. Start the stream with the settings
    :data:`tidemark.operators.custom.APPENDED_STATE`.
    """
    # Without the event time among its columns, Spark has nothing to drop late records by.
    dealt = stream.select(
        "name",
        window_start_ms(F.col("timestamp"), size_ms).alias("window_start"),
        F.pmod(F.xxhash64("partition", "offset"), F.lit(shares)).alias("share"),
        F.unix_micros("arrived").alias("arrived_us"),
        *[c for c in _RECORD if c not in ("name", "arrived_us")],
    )
    grouped = dealt.groupBy("window_start", "share")
    rows = grouped.transformWithStateInPandas(_share_of_window(size_ms), _OUTPUT, "append", "eventTime")
    return rows.withColumn("arrived", F.timestamp_micros("arrived_us")).drop("arrived_us")


def window_totals(written: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Sum and count of each closed window, from what the stream has written."""
    totals = written.where("NOT late").groupBy("name", "window_start")
    return totals.agg(F.sum("value_sum").alias("value_sum"), F.sum("n").alias("n")).select(
        "name", "window_start", (F.col("window_start") + size_ms).alias("window_end"), "value_sum", "n"
    )


def late_records(written: DataFrame) -> DataFrame:
    """The records that came too late for their window, from what the stream has written."""
    return written.where("late").select(*PARSED_COLUMNS, "window_start", "watermark_ms")
