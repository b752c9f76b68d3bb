"""Window totals of a stream that are put right when late records arrive.

A plain windowed stream forgets a window when it closes, and drops what comes later.
Here each window keeps its total, so that late records lead to a revised one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.operators.custom import series_share
from tidemark.operators.windows import window_start_ms
from tidemark.schema import WINDOW_MS
from tidemark.streaming.jobs import MinuteStream
from tidemark.workspace import ship_package

REVISION = "name string, window_start long, window_end long, revision long, value_sum long, n long, late boolean"
REVISION_COLUMNS = [field.split()[0] for field in REVISION.split(", ")]


def _revised_total(size_ms: int) -> StatefulProcessor:
    """The processor that keeps the totals of a share of a window's series.

    The class is made here so that it is sent by value: Spark also starts it in a Python
    process of the driver, which does not see the files added to the session.
    """
    columns = REVISION_COLUMNS

    class RevisedTotal(StatefulProcessor):
        """Sums and counts of one window, given out when it closes and after each micro-batch of late records."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            # By series: sum, count, revisions given out, and whether the window is still open for it.
            self.totals = handle.getValueState("totals", "per_series binary")

        def _totals(self) -> dict:
            stored = self.totals.get()
            return {} if stored is None else pickle.loads(stored[0])

        def _given_out(self, key, totals: dict, names: list, late: bool) -> pd.DataFrame:
            """The next revision of the series ``names``, which ``totals`` then counts."""
            start, rows = int(key[0]), []
            for name in names:
                value_sum, n, revision, _ = totals[name]
                totals[name] = (value_sum, n, revision + 1, False)
                rows.append((name, start, start + size_ms, revision + 1, value_sum, n, late))
            return pd.DataFrame(rows, columns=columns)

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            totals = self._totals()
            end = int(key[0]) + size_ms
            late = end <= timerValues.getCurrentWatermarkInMs()
            still_open = [name for name, total in totals.items() if total[3]]
            if late and still_open:
                # The window closed with the micro-batch before, and its timer comes after these records.
                yield self._given_out(key, totals, still_open, late=False)
            changed = {}
            for batch in rows:
                for name, added, more in batch[["name", "value_sum", "n"]].itertuples(index=False, name=None):
                    name = None if pd.isna(name) else name
                    value_sum, n, revision, _ = totals.get(name, (0, 0, 0, True))
                    totals[name] = (value_sum + added, n + more, revision, not late)
                    changed[name] = True
            if late:
                yield self._given_out(key, totals, list(changed), late=True)
            else:
                self.handle.registerTimer(end)
            self.totals.update((pickle.dumps(totals),))

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            totals = self._totals()
            still_open = [name for name, total in totals.items() if total[3]]
            if still_open:
                yield self._given_out(key, totals, still_open, late=False)
                self.totals.update((pickle.dumps(totals),))

    return RevisedTotal()


def revised_totals(stream: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Each window's total when the watermark closes it, and again after late records.

    ``stream`` has ``event_time`` with a watermark. No record is dropped; ``late`` tells
    the revisions that late records caused. Every input task adds up its records per
    series and window first, so a hot series reaches its state as a few rows. The state
    keeps one small row for every window ever seen. Start the stream with the settings
    :data:`tidemark.operators.custom.APPENDED_STATE`.
    """
    ship_package(stream.sparkSession)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = batch.groupby(["name", "window_start"], dropna=False, sort=False)["value"]
            yield cells.agg(value_sum="sum", n="count").reset_index()

    # Without the event time among its columns, Spark has nothing to drop late records by.
    records = stream.select("name", window_start_ms(F.col("timestamp"), size_ms).alias("window_start"), F.col("value").cast("long").alias("value"))
    cells = records.mapInPandas(partial, "name string, window_start long, value_sum long, n long")
    shared = cells.select("*", series_share())
    return shared.groupBy("window_start", "share").transformWithStateInPandas(_revised_total(size_ms), REVISION, "append", "eventTime")


def revision_writer(replay: MinuteStream):
    """``foreachBatch`` function: write revisions with the start of the minute that caused them.

    A window closes with the minute whose records moved the watermark past its end, and
    its total comes out of the micro-batch after it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        minute = F.when(F.col("late"), F.lit(replay.landed)).otherwise(F.lit(replay.before)).cast("long")
        dated = batch.withColumn("minute_start", F.timestamp_seconds(minute * 60))
        dated.write.mode("overwrite").parquet(f"{replay.paths.sink}/batch={batch_id}")

    return write
