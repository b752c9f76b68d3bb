"""Operators that run a user's logic on metric records and windows.

Each operator takes the user's function in the cheapest form Spark can run:

* a function from ``Column`` to ``Column`` (or two Columns to one), which
  stays inside the JVM and whole-stage code generation; or
* a vectorised Python function over pandas data, run in Arrow batches, for
  logic that built-in functions cannot express.

Windowed operators group by exact ``name`` (NULL names form one group) and a
tumbling event-time window, as the built-in window aggregates do:

* :func:`fold_windows` folds pairwise in arrival order as a tree: records of
  the same millisecond, then of the same second, minute, day and 1000 days.
  A window that collects stragglers for years still has at most 1440 partials
  in any array above the millisecond. This needs the reduce function to be
  associative (as any parallel reduce must be); it need not be commutative,
  since order is kept at every level.
* :func:`reduce_windows` does the same on a stream with a Python function. It
  keeps one folded record per series and open window.
* :func:`process_windows` hands the user's function each window's records as
  an iterator of pandas batches in arrival order, so a function that streams
  through them uses memory bounded by the batch size. On a stream, the records
  of a window are held in the state store until it closes.
* :func:`aggregate_windows` keeps one accumulator per series and window. On a
  stream it lives in Spark's state store and is emitted and removed when the
  watermark passes the window's end. Each input task builds partial accumulators
  first, which are then merged.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Iterator

import pandas as pd
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.operators.windows import POINT_ARRIVAL, group_by_window, window_result, window_start_ms
from tidemark.schema import WINDOW_MS
from tidemark.workspace import ship_package

RECORD_FIELDS = ["name", "timestamp", "value"]

# State to which records can be appended needs this state store.
APPENDED_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


# ---------------------------------------------------------------------------
# One record at a time
# ---------------------------------------------------------------------------


def record(fields: list[str] = RECORD_FIELDS) -> Column:
    """The metric record of a row as one struct column."""
    return F.struct(*[F.col(f) for f in fields])


def map_records(
    df: DataFrame,
    fn: Callable,
    *,
    keep: list[str] = ["seq"],
    out: str = "out",
    returns: T.DataType | str | None = None,
    fields: list[str] = RECORD_FIELDS,
) -> DataFrame:
    """One output value per record: ``keep`` columns plus ``out``.

    Without ``returns``, ``fn`` maps the record struct Column to a Column.
    With ``returns`` (the output type), ``fn`` is vectorised Python: it takes
    a pandas DataFrame of the record fields and returns a Series.
    """
    if returns is None:
        value = fn(record(fields))
    else:
        ship_package(df.sparkSession)

        @F.pandas_udf(returns)
        def apply(rec: pd.DataFrame) -> pd.Series:
            return fn(rec)

        value = apply(record(fields))
    return df.select(*keep, value.alias(out))


def filter_records(
    df: DataFrame, predicate: Callable, *, python: bool = False, fields: list[str] = RECORD_FIELDS
) -> DataFrame:
    """The records for which ``predicate`` holds, unchanged.

    ``predicate`` maps the record struct Column to a boolean Column, or, with
    ``python``, a pandas DataFrame of the record fields to a boolean Series.
    """
    if not python:
        return df.where(F.coalesce(predicate(record(fields)), F.lit(False)))

    ship_package(df.sparkSession)

    @F.pandas_udf(T.BooleanType())
    def holds(rec: pd.DataFrame) -> pd.Series:
        return predicate(rec).fillna(False).astype(bool)

    return df.where(holds(record(fields)))


def flat_map_records(
    df: DataFrame,
    fn: Callable,
    *,
    keep: list[str] = ["seq"],
    copy: str = "copy",
    schema: T.StructType | str | None = None,
    fields: list[str] = RECORD_FIELDS,
) -> DataFrame:
    """Zero or more output rows per record, numbered per record by ``copy``.

    Without ``schema``, ``fn`` maps the record struct Column to an array of
    structs, which is exploded with its positions. With ``schema``, ``fn`` is
    vectorised Python over a pandas DataFrame of ``keep`` and record columns,
    returning the output rows (including ``copy``) as a DataFrame.
    """
    if schema is None:
        emitted = df.select(*keep, F.posexplode(fn(record(fields))).alias(copy, "_out"))
        return emitted.select(*keep, F.col(copy).cast("int").alias(copy), "_out.*")

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.select(*keep, *fields).mapInPandas(run, schema)


# ---------------------------------------------------------------------------
# Windows
# ---------------------------------------------------------------------------


def _windowed(df: DataFrame, size_ms: int, ts: str) -> DataFrame:
    start = window_start_ms(F.col(ts), size_ms)
    return df.withColumn("window_start", start).withColumn(
        "window_end", F.col("window_start") + F.lit(size_ms).cast("bigint")
    )


MINUTE_MS = 60_000


def _span(value: Column, size: int) -> Column:
    """Number of the span of ``size`` units that holds ``value``."""
    return F.floor(value / F.lit(size)).cast("bigint")


def _fold_level(df: DataFrame, keys: list[str], order: list[str], fn: Callable[[Column, Column], Column]) -> DataFrame:
    """Fold the ``rec`` structs of each group of ``keys`` in the order of the ``order`` columns."""
    items = F.sort_array(F.collect_list(F.struct(*order, "rec")))
    grouped = df.groupBy(*keys).agg(items.alias("_items"))
    rest = F.slice("_items", 2, F.size("_items"))
    folded = F.aggregate(rest, F.col("_items")[0]["rec"], lambda acc, x: fn(acc, x["rec"]))
    return grouped.select(*keys, folded.alias("rec"))


def fold_windows(
    df: DataFrame,
    fn: Callable[[Column, Column], Column],
    *,
    rec: Column | None = None,
    order: list[str] = POINT_ARRIVAL,
    size_ms: int = WINDOW_MS,
    ts: str = "timestamp",
) -> DataFrame:
    """Reduce each window's records pairwise in arrival order with ``fn(a, b)``.

    ``rec`` is the record struct to reduce (by default name, timestamp and a
    64-bit value); ``fn`` takes two such structs and returns one of the same
    type. ``order[0]`` must be the arrival timestamp; the other columns break
    ties. Returns ``name, window_start, window_end`` and the folded record's
    fields.
    """
    if rec is None:
        rec = F.struct(F.col("name"), F.col(ts), F.col("value").cast("bigint").alias("value"))
    keys = ["name", "window_start", "window_end"]
    ties = order[1:]
    arrived = F.unix_millis(F.col(order[0]))
    rows = _windowed(df, size_ms, ts).select(
        *keys, _span(arrived, MINUTE_MS).alias("_minute"), arrived.alias("_ms"), *ties, rec.alias("rec")
    )
    # One shuffle brings the records of a window and arrival minute together;
    # the levels up to the minute then group within that partitioning.
    minute = [*keys, "_minute"]
    rows = rows.repartition(*minute)
    ms = _fold_level(rows, [*minute, "_ms"], ties, fn)
    ms = ms.withColumn("_second", _span(F.col("_ms"), 1000))
    seconds = _fold_level(ms, [*minute, "_second"], ["_ms"], fn)
    minutes = _fold_level(seconds, minute, ["_second"], fn)
    # At most one partial per minute of arrivals is shuffled to the window.
    minutes = minutes.repartition(*keys).withColumn("_day", _span(F.col("_minute"), 1440))
    days = _fold_level(minutes, [*keys, "_day"], ["_minute"], fn)
    days = days.withColumn("_days", _span(F.col("_day"), 1000))
    spans = _fold_level(days, [*keys, "_days"], ["_day"], fn)
    folded = _fold_level(spans, keys, ["_days"], fn)
    fields = [f for f in folded.schema["rec"].dataType.fieldNames() if f not in keys]
    return folded.select(*keys, *[F.col("rec")[f].alias(f) for f in fields])


def keep_first_name_last_time_add(a: Column, b: Column) -> Column:
    """Pairwise reduce of metric records: a's name, b's timestamp, values added."""
    return F.struct(
        a["name"].alias("name"),
        b["timestamp"].alias("timestamp"),
        (a["value"] + b["value"]).alias("value"),
    )


WindowFunction = Callable[[tuple, Iterator[pd.DataFrame]], Iterator]


def _key_changes(batch: pd.DataFrame, keys: list[str]):
    """Row positions where a new run of equal keys starts (NULLs equal each other)."""
    import numpy as np

    starts = np.zeros(len(batch), dtype=bool)
    starts[0] = True
    for k in keys:
        col = batch[k].to_numpy()
        null = pd.isna(col)
        same_null = null[1:] == null[:-1]
        same_value = null[1:] | (col[1:] == col[:-1])
        starts[1:] |= ~(same_null & same_value)
    return np.flatnonzero(starts)


def _segments(batches: Iterator[pd.DataFrame], keys: list[str]):
    """``(key, chunk)`` runs of equal keys over a stream of key-sorted batches."""
    for batch in batches:
        if batch.empty:
            continue
        bounds = list(_key_changes(batch, keys)) + [len(batch)]
        columns = [batch[k].to_numpy() for k in keys]
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            key = tuple(None if pd.isna(c[lo]) else c[lo] for c in columns)
            yield key, batch.iloc[lo:hi]


def process_windows(
    df: DataFrame,
    fn: WindowFunction,
    schema: T.StructType | str,
    *,
    order: list[str] = POINT_ARRIVAL,
    size_ms: int = WINDOW_MS,
    ts: str = "timestamp",
) -> DataFrame:
    """Run a whole-window function once per series and window.

    ``fn(key, chunks)`` gets ``key = (name, window_start, window_end)`` and an
    iterator of pandas DataFrames holding the window's records in arrival
    order (``order``); it yields output rows as tuples or pandas DataFrames
    matching ``schema``, any number per window.

    Rows are shuffled by window and sorted by window and arrival once; each
    task then walks its sorted partition in Arrow batches and hands every
    window's run of rows to ``fn`` lazily, so a window larger than a batch
    arrives as several chunks and is never held in memory whole.

    On a stream (with ``event_time`` and a watermark) the function runs once
    for each window, when the watermark passes its end, over its on-time records.
    Start such a stream with the settings :data:`APPENDED_STATE`.
    """
    import itertools

    ship_package(df.sparkSession)
    keys = ["name", "window_start", "window_end"]
    if df.isStreaming:
        prepared = _closed_window_records(df, order, size_ms)
    else:
        prepared = _windowed(df, size_ms, ts).repartition(*keys).sortWithinPartitions(*keys, *order)
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    out_names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        frames: list[pd.DataFrame] = []
        for key, runs in itertools.groupby(_segments(batches, keys), key=lambda s: s[0]):
            for produced in fn(key, (chunk for _, chunk in runs)):
                if isinstance(produced, pd.DataFrame):
                    frames.append(produced[out_names])
                else:
                    rows.append(tuple(produced))
            if len(rows) >= 10_000:
                frames.append(pd.DataFrame(rows, columns=out_names))
                rows = []
            if frames:
                yield pd.concat(frames, ignore_index=True)
                frames = []
        if rows:
            yield pd.DataFrame(rows, columns=out_names)

    return prepared.mapInPandas(run, out_schema)


# Shares over which the series of a window are dealt in streaming state.
SERIES_SHARES = 32


def series_share(name: str = "name") -> Column:
    """The share of a series in the state of a window.

    Python state costs a few calls to Spark for each key and micro-batch. Series that
    share a key share these calls, and all of them close with their window.
    """
    return F.pmod(F.hash(name), F.lit(SERIES_SHARES)).alias("share")


def _window_records(fields: list[str], order: list[str], size_ms: int) -> StatefulProcessor:
    """The processor that keeps the records of a share of a window's series.

    The class is made here so that it is sent by value: Spark also starts it in a Python
    process of the driver, which does not see the files added to the session.
    """

    class WindowRecords(StatefulProcessor):
        """Appends blocks of records to the state of their window, and gives them out when it closes."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.blocks = handle.getListState("blocks", "records binary")

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            self.blocks.appendList([(pickle.dumps(batch[fields]),) for batch in rows])
            self.handle.registerTimer(int(key[0]) + size_ms)
            return iter(())

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            start = int(key[0])
            closed = pd.concat([pickle.loads(block) for (block,) in self.blocks.get()]).sort_values(["name", *order])
            closed.insert(1, "window_start", start)
            closed.insert(2, "window_end", start + size_ms)
            self.blocks.clear()
            yield closed

    return WindowRecords()


def _closed_window_records(df: DataFrame, order: list[str], size_ms: int) -> DataFrame:
    """The on-time records of each window that closes on a stream, together and in arrival order.

    A micro-batch appends its own records to the state of their windows and does not
    touch those that are there, so a hot window costs no more the longer it is open.
    """
    # The window column carries the watermark, by which Spark drops late records.
    window = F.window("event_time", f"{size_ms} milliseconds")
    fields = T.StructType([f for f in df.schema if f.name not in ("name", "event_time")])
    start = F.unix_millis(window.start).alias("window_start")
    keyed = df.select("name", *fields.names, window.alias("window"), start, series_share())
    keys = T.StructType.fromDDL("name string, window_start long, window_end long")
    return keyed.groupBy("window_start", "share").transformWithStateInPandas(
        _window_records(["name", *fields.names], order, size_ms), T.StructType([*keys, *fields]), "append", "eventTime"
    )


def window_sum_record(key: tuple, chunks: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Whole-window function: one record with the key, timestamp 0 and the 64-bit sum."""
    total = 0
    for chunk in chunks:
        total += int(chunk["value"].astype("int64").sum())
    name, start, end = key
    yield (name, int(start), int(end), 0, total)


# ---------------------------------------------------------------------------
# Accumulators
# ---------------------------------------------------------------------------


class Accumulator:
    """A window accumulator: create, add a batch of records, merge, result.

    ``state_schema`` is the accumulator's Spark schema and ``result_schema``
    the schema of what ``result`` returns; both are DDL strings. ``add``
    receives a pandas DataFrame of whole records (name, timestamp, value), so that
    it can work a batch at a time; ``merge`` combines two accumulators.
    """

    state_schema: str = ""
    result_schema: str = ""

    def create(self) -> tuple:
        raise NotImplementedError

    def add(self, acc: tuple, rows: pd.DataFrame) -> tuple:
        raise NotImplementedError

    def merge(self, a: tuple, b: tuple) -> tuple:
        raise NotImplementedError

    def result(self, acc: tuple) -> tuple:
        return acc


class SumCount(Accumulator):
    """Starts at (0, 0) and adds (value, 1) per record; the result is (value_sum, n)."""

    state_schema = "value_sum long, n long"
    result_schema = "value_sum long, n long"

    def create(self) -> tuple:
        return (0, 0)

    def add(self, acc: tuple, rows: pd.DataFrame) -> tuple:
        return (acc[0] + int(rows["value"].astype("int64").sum()), acc[1] + len(rows))

    def merge(self, a: tuple, b: tuple) -> tuple:
        return (a[0] + b[0], a[1] + b[1])


class ColumnAccumulator:
    """An accumulator declared with Spark columns, run entirely in the JVM.

    Each accumulator field is ``lift``-ed from one record (the accumulator a
    single record would produce, ``add(create(), record)``) and merged with a
    built-in aggregate (``merge``: ``"sum"``, ``"min"``, ``"max"``, ...), which
    is how accumulators with a field-wise merge work: ``create`` is the
    merge's identity and ``add(acc, r)`` is ``merge(acc, lift(r))``. ``result``
    maps the merged fields to output columns. Spark then aggregates map-side
    before the shuffle and keeps one buffer per window in its state store.
    """

    def __init__(
        self,
        lift: dict[str, Callable[[Column], Column]],
        merge: dict[str, str],
        result: Callable[[dict[str, Column]], dict[str, Column]] | None = None,
    ):
        self.lift = lift
        self.merge = merge
        self.result = result or (lambda fields: fields)

    def aggregates(self, rec: Column) -> list[Column]:
        merges = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count, "any": F.bool_or, "every": F.bool_and}
        return [merges[self.merge[name]](fn(rec)).alias(name) for name, fn in self.lift.items()]


def sum_count_columns() -> ColumnAccumulator:
    """The (value_sum, n) accumulator in column form: lift (value, 1), merge by adding."""
    return ColumnAccumulator(
        lift={"value_sum": lambda r: r["value"].cast("bigint"), "n": lambda r: F.lit(1).cast("bigint")},
        merge={"value_sum": "sum", "n": "sum"},
    )


def _field_names(ddl: str) -> list[str]:
    """Field names of a flat DDL schema such as ``"value_sum long, n long"``."""
    return [part.split()[0] for part in ddl.split(",") if part.strip()]


def aggregate_windows(
    df: DataFrame, acc: Accumulator | ColumnAccumulator, *, size_ms: int = WINDOW_MS, ts: str = "timestamp"
) -> DataFrame:
    """Aggregate each series and window with a user accumulator.

    On a stream (with ``event_time`` and a watermark), one accumulator per
    series and open window is kept in the state store; a record whose window
    has closed is dropped, and each window is emitted once, when the
    watermark passes its end.

    A :class:`ColumnAccumulator` runs as a built-in aggregation. A Python
    :class:`Accumulator` runs in pandas: each input task folds its own records,
    and only partial accumulators are shuffled to the merge. A stream with one
    starts with the settings :data:`APPENDED_STATE`.
    """
    if isinstance(acc, ColumnAccumulator):
        grouped, streamed = group_by_window(df, size_ms, ts)
        merged = grouped.agg(*acc.aggregates(F.struct(*[F.col(c) for c in df.columns])))
        fields = {name: F.col(name) for name in acc.lift}
        outputs = [col.alias(name) for name, col in acc.result(fields).items()]
        return window_result(merged, streamed, size_ms, outputs)
    ship_package(df.sparkSession)
    out_schema = f"name string, window_start long, window_end long, {acc.result_schema}"
    grouped = _partials(df, acc, size_ms, ts).groupBy("name", "window_start")
    if df.isStreaming:
        return grouped.transformWithStateInPandas(_merged_partials(acc, size_ms), out_schema, "append", "eventTime")
    return grouped.applyInPandas(_merge_all(acc, size_ms), out_schema)


def reduce_windows(
    df: DataFrame, fn: Callable[[tuple, tuple], tuple], *, order: list[str] = POINT_ARRIVAL, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Reduce each window of a watermarked stream pairwise in arrival order with ``fn(a, b)``.

    ``a``, ``b`` and the result are ``(name, timestamp, value)`` tuples. The
    state of an open window is one folded record for each series; a micro-batch's
    records of a series and window are sorted by ``order`` in one task before they are
    folded into it. Each window is emitted once, when the watermark passes its end.
    """
    ship_package(df.sparkSession)
    out_schema = "name string, window_start long, window_end long, timestamp long, value long"
    out_names = _field_names(out_schema)
    # The window column carries the watermark, by which Spark drops late records.
    window = F.window("event_time", f"{size_ms} milliseconds")
    start = F.unix_millis(window.start).alias("window_start")
    keyed = df.select(*RECORD_FIELDS, *order, window.alias("window"), start, series_share())

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        start = int(key[0])
        end = start + size_ms
        folded = pickle.loads(state.get[0]) if state.exists else {}
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame([(name, start, end, *rec[1:]) for name, rec in folded.items()], columns=out_names)
            return
        arrived = pd.concat(list(batches)).sort_values(order)
        for rec in arrived[RECORD_FIELDS].itertuples(index=False, name=None):
            name = rec[0]
            folded[name] = fn(folded[name], rec) if name in folded else rec
        state.update((pickle.dumps(folded),))
        state.setTimeoutTimestamp(max(end - 1, state.getCurrentWatermarkMs()))

    return keyed.groupBy("window_start", "share").applyInPandasWithState(
        update, out_schema, "folded binary", "append", GroupStateTimeout.EventTimeTimeout
    )


# Open accumulators one input task keeps before it hands its partials on.
PARTIALS_PER_FLUSH = 100_000


def _partials(df: DataFrame, acc: Accumulator, size_ms: int, ts: str) -> DataFrame:
    """Accumulators per series and window of each input task, handed on whenever ``PARTIALS_PER_FLUSH`` are open.

    A hot window arrives at its merge as a few partials of each task, not as its records.
    """
    state_fields = _field_names(acc.state_schema)
    rows = df.select("name", window_start_ms(F.col(ts), size_ms).alias("window_start"), F.col(ts).alias("timestamp"), "value")
    columns = ["name", "window_start", *state_fields]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_accs: dict[tuple, tuple] = {}
        for batch in batches:
            for (name, start), group in batch.groupby(["name", "window_start"], dropna=False, sort=False):
                key = (None if pd.isna(name) else name, None if pd.isna(start) else int(start))
                current = open_accs.get(key)
                if current is None:
                    current = acc.create()
                open_accs[key] = acc.merge(current, acc.add(acc.create(), group[RECORD_FIELDS]))
            if len(open_accs) >= PARTIALS_PER_FLUSH:
                yield pd.DataFrame([(*k, *v) for k, v in open_accs.items()], columns=columns)
                open_accs = {}
        if open_accs:
            yield pd.DataFrame([(*k, *v) for k, v in open_accs.items()], columns=columns)

    return rows.mapInPandas(partial, f"name string, window_start long, {acc.state_schema}")


def _merge_all(acc: Accumulator, size_ms: int) -> Callable:
    """Merges all partials of a window in batch."""
    state_fields = _field_names(acc.state_schema)
    out_names = ["name", "window_start", "window_end", *_field_names(acc.result_schema)]

    def merged(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = acc.create()
        for batch in batches:
            for row in batch[state_fields].itertuples(index=False):
                current = acc.merge(current, tuple(row))
        name, start = key
        start = None if start is None or pd.isna(start) else int(start)
        end = None if start is None else start + size_ms
        yield pd.DataFrame([(name, start, end, *acc.result(current))], columns=out_names)

    return merged


def _merged_partials(acc: Accumulator, size_ms: int) -> StatefulProcessor:
    """The processor that merges a window's partials on a stream.

    The class is made here so that it is sent by value. Spark also starts it in a Python
    process of the driver, which does not see the files added to the session, so the
    accumulator is packed and only opened where there are records.
    """
    state_schema, state_fields = acc.state_schema, _field_names(acc.state_schema)
    out_names = ["name", "window_start", "window_end", *_field_names(acc.result_schema)]
    packed = CloudPickleSerializer().dumps(acc)

    class MergedPartials(StatefulProcessor):
        """One accumulator per open window, given out when the window closes."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.merged = handle.getValueState("merged", state_schema)
            self.user = None

        def _user(self):
            if self.user is None:
                self.user = CloudPickleSerializer().loads(packed)
            return self.user

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            end = int(key[1]) + size_ms
            # Partials carry no event time by which Spark could drop late ones.
            if end > timerValues.getCurrentWatermarkInMs():
                stored = self.merged.get()
                current = self._user().create() if stored is None else tuple(stored)
                for batch in rows:
                    for row in batch[state_fields].itertuples(index=False, name=None):
                        current = self._user().merge(current, row)
                self.merged.update(current)
                self.handle.registerTimer(end)
            return iter(())

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            name, start = key
            closed = self._user().result(tuple(self.merged.get()))
            self.merged.clear()
            yield pd.DataFrame([(name, int(start), int(start) + size_ms, *closed)], columns=out_names)

    return MergedPartials()
