"""User callbacks on streams: reduce functions, accumulators and whole-window functions."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from test_streams import BASE, STEPS, _points, _run
from tidemark.operators.custom import APPENDED_STATE, Accumulator, SumCount, aggregate_windows, process_windows, reduce_windows
from tidemark.plans.callback_jobs import higher_sample, open_high_low_close, window_percentiles
from tidemark.plans.stream_jobs import stream_udaf_open_close
from tidemark.streaming import jobs
from tidemark.streaming.jobs import watermarked_points
from tidemark.streaming.late import shares_and_late_records
from tidemark.streaming.revisions import revised_totals

# On-time values per closed window of STEPS: a/0: 1 at 1000, 2 at 4999, 8 at 500; b/0: 10 at 2000;
# a/5000: 4 at 6999, 16 at 7000, 64 at 5000, 256 at 5500; a/10000: 128 at 11000.
OPEN_CLOSE = {
    ("a", 0): (8, 8, 1, 2),
    ("b", 0): (10, 10, 10, 10),
    ("a", 5000): (64, 256, 4, 16),
    ("a", 10000): (128, 128, 128, 128),
}


def open_close() -> Accumulator:
    """An accumulator defined in a function, so that it reaches the workers by value."""

    class OpenClose(Accumulator):
        """First and last value by timestamp; it needs the whole record."""

        state_schema = "first_at long, first long, last_at long, last long"
        result_schema = "open_value long, close_value long"

        def create(self):
            return (2**62, 0, -(2**62), 0)

        def add(self, acc, rows: pd.DataFrame):
            ordered = rows.sort_values(["timestamp", "value"])
            first, last = ordered.iloc[0], ordered.iloc[-1]
            added = (int(first["timestamp"]), int(first["value"]), int(last["timestamp"]), int(last["value"]))
            return self.merge(acc, added)

        def merge(self, a, b):
            return (*min(a[:2], b[:2]), *max(a[2:], b[2:]))

        def result(self, acc):
            return (acc[1], acc[3])

    return OpenClose()


def test_reduce_keeps_the_highest_sample_across_batches(spark):
    def job(stream):
        return reduce_windows(watermarked_points(stream), higher_sample)

    out = _run(spark, STEPS, job, ["name", "window_start", "timestamp", "value"], "steps-highest")
    assert sorted(tuple(r) for r in out.collect()) == [
        ("a", 0, 500, 8), ("a", 5000, 5500, 256), ("a", 10000, 11000, 128), ("b", 0, 2000, 10)
    ]


def test_reduce_folds_in_arrival_order(spark):
    def job(stream):
        return reduce_windows(watermarked_points(stream), lambda a, b: (a[0], b[1], a[2] * 10 + b[2]))

    steps = [[("a", 100, 1), ("a", 50, 2), (None, 70, 7)], [("a", 4000, 3), ("a", 10, 4)], [("z", 60000, 0)]]
    out = _run(spark, steps, job, ["name", "timestamp", "value"], "steps-order")
    assert {tuple(r) for r in out.collect()} == {("a", 10, 1234), (None, 70, 7)}


@pytest.mark.parametrize("python", [False, True])
def test_accumulators_see_the_whole_record(spark, python):
    acc = open_close() if python else open_high_low_close()
    columns = ["open_value", "close_value"] if python else ["open_value", "high_value", "low_value", "close_value"]

    def job(df):
        return aggregate_windows(df, acc)

    want = {k: (v[0], v[3]) if python else v for k, v in OPEN_CLOSE.items()}
    out = _run(spark, STEPS, lambda s: job(watermarked_points(s)), ["name", "window_start", *columns], "steps-ohlc", settings=APPENDED_STATE)
    assert {(r[0], r[1]): tuple(r[2:]) for r in out.collect()} == want
    batch = job(_points(spark, STEPS)).where("name = 'a' AND window_start = 10000").select(*columns).first()
    assert tuple(batch) == want[("a", 10000)]


@pytest.mark.parametrize("restart", [{}, {"restart_at": int(BASE.timestamp()) // 60 + 3}])
def test_whole_window_function_sees_every_on_time_record(spark, restart):
    schema = "name string, window_start long, window_end long, percentile int, value int, n long"

    def job(stream):
        return process_windows(watermarked_points(stream), window_percentiles, schema)

    columns = ["name", "window_start", "percentile", "value", "n"]
    out = _run(spark, STEPS, job, columns, "steps-percentiles", settings=APPENDED_STATE, **restart)
    got = {}
    for name, start, percentile, value, n in out.collect():
        got.setdefault((name, start, n), {})[percentile] = value
    assert got == {
        ("a", 0, 3): {50: 2, 95: 8, 99: 8},
        ("b", 0, 1): {50: 10, 95: 10, 99: 10},
        ("a", 5000, 4): {50: 16, 95: 256, 99: 256},
        ("a", 10000, 1): {50: 128, 95: 128, 99: 128},
    }


def test_open_close_job_writes_and_prints_its_windows(spark, tmp_path, capfd, pytestconfig):
    _points(spark, STEPS).write.parquet(f"{tmp_path}/metric_points.parquet")
    rows = stream_udaf_open_close(spark, str(tmp_path)).collect()
    assert {(r.name, r.window_start): (r.open_value, r.high_value, r.low_value, r.close_value) for r in rows} == {
        key: (first, high, low, last) for key, (first, high, low, last) in OPEN_CLOSE.items()
    }
    # Workers print to the output that Spark had when it started, which pytest captures for the whole session.
    whole_session = pytestconfig.pluginmanager.getplugin("capturemanager").read_global_capture()
    assert "".join([*capfd.readouterr(), *whole_session]).count('"open_value"') == len(OPEN_CLOSE)


def test_a_hot_window_reaches_its_state_as_partials(spark):
    """The fold of a micro-batch hands on far fewer rows than it reads."""

    class Merges(SumCount):
        """Also counts how many partials were merged into the state."""

        state_schema = result_schema = "value_sum long, n long, merges long"

        def create(self):
            return (0, 0, 0)

        def add(self, acc, rows):
            return (acc[0] + int(rows["value"].sum()), acc[1] + len(rows), 1)

        def merge(self, a, b):
            # An empty accumulator counts as none.
            return (a[0] + b[0], a[1] + b[1], a[2] + b[2])

    steps = [[("hot", i, 1) for i in range(50)], [("hot", 10, 1), (None, 20, 5)], [("z", 60000, 0)]]

    def job(stream):
        return aggregate_windows(watermarked_points(stream), Merges())

    out = _run(spark, steps, job, ["name", "value_sum", "n", "merges"], "steps-hot", settings=APPENDED_STATE)
    rows = {r[0]: tuple(r[1:]) for r in out.collect()}
    assert rows["hot"][:2] == (51, 51) and rows[None] == (5, 1, 1)
    # One for each input task of the two micro-batches with records of the window.
    assert rows["hot"][2] <= 8


def _percentiles(stream):
    schema = "name string, window_start long, window_end long, percentile int, value int, n long"
    return process_windows(stream, window_percentiles, schema)


def _late_side(stream):
    return shares_and_late_records(stream.withColumns({"partition": F.lit(0), "offset": F.col("seq")}))


@pytest.mark.parametrize("job", [lambda s: reduce_windows(s, higher_sample), _percentiles, _late_side, revised_totals])
def test_series_of_a_window_share_their_state(spark, monkeypatch, job):
    """Python state costs calls for each key, so its keys must not grow with the series."""
    started, start = [], jobs.start
    monkeypatch.setattr(jobs, "start", lambda *a, **kw: started.append(start(*a, **kw)) or started[-1])
    steps = [[(f"s{i}", 1000, i) for i in range(400)]]
    assert _run(spark, steps, lambda s: job(watermarked_points(s)), ["*"], "steps-many", settings=APPENDED_STATE).count() == 0
    held = [state.numRowsTotal for p in started[0].recentProgress for state in p.stateOperators]
    assert 0 < max(held) < 400
