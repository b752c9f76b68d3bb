"""Streaming jobs: watermarks, late data, emit-once output and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from compare import diff, duckdb_rows, spark_rows
from lenient_json import read_metric
from stream_model import closed_windows, late_keys
from tidemark.operators import windows
from tidemark.operators.custom import APPENDED_STATE, SumCount, aggregate_windows, sum_count_columns
from tidemark.plans import ops_jobs, stream_jobs, topic_jobs
from tidemark.schema import METRIC_POINT
from tidemark.streaming.jobs import MinuteStream, run_windowed, watermarked_points

BASE = dt.datetime(2026, 1, 1, 0, 0, tzinfo=dt.timezone.utc)

# Made-up records for the test, one list per arrival minute: (name, timestamp, value).
STEPS = [
    [("a", 1000, 1), ("a", 4999, 2), ("b", 2000, 10)],
    [("a", 6999, 4)],
    [("a", 500, 8)],
    [("a", 7000, 16)],
    [("a", 3000, 32), ("a", 5000, 64)],
    [("a", 11000, 128)],
    [("a", 5500, 256)],
    [("z", 60000, 0)],
]


def _points(spark, steps):
    rows, seq = [], 0
    for minute, step in enumerate(steps):
        for name, ts, value in step:
            rows.append((seq, BASE + dt.timedelta(minutes=minute, seconds=seq), name, ts, value))
            seq += 1
    return spark.createDataFrame(rows, METRIC_POINT)


def _run(spark, steps, job, columns, label, **kw):
    replay = MinuteStream.stage(spark, _points(spark, steps), "arrived", label, dedupe=False)
    return run_windowed(replay, job, columns, echo=False, **kw)


def test_late_record_dropped_only_when_its_window_closed(spark):
    def job(stream):
        return windows.window_sum_count(watermarked_points(stream))

    out = _run(spark, STEPS, job, ["name", "window_start", "value_sum", "n"], "steps-sum")
    got = {(r[0], r[1]): (r[2], r[3]) for r in out.collect()}
    assert got == {("a", 0): (11, 3), ("b", 0): (10, 1), ("a", 5000): (340, 4), ("a", 10000): (128, 1)}


def test_reduce_and_concat_keep_the_last_arrival(spark):
    def reduce_job(stream):
        return windows.window_reduce(watermarked_points(stream))

    def concat_job(stream):
        return windows.window_concat(watermarked_points(stream))

    reduced = _run(spark, STEPS, reduce_job, ["name", "window_start", "timestamp", "value"], "steps-reduce")
    assert {(r[0], r[1]): (r[2], r[3]) for r in reduced.collect()} == {
        ("a", 0): (500, 11), ("b", 0): (2000, 10), ("a", 5000): (5500, 340), ("a", 10000): (11000, 128)
    }
    joined = _run(spark, STEPS, concat_job, ["name", "window_start", "names"], "steps-concat")
    assert {(r[0], r[1]): r[2] for r in joined.collect()} == {
        ("a", 0): "aaa", ("b", 0): "b", ("a", 5000): "aaaa", ("a", 10000): "a"
    }


def test_user_accumulators_match_builtin_on_stream(spark):
    want = {("a", 0): (11, 3), ("b", 0): (10, 1), ("a", 5000): (340, 4), ("a", 10000): (128, 1)}

    def python_job(stream):
        return aggregate_windows(watermarked_points(stream), SumCount())

    def column_job(stream):
        return aggregate_windows(watermarked_points(stream), sum_count_columns())

    cols = ["name", "window_start", "value_sum", "n"]
    out = _run(spark, STEPS, python_job, cols, "steps-acc", settings=APPENDED_STATE)
    assert {(r[0], r[1]): (r[2], r[3]) for r in out.collect()} == want
    out = _run(spark, STEPS, column_job, cols, "steps-acc-columns")
    assert {(r[0], r[1]): (r[2], r[3]) for r in out.collect()} == want


def test_restart_carries_watermark_and_open_windows(spark):
    def job(stream):
        return windows.window_sum_count(watermarked_points(stream))

    replay = MinuteStream.stage(spark, _points(spark, STEPS), "arrived", "steps-restart", dedupe=False)
    restart_at = replay.minutes[3]
    out = run_windowed(replay, job, ["name", "window_start", "value_sum", "n"], restart_at=restart_at, echo=False)
    rows = out.collect()
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    assert len(rows) == len(got)
    assert got == {("a", 0): (11, 3), ("b", 0): (10, 1), ("a", 5000): (340, 4), ("a", 10000): (128, 1)}


def test_repeated_record_never_closes_its_window(spark):
    # The same record again and again: the watermark never passes its window's end.
    steps = [[("pv", 1_704_067_200_000, 1)] for _ in range(3)]

    def job(stream):
        return windows.window_sum_count(watermarked_points(stream))

    assert _run(spark, steps, job, ["name", "n"], "demo").count() == 0


def test_batch_and_law_for_points(spark, sf_small):
    for job in (stream_jobs.window_emit_once, stream_jobs.udaf_aggregate):
        got = spark_rows(job(spark, sf_small))
        want = duckdb_rows(ops_jobs.CLOSED_WINDOWS_ON_TIME_SQL, sf_small)
        assert got == want, diff(got, want)


def _topic_records(tables):
    table = pq.read_table(os.path.join(tables, "topic_records.parquet")).to_pylist()
    seen = {}
    for r in table:
        if r["topic"] == "metrics":
            seen[(r["partition"], r["offset"])] = r
    recs = []
    for (part, off), r in seen.items():
        metric = read_metric(r["value"])
        if metric is None:
            continue
        arrived = r["timestamp"]
        minute = int(arrived.timestamp()) // 60
        recs.append((minute, (arrived, part, off), metric[0], metric[1], metric[2]))
    return recs


def _topic_model(tables):
    return closed_windows(_topic_records(tables))


def _as_model(rows, value_cols):
    return {(r[0], r[1]): tuple(r[c] for c in value_cols) for r in rows}


def test_topic_sum_count_stream_matches_model(spark, odd):
    model = _topic_model(odd)
    sums = stream_jobs.stream_window_sum_count(spark, odd).collect()
    assert len(sums) == len(model)
    assert _as_model(sums, (3, 4)) == {k: (v[0], v[1]) for k, v in model.items()}


def test_topic_reduce_stream_matches_model(spark, sf_small):
    model = _topic_model(sf_small)
    reduced = stream_jobs.stream_window_reduce(spark, sf_small).collect()
    assert len(reduced) == len(model)
    assert _as_model(reduced, (3, 4)) == {k: (v[2], v[0]) for k, v in model.items()}


def test_topic_window_restart_equals_one_run(spark, sf_small):
    model = _topic_model(sf_small)
    two = stream_jobs.stream_window_sum_count_restart(spark, sf_small).collect()
    assert len(two) == len(model)
    assert _as_model(two, (3, 4)) == {k: (v[0], v[1]) for k, v in model.items()}


def test_stream_ingest_equals_batch_parse(spark, sf_small):
    batch = spark_rows(topic_jobs.parse_metrics(spark, sf_small))
    assert spark_rows(stream_jobs.stream_parse_metrics(spark, sf_small)) == batch
    assert spark_rows(stream_jobs.stream_parse_metrics_restart(spark, sf_small)) == batch
    assert spark_rows(stream_jobs.stream_dump_topic(spark, sf_small)) == spark_rows(topic_jobs.dump_topic(spark, sf_small))


def test_topic_resume_matches_duckdb(spark, sf_small):
    got = spark_rows(stream_jobs.topic_resume(spark, sf_small))
    want = duckdb_rows(stream_jobs.RECORDS_FROM_COMMITS_SQL, sf_small)
    assert got == want, diff(got, want)


def test_published_results_are_the_closed_windows(spark, odd):
    model = _topic_model(odd)
    published = stream_jobs.publish_window_results(spark, odd).collect()
    assert len(published) == len(model)
    for r in published:
        value_sum, n, _ = model[(r["name"], r["window_start"])]
        assert r["key"] == (None if r["name"] is None else bytearray(r["name"].encode()))
        text = bytes(r["value"]).decode()
        assert text.endswith(f'"value_sum":{value_sum},"n":{n}}}')
        assert ('"name"' in text) == (r["name"] is not None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_late_records_match_model(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want = {(k[1], k[2]) for k in late_keys(_topic_records(tables))}
    late = ops_jobs.topic_drop_late(spark, tables)
    got = [(r["partition"], r["offset"]) for r in late.collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    impact = ops_jobs.topic_late_data_impact(spark, tables)
    assert impact.agg({"n_late": "sum"}).first()[0] == len(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_closed_windows_equal_the_stream_model(spark, data_root, folder):
    from tidemark.operators import lateness
    from tidemark.plans.point_jobs import metric_points

    tables = os.path.join(data_root, folder)
    model = _topic_model(tables)
    got = ops_jobs.topic_closed_windows(spark, tables).collect()
    assert len(got) == len(model)
    assert _as_model(got, (3, 4)) == {k: (v[0], v[1]) for k, v in model.items()}
    points = spark_rows(lateness.closed_windows(metric_points(spark, tables)))
    assert points == duckdb_rows(ops_jobs.CLOSED_WINDOWS_ON_TIME_SQL, tables)
