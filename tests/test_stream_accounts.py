"""Every record that a windowed topic stream reads is accounted for."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from test_streams import BASE, dt
from tidemark.operators.custom import APPENDED_STATE
from tidemark.plans import stream_jobs
from tidemark.schema import TOPIC_RECORD
from tidemark.sources.topic_log import read_topic_stream
from tidemark.streaming.accounts import reconcile
from tidemark.streaming.jobs import (
    ONE_STATEFUL_OPERATOR,
    StreamPaths,
    read_sink,
    session_conf,
    start,
    watermarked_topic_metrics,
)
from tidemark.streaming.late import late_records, shares_and_late_records, window_totals

# Made-up payloads for the test, one list per broker minute.
MINUTES = [
    [("a", 1000, 1), (None, 2000, 10), "not json"],
    [("a", 12000, 4)],
    ["", ("a", 4000, 8), (None, 9000, 16), ("a", 11000, 32)],
    [("a", 3000, 64), ("b", 30000, 128)],
]


@pytest.fixture()
def topic_dir(spark, tmp_path):
    rows, offset = [], 0
    for minute, payloads in enumerate(MINUTES):
        for p in payloads:
            text = p if isinstance(p, str) else json.dumps(dict(zip(("name", "timestamp", "value"), p)))
            arrived = BASE + dt.timedelta(minutes=minute, seconds=offset)
            rows.append((None, text.encode(), "metrics", 0, offset, arrived, 1))
            offset += 1
    rows.append(rows[0])
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(f"{tmp_path}/topic_records.parquet")
    return str(tmp_path)


LATE = [(5, "a", 8, 0, 10000), (6, None, 16, 5000, 10000), (8, "a", 64, 0, 10000)]


@pytest.mark.parametrize("restart_after", [None, 2])
def test_late_records_are_written_aside(spark, topic_dir, restart_after):
    late = stream_jobs.stream_late_side_table(spark, topic_dir, restart_after=restart_after)
    got = sorted((r["offset"], r["name"], r["value"], r["window_start"], r["watermark_ms"]) for r in late.collect())
    assert got == LATE
    assert {r["offset"]: r["arrived"].minute for r in late.collect()} == {5: 2, 6: 2, 8: 3}


def test_one_stream_has_the_totals_and_the_late_records(spark, topic_dir):
    """On a plain file stream, as on a live topic: nothing tells the stream its minutes."""
    paths = StreamPaths.fresh(spark, "late-live")
    log = spark.read.parquet(f"{topic_dir}/topic_records.parquet").distinct()
    for minute in range(len(MINUTES)):
        log.where(F.minute("timestamp") == minute).coalesce(1).write.mode("append").parquet(paths.source)
        with session_conf(spark, ONE_STATEFUL_OPERATOR | APPENDED_STATE):
            stream = read_topic_stream(spark, path=paths.source, topic="metrics")
            job = shares_and_late_records(watermarked_topic_metrics(stream))
            start(job, paths, available_now=True).awaitTermination()
    written = read_sink(spark, paths, ["*"])
    assert sorted(r["offset"] for r in late_records(written).collect()) == [row[0] for row in LATE]
    totals = {(r["name"], r["window_start"]): (r["value_sum"], r["n"]) for r in window_totals(written).collect()}
    assert totals == {("a", 0): (1, 1), (None, 0): (10, 1), ("a", 10000): (36, 2)}


def test_every_record_ends_in_one_way(spark, topic_dir):
    rows = stream_jobs.reconcile_topic_stream(spark, topic_dir).orderBy("minute_start").collect()
    # log_rows, records, malformed, late, emitted, open
    assert [tuple(r)[1:] for r in rows] == [
        (4, 3, 1, 0, 2, 0), (1, 1, 0, 0, 1, 0), (4, 4, 1, 2, 1, 0), (2, 2, 0, 1, 0, 1)
    ]


def test_a_lost_window_is_told_from_an_open_one(spark, topic_dir, monkeypatch):
    """One emitted window is taken out of the totals, as if its output had been lost."""
    seen = {}

    def without_one(log, accounts, totals, held):
        seen["held"] = {tuple(r) for r in held.collect()}
        return reconcile(log, accounts, totals.where("name = 'a' OR name IS NULL AND window_start > 0"), held).withColumnRenamed(
            "lost", "missing"
        )

    monkeypatch.setattr(stream_jobs, "reconcile", without_one)
    rows = stream_jobs.reconcile_topic_stream(spark, topic_dir).orderBy("minute_start").collect()
    assert seen["held"] == {("b", 30000)}
    assert [(r["emitted"], r["open"], r["missing"]) for r in rows] == [(1, 0, 1), (1, 0, 0), (1, 0, 0), (0, 1, 0)]


def test_an_empty_topic_has_no_accounts(spark, tmp_path):
    spark.createDataFrame([], TOPIC_RECORD).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert stream_jobs.stream_late_side_table(spark, str(tmp_path)).count() == 0
    assert stream_jobs.reconcile_topic_stream(spark, str(tmp_path)).count() == 0
