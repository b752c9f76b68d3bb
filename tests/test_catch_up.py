"""Catching up on a backlog, against a plain replay of the same steps."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.plans import stream_jobs
from tidemark.schema import TOPIC_RECORD
from tidemark.streaming import catch_up

ARRIVED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def backlog() -> dict[int, list]:
    """Made-up records for the test: three partitions of different length and speed; None is a malformed payload."""
    draw = random.Random(5)
    speeds = {0: (60, 1000), 1: (25, 400), 2: (9, 3000)}
    parts = {
        p: [(draw.choice(["a", "b", None]), i * pace + draw.randrange(4000), draw.randrange(50)) for i in range(n)]
        for p, (n, pace) in speeds.items()
    }
    parts[1][3] = parts[2][0] = None
    return parts


def replayed(parts: dict[int, list], steps: int = 20) -> dict[tuple, tuple]:
    size = -(-max(map(len, parts.values())) // steps)
    largest, totals, watermark, common = {}, defaultdict(lambda: [0, 0, 0]), 0, 0
    for at in range(0, max(map(len, parts.values())), size):
        left = [p for p in parts if len(parts[p]) > at]
        watermark = max(0, min(largest.get(p, 0) for p in left) - 2000)
        common = max(0, max(largest.values(), default=0) - 2000)
        for p in left:
            for name, ts, value in filter(None, parts[p][at : at + size]):
                end = ts // 5000 * 5000 + 5000
                if end > watermark:
                    total = totals[name, end - 5000]
                    total[0], total[1], total[2] = total[0] + value, total[1] + 1, total[2] + (end <= common)
                largest[p] = max(largest.get(p, 0), ts)
    return {k: tuple(v) for k, v in totals.items() if k[1] + 5000 <= max(largest.values()) - 2000}


@pytest.mark.parametrize("restart_after", [None, 6])
def test_the_slowest_partition_holds_the_watermark(spark, tmp_path, restart_after):
    rows = []
    for partition, records in backlog().items():
        for i, record in enumerate(records):
            text = "not json" if record is None else json.dumps(dict(zip(("name", "timestamp", "value"), record)))
            # Offsets have gaps, as in a compacted log.
            rows.append((None, text.encode(), "metrics", partition, 99_950 + 3 * i, ARRIVED, 1))
    spark.createDataFrame([*rows, rows[5]], TOPIC_RECORD).write.parquet(f"{tmp_path}/topic_records.parquet")
    got = stream_jobs.stream_catch_up_windows(spark, str(tmp_path), restart_after=restart_after).collect()
    want = replayed(backlog())
    assert len(got) == len(want)
    assert {(r["name"], r["window_start"]): (r["value_sum"], r["n"], r["n_saved"]) for r in got} == want
    assert sum(r["n_saved"] for r in got) > 0


def test_an_empty_backlog_has_no_windows(spark, tmp_path):
    spark.createDataFrame([], TOPIC_RECORD).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert stream_jobs.stream_catch_up_windows(spark, str(tmp_path)).count() == 0


def test_a_backlog_is_parsed_once(spark, monkeypatch):
    # Made-up records for the test.
    rows = [(None, b'{"name":"a","timestamp":1000,"value":1}', "metrics", 0, i, ARRIVED, 1) for i in range(30)]
    parsed, parse = spark.sparkContext.accumulator(0), catch_up.parsed_records

    @F.udf("boolean")
    def counted(offset):
        parsed.add(1)
        return True

    monkeypatch.setattr(catch_up, "parsed_records", lambda log: parse(log).where(counted("offset")))
    backlog = catch_up.Backlog.stage_partitions(spark, spark.createDataFrame(rows, TOPIC_RECORD), "parsed-once")
    assert len(backlog.minutes) == 15 and parsed.value == 30
