"""Topic reports against plain Python over the same tables, and fixed starts of consumer groups."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from compare import diff, duckdb_rows, spark_rows
from lenient_json import read_metric
from tidemark.plans import stream_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def log(tables):
    """Every record of the topic once, by partition and offset, with its metric or None."""
    rows = pq.read_table(os.path.join(tables, "topic_records.parquet")).to_pylist()
    once = {(r["partition"], r["offset"]): r for r in rows if r["topic"] == "metrics"}
    return [(r, read_metric(r["value"])) for _, r in sorted(once.items())]


def middle(values):
    return sorted(values)[(len(values) + 1) // 2 - 1]


def test_groups_keep_their_start_over_a_restart(spark, tables, log):
    minute = min(row["timestamp"] for row, _ in log).replace(second=0, microsecond=0)
    at, restart = (minute.timestamp() + 60 * minutes for minutes in (30, 45))
    commits = [c for c in pq.read_table(os.path.join(tables, "consumer_offsets.parquet")).to_pylist() if c["topic"] == "metrics"]
    current = {}
    for c in sorted(commits, key=lambda c: (c["committed_at"], c["committed_offset"])):
        if c["committed_at"].timestamp() < at:
            current[c["group_id"], c["partition"]] = c["committed_offset"]
    offsets, before = defaultdict(list), defaultdict(list)
    for row, _ in log:
        offsets[row["partition"]].append(row["offset"])
        if row["timestamp"].timestamp() < at:
            before[row["partition"]].append(row["offset"] + 1)
    want = Counter()
    for group in {c["group_id"] for c in commits}:
        for row, _ in log:
            partition = row["partition"]
            end = max(before[partition], default=offsets[partition][0])
            if row["offset"] >= current.get((group, partition), end):
                want[group, partition, row["offset"], 1 if row["timestamp"].timestamp() < restart else 2] += 1
    got = spark_rows(stream_jobs.resume_from_fixed_start(spark, tables))
    assert got == want, diff(got, want)
