"""Revised window totals against a plain replay of the same minutes."""

from __future__ import annotations

import pytest

from test_streams import BASE, STEPS, _points
from tidemark.operators.custom import APPENDED_STATE
from tidemark.streaming.jobs import MinuteStream, run_windowed, watermarked_points
from tidemark.streaming.revisions import revised_totals, revision_writer

FIRST_MINUTE = int(BASE.timestamp()) // 60


def replayed(steps):
    """Rows (name, window_start, revision, minute, value_sum, n), minute by minute."""
    totals, reported, revisions, latest, rows = {}, {}, {}, 0, set()
    for minute, step in enumerate(steps):
        for name, ts, value in step:
            key = name, ts // 5000 * 5000
            value_sum, n = totals.get(key, (0, 0))
            totals[key] = value_sum + value, n + 1
            latest = max(latest, ts)
        for key, (value_sum, n) in totals.items():
            if key[1] + 5000 <= latest - 2000 and reported.get(key) != n:
                reported[key] = n
                revisions[key] = revisions.get(key, 0) + 1
                rows.add((*key, revisions[key], minute, value_sum, n))
    return rows


@pytest.mark.parametrize("restart_at", [None, FIRST_MINUTE + 4])
def test_every_revision_comes_once(spark, restart_at):
    steps = [*STEPS, [("a", 1, 512), (None, 2, 1024), (None, 59000, 1)], [("a", 2, 1), ("z", 70000, 1)]]
    replay = MinuteStream.stage(spark, _points(spark, steps), "arrived", "revised", dedupe=False)
    columns = ["name", "window_start", "revision", "minute_start", "value_sum", "n"]
    out = run_windowed(
        replay,
        lambda stream: revised_totals(watermarked_points(stream)),
        columns,
        restart_at=restart_at,
        writer_fn=revision_writer(replay),
        settings=APPENDED_STATE,
    )
    minutes = [(r[0], r[1], r[2], int(r[3].timestamp()) // 60 - FIRST_MINUTE, *r[4:]) for r in out.collect()]
    assert len(minutes) == len(set(minutes))
    assert set(minutes) == replayed(steps)
