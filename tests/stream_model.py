"""Python model of the windowed stream rules, used to check the streaming jobs.

Records arrive in micro-batches, one per arrival minute. The watermark before
a batch is the largest event time of earlier batches minus 2000 ms (0 before
the first). A record is late when its window ends at or before that
watermark. A window is output when it has an on-time record and ends at or
before the final watermark.
"""

from __future__ import annotations

from collections import defaultdict


def window_start(ts: int) -> int:
    return ts - ts % 5000


def closed_windows(records):
    """``records``: iterable of (minute, arrival_key, name, timestamp, value).

    Returns {(name, window_start): (value_sum, n, last_timestamp)} for output windows.
    """
    by_minute = defaultdict(list)
    for rec in records:
        by_minute[rec[0]].append(rec)
    watermark = 0
    largest = None
    acc = {}
    for minute in sorted(by_minute):
        batch = by_minute[minute]
        for _, arrival, name, ts, value in batch:
            ws = window_start(ts)
            if ws + 5000 <= watermark:
                continue
            s, n, last = acc.get((name, ws), (0, 0, None))
            if last is None or arrival > last[0]:
                last = (arrival, ts)
            acc[(name, ws)] = (s + value, n + 1, last)
        top = max(r[3] for r in batch)
        largest = top if largest is None else max(largest, top)
        watermark = max(watermark, largest - 2000)
    final = largest - 2000 if largest is not None else 0
    return {k: (s, n, last[1]) for k, (s, n, last) in acc.items() if k[1] + 5000 <= final}


def late_keys(records):
    """The arrival keys of the records the stream drops as late (same input as above)."""
    by_minute = defaultdict(list)
    for rec in records:
        by_minute[rec[0]].append(rec)
    watermark = 0
    largest = None
    late = set()
    for minute in sorted(by_minute):
        batch = by_minute[minute]
        for _, arrival, _name, ts, _value in batch:
            if window_start(ts) + 5000 <= watermark:
                late.add(arrival)
        top = max(r[3] for r in batch)
        largest = top if largest is None else max(largest, top)
        watermark = max(watermark, largest - 2000)
    return late
