"""Window aggregates, user callbacks, totals tables and offsets on small made-up rows."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.payload import encode_metric, parse_payloads
from tidemark.operators import custom, windows
from tidemark.operators.lateness import late_impact, late_records, watermarks_by_minute
from tidemark.schema import CONSUMER_OFFSET, METRIC_POINT, WINDOW_PARTIAL
from tidemark.sources import offsets
from tidemark.sources.totals import ConcurrentUpsert, PartialTotalsTable
from tidemark.workspace import fresh_dir

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def points(spark, rows):
    """rows: (seq, arrival offset ms, name, timestamp, value)."""
    data = [(s, T0 + dt.timedelta(milliseconds=a), n, ts, v) for s, a, n, ts, v in rows]
    return spark.createDataFrame(data, METRIC_POINT)


def test_window_edges_round_down(spark):
    df = points(spark, [(i, i, "a", ts, 1) for i, ts in enumerate([-5001, -1, 0, 4999, 5000])])
    got = [r["window_start"] for r in windows.tumbling_window(df).orderBy("seq").collect()]
    assert got == [-10000, -5000, 0, 0, 5000]


def test_sum_is_64_bit_and_wrap_is_32_bit(spark):
    df = points(spark, [(0, 0, "a", 10, 2147483647), (1, 1, "a", 20, 1)])
    assert windows.window_sum_count(df).first()["value_sum"] == 2147483648
    assert windows.window_reduce(df).first()["value"] == 2147483648
    assert windows.window_reduce(df, wrap32=True).first()["value"] == -2147483648


def test_names_are_exact_keys_and_null_is_one_group(spark):
    nfc = unicodedata.normalize("NFC", "température")
    nfd = unicodedata.normalize("NFD", "température")
    names = [None, None, "", "web", "Web", " web", nfc, nfd]
    df = points(spark, [(i, i, n, 100, 1) for i, n in enumerate(names)])
    got = {r["name"]: r["n"] for r in windows.count_by_name(df).collect()}
    assert got == {None: 2, "": 1, "web": 1, "Web": 1, " web": 1, nfc: 1, nfd: 1}
    concat = {r["name"]: r["names"] for r in windows.window_concat(df).collect()}
    assert concat[None] is None and concat[""] == "" and concat["web"] == "web"


def test_reduce_takes_last_arrival_not_largest_timestamp(spark):
    df = points(spark, [(0, 0, "a", 4000, 1), (1, 10, "a", 1000, 2), (2, 10, "a", 3000, 4)])
    row = windows.window_reduce(df).first()
    assert (row["timestamp"], row["value"]) == (3000, 7)


def test_merge_partials_adds_fields(spark):
    rows = [(1, "s00", "a", 0, 5000, 3, 2, T0), (2, "s01", "a", 0, 5000, 8, 1, T0)]
    got = windows.merge_partials(spark.createDataFrame(rows, WINDOW_PARTIAL)).first()
    assert (got["value_sum"], got["n"], got["window_end"]) == (11, 3, 5000)


def test_fold_keeps_arrival_order_across_levels(spark):
    # A non-commutative reduce: the trail of values in fold order must follow arrival.
    rows = [(i, (i * 7) % 23 * 137, "a", 1000, i) for i in range(40)]
    df = points(spark, rows).withColumn("trail", F.col("value").cast("string"))
    rec = F.struct(F.col("name"), F.col("trail"))

    def join_trail(a, b):
        return F.struct(a["name"].alias("name"), F.concat_ws(",", a["trail"], b["trail"]).alias("trail"))

    got = custom.fold_windows(df, join_trail, rec=rec).first()["trail"]
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == ",".join(str(r[4]) for r in order)


def test_fold_matches_builtin_reduce(spark, sf_small):
    from tidemark.plans.point_jobs import metric_points

    pts = metric_points(spark, sf_small)
    a = {tuple(r) for r in custom.fold_windows(pts, custom.keep_first_name_last_time_add).collect()}
    b = {tuple(r) for r in windows.window_reduce(pts).collect()}
    assert a == b


def test_process_windows_streams_chunks_in_arrival_order(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = [(i, 1000 - i, "a" if i % 3 else None, 1000 + i % 2 * 5000, i) for i in range(20)]
        df = points(spark, rows)
        seen = []

        def collect(key, chunks):
            values = []
            pieces = 0
            for chunk in chunks:
                pieces += 1
                values.extend(chunk["value"].tolist())
            yield (key[0], int(key[1]), ",".join(map(str, values)), pieces)

        schema = "name string, window_start long, trail string, pieces int"
        for r in custom.process_windows(df, collect, schema).collect():
            seen.append(r)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(seen) == 4
    for r in seen:
        members = [x for x in rows if x[2] == r["name"] and x[3] - x[3] % 5000 == r["window_start"]]
        members.sort(key=lambda x: (x[1], x[0]))
        assert r["trail"] == ",".join(str(x[4]) for x in members)
    assert max(r["pieces"] for r in seen) > 1


def test_process_window_emits_any_number_of_rows(spark):
    df = points(spark, [(0, 0, "a", 10, 1), (1, 1, "b", 10, 2), (2, 2, "c", 10, 3)])

    def emit(key, chunks):
        n = sum(len(c) for c in chunks)
        count = {"a": 0, "b": 1, "c": 3}[key[0]]
        for i in range(count):
            yield (key[0], i, n)

    out = custom.process_windows(df, emit, "name string, i int, n long").collect()
    assert sorted((r[0], r[1]) for r in out) == [("b", 0), ("c", 0), ("c", 1), ("c", 2)]


def test_python_callbacks_match_column_callbacks(spark, sf_small):
    from tidemark.plans.callback_jobs import emit_by_value, record_name, value_above_7
    from tidemark.plans.point_jobs import metric_points

    pts = metric_points(spark, sf_small)
    col_map = {tuple(r) for r in custom.map_records(pts, record_name).collect()}
    py_map = {tuple(r) for r in custom.map_records(pts, lambda p: p["name"], returns="string").collect()}
    assert col_map == py_map
    col_f = {r["seq"] for r in custom.filter_records(pts, value_above_7).collect()}
    py_f = {r["seq"] for r in custom.filter_records(pts, lambda p: p["value"] > 7, python=True).collect()}
    assert col_f == py_f

    def copies(batch: pd.DataFrame) -> pd.DataFrame:
        n = batch["value"].map(lambda v: 0 if v <= 0 else (1 if v <= 7 else 3))
        out = batch.loc[batch.index.repeat(n)].copy()
        out["copy"] = out.groupby(level=0).cumcount().astype("int32")
        return out[["seq", "copy", "name", "timestamp", "value"]]

    schema = "seq long, copy int, name string, timestamp long, value int"
    py_flat = sorted(tuple(r) for r in custom.flat_map_records(pts, copies, schema=schema).collect())
    col_flat = sorted(tuple(r) for r in custom.flat_map_records(pts, emit_by_value).collect())
    assert py_flat == col_flat


def test_batch_accumulators_match_builtin(spark, sf_small):
    from tidemark.plans.point_jobs import metric_points

    pts = metric_points(spark, sf_small)
    b = {tuple(r) for r in windows.window_sum_count(pts).collect()}
    assert {tuple(r) for r in custom.aggregate_windows(pts, custom.SumCount()).collect()} == b
    assert {tuple(r) for r in custom.aggregate_windows(pts, custom.sum_count_columns()).collect()} == b


def test_python_accumulator_partials_flush_and_keep_null_names(spark, odd, monkeypatch):
    from tidemark.plans.point_jobs import metric_points

    # Hand partials on after every two open windows, over several input tasks.
    monkeypatch.setattr(custom, "PARTIALS_PER_FLUSH", 2)
    pts = metric_points(spark, odd).repartition(3)
    want = {tuple(r) for r in windows.window_sum_count(pts).collect()}
    got = [tuple(r) for r in custom.aggregate_windows(pts, custom.SumCount()).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    assert any(r[0] is None for r in got)


def test_python_accumulator_keeps_null_windows_like_builtin(spark):
    # Made-up records without timestamps, and a NULL name.
    df = spark.createDataFrame(
        [("a", None, 1), ("a", None, 2), (None, 100, 3), ("a", 5001, 4)], "name string, timestamp long, value int"
    )
    want = {tuple(r) for r in windows.window_sum_count(df).collect()}
    assert {tuple(r) for r in custom.aggregate_windows(df, custom.SumCount()).collect()} == want


def test_column_accumulator_result_and_merges(spark):
    df = points(spark, [(0, 0, "a", 10, 4), (1, 1, "a", 20, -2), (2, 2, "a", 30, 9)])
    acc = custom.ColumnAccumulator(
        lift={"lo": lambda r: r["value"], "hi": lambda r: r["value"], "n": lambda r: F.lit(1)},
        merge={"lo": "min", "hi": "max", "n": "sum"},
        result=lambda f: {"spread": f["hi"] - f["lo"], "n": f["n"]},
    )
    row = custom.aggregate_windows(df, acc).first()
    assert (row["spread"], row["n"]) == (11, 3)


def test_upsert_is_idempotent_and_order_free(spark, sf_small):
    from tidemark.plans.tables import read_table

    partials = read_table(spark, sf_small, "window_partials")
    once = PartialTotalsTable(spark, fresh_dir(spark, "upsert-once"))
    once.upsert(partials)
    expected = {tuple(r) for r in once.totals().collect()}

    again = PartialTotalsTable(spark, fresh_dir(spark, "upsert-again"))
    halves = partials.randomSplit([0.5, 0.5], seed=7)
    again.upsert(halves[1])
    again.upsert(halves[0])
    again.upsert(partials)
    assert {tuple(r) for r in again.totals().collect()} == expected


def test_latest_partial_breaks_ties_by_count_then_sum(spark):
    schema = "run_id long, shard string, name string, window_start long, value_sum long, n long, emitted_at timestamp"
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(milliseconds=1)
    # Made-up emissions: equal times with different counts, equal counts with different sums.
    rows = [
        (1, "s00", "a", 0, 100, 9, t),
        (1, "s00", "a", 0, 5, 2, later),
        (1, "s00", "a", 0, 7, 3, later),
        (1, "s00", "a", 0, 6, 3, later),
        (1, "s00", None, 0, 1, 1, t),
        (1, "s00", None, 0, 4, 1, t),
        (1, "s00", None, 0, 4, 1, t),
    ]
    latest = windows.latest_partials(spark.createDataFrame(rows, schema))
    got = {tuple(r) for r in latest.withColumn("emitted_at", F.unix_millis("emitted_at")).collect()}
    ms = int(t.timestamp() * 1000)
    assert got == {(1, "s00", "a", 0, 7, 3, ms + 1), (1, "s00", None, 0, 4, 1, ms)}


PARTIAL_EMISSION = (
    "run_id long, shard string, name string, window_start long, window_end long, value_sum long, n long, emitted_at timestamp"
)
# Made-up emissions in window hours 0 and 1, and a later correction in hour 1.
EMITTED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
EMISSIONS = [
    (1, "s00", "a", 0, 5000, 5, 1, EMITTED),
    (1, "s01", "a", 0, 5000, 7, 2, EMITTED),
    (1, "s00", None, 3_600_000, 3_605_000, 1, 1, EMITTED),
]
CORRECTION = [(1, "s00", None, 3_600_000, 3_605_000, 4, 2, EMITTED + dt.timedelta(seconds=1))]
BEFORE, AFTER = {("a", 0, 12, 3), (None, 3_600_000, 1, 1)}, {("a", 0, 12, 3), (None, 3_600_000, 4, 2)}


def _totals(df) -> set[tuple]:
    return {(r["name"], r["window_start"], r["value_sum"], r["n"]) for r in df.collect()}


def test_upsert_rewrites_only_the_hours_it_touches(spark):
    table = PartialTotalsTable(spark, fresh_dir(spark, "upsert-hours"))
    assert table.upsert(spark.createDataFrame(EMISSIONS, PARTIAL_EMISSION)) == [0, 1]
    assert table.superseded() == []
    before = table.totals()
    assert table.upsert(spark.createDataFrame(CORRECTION, PARTIAL_EMISSION)) == [1]
    # The first folder still holds hour 0, and the older result can still be read.
    assert table.superseded() == []
    assert _totals(table.totals()) == AFTER
    assert _totals(before) == BEFORE
    assert sum("window_hour=0" in file for file in table.totals().inputFiles()) == 1


def test_a_failed_upsert_changes_nothing(spark, monkeypatch):
    table = PartialTotalsTable(spark, fresh_dir(spark, "upsert-failed"))
    table.upsert(spark.createDataFrame(EMISSIONS, PARTIAL_EMISSION))
    fix = spark.createDataFrame(CORRECTION, PARTIAL_EMISSION)

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(table, "_switch", fail)
        with pytest.raises(OSError):
            table.upsert(fix)
    assert _totals(table.totals()) == BEFORE
    assert len(table.superseded()) == 1
    table.upsert(fix)
    assert _totals(table.totals()) == AFTER


def test_of_two_upserts_at_once_one_is_refused(spark, monkeypatch):
    path = fresh_dir(spark, "upsert-twice")
    first, second = PartialTotalsTable(spark, path), PartialTotalsTable(spark, path)
    seen = second._current()
    first.upsert(spark.createDataFrame(EMISSIONS, PARTIAL_EMISSION))
    fix = spark.createDataFrame(CORRECTION, PARTIAL_EMISSION)
    with monkeypatch.context() as stale:
        stale.setattr(second, "_current", lambda: seen)
        with pytest.raises(ConcurrentUpsert):
            second.upsert(fix)
    assert _totals(first.totals()) == BEFORE
    second.upsert(fix)
    assert _totals(first.totals()) == AFTER


def test_lag_and_resume_honour_a_reset(spark):
    commits = spark.createDataFrame(
        [
            ("g", "metrics", 0, 50, T0, None),
            ("g", "metrics", 0, 20, T0 + dt.timedelta(seconds=5), ""),
            ("g", "metrics", 0, 20, T0 + dt.timedelta(seconds=5), ""),
            ("h", "metrics", 1, 7, T0, None),
        ],
        CONSUMER_OFFSET,
    )
    topic = spark.createDataFrame([(p, o, bytes([o % 256])) for p in (0, 1) for o in range(10, 60)], "partition int, offset long, value binary")
    lag = {(r[0], r[1]): (r["committed_offset"], r["end_offset"], r["lag"]) for r in offsets.consumer_lag(commits, topic).collect()}
    assert lag == {("g", 0): (20, 60, 40), ("h", 1): (7, 60, 53)}
    resumed = offsets.resume_from_commits(topic, commits).collect()
    assert sorted((r[0], r[1], r[2]) for r in resumed if r[0] == "g") == [("g", 0, o) for o in range(20, 60)]
    assert len([r for r in resumed if r[0] == "h"]) == 50
    assert offsets.kafka_starting_offsets([(1, 7), (0, 20)]) == '{"metrics": {"0": 20, "1": 7}}'


def test_lateness_rules_on_made_up_minutes(spark):
    # Made-up arrivals: minute 0 reaches event time 9000, minute 1 brings a record of a closed window.
    df = points(spark, [(0, 0, "a", 9000, 1), (1, 60_000, "a", 1000, 5), (2, 60_001, "a", 7500, 2)])
    marks = {r["records"]: (r["watermark_before"], r["watermark_after"]) for r in watermarks_by_minute(df).collect()}
    assert marks == {1: (0, 7000), 2: (7000, 7000)}
    late = late_records(df).collect()
    assert [(r["seq"], r["watermark_ms"]) for r in late] == [(1, 7000)]
    impact = late_impact(df).collect()
    assert [(r["window_start"], r["n_late"], r["value_late"], r["n_total"], r["emitted"]) for r in impact] == [(0, 1, 5, 1, False)]


names = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(names, st.integers(-(2**63), 2**63 - 1), st.integers(-(2**31), 2**31 - 1)), min_size=1, max_size=8))
def test_encoding_round_trips_through_the_parser(spark, rows):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("timestamp", T.LongType()), T.StructField("value", T.IntegerType())])
    df = spark.createDataFrame(rows, schema).withColumn("raw", encode_metric(F.col("name"), F.col("timestamp"), F.col("value")))
    back = parse_payloads(df.select("raw"), "raw").collect()
    assert all(r["valid"] for r in back)
    assert sorted(((r["name"], r["timestamp"], r["value"]) for r in back), key=repr) == sorted(rows, key=repr)


def test_packed_arrival_key_orders_like_the_struct(spark):
    # Made-up arrivals: extreme instants, equal instants, NULL times and NULL ids.
    instants = [
        dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc),
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),
        T0,
        T0 + dt.timedelta(microseconds=1),
        dt.datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),
        None,
    ]
    ids = [-(2**63), -1, 0, 1, 2**63 - 1, None]
    rows = [(i * len(ids) + j, a, "a", 0, 1) for i, a in enumerate(instants) for j, s in enumerate(ids)]
    df = spark.createDataFrame(
        [(s, a, n, ts, v) for s, a, n, ts, v in rows], METRIC_POINT
    ).withColumn("tie", F.element_at(F.array(*[F.lit(x) for x in ids]), (F.col("seq") % len(ids) + 1).cast("int")))
    packed = windows.arrival_key(df, ["arrived", "tie"])
    struct = F.struct("arrived", "tie")
    by_key = [r[0] for r in df.orderBy(packed.asc(), "seq").select("seq").collect()]
    by_struct = [r[0] for r in df.orderBy(struct.asc(), "seq").select("seq").collect()]
    assert by_key == by_struct
    # Within any subset, the last arrival by the packed key is the struct's.
    for drop in range(len(instants)):
        part = df.where(F.col("seq") % len(instants) != drop)
        got = part.agg(F.max_by("seq", windows.arrival_key(part, ["arrived", "tie"]))).first()[0]
        want = part.agg(F.max_by("seq", F.struct("arrived", "tie"))).first()[0]
        assert got == want
