"""Topic jobs: records counted once, payload reports, publishing, backfills and series reports."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Observation

from compare import spark_rows
from test_streams import _topic_records
from tidemark.operators import records
from tidemark.plans import ops_jobs, point_jobs, series_jobs, stream_jobs, topic_jobs
from tidemark.schema import METRICS_TOPIC, REPLAY_TOPIC, TOPIC_RECORD
from tidemark.sources.sinks import print_rows, publish_batch
from tidemark.sources.topic_log import read_topic_archive
from tidemark.streaming.jobs import StreamPaths, run_topic_files, run_topic_ingest
from tidemark.workspace import fresh_dir

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _log(spark, payloads, first=0):
    """Made-up topic records, one per payload, a second apart."""
    rows = [
        (None, p.encode(), METRICS_TOPIC, 0, first + i, T0 + dt.timedelta(seconds=first + i), 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def _payload(name, ts, value):
    return f'{{"name":"{name}","timestamp":{ts},"value":{value}}}'


def _tables(spark, payloads):
    folder = fresh_dir(spark, "made-up-tables")
    _log(spark, payloads).write.parquet(f"{folder}/topic_records.parquet")
    return folder


def test_parse_reports_what_it_leaves_out(spark):
    tables = _tables(spark, [_payload("a", 1, 1), "{", "", _payload("b", 2, 2)])
    report = Observation("payloads")
    assert topic_jobs.parse_metrics(spark, tables, report).count() == 2
    assert report.get == {"log_rows": 4, "malformed": 2}


@pytest.mark.parametrize("max_batch_bytes", [1, 2**30])
def test_stream_writes_a_record_once_however_often_it_lands(spark, max_batch_bytes):
    paths = StreamPaths.fresh(spark, "landed-twice")
    folder = fresh_dir(spark, "landed")

    def run():
        return run_topic_files(spark, folder, records.project_name, paths, max_batch_bytes=max_batch_bytes)

    _log(spark, [_payload("a", 1, 1), _payload("b", 2, 2)]).repartition(2).write.mode("append").parquet(folder)
    assert sorted(r["name"] for r in run().collect()) == ["a", "b"]
    again = _log(spark, [_payload("b", 2, 2), _payload("c", 3, 3), "{"], first=1)
    again.union(again).repartition(3).write.mode("append").parquet(folder)
    written = run()
    assert sorted((r["offset"], r["name"]) for r in written.collect()) == [(0, "a"), (1, "b"), (2, "c")]
    batches = spark.read.parquet(paths.sink).select("batch").distinct().count()
    assert batches == 2 or max_batch_bytes == 1


def test_streams_over_an_empty_topic_return_no_rows(spark):
    tables = _tables(spark, [])
    for job in (
        stream_jobs.stream_parse_metrics_restart,
        stream_jobs.stream_project_names,
        stream_jobs.stream_window_sum_count,
        series_jobs.latest_metric_per_series,
        series_jobs.series_silences,
    ):
        assert job(spark, tables).count() == 0


def test_ingest_quarantines_what_the_batch_job_does(spark, odd):
    valid, bad = run_topic_ingest(spark, odd, "ingest-odd")
    assert spark_rows(bad) == spark_rows(topic_jobs.quarantine_bad_payloads(spark, odd))
    assert spark_rows(valid) == spark_rows(topic_jobs.parse_metrics(spark, odd))


def _payload_texts(tables):
    """Payload text and value of every valid record, by an independent reader."""
    import os

    import pyarrow.parquet as pq
    from lenient_json import read_metric

    found = {}
    for r in pq.read_table(os.path.join(tables, "topic_records.parquet")).to_pylist():
        metric = read_metric(r["value"]) if r["topic"] == METRICS_TOPIC else None
        if metric is not None:
            found[(r["partition"], r["offset"])] = (r["value"].decode("utf-8", "replace"), metric)
    return found


def test_record_streams_match_an_independent_reader(spark, sf_small):
    known = _payload_texts(sf_small)
    names = stream_jobs.stream_project_names(spark, sf_small)
    assert Counter(tuple(r) for r in names.select("partition", "offset", "name").collect()) == Counter(
        (*k, m[0]) for k, (_, m) in known.items()
    )
    for job, above in ((stream_jobs.stream_filter_value_gt7, 7), (stream_jobs.stream_filter_value_gt5, 5)):
        kept = job(spark, sf_small).select("partition", "offset", "raw").collect()
        assert Counter(tuple(r) for r in kept) == Counter((*k, t) for k, (t, m) in known.items() if m[2] > above)
    wrapped = stream_jobs.stream_wrap_in_list(spark, sf_small).collect()
    assert len(wrapped) == len(known)
    assert all([tuple(i) for i in r["items"]] == [tuple(known[r["partition"], r["offset"]][1])] for r in wrapped)


def test_printed_lines_are_the_payloads(spark, capsys):
    tables = _tables(spark, [_payload("printed", 1, 1), "printed text"])
    printed = ops_jobs.print_topic(spark, tables)
    # Tasks print in their own processes; this runs the same function here.
    print_rows(iter(printed.orderBy("offset").select("raw").collect()))
    assert capsys.readouterr().out == _payload("printed", 1, 1) + "\nprinted text\n"


def test_every_published_metric_reads_back(spark, sf_small):
    path = fresh_dir(spark, "published")
    published = point_jobs.publish_metrics_to_topic(spark, sf_small, out_dir=path)
    points = point_jobs.metric_points(spark, sf_small)
    assert published.count() == points.count()
    back = records.parse_metrics(read_topic_archive(spark, path, REPLAY_TOPIC))
    assert spark_rows(back.select("name", "timestamp", "value")) == spark_rows(
        points.select("name", "timestamp", "value")
    )


def test_backfill_drops_what_a_corrected_archive_no_longer_has(spark):
    out = fresh_dir(spark, "kept-backfill")
    first = _tables(spark, [_payload("a", 1000, 1), _payload("a", 7_200_000, 2), "{"])
    assert topic_jobs.backfill_window_sum_count(spark, first, out).count() == 2
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    corrected = _tables(spark, [_payload("a", 1000, 1), _payload("a", 2000, 2), _payload("a", 3000, 4)])
    rows = topic_jobs.backfill_window_sum_count(spark, corrected, out).collect()
    assert [tuple(r) for r in rows] == [("a", 0, 5000, 7, 3)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 0


def test_newest_sample_per_series(spark, odd):
    want = {}
    for _, arrival, name, ts, value in _topic_records(odd):
        want[name] = max(want.get(name, ((),)), ((ts, *arrival), value))
    for size in (2**30, 1):
        got = series_jobs.latest_metric_per_series(spark, odd, max_batch_bytes=size).collect()
        assert {r["name"]: (r["timestamp"], r["value"], r["partition"], r["offset"]) for r in got} == {
            name: (key[0], value, key[2], key[3]) for name, (key, value) in want.items()
        }
        assert len(got) == len(want)


def test_silences_between_and_after_reports(spark):
    tables = _tables(
        spark, [_payload("a", 0, 1), _payload("a", 5000, 1), _payload("a", 20_000, 1), _payload("b", 10_000, 1), "{"]
    )
    got = {tuple(r) for r in series_jobs.series_silences(spark, tables).collect()}
    assert got == {("a", 10_000, 20_000, 2), ("b", 15_000, None, 2)}


def test_spellings_share_the_most_frequent_name(spark):
    spelled = ["Straße", "STRASSE", "STRASSE ", "café", "café", "a b", "ab", "", "　"]
    tables = _tables(spark, [_payload(n, 1, 1) for n in spelled + ["STRASSE", "　"]] + ['{"value":1}'])
    got = {r["name"]: (r["n"], r["canonical_name"], r["series_n"]) for r in series_jobs.unify_series_names(spark, tables).collect()}
    assert got == {
        "Straße": (1, "STRASSE", 4), "STRASSE": (2, "STRASSE", 4), "STRASSE ": (1, "STRASSE", 4),
        "café": (1, "café", 2), "café": (1, "café", 2),
        "a b": (1, "a b", 1), "ab": (1, "ab", 1), "": (1, "　", 3), "　": (2, "　", 3), None: (1, None, 1),
    }


def test_closed_windows_are_published_once(spark):
    folder = fresh_dir(spark, "made-up-tables")
    minutes = [[_payload("a", 1000, 1), _payload("b", 2000, 2)], [_payload("a", 20_000, 4)], [_payload("z", 60_000, 0)]]
    for i, payloads in enumerate(minutes):
        _log(spark, payloads, first=60 * i).write.mode("append").parquet(f"{folder}/topic_records.parquet")
    published = stream_jobs.publish_window_results(spark, folder)
    got = sorted((r["name"], r["window_start"], bytes(r["key"])) for r in published.collect())
    assert got == [("a", 0, b"a"), ("a", 20_000, b"a"), ("b", 0, b"b")]


@pytest.mark.parametrize("job", [topic_jobs.dump_topic, topic_jobs.topic_source, topic_jobs.topic_text])
def test_copies_are_looked_for_in_more_tasks_than_the_log_has_splits(spark, job):
    folder = fresh_dir(spark, "made-up-tables")
    for _ in range(2):
        _log(spark, [f"payload {i}" for i in range(50)]).repartition(3).write.mode("append").parquet(f"{folder}/topic_records.parquet")
    listed = job(spark, folder)
    splits = topic_jobs.metrics_topic(spark, folder).rdd.getNumPartitions()
    assert listed.rdd.getNumPartitions() >= 8 * splits
    assert listed.count() == listed.distinct().count() == 50


def test_a_batch_published_after_another_takes_the_next_offsets(spark):
    rows = spark.createDataFrame([(b"a", b"1", "t"), (b"b", b"2", "t")], "key binary, value binary, topic string")
    path = f"{fresh_dir(spark, 'published')}/topic"
    free = publish_batch(rows, path)
    publish_batch(rows, path, batch_id=1, first=free)
    spans = {r[0]: r[1:] for r in spark.read.parquet(path).groupBy("batch").agg({"offset": "max"}).collect()}
    assert free == spans[0][0] + 1 and spans[1][0] >= free
