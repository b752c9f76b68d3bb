"""How a replay shares its work out: state partitions, files of a minute, printed batches."""

from __future__ import annotations

from datetime import datetime, timezone
from threading import Event

import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.plans.stream_jobs import window_emit_once
from tidemark.sources.sinks import print_batches, print_first_column
from tidemark.streaming import jobs
from tidemark.streaming.replay import stage_by_minute
from tidemark.workspace import fresh_dir

MINUTE = datetime(2026, 11, 3, 8, 0, tzinfo=timezone.utc)
MANY = {"spark.sql.shuffle.partitions": "40"}


def test_a_windowed_replay_keeps_one_state_partition_per_core(spark, tmp_path, monkeypatch):
    rows = [(i, MINUTE, f"s{i}", 1000 * i, i) for i in range(20)]
    points = spark.createDataFrame(rows, "seq long, arrived timestamp, name string, timestamp long, value int")
    points.write.parquet(f"{tmp_path}/metric_points.parquet")
    started = []
    fresh = jobs.StreamPaths.fresh
    monkeypatch.setattr(jobs.StreamPaths, "fresh", lambda *a: started.append(fresh(*a)) or started[-1])
    with jobs.session_conf(spark, MANY):
        # The last event is at 19 s, so that the watermark closes the windows up to 15 s.
        assert window_emit_once(spark, str(tmp_path)).count() == 15
        state = spark.read.format("state-metadata").load(started[0].checkpoint)
        assert {r.numPartitions for r in state.collect()} == {spark.sparkContext.defaultParallelism}
        assert jobs.state_partitions(spark) == spark.sparkContext.defaultParallelism


def test_a_mounted_checkpoint_is_written_without_looking_up_links(spark, tmp_path, monkeypatch):
    points = spark.createDataFrame([(0, MINUTE, "s", 1000, 1)], "seq long, arrived timestamp, name string, timestamp long, value int")
    points.write.parquet(f"{tmp_path}/metric_points.parquet")
    used, start = [], jobs.start

    def started(df, *args, **options):
        used.append(spark.conf.get("spark.sql.streaming.checkpointFileManagerClass", ""))
        return start(df, *args, **options)

    monkeypatch.setattr(jobs, "start", started)
    assert window_emit_once(spark, str(tmp_path)).count() == 0
    assert [name.rsplit(".")[-1] for name in used] == ["FileSystemBasedCheckpointFileManager"]


def test_a_busy_minute_is_staged_for_several_tasks(spark):
    text = F.concat(*[F.sha2(F.concat("id", F.lit(i)).cast("string"), 256) for i in range(4)])
    busy = spark.range(30_000).select("id", text.alias("text"), F.lit(MINUTE).alias("arrived"))
    staged = fresh_dir(spark, "busy-minute")
    with jobs.session_conf(spark, MANY):
        minutes = stage_by_minute(busy, "arrived", staged)
    table = spark.read.parquet(staged)
    assert minutes == [int(MINUTE.timestamp()) // 60] and table.select("id").distinct().count() == table.count() == 30_000
    assert 1 < len(table.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_printed_batches_hold_every_line_once(capsys):
    batches = [pa.RecordBatch.from_pydict({"text": ["a", "", None]}), pa.RecordBatch.from_pydict({"text": ["é"]})]
    assert sum(b.num_rows for b in print_batches(iter(batches))) == 0
    assert capsys.readouterr().out == "a\n\nNone\né\n"


def test_rows_are_printed_on_their_way(capsys):
    batch = pa.RecordBatch.from_pydict({"text": ["x", None], "name": ["a", None], "n": [1, 2]})
    passed = [row for part in print_first_column(iter([batch])) for row in part.to_pylist()]
    assert passed == [{"name": "a", "n": 1}, {"name": None, "n": 2}]
    assert capsys.readouterr().out == "x\nNone\n"


def test_a_micro_batch_is_written_and_printed_by_one_job(spark):
    rows = spark.createDataFrame([("s", 1), (None, 2)], "name string, n long")
    sink, group = fresh_dir(spark, "printed-once"), "written-and-printed"
    spark.sparkContext.setJobGroup(group, group)
    try:
        jobs.batch_writer(sink, ["name", "n"])(rows, 0)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == 1
    assert sorted(r.n for r in spark.read.parquet(sink).collect()) == [1, 2]


def test_input_is_set_aside_while_its_micro_batch_is_written(spark):
    points = spark.createDataFrame([(0, MINUTE, "s", 1000, 1)], "seq long, arrived timestamp, name string, timestamp long, value int")
    replay = jobs.MinuteStream.stage(spark, points, "arrived", "set-aside", dedupe=False)
    begun, met = Event(), []

    def write(batch, batch_id):
        if replay.landed is not None:
            met.append(begun.wait(20))

    replay.run(lambda stream: stream, writer_fn=write, beside=lambda minute, rows: begun.set())
    assert met == [True]
