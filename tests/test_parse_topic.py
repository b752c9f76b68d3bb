"""The topic parser against golden payloads and an independent Python reading."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from lenient_json import read_metric
from tidemark.operators import records
from tidemark.plans import topic_jobs
from tidemark.schema import TOPIC_RECORD

# Made-up payloads for the test, covering each parsing rule.
GOLDEN = [
    (b'{"name":"pv","timestamp":1000,"value":8}', ("pv", 1000, 8)),
    (b'{ "value": 8, "x": [1], "name": "pv", "timestamp": 1000 }', ("pv", 1000, 8)),
    (b'{"name":"pv"}', ("pv", 0, 0)),
    (b'{"name":"pv","timestamp":null,"value":null}', ("pv", 0, 0)),
    (b'{"timestamp":1000,"value":8}', (None, 1000, 8)),
    (b"{}", (None, 0, 0)),
    (b'{"name":"pv","timestamp":"1000","value":"8"}', ("pv", 1000, 8)),
    (b'{"name":"pv","timestamp":1000,"value":8.9}', ("pv", 1000, 8)),
    (b'{"name":"pv","timestamp":1000,"value":-3.7}', ("pv", 1000, -3)),
    (b'{"name":12,"timestamp":1000,"value":8}', ("12", 1000, 8)),
    (b"{'name':'pv','timestamp':1000,'value':8}", ("pv", 1000, 8)),
    (b'{name:"pv",timestamp:1000,value:8}', ("pv", 1000, 8)),
    (b'{"Name":"pv","timestamp":1000,"VALUE":8}', (None, 1000, 0)),
    (b'{"name":"a\\u00e9\\t\\"q\\"","timestamp":1,"value":1}', ('aé\t"q"', 1, 1)),
    (b'{"name":"a\xff\xfe","timestamp":1,"value":1}', ("a��", 1, 1)),
    (b'{"name":"pv","timestamp":1000,"value":2147483648}', None),
    (b'{"name":"pv","timestamp":1000,"value":"abc"}', None),
    (b'{"name":"pv","timestamp":1000,"value":8', None),
    (b'[{"name":"pv","timestamp":1000,"value":8}]', None),
    (b'{"name":"pv","timestamp":1000,"value":8} trailing', None),
    (b'{"name":"pv","timestamp":1,"value":1}{"name":"pv","timestamp":2,"value":2}', None),
    (b'{"name":"pv","timestamp":1,"value":1},{"name":"pv","timestamp":2,"value":2}', None),
    (b'{"name":true,"timestamp":1000,"value":8}', None),
    (b'{"name":{"x":1},"timestamp":1000,"value":8}', None),
    (b'{"name":"true","timestamp":1000,"value":8}', ("true", 1000, 8)),
    (b'{"name":"pv","timestamp":1000,"value":2.9999999999999996}', ("pv", 1000, 2)),
    (b'{"name":"pv","timestamp":1000,"value":"7.99999999999"}', ("pv", 1000, 7)),
    (b'{"name":"pv","timestamp":1000,"value":"-7.999999999999999999999999999999999999999999"}', ("pv", 1000, -7)),
    (b'{"name":"true","tags":{"name":true},"value":1}', ("true", 0, 1)),
    (b'{"tags":{"name":"x"},"name":[1],"value":1}', None),
    (b'{"name":"[1]","value":"-.5"}', ("[1]", 0, 0)),
    (b'{"name":"pv","value":".99999999999"}', ("pv", 0, 0)),
    (b'{"name":"pv","value":"."}', None),
    (b"not json", None),
    (b"null", None),
    (b"", None),
    (None, None),
]


def _topic(spark, payloads):
    rows = [(None, p, "metrics", 0, i, None, 1) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    return df.withColumn("timestamp", F.timestamp_millis(F.col("offset") + 1_000))


def test_golden_payloads(spark):
    topic = _topic(spark, [p for p, _ in GOLDEN])
    parsed = {r["offset"]: (r["name"], r["timestamp"], r["value"]) for r in records.parse_metrics(topic).collect()}
    bad = {r["offset"] for r in records.quarantine(topic).collect()}
    for i, (payload, want) in enumerate(GOLDEN):
        if want is None:
            assert i in bad and i not in parsed, payload
        else:
            assert parsed.get(i) == want, payload
            assert i not in bad


def test_independent_reader_agrees_on_golden():
    for payload, want in GOLDEN:
        assert read_metric(payload) == want, payload


def test_failfast_stops_at_malformed(spark):
    topic = _topic(spark, [b'{"name":"pv","timestamp":1,"value":1}', b"not json"])
    with pytest.raises(Exception, match="malformed metric payload"):
        records.parse_metrics(topic, on_error="fail").collect()
    ok = _topic(spark, [b'{"name":"pv","timestamp":1,"value":1}'])
    assert records.parse_metrics(ok, on_error="fail").count() == 1


def _expected(tables: str):
    table = pq.read_table(os.path.join(tables, "topic_records.parquet")).to_pylist()
    seen = {}
    for row in table:
        if row["topic"] == "metrics":
            seen[(row["partition"], row["offset"])] = row
    good, bad = {}, set()
    for key, row in seen.items():
        metric = read_metric(row["value"])
        if metric is None:
            bad.add(key)
        else:
            good[key] = metric
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_parse_matches_independent_reader(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    good, bad = _expected(tables)
    parsed = topic_jobs.parse_metrics(spark, tables).collect()
    got = {(r["partition"], r["offset"]): (r["name"], r["timestamp"], r["value"]) for r in parsed}
    assert len(parsed) == len(got)
    assert got == good
    quarantined = topic_jobs.quarantine_bad_payloads(spark, tables).collect()
    assert {(r["partition"], r["offset"]) for r in quarantined} == bad
    assert len(quarantined) == len(bad)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filters_names_and_lists_follow_the_parse(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    good, _ = _expected(tables)
    gt7 = {(r[0], r[1]) for r in topic_jobs.filter_value_gt7(spark, tables).collect()}
    gt5 = {(r[0], r[1]) for r in topic_jobs.filter_value_gt5(spark, tables).collect()}
    assert gt7 == {k for k, m in good.items() if m[2] > 7}
    assert gt5 == {k for k, m in good.items() if m[2] > 5}
    assert gt7 <= gt5
    names = {(r[0], r[1]): r[2] for r in topic_jobs.project_name(spark, tables).collect()}
    assert names == {k: m[0] for k, m in good.items()}
    wrapped = topic_jobs.wrap_in_list(spark, tables).collect()
    assert {(r[0], r[1]): tuple(r[2][0]) for r in wrapped} == good
    assert all(len(r[2]) == 1 for r in wrapped)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_text_and_dump_lines(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(tables, "topic_records.parquet")).to_pylist()
    rows = {(r["partition"], r["offset"]): r for r in table if r["topic"] == "metrics"}

    def text(b):
        return None if b is None else b.decode("utf-8", "replace")

    want_text = {k: text(r["value"]) for k, r in rows.items()}
    got_text = {(r[0], r[1]): r[2] for r in topic_jobs.topic_text(spark, tables).collect()}
    assert got_text == want_text
    want_lines = {
        k: f"offset = {k[1]}, key = {text(r['key']) if r['key'] is not None else 'null'}, "
        f"value = {text(r['value']) if r['value'] is not None else 'null'}"
        for k, r in rows.items()
    }
    dumped = topic_jobs.dump_topic(spark, tables).collect()
    assert len(dumped) == len(want_lines)
    assert {(r[0], r[1]): r[2] for r in dumped} == want_lines


def test_backfill_twice_leaves_one_copy(spark, sf_small):
    from tidemark.workspace import fresh_dir

    out = fresh_dir(spark, "backfill-twice")
    first = spark_rows(topic_jobs.backfill_window_sum_count(spark, sf_small, out_dir=out))
    again = spark_rows(topic_jobs.backfill_window_sum_count(spark, sf_small, out_dir=out))
    assert first == again == spark_rows(topic_jobs.topic_window_sum_count(spark, sf_small))
    quarantined = spark.read.parquet(f"{out}/quarantine").select("partition", "offset", "arrived", "raw")
    assert spark_rows(quarantined) == spark_rows(topic_jobs.quarantine_bad_payloads(spark, sf_small))
