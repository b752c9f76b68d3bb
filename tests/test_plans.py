"""Physical plans keep the properties that matter on large inputs.

Aggregates run as hash aggregates with a partial aggregate before the
shuffle, scans read only the columns and rows a job needs, and no job pairs
rows without a join key.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tidemark.plans import ops_jobs, point_jobs, topic_jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [point_jobs.window_sum_count, point_jobs.window_reduce, point_jobs.window_concat, ops_jobs.consumer_group_lag],
    ids=["window_sum_count", "window_reduce", "window_concat", "consumer_group_lag"],
)
def test_window_aggregates_hash_with_partial_before_shuffle(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert "SortAggregate" not in text
    tree = text.split("\n\n")[0]
    lines = [line for line in tree.splitlines() if "HashAggregate" in line or "Exchange" in line]
    # Below the first shuffle of the aggregate sits its partial aggregate.
    kinds = [("Exchange" if "Exchange" in line else "Hash") for line in lines]
    assert "Hash" in kinds[kinds.index("Exchange") + 1 :]


def test_topic_scan_prunes_columns_and_pushes_the_topic_filter(spark, sf_small):
    text = plan_text(topic_jobs.parse_metrics(spark, sf_small))
    scan = text[re.search(r"^\(\d+\) Scan parquet", text, re.M).start() :].split("\n\n")[0]
    assert "EqualTo(topic,metrics)" in scan
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "key:" not in read_schema and "timestampType" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        ops_jobs.consumer_group_resume_offsets,
        ops_jobs.late_data_impact,
        ops_jobs.topic_drop_late,
        ops_jobs.topic_closed_windows,
    ],
    ids=["consumer_group_resume_offsets", "late_data_impact", "topic_drop_late", "topic_closed_windows"],
)
def test_no_keyless_joins(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


PYTHON_NODES = ("EvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF", "PythonMapIn")

BUILT_IN_JOBS = {
    "parse_metrics": topic_jobs.parse_metrics,
    "project_name": topic_jobs.project_name,
    "filter_value_gt7": topic_jobs.filter_value_gt7,
    "filter_value_gt5": topic_jobs.filter_value_gt5,
    "wrap_in_list": topic_jobs.wrap_in_list,
    "window_sum_count": point_jobs.window_sum_count,
    "window_reduce": point_jobs.window_reduce,
    "window_process_sum": point_jobs.window_process_sum,
    "window_concat": point_jobs.window_concat,
}


@pytest.mark.parametrize("name", sorted(BUILT_IN_JOBS))
def test_record_and_window_operators_run_no_python(spark, sf_small, name):
    text = plan_text(BUILT_IN_JOBS[name](spark, sf_small))
    assert not [node for node in PYTHON_NODES if node in text]


@pytest.mark.parametrize(
    "name", ["window_sum_count", "window_reduce", "window_process_sum", "window_concat", "merge_partials"]
)
def test_batch_window_aggregates_shuffle_once(spark, sf_small, name):
    from tidemark.plans import partial_jobs

    job = partial_jobs.merge_partials if name == "merge_partials" else BUILT_IN_JOBS[name]
    tree = plan_text(job(spark, sf_small)).split("\n\n")[0]
    assert tree.count("Exchange") == 1


def test_latest_emission_and_merge_share_one_shuffle(spark, sf_small):
    from tidemark.operators import windows
    from tidemark.plans.tables import read_table

    partials = read_table(spark, sf_small, "window_partials")
    tree = plan_text(windows.merge_partials(windows.latest_partials(partials))).split("\n\n")[0]
    assert "SortAggregate" not in tree
    assert tree.count("Exchange") == 1


@pytest.mark.parametrize("name", ["drop_late", "topic_drop_late"])
def test_records_meet_the_minute_table_without_a_shuffle_on_minutes(spark, sf_small, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = plan_text(getattr(ops_jobs, name)(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert "from_json" not in plan


def test_resumed_records_are_not_shuffled_by_partition(spark, sf_small):
    from tidemark.plans.tables import read_table
    from tidemark.sources.offsets import resume_from_commits

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        commits = read_table(spark, sf_small, "consumer_offsets")
        plan = plan_text(resume_from_commits(topic_jobs.metrics_topic(spark, sf_small), commits))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "GreaterThanOrEqual(offset" in plan
